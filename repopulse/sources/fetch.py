"""Distributed fetching of API pages, landing one row per HTTP attempt.

Requests are grouped per repository (or per run's search) and spread over
executors with ``mapInPandas``; within a group pages are fetched in order,
because the next page is asked for only after a non-empty one.  Retries
follow the loader's rules (see :mod:`repopulse.sources.api`), and every
attempt is emitted in the ``api_responses`` layout so that resolution and
extraction run unchanged on freshly fetched and on landed responses.

The transport is injected: a picklable factory builds, on the executor, a
callable ``(endpoint, params) -> (status, body, headers)``.  Credentials
stay inside the factory, out of columns and plans.  The number of input
partitions bounds the number of concurrent clients, which keeps the job
within the host's rate limits.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.sources.api import COMMITS_PER_PAGE, DEFAULT_RETRY_AFTER, ISSUES_PER_PAGE, MAX_ATTEMPTS, SEARCH_MAX_PER_PAGE

Transport = Callable[[str, dict], tuple[int, str, dict]]

# Low bits of a request id that number the pages of its group.
PAGE_BITS = 20

ATTEMPT_SCHEMA = (
    "request_id bigint, run_id bigint, endpoint string, owner string, repo string, language string, "
    "page int, per_page int, attempt int, status int, retry_after int, requested_at timestamp, body string"
)


def _rate_limited(status: int, body: str) -> bool:
    return status in (401, 403) and "rate limit" in (body or "").lower()


def fetch_with_retries(transport: Transport, endpoint: str, params: dict, sleep, clock) -> list[dict]:
    """All attempts of one request: stop at 200 or 404, else wait and retry up to three times."""
    attempts = []
    for n in range(1, MAX_ATTEMPTS + 1):
        at = clock()
        status, body, headers = transport(endpoint, params)
        retry_after = headers.get("Retry-After") if headers else None
        attempts.append({"attempt": n, "status": status, "body": body, "requested_at": at,
                         "retry_after": int(retry_after) if retry_after is not None else None})
        if status in (200, 404):
            break
        if _rate_limited(status, body):
            sleep(int(retry_after) if retry_after is not None else DEFAULT_RETRY_AFTER)
        else:
            sleep(2 ** (n - 1))
    return attempts


def _items(endpoint: str, body: str):
    try:
        data = json.loads(body)
    except (TypeError, ValueError):
        return None
    if endpoint == "search":
        return data.get("items") if isinstance(data, dict) else None
    return data if isinstance(data, list) else None


def _walk_group(row, transport: Transport, sleep, clock, next_id) -> list[dict]:
    """Fetch the pages of one request group in order until an empty or failed page."""
    out = []
    endpoint = row["endpoint"]
    if endpoint == "search":
        per_page = min(SEARCH_MAX_PER_PAGE, int(row["num_repos"]))
        max_pages = None
    elif endpoint == "commits":
        per_page, max_pages = COMMITS_PER_PAGE, int(row["max_pages"])
    else:
        per_page, max_pages = ISSUES_PER_PAGE, 1
    collected, page = 0, 1
    while max_pages is None or page <= max_pages:
        if endpoint == "search":
            params = {"q": f"language:{row['language']}", "sort": "stars", "order": "desc", "per_page": per_page, "page": page}
        elif endpoint == "commits":
            params = {"owner": row["owner"], "repo": row["repo"], "per_page": per_page, "page": page}
        else:
            params = {"owner": row["owner"], "repo": row["repo"], "state": "all", "per_page": per_page}
        request_id = next_id()
        attempts = fetch_with_retries(transport, endpoint, params, sleep, clock)
        for a in attempts:
            out.append({"request_id": request_id, "run_id": row["run_id"], "endpoint": endpoint,
                        "owner": row.get("owner"), "repo": row.get("repo"), "language": row.get("language"),
                        "page": page, "per_page": per_page, **a})
        last = attempts[-1]
        items = _items(endpoint, last["body"]) if last["status"] == 200 else None
        if not items:
            break
        collected += len(items)
        if endpoint == "search" and collected >= int(row["num_repos"]):
            break
        page += 1
    return out


def fetch_pages(
    requests: DataFrame,
    transport_factory: Callable[[], Transport],
    partitions: int,
    sleep: Callable[[float], None] = time.sleep,
    clock: Callable[[], dt.datetime] | None = None,
) -> DataFrame:
    """Fetch every request group of ``requests`` on the executors.

    ``requests`` has ``run_id, seq, endpoint, owner, repo, language,
    num_repos, max_pages`` (search rows leave owner and repo null).  ``seq``
    numbers the groups of a run.  Request ids ascend by it and then by page, so
    rows are applied in this order whichever task is done first, and a
    re-executed task emits the same ids; land the output once before using it twice.
    """
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                request_ids = iter(range(int(rec["seq"]) << PAGE_BITS, int(rec["seq"]) + 1 << PAGE_BITS))
                rows.extend(_walk_group(rec, transport, sleep, clock, lambda: next(request_ids)))
            if rows:
                yield pd.DataFrame(rows)[[f.split()[0] for f in ATTEMPT_SCHEMA.split(", ")]]

    spread = requests.repartition(partitions, "run_id", "owner", "repo")
    return spread.mapInPandas(run, ATTEMPT_SCHEMA).withColumn(
        "response_id", F.xxhash64("run_id", "request_id", "attempt")
    )


class HttpTransport:
    """Plain HTTPS transport with a timeout; the token is read on the executor.

    ``token_env`` names an environment variable of the executors holding
    the API token, so the secret never travels in a closure, a column or a
    plan.  Paths follow the host's REST layout: ``/search/repositories``,
    ``/repos/<owner>/<repo>/commits`` and ``/repos/<owner>/<repo>/issues``.
    """

    def __init__(self, base_url: str, token_env: str | None = None, timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.token_env = token_env
        self.timeout = timeout

    def request(self, endpoint: str, params: dict):
        """The HTTP request for one page, with the token header when one is set."""
        import os
        import urllib.parse
        import urllib.request

        query = {k: v for k, v in params.items() if k not in ("owner", "repo")}
        if endpoint == "search":
            path = "/search/repositories"
        else:
            path = f"/repos/{urllib.parse.quote(params['owner'])}/{urllib.parse.quote(params['repo'])}/{endpoint}"
        req = urllib.request.Request(f"{self.base_url}{path}?{urllib.parse.urlencode(query)}")
        token = os.environ.get(self.token_env) if self.token_env else None
        if token:
            req.add_header("Authorization", f"token {token}")
        return req

    def __call__(self, endpoint: str, params: dict) -> tuple[int, str, dict]:
        import urllib.error
        import urllib.request

        req = self.request(endpoint, params)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), dict(resp.headers)
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace"), dict(err.headers or {})
        except (urllib.error.URLError, TimeoutError) as err:
            # no response at all: reported like a server error, so the retry rules apply
            return 599, str(err), {}
