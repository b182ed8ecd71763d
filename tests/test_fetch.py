import datetime as dt
import json
import os

from repopulse.sources import fetch

T0 = dt.datetime(2026, 1, 1, 6)


class FakeTransport:
    """Pure function of the request: statuses and bodies are made up for the test."""

    def __call__(self, endpoint, params):
        if endpoint == "search":
            page = params["page"]
            items = [{"id": page * 1000 + i, "name": f"r{i}", "owner": {"login": "o"}} for i in range(params["per_page"])]
            return 200, json.dumps({"items": items}), {}
        if params.get("repo") == "gone":
            return 404, '{"message":"Not Found"}', {}
        if params.get("repo") == "busy":
            return 403, '{"message":"API rate limit exceeded"}', {}
        if endpoint == "commits":
            if params["page"] == 1:
                return 200, json.dumps([{"sha": "a", "commit": {"message": "m", "author": {"name": "x"}}}]), {}
            return 200, "[]", {}
        return 200, "[]", {}


def factory():
    return FakeTransport()


def test_live_load_end_to_end_with_fake_transport(spark, sf01, workdir):
    from repopulse.plans import jobs, loading
    from repopulse.sources.tables import Tables

    t = Tables(spark, sf01)
    stored = {e.raw: t.read(e.raw) for e in loading.ENTITIES}
    run = {
        "run_id": 202607010600, "started_at": T0, "finished_at": None, "status": "completed", "trigger": "manual",
        "language": "python", "num_repos": 3, "max_commit_pages": 2, "run_models": True,
    }
    counts = jobs.live_load(
        spark, run, factory, stored, f"{workdir}/landing", f"{workdir}/out", partitions=2, sleep=lambda s: None, clock=lambda: T0
    ).collect()
    assert [(r["run_id"], r["repos"], r["commits"], r["issues"]) for r in counts] == [(202607010600, 3, 3, 0)]
    version = sorted(d for d in os.listdir(f"{workdir}/out/state") if d.startswith("v"))[-1]
    merged = spark.read.parquet(f"{workdir}/out/state/{version}/raw_repos.parquet")
    assert merged.count() == stored["raw_repos"].count() + 3


def test_http_transport_builds_requests(monkeypatch):
    # a made-up token for the test
    monkeypatch.setenv("REPOPULSE_TEST_TOKEN", "not-a-real-token")
    transport = fetch.HttpTransport("https://api.code.example.org/", token_env="REPOPULSE_TEST_TOKEN")
    req = transport.request("commits", {"owner": "o w", "repo": "r", "per_page": 100, "page": 2})
    assert req.full_url == "https://api.code.example.org/repos/o%20w/r/commits?per_page=100&page=2"
    assert req.get_header("Authorization") == "token not-a-real-token"
    search = transport.request("search", {"q": "language:python", "per_page": 10, "page": 1})
    assert search.full_url.startswith("https://api.code.example.org/search/repositories?q=language%3Apython")
