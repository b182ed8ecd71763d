import datetime as dt
import json

from repopulse import queries as Q
from repopulse.sources import walk
from repopulse.sources.tables import Tables


def plain_walk(search, commits, issues, max_pages=None):
    """Ask for one page after another, as the loader does."""
    rows, seen = [], {"search": set(), "commits": set(), "issues": set()}

    def ask(endpoint, owner, repo, page, items):
        rows.append((len(rows) + 1, endpoint, owner, repo, page, len(items), len(set(items) - seen[endpoint])))
        seen[endpoint].update(items)
        return bool(items)

    page = 1
    while ask("search", None, None, page, [r["id"] for r in search[100 * page - 100 : 100 * page]]):
        page += 1
    for r in search:
        shas, page = sorted(commits.get(r["name"], ())), 1
        while (max_pages is None or page <= max_pages) and ask("commits", r["owner"], r["name"], page, shas[100 * page - 100 : 100 * page]):
            page += 1
        ask("issues", r["owner"], r["name"], 1, sorted(issues.get(r["name"], ()))[-50:])
    return rows


def test_pages_equal_a_plain_walk(spark, odd):
    t = Tables(spark, odd)
    found = [r for r in t.raw_repos.collect() if r["language"] and r["language"].lower() == "python"]
    found.sort(key=lambda r: (r["stars"] is None, -(r["stars"] or 0), r["id"]))
    commits, issues = {}, {}
    for r in t.raw_commits.select("repo_name", "sha").union(t.commit_fetches.select("repo_name", "sha")).collect():
        commits.setdefault(r[0], set()).add(r[1])
    for r in t.raw_issues.collect():
        issues.setdefault(r["repo_name"], set()).add(r["id"])
    commits.pop(None, None), issues.pop(None, None)
    got = sorted(tuple(r) for r in Q.fetch_pages(spark, odd).collect())
    assert got == plain_walk(found, commits, issues)
    host = walk.StoredHost(t.raw_repos, t.raw_commits, t.commit_fetches, t.raw_issues)
    few = sorted(tuple(r) for r in walk.requested_pages(spark, host, "Python", num_repos=3, max_commit_pages=1).collect())
    # three repositories come with one search page, which the load does not go beyond
    assert [r[1:] for r in few] == [("search", None, None, 1, 3, 3)] + [r[1:] for r in plain_walk(found[:3], commits, issues, 1)[2:]]


class Transport:
    """A made-up host with two repositories that share a commit; its first answer to every commit request is an error."""

    def __init__(self):
        self.asked = set()

    def __call__(self, endpoint, params):
        page = params.get("page", 1)
        if endpoint == "search":
            items = [{"id": i, "name": f"r{i}", "owner": {"login": "o"}} for i in (2, 1)] if page == 1 else []
            return 200, json.dumps({"items": items}), {}
        if endpoint == "issues":
            return 200, "[]", {}
        if (params["repo"], page) not in self.asked:
            self.asked.add((params["repo"], page))
            return 500, "", {}
        return 200, json.dumps([{"sha": "shared"}, {"sha": params["repo"]}] if page == 1 else []), {}


def test_a_real_transport_takes_the_place_of_the_tables(spark):
    host = walk.LiveHost(Transport, 1, sleep=lambda s: None, clock=lambda: dt.datetime(2026, 1, 1))
    got = sorted(tuple(r) for r in walk.requested_pages(spark, host, "python").collect())
    assert [r[1:] for r in got] == [
        ("search", None, None, 1, 2, 2), ("search", None, None, 2, 0, 0),
        ("commits", "o", "r2", 1, 2, 2), ("commits", "o", "r2", 2, 0, 0), ("issues", "o", "r2", 1, 0, 0),
        ("commits", "o", "r1", 1, 2, 1), ("commits", "o", "r1", 2, 0, 0), ("issues", "o", "r1", 1, 0, 0),
    ]
