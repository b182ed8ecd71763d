import math
from collections import defaultdict

import numpy as np
import pytest

from repopulse import queries as Q
from repopulse.operators import graph
from tests.oracle import duck


def exact(folder, sql):
    return duck(folder).execute(sql).fetchall()


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_distinct_authors_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r[0]: r[1] for r in Q.approx_distinct_authors(spark, folder).collect()}
    want = dict(exact(folder, "SELECT repo_name, count(DISTINCT author_name) FROM commit_fetches GROUP BY 1"))
    assert set(got) == set(want)
    close = [abs(got[k] - w) <= max(1, 0.05 * w) for k, w in want.items()]
    assert sum(close) >= 0.95 * len(close)
    assert all(abs(got[k] - w) <= max(2, 0.15 * w) for k, w in want.items())


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_close_time_quantiles_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = exact(
        folder,
        "SELECT repo_name, list((epoch_us(closed_at) - epoch_us(created_at)) / 86400e6) FROM raw_issues "
        "WHERE closed_at IS NOT NULL AND created_at IS NOT NULL GROUP BY 1",
    )
    values = {k: sorted(v) for k, v in rows}
    got = Q.approx_close_time_quantiles(spark, folder).collect()
    assert {r["repo_name"] for r in got} == set(values)
    for r in got:
        v = values[r["repo_name"]]
        n = len(v)
        assert r["closed_count"] == n
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ans = r[name]
            at_most = sum(1 for x in v if x <= ans)
            below = sum(1 for x in v if x < ans)
            assert at_most >= p * n - 0.01 * n - 1 and below <= p * n + 0.01 * n + 1


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_heavy_authors_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = exact(folder, "SELECT author_name, count(*) FROM (SELECT DISTINCT * FROM commit_fetches) GROUP BY 1")
    n = sum(c for _, c in rows)
    counts = {a: c for a, c in rows if a is not None}
    got = {r[0]: r[1] for r in Q.approx_heavy_authors(spark, folder).collect()}
    assert {a for a, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[a] >= 0.005 * n and abs(got[a] - counts[a]) <= 0.001 * n for a in got)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_distinct_commits_per_run_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    want = {r[0]: (r[1], r[2]) for r in exact(folder, "SELECT run_id, count(*), count(DISTINCT sha) FROM commit_fetches GROUP BY 1")}
    got = {r[0]: (r[1], r[2]) for r in Q.approx_distinct_commits_per_run(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(got[k][0] == want[k][0] for k in want)
    close = [abs(got[k][1] - w[1]) <= 0.02 * w[1] for k, w in want.items()]
    assert sum(close) >= 0.95 * len(close)
    assert all(abs(got[k][1] - w[1]) <= 0.1 * w[1] for k, w in want.items())


def graph_input(folder):
    rows = exact(
        folder,
        "SELECT repo_name, author_name FROM raw_commits UNION ALL SELECT repo_name, author_name FROM commit_fetches",
    )
    nodes = {r for r, _ in rows if r is not None}
    authors = defaultdict(set)
    for r, a in rows:
        if r is not None and a is not None and a != "unknown":
            authors[a].add(r)
    return sorted(nodes), authors


def brute_components(nodes, authors):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for repos in authors.values():
        repos = sorted(repos)
        for r in repos[1:]:
            a, b = find(repos[0]), find(r)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def brute_pagerank(nodes, authors, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for repos in authors.values():
        ids = [idx[r] for r in repos]
        for i in ids:
            for j in ids:
                if i != j:
                    w[i, j] += 1
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        spread = np.where(out > 0, s / np.where(out > 0, out, 1), 0.0) @ w
        new = (1 - d) / n + d * (spread + s[out == 0].sum() / n)
        if np.abs(new - s).sum() < 1e-14:
            s = new
            break
        s = new
    return dict(zip(nodes, s))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_components_match_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    nodes, authors = graph_input(folder)
    want = brute_components(nodes, authors)
    got = {r[0]: (r[1], r[2]) for r in Q.repo_author_components(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_pagerank_matches_power_iteration(spark, request, which):
    folder = request.getfixturevalue(which)
    nodes, authors = graph_input(folder)
    want = brute_pagerank(nodes, authors)
    got = Q.repo_influence_rank(spark, folder).collect()
    assert {r["repo_name"] for r in got} == set(nodes)
    assert math.isclose(sum(r["score"] for r in got), 1.0, rel_tol=1e-9)
    for r in got:
        assert abs(r["score"] - want[r["repo_name"]]) < 1e-10
    expected_order = sorted(nodes, key=lambda k: (-round(want[k], 12), k))
    assert [r["repo_name"] for r in sorted(got, key=lambda r: r["rank"])] == expected_order
    assert sorted(r["rank"] for r in got) == list(range(1, len(nodes) + 1))


def test_small_graph_with_odd_rows(spark):
    rows = [
        ("a", "ann"), ("b", "ann"), ("b", "bob"), ("c", "bob"),  # a-b-c through two authors
        ("d", "unknown"), ("e", "unknown"),  # the placeholder links nothing
        ("d", None), ("f", "cat"), ("f", "cat"), (None, "cat"),  # nulls and repeats
    ]
    df = spark.createDataFrame(rows, "repo_name string, author_name string")
    comps = {r[0]: (r[1], r[2]) for r in graph.connected_components(graph.repo_nodes(df), graph.author_repo_edges(df)).collect()}
    assert comps == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 1), "f": ("f", 1)}
    scores = {r[0]: r[1] for r in graph.weighted_pagerank(graph.repo_nodes(df), graph.author_repo_edges(df)).collect()}
    authors = {"ann": {"a", "b"}, "bob": {"b", "c"}, "cat": {"f"}}
    want = brute_pagerank(sorted(comps), authors)
    assert all(abs(scores[k] - want[k]) < 1e-10 for k in comps)


def test_long_chain_is_one_component(spark):
    # made-up graph: 1,200 repositories, each sharing an author with the next
    rows = [(f"author{i}", f"repo{i + k:04}") for i in range(1199) for k in (0, 1)]
    df = spark.createDataFrame([*rows, ("loner", "x")], "author_name string, repo_name string")
    found = graph.connected_components(graph.repo_nodes(df), graph.author_repo_edges(df)).collect()
    assert {(r["component"], r["component_size"]) for r in found} == {("repo0000", 1200), ("x", 1)}


def test_pagerank_that_does_not_settle_raises(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "y"), ("b", "z")], "author_name string, repo_name string")
    with pytest.raises(RuntimeError):
        graph.weighted_pagerank(graph.repo_nodes(df), graph.author_repo_edges(df), max_rounds=2)
