from pyspark.sql import functions as F

from repopulse import queries as Q
from repopulse.plans import loading, marts, refresh
from repopulse.sources.tables import Tables


def same(a, b):
    return a.exceptAll(b.select(*a.columns)).isEmpty() and b.select(*a.columns).exceptAll(a).isEmpty()


def merged(spark, before, batches):
    return {e.raw: loading.merged(e, before[e.raw], batches[e.fetches]) for e in loading.ENTITIES}


def counts(result):
    return {r["model"]: (r["inserted"], r["deleted"], r["updated"], r["row_count"]) for r in result.collect()}


def test_refreshed_marts_equal_a_full_rebuild(spark, odd, workdir):
    t = Tables(spark, odd)
    before = {e.raw: t.read(e.raw) for e in loading.ENTITIES}
    refresh.publish(spark, f"{workdir}/marts", before)
    sizes = {n: refresh.read_mart(spark, f"{workdir}/marts", n).count() for n in refresh.MART_KEYS}
    # two loads, one after the other
    middle = t.repo_fetches.agg(F.percentile_approx("run_id", 0.5)).first()[0]
    for step, when in enumerate((F.col("run_id") <= middle, F.col("run_id") > middle)):
        batches = {e.fetches: t.read(e.fetches).where(when) for e in loading.ENTITIES}
        after = merged(spark, before, batches)
        result = counts(refresh.refresh(spark, f"{workdir}/marts", refresh.Load(before, after, batches), f"{workdir}/work{step}"))
        rebuilt = marts.Models(**after)
        for name in refresh.MART_KEYS:
            assert same(refresh.read_mart(spark, f"{workdir}/marts", name), rebuilt.get(name)), name
            inserted, deleted, _, rows = result[name]
            assert sizes[name] + inserted - deleted == rows
            sizes[name] = rows
        before = after
    again = refresh.refresh(spark, f"{workdir}/marts", refresh.Load(before, merged(spark, before, batches), batches), f"{workdir}/again")
    assert counts(again) == {n: (0, 0, 0, rows) for n, rows in sizes.items()}


def test_facts_find_a_repository_stored_later(spark, workdir):
    def table(name, rows):
        return spark.createDataFrame(rows, loading.RAW_LAYOUTS[name])

    before = {
        "raw_repos": table("raw_repos", [(1, "known", "a", 5, 1, "python", None, "u", None)]),
        "raw_commits": table("raw_commits", [("c1", "later", "x", "m", None, None), ("c2", "known", "x", "m", None, None), ("c3", None, "x", "m", None, None)]),
        "raw_issues": table("raw_issues", []),
    }
    refresh.publish(spark, f"{workdir}/marts", before)
    new = [(2, "later", "b", 1, 1, None, "d", "u", None), (3, "later", "c", 1, 1, None, "d", "u", None), (4, "known", "d", 1, 1, None, "d", "u", None), (1, "x", "a", 9, 1, None, "d", "u", None)]
    batches = {e.fetches: before[e.raw].limit(0).select(F.lit(1).alias("run_id"), F.lit(1).alias("batch_pos"), "*") for e in loading.ENTITIES}
    batches["repo_fetches"] = table("raw_repos", new).select(F.lit(1).alias("run_id"), F.monotonically_increasing_id().alias("batch_pos"), "*")
    result = counts(refresh.refresh(spark, f"{workdir}/marts", refresh.Load(before, merged(spark, before, batches), batches), f"{workdir}/work"))
    assert result == {"dim_repositories": (3, 0, 1, 4), "dim_dates": (0, 0, 0, 1), "fact_commits": (3, 1, 0, 5), "fact_issues": (0, 0, 0, 0)}


def test_query_reports_all_marts(spark, sf001):
    assert set(counts(Q.incremental_marts(spark, sf001))) == set(refresh.MART_KEYS)
