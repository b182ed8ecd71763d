import json

import pytest
from pyspark.sql import functions as F

from repopulse.plans import loading, replay
from repopulse.sources import inventory
from repopulse.sources.tables import Tables, table_path


@pytest.fixture(scope="module")
def tables(spark, odd):
    t = Tables(spark, odd)
    return {e.raw: t.read(e.raw) for e in loading.ENTITIES}, {e.fetches: t.read(e.fetches) for e in loading.ENTITIES}, t.load_runs


def plain_differences(old, new):
    rows = [{r[e.key]: r for r in df.select(e.layout).collect()} for e, df in (old, new)]
    return {str(k): ("inserted" if k not in rows[0] else "updated") for k, r in rows[1].items() if rows[0].get(k) != r}


def test_backfill_lists_what_failed_runs_add(spark, tables, workdir):
    stored, fetches, load_runs = tables
    runs = replay.failed_runs(load_runs)
    assert runs
    result = replay.backfill(spark, stored, fetches, runs, workdir).collect()
    for e in loading.ENTITIES:
        before = loading.merged(e, stored[e.raw], fetches[e.fetches].where(~F.col("run_id").isin(runs)))
        after = spark.read.parquet(table_path(workdir, e.raw))
        got = {r["record_key"]: r["change"] for r in result if r["entity"] == e.name}
        assert got == plain_differences((e, before), (e, after))
    assert replay.backfill(spark, stored, fetches, [], f"{workdir}/none").isEmpty()


def test_restore_limits(spark, tables, workdir):
    stored, fetches, _ = tables
    assert replay.restore(spark, stored, fetches, 999_999_999_999, f"{workdir}/all").isEmpty()
    replay.restore(spark, stored, fetches, 0, f"{workdir}/none")
    issues = spark.read.parquet(table_path(f"{workdir}/none", "raw_issues"))
    assert issues.exceptAll(stored["raw_issues"]).isEmpty() and issues.count() == stored["raw_issues"].count()


def test_field_inventory_walks_any_shape(spark):
    # made-up bodies: repeated names, deep nesting, long numbers, and text that is not JSON
    bodies = [
        (1, "commits", 5, "ok", '[{"sha": "a", "sha": {"b": [1, 2.5, null]}}]'),
        (2, "commits", 7, "ok", '[{"sha": "c", "x.y": true}, ' + "9" * 5000 + "]"),
        (3, "commits", 1, "ok", "[NaN]"), (4, "commits", 1, "ok", "[1]]"), (5, "commits", 1, "ok", "[" * 100_000), (6, "commits", 1, "not_found", "[]"),
    ]
    resolved = spark.createDataFrame(bodies, "request_id long, endpoint string, run_id long, outcome string, body string")
    got = {(r["path"], r["json_type"]): tuple(r[3:]) for r in inventory.field_inventory(resolved).collect()}
    assert got == {
        ("$", "array"): (2, 2, 5, 7, False), ("$[]", "object"): (2, 2, 5, 7, False), ("$[]", "number"): (1, 1, 7, 7, False),
        ("$[].sha", "object"): (1, 1, 5, 5, True), ("$[].sha", "string"): (1, 1, 7, 7, True), ("$[].x.y", "boolean"): (1, 1, 7, 7, False),
        ("$[].sha.b", "array"): (1, 1, 5, 5, False), ("$[].sha.b[]", "number"): (2, 1, 5, 5, False), ("$[].sha.b[]", "null"): (1, 1, 5, 5, False),
    }
