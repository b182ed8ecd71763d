"""End-to-end jobs: rebuild the models, and run the daily load over landed runs.

Both jobs write every output below one folder they are given and fail only
after their counts and reports are written, so an operator can always see
what failed.  Checks and freshness follow the declared rules: a failed
check fails the job, a stale source is reported and never fails it.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators import merge, quality
from repopulse.plans import loading
from repopulse.plans.marts import STAGING_MODELS, Models
from repopulse.session import side_by_side
from repopulse.sources import api, files
from repopulse.sources.tables import table_path

# Models each model is built from; a model is not written when one of them failed a check.
UPSTREAM = {
    "stg_repos": (),
    "stg_commits": (),
    "stg_issues": (),
    "dim_repositories": ("stg_repos",),
    "dim_dates": ("stg_commits", "stg_issues"),
    "fact_commits": ("stg_commits", "dim_repositories", "dim_dates"),
    "fact_issues": ("stg_issues", "dim_repositories", "dim_dates"),
}
# Models that do not need each other are built at the same time.
LEVELS = (STAGING_MODELS, ("dim_repositories", "dim_dates"), ("fact_commits", "fact_issues"))
REPORT_SCHEMA = "model string, column_name string, check_name string, failures bigint, status string"
# Freshness of the daily load is judged one hour after the last run started.
FRESHNESS_DELAY = dt.timedelta(hours=1)


# Fact marts and the key that tells their rows apart.
FACT_MARTS = {"fact_commits": "sha", "fact_issues": "issue_id"}
# Folder-level partition column of the fact marts: the first day of the event's month.
PARTITION_COLUMN = "date_month"


def write_mart(df: DataFrame, name: str, path: str) -> None:
    """Replace one mart.  Facts are partitioned by event month and sorted by name within files.

    Month partitions let date-bounded readers skip whole folders (daily ones
    would be tiny); range partitioning on (month, name, key) spreads a busy
    month, and a busy repository's month too, over many tasks and leaves files
    sorted, so Parquet row-group statistics also skip on repository name.
    """
    if name not in FACT_MARTS:
        df.write.mode("overwrite").parquet(path)
        return
    month = F.trunc(F.col("date_day"), "month")
    (
        df.withColumn(PARTITION_COLUMN, month)
        .repartitionByRange(PARTITION_COLUMN, "repo_name", FACT_MARTS[name])
        .sortWithinPartitions(PARTITION_COLUMN, "repo_name")
        .write.mode("overwrite")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def build_marts(spark: SparkSession, raw_repos: DataFrame, raw_commits: DataFrame, raw_issues: DataFrame, out_folder: str, fail: bool = True) -> DataFrame:
    """Publish the staging views, write the marts and check every model after building it.

    Returns one row per model with its row count.  Marts downstream of a
    model that failed a check are not written (their checks are reported as
    skipped).  The report is written to ``<out_folder>/quality_report``;
    with ``fail`` the job then raises :class:`QualityCheckFailed`.
    """
    models = Models(raw_repos, raw_commits, raw_issues)
    outcome: dict[str, str] = {}
    reports: list[tuple] = []
    counts: list[tuple[str, int]] = []

    def build(name: str) -> tuple[int, list[tuple]]:
        """Publish or write one model and check it: its row count and its report."""
        df = models.get(name)
        if any(outcome[u] != "pass" for u in UPSTREAM[name]):
            return df.count(), quality.skipped_checks(name)
        if name in STAGING_MODELS:
            df.createOrReplaceTempView(name)
        else:
            path = f"{out_folder}/{name}"
            write_mart(df, name, path)
            models.__dict__[name] = spark.read.schema(df.schema).parquet(path).select(*df.columns)
        report = quality.model_report(models, name)
        return models.get(name).count(), [tuple(r) for r in report.collect()] if report is not None else []

    for level in LEVELS:
        for name, (rows, report) in zip(level, side_by_side(spark, build, level)):
            counts.append((name, rows))
            reports += report
            statuses = {r[-1] for r in report}
            blocked = any(outcome[u] != "pass" for u in UPSTREAM[name])
            outcome[name] = "skipped" if blocked else "fail" if "fail" in statuses else "pass"
    written = {
        "quality_report": spark.createDataFrame(reports, REPORT_SCHEMA),
        "model_counts": spark.createDataFrame(counts, "model string, row_count bigint"),
    }
    # a row for each check or model, so one small file each
    side_by_side(spark, lambda name: written[name].coalesce(1).write.mode("overwrite").parquet(f"{out_folder}/{name}"), written)
    result = spark.read.schema(written["model_counts"].schema).parquet(f"{out_folder}/model_counts")
    if fail and any(v == "fail" for v in outcome.values()):
        failed = [m for m, v in outcome.items() if v == "fail"]
        raise quality.QualityCheckFailed(
            "models failing their checks: " + ", ".join(failed),
            report=spark.read.parquet(f"{out_folder}/quality_report"),
            result=result,
        )
    return result


# --- daily load ------------------------------------------------------------------------

MANIFEST = "_applied_runs.json"
COUNTS_SCHEMA = "run_id bigint, repos bigint, commits bigint, issues bigint"


def _read_manifest(spark: SparkSession, state: str) -> dict:
    text = files.read_text(spark, f"{state}/{MANIFEST}")
    return json.loads(text) if text else {"runs": [], "version": None, "counts": [], "models_due": False}


def _batches(resolved: DataFrame, load_runs: DataFrame) -> dict[str, DataFrame]:
    """Rows each run submits to the merges, ordered by (run, request, position)."""
    return {
        "repo_fetches": api.extract_repos(resolved, load_runs),
        "commit_fetches": api.extract_commits(resolved, load_runs),
        "issue_fetches": api.extract_issues(resolved),
    }


def daily_load_run(
    spark: SparkSession,
    load_runs: DataFrame,
    api_responses: DataFrame,
    stored: dict[str, DataFrame],
    out_folder: str,
    fail: bool = True,
) -> DataFrame:
    """Apply every landed run, oldest first, to the raw tables, then rebuild and check the models.

    State lives in ``<out_folder>/state``: every attempt writes its merged
    raw tables and run counts to a folder of its own, and then the manifest
    that names the runs applied and the folders that hold.  A restarted job
    reads the manifest and applies only runs it lacks, so no run is applied
    twice, and what a stopped attempt left behind is never read.  Responses
    of pending runs are resolved once, and their rows extracted once.

    The models are rebuilt if a run applied since their last build asks for
    it (``run_models``).  Pending runs are merged in one pass ordered by
    (run_id, request_id, position): merges keep frozen columns from the
    first row and mutable ones from the last, so applying the runs one
    after another gives the same tables as applying them together.

    Returns one row per processed run with the rows submitted to each merge.
    """
    state = f"{out_folder}/state"
    manifest = _read_manifest(spark, state)
    done = set(manifest["runs"])
    # one value per landed run: bounded by the calendar, not by the data volume
    landed = [r["run_id"] for r in api_responses.select("run_id").distinct().orderBy("run_id").collect()]
    pending = [r for r in landed if r not in done]
    if manifest["version"]:
        current = {e.raw: spark.read.parquet(table_path(f"{state}/{manifest['version']}", e.raw)) for e in loading.ENTITIES}
    else:
        current = dict(stored)
    rejected = None
    if pending:
        attempt = f"v{max(pending)}-{uuid.uuid4().hex[:8]}"
        work = f"{out_folder}/work/{attempt}"
        pending_df = spark.createDataFrame([(r,) for r in pending], "run_id bigint")
        api.resolve_attempts(api_responses.join(F.broadcast(pending_df), "run_id", "left_semi")).write.parquet(f"{work}/resolved")
        resolved = spark.read.parquet(f"{work}/resolved")
        batches = {}
        for name, rows in _batches(resolved, load_runs).items():
            rows.write.parquet(f"{work}/{name}")
            batches[name] = spark.read.parquet(f"{work}/{name}")
        # runs are applied in order: a run holding a null key is rejected, and so are the runs after it
        bad = _first_run_with_null_key(batches)
        if bad is not None:
            rejected = merge.BatchRejected(f"run {bad} holds a null key; it and later runs are not applied")
            pending = [r for r in pending if r < bad]
            batches = {name: rows.where(F.col("run_id") < bad) for name, rows in batches.items()}
    if pending:
        pending_df = spark.createDataFrame([(r,) for r in pending], "run_id bigint")
        quarantine = api.quarantine_bad_responses(resolved.where(F.col("run_id") <= max(pending)))
        quarantine.write.parquet(f"{out_folder}/quarantine/{attempt}")
        per_run = pending_df
        for e in loading.ENTITIES:
            batch = batches[e.fetches]
            current[e.raw] = loading.merge_and_write(
                spark, e, current[e.raw], batch, table_path(f"{state}/{attempt}", e.raw),
                order=("run_id", "request_id", "position"),
            )
            submitted = batch.groupBy("run_id").agg(F.count(F.lit(1)).alias(e.name))
            per_run = per_run.join(submitted, "run_id", "left")
        per_run.na.fill(0).select("run_id", "repos", "commits", "issues").write.parquet(f"{out_folder}/run_counts/{attempt}")
        asked = load_runs.join(pending_df, "run_id", "left_semi").where("run_models").limit(1).count() > 0
        manifest = {
            "runs": sorted(done | set(pending)),
            "version": attempt,
            "counts": [*manifest["counts"], attempt],
            "models_due": manifest["models_due"] or asked,
        }
        files.write_text(spark, f"{state}/{MANIFEST}", json.dumps(manifest))
    counts = (
        spark.read.schema(COUNTS_SCHEMA).parquet(*(f"{out_folder}/run_counts/{c}" for c in manifest["counts"]))
        if manifest["counts"]
        else spark.createDataFrame([], COUNTS_SCHEMA)
    )
    counts = counts.orderBy("run_id")
    last = max(landed) if landed else None
    if last is not None:
        started = load_runs.where(F.col("run_id") == last).select("started_at").first()
        if started is None:
            # a run missing from load_runs: its last request stands in for its start
            started = api_responses.where(F.col("run_id") == last).agg(F.max("requested_at").alias("started_at")).first()
        as_of = started["started_at"] + FRESHNESS_DELAY
        quality.source_freshness(current, as_of=as_of).write.mode("overwrite").parquet(f"{out_folder}/freshness")
    if rejected is not None:
        raise rejected
    if not manifest["models_due"]:
        return counts
    try:
        build_marts(spark, current["raw_repos"], current["raw_commits"], current["raw_issues"], f"{out_folder}/marts", fail=fail)
    except quality.QualityCheckFailed as exc:
        raise quality.QualityCheckFailed(str(exc), report=exc.report, result=counts) from exc
    files.write_text(spark, f"{state}/{MANIFEST}", json.dumps(manifest | {"models_due": False}))
    return counts


def _first_run_with_null_key(batches: dict[str, DataFrame]) -> int | None:
    keys = {"repo_fetches": "id", "commit_fetches": "sha", "issue_fetches": "id"}
    firsts = [b.where(F.col(keys[t]).isNull()).agg(F.min("run_id").alias("r")) for t, b in batches.items()]
    found = [row["r"] for row in reduce(DataFrame.unionByName, firsts).collect() if row["r"] is not None]
    return min(found) if found else None


# --- live load: search, plan, fetch, land, then the daily load --------------------------


def land_run(spark: SparkSession, run: dict, transport_factory, landing: str, partitions: int = 8, sleep=None, clock=None) -> tuple[DataFrame, DataFrame]:
    """Fetch one run from the API and land its responses; returns the run's row and the responses.

    ``run`` holds the load-run row (``run_id``, ``started_at``, ``language``,
    ``num_repos``, ``max_commit_pages`` and the other ``load_runs`` columns).
    Responses are landed under ``<landing>/run_id=<id>`` before they are used,
    so a recomputed stage never fetches twice into the same result.
    """
    from repopulse.sources import fetch

    kwargs = {k: v for k, v in {"sleep": sleep, "clock": clock}.items() if v is not None}
    runs = spark.createDataFrame([run], LOAD_RUNS_SCHEMA)
    search = runs.select(
        "run_id", F.lit(0).alias("seq"), F.lit("search").alias("endpoint"), F.lit(None).cast("string").alias("owner"),
        F.lit(None).cast("string").alias("repo"), "language", "num_repos", F.lit(None).cast("int").alias("max_pages"),
    )
    search_path = f"{landing}/run_id={run['run_id']}/search"
    fetch.fetch_pages(search, transport_factory, 1, **kwargs).write.mode("overwrite").parquet(search_path)
    landed_search = spark.read.parquet(search_path)
    repos = api.extract_repos(api.resolve_attempts(landed_search), runs)
    # the commits and then the issues of each repository, in the order of the search
    place = F.min(2 * F.col("seq") + (F.col("endpoint") == "issues").cast("int")).alias("seq")
    groups = api.plan_requests(repos, runs).groupBy("run_id", "endpoint", "owner", "repo").agg(place)
    requests = groups.join(runs.select("run_id", F.col("max_commit_pages").alias("max_pages")), "run_id").select(
        "run_id", "seq", "endpoint", "owner", "repo", F.lit(None).cast("string").alias("language"),
        F.lit(None).cast("int").alias("num_repos"), "max_pages",
    )
    pages_path = f"{landing}/run_id={run['run_id']}/pages"
    fetch.fetch_pages(requests, transport_factory, partitions, **kwargs).write.mode("overwrite").parquet(pages_path)
    return runs, spark.read.parquet(search_path).unionByName(spark.read.parquet(pages_path))


def live_load(spark: SparkSession, run: dict, transport_factory, stored: dict[str, DataFrame], landing: str, out_folder: str, **fetching) -> DataFrame:
    """Fetch and land one run (see :func:`land_run`) and apply it with :func:`daily_load_run`."""
    runs, responses = land_run(spark, run, transport_factory, landing, **fetching)
    return daily_load_run(spark, runs, responses, stored, out_folder)


LOAD_RUNS_SCHEMA = (
    "run_id bigint, started_at timestamp, finished_at timestamp, status string, trigger string, "
    "language string, num_repos int, max_commit_pages int, run_models boolean"
)
