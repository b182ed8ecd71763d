"""Loading jobs: merge fetched rows into the raw tables, create and migrate them.

Merged tables are always written to a new location and read back, so a
reader of the old tables is never disturbed, and a failed job leaves the
stored tables as they were.  Key validation happens before any write.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators import merge
from repopulse.sources import files
from repopulse.sources.tables import RAW_LAYOUTS, table_path

DEFAULT_MIGRATED_AT = dt.datetime(2026, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class Entity:
    """How one fetch table merges into its raw table."""

    name: str
    raw: str
    fetches: str
    key: str
    mutable: tuple[str, ...]

    @property
    def layout(self) -> list[str]:
        return [f.name for f in RAW_LAYOUTS[self.raw].fields]

    @property
    def insert_only(self) -> bool:
        return not self.mutable


# Mutable columns per entity; all other columns are frozen at first sight.
REPOS = Entity("repos", "raw_repos", "repo_fetches", "id", ("stars", "forks", "fetched_at"))
COMMITS = Entity("commits", "raw_commits", "commit_fetches", "sha", ())
ISSUES = Entity("issues", "raw_issues", "issue_fetches", "id", ("state", "closed_at"))
ENTITIES = (REPOS, COMMITS, ISSUES)


def merged(entity: Entity, stored: DataFrame, batch: DataFrame, order=merge.DEFAULT_ORDER) -> DataFrame:
    """The merged table of one entity (not validated; see :func:`merge_and_write`)."""
    if entity.insert_only:
        return merge.insert_if_absent(stored, batch, entity.key, entity.layout, order)
    return merge.upsert(stored, batch, entity.key, entity.mutable, entity.layout, order)


def merge_and_write(spark: SparkSession, entity: Entity, stored: DataFrame, batch: DataFrame, out_path: str, order=merge.DEFAULT_ORDER) -> DataFrame:
    """Validate the batch, write the merged table to ``out_path`` and read it back."""
    merge.validate_keys(batch, entity.key, entity.fetches)
    # sorted by key inside each file, so row-group statistics let key lookups skip data
    return write_and_read(spark, merged(entity, stored, batch, order).sortWithinPartitions(entity.key), out_path)


def load_raw(spark: SparkSession, stored: dict[str, DataFrame], batches: dict[str, DataFrame], out_folder: str) -> DataFrame:
    """Merge each whole fetch table into its raw table; one summary row per entity.

    ``submitted`` counts batch rows (repeats included), ``inserted`` the
    distinct batch keys the stored table lacked, ``table_rows`` the rows of
    the merged table.  Entities whose batch holds a null key are left
    unchanged; the job then fails after the valid entities are written.
    """
    rows = []
    rejected = []
    for e in ENTITIES:
        target, batch = stored[e.raw], batches[e.fetches]
        try:
            written = merge_and_write(spark, e, target, batch, table_path(out_folder, e.raw))
        except merge.BatchRejected as exc:
            rejected.append(str(exc))
            continue
        rows.append(
            written.agg(F.count(F.lit(1)).alias("table_rows")).select(
                F.lit(e.name).alias("entity"),
                batch.agg(F.count(F.lit(1))).scalar().alias("submitted"),
                merge.inserted_keys(target, batch, e.key).agg(F.count(F.lit(1))).scalar().alias("inserted"),
                "table_rows",
            )
        )
    if rejected:
        raise merge.BatchRejected("; ".join(rejected))
    return reduce(DataFrame.unionByName, rows)


def contradiction(state: str = "state", closed_at: str = "closed_at") -> F.Column:
    """Why an issue sighting cannot be trusted: an undeclared state, or one that its close time contradicts; else null."""
    text, closed = F.col(state), F.col(closed_at).isNotNull()
    return F.when(~text.isin("open", "closed"), F.lit("bad_state")).when((text == "closed") != closed, F.lit("state_mismatch"))


def audited_issue_load(spark: SparkSession, raw_issues: DataFrame, issue_fetches: DataFrame, out_folder: str) -> DataFrame:
    """Merge the issue sightings that are consistent, and write those held back apart, with the reason.

    The merged table goes to ``<out_folder>/raw_issues.parquet``, and the rows
    held back to ``<out_folder>/held_back``, which is returned.
    """
    merge.validate_keys(issue_fetches, ISSUES.key, ISSUES.fetches)
    judged = issue_fetches.withColumn("reason", contradiction())
    held_back = judged.where(F.col("reason").isNotNull()).dropDuplicates(["run_id", "batch_pos"])
    held = write_and_read(spark, held_back.select("run_id", "batch_pos", "id", "state", "closed_at", "reason"), f"{out_folder}/held_back")
    merge_and_write(spark, ISSUES, raw_issues, judged.where(F.col("reason").isNull()).drop("reason"), table_path(out_folder, "raw_issues"))
    return held


def create_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the raw tables that are missing; existing tables keep their rows.

    Returns the layout of each table after the call with its row count.
    """
    described = []
    for name, layout in RAW_LAYOUTS.items():
        path = table_path(folder, name)
        if not files.exists(spark, path):
            spark.createDataFrame([], layout).write.mode("errorifexists").parquet(path)
        table = spark.read.parquet(path)
        count = table.agg(F.count(F.lit(1))).scalar()
        fields = spark.createDataFrame(
            [(name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(table.schema.fields)],
            "table_name string, position int, column_name string, data_type string",
        )
        described.append(fields.select("*", count.alias("row_count")))
    return reduce(DataFrame.unionByName, described)


def evolve_layout(df: DataFrame, raw: str, defaults: dict[str, F.Column]) -> DataFrame:
    """Add missing columns of a raw layout with their defaults; existing values stay."""
    layout = RAW_LAYOUTS[raw]
    missing = {c: v for c, v in defaults.items() if c not in df.columns}
    out = df.withColumns(missing) if missing else df
    return out.select(*[F.col(f.name).cast(f.dataType) for f in layout.fields])


def evolve_commits_layout(legacy_commits: DataFrame, migrated_at: dt.datetime = DEFAULT_MIGRATED_AT) -> DataFrame:
    """Commits of the older layout with the load-time column added."""
    return evolve_layout(legacy_commits, "raw_commits", {"fetched_at": F.lit(migrated_at).cast("timestamp")})


def evolve_issues_layout(legacy_issues: DataFrame, migrated_at: dt.datetime = DEFAULT_MIGRATED_AT) -> DataFrame:
    """Issues of the older layout with the close-time and load-time columns added."""
    return evolve_layout(
        legacy_issues,
        "raw_issues",
        {"closed_at": F.lit(None).cast("timestamp"), "fetched_at": F.lit(migrated_at).cast("timestamp")},
    )


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
