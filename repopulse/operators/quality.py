"""Declarative data-quality checks and source freshness.

A check returns its violations; it passes when there are none.  The report
evaluates all declared checks with one shuffle per kind: the key columns of
all checked models are projected into one ``(model, column_name, value)``
stream and counted once, which yields both the repeated values (unique) and
the null rows (not_null) of every model.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.functions import columns as C
from repopulse.plans.marts import Models

# (model, column) pairs declared unique and not null.
KEY_CHECKS = (
    ("stg_repos", "repo_id"),
    ("stg_commits", "sha"),
    ("stg_issues", "issue_id"),
    ("dim_repositories", "repo_id"),
    ("fact_commits", "sha"),
    ("fact_issues", "issue_id"),
)
# Values accepted in stg_issues.state.
ACCEPTED_STATES = ("open", "closed")
# (child model, column, parent model, parent column) pairs declared as relationships.
RELATIONSHIPS = (
    ("fact_commits", "repo_id", "dim_repositories", "repo_id"),
    ("fact_commits", "date_key", "dim_dates", "date_key"),
    ("fact_issues", "repo_id", "dim_repositories", "repo_id"),
    ("fact_issues", "date_key", "dim_dates", "date_key"),
)
# Freshness limits of the raw tables, in days.
WARN_AFTER_DAYS = 1
ERROR_AFTER_DAYS = 3
DEFAULT_AS_OF = dt.datetime(2026, 1, 3, 6, 0, 0, tzinfo=dt.timezone.utc)


class QualityCheckFailed(RuntimeError):
    """Raised after the report is written when any declared check failed."""

    def __init__(self, message: str, report: DataFrame | None = None, result: DataFrame | None = None):
        super().__init__(message)
        self.report = report
        self.result = result


def _key_values(models: Models, checks: Sequence[tuple[str, str]]) -> DataFrame:
    parts = [
        models.get(m).select(F.lit(m).alias("model"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for m, c in checks
    ]
    return reduce(DataFrame.unionByName, parts)


def key_value_counts(models: Models, checks: Sequence[tuple[str, str]] = KEY_CHECKS) -> DataFrame:
    """Occurrences of every key value (null included) of every checked model, in one shuffle."""
    return _key_values(models, checks).groupBy("model", "column_name", "value").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def check_unique(models: Models, checks: Sequence[tuple[str, str]] = KEY_CHECKS) -> DataFrame:
    """Every non-null value occurring more than once, per checked column."""
    return key_value_counts(models, checks).where(
        F.col("value").isNotNull() & (F.col("occurrences") > 1)
    )


def _per_check(counts: DataFrame, checks: Sequence[tuple[str, str]]) -> DataFrame:
    """Unique and not-null failures per check; checks without rows still appear."""
    per = counts.groupBy("model", "column_name").agg(
        F.count_if(F.col("value").isNotNull() & (F.col("occurrences") > 1)).alias("unique_failures"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("occurrences"))), F.lit(0)).cast("long").alias("null_failures"),
    )
    spark = counts.sparkSession
    declared = spark.createDataFrame([(m, c) for m, c in checks], "model string, column_name string")
    return declared.join(per, ["model", "column_name"], "left").na.fill(0, ["unique_failures", "null_failures"])


def check_not_null(models: Models, checks: Sequence[tuple[str, str]] = KEY_CHECKS) -> DataFrame:
    """Null rows per checked column, one row per check (a count per model, no shuffle of keys)."""
    parts = [
        models.get(m).agg(F.count_if(F.col(c).isNull()).alias("failures")).select(
            F.lit(m).alias("model"), F.lit(c).alias("column_name"), "failures"
        )
        for m, c in checks
    ]
    return reduce(DataFrame.unionByName, parts)


def check_accepted_values(stg_issues: DataFrame, accepted: Sequence[str] = ACCEPTED_STATES) -> DataFrame:
    """Each non-null state outside the accepted list, with its row count."""
    return (
        stg_issues.where(F.col("state").isNotNull() & ~F.col("state").isin(*accepted))
        .groupBy(F.col("state").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def _missing_parent_count(models: Models, child: str, column: str, parent: str, parent_column: str) -> Column:
    """Child rows whose key has no parent; keys are counted per value before the anti join."""
    keys = (
        models.get(child).select(F.col(column).alias("_k")).where(F.col("_k").isNotNull())
        .groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
    )
    parents = models.get(parent).select(F.col(parent_column).alias("_k")).distinct()
    if parent == "dim_dates":
        parents = F.broadcast(parents)  # one row per observed calendar day
    return keys.join(parents, "_k", "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long")).scalar()


def check_relationships(models: Models, relationships=RELATIONSHIPS) -> DataFrame:
    """Child rows whose non-null key has no parent, one row per declared relationship."""
    spark = models.raw_repos.sparkSession
    rows = None
    for child, column, parent, parent_column in relationships:
        one = spark.range(1).select(
            F.lit(child).alias("model"),
            F.lit(column).alias("column_name"),
            F.lit(f"{parent}.{parent_column}").alias("parent"),
            _missing_parent_count(models, child, column, parent, parent_column).alias("failures"),
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows


def source_freshness(
    raw: dict[str, DataFrame],
    as_of: dt.datetime = DEFAULT_AS_OF,
    loaded_at: str = "fetched_at",
    warn_days: float = WARN_AFTER_DAYS,
    error_days: float = ERROR_AFTER_DAYS,
) -> DataFrame:
    """Age of the newest load time of each table against the warn and error limits.

    An empty table, or one without any load time, is an error with a null age.
    Freshness is reported only; it never fails a job.
    """
    as_of_col = F.lit(as_of).cast("timestamp")
    parts = [
        df.agg(F.max(loaded_at).alias("max_loaded_at")).select(F.lit(name).alias("table_name"), "max_loaded_at")
        for name, df in raw.items()
    ]
    latest = reduce(DataFrame.unionByName, parts)
    age = C.seconds_between(F.col("max_loaded_at"), as_of_col)
    return latest.select(
        "table_name",
        "max_loaded_at",
        age.alias("age_seconds"),
        C.freshness_status(age, warn_days, error_days).alias("status"),
    )


def quality_report(models: Models) -> DataFrame:
    """All 17 declared checks with their failure counts and a pass/fail status."""
    spark = models.raw_repos.sparkSession
    keys = _per_check(key_value_counts(models), KEY_CHECKS)
    unique = keys.select("model", "column_name", F.lit("unique").alias("check_name"), F.col("unique_failures").alias("failures"))
    not_null = keys.select("model", "column_name", F.lit("not_null").alias("check_name"), F.col("null_failures").alias("failures"))
    accepted = spark.range(1).select(
        F.lit("stg_issues").alias("model"),
        F.lit("state").alias("column_name"),
        F.lit("accepted_values").alias("check_name"),
        check_accepted_values(models.stg_issues).agg(F.count(F.lit(1))).scalar().alias("failures"),
    )
    rel = check_relationships(models).select(
        "model", "column_name", F.lit("relationships").alias("check_name"), "failures"
    )
    report = unique.unionByName(not_null).unionByName(accepted).unionByName(rel)
    return report.withColumn("failures", F.col("failures").cast("long")).withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )


@dataclass
class ModelChecks:
    """The declared checks that belong to one model."""

    model: str
    keys: tuple[str, ...]
    accepted: bool
    relationships: tuple[tuple[str, str, str, str], ...]


def checks_of(model: str) -> ModelChecks:
    return ModelChecks(
        model=model,
        keys=tuple(c for m, c in KEY_CHECKS if m == model),
        accepted=model == "stg_issues",
        relationships=tuple(r for r in RELATIONSHIPS if r[0] == model),
    )


def raise_on_failures(report_rows: Sequence, report: DataFrame | None = None, result: DataFrame | None = None) -> None:
    failed = [f"{r['model']}.{r['column_name']} {r['check_name']} ({r['failures']})" for r in report_rows if r["status"] == "fail"]
    if failed:
        raise QualityCheckFailed("failed checks: " + ", ".join(failed), report=report, result=result)


def skipped_checks(model: str) -> list[tuple[str, str, str, None, str]]:
    """The declared checks of a model that was not written, in the layout of :func:`quality_report`."""
    own = checks_of(model)
    names = [(c, check) for c in own.keys for check in ("unique", "not_null")]
    names += [("state", "accepted_values")] * own.accepted + [(r[1], "relationships") for r in own.relationships]
    return [(model, column, check, None, "skipped") for column, check in names]


def model_report(models: Models, model: str) -> DataFrame:
    """The declared checks of one model, in the layout of :func:`quality_report`.

    Returns None when the model declares no checks.
    """
    spark = models.raw_repos.sparkSession
    own = checks_of(model)
    parts = []
    for column in own.keys:
        repeated = F.count_if(F.col("value").isNotNull() & (F.col("occurrences") > 1))
        null = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("occurrences"))), F.lit(0))
        both = key_value_counts(models, [(model, column)]).agg(
            F.array(
                F.struct(F.lit("unique").alias("check_name"), repeated.alias("failures")),
                F.struct(F.lit("not_null").alias("check_name"), null.alias("failures")),
            ).alias("both")
        )
        parts.append(both.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.inline("both")))
    if own.accepted:
        parts.append(
            spark.range(1).select(
                F.lit(model).alias("model"),
                F.lit("state").alias("column_name"),
                F.lit("accepted_values").alias("check_name"),
                check_accepted_values(models.get(model)).agg(F.count(F.lit(1))).scalar().alias("failures"),
            )
        )
    if own.relationships:
        parts.append(
            check_relationships(models, own.relationships).select(
                "model", "column_name", F.lit("relationships").alias("check_name"), "failures"
            )
        )
    if not parts:
        return None
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("failures", F.col("failures").cast("long")).withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )
