"""Allow or block URLs by rules and, where no rule fits, by a learned model.

A rule names a host and the start of a path (``example.org/es/``) and fits
that host and its subdomains; of several that fit, the longest decides.  URLs
without a rule are judged by a logistic regression on hashed character n-grams
of host and path, trained from a small labelled URL table.

Defined results: a null URL, or one without ``://``, has an empty host and
path, no rule, and is judged by the model like any other; repeated rows are
judged alike; labels of one class only make that class the verdict, and no
labels at all allow everything; an empty table gives an empty result.  Only
the key and the URL column are read, so other columns cannot clash.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.llm.text import ascii_lower, present
from repopulse.session import cut_lineage, shared_root

FEATURES = 1 << 16
GRAM_SIZES = (3, 5)
#: Most labelled URLs of each class that the model is trained on.
TRAIN_ROWS = 10_000


class UrlRule(NamedTuple):
    """``prefix`` is a host followed by the start of a path; ``verdict`` is allow or block."""

    prefix: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        own, slash, rest = self.prefix.partition("/")
        return ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + rest)


def host_and_path(url: Column) -> tuple[Column, Column]:
    whole = present(url)
    rest = F.when(whole.contains("://"), whole.substr(F.locate("://", whole) + 3, F.length(whole))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return ascii_lower(host), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, marked by where they come from."""

    def of(mark: str, text: Column) -> Column:
        edged = F.concat(F.lit("^"), text, F.lit("$"))
        each = [
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(edged) - (n - 1), F.lit(1))),
                lambda i, n=n: F.concat(F.lit(mark), F.substring(edged, i, F.lit(n))),
            )
            for n in GRAM_SIZES
        ]
        return F.concat(*each)

    return F.concat(of("h", host), of("p", path))


def with_parts(urls: DataFrame, key: str, url: str, rules: list[UrlRule]) -> DataFrame:
    """key, host, path, and the prefix and verdict of the rule that decides, if any."""
    host, path = host_and_path(F.col(url))
    parts = urls.select(F.col(key), host.alias("host"), path.alias("path"))
    longest_first = sorted(rules, key=lambda r: (-len(r.prefix), r.prefix))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in reversed(longest_first):
        fits = r.fits(F.col("host"), F.col("path"))
        rule, verdict = F.when(fits, r.prefix).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return parts.withColumns({"rule": rule, "ruled": verdict})


def train(labelled: DataFrame, train_rows: int = TRAIN_ROWS) -> PipelineModel | float:
    """Fit the model on (host, path, label), 1 for block; a constant label if there are not two classes.

    Up to ``train_rows`` rows of each class are used, chosen by a hash, so a
    rerun trains on the same ones.
    """
    shared_root(labelled.sparkSession)
    rows = labelled.select("host", "path", F.col("label").cast("double").alias("label")).where("label is not null")
    order = (F.xxhash64("host", "path"), "host", "path")
    chosen = [rows.where(F.col("label") == c).orderBy(*order).limit(train_rows) for c in (0.0, 1.0)]
    sample = cut_lineage(chosen[0].unionByName(chosen[1]))
    classes = [r["label"] for r in sample.select("label").distinct().collect()]
    if len(classes) < 2:
        return classes[0] if classes else 0.0
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    counted = hashing.transform(sample.select("label", grams(F.col("host"), F.col("path")).alias("grams")))
    return PipelineModel([hashing, LogisticRegression(regParam=1e-3, maxIter=50).fit(counted)])


def judge_urls(urls: DataFrame, rules: list[UrlRule], model: PipelineModel | float, key: str = "page_id", url: str = "url") -> DataFrame:
    """key, host, path, the rule that decided (or null) and the verdict, allow or block."""
    parts = with_parts(urls, key, url, rules)
    if isinstance(model, float):
        judged = parts.withColumn("prediction", F.lit(model))
    else:
        judged = model.transform(parts.withColumn("grams", grams(F.col("host"), F.col("path"))))
    learned = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return judged.select(key, "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"))


def judge_beyond_rules(urls: DataFrame, rules: list[UrlRule], key: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every URL, with the URLs that the rules decide as the labelled table the model learns from."""
    ruled = with_parts(urls, key, url, rules).where("rule is not null")
    model = train(ruled.select("host", "path", (F.col("ruled") == "block").alias("label")))
    return judge_urls(urls, rules, model, key, url)
