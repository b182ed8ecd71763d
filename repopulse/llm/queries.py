"""Corpus queries by name: each takes ``(spark, folder)`` and returns its result.

``folder`` holds the Parquet tables ``documents`` (doc_id, text, lang,
source, n_chars), ``pages`` (page_id, url, html), ``benchmark`` (item_id,
text) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm import decontamination, divergence, line_templates, mixing, phrases, quality_rules, simhash, surrogates, token_archive, toxicity, url_filter
from repopulse.session import new_work_dir
from repopulse.sources.tables import read_table


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and the keep-or-reject verdict of every document."""
    return quality_rules.quality_verdicts(read_table(spark, folder, "documents"))


#: Weights that the sources take in turn, by name.
SOURCE_WEIGHTS = (5, 2, 1)
#: Words in a shingle and bits that fingerprints of near duplicates may differ in.
SHINGLE_WORDS, FINGERPRINT_RADIUS = 3, 3
#: Hosts and paths that are judged by hand; everything else is left to the model.
URL_RULES = [
    url_filter.UrlRule("org/", "allow"),
    url_filter.UrlRule("example.org/es/", "block"),
    url_filter.UrlRule("example.org/en/1", "block"),
    url_filter.UrlRule("com/fr/", "allow"),
    url_filter.UrlRule("com/de/", "block"),
]
#: The tokenizer file below TOKENIZER_DIR, and the token that ends a document.
TOKENIZER, END_ID = "word_bpe_49k.json", 1


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix to target weights takes."""
    return mixing.mix_amounts(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return simhash.group_digest(read_table(spark, folder, "documents"), SHINGLE_WORDS, FINGERPRINT_RADIUS)


def tokenizer_definition(folder: str | None = None) -> str:
    """The tokenizer's JSON text, from ``folder`` or the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER).read_text(encoding="utf-8")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list where each one starts, its length and its checksum."""
    path = new_work_dir(spark, "tokens")
    return token_archive.token_digest(read_table(spark, folder, "documents"), path, tokenizer_definition(), END_ID)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the model trained on what the rules decide."""
    return url_filter.judge_beyond_rules(read_table(spark, folder, "pages"), URL_RULES)


def without_templates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the item and the share of its words they have in common."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decontamination.benchmark_leaks(docs, read_table(spark, folder, "benchmark"))


def without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by surrogates.

    The key comes from SURROGATE_KEY; who holds it can tell which surrogate an entity got.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(docs, os.environ.get("SURROGATE_KEY", "repopulse"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ from each other, and the terms each overuses."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words come together most above chance."""
    return phrases.collocations(read_table(spark, folder, "documents"))


#: One document in this many is kept from the toxicity model, to measure it by.
HELD_OUT = 5


def toxicity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, and whether it was kept from the model."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    scores = toxicity.toxicity_scores(read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
