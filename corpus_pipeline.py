"""Turn a raw corpus into a tokenized training mix.

The stages run in order, each on everything the one before it kept: documents
that fail the quality rules go, one document of each group of near duplicates
stays, documents that hold benchmark passages go, the sources are mixed to
their target weights, and the mix is written as token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm import decontamination, mixing, quality_rules, simhash, token_archive
from repopulse.llm.queries import END_ID, FINGERPRINT_RADIUS, SHINGLE_WORDS, SOURCE_WEIGHTS, tokenizer_definition
from repopulse.session import new_work_dir
from repopulse.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each_group(docs, SHINGLE_WORDS, FINGERPRINT_RADIUS)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage; the benchmark lies beside the documents."""
    return decontamination.without_leaks(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix to target weights; a document that is taken again has a row for each time."""
    mixed = mixing.mixed_documents(docs, SOURCE_WEIGHTS)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files and list where each document starts, its length and its checksum."""
    return token_archive.token_digest(docs, new_work_dir(spark, "tokens"), tokenizer_definition(), END_ID)


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_decontamination", drop_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, each result written and read again by the next stage."""
    docs = read_table(spark, folder, "documents")
    work = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
