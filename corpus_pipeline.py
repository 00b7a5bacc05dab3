"""From raw documents to token ids: filter, deduplicate, decontaminate, mix and store a text corpus.

Each stage takes the session, the documents that the stage before it left and
the data folder, and returns a DataFrame.  ``run`` writes every stage's result
as Parquet below the shared checkpoint folder and reads it back for the next
stage, so a failed run costs no more than its last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanflow.llm import decontaminate, mixing, quality, simhash, token_store
from urbanflow.session import scratch_path
from urbanflow.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that look like text in their language."""
    return quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mixing.repeat_documents(docs)


def store_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token store that this stage writes."""
    return token_store.store_and_digest(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token ids", store_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    result = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, result, sf_dir).write.parquet(path)
        result = spark.read.parquet(path)
    return result
