"""Preparation of a text corpus for training, from raw documents to a weighted mix.

Each stage takes (spark, docs, path), where `path` is the folder of the labels
and benchmark tables, and returns the documents that go on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm.decontamination import benchmark_overlaps
from sanitas.llm.mixing import mix_sources
from sanitas.llm.near_duplicates import near_duplicates
from sanitas.llm.repeated_passages import without_repeats
from sanitas.llm.storage import bounded, short_batches, stored
from sanitas.llm.toxicity import fit_toxicity, score_texts


def _without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Drop rows that `rejected` names by doc_id.

    Ids may be null or repeated, so it gets each row under a number of its own.
    """
    number = "row" + "_" * max(map(len, docs.columns))  # longer than any name that the documents have
    rows = stored(docs.withColumn(number, F.monotonically_increasing_id()))
    with short_batches(docs.sparkSession):
        found = rejected(rows.select(F.col(number).alias("doc_id"), "text", "lang"))
        ids = bounded(stored(found.select(F.col("doc_id").alias(number)).distinct()))
    return rows.join(ids, number, "left_anti").select(*(F.col(f"`{x}`") for x in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    model = fit_toxicity(docs, spark.read.parquet(f"{path}/labels.parquet"))
    return _without(docs, lambda rows: score_texts(rows, model).where("rejected"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its 5-word shingles."""
    return _without(docs, lambda rows: near_duplicates(rows, percent=80).where("not kept"))


def cut_repeats(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Cut 50-word passages that an earlier document has; drop documents of nothing else."""
    with short_batches(spark):
        left = without_repeats(docs).where("n_removed = 0 or text <> ''")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
                               .cast(docs.schema["n_chars"].dataType))
    return left.select(*(F.col(f"`{x}`") for x in docs.columns))


def drop_benchmarks(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    benchmark = spark.read.parquet(f"{path}/benchmark.parquet")
    return _without(docs, lambda rows: benchmark_overlaps(rows, benchmark))


def mix(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """The documents of the mix, with the words to take of each (repeats counted)."""
    return mix_sources(docs).where("taken > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_benchmarks),
    ("source mix", mix),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, path))
    return docs
