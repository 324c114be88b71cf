"""Shared pieces of the streaming jobs: arrival staging and change logs.

Streaming results are kept as a change log: each micro-batch appends the rows
it changed under ``batch_id=<n>``, and the current state is, per key, the row
of the highest batch. Writes are append-only and a retried micro-batch
overwrites only its own ``batch_id`` folder, so a batch replayed after a
failure rewrites the same version instead of adding a second one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"


def stage_arrivals(df: DataFrame, time_col: str, folder: str, chunks: int = 4,
                   first: int = 0, last: int | None = None, after: Callable[[], None] | None = None) -> list[str]:
    """Write ``df`` as ``chunks`` Parquet folders in arrival order, oldest first.

    A chunk has as many files as the write has tasks. ``after`` runs once a
    chunk is complete: a stream started there takes the chunk as one
    micro-batch and so replays the table as it arrived. Boundaries are
    approximate quantiles of ``time_col`` (a handful of values reach the
    driver, never rows). ``first``/``last`` write only part of the chunks, so
    a caller can stage more later, as new arrivals.
    """
    epoch = F.col(time_col).cast("timestamp").cast("double")
    probs = [i / chunks for i in range(1, chunks)]
    cuts = df.agg(F.percentile_approx(epoch, probs, 10000).alias("q")).first()["q"] if probs else []
    cuts = cuts or []
    bounds = [None, *cuts, None]
    written = []
    stop = chunks if last is None else last
    for i in range(first, stop):
        lo, hi = bounds[i], bounds[i + 1]
        # Rows without an arrival time go with the oldest chunk.
        if lo is None and hi is None:
            cond = F.lit(True)
        elif lo is None:
            cond = epoch.isNull() | (epoch <= F.lit(hi))
        elif hi is None:
            cond = epoch > F.lit(lo)
        else:
            cond = (epoch > F.lit(lo)) & (epoch <= F.lit(hi))
        path = f"{folder}/llegada-{i:05d}"
        df.filter(cond).write.mode("overwrite").parquet(path)
        written.append(path)
        if after:
            after()
    return written


def write_changes(batch: DataFrame, batch_id: int, root: str) -> None:
    """Append one micro-batch's changed rows under ``root/batch_id=<n>``."""
    batch.write.mode("overwrite").parquet(f"{root}/{BATCH_COL}={batch_id}")


def current_state(spark: SparkSession, root: str, keys: list[str], schema: T.StructType,
                  before: int | None = None) -> DataFrame:
    """Latest row per key in a change log (optionally only batches before ``before``)."""
    log = spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])).parquet(root)
    if before is not None:
        log = log.filter(F.col(BATCH_COL) < before)
    cols = [c for c in schema.fieldNames() if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH_COL)).alias("s"))
    return latest.select(*keys, *[F.col(f"s.{c}").alias(c) for c in cols])


def files_per_batch(max_files: int | None) -> dict[str, int]:
    """Reader option for a micro-batch's size; without a number it takes all files that have arrived."""
    return {"maxFilesPerTrigger": max_files} if max_files else {}


def run_available(query_builder, checkpoint: str) -> None:
    """Start a query on everything available now and wait for it to finish."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
