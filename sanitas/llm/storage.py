"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stored(frame: DataFrame) -> DataFrame:
    """Write a frame once and read it back.

    Later steps then start from the written rows: nothing is computed twice,
    and a lost executor costs only its running tasks. The folder is the
    session's checkpoint folder, which has to be set.
    """
    spark = frame.sparkSession
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{folder}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


#: Rows of a few integers that every executor can hold.
BROADCAST_ROWS = 1_000_000


def bounded(frame: DataFrame) -> DataFrame:
    """Mark a stored frame of narrow rows for broadcast if it is small.

    Larger frames come back as they are, and Spark shuffles both sides.
    """
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame


#: Bytes of rows that Spark hands to Python at once.
BATCH_BYTES = 4 << 20


@contextmanager
def short_batches(spark: SparkSession) -> Iterator[None]:
    """Run jobs in which Python gets a few megabytes of rows at a time.

    Spark otherwise fills a batch with 10,000 rows however long their texts
    are, and each task holds it in the JVM and in Python.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)
