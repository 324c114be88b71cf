"""Surrogate keys and global positions without a single-partition step.

New ids follow arrival order and never collide with stored ones: they start
after the largest stored id. Positions in a global order are computed the
distributed way: range-partition and sort by the order, count rows per
partition (a handful of rows), turn the counts into offsets, and add each
row's index within its partition. The only unpartitioned window runs over
the per-partition counts, so no task ever holds more than one partition of
rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Rows of a few columns that one task joins at a time.
TASK_ROWS = 500_000


def dealt(df: DataFrame, rows: int, *keys: str, task_rows: int | None = None) -> DataFrame:
    """Deal rows by ``keys`` to enough tasks for a table of ``rows`` rows.

    Spark sizes tasks by compressed bytes, and columns of ids unpack to many
    times that in a sort or an aggregate. With a bounded number of rows, the
    memory of a task does not grow with the table. Both sides of a join take
    the same ``rows``, so that they are dealt alike.
    """
    spark, task_rows = df.sparkSession, task_rows or TASK_ROWS
    if rows <= task_rows * spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    # Joins deal anew what has fewer partitions than the session's shuffles.
    return df.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / task_rows)), *keys)


def positions(df: DataFrame, order: list[str | Column], name: str = "pos") -> DataFrame:
    """Add the 0-based position of each row in ``order`` (which must be unique)."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The tagged rows are checkpointed (written to the shared folder) so the
    # per-partition counts and the numbering read one fixed partitioning: two
    # evaluations of a range partitioning may sample different boundaries or
    # coalesce into different partitions, and rows would then lose their
    # offset or share a position.
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()) \
        .withColumn("_part", F.shiftright(F.col("_mid"), 33)).checkpoint()
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_off") + F.col("_mid") - F.shiftleft(F.col("_part"), 33))
            .drop("_mid", "_part", "_off"))


def next_id(table: DataFrame, col: str = "id") -> DataFrame:
    """One-row frame ``base``: the first id after the table's largest (1 when empty)."""
    return table.agg((F.coalesce(F.max(col), F.lit(0)) + 1).cast("bigint").alias("base"))


def rank_within(df: DataFrame, group: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """1-based rank of each row within its group, without one task per group.

    Rows are numbered in the global order (group, ``order``) by
    :func:`positions`, which range-partitions the data so even a group that
    holds a large share of all rows is split across tasks; the rank is the
    row's position minus the first position of its group (a per-group
    ``min``, aggregated partially before its shuffle). ``order`` must make
    rows unique within a group.
    """
    keys = [F.col(g) for g in group] + list(order)
    numbered = positions(df, keys, "_gpos")
    first = numbered.groupBy(*group).agg(F.min("_gpos").alias("_gfirst"))
    return numbered.join(first, group).withColumn(
        name, (F.col("_gpos") - F.col("_gfirst") + 1).cast("int")).drop("_gpos", "_gfirst")


def running_last(df: DataFrame, group: str, rank: str, columns: list[str], chunk: int = 10_000) -> DataFrame:
    """Replace each NULL in ``columns`` by the last value before it within its group.

    ``rank`` numbers the rows of a group from 1. A group is handled in chunks,
    and the last values of each chunk are carried into the next ones, so a
    group with very many rows is spread over tasks.
    """
    rows = df.withColumn("_chunk", F.floor((F.col(rank) - 1) / chunk))
    so_far = Window.partitionBy(group, "_chunk").orderBy(rank).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy(group, "_chunk").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(rank))).alias(c) for c in columns])
    carried = ends.select(group, "_chunk", *[F.last(c, True).over(earlier).alias(f"_{c}") for c in columns])
    filled = rows.withColumns({c: F.last(c, True).over(so_far) for c in columns}).join(carried, [group, "_chunk"])
    return filled.withColumns({c: F.coalesce(c, f"_{c}") for c in columns}).select(*df.columns)
