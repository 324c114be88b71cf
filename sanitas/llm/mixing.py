"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is dealt out in blocks of equal size. Sources get blocks by highest
quotients of their targets, and each source's blocks go in the same way to its
shards, so every shard knows an integer quota. Within a shard, documents lie in
a seeded order and the quota takes the first blocks, going round again when a
source is repeated.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_WORDS = 64
#: Shards of each source; each is ordered by one task.
SHARDS = 64
MAX_REPEATS = 3


def apportion(shares: np.ndarray, blocks: int) -> np.ndarray:
    """Sainte-Laguë: give blocks one by one to the highest share / (2 * given + 1).

    Finds the same result at once: the divisor at which rounded shares add up.
    Equal quotients go to the earlier share.
    """
    shares = np.asarray(shares, dtype=float)
    given = np.zeros(len(shares), dtype=np.int64)
    if blocks <= 0 or shares.sum() <= 0:
        return given
    low, high = shares.sum() / (blocks + len(shares)) / 2, 2 * shares.max() + 1
    for _ in range(200):
        middle = (low + high) / 2
        if np.floor(shares / middle + 0.5).sum() >= blocks:
            low = middle
        else:
            high = middle
    given = np.floor(shares / low + 0.5).astype(np.int64)
    surplus = int(given.sum() - blocks)
    if surplus:  # all of these stand at one and the same quotient
        quotients = np.where(given > 0, shares / np.maximum(2 * given - 1, 1), np.inf)
        given[np.lexsort((-np.arange(len(shares)), quotients))[:surplus]] -= 1
    return given


def targets(sizes: np.ndarray, weights: np.ndarray, repeats: int = MAX_REPEATS) -> np.ndarray:
    """Share the total size by weight; what exceeds `repeats` times a source is shared anew."""
    sizes, weights = np.asarray(sizes, dtype=float), np.asarray(weights, dtype=float)
    result, free = np.zeros(len(sizes)), np.ones(len(sizes), dtype=bool)
    while free.any():
        left = sizes.sum() - result[~free].sum()
        result[free] = left * weights[free] / weights[free].sum()
        over = free & (result > repeats * sizes)
        if not over.any():
            break
        result[over] = repeats * sizes[over]
        free &= ~over
    return result


def rotating_weights(sources: int) -> np.ndarray:
    """Weights 1, 2, 3, 1, 2, 3, ... in the order of source names."""
    return np.arange(sources) % 3 + 1


def mix_sources(documents: DataFrame, weights: Callable[[int], np.ndarray] = rotating_weights,
                seed: int = 1) -> DataFrame:
    """Decide how many words of each document a weighted mix takes.

    Needs doc_id (integer), text and source. A document's size is its number
    of words split at white space, 0 for null. `weights` gets the number of
    sources and gives their weights in code point order of the names, null
    last. A source's target stops at three times its size, and no document is
    taken more than three times. Only one row for each source and shard comes
    to the driver: the mix is defined by source, so sources are few.

    Returns a row for each input row: doc_id, source, size, source_size,
    target, taken. Equal input gives equal results, whatever the partitioning.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = documents.select("doc_id", "source", size.alias("size")).withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS)).cast("int"))
    cells = rows.groupBy("source", "shard").agg(F.sum("size").alias("cell")).collect()
    cells.sort(key=lambda x: (x.source is None, (x.source or "").encode(), x.shard))
    names = list(dict.fromkeys(x.source for x in cells))
    number = {name: i for i, name in enumerate(names)}
    owner = np.array([number[x.source] for x in cells], dtype=np.int64)
    amounts = np.array([x.cell for x in cells], dtype=np.int64)
    sizes = np.bincount(owner, amounts, len(names)).astype(np.int64)
    target = targets(sizes, weights(len(names)))
    blocks = apportion(target, round(float(target.sum()) / BLOCK_WORDS))
    taken = np.zeros(len(cells), dtype=np.int64)
    for source in range(len(names)):
        own = owner == source
        if target[source] >= MAX_REPEATS * sizes[source]:
            taken[own] = MAX_REPEATS * amounts[own]
        else:
            taken[own] = np.minimum(apportion(amounts[own], blocks[source]) * BLOCK_WORDS, MAX_REPEATS * amounts[own])
    plan = documents.sparkSession.createDataFrame(
        [(x.source, x.shard, int(a), int(sizes[o]), float(target[o]), int(t))
         for x, a, o, t in zip(cells, amounts, owner, taken, strict=True)],
        "source string, shard int, cell long, source_size long, target double, quota long")

    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    laid = rows.withColumn("before", before).alias("r").join(
        F.broadcast(plan).alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.shard") == F.col("p.shard")))
    rounds = F.when(F.col("cell") > 0, F.floor(F.col("quota") / F.col("cell"))).otherwise(0)
    part = F.greatest(F.lit(0), F.least("size", F.col("quota") - F.col("rounds") * F.col("cell") - F.col("before")))
    return laid.withColumn("rounds", rounds).select(
        "doc_id", "r.source", "size", "source_size", "target",
        (F.col("rounds") * F.col("size") + part).cast("long").alias("taken"))


def mix_sources_job(spark: SparkSession, path: str) -> DataFrame:
    """Words that a mix with rotating source weights takes of each document."""
    return mix_sources(spark.read.parquet(f"{path}/documents.parquet")).drop("source")
