"""Documents with nearly equal sets of 3-word shingles, found by PartEnum signatures.

Sets are grouped in bands of size. Two sets in the same or in neighbouring bands
that are similar enough differ in no more than a known number of shingles. The
shingle domain is partitioned at two levels: among the first-level parts, one at
least holds no more than one difference, so that all but one of its second-level
parts agree. Each set therefore signs every first-level part once for each
second-level part left out, and similar sets share a signature without fail.

Documents that share a signature are candidates. A parity sketch rules out most
false ones, also without fail: sets that differ in d shingles have sketches that
differ in at most d bits. The rest is confirmed on the full sets.

Equal sets are folded into one document first. Of the documents that share a
signature, all are compared with one of them. Only where that leaves several
components are the rest compared with each other, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm.components import components
from sanitas.llm.storage import bounded, stored
from sanitas.llm.words import mix, slices, split_words, windows

SHINGLE_WORDS = 3
#: Second-level parts; a signature leaves out one of them.
PARTS = 3
#: 64-bit words of a parity sketch.
SKETCH_WORDS = 8
#: Documents with one signature that are compared with each other in one group.
BLOCK = 2000


def _bands(percent: int, largest: int) -> list[int]:
    """The largest set size of each band; similar sets lie in one band or in neighbouring ones."""
    ends = [0]
    while ends[-1] < largest:
        ends.append(max(ends[-1] + 1, (ends[-1] + 1) * 100 // percent))
    return ends


def signatures(shingles: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """PartEnum signatures of each set of 64-bit shingles.

    With n first-level parts, up to 2n - 1 differences leave one part with at
    most one of them.
    """
    sizes = np.array([len(x) for x in shingles], dtype=np.int64)
    if not sizes.sum():
        return [np.zeros(0, dtype=np.uint64) for _ in shingles]
    ends = np.array(_bands(percent, int(sizes.max()) * 2), dtype=np.int64)
    band = np.searchsorted(ends, sizes)
    values, owner = np.concatenate(shingles), np.repeat(np.arange(len(sizes)), sizes)
    signed: list[list[np.ndarray]] = [[] for _ in shingles]
    for step in (0, 1):  # a set signs for its own band and for the next one
        top = ends[band + step]
        differences = 2 * top * (100 - percent) // (100 + percent)
        firsts = differences // 2 + 1
        offsets = np.concatenate([[0], np.cumsum(firsts * PARTS)])
        place = mix(values + (band + step).astype(np.uint64)[owner])
        part = (place >> np.uint64(8)) % firsts.astype(np.uint64)[owner]
        slot = offsets[owner] + (part * np.uint64(PARTS) + (place & np.uint64(255)) % np.uint64(PARTS)).astype(np.int64)
        sums = np.zeros(offsets[-1], dtype=np.uint64)
        np.add.at(sums, slot, mix(values))
        cells = sums.reshape(-1, PARTS)
        # What a signature covers, the part left out, the first-level part and the band are all hashed into it.
        number = np.arange(len(cells)) - np.repeat(offsets[:-1] // PARTS, firsts)
        tag = mix((number.astype(np.uint64) << np.uint64(20)) + np.repeat(band + step, firsts).astype(np.uint64))
        columns = []
        for out in range(PARTS):
            total = tag + np.uint64(out)
            for other in range(PARTS):
                if other != out:
                    total = mix(total * np.uint64(0x9E3779B97F4A7C15) + cells[:, other])
            columns.append(total)
        flat = np.stack(columns, axis=1).ravel()
        for i in np.flatnonzero(sizes):
            signed[i].append(flat[offsets[i]:offsets[i + 1]])
    return [np.concatenate(x) if x else np.zeros(0, dtype=np.uint64) for x in signed]


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of shingles falls on them."""
    bits = np.bincount((mix(shingles) >> np.uint64(7)).astype(np.int64) % (64 * SKETCH_WORDS),
                       minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in slices(batches):
        words = split_words(batch.column("text"), lower=True)
        hashes, bounds = words.hashes(), words.bounds.tolist()
        every = windows(hashes, SHINGLE_WORDS)
        sets = []
        for low, high in zip(bounds, bounds[1:], strict=False):
            if high - low >= SHINGLE_WORDS:
                sets.append(np.unique(every[low:high - SHINGLE_WORDS + 1]))
            else:  # a short text is one shingle; its length keeps it apart from full ones
                short = hashes[low:high] + np.uint64(high - low)
                sets.append(windows(short, len(short)) if len(short) else short)
        yield batch, sets


def _longs(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays).view(np.int64)))


def _signed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _shingle_sets(batches):
            sums = np.array([[x.sum(dtype=np.uint64), mix(x).sum(dtype=np.uint64)] for x in sets], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), pa.array([len(x) for x in sets], pa.int64()), pa.array(sums[:, 0].copy()),
                pa.array(sums[:, 1].copy()), _longs([parity_sketch(x).view(np.uint64) for x in sets]),
                _longs(signatures(sets, percent))],
                ["doc_id", "n_shingles", "set_a", "set_b", "sketch", "signatures"])

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, sets in _shingle_sets(batches):
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), _longs(sets)], ["doc_id", "shingles"])


def _near(x: str, y: str, percent: int) -> Column:
    """Whether sizes and sketches of two documents allow them to be similar."""
    apart = sum((F.bit_count(F.col(f"{x}.sketch")[i].bitwiseXOR(F.col(f"{y}.sketch")[i])) for i in range(SKETCH_WORDS)),
                F.lit(0))
    return (100 + percent) * apart <= (100 - percent) * (F.col(f"{x}.size") + F.col(f"{y}.size"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar by their full sets."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    return pairs.join(left, "a").join(right, "b").where(
        100 * shared >= percent * (F.size("left") + F.size("right") - shared)).select("a", "b")


def _links(documents: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """Confirmed links that join every component of the documents with different sets."""
    profile = stored(firsts.select("doc_id", F.col("n_shingles").alias("size"), "sketch"))
    seats = firsts.select("doc_id", F.explode("signatures").alias("signature"))
    shared = stored(seats.groupBy("signature").agg(F.count("*").alias("n"), F.min("doc_id").alias("centre")).where("n > 1"))
    seats = stored(seats.join(shared, "signature"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        involved = bounded(stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()))
        sets = stored(documents.join(involved, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles array<long>"))
        return stored(_confirmed(pairs, sets, percent))

    stars = seats.where("doc_id <> centre").select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).distinct()
    stars = stored(stars.join(profile.alias("x"), F.col("a") == F.col("x.doc_id"))
                   .join(profile.alias("y"), F.col("b") == F.col("y.doc_id")).where(_near("x", "y", percent)).select("a", "b"))
    links = confirmed(stars)

    # The component with most documents of a signature stands aside: the others
    # are compared with it and with each other, its own documents are not.
    labelled = seats.join(components(links).withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "label", F.coalesce("component_id", "doc_id"))
    main = (labelled.groupBy("signature", "label").agg(F.count("*").alias("members"))
            .groupBy("signature").agg(F.max(F.struct("members", "label")).alias("m"), F.count("*").alias("labels"))
            .where("labels > 1").select("signature", F.col("m.label").alias("main")))
    # A crowded signature is dealt into blocks, and each pair of blocks meets in a group of its own.
    rest = stored(labelled.join(main, "signature").join(profile, "doc_id").select(
        "signature", "doc_id", "size", "sketch", "label", "main", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    block, every = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"), F.explode(F.expr("sequence(0, blocks - 1)"))
    x = rest.where("label <> main").withColumn("row", block).withColumn("column", every).alias("x")
    y = rest.withColumn("column", block).withColumn("row", every).alias("y")
    once = (F.col("y.label") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id"))
    pairs = x.join(y, [*(F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("signature", "row", "column")), once,
                       F.col("x.label") != F.col("y.label"), _near("x", "y", percent)])
    return links.unionByName(confirmed(stored(pairs.select(
        F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct())))


def similar_sets(documents: DataFrame, percent: int = 90) -> DataFrame:
    """Group documents whose sets of 3-word shingles are nearly equal.

    Needs doc_id (integer) and text. ASCII letters are lower-cased and words are
    split at white space. A text of one or two words is one shingle; null texts
    and texts without words have none and are linked with nothing. Two documents
    are linked when 100 * |intersection| >= percent * |union|.

    Returns one row for each input row: doc_id, n_shingles and component_id, the
    smallest doc_id reachable over links (a null id stays null). Rows that
    repeat an id with other texts share their links.
    """
    signed = stored(documents.select("doc_id", "text").mapInArrow(
        _signed(percent), "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>, signatures array<long>"))
    same = ["n_shingles", "set_a", "set_b"]
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    classes = stored(filled.groupBy(*same).agg(F.min("doc_id").alias("first")))
    firsts = filled.join(classes.withColumnRenamed("first", "doc_id"), [*same, "doc_id"], "left_semi")
    labels = components(_links(documents.select("doc_id", "text"), firsts, percent))
    classes = classes.join(labels.withColumnRenamed("id", "first"), "first", "left").select(
        *same, F.coalesce("component_id", "first").alias("component_id"))
    return signed.join(classes, same, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def similar_sets_job(spark: SparkSession, path: str) -> DataFrame:
    """Groups of documents that share at least 90% of their 3-word shingles."""
    return similar_sets(spark.read.parquet(f"{path}/documents.parquet"))
