"""Near-duplicate documents by circulant MinHash and exact Jaccard verification.

Two fixed permutations of a circle of slots replace the usual one hash
function per signature coordinate: the first scatters a shingle onto the
circle, the second ranks the slots, and coordinate k reads the ranks shifted
by k. A signature is therefore the column-wise minimum of short runs of one
table. Signatures are cut into bands; documents that agree on a band are
candidates, and every link is confirmed on full shingle sets.

Work stays near-linear in groups of thousands of copies. Documents with equal
sets are folded into one representative first. In a band, the member with the
fewest shingles of its own is compared with the rest; only members that this
leaves in different components are then compared with each other, and only
where shingles that no other document has still allow the similarity asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm.components import components
from sanitas.llm.storage import bounded, stored
from sanitas.llm.words import mix, slices, split_words, windows

SHINGLE_WORDS = 5
#: Bands of five coordinates: a pair at similarity 0.85 is missed with a
#: chance of 2e-8, one at 0.8 with a chance of 7e-6.
BANDS, BAND_WIDTH = 30, 5
_CIRCLE = 1 << 20
_BLOCK = 1 << 15


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and the shifted runs of the ranking one."""
    draw = np.random.default_rng(20)
    scatter, ranks = (draw.permutation(_CIRCLE).astype(np.int32) for _ in range(2))
    length = BANDS * BAND_WIDTH
    return scatter, np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:length - 1]]), length)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash signature of a non-empty set of 64-bit shingles."""
    scatter, runs = _permutations()
    places = scatter[shingles & np.uint64(_CIRCLE - 1)]
    return np.min([runs[places[i:i + _BLOCK]].min(axis=0) for i in range(0, len(places), _BLOCK)], axis=0)


def _bands(shingles: np.ndarray) -> np.ndarray:
    rows = signature(shingles).reshape(BANDS, BAND_WIDTH).astype(np.uint64)
    total = np.arange(BANDS, dtype=np.uint64)
    for column in range(BAND_WIDTH):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + rows[:, column])
    return total.view(np.int64)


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


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, sets in _shingle_sets(batches):
        sums = [np.array([x.sum(), mix(x).sum()], dtype=np.uint64).view(np.int64) for x in sets]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()),
            pa.array([int(x[0]) for x in sums], pa.int64()), pa.array([int(x[1]) for x in sums], pa.int64()),
            pa.array([_bands(x) if len(x) else [] for x in sets], pa.list_(pa.int64())),
        ], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, sets in _shingle_sets(batches):
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))],
            ["doc_id", "shingles"])


def _similar(shared, left, right, percent: int):
    return 100 * shared >= percent * (left + right - shared)


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with the sizes of their full shingle sets and of what they share."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select(
        "a", "b", F.size("left").alias("left"), F.size("right").alias("right"),
        F.size(F.array_intersect("left", "right")).alias("shared"))


def _links(documents: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """Confirmed links that join every component of the documents with different sets."""
    seats = firsts.select("doc_id", F.posexplode("bands").alias("band", "bucket"))
    crowded = seats.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    seats = stored(seats.join(crowded, "bucket"))
    involved = bounded(stored(seats.select("doc_id").distinct()))
    sets = stored(documents.join(involved, "doc_id", "left_semi").mapInArrow(
        _sets, "doc_id long, shingles array<long>"))
    # Shingles that only one document has cannot be shared with any other.
    own = (sets.select("doc_id", F.explode("shingles").alias("shingle"))
           .groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
           .where("n = 1").groupBy("doc_id").agg(F.count("*").alias("own")))
    profile = (sets.select("doc_id", F.size("shingles").cast("long").alias("size")).join(own, "doc_id", "left")
               .select("doc_id", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common"))
               .where(100 * F.col("common") >= percent * F.col("size")))
    seats = stored(seats.join(profile, "doc_id"))
    possible = _similar(F.least("x.common", "y.common"), F.col("x.size"), F.col("y.size"), percent)
    meet = (F.col("x.bucket") == F.col("y.bucket")) & possible

    centres = stored(seats.groupBy("bucket").agg(F.min(F.struct(
        (F.col("size") - F.col("common")).alias("own"), "doc_id", "size", "common")).alias("c")).select("bucket", "c.*"))
    pairs = (seats.alias("x").join(centres.alias("y"), meet & (F.col("x.doc_id") != F.col("y.doc_id")))
             .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct())
    stars = stored(_compared(pairs, sets))
    alike = _similar(F.col("shared"), F.col("left"), F.col("right"), percent)
    links = stars.where(alike).select("a", "b")

    # The component with most members of a bucket stands aside: the others are
    # compared with it and with each other, its own members are not.
    seats = seats.join(components(links).withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "label", F.coalesce("component_id", "doc_id"))
    main = (seats.groupBy("bucket", "label").agg(F.count("*").alias("n"))
            .groupBy("bucket").agg(F.max(F.struct("n", "label")).alias("m"), F.count("*").alias("labels"))
            .where("labels > 1").select("bucket", F.col("m.label").alias("main")))
    # Jaccard distance obeys the triangle inequality, so documents whose
    # distances to the centre differ too much cannot be similar.
    far = stars.select(F.col("a").alias("doc_id"), F.col("b").alias("centre"),
                       (1 - F.col("shared") / (F.col("left") + F.col("right") - F.col("shared"))).alias("far"))
    seats = stored(seats.join(main, "bucket").join(centres.select("bucket", F.col("doc_id").alias("centre")), "bucket")
                   .join(far, ["doc_id", "centre"], "left").join(firsts.select("doc_id", "bands"), "doc_id"))
    near = F.coalesce(F.abs(F.col("x.far") - F.col("y.far")) <= 1 - percent / 100 + 1e-9, F.lit(True))
    once = (F.col("y.label") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id"))
    # A pair is taken up only in the first band on which it agrees.
    agree = F.array_position(F.zip_with("x.bands", "y.bands", lambda p, q: p == q), True) == F.col("x.band") + 1
    rest = (seats.where("label <> main").alias("x")
            .join(seats.alias("y"), meet & (F.col("x.label") != F.col("y.label")) & once & near & agree)
            .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")))
    return links.unionByName(_compared(rest, sets).where(alike).select("a", "b"))


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose sets of 5-word shingles are similar.

    Needs doc_id (integer) and text. ASCII letters are lower-cased and words
    are split at white space. A text of one to four words is one shingle; null
    texts and texts without words have none and are linked with nothing. Two
    documents are linked when 100 * |intersection| >= percent * |union|.

    Returns one row for each input row: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links, a null id stays null) and kept
    (doc_id = component_id). Rows that repeat an id are each judged by their
    own text.
    """
    sketch = stored(documents.select("doc_id", "text").mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"))
    same = ["n_shingles", "set_a", "set_b"]
    filled = sketch.where("n_shingles > 0 and doc_id is not null")
    classes = stored(filled.groupBy(*same).agg(F.min("doc_id").alias("first")))
    firsts = filled.join(classes.withColumnRenamed("first", "doc_id"), [*same, "doc_id"], "left_semi")
    labels = components(_links(documents.select("doc_id", "text"), firsts, percent))
    classes = classes.join(labels.withColumnRenamed("id", "first"), "first", "left").select(
        *same, F.coalesce("component_id", "first").alias("component_id"))
    return (sketch.drop("bands").join(classes, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicates_job(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate groups of a corpus at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{path}/documents.parquet"))
