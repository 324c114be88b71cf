"""Removal of long passages that another document already has.

Hashing every window of a corpus would multiply its size. Instead, shorter
anchors are hashed at positions from a difference cover: residues modulo a
period such that any two positions can be shifted by one common offset, less
than the period, onto residues of the cover. Two equal windows therefore share
an anchor at the same place within them, wherever they start. Only around
anchors that several documents have are all windows hashed and compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm.storage import bounded, stored
from sanitas.llm.words import mix, slices, split_words, windows

WINDOW_WORDS = 50
PERIOD = 31
#: Every difference modulo 31 is a difference of two of these.
COVER = (1, 5, 11, 24, 25, 27)

#: A row is known by its id and its text, as ids may repeat.
KEY = ["doc_id", "text_key"]

Mapper = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*values, np.zeros(0, np.int64)])))


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two independent hashes of each text's whole word sequence."""
    for batch in slices(batches):
        words = split_words(batch.column("text"))
        hashes, bounds = words.hashes(), words.bounds
        both = hashes, mix(hashes)
        total = [[int(windows(x[low:high], high - low)[0]) if high > low else 0 for x in both]
                 for low, high in zip(bounds, bounds[1:], strict=False)]
        pairs = np.array(total, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(x) for x in KEY), pa.array(words.counts()), pa.array(pairs[:, 0].copy()),
             pa.array(pairs[:, 1].copy())], [*KEY, "n_words", "text_a", "text_b"])


def _anchors(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of one text in the cover, and the hashes of the anchors there."""
    starts = np.arange(0, max(0, len(hashes) - width + 1), PERIOD)
    places = (starts[:, None] + np.array(COVER)).ravel()
    places = places[places + width <= len(hashes)]
    return places, windows(hashes, width, places).view(np.int64)


def _anchor_lists(width: int) -> Mapper:
    """The distinct anchors of each text that has a full window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            hashes, bounds = words.hashes(), words.bounds
            found = [np.unique(_anchors(hashes[low:high], width - PERIOD + 1)[1]) if high - low >= width
                     else np.zeros(0, np.int64) for low, high in zip(bounds, bounds[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in KEY), _lists(found)], [*KEY, "anchors"])
    return run


def _windows_around(width: int) -> Mapper:
    """All windows that contain an anchor listed for their text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            hashes, bounds, shared = words.hashes(), words.bounds, batch.column("anchors")
            rows, starts, found = [], [], []
            for row in range(batch.num_rows):
                own = hashes[bounds[row]:bounds[row + 1]]
                places, anchors = _anchors(own, width - PERIOD + 1)
                places = places[np.isin(anchors, shared[row].values.to_numpy())]
                near = np.zeros(len(own) + 2, dtype=np.int32)
                np.add.at(near, np.maximum(places - PERIOD + 1, 0), 1)
                np.add.at(near, places + 1, -1)
                here = np.flatnonzero(np.cumsum(near)[:max(0, len(own) - width + 1)])
                starts.append(here)
                found.append(windows(own, width, here).view(np.int64))
                rows.append(np.full(len(here), row))
            rows = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x).take(rows) for x in KEY), *(pa.array(np.concatenate(x)) for x in (starts, found))],
                [*KEY, "start", "window"])
    return run


def _cut(width: int) -> Mapper:
    """Drop the words that the listed windows cover; what is left stays as it is."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            texts, removed = [], []
            for row, (low, high) in enumerate(zip(words.bounds, words.bounds[1:], strict=False)):
                near = np.zeros(high - low + 1, dtype=np.int32)
                starts = batch.column("starts")[row].values.to_numpy()
                np.add.at(near, starts, 1)
                np.add.at(near, starts + width, -1)
                keep = np.cumsum(near)[:-1] == 0
                # Each kept word brings the white space that follows it.
                edges = np.append(words.starts[low:high], words.ends[high - 1])
                runs = np.flatnonzero(np.diff(np.concatenate([[0], keep, [0]]).astype(np.int8))).reshape(-1, 2)
                left = b"".join(words.data[edges[a]:edges[b]].tobytes() for a, b in runs)
                texts.append(left.decode().rstrip(" \t\n\v\f\r"))
                removed.append(int((~keep).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), batch.column("rest"),
                 pa.array(removed, pa.int64())], ["doc_id", "text", "rest", "n_removed"])
    return run


def without_repeats(documents: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Cut every run of `width` words that a document with a smaller id has too.

    Needs doc_id (integer) and text; other columns pass through. Words are
    split at white space and compared as they are. Windows are judged on the
    input, not on what is left after other cuts. Documents without such runs
    keep their text unchanged, null texts included; a document whose whole
    word sequence occurs under a smaller id is left with an empty text. Rows
    with a null id neither lose words nor make others lose them.

    Returns the rows of the input with n_removed, the number of words cut.
    """
    if width <= PERIOD:
        raise ValueError(f"windows need more than {PERIOD} words")
    others = [F.col(f"`{x}`") for x in documents.columns if x not in ("doc_id", "text", "n_removed")]
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"),
                            F.struct(F.lit(0).alias("_"), *others).alias("rest"))
    texts = rows.where("doc_id is not null and text is not null").select(*KEY, "text")

    # Copies of whole texts lose everything; only the first of them is searched.
    same = ["n_words", "text_a", "text_b"]
    key = "doc_id long, text_key long"
    sequences = stored(texts.mapInArrow(_sequences, f"{key}, n_words long, text_a long, text_b long")
                       .where(F.col("n_words") >= width))
    repeated = bounded(stored(sequences.groupBy(*same).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                              .where("first < last").drop("last")))
    copies = bounded(stored(sequences.join(repeated, same).where("doc_id > first").select(*KEY, "n_words").distinct()))

    anchors = (texts.mapInArrow(_anchor_lists(width), f"{key}, anchors array<long>")
               .join(copies, KEY, "left_anti").select(*KEY, F.explode("anchors").alias("anchor")))
    shared = stored(anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                    .where("low < high").select("anchor"))
    around = stored(anchors.join(shared, "anchor").groupBy(*KEY).agg(F.collect_set("anchor").alias("anchors")))
    near = stored(rows.join(bounded(around.select(*KEY)), KEY, "left_semi"))

    found = stored(near.select(*KEY, "text").join(around, KEY).mapInArrow(
        _windows_around(width), f"{key}, start long, window long"))
    firsts = stored(found.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                    .where("first < last").select("window", "first"))
    starts = stored(found.join(firsts, "window").where("doc_id > first")
                    .groupBy(*KEY).agg(F.collect_set("start").alias("starts")))

    schema = rows.drop("text_key").schema.add("n_removed", "long")
    cut = near.join(starts, KEY).select("doc_id", "text", "rest", "starts").mapInArrow(_cut(width), schema)
    emptied = rows.join(copies, KEY).select("doc_id", F.lit("").alias("text"), "rest", F.col("n_words").alias("n_removed"))
    whole = (rows.join(bounded(starts.select(*KEY)), KEY, "left_anti").join(copies, KEY, "left_anti")
             .select("doc_id", "text", "rest", F.lit(0).cast("long").alias("n_removed")))
    names = [F.col("doc_id"), F.col("text"), *(F.col(f"rest.`{x}`") for x in documents.columns
                                               if x not in ("doc_id", "text", "n_removed")), F.col("n_removed")]
    return whole.unionByName(emptied).unionByName(cut).select(*names)


def repeated_passages_job(spark: SparkSession, path: str) -> DataFrame:
    """Words that repeated 50-word passages cost each document, and a digest of what is left."""
    left = without_repeats(spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text"))
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    return left.withColumn("words", words).select(
        "doc_id", (F.size("words") + F.col("n_removed")).alias("n_words"), "n_removed",
        F.sha2(F.array_join("words", " "), 256).alias("kept_sha256"))
