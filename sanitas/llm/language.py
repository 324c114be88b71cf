"""Language identification with interpolated Kneser-Ney models of characters.

Every training text is counted: tasks count runs of four letters (any other
characters between words become one space), Spark adds the counts up, and the
lower orders follow from the distinct longer runs, as Kneser-Ney smoothing
asks. The models of all languages are one table of run hashes. It may grow with
the corpus: once it is too large for every task, texts are scored in blocks,
and a block gets only the runs that it has. Tasks look runs up in sorted arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm.storage import BROADCAST_ROWS, stored
from sanitas.llm.toxicity import held_out
from sanitas.llm.words import mix, slices

ORDER, DISCOUNT = 4, 0.75
#: Probability of a character that a language's texts never had.
FLOOR = 1 / 0x1000
#: One in so many texts calibrates rejection, by a model that has not counted it.
FOLDS, REJECTED = 5, 0.005
#: Text that is scored with one look at the models; a longer text is a block of its own.
BLOCK_BYTES = 64 << 20
UNKNOWN = "und"
_STEP = np.uint64(0x9E3779B97F4A7C15)
_RESULT = "doc_id long, lang_pred string, score double, entropy double"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(x).isalpha() for x in range(0x110000)), dtype=bool, count=0x110000)


def _characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and single spaces of all texts, each after three spaces, and where texts begin."""
    joined = [" " * (ORDER - 1) + (x or "").lower() for x in texts]
    codes = np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    bounds = np.cumsum([0, *map(len, joined)])
    codes = np.where(_letters()[codes], codes, np.uint32(32))
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    for step in range(ORDER - 1):
        keep[bounds[:-1] + step] = True
    return codes[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def _hashes(codes: np.ndarray, places: np.ndarray, order: int) -> np.ndarray:
    """A hash for the run of `order` characters at each place."""
    total = np.full(len(places), order, dtype=np.uint64)
    for step in range(order):
        total = total * _STEP + codes[places + step]
    return mix(total)


def _places(bounds: np.ndarray) -> np.ndarray:
    """Starts of the runs that lie within one text."""
    inside = np.ones(max(0, bounds[-1] - ORDER + 1), dtype=bool)
    for step in range(1, ORDER):
        cut = bounds[1:-1] - step
        inside[cut[(cut >= 0) & (cut < len(inside))]] = False
    return np.flatnonzero(inside)


def _distinct(codes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct run, and the number of the run at every place."""
    number, runs = pd.factorize(_hashes(codes, places, ORDER))
    first = np.zeros(len(runs), dtype=np.int64)
    first[number] = places
    return first, number


def _parts(codes: np.ndarray, places: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each order from 1 on: hashes of the runs that end with those at `places`, and of their contexts."""
    return ([_hashes(codes, places + ORDER - k, k) for k in range(1, ORDER + 1)],
            [_hashes(codes, places + ORDER - k, k - 1) for k in range(1, ORDER + 1)])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        table = batch.to_pandas()
        for (lang, apart), texts in table.groupby(["lang", "apart"])["text"]:
            codes, bounds = _characters(texts.tolist())
            first, number = _distinct(codes, _places(bounds))
            text = codes[first[:, None] + np.arange(ORDER)].tobytes().decode("utf-32-le")
            size = np.bincount(number, minlength=len(first))
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(first), pa.string()),
                pa.array([text[i:i + ORDER] for i in range(0, len(text), ORDER)], pa.string()),
                pa.array(size, pa.int64()), pa.array(size * (not apart), pa.int64())], ["lang", "run", "n", "others"])


@dataclass
class LanguageModels:
    """Character models of several languages.

    `runs` has a row for each language (its place in `languages`) and run of up
    to four characters: a hash of the run, its count `n`, and for the characters
    that follow it the sum of their counts `total` and their number `kinds`.
    `limits` has the highest mean entropy of a character that each language
    accepts.
    """

    languages: list[str]
    runs: DataFrame
    limits: dict[str, float]


def _hashed(languages: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("run").to_pylist()
            sizes = np.fromiter(map(len, runs), dtype=np.int64, count=len(runs))
            codes = np.frombuffer("".join(runs).encode("utf-32-le"), dtype=np.uint32)
            starts, keys = np.cumsum(sizes) - sizes, np.zeros(len(runs), dtype=np.uint64)
            for size in range(ORDER + 1):
                keys[sizes == size] = _hashes(codes, starts[sizes == size], size)
            lang = pd.Index(languages).get_indexer(batch.column("lang").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(lang, pa.int32()), *(batch.column(x) for x in ("n", "total", "kinds"))],
                ["key", "lang", "n", "total", "kinds"])
    return run


def language_runs(counts: DataFrame, languages: list[str]) -> DataFrame:
    """The `runs` of LanguageModels from counts (lang, run, n) of four-letter runs."""
    tables = [counts.select("lang", "run", "n")]
    while len(tables) < ORDER:  # shorter runs count the distinct characters before them
        shorter = F.expr("substring(run, 2)").alias("run")
        tables.append(stored(tables[-1].groupBy("lang", shorter).agg(F.count("*").alias("n"))))
    none = F.lit(0).cast("long")
    rows = [x.select("lang", "run", "n", none.alias("total"), none.alias("kinds")) for x in tables]
    rows += [x.groupBy("lang", F.expr("left(run, length(run) - 1)").alias("run")).agg(
        none.alias("n"), F.sum("n").alias("total"), F.count("*").alias("kinds")) for x in tables]
    merged = reduce(DataFrame.unionByName, rows).groupBy("lang", "run").agg(*(F.sum(x).alias(x) for x in ("n", "total", "kinds")))
    return stored(merged.mapInArrow(_hashed(languages), "key long, lang int, n long, total long, kinds long"))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress slices of rows, and number blocks of neighbouring slices."""
    block, size = TaskContext.get().partitionId() << 32, 0
    for batch in slices(batches):
        if size >= BLOCK_BYTES:
            block, size = block + 1, 0
        size += batch.column("text").nbytes
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(batch)
        yield pa.RecordBatch.from_arrays(
            [pa.array([block], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "texts"])


def _unpacked(column: pa.Array | pa.ChunkedArray) -> Iterator[pa.RecordBatch]:
    for packed in column:
        with pa.ipc.open_stream(packed.as_buffer()) as stream:
            yield from stream


def _needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all runs and contexts of each block."""
    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([block] * len(keys), pa.int64()), pa.array(keys.view(np.int64))], ["block", "key"])

    block, keys = None, np.zeros(0, dtype=np.uint64)
    for batch in batches:
        for number, texts in zip(batch.column("block").to_pylist(), _unpacked(batch.column("texts")), strict=True):
            if number != block:
                yield rows()
                block, keys = number, keys[:0]
            codes, bounds = _characters(texts.column("text").to_pylist())
            ends, contexts = _parts(codes, _distinct(codes, _places(bounds))[0])
            keys = pd.unique(np.concatenate([keys, *ends, *contexts]))
    yield rows()


class _Shard:
    """What the models say of the runs of one block: sorted hashes, and for each language their places and counts."""

    def __init__(self, runs: pa.Table, size: int) -> None:
        self.keys, at = np.unique(runs.column("key").to_numpy().view(np.uint64), return_inverse=True)
        lang = runs.column("lang").to_numpy()
        order = np.argsort(lang, kind="stable")
        cuts = np.searchsorted(lang[order], np.arange(size + 1))
        values = [runs.column(x).to_numpy() for x in ("n", "total", "kinds")]
        self.languages = [(at[own], [x[own] for x in values]) for own in (order[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))]

    def _at(self, hashes: np.ndarray) -> np.ndarray:
        """Places of hashes; one past the end for unknown ones."""
        at = np.searchsorted(self.keys, hashes)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == hashes[known]
        return np.where(known, at, len(self.keys))

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Mean negative log probability of a character, by text and language; and whether a text has letters."""
        codes, bounds = _characters(texts)
        places = _places(bounds)
        first, number = _distinct(codes, places)
        ends, contexts = ([self._at(x) for x in part] for part in _parts(codes, first))
        edges = np.searchsorted(places, bounds)
        text, length = np.repeat(np.arange(len(texts)), np.diff(edges)), np.maximum(np.diff(edges), 1)
        out = np.zeros((len(texts), len(self.languages)))
        for column, (own, values) in enumerate(self.languages):
            n, total, kinds = (np.zeros(len(self.keys) + 1) for _ in values)
            n[own], total[own], kinds[own] = values
            chance = np.full(len(first), FLOOR)
            for end, context in zip(ends, contexts, strict=True):
                among = total[context]
                lower = (np.maximum(n[end] - DISCOUNT, 0) + DISCOUNT * kinds[context] * chance) / np.maximum(among, 1)
                chance = np.where(among > 0, lower, chance)
            out[:, column] = np.bincount(text, -np.log(chance)[number], len(texts)) / length
        return out, np.diff(np.concatenate([[0], np.cumsum(codes != 32)])[bounds]) > 0


def _scores(texts: Iterator[pa.RecordBatch], runs: pa.Table, languages: list[str]) -> Iterator[pa.RecordBatch]:
    shard, names = _Shard(runs, len(languages)), np.array(languages, dtype=object)
    for batch in texts:
        entropies, letters = shard.entropies(batch.column("text").to_pylist())
        lowest = entropies.min(axis=1)
        score = 1 / np.exp(lowest[:, None] - entropies).sum(axis=1)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(np.where(letters, names[entropies.argmin(axis=1)], UNKNOWN), pa.string()),
            pa.array(np.where(letters, score, 0.0)), pa.array(lowest, mask=~letters)],
            ["doc_id", "lang_pred", "score", "entropy"])


def _score(documents: DataFrame, languages: list[str], runs: DataFrame) -> DataFrame:
    """Best language of each text, its share of the likelihood, and its entropy.

    Models of up to BROADCAST_ROWS runs go to all tasks. Larger ones are joined
    with blocks of texts; the result is the same.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    if runs.count() <= BROADCAST_ROWS:
        small = documents.sparkSession.sparkContext.broadcast(runs.toArrow())
        return texts.mapInArrow(lambda batches: _scores(slices(batches), small.value, languages), _RESULT)
    blocks = stored(texts.mapInArrow(_packed, "block long, texts binary"))
    found = blocks.mapInArrow(_needed, "block long, key long").join(runs, "key")
    score = lambda block, own: pa.Table.from_batches(_scores(_unpacked(block.column("texts")), own, languages))
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(score, _RESULT)


def fit_languages(documents: DataFrame) -> LanguageModels | None:
    """Count all documents with a text and a language; None if they have no characters.

    One text in 5 is first left out, to learn which entropies texts have that
    were not counted: 0.5% of them are to be rejected, or as few as their number
    can tell. A language without such texts rejects none.
    """
    apart = F.pmod(F.xxhash64("text"), F.lit(FOLDS)) == 0
    known = documents.where("text is not null and lang is not null").select("text", "lang", apart.alias("apart"))
    counts = stored(known.mapInArrow(_counted, "lang string, run string, n long, others long").groupBy("lang", "run").agg(
        F.sum("n").alias("n"), F.sum("others").alias("others")))
    languages = sorted(x.lang for x in counts.select("lang").distinct().collect())
    if not languages:
        return None
    others = counts.where("others > 0").select("lang", "run", F.col("others").alias("n"))
    unseen = _score(known.where("apart").withColumn("doc_id", F.lit(0)), languages, language_runs(others, languages))
    limits = unseen.where("entropy is not null").groupBy("lang_pred").agg(F.percentile_approx("entropy", 1 - REJECTED).alias("limit"))
    return LanguageModels(languages, language_runs(counts, languages), {x.lang_pred: x.limit for x in limits.collect()})


def identify_languages(documents: DataFrame, models: LanguageModels | None) -> DataFrame:
    """Name the language whose model finds a text most likely.

    Needs doc_id (integer) and text. Returns a row for each input row: doc_id,
    lang_pred (`und` for null texts and texts without letters), score (share
    of that language's likelihood per character among all, 0 for `und`) and
    rejected (`und`, or less like its language than 99.5% of texts that are
    taken for it).
    """
    if models is None:
        return documents.select(F.col("doc_id").cast("long"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                                F.lit(True).alias("rejected"))
    limit = F.lit(float("inf"))
    for lang, value in models.limits.items():
        limit = F.when(F.col("lang_pred") == lang, value).otherwise(limit)
    return _score(documents, models.languages, models.runs).select(
        "doc_id", "lang_pred", "score", F.coalesce(F.col("entropy") > limit, F.lit(True)).alias("rejected"))


def identify_languages_job(spark: SparkSession, path: str) -> DataFrame:
    """Language of every document; a fifth of the ids is held out from learning."""
    documents = spark.read.parquet(f"{path}/documents.parquet")
    held = held_out(5, 0)
    return identify_languages(documents, fit_languages(documents.where(~held))).select(
        "doc_id", F.coalesce(held, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")
