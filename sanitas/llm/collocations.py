"""Phrase collocations: word pairs and triples that occur together more than apart.

Mining follows the SON scheme. The corpus is dealt into a few shards, and each
shard is mined completely at a support lowered in proportion: a phrase that is
frequent in the corpus reaches the lowered support in one shard at least. Within
a shard, longer phrases are only counted where the shorter ones inside them are
frequent. The union of what the shards find, less what they show to be too rare in
all, is then counted over the whole corpus, by the words themselves.

Mining works on hashes and hands on what it finds as a bitmap of fixed size. Equal
hashes or a crowded bitmap let needless phrases through to the last
count, which drops them; they never lose one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanitas.llm.storage import stored
from sanitas.llm.words import Words, mix, slices, split_words

LONGEST = 3
SHARDS = 4
#: Each level of mining leaves a bitmap of 8 MB.
BITMAP_BITS = 1 << 26
#: Mining counts by so many bits of a hash, with the shard's number below them.
_KEY_BITS, _SHARD_BITS = 40, 2
#: Hashes that a task gathers before it counts them.
_GATHERED = 1 << 22

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _BREAKS.copy()
_BETWEEN[[0x20, 0x09]] = True


class _Slice:
    """Words of one slice of documents, which of them a phrase may join, and their languages."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.words: Words = split_words(batch.column("text"), _BETWEEN, lower=True)
        encoded = pc.fill_null(batch.column("lang"), "und").dictionary_encode()
        self.languages = encoded.dictionary
        codes = encoded.indices.to_numpy(zero_copy_only=False)
        self.language = np.repeat(codes, self.words.counts())
        breaks = np.concatenate([[0], np.cumsum(_BREAKS[self.words.data])])
        # Every text ends with a line break, so phrases never cross documents.
        self.joined = np.append(breaks[self.words.starts[1:]] == breaks[self.words.ends[:-1]], False)

    def hashes(self) -> np.ndarray:
        """One hash for each word together with its language."""
        salt = [int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in self.languages.to_pylist()]
        return mix(self.words.hashes() + np.array(salt, dtype=np.uint64)[self.language])

    def phrases(self, found: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length: where phrases start whose shorter parts were found, and their hashes.

        `found` holds the bitmaps of the lengths mined so far; phrases of one
        word more than that come last and are not looked up.
        """
        words = self.hashes()
        starts, keys = np.arange(len(words)), words
        for length in range(1, LONGEST + 1):
            if length > 1:
                # Both parts of a word less have to be frequent: the one from here and the one from the next word.
                here = np.zeros(len(words) + 1, dtype=bool)
                here[starts] = True
                ok = here[starts + 1] & self.joined[starts]
                starts, keys = starts[ok], keys[ok]
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + words[starts + length - 1])
            if length > len(found):
                yield starts, keys
                return
            ok = _holds(found[length - 1], keys)
            starts, keys = starts[ok], keys[ok]
            yield starts, keys


def _holds(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys & np.uint64(BITMAP_BITS - 1)
    return (bitmap[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def _mine(found: Broadcast):
    """Counts of the phrases one word longer than those found, by shard and hash."""

    def count(gathered: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(gathered) & np.uint64((1 << _KEY_BITS) - 1), return_counts=True)
        keys = (keys.view(np.int64) << _SHARD_BITS) + TaskContext.get().partitionId() % SHARDS
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in slices(batches):
            *_, (_, keys) = _Slice(batch).phrases(found.value)
            gathered.append(keys)
            size += len(keys)
            if size >= _GATHERED:
                yield count(gathered)
                gathered, size = [], 0
        if size:
            yield count(gathered)

    return run


def _bitmap(keys: DataFrame) -> np.ndarray:
    """Mark the slots of all keys; at most BITMAP_BITS / 64 numbers reach the driver."""
    slot = F.col("key").bitwiseAND(BITMAP_BITS - 1)
    marks = keys.groupBy(F.shiftright(slot, 6).alias("place")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP_BITS // 64, dtype=np.int64)
    bitmap[marks["place"].to_numpy()] = marks["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _count(found: Broadcast):
    """Exact counts of all phrases found, and of all words, by language."""

    def rows(part: _Slice) -> Iterator[pa.RecordBatch]:
        words = part.words
        offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
        text = pa.LargeStringArray.from_buffers(
            len(words.starts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(words.data[~_BETWEEN[words.data]])))
        encoded = text.dictionary_encode()
        spelled, size = encoded.dictionary, max(1, len(encoded.dictionary))
        # A code stands for one word of one language.
        pairs, codes = np.unique(part.language.astype(np.int64) * size + encoded.indices.to_numpy(), return_inverse=True)
        for length, (starts, _) in enumerate(part.phrases(found.value), 1):
            keys = codes[starts]
            for place in range(1, length):
                if place > 1 and len(pairs) >> 21:  # three codes of so many words do not fit a number
                    keys = np.unique(keys, return_inverse=True)[1]
                keys = keys * len(pairs) + codes[starts + place]
            _, first, counts = np.unique(keys, return_index=True, return_counts=True)
            columns = [spelled.take(pa.array(pairs[codes[starts[first] + place]] % size)) for place in range(length)]
            phrase = pc.binary_join_element_wise(*columns, pa.scalar(" ", pa.large_string()))
            language = part.languages.take(pa.array(pairs[codes[starts[first]]] // size))
            yield pa.RecordBatch.from_arrays(
                [language.cast(pa.string()), pa.array(np.full(len(first), length, dtype=np.int32)), phrase.cast(pa.string()),
                 pa.array(counts)], ["lang", "size", "phrase", "n"])
        totals = np.bincount(part.language, minlength=len(part.languages))
        yield pa.RecordBatch.from_arrays(
            [part.languages.cast(pa.string()), pa.array(np.zeros(len(totals), dtype=np.int32)),
             pa.nulls(len(totals), pa.string()), pa.array(totals.astype(np.int64))], ["lang", "size", "phrase", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            part = _Slice(batch)
            if len(part.words.starts):
                yield from rows(part)

    return run


def phrase_counts(documents: DataFrame, min_count: int = 10) -> DataFrame:
    """Exact counts of every phrase of up to three words that occurs `min_count` times in its language.

    Returns (lang, size, phrase, n) with `size` words to a phrase. The row of
    size 0 counts all words of the language.
    """
    docs, spark = documents.select("lang", "text"), documents.sparkSession
    lowered = -(-min_count // SHARDS)
    found: list[np.ndarray] = []
    for _ in range(LONGEST):
        counts = docs.mapInArrow(_mine(spark.sparkContext.broadcast(found)), "key long, n long")
        local = counts.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= lowered)
        # Each shard that does not report a phrase has it fewer than `lowered` times.
        union = local.groupBy(F.shiftright("key", _SHARD_BITS).alias("key")).agg(F.sum("n").alias("n"), F.count("*").alias("shards"))
        found = [*found, _bitmap(union.where(F.col("n") + (SHARDS - F.col("shards")) * (lowered - 1) >= min_count))]
    counts = docs.mapInArrow(_count(spark.sparkContext.broadcast(found)), "lang string, size int, phrase string, n long")
    return counts.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where(
        (F.col("size") == 0) | (F.col("n") >= min_count))


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Phrases with the cut that holds them together least; `counts` has all their parts."""
    words = F.split("phrase", " ")
    cuts = F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    cut = phrases.select("lang", "size", "phrase", F.col("n").alias("a"), words.alias("words"), cuts.alias("k"))
    cut = cut.withColumns({"left": F.array_join(F.slice("words", F.lit(1), F.col("k")), " "),
                           "right": F.array_join(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")), " ")})
    for side, name in (("left", "l"), ("right", "r")):
        part = counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
        cut = cut.join(part, ["lang", side])
    # Whole decimal numbers: the products may pass 64 bits, the quotient is at most a million.
    score = F.expr("(cast(1000000 as decimal(7,0)) * cast(cast(a as decimal(15,0)) * cast(a as decimal(15,0)) as decimal(30,0)))"
                   " div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    return cut.withColumn("score", score).groupBy("lang", "size", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("c")).select("lang", "size", "phrase", "a", "c.l", "c.r", "c.score")


def collocations(documents: DataFrame, min_count: int = 10, absorbed_percent: int = 50, top: int = 2000) -> DataFrame:
    """The strongest phrases of two and three words of each language.

    Needs text and lang; a null lang counts as `und`, a null text as empty.
    ASCII letters are lower-cased, texts are cut at `. , ; : ! ?` and line ends,
    and words at blanks and tabs. A phrase that occurs a times, in its language
    and `min_count` times at least, scores 1,000,000 * a * a / (l * r), rounded
    down, where l and r count the two parts of the cut that makes it lowest. A
    phrase is dropped if a longer one that holds it occurs at least
    `absorbed_percent` percent as often.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score for
    the first `top` of each language by score, then a, then phrase. Repeated
    rows count as often as they stand there; a corpus without such phrases
    returns no rows.
    """
    counts = stored(phrase_counts(documents, min_count))
    # A pair inside a triple is its first two or its last two words.
    ends = F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)))
    absorbed = (counts.where(f"size = {LONGEST}").select("lang", ends.alias("phrase"), "n").groupBy("lang", "phrase").agg(
        F.max("n").alias("longer")).join(counts.where(f"size = {LONGEST - 1}"), ["lang", "phrase"])
        .where(100 * F.col("longer") >= absorbed_percent * F.col("n")).select("lang", "phrase"))
    kept = _scored(counts.where("size > 1").join(absorbed, ["lang", "phrase"], "left_anti"), counts.where("size > 0"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n",
                                              F.col("score").cast("long").alias("score"))


def collocations_job(spark: SparkSession, path: str) -> DataFrame:
    """Collocations of every language of a corpus."""
    return collocations(spark.read.parquet(f"{path}/documents.parquet"))
