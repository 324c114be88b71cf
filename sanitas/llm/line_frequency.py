"""Quality rules from text statistics and from lines that recur across documents.

Runs in built-in column functions only. Lines are reduced to a hash of their
letters and digits; a line that a certain share of a host's documents have is
boilerplate. It is removed from the texts, and a document that is left with too
little is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm.storage import bounded, stored

WORD = r"[^\x20\x09-\x0D]+"
#: A line is boilerplate in more than this share of its host's documents, and in
#: more than LINE_LIMIT documents of any host; but never in LEAST_LINES or fewer.
LINE_SHARE, LINE_LIMIT, LEAST_LINES = 0.02, 100, 5
#: Share of its words that a document has to keep once boilerplate is gone.
LEFT = 0.5
MIN_WORDS = 10
REPEAT_WORDS = 5


def _repeated_words(repeats: Column) -> Column:
    """Words that windows starting at these sorted positions cover."""
    start = F.struct(F.lit(-REPEAT_WORDS).alias("last"), F.lit(0).cast("long").alias("total"))
    step = lambda acc, at: F.struct(at.alias("last"), (acc["total"] + F.least(F.lit(REPEAT_WORDS), at - acc["last"])).alias("total"))
    return F.aggregate(repeats, start, step, lambda acc: acc["total"])


def text_statistics(documents: DataFrame, keep: list[str]) -> DataFrame:
    """Word, symbol and repetition counts of each text; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))
    rows = documents.select(
        *keep, F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"), lines.alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    rows = rows.select(
        *keep, "n_symbols", F.size("words").alias("n"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda x: F.xxhash64(x)).alias("hashes"))
    window = lambda i: F.struct(F.xxhash64(F.slice("hashes", i + 1, REPEAT_WORDS)).alias("h"), i.alias("at"))
    places = F.when(F.col("n") >= REPEAT_WORDS, F.sequence(F.lit(0), F.col("n") - REPEAT_WORDS)).otherwise(
        F.array().cast("array<int>"))
    rows = rows.withColumn("windows", F.sort_array(F.transform(places, window))).drop("hashes")
    twice = F.filter("windows", lambda x, i: F.coalesce(
        (F.get("windows", i - 1)["h"] == x["h"]), F.lit(False)) | F.coalesce(F.get("windows", i + 1)["h"] == x["h"], F.lit(False)))
    rows = rows.withColumn("repeats", F.sort_array(F.transform(twice, lambda x: x["at"])))
    return rows.select(*keep, F.col("n").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
                       _repeated_words(F.col("repeats")).alias("n_repeat_words"))


def _boilerplate(documents: DataFrame, limit: int) -> DataFrame:
    """The lines of each text that are common on its host: their places, and their share of its words."""
    plain = lambda x: F.trim(F.regexp_replace(F.lower(x), r"[^\p{L}\p{N}]+", " "))
    size = lambda x: F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit(""))) + 1
    line = lambda x, i: F.struct(F.when(x != "", F.xxhash64("source", x)).alias("key"), i.alias("at"), size(x).alias("size"))
    keys = ["doc_id", "text_key", F.xxhash64("source").alias("host")]
    # Sorted, equal lines of a text stand together and the first of them counts it.
    texts = documents.where("text is not null").select(
        *keys, F.sort_array(F.transform(F.transform(F.split("text", "\n", -1), plain), line)).alias("lines"))
    first = lambda x, i: F.coalesce(F.get("lines", i - 1)["key"] != x["key"], F.lit(True))
    lines = texts.select("doc_id", "text_key", "host", F.inline(F.transform("lines", lambda x, i: F.struct(
        x["key"].alias("key"), x["at"].alias("at"), x["size"].alias("size"), first(x, i).alias("first"))))).where("key is not null")
    lines = stored(lines)
    hosts = bounded(stored(documents.groupBy(F.xxhash64("source").alias("host")).agg(F.count("*").alias("size"))))
    least = F.greatest(F.lit(LEAST_LINES), F.least(F.lit(limit), LINE_SHARE * F.col("size")))
    often = lines.where("first").groupBy("key").agg(F.count("*").alias("n"), F.first("host").alias("host"))
    common = bounded(stored(often.where(F.col("n") > LEAST_LINES).join(hosts, "host").where(F.col("n") > least)
                            .select("key", F.lit(True).alias("common"))))
    return lines.join(common, "key", "left").groupBy("doc_id", "text_key", "host").agg(
        (F.sum(F.when(F.col("common"), F.col("size")).otherwise(0)) / F.sum("size")).alias("boilerplate"),
        F.sort_array(F.collect_set(F.when(F.col("common"), F.col("at")))).alias("places"))


def _without_lines(text: Column, places: Column) -> Column:
    """A text without the lines at these sorted places."""
    # What stands between one removed line and the next.
    starts = F.concat(F.array(F.lit(0)), F.transform(places, lambda x: x + 1))
    spans = lambda lines: F.arrays_zip(starts.alias("start"), F.concat(places, F.array(F.size(lines))).alias("end"))
    left = lambda lines: F.flatten(F.transform(spans(lines), lambda x: F.slice(lines, x["start"] + 1, x["end"] - x["start"])))
    # As an element of an array, the lines are split once and not for each span.
    return F.when(F.size(places) > 0, F.array_join(F.transform(F.array(F.split(text, "\n", -1)), left)[0], "\n")).otherwise(text)


def quality_rules(documents: DataFrame, limit: int = LINE_LIMIT) -> DataFrame:
    """Judge documents by their statistics and by what boilerplate leaves of them.

    Needs doc_id, text and source (the host; null is a host of its own). Lines
    are compared without case and punctuation, and count once per row of
    `documents`, so that repeated rows count as several documents. A
    line is common in more than 2% of its host's documents or more than `limit`
    of them, and in 6 at least.
    Null texts have no words and fail; so do texts of fewer than 10 words and
    texts of which repeated 5-word windows cover more than a fifth.

    Returns a row for each input row: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, boilerplate (share of words in
    common lines), kept, and text without its common lines. The counts are those
    of the whole text.
    """
    rows = documents.select("doc_id", "text", "source", F.xxhash64("text").alias("text_key"), F.xxhash64("source").alias("host"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    share = F.coalesce("boilerplate", F.lit(0.0))
    left = (share <= 1 - LEFT) & ((1 - share) * F.col("n_words") >= MIN_WORDS)
    own = _boilerplate(rows, limit).select(F.col("doc_id").alias("d"), F.col("text_key").alias("t"), F.col("host").alias("h"), "boilerplate", "places")
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("t")) & (F.col("host") == F.col("h"))
    return (text_statistics(rows, ["doc_id", "text_key", "host", "text"])
            .join(own, same, "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), share.alias("boilerplate"), (~failed & left).alias("kept"),
                    _without_lines(F.col("text"), F.coalesce("places", F.array().cast("array<int>"))).alias("text")))


def quality_rules_job(spark: SparkSession, path: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return quality_rules(spark.read.parquet(f"{path}/documents.parquet")).drop("text")
