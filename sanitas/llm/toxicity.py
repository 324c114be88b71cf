"""Toxic documents, by a small convolutional text classifier trained with numpy.

A word's embedding is the sum of two hashed vectors, one for the whole word
and one for its beginning. Filters over one, two and three words slide over
the whole text; the strongest response of each filter feeds a logistic output,
so a single phrase counts the same in a short and in a very long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm.words import PUNCTUATION, Words, slices, split_words

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 16, 16, 8, (1, 2, 3)
PREFIX_BYTES = 4
#: The classifier is fitted on at most this many labelled documents of each
#: class, none longer than SAMPLE_CHARS.
SAMPLE, SAMPLE_CHARS = 3000, 20_000
STEPS, BATCH, RATE, DECAY = 1500, 32, 0.05, 1e-4
CUT = 0.7


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two bucket numbers for each word, and where each text's words begin."""
    words = split_words(texts, PUNCTUATION, lower=True)
    heads = Words(words.data, words.starts, np.minimum(words.ends, words.starts + PREFIX_BYTES), words.bounds)
    shift = np.uint64(48)
    return np.stack([words.hashes() >> shift, heads.hashes() >> shift], axis=1).astype(np.int32), words.bounds


@dataclass
class Classifier:
    """Parameters of the network, and the rejection threshold of each language."""

    words: np.ndarray
    heads: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: float
    thresholds: dict[str | None, float]

    @classmethod
    def fresh(cls) -> Classifier:
        draw = np.random.default_rng(3)
        tables = [draw.normal(0, 0.01, (BUCKETS, SIZE)).astype(np.float32) for _ in range(2)]
        filters = draw.normal(0, 0.3, (SIZE, sum(WIDTHS) * FILTERS)).astype(np.float32)
        total = FILTERS * len(WIDTHS)
        return cls(*tables, filters, np.full(total, 0.1, np.float32), draw.normal(0, 0.3, total).astype(np.float32), 0.0, {})

    def responses(self, buckets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter at each word, with the rows where texts start and end (each ends in empty words)."""
        counts, gap = np.diff(bounds), WIDTHS[-1]
        starts = bounds[:-1] + gap * np.arange(len(counts))
        places = np.arange(len(buckets)) + gap * np.repeat(np.arange(len(counts)), counts)
        vectors = np.zeros((len(buckets) + gap * (len(counts) + 1), SIZE), dtype=np.float32)
        vectors[places] = self.words[buckets[:, 0]] + self.heads[buckets[:, 1]]
        parts, size, column, columns = vectors @ self.filters, len(vectors) - gap, 0, []
        for width in WIDTHS:
            total = parts[:size, column:column + FILTERS].copy()
            for step in range(1, width):
                total += parts[step:size + step, column + step * FILTERS:column + (step + 1) * FILTERS]
            columns.append(total)
            column += width * FILTERS
        return np.concatenate(columns, axis=1), starts, starts + counts + 1

    def scores(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        found, starts, ends = self.responses(buckets, bounds)
        found = np.concatenate([found, found[-1:]])
        best = np.maximum.reduceat(found, np.stack([starts, ends], axis=1).ravel(), axis=0)[::2]
        return 1 / (1 + np.exp(-(np.maximum(best + self.bias, 0) @ self.output + self.offset)))


def _step(model: Classifier, memory: dict, buckets: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> None:
    """One gradient step. Only the words at the strongest responses get gradients."""
    found, starts, ends = model.responses(buckets, bounds)
    at = np.array([found[a:b].argmax(axis=0) for a, b in zip(starts, ends, strict=True)])
    best = np.maximum(np.take_along_axis(found, at + starts[:, None], axis=0) + model.bias, 0)
    score = 1 / (1 + np.exp(-(best @ model.output + model.offset)))
    slope = ((score - labels) / len(labels)).astype(np.float32)
    back = slope[:, None] * model.output * (best > 0)
    change = {"output": best.T @ slope + DECAY * model.output, "bias": back.sum(axis=0),
              "filters": DECAY * model.filters}
    rows, parts, column = [], [], 0
    counts = np.diff(bounds)
    for number, width in enumerate(WIDTHS):
        own = slice(number * FILTERS, (number + 1) * FILTERS)
        for step in range(width):
            kernel = slice(column, column + FILTERS)
            inside = at[:, own] + step < counts[:, None]
            chosen = buckets[np.where(inside, bounds[:-1, None] + at[:, own] + step, 0)] if len(buckets) else None
            if chosen is not None:
                weight = np.where(inside, back[:, own], 0)
                vectors = model.words[chosen[..., 0]] + model.heads[chosen[..., 1]]
                change["filters"][:, kernel] += np.einsum("nf,nfs->sf", weight, vectors)
                rows.append(chosen.reshape(-1, 2))
                parts.append((weight[..., None] * model.filters[:, kernel].T).reshape(-1, SIZE))
            column += FILTERS
    for name, value in change.items():
        memory[name] = memory.get(name, 1e-6) + value ** 2
        getattr(model, name)[...] -= RATE * value / np.sqrt(memory[name])
    model.offset -= RATE * float(slope.sum())
    for side, name in enumerate(("words", "heads") if rows else ()):
        table = getattr(model, name)
        touched, where = np.unique(np.concatenate(rows)[:, side], return_inverse=True)
        total = np.zeros((len(touched), SIZE), dtype=np.float32)
        np.add.at(total, where, np.concatenate(parts))
        past = memory.setdefault(name, np.full((BUCKETS, SIZE), 1e-6, dtype=np.float32))
        past[touched] += total ** 2
        table[touched] -= RATE * total / np.sqrt(past[touched])


def _threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The cut with fewest errors; in the middle of the gap that it falls in."""
    order = np.argsort(scores)
    scores, labels = scores[order], labels[order]
    errors = np.concatenate([[0], np.cumsum(labels)]) + np.concatenate([np.cumsum((1 - labels)[::-1])[::-1], [0]])
    best = np.flatnonzero(errors == errors.min())[-1]
    edges = np.concatenate([[0.0], scores, [1.0]])
    return float((edges[best] + edges[best + 1]) / 2)


def train(parts: list[np.ndarray], labels: list[int], languages: list[str | None]) -> Classifier:
    """Fit the network on four fifths of the rows and calibrate thresholds on the rest.

    Each row is the bucket numbers of its words. A language with fewer than 10
    calibration rows of either label, and a null language, take the threshold
    found over all languages.
    """
    model, marks = Classifier.fresh(), np.array(labels, dtype=np.float32)
    draw = np.random.default_rng(5)
    order = draw.permutation(len(parts))
    fit, rest = order[len(order) // 5:], order[:len(order) // 5]

    def batch(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = [parts[i] for i in chosen]
        return np.concatenate([np.zeros((0, 2), np.int32), *own]), np.cumsum([0, *map(len, own)])

    memory: dict = {}
    # Half of each batch is toxic, however rare such rows are.
    sides = [fit[marks[fit] == x] for x in (0, 1)]
    for _ in range(STEPS if all(map(len, sides)) else 0):
        chosen = np.concatenate([draw.choice(x, BATCH // 2) for x in sides])
        _step(model, memory, *batch(chosen), marks[chosen])
    scores = np.concatenate([np.zeros(0), *(model.scores(*batch(rest[i:i + BATCH])) for i in range(0, len(rest), BATCH))])
    tongues = np.array([languages[i] or "" for i in rest], dtype=object)
    for name in {"", *tongues}:
        own = tongues == name if name else np.ones(len(rest), dtype=bool)
        enough = min(marks[rest][own].sum(), (1 - marks[rest][own]).sum()) >= 10
        if enough or not name:
            model.thresholds[name] = _threshold(scores[own], marks[rest][own]) if enough else CUT
    return model


def _scored(model: Classifier):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = model.scores(*_buckets(batch.column("text"))).astype(float)
            yield batch.drop_columns(["text"]).append_column("score", pa.array(scores))
    return run


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace texts by the bucket numbers of their words, two for each word."""
    for batch in slices(batches):
        buckets, bounds = _buckets(batch.column("text"))
        words = pa.ListArray.from_arrays(pa.array((2 * bounds).astype(np.int32)), pa.array(buckets.ravel()))
        yield batch.drop_columns(["text"]).append_column("words", words)


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> Classifier:
    """Train on a bounded sample of labelled documents, the same one in every run.

    `labels` has doc_id and toxic (0 or 1; null rows are left out). The sample
    takes up to SAMPLE documents of each class by a hash of their ids.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("toxic = 1").orderBy(*order).limit(SAMPLE).unionByName(
        known.where("toxic = 0").orderBy(*order).limit(SAMPLE))
    # Tasks hash the words: the driver never holds a text.
    rows = (documents.where(F.length("text") <= SAMPLE_CHARS).join(F.broadcast(chosen), "doc_id")
            .select("doc_id", F.xxhash64("text").alias("tie"), "toxic", "lang", "text")
            .mapInArrow(_hashed, "doc_id long, tie long, toxic long, lang string, words array<int>")
            .toArrow().sort_by([("doc_id", "ascending"), ("tie", "ascending")]))
    parts = [row.values.to_numpy().reshape(-1, 2) for chunk in rows.column("words").chunks for row in chunk]
    return train(parts, rows.column("toxic").to_pylist(), rows.column("lang").to_pylist())


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score how likely each document is toxic, as `labels` (doc_id, toxic) marks it; see score_texts."""
    return score_texts(documents, fit_toxicity(documents, labels))


def score_texts(documents: DataFrame, model: Classifier) -> DataFrame:
    """Score how likely each document is toxic with a trained classifier.

    Needs doc_id (integer), text and lang. The score comes from the text alone
    and lies between 0 and 1; null and empty texts get the score of no words.
    Returns a row for each input row: doc_id, score, predicted (1 from a score
    of 0.7) and rejected (by the threshold of the row's language).
    """
    cuts = F.create_map(*(F.lit(x) for pair in model.thresholds.items() for x in pair))
    cut = F.coalesce(F.try_element_at(cuts, F.coalesce("lang", F.lit(""))), F.lit(model.thresholds[""]))
    return (documents.select("doc_id", "text", "lang").mapInArrow(_scored(model), "doc_id long, lang string, score double")
            .select("doc_id", "score", (F.col("score") >= CUT).cast("int").alias("predicted"),
                    (F.col("score") >= cut).alias("rejected")))


def held_out(parts: int, part: int):
    """Whether a row belongs to the part of the ids that nothing is learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def toxicity_job(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from learning."""
    labels = spark.read.parquet(f"{path}/labels.parquet").where(~held_out(3, 1))
    scores = score_toxicity(spark.read.parquet(f"{path}/documents.parquet"), labels)
    return scores.select("doc_id", F.coalesce(held_out(3, 1), F.lit(False)).alias("held_out"), "score", "predicted", "rejected")
