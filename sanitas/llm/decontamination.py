"""Benchmark passages in training documents, found by spaced seeds.

A mask picks some of up to thirteen consecutive words and ignores the others,
so two passages that differ in an ignored word still have equal seed hashes.
Items of the benchmark are taken in blocks of bounded size; each block travels
to the tasks as sorted arrays, and one pass over the documents looks every
position up. Around each hit, the passage is compared with the item word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm.storage import bounded, stored
from sanitas.llm.words import PUNCTUATION, mix, slices, split_words

#: Positions that each mask compares. Wherever three of 15 words are changed, or
#: two of 13 or 14, a mask fits between them.
MASKS = ((0, 1, 2, 4, 5, 6, 7), (0, 1, 2, 5, 8, 9, 10), (0, 1, 3, 5, 7, 10, 11), (0, 1, 3, 6, 7, 9, 12), (0, 1, 3, 8, 9, 11, 12),
         (0, 5, 6, 7, 8, 9, 11))
#: With these, the same holds for two changes in 11 or 12 words.
SHORT_MASKS = ((0, 1, 3, 6, 7, 9), (0, 2, 3, 5, 7, 9), (0, 1, 2, 4, 5, 6))
#: Items of fewer words have to be there word for word.
LEAST_WORDS = 11
#: A passage counts if 12 of 15 consecutive words agree (12 of 15 scaled down
#: for shorter items).
WINDOW, AGREE = 15, 0.8
#: Words of benchmark items searched in one pass over the documents.
BLOCK_WORDS = 500_000


def masks_for(size: int) -> tuple[tuple[int, ...], ...]:
    """Masks that find every match of an item of so many words."""
    if size < LEAST_WORDS:
        return (tuple(range(size)),) if size else ()
    return MASKS + SHORT_MASKS if size < 13 else MASKS


def _seeds(hashes: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    size = max(0, len(hashes) - mask[-1])
    total = np.full(size, sum(1 << x for x in mask), dtype=np.uint64)
    for place in mask:
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[place:place + size]
    return mix(total)


def _index(texts: list[str]) -> dict:
    """Sorted seeds of some items, with the word position of each, and the masks in use."""
    words = split_words(pa.array(texts, pa.string()), PUNCTUATION, lower=True)
    hashes = words.hashes()
    owner = np.repeat(np.arange(len(texts)), words.counts())
    sizes = words.counts()
    users: dict[tuple[int, ...], list[int]] = {}
    for size in np.unique(sizes).tolist():
        for mask in masks_for(size):
            users.setdefault(mask, []).append(size)
    seeds, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for mask, lengths in users.items():
        found = _seeds(hashes, mask)
        first, last = owner[:len(found)], owner[len(owner) - len(found):]
        inside = np.flatnonzero((first == last) & np.isin(sizes, lengths)[first])
        seeds.append(found[inside])
        places.append(inside)
    seeds, places = np.concatenate(seeds), np.concatenate(places)
    order = np.argsort(seeds, kind="stable")
    return {"hashes": hashes, "bounds": words.bounds, "owner": owner, "seeds": seeds[order], "places": places[order],
            "masks": list(users)}


def _overlap(text: np.ndarray, item: np.ndarray, shift: int) -> int:
    """Most equal words in a window, with the item laid over the text at `shift`; 0 if too few."""
    low, high = max(0, -shift), min(len(item), len(text) - shift)
    width = min(WINDOW, len(item))
    if high - low < width:
        return 0
    equal = np.cumsum(np.concatenate([[0], text[low + shift:high + shift] == item[low:high]]))
    best = int((equal[width:] - equal[:-width]).max())
    return int(equal[-1]) if best >= (AGREE * width if width >= LEAST_WORDS else width) else 0


def _search(index: dict[str, np.ndarray], items: list[int]) -> tuple[Callable, str]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, places, bounds, owner = (index[x] for x in ("seeds", "places", "bounds", "owner"))
        # Leading bits of the seeds, in a table with room for 16 times as many.
        drop = np.uint64(64 - max(16, (16 * len(seeds)).bit_length()))
        present = np.zeros(1 << (64 - int(drop)), dtype=bool)
        present[seeds >> drop] = True
        for batch in slices(batches):
            words = split_words(batch.column("text"), PUNCTUATION, lower=True)
            hashes, best = words.hashes(), {}
            tried = set()
            for mask in index["masks"]:
                found = _seeds(hashes, mask)
                here = np.flatnonzero(present[found >> drop])
                first = np.searchsorted(seeds, found[here], side="left")
                last = np.searchsorted(seeds, found[here], side="right")
                rows = np.searchsorted(words.bounds, here, side="right") - 1
                for at, a, b, row in zip(here.tolist(), first.tolist(), last.tolist(), rows.tolist(), strict=True):
                    for place in places[a:b].tolist():
                        item = int(owner[place])
                        shift = (at - int(words.bounds[row])) - (place - int(bounds[item]))
                        whole = best.get((row, item), (0, 0))[0] == bounds[item + 1] - bounds[item]
                        if whole or (row, item, shift) in tried:
                            continue
                        tried.add((row, item, shift))
                        text = hashes[words.bounds[row]:words.bounds[row + 1]]
                        equal = _overlap(text, index["hashes"][bounds[item]:bounds[item + 1]], shift)
                        if equal > best.get((row, item), (0, 0))[0]:
                            best[row, item] = (equal, shift)
            rows = pa.array([row for row, _ in best], pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(rows), pa.array([items[item] for _, item in best], pa.int64()),
                pa.array([x for x, _ in best.values()], pa.int64()),
                pa.array([int(bounds[i + 1] - bounds[i]) for _, i in best], pa.int64()),
                pa.array([max(0, x) for _, x in best.values()], pa.int64())],
                ["doc_id", "item_id", "equal_words", "item_words", "first_word"])
    return run


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    ids, texts, size = [], [], 0
    for item_id, text in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += text.count(" ") + 1
        if size >= BLOCK_WORDS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find documents that hold a passage of a benchmark item.

    Needs doc_id (integer) and text, and item_id (integer) and text. Words are
    runs of letters and digits in lower case. An item matches if, laid over the
    text at some place, at least 80% of 15 consecutive words agree (of all its
    words, if it is shorter). Items of fewer than 11 words match only word for
    word; one of a single common word thus matches many texts. Null and empty
    texts match nothing.

    Returns a row for each document row and item that match: doc_id, item_id,
    equal_words, item_words and first_word (word of the text where the item begins).
    """
    found = None
    for items, texts in _blocks(benchmark):
        part = documents.select("doc_id", "text").mapInArrow(
            _search(_index(texts), items),
            "doc_id long, item_id long, equal_words long, item_words long, first_word long")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return documents.sparkSession.createDataFrame(
            [], "doc_id long, item_id long, equal_words long, item_words long, first_word long")
    return found


def without_benchmarks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, unchanged."""
    found = bounded(stored(benchmark_overlaps(documents, benchmark).select("doc_id").distinct()))
    return documents.join(found, "doc_id", "left_anti").select(*(F.col(f"`{x}`") for x in documents.columns))


def benchmark_overlaps_job(spark: SparkSession, path: str) -> DataFrame:
    """Documents that leak benchmark items, with the items."""
    return benchmark_overlaps(spark.read.parquet(f"{path}/documents.parquet"),
                              spark.read.parquet(f"{path}/benchmark.parquet"))
