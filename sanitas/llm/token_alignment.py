"""Where two tokenizers cut the same text at the same place.

Both tokenizers encode a text, and the running byte ends of their tokens are
looked up in each other: ends that both have cut the text into groups. Tokens
of both sides whose ranges end together are linked, and every document is
measured by how common its links are in the corpus. Tasks align about a megabyte
of text at once with arrays and keep nothing of it, so their memory does not
grow with the vocabulary of the corpus.

Of two linked tokens, the shorter one's bytes end the longer one's. A vocabulary
allows only so many such pairs (fewer than its tokens have bytes), so the table
of link counts is bounded whatever the corpus holds, and is sent to all tasks.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sanitas.llm.storage import short_batches, stored
from sanitas.llm.words import slices

#: Documents whose links a task looks up at once.
_ROWS = 500

#: How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {**{chr(b): b for b in plain}, **{chr(256 + i): b for i, b in enumerate(rest)}}


class ByteLevel:
    """A byte-level tokenizer from its JSON text; special tokens inside texts are plain text."""

    def __init__(self, definition: str) -> None:
        parts, letters = json.loads(definition), _byte_letters()
        special = {x["content"] for x in parts["added_tokens"]}
        ranks = {bytes(letters[x] for x in token): i for token, i in parts["model"]["vocab"].items() if token not in special}
        merged = [ranks[bytes(letters[x] for x in "".join(pair if isinstance(pair, list) else pair.split(" ")))]
                  for pair in parts["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the vocabulary do not follow its merges")
        self.encoding = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = dict(zip(ranks.values(), ranks, strict=True))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(f" {x}") for x in texts]


class Pieces:
    """A sentence-piece model from its bytes; it puts the leading blank itself."""

    def __init__(self, model: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = self.model.IdToPiece(list(range(self.model.GetPieceSize())))
        self.bytes = {i: bytes([int(piece[3:5], 16)]) if self.model.IsByte(i) else piece.replace("▁", " ").encode()
                      for i, piece in enumerate(pieces)}

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class _Side:
    """One tokenizer's ids: how many bytes each stands for, and how it is written in decimal."""

    def __init__(self, tokenizer: ByteLevel | Pieces) -> None:
        self.encode, self.bytes = tokenizer.encode, tokenizer.bytes
        self.lengths = np.zeros(max(self.bytes) + 1, dtype=np.int64)
        self.lengths[list(self.bytes)] = [len(x) for x in self.bytes.values()]
        self.digits = np.array([b"%d" % x for x in range(len(self.lengths))])

    def spells(self, ids: list[int], text: str) -> bool:
        return b"".join(map(self.bytes.__getitem__, ids)) == f" {text}".encode()


def _bounds(rows: list[list[int]]) -> np.ndarray:
    return np.cumsum([0, *map(len, rows)])


def _flat(rows: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(rows), dtype=np.int32)


def _before(marks: np.ndarray) -> np.ndarray:
    """How many marks are set before each position, and in all."""
    return np.concatenate([[0], np.cumsum(marks)])


class _Aligner:
    """Cuts texts wherever tokens of both tokenizers end."""

    def __init__(self, definition: str, model: bytes) -> None:
        self.first, self.second = _Side(ByteLevel(definition)), _Side(Pieces(model))

    def _encoded(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Both encodings of each text; none of a text that either tokenizer does not give back."""
        full = [x for x in texts if x]
        pairs = zip(full, self.first.encode(full), self.second.encode(full), strict=True)
        kept = iter([(a, b) if self.first.spells(a, x) and self.second.spells(b, x) else ([], []) for x, a, b in pairs])
        both = [next(kept) if x else ([], []) for x in texts]
        return [a for a, _ in both], [b for _, b in both]

    def _written(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> np.ndarray:
        """A row of characters, filled up with zeros, for each token with its separator, group by group."""
        width = max(self.first.digits.itemsize, self.second.digits.itemsize)
        rows = np.zeros((len(a) + len(b), width + 1), dtype=np.uint8)
        ends_a, ends_b = (np.concatenate([[0], np.flatnonzero(x) + 1]) for x in (cut_a, cut_b))
        for side, ids, cuts, last, others in (
                (self.first, a, cut_a, "|", ends_b[_before(cut_a)[:-1]]),
                (self.second, b, cut_b, ";", ends_a[_before(cut_b)[:-1] + 1])):
            at = np.arange(len(ids)) + others
            rows[at, :side.digits.itemsize] = side.digits[ids].view(np.uint8).reshape(len(ids), side.digits.itemsize)
            rows[at, width] = np.where(cuts, ord(last), ord(","))
        return rows

    def texts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Where each text's A tokens, B tokens and groups begin, its digest, and the last tokens of all groups."""
        rows_a, rows_b = self._encoded(texts)
        at_a, at_b, a, b = _bounds(rows_a), _bounds(rows_b), _flat(rows_a), _flat(rows_b)
        # Both sides spell the same bytes, so ends can be compared across all texts at once.
        ends_a, ends_b = np.cumsum(self.first.lengths[a]), np.cumsum(self.second.lengths[b])
        cut_a, cut_b = (np.isin(x, y, assume_unique=True, kind="table") for x, y in ((ends_a, ends_b), (ends_b, ends_a)))
        written = self._written(a, b, cut_a, cut_b)
        filled = written != 0
        groups, at = written[filled].tobytes(), _before(filled.sum(axis=1))[at_a + at_b].tolist()
        digests = [sha256(groups[low:high - 1]).hexdigest() if high > low else "" for low, high in zip(at, at[1:])]
        return at_a, at_b, _before(cut_a)[at_a], digests, a[cut_a], b[cut_b]


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> _Aligner:
    return _Aligner(definition, model)


def _aligned(files: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in slices(batches):
            at_a, at_b, at_groups, digests, last_a, last_b = aligner.texts(batch.column("text").to_pylist())
            offsets = pa.array(at_groups, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *(pa.array(np.diff(x), pa.int64()) for x in (at_a, at_b, at_groups)),
                 pa.array(digests, pa.string()), *(pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (last_a, last_b))],
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "link_a", "link_b"])

    return run


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a.astype(np.int64) << 32) + b


def _measured(table: Broadcast):
    """Replace each document's links by their number, how many are their second token's best, and their summed counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _aligner.cache_clear()  # a worker that aligned texts before holds the tokenizers
        pairs, counts, best = table.value
        for batch in (whole.slice(low, _ROWS) for whole in batches for low in range(0, whole.num_rows, _ROWS)):
            last_a, last_b = (batch.column(x) for x in ("link_a", "link_b"))
            at = np.searchsorted(pairs, _pair(last_a.flatten().to_numpy(), last_b.flatten().to_numpy()))
            offsets = last_a.offsets.to_numpy().astype(np.int64) - last_a.offsets[0].as_py()
            sums = [np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)]) for x in (best, counts)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in ("doc_id", "n_a", "n_b", "n_groups")), pa.array(np.diff(offsets)),
                 *(pa.array(np.diff(x[offsets])) for x in sums), batch.column("groups_sha256")],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return run


def align_tokenizers(documents: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Align a byte-level tokenizer (A, its JSON text) with a sentence-piece model (B, its bytes) over a corpus.

    Needs doc_id (integer) and text. Both encode the text after one blank. Texts
    that are null or empty, and those that either tokenizer does not give back
    byte for byte, have no tokens.

    Returns one row for each input row: doc_id, n_a and n_b (tokens), n_groups,
    n_links, n_best (links that no other link of their B id beats in the
    corpus), count_sum (the links' counts in the corpus, added up) and
    groups_sha256, the digest of the groups written as `a,a|b;a|b,b`, empty
    without tokens.
    """
    spark = documents.sparkSession
    files = spark.sparkContext.broadcast((definition, model))
    with short_batches(spark):
        aligned = stored(documents.select("doc_id", "text").mapInArrow(
            _aligned(files), "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, link_a array<int>, link_b array<int>"))
    counts = aligned.select(F.explode(F.arrays_zip("link_a", "link_b")).alias("x")).groupBy("x.link_a", "x.link_b").agg(
        F.count("*").alias("n")).toArrow()
    last_a, last_b, totals = (counts[x].to_numpy() for x in ("link_a", "link_b", "n"))
    pairs = _pair(last_a, last_b)
    order = np.argsort(pairs)
    pairs, totals = pairs[order], totals[order]
    _, second = np.unique(last_b[order], return_inverse=True)
    highest = np.zeros(second.max(initial=-1) + 1, dtype=np.int64)
    np.maximum.at(highest, second, totals)
    table = spark.sparkContext.broadcast((pairs, totals, totals == highest[second]))
    with short_batches(spark):
        return stored(aligned.mapInArrow(
            _measured(table), "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"))


def align_tokenizers_job(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Align the tokenizers byte_bpe_50k.json and piece_bpe_32k.model of a folder (default: TOKENIZER_DIR)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as definition, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        return align_tokenizers(spark.read.parquet(f"{path}/documents.parquet"), definition.read(), model.read())
