"""Collocations, similar sets and tokenizer alignment against plain Python versions, on made-up rows."""

from __future__ import annotations

import os
import re
import tracemalloc
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sanitas.llm import set_join, token_alignment
from sanitas.llm.collocations import collocations
from sanitas.llm.set_join import similar_sets

SCHEMA = "doc_id long, text string, lang string, source string, n long, link_a string, signature string"


def _frame(spark, rows):
    return spark.createDataFrame([(i, text, lang, None, 7, "x", "y") for i, text, lang in rows], SCHEMA).repartition(5)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# ---------------------------------------------------------------- collocations


def _strongest(rows, min_count, top):
    found, words = Counter(), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text)):
            split = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(split)
            found.update((lang, tuple(split[i:i + size])) for size in (1, 2, 3) for i in range(len(split) - size + 1))
    often = {key: n for key, n in found.items() if len(key[1]) > 1 and n >= min_count}
    ranked = defaultdict(list)
    for (lang, phrase), a in often.items():
        if any(len(other) > len(phrase) and tongue == lang and phrase in (other[:2], other[1:]) and 100 * n >= 50 * a
               for (tongue, other), n in often.items()):
            continue
        score, cut = min((1_000_000 * a * a // (found[lang, phrase[:k]] * found[lang, phrase[k:]]), k) for k in range(1, len(phrase)))
        ranked[lang].append((-score, -a, " ".join(phrase).encode(), found[lang, phrase[:cut]], found[lang, phrase[cut:]]))
    return {(lang, rank, phrase.decode(), -a, left, right, words[lang], -score) for lang, phrases in ranked.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:top], 1)}


def test_collocations_equal_plain_counts(spark):
    draw = np.random.default_rng(3)
    words = ["the", "The", "of", "new york", "New York city", "São Paulo", "a.b", "end.\nStart", "x\ty", "ß z", "?", "one, two"]
    rows = [(i, " ".join(draw.choice(words, 40, p=draw.dirichlet(np.ones(12)))), ["en", "de", None, "und", ""][i % 5])
            for i in range(60)]
    rows += [(60, None, "en"), (61, "", None), (62, " \n\t.", "en"), (63, "york city " * 3000, "en"), rows[0], rows[0]]
    for min_count, top in ((10, 2000), (3, 7), (1, 50)):
        found = collocations(_frame(spark, rows), min_count, top=top)
        assert sorted(tuple(r) for r in found.collect()) == sorted(_strongest(rows, min_count, top))


def test_collocations_of_nothing(spark):
    assert collocations(_frame(spark, [])).count() == 0
    assert collocations(_frame(spark, [(1, None, None), (2, "once", "en")])).count() == 0


# ---------------------------------------------------------------- similar sets


def _sets(rows):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", _lower(text)) for i, text, _ in rows}
    return {i: {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set() for i, w in split.items()}


def _grouped(sets, percent):
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {(i, len(sets[i]), label[i]) for i in sets}


def _edited(draw, words, changes):
    out = list(words)
    for place in draw.integers(0, len(out), changes):
        out[place] = f"x{draw.integers(10**9)}"
    return " ".join(out)


@pytest.mark.parametrize("percent", [90, 80])
def test_similar_sets_equal_all_pairs(spark, percent):
    draw, rows = np.random.default_rng(5), []
    for size in (1, 2, 3, 4, 12, 13, 30, 31, 60, 200, 500):
        words = [f"w{x}" for x in draw.integers(0, 300, size)]
        for changes in (0, 0, *range(1, 2 + size // 25)):
            rows.append((len(rows), _edited(draw, words, changes), None))
        rows.append((len(rows), " ".join(words[:-1]), None))
    rows += [(900, None, None), (901, "", None), (902, " \n", None), (903, "One  two", None), (904, "one two", None)]
    rows = [(1000 - i, text, lang) for i, text, lang in rows]
    found = similar_sets(_frame(spark, rows), percent)
    assert {tuple(r) for r in found.collect()} == _grouped(_sets(rows), percent)


def test_crowded_signatures_are_compared_in_blocks(spark, monkeypatch):
    """Near copies of one text that are too different for each other, but for a few pairs."""
    monkeypatch.setattr(set_join, "BLOCK", 7)
    draw, words = np.random.default_rng(6), [f"w{i}" for i in range(200)]
    rows = [(i, _edited(draw, words, 5), None) for i in range(60)]
    rows += [(100 + i, rows[i][1] + " tail", None) for i in range(0, 60, 9)]
    found = similar_sets(_frame(spark, rows))
    assert {tuple(r) for r in found.collect()} == _grouped(_sets(rows), 90)


def test_similar_sets_of_odd_ids(spark):
    assert similar_sets(_frame(spark, [])).count() == 0
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(None, text, None), (4, text, None), (4, text, None), (2, text, None), (4, "something else here", None)]
    found = sorted((tuple(r) for r in similar_sets(_frame(spark, rows)).collect()), key=str)
    assert found == [(2, 48, 2), (4, 1, 4), (4, 48, 2), (4, 48, 2), (None, 48, None)]


# ---------------------------------------------------------------- tokenizers


@pytest.fixture(scope="module")
def tokenizer_files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as definition, open(f"{folder}/piece_bpe_32k.model", "rb") as model:
        return definition.read(), model.read()


def _plain_alignment(rows, definition, model):
    first, second = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    spelled_a, spelled_b = token_alignment.ByteLevel(definition).bytes, token_alignment.Pieces(model).bytes
    out, counts = [], Counter()
    for i, text, _ in rows:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if any(b"".join(spelled[x] for x in ids) != f" {text}".encode() for ids, spelled in ((a, spelled_a), (b, spelled_b))):
            a, b = [], []
        ends_a, ends_b = (list(accumulate(len(spelled[x]) for x in ids)) for ids, spelled in ((a, spelled_a), (b, spelled_b)))
        both = sorted(set(ends_a) & set(ends_b))
        groups = [tuple(",".join(str(x) for x, end in zip(ids, ends) if low < end <= high) for ids, ends in ((a, ends_a), (b, ends_b)))
                  for low, high in zip([0, *both], both)]
        links = [(x, y) for x, end in zip(a, ends_a) for y, other in zip(b, ends_b) if end == other]
        counts.update(links)
        digest = sha256(";".join("|".join(x) for x in groups).encode()).hexdigest() if a else ""
        out.append((i, len(a), len(b), len(both), links, digest))
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return [(i, a, b, n, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for i, a, b, n, links, digest in out]


def test_alignment_equals_whole_texts(spark, tokenizer_files, monkeypatch):
    """Odd texts, among them strings that look like special tokens (made up for the test)."""
    monkeypatch.setattr(token_alignment, "_ROWS", 2)
    texts = ["hello world", "Hello, world's  end\n\n x", "<|endoftext|> </s> [INST]", "  two  blanks \t tab ", " ", "\n", "a" * 5000,
             "é ß 漢字かな 🎉👩‍👩‍👧", "\x00 \x1c nul", "blank ▁ sign", "x y   z　w", "1234 5678,90 can't WE'LL", "", None,
             "don 't  's", "é ​ q", " lead", "trail ", "hello world"]
    rows = [(i if i else None, text, None) for i, text in enumerate(texts)]
    found = token_alignment.align_tokenizers(_frame(spark, rows), *tokenizer_files)
    expected = _plain_alignment(rows, *tokenizer_files)
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted(expected, key=str)
    assert [r[1:] for r in expected if r[0] in (9, 12, 13)] == [(0, 0, 0, 0, 0, 0, "")] * 3


def test_alignment_of_nothing(spark, tokenizer_files):
    assert token_alignment.align_tokenizers(_frame(spark, []), *tokenizer_files).count() == 0
    assert token_alignment.align_tokenizers(_frame(spark, [(1, None, None)]), *tokenizer_files).first().n_links == 0


def test_alignment_keeps_no_words(spark, tokenizer_files):
    """A task's memory does not grow with the number of different words it has met."""
    draw = np.random.default_rng(5)
    batches = [pa.RecordBatch.from_pydict({"doc_id": [i], "text": [" ".join(map(str, draw.integers(10**9, 10**10, 5000)))]})
               for i in range(8)]
    run = token_alignment._aligned(spark.sparkContext.broadcast(tokenizer_files))(iter(batches))
    next(run)
    tracemalloc.start()
    try:
        assert sum(batch.num_rows for batch in run) == 7
        assert tracemalloc.get_traced_memory()[0] < 2 << 20
    finally:
        tracemalloc.stop()
