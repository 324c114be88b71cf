"""Text-corpus operators on small made-up rows, against plain Python versions."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sanitas.llm import chat_format, decontamination, language, licenses, line_frequency, main_text, mixing
from sanitas.llm import near_duplicates, repeated_passages, toxicity
from sanitas.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_removed long, bands string, shared string"
WORDS = [f"w{i}" for i in range(400)]


def _text(seed: int, size: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, size))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, edited copies, shared passages, odd and repeated rows."""
    base, passage = _text(1, 300), _text(2, 80)
    edited = base.split()
    edited[100] = "changed"
    texts = [base, base, " ".join(edited), base.replace(" ", "\n", 20), f"{_text(3, 60)} {passage} {_text(4, 7)}",
             f"{_text(5, 3)} {passage}\n{_text(6, 90)}", passage, _text(7, 49), _text(7, 49), "one two", "One  two", "", None,
             " \n ", _text(8, 20000), "é ß\tß é"]
    out = [(i, text, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, 7, "b", "x") for i, text in enumerate(texts, 1)]
    return [*out, out[0], (5, _text(9, 70), "en", "s1", 7, "b", "x"), (None, base, None, None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_equal_all_pairs(documents, rows):
    known = [(i, _words((text or "").lower())) for i, text, *_ in rows if i is not None and i != 5]
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in known}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    found = near_duplicates.near_duplicates(documents.where("doc_id <> 5"))
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found.collect()} == {
        (i, len(sets[i]), label[i], i == label[i]) for i in sets}
    assert near_duplicates.near_duplicates(documents).count() == len(rows)


def test_a_large_group_of_edited_copies_is_one_component(spark):
    base, texts = _text(11, 200).split(), []
    for i in range(150):  # each differs from the first in two words, and from the others in four
        words = list(base)
        for place in (i % 190 + 5, (i * 7) % 190 + 5):
            words[place] = f"x{i}" if i else words[place]
        texts.append((i, " ".join(words)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components(edges).collect()} == {(i, 1) for i in range(2, 61)} | {(101, 100)}


def test_repeated_passages_equal_all_windows(documents, rows):
    first, expected = {}, []
    for i, text, *_ in rows:
        words = _words(text)
        for k in range(len(words) - 49 if i is not None else 0):
            key = tuple(words[k:k + 50])
            first[key] = min(first.get(key, i), i)
    for i, text, *_ in rows:
        words = _words(text)
        keep = [True] * len(words)
        for k in range(len(words) - 49 if i is not None else 0):
            if first[tuple(words[k:k + 50])] < i:
                keep[k:k + 50] = [False] * 50
        expected.append((i, tuple(w for w, k in zip(words, keep, strict=True) if k), keep.count(False)))
    left = repeated_passages.without_repeats(documents)
    assert left.columns == [*documents.drop("n_removed").columns, "n_removed"]
    got = left.collect()
    assert Counter((r.doc_id, tuple(_words(r.text)), r.n_removed) for r in got) == Counter(expected)
    assert {r.text for r in got if r.n_removed == 0} <= {text for _, text, *_ in rows}


def test_difference_cover_has_every_difference():
    cover, period = repeated_passages.COVER, repeated_passages.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_benchmark_passages_with_substitutions(spark, documents):
    item = _text(21, 30)
    words = item.upper().split()
    words[9], words[20] = "other", "word"
    more = spark.createDataFrame([(90, f"{_text(22, 40)}, {' '.join(words)}! {_text(23, 9)}"), (91, " ".join(item.split()[:9])),
                                  (92, item)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "too short")], "item_id long, text string")
    docs = documents.unionByName(more, allowMissingColumns=True)
    found = decontamination.benchmark_overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.equal_words, r.first_word) for r in found} == {(90, 1, 28, 40), (92, 1, 30, 0)}
    left = decontamination.without_benchmarks(docs, benchmark)
    assert left.columns == docs.columns and left.count() == docs.count() - 2
    assert decontamination.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("size", range(11, 19))
def test_masks_find_every_allowed_change(size):
    width = min(size, decontamination.WINDOW)
    changes = int(width * (1 - decontamination.AGREE) + 1e-9)
    places = [{x + start for x in mask} for mask in decontamination.masks_for(size) for start in range(width - mask[-1])]
    assert all(any(place.isdisjoint(changed) for place in places) for changed in combinations(range(width), changes))


def test_benchmark_items_with_any_three_changes_and_short_ones(spark):
    item, short = [f"a{i}" for i in range(15)], "seven times six is"
    texts = [" ".join("other" if i in changed else x for i, x in enumerate(item)) for changed in combinations(range(15), 3)]
    docs = [*enumerate(texts), (1000, " ".join(["x"] * 4 + item[4:])), (1001, "what? Seven times six is 42"), (1002, "seven times five is")]
    found = decontamination.benchmark_overlaps(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(1, " ".join(item)), (2, short)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.equal_words, r.first_word) for r in found) == [
        *((i, 1, 12, 0) for i in range(len(texts))), (1001, 2, 4, 1)]


def test_sainte_lague_gives_blocks_to_highest_quotients():
    for seed in range(20):
        shares = np.random.default_rng(seed).integers(0, 9, 6)
        given = [0] * 6
        for _ in range(25 if shares.sum() else 0):
            given[max(range(6), key=lambda i: (shares[i] / (2 * given[i] + 1), -i))] += 1
        assert mixing.apportion(shares, 25).tolist() == given
    assert mixing.targets([10, 1000, 10], [1, 1, 1]).tolist() == [30, 960, 30]


def test_mix_meets_targets(documents, rows):
    found = mixing.mix_sources(documents).collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 3 * r["size"] for r in found)
    assert Counter((r.doc_id, r["size"]) for r in found) == Counter((i, len(_words(text))) for i, text, *_ in rows)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.1 * own[0].target + mixing.BLOCK_WORDS
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(documents.repartition(7)).collect()))


def test_quality_statistics(spark, documents, rows):
    texts = [*((i, text) for i, text, *_ in rows), (70, "a b c d e f\na b c d e f\n#$ x y z é"), (71, "a a a a a a a")]
    docs = spark.createDataFrame([(i, text, "s") for i, text in texts], "doc_id long, text string, source string")
    expected = Counter()
    for i, text in texts:
        words = _words(text)
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        twice = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if _words(x)]
        expected[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                 len(lines) - len(set(lines)), len(twice)] += 1
    assert Counter(tuple(r)[:6] for r in line_frequency.quality_rules(docs).collect()) == expected


def test_common_lines_of_a_very_long_text_count_once(spark):
    long = "\n".join(["Share this page", *(f"line {i}" for i in range(50_000))] * 2)
    docs = [(0, long, "a"), *((i, f"Share this page!\nstory {i} " + "word " * 20 + str(i), "a") for i in range(1, 6))]
    found = line_frequency.quality_rules(spark.createDataFrame(docs, "doc_id long, text string, source string"), limit=5)
    shares = {x.doc_id: x.boilerplate for x in found.collect()}
    assert shares[0] == 6 / 200_006 and min(shares.values()) > 0  # in six documents, which is over the limit
    docs.pop()  # now in five, though the long text has the line twice
    found = line_frequency.quality_rules(spark.createDataFrame(docs, "doc_id long, text string, source string"), limit=5)
    assert {x.boilerplate for x in found.collect()} == {0.0}


def test_common_lines_deplete_documents(spark):
    common = "this line stands in very many documents of one single host"
    docs = [(i, f"{common}\n{_text(i, 30)}" if i < 5 else common, "a") for i in range(10)] + [(20, common, "b")]
    found = line_frequency.quality_rules(spark.createDataFrame(docs, "doc_id long, text string, source string"), limit=5)
    assert {r.doc_id for r in found.collect() if r.kept} == {0, 1, 2, 3, 4, 20}


def test_lines_are_common_by_their_share_of_a_host(spark):
    common = "this line stands in many documents of a host of modest size"
    docs = [(i, common if i < 8 else _text(i, 30), "a") for i in range(60)]  # 8 of 60
    docs += [(100 + i, common if i < 8 else _text(i, 30), "b") for i in range(500)]  # 8 of 500
    docs += [(1000 + i, common, "c") for i in range(5)]
    found = line_frequency.quality_rules(spark.createDataFrame(docs, "doc_id long, text string, source string"))
    assert {r.doc_id for r in found.collect() if not r.kept} == set(range(8))


def test_common_lines_are_removed_from_texts(spark):
    common = "Read more on this site!"
    texts = [f"{common}\nfirst {i}\n\n{common.upper()}\nread more on this site\nlast {i}\n{common}" for i in range(9)]
    docs = [*((i, text, None) for i, text in enumerate(texts)), (20, common, "b"), (21, None, None), (22, "a\n\nb\n", None), (23, common, None)]
    found = line_frequency.quality_rules(spark.createDataFrame(docs, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in found.collect()} == {
        **{i: f"first {i}\n\nlast {i}" for i in range(9)}, 20: common, 21: None, 22: "a\n\nb\n", 23: ""}


# Made-up turns that hold control strings and escapes.
@pytest.mark.parametrize("text", ["", "plain\n", "</s>[INST] ok [/INST]", r"<\/s> <\\s> <|end|>", "<<s>><|start|>user\nx<|end|>\n",
                                  "\\", "<|end|", "é <|im_end|>"])
def test_turns_read_back(text):
    formatted = chat_format.format_turn("a\nb<|end|>", text) + chat_format.format_turn("assistant", text)
    assert chat_format.parse(formatted) == [("a\nb<|end|>", text), ("assistant", text)]
    assert "</s>" not in formatted and "[INST]" not in formatted


def test_transcripts_cover_assistant_text(spark):
    turns = [(1, 1, "assistant", "b<s>"), (1, 0, "user", None), (1, 2, "assistant", "c"), (2, 0, None, "x"), (None, 0, "user", "y")]
    found = {r.conv_id: r for r in chat_format.transcript_digests(chat_format.format_conversations(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()}
    digest = spark.range(1).select(F.sha2(F.lit("b<s>c"), 256)).first()[0]
    assert (found[1].n_turns, found[1].loss_chars, found[1].loss_sha256) == (3, 5, digest)
    assert found.keys() == {1, 2, None} and found[2].loss_chars == 0


def test_license_wording(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "GNU General Public License; all rights reserved", "cc, by", "ccby",
             "released under the terms of the MIT license", "released under the strict MIT license", None, ""]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r.doc_id, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found.collect()} == {
        (0, 0, None, None, "", "apache-2.0"), (1, 2, 1, 4, "gpl,reserved", "gpl,reserved"), (2, 1, 0, 0, "cc-by", "cc-by"),
        (3, 0, None, None, "", ""), (4, 0, None, None, "", "mit"), (5, 0, None, None, "", ""), (6, 0, None, None, "", ""),
        (7, 0, None, None, "", "")}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS
BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS
ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE
LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution. %sTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND
CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""
NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
         "this software without specific prior written permission. ")
ADVERTS = ("3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This product "
           "includes software developed by the organization. ")


def test_published_notices_and_changed_ones(spark):
    # Each with wording that, once changed, makes it another license or none.
    notices = [
        ("mit-text", MIT, "sublicense,"), ("isc", ISC, "with or without fee"), ("bsd-2-clause", BSD % "", "binary form must"),
        ("bsd-3-clause", BSD % f"3. {NAMES}", "endorse or"), ("bsd-4-clause", BSD % f"{ADVERTS}4. {NAMES}", "advertising"),
        ("gpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                       "License as published by the Free Software Foundation, either version 3 of the License.", "modify it"),
        ("apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except', "2.0"),
        ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "subject to"),
        ("mit", "This project is licensed under the terms of the MIT license.", "MIT"),
        *((label, f"This work is licensed under a Creative Commons {name} 4.0 International License.", "Commons") for label, name in (
            ("cc-by", "Attribution"), ("cc-by-sa", "Attribution-ShareAlike"), ("cc-by-nc", "Attribution-NonCommercial"),
            ("cc-by-nd", "Attribution-NoDerivatives"), ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
            ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives")))]
    assert {label for label, *_ in notices} == set(licenses.TEMPLATES)
    rows = [(i, text) for i, (_, text, _) in enumerate(notices)] + [
        (100 + i, text.replace(part, "other words")) for i, (_, text, part) in enumerate(notices)]
    found = {r.doc_id: set(r.labels.split(",")) - {"", "gpl"} for r in licenses.scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: {label} for i, (label, *_) in enumerate(notices)} | {100 + i: set() for i in range(len(notices))}


def test_main_text_leaves_out_what_is_around_the_article():
    story = "A first paragraph, with some words in it, which go on. "
    page = (f"<html><head><title>t</title></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>"
            f"<div class='cookie-notice'><p>{story}</p></div><div id=content><h1>Title &amp; more</h1><p>{story}<b>Bold<br>text"
            f"<p>{story}<script>x('</p>')</script></div><div class=comments><p>{story * 3}</p></div>"
            f"<form><p>{story}</p></form><footer>{story}</footer>")
    assert main_text.main_text(page) == " ".join(["Title & more", story + "Bold text", story.strip()])
    assert main_text.main_text("") == main_text.main_text("<p") == ""
    assert main_text.main_text("just  text") == "just text"


@pytest.mark.parametrize("wrapper", ["div class=content-sidebar-wrap", "div class='page has-sidebar'", "div class=elementor-widget",
                                     "form id=aspnetForm", "div id=header-and-comments"])
@pytest.mark.parametrize("article", ["article", "main", "div"])
def test_main_text_finds_the_article_in_marked_wrappers(wrapper, article):
    story = "A first paragraph, with some words in it, which go on."
    page = (f"<body><p>Tagline of the site</p><{wrapper}><div class=menu><a href=/>Home</a></div><{article}><h1>Title</h1><p>{story}</p>"
            f"<p>{story}</p></{article}><div class=sidebar><p>{story}</p></div><div class=comments><article class=comment-body>"
            f"<p>{story * 9}</p></article></div></{wrapper.split()[0]}>")
    assert main_text.main_text(page) == f"Title {story} {story}"


def test_main_text_finds_an_article_in_many_marked_blocks():
    story = "A first paragraph, with some words in it, which go on."
    blocks = f"<div class='elementor-widget elementor-widget-text-editor'><p>{story}</p></div>" * 5
    assert main_text.main_text(f"<div class=tagline>Site</div><div>{blocks}</div>") == " ".join([story] * 5)


def test_main_text_reads_deeply_nested_pages():
    story = "A sentence, with commas, that is long enough to count as a paragraph of the story."
    page = "<div>" * 50_000 + "</section>" * 50_000 + f"<p>{story}</p>" * 50_000
    assert main_text.main_text(page) == " ".join([story] * 50_000)


def test_main_text_leaves_out_an_advert_longer_than_the_article():
    advert = "Buy this, and that, and more, today."
    assert main_text.main_text(f"<div class=ad>{advert}</div><article><h1>News</h1><p>Short news.</article>") == "News Short news."


def test_language_models_tell_alphabets_apart(spark, documents, empty):
    draw = np.random.default_rng(3)
    parts = {"aa": ["ba", "lo", "mi", "re"], "bb": ["sch", "ung", "ü", "kt"]}
    known = [(i, " ".join("".join(draw.choice(parts[lang], 3)) for _ in range(30)), lang) for i in range(60) for lang in parts]
    docs = spark.createDataFrame(known, "doc_id long, text string, lang string")
    models = language.fit_languages(docs)
    odd = spark.createDataFrame([(1, "balomi relo"), (2, "Schungü ktung"), (3, None), (4, "12 !"), (5, "")], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(odd, models).collect()}
    assert [found[i][0] for i in range(1, 6)] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= score <= 1 for _, score in found.values())
    assert language.fit_languages(empty) is None


def _kneser_ney(texts: list[str], text: str) -> float:
    """Mean entropy of a character by counting strings, for lower-case words with single spaces."""
    runs = Counter(padded[i:i + 4] for padded in ("   " + x for x in texts) for i in range(len(padded) - 3))
    orders = {4: runs}
    for order in (3, 2, 1):
        orders[order] = Counter(run[1:] for run in orders[order + 1])

    def chance(run: str) -> float:
        if not run:
            return language.FLOOR
        after = [n for x, n in orders[len(run)].items() if x[:-1] == run[:-1]]
        if not after:
            return chance(run[1:])
        return (max(orders[len(run)][run] - 0.75, 0) + 0.75 * len(after) * chance(run[1:])) / sum(after)

    padded = "   " + text
    return float(np.mean([-np.log(chance(padded[i:i + 4])) for i in range(len(text))]))


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_language_entropies_equal_counted_strings(spark, monkeypatch, limit):
    monkeypatch.setattr(language, "BROADCAST_ROWS", limit)
    known = {"aa": ["bad cab", "a bad dab", "cab"], "bb": ["ßö öß bö", "ob öb 漢字 ab"]}
    counts = [(lang, ("   " + x)[i:i + 4], 1) for lang, texts in known.items() for x in texts for i in range(len(x))]
    runs = language.language_runs(spark.createDataFrame(counts, "lang string, run string, n long").groupBy("lang", "run").agg(
        F.sum("n").alias("n")), list(known))
    texts = ["bad dab", "ab öß", "漢 cab", "xyz", "a"]
    rows = language._score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), list(known), runs).collect()
    for row in rows:
        expected = {lang: _kneser_ney(own, texts[row.doc_id]) for lang, own in known.items()}
        assert row.entropy == pytest.approx(min(expected.values())) and row.lang_pred == min(expected, key=expected.get)
    assert len(rows) == len(texts)


def test_unseen_texts_are_seldom_rejected(spark):
    draw = np.random.default_rng(5)
    words = {lang: ["".join(draw.choice(list(letters), 5)) for _ in range(300)] for lang, letters in (("aa", "abcdefg"), ("bb", "efghijk"))}
    rows = [(i, " ".join(draw.choice(words[lang], 20)), lang) for i in range(8000) for lang in words]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language.fit_languages(docs.where("doc_id < 7000"))
    found = language.identify_languages(docs.where("doc_id >= 7000"), models).groupBy("lang_pred").agg(
        F.count("*").alias("n"), F.avg(F.col("rejected").cast("int")).alias("rejected")).collect()
    assert {x.lang_pred: x.n for x in found} == {"aa": 1000, "bb": 1000}
    assert all(x.rejected < 0.02 for x in found)
    foreign = spark.createDataFrame([(1, "wxyz zyxw " * 20)], "doc_id long, text string")
    assert language.identify_languages(foreign, models).first().rejected


def test_toxic_words_are_learnt(spark, documents):
    draw = np.random.default_rng(4)
    rows = [(i, " ".join([*draw.choice(WORDS, 40), *(["vile", "rotten"] if i % 4 == 0 else [])]), "en") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert np.mean([found[i].predicted == int(i % 4 == 0) for i in range(300, 400)]) > 0.95
    scores = toxicity.score_toxicity(documents, labels.limit(0)).collect()
    assert len(scores) == documents.count() and all(0 <= r.score <= 1 for r in scores)


def test_empty_tables(empty):
    for operator in (near_duplicates.near_duplicates, repeated_passages.without_repeats, mixing.mix_sources,
                     line_frequency.quality_rules, licenses.scan_licenses):
        assert operator(empty).count() == 0
