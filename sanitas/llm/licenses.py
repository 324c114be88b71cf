"""License notices in texts, by templates with optional and replaceable parts.

A template is the notice in plain words, with `[[...]]` around wording that may
be missing and `{{n}}` where up to n words may stand. It is compiled into an
automaton over word hashes; a text is accepted where all other words match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sanitas.llm.words import PUNCTUATION, slices, split_words

#: Wording that is always looked for, and its label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_BSD = ("redistribution and use in source and binary forms with or without modification are permitted provided that the following "
        "conditions are met {{1}} redistributions of source code must retain the above copyright notice this list of conditions and the "
        "following disclaimer {{1}} redistributions in binary form must reproduce the above copyright notice this list of conditions and "
        "the following disclaimer in the documentation and or other materials provided with the distribution ")
_BSD_ADVERTS = ("{{1}} all advertising materials mentioning features or use of this software must display the following acknowledgement "
                "this product includes software developed by {{20}} ")
_BSD_NAMES = ("{{1}} neither the name of {{12}} nor the names of its contributors may be used to endorse or promote products derived from "
              "this software without specific prior written permission ")
_BSD_END = ("this software is provided by {{12}} as is and any express or implied warranties including but not limited to the implied "
            "warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {{12}} be liable for any "
            "direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute "
            "goods or services loss of use data or profits or business interruption however caused and on any theory of liability whether "
            "in contract strict liability or tort including negligence or otherwise arising in any way out of the use of this software "
            "even if advised of the possibility of such damage")


def _creative_commons(short: str, name: str) -> str:
    """Wordings of a notice by its short and its full name, for versions like 4.0 and 2.5."""
    start = "licensed under [[a]] [[the]] "
    return "\n".join(f"{start}{wording} {version}" for version in ("{{1}} 0", "2 5") for wording in (
        f"[[creative commons]] [[{name}]] [[license]] cc {short}", f"creative commons {name} [[license]] [[version]]"))


#: Notices by license, each wording on a line of its own. A wording begins with a mandatory word.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license [[the license]] version 2 0",
    "bsd-2-clause": _BSD + _BSD_END,
    "bsd-3-clause": _BSD + _BSD_NAMES + _BSD_END,
    "bsd-4-clause": _BSD + _BSD_ADVERTS + _BSD_NAMES + _BSD_END,
    "cc-by": _creative_commons("by", "attribution"),
    "cc-by-nc": _creative_commons("by nc", "attribution noncommercial"),
    "cc-by-nc-nd": _creative_commons("by nc nd", "attribution noncommercial noderivatives"),
    "cc-by-nc-sa": _creative_commons("by nc sa", "attribution noncommercial sharealike"),
    "cc-by-nd": _creative_commons("by nd", "attribution noderivatives"),
    "cc-by-sa": _creative_commons("by sa", "attribution sharealike"),
    "gpl-notice": "licensed under the [[terms of the]] gnu general public license [[as published by the free software "
                  "foundation]] [[either]] version {{1}}\n"
                  "redistribute it and or modify it under the terms of the gnu general public license",
    "isc": "permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is hereby "
           "granted provided that the above copyright notice and this permission notice appear in all copies the software is "
           "provided as is and {{12}} disclaims all warranties with regard to this software including all implied warranties of "
           "merchantability and fitness in no event shall {{12}} be liable for any special direct indirect or consequential "
           "damages or any damages whatsoever resulting from loss of use data or profits whether in an action of contract "
           "negligence or other tortious action arising out of or in connection with the use or performance of this software",
    "mit": "released under the [[terms of the]] mit license\nlicensed under the [[terms of the]] mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                "associated documentation files the software to deal in the software without restriction including without "
                "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software "
                "and to permit persons to whom the software is furnished to do so subject to the following conditions the above "
                "copyright notice and this permission notice [[including the next paragraph]] shall be included in all copies or "
                "substantial portions of the software the software is provided as is without warranty of any kind express or "
                "implied including but not limited to the warranties of merchantability fitness for a particular purpose and "
                "noninfringement in no event shall {{12}} be liable for any claim damages or other liability whether in an action "
                "of contract tort or otherwise arising from out of or in connection with the software or the use or other "
                "dealings in the software",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0",
}

_ANY = None


def _hashes(text: str) -> list[int]:
    return split_words(pa.array([text], pa.string()), PUNCTUATION, lower=True).hashes().tolist()


def compile_template(template: str) -> list[tuple[int | None, int]]:
    """States of the automaton: the word that each takes, and how many states may be skipped there.

    A state that takes any word has None in place of a hash.
    """
    states: list[tuple[int | None, int]] = []
    for optional, words, plain in re.findall(r"\[\[(.*?)\]\]|\{\{(\d+)\}\}|([^\[\{]+)", template):
        if words:
            states += [(_ANY, 1)] * int(words)
        else:
            found = _hashes(optional or plain)
            states += [(x, len(found) if optional and not i else 0) for i, x in enumerate(found)]
    return states


def accepts(states: list[tuple[int | None, int]], words: list[int]) -> bool:
    """Whether the words begin with wording that the template allows."""
    def closed(places: set[int]) -> set[int]:
        todo, seen = list(places), set()
        while todo:
            at = todo.pop()
            if at not in seen:
                seen.add(at)
                if at < len(states) and states[at][1]:
                    todo.append(at + states[at][1])
        return seen

    active = closed({0})
    for word in words[:len(states)]:
        if len(states) in active or not active:
            break
        active = closed({at + 1 for at in active if states[at][0] in (_ANY, word)})
    return len(states) in active


def _places(hashes: np.ndarray, owner: np.ndarray, phrase: list[int]) -> np.ndarray:
    """Where a phrase's words stand one after the other in one text."""
    size = max(0, len(hashes) - len(phrase) + 1)
    equal = owner[:size] == owner[len(owner) - size:]
    for step, word in enumerate(phrase):
        equal &= hashes[step:step + size] == np.uint64(word)
    return np.flatnonzero(equal)


def _scan(phrases: dict[str, str], templates: dict[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = [(_hashes(text), label) for text, label in phrases.items()]
        automata = [(label, compile_template(text)) for label, texts in templates.items() for text in texts.split("\n")]
        for batch in slices(batches):
            words = split_words(batch.column("text"), PUNCTUATION, lower=True)
            hashes, counts = words.hashes(), words.counts()
            owner = np.repeat(np.arange(batch.num_rows), counts)
            base = [set() for _ in counts]
            more = [set() for _ in counts]
            number, first, last = np.zeros(len(counts), np.int64), np.full(len(counts), 1 << 60), np.full(len(counts), -1)
            for phrase, label in wanted:
                places = _places(hashes, owner, phrase)
                rows, within = owner[places], places - words.bounds[owner[places]]
                np.add.at(number, rows, 1)
                np.minimum.at(first, rows, within)
                np.maximum.at(last, rows, within)
                for row in rows.tolist():
                    base[row].add(label)
            for label, states in automata:
                # Two mandatory words in a row lead to the few places worth a try.
                head = [states[0][0]] + ([states[1][0]] if not states[1][1] and states[1][0] is not _ANY else [])
                for place in _places(hashes, owner, head).tolist():
                    row = int(owner[place])
                    if label not in more[row] and accepts(
                            states, hashes[place:min(place + len(states), int(words.bounds[row + 1]))].tolist()):
                        more[row].add(label)
            none = number == 0
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(counts.astype(np.int64)), pa.array(number), pa.array(first, mask=none),
                pa.array(last, mask=none), pa.array([",".join(sorted(x)) for x in base]),
                pa.array([",".join(sorted(x | y)) for x, y in zip(base, more, strict=True)]),
                pa.array([1.0 if y else 0.5 if x else 0.0 for x, y in zip(base, more, strict=True)])],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
    return run


def scan_licenses(documents: DataFrame, phrases: dict[str, str] | None = None,
                  templates: dict[str, str] | None = None) -> DataFrame:
    """Find license wording in each text.

    Needs doc_id (integer) and text; null texts are empty. Words are runs of
    letters and digits, ASCII letters in lower case. Returns a row for each
    input row: doc_id, n_words, n_base (places of PHRASES), first_word and
    last_word (of those places, from 0; null if none), base_labels, labels
    (with those of accepted templates; both sorted and joined by commas) and
    score: 1 if a template is accepted, 0.5 if only phrases occur, else 0.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _scan(phrases or PHRASES, templates or TEMPLATES),
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, score double")


def scan_licenses_job(spark: SparkSession, path: str) -> DataFrame:
    """License labels of every document."""
    return scan_licenses(spark.read.parquet(f"{path}/documents.parquet"))
