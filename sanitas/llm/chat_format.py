"""Chat transcripts as training text, proven by reading them back.

A turn is written as `<|start|>role`, a line break, its text and `<|end|>`.
Control strings inside a text get a backslash after their first character.
Every turn is parsed again before it leaves its task; where the parser does
not give back the source, the text is escaped, and it has to come back then.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strings that chat templates or tokenizers may read as control tokens.
CONTROL = ("<|start|>", "<|end|>", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "<unk>", "[INST]",
           "[/INST]", "<<SYS>>", "<</SYS>>")
_TAILS = "|".join(re.escape(x[1:]) for x in CONTROL)
_PLAIN = re.compile("|".join(map(re.escape, CONTROL)))
_ESCAPE = re.compile(rf"([<\[])(\\*)(?={_TAILS})")
_UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={_TAILS})")
_TURN = re.compile(r"<\|start\|>([^\n]*)\n(.*?)<\|end\|>\n", re.DOTALL)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted transcript; fails on anything else."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        turns.append((unquote(found[1]), _UNESCAPE.sub(r"\1\2", found[2])))
        at = found.end()
    return turns


def _write(role: str, text: str) -> str:
    return f"<|start|>{quote(role, safe=' ')}\n{text}<|end|>\n"


def _reads_back(formatted: str, role: str, text: str) -> bool:
    try:
        return parse(formatted) == [(role, text)]
    except ValueError:
        return False


def format_turn(role: str, text: str) -> str:
    """Format one turn so that it reads back as it was and holds no foreign control string."""
    formatted = _write(role, text)
    if _PLAIN.search(text) or not _reads_back(formatted, role, text):
        formatted = _write(role, _ESCAPE.sub(r"\1\\\2", text))
        if not _reads_back(formatted, role, text):
            raise ValueError("a turn cannot be read back")
    return formatted


def _formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
        out = [format_turn(role, text) for role, text in zip(roles, texts, strict=True)]
        # The loss covers the text of assistant turns, without the markers.
        spans = [(x.index("\n") + 1, len(x) - len("<|end|>\n")) if role == "assistant" else (0, 0)
                 for role, x in zip(roles, out, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("turn"), pa.array(out, pa.string()),
             *(pa.array([x[i] for x in spans], pa.int64()) for i in range(2))],
            ["conv_id", "turn", "formatted", "loss_start", "loss_end"])


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format each turn of each conversation.

    Needs conv_id and turn (integers), role and text; null roles and texts are
    empty. Returns a row for each turn: conv_id, turn, formatted, and the
    characters of it that training should predict (loss_start to loss_end,
    equal where there are none). Joined in the order of turn, then formatted,
    the pieces are the transcript, which `parse` reads as a whole too.
    """
    return conversations.select(
        "conv_id", "turn", *(F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text"))).mapInArrow(
        _formatted, "conv_id long, turn long, formatted string, loss_start long, loss_end long")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read sorted transcripts back piece by piece; only running digests are held."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    done, open_id, state = [], None, None

    def close() -> None:
        if state:
            done.append([open_id, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]])

    def flush() -> pa.RecordBatch:
        columns = list(zip(*done, strict=True)) or [[] for _ in names]
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], names)

    for batch in batches:
        for conv_id, formatted, start, end in zip(*(batch.column(x).to_pylist() for x in (
                "conv_id", "formatted", "loss_start", "loss_end")), strict=True):
            if state is None or conv_id != open_id:
                close()
                open_id, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in parse(formatted):
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
            loss = _UNESCAPE.sub(r"\1\2", formatted[start:end])
            state[2] += len(loss)
            state[3].update(loss.encode())
            state[4] += len(formatted)
        yield flush()
    close()
    yield flush()


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations read back as.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break
    for each turn), loss_chars and loss_sha256 (all text under the loss mask)
    and formatted_chars. Turns stream through in order, so a very long
    conversation takes one task some time but no memory.
    """
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                  "loss_sha256 string, formatted_chars long"))
