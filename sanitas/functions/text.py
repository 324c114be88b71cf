"""Text normalisation expressions for identities, names and search."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as field devices send it: ASCII blanks plus the no-break space.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r\\u00A0]"

# Characters a person name may keep: ASCII letters, the Spanish accented
# vowels and eñe in both cases, and whitespace.
NAME_CHARS = "A-Za-záéíóúñÁÉÍÓÚÑ"

# Accented Latin letters and their unaccented base, for accent-insensitive
# word matching (lower case only; apply after ``lower``).
ACCENTED = "áàâäãåéèêëíìîïóòôöõúùûüñçý"
UNACCENTED = "aaaaaaeeeeiiiiooooouuuuncy"


# Every accented letter of the Latin alphabets with its base letter.
_DECOMPOSED = {chr(i): unicodedata.normalize("NFD", chr(i)) for i in range(0xC0, 0x250)}
LATIN_ACCENTED = "".join(c for c, parts in _DECOMPOSED.items() if len(parts) > 1)
LATIN_BASE = "".join(parts[0] for parts in _DECOMPOSED.values() if len(parts) > 1)


def blank_to_null(c: Column) -> Column:
    """NULL for NULL, empty or whitespace-only text; otherwise the text."""
    return F.when(F.regexp_replace(c, f"{WHITESPACE}+", "") != "", c)


def trimmed(c: Column) -> Column:
    """Text without edge whitespace; empty becomes NULL."""
    t = F.regexp_replace(c, f"^{WHITESPACE}+|{WHITESPACE}+$", "")
    return F.nullif(t, F.lit(""))


def digits_only(c: Column) -> Column:
    """Digits of an ID (``V-2.000.123`` -> ``2000123``); no digits gives NULL."""
    return F.nullif(F.regexp_replace(c, "[^0-9]", ""), F.lit(""))


def clean_person_name(c: Column) -> Column:
    """Keep letters and whitespace, collapse spaces, trim, capitalise words.

    Idempotent: cleaning a cleaned name returns it unchanged.
    """
    kept = F.regexp_replace(c, f"[^{NAME_CHARS} \\t\\n\\x0B\\f\\r\\u00A0]", "")
    spaced = F.regexp_replace(kept, f"{WHITESPACE}+", " ")
    return F.nullif(F.initcap(F.trim(spaced)), F.lit(""))


def fold_accents(c: Column) -> Column:
    """Lower case with Latin accents removed."""
    return F.translate(F.lower(c), ACCENTED, UNACCENTED)


def without_accents(c: Column) -> Column:
    """Lower case without accents of any Latin alphabet, written as one character or as two."""
    return F.regexp_replace(F.translate(F.lower(c), LATIN_ACCENTED, LATIN_BASE), r"\p{M}", "")


def letters_of(c: Column) -> Column:
    """Only the letters of a text, without case or accents; no letters give NULL."""
    return F.nullif(F.regexp_replace(without_accents(c), r"\P{L}", ""), F.lit(""))


def literal_substring(haystack: Column, needle: str) -> Column:
    """Case-insensitive literal substring test; ``%`` and ``_`` are not wildcards."""
    return F.contains(F.lower(haystack), F.lit(needle.lower()))
