"""Misspelled names: texts within two changes of each other, and what the registry does with them.

A change is one character inserted, deleted or replaced. A text cut into three
pieces and changed twice keeps one piece whole, shifted by at most two places. So
each text is filed under its pieces, the other is looked up by the parts of it
that may equal such a piece, and only texts that meet are compared in full. The
number of keys per text is fixed, however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanitas.functions.text import WHITESPACE, blank_to_null, digits_only, letters_of, without_accents

MAX_CHANGES = 2
PIECES = MAX_CHANGES + 1

# A piece of the shorter text can lie so many places further on in the longer
# one: the changes before it and behind it must not be more than two in all.
_SHIFTS = [(longer, piece, shift) for longer in range(MAX_CHANGES + 1) for piece in range(PIECES)
           for shift in range(-MAX_CHANGES, MAX_CHANGES + 1) if abs(shift) + abs(longer - shift) <= MAX_CHANGES]


def _piece(length: Column, piece: Column) -> tuple[Column, Column]:
    """Start (from 0) and size of a piece; the last ones take what does not divide."""
    size, left = F.floor(length / PIECES).cast("int"), length % PIECES
    late = F.greatest(F.lit(0), piece - (PIECES - left))
    return piece * size + late, size + F.when(piece >= PIECES - left, 1).otherwise(0)


def close_texts(texts: DataFrame, text: str, within: list[str]) -> DataFrame:
    """Pairs of different texts at most two changes apart, among rows equal in ``within``.

    ``texts`` holds each text once per group. Returns ``within``, ``a``, ``b``
    (each pair once, the shorter text first) and ``cambios``. Rows with a NULL
    in ``within`` or ``text`` match nothing.
    """
    rows = texts.select(*within, F.col(text).alias("t"), F.length(text).alias("n"))
    start, size = _piece(F.col("n"), F.col("piece"))
    filed = rows.select(*within, F.col("t").alias("a"), "n", F.explode(F.array(*map(F.lit, range(PIECES)))).alias("piece")) \
        .withColumn("part", F.substring("a", start + 1, size)).withColumnRenamed("n", "shorter")
    shifts = F.explode(F.array(*[F.struct(F.lit(x).alias("longer"), F.lit(y).alias("piece"), F.lit(z).alias("shift"))
                                 for x, y, z in _SHIFTS]))
    looked = rows.select(*within, F.col("t").alias("b"), "n", shifts.alias("s")).select(*within, "b", "n", "s.*") \
        .withColumn("shorter", F.col("n") - F.col("longer")).filter("shorter > 0")
    start, size = _piece(F.col("shorter"), F.col("piece"))
    looked = looked.withColumn("start", start + F.col("shift")).withColumn("size", size) \
        .filter("start >= 0 and start + size <= n").withColumn("part", F.substring("b", F.col("start") + 1, F.col("size")))
    met = filed.join(looked.select(*within, "b", "n", "shorter", "piece", "part"), [*within, "shorter", "piece", "part"])
    changes = F.levenshtein("a", "b", MAX_CHANGES)
    return met.filter((F.col("shorter") < F.col("n")) | (F.col("a") < F.col("b"))).filter(changes >= 0) \
        .select(*within, "a", "b", changes.alias("cambios")).distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id reaches over any chain of links: ``id, grupo``.

    ``links`` has integer columns ``a`` and ``b``. Each pass takes the smallest
    label around every id and then that label's own label, so chains shorten by
    half. Passes start from checkpointed rows.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.select(F.col("a").alias("id"), F.col("a").alias("grupo")).distinct()
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("grupo").alias("near"))
        moved = labels.join(near, labels["id"] == near["a"]).select(
            "id", F.least("grupo", "near").alias("via"), F.col("grupo").alias("before"))
        onward = moved.select(F.col("id").alias("via"), F.col("via").alias("grupo"))
        labels = moved.join(onward, "via").select("id", "grupo", "before").checkpoint()
        if labels.filter("grupo <> before").isEmpty():
            return labels.select("id", "grupo")


def link_duplicate_people(patients: DataFrame) -> DataFrame:
    """Patients who may be one person: same birth date, and names at most two changes apart.

    Name and surname are compared as one run of letters, without case or
    accents. Links chain up to groups. Returns one row per patient in a group
    of two or more: ``paciente_id``, ``grupo`` (its lowest patient id),
    ``miembros`` and ``cedulas``, its distinct national IDs. Patients without a
    letter in their name or without a birth date are in no group.
    """
    people = patients.select("id", "fecha_nacimiento", letters_of(F.concat_ws("", "nombre", "apellido")).alias("letras"),
                             digits_only(F.col("cedula")).alias("cedula")).filter("letras IS NOT NULL AND fecha_nacimiento IS NOT NULL")
    # People with equal names and birth dates are one entry of the comparison.
    key = ["fecha_nacimiento", "letras"]
    entries = people.groupBy(*key).agg(F.min("id").alias("primero")).checkpoint()
    pairs = close_texts(entries, "letras", ["fecha_nacimiento"])
    for side in ("a", "b"):
        ids = entries.select("fecha_nacimiento", F.col("letras").alias(side), F.col("primero").alias(f"id_{side}"))
        pairs = pairs.join(ids, ["fecha_nacimiento", side])
    groups = linked_groups(pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))
    entries = entries.join(groups, entries["primero"] == groups["id"], "left").select(
        *key, F.coalesce("grupo", "primero").alias("grupo"))
    people = people.join(entries, key)
    sizes = people.groupBy("grupo").agg(F.count("*").alias("miembros"), F.count_distinct("cedula").alias("cedulas")) \
        .filter("miembros > 1")
    return people.join(sizes, "grupo").select(F.col("id").alias("paciente_id"), "grupo", "miembros", "cedulas")


def find_misspelled_medications(medications: DataFrame, times: int = 10) -> DataFrame:
    """Medication names that look like misspellings of a name used ``times`` as often.

    Names are compared without case, accents or extra white space. A name is
    suspect if a much more common one has the same digits in the same order and
    is at most two changes away, so a strength is never taken for another.
    Returns ``nombre``, the most likely ``sugerido`` (fewest changes, then most
    prescriptions, then first by letters), ``recetas`` of the name and
    ``cambios``.
    """
    written = blank_to_null(without_accents(F.col("nombre")))
    spaced = F.trim(F.regexp_replace(written, f"{WHITESPACE}+", " "))
    names = medications.select(spaced.alias("nombre")).filter("nombre IS NOT NULL").groupBy("nombre").agg(
        F.count("*").alias("recetas")).withColumn("cifras", F.regexp_replace("nombre", "[^0-9]", "")).checkpoint()
    pairs = close_texts(names, "nombre", ["cifras"]).select("a", "b", "cambios")
    either = pairs.union(pairs.select("b", "a", "cambios")).toDF("nombre", "sugerido", "cambios")
    usual = names.select(F.col("nombre").alias("sugerido"), F.col("recetas").alias("uso"))
    rated = either.join(names.select("nombre", "recetas"), "nombre").join(usual, "sugerido").filter(
        F.col("uso") >= times * F.col("recetas"))
    best = F.min(F.struct("cambios", -F.col("uso"), "sugerido")).alias("x")
    return rated.groupBy("nombre", "recetas").agg(best).select("nombre", "x.sugerido", "recetas", "x.cambios")
