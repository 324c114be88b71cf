"""Misspelled names of people and medications: reference SQL, brute force and hand cases."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from sanitas.operators import matching as M
from sanitas.plans import registry as R
from tests.compare import assert_same, duckdb_over

CASES = [(R.link_duplicate_people_job, R.LINK_DUPLICATE_PEOPLE_SQL),
         (R.find_misspelled_medications_job, R.FIND_MISSPELLED_MEDICATIONS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_matching_job_equals_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duckdb_over(folder), sql)


def _changes(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_close_texts_equal_all_pairs(spark):
    """Made-up texts of one to fourteen letters over a small alphabet, so that many are close."""
    draw = random.Random(4)
    texts = {"".join(draw.choices("abc", k=size)) for size in range(1, 15) for _ in range(14)}
    for text in sorted(texts)[::3]:
        place = draw.randrange(len(text) + 1)
        texts |= {text[:place] + "x" + text[place:], text[:place] + text[place + 2:] or "x"}
    rows = [(group, text) for group in (1, 2) for text in texts if group == 1 or len(text) % 2] + [(None, "abc"), (1, None)]
    found = M.close_texts(spark.createDataFrame(rows, "g int, t string"), "t", ["g"]).collect()
    got = {(r.g, *sorted((r.a, r.b)), r.cambios) for r in found}
    assert len(got) == len(found)
    assert got == {(g, a, b, _changes(a, b)) for g, a in rows for h, b in rows
                   if g and a and b and g == h and a < b and _changes(a, b) <= 2}


def test_linked_groups_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40, 1, -1)] + [(90, 91), (91, 92), (92, 90)], "a long, b long")
    assert {tuple(r) for r in M.linked_groups(links).collect()} == {(i, 2) for i in range(2, 42)} | {(i, 90) for i in (90, 91, 92)}


def test_people_are_linked_by_letters_and_birth_date(spark):
    # Made-up registry rows for the test.
    day, other = dt.date(1980, 5, 1), dt.date(1980, 5, 2)
    rows = [(7, "José", "Núñez", day, "V-1.234"), (3, "JOSE ", "NUNEZ", day, "1234"), (9, "Josse", "Nuñes", day, None),
            (12, "Jossee", "Nuñess", day, "-"), (4, "José", "Núñez", other, "1234"), (5, "123", "--", day, "5"),
            (6, None, None, day, "5"), (8, "José", "Nünez", day, "77")]
    people = spark.createDataFrame(rows, "id long, nombre string, apellido string, fecha_nacimiento date, cedula string")
    assert {tuple(r) for r in M.link_duplicate_people(people).collect()} == {(i, 3, 5, 2) for i in (3, 7, 8, 9, 12)}


def test_strengths_are_no_misspellings(spark):
    # Made-up prescriptions for the test.
    names = ["Calmadol x 250"] * 40 + ["calmadol x 25"] * 2 + ["Calmadól  X 250 "] + ["Calmadil x 250", "Kalmadil x 250"] * 2 + [" ", None]
    found = M.find_misspelled_medications(spark.createDataFrame([(x,) for x in names], "nombre string"))
    assert {tuple(r) for r in found.collect()} == {("calmadil x 250", "calmadol x 250", 2, 1), ("kalmadil x 250", "calmadol x 250", 2, 2)}
