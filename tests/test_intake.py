"""The registry intake against a model that takes one registration at a time."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from sanitas.operators.intake import register_patients
from sanitas.operators.registry import clean_identities
from sanitas.plans.documents import run_intake
from sanitas.sources.documents import read_documents
from sanitas.sources.schemas import SCHEMAS, VISIT_DOCUMENT
from sanitas.sources.tables import open_dataset


def _digits(text):
    return re.sub("[^0-9]", "", text or "") or None


def _iso(text):
    try:
        return dt.date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
    except ValueError:
        return None


def _broken(p):
    short = any(len((p[c] or "").strip(" \t\n\x0b\f\r\xa0")) < 2 for c in ("nombre", "apellido"))
    age, born = p["edad"], p["fecha_nacimiento"]
    return (short or (age is not None and not 0 <= age <= 120) or (born is not None and not _iso(born))
            or p["sexo"] not in (None, "Masculino", "Femenino", "Otro") or (age is None and born is None)
            or any(d["posee_certificado_conapdis"] and not (d["numero_certificado"] or "").strip() for d in p["discapacidades"] or []))


def _one_by_one(people, disabled, sectors, records):
    """Apply the records in order; returns their outcomes and the resulting people and disabilities."""
    outcomes, next_id = [], max(people, default=0) + 1
    for names, p in records:
        cedula, guardian = _digits(p["cedula"]), _digits(p["cedula_representante"])
        outcomes.append("rechazado")
        if _broken(p) or None in names:
            continue
        born = _iso(p["fecha_nacimiento"]) if p["fecha_nacimiento"] else dt.date(2026 - p["edad"], 1, 1)
        if cedula:
            found = min((i for i, x in people.items() if _digits(x["cedula"]) == cedula), default=None)
        else:
            found = min((i for i, x in people.items() if x["activo"] and (x["nombre"], x["apellido"], x["fecha_nacimiento"])
                         == (*names, born)), default=None)
            if found and guardian and _digits(people[found]["cedula_representante"]) not in (None, guardian):
                continue
        outcomes[-1] = "actualizado" if found else "nuevo"
        if not found:
            found, next_id = next_id, next_id + 1
            people[found] = dict.fromkeys(("sexo", "telefono", "sector_id", "direccion", "cedula_representante"), None) | {
                "cedula": cedula, "nombre": names[0], "apellido": names[1], "fecha_nacimiento": born, "activo": True}
        person = people[found]
        if cedula:
            person.update(nombre=names[0], apellido=names[1], fecha_nacimiento=born, activo=True)
        sent = {"sexo": p["sexo"], "telefono": p["telefono"] or None, "sector_id": sectors.get(p["sector"]),
                "direccion": p["direccion"] or None, "cedula_representante": guardian}
        person.update({k: v for k, v in sent.items() if v is not None})
        if p["discapacidades"] is not None:
            disabled[found] = {d["discapacidad_id"] for d in p["discapacidades"] if d["discapacidad_id"] is not None}
    return outcomes, people, disabled


COLUMNS = ["cedula", "nombre", "apellido", "fecha_nacimiento", "sexo", "telefono", "sector_id", "direccion", "cedula_representante",
           "activo"]


def _compare(spark, db, docs):
    result = register_patients(db, docs)
    rows = [r for r in docs.collect() if r["paciente"] is not None]
    rows.sort(key=lambda r: (r["recibido_en"], r["lote"], r["seq"]))
    cleaned = clean_identities(spark.createDataFrame(
        [(i, None, None, r["paciente"]["nombre"], r["paciente"]["apellido"]) for i, r in enumerate(rows)],
        "id long, cedula string, cedula_representante string, nombre string, apellido string"))
    names = {r["id"]: (r["nombre"], r["apellido"]) for r in cleaned.collect()}
    disabled: dict = {}
    for r in db.paciente_discapacidades.collect():
        disabled.setdefault(r["paciente_id"], set()).add(r["discapacidad_id"])
    outcomes, people, disabled = _one_by_one(
        {r["id"]: r.asDict() for r in db.pacientes.collect()}, disabled, {r["nombre"]: r["id"] for r in db.sectores.collect()},
        [(names[i], r["paciente"]) for i, r in enumerate(rows)])
    got = result.outcome.collect()
    assert sorted((r["lote"], r["seq"], r["resultado"]) for r in got) == sorted(
        (r["lote"], r["seq"], x) for r, x in zip(rows, outcomes, strict=True))
    assert all((r["paciente_id"] is None) == (r["resultado"] == "rechazado") for r in got)
    after = result.pacientes.collect()
    assert len({r["id"] for r in after}) == len(after)
    assert sorted((tuple(r[c] for c in COLUMNS) for r in after), key=str) == sorted(
        (tuple(x[c] for c in COLUMNS) for x in people.values()), key=str)
    sets = {}
    for r in result.paciente_discapacidades.collect():
        sets.setdefault(r["paciente_id"], []).append(r["discapacidad_id"])
    assert sorted(sorted(x) for x in sets.values()) == sorted(sorted(x) for x in disabled.values() if x)
    assert result.rejected.count() == outcomes.count("rechazado")
    assert result.audit.count() == len({r["paciente_id"] for r in got} - {None})
    return outcomes


@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_intake_equals_one_by_one(spark, request, which):
    folder = request.getfixturevalue(which)
    _compare(spark, open_dataset(spark, folder), read_documents(spark, folder))


@pytest.mark.parametrize("seed", [1, 2])
def test_records_that_depend_on_each_other(spark, small_dir, seed):
    """Made-up records of few people, so that names move between them and guardians clash."""
    draw, day = random.Random(seed), dt.datetime(2025, 7, 1)
    names, births = ["Ana", "Ana ", "Bea", "Cleo", "1"], ["2020-01-01", "2021-05-05", "2021-02-31", None]

    def record():
        return {"cedula": draw.choice([None, None, "-", "11", "V-1.1", "22", "33"]), "nombre": draw.choice(names), "apellido": "Ruiz",
                "edad": draw.choice([5, 6, None]), "fecha_nacimiento": draw.choice(births), "sexo": draw.choice([None, "Otro", "M"] + ["Femenino"] * 5),
                "telefono": draw.choice([None, "", "0414", "0212"]), "sector": draw.choice([None, "nowhere"]),
                "cedula_representante": draw.choice([None, None, "7", "V-7", "8"]),
                "discapacidades": draw.choice([None, [], [{"discapacidad_id": 3}], [{"discapacidad_id": 1, "posee_certificado_conapdis": True}]])}

    def row(schema, values):
        return tuple(row(f.dataType, values[f.name]) if f.name == "paciente" else
                     [tuple(d.get(x.name) for x in f.dataType.elementType) for d in values[f.name]]
                     if f.name == "discapacidades" and values.get(f.name) is not None else values.get(f.name) for f in schema.fields)

    docs = spark.createDataFrame([row(VISIT_DOCUMENT, {"lote": "a", "seq": i, "recibido_en": day, "paciente": record()})
                                  for i in range(300)], VISIT_DOCUMENT)
    people = [{"id": i, "cedula": draw.choice([None, "22", "44"]), "nombre": draw.choice(["Ana", "Bea", "Cleo"]), "apellido": "Ruiz",
               "fecha_nacimiento": draw.choice([dt.date(2020, 1, 1), dt.date(2021, 1, 1)]), "activo": draw.choice([True, False, None]),
               "cedula_representante": draw.choice([None, "x", "8"])} for i in range(1, 8)]
    db = open_dataset(spark, small_dir)
    stored = spark.createDataFrame([row(SCHEMAS["pacientes"], p) for p in people], SCHEMAS["pacientes"])
    outcomes = _compare(spark, db.replace(pacientes=stored, paciente_discapacidades=db.paciente_discapacidades.limit(0)), docs)
    assert len(set(outcomes)) == 3


def test_intake_is_committed_as_a_version(spark, small_dir, tmp_path):
    db, docs = open_dataset(spark, small_dir), read_documents(spark, small_dir)
    updated, outcome = run_intake(db, docs, str(tmp_path / "first"), str(tmp_path / "registry"))
    new = outcome.filter("resultado = 'nuevo'").count()
    assert new > 0 and updated.pacientes.count() == db.pacientes.count() + new
    again, outcome = run_intake(updated, docs, str(tmp_path / "second"), str(tmp_path / "registry"))
    assert outcome.filter("resultado = 'nuevo'").count() == 0 and again.pacientes.count() == updated.pacientes.count()
