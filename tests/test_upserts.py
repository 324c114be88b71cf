"""Registry upserts against sequential, record-at-a-time models."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sanitas.operators import ingest as ing
from sanitas.sources.documents import read_documents
from sanitas.sources.tables import open_dataset


def _digits(v):
    if v is None:
        return None
    d = re.sub(r"[^0-9]", "", v)
    return d or None


def _load(folder):
    docs = pq.read_table(f"{folder}/visitas_entrantes.parquet").to_pylist()
    docs.sort(key=lambda d: (d["recibido_en"], d["lote"], d["seq"]))
    patients = pq.read_table(f"{folder}/pacientes.parquet").to_pylist()
    sectors = {r["nombre"]: r["id"] for r in pq.read_table(f"{folder}/sectores.parquet").to_pylist()}
    return docs, patients, sectors


def _lowest(patients, ced):
    found = [p for p in patients if p["cedula"] not in (None, "-") and _digits(p["cedula"]) == ced]
    return min(found, key=lambda p: p["id"]) if found else None


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_registry_upsert_matches_sequential_fold(spark, request, which):
    folder = request.getfixturevalue(which)
    docs, patients, sectors = _load(folder)
    state = {}
    for d in docs:
        p = d["paciente"]
        ced = _digits(p["cedula"]) if p else None
        if not ced or not p["nombre"] or not p["apellido"]:
            continue
        if ced not in state:
            match = _lowest(patients, ced)
            state[ced] = {"nuevo": match is None, "id": match["id"] if match else None,
                          "sector_id": match["sector_id"] if match else None}
        s = state[ced]
        s["nombre"], s["apellido"] = p["nombre"], p["apellido"]
        sid = sectors.get(p["sector"]) if p["sector"] is not None else None
        if sid is not None:
            s["sector_id"] = sid
    got = {r["cedula"]: r for r in ing.upsert_patients(open_dataset(spark, folder),
                                                      read_documents(spark, folder)).outcome.collect()}
    assert set(got) == set(state)
    for ced, s in state.items():
        r = got[ced]
        assert r["es_nuevo"] == s["nuevo"] and r["activo"]
        assert (r["nombre"], r["apellido"], r["sector_id"]) == (s["nombre"], s["apellido"], s["sector_id"]), ced
        if not s["nuevo"]:
            assert r["paciente_id"] == s["id"]
    new_ids = [r["paciente_id"] for r in got.values() if r["es_nuevo"]]
    assert len(set(new_ids)) == len(new_ids)
    assert min(new_ids, default=10 ** 18) > max(p["id"] for p in patients)


def test_registry_upsert_keeps_birth_dates_that_documents_lack(spark, small_dir):
    db = open_dataset(spark, small_dir)
    known = db.pacientes.filter("cedula rlike '^[0-9]+$'").orderBy("id").first()
    docs = read_documents(spark, small_dir)
    # Made-up documents: one without date or age, one without a surname.
    sent = {"cedula": known["cedula"], "nombre": "Ana", "apellido": "Paz", "fecha_nacimiento": "31/02/2019"}
    rows = [{"lote": "x", "seq": 1, "paciente": sent}, {"lote": "x", "seq": 2, "paciente": {**sent, "apellido": ""}}]
    result = ing.upsert_patients(db, spark.createDataFrame(rows, docs.schema))
    lowest = db.pacientes.filter(F.regexp_replace("cedula", "[^0-9]", "") == known["cedula"]).orderBy("id").first()
    after = result.pacientes.filter(F.col("id") == lowest["id"]).first()
    assert (after["nombre"], after["fecha_nacimiento"]) == ("Ana", lowest["fecha_nacimiento"])
    assert f'"fecha_nacimiento":"{lowest["fecha_nacimiento"]}"' in result.audit.first()["datos_nuevos"]
    assert [(r["seq"], r["motivo"]) for r in result.rejected.collect()] == [(2, "sin_nombre_o_apellido")]


def test_patients_without_national_id_are_stored(spark, small_dir):
    db = open_dataset(spark, small_dir)
    known = db.active_patients().filter("nombre <> '' and apellido <> '' and cedula_representante rlike '^[0-9]+$'") \
        .orderBy("id").first()
    match = {"nombre": known["nombre"], "apellido": known["apellido"],
             "fecha_nacimiento": str(known["fecha_nacimiento"])}
    # Made-up records: an update, a new child sent twice, one with two guardians, one without a surname.
    child = {"nombre": "Lía", "apellido": "Paz", "fecha_nacimiento": "2020-02-29"}
    sent = [{**match, "telefono": "0412"}, {**child, "sexo": "Femenino"}, {**child, "cedula_representante": "V-77"},
            {**child, "nombre": "Leo", "cedula_representante": "77"},
            {**child, "nombre": "Leo", "cedula_representante": "78"}, {**child, "apellido": None}]
    docs = spark.createDataFrame([{"lote": "x", "seq": i, "paciente": p} for i, p in enumerate(sent)],
                                 read_documents(spark, small_dir).schema)
    result = ing.upsert_unidentified_patients(db, docs)
    first = db.active_patients().filter((F.col("nombre") == known["nombre"]) & (F.col("apellido") == known["apellido"]) & (
        F.col("fecha_nacimiento") == known["fecha_nacimiento"])).orderBy("id").first()
    new_id = db.pacientes.agg(F.max("id")).first()[0] + 1
    got = {(r["nombre"], r["apellido"]): (r["paciente_id"], r["es_nuevo"], r["rechazado"]) for r in result.outcome.collect()}
    assert got == {(known["nombre"], known["apellido"]): (first["id"], False, False), ("Lía", "Paz"): (new_id, True, False),
                   ("Leo", "Paz"): (None, True, True), ("Lía", None): (None, True, False)}
    after = {r["id"]: r for r in result.pacientes.filter(F.col("id").isin(first["id"], new_id)).collect()}
    assert after[first["id"]]["telefono"] == "0412" and after[first["id"]]["sexo"] == first["sexo"]
    assert (after[new_id]["sexo"], after[new_id]["cedula_representante"], after[new_id]["cedula"]) == ("Femenino", "77", None)
    assert result.pacientes.count() == db.pacientes.count() + 1
    assert sorted((r["seq"], r["motivo"]) for r in result.rejected.collect()) == [
        (3, "otro_representante"), (4, "otro_representante"), (5, "sin_nombre_o_apellido")]
    assert sorted(r["operacion"] for r in result.audit.collect()) == ["INSERT", "UPDATE"]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_visit_path_upsert_matches_sequential_fold(spark, request, which):
    folder = request.getfixturevalue(which)
    docs, patients, sectors = _load(folder)
    state = {}
    for d in docs:
        p = d["paciente"]
        if not p:
            continue
        ced = _digits(p["cedula"]) or _digits(d["paciente_cedula"])
        if not ced:
            continue
        if ced not in state:
            match = _lowest(patients, ced)
            state[ced] = {"nuevo": match is None,
                          "nombre": match["nombre"] if match else "S/N",
                          "apellido": match["apellido"] if match else "S/A",
                          "sexo": match["sexo"] if match else (p["sexo"] if p["sexo"] is not None else "Masculino"),
                          "sector_id": match["sector_id"] if match else None,
                          "activo": match["activo"] if match else True}
        s = state[ced]
        if p["nombre"] is not None:
            s["nombre"] = p["nombre"]
        if p["apellido"] is not None:
            s["apellido"] = p["apellido"]
        sid = sectors.get(p["sector"]) if p["sector"] is not None else None
        if sid is not None:
            s["sector_id"] = sid
    got = {r["cedula"]: r for r in ing.upsert_visit_patients(open_dataset(spark, folder),
                                                            read_documents(spark, folder)).collect()}
    assert set(got) == set(state)
    for ced, s in state.items():
        r = got[ced]
        assert (r["es_nuevo"], r["nombre"], r["apellido"], r["sexo"], r["sector_id"], r["activo"]) == \
            (s["nuevo"], s["nombre"], s["apellido"], s["sexo"], s["sector_id"], s["activo"]), ced


def _trim(v):
    if v is None:
        return None
    t = v.strip(" \t\n\x0b\f\r\xa0")
    return t or None


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_visit_headers_match_sequential_claims(spark, request, which):
    folder = request.getfixturevalue(which)
    docs, _, _ = _load(folder)
    codes = set(pq.read_table(f"{folder}/registros.parquet", columns=["codigo"]).column(0).to_pylist())
    expected = {}
    for d in docs:
        code = _trim(d["codigo"])
        ok = code is None or code not in codes
        if code is not None:
            codes.add(code)
        expected.setdefault((d["lote"], d["seq"]), []).append((ok, code if ok else None))
    got = {}
    for r in ing.append_visit_headers(read_documents(spark, folder), open_dataset(spark, folder).registros).collect():
        got.setdefault((r["lote"], r["seq"]), []).append(r)
    assert set(got) == set(expected)
    generated = []
    for key, outcomes in expected.items():
        rows = got[key]
        assert sorted(r["aceptado"] for r in rows) == sorted(ok for ok, _ in outcomes), key
        for r in rows:
            if r["aceptado"] and _trim(next(d for d in docs if (d["lote"], d["seq"]) == key)["codigo"]) is None:
                generated.append(r["codigo"])
            assert r["fecha_visita"] is not None
    assert len(set(generated)) == len(generated)
    assert not set(generated) & set(pq.read_table(f"{folder}/registros.parquet", columns=["codigo"]).column(0)
                                    .to_pylist())


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_disability_replacement_matches_sequential_model(spark, request, which):
    folder = request.getfixturevalue(which)
    docs, patients, _ = _load(folder)
    stored = pq.read_table(f"{folder}/paciente_discapacidades.parquet").to_pylist()
    sets = {}
    for row in stored:
        sets.setdefault(row["paciente_id"], {})[row["discapacidad_id"]] = row["posee_certificado_conapdis"]
    last = {}
    for d in docs:
        p = d["paciente"]
        if not p or p["discapacidades"] is None:
            continue
        ced = _digits(p["cedula"])
        match = _lowest(patients, ced) if ced else None
        if match:
            last[match["id"]] = p["discapacidades"]
    for pid, entries in last.items():
        if any(e["posee_certificado_conapdis"] and _trim(e["numero_certificado"]) is None for e in entries):
            continue
        new = {}
        for e in entries:
            if e["discapacidad_id"] is not None and e["discapacidad_id"] not in new:
                new[e["discapacidad_id"]] = bool(e["posee_certificado_conapdis"])
        sets[pid] = new
    expected = sorted((pid, t, c) for pid, s in sets.items() for t, c in s.items())
    table = ing.replace_disabilities(open_dataset(spark, folder), read_documents(spark, folder))
    got = sorted((r["paciente_id"], r["discapacidad_id"], r["posee_certificado_conapdis"]) for r in table.collect())
    assert got == expected
