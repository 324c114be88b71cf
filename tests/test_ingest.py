"""The sync job against a sequential, one-document-at-a-time model of it.

The model applies documents in arrival order exactly as a transactional
server would; the Spark job decides the same outcomes with set operations.
"""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from sanitas.plans import documents as D
from sanitas.sources.tables import open_dataset


def _digits(v):
    if v is None:
        return None
    d = re.sub(r"[^0-9]", "", str(v))
    return d or None


def _trim(v):
    if v is None:
        return None
    t = v.strip(" \t\n\x0b\f\r ")
    return t or None


def _iso(v):
    if v is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def _dmy(v):
    if v is None or not re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", v):
        return None
    d, m, y = (int(x) for x in v.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _birth(p, today):
    b = _iso(p.get("fecha_nacimiento")) or _dmy(p.get("fechaNacimiento"))
    if b:
        return b
    edad = p.get("edad")
    if edad is not None and edad > 0:
        return dt.date(today.year - edad, 1, 1)
    return today


def sequential_model(folder):
    """Outcomes per (lote, seq), in arrival order, with the patient each lands on.

    A batch may carry the same document twice, so a key can have several
    outcomes.
    """
    docs = pq.read_table(f"{folder}/visitas_entrantes.parquet").to_pylist()
    patients = pq.read_table(f"{folder}/pacientes.parquet",
                             columns=["id", "cedula", "nombre", "apellido", "fecha_nacimiento",
                                      "cedula_representante"]).to_pylist()
    codes = set(pq.read_table(f"{folder}/registros.parquet", columns=["codigo"]).column(0).to_pylist())
    docs.sort(key=lambda d: (d["recibido_en"], d["lote"], d["seq"]))
    next_id = max(p["id"] for p in patients) + 1
    out = {}
    for doc in docs:
        p = doc["paciente"] or {}
        key = (doc["lote"], doc["seq"])
        entries = p.get("discapacidades") or []
        if any(e["posee_certificado_conapdis"] and _trim(e["numero_certificado"]) is None for e in entries):
            out.setdefault(key, []).append((False, "certificado_sin_numero", None))
            continue
        code = _trim(doc["codigo"])
        if code is not None and code in codes:
            out.setdefault(key, []).append((False, "codigo_repetido", None))
            continue
        ced = _digits(p.get("cedula")) or _digits(doc["paciente_cedula"])
        guardian = _digits(_trim(p.get("cedula_representante")) or _trim(doc["cedula_representante"]))
        if ced:
            found = [x for x in patients if _digits(x["cedula"]) == ced and x["cedula"] != "-"]
            if found:
                pid = min(x["id"] for x in found)
            else:
                pid = next_id
                next_id += 1
                patients.append({"id": pid, "cedula": ced, "nombre": p.get("nombre") or "S/N",
                                 "apellido": p.get("apellido") or "S/A", "fecha_nacimiento": None,
                                 "cedula_representante": guardian})
        else:
            birth = _birth(p, doc["recibido_en"].date())
            kn = _trim(p.get("nombre")).lower() if _trim(p.get("nombre")) else None
            ka = _trim(p.get("apellido")).lower() if _trim(p.get("apellido")) else None
            cands = []
            if kn is not None and ka is not None:
                cands = [x for x in patients
                         if (x["cedula"] is None or x["cedula"] == "-")
                         and (_trim(x["nombre"]) or "").lower() == kn and (_trim(x["apellido"]) or "").lower() == ka
                         and x["fecha_nacimiento"] is not None
                         and (x["fecha_nacimiento"].year, x["fecha_nacimiento"].month) == (birth.year, birth.month)]
            if cands:
                match = min(cands, key=lambda x: x["id"])
                g0 = _digits(match["cedula_representante"])
                if g0 and guardian and g0 != guardian:
                    out.setdefault(key, []).append((False, "representante_distinto", None))
                    continue
                pid = match["id"]
            else:
                pid = next_id
                next_id += 1
                patients.append({"id": pid, "cedula": None, "nombre": p.get("nombre") or "S/N",
                                 "apellido": p.get("apellido") or "S/A", "fecha_nacimiento": birth,
                                 "cedula_representante": guardian})
        if code is not None:
            codes.add(code)
        out.setdefault(key, []).append((True, None, pid))
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_sync_matches_sequential_model(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = sequential_model(folder)
    status = D.ingest_visit_documents_job(spark, folder).collect()
    assert len(status) == sum(len(v) for v in expected.values())
    got = {}
    for r in status:
        got.setdefault((r["lote"], r["seq"]), []).append(r)
    assert set(got) == set(expected)
    pairs = {}
    for key, outcomes in expected.items():
        rows = got[key]
        assert sorted((r["aceptado"], r["motivo"] or "") for r in rows) == \
            sorted((ok, motivo or "") for ok, motivo, _ in outcomes), key
        assert all((r["registro_id"] is not None) == r["aceptado"] for r in rows)
        model_ids = {pid for ok, _, pid in outcomes if ok}
        spark_ids = {r["paciente_id"] for r in rows if r["aceptado"]}
        assert len(model_ids) == len(spark_ids), key
        if len(model_ids) == 1:
            # The same model patient must always map to the same written patient.
            (pid,), (sid,) = model_ids, spark_ids
            assert pairs.setdefault(pid, sid) == sid, key
    assert len(set(pairs.values())) == len(pairs)


def test_sync_writes_only_accepted_documents(spark, small_dir):
    db = open_dataset(spark, small_dir)
    docs = D.read_documents(spark, small_dir)
    out = D.new_output_dir(spark, "test-ingest")
    updated, status = D.run_ingest(spark, db, docs, out)
    accepted = status.filter("aceptado").count()
    assert updated.registros.count() == db.registros.count() + accepted
    written = spark.read.parquet(f"{out}/registros_nuevos.parquet")
    assert written.count() == accepted
    assert written.select("codigo").distinct().count() == accepted
    assert updated.registros.select("id").distinct().count() == updated.registros.count()
    assert updated.pacientes.select("id").distinct().count() == updated.pacientes.count()
    lines = spark.read.parquet(f"{out}/tratamientos_nuevos.parquet")
    assert lines.join(written, lines.registro_id == written.id, "left_anti").count() == 0


def test_code_of_a_conflicting_document_stays_free(spark):
    import datetime as dt

    from sanitas.operators import ingest as ing
    from sanitas.sources.schemas import SCHEMAS, VISIT_DOCUMENT
    from sanitas.sources.tables import HealthData

    # Made-up registry and documents for the test.
    child = (1, None, "Ana", "Paz", dt.date(2020, 5, 3), "Femenino", None, None, None, "111", True, None, None, False)
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in
              ["registros", "tratamientos", "medicamentos", "paciente_discapacidades", "sectores"]}
    tables["pacientes"] = spark.createDataFrame([child], SCHEMAS["pacientes"])
    tables["patologias_cie10"] = spark.createDataFrame([(4, "Z00.0", "Control", None, None)],
                                                       SCHEMAS["patologias_cie10"])
    db = HealthData(spark, None, tables)
    t0 = dt.datetime(2025, 8, 1, 10, 0)

    def doc(seq, code, patient):
        return {"lote": "b", "seq": seq, "recibido_en": t0, "usuario_id": 9, "codigo": code,
                "fecha": "2025-08-01T09:00:00", "paciente": patient, "tratamientos": []}
    rows = [doc(0, "X-1", {"nombre": "ana", "apellido": "paz ", "fecha_nacimiento": "2020-05-20",
                           "cedula_representante": "222"}),
            doc(1, "X-1", {"cedula": "555", "nombre": "Luis", "apellido": "Mora", "fecha_nacimiento": "1990-01-01"}),
            doc(2, "X-1", {"cedula": "556", "nombre": "Eva", "apellido": "Sol", "fecha_nacimiento": "1991-01-01"})]
    docs = spark.createDataFrame(rows, VISIT_DOCUMENT)
    status = {r["seq"]: r for r in ing.ingest_visits(db, ing.prepare_documents(docs)).status.collect()}
    assert (status[0]["aceptado"], status[0]["motivo"]) == (False, "representante_distinto")
    assert status[1]["aceptado"] and status[1]["motivo"] is None
    assert (status[2]["aceptado"], status[2]["motivo"]) == (False, "codigo_repetido")


def test_committed_versions_open_with_old_and_new_rows(spark, small_dir):
    from sanitas.plans.registry import add_diagnoses
    from sanitas.sources.versions import open_version

    db = open_dataset(spark, small_dir)
    docs = D.read_documents(spark, small_dir)
    registry = D.new_output_dir(spark, "test-registry")
    first, status = D.run_ingest(spark, db, docs, D.new_output_dir(spark, "test-run"), registry=registry)
    opened = open_version(spark, registry)
    accepted = status.filter("aceptado").count()
    assert opened.registros.count() == db.registros.count() + accepted
    assert db.registros.select("id", "codigo").exceptAll(opened.registros.select("id", "codigo")).count() == 0
    # A second run over the same documents adds a second version and its own audit rows.
    second, again = D.run_ingest(spark, opened, docs, D.new_output_dir(spark, "test-run"), registry=registry)
    assert second.registros.count() == opened.registros.count() + again.filter("aceptado").count()
    assert spark.read.parquet(f"{registry}/auditoria_pacientes").select("escritura").distinct().count() == 2
    # A run that breaks off before its commit leaves files, but no new version.
    first.registros.limit(1).write.parquet(f"{registry}/registros.parquet")
    assert open_version(spark, registry).registros.count() == second.registros.count()
    out = D.new_output_dir(spark, "test-lines")
    _, added = add_diagnoses(spark, second, docs, out)
    assert open_version(spark, out).tratamientos.count() == second.tratamientos.count() + added.count() \
        > second.tratamientos.count()


def test_sync_adds_no_orphans_and_repeats_no_id(spark, odd_dir):
    from sanitas.operators.registry import compare_versions

    db = open_dataset(spark, odd_dir)
    stored = {r["tabla"]: r for r in compare_versions(db, db).collect()}
    for row in D.commit_synced_registry_job(spark, odd_dir).collect():
        before = stored[row["tabla"]]
        assert row["antes"] == before["despues"]
        assert (row["huerfanas"], row["repetidas"]) == (before["huerfanas"], before["repetidas"]), row
