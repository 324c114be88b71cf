"""Views, catalogs and alert state against their reference SQL."""

from __future__ import annotations

import re

import pytest

from sanitas.plans import views as V
from tests.compare import assert_same, duckdb_over

CASES = [
    (V.patient_ages_job, V.PATIENT_AGES_SQL),
    (V.search_patients_job, V.SEARCH_PATIENTS_SQL),
    (V.patient_profiles_job, V.PATIENT_PROFILES_SQL),
    (V.patient_histories_job, V.PATIENT_HISTORIES_SQL),
    (V.export_patient_histories_job, V.EXPORT_PATIENT_HISTORIES_SQL),
    (V.list_visits_job, V.LIST_VISITS_SQL),
    (V.visit_details_job, V.VISIT_DETAILS_SQL),
    (V.visit_summary_job, V.VISIT_SUMMARY_SQL),
    (V.search_icd_job, V.SEARCH_ICD_SQL),
    (V.icd_catalog_counts_job, V.ICD_CATALOG_COUNTS_SQL),
    (V.list_catalogs_job, V.LIST_CATALOGS_SQL),
    (V.alert_state_job, V.ALERT_STATE_SQL),
    (V.list_alerts_job, V.LIST_ALERTS_SQL),
    (V.active_alert_count_job, V.ACTIVE_ALERT_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_view_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duckdb_over(folder), sql)


def test_viewer_scope_and_patient_filter(spark, small_dir):
    from pyspark.sql import functions as F

    from sanitas.operators import views as vw
    from sanitas.sources.tables import open_dataset
    db = open_dataset(spark, small_dir)
    author = db.registros.groupBy("usuario_id").count().orderBy(F.desc("count"), "usuario_id").first()
    mine = vw.visit_details(db, viewer=(author["usuario_id"], "vocero")).select("registro_id").distinct().count()
    assert mine == author["count"]
    everyone = vw.visit_details(db, viewer=(author["usuario_id"], "medico")).select("registro_id").distinct()
    assert everyone.count() == db.registros.count()
    patient = db.pacientes.filter(F.col("cedula").isNotNull()).join(
        db.registros.select(F.col("paciente_id").alias("id")), "id", "left_semi").orderBy("id").first()
    page = vw.list_visits(db, cedula=patient["cedula"]).collect()
    assert page and all(r["cedula"] == patient["cedula"] for r in page)


def test_registry_birth_dates(spark):
    import datetime as dt

    from sanitas.operators.ingest import resolve_birth_dates
    from sanitas.sources.schemas import VISIT_DOCUMENT
    # Made-up documents for the test.
    rows = [{"lote": "x", "seq": i, "paciente": p} for i, p in enumerate([
        {"fecha_nacimiento": "2001-02-03", "edad": 5},
        {"fecha_nacimiento": None, "fechaNacimiento": "4/5/2006", "edad": 0},
        {"fecha_nacimiento": "2001-02-31", "edad": None}])]
    docs = spark.createDataFrame(rows, VISIT_DOCUMENT)
    reg = {r["seq"]: (r["fecha_nacimiento"], r["origen"]) for r in
           resolve_birth_dates(docs, "2026-01-01", "registro").collect()}
    assert reg == {0: (dt.date(2001, 2, 3), "iso"), 1: (dt.date(2026, 1, 1), "edad"), 2: (None, None)}
    vis = {r["seq"]: (r["fecha_nacimiento"], r["origen"]) for r in resolve_birth_dates(docs).collect()}
    assert vis == {0: (dt.date(2001, 2, 3), "iso"), 1: (dt.date(2006, 5, 4), "dmy"), 2: (dt.date(2026, 1, 1), "hoy")}


def test_nested_histories_agree_with_flat_rows(spark, small_dir):
    from pyspark.sql import functions as F

    from sanitas.operators import views as vw
    from sanitas.sources.tables import open_dataset
    db = open_dataset(spark, small_dir)
    docs = {r["paciente_id"]: r for r in vw.nested_histories(db).collect()}
    flat = vw.history_rows(db).filter(F.col("registro_id").isNotNull()).collect()
    by_patient = {}
    for r in flat:
        by_patient.setdefault(r["paciente_id"], {}).setdefault(r["registro_id"], (r["visit_rank"], set()))
        if r["tratamiento_id"] is not None:
            by_patient[r["paciente_id"]][r["registro_id"]][1].add(r["tratamiento_id"])
    assert set(docs) == set(r["paciente_id"] for r in vw.history_rows(db).select("paciente_id").collect())
    for pid, doc in docs.items():
        visits = by_patient.get(pid, {})
        assert [v["id"] for v in doc["visitas"]] == sorted(visits, key=lambda k: visits[k][0])
        for v in doc["visitas"]:
            ids = [t["id"] for t in v["tratamientos"]]
            assert ids == sorted(visits[v["id"]][1])
            assert all(m["id"] is not None for t in v["tratamientos"] for m in t["medicamentos"])


def test_histories_are_joined_by_tasks_of_bounded_size(spark, small_dir, monkeypatch, capsys):
    from sanitas.operators import keys
    monkeypatch.setattr(keys, "TASK_ROWS", 100)
    found = V.patient_histories_job(spark, small_dir)
    found.explain("formatted")
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_same(found, duckdb_over(small_dir), V.PATIENT_HISTORIES_SQL)


def test_nested_histories_move_visits_once(spark, small_dir, capsys):
    from sanitas.operators import views as vw
    from sanitas.sources.tables import open_dataset
    vw.nested_histories(open_dataset(spark, small_dir)).explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    # Lists that were begun in one task and go to another one are named buf.
    assert sum(any(x in columns for x in ("visita", "observaciones", "buf")) for columns in moved) == 1
