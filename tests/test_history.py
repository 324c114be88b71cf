"""Versions of patients: reference SQL, agreement with the registry upsert, and a log that retries leave alone."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from sanitas.operators import history as H
from sanitas.operators.ingest import upsert_patients
from sanitas.operators.keys import running_last
from sanitas.plans import documents as D
from sanitas.sources.documents import read_documents
from sanitas.sources.tables import open_dataset
from tests.compare import assert_same, duckdb_over


@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_patient_versions_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(D.patient_versions_job(spark, folder), duckdb_over(folder), D.PATIENT_VERSIONS_SQL)


def test_last_versions_agree_with_the_upsert(spark, odd_dir):
    db, docs = open_dataset(spark, odd_dir), read_documents(spark, odd_dir)
    last = H.patient_versions(H.patient_changes(db, docs)).filter("hasta IS NULL").select("cedula", "nombre", "apellido", "sector_id")
    expected = upsert_patients(db, docs).outcome.select("cedula", "nombre", "apellido", "sector_id")
    assert last.exceptAll(expected).count() == 0 and expected.exceptAll(last).count() == 0


def test_images_follow_each_other(spark, small_dir):
    db = open_dataset(spark, small_dir)
    rows = H.patient_changes(db, read_documents(spark, small_dir)).orderBy("fecha", "lote").collect()
    stored = {r["id"]: r for r in db.pacientes.collect()}
    state: dict = {}
    for r in rows:
        before = r["datos_anteriores"] and json.loads(r["datos_anteriores"])
        if r["paciente_id"] in state:
            assert before == state[r["paciente_id"]] and r["operacion"] == "UPDATE"
        else:
            assert (before is None) == (r["operacion"] == "INSERT") == (r["paciente_id"] not in stored)
        state[r["paciente_id"]] = json.loads(r["datos_nuevos"])
    assert len(state) < len(rows)


def test_a_write_applied_again_adds_nothing(spark, small_dir, tmp_path):
    db, docs = open_dataset(spark, small_dir), read_documents(spark, small_dir)
    half = docs.join(docs.agg(F.max("recibido_en").alias("last")), F.col("recibido_en") < F.col("last"), "left_semi")
    registry = str(tmp_path)
    first = D.log_patient_writes(db, half, registry, "one").count()
    whole = D.log_patient_writes(db, docs, registry, "two")
    assert 0 < first < whole.count()
    again = D.log_patient_writes(db, docs, registry, "three")
    assert again.count() == whole.count()
    assert_same(again, duckdb_over(small_dir), D.PATIENT_VERSIONS_SQL)


def test_running_last_over_chunks(spark):
    rows = [(g, i, None if i % 7 else i, i if i == 3 else None) for g in "ab" for i in range(1, 40)]
    found = running_last(spark.createDataFrame(rows, "g string, n int, x int, y int"), "g", "n", ["x", "y"], chunk=5)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        ((g, i, i // 7 * 7 or None, 3 if i >= 3 else None) for g, i, *_ in rows), key=str)
