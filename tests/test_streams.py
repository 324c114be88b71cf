"""Streaming jobs: final state against batch results, and restarts."""

from __future__ import annotations

import pytest

from sanitas.plans import streams as S
from sanitas.plans import documents as D
from sanitas.session import new_output_dir
from sanitas.sources.documents import read_documents
from sanitas.sources.tables import open_dataset
from sanitas.streaming import alerts as sa
from sanitas.streaming import outbreaks as so
from sanitas.streaming import visits as sv
from sanitas.streaming.common import stage_arrivals
from tests.compare import assert_same, duckdb_over


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stream_alert_state_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(S.stream_alert_state_job(spark, folder), duckdb_over(folder), S.STREAM_ALERT_STATE_SQL)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stream_outbreaks_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(S.stream_outbreaks_job(spark, folder), duckdb_over(folder), S.STREAM_OUTBREAKS_SQL)


def test_alert_stream_restart_resumes(spark, odd_dir):
    db = open_dataset(spark, odd_dir)
    root = new_output_dir(spark, "test-alert-restart")
    stage_arrivals(db.alerta_eventos, "recibido_en", f"{root}/in", 4, 0, 2)
    sa.run_alert_stream(spark, f"{root}/in", f"{root}/out")
    stage_arrivals(db.alerta_eventos, "recibido_en", f"{root}/in", 4, 2, 4)
    sa.run_alert_stream(spark, f"{root}/in", f"{root}/out")
    got = sa.alert_state_from_log(spark, f"{root}/out").select("alerta_id", "estado", "atendida_por",
                                                               "fecha_atencion")
    assert_same(got, duckdb_over(odd_dir), S.STREAM_ALERT_STATE_SQL)


def test_outbreak_stream_restart_does_not_double_count(spark, small_dir):
    db = open_dataset(spark, small_dir)
    root = new_output_dir(spark, "test-outbreak-restart")
    stage_arrivals(db.tratamientos, "created_at", f"{root}/in", 3, 0, 1)
    so.run_outbreak_stream(spark, db, f"{root}/in", f"{root}/out")
    so.run_outbreak_stream(spark, db, f"{root}/in", f"{root}/out")
    stage_arrivals(db.tratamientos, "created_at", f"{root}/in", 3, 1, 3)
    so.run_outbreak_stream(spark, db, f"{root}/in", f"{root}/out")
    assert_same(so.outbreaks_from_log(spark, db, f"{root}/out"), duckdb_over(small_dir), S.STREAM_OUTBREAKS_SQL)


def test_visit_stream_with_restart_matches_batch(spark, small_dir):
    db = open_dataset(spark, small_dir)
    docs = read_documents(spark, small_dir)
    root = new_output_dir(spark, "test-visit-stream")
    stage_arrivals(docs, "recibido_en", f"{root}/in", 3, 0, 2)
    sv.run_visit_stream(spark, db, f"{root}/in", f"{root}/out")
    stage_arrivals(docs, "recibido_en", f"{root}/in", 3, 2, 3)
    sv.run_visit_stream(spark, db, f"{root}/in", f"{root}/out")
    streamed = sv.stream_status(spark, f"{root}/out")
    batch = D.ingest_visit_documents_job(spark, small_dir)
    key = ["lote", "seq", "aceptado", "motivo"]
    s_rows = sorted(tuple(r) for r in streamed.select(*key).collect())
    b_rows = sorted(tuple(r) for r in batch.select(*key).collect())
    assert s_rows == b_rows
    visits = spark.read.parquet(f"{root}/out/registros_nuevos")
    assert visits.count() == batch.filter("aceptado").count()
    assert visits.select("codigo").distinct().count() == visits.count()


def test_visit_stream_registry_matches_batch_registry(spark, odd_dir):
    db = open_dataset(spark, odd_dir)
    docs = read_documents(spark, odd_dir)
    root = new_output_dir(spark, "test-visit-stream-registry")
    stage_arrivals(docs, "recibido_en", f"{root}/in", 3)
    sv.run_visit_stream(spark, db, f"{root}/in", f"{root}/out")
    streamed = sv.compact(spark, db, f"{root}/out", new_output_dir(spark, "test-compacted"))
    batched, _ = D.run_ingest(spark, db, docs, new_output_dir(spark, "test-batch-registry"))
    for name, key in [("pacientes", ["cedula", "nombre", "apellido", "sector_id", "activo"]),
                      ("paciente_discapacidades", ["discapacidad_id", "posee_certificado_conapdis"]),
                      ("registros", ["usuario_id", "fecha", "observaciones"])]:
        a = streamed.table(name).select(*key)
        b = batched.table(name).select(*key)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
