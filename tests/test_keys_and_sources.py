"""Distributed positions and ranks, JSON sync batches, and typed table reads."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from sanitas.operators.keys import positions, rank_within
from sanitas.sources.documents import flatten_documents, read_document_json
from sanitas.sources.tables import load_report, open_dataset


def test_positions_are_a_dense_global_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id").alias("v"))
    got = positions(df.repartition(13), ["k", "v"]).select("k", "v", "pos")
    expected = df.withColumn("pos", F.row_number().over(Window.orderBy("k", "v")) - 1)
    assert got.exceptAll(expected.select("k", "v", "pos")).count() == 0
    assert got.count() == 5000


def test_positions_hold_for_wide_rows_in_many_partitions(spark, tmp_path):
    spark.range(0, 20000, 1, 16).select((F.col("id") % 97).alias("k"), F.col("id").alias("v"), F.repeat(
        F.sha2(F.col("id").cast("string"), 256), 20).alias("text")).write.parquet(str(tmp_path / "wide"))
    got = positions(spark.read.parquet(str(tmp_path / "wide")), ["k", "v"])
    assert got.agg(F.count("*"), F.count_distinct("pos"), F.max("pos"), F.count("text")).first()[:] == (
        20000, 20000, 19999, 20000)


def test_rank_within_matches_window_with_a_hot_group(spark):
    # One group holds half of all rows.
    df = spark.range(0, 4000).select(F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id") % 37)
                                     .alias("g"), (F.col("id") * 31 % 997).alias("t"), "id")
    got = rank_within(df.repartition(9), ["g"], [F.desc("t"), F.desc("id")], "r")
    w = Window.partitionBy("g").orderBy(F.desc("t"), F.desc("id"))
    expected = df.withColumn("r", F.row_number().over(w).cast("int"))
    assert got.select("g", "t", "id", "r").exceptAll(expected).count() == 0


def test_json_sync_batches_with_quarantine(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up sync batches for the test; the last line is deliberately broken.
    batches = [
        {"lote": "b1", "recibido_en": "2025-08-01T10:00:00", "usuario_id": 7, "registros_offline": [
            {"codigo": "R-1", "fecha": "01/08/2025 09:00", "paciente": {"cedula": "V-1.234", "nombre": "Ana"},
             "tratamientos": [{"patologia": '"I10"', "medicamentos": [{"nombre": "X", "es_oficial": "1"}]}]},
            {"codigo": None, "fecha": "bad", "paciente": None, "paciente_cedula": " "}]},
        {"lote": "b2", "recibido_en": "2025-08-02T10:00:00", "usuario_id": 8},
    ]
    with open(os.path.join(folder, "sync.json"), "w") as fh:
        for b in batches:
            fh.write(json.dumps(b) + "\n")
        fh.write("{not json\n")
        fh.write('{"lote": "b3", "registros_offline": []}\n{"lote": "b4", "registros_offline": "x"}\n')
        fh.write('{"lote": "b5", "paciente_cedula": "55", "tratamientos": null}\n')
    docs, bad = read_document_json(spark, folder)
    rows = {(r["lote"], r["seq"]): r for r in docs.collect()}
    assert set(rows) == {("b1", 0), ("b1", 1), ("b5", 0)}
    assert rows[("b1", 0)]["paciente"]["cedula"] == "V-1.234"
    assert {(r["lote"], r["motivo"]) for r in bad.collect()} == {
        ("b2", "sin_registros"), (None, "json_invalido"), ("b3", "lote_vacio"), ("b4", "registros_no_es_lista")}
    flat, quarantine = flatten_documents(docs.filter("lote = 'b1'"))
    got = {r["seq"]: r for r in flat.collect()}
    assert got[0]["legible"] and got[0]["cedula"] == "1234" and got[0]["n_medicamentos"] == 1
    assert not got[1]["legible"]
    assert [r["motivo"] for r in quarantine.collect()] == ["fecha_ilegible"]


def test_load_report_counts_defaults(spark, odd_dir):
    rows = {r["tabla"]: r for r in load_report(open_dataset(spark, odd_dir)).collect()}
    db = open_dataset(spark, odd_dir)
    assert rows["pacientes"]["filas"] == db.pacientes.count()
    assert rows["pacientes"]["con_defecto"] == db.pacientes.filter(
        "activo IS NULL OR requiere_vigilancia_constante IS NULL").count()
    assert rows["registros"]["con_defecto"] == 0


def test_classify_icd_by_prefix_letter_and_fallback(spark):
    from sanitas.sources.catalogs import classify_icd, ensure_fallback_category
    from sanitas.sources.schemas import SCHEMAS
    cats = spark.createDataFrame([(1, "Cardiovasculares", None, None), (2, "Metabólicas", None, None),
                                  (3, "Nutricionales", None, None)], SCHEMAS["categorias_cie10"])
    cats = ensure_fallback_category(cats)
    codes = spark.createDataFrame([("E11",), ("E45",), ("I10",), ("C50",), ("U07",)], "codigo string")
    out = {r["codigo"]: (r["categoria"], r["regla"]) for r in classify_icd(codes, cats).collect()}
    assert out["E11"] == ("Metabólicas", "prefijo2")
    assert out["E45"] == ("Nutricionales", "prefijo2")
    assert out["I10"] == ("Cardiovasculares", "letra")
    assert out["C50"] == ("Generales / Otros", "letra")
    assert out["U07"] == ("Generales / Otros", "general")
    ids = {r["nombre"]: r["id"] for r in cats.collect()}
    assert ids["Generales / Otros"] == 4


def test_command_line_lists_jobs():
    from sanitas.__main__ import jobs
    names = jobs()
    for name in ["dashboard", "sector_report", "ingest_visit_documents", "stream_outbreaks", "check_constraints"]:
        assert name in names and callable(names[name])


def test_sync_catalog_adds_only_absent_keys_and_is_idempotent(spark, small_dir):
    from pyspark.sql import functions as F

    from sanitas.sources.catalogs import sync_catalog
    sectors = open_dataset(spark, small_dir).sectores
    seed = sectors.select(F.upper("nombre").alias("nombre"), "latitud", "longitud", "created_at",
                          F.col("id").alias("orden")).unionByName(
        sectors.select("nombre", "latitud", "longitud", "created_at", (F.col("id") + 1000).alias("orden")))
    report, table = sync_catalog(sectors, seed)
    added = {r["nombre"] for r in report.filter("nuevo").collect()}
    assert added == {r["nombre"].upper() for r in sectors.collect()} - {r["nombre"] for r in sectors.collect()}
    assert table.count() == sectors.count() + len(added)
    assert table.select("id").distinct().count() == table.count()
    again, table2 = sync_catalog(table, seed)
    assert again.filter("nuevo").count() == 0 and table2.count() == table.count()


def test_larger_tables_are_dealt_to_more_tasks(spark):
    from sanitas.operators.keys import dealt
    assert dealt(spark.range(1000), 1000, "id", task_rows=10).rdd.getNumPartitions() == 100
    assert dealt(spark.range(1000), 1000, "id", task_rows=1000).rdd.getNumPartitions() <= 8
