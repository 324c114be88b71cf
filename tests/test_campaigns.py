"""Campaign scheduling, notifications, inboxes and the staff directory on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sanitas.operators import campaigns as camp
from sanitas.sources.schemas import SCHEMAS

SECTORS = [(1, "La Cañada", None, None, None), (2, "Monte Piedad", None, None, None)]


def _sectors(spark):
    return spark.createDataFrame(SECTORS, SCHEMAS["sectores"])


def _submissions(spark):
    # Made-up campaign submissions for the test.
    rows = [(1, "Jornada de vacunación", "Vacunas para niños", "31/01/2026 09:30", "Casa comunal", " la cañada", 7),
            (2, "Vac", None, "31/01/2026 09:30", "Plaza", None, 7),
            (3, "Jornada de control", "x" * 151, "2026-01-31 09:30", "Ca", "Monte Piedad", 8),
            (4, "Operativo de salud", "", "30/02/2026 10:00", "Escuela", "", 8),
            (5, "Despistaje de diabetes", None, "15/03/2026 08:00", "Ambulatorio", "Sector X", 9)]
    return spark.createDataFrame(rows, "orden long, titulo string, descripcion string, fecha string, lugar string, "
                                       "sector string, creada_por long") \
        .withColumn("recibida", F.lit(dt.datetime(2026, 1, 1)))


def test_validate_campaigns_lists_every_rule(spark):
    out = {r["orden"]: r for r in camp.validate_campaigns(_submissions(spark)).collect()}
    assert out[1]["errores"] == [] and out[1]["fecha_jornada"] == dt.datetime(2026, 1, 31, 9, 30)
    assert out[2]["errores"] == ["titulo"]
    assert out[3]["errores"] == ["descripcion", "lugar", "fecha"]
    assert out[4]["errores"] == ["fecha"]
    assert out[5]["valido"]


def test_schedule_and_fan_out(spark):
    empty = spark.createDataFrame([], SCHEMAS["jornadas_salud"])
    report, rows = camp.schedule_campaigns(empty, _submissions(spark), _sectors(spark))
    got = {r["titulo"]: r for r in rows.collect()}
    assert set(got) == {"Jornada de vacunación", "Despistaje de diabetes"}
    assert got["Jornada de vacunación"]["sector_id"] == 1 and got["Despistaje de diabetes"]["sector_id"] is None
    users = spark.createDataFrame(
        [(10, "1", "A", "B", None, 3, None, None, True, None, None),
         (11, "2", "C", "D", None, 2, None, None, False, None, None),
         (12, "3", "E", "F", None, 1, 1, None, True, None, None)], SCHEMAS["usuarios"])
    notes = camp.fan_out_notifications(rows, users, spark.createDataFrame([], SCHEMAS["notificaciones_usuarios"]))
    rows_out = notes.collect()
    assert len(rows_out) == 4 and {r["usuario_id"] for r in rows_out} == {10, 12}
    assert len({r["id"] for r in rows_out}) == 4 and not any(r["leida"] for r in rows_out)
    vac = [r for r in rows_out if r["titulo"] == "Nueva Jornada: Jornada de vacunación"][0]
    assert vac["mensaje"] == "Jornada de vacunación el 31/01/2026 09:30 en Casa comunal. Vacunas para niños"


def test_inbox_counts_unread_among_newest(spark):
    rows = [(i, 1, 1, "t", "m", i % 2 == 0, "jornada", dt.datetime(2026, 1, 1) + dt.timedelta(minutes=i))
            for i in range(1, 61)]
    notes = spark.createDataFrame(rows, SCHEMAS["notificaciones_usuarios"])
    table, outcome = camp.mark_read(notes, spark.createDataFrame([(1, 1), (3, 2)], "id long, usuario_id long"))
    marked = {r["id"]: r["leida"] for r in table.collect()}
    assert marked[1] is True and marked[3] is False
    assert {(r["id"], r["marcada"]) for r in outcome.collect()} == {(1, True), (3, False)}
    box = camp.inboxes(notes).collect()
    assert len(box) == 50 and min(r["id"] for r in box) == 11
    assert box[0]["no_leidas"] == 25


def test_register_staff_rejections_and_directory(spark):
    # Made-up staff submissions for the test.
    subs = spark.createDataFrame(
        [(1, "V-12.345.678", "Ana", "Pérez", "ana@x.example", "medico", "La Cañada", None),
         (2, "12345678", "Otra", "Vez", "otra@x.example", "vocero", None, None),
         (3, "999", "Luis", "Mora", "ANA@x.example ", "guardia", "Monte Piedad", None),
         (4, "888", None, "Sin", "sin@x.example", "admin", None, None),
         (5, "777", "Eva", "Paz", None, "admin", "Nada", None)],
        "orden long, cedula string, nombre string, apellido string, email string, rol string, sector string, "
        "telefono string")
    report, rows = camp.register_staff(spark.createDataFrame([], SCHEMAS["usuarios"]), subs,
                                       camp.role_catalog(spark), _sectors(spark))
    got = {r["orden"]: r for r in report.collect()}
    assert got[1]["aceptado"] and got[1]["rol_id"] == 2 and got[1]["sector_id"] == 1
    assert got[2]["motivo"] == "cedula_existente"
    assert got[3]["motivo"] == "email_existente"
    assert got[4]["motivo"] == "datos_incompletos"
    assert got[5]["aceptado"] and got[5]["sector_id"] is None
    directory = camp.staff_directory(rows, camp.role_catalog(spark), _sectors(spark))
    found = camp.lookup_staff(directory, spark.createDataFrame([("12.345.678",), ("777",)], "ref string")).collect()
    assert {(r["ref"], r["rol"]) for r in found} == {("12.345.678", "medico"), ("777", "admin")}
