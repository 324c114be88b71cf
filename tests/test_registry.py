"""Registry cleaning, audits and maintenance: reference SQL, laws and hand cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sanitas.operators import registry as reg
from sanitas.plans import registry as R
from sanitas.session import new_output_dir
from sanitas.sources.schemas import SCHEMAS
from sanitas.sources.tables import HealthData, open_dataset
from sanitas.sources.versions import open_version
from tests.compare import assert_same, duckdb_over

CASES = [
    (R.load_tables_job, R.LOAD_TABLES_SQL),
    (R.check_constraints_job, R.CHECK_CONSTRAINTS_SQL),
    (R.duplicate_groups_job, R.DUPLICATE_GROUPS_SQL),
    (R.merge_medication_names_job, R.MERGE_MEDICATION_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_registry_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duckdb_over(folder), sql)


def test_clean_identities_is_idempotent(spark, odd_dir):
    once = reg.clean_identities(open_dataset(spark, odd_dir).pacientes)
    twice = reg.clean_identities(once.select("id", "cedula", "cedula_representante", "nombre", "apellido"))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_clean_identities_cases(spark):
    # Made-up registry rows for the test.
    rows = [(1, "V-12.345.678", " 9-8 ", "  maría   JOSÉ ", "o'neil-pérez 3"),
            (2, "-", None, "Ana  Lü", "   "),
            (3, None, "abc", "ÑANDÚ", "de la cruz")]
    df = spark.createDataFrame(rows, "id long, cedula string, cedula_representante string, nombre string, "
                                     "apellido string")
    out = {r["id"]: r for r in reg.clean_identities(df).collect()}
    assert out[1]["cedula"] == "12345678" and out[1]["cedula_representante"] == "98"
    assert out[1]["nombre"] == "María José" and out[1]["apellido"] == "Oneilpérez"
    assert out[2]["cedula"] is None and out[2]["nombre"] == "Ana L" and out[2]["apellido"] is None
    assert out[3]["cedula_representante"] is None and out[3]["nombre"] == "Ñandú"
    assert out[3]["apellido"] == "De La Cruz"


def test_merge_duplicates_conserves_visits_and_is_final(spark, odd_dir):
    db = open_dataset(spark, odd_dir)
    first = reg.merge_duplicates(db)
    assert first.db.registros.count() == db.registros.count()
    assert first.db.alerta_eventos.count() == db.alerta_eventos.count()
    second = reg.merge_duplicates(first.db)
    assert second.report.count() == 0
    report = first.report.collect()
    removed = {r["eliminado"] for r in report}
    assert removed and first.db.pacientes.filter(F.col("id").isin(list(removed))).count() == 0
    moved = sum(r["visitas"] for r in report)
    before = db.registros.filter(F.col("paciente_id").isin(list(removed))).count()
    assert moved == before
    # No dose key may be held twice by one patient after the merge.
    doses = first.db.registro_vacunacion.groupBy("paciente_id", "vacuna_id", "numero_dosis").count()
    assert doses.filter("count > 1").count() == \
        db.registro_vacunacion.groupBy("paciente_id", "vacuna_id", "numero_dosis").count().filter("count > 1").count()


def test_deactivate_outcomes(spark):
    # Made-up registry rows for the test.
    base = [(1, True), (2, False), (3, True)]
    cols = ["id", "cedula", "nombre", "apellido", "fecha_nacimiento", "sexo", "telefono", "direccion",
            "sector_id", "cedula_representante", "activo", "created_at", "updated_at",
            "requiere_vigilancia_constante"]
    df = spark.createDataFrame([(i, None, "A", "B", None, None, None, None, None, None, a, None, None, False)
                                for i, a in base],
                               "id long, cedula string, nombre string, apellido string, fecha_nacimiento date, "
                               "sexo string, telefono string, direccion string, sector_id long, "
                               "cedula_representante string, activo boolean, created_at timestamp_ntz, "
                               "updated_at timestamp_ntz, requiere_vigilancia_constante boolean").select(*cols)
    db = HealthData(spark, None, {"pacientes": df})
    ids = spark.createDataFrame([(1,), (2,), (9,)], "id long")
    outcome, after, audit = reg.deactivate_patients(db, ids)
    got = {r["id"]: r["resultado"] for r in outcome.collect()}
    assert got == {1: "desactivado", 2: "ya_inactivo", 9: "no_existe"}
    states = {r["id"]: r["activo"] for r in after.collect()}
    assert states == {1: False, 2: False, 3: True}
    logged = audit.collect()
    assert [(r["paciente_id"], r["operacion"]) for r in logged] == [(1, "UPDATE")]


def test_delete_rows_cascades_and_restricts(spark, small_dir):
    db = open_dataset(spark, small_dir)
    some_visits = db.registros.orderBy("id").limit(5).select("id")
    after, report = reg.delete_rows(db, "registros", some_visits)
    got = {(r["tabla"], r["accion"]): r["filas"] for r in report.collect()}
    lines = db.tratamientos.join(some_visits.withColumnRenamed("id", "registro_id"), "registro_id", "left_semi")
    meds = db.medicamentos.join(lines.select(F.col("id").alias("tratamiento_id")), "tratamiento_id", "left_semi")
    assert got[("registros", "borradas")] == 5
    assert got[("tratamientos", "borradas")] == lines.count()
    assert got[("medicamentos", "borradas")] == meds.count()
    assert after.registros.count() == db.registros.count() - 5
    assert after.medicamentos.count() == db.medicamentos.count() - meds.count()
    # A code used by any line is restricted; an unused one goes.
    used = db.tratamientos.select(F.col("patologia_id").alias("id")).distinct()
    unused = db.patologias_cie10.select("id").join(used, "id", "left_anti").limit(3)
    both = used.limit(2).unionByName(unused)
    after, _ = reg.delete_rows(db, "patologias_cie10", both)
    assert after.patologias_cie10.count() == db.patologias_cie10.count() - unused.count()
    # Deleting a sector clears the patients' reference and keeps the patients.
    after, report = reg.delete_rows(db, "sectores", db.sectores.filter("id = 3").select("id"))
    assert after.pacientes.count() == db.pacientes.count()
    assert after.pacientes.filter("sector_id = 3").count() == 0


def test_each_write_becomes_the_next_version_with_its_audit_rows(spark, odd_dir):
    registry = new_output_dir(spark, "test-registry")
    merged = R.merge_duplicate_patients(spark, open_dataset(spark, odd_dir), registry).collect()
    first = open_version(spark, registry)
    assert merged and R.merge_duplicate_patients(spark, first).count() == 0
    ids = first.pacientes.filter("NOT activo").select("id")
    deleted = {r["paciente_id"] for r in R.delete_with_cascade(spark, first, ids, registry).filter("borrado").collect()}
    second = open_version(spark, registry)
    assert deleted and not deleted & {r["id"] for r in second.pacientes.select("id").collect()}
    assert second.registros.count() == first.registros.count() == open_dataset(spark, odd_dir).registros.count()
    active = second.pacientes.filter("activo").select("id").limit(3)
    assert {r["resultado"] for r in R.deactivate(spark, second, active, registry).collect()} == {"desactivado"}
    third = open_version(spark, registry)
    assert third.active_patients().count() == second.active_patients().count() - 3
    log = spark.read.parquet(f"{registry}/auditoria_pacientes")
    removed = {r["paciente_id"] for r in log.filter("operacion = 'DELETE'").collect()}
    assert removed == deleted | {r["eliminado"] for r in merged}
    assert log.filter("operacion = 'UPDATE'").count() == 3
    assert spark.read.parquet(f"{registry}/versiones").agg(F.max("version")).first()[0] == 3


def test_merge_repoints_children_and_counts_each_alert_event_once(spark):
    # Made-up registry rows for the test: patients 1 and 2 share a national ID.
    row = lambda name, **values: tuple(values.get(c) for c in SCHEMAS[name].fieldNames())
    rows = {
        "pacientes": [row("pacientes", id=i, cedula=c, nombre="A", apellido="B", activo=True) for i, c in ((1, "77"), (2, "77"), (3, "8"))],
        "registros": [row("registros", id=i, paciente_id=p) for i, p in ((1, 1), (2, 2), (3, 2), (4, 3))],
        "registro_vacunacion": [row("registro_vacunacion", id=i, paciente_id=p, vacuna_id=v, numero_dosis=1)
                                for i, p, v in ((1, 1, 5), (2, 2, 5), (3, 2, 6))],
        "paciente_discapacidades": [row("paciente_discapacidades", paciente_id=3, discapacidad_id=1)],
        "alerta_eventos": [row("alerta_eventos", event_id=e, alerta_id=1, paciente_id=2) for e in (1, 1, 2)],
    }
    db = HealthData(spark, None, {name: spark.createDataFrame(x, SCHEMAS[name]) for name, x in rows.items()})
    result = reg.merge_duplicates(db)
    assert [tuple(r) for r in result.report.collect()] == [(2, 1, 2, 1, 0, 2)]
    assert {(r["id"], r["paciente_id"]) for r in result.db.registros.collect()} == {(1, 1), (2, 1), (3, 1), (4, 3)}
    assert {(r["id"], r["paciente_id"]) for r in result.db.registro_vacunacion.collect()} == {(1, 1), (3, 1)}
    assert result.db.alerta_eventos.filter("paciente_id = 1").count() == 3


def test_constraints_are_checked_by_tasks_of_bounded_size(spark, odd_dir, monkeypatch, capsys):
    from sanitas.operators import keys
    monkeypatch.setattr(keys, "TASK_ROWS", 5)
    found = R.check_constraints_job(spark, odd_dir)
    found.explain("formatted")
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_same(found, duckdb_over(odd_dir), R.CHECK_CONSTRAINTS_SQL)


def test_patients_are_deactivated_by_tasks_of_bounded_size(spark, small_dir, monkeypatch, capsys):
    monkeypatch.setattr(reg, "TASK_PATIENTS", 10)
    db = open_dataset(spark, small_dir)
    ids = db.pacientes.filter("activo").select("id").limit(5)
    outcome, after, audit = reg.deactivate_patients(db, ids)
    after.explain("formatted")
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert {r["resultado"] for r in outcome.collect()} == {"desactivado"} and audit.count() == 5
    assert after.filter("activo").count() == db.pacientes.filter("activo").count() - 5
