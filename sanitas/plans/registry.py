"""Jobs for registry cleaning, audits, deduplication and keyed maintenance.

Jobs that change tables commit them as the next version of ``registry`` and
return their report; without a registry, the changed tables start one of their
own below the session's shared folder. Jobs whose requests come from elsewhere (an
admin screen, a device) take those requests as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.operators import matching
from sanitas.operators import registry as reg
from sanitas.session import new_output_dir
from sanitas.sources import catalogs as cat
from sanitas.sources.documents import read_documents
from sanitas.sources.schemas import SCHEMAS
from sanitas.sources.sinks import write_table
from sanitas.sources.tables import HealthData, load_report, open_dataset, table_path
from sanitas.sources.versions import commit_version, commit_write

# Patients and the tables whose rows go or change when a patient is removed.
PATIENT_TABLES = ["pacientes", "registro_vacunacion", "paciente_discapacidades", "alerta_eventos"]


def load_tables_job(spark: SparkSession, path: str) -> DataFrame:
    return load_report(open_dataset(spark, path))


LOAD_TABLES_SQL = """
SELECT 'sectores' AS tabla, count(*) AS filas, 0::BIGINT AS con_defecto FROM sectores
UNION ALL SELECT 'categorias_cie10', count(*), 0 FROM categorias_cie10
UNION ALL SELECT 'patologias_cie10', count(*), 0 FROM patologias_cie10
UNION ALL SELECT 'cat_vacunas_mpps', count(*), count(*) FILTER (WHERE dosis_totales IS NULL) FROM cat_vacunas_mpps
UNION ALL SELECT 'pacientes', count(*),
  count(*) FILTER (WHERE activo IS NULL OR requiere_vigilancia_constante IS NULL) FROM pacientes
UNION ALL SELECT 'registros', count(*), 0 FROM registros
UNION ALL SELECT 'tratamientos', count(*), 0 FROM tratamientos
UNION ALL SELECT 'medicamentos', count(*),
  count(*) FILTER (WHERE disponibilidad IS NULL OR es_oficial IS NULL) FROM medicamentos
UNION ALL SELECT 'registro_vacunacion', count(*), count(*) FILTER (WHERE numero_dosis IS NULL) FROM registro_vacunacion
UNION ALL SELECT 'paciente_discapacidades', count(*),
  count(*) FILTER (WHERE posee_certificado_conapdis IS NULL) FROM paciente_discapacidades
"""


def clean_identities_job(spark: SparkSession, path: str) -> DataFrame:
    return reg.clean_identities(open_dataset(spark, path).pacientes)


def check_constraints_job(spark: SparkSession, path: str) -> DataFrame:
    return reg.check_constraints(open_dataset(spark, path))


CHECK_CONSTRAINTS_SQL = reg.check_constraints_sql()


def duplicate_groups_job(spark: SparkSession, path: str) -> DataFrame:
    return reg.duplicate_groups(open_dataset(spark, path).pacientes)


DUPLICATE_GROUPS_SQL = """
SELECT cedula, count(*) AS n, list(id ORDER BY id) AS ids FROM pacientes
WHERE cedula IS NOT NULL AND cedula <> '-' GROUP BY cedula HAVING count(*) > 1
"""


def merge_duplicate_patients(spark: SparkSession, db: HealthData, registry: str | None = None) -> DataFrame:
    """Merge patients with one national ID; commit the merged tables and log the removed patients."""
    result = reg.merge_duplicates(db)
    tables = {name: result.db.table(name) for name in ["registros", *PATIENT_TABLES]}
    return commit_write(db, new_output_dir(spark, "merge"), result.report, tables, result.audit, registry)[1]


def merge_duplicate_patients_job(spark: SparkSession, path: str) -> DataFrame:
    """Merge all patients that share a national ID."""
    return merge_duplicate_patients(spark, open_dataset(spark, path))


def merge_medication_names(spark: SparkSession, db: HealthData, registry: str | None = None) -> DataFrame:
    """Rewrite every non-dominant spelling of a folded medication name to the dominant one."""
    changed, table = reg.merge_medication_names(db.medicamentos, reg.infer_spelling_map(db.medicamentos))
    return commit_write(db, new_output_dir(spark, "med-names"), changed, {"medicamentos": table}, registry=registry)[1]


def merge_medication_names_job(spark: SparkSession, path: str) -> DataFrame:
    """Give all variants of a medication name in case and edge spaces one spelling."""
    return merge_medication_names(spark, open_dataset(spark, path))


MERGE_MEDICATION_NAMES_SQL = """
WITH c AS (SELECT lower(trim(nombre)) AS clave, nombre, count(*) AS n FROM medicamentos GROUP BY 1, 2),
m AS (SELECT clave, arg_min(nombre, (-n, nombre)) AS correcto FROM c GROUP BY clave HAVING count(*) > 1)
SELECT x.id, x.nombre AS nombre_anterior, m.correcto AS nombre, true AS es_oficial
FROM medicamentos x JOIN m ON m.clave = lower(trim(x.nombre)) WHERE x.nombre <> m.correcto
"""


def link_duplicate_people_job(spark: SparkSession, path: str) -> DataFrame:
    return matching.link_duplicate_people(open_dataset(spark, path).pacientes)


LINK_DUPLICATE_PEOPLE_SQL = r"""
WITH RECURSIVE p AS MATERIALIZED (
  SELECT id, fecha_nacimiento AS f, nullif(regexp_replace(cedula, '[^0-9]', '', 'g'), '') AS c,
         regexp_replace(lower(strip_accents(concat(nombre, apellido))), '[^\p{L}]', '', 'g') AS n
  FROM pacientes),
l AS MATERIALIZED (SELECT x.id AS a, y.id AS b FROM p x JOIN p y ON x.f = y.f AND x.id <> y.id AND x.n <> '' AND y.n <> ''
                   AND abs(length(x.n) - length(y.n)) <= 2 AND levenshtein(x.n, y.n) <= 2),
r AS (SELECT DISTINCT a AS id, a AS g FROM l UNION SELECT l.b, r.g FROM r JOIN l ON l.a = r.id),
m AS (SELECT id, min(g) AS grupo FROM r GROUP BY id),
t AS (SELECT grupo, count(*) AS miembros, count(DISTINCT c) AS cedulas FROM m JOIN p USING (id) GROUP BY grupo)
SELECT id AS paciente_id, grupo, miembros, cedulas FROM m JOIN t USING (grupo)
"""


def find_misspelled_medications_job(spark: SparkSession, path: str) -> DataFrame:
    return matching.find_misspelled_medications(open_dataset(spark, path).medicamentos)


FIND_MISSPELLED_MEDICATIONS_SQL = r"""
WITH n AS (
  SELECT nombre, count(*) AS recetas, regexp_replace(nombre, '[^0-9]', '', 'g') AS cifras
  FROM (SELECT trim(regexp_replace(lower(strip_accents(nombre)), '[ \t\n\x0B\f\r\x{00A0}]+', ' ', 'g')) AS nombre
        FROM medicamentos) WHERE nombre <> '' GROUP BY nombre),
c AS (SELECT a.nombre, b.nombre AS sugerido, a.recetas, levenshtein(a.nombre, b.nombre)::INTEGER AS cambios, b.recetas AS uso
      FROM n a JOIN n b ON a.cifras = b.cifras AND b.recetas >= 10 * a.recetas AND a.nombre <> b.nombre
      AND levenshtein(a.nombre, b.nombre) <= 2)
SELECT nombre, sugerido, recetas, cambios FROM c
QUALIFY row_number() OVER (PARTITION BY nombre ORDER BY cambios, uso DESC, sugerido) = 1
"""


def classify_icd_codes_job(spark: SparkSession, path: str) -> DataFrame:
    """Classify every stored code by prefix and compare with its stored category."""
    db = open_dataset(spark, path)
    cats = cat.ensure_fallback_category(db.categorias_cie10)
    out = cat.classify_icd(db.patologias_cie10.select("id", "codigo", "nombre",
                                                     F.col("categoria_id").alias("categoria_actual")), cats)
    return out.select("id", "codigo", "nombre", "categoria", "categoria_id", "regla", "categoria_actual")


def import_icd_catalog(spark: SparkSession, db: HealthData, icd_file: str, registry: str | None = None) -> DataFrame:
    """Import a downloaded ICD-10 file into the catalog; commit the new catalog tables."""
    report, codes, cats = cat.import_icd(db.patologias_cie10, db.categorias_cie10, cat.read_icd_file(spark, icd_file))
    return commit_write(db, new_output_dir(spark, "icd-import"), report, {"patologias_cie10": codes, "categorias_cie10": cats},
                        registry=registry)[1]


def sync_catalog_rows(spark: SparkSession, current: DataFrame, incoming: DataFrame, name: str,
                      key: str = "nombre", order: str = "orden") -> DataFrame:
    """Seed ``incoming`` rows into catalog ``name``; write the new version; report keys."""
    report, table = cat.sync_catalog(current, incoming, key, order)
    out = new_output_dir(spark, f"sync-{name}")
    write_table(table, out, name)
    written = spark.read.schema(SCHEMAS[name]).parquet(table_path(out, name))
    return written.join(report.filter("nuevo").select(key, "nuevo"), key, "left").select(
        key, F.coalesce("nuevo", F.lit(False)).alias("nuevo"))


def deactivate(spark: SparkSession, db: HealthData, ids: DataFrame, registry: str | None = None) -> DataFrame:
    """Soft-delete ``ids``; commit the new patient table and log an UPDATE for each patient."""
    outcome, after, audit = reg.deactivate_patients(db, ids)
    return commit_write(db, new_output_dir(spark, "deactivate"), outcome, {"pacientes": after}, audit, registry)[1]


def delete_with_cascade(spark: SparkSession, db: HealthData, ids: DataFrame, registry: str | None = None) -> DataFrame:
    """Delete patients with cascade, set-null and restrict rules; commit every affected table and log the deletes."""
    result = reg.delete_patients(db, ids)
    tables = {name: result.db.table(name) for name in PATIENT_TABLES}
    return commit_write(db, new_output_dir(spark, "delete"), result.report, tables, result.audit, registry)[1]


def record_doses(spark: SparkSession, db: HealthData, doses: DataFrame, registry: str | None = None) -> DataFrame:
    """Add doses; commit the new dose table and return which were accepted."""
    outcome, table = reg.record_doses(db, doses)
    return commit_write(db, new_output_dir(spark, "doses"), outcome, {"registro_vacunacion": table},
                        registry=registry)[1].drop("orden")


def remove_doses(spark: SparkSession, db: HealthData, requests: DataFrame, registry: str | None = None) -> DataFrame:
    """Remove doses; commit the new dose table and return the doses left."""
    out = new_output_dir(spark, "remove-doses")
    updated = commit_version(db, registry or out, out, {"registro_vacunacion": reg.remove_doses(db.registro_vacunacion, requests)}, {})
    return updated.registro_vacunacion.select("id", "paciente_id", "vacuna_id", "numero_dosis")


def remove_diagnoses(spark: SparkSession, db: HealthData, requests: DataFrame, registry: str | None = None) -> DataFrame:
    """Remove diagnosis lines; commit the new tables and return the prescriptions left."""
    lines, meds = reg.remove_diagnoses(db, requests)
    out = new_output_dir(spark, "remove-diagnoses")
    updated = commit_version(db, registry or out, out, {"tratamientos": lines, "medicamentos": meds}, {})
    return updated.medicamentos.select("id", "tratamiento_id")


def canonize_names(spark: SparkSession, db: HealthData, names: DataFrame, registry: str | None = None) -> DataFrame:
    """Give medication names their canonical spelling; commit the new table and return counts per name."""
    report, table, _ = reg.canonize_medication_names(db.medicamentos, names)
    return commit_write(db, new_output_dir(spark, "canonize"), report, {"medicamentos": table}, registry=registry)[1]


def add_diagnoses(spark: SparkSession, db: HealthData, requests: DataFrame, out: str) -> tuple[HealthData, DataFrame]:
    """Append diagnoses to stored visits; return the committed version and the added lines."""
    report, lines, meds, rejected = reg.add_diagnoses(db, requests)
    report.write.mode("overwrite").parquet(f"{out}/agregados")
    rejected.write.mode("overwrite").parquet(f"{out}/rechazados")
    updated = commit_version(db, out, out, {}, {"tratamientos": lines, "medicamentos": meds})
    return updated, spark.read.schema(report.schema).parquet(f"{out}/agregados")


def add_diagnoses_job(spark: SparkSession, path: str) -> DataFrame:
    """Append the diagnoses of documents that name a stored visit by code."""
    return add_diagnoses(spark, open_dataset(spark, path), read_documents(spark, path),
                         new_output_dir(spark, "add-diagnoses"))[1]
