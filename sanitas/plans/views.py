"""Jobs for searches, profiles, histories, visit views, catalogs and alerts.

``*_job(spark, path)`` runs one view over the tables in ``path``; ``*_SQL``
states the same rows in DuckDB SQL for the test-suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.operators import alerts as al
from sanitas.operators import views as vw
from sanitas.plans.sqltext import age_months, age_years
from sanitas.session import new_output_dir
from sanitas.sources.sinks import export_json
from sanitas.sources.tables import open_dataset


def patient_ages_job(spark: SparkSession, path: str) -> DataFrame:
    return vw.patient_ages(open_dataset(spark, path))


PATIENT_AGES_SQL = f"""
SELECT id, CAST({age_years('fecha_nacimiento', '2026-01-01')} AS INTEGER) AS edad,
       CAST({age_months('fecha_nacimiento', '2026-01-01')} AS INTEGER) AS meses,
       CAST(floor(date_diff('day', fecha_nacimiento, DATE '2026-01-01') / 30.44) AS INTEGER) AS meses_cartilla,
       strftime(fecha_nacimiento, '%Y-%m-%d') AS fecha_iso
FROM pacientes
"""

_CHRONIC = """(SELECT r.paciente_id FROM registros r JOIN tratamientos t ON t.registro_id = r.id
   JOIN patologias_cie10 c ON c.id = t.patologia_id WHERE c.codigo IN ('I10', 'E11'))"""


def search_patients_job(spark: SparkSession, path: str) -> DataFrame:
    return vw.search_patients(open_dataset(spark, path))


SEARCH_PATIENTS_SQL = f"""
WITH hits AS (
  SELECT p.*, row_number() OVER (ORDER BY p.created_at DESC NULLS LAST, p.id DESC) AS rank
  FROM pacientes p
  WHERE p.activo AND (contains(lower(p.cedula), 'ar') OR contains(lower(p.nombre), 'ar')
        OR contains(lower(p.apellido), 'ar') OR contains(lower(concat_ws(' ', p.nombre, p.apellido)), 'ar')
        OR contains(lower(p.cedula_representante), 'ar')))
SELECT CAST(h.rank AS INTEGER) AS rank, h.id, h.cedula, h.nombre, h.apellido, s.nombre AS sector,
       CAST({age_years('h.fecha_nacimiento', '2026-01-01')} AS INTEGER) AS edad,
       h.id IN {_CHRONIC} AS tiene_cronica
FROM hits h LEFT JOIN sectores s ON s.id = h.sector_id
WHERE h.rank <= 50
"""


def patient_profiles_job(spark: SparkSession, path: str) -> DataFrame:
    return vw.patient_profiles(open_dataset(spark, path))


PATIENT_PROFILES_SQL = f"""
SELECT p.id, s.nombre AS sector, CAST({age_years('p.fecha_nacimiento', '2026-01-01')} AS INTEGER) AS edad,
       p.id IN {_CHRONIC} AS tiene_cronica,
       coalesce((SELECT list(d.discapacidad_id ORDER BY d.discapacidad_id) FROM paciente_discapacidades d
                 WHERE d.paciente_id = p.id), []::BIGINT[]) AS discapacidades
FROM pacientes p LEFT JOIN sectores s ON s.id = p.sector_id
WHERE p.activo
"""


def patient_histories_job(spark: SparkSession, path: str) -> DataFrame:
    return vw.history_rows(open_dataset(spark, path))


PATIENT_HISTORIES_SQL = """
WITH v AS (SELECT r.id AS registro_id, r.paciente_id, r.fecha,
                  row_number() OVER (PARTITION BY r.paciente_id ORDER BY r.fecha DESC, r.id DESC) AS visit_rank
           FROM registros r WHERE r.paciente_id IN (SELECT id FROM pacientes WHERE activo)),
l AS (SELECT t.id AS tratamiento_id, t.registro_id, pc.codigo, pc.nombre AS patologia, c.nombre AS categoria
      FROM tratamientos t JOIN patologias_cie10 pc ON pc.id = t.patologia_id
      JOIN categorias_cie10 c ON c.id = pc.categoria_id)
SELECT p.id AS paciente_id, v.registro_id, v.fecha, CAST(v.visit_rank AS INTEGER) AS visit_rank,
       l.tratamiento_id, l.codigo, l.patologia, l.categoria, m.id AS medicamento_id, m.nombre AS medicamento
FROM pacientes p LEFT JOIN v ON v.paciente_id = p.id
LEFT JOIN l ON l.registro_id = v.registro_id
LEFT JOIN medicamentos m ON m.tratamiento_id = l.tratamiento_id
WHERE p.activo
"""


def export_patient_histories_job(spark: SparkSession, path: str) -> DataFrame:
    """Write one JSON history document per active patient; return per-document counts.

    The counts are read back from the written documents, so they describe
    exactly what was exported.
    """
    db = open_dataset(spark, path)
    out = new_output_dir(spark, "histories")
    docs = vw.nested_histories(db)
    export_json(docs, out)
    written = spark.read.schema(docs.schema).json(out)
    return written.select(
        "paciente_id", F.size("visitas").cast("bigint").alias("n_visitas"),
        F.coalesce(F.aggregate("visitas", F.lit(0).cast("bigint"),
                               lambda acc, v: acc + F.size(v["tratamientos"])), F.lit(0).cast("bigint"))
        .alias("n_lineas"))


EXPORT_PATIENT_HISTORIES_SQL = """
WITH l AS (SELECT t.registro_id, count(*) AS n FROM tratamientos t
           JOIN patologias_cie10 pc ON pc.id = t.patologia_id JOIN categorias_cie10 c ON c.id = pc.categoria_id
           GROUP BY t.registro_id)
SELECT p.id AS paciente_id, count(r.id) AS n_visitas, coalesce(sum(l.n), 0)::BIGINT AS n_lineas
FROM pacientes p LEFT JOIN registros r ON r.paciente_id = p.id LEFT JOIN l ON l.registro_id = r.id
WHERE p.activo GROUP BY p.id
"""


def list_visits_job(spark: SparkSession, path: str) -> DataFrame:
    return vw.list_visits(open_dataset(spark, path))


LIST_VISITS_SQL = """
WITH page AS (SELECT r.*, row_number() OVER (ORDER BY r.fecha DESC, r.id DESC) AS rank FROM registros r
              ORDER BY r.fecha DESC, r.id DESC LIMIT 50),
h AS (SELECT t.registro_id, arg_min(t.patologia_id, t.id) AS patologia_id FROM tratamientos t
      WHERE t.registro_id IN (SELECT id FROM page) GROUP BY t.registro_id)
SELECT CAST(page.rank AS INTEGER) AS rank, page.id, page.codigo, page.fecha, page.paciente_id, p.cedula,
       coalesce(pc.nombre, 'Consulta General') AS patologia, coalesce(c.nombre, 'Consulta General') AS categoria
FROM page LEFT JOIN h ON h.registro_id = page.id
LEFT JOIN patologias_cie10 pc ON pc.id = h.patologia_id LEFT JOIN categorias_cie10 c ON c.id = pc.categoria_id
LEFT JOIN pacientes p ON p.id = page.paciente_id
"""


def visit_details_job(spark: SparkSession, path: str) -> DataFrame:
    return vw.visit_details(open_dataset(spark, path))


VISIT_DETAILS_SQL = """
SELECT r.id AS registro_id, r.paciente_id, t.id AS tratamiento_id, pc.codigo,
       coalesce(t.descripcion, pc.nombre) AS diagnostico, m.id AS medicamento_id, m.nombre AS medicamento, m.dosis
FROM registros r LEFT JOIN tratamientos t ON t.registro_id = r.id
LEFT JOIN patologias_cie10 pc ON pc.id = t.patologia_id
LEFT JOIN medicamentos m ON m.tratamiento_id = t.id
"""


def visit_summary_job(spark: SparkSession, path: str) -> DataFrame:
    return vw.visit_summary(open_dataset(spark, path))


VISIT_SUMMARY_SQL = f"""
SELECT r.id AS registro_id, r.paciente_id, p.nombre, p.apellido,
       CAST({age_years('p.fecha_nacimiento', '2026-01-01')} AS INTEGER) AS edad, r.usuario_id,
       (SELECT count(*) FROM tratamientos t WHERE t.registro_id = r.id) AS n_diagnosticos
FROM registros r LEFT JOIN pacientes p ON p.id = r.paciente_id
"""


def search_icd_job(spark: SparkSession, path: str) -> DataFrame:
    return vw.search_icd(open_dataset(spark, path))


SEARCH_ICD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pc.nombre, pc.id) AS INTEGER) AS rank, pc.id, pc.codigo, pc.nombre,
       c.nombre AS categoria
FROM patologias_cie10 pc JOIN categorias_cie10 c ON c.id = pc.categoria_id
WHERE contains(strip_accents(lower(pc.nombre)), 'cancer') OR contains(lower(pc.codigo), 'cancer')
   OR contains(strip_accents(lower(pc.nombre)), 'tumor') OR contains(strip_accents(lower(pc.nombre)), 'tumor maligno')
ORDER BY pc.nombre, pc.id LIMIT 100
"""


def icd_catalog_counts_job(spark: SparkSession, path: str) -> DataFrame:
    return vw.icd_catalog_counts(open_dataset(spark, path))


ICD_CATALOG_COUNTS_SQL = """
WITH per AS (SELECT c.nombre AS categoria, count(*) AS codigos FROM patologias_cie10 pc
             JOIN categorias_cie10 c ON c.id = pc.categoria_id GROUP BY c.nombre)
SELECT * FROM per
UNION ALL SELECT '_suma', coalesce(sum(codigos), 0)::BIGINT FROM per
UNION ALL SELECT '_total', count(*) FROM patologias_cie10
"""


def list_catalogs_job(spark: SparkSession, path: str) -> DataFrame:
    return vw.list_catalogs(open_dataset(spark, path))


LIST_CATALOGS_SQL = """
SELECT 'sectores' AS catalogo, id, nombre, CAST(row_number() OVER (ORDER BY nombre, id) AS INTEGER) AS orden
FROM sectores
UNION ALL
SELECT 'categorias', id, nombre, CAST(row_number() OVER (ORDER BY nombre, id) AS INTEGER) FROM categorias_cie10
UNION ALL
SELECT 'vacunas', id, nombre, CAST(row_number() OVER (ORDER BY edad_minima_meses NULLS LAST, id) AS INTEGER)
FROM cat_vacunas_mpps
"""

# ---------------------------------------------------------------- alerts


def alert_state_job(spark: SparkSession, path: str) -> DataFrame:
    """Current alert state; rejected raise events are written to a quarantine folder."""
    state, rejected = al.alert_state(open_dataset(spark, path).alerta_eventos)
    rejected.write.mode("overwrite").parquet(f"{new_output_dir(spark, 'quarantine-alerts')}/cuarentena")
    return state


ALERT_STATE_SQL = """
WITH e AS (SELECT DISTINCT * FROM alerta_eventos),
r AS (SELECT * FROM e WHERE evento = 'alta' AND tipo IN ('SOS', 'urgencia', 'llamada')
      AND latitud IS NOT NULL AND longitud IS NOT NULL),
u AS (SELECT alerta_id, arg_max({'estado': estado, 'atendida_por': atendida_por, 'fecha': fecha,
                                 'observaciones': observaciones}, (fecha, event_id)) AS u
      FROM e WHERE evento = 'actualizacion' AND estado IN ('atendida', 'cancelada') GROUP BY alerta_id)
SELECT r.alerta_id, r.tipo, r.paciente_id, r.usuario_id, r.fecha, coalesce(u.u.estado, 'activa') AS estado,
       u.u.atendida_por AS atendida_por, u.u.fecha AS fecha_atencion, u.u.observaciones AS observaciones
FROM r LEFT JOIN u ON u.alerta_id = r.alerta_id
"""


def list_alerts_job(spark: SparkSession, path: str) -> DataFrame:
    db = open_dataset(spark, path)
    state, _ = al.alert_state(db.alerta_eventos)
    return al.list_alerts(state, db.pacientes)


LIST_ALERTS_SQL = f"""
WITH s AS ({ALERT_STATE_SQL})
SELECT CAST(row_number() OVER (ORDER BY s.fecha DESC, s.alerta_id DESC) AS INTEGER) AS rank, s.alerta_id, s.tipo,
       s.estado, s.fecha, p.nombre AS paciente_nombre, p.apellido AS paciente_apellido
FROM s LEFT JOIN pacientes p ON p.id = s.paciente_id
ORDER BY s.fecha DESC, s.alerta_id DESC LIMIT 50
"""


def active_alert_count_job(spark: SparkSession, path: str) -> DataFrame:
    state, _ = al.alert_state(open_dataset(spark, path).alerta_eventos)
    return al.active_alert_count(state)


ACTIVE_ALERT_COUNT_SQL = f"""
WITH s AS ({ALERT_STATE_SQL})
SELECT t.tipo, count(s.alerta_id) AS activas
FROM (VALUES ('SOS'), ('urgencia'), ('llamada')) t(tipo) LEFT JOIN s ON s.tipo = t.tipo AND s.estado = 'activa'
GROUP BY t.tipo
"""


def alert_response_times_job(spark: SparkSession, path: str) -> DataFrame:
    state, _ = al.alert_state(open_dataset(spark, path).alerta_eventos)
    return al.alert_response_times(state)
