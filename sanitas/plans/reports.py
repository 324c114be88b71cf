"""Ready-to-run report jobs over one data folder, with their reference SQL.

Each ``*_job(spark, path)`` opens the tables stored in ``path`` and runs one
report with its documented defaults. The ``*_SQL`` constants state the same
result in DuckDB SQL over the tables registered as views; the test-suite
compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sanitas.operators import dashboard as dash
from sanitas.operators import disability as dis
from sanitas.operators import sectors as sec
from sanitas.operators import surveillance as surv
from sanitas.operators import vaccination as vac
from sanitas.plans.sqltext import age_months, age_years, band, band_order, decimal_1dp
from sanitas.sources.tables import open_dataset

PERIOD_SQL = ("r.fecha BETWEEN TIMESTAMP '2025-01-01 00:00:00' "
              "AND TIMESTAMP '2025-07-01 00:00:00'")

# ---------------------------------------------------------------- dashboard


def visit_totals_job(spark: SparkSession, path: str) -> DataFrame:
    return dash.visit_totals(open_dataset(spark, path))


VISIT_TOTALS_SQL = f"""
SELECT count(*) FILTER (WHERE {PERIOD_SQL}) AS visitas,
       count(DISTINCT paciente_id) FILTER (WHERE {PERIOD_SQL}) AS pacientes,
       count(*) FILTER (WHERE CAST(r.fecha AS DATE) = DATE '2025-12-31') AS visitas_hoy
FROM registros r
"""


def top_pathologies_job(spark: SparkSession, path: str) -> DataFrame:
    return dash.top_pathologies(open_dataset(spark, path))


TOP_PATHOLOGIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, nombre) AS INTEGER) AS rank, nombre, total
FROM (SELECT p.nombre, count(*) AS total
      FROM tratamientos t JOIN registros r ON r.id = t.registro_id
      JOIN patologias_cie10 p ON p.id = t.patologia_id
      WHERE {PERIOD_SQL} GROUP BY p.nombre)
ORDER BY total DESC, nombre LIMIT 5
"""


def top_medications_job(spark: SparkSession, path: str) -> DataFrame:
    return dash.top_medications(open_dataset(spark, path))


TOP_MEDICATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, nombre) AS INTEGER) AS rank, nombre, total
FROM (SELECT m.nombre, count(*) AS total
      FROM medicamentos m JOIN tratamientos t ON t.id = m.tratamiento_id
      JOIN registros r ON r.id = t.registro_id
      WHERE {PERIOD_SQL} GROUP BY m.nombre)
ORDER BY total DESC, nombre LIMIT 10
"""

_SEEN = f"(SELECT DISTINCT paciente_id FROM registros r WHERE {PERIOD_SQL})"


def age_distribution_job(spark: SparkSession, path: str) -> DataFrame:
    return dash.age_distribution(open_dataset(spark, path))


AGE_DISTRIBUTION_SQL = f"""
SELECT banda, CAST({band_order('banda')} AS INTEGER) AS orden, count(*) AS pacientes
FROM (SELECT {band(age_years('p.fecha_nacimiento', '2025-12-31'))} AS banda
      FROM pacientes p WHERE p.id IN {_SEEN})
GROUP BY banda
"""


def category_distribution_job(spark: SparkSession, path: str) -> DataFrame:
    return dash.category_distribution(open_dataset(spark, path))


CATEGORY_DISTRIBUTION_SQL = f"""
SELECT c.nombre AS categoria, count(*) AS total
FROM tratamientos t JOIN registros r ON r.id = t.registro_id
JOIN patologias_cie10 p ON p.id = t.patologia_id
JOIN categorias_cie10 c ON c.id = p.categoria_id
WHERE {PERIOD_SQL} GROUP BY c.nombre
"""


def sex_distribution_job(spark: SparkSession, path: str) -> DataFrame:
    return dash.sex_distribution(open_dataset(spark, path))


SEX_DISTRIBUTION_SQL = f"""
SELECT p.sexo AS valor,
       CASE WHEN p.sexo IS NULL OR p.sexo = '' THEN 'No especificado' ELSE p.sexo END AS sexo,
       count(*) AS pacientes
FROM pacientes p WHERE p.id IN {_SEEN}
GROUP BY p.sexo
"""


def mean_age_per_visit_job(spark: SparkSession, path: str) -> DataFrame:
    return dash.mean_age_per_visit(open_dataset(spark, path))


MEAN_AGE_PER_VISIT_SQL = f"""
SELECT {decimal_1dp('coalesce(sum(edad), 0)', 'count(edad)')} AS edad_promedio
FROM (SELECT {age_years('p.fecha_nacimiento', '2025-12-31')} AS edad
      FROM registros r JOIN pacientes p ON p.id = r.paciente_id WHERE {PERIOD_SQL})
"""


def triage_distribution_job(spark: SparkSession, path: str) -> DataFrame:
    return dash.triage_distribution(open_dataset(spark, path))


TRIAGE_DISTRIBUTION_SQL = f"""
WITH chronic AS (
  SELECT DISTINCT r.paciente_id FROM tratamientos t JOIN registros r ON r.id = t.registro_id
  JOIN patologias_cie10 p ON p.id = t.patologia_id JOIN categorias_cie10 c ON c.id = p.categoria_id
  WHERE c.nombre IN ('Cardiovasculares', 'Metabólicas')),
seen AS (
  SELECT p.id, {age_years('p.fecha_nacimiento', '2025-12-31')} AS edad
  FROM pacientes p WHERE p.id IN {_SEEN})
SELECT CASE WHEN edad >= 65 OR edad <= 5 THEN 'Alta'
            WHEN id IN (SELECT paciente_id FROM chronic) THEN 'Media' ELSE 'Estándar' END AS nivel,
       count(*) AS pacientes
FROM seen GROUP BY 1
"""


def sector_ranking_job(spark: SparkSession, path: str) -> DataFrame:
    return dash.sector_ranking(open_dataset(spark, path))


SECTOR_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pacientes DESC, sector) AS INTEGER) AS rank,
       sector, visitas, pacientes,
       coalesce(CAST(latitud AS DOUBLE), 10.5076) AS latitud,
       coalesce(CAST(longitud AS DOUBLE), -66.9312) AS longitud,
       least(pacientes / 20.0, 1.0) AS intensidad
FROM (SELECT s.nombre AS sector, s.latitud, s.longitud, count(*) AS visitas,
             count(DISTINCT r.paciente_id) AS pacientes
      FROM registros r JOIN pacientes p ON p.id = r.paciente_id JOIN sectores s ON s.id = p.sector_id
      WHERE {PERIOD_SQL} GROUP BY s.nombre, s.latitud, s.longitud)
"""


def dashboard_job(spark: SparkSession, path: str) -> DataFrame:
    return dash.dashboard(open_dataset(spark, path))


def monthly_visit_trend_job(spark: SparkSession, path: str) -> DataFrame:
    return dash.monthly_visit_trend(open_dataset(spark, path))


MONTHLY_VISIT_TREND_SQL = """
WITH v AS (SELECT id, paciente_id, CAST(date_trunc('month', fecha) AS DATE) AS mes FROM registros),
m AS (SELECT mes, count(*) AS visitas, count(DISTINCT paciente_id) AS pacientes FROM v GROUP BY mes),
l AS (SELECT v.mes, count(*) AS lineas FROM tratamientos t JOIN v ON v.id = t.registro_id GROUP BY v.mes),
c AS (SELECT v.mes, c.nombre, count(*) AS n FROM tratamientos t JOIN v ON v.id = t.registro_id
      JOIN patologias_cie10 p ON p.id = t.patologia_id JOIN categorias_cie10 c ON c.id = p.categoria_id
      GROUP BY v.mes, c.nombre),
top AS (SELECT mes, nombre FROM (SELECT *, row_number() OVER (PARTITION BY mes ORDER BY n DESC, nombre) AS rn
                                 FROM c) WHERE rn = 1)
SELECT m.mes, m.visitas, m.pacientes, coalesce(l.lineas, 0) AS lineas, top.nombre AS categoria_top
FROM m LEFT JOIN l ON l.mes = m.mes LEFT JOIN top ON top.mes = m.mes
"""


def pathology_share_job(spark: SparkSession, path: str) -> DataFrame:
    return dash.pathology_share(open_dataset(spark, path))


PATHOLOGY_SHARE_SQL = f"""
WITH l AS (SELECT t.patologia_id, r.paciente_id FROM tratamientos t JOIN registros r ON r.id = t.registro_id
           WHERE {PERIOD_SQL}),
tot AS (SELECT count(*) AS n FROM l),
pat AS (SELECT count(DISTINCT paciente_id) AS n FROM registros r WHERE {PERIOD_SQL})
SELECT patologia_id, count(*) AS lineas, 100.0 * count(*) / (SELECT n FROM tot) AS pct_lineas,
       count(DISTINCT paciente_id) AS pacientes,
       100.0 * count(DISTINCT paciente_id) / (SELECT n FROM pat) AS pct_pacientes
FROM l GROUP BY patologia_id
"""


def approx_sector_month_patients_job(spark: SparkSession, path: str) -> DataFrame:
    return dash.approx_sector_month_patients(open_dataset(spark, path))


def medication_gaps_job(spark: SparkSession, path: str) -> DataFrame:
    return dash.medication_gaps(open_dataset(spark, path))


MEDICATION_GAPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, nombre) AS INTEGER) AS rank, nombre, total
FROM (SELECT nombre, count(*) AS total FROM medicamentos WHERE es_oficial = false GROUP BY nombre)
ORDER BY total DESC, nombre LIMIT 10
"""


# ---------------------------------------------------------------- sectors


def sector_demographics_job(spark: SparkSession, path: str) -> DataFrame:
    return sec.sector_demographics(open_dataset(spark, path))


_AGE_1231 = age_years("p.fecha_nacimiento", "2025-12-31")

SECTOR_DEMOGRAPHICS_SQL = f"""
WITH a AS (SELECT p.sector_id, count(*) AS pacientes,
                  count(*) FILTER (WHERE p.sexo = 'Masculino') AS hombres,
                  count(*) FILTER (WHERE p.sexo = 'Femenino') AS mujeres,
                  count(*) FILTER (WHERE {_AGE_1231} < 18) AS menores,
                  sum({_AGE_1231}) AS s, count({_AGE_1231}) AS c
           FROM pacientes p WHERE p.activo AND p.sector_id IS NOT NULL GROUP BY p.sector_id)
SELECT s.id AS sector_id, s.nombre AS sector, coalesce(a.pacientes, 0) AS pacientes,
       coalesce(a.hombres, 0) AS hombres, coalesce(a.mujeres, 0) AS mujeres,
       coalesce(a.menores, 0) AS menores, {decimal_1dp('coalesce(a.s, 0)', 'coalesce(a.c, 0)')} AS edad_promedio
FROM sectores s LEFT JOIN a ON a.sector_id = s.id
"""


def sector_age_distribution_job(spark: SparkSession, path: str) -> DataFrame:
    return sec.sector_age_distribution(open_dataset(spark, path))


SECTOR_AGE_DISTRIBUTION_SQL = f"""
SELECT p.sector_id, {band(_AGE_1231)} AS banda, count(*) AS pacientes
FROM pacientes p WHERE p.activo AND p.sector_id IS NOT NULL GROUP BY 1, 2
"""

_RESIDENT_LINES = """
  FROM tratamientos t JOIN registros r ON r.id = t.registro_id
  JOIN pacientes p ON p.id = r.paciente_id AND p.activo AND p.sector_id IS NOT NULL
"""


def sector_top_pathologies_job(spark: SparkSession, path: str) -> DataFrame:
    return sec.sector_top_pathologies(open_dataset(spark, path))


SECTOR_TOP_PATHOLOGIES_SQL = f"""
SELECT sector_id, CAST(rank AS INTEGER) AS rank, patologia_id, nombre, total FROM (
  SELECT *, row_number() OVER (PARTITION BY sector_id ORDER BY total DESC, patologia_id) AS rank FROM (
    SELECT p.sector_id, t.patologia_id, c.nombre, count(*) AS total {_RESIDENT_LINES}
    JOIN patologias_cie10 c ON c.id = t.patologia_id GROUP BY 1, 2, 3))
WHERE rank <= 5
"""


def sector_top_medications_job(spark: SparkSession, path: str) -> DataFrame:
    return sec.sector_top_medications(open_dataset(spark, path))


SECTOR_TOP_MEDICATIONS_SQL = f"""
SELECT sector_id, CAST(rank AS INTEGER) AS rank, nombre, total FROM (
  SELECT *, row_number() OVER (PARTITION BY sector_id ORDER BY total DESC, nombre) AS rank FROM (
    SELECT p.sector_id, m.nombre, count(*) AS total {_RESIDENT_LINES}
    JOIN medicamentos m ON m.tratamiento_id = t.id GROUP BY 1, 2))
WHERE rank <= 5
"""


def sector_visit_counts_job(spark: SparkSession, path: str) -> DataFrame:
    return sec.sector_visit_counts(open_dataset(spark, path))


SECTOR_VISIT_COUNTS_SQL = """
SELECT s.id AS sector_id, count(r.id) AS visitas
FROM sectores s LEFT JOIN pacientes p ON p.sector_id = s.id AND p.activo
LEFT JOIN registros r ON r.paciente_id = p.id
GROUP BY s.id
"""


def sector_chronic_burden_job(spark: SparkSession, path: str) -> DataFrame:
    return sec.sector_chronic_burden(open_dataset(spark, path))


SECTOR_CHRONIC_BURDEN_SQL = f"""
WITH c AS (SELECT DISTINCT r.paciente_id FROM tratamientos t JOIN registros r ON r.id = t.registro_id
           JOIN patologias_cie10 p ON p.id = t.patologia_id JOIN categorias_cie10 k ON k.id = p.categoria_id
           WHERE k.nombre IN ('Cardiovasculares', 'Metabólicas')),
a AS (SELECT p.sector_id, count(*) AS residentes,
             count(*) FILTER (WHERE p.id IN (SELECT paciente_id FROM c)) AS cronicos
      FROM pacientes p WHERE p.activo AND p.sector_id IS NOT NULL GROUP BY p.sector_id)
SELECT s.id AS sector_id, coalesce(a.residentes, 0) AS residentes, coalesce(a.cronicos, 0) AS cronicos,
       {decimal_1dp('coalesce(a.cronicos, 0)', 'coalesce(a.residentes, 0)', 100, 4)} AS porcentaje
FROM sectores s LEFT JOIN a ON a.sector_id = s.id
"""


def sector_report_job(spark: SparkSession, path: str) -> DataFrame:
    return sec.sector_report(open_dataset(spark, path))


# ---------------------------------------------------------------- vaccination

_COHORT = f"""
SELECT p.id AS paciente_id, p.sector_id, {age_months('p.fecha_nacimiento', '2026-01-01')} AS meses,
       {age_years('p.fecha_nacimiento', '2026-01-01')} AS edad
FROM pacientes p WHERE p.activo AND p.fecha_nacimiento >= DATE '2014-01-01'
"""

_STATUS = f"""
WITH cohort AS ({_COHORT}),
d AS (SELECT paciente_id, vacuna_id, count(*) AS recibidas FROM registro_vacunacion GROUP BY 1, 2)
SELECT c.paciente_id, c.sector_id, c.edad, v.id AS vacuna_id, coalesce(d.recibidas, 0) AS recibidas,
       CAST(CASE WHEN v.dosis_totales IS NULL OR v.dosis_totales = 0 THEN 1 ELSE v.dosis_totales END
            AS INTEGER) AS requeridas
FROM cohort c JOIN cat_vacunas_mpps v ON c.meses >= coalesce(v.edad_minima_meses, 0)
LEFT JOIN d ON d.paciente_id = c.paciente_id AND d.vacuna_id = v.id
"""


def child_vaccine_status_job(spark: SparkSession, path: str) -> DataFrame:
    return vac.child_vaccine_status(open_dataset(spark, path))


CHILD_VACCINE_STATUS_SQL = f"""
SELECT paciente_id, vacuna_id, recibidas, requeridas, recibidas < requeridas AS faltante
FROM ({_STATUS})
"""

_MISSING = f"(SELECT DISTINCT paciente_id FROM ({_STATUS}) WHERE recibidas < requeridas)"


def vaccination_coverage_job(spark: SparkSession, path: str) -> DataFrame:
    return vac.vaccination_coverage(open_dataset(spark, path))


VACCINATION_COVERAGE_SQL = f"""
WITH c AS ({_COHORT}),
f AS (SELECT count(*) AS ninos,
             count(*) FILTER (WHERE paciente_id NOT IN {_MISSING}) AS protegidos FROM c)
SELECT ninos, protegidos, ninos - protegidos AS en_riesgo,
       {decimal_1dp('protegidos', 'ninos', 100, 4)} AS porcentaje
FROM f
"""


def coverage_by_sector_job(spark: SparkSession, path: str) -> DataFrame:
    return vac.coverage_by_sector(open_dataset(spark, path))


COVERAGE_BY_SECTOR_SQL = f"""
WITH c AS ({_COHORT}),
f AS (SELECT sector_id, edad, count(*) AS ninos,
             count(*) FILTER (WHERE paciente_id NOT IN {_MISSING}) AS protegidos
      FROM c GROUP BY sector_id, edad)
SELECT sector_id, CAST(edad AS INTEGER) AS edad, ninos, protegidos,
       {decimal_1dp('protegidos', 'ninos', 100, 4)} AS porcentaje
FROM f
"""


def vaccine_gap_ranking_job(spark: SparkSession, path: str) -> DataFrame:
    return vac.vaccine_gap_ranking(open_dataset(spark, path))


VACCINE_GAP_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ninos DESC, vacuna_id) AS INTEGER) AS rank, vacuna_id, nombre, ninos
FROM (SELECT s.vacuna_id, v.nombre, count(*) AS ninos FROM ({_STATUS}) s
      JOIN cat_vacunas_mpps v ON v.id = s.vacuna_id
      WHERE s.recibidas < s.requeridas GROUP BY 1, 2)
ORDER BY ninos DESC, vacuna_id LIMIT 5
"""


def doses_by_vaccine_job(spark: SparkSession, path: str) -> DataFrame:
    return vac.doses_by_vaccine(open_dataset(spark, path))


DOSES_BY_VACCINE_SQL = """
SELECT v.id AS vacuna_id, v.nombre, count(d.id) AS dosis, max(d.fecha_aplicacion) AS ultima
FROM cat_vacunas_mpps v LEFT JOIN registro_vacunacion d ON d.vacuna_id = v.id
GROUP BY v.id, v.nombre
"""


def vaccination_cards_job(spark: SparkSession, path: str) -> DataFrame:
    return vac.vaccination_cards(open_dataset(spark, path))


VACCINATION_CARDS_SQL = """
SELECT p.id AS paciente_id,
       CAST(floor(date_diff('day', p.fecha_nacimiento, DATE '2026-01-01') / 30.44) AS INTEGER) AS meses,
       d.id AS dosis_id, v.nombre AS vacuna, d.numero_dosis,
       CAST(CASE WHEN v.id IS NULL THEN NULL ELSE coalesce(v.dosis_totales, 1) END AS INTEGER) AS dosis_totales, d.fecha_aplicacion,
       CAST(CASE WHEN d.id IS NULL THEN NULL ELSE row_number() OVER (
            PARTITION BY p.id ORDER BY d.fecha_aplicacion DESC, d.id DESC) END AS INTEGER) AS dose_rank
FROM pacientes p LEFT JOIN registro_vacunacion d ON d.paciente_id = p.id
LEFT JOIN cat_vacunas_mpps v ON v.id = d.vacuna_id
WHERE p.activo
"""

def dose_schedule_delays_job(spark: SparkSession, path: str) -> DataFrame:
    return vac.dose_schedule_delays(open_dataset(spark, path))


DOSE_SCHEDULE_DELAYS_SQL = f"""
WITH c AS ({_COHORT}),
d AS (SELECT v.id AS vacuna_id, v.nombre,
             date_diff('day', CAST(p.fecha_nacimiento + to_months(v.edad_minima_meses) AS DATE), r.fecha_aplicacion) AS dias
      FROM registro_vacunacion r JOIN c ON c.paciente_id = r.paciente_id
      JOIN pacientes p ON p.id = r.paciente_id
      JOIN cat_vacunas_mpps v ON v.id = r.vacuna_id
      WHERE r.numero_dosis = 1 AND v.edad_minima_meses IS NOT NULL)
SELECT vacuna_id, nombre, count(*) AS dosis, {decimal_1dp('sum(dias)', 'count(*)', 1, 8)} AS dias_promedio,
       count(*) FILTER (WHERE dias > 30) AS tardias
FROM d GROUP BY vacuna_id, nombre
"""


# ---------------------------------------------------------------- disability


def disability_summary_job(spark: SparkSession, path: str) -> DataFrame:
    return dis.disability_summary(open_dataset(spark, path))


DISABILITY_SUMMARY_SQL = f"""
WITH p AS (SELECT * FROM pacientes WHERE activo),
a AS (SELECT count(*) AS poblacion,
             count(*) FILTER (WHERE id IN (SELECT paciente_id FROM paciente_discapacidades)) AS con_discapacidad,
             count(*) FILTER (WHERE requiere_vigilancia_constante) AS vigilancia,
             (SELECT count(*) FROM paciente_discapacidades d JOIN p ON p.id = d.paciente_id
              WHERE d.posee_certificado_conapdis) AS certificados
      FROM p)
SELECT poblacion, con_discapacidad, vigilancia, certificados,
       {decimal_1dp('con_discapacidad', 'poblacion', 100, 4)} AS prevalencia
FROM a
"""


def disability_by_type_job(spark: SparkSession, path: str) -> DataFrame:
    return dis.disability_by_type(open_dataset(spark, path))


DISABILITY_BY_TYPE_SQL = """
SELECT t.discapacidad_id, count(d.id) AS total
FROM (SELECT CAST(range AS BIGINT) AS discapacidad_id FROM range(1, 9)) t
LEFT JOIN paciente_discapacidades d ON d.discapacidad_id = t.discapacidad_id
GROUP BY t.discapacidad_id
"""


def disabilities_by_sector_job(spark: SparkSession, path: str) -> DataFrame:
    return dis.disabilities_by_sector(open_dataset(spark, path))


DISABILITIES_BY_SECTOR_SQL = """
WITH a AS (SELECT p.sector_id, count(DISTINCT p.id) AS con_discapacidad,
                  count(*) FILTER (WHERE d.posee_certificado_conapdis) AS certificados
           FROM pacientes p JOIN paciente_discapacidades d ON d.paciente_id = p.id
           WHERE p.activo GROUP BY p.sector_id),
k AS (SELECT id AS sector_id FROM sectores UNION ALL SELECT NULL)
SELECT k.sector_id, coalesce(a.con_discapacidad, 0) AS con_discapacidad,
       coalesce(a.certificados, 0) AS certificados
FROM k LEFT JOIN a ON a.sector_id IS NOT DISTINCT FROM k.sector_id
"""

# ---------------------------------------------------------------- surveillance


def lapsed_patients_job(spark: SparkSession, path: str) -> DataFrame:
    return surv.lapsed_patients(open_dataset(spark, path))


LAPSED_PATIENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ultima_visita, paciente_id) AS INTEGER) AS rank,
       paciente_id, nombre, apellido, ultima_visita
FROM (SELECT p.id AS paciente_id, p.nombre, p.apellido, max(r.fecha) AS ultima_visita
      FROM pacientes p JOIN registros r ON r.paciente_id = p.id
      WHERE p.activo GROUP BY 1, 2, 3)
WHERE ultima_visita < TIMESTAMP '2025-12-01 00:00:00'
ORDER BY ultima_visita, paciente_id LIMIT 10
"""


def detect_outbreaks_job(spark: SparkSession, path: str) -> DataFrame:
    return surv.detect_outbreaks(open_dataset(spark, path))


DETECT_OUTBREAKS_SQL = """
SELECT s.nombre AS sector, pc.nombre AS patologia, count(*) AS casos
FROM tratamientos t JOIN registros r ON r.id = t.registro_id
JOIN pacientes p ON p.id = r.paciente_id JOIN sectores s ON s.id = p.sector_id
JOIN patologias_cie10 pc ON pc.id = t.patologia_id
WHERE r.fecha >= TIMESTAMP '2025-12-24 00:00:00'
GROUP BY s.nombre, pc.nombre HAVING count(*) >= 3
"""


def surveillance_feed_job(spark: SparkSession, path: str) -> DataFrame:
    return surv.surveillance_feed(open_dataset(spark, path))


SURVEILLANCE_FEED_SQL = f"""
WITH lapsed AS ({LAPSED_PATIENTS_SQL}), o AS ({DETECT_OUTBREAKS_SQL})
SELECT 0 AS orden, 'seguimiento' AS tipo, 'media' AS nivel, 'Pacientes sin seguimiento' AS titulo,
       'Hay ' || count(*) || ' pacientes que no asisten a consulta desde hace más de 30 días.' AS mensaje
FROM lapsed HAVING count(*) > 0
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY casos DESC, sector, patologia) AS INTEGER), 'brote', 'alta',
       'Posible Brote Detectado',
       'Se registraron ' || casos || ' casos recientes de ' || patologia || ' en el sector ' || sector || '.'
FROM o
"""


def flag_chronic_job(spark: SparkSession, path: str) -> DataFrame:
    return surv.flag_chronic(open_dataset(spark, path))


FLAG_CHRONIC_SQL = """
SELECT p.id, p.id IN (SELECT r.paciente_id FROM registros r JOIN tratamientos t ON t.registro_id = r.id
                      JOIN patologias_cie10 c ON c.id = t.patologia_id
                      WHERE c.codigo IN ('I10', 'E11')) AS tiene_cronica
FROM pacientes p
"""


def lapsed_chronic_patients_job(spark: SparkSession, path: str) -> DataFrame:
    return surv.lapsed_chronic_patients(open_dataset(spark, path))


LAPSED_CHRONIC_PATIENTS_SQL = f"""
WITH c AS (SELECT DISTINCT r.paciente_id FROM registros r JOIN tratamientos t ON t.registro_id = r.id
           JOIN patologias_cie10 pc ON pc.id = t.patologia_id WHERE pc.codigo IN ('I10', 'E11')),
l AS (SELECT paciente_id, max(fecha) AS ultima FROM registros GROUP BY paciente_id
      HAVING max(fecha) < TIMESTAMP '2025-10-02 00:00:00'),
x AS (SELECT p.sector_id, date_diff('day', CAST(l.ultima AS DATE), DATE '2025-12-31') AS dias
      FROM pacientes p JOIN l ON l.paciente_id = p.id WHERE p.activo AND p.id IN (SELECT paciente_id FROM c))
SELECT sector_id, count(*) AS pacientes, {decimal_1dp('sum(dias)', 'count(*)')} AS dias_promedio
FROM x GROUP BY sector_id
"""


def suggest_codes_job(spark: SparkSession, path: str) -> DataFrame:
    return surv.suggest_codes(open_dataset(spark, path))


SUGGEST_CODES_SQL = """
WITH nw AS (SELECT DISTINCT r.id AS registro_id, w.word
            FROM registros r, unnest(regexp_extract_all(strip_accents(lower(r.observaciones)), '\\p{L}+')) AS w(word)
            WHERE r.observaciones IS NOT NULL AND length(w.word) >= 4),
cw AS (SELECT DISTINCT c.codigo, w.word
       FROM patologias_cie10 c, unnest(regexp_extract_all(strip_accents(lower(c.nombre)), '\\p{L}+')) AS w(word)
       WHERE length(w.word) >= 4),
cn AS (SELECT codigo, count(*) AS n_words FROM cw GROUP BY codigo),
s AS (SELECT nw.registro_id, cw.codigo, count(*) AS puntaje FROM nw JOIN cw ON cw.word = nw.word
      GROUP BY 1, 2),
r AS (SELECT s.*, row_number() OVER (PARTITION BY registro_id ORDER BY puntaje DESC, codigo) AS rank FROM s)
SELECT r.registro_id, CAST(r.rank AS INTEGER) AS rank, r.codigo, CAST(r.puntaje AS INTEGER) AS puntaje,
       r.puntaje / cn.n_words AS confianza
FROM r JOIN cn ON cn.codigo = r.codigo WHERE r.rank <= 3
"""


def vaccine_dose_demand_job(spark: SparkSession, path: str) -> DataFrame:
    return vac.vaccine_dose_demand(open_dataset(spark, path))


VACCINE_DOSE_DEMAND_SQL = """
WITH d AS (SELECT paciente_id, vacuna_id, count(*) AS recibidas FROM registro_vacunacion GROUP BY 1, 2),
n AS (SELECT p.sector_id, v.id AS vacuna_id,
             CASE WHEN coalesce(v.dosis_totales, 0) = 0 THEN 1 ELSE v.dosis_totales END - coalesce(d.recibidas, 0) AS dosis,
             greatest(DATE '2025-12-01', CAST(date_trunc('month', p.fecha_nacimiento)
                      + to_months(CAST(coalesce(v.edad_minima_meses, 0) AS INTEGER)) AS DATE)) AS mes
      FROM pacientes p CROSS JOIN cat_vacunas_mpps v
      LEFT JOIN d ON d.paciente_id = p.id AND d.vacuna_id = v.id
      WHERE p.activo AND p.fecha_nacimiento >= DATE '2013-12-31')
SELECT sector_id, vacuna_id, mes, count(*) AS ninos, CAST(sum(dosis) AS BIGINT) AS dosis
FROM n WHERE dosis > 0 AND mes <= DATE '2026-06-01' GROUP BY ALL
"""


def weekly_outbreak_zones_job(spark: SparkSession, path: str) -> DataFrame:
    return surv.weekly_outbreak_zones(open_dataset(spark, path))


WEEKLY_OUTBREAK_ZONES_SQL = """
WITH c AS (SELECT s.nombre AS sector, pc.nombre AS patologia, CAST(date_trunc('week', r.fecha) AS DATE) AS semana,
                  count(*) AS casos
           FROM tratamientos t JOIN registros r ON r.id = t.registro_id
           JOIN pacientes p ON p.id = r.paciente_id JOIN sectores s ON s.id = p.sector_id
           JOIN patologias_cie10 pc ON pc.id = t.patologia_id GROUP BY 1, 2, 3),
b AS (SELECT c.sector, c.patologia, c.semana, c.casos, list_sort(list(coalesce(p.casos, 0))) AS l
      FROM c CROSS JOIN generate_series(1, 52) g(i)
      LEFT JOIN c p ON p.sector = c.sector AND p.patologia = c.patologia AND p.semana = c.semana - CAST(7 * i AS INTEGER)
      WHERE c.casos >= 3 AND c.semana >= (SELECT CAST(date_trunc('week', min(fecha)) AS DATE) + 364 FROM registros)
      GROUP BY 1, 2, 3, 4)
SELECT sector, patologia, semana, casos, l[13] AS q1, l[26] AS mediana, l[39] AS q3,
       CASE WHEN casos <= l[13] THEN 'exito' WHEN casos <= l[26] THEN 'seguridad' WHEN casos <= l[39] THEN 'alerta'
            ELSE 'epidemia' END AS zona
FROM b
"""


def medication_shortages_job(spark: SparkSession, path: str) -> DataFrame:
    return surv.medication_shortages(open_dataset(spark, path))


MEDICATION_SHORTAGES_SQL = r"""
SELECT p.sector_id, CAST(date_trunc('month', r.fecha) AS DATE) AS mes,
       trim(regexp_replace(lower(m.nombre), '\s+', ' ', 'g')) AS nombre, count(*) AS requeridas,
       count(*) FILTER (WHERE NOT m.disponibilidad) AS faltantes,
       count(DISTINCT r.paciente_id) FILTER (WHERE NOT m.disponibilidad) AS pacientes_afectados
FROM medicamentos m JOIN tratamientos t ON t.id = m.tratamiento_id JOIN registros r ON r.id = t.registro_id
JOIN pacientes p ON p.id = r.paciente_id
GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE NOT m.disponibilidad) > 0
"""
