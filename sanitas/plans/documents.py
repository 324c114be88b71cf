"""Jobs over incoming visit documents: reading, resolution, upserts and the sync run.

``*_job(spark, path)`` reads the documents stored in ``path`` next to the
registry tables. Jobs that change the registry write the new table versions
below the session's shared folder (``spark.checkpoint.dir``) and return
their report read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.operators import ingest as ing
from sanitas.operators import history, intake
from sanitas.operators import surveillance as surv
from sanitas.operators.registry import compare_versions
from sanitas.session import new_output_dir, shared_dir
from sanitas.sources.documents import flatten_documents, parse_submissions, read_documents, with_document_fields
from sanitas.sources.tables import HealthData, open_dataset
from sanitas.sources.versions import commit_version, commit_write, log_changes, log_writes


def read_visit_documents_job(spark: SparkSession, path: str) -> DataFrame:
    """Flatten the stored documents; unreadable ones are written to a quarantine folder."""
    flat, quarantine = flatten_documents(read_documents(spark, path))
    quarantine.write.mode("overwrite").parquet(f"{new_output_dir(spark, 'quarantine-documents')}/cuarentena")
    return flat


def read_submissions(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """Report what each JSON submission (``lote``, ``texto``) holds; quarantine rejected ones with their text."""
    read = parse_submissions(texts)
    read.filter(F.col("motivo").isNotNull()).select("lote", "texto", "motivo").write.mode("overwrite").parquet(
        f"{new_output_dir(spark, 'quarantine-submissions')}/cuarentena")
    lines = F.aggregate("documentos", F.lit(0).cast("bigint"),
                        lambda n, d: n + F.size(F.coalesce(d["tratamientos"], F.array())))
    return read.select("lote", "forma", F.size("documentos").cast("bigint").alias("documentos"),
                       lines.alias("diagnosticos"), F.col("motivo").isNull().alias("aceptado"), "motivo")


def resolve_birth_dates_job(spark: SparkSession, path: str) -> DataFrame:
    return ing.resolve_birth_dates(read_documents(spark, path))


def resolve_sectors_job(spark: SparkSession, path: str) -> DataFrame:
    db = open_dataset(spark, path)
    return ing.resolve_sectors(read_documents(spark, path), db.catalog("sectores"), "exacto")


def resolve_patient_refs_job(spark: SparkSession, path: str) -> DataFrame:
    return ing.resolve_patient_refs(read_documents(spark, path), open_dataset(spark, path).pacientes)


def validate_patient_documents_job(spark: SparkSession, path: str) -> DataFrame:
    """Check every patient record; invalid ones are written to a quarantine folder."""
    checked, quarantine = ing.validate_patient_documents(read_documents(spark, path))
    quarantine.write.mode("overwrite").parquet(f"{new_output_dir(spark, 'quarantine-patients')}/cuarentena")
    return checked


def link_minor_patients_job(spark: SparkSession, path: str) -> DataFrame:
    return ing.link_minor_patients(read_documents(spark, path), open_dataset(spark, path).pacientes)


def explode_diagnoses_job(spark: SparkSession, path: str) -> DataFrame:
    db = open_dataset(spark, path)
    return ing.explode_diagnoses(read_documents(spark, path), db.catalog("patologias_cie10")).drop("con_nombre")


def explode_medications_job(spark: SparkSession, path: str) -> DataFrame:
    return ing.explode_medications(read_documents(spark, path))


def commit_upsert(db: HealthData, result: ing.UpsertResult, registry: str | None = None) -> DataFrame:
    """Commit a registry upsert as the next version of ``registry``, with its audit rows; returns its outcome."""
    out = new_output_dir(db.spark, "upsert")
    result.rejected.write.mode("overwrite").parquet(f"{out}/rechazados")
    return commit_write(db, out, result.outcome, {"pacientes": result.pacientes}, result.audit, registry)[1]


def upsert_patients_job(spark: SparkSession, path: str) -> DataFrame:
    db = open_dataset(spark, path)
    return commit_upsert(db, ing.upsert_patients(db, read_documents(spark, path)))


def patient_audit_log_job(spark: SparkSession, path: str) -> DataFrame:
    """Change-log rows of a registry upsert, added to the lasting audit table and read back."""
    result = ing.upsert_patients(open_dataset(spark, path), read_documents(spark, path))
    write_id = new_output_dir(spark, "audit").rsplit("/", 1)[-1]
    return log_changes(result.audit, f"{shared_dir(spark)}/sanitas-registro", write_id)


def upsert_unidentified_patients_job(spark: SparkSession, path: str) -> DataFrame:
    db = open_dataset(spark, path)
    return commit_upsert(db, ing.upsert_unidentified_patients(db, read_documents(spark, path)))


def upsert_visit_patients_job(spark: SparkSession, path: str) -> DataFrame:
    return ing.upsert_visit_patients(open_dataset(spark, path), read_documents(spark, path))


def append_visit_headers_job(spark: SparkSession, path: str) -> DataFrame:
    return ing.append_visit_headers(read_documents(spark, path), open_dataset(spark, path).registros)


def replace_disabilities_job(spark: SparkSession, path: str) -> DataFrame:
    db = open_dataset(spark, path)
    table = ing.replace_disabilities(db, read_documents(spark, path))
    out = new_output_dir(spark, "disabilities")
    table = table.withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
    return commit_version(db, out, out, {"paciente_discapacidades": table}, {}).paciente_discapacidades.select("paciente_id", "discapacidad_id", "posee_certificado_conapdis", "numero_certificado")


# Tables a sync run rewrites whole, and those it only appends to.
REWRITTEN = ["pacientes", "paciente_discapacidades"]
APPENDED = ["registros", "tratamientos", "medicamentos"]


def run_ingest(spark: SparkSession, db: HealthData, docs: DataFrame, out: str,
               now=None, registry: str | None = None) -> tuple[HealthData, DataFrame]:
    """Run one sync over ``docs`` and persist everything below ``out``.

    Steps: prepared documents with their arrival positions are written first
    and read back, so all outputs derive from one fixed numbering; then the
    audit rows, batch counts and per-document status; last the tables, which
    take effect together as the next version of ``registry`` (``out`` unless
    given; see :mod:`sanitas.sources.versions`). Returns that version, opened
    from storage, and the status. Rejected documents write nothing.
    """
    registry = registry or out
    prepared_path = f"{out}/_documentos"
    prepared = ing.prepare_documents(docs)
    prepared.write.mode("overwrite").parquet(prepared_path)
    prepared = spark.read.schema(prepared.schema).parquet(prepared_path)
    result = ing.ingest_visits(db, prepared, now)
    log_changes(result.audit, registry, out.rstrip("/").rsplit("/", 1)[-1])
    result.batches.write.mode("overwrite").parquet(f"{out}/lotes")
    result.status.write.mode("overwrite").parquet(f"{out}/estado")
    status = spark.read.schema(result.status.schema).parquet(f"{out}/estado")
    updated = commit_version(db, registry, out, {name: getattr(result, name) for name in REWRITTEN},
                             {name: getattr(result, name) for name in APPENDED})
    return updated, status


def ingest_visit_documents_job(spark: SparkSession, path: str) -> DataFrame:
    db = open_dataset(spark, path)
    _, status = run_ingest(spark, db, read_documents(spark, path), new_output_dir(spark, "ingest"))
    return status


def commit_synced_registry_job(spark: SparkSession, path: str) -> DataFrame:
    """Sync all pending documents, reopen the committed registry and report its tables."""
    db = open_dataset(spark, path)
    updated, _ = run_ingest(spark, db, read_documents(spark, path), new_output_dir(spark, "commit"))
    return compare_versions(db, updated)


def daily_surveillance_run_job(spark: SparkSession, path: str) -> DataFrame:
    """Ingest all pending documents, then publish the surveillance feed on the new tables."""
    db = open_dataset(spark, path)
    updated, _ = run_ingest(spark, db, read_documents(spark, path), new_output_dir(spark, "nightly"))
    return surv.surveillance_feed(updated, "2025-12-31")


def run_intake(db: HealthData, docs: DataFrame, out: str, registry: str | None = None) -> tuple[HealthData, DataFrame]:
    """Register the patients of ``docs`` and commit the new tables as the next version of ``registry``.

    Refused records are written to ``cuarentena`` with a reason and the audit
    rows to the registry's lasting log. Returns the version, opened from
    storage, and the outcome of each registration.
    """
    registry = registry or out
    result = intake.register_patients(db, docs)
    result.rejected.write.mode("overwrite").parquet(f"{out}/cuarentena")
    result.outcome.write.mode("overwrite").parquet(f"{out}/resultado")
    log_changes(result.audit, registry, out.rstrip("/").rsplit("/", 1)[-1])
    updated = commit_version(db, registry, out, {name: getattr(result, name) for name in REWRITTEN}, {})
    return updated, db.spark.read.schema(result.outcome.schema).parquet(f"{out}/resultado")


def register_patients_job(spark: SparkSession, path: str) -> DataFrame:
    """Register all incoming patients, with and without national ID."""
    _, outcome = run_intake(open_dataset(spark, path), read_documents(spark, path), new_output_dir(spark, "intake"))
    return outcome


def log_patient_writes(db: HealthData, docs: DataFrame, registry: str, run_id: str) -> DataFrame:
    """Log every registry write of ``docs`` and return each patient's versions from the whole log."""
    return history.patient_versions(log_writes(history.patient_changes(db, docs), registry, run_id))


def patient_versions_job(spark: SparkSession, path: str) -> DataFrame:
    """Versions of every patient that the incoming batches write, from a log of their own."""
    registry = new_output_dir(spark, "versions")
    return log_patient_writes(open_dataset(spark, path), read_documents(spark, path), registry, "first")


def prepared_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents with the derived ingest fields, for inspection."""
    return with_document_fields(read_documents(spark, path))


# ---------------------------------------------------------------- reference SQL

# Whitespace class and trimming used by document fields (ASCII blanks and no-break space).
_WS = r"[ \t\n\x0B\f\r\x{00A0}]"


def _trim_sql(expr: str) -> str:
    return f"nullif(regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g'), '')"


def _digits_sql(expr: str) -> str:
    return f"nullif(regexp_replace({expr}, '[^0-9]', '', 'g'), '')"


_VISIT_TIME_SQL = r"""CASE WHEN regexp_full_match(fecha, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
       THEN try_strptime(fecha, '%Y-%m-%dT%H:%M:%S')
     WHEN regexp_full_match(fecha, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(fecha, '%d/%m/%Y %H:%M') END"""

READ_VISIT_DOCUMENTS_SQL = f"""
SELECT lote, seq, recibido_en, {_trim_sql('codigo')} AS codigo,
       coalesce({_digits_sql('paciente.cedula')}, {_digits_sql('paciente_cedula')}) AS cedula,
       {_VISIT_TIME_SQL} AS fecha_visita,
       CAST(coalesce(len(tratamientos), 0) AS INTEGER) AS n_diagnosticos,
       CAST(coalesce(list_sum(list_transform(tratamientos, lambda t: coalesce(len(t.medicamentos), 0))), 0)
            AS INTEGER) AS n_medicamentos,
       NOT ((fecha IS NOT NULL AND ({_VISIT_TIME_SQL}) IS NULL)
            OR (paciente IS NULL AND {_trim_sql('paciente_cedula')} IS NULL)) AS legible
FROM visitas_entrantes
"""

_ISO_BIRTH_SQL = r"""CASE WHEN regexp_full_match(paciente.fecha_nacimiento, '\d{4}-\d{2}-\d{2}')
  THEN CAST(try_strptime(paciente.fecha_nacimiento, '%Y-%m-%d') AS DATE) END"""
_DMY_BIRTH_SQL = r"""CASE WHEN regexp_full_match(paciente.fechaNacimiento, '\d{1,2}/\d{1,2}/\d{4}')
  THEN CAST(try_strptime(paciente.fechaNacimiento, '%d/%m/%Y') AS DATE) END"""

RESOLVE_BIRTH_DATES_SQL = f"""
SELECT lote, seq, coalesce(iso, dmy, edad, DATE '2026-01-01') AS fecha_nacimiento,
       CASE WHEN iso IS NOT NULL THEN 'iso' WHEN dmy IS NOT NULL THEN 'dmy'
            WHEN edad IS NOT NULL THEN 'edad' ELSE 'hoy' END AS origen
FROM (SELECT lote, seq, {_ISO_BIRTH_SQL} AS iso, {_DMY_BIRTH_SQL} AS dmy,
             CASE WHEN paciente.edad > 0 THEN make_date(2026 - paciente.edad, 1, 1) END AS edad
      FROM visitas_entrantes WHERE paciente IS NOT NULL)
"""

RESOLVE_SECTORS_SQL = """
SELECT v.lote, v.seq, v.paciente.sector AS sector, s.id AS sector_id
FROM visitas_entrantes v LEFT JOIN sectores s ON s.nombre = v.paciente.sector
WHERE v.paciente IS NOT NULL
"""

RESOLVE_PATIENT_REFS_SQL = f"""
WITH ids AS (SELECT {_digits_sql('cedula')} AS ref, min(id) AS paciente_id FROM pacientes
             WHERE activo AND cedula IS NOT NULL AND cedula <> '-' GROUP BY 1)
SELECT r.lote, r.seq, r.ref, ids.paciente_id
FROM (SELECT lote, seq, coalesce({_digits_sql('paciente.cedula')}, {_digits_sql('paciente_cedula')}) AS ref
      FROM visitas_entrantes) r LEFT JOIN ids ON ids.ref = r.ref
"""

VALIDATE_PATIENT_DOCUMENTS_SQL = f"""
SELECT lote, seq, errores, len(errores) = 0 AS valido FROM (
  SELECT lote, seq, list_filter([
    CASE WHEN {_trim_sql('paciente.nombre')} IS NULL OR length({_trim_sql('paciente.nombre')}) < 2 THEN 'nombre' END,
    CASE WHEN {_trim_sql('paciente.apellido')} IS NULL OR length({_trim_sql('paciente.apellido')}) < 2
         THEN 'apellido' END,
    CASE WHEN paciente.edad IS NOT NULL AND (paciente.edad < 0 OR paciente.edad > 120) THEN 'edad' END,
    CASE WHEN paciente.fecha_nacimiento IS NOT NULL AND ({_ISO_BIRTH_SQL}) IS NULL THEN 'fecha' END,
    CASE WHEN paciente.sexo IS NOT NULL AND paciente.sexo NOT IN ('Masculino', 'Femenino', 'Otro') THEN 'sexo' END,
    CASE WHEN paciente.edad IS NULL AND paciente.fecha_nacimiento IS NULL THEN 'nacimiento' END
  ], lambda x: x IS NOT NULL) AS errores
  FROM visitas_entrantes WHERE paciente IS NOT NULL)
"""

LINK_MINOR_PATIENTS_SQL = f"""
WITH d AS (SELECT lote, seq, lower({_trim_sql('paciente.nombre')}) AS kn, lower({_trim_sql('paciente.apellido')}) AS ka,
                  date_trunc('month', {_ISO_BIRTH_SQL}) AS km,
                  coalesce({_trim_sql('paciente.cedula_representante')}, {_trim_sql('cedula_representante')}) AS g
           FROM visitas_entrantes
           WHERE paciente IS NOT NULL AND {_digits_sql('paciente.cedula')} IS NULL
             AND {_digits_sql('paciente_cedula')} IS NULL),
c AS (SELECT lower({_trim_sql('nombre')}) AS kn, lower({_trim_sql('apellido')}) AS ka,
             date_trunc('month', fecha_nacimiento) AS km, arg_min({_trim_sql('cedula_representante')}, id) AS cg,
             min(id) AS id
      FROM pacientes WHERE cedula IS NULL OR cedula = '-' GROUP BY 1, 2, 3)
SELECT d.lote, d.seq, c.id AS paciente_id,
       coalesce(c.cg IS NOT NULL AND d.g IS NOT NULL AND c.cg <> d.g, false) AS conflicto
FROM d LEFT JOIN c ON c.kn = d.kn AND c.ka = d.ka AND c.km = d.km
WHERE d.km IS NOT NULL
"""

_ELEMENTS_SQL = """
WITH t AS (SELECT v.lote, v.seq, CAST(g.i - 1 AS INTEGER) AS pos, v.tratamientos[g.i] AS t
           FROM visitas_entrantes v, generate_series(1, len(v.tratamientos)) AS g(i)
           WHERE v.tratamientos IS NOT NULL),
j AS (SELECT *, CASE WHEN json_valid(t.patologia) THEN json_type(t.patologia::JSON) END AS kind FROM t),
f AS (SELECT *,
        nullif(CASE WHEN kind = 'OBJECT' THEN t.patologia::JSON->>'$.cie10' END, '') AS obj_code,
        nullif(CASE WHEN kind = 'OBJECT' THEN t.patologia::JSON->>'$.nombre' END, '') AS obj_name,
        nullif(CASE WHEN kind = 'VARCHAR' THEN t.patologia::JSON->>'$' END, '') AS txt
      FROM j)
"""

EXPLODE_DIAGNOSES_SQL = _ELEMENTS_SQL + """
, c AS (SELECT *, coalesce(obj_code, nullif(t.cie10, ''), txt) AS code FROM f)
SELECT c.lote, c.seq, c.pos, coalesce(p.codigo, 'Z00.0') AS codigo,
       coalesce(p.id, (SELECT min(id) FROM patologias_cie10 WHERE codigo = 'Z00.0')) AS patologia_id,
       coalesce(obj_name, txt, 'Consulta') AS descripcion
FROM c LEFT JOIN patologias_cie10 p ON p.codigo = c.code AND length(c.code) <= 10
"""


def _flag_sql(expr: str) -> str:
    return (f"coalesce(CASE WHEN json_valid({expr}) THEN "
            f"(json_type({expr}::JSON) = 'BOOLEAN' AND {expr}::JSON->>'$' = 'true') "
            f"OR (json_type({expr}::JSON) = 'VARCHAR' AND {expr}::JSON->>'$' = 'true') "
            f"OR (json_type({expr}::JSON) IN ('BIGINT', 'UBIGINT') AND {expr}::JSON->>'$' = '1') END, false)")


EXPLODE_MEDICATIONS_SQL = _ELEMENTS_SQL + f"""
, m AS (SELECT f.lote, f.seq, f.pos, f.obj_name, f.txt, CAST(g.k - 1 AS INTEGER) AS mpos,
               f.t.medicamentos[g.k] AS m
        FROM f, generate_series(1, len(f.t.medicamentos)) AS g(k) WHERE f.t.medicamentos IS NOT NULL)
SELECT lote, seq, pos, mpos,
       CASE WHEN m.nombre IS NOT NULL AND m.nombre <> '' AND m.nombre <> 'Medicamento' THEN m.nombre
            WHEN obj_name IS NOT NULL THEN 'Med. para ' || obj_name ELSE 'Medicamento no especificado' END AS nombre,
       CASE WHEN m.presentacion_seleccionada IS NOT NULL
            THEN trim(coalesce(m.presentacion_seleccionada.forma, '') || ' ' || coalesce(m.presentacion_seleccionada.mg, ''))
            ELSE m.presentacion END AS presentacion,
       coalesce(m.dosis_seleccionada.valor, m.dosis) AS dosis, m.via,
       {_flag_sql('m.disponibilidad')} AS disponibilidad, {_flag_sql('m.es_oficial')} AS es_oficial
FROM m
"""

PATIENT_VERSIONS_SQL = f"""
WITH d AS (
  SELECT recibido_en, lote, seq, {_digits_sql('paciente.cedula')} AS cedula, paciente.nombre AS nombre,
         paciente.apellido AS apellido, s.id AS sector_id
  FROM visitas_entrantes v LEFT JOIN sectores s ON s.nombre = v.paciente.sector
  WHERE paciente IS NOT NULL AND paciente.nombre <> '' AND paciente.apellido <> ''),
w AS (SELECT cedula, recibido_en, lote, arg_max(nombre, seq) AS nombre, arg_max(apellido, seq) AS apellido,
             arg_max(sector_id, seq) FILTER (WHERE sector_id IS NOT NULL) AS sector_id
      FROM d WHERE cedula IS NOT NULL GROUP BY cedula, recibido_en, lote),
p AS (SELECT {_digits_sql('cedula')} AS cedula, min(id) AS id, arg_min(coalesce(sector_id, -1), id) AS sector_id
      FROM pacientes GROUP BY 1)
SELECT w.cedula, CAST(row_number() OVER o AS INTEGER) AS version,
       CASE WHEN p.id IS NULL AND row_number() OVER o = 1 THEN 'INSERT' ELSE 'UPDATE' END AS operacion,
       w.nombre, w.apellido, coalesce(last_value(w.sector_id IGNORE NULLS) OVER o, nullif(p.sector_id, -1)) AS sector_id,
       w.recibido_en AS desde, lead(w.recibido_en) OVER o AS hasta
FROM w LEFT JOIN p USING (cedula)
WINDOW o AS (PARTITION BY w.cedula ORDER BY w.recibido_en, w.lote)
"""
