"""The sync job as a stream: visit documents ingested as batches land.

Each micro-batch runs the batch ingest against the registry version left by
the committed micro-batches before it. Versions live below one output folder:

* appended tables (visits, lines, prescriptions) as ``<tabla>_nuevos/batch_id=<n>``;
* patients as a change log ``pacientes_cambios/batch_id=<n>`` of inserted or
  updated rows: the current row of a patient is its latest change, else the
  stored row;
* disabilities as replaced sets: ``discapacidades_reemplazos/batch_id=<n>``
  (patients whose set was replaced) and ``discapacidades_filas/batch_id=<n>``
  (their new rows): a patient's current set is the one of its latest
  replacement, else the stored set;
* ``estado/batch_id=<n>`` the per-document outcome, ``_versiones`` the commit log.

Every write is append-only and proportional to the micro-batch, never to
the registry.

A micro-batch reads only versions with a smaller batch id and overwrites only
its own ``batch_id`` folders, so a micro-batch replayed after a failure
produces the same version again; the checkpoint makes the stream resume after
the last committed micro-batch. No watermark is used: late visits are kept.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sanitas.operators import ingest as ing
from sanitas.sources.schemas import SCHEMAS, VISIT_DOCUMENT
from sanitas.sources.sinks import write_table
from sanitas.sources.tables import HealthData, open_dataset
from sanitas.streaming.common import BATCH_COL, files_per_batch, run_available

APPENDED = ["registros", "tratamientos", "medicamentos"]

STATUS_SCHEMA = T.StructType([
    T.StructField("lote", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("aceptado", T.BooleanType()), T.StructField("motivo", T.StringType()),
    T.StructField("paciente_id", T.LongType()), T.StructField("registro_id", T.LongType())])


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])


def _last_committed(spark: SparkSession, out: str, batch_id: int) -> int | None:
    """Highest committed micro-batch id below ``batch_id`` (None before the first commit)."""
    schema = _with_batch(T.StructType([T.StructField("filas", T.LongType())]))
    try:
        log = spark.read.schema(schema).parquet(f"{out}/_versiones")
        return log.filter(F.col(BATCH_COL) < batch_id).agg(F.max(BATCH_COL)).first()[0]
    except AnalysisException:
        return None


def _log(spark: SparkSession, out: str, name: str, schema: T.StructType, last: int) -> DataFrame:
    return spark.read.schema(_with_batch(schema)).parquet(f"{out}/{name}").filter(F.col(BATCH_COL) <= last)


REPLACED_SCHEMA = T.StructType([T.StructField("paciente_id", T.LongType())])


def registry_before(spark: SparkSession, base: HealthData, out: str, batch_id: int) -> HealthData:
    """The registry as committed by micro-batches with an id below ``batch_id``."""
    last = _last_committed(spark, out, batch_id)
    if last is None:
        return base
    frames = {}
    changes = _log(spark, out, "pacientes_cambios", SCHEMAS["pacientes"], last)
    latest = changes.groupBy("id").agg(F.max_by(F.struct(*[c for c in SCHEMAS["pacientes"].fieldNames()
                                                           if c != "id"]), F.col(BATCH_COL)).alias("r"))
    latest = latest.select("id", "r.*")
    frames["pacientes"] = base.pacientes.join(latest.select("id"), "id", "left_anti").unionByName(latest)
    replaced = _log(spark, out, "discapacidades_reemplazos", REPLACED_SCHEMA, last) \
        .groupBy("paciente_id").agg(F.max(BATCH_COL).alias(BATCH_COL))
    rows = _log(spark, out, "discapacidades_filas", SCHEMAS["paciente_discapacidades"], last) \
        .join(replaced, ["paciente_id", BATCH_COL], "left_semi").drop(BATCH_COL)
    frames["paciente_discapacidades"] = base.paciente_discapacidades.join(
        replaced.select("paciente_id"), "paciente_id", "left_anti").unionByName(rows)
    for name in APPENDED:
        added = _log(spark, out, f"{name}_nuevos", SCHEMAS[name], last).drop(BATCH_COL)
        frames[name] = base.table(name).unionByName(added)
    return base.replace(**frames)


def apply_batch(spark: SparkSession, base: HealthData, out: str, docs: DataFrame, batch_id: int) -> None:
    """Ingest one micro-batch of documents and commit its changes."""
    db = registry_before(spark, base, out, batch_id)
    part = f"{BATCH_COL}={batch_id}"
    prepared_path = f"{out}/_documentos/{part}"
    prepared = ing.prepare_documents(docs)
    prepared.write.mode("overwrite").parquet(prepared_path)
    prepared = spark.read.schema(prepared.schema).parquet(prepared_path)
    result = ing.ingest_visits(db, prepared)
    result.patient_changes.select(*SCHEMAS["pacientes"].fieldNames()).write.mode("overwrite") \
        .parquet(f"{out}/pacientes_cambios/{part}")
    result.disability_replaced.write.mode("overwrite").parquet(f"{out}/discapacidades_reemplazos/{part}")
    result.disability_rows.select(*SCHEMAS["paciente_discapacidades"].fieldNames()).write.mode("overwrite") \
        .parquet(f"{out}/discapacidades_filas/{part}")
    for name in APPENDED:
        getattr(result, name).select(*SCHEMAS[name].fieldNames()).write.mode("overwrite") \
            .parquet(f"{out}/{name}_nuevos/{part}")
    result.audit.write.mode("overwrite").parquet(f"{out}/auditoria_pacientes/{part}")
    result.batches.write.mode("overwrite").parquet(f"{out}/lotes/{part}")
    result.status.select(*STATUS_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{out}/estado/{part}")
    spark.range(1).select(F.lit(1).cast("bigint").alias("filas")).write.mode("overwrite") \
        .parquet(f"{out}/_versiones/{part}")


def run_visit_stream(spark: SparkSession, base: HealthData, source: str, out: str, max_files: int | None = None) -> None:
    """Consume document files from ``source`` (oldest first) into versions below ``out``."""
    docs = spark.readStream.schema(VISIT_DOCUMENT).options(**files_per_batch(max_files)) \
        .option("recursiveFileLookup", "true").parquet(source)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, base, out, batch, batch_id)

    run_available(docs.writeStream.foreachBatch(apply), f"{out}/_checkpoint")


def stream_status(spark: SparkSession, out: str) -> DataFrame:
    """Per-document outcomes of every committed micro-batch."""
    return spark.read.schema(_with_batch(STATUS_SCHEMA)).parquet(f"{out}/estado").drop(BATCH_COL)


def compact(spark: SparkSession, base: HealthData, out: str, target: str) -> HealthData:
    """Fold every committed change log into whole tables under ``target``.

    The result is a plain data folder (one Parquet file set per table) that
    can serve as the base of a new stream, so reads of the current version
    stop growing with the number of micro-batches.
    """
    current = registry_before(spark, base, out, 2 ** 62)
    for name in ["pacientes", "paciente_discapacidades", *APPENDED]:
        write_table(current.table(name), target, name)
    return open_dataset(spark, target)
