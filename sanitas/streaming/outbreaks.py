"""Continuous outbreak detection over sliding eight-day windows.

Diagnosis lines are read as a stream. Each micro-batch looks up only its own
visits (a size-checked broadcast of the batch's visit ids filters the visit
table in place, so the visit table is never shuffled per micro-batch), then
the patients, sectors and pathology names. Each line falls in eight
one-day-sliding windows of eight days; the window ending on day ``d`` holds
the lines of visits from midnight of ``d - 7`` to the end of ``d``. Counts
are additive: every micro-batch appends its own per-(day, sector, pathology)
counts to the change log, and the total is their sum. No watermark is used,
so late lines still count, and a replayed micro-batch overwrites its own
counts instead of adding them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sanitas.sources.schemas import SCHEMAS
from sanitas.sources.tables import HealthData, bounded_broadcast
from sanitas.streaming.common import BATCH_COL, files_per_batch, run_available, write_changes

WINDOW_DAYS = 8
MIN_CASES = 3

COUNT_SCHEMA = T.StructType([T.StructField("dia", T.DateType()), T.StructField("sector", T.StringType()),
                             T.StructField("patologia", T.StringType()), T.StructField("casos", T.LongType())])


def enrich_lines(lines: DataFrame, db: HealthData, visits: DataFrame | None = None) -> DataFrame:
    """Lines with visit time, sector name and pathology name."""
    visits = visits if visits is not None else db.registros
    visits = visits.select(F.col("id").alias("registro_id"), "paciente_id", "fecha")
    patients = db.pacientes.select(F.col("id").alias("paciente_id"), "sector_id")
    sectors = db.catalog("sectores").select(F.col("id").alias("sector_id"), F.col("nombre").alias("sector"))
    codes = db.catalog("patologias_cie10").select(F.col("id").alias("patologia_id"),
                                                 F.col("nombre").alias("patologia"))
    return (lines.select("registro_id", "patologia_id").join(visits, "registro_id")
            .join(patients, "paciente_id").join(sectors, "sector_id").join(codes, "patologia_id"))


def window_counts(enriched: DataFrame) -> DataFrame:
    """Lines per (eight-day window, sector, pathology), keyed by the window's last day."""
    daily = enriched.groupBy(F.col("fecha").cast("date").alias("fecha"), "sector", "patologia") \
        .agg(F.count(F.lit(1)).alias("n"))
    days = F.sequence("fecha", F.date_add("fecha", WINDOW_DAYS - 1))
    return daily.select(F.explode(days).alias("dia"), "sector", "patologia", "n") \
        .groupBy("dia", "sector", "patologia").agg(F.sum("n").alias("casos"))


def run_outbreak_stream(spark: SparkSession, db: HealthData, source: str, out: str, max_files: int | None = None) -> None:
    """Consume diagnosis-line files in ``source`` into the count log ``out/conteos``."""
    lines = spark.readStream.schema(SCHEMAS["tratamientos"]) \
        .options(**files_per_batch(max_files)).option("recursiveFileLookup", "true").parquet(source)

    def apply(batch: DataFrame, batch_id: int) -> None:
        ids = bounded_broadcast(batch.select(F.col("registro_id").alias("id")).distinct())
        visits = db.registros.join(ids, "id", "left_semi")
        write_changes(window_counts(enrich_lines(batch, db, visits)), batch_id, f"{out}/conteos")

    run_available(lines.writeStream.foreachBatch(apply), f"{out}/_checkpoint")


def outbreaks_from_log(spark: SparkSession, db: HealthData, out: str, min_cases: int = MIN_CASES) -> DataFrame:
    """Final outbreak days: summed counts of at least ``min_cases``, days within the visit range."""
    log = spark.read.schema(T.StructType([*COUNT_SCHEMA.fields, T.StructField(BATCH_COL, T.LongType())])) \
        .parquet(f"{out}/conteos")
    counts = log.groupBy("dia", "sector", "patologia").agg(F.sum("casos").cast("bigint").alias("casos"))
    span = db.registros.agg(F.min("fecha").cast("date").alias("d0"), F.max("fecha").cast("date").alias("d1"))
    return counts.filter(F.col("casos") >= min_cases).crossJoin(span) \
        .filter((F.col("dia") >= F.col("d0")) & (F.col("dia") <= F.col("d1"))).select("dia", "sector", "patologia",
                                                                                       "casos")
