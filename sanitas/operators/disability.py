"""Disability reports over the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.functions.numbers import percent_1dp
from sanitas.sources.tables import HealthData

# Disability types are numbered 1 to 8 in the national catalog.
DISABILITY_TYPES = range(1, 9)


def _per_patient(db: HealthData) -> DataFrame:
    """Disability rows and certified rows per patient."""
    return db.paciente_discapacidades.groupBy("paciente_id").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(F.col("posee_certificado_conapdis")).alias("certificados"))


def disability_summary(db: HealthData) -> DataFrame:
    """Population, people with a disability, on watch, certificate rows, prevalence."""
    people = db.active_patients().select(F.col("id").alias("paciente_id"),
                                         "requiere_vigilancia_constante")
    joined = people.join(_per_patient(db), "paciente_id", "left")
    agg = joined.agg(
        F.count(F.lit(1)).alias("poblacion"),
        F.count_if(F.col("filas") > 0).alias("con_discapacidad"),
        F.count_if(F.col("requiere_vigilancia_constante")).alias("vigilancia"),
        F.coalesce(F.sum("certificados"), F.lit(0)).cast("bigint").alias("certificados"))
    return agg.select("poblacion", "con_discapacidad", "vigilancia", "certificados",
                      percent_1dp(F.col("con_discapacidad"), F.col("poblacion")).alias("prevalencia"))


def disability_by_type(db: HealthData, types=DISABILITY_TYPES) -> DataFrame:
    """Rows per disability type, whatever the patient's state, 0 for unused types."""
    spark = db.spark
    catalog = spark.createDataFrame([(int(t),) for t in types], "discapacidad_id bigint")
    counts = db.paciente_discapacidades.groupBy("discapacidad_id").agg(F.count(F.lit(1)).alias("total"))
    return F.broadcast(catalog).join(counts, "discapacidad_id", "left").select(
        "discapacidad_id", F.coalesce("total", F.lit(0).cast("bigint")).alias("total"))


def disabilities_by_sector(db: HealthData) -> DataFrame:
    """People with a disability and certified rows per sector (plus no-sector row)."""
    people = db.active_patients().select(F.col("id").alias("paciente_id"), "sector_id")
    joined = people.join(_per_patient(db), "paciente_id")
    agg = joined.groupBy("sector_id").agg(
        F.count(F.lit(1)).alias("con_discapacidad"),
        F.sum("certificados").cast("bigint").alias("certificados"))
    keys = db.catalog("sectores").select(F.col("id").alias("sector_id")).unionByName(
        db.spark.range(1).select(F.lit(None).cast("bigint").alias("sector_id")))
    zero = F.lit(0).cast("bigint")
    return keys.join(agg, keys["sector_id"].eqNullSafe(agg["sector_id"]), "left").select(
        keys["sector_id"], F.coalesce(agg["con_discapacidad"], zero).alias("con_discapacidad"),
        F.coalesce(agg["certificados"], zero).alias("certificados"))
