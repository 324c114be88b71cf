"""The sector report, computed for every sector at once over active residents.

A resident's sector is the patient's ``sector_id``. Per-sector rankings are
computed on (sector, key) aggregates, so the window that picks each sector's
top rows sees at most one row per distinct name or code, however many lines
a crowded sector holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.functions.numbers import mean_1dp, percent_1dp
from sanitas.operators.common import age_band, band_order, patient_age, top_k_per_group
from sanitas.operators.dashboard import chronic_category_patients
from sanitas.sources.tables import HealthData

DEFAULT_AS_OF = "2025-12-31"


def _residents(db: HealthData) -> DataFrame:
    return db.active_patients().filter(F.col("sector_id").isNotNull())


def sector_demographics(db: HealthData, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Residents, men, women, minors and mean age per patient for every sector."""
    people = _residents(db).select("sector_id", "sexo", patient_age(as_of).alias("edad"))
    agg = people.groupBy("sector_id").agg(
        F.count(F.lit(1)).alias("pacientes"),
        F.count_if(F.col("sexo") == "Masculino").alias("hombres"),
        F.count_if(F.col("sexo") == "Femenino").alias("mujeres"),
        F.count_if(F.col("edad") < 18).alias("menores"),
        F.sum("edad").alias("suma_edad"), F.count("edad").alias("con_edad"))
    sectors = db.catalog("sectores").select(F.col("id").alias("sector_id"), F.col("nombre").alias("sector"))
    zero = F.lit(0).cast("bigint")
    return sectors.join(agg, "sector_id", "left").select(
        "sector_id", "sector",
        F.coalesce("pacientes", zero).alias("pacientes"),
        F.coalesce("hombres", zero).alias("hombres"),
        F.coalesce("mujeres", zero).alias("mujeres"),
        F.coalesce("menores", zero).alias("menores"),
        mean_1dp(F.coalesce("suma_edad", zero), F.coalesce("con_edad", zero)).alias("edad_promedio"))


def sector_age_distribution(db: HealthData, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active residents per (sector, age band), seen or not."""
    people = _residents(db).select("sector_id", age_band(patient_age(as_of)).alias("banda"))
    return people.groupBy("sector_id", "banda").agg(F.count(F.lit(1)).alias("pacientes"))


def _resident_lines(db: HealthData) -> DataFrame:
    """Diagnosis lines of residents' visits: ``id, sector_id, patologia_id``."""
    residents = _residents(db).select(F.col("id").alias("paciente_id"), "sector_id")
    visits = db.registros.select(F.col("id").alias("registro_id"), "paciente_id") \
        .join(residents, "paciente_id")
    return db.tratamientos.select("id", "registro_id", "patologia_id").join(
        visits.select("registro_id", "sector_id"), "registro_id")


def sector_top_pathologies(db: HealthData, k: int = 5) -> DataFrame:
    """Each sector's ``k`` most frequent codes (ties by code id)."""
    counts = _resident_lines(db).groupBy("sector_id", "patologia_id").agg(
        F.count(F.lit(1)).alias("total"))
    named = counts.join(db.catalog("patologias_cie10").select(
        F.col("id").alias("patologia_id"), "nombre"), "patologia_id")
    return top_k_per_group(named, ["sector_id"], [F.desc("total"), F.asc("patologia_id")], k) \
        .select("sector_id", "rank", "patologia_id", "nombre", "total")


def sector_top_medications(db: HealthData, k: int = 5) -> DataFrame:
    """Each sector's ``k`` most prescribed exact names (ties by name)."""
    lines = _resident_lines(db).select(F.col("id").alias("tratamiento_id"), "sector_id")
    meds = db.medicamentos.select("tratamiento_id", "nombre").join(lines, "tratamiento_id")
    counts = meds.groupBy("sector_id", "nombre").agg(F.count(F.lit(1)).alias("total"))
    return top_k_per_group(counts, ["sector_id"], [F.desc("total"), F.asc("nombre")], k) \
        .select("sector_id", "rank", "nombre", "total")


def sector_visit_counts(db: HealthData) -> DataFrame:
    """Visits by each sector's active residents, 0 for sectors without any."""
    per_patient = db.registros.groupBy("paciente_id").agg(F.count(F.lit(1)).alias("n"))
    residents = _residents(db).select(F.col("id").alias("paciente_id"), "sector_id")
    per_sector = per_patient.join(residents, "paciente_id").groupBy("sector_id").agg(
        F.sum("n").cast("bigint").alias("visitas"))
    return db.catalog("sectores").select(F.col("id").alias("sector_id")).join(
        per_sector, "sector_id", "left").select(
        "sector_id", F.coalesce("visitas", F.lit(0).cast("bigint")).alias("visitas"))


def _nested(df: DataFrame, sort_col: str, fields: list[str], name: str) -> DataFrame:
    arr = F.array_sort(F.collect_list(F.struct(F.col(sort_col), *[F.col(c) for c in fields])))
    return df.groupBy("sector_id").agg(
        F.transform(arr, lambda x: F.struct(*[x[c].alias(c) for c in fields])).alias(name))


def sector_report(db: HealthData, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One nested row per sector combining the five sector pieces."""
    demo = sector_demographics(db, as_of).drop("sector")
    ages = sector_age_distribution(db, as_of).withColumn("orden", band_order(F.col("banda")))
    edades = _nested(ages, "orden", ["banda", "pacientes"], "edades")
    pats = _nested(sector_top_pathologies(db), "rank", ["nombre", "total"], "patologias")
    meds = _nested(sector_top_medications(db), "rank", ["nombre", "total"], "medicamentos")
    visits = sector_visit_counts(db)
    empty_ages = F.array().cast("array<struct<banda:string,pacientes:bigint>>")
    empty_top = F.array().cast("array<struct<nombre:string,total:bigint>>")
    return (demo.join(edades, "sector_id", "left").join(pats, "sector_id", "left")
            .join(meds, "sector_id", "left").join(visits, "sector_id", "left")
            .select("sector_id", "pacientes", "hombres", "mujeres", "menores", "edad_promedio",
                    F.coalesce("edades", empty_ages).alias("edades"),
                    F.coalesce("patologias", empty_top).alias("patologias"),
                    F.coalesce("medicamentos", empty_top).alias("medicamentos"),
                    "visitas"))


def sector_chronic_burden(db: HealthData) -> DataFrame:
    """Per sector: active residents, those ever diagnosed in a chronic category, and their share.

    Chronic categories are those that raise dashboard triage (cardiovascular
    and metabolic). One row per sector in ``sectores``; ``porcentaje`` is
    half-up to one decimal, 0 for an empty sector.
    """
    chronic = chronic_category_patients(db).withColumnRenamed("paciente_id", "id").withColumn("cronico", F.lit(True))
    residents = _residents(db).select("id", "sector_id").join(chronic, "id", "left")
    agg = residents.groupBy("sector_id").agg(F.count(F.lit(1)).alias("residentes"),
                                             F.count_if(F.col("cronico").isNotNull()).alias("cronicos"))
    zero = F.lit(0).cast("bigint")
    return db.catalog("sectores").select(F.col("id").alias("sector_id")).join(agg, "sector_id", "left").select(
        "sector_id", F.coalesce("residentes", zero).alias("residentes"),
        F.coalesce("cronicos", zero).alias("cronicos"),
        percent_1dp(F.coalesce("cronicos", zero), F.coalesce("residentes", zero)).alias("porcentaje"))
