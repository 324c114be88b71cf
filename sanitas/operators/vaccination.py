"""Vaccination reports: child schedule status, coverage, gaps and cards.

The child cohort is crossed with the vaccine schedule, a catalog of fixed
size that is broadcast, so the theta join runs without a shuffle. Dose rows
are counted per (patient, vaccine) before they meet the cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.functions.dates import as_date, card_months, completed_months, completed_years
from sanitas.functions.numbers import decimal_tenths, percent_1dp, tenths_half_up
from sanitas.operators.common import top_k
from sanitas.operators.keys import rank_within
from sanitas.sources.tables import HealthData

DEFAULT_AS_OF = "2026-01-01"

# Children are patients born within this many years of the as-of date.
COHORT_YEARS = 12


def child_cohort(db: HealthData, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active patients born on or after ``as_of`` minus 12 years."""
    start = F.add_months(as_date(as_of), -12 * COHORT_YEARS)
    return db.active_patients().filter(F.col("fecha_nacimiento") >= start).select(
        F.col("id").alias("paciente_id"), "sector_id", "fecha_nacimiento",
        completed_months(F.col("fecha_nacimiento"), as_of).alias("meses"),
        completed_years(F.col("fecha_nacimiento"), as_of).alias("edad"))


def required_doses(col: F.Column) -> F.Column:
    """Doses a vaccine needs; a NULL or 0 total means one."""
    return F.when(col.isNull() | (col == 0), F.lit(1)).otherwise(col).cast("int")


def dose_counts(db: HealthData) -> DataFrame:
    return db.registro_vacunacion.groupBy("paciente_id", "vacuna_id").agg(
        F.count(F.lit(1)).alias("recibidas"))


def child_vaccine_status(db: HealthData, as_of=DEFAULT_AS_OF) -> DataFrame:
    """(child, due vaccine) pairs with doses received against doses required.

    A vaccine is due once the child's completed months reach its minimum age
    (NULL is 0); the maximum age is not used.
    """
    cohort = child_cohort(db, as_of)
    vaccines = db.catalog("cat_vacunas_mpps").select(
        F.col("id").alias("vacuna_id"),
        F.coalesce("edad_minima_meses", F.lit(0)).alias("minimo"),
        required_doses(F.col("dosis_totales")).alias("requeridas"))
    due = cohort.join(vaccines, F.col("meses") >= F.col("minimo"))
    status = due.join(dose_counts(db), ["paciente_id", "vacuna_id"], "left")
    recibidas = F.coalesce("recibidas", F.lit(0).cast("bigint"))
    return status.select("paciente_id", "vacuna_id", recibidas.alias("recibidas"), "requeridas",
                         (recibidas < F.col("requeridas")).alias("faltante"))


def _children_missing(db: HealthData, as_of) -> DataFrame:
    return child_vaccine_status(db, as_of).filter("faltante").select("paciente_id").distinct() \
        .withColumn("en_riesgo", F.lit(True))


def vaccination_coverage(db: HealthData, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cohort size, protected children, children at risk, percentage protected."""
    flagged = child_cohort(db, as_of).select("paciente_id").join(
        _children_missing(db, as_of), "paciente_id", "left")
    agg = flagged.agg(F.count(F.lit(1)).alias("ninos"),
                      F.count_if(F.col("en_riesgo").isNull()).alias("protegidos"))
    return agg.select("ninos", "protegidos", (F.col("ninos") - F.col("protegidos")).alias("en_riesgo"),
                      percent_1dp(F.col("protegidos"), F.col("ninos")).alias("porcentaje"))


def coverage_by_sector(db: HealthData, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Coverage per (sector, age in years) of the cohort."""
    flagged = child_cohort(db, as_of).select("paciente_id", "sector_id", "edad").join(
        _children_missing(db, as_of), "paciente_id", "left")
    agg = flagged.groupBy("sector_id", "edad").agg(
        F.count(F.lit(1)).alias("ninos"), F.count_if(F.col("en_riesgo").isNull()).alias("protegidos"))
    return agg.select("sector_id", "edad", "ninos", "protegidos",
                      percent_1dp(F.col("protegidos"), F.col("ninos")).alias("porcentaje"))


def vaccine_gap_ranking(db: HealthData, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Vaccines most often missing among cohort children."""
    missing = child_vaccine_status(db, as_of).filter("faltante").groupBy("vacuna_id").agg(
        F.count(F.lit(1)).alias("ninos"))
    named = missing.join(db.catalog("cat_vacunas_mpps").select(
        F.col("id").alias("vacuna_id"), "nombre"), "vacuna_id")
    return top_k(named, [F.desc("ninos"), F.asc("vacuna_id")], k).select(
        "rank", "vacuna_id", "nombre", "ninos")


def doses_by_vaccine(db: HealthData) -> DataFrame:
    """Dose count and latest dose date per catalog vaccine, unused ones included."""
    agg = db.registro_vacunacion.groupBy("vacuna_id").agg(
        F.count(F.lit(1)).alias("dosis"), F.max("fecha_aplicacion").alias("ultima"))
    return db.catalog("cat_vacunas_mpps").select(F.col("id").alias("vacuna_id"), "nombre").join(
        agg, "vacuna_id", "left").select(
        "vacuna_id", "nombre", F.coalesce("dosis", F.lit(0).cast("bigint")).alias("dosis"), "ultima")


def vaccination_cards(db: HealthData, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each active patient's card: card age in months and every dose, newest first.

    Flat: one row per dose, or one row with dose columns NULL for a patient
    without doses.
    """
    patients = db.active_patients().select(
        F.col("id").alias("paciente_id"), card_months(F.col("fecha_nacimiento"), as_of).alias("meses"))
    vaccines = db.catalog("cat_vacunas_mpps").select(
        F.col("id").alias("vacuna_id"), F.col("nombre").alias("vacuna"),
        F.coalesce("dosis_totales", F.lit(1)).cast("int").alias("dosis_totales"))
    doses = db.registro_vacunacion.select(F.col("id").alias("dosis_id"), "paciente_id", "vacuna_id",
                                          "numero_dosis", "fecha_aplicacion") \
        .join(vaccines, "vacuna_id", "left")
    ranked = rank_within(doses.join(patients.select("paciente_id"), "paciente_id", "left_semi"), ["paciente_id"],
                         [F.col("fecha_aplicacion").desc_nulls_last(), F.desc("dosis_id")], "dose_rank")
    return patients.join(ranked, "paciente_id", "left").select(
        "paciente_id", "meses", "dosis_id", "vacuna", "numero_dosis", "dosis_totales",
        "fecha_aplicacion", "dose_rank")


# A first dose given more than this many days after it fell due counts as late.
LATE_AFTER_DAYS = 30


def dose_schedule_delays(db: HealthData, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days between the due date and the application of cohort children's first doses.

    A vaccine's first dose falls due ``edad_minima_meses`` months after birth
    (vaccines without a minimum age are left out). Per vaccine: ``dosis``
    (first doses given), ``dias_promedio`` (mean delay, half-up to one
    decimal; negative when given early) and ``tardias`` (more than 30 days late).
    """
    cohort = child_cohort(db, as_of).select("paciente_id", "fecha_nacimiento")
    vaccines = db.catalog("cat_vacunas_mpps").filter(F.col("edad_minima_meses").isNotNull()).select(
        F.col("id").alias("vacuna_id"), "nombre", "edad_minima_meses")
    first = db.registro_vacunacion.filter(F.col("numero_dosis") == 1).select(
        "paciente_id", "vacuna_id", "fecha_aplicacion")
    delays = first.join(cohort, "paciente_id").join(vaccines, "vacuna_id").select(
        "vacuna_id", "nombre",
        F.datediff(F.col("fecha_aplicacion"), F.add_months(F.col("fecha_nacimiento"), F.col("edad_minima_meses")))
        .alias("dias"))
    per = delays.groupBy("vacuna_id", "nombre").agg(
        F.count(F.lit(1)).alias("dosis"), F.sum("dias").alias("s"),
        F.count_if(F.col("dias") > LATE_AFTER_DAYS).alias("tardias"))
    return per.select("vacuna_id", "nombre", "dosis",
                      decimal_tenths(tenths_half_up(F.col("s"), F.col("dosis")), 8).alias("dias_promedio"), "tardias")


def vaccine_dose_demand(db: HealthData, as_of="2025-12-31", months: int = 6) -> DataFrame:
    """Doses that cohort children need per sector, vaccine and calendar month.

    A child's outstanding doses of a vaccine all count in the month in which
    the vaccine falls due (birth month plus minimum age); what fell due
    earlier counts in the month of ``as_of``. Months run from that one to
    ``months`` later.
    """
    month = F.trunc(as_date(as_of), "month")
    vaccines = db.catalog("cat_vacunas_mpps").select(
        F.col("id").alias("vacuna_id"), F.coalesce("edad_minima_meses", F.lit(0)).alias("minimo"),
        required_doses(F.col("dosis_totales")).alias("requeridas"))
    due = F.add_months(F.trunc("fecha_nacimiento", "month"), F.col("minimo"))
    wanted = child_cohort(db, as_of).join(vaccines, due <= F.add_months(month, months)) \
        .join(dose_counts(db), ["paciente_id", "vacuna_id"], "left") \
        .withColumn("faltan", F.col("requeridas") - F.coalesce("recibidas", F.lit(0))).filter("faltan > 0")
    return wanted.groupBy("sector_id", "vacuna_id", F.greatest(due, month).alias("mes")).agg(
        F.count(F.lit(1)).alias("ninos"), F.sum("faltan").cast("bigint").alias("dosis"))
