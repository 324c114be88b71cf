"""The statistics dashboard: period totals, rankings and distributions.

Every piece counts inactive patients too. Fact rows are aggregated on their
keys before any catalog lookup, so the catalog joins see one row per code or
patient instead of one per diagnosis line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.functions.dates import as_date, month_start
from sanitas.functions.numbers import mean_1dp
from sanitas.operators.common import (UNSPECIFIED_SEX, Period, age_band, band_order,
                                      default_sector_coordinates, patient_age,
                                      period_lines, period_visits, top_k)
from sanitas.sources.tables import HealthData

DEFAULT_AS_OF = "2025-12-31"

# Categories whose history raises triage to "Media".
CHRONIC_CATEGORIES = ["Cardiovasculares", "Metabólicas"]

# Patients per sector at which the heat map saturates.
HEATMAP_SATURATION = 20


def visits_per_patient(db: HealthData, period: Period = Period()) -> DataFrame:
    """Visits per patient in the period: ``paciente_id, n``.

    The shared first step of every patient-level piece: built the same way
    each time, so inside the one-row dashboard plan Spark computes its
    shuffle once and reuses it.
    """
    return period_visits(db, period, "paciente_id").groupBy("paciente_id").agg(F.count(F.lit(1)).alias("n"))


def seen_patients(db: HealthData, period: Period = Period(), as_of=DEFAULT_AS_OF) -> DataFrame:
    """Registry attributes of patients seen in the period, with their visit count."""
    people = db.pacientes.select(F.col("id").alias("paciente_id"), "sexo", "sector_id",
                                 patient_age(as_of).alias("edad"))
    return visits_per_patient(db, period).join(people, "paciente_id")


def visit_totals(db: HealthData, period: Period = Period(), as_of=DEFAULT_AS_OF) -> DataFrame:
    """Visits and distinct patients in the period; visits on the as-of day.

    Period figures come from the per-patient counts; the as-of day is a
    second, separately pruned scan, so both filters reach the Parquet reader.
    """
    in_period = visits_per_patient(db, period).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("visitas"),
        F.count(F.lit(1)).alias("pacientes"))
    day = as_date(as_of)
    today = db.registros.filter(
        (F.col("fecha") >= day.cast("timestamp_ntz"))
        & (F.col("fecha") < F.date_add(day, 1).cast("timestamp_ntz"))
    ).agg(F.count(F.lit(1)).alias("visitas_hoy"))
    return in_period.crossJoin(today)


def top_pathologies(db: HealthData, period: Period = Period(), k: int = 5) -> DataFrame:
    """Diagnosis lines per catalog name, top ``k`` (ties by name)."""
    per_code = period_lines(db, period).groupBy("patologia_id").agg(F.count(F.lit(1)).alias("n"))
    named = per_code.join(db.catalog("patologias_cie10").select(
        F.col("id").alias("patologia_id"), "nombre"), "patologia_id")
    totals = named.groupBy("nombre").agg(F.sum("n").cast("bigint").alias("total"))
    return top_k(totals, [F.desc("total"), F.asc("nombre")], k).select("rank", "nombre", "total")


def top_medications(db: HealthData, period: Period = Period(), k: int = 10) -> DataFrame:
    """Prescriptions per exact name in the period, top ``k`` (ties by name)."""
    meds = db.medicamentos.select("tratamiento_id", "nombre")
    if period.active:
        lines = period_lines(db, period).select(F.col("id").alias("tratamiento_id"))
        meds = meds.join(lines, "tratamiento_id", "left_semi")
    totals = meds.groupBy("nombre").agg(F.count(F.lit(1)).alias("total"))
    return top_k(totals, [F.desc("total"), F.asc("nombre")], k).select("rank", "nombre", "total")


def age_distribution(db: HealthData, period: Period = Period(), as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct seen patients per age band (age at ``as_of``)."""
    seen = seen_patients(db, period, as_of).select(age_band(F.col("edad")).alias("banda"))
    return (seen.groupBy("banda").agg(F.count(F.lit(1)).alias("pacientes"))
            .select("banda", band_order(F.col("banda")).alias("orden"), "pacientes"))


def category_distribution(db: HealthData, period: Period = Period()) -> DataFrame:
    """Diagnosis lines per category; uncategorised codes are left out."""
    per_code = period_lines(db, period).groupBy("patologia_id").agg(F.count(F.lit(1)).alias("n"))
    codes = db.catalog("patologias_cie10").select(F.col("id").alias("patologia_id"),
                                                 F.col("categoria_id"))
    cats = db.catalog("categorias_cie10").select(F.col("id").alias("categoria_id"),
                                                F.col("nombre").alias("categoria"))
    return (per_code.join(codes, "patologia_id").join(cats, "categoria_id")
            .groupBy("categoria").agg(F.sum("n").cast("bigint").alias("total")))


def sex_distribution(db: HealthData, period: Period = Period()) -> DataFrame:
    """Distinct seen patients per raw sex; NULL and '' share a label, not a row."""
    seen = seen_patients(db, period)
    return (seen.groupBy(F.col("sexo").alias("valor")).agg(F.count(F.lit(1)).alias("pacientes"))
            .select("valor",
                    F.when(F.col("valor").isNull() | (F.col("valor") == ""), UNSPECIFIED_SEX)
                    .otherwise(F.col("valor")).alias("sexo"),
                    "pacientes"))


def mean_age_per_visit(db: HealthData, period: Period = Period(), as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean age at ``as_of`` weighted by visits, half-up to one decimal."""
    agg = seen_patients(db, period, as_of).agg(
        F.sum(F.col("edad") * F.col("n")).alias("s"),
        F.sum(F.when(F.col("edad").isNotNull(), F.col("n"))).alias("c"))
    return agg.select(mean_1dp(F.coalesce("s", F.lit(0)), F.coalesce("c", F.lit(0))).alias("edad_promedio"))


def chronic_category_patients(db: HealthData, categories=CHRONIC_CATEGORIES) -> DataFrame:
    """Patients ever diagnosed with a code of the given categories: ``paciente_id``."""
    cats = db.catalog("categorias_cie10").filter(F.col("nombre").isin(list(categories))) \
        .select(F.col("id").alias("categoria_id"))
    codes = db.catalog("patologias_cie10").join(F.broadcast(cats), "categoria_id", "left_semi") \
        .select(F.col("id").alias("patologia_id"))
    lines = db.tratamientos.select("registro_id", "patologia_id").join(
        F.broadcast(codes), "patologia_id", "left_semi")
    visits = db.registros.select(F.col("id").alias("registro_id"), "paciente_id")
    return visits.join(lines.select("registro_id").distinct(), "registro_id", "left_semi") \
        .select("paciente_id").distinct()


def triage_distribution(db: HealthData, period: Period = Period(), as_of=DEFAULT_AS_OF) -> DataFrame:
    """Seen patients per triage level: age first, then chronic-category history."""
    seen = seen_patients(db, period, as_of).select("paciente_id", "edad")
    chronic = chronic_category_patients(db).withColumn("cronico", F.lit(True))
    flagged = seen.join(chronic, "paciente_id", "left")
    level = (F.when((F.col("edad") >= 65) | (F.col("edad") <= 5), "Alta")
             .when(F.col("cronico"), "Media").otherwise("Estándar"))
    return flagged.groupBy(level.alias("nivel")).agg(F.count(F.lit(1)).alias("pacientes"))


def sector_ranking(db: HealthData, period: Period = Period(),
                   coordinates: tuple[float, float] | None = None) -> DataFrame:
    """Visits and distinct patients per sector, most patients first, with heat-map fields.

    Visits are counted per patient first, so the patient join and the
    per-sector distinct count work on one row per patient.
    """
    lat0, lon0 = coordinates or default_sector_coordinates()
    per_sector = seen_patients(db, period).filter(F.col("sector_id").isNotNull()).groupBy("sector_id").agg(
        F.sum("n").cast("bigint").alias("visitas"), F.count(F.lit(1)).alias("pacientes"))
    named = per_sector.join(db.catalog("sectores").select(
        F.col("id").alias("sector_id"), F.col("nombre").alias("sector"), "latitud", "longitud"),
        "sector_id")
    out = named.select(
        "sector", "visitas", "pacientes",
        F.coalesce(F.col("latitud").cast("double"), F.lit(lat0)).alias("latitud"),
        F.coalesce(F.col("longitud").cast("double"), F.lit(lon0)).alias("longitud"),
        F.least(F.col("pacientes") / F.lit(float(HEATMAP_SATURATION)), F.lit(1.0)).alias("intensidad"))
    return top_k(out, [F.desc("pacientes"), F.asc("sector")], None).select(
        "rank", "sector", "visitas", "pacientes", "latitud", "longitud", "intensidad")


def _sorted_structs(rows, out_fields: list[str]) -> F.Column:
    """``array_sort`` of ``rows`` (structs whose leading fields are sort keys), keeping ``out_fields``."""
    return F.transform(F.array_sort(rows), lambda x: F.struct(*[x[c].alias(c) for c in out_fields]))


def _collect(cond, sort_fields: list, out_fields: list[F.Column]) -> F.Column:
    """Collect ``struct(sort keys, out fields)`` of the rows where ``cond`` holds."""
    return F.collect_list(F.when(cond, F.struct(*[f.alias(f"_k{i}") for i, f in enumerate(sort_fields)],
                                                *out_fields)))


# grouping_id() values of the patient grouping sets over (existe, banda, sexo, nivel, sector_id).
_BY_BAND, _BY_SEX, _BY_LEVEL, _BY_SECTOR, _ALL = 0b00111, 0b01011, 0b01101, 0b01110, 0b11111


def _patient_row(db: HealthData, period: Period, as_of, coordinates) -> DataFrame:
    """Totals, mean age and the four patient distributions in one aggregation.

    One row per seen patient is expanded into five grouping sets, aggregated
    once, and the few resulting rows are folded into one row of arrays.
    """
    lat0, lon0 = coordinates or default_sector_coordinates()
    people = db.pacientes.select(F.col("id").alias("paciente_id"), "sexo", "sector_id",
                                 patient_age(as_of).alias("edad"), F.lit(True).alias("existe"))
    chronic = chronic_category_patients(db).withColumn("cronico", F.lit(True))
    facts = visits_per_patient(db, period).join(people, "paciente_id", "left").join(chronic, "paciente_id", "left")
    level = (F.when((F.col("edad") >= 65) | (F.col("edad") <= 5), "Alta")
             .when(F.col("cronico"), "Media").otherwise("Estándar"))
    facts = facts.select("n", "edad", F.coalesce("existe", F.lit(False)).alias("existe"),
                         age_band(F.col("edad")).alias("banda"), "sexo", level.alias("nivel"), "sector_id")
    keys = ["existe", "banda", "sexo", "nivel", "sector_id"]
    grouped = facts.groupingSets(
        [["existe", "banda"], ["existe", "sexo"], ["existe", "nivel"], ["existe", "sector_id"], []], *keys).agg(
        F.count(F.lit(1)).alias("pacientes"), F.sum("n").cast("bigint").alias("visitas"),
        F.sum(F.col("edad") * F.col("n")).alias("s"), F.sum(F.when(F.col("edad").isNotNull(), F.col("n"))).alias("c"),
        F.grouping_id().alias("gid"))
    sectors = db.catalog("sectores").select(F.col("id").alias("sector_id"), F.col("nombre").alias("sector"),
                                           "latitud", "longitud")
    grouped = grouped.join(sectors, "sector_id", "left")
    gid, existe = F.col("gid"), F.col("existe")
    label = F.when(F.col("sexo").isNull() | (F.col("sexo") == ""), UNSPECIFIED_SEX).otherwise(F.col("sexo"))
    intensity = F.least(F.col("pacientes") / F.lit(float(HEATMAP_SATURATION)), F.lit(1.0))
    row = grouped.agg(
        F.coalesce(F.max(F.when(gid == _ALL, F.col("visitas"))), F.lit(0).cast("bigint")).alias("visitas"),
        F.coalesce(F.max(F.when(gid == _ALL, F.col("pacientes"))), F.lit(0).cast("bigint")).alias("pacientes"),
        F.max(F.when(gid == _ALL, F.col("s"))).alias("s"), F.max(F.when(gid == _ALL, F.col("c"))).alias("c"),
        _collect((gid == _BY_BAND) & existe, [band_order(F.col("banda"))],
                 [F.col("banda"), F.col("pacientes")]).alias("edades"),
        _collect((gid == _BY_SEX) & existe, [-F.col("pacientes"), label, F.coalesce("sexo", F.lit(""))],
                 [label.alias("sexo"), F.col("pacientes")]).alias("sexos"),
        _collect((gid == _BY_LEVEL) & existe, [-F.col("pacientes"), F.col("nivel")],
                 [F.col("nivel"), F.col("pacientes")]).alias("triaje"),
        _collect((gid == _BY_SECTOR) & existe & F.col("sector").isNotNull(), [-F.col("pacientes"), F.col("sector")],
                 [F.col("sector"), F.col("visitas"), F.col("pacientes"), intensity.alias("intensidad")])
        .alias("sectores"))
    return row.select(
        "visitas", "pacientes",
        mean_1dp(F.coalesce("s", F.lit(0)), F.coalesce("c", F.lit(0))).alias("edad_promedio"),
        _sorted_structs(F.col("edades"), ["banda", "pacientes"]).alias("edades"),
        _sorted_structs(F.col("sexos"), ["sexo", "pacientes"]).alias("sexos"),
        _sorted_structs(F.col("triaje"), ["nivel", "pacientes"]).alias("triaje"),
        _sorted_structs(F.col("sectores"), ["sector", "visitas", "pacientes", "intensidad"]).alias("sectores"))


_BY_NAME, _BY_CATEGORY = 0b01, 0b10


def _line_row(db: HealthData, period: Period, k_pathologies: int) -> DataFrame:
    """Top pathology names and the category distribution from one per-code aggregate."""
    per_code = period_lines(db, period).groupBy("patologia_id").agg(F.count(F.lit(1)).alias("n"))
    codes = db.catalog("patologias_cie10").select(F.col("id").alias("patologia_id"), "nombre", "categoria_id")
    cats = db.catalog("categorias_cie10").select(F.col("id").alias("categoria_id"), F.col("nombre").alias("categoria"))
    named = per_code.join(codes, "patologia_id").join(cats, "categoria_id", "left")
    grouped = named.groupingSets([["nombre"], ["categoria"]], "nombre", "categoria").agg(
        F.sum("n").cast("bigint").alias("total"), F.grouping_id().alias("gid"))
    gid = F.col("gid")
    row = grouped.agg(
        _collect(gid == _BY_NAME, [-F.col("total"), F.col("nombre")], [F.col("nombre"), F.col("total")])
        .alias("patologias"),
        _collect((gid == _BY_CATEGORY) & F.col("categoria").isNotNull(), [-F.col("total"), F.col("categoria")],
                 [F.col("categoria"), F.col("total")]).alias("categorias"))
    return row.select(
        F.slice(_sorted_structs(F.col("patologias"), ["nombre", "total"]), 1, k_pathologies).alias("patologias"),
        _sorted_structs(F.col("categorias"), ["categoria", "total"]).alias("categorias"))


def _medication_row(db: HealthData, period: Period, k: int) -> DataFrame:
    ranked = top_medications(db, period, k)
    return ranked.agg(_sorted_structs(F.collect_list(F.struct(F.col("rank").alias("_k0"), "nombre", "total")),
                                      ["nombre", "total"]).alias("medicamentos"))


def dashboard(db: HealthData, period: Period = Period(), as_of=DEFAULT_AS_OF,
              coordinates: tuple[float, float] | None = None) -> DataFrame:
    """All dashboard pieces as one nested row, echoing the filter.

    Four one-row branches: patient facts (totals, mean age, bands, sexes,
    triage, sectors) from one grouping-sets aggregation over one row per
    seen patient; pathology names and categories from one per-code
    aggregation; the medication ranking; and the as-of day count. Each reads
    the period's visits once; the branches meet in cross joins of single rows.
    """
    day = as_date(as_of)
    today = db.registros.filter(
        (F.col("fecha") >= day.cast("timestamp_ntz"))
        & (F.col("fecha") < F.date_add(day, 1).cast("timestamp_ntz"))
    ).agg(F.count(F.lit(1)).alias("visitas_hoy"))
    row = _patient_row(db, period, as_of, coordinates).crossJoin(today) \
        .crossJoin(_line_row(db, period, 5)).crossJoin(_medication_row(db, period, 10))
    return row.select(period.start_col().alias("desde"), period.end_col().alias("hasta"),
                      "visitas", "pacientes", "visitas_hoy", "edad_promedio", "patologias",
                      "medicamentos", "edades", "categorias", "sexos", "triaje", "sectores")


def monthly_visit_trend(db: HealthData) -> DataFrame:
    """Per calendar month: visits, distinct patients, diagnosis lines, top category."""
    visits = db.registros.select(F.col("id").alias("registro_id"), "paciente_id",
                                 month_start(F.col("fecha")).alias("mes"))
    per_month = visits.groupBy("mes").agg(F.count(F.lit(1)).alias("visitas"),
                                          F.count_distinct("paciente_id").alias("pacientes"))
    lines = db.tratamientos.select("registro_id", "patologia_id").join(
        visits.select("registro_id", "mes"), "registro_id")
    per_code = lines.groupBy("mes", "patologia_id").agg(F.count(F.lit(1)).alias("n"))
    line_counts = per_code.groupBy("mes").agg(F.sum("n").cast("bigint").alias("lineas"))
    codes = db.catalog("patologias_cie10").select(F.col("id").alias("patologia_id"), "categoria_id")
    cats = db.catalog("categorias_cie10").select(F.col("id").alias("categoria_id"),
                                                F.col("nombre").alias("categoria"))
    per_cat = per_code.join(codes, "patologia_id").join(cats, "categoria_id") \
        .groupBy("mes", "categoria").agg(F.sum("n").alias("n"))
    top = per_cat.groupBy("mes").agg(
        F.min_by("categoria", F.struct(-F.col("n"), F.col("categoria"))).alias("categoria_top"))
    return (per_month.join(line_counts, "mes", "left").join(top, "mes", "left")
            .select("mes", "visitas", "pacientes",
                    F.coalesce("lineas", F.lit(0).cast("bigint")).alias("lineas"),
                    "categoria_top"))


def pathology_share(db: HealthData, period: Period = Period()) -> DataFrame:
    """Each code's share of the period's diagnosis lines and of its seen patients."""
    visits = period_visits(db, period, "id", "paciente_id").withColumnRenamed("id", "registro_id")
    lines = db.tratamientos.select("registro_id", "patologia_id").join(visits, "registro_id")
    per_code = lines.groupBy("patologia_id").agg(
        F.count(F.lit(1)).alias("lineas"), F.count_distinct("paciente_id").alias("pacientes"))
    all_lines = per_code.agg(F.sum("lineas").alias("all_lines"))
    all_patients = visits.agg(F.count_distinct("paciente_id").alias("all_patients"))
    return per_code.crossJoin(all_lines).crossJoin(all_patients).select(
        "patologia_id", "lineas",
        (F.lit(100.0) * F.col("lineas") / F.col("all_lines")).alias("pct_lineas"),
        "pacientes",
        (F.lit(100.0) * F.col("pacientes") / F.col("all_patients")).alias("pct_pacientes"))


def approx_sector_month_patients(db: HealthData, lg_config_k: int = 14, with_sketch: bool = False) -> DataFrame:
    """Visits and sketch-estimated distinct patients per (sector, month).

    Each group keeps an HLL sketch (Apache DataSketches, ``2^lg_config_k``
    buckets, at most a few KB) instead of a set of ids. The sketch is exact
    while a group is small (it stores coupons until it switches to buckets)
    and has about 0.8% relative standard error at ``lg_config_k=14`` once
    large, so every estimate stays well within 5%. With ``with_sketch`` the
    binary sketch is returned too: sketches merge (``hll_union_agg``), so
    quarters, years or districts roll up without rescanning visits.
    """
    visits = db.registros.select("paciente_id", month_start(F.col("fecha")).alias("mes"))
    sectors = db.pacientes.select(F.col("id").alias("paciente_id"), "sector_id")
    grouped = (visits.join(sectors, "paciente_id", "left")
               .groupBy("sector_id", "mes")
               .agg(F.count(F.lit(1)).alias("visitas"),
                    F.hll_sketch_agg("paciente_id", lg_config_k).alias("sketch")))
    out = grouped.withColumn("pacientes_estimados", F.hll_sketch_estimate("sketch").cast("double"))
    cols = ["sector_id", "mes", "visitas", "pacientes_estimados"] + (["sketch"] if with_sketch else [])
    return out.select(*cols)


def medication_gaps(db: HealthData, k: int = 10) -> DataFrame:
    """Most prescribed names outside the official list (``es_oficial`` false, not NULL)."""
    unofficial = db.medicamentos.filter(F.col("es_oficial") == F.lit(False)).groupBy("nombre").agg(
        F.count(F.lit(1)).alias("total"))
    return top_k(unofficial, [F.desc("total"), F.asc("nombre")], k).select("rank", "nombre", "total")
