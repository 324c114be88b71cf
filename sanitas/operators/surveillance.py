"""Rule-based surveillance: lapsed patients, outbreak detection, alert feed,
chronic flags and catalog code suggestions for free-text notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sanitas.functions.dates import as_date, midnight_days_before
from sanitas.functions.numbers import mean_1dp
from sanitas.functions.text import fold_accents
from sanitas.operators.common import top_k
from sanitas.operators.keys import dealt
from sanitas.sources.tables import HealthData, bounded_broadcast

DEFAULT_AS_OF = "2025-12-31"

# Codes that mark a patient as chronic on profiles and searches (exact codes,
# subcodes excluded): essential hypertension and type 2 diabetes.
CHRONIC_CODES = ["I10", "E11"]

# Feed texts. The follow-up message takes the lapsed count; the outbreak
# message takes cases, pathology name and sector name.
FOLLOW_UP_TITLE = "Pacientes sin seguimiento"
FOLLOW_UP_MESSAGE = "Hay %d pacientes que no asisten a consulta desde hace más de 30 días."
OUTBREAK_TITLE = "Posible Brote Detectado"
OUTBREAK_MESSAGE = "Se registraron %d casos recientes de %s en el sector %s."


def lapsed_patients(db: HealthData, as_of=DEFAULT_AS_OF, days: int = 30,
                    k: int | None = 10) -> DataFrame:
    """Active patients whose latest visit is before midnight ``days`` days ago.

    The latest visit is a per-patient partial aggregate, so the shuffle moves
    one row per patient and partition, whatever the visit skew.
    """
    cutoff = midnight_days_before(as_of, days)
    last = db.registros.groupBy("paciente_id").agg(F.max("fecha").alias("ultima_visita")) \
        .filter(F.col("ultima_visita") < cutoff)
    active = db.active_patients().select(F.col("id").alias("paciente_id"), "nombre", "apellido")
    joined = last.join(active, "paciente_id")
    return top_k(joined, [F.asc("ultima_visita"), F.asc("paciente_id")], k).select(
        "rank", "paciente_id", "nombre", "apellido", "ultima_visita")


def recent_lines(db: HealthData, since) -> DataFrame:
    """Diagnosis lines of visits at or after ``since``, with sector and pathology names.

    Visits are pruned by time at the scan; lines are aggregated per
    (visit's patient, code) before the patient and catalog lookups.
    """
    visits = db.registros.filter(F.col("fecha") >= since).select(
        F.col("id").alias("registro_id"), "paciente_id")
    lines = db.tratamientos.select("registro_id", "patologia_id").join(visits, "registro_id")
    per_patient = lines.groupBy("paciente_id", "patologia_id").agg(F.count(F.lit(1)).alias("n"))
    patients = db.pacientes.select(F.col("id").alias("paciente_id"), "sector_id")
    sectors = db.catalog("sectores").select(F.col("id").alias("sector_id"), F.col("nombre").alias("sector"))
    codes = db.catalog("patologias_cie10").select(F.col("id").alias("patologia_id"),
                                                 F.col("nombre").alias("patologia"))
    return per_patient.join(patients, "paciente_id").join(sectors, "sector_id").join(codes, "patologia_id")


def detect_outbreaks(db: HealthData, as_of=DEFAULT_AS_OF, days: int = 7,
                     min_cases: int = 3) -> DataFrame:
    """(sector, pathology name) pairs with ``min_cases`` or more recent lines.

    Counts lines, not people, of any patient with a known sector, since
    midnight ``days`` days before ``as_of`` with no upper bound.
    """
    lines = recent_lines(db, midnight_days_before(as_of, days))
    return (lines.groupBy("sector", "patologia").agg(F.sum("n").cast("bigint").alias("casos"))
            .filter(F.col("casos") >= min_cases))


def surveillance_feed(db: HealthData, as_of=DEFAULT_AS_OF, lapsed_k: int | None = 10) -> DataFrame:
    """The predictive-alert feed: a follow-up row if anyone lapsed, then outbreaks.

    The follow-up count is taken after the lapsed list's ``k`` cut, as the
    feed always has; ``lapsed_k=None`` reports the true count.
    """
    lapsed = lapsed_patients(db, as_of, k=lapsed_k).agg(F.count(F.lit(1)).alias("n")) \
        .filter(F.col("n") > 0).select(
            F.lit(0).alias("orden"), F.lit("seguimiento").alias("tipo"), F.lit("media").alias("nivel"),
            F.lit(FOLLOW_UP_TITLE).alias("titulo"),
            F.format_string(FOLLOW_UP_MESSAGE, F.col("n")).alias("mensaje"))
    outbreaks = detect_outbreaks(db, as_of)
    w = Window.orderBy(F.desc("casos"), F.asc("sector"), F.asc("patologia"))
    alerts = outbreaks.select(
        F.row_number().over(w).alias("orden"), F.lit("brote").alias("tipo"),
        F.lit("alta").alias("nivel"), F.lit(OUTBREAK_TITLE).alias("titulo"),
        F.format_string(OUTBREAK_MESSAGE, F.col("casos"), F.col("patologia"),
                        F.col("sector")).alias("mensaje"))
    return lapsed.unionByName(alerts).select(F.col("orden").cast("int"), "tipo", "nivel",
                                             "titulo", "mensaje")


def flag_chronic(db: HealthData, codes=CHRONIC_CODES, patients: DataFrame | None = None,
                 patients_bound: int | None = None) -> DataFrame:
    """``tiene_cronica`` per patient: ever diagnosed with one of ``codes``.

    ``patients`` (an ``id`` column) restricts the work to those patients:
    their visits are found first through a size-checked broadcast, so a page
    of search results does not scan every visit's patient.
    """
    ids = db.catalog("patologias_cie10").filter(F.col("codigo").isin(list(codes))) \
        .select(F.col("id").alias("patologia_id"))
    lines = db.tratamientos.select("registro_id", "patologia_id").join(F.broadcast(ids), "patologia_id",
                                                                       "left_semi")
    visits = db.registros.select(F.col("id").alias("registro_id"), "paciente_id")
    people = db.pacientes.select("id")
    if patients is not None:
        wanted = bounded_broadcast(patients.select("id").distinct(), bound=patients_bound)
        people = people.join(wanted, "id", "left_semi")
        visits = visits.join(wanted.withColumnRenamed("id", "paciente_id"), "paciente_id", "left_semi")
    chronic = visits.join(lines.select("registro_id").distinct(), "registro_id", "left_semi") \
        .select(F.col("paciente_id").alias("id")).distinct().withColumn("flag", F.lit(True))
    return people.join(chronic, "id", "left").select(
        "id", F.coalesce("flag", F.lit(False)).alias("tiene_cronica"))


# Words shorter than this carry no signal for code suggestion.
MIN_WORD_LENGTH = 4

# Notes that one task scores: each shares words with many codes.
TASK_NOTES = 100_000


def _words(text_col) -> F.Column:
    """Distinct folded words of at least :data:`MIN_WORD_LENGTH` letters."""
    tokens = F.split(fold_accents(text_col), r"[^\p{L}]+")
    return F.array_distinct(F.filter(tokens, lambda w: F.length(w) >= MIN_WORD_LENGTH))


def suggest_codes(db: HealthData, k: int = 3) -> DataFrame:
    """Top ``k`` catalog codes per visit note by shared distinct words.

    The catalog's word index (word -> code) is small and broadcast; notes are
    exploded to (visit, word) and equi-joined on the word, then scored per
    (visit, code). No visit-by-code pairs are formed beyond shared words.
    """
    # Dealt by visit before the words are exploded: scoring and ranking reuse that partitioning.
    notes = dealt(db.registros.filter(F.col("observaciones").isNotNull()).select(
        F.col("id").alias("registro_id"), "observaciones"), db.rows("registros"), "registro_id", task_rows=TASK_NOTES).select(
        "registro_id", F.explode(_words(F.col("observaciones"))).alias("word"))
    catalog = db.catalog("patologias_cie10").select("codigo", _words(F.col("nombre")).alias("ws"))
    index = catalog.select("codigo", F.size("ws").alias("n_words"), F.explode("ws").alias("word"))
    scores = notes.join(F.broadcast(index), "word").groupBy("registro_id", "codigo", "n_words") \
        .agg(F.count(F.lit(1)).cast("int").alias("puntaje"))
    w = Window.partitionBy("registro_id").orderBy(F.desc("puntaje"), F.asc("codigo"))
    return (scores.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("registro_id", "rank", "codigo", "puntaje",
                    (F.col("puntaje") / F.col("n_words")).alias("confianza")))


def lapsed_chronic_patients(db: HealthData, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Chronic patients overdue for follow-up, per sector.

    Active patients ever diagnosed with a chronic code (I10 or E11) whose
    latest visit is before midnight ``days`` days before ``as_of``. One row
    per sector of such patients (NULL for patients without sector):
    ``pacientes`` and ``dias_promedio``, the mean days since their last visit
    to ``as_of``, half-up to one decimal.
    """
    cutoff = midnight_days_before(as_of, days)
    last = db.registros.groupBy("paciente_id").agg(F.max("fecha").alias("ultima")) \
        .filter(F.col("ultima") < cutoff).withColumnRenamed("paciente_id", "id")
    chronic = flag_chronic(db).filter("tiene_cronica").select("id")
    people = db.active_patients().select("id", "sector_id").join(chronic, "id", "left_semi")
    lapsed = people.join(last, "id").select(
        "sector_id", F.datediff(as_date(as_of), F.col("ultima").cast("date")).alias("dias"))
    per = lapsed.groupBy("sector_id").agg(F.count(F.lit(1)).alias("pacientes"), F.sum("dias").alias("s"))
    return per.select("sector_id", "pacientes", mean_1dp(F.col("s"), F.col("pacientes")).alias("dias_promedio"))


# A week is rated against this many weeks before it; the quartiles are the
# 13th, 26th and 39th of their counts in ascending order.
BASELINE_WEEKS = 52
QUARTILE_RANKS = {"q1": 13, "mediana": 26, "q3": 39}


def weekly_outbreak_zones(db: HealthData, min_cases: int = 3) -> DataFrame:
    """Endemic channel: each sector's weekly cases of a disease against its preceding year.

    Weeks run from Monday; weeks without cases count 0 in the baseline. Rated
    are weeks with ``min_cases`` or more that have a full year of visits
    before them: ``exito`` up to the first quartile, ``seguridad`` up to the
    median, ``alerta`` up to the third quartile, else ``epidemia``.
    """
    week = F.trunc("fecha", "week")
    visits = db.registros.select(F.col("id").alias("registro_id"), "paciente_id", week.alias("semana"))
    lines = db.tratamientos.select("registro_id", "patologia_id").join(visits, "registro_id") \
        .groupBy("paciente_id", "patologia_id", "semana").agg(F.count(F.lit(1)).alias("n"))
    patients = db.pacientes.select(F.col("id").alias("paciente_id"), "sector_id")
    sectors = db.catalog("sectores").select(F.col("id").alias("sector_id"), F.col("nombre").alias("sector"))
    codes = db.catalog("patologias_cie10").select(F.col("id").alias("patologia_id"),
                                                 F.col("nombre").alias("patologia"))
    weekly = lines.join(patients, "paciente_id").join(sectors, "sector_id").join(codes, "patologia_id") \
        .groupBy("sector", "patologia", "semana").agg(F.sum("n").cast("bigint").alias("casos"))
    # One row per week with cases is left, so a year before any week is at most 52 of them.
    year = Window.partitionBy("sector", "patologia").orderBy(F.unix_date("semana")) \
        .rangeBetween(-7 * BASELINE_WEEKS, -1)
    rated = weekly.withColumn("previas", F.sort_array(F.collect_list("casos").over(year)))
    empty = F.lit(BASELINE_WEEKS) - F.size("previas")
    first = db.registros.agg(F.date_add(F.trunc(F.min("fecha"), "week"), 7 * BASELINE_WEEKS).alias("desde"))
    rated = rated.filter(F.col("casos") >= min_cases).join(F.broadcast(first), F.col("semana") >= F.col("desde")) \
        .withColumns({name: F.when(empty >= rank, F.lit(0).cast("bigint")).otherwise(
            F.get("previas", F.lit(rank - 1) - empty)) for name, rank in QUARTILE_RANKS.items()})
    zone = (F.when(F.col("casos") <= F.col("q1"), "exito").when(F.col("casos") <= F.col("mediana"), "seguridad")
            .when(F.col("casos") <= F.col("q3"), "alerta").otherwise("epidemia"))
    return rated.select("sector", "patologia", "semana", "casos", *QUARTILE_RANKS, zone.alias("zona"))


def medication_shortages(db: HealthData) -> DataFrame:
    """Required against unavailable prescriptions per sector, month and medication.

    Names are compared in lower case with single spaces. Groups without an
    unavailable prescription are left out; a missing flag means available.
    """
    name = F.trim(F.regexp_replace(F.lower("nombre"), r"\s+", " "))
    meds = db.medicamentos.select("tratamiento_id", name.alias("nombre"),
                                  (~F.coalesce("disponibilidad", F.lit(True))).cast("int").alias("falta"))
    lines = db.tratamientos.select(F.col("id").alias("tratamiento_id"), "registro_id")
    visits = db.registros.select(F.col("id").alias("registro_id"), "paciente_id", F.trunc("fecha", "month").alias("mes"))
    # One row per patient, month and name: distinct patients need no second pass over prescriptions.
    per_patient = meds.join(lines, "tratamiento_id").join(visits, "registro_id") \
        .groupBy("paciente_id", "mes", "nombre").agg(F.count(F.lit(1)).alias("n"), F.sum("falta").alias("falta"))
    patients = db.pacientes.select(F.col("id").alias("paciente_id"), "sector_id")
    return per_patient.join(patients, "paciente_id").groupBy("sector_id", "mes", "nombre").agg(
        F.sum("n").cast("bigint").alias("requeridas"), F.sum("falta").cast("bigint").alias("faltantes"),
        F.count_if(F.col("falta") > 0).alias("pacientes_afectados")).filter("faltantes > 0")
