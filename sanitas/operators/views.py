"""Search, enrichment and clinical-history views.

The single-patient and single-visit lookups of an operational system become
set operators here: every profile, history or visit detail at once, flattened
with one row per leaf (prescription) so nested levels stay explicit. Paged
lists (search, visit list) cut to their page before enrichment joins, so the
lookups only touch the page's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sanitas.functions.dates import card_months, completed_months, completed_years
from sanitas.functions.text import fold_accents
from sanitas.operators.keys import dealt, rank_within
from sanitas.operators.surveillance import flag_chronic
from sanitas.sources.tables import MAX_BROADCAST_ROWS, HealthData

DEFAULT_AS_OF = "2026-01-01"

# Name shown for a visit without a classified headline diagnosis.
GENERAL_CONSULTATION = "Consulta General"

# Search terms that also look for tumour names in the ICD catalog.
CANCER_TERMS = ["cancer", "cáncer"]
CANCER_SYNONYMS = ["tumor", "tumor maligno"]


def patient_ages(db: HealthData, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Completed years, completed months and card months for every patient."""
    b = F.col("fecha_nacimiento")
    return db.pacientes.select(
        "id", completed_years(b, as_of).alias("edad"), completed_months(b, as_of).alias("meses"),
        card_months(b, as_of).alias("meses_cartilla"),
        F.date_format(b, "yyyy-MM-dd").alias("fecha_iso"))


def _sector_names(db: HealthData) -> DataFrame:
    return db.catalog("sectores").select(F.col("id").alias("sector_id"), F.col("nombre").alias("sector"))


def search_patients(db: HealthData, term: str = "ar", as_of=DEFAULT_AS_OF,
                    limit: int = 50, offset: int = 0) -> DataFrame:
    """Active patients whose ID, names or guardian ID contain ``term`` literally.

    Case-insensitive, accent-sensitive; ``%`` and ``_`` are ordinary
    characters. Newest registrations first; the page is cut before the
    sector, age and chronic-flag lookups.
    """
    t = F.lit(term.lower())
    hit = F.lit(False)
    for c in [F.col("cedula"), F.col("nombre"), F.col("apellido"),
              F.concat_ws(" ", F.col("nombre"), F.col("apellido")), F.col("cedula_representante")]:
        hit = hit | F.coalesce(F.contains(F.lower(c), t), F.lit(False))
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    page = db.active_patients().filter(hit).orderBy(*order).offset(offset).limit(limit)
    w = Window.orderBy(*order)
    page = page.withColumn("rank", (F.row_number().over(w) + offset).cast("int"))
    chronic = flag_chronic(db, patients=page.select("id"), patients_bound=limit)
    return (page.join(F.broadcast(_sector_names(db)), "sector_id", "left")
            .join(chronic, "id", "left")
            .select("rank", "id", "cedula", "nombre", "apellido", "sector",
                    completed_years(F.col("fecha_nacimiento"), as_of).alias("edad"),
                    F.coalesce("tiene_cronica", F.lit(False)).alias("tiene_cronica")))


def patient_profiles(db: HealthData, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every active patient with sector, age, chronic flag and disability types."""
    disabilities = db.paciente_discapacidades.groupBy("paciente_id").agg(
        F.sort_array(F.collect_list("discapacidad_id")).alias("discapacidades")) \
        .withColumnRenamed("paciente_id", "id")
    return (db.active_patients().join(_sector_names(db), "sector_id", "left")
            .join(flag_chronic(db), "id", "left")
            .join(disabilities, "id", "left")
            .select("id", "sector", completed_years(F.col("fecha_nacimiento"), as_of).alias("edad"),
                    F.coalesce("tiene_cronica", F.lit(False)).alias("tiene_cronica"),
                    F.coalesce("discapacidades", F.array().cast("array<bigint>")).alias("discapacidades")))


def _classified_codes(db: HealthData) -> DataFrame:
    """Catalog codes that have a category, by ``patologia_id``, with code, name and category."""
    codes = db.catalog("patologias_cie10").select(F.col("id").alias("patologia_id"), "codigo",
                                                 F.col("nombre").alias("patologia"), "categoria_id")
    cats = db.catalog("categorias_cie10").select(F.col("id").alias("categoria_id"),
                                                F.col("nombre").alias("categoria"))
    classified = codes.join(cats, "categoria_id").drop("categoria_id")
    return F.broadcast(classified) if db.rows("patologias_cie10") <= MAX_BROADCAST_ROWS else classified


def history_rows(db: HealthData) -> DataFrame:
    """Flattened histories of active patients: patient -> visit -> line -> prescription.

    Left joins keep empty levels as one row with the missing level NULL.
    ``visit_rank`` numbers a patient's visits newest first (ties by id); it
    is computed from global positions, so a patient with a large share of
    all visits is still spread over many tasks.
    """
    patients = db.active_patients().select(F.col("id").alias("paciente_id"))
    visits = rank_within(
        db.registros.select(F.col("id").alias("registro_id"), "paciente_id", "fecha")
        .join(patients, "paciente_id", "left_semi"),
        ["paciente_id"], [F.col("fecha").desc_nulls_last(), F.desc("registro_id")], "visit_rank")
    meds = db.medicamentos.select(F.col("id").alias("medicamento_id"), "tratamiento_id",
                                  F.col("nombre").alias("medicamento"))
    cols = ["paciente_id", "registro_id", "fecha", "visit_rank", "tratamiento_id",
            "codigo", "patologia", "categoria", "medicamento_id", "medicamento"]
    lines = db.tratamientos.select(F.col("id").alias("tratamiento_id"), "registro_id", "patologia_id") \
        .join(_classified_codes(db), "patologia_id")
    # Prescriptions first meet their lines: neither side has rows without a key, which would all go to one task.
    rows = max(db.rows("medicamentos"), db.rows("tratamientos"))
    leaves = dealt(lines, rows, "tratamiento_id").join(dealt(meds, rows, "tratamiento_id"), "tratamiento_id", "left")
    rows = max(rows, db.rows("registros"))
    seen = dealt(visits, rows, "registro_id").join(dealt(leaves, rows, "registro_id"), "registro_id", "left").select(*cols)
    # Patients without visits are added by an anti-join rather than a left join
    # from patients, so visits stay on the side adaptive execution can split
    # when one patient holds a large share of them.
    unseen = patients.join(db.registros.select("paciente_id"), "paciente_id", "left_anti")
    return seen.unionByName(unseen.select(
        "paciente_id", *[F.lit(None).cast(seen.schema[c].dataType).alias(c) for c in cols[1:]]))


def nested_histories(db: HealthData) -> DataFrame:
    """One nested document per active patient: visits -> diagnoses -> prescriptions.

    Visits, diagnosis lines and prescriptions first learn their patient from
    narrow rows of ids. They are then dealt by patient once, and all levels
    are collected in place. Every level is sorted and empty levels are ``[]``.
    """
    visit = F.struct("id", "codigo", "fecha", "usuario_id", "observaciones")
    level = ["paciente_id", "registro_id", "tratamiento_id"]
    rows = sum(db.rows(name) for name in ("registros", "tratamientos", "medicamentos"))
    owners = dealt(db.registros.select(F.col("id").alias("registro_id"), "paciente_id"), rows, "registro_id").distinct()
    placed = dealt(db.tratamientos.select(F.col("id").alias("tratamiento_id"), "registro_id", "patologia_id"), rows, "registro_id") \
        .join(owners, "registro_id")
    places = dealt(placed.select(*level), rows, "tratamiento_id").distinct()
    meds = dealt(db.medicamentos.select("tratamiento_id", F.struct(
        "id", "nombre", "presentacion", "dosis", "via", "disponibilidad", "es_oficial").alias("medicamento")), rows, "tratamiento_id")
    parts = [db.registros.select("paciente_id", F.col("id").alias("registro_id"), visit.alias("visita")),
             placed.select(*level, "patologia_id"),
             meds.join(places, "tratamiento_id").select(*level, "medicamento")]
    every = parts[0].unionByName(parts[1], True).unionByName(parts[2], True).filter("paciente_id IS NOT NULL")
    # Names join after the rows have moved. Only lines have a code; those without a category drop out.
    codes = _classified_codes(db).withColumn("clasificada", F.lit(True))
    named = dealt(every, rows, "paciente_id").join(codes, "patologia_id", "left").withColumn("linea", F.when(
        F.col("clasificada"), F.struct(F.col("tratamiento_id").alias("id"), "codigo", "patologia", "categoria")))
    # Visit rows have no line, so they form a group of their own beside the lines of their visit.
    lines = named.groupBy(*level).agg(
        F.collect_list("visita").alias("visitas"), F.collect_list("linea").alias("lineas"),
        F.array_sort(F.collect_list("medicamento")).alias("medicamentos")).select(
        *level, "visitas", F.transform("lineas", lambda x: F.struct(x["id"].alias("id"), x["codigo"].alias("codigo"),
                                       x["patologia"].alias("patologia"), x["categoria"].alias("categoria"), "medicamentos")).alias("lineas"))
    visits = lines.groupBy("paciente_id", "registro_id").agg(
        F.flatten(F.collect_list("visitas")).alias("visitas"),
        F.array_sort(F.flatten(F.collect_list("lineas"))).alias("tratamientos")).select(
        "paciente_id", F.transform("visitas", lambda x: F.struct(
            *[x[c].alias(c) for c in ("id", "codigo", "fecha", "usuario_id", "observaciones")], "tratamientos")).alias("visitas"))
    newest_first = F.array_sort(
        F.flatten(F.collect_list("visitas")), lambda a, b: F.when(a["fecha"] > b["fecha"], -1)
        .when(a["fecha"] < b["fecha"], 1).when(a["id"] > b["id"], -1).when(a["id"] < b["id"], 1).otherwise(0))
    histories = visits.groupBy("paciente_id").agg(newest_first.alias("visitas"))
    people = dealt(db.active_patients().select(
        F.col("id").alias("paciente_id"), "cedula", "nombre", "apellido", "fecha_nacimiento", "sexo",
        "telefono", "sector_id"), rows, "paciente_id")
    return people.join(histories, "paciente_id", "left").withColumn(
        "visitas", F.coalesce("visitas", F.array().cast(histories.schema["visitas"].dataType)))


def viewer_scope(visits: DataFrame, viewer: tuple[int, str] | None, own_role: str = "vocero") -> DataFrame:
    """Visits a viewer ``(usuario_id, rol)`` may see: a field worker only their own."""
    if viewer is None or viewer[1] != own_role:
        return visits
    return visits.filter(F.col("usuario_id") == F.lit(viewer[0]))


def list_visits(db: HealthData, limit: int = 50, offset: int = 0, cedula: str | None = None,
                viewer: tuple[int, str] | None = None) -> DataFrame:
    """A page of visits, newest first, with patient and headline diagnosis.

    The headline is the visit's lowest-id line; missing names read
    ``Consulta General``. ``cedula`` keeps one patient's visits (matched on
    the stored national ID); ``viewer`` applies the field-worker scope. The
    page is cut first, so the line and catalog lookups touch only the page's
    visits.
    """
    order = [F.desc("fecha"), F.desc("id")]
    visits = viewer_scope(db.registros, viewer)
    if cedula is not None:
        owners = db.pacientes.filter(F.col("cedula") == F.lit(cedula)).select(F.col("id").alias("paciente_id"))
        visits = visits.join(F.broadcast(owners), "paciente_id", "left_semi")
    page = visits.select("id", "codigo", "fecha", "paciente_id").orderBy(*order) \
        .offset(offset).limit(limit)
    page = page.withColumn("rank", (F.row_number().over(Window.orderBy(*order)) + offset).cast("int"))
    ids = F.broadcast(page.select(F.col("id").alias("registro_id")))
    first = db.tratamientos.select("id", "registro_id", "patologia_id").join(ids, "registro_id", "left_semi") \
        .groupBy("registro_id").agg(F.min_by("patologia_id", "id").alias("patologia_id"))
    codes = db.catalog("patologias_cie10").select(F.col("id").alias("patologia_id"),
                                                 F.col("nombre").alias("patologia"), "categoria_id")
    cats = db.catalog("categorias_cie10").select(F.col("id").alias("categoria_id"),
                                                F.col("nombre").alias("categoria"))
    headline = first.join(codes, "patologia_id", "left").join(cats, "categoria_id", "left")
    patients = db.pacientes.select(F.col("id").alias("paciente_id"), "cedula")
    return (page.join(headline, page["id"] == headline["registro_id"], "left")
            .join(patients.join(F.broadcast(page.select("paciente_id").distinct()), "paciente_id", "left_semi"),
                  "paciente_id", "left")
            .select("rank", "id", "codigo", "fecha", "paciente_id", "cedula",
                    F.coalesce("patologia", F.lit(GENERAL_CONSULTATION)).alias("patologia"),
                    F.coalesce("categoria", F.lit(GENERAL_CONSULTATION)).alias("categoria")))


def visit_details(db: HealthData, viewer: tuple[int, str] | None = None) -> DataFrame:
    """Every visit -> line -> prescription; lines named by their free text.

    Unlike histories, lines of uncategorised codes are kept. ``viewer``
    applies the field-worker scope.
    """
    codes = db.catalog("patologias_cie10").select(F.col("id").alias("patologia_id"), "codigo",
                                                 F.col("nombre").alias("catalogo"))
    lines = db.tratamientos.select(F.col("id").alias("tratamiento_id"), "registro_id", "patologia_id",
                                   "descripcion").join(codes, "patologia_id", "left")
    meds = db.medicamentos.select(F.col("id").alias("medicamento_id"), "tratamiento_id",
                                  F.col("nombre").alias("medicamento"), "dosis")
    visits = viewer_scope(db.registros, viewer).select(F.col("id").alias("registro_id"), "paciente_id")
    return (visits.join(lines, "registro_id", "left").join(meds, "tratamiento_id", "left")
            .select("registro_id", "paciente_id", "tratamiento_id", "codigo",
                    F.coalesce("descripcion", "catalogo").alias("diagnostico"),
                    "medicamento_id", "medicamento", "dosis"))


def visit_summary(db: HealthData, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per visit: patient name and age, author, diagnosis count (0 if none)."""
    counts = db.tratamientos.groupBy("registro_id").agg(F.count(F.lit(1)).alias("n_diagnosticos"))
    patients = db.pacientes.select(F.col("id").alias("paciente_id"), "nombre", "apellido",
                                   completed_years(F.col("fecha_nacimiento"), as_of).alias("edad"))
    return (db.registros.select(F.col("id").alias("registro_id"), "paciente_id", "usuario_id")
            .join(counts, "registro_id", "left").join(patients, "paciente_id", "left")
            .select("registro_id", "paciente_id", "nombre", "apellido", "edad", "usuario_id",
                    F.coalesce("n_diagnosticos", F.lit(0).cast("bigint")).alias("n_diagnosticos")))


def scope_visits(visits: DataFrame, viewers: DataFrame, own_role: str = "vocero") -> DataFrame:
    """Visible visit count per viewer: ``own_role`` sees only its own visits.

    Counts are aggregated per author once; each viewer then takes either its
    own count or the total, so no viewer-by-visit pairs are formed.
    """
    per_author = visits.groupBy("usuario_id").agg(F.count(F.lit(1)).alias("propias"))
    total = visits.agg(F.count(F.lit(1)).alias("todas"))
    return (viewers.join(per_author, "usuario_id", "left").crossJoin(total)
            .select("usuario_id", "rol",
                    F.when(F.col("rol") == own_role, F.coalesce("propias", F.lit(0).cast("bigint")))
                    .otherwise(F.col("todas")).alias("visibles")))


def search_icd(db: HealthData, term: str | None = "cancer", category: str | None = None,
               limit: int = 100) -> DataFrame:
    """Classified ICD codes matching a term by name (case/accent-blind) or code."""
    codes = db.catalog("patologias_cie10")
    cats = db.catalog("categorias_cie10").select(F.col("id").alias("categoria_id"),
                                                F.col("nombre").alias("categoria"))
    rows = codes.join(cats, "categoria_id")
    t = (term or "").strip()
    if len(t) >= 2:
        folded = fold_accents(F.col("nombre"))
        probe = F.lit(t.lower())
        hit = F.contains(folded, fold_accents(F.lit(t))) | F.contains(F.lower(F.col("codigo")), probe)
        if t.lower() in CANCER_TERMS:
            for syn in CANCER_SYNONYMS:
                hit = hit | F.contains(folded, F.lit(syn))
        rows = rows.filter(hit)
    if category is not None:
        rows = rows.filter(F.col("categoria") == category)
    order = [F.asc("nombre"), F.asc("id")]
    page = rows.orderBy(*order).limit(limit)
    return page.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "id", "codigo", "nombre", "categoria")


def icd_catalog_counts(db: HealthData) -> DataFrame:
    """Codes per category, their sum (``_suma``) and the plain total (``_total``)."""
    codes = db.catalog("patologias_cie10")
    cats = db.catalog("categorias_cie10").select(F.col("id").alias("categoria_id"),
                                                F.col("nombre").alias("categoria"))
    per = codes.join(cats, "categoria_id").groupBy("categoria").agg(F.count(F.lit(1)).alias("codigos"))
    suma = per.agg(F.coalesce(F.sum("codigos"), F.lit(0)).cast("bigint").alias("codigos")) \
        .select(F.lit("_suma").alias("categoria"), "codigos")
    total = codes.agg(F.count(F.lit(1)).alias("codigos")).select(F.lit("_total").alias("categoria"), "codigos")
    return per.unionByName(suma).unionByName(total)


def list_catalogs(db: HealthData) -> DataFrame:
    """Sectors, categories and vaccines in display order, one row per entry."""
    def numbered(df, label, order):
        return df.select(F.lit(label).alias("catalogo"), "id", "nombre",
                         F.row_number().over(Window.orderBy(*order)).cast("int").alias("orden"))
    return (numbered(db.catalog("sectores"), "sectores", [F.asc("nombre"), F.asc("id")])
            .unionByName(numbered(db.catalog("categorias_cie10"), "categorias", [F.asc("nombre"), F.asc("id")]))
            .unionByName(numbered(db.catalog("cat_vacunas_mpps"), "vacunas",
                                  [F.col("edad_minima_meses").asc_nulls_last(), F.asc("id")])))
