"""Ingestion of visit documents into the registry.

The sync job of the field devices is sequential by nature: documents are
applied in arrival order, each one all-or-nothing, and later documents see
the patients created by earlier ones. Here the same outcome is computed with
set operations: documents are folded per patient key (national ID, or name
and birth month for children without one) taking first or last values in
arrival order, rejections are decided per document from keyed aggregates,
and every new table version is derived from the accepted set in one pass.
No step holds a patient's or a batch's documents in one task beyond the
per-key aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanitas.functions import json_values as J
from sanitas.functions.text import digits_only, trimmed
from sanitas.operators.keys import next_id, positions
from sanitas.sources.documents import (DOCUMENT_ORDER, birth_date_and_origin, blank_certificate, national_id,
                                       with_document_fields)
from sanitas.sources.tables import HealthData, bounded_broadcast

# Code every unknown, missing or malformed diagnosis falls back to.
FALLBACK_CODE = "Z00.0"
MAX_CODE_LENGTH = 10
DEFAULT_DESCRIPTION = "Consulta"

# Medication naming rules: a placeholder name is replaced by one derived from
# the diagnosis, or by the generic label.
PLACEHOLDER_MEDICATION = "Medicamento"
MEDICATION_FOR = "Med. para "
UNSPECIFIED_MEDICATION = "Medicamento no especificado"

# Defaults for patients first seen on the visit path.
DEFAULT_NAME = "S/N"
DEFAULT_SURNAME = "S/A"
DEFAULT_SEX = "Masculino"

# Placeholder stored instead of a national ID for some children.
NO_ID = "-"

VALID_SEXES = ["Masculino", "Femenino", "Otro"]

# Patient record fields carried from a document into registry upserts.
PATIENT_DOC_FIELDS = ["nombre", "apellido", "sexo", "telefono", "sector", "direccion",
                      "requiere_vigilancia_constante"]


def _order() -> Column:
    return F.struct(*[F.col(c) for c in DOCUMENT_ORDER])


def last_non_null(col: str | Column, order: Column) -> Column:
    """Last non-NULL value of ``col`` in ``order`` within a group."""
    c = F.col(col) if isinstance(col, str) else col
    return F.max_by(c, F.when(c.isNotNull(), order))


def _first(col: str | Column, order: Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.min_by(c, order)


# ---------------------------------------------------------------- diagnoses


def _diagnosis_fields(t: Column) -> dict[str, Column]:
    """Code candidate, description and whether the diagnosis named itself."""
    v = J.parse(t["patologia"])
    obj_code = F.nullif(J.object_field(v, "cie10"), F.lit(""))
    obj_name = F.nullif(J.object_field(v, "nombre"), F.lit(""))
    text = F.nullif(J.string_value(v), F.lit(""))
    code = F.coalesce(obj_code, F.nullif(t["cie10"], F.lit("")), text)
    return {
        "codigo_pedido": F.when(F.length(code) <= MAX_CODE_LENGTH, code),
        "descripcion": F.coalesce(obj_name, text, F.lit(DEFAULT_DESCRIPTION)),
        "con_nombre": obj_name.isNotNull(),
    }


def explode_diagnoses(docs: DataFrame, codes: DataFrame, keys: list[str] = ("lote", "seq")) -> DataFrame:
    """One row per diagnosis element with its position and resolved catalog code.

    ``codes`` is the ICD catalog (broadcast when bounded). Unknown, missing or
    over-long codes become ``Z00.0``.
    """
    keys = list(keys)
    lines = docs.select(*keys, F.posexplode("tratamientos").alias("pos", "t"))
    fields = _diagnosis_fields(F.col("t"))
    lines = lines.select(*keys, F.col("pos").cast("int").alias("pos"),
                         *[c.alias(n) for n, c in fields.items()])
    catalog = codes.select(F.col("codigo").alias("codigo_pedido"), F.col("id").alias("_pid"))
    fallback = codes.filter(F.col("codigo") == FALLBACK_CODE).select(
        F.col("id").alias("_fid"), F.col("codigo").alias("_fcode")).limit(1)
    # An outer join: a catalog without the fallback code must not cost any line.
    resolved = lines.join(catalog, "codigo_pedido", "left").join(F.broadcast(fallback), F.lit(True), "left")
    return resolved.select(
        *keys, "pos",
        F.when(F.col("_pid").isNotNull(), F.col("codigo_pedido")).otherwise(F.lit(FALLBACK_CODE)).alias("codigo"),
        F.coalesce("_pid", "_fid").alias("patologia_id"),
        "descripcion", "con_nombre")


def explode_medications(docs: DataFrame, keys: list[str] = ("lote", "seq")) -> DataFrame:
    """One row per prescription element with normalised presentation, dose, name, flags."""
    keys = list(keys)
    lines = docs.select(*keys, F.posexplode("tratamientos").alias("pos", "t"))
    fields = _diagnosis_fields(F.col("t"))
    meds = lines.select(*keys, F.col("pos").cast("int").alias("pos"),
                        fields["descripcion"].alias("descripcion"), fields["con_nombre"].alias("con_nombre"),
                        F.posexplode(F.col("t.medicamentos")).alias("mpos", "m"))
    m = F.col("m")
    sel = m["presentacion_seleccionada"]
    presentation = F.when(sel.isNotNull(), F.trim(F.concat(F.coalesce(sel["forma"], F.lit("")), F.lit(" "),
                                                           F.coalesce(sel["mg"], F.lit("")))))\
        .otherwise(m["presentacion"])
    dose = F.coalesce(m["dosis_seleccionada"]["valor"], m["dosis"])
    given = m["nombre"]
    placeholder = given.isNull() | (given == "") | (given == PLACEHOLDER_MEDICATION)
    name = F.when(~placeholder, given).when(
        F.col("con_nombre"), F.concat(F.lit(MEDICATION_FOR), F.col("descripcion"))
    ).otherwise(F.lit(UNSPECIFIED_MEDICATION))
    return meds.select(*keys, "pos", F.col("mpos").cast("int").alias("mpos"), name.alias("nombre"),
                       presentation.alias("presentacion"), dose.alias("dosis"), m["via"].alias("via"),
                       J.truthy_flag(m["disponibilidad"]).alias("disponibilidad"),
                       J.truthy_flag(m["es_oficial"]).alias("es_oficial"))


# ---------------------------------------------------------------- resolution


def resolve_birth_dates(docs: DataFrame, as_of="2026-01-01", mode: str = "visita") -> DataFrame:
    """Birth date of each document's patient and the rule that gave it (see
    :func:`~sanitas.sources.documents.birth_date_and_origin` for the modes)."""
    birth, origin = birth_date_and_origin(as_of, mode)
    return docs.filter(F.col("paciente").isNotNull()).select(
        "lote", "seq", birth.alias("fecha_nacimiento"), origin.alias("origen"))


def sector_lookup(sectors: DataFrame, mode: str = "exacto") -> DataFrame:
    """``clave -> sector_id`` for a match mode: exact names, or trimmed and
    case-insensitive (accents still count)."""
    if mode == "exacto":
        return sectors.select(F.col("nombre").alias("clave"), F.col("id").alias("sector_id"))
    if mode == "flexible":
        return sectors.groupBy(F.lower(F.trim(F.col("nombre"))).alias("clave")).agg(
            F.min("id").alias("sector_id"))
    raise ValueError(f"unknown sector match mode: {mode}")


def sector_key(name: Column, mode: str = "exacto") -> Column:
    return name if mode == "exacto" else F.lower(F.trim(name))


def resolve_sectors(docs: DataFrame, sectors: DataFrame, mode: str = "exacto") -> DataFrame:
    """Sector id of each document's free-text sector name (NULL when unknown)."""
    rows = docs.filter(F.col("paciente").isNotNull()).select(
        "lote", "seq", F.col("paciente.sector").alias("sector"))
    lookup = F.broadcast(sector_lookup(sectors, mode))
    return rows.join(lookup, sector_key(rows["sector"], mode) == lookup["clave"], "left").select(
        "lote", "seq", "sector", "sector_id")


def stored_ids(patients: DataFrame, active_only: bool = False, refs: DataFrame | None = None,
               refs_bound: int | None = None) -> DataFrame:
    """Lowest patient id per digits-only national ID: ``ref, paciente_id``.

    Pre-aggregated per ID, so a repeated ID never multiplies document rows.
    With ``refs`` (a ``ref`` column of wanted IDs, typically one batch's) the
    registry is first semi-joined to them, broadcast when their count is
    within bounds, so only matching patients are shuffled.
    """
    rows = patients.filter(F.col("activo")) if active_only else patients
    rows = rows.filter(F.col("cedula").isNotNull() & (F.col("cedula") != NO_ID)) \
        .select("id", digits_only(F.col("cedula")).alias("ref"))
    if refs is not None:
        wanted = bounded_broadcast(refs.select("ref").filter(F.col("ref").isNotNull()).distinct(),
                                   bound=refs_bound)
        rows = rows.join(wanted, "ref", "left_semi")
    return rows.groupBy("ref").agg(F.min("id").alias("paciente_id")).filter(F.col("ref").isNotNull())


def resolve_patient_refs(docs: DataFrame, patients: DataFrame) -> DataFrame:
    """Each document's national ID and the active registry patient it names."""
    refs = docs.select("lote", "seq", national_id().alias("ref"))
    return refs.join(stored_ids(patients, active_only=True), "ref", "left").select(
        "lote", "seq", "ref", "paciente_id")


def resolve_mixed_refs(refs: DataFrame, patients: DataFrame) -> DataFrame:
    """Active patient that each distinct ``ref`` text names, by its digits.

    A national ID (lowest patient id that has it) wins over an equal registry
    number; ``por`` tells which matched. Texts without digits match nobody.
    """
    texts = refs.select("ref").distinct().withColumn("digits", digits_only(F.col("ref")))
    by_id = stored_ids(patients, active_only=True).select(F.col("ref").alias("digits"), F.col("paciente_id").alias("c"))
    by_number = patients.filter("activo").select(F.col("id").cast("string").alias("digits"), F.col("id").alias("n"))
    found = texts.join(by_id, "digits", "left").join(by_number, "digits", "left")
    return found.select("ref", F.coalesce("c", "n").alias("paciente_id"),
                        F.when(F.col("c").isNotNull(), "cedula").when(F.col("n").isNotNull(), "id").alias("por"))


def broken_rules() -> Column:
    """Labels of the rules that a document's patient record breaks, in a fixed order."""
    p = F.col("paciente")

    def short(c: Column) -> Column:
        return trimmed(c).isNull() | (F.length(trimmed(c)) < 2)

    iso_birth = F.when(p["fecha_nacimiento"].rlike(r"^\d{4}-\d{2}-\d{2}$"),
                       F.try_to_date(p["fecha_nacimiento"], "yyyy-MM-dd"))
    rules = [
        ("nombre", short(p["nombre"])),
        ("apellido", short(p["apellido"])),
        ("edad", p["edad"].isNotNull() & ((p["edad"] < 0) | (p["edad"] > 120))),
        ("fecha", p["fecha_nacimiento"].isNotNull() & iso_birth.isNull()),
        ("sexo", p["sexo"].isNotNull() & ~p["sexo"].isin(VALID_SEXES)),
        ("nacimiento", p["edad"].isNull() & p["fecha_nacimiento"].isNull()),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(label)) for label, cond in rules]))


def validate_patient_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every broken rule per patient record, in a fixed order; and the invalid ones.

    Returns ``(checked, quarantine)``.
    """
    checked = docs.filter(F.col("paciente").isNotNull()).select("lote", "seq", broken_rules().alias("errores")) \
        .withColumn("valido", F.size("errores") == 0)
    return checked, checked.filter(~F.col("valido"))


def _name_key(c: Column) -> Column:
    return F.lower(trimmed(c))


def link_minor_patients(docs: DataFrame, patients: DataFrame) -> DataFrame:
    """Match documents without national ID to stored rows without one.

    The blocking key is (lower-cased trimmed name, surname, birth month); the
    stored side is reduced to its lowest id per key before the join, so a
    crowded key never multiplies rows.
    """
    rows = docs.filter(F.col("paciente").isNotNull() & national_id().isNull()).select(
        "lote", "seq",
        _name_key(F.col("paciente.nombre")).alias("kn"), _name_key(F.col("paciente.apellido")).alias("ka"),
        F.trunc(F.when(F.col("paciente.fecha_nacimiento").rlike(r"^\d{4}-\d{2}-\d{2}$"),
                       F.try_to_date(F.col("paciente.fecha_nacimiento"), "yyyy-MM-dd")), "month").alias("km"),
        F.coalesce(trimmed(F.col("paciente.cedula_representante")),
                   trimmed(F.col("cedula_representante"))).alias("guardian")) \
        .filter(F.col("km").isNotNull())
    candidates = patients.filter(F.col("cedula").isNull() | (F.col("cedula") == NO_ID)).groupBy(
        _name_key(F.col("nombre")).alias("kn"), _name_key(F.col("apellido")).alias("ka"),
        F.trunc(F.col("fecha_nacimiento"), "month").alias("km")).agg(
        F.min_by(F.struct(F.col("id"), trimmed(F.col("cedula_representante")).alias("g")), F.col("id")).alias("c"))
    joined = rows.join(candidates, ["kn", "ka", "km"], "left")
    return joined.select(
        "lote", "seq", F.col("c.id").alias("paciente_id"),
        F.coalesce(F.col("c.g").isNotNull() & F.col("guardian").isNotNull() & (F.col("c.g") != F.col("guardian")),
                   F.lit(False)).alias("conflicto"))


# ---------------------------------------------------------------- registry upserts


def incoming_patients(docs: DataFrame, id_col: Column, sectors: DataFrame, as_of, mode: str = "visita") -> DataFrame:
    """Patient records of documents with their ID, exact sector id and birth date."""
    birth, _ = birth_date_and_origin(as_of, mode)
    rows = docs.filter(F.col("paciente").isNotNull()).select(
        "lote", "seq", "recibido_en", id_col.alias("cedula"),
        *[F.col(f"paciente.{c}").alias(c) for c in PATIENT_DOC_FIELDS],
        birth.alias("nacimiento"),
        digits_only(F.coalesce(F.col("paciente.cedula_representante"),
                               F.col("cedula_representante"))).alias("guardian"))
    lookup = F.broadcast(sector_lookup(sectors, "exacto"))
    return rows.join(lookup, rows["sector"] == lookup["clave"], "left").drop("clave") \
        .withColumnRenamed("sector_id", "sector_in")


@dataclass
class UpsertResult:
    """Per-key outcome, the next patient table, the change log of touched rows
    and the documents turned down, with a reason."""

    outcome: DataFrame
    pacientes: DataFrame
    audit: DataFrame
    rejected: DataFrame


PATIENT_COLUMNS = ["id", "cedula", "nombre", "apellido", "fecha_nacimiento", "sexo", "telefono", "direccion",
                   "sector_id", "cedula_representante", "activo", "created_at", "updated_at",
                   "requiere_vigilancia_constante"]


def patient_image(prefix: str = "") -> Column:
    """A patient row as JSON text with NULL fields kept."""
    return F.to_json(F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in PATIENT_COLUMNS]),
                     {"ignoreNullFields": "false"})


def audit_changes(before: DataFrame, after: DataFrame, touched: DataFrame, now) -> DataFrame:
    """One change-log row per touched patient id with old and new images.

    ``touched`` lists ``id`` values written by a job (with a ``fecha`` column
    when ``now`` is None). An id absent from ``before`` is an INSERT;
    otherwise an UPDATE, even when nothing changed. A soft delete is an
    UPDATE too.
    """
    old = before.join(touched, "id", "left_semi").select(
        "id", F.col("cedula").alias("old_cedula"), patient_image().alias("datos_anteriores"))
    new = after.join(touched, "id", "left_semi").select(
        "id", F.col("cedula").alias("new_cedula"), patient_image().alias("datos_nuevos"))
    if now is None:
        # Time of the write per patient, carried by ``touched`` as ``fecha``.
        new = new.join(touched.select("id", F.col("fecha").alias("_ts")), "id")
        ts = F.col("_ts")
    else:
        ts = F.lit(now).cast("timestamp_ntz") if not isinstance(now, Column) else now
    return new.join(old, "id", "left").select(
        F.col("id").alias("paciente_id"),
        F.when(F.col("datos_anteriores").isNull(), F.col("new_cedula")).otherwise(F.col("old_cedula"))
        .alias("cedula_afectada"),
        F.when(F.col("datos_anteriores").isNull(), "INSERT").otherwise("UPDATE").alias("operacion"),
        "datos_anteriores", "datos_nuevos", ts.alias("fecha"))


def replace_rows(stored: DataFrame, updated: DataFrame, new: DataFrame) -> DataFrame:
    """Stored rows with ``updated`` ones swapped in by id, plus ``new`` rows."""
    kept = stored.join(updated.select("id"), "id", "left_anti")
    return kept.select(*PATIENT_COLUMNS).unionByName(updated.select(*PATIENT_COLUMNS)) \
        .unionByName(new.select(*PATIENT_COLUMNS))


def upsert_patients(db: HealthData, docs: DataFrame, now="2026-01-01 00:00:00") -> UpsertResult:
    """Registry upsert by national ID (``paciente.cedula`` digits).

    Records without a name or surname are turned down. Per ID the last record
    supplies the names; birth date, sex, phone, sector, address and guardian
    take the last non-NULL value, else the stored one. A new patient without
    any birth date gets the date of the run. The matched row (lowest stored id
    with that ID) is reactivated; unknown IDs are inserted.
    """
    ts = F.lit(now).cast("timestamp_ntz")
    rows = incoming_patients(docs, digits_only(F.col("paciente.cedula")), db.catalog("sectores"),
                              F.lit(now).cast("date"), "registro").filter(F.col("cedula").isNotNull())
    named = (F.coalesce("nombre", F.lit("")) != "") & (F.coalesce("apellido", F.lit("")) != "")
    rejected = rows.filter(~named).select("lote", "seq", "cedula", F.lit("sin_nombre_o_apellido").alias("motivo"))
    rows = rows.filter(named)
    o = _order()
    folded = rows.groupBy("cedula").agg(
        F.max_by("nombre", o).alias("f_nombre"), F.max_by("apellido", o).alias("f_apellido"),
        last_non_null("nacimiento", o).alias("f_nacimiento"),
        last_non_null("sexo", o).alias("f_sexo"), last_non_null("telefono", o).alias("f_telefono"),
        last_non_null("sector_in", o).alias("f_sector"), last_non_null("direccion", o).alias("f_direccion"),
        last_non_null("guardian", o).alias("f_guardian"), F.min(o).alias("first"))
    matched = folded.join(stored_ids(db.pacientes).withColumnRenamed("ref", "cedula"), "cedula", "left")
    base = next_id(db.pacientes)
    new_keys = positions(matched.filter(F.col("paciente_id").isNull()).select(
        "cedula", F.col("first.recibido_en").alias("r"), F.col("first.lote").alias("l"),
        F.col("first.seq").alias("s")), ["r", "l", "s"], "npos").crossJoin(base) \
        .select("cedula", (F.col("base") + F.col("npos")).alias("nuevo_id"))
    keyed = matched.join(new_keys, "cedula", "left").withColumn(
        "es_nuevo", F.col("paciente_id").isNull()).withColumn(
        "paciente_id", F.coalesce("paciente_id", "nuevo_id"))
    stored = db.pacientes
    upd = keyed.filter(~F.col("es_nuevo")).withColumnRenamed("cedula", "k").join(
        stored, F.col("paciente_id") == stored["id"])
    updated_k = upd.select(
        "k", "id", "cedula", F.col("f_nombre").alias("nombre"), F.col("f_apellido").alias("apellido"),
        F.coalesce("f_nacimiento", "fecha_nacimiento").alias("fecha_nacimiento"),
        F.coalesce("f_sexo", "sexo").alias("sexo"),
        F.coalesce("f_telefono", "telefono").alias("telefono"),
        F.coalesce("f_direccion", "direccion").alias("direccion"),
        F.coalesce("f_sector", "sector_id").alias("sector_id"),
        F.coalesce("f_guardian", "cedula_representante").alias("cedula_representante"),
        F.lit(True).alias("activo"), "created_at", ts.alias("updated_at"), "requiere_vigilancia_constante")
    updated = updated_k.drop("k")
    new = keyed.filter(F.col("es_nuevo")).select(
        F.col("paciente_id").alias("id"), "cedula", F.col("f_nombre").alias("nombre"),
        F.col("f_apellido").alias("apellido"),
        F.coalesce("f_nacimiento", F.lit(now).cast("date")).alias("fecha_nacimiento"),
        F.col("f_sexo").alias("sexo"), F.col("f_telefono").alias("telefono"),
        F.col("f_direccion").alias("direccion"), F.col("f_sector").alias("sector_id"),
        F.col("f_guardian").alias("cedula_representante"), F.lit(True).alias("activo"),
        ts.alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.lit(False).alias("requiere_vigilancia_constante"))
    after = replace_rows(stored, updated, new)
    outcome = updated_k.select(
        F.col("k").alias("cedula"), F.col("id").alias("paciente_id"), "nombre", "apellido", "sector_id",
        F.lit(True).alias("activo"), F.lit(False).alias("es_nuevo")).unionByName(
        new.select("cedula", F.col("id").alias("paciente_id"), "nombre", "apellido", "sector_id",
                   F.lit(True).alias("activo"), F.lit(True).alias("es_nuevo")))
    touched = updated.select("id").unionByName(new.select("id"))
    return UpsertResult(outcome, after, audit_changes(stored, after, touched, ts), rejected)


def upsert_unidentified_patients(db: HealthData, docs: DataFrame, now="2026-01-01 00:00:00") -> UpsertResult:
    """Registry path without national ID: match on exact name, surname and birth date.

    Records without an ISO birth date are skipped. A group of equal records
    updates the active patient with the lowest id that it matches: sex, phone,
    sector and address take the last non-NULL value, else the stored one, and
    a stored guardian stays. Other groups are inserted. Nothing is stored, and
    a new group gets no id, where two different non-NULL guardians appear
    among its records and the stored row, or where name or surname is missing.
    """
    ts = F.lit(now).cast("timestamp_ntz")
    born = F.when(F.col("paciente.fecha_nacimiento").rlike(r"^\d{4}-\d{2}-\d{2}$"),
                  F.try_to_date(F.col("paciente.fecha_nacimiento"), "yyyy-MM-dd"))
    unidentified = docs.filter(digits_only(F.col("paciente.cedula")).isNull()
                               & trimmed(F.col("paciente_cedula")).isNull() & born.isNotNull())
    rows = incoming_patients(unidentified, F.lit(None).cast("string"), db.catalog("sectores"),
                              F.lit(now).cast("date"), "registro").withColumnRenamed("nacimiento", "fecha_nacimiento")
    key = ["nombre", "apellido", "fecha_nacimiento"]
    o = _order()
    groups = rows.groupBy(*key).agg(
        F.min(o).alias("first"),
        _first(F.col("guardian"), F.when(F.col("guardian").isNotNull(), o)).alias("g_first"),
        F.min("guardian").alias("g_min"), F.max("guardian").alias("g_max"),
        *[last_non_null(c, o).alias(f"f_{c}") for c in ("sexo", "telefono", "sector_in", "direccion")])
    stored = db.active_patients().join(groups.select(*key), key, "left_semi").groupBy(*key).agg(
        F.min_by(F.struct(*[c for c in PATIENT_COLUMNS if c not in key]), F.col("id")).alias("s"))
    # Two different guardians exist exactly when the smallest and largest
    # non-NULL guardian of the group (stored one included) differ; min and max
    # keep the state per group constant however many records it has.
    known = digits_only(F.col("s.cedula_representante"))
    conflict = F.coalesce(F.least("g_min", known) != F.greatest("g_max", known), F.lit(False))
    named = (F.coalesce("nombre", F.lit("")) != "") & (F.coalesce("apellido", F.lit("")) != "")
    matched = groups.join(stored, key, "left").withColumn("rechazado", conflict).withColumn(
        "motivo", F.when(~named, "sin_nombre_o_apellido").when(F.col("rechazado"), "otro_representante"))
    new_keys = positions(matched.filter(F.col("s").isNull() & F.col("motivo").isNull()).select("first", *key),
                         ["first", *key], "npos").crossJoin(next_id(db.pacientes)) \
        .select(*key, (F.col("base") + F.col("npos")).alias("nuevo_id"))
    keyed = matched.join(new_keys, key, "left").withColumn("paciente_id", F.coalesce("s.id", "nuevo_id"))
    outcome = keyed.select(*key, "paciente_id", F.col("s").isNull().alias("es_nuevo"), "rechazado",
                           F.coalesce(known, "g_first").alias("cedula_representante"))

    accepted = keyed.filter(F.col("motivo").isNull())
    is_new = F.col("s").isNull()
    written = accepted.select(
        is_new.alias("es_nuevo"), F.col("paciente_id").alias("id"), "s.cedula", *key,
        F.coalesce("f_sexo", "s.sexo").alias("sexo"), F.coalesce("f_telefono", "s.telefono").alias("telefono"),
        F.coalesce("f_direccion", "s.direccion").alias("direccion"),
        F.coalesce("f_sector_in", "s.sector_id").alias("sector_id"),
        F.coalesce("s.cedula_representante", "g_first").alias("cedula_representante"), F.lit(True).alias("activo"),
        F.when(is_new, ts).otherwise(F.col("s.created_at")).alias("created_at"),
        F.when(~is_new, ts).alias("updated_at"),
        F.when(is_new, False).otherwise(F.col("s.requiere_vigilancia_constante")).alias("requiere_vigilancia_constante"))
    after = replace_rows(db.pacientes, written.filter(~F.col("es_nuevo")), written.filter("es_nuevo"))
    refused = keyed.filter(F.col("motivo").isNotNull()).select(*[F.col(c).alias(f"r_{c}") for c in key], "motivo")
    rejected = rows.join(refused, [F.col(c).eqNullSafe(F.col(f"r_{c}")) for c in key]).select(
        "lote", "seq", "cedula", "motivo")
    return UpsertResult(outcome, after, audit_changes(db.pacientes, after, written.select("id"), ts), rejected)


def upsert_visit_patients(db: HealthData, docs: DataFrame, as_of="2026-01-01") -> DataFrame:
    """Visit-path upsert by national ID: light update when matched, insert with defaults.

    Names, watch flag, sector and guardian take the last non-NULL value, else
    the stored one; ``activo`` never changes. New IDs get ``S/N``, ``S/A`` and
    ``Masculino`` where the documents leave them NULL.
    """
    rows = incoming_patients(docs, national_id(), db.catalog("sectores"), as_of) \
        .filter(F.col("cedula").isNotNull())
    o = _order()
    folded = rows.groupBy("cedula").agg(
        last_non_null("nombre", o).alias("f_nombre"), last_non_null("apellido", o).alias("f_apellido"),
        last_non_null("requiere_vigilancia_constante", o).alias("f_vig"),
        last_non_null("sector_in", o).alias("f_sector"), last_non_null("guardian", o).alias("f_guardian"),
        _first("sexo", o).alias("first_sexo"), F.min(o).alias("first"))
    matched = folded.join(stored_ids(db.pacientes).withColumnRenamed("ref", "cedula"), "cedula", "left")
    base = next_id(db.pacientes)
    new_keys = positions(matched.filter(F.col("paciente_id").isNull()).select(
        "cedula", F.col("first.recibido_en").alias("r"), F.col("first.lote").alias("l"),
        F.col("first.seq").alias("s")), ["r", "l", "s"], "npos").crossJoin(base) \
        .select("cedula", (F.col("base") + F.col("npos")).alias("nuevo_id"))
    stored = db.pacientes.select(F.col("id").alias("paciente_id"), F.col("nombre").alias("s_nombre"),
                                 F.col("apellido").alias("s_apellido"), F.col("sexo").alias("s_sexo"),
                                 F.col("sector_id").alias("s_sector"), F.col("activo").alias("s_activo"))
    out = matched.join(new_keys, "cedula", "left").join(stored, "paciente_id", "left")
    is_new = F.col("paciente_id").isNull()
    return out.select(
        "cedula", F.coalesce("paciente_id", "nuevo_id").alias("paciente_id"),
        F.coalesce("f_nombre", F.when(is_new, F.lit(DEFAULT_NAME)).otherwise(F.col("s_nombre"))).alias("nombre"),
        F.coalesce("f_apellido", F.when(is_new, F.lit(DEFAULT_SURNAME)).otherwise(F.col("s_apellido")))
        .alias("apellido"),
        F.when(is_new, F.coalesce("first_sexo", F.lit(DEFAULT_SEX))).otherwise(F.col("s_sexo")).alias("sexo"),
        F.coalesce("f_sector", "s_sector").alias("sector_id"),
        F.when(is_new, F.lit(True)).otherwise(F.col("s_activo")).alias("activo"),
        is_new.alias("es_nuevo"))


# ---------------------------------------------------------------- visit headers


VISIT_CODE_PREFIX = "R-"
VISIT_CODE_HEX_DIGITS = 12


def generated_code(fecha: Column, visit_id: Column) -> Column:
    """``R-<year>-<visit id as 12 hex digits>``: unique because visit ids are."""
    return F.concat(F.lit(VISIT_CODE_PREFIX), F.year(fecha).cast("string"), F.lit("-"),
                    F.lpad(F.hex(visit_id), VISIT_CODE_HEX_DIGITS, "0"))


def _join_codes(docs: DataFrame, by_code: DataFrame) -> DataFrame:
    """Left join on ``doc_codigo``; the many documents without a code are
    spread by position instead of meeting in one partition."""
    spread = F.coalesce("doc_codigo", F.concat(F.lit("\0"), F.col("pos").cast("string")))
    return docs.withColumn("_clave", spread).join(by_code.withColumnRenamed("doc_codigo", "_clave"), "_clave", "left") \
        .drop("_clave")


def first_claims(docs: DataFrame, stored_codes: DataFrame, docs_bound: int | None = None) -> DataFrame:
    """Per document, whether its trimmed code is already taken.

    A code is taken when it is stored, or when an earlier document (by
    ``pos``) carries it. Decided by one aggregate per code, not a window, so
    a code repeated many times costs one group. Stored codes are probed only
    for the batch's own codes (a size-checked broadcast semi-join), so the
    visit table is filtered in place instead of shuffled whole.
    """
    coded = docs.filter(F.col("doc_codigo").isNotNull())
    firsts = coded.groupBy("doc_codigo").agg(F.min("pos").alias("first_pos"))
    wanted = bounded_broadcast(coded.select("doc_codigo").distinct(), bound=docs_bound)
    taken = stored_codes.select(F.col("codigo").alias("doc_codigo")).join(wanted, "doc_codigo", "left_semi") \
        .distinct().withColumn("stored", F.lit(True))
    return _join_codes(_join_codes(docs, firsts), taken).withColumn(
        "codigo_repetido", F.col("doc_codigo").isNotNull()
        & (F.coalesce("stored", F.lit(False)) | (F.col("pos") != F.col("first_pos"))))


def append_visit_headers(docs: DataFrame, registros: DataFrame) -> DataFrame:
    """Visit headers in arrival order, rejecting repeated codes.

    Missing codes are generated from the id the visit gets; a missing or
    unreadable time becomes the arrival time.
    """
    prepared = positions(with_document_fields(docs), DOCUMENT_ORDER)
    checked = first_claims(prepared, registros)
    base = next_id(registros)
    out = checked.crossJoin(base).withColumn("registro_id", F.col("base") + F.col("pos"))
    accepted = ~F.col("codigo_repetido")
    return out.select(
        "lote", "seq", accepted.alias("aceptado"),
        F.when(accepted, F.coalesce("doc_codigo", generated_code(F.col("fecha_visita"), F.col("registro_id"))))
        .alias("codigo"),
        "fecha_visita")


# ---------------------------------------------------------------- disabilities


def disability_sets(docs: DataFrame, patient_col: str = "paciente_id", extra: list[str] = ()) -> DataFrame:
    """Disability rows a document asks for: first entry per type, certificate fields.

    ``docs`` carries ``patient_col`` and ``paciente.discapacidades``.
    """
    entries = docs.select(patient_col, *extra, F.posexplode("paciente.discapacidades").alias("i", "d")) \
        .filter(F.col("d.discapacidad_id").isNotNull())
    return entries.groupBy(patient_col, *extra, F.col("d.discapacidad_id").alias("discapacidad_id")).agg(
        F.min_by(F.struct(F.col("i"), F.coalesce(F.col("d.posee_certificado_conapdis"), F.lit(False))
                          .alias("posee_certificado_conapdis"),
                          F.nullif(F.col("d.numero_certificado"), F.lit("")).alias("numero_certificado"),
                          F.nullif(F.col("d.observaciones"), F.lit("")).alias("observaciones")),
                 F.col("i")).alias("e")).select(
        patient_col, *extra, "discapacidad_id", F.col("e.i").alias("i"), "e.posee_certificado_conapdis",
        "e.numero_certificado", "e.observaciones")


def replace_disabilities(db: HealthData, docs: DataFrame) -> DataFrame:
    """Next disability table: each patient's set replaced by their last document's list.

    Documents name patients by ``paciente.cedula`` digits (lowest stored id).
    An empty list clears the set; a list with a certified entry lacking a
    number leaves the stored set untouched. New rows get ids after the
    largest stored one.
    """
    rows = docs.filter(F.col("paciente.discapacidades").isNotNull()).select(
        "lote", "seq", "recibido_en", digits_only(F.col("paciente.cedula")).alias("ref"), "paciente",
        blank_certificate().alias("invalida"))
    rows = rows.join(stored_ids(db.pacientes), "ref")
    # The whole winning list travels with the aggregate: joining back on batch
    # and sequence number could merge two documents that share them.
    winners = rows.groupBy("paciente_id").agg(F.max_by(F.struct("paciente", "invalida"), F.struct(
        *DOCUMENT_ORDER, F.xxhash64("paciente"))).alias("w")).select("paciente_id", "w.*").filter(~F.col("invalida"))
    sets = disability_sets(winners)
    base = next_id(db.paciente_discapacidades)
    fresh = positions(sets, ["paciente_id", "discapacidad_id"], "npos").crossJoin(base).select(
        "*", (F.col("base") + F.col("npos")).alias("id"), F.lit(None).cast("timestamp_ntz").alias("created_at"))
    return apply_disability_sets(db.paciente_discapacidades, winners.select("paciente_id"), fresh)


def apply_disability_sets(stored: DataFrame, replaced: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored rows of patients not in ``replaced``, plus ``new_rows`` (which carry their ids)."""
    kept = stored.join(replaced.distinct(), "paciente_id", "left_anti")
    cols = ["id", "paciente_id", "discapacidad_id", "posee_certificado_conapdis", "numero_certificado",
            "observaciones", "created_at"]
    return kept.select(*cols).unionByName(new_rows.select(*cols))


# ---------------------------------------------------------------- the sync job


@dataclass
class IngestResult:
    """Everything one sync run produces.

    ``status`` has one row per input document; the table frames are the next
    versions (``pacientes``, ``paciente_discapacidades``) or the rows to append
    (``registros``, ``tratamientos``, ``medicamentos``). The change frames
    carry only what this run wrote: inserted or updated patient rows, the
    patients whose disability set was replaced, and their new rows.
    """

    status: DataFrame
    pacientes: DataFrame
    registros: DataFrame
    tratamientos: DataFrame
    medicamentos: DataFrame
    paciente_discapacidades: DataFrame
    audit: DataFrame
    batches: DataFrame
    patient_changes: DataFrame
    disability_replaced: DataFrame
    disability_rows: DataFrame


def prepare_documents(docs: DataFrame) -> DataFrame:
    """Documents with derived fields and their global arrival position ``pos``.

    The result is what :func:`ingest_visits` consumes; write it out and read it
    back before ingesting so every table derives from one fixed set of
    positions. Documents that share batch and sequence number are ordered by
    their content, so batch and stream runs number them alike.
    """
    content = F.xxhash64(*docs.columns)
    return positions(with_document_fields(docs), [*DOCUMENT_ORDER, content])


def _minor_groups(docs: DataFrame, patients: DataFrame, docs_bound: int | None = None) -> DataFrame:
    """Resolution of documents without national ID by name and birth month.

    Returns per document: ``match_id``/``match_g`` of the stored candidate
    (lowest id), and the group columns used to create a new patient.
    """
    kn = _name_key(F.col("paciente.nombre"))
    ka = _name_key(F.col("paciente.apellido"))
    rows = docs.select("*", kn.alias("kn"), ka.alias("ka"), F.trunc("nacimiento", "month").alias("km"),
                       F.when(kn.isNull() | ka.isNull(), F.col("pos")).alias("solo"))
    wanted = bounded_broadcast(rows.select("kn", "ka", "km").filter(
        F.col("kn").isNotNull() & F.col("ka").isNotNull()).distinct(), bound=docs_bound)
    stored = patients.filter(F.col("cedula").isNull() | (F.col("cedula") == NO_ID)).select(
        "id", "cedula_representante", _name_key(F.col("nombre")).alias("kn"),
        _name_key(F.col("apellido")).alias("ka"), F.trunc(F.col("fecha_nacimiento"), "month").alias("km")) \
        .join(wanted, ["kn", "ka", "km"], "left_semi")
    candidates = stored.groupBy("kn", "ka", "km").agg(
        F.min_by(F.struct(F.col("id").alias("match_id"),
                          digits_only(F.col("cedula_representante")).alias("match_g")), F.col("id")).alias("c"))
    return rows.join(candidates, ["kn", "ka", "km"], "left").select(
        "*", F.col("c.match_id").alias("match_id"), F.col("c.match_g").alias("match_g")).drop("c")


def ingest_visits(db: HealthData, docs: DataFrame, now=None) -> IngestResult:
    """Apply prepared visit documents (see :func:`prepare_documents`) to the registry.

    Rejections, in this order: a certified disability without number; a code
    already stored or carried by an earlier document; for a document without
    national ID, a guardian different from the one of the child it matches
    (or of the first document that created that child). Accepted documents
    resolve or create their patient, then write the visit, its diagnosis
    lines, prescriptions and, when sent, the patient's disability set.
    """
    # The batch's size bounds every key set derived from it (one footer read).
    n_docs = docs.count()
    lookup = F.broadcast(sector_lookup(db.catalog("sectores"), "exacto"))
    d = docs.withColumn("g", digits_only(F.col("guardian")))
    d = d.join(lookup, d["paciente.sector"] == lookup["clave"], "left").drop("clave") \
        .withColumnRenamed("sector_id", "sector_in")
    coded = d.filter(F.col("doc_codigo").isNotNull())
    wanted = bounded_broadcast(coded.select("doc_codigo").distinct(), bound=n_docs)
    stored_codes = db.registros.select(F.col("codigo").alias("doc_codigo")).join(wanted, "doc_codigo", "left_semi") \
        .distinct().withColumn("guardado", F.lit(True))
    d = _join_codes(d, stored_codes).withColumn("guardado", F.coalesce("guardado", F.lit(False)))

    # Patient matches do not depend on which documents are accepted: found once.
    minors = _minor_groups(d.filter(F.col("doc_cedula").isNull()), db.pacientes, n_docs)
    refs = d.filter(F.col("doc_cedula").isNotNull()).select(F.col("doc_cedula").alias("ref"))
    adults = d.filter(F.col("doc_cedula").isNotNull()).join(
        stored_ids(db.pacientes, refs=refs, refs_bound=n_docs).withColumnRenamed("ref", "doc_cedula")
        .withColumnRenamed("paciente_id", "match_id"), "doc_cedula", "left") \
        .withColumn("match_g", F.lit(None).cast("string"))
    for c in ["kn", "ka", "km", "solo"]:
        adults = adults.withColumn(c, F.lit(None).cast(minors.schema[c].dataType))
    matched = adults.withColumn("menor", F.lit(False)).unionByName(minors.withColumn("menor", F.lit(True))) \
        .checkpoint()
    base = next_id(db.pacientes).select(F.col("base").alias("p_base"))

    def decide(claimers: DataFrame) -> DataFrame:
        """Outcome of every document given the documents allowed to claim codes."""
        first = claimers.filter(F.col("doc_codigo").isNotNull()).groupBy("doc_codigo").agg(
            F.min("pos").alias("first_pos"))
        m = _join_codes(matched, first).withColumn(
            "codigo_repetido", F.col("doc_codigo").isNotNull()
            & (F.col("guardado") | F.coalesce(F.col("first_pos") < F.col("pos"), F.lit(False)))) \
            .withColumn("pre_ok", ~F.col("cert_invalido") & ~F.col("codigo_repetido"))
        # Children without national ID: stored match, or the group's first accepted document creates them.
        group = ["kn", "ka", "km", "solo"]
        kids = m.filter("menor")
        creators = kids.filter(F.col("pre_ok") & F.col("match_id").isNull()).groupBy(*group).agg(
            F.min_by(F.struct(F.col("pos").alias("creator_pos"), F.col("g").alias("creator_g")),
                     F.col("pos")).alias("cr"))
        kids = kids.join(creators, [kids[k].eqNullSafe(creators[k]) for k in group], "left") \
            .select(kids["*"], F.col("cr.creator_pos"), F.col("cr.creator_g"))
        ref_g = F.when(F.col("match_id").isNotNull(), F.col("match_g")).otherwise(F.col("creator_g"))
        conflict = (F.col("match_id").isNotNull() | (F.col("creator_pos") != F.col("pos"))) & \
            ref_g.isNotNull() & F.col("g").isNotNull() & (ref_g != F.col("g"))
        kids = kids.withColumn("conflicto", F.coalesce(conflict, F.lit(False))).drop("creator_g")
        # Documents with national ID: lowest stored id with that ID, else the first accepted one creates it.
        grown = m.filter(~F.col("menor"))
        first_ok = grown.filter("pre_ok").groupBy("doc_cedula").agg(F.min("pos").alias("creator_pos"))
        grown = grown.join(first_ok, "doc_cedula", "left").withColumn("conflicto", F.lit(False))
        out = grown.unionByName(kids.select(*grown.columns))
        return out.crossJoin(base).withColumn(
            "pid", F.coalesce(F.col("match_id"), F.col("p_base") + F.col("creator_pos"))) \
            .withColumn("aceptado", F.col("pre_ok") & ~F.col("conflicto")).drop("p_base")

    # Codes claimed by documents later rejected for a guardian conflict are
    # released and the outcomes recomputed until none changes. An outcome
    # depends on earlier documents only, so each pass settles at least one
    # more document of a chain and the loop ends.
    resolved = decide(matched.filter(~F.col("cert_invalido")).select("doc_codigo", "pos")).checkpoint()
    released = resolved.filter(F.col("conflicto") & F.col("doc_codigo").isNotNull() & ~F.col("codigo_repetido"))
    unsettled = released.limit(1).count()
    while unsettled:
        again = decide(resolved.filter("aceptado").select("doc_codigo", "pos")).checkpoint()
        unsettled = again.join(resolved.select("pos", F.col("aceptado").alias("antes")), "pos") \
            .filter(F.col("aceptado") != F.col("antes")).limit(1).count()
        resolved = again
    acc = resolved.filter("aceptado")
    o = F.col("pos")

    # Patients: fold accepted documents per resolved patient.
    folded = acc.groupBy("pid").agg(
        F.max(F.col("doc_cedula").isNotNull()).alias("con_cedula"),
        F.max("match_id").alias("match_id"),
        F.max_by("doc_cedula", o).alias("cedula"),
        last_non_null(F.col("paciente.nombre"), o).alias("f_nombre"),
        last_non_null(F.col("paciente.apellido"), o).alias("f_apellido"),
        last_non_null(F.col("paciente.requiere_vigilancia_constante"), o).alias("f_vig"),
        F.max_by(F.coalesce(F.col("paciente.requiere_vigilancia_constante"), F.lit(False)), o).alias("last_vig"),
        last_non_null("sector_in", o).alias("f_sector"),
        last_non_null("g", o).alias("f_guardian"),
        F.min_by(F.struct(F.col("paciente.nombre").alias("nombre"), F.col("paciente.apellido").alias("apellido"),
                          F.col("paciente.sexo").alias("sexo"), F.col("paciente.telefono").alias("telefono"),
                          F.col("paciente.direccion").alias("direccion"), F.col("nacimiento"),
                          F.col("sector_in"), F.col("g"), F.col("recibido_en"),
                          F.col("paciente.requiere_vigilancia_constante").alias("vig")), o).alias("first"),
        F.max("recibido_en").alias("last_seen"))
    stored = db.pacientes
    now_col = F.col("last_seen") if now is None else F.lit(now).cast("timestamp_ntz")
    upd = folded.filter(F.col("match_id").isNotNull()).withColumnRenamed("cedula", "doc_ced") \
        .join(stored, F.col("match_id") == stored["id"])
    by_id = F.col("con_cedula")
    updated = upd.select(
        "id", "cedula",
        F.when(by_id, F.coalesce("f_nombre", "nombre")).otherwise(F.col("nombre")).alias("nombre"),
        F.when(by_id, F.coalesce("f_apellido", "apellido")).otherwise(F.col("apellido")).alias("apellido"),
        "fecha_nacimiento", "sexo", "telefono", "direccion",
        F.when(by_id, F.coalesce("f_sector", "sector_id")).otherwise(F.col("sector_id")).alias("sector_id"),
        F.when(by_id, F.coalesce("f_guardian", "cedula_representante")).otherwise(F.col("cedula_representante"))
        .alias("cedula_representante"),
        "activo", "created_at", now_col.alias("updated_at"),
        F.when(by_id, F.coalesce("f_vig", "requiere_vigilancia_constante")).otherwise(F.col("last_vig"))
        .alias("requiere_vigilancia_constante"))
    created = folded.filter(F.col("match_id").isNull())
    new = created.select(
        F.col("pid").alias("id"), F.when(by_id, F.col("cedula")).alias("cedula"),
        F.when(by_id, F.coalesce("f_nombre", F.lit(DEFAULT_NAME)))
        .otherwise(F.coalesce(F.col("first.nombre"), F.lit(DEFAULT_NAME))).alias("nombre"),
        F.when(by_id, F.coalesce("f_apellido", F.lit(DEFAULT_SURNAME)))
        .otherwise(F.coalesce(F.col("first.apellido"), F.lit(DEFAULT_SURNAME))).alias("apellido"),
        F.col("first.nacimiento").alias("fecha_nacimiento"),
        F.coalesce(F.col("first.sexo"), F.lit(DEFAULT_SEX)).alias("sexo"),
        F.col("first.telefono").alias("telefono"), F.col("first.direccion").alias("direccion"),
        F.when(by_id, F.col("f_sector")).otherwise(F.col("first.sector_in")).alias("sector_id"),
        F.when(by_id, F.col("f_guardian")).otherwise(F.col("first.g")).alias("cedula_representante"),
        F.lit(True).alias("activo"), F.col("first.recibido_en").alias("created_at"),
        F.when(F.col("last_seen") > F.col("first.recibido_en"), now_col).alias("updated_at"),
        F.when(by_id, F.coalesce("f_vig", F.lit(False))).otherwise(F.col("last_vig"))
        .alias("requiere_vigilancia_constante"))
    pacientes = replace_rows(stored, updated, new)
    touched = folded.select(F.col("pid").alias("id"), F.col("last_seen").alias("fecha"))
    audit = audit_changes(stored, pacientes, touched, now)

    # Visits, diagnosis lines and prescriptions of accepted documents.
    r_base = next_id(db.registros).select(F.col("base").alias("r_base"))
    visits = acc.crossJoin(r_base).withColumn("registro_id", F.col("r_base") + F.col("pos"))
    registros = visits.select(
        F.col("registro_id").alias("id"),
        F.coalesce("doc_codigo", generated_code(F.col("fecha_visita"), F.col("registro_id"))).alias("codigo"),
        F.col("pid").alias("paciente_id"), "usuario_id", F.col("fecha_visita").alias("fecha"),
        F.nullif(F.col("observaciones"), F.lit("")).alias("observaciones"),
        F.col("recibido_en").alias("created_at"))
    lines_of = F.coalesce("tratamientos", F.array())
    widths = acc.agg(
        F.greatest(F.max(F.size(lines_of)), F.lit(1)).alias("w_lines"),
        F.greatest(F.max(F.aggregate(lines_of, F.lit(0), lambda a, t: F.greatest(
            a, F.size(F.coalesce(t["medicamentos"], F.array()))))), F.lit(1)).alias("w_meds"))
    bases = next_id(db.tratamientos).select(F.col("base").alias("t_base")).crossJoin(
        next_id(db.medicamentos).select(F.col("base").alias("m_base"))).crossJoin(widths)
    keyed_docs = visits.select(F.col("pos").alias("dpos"), "registro_id", "recibido_en", "tratamientos")
    line_key = F.col("dpos") * F.col("w_lines") + F.col("pos")
    tratamientos = explode_diagnoses(keyed_docs, db.catalog("patologias_cie10"),
                                     ["dpos", "registro_id", "recibido_en"]).crossJoin(F.broadcast(bases)).select(
        (F.col("t_base") + line_key).alias("id"), "registro_id", "patologia_id", "descripcion",
        F.col("recibido_en").alias("created_at"))
    medicamentos = explode_medications(keyed_docs, ["dpos", "registro_id", "recibido_en"]) \
        .crossJoin(F.broadcast(bases)).select(
        (F.col("m_base") + line_key * F.col("w_meds") + F.col("mpos")).alias("id"),
        (F.col("t_base") + line_key).alias("tratamiento_id"), "nombre", "presentacion", "dosis", "via",
        "disponibilidad", "es_oficial", F.col("recibido_en").alias("created_at"))

    # Disability sets: the last accepted document per patient that sent a list.
    sent = acc.filter(F.col("paciente.discapacidades").isNotNull())
    last_list = sent.groupBy("pid").agg(F.max("pos").alias("pos"))
    winners = sent.join(last_list, ["pid", "pos"]).withColumnRenamed("pid", "paciente_id")
    d_width = sent.agg(F.greatest(F.max(F.size("paciente.discapacidades")), F.lit(1)).alias("w_dis"))
    d_base = next_id(db.paciente_discapacidades).select(F.col("base").alias("d_base")).crossJoin(d_width)
    fresh = disability_sets(winners, "paciente_id", ["pos", "recibido_en"]).crossJoin(F.broadcast(d_base)).select(
        "*", (F.col("d_base") + F.col("pos") * F.col("w_dis") + F.col("i")).alias("id"),
        F.col("recibido_en").alias("created_at"))
    replaced = winners.select("paciente_id").distinct()
    discapacidades = apply_disability_sets(db.paciente_discapacidades, replaced, fresh)

    motivo = (F.when(F.col("cert_invalido"), "certificado_sin_numero")
              .when(F.col("codigo_repetido"), "codigo_repetido")
              .when(F.col("conflicto"), "representante_distinto"))
    status = resolved.crossJoin(r_base).select(
        "lote", "seq", "aceptado", motivo.alias("motivo"),
        F.when(F.col("aceptado") | F.col("match_id").isNotNull(), F.col("pid")).alias("paciente_id"),
        F.when(F.col("aceptado"), F.col("r_base") + F.col("pos")).alias("registro_id"))
    batches = resolved.groupBy("lote").agg(
        F.count(F.lit(1)).alias("recibidos"), F.count_if("aceptado").alias("aceptados"),
        F.count_if(~F.col("aceptado")).alias("rechazados"))
    changes = updated.select(*PATIENT_COLUMNS).unionByName(new.select(*PATIENT_COLUMNS))
    cols = ["id", "paciente_id", "discapacidad_id", "posee_certificado_conapdis", "numero_certificado",
            "observaciones", "created_at"]
    return IngestResult(status, pacientes, registros, tratamientos, medicamentos, discapacidades, audit, batches,
                        changes, replaced, fresh.select(*cols))
