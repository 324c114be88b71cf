"""One registry intake for people with and without a national ID.

Registrations take effect in order, and each sees what earlier ones wrote: one
without ID may match a person whom an ID brought in, renamed or reactivated
before. The outcome is computed without going through them one by one, because
the parts depend on each other in one direction only:

1. Who a record with ID belongs to follows from its ID alone, and so does the
   span of time in which each such person has a given name and birth date.
2. A record without ID matches whoever has its name and birth date at that
   moment; such records never change a name. The first one that matches nobody
   creates a person whom all later ones can match.
3. A person's guardian comes from the last record with ID that names one, else
   from the registry, else from the first record without ID that does. This
   decides which records are turned down, and those write nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.functions.text import clean_person_name, digits_only
from sanitas.operators.ingest import (PATIENT_COLUMNS, apply_disability_sets, audit_changes, broken_rules, disability_sets,
                                      last_non_null, replace_rows, sector_lookup, stored_ids)
from sanitas.operators.keys import next_id, positions, rank_within
from sanitas.sources.documents import DOCUMENT_ORDER, birth_date_and_origin, blank_certificate
from sanitas.sources.tables import HealthData, bounded_broadcast

NAME_AND_BIRTH = ["nombre", "apellido", "fecha_nacimiento"]
# What a record without ID adds to the person it matches, besides the guardian.
CONTACT = ["sexo", "telefono", "sector_id", "direccion"]


@dataclass
class IntakeResult:
    """The outcome of each registration, the next tables, the change log and the records turned down."""

    outcome: DataFrame
    pacientes: DataFrame
    paciente_discapacidades: DataFrame
    audit: DataFrame
    rejected: DataFrame


def _registrations(db: HealthData, docs: DataFrame, now: str) -> DataFrame:
    """Patient records in order (``pos``) as they would be stored, and why a record is refused by itself."""
    born, _ = birth_date_and_origin(F.lit(now).cast("date"), "registro")
    rows = positions(docs.filter(F.col("paciente").isNotNull()).select(*DOCUMENT_ORDER, "paciente"),
                     [*DOCUMENT_ORDER, F.xxhash64("paciente")])
    p = {name: F.col(f"paciente.{name}") for name in ("cedula", "nombre", "apellido", "cedula_representante")}
    rows = rows.withColumns({
        "cedula": digits_only(p["cedula"]), "nombre": clean_person_name(p["nombre"]), "apellido": clean_person_name(p["apellido"]),
        "fecha_nacimiento": born, "representante": digits_only(p["cedula_representante"]), "clave_sector": F.col("paciente.sector"),
        **{c: F.nullif(F.col(f"paciente.{c}"), F.lit("")) for c in ("sexo", "telefono", "direccion")}})
    errors = F.concat(broken_rules(), F.array_compact(F.array(
        F.when(F.col("nombre").isNull() | F.col("apellido").isNull(), "sin_nombre"),
        F.when(blank_certificate(), "certificado_sin_numero"))))
    sectors = sector_lookup(db.catalog("sectores")).withColumnRenamed("clave", "clave_sector")
    return rows.withColumn("motivo", F.nullif(F.array_join(errors, ","), F.lit(""))) \
        .join(sectors, "clave_sector", "left").drop("clave_sector")


def _spans(rows: DataFrame, values: list[str]) -> DataFrame:
    """Spans in which the ``values`` of an ID stay the same: ``cedula, *values, desde, hasta`` (NULL: for good).

    Rows are compared with their neighbours by rank, so an ID with very many
    rows is spread over tasks.
    """
    order = [F.col("pos")]
    ranked = rank_within(rows.select("cedula", *values, "pos"), ["cedula"], order, "n")
    before = ranked.select("cedula", (F.col("n") + 1).alias("n"), F.struct(*values).alias("before"))
    starts = ranked.join(before, ["cedula", "n"], "left").filter(~F.struct(*values).eqNullSafe(F.col("before"))).drop("n", "before")
    starts = rank_within(starts, ["cedula"], order, "n")
    ends = starts.select("cedula", (F.col("n") - 1).cast("int").alias("n"), F.col("pos").alias("hasta"))
    return starts.join(ends, ["cedula", "n"], "left").select("cedula", *values, F.col("pos").alias("desde"), "hasta")


def _holders(db: HealthData, known: DataFrame, owners: DataFrame, wanted: DataFrame, base: int) -> DataFrame:
    """Who has each wanted name and birth date, and when: ``*NAME_AND_BIRTH, id, desde, hasta``."""
    first = owners.select("id", F.col("primera").alias("hasta"))
    stored = db.active_patients().select(*NAME_AND_BIRTH, "id").join(wanted, NAME_AND_BIRTH, "left_semi") \
        .join(first, "id", "left").select(*NAME_AND_BIRTH, "id", F.lit(-1).cast("bigint").alias("desde"), "hasta")
    renamed = _spans(known, NAME_AND_BIRTH).join(wanted, NAME_AND_BIRTH, "left_semi").join(owners, "cedula") \
        .select(*NAME_AND_BIRTH, "id", "desde", "hasta")
    spans = stored.unionByName(renamed)
    # Of people who keep the name for good from their first moment in the
    # registry, only the one with the lowest id is ever matched.
    for_good = F.col("hasta").isNull() & ((F.col("desde") < 0) | (F.col("id") == base + F.col("desde")))
    lowest = spans.filter(for_good).groupBy(*NAME_AND_BIRTH, (F.col("desde") < 0).alias("stored")).agg(
        F.min("id").alias("id"), F.min("desde").alias("desde")).select(*NAME_AND_BIRTH, "id", "desde",
                                                                      F.lit(None).cast("bigint").alias("hasta"))
    return lowest.unionByName(spans.filter(~for_good))


def _covers(desde: str, hasta: str):
    return (F.col(desde) < F.col("pos")) & (F.col(hasta).isNull() | (F.col("pos") < F.col(hasta)))


def _unidentified(db: HealthData, rows: DataFrame, known: DataFrame, owners: DataFrame, base: int) -> DataFrame:
    """The person each record without ID belongs to, and whether another guardian stands in the way."""
    wanted = bounded_broadcast(rows.select(*NAME_AND_BIRTH).distinct())
    holders = _holders(db, known, owners, wanted, base)
    matched = rows.select("pos", *NAME_AND_BIRTH, "representante").join(holders, NAME_AND_BIRTH, "left").groupBy(
        "pos", *NAME_AND_BIRTH, "representante").agg(F.min(F.when(_covers("desde", "hasta"), F.col("id"))).alias("match"))
    matched = matched.checkpoint()
    created = matched.filter("match IS NULL").groupBy(*NAME_AND_BIRTH).agg(F.min("pos").alias("creada"))
    placed = matched.join(created, NAME_AND_BIRTH, "left").select("pos", "representante", F.least(
        "match", F.when(F.col("pos") >= F.col("creada"), base + F.col("creada"))).alias("id"))
    named = _spans(known.filter("representante IS NOT NULL"), ["representante"]).join(owners, "cedula").select(
        F.col("id").alias("_id"), F.col("representante").alias("g_named"), "desde", "hasta")
    stored = db.pacientes.select("id", digits_only(F.col("cedula_representante")).alias("g_stored"))
    first = placed.filter("representante IS NOT NULL").groupBy("id").agg(F.min_by("representante", "pos").alias("g_first"))
    guarded = placed.join(stored, "id", "left").join(first, "id", "left").join(
        named, (F.col("id") == F.col("_id")) & _covers("desde", "hasta"), "left")
    other = F.col("representante") != F.coalesce("g_named", "g_stored", "g_first")
    return guarded.select("pos", "id", F.coalesce(other, F.lit(False)).alias("otro_representante"))


def register_patients(db: HealthData, docs: DataFrame, now: str = "2026-01-01 00:00:00") -> IntakeResult:
    """Register the patient of every document, in order of arrival.

    A record with a national ID updates the person with the lowest id who has
    it: names, birth date, and whatever else it carries; the person becomes
    active. One without ID adds its contact data to the active person with the
    lowest id and exactly its name, surname and birth date. Where nobody
    matches, a person is added. Names are stored cleaned. Records are refused,
    and write nothing, if they break a rule, have no name left, certify a
    disability without a number, or name another guardian than the person they
    match. A sent list of disabilities replaces the person's; the last one wins.
    """
    ts = F.lit(now).cast("timestamp_ntz")
    rows = _registrations(db, docs, now).checkpoint()
    valid = rows.filter("motivo IS NULL")
    known, unknown = valid.filter("cedula IS NOT NULL"), valid.filter("cedula IS NULL")
    base = next_id(db.pacientes).first()["base"]
    firsts = known.groupBy("cedula").agg(F.min("pos").alias("primera"))
    owners = firsts.join(stored_ids(db.pacientes, refs=firsts.withColumnRenamed("cedula", "ref")).withColumnRenamed("ref", "cedula"),
                         "cedula", "left").select("cedula", "primera", F.coalesce("paciente_id", base + F.col("primera")).alias("id"))
    owners = owners.checkpoint()
    placed = known.select("pos", "cedula").join(owners, "cedula").select("pos", "id", F.lit(False).alias("otro_representante")) \
        .unionByName(_unidentified(db, unknown, known, owners, base))
    settled = rows.join(placed, "pos", "left").withColumn(
        "motivo", F.coalesce("motivo", F.when(F.col("otro_representante"), "otro_representante"))).checkpoint()
    accepted = settled.filter("motivo IS NULL")
    outcome = settled.select(
        "lote", "seq", F.when(F.col("motivo").isNotNull(), "rechazado").when(F.col("id") == base + F.col("pos"), "nuevo")
        .otherwise("actualizado").alias("resultado"), F.when(F.col("motivo").isNull(), F.col("id")).alias("paciente_id"))

    # Names come from records with ID, or from the one that added the person.
    names = F.when(F.col("cedula").isNotNull() | (F.col("id") == base + F.col("pos")), F.col("pos"))
    folded = accepted.groupBy("id").agg(
        F.max("cedula").alias("n_cedula"), *[F.max_by(c, names).alias(f"n_{c}") for c in NAME_AND_BIRTH],
        *[last_non_null(c, F.col("pos")).alias(f"n_{c}") for c in (*CONTACT, "representante")])
    merged = folded.join(db.pacientes, "id", "left").withColumn("nuevo", F.col("id") >= base)
    written = merged.select(
        "nuevo", "id", F.coalesce("cedula", "n_cedula").alias("cedula"),
        *[F.coalesce(f"n_{c}", c).alias(c) for c in (*NAME_AND_BIRTH, *CONTACT)],
        F.coalesce("n_representante", "cedula_representante").alias("cedula_representante"), F.lit(True).alias("activo"),
        F.when(F.col("nuevo"), ts).otherwise(F.col("created_at")).alias("created_at"),
        F.when(~F.col("nuevo"), ts).alias("updated_at"),
        F.when(F.col("nuevo"), False).otherwise(F.col("requiere_vigilancia_constante")).alias("requiere_vigilancia_constante"))
    written = written.checkpoint()
    after = replace_rows(db.pacientes, written.filter("NOT nuevo"), written.filter("nuevo"))

    lists = accepted.filter("paciente.discapacidades IS NOT NULL").groupBy(F.col("id").alias("paciente_id")).agg(
        F.max_by("paciente", "pos").alias("paciente"))
    first_id = next_id(db.paciente_discapacidades).first()["base"]
    fresh = positions(disability_sets(lists), ["paciente_id", "discapacidad_id"], "npos").withColumns(
        {"id": F.col("npos") + first_id, "created_at": ts})
    return IntakeResult(
        outcome, after.select(*PATIENT_COLUMNS),
        apply_disability_sets(db.paciente_discapacidades, lists.select("paciente_id"), fresh),
        audit_changes(db.pacientes, after, written.select("id"), ts),
        settled.filter("motivo IS NOT NULL").select("lote", "seq", "motivo", "paciente"))
