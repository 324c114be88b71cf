"""Successive versions of each patient, from the registry's writes.

The patient records that arrive in one batch at one time are one write. Applying
the writes one after another would need as many jobs; here each patient's records
are folded per write, and the state after every write follows from the last value
sent so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.functions.text import digits_only
from sanitas.operators.ingest import PATIENT_COLUMNS, incoming_patients, last_non_null, patient_image, stored_ids
from sanitas.operators.keys import next_id, positions, rank_within, running_last
from sanitas.sources.documents import DOCUMENT_ORDER
from sanitas.sources.tables import HealthData

# Columns that keep their value until another one is sent, and how incoming records name them.
KEPT = {"fecha_nacimiento": "nacimiento", "sexo": "sexo", "telefono": "telefono", "direccion": "direccion", "sector_id": "sector_in",
        "cedula_representante": "guardian"}


def _states(db: HealthData, docs: DataFrame) -> DataFrame:
    """The patient row after each write that touches it, with ``ref``, ``version``, ``lote`` and ``es_nuevo``."""
    rows = incoming_patients(docs, digits_only(F.col("paciente.cedula")), db.catalog("sectores"), F.col("recibido_en").cast("date"),
                             "registro").filter("cedula IS NOT NULL AND nombre <> '' AND apellido <> ''")
    order = F.struct(*DOCUMENT_ORDER)
    writes = rows.groupBy(F.col("cedula").alias("ref"), "recibido_en", "lote").agg(
        F.max_by("nombre", order).alias("nombre"), F.max_by("apellido", order).alias("apellido"),
        *[last_non_null(sent, order).alias(name) for name, sent in KEPT.items()])
    states = running_last(rank_within(writes, ["ref"], [F.col("recibido_en"), F.col("lote")], "version").checkpoint(),
                          "ref", "version", list(KEPT))
    firsts = states.filter("version = 1").select("ref", F.col("recibido_en").alias("alta"))
    owners = firsts.join(stored_ids(db.pacientes, refs=firsts), "ref", "left")
    added = positions(owners.filter("paciente_id IS NULL").select("ref"), ["ref"], "npos").crossJoin(next_id(db.pacientes)).select(
        "ref", (F.col("base") + F.col("npos")).alias("nuevo_id"))
    stored = db.pacientes.select(F.col("id").alias("paciente_id"), *[F.col(c).alias(f"s_{c}") for c in PATIENT_COLUMNS if c != "id"])
    owners = owners.join(added, "ref", "left").join(stored, "paciente_id", "left").withColumn("es_nuevo", F.col("paciente_id").isNull())
    found = states.join(owners, "ref")
    return found.select(
        "ref", "version", "lote", "recibido_en", "es_nuevo", F.coalesce("paciente_id", "nuevo_id").alias("id"),
        F.coalesce("s_cedula", "ref").alias("cedula"), "nombre", "apellido",
        F.coalesce("fecha_nacimiento", "s_fecha_nacimiento", F.col("alta").cast("date")).alias("fecha_nacimiento"),
        *[F.coalesce(c, f"s_{c}").alias(c) for c in KEPT if c != "fecha_nacimiento"], F.lit(True).alias("activo"),
        F.when(F.col("es_nuevo"), F.col("alta")).otherwise(F.col("s_created_at")).alias("created_at"),
        F.when(~F.col("es_nuevo") | (F.col("version") > 1), F.col("recibido_en")).alias("updated_at"),
        F.coalesce("s_requiere_vigilancia_constante", F.lit(False)).alias("requiere_vigilancia_constante"))


def patient_changes(db: HealthData, docs: DataFrame) -> DataFrame:
    """Audit rows of every write to a patient with national ID, with the images before and after it.

    Writes are applied in order of arrival to what the earlier ones left, each
    by the rules of the registry upsert. ``fecha`` and ``lote`` name the write.
    """
    states = _states(db, docs).withColumn("imagen", patient_image()).checkpoint()
    stored = db.pacientes.select("id", F.col("cedula").alias("cedula_anterior"), patient_image().alias("imagen_inicial"))
    before = states.select("ref", (F.col("version") + 1).alias("version"), F.col("imagen").alias("imagen_anterior"))
    changes = states.join(before, ["ref", "version"], "left").join(stored, "id", "left")
    inserted = F.col("es_nuevo") & (F.col("version") == 1)
    return changes.select(
        F.col("id").alias("paciente_id"), F.coalesce("cedula_anterior", "cedula").alias("cedula_afectada"),
        F.when(inserted, "INSERT").otherwise("UPDATE").alias("operacion"),
        F.coalesce("imagen_anterior", "imagen_inicial").alias("datos_anteriores"), F.col("imagen").alias("datos_nuevos"),
        F.col("recibido_en").alias("fecha"), "lote")


def patient_versions(changes: DataFrame) -> DataFrame:
    """Each patient's versions with their validity, read from audit rows.

    One row per national ID and write: ``version`` counts from 1, ``desde`` is
    the time of the write and ``hasta`` that of the next one, NULL for the last.
    """
    image = F.from_json("datos_nuevos", "cedula string, nombre string, apellido string, sector_id bigint")
    rows = changes.select("operacion", "fecha", "lote", image.alias("i")).select(
        digits_only(F.col("i.cedula")).alias("cedula"), "operacion", "i.nombre", "i.apellido", "i.sector_id", "fecha", "lote")
    ranked = rank_within(rows, ["cedula"], [F.col("fecha"), F.col("lote")], "version")
    following = ranked.select("cedula", (F.col("version") - 1).alias("version"), F.col("fecha").alias("hasta"))
    return ranked.join(following, ["cedula", "version"], "left").select(
        "cedula", "version", "operacion", "nombre", "apellido", "sector_id", F.col("fecha").alias("desde"), "hasta")
