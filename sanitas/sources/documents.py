"""Incoming visit documents: typed reads, derived fields and quarantine.

Field devices send visits offline in batches (``lote``); each document holds
the patient, the visit header and a nested list of diagnoses with their
prescriptions. Documents are read with the fixed schema
:data:`~sanitas.sources.schemas.VISIT_DOCUMENT`, never inferred, and every
later operator works on the derived columns added by :func:`with_document_fields`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sanitas.functions.dates import as_date, parse_dmy_date, parse_iso_date, parse_visit_time
from sanitas.functions.json_values import parse
from sanitas.functions.text import digits_only, trimmed
from sanitas.sources.schemas import VISIT_DOCUMENT
from sanitas.sources.tables import table_path

# Processing order of documents: arrival, then batch, then position in batch.
DOCUMENT_ORDER = ["recibido_en", "lote", "seq"]


def read_documents(spark: SparkSession, root: str, name: str = "visitas_entrantes") -> DataFrame:
    """Stored documents (one Parquet file per table) with the declared schema."""
    return spark.read.schema(VISIT_DOCUMENT).parquet(table_path(root, name))


# Fields a device sends per visit; batch, position, arrival and sender belong to the submission.
SENT_FIELDS = [f for f in VISIT_DOCUMENT.fields if f.name not in ("lote", "seq", "recibido_en", "usuario_id")]


def parse_submissions(texts: DataFrame, column: str = "texto") -> DataFrame:
    """Read JSON submissions, each a bare visit document or a batch of them.

    A batch has the field ``registros_offline``. Adds ``forma`` (``lote``,
    ``suelto``, or NULL when the text is no JSON or no visit), ``documentos``
    (an array, empty when rejected) and ``motivo``, the reason of a rejection.
    """
    text = F.col(column)
    parsed = parse(text)
    keys = F.coalesce(F.map_keys(F.try_variant_get(parsed, "$", "map<string,variant>")),
                      F.array().cast("array<string>"))
    batch = F.array_contains(keys, "registros_offline")
    bare = ~batch & F.arrays_overlap(keys, F.array(*[F.lit(f.name) for f in SENT_FIELDS]))
    listed = F.size(F.try_variant_get(parsed, "$.registros_offline", "array<variant>"))
    reason = (F.when(parsed.isNull(), "json_invalido").when(~batch & ~bare, "sin_registros")
              .when(batch & listed.isNull(), "registros_no_es_lista").when(batch & (listed <= 0), "lote_vacio"))
    visit = T.StructType(SENT_FIELDS)
    many = F.from_json(text, T.StructType([T.StructField("registros_offline", T.ArrayType(visit))]))
    read = F.when(batch, many["registros_offline"]).otherwise(F.array(F.from_json(text, visit)))
    return texts.withColumns({
        "forma": F.when(batch, "lote").when(bare, "suelto"), "motivo": reason,
        "documentos": F.when(reason.isNull(), read).otherwise(F.array().cast(T.ArrayType(visit)))})


def read_document_json(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Raw JSON submissions, one per line: ``(documents, quarantine)``.

    ``lote``, ``recibido_en`` and ``usuario_id`` are read from the submission,
    ``seq`` is the position in its batch. Rejected lines go to the quarantine
    frame with their text and a reason.
    """
    head = T.StructType([T.StructField("lote", T.StringType()), T.StructField("recibido_en", T.TimestampNTZType()),
                         T.StructField("usuario_id", T.LongType())])
    read = parse_submissions(spark.read.text(path).withColumnRenamed("value", "texto")) \
        .withColumn("cabeza", F.from_json("texto", head))
    bad = read.filter(F.col("motivo").isNotNull()).select("cabeza.lote", "motivo", "texto")
    docs = read.select("cabeza.*", F.posexplode("documentos").alias("seq", "d")).select(
        "lote", F.col("seq").cast("bigint").alias("seq"), "recibido_en", "usuario_id", "d.*")
    return docs.select(*VISIT_DOCUMENT.fieldNames()), bad


def national_id() -> Column:
    """Digits of ``paciente.cedula``, else of ``paciente_cedula``; NULL when none."""
    return F.coalesce(digits_only(F.col("paciente.cedula")), digits_only(F.col("paciente_cedula")))


def guardian_id() -> Column:
    """The document's guardian: ``paciente.cedula_representante``, else the flat field."""
    return F.coalesce(trimmed(F.col("paciente.cedula_representante")), trimmed(F.col("cedula_representante")))


def birth_date_and_origin(as_of, mode: str = "visita") -> tuple[Column, Column]:
    """Birth date and the rule that produced it.

    Visit path (``mode="visita"``): ISO ``fecha_nacimiento``, else
    ``D/M/YYYY`` ``fechaNacimiento``, else 1 January of (as-of year - age) for
    a positive age, else the as-of date. Registry path (``"registro"``): the
    ISO date, else 1 January of (as-of year - age) for any age including 0,
    else NULL.
    """
    iso = parse_iso_date(F.col("paciente.fecha_nacimiento"))
    edad = F.col("paciente.edad")
    a = as_date(as_of) if not isinstance(as_of, Column) else as_of
    if mode == "registro":
        from_age = F.when(edad >= 0, F.make_date(F.year(a) - edad, F.lit(1), F.lit(1)))
        birth = F.coalesce(iso, from_age)
        origin = F.when(iso.isNotNull(), "iso").when(from_age.isNotNull(), "edad")
        return birth, origin
    dmy = parse_dmy_date(F.col("paciente.fechaNacimiento"))
    from_age = F.when(edad > 0, F.make_date(F.year(a) - edad, F.lit(1), F.lit(1)))
    birth = F.coalesce(iso, dmy, from_age, a)
    origin = (F.when(iso.isNotNull(), "iso").when(dmy.isNotNull(), "dmy")
              .when(from_age.isNotNull(), "edad").otherwise("hoy"))
    return birth, origin


def blank_certificate() -> Column:
    """True when a disability entry is certified without a usable number."""
    return F.exists(F.coalesce(F.col("paciente.discapacidades"), F.array()),
                    lambda d: F.coalesce(d["posee_certificado_conapdis"], F.lit(False))
                    & F.coalesce(trimmed(d["numero_certificado"]).isNull(), F.lit(True)))


def with_document_fields(docs: DataFrame, as_of=None) -> DataFrame:
    """Add the fields every ingest step uses.

    ``doc_cedula`` national ID digits; ``doc_codigo`` trimmed code or NULL;
    ``fecha_visita`` parsed visit time (arrival time when missing or
    unreadable); ``guardian``; ``nacimiento``/``origen_nacimiento`` (as of
    ``as_of`` or, by default, the arrival day); ``cert_invalido``.
    """
    ref = F.col("recibido_en").cast("date") if as_of is None else as_date(as_of)
    birth, origin = birth_date_and_origin(ref)
    return docs.select(
        "*",
        national_id().alias("doc_cedula"),
        trimmed(F.col("codigo")).alias("doc_codigo"),
        F.coalesce(parse_visit_time(F.col("fecha")), F.col("recibido_en")).alias("fecha_visita"),
        guardian_id().alias("guardian"),
        birth.alias("nacimiento"), origin.alias("origen_nacimiento"),
        blank_certificate().alias("cert_invalido"))


def flatten_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One flat row per document, and the quarantine of unreadable ones.

    ``legible`` is false when ``fecha`` is present but unparseable, or when the
    document names no patient at all (no ``paciente`` and an empty
    ``paciente_cedula``). Repeated rows stay repeated.
    """
    parsed = parse_visit_time(F.col("fecha"))
    bad_date = F.col("fecha").isNotNull() & parsed.isNull()
    no_patient = F.col("paciente").isNull() & trimmed(F.col("paciente_cedula")).isNull()
    reason = F.when(bad_date, "fecha_ilegible").when(no_patient, "sin_paciente")
    lines = F.coalesce(F.col("tratamientos"), F.array())
    flat = docs.select(
        "lote", "seq", "recibido_en",
        trimmed(F.col("codigo")).alias("codigo"),
        national_id().alias("cedula"),
        parsed.alias("fecha_visita"),
        F.size(lines).cast("int").alias("n_diagnosticos"),
        F.aggregate(lines, F.lit(0), lambda acc, t: acc + F.size(F.coalesce(t["medicamentos"], F.array())))
        .cast("int").alias("n_medicamentos"),
        reason.alias("motivo"))
    quarantine = flat.filter(F.col("motivo").isNotNull())
    return flat.select("*", F.col("motivo").isNull().alias("legible")).drop("motivo"), quarantine
