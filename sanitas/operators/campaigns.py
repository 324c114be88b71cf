"""Health campaigns, staff notifications and the staff directory.

Campaign submissions are validated, given an optional sector by name, and
appended; every active staff member then gets one unread message per new
campaign. Inboxes keep each member's newest messages with an unread count
over exactly those messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sanitas.functions.dates import as_date
from sanitas.functions.text import digits_only, trimmed
from sanitas.operators.ingest import sector_key, sector_lookup
from sanitas.operators.keys import next_id, positions
from sanitas.sources.tables import bounded_broadcast

# Staff roles in catalog order; an unknown role falls back to the field worker.
ROLES = ["admin", "medico", "vocero"]
DEFAULT_ROLE = "vocero"

# Submission limits of a campaign.
TITLE_MIN, TITLE_MAX = 5, 100
DESCRIPTION_MAX = 150
PLACE_MIN = 3
CAMPAIGN_DATE_SHAPE = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"

# Message templates: title, then body with title, date text, place and description.
NOTIFICATION_TITLE = "Nueva Jornada: %s"
NOTIFICATION_BODY = "%s el %s en %s. %s"
NOTIFICATION_KIND = "jornada"

INBOX_SIZE = 50


def validate_campaigns(submissions: DataFrame) -> DataFrame:
    """Broken rules per submission (``errores``), ``valido`` and the parsed ``fecha_jornada``."""
    fecha = F.try_to_timestamp(F.col("fecha"), F.lit("dd/MM/yyyy HH:mm")).cast("timestamp_ntz")
    title_len = F.length(F.col("titulo"))
    rules = [
        ("titulo", F.col("titulo").isNull() | (title_len < TITLE_MIN) | (title_len > TITLE_MAX)),
        ("descripcion", F.coalesce(F.length(F.col("descripcion")) > DESCRIPTION_MAX, F.lit(False))),
        ("lugar", F.col("lugar").isNull() | (F.length(F.col("lugar")) < PLACE_MIN)),
        ("fecha", F.col("fecha").isNull() | ~F.col("fecha").rlike(CAMPAIGN_DATE_SHAPE) | fecha.isNull()),
    ]
    errors = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in rules]))
    return submissions.select("*", errors.alias("errores"), fecha.alias("fecha_jornada")) \
        .withColumn("valido", F.size("errores") == 0)


def schedule_campaigns(current: DataFrame, submissions: DataFrame, sectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append valid submissions (ordered by ``orden``) as campaigns.

    The optional sector resolves trimmed and case-insensitively; an unknown or
    blank one leaves the campaign without sector. Returns ``(report, new rows)``.
    """
    checked = validate_campaigns(submissions)
    lookup = F.broadcast(sector_lookup(sectors, "flexible"))
    resolved = checked.join(lookup, sector_key(F.col("sector"), "flexible") == lookup["clave"], "left").drop("clave")
    valid = positions(resolved.filter("valido"), ["orden"], "npos").crossJoin(next_id(current))
    rows = valid.select(
        (F.col("base") + F.col("npos")).alias("id"), "titulo", F.coalesce("descripcion", F.lit("")).alias("descripcion"),
        "fecha_jornada", "lugar", "sector_id", F.lit(True).alias("activa"), "creada_por",
        F.col("recibida").cast("timestamp_ntz").alias("created_at"), F.col("fecha").alias("fecha_texto"))
    report = resolved.select("orden", "titulo", "valido", "errores", "sector_id")
    return report, rows


def fan_out_notifications(campaigns: DataFrame, users: DataFrame, current: DataFrame) -> DataFrame:
    """One unread message per new campaign and active staff member, whatever the sector.

    The output is the product of the two sets by definition. The new
    campaigns of one scheduling run are broadcast after a size check and the
    staff list streams past them; message ids follow (campaign, user).
    """
    active = users.filter(F.col("activo")).select(F.col("id").alias("usuario_id"))
    new = bounded_broadcast(campaigns.select(
        F.col("id").alias("jornada_id"), "titulo", "descripcion", "lugar", "fecha_texto", "created_at"))
    pairs = active.crossJoin(new)
    numbered = positions(pairs, ["jornada_id", "usuario_id"], "npos").crossJoin(next_id(current))
    return numbered.select(
        (F.col("base") + F.col("npos")).alias("id"), "usuario_id", "jornada_id",
        F.format_string(NOTIFICATION_TITLE, F.col("titulo")).alias("titulo"),
        F.format_string(NOTIFICATION_BODY, F.col("titulo"), F.col("fecha_texto"), F.col("lugar"),
                        F.coalesce("descripcion", F.lit(""))).alias("mensaje"),
        F.lit(False).alias("leida"), F.lit(NOTIFICATION_KIND).alias("tipo"), "created_at")


def mark_read(notifications: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mark messages read where both message id and owner match.

    Returns ``(next notifications, per-request outcome)``.
    """
    req = requests.select("id", "usuario_id").distinct().withColumn("_hit", F.lit(True))
    joined = notifications.join(req, ["id", "usuario_id"], "left")
    table = joined.select(*[F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("leida")).alias("leida")
                            if c == "leida" else F.col(c) for c in notifications.columns])
    outcome = requests.select("id", "usuario_id").join(
        notifications.select("id", "usuario_id", F.lit(True).alias("marcada")), ["id", "usuario_id"], "left") \
        .select("id", "usuario_id", F.coalesce("marcada", F.lit(False)).alias("marcada"))
    return table, outcome


def inboxes(notifications: DataFrame, k: int = INBOX_SIZE) -> DataFrame:
    """Each member's newest ``k`` messages (ties by id) and the unread count among them."""
    w = Window.partitionBy("usuario_id").orderBy(F.desc("created_at"), F.desc("id"))
    newest = notifications.withColumn("posicion", F.row_number().over(w)).filter(F.col("posicion") <= k)
    unread = newest.groupBy("usuario_id").agg(F.count_if(~F.col("leida")).alias("no_leidas"),
                                              F.count(F.lit(1)).alias("mostradas"))
    return newest.join(unread, "usuario_id").select("usuario_id", "posicion", "id", "titulo", "leida",
                                                    "no_leidas", "mostradas")


def upcoming_campaigns(campaigns: DataFrame, sectors: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """Active campaigns from midnight of ``as_of``, soonest first, with sector and creator."""
    start = as_date(as_of).cast("timestamp_ntz")
    rows = campaigns.filter(F.col("activa") & (F.col("fecha_jornada") >= start))
    names = sectors.select(F.col("id").alias("sector_id"), F.col("nombre").alias("sector_nombre"))
    creators = users.select(F.col("id").alias("creada_por"),
                            F.concat(F.col("nombre"), F.lit(" "), F.col("apellido")).alias("creador"))
    order = [F.asc("fecha_jornada"), F.asc("id")]
    out = rows.join(F.broadcast(names), "sector_id", "left").join(creators, "creada_por", "left")
    return out.withColumn("orden", F.row_number().over(Window.orderBy(*order))).select(
        "orden", "id", "titulo", "fecha_jornada", "lugar", "sector_nombre", "creador")


def register_staff(current: DataFrame, submissions: DataFrame, roles: DataFrame,
                   sectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Register staff: ID and names required; existing or repeated ID or email rejected.

    The ID is reduced to digits. Roles resolve by name (unknown: ``vocero``)
    and sectors by exact name. Among submissions sharing an ID or email the
    first by ``orden`` wins. Returns ``(report, new rows)``; no credentials
    are handled here.
    """
    sub = submissions.withColumn("ced", digits_only(F.col("cedula"))) \
        .withColumn("mail", F.lower(trimmed(F.col("email"))))
    incomplete = sub["ced"].isNull() | trimmed(sub["nombre"]).isNull() | trimmed(sub["apellido"]).isNull()
    taken_ids = current.select(digits_only(F.col("cedula")).alias("ced")).distinct().withColumn("id_tomado", F.lit(True))
    taken_mail = current.select(F.lower(trimmed(F.col("email"))).alias("mail")).filter("mail IS NOT NULL") \
        .distinct().withColumn("mail_tomado", F.lit(True))
    first_id = sub.groupBy("ced").agg(F.min("orden").alias("primero_ced"))
    first_mail = sub.filter("mail IS NOT NULL").groupBy("mail").agg(F.min("orden").alias("primero_mail"))
    checked = sub.join(taken_ids, "ced", "left").join(taken_mail, "mail", "left") \
        .join(first_id, "ced", "left").join(first_mail, "mail", "left")
    motivo = (F.when(incomplete, "datos_incompletos")
              .when(F.col("id_tomado") | (F.col("orden") != F.col("primero_ced")), "cedula_existente")
              .when(F.coalesce(F.col("mail_tomado"), F.lit(False))
                    | (F.col("mail").isNotNull() & (F.col("orden") != F.col("primero_mail"))), "email_existente"))
    checked = checked.withColumn("motivo", motivo)
    role_ids = F.broadcast(roles.select(F.col("nombre").alias("rol"), F.col("id").alias("rol_id")))
    default_role = F.broadcast(roles.filter(F.col("nombre") == DEFAULT_ROLE).select(F.col("id").alias("_rid")))
    sector_ids = F.broadcast(sector_lookup(sectors, "exacto"))
    resolved = checked.join(role_ids, "rol", "left").crossJoin(default_role) \
        .join(sector_ids, F.col("sector") == sector_ids["clave"], "left")
    ok = resolved.filter(F.col("motivo").isNull())
    rows = positions(ok, ["orden"], "npos").crossJoin(next_id(current)).select(
        (F.col("base") + F.col("npos")).alias("id"), F.col("ced").alias("cedula"), "nombre", "apellido",
        F.col("mail").alias("email"), F.coalesce("rol_id", "_rid").alias("rol_id"), "sector_id", "telefono",
        F.lit(True).alias("activo"), F.lit(None).cast("timestamp_ntz").alias("ultimo_login"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"))
    report = resolved.select("orden", F.col("ced").alias("cedula"), F.col("motivo").isNull().alias("aceptado"),
                             "motivo", F.coalesce("rol_id", "_rid").alias("rol_id"), "sector_id")
    return report, rows


def staff_directory(users: DataFrame, roles: DataFrame, sectors: DataFrame) -> DataFrame:
    """Active staff with role and sector names, addressable by raw or digits-only ID."""
    active = users.filter(F.col("activo"))
    role_names = F.broadcast(roles.select(F.col("id").alias("rol_id"), F.col("nombre").alias("rol")))
    sector_names = F.broadcast(sectors.select(F.col("id").alias("sector_id"), F.col("nombre").alias("sector")))
    return active.join(role_names, "rol_id", "left").join(sector_names, "sector_id", "left").select(
        "id", "cedula", digits_only(F.col("cedula")).alias("cedula_digitos"), "nombre", "apellido", "email",
        "rol", "sector")


def lookup_staff(directory: DataFrame, ids: DataFrame) -> DataFrame:
    """Resolve requested IDs (raw or digits-only) against the directory."""
    req = ids.select(F.col("ref"), digits_only(F.col("ref")).alias("ref_digitos"))
    by_raw = req.join(directory, req["ref"] == directory["cedula"])
    by_digits = req.join(directory, req["ref_digitos"] == directory["cedula_digitos"])
    return by_raw.unionByName(by_digits).dropDuplicates(["ref", "id"])


def role_catalog(spark) -> DataFrame:
    """The staff role catalog: ids 1-3 in :data:`ROLES` order."""
    return spark.createDataFrame([(i + 1, n, None, None) for i, n in enumerate(ROLES)],
                                 "id long, nombre string, descripcion string, created_at timestamp_ntz")
