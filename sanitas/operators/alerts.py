"""Emergency alerts rebuilt from their event log.

Events arrive late and some are delivered twice. The current state of each
alert is the valid update with the latest event time (ties by event id),
computed with order- and duplicate-insensitive aggregates, and invalid
raises go to a quarantine frame with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.operators.common import top_k

# Accepted alert kinds and closing states; anything else is invalid.
ALERT_TYPES = ["SOS", "urgencia", "llamada"]
CLOSING_STATES = ["atendida", "cancelada"]
OPEN_STATE = "activa"

RAISE = "alta"
UPDATE = "actualizacion"


def raise_rejection(events: DataFrame) -> F.Column:
    """Why a raise event is invalid, or NULL when it is valid (0 is a valid coordinate)."""
    return (F.when(F.col("tipo").isNull() | ~F.col("tipo").isin(ALERT_TYPES), "tipo_invalido")
            .when(F.col("latitud").isNull() | F.col("longitud").isNull(), "sin_coordenadas"))


def split_raises(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid raises, rejected raises with ``motivo``) from deduplicated events."""
    raises = events.filter(F.col("evento") == RAISE).withColumn("motivo", raise_rejection(events))
    return raises.filter(F.col("motivo").isNull()).drop("motivo"), raises.filter(F.col("motivo").isNotNull())


def alert_aggregation(events: DataFrame) -> DataFrame:
    """Per alert: the valid raise (``r``) and the latest valid update (``u``).

    Two ``max_by`` aggregates ordered by (event time, event id): insensitive
    to arrival order and to repeated deliveries, so the same aggregation
    serves batch reads and streams, without a de-duplication shuffle.
    """
    order = F.struct("fecha", "event_id")
    valid_raise = (F.col("evento") == RAISE) & raise_rejection(events).isNull()
    valid_update = (F.col("evento") == UPDATE) & F.col("estado").isin(CLOSING_STATES)
    return events.groupBy("alerta_id").agg(
        F.max_by(F.struct("tipo", "paciente_id", "usuario_id", "fecha"), F.when(valid_raise, order)).alias("r"),
        F.max_by(F.struct("estado", "atendida_por", F.col("fecha").alias("fecha_atencion"), "observaciones"),
                 F.when(valid_update, order)).alias("u"))


def state_rows(agg: DataFrame) -> DataFrame:
    """Flat alert state from :func:`alert_aggregation`, with ``existe`` for a valid raise."""
    return agg.select(
        "alerta_id", F.col("r.tipo").alias("tipo"), F.col("r.paciente_id").alias("paciente_id"),
        F.col("r.usuario_id").alias("usuario_id"), F.col("r.fecha").alias("fecha"),
        F.coalesce(F.col("u.estado"), F.lit(OPEN_STATE)).alias("estado"),
        F.col("u.atendida_por").alias("atendida_por"), F.col("u.fecha_atencion").alias("fecha_atencion"),
        F.col("u.observaciones").alias("observaciones"), F.col("r").isNotNull().alias("existe"))


STATE_COLUMNS = ["alerta_id", "tipo", "paciente_id", "usuario_id", "fecha", "estado", "atendida_por",
                 "fecha_atencion", "observaciones"]


def alert_state(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current state of every valid alert, quarantined raise events).

    One aggregation per alert; a replayed event changes nothing, and the
    update order is event time, never arrival. The quarantine lists each
    rejected raise once, with its reason.
    """
    state = state_rows(alert_aggregation(events)).filter("existe").select(*STATE_COLUMNS)
    _, rejected = split_raises(events)
    return state, rejected.dropDuplicates(["event_id"])


def list_alerts(state: DataFrame, patients: DataFrame, estado: str | None = None,
                limit: int = 50) -> DataFrame:
    """Newest alerts first (ties by id), optionally in one state, with patient names."""
    rows = state if estado is None else state.filter(F.col("estado") == estado)
    page = top_k(rows, [F.desc("fecha"), F.desc("alerta_id")], limit)
    names = patients.select(F.col("id").alias("paciente_id"), F.col("nombre").alias("paciente_nombre"),
                            F.col("apellido").alias("paciente_apellido"))
    names = names.join(F.broadcast(page.select("paciente_id").distinct()), "paciente_id", "left_semi")
    return page.join(names, "paciente_id", "left").select(
        F.col("rank").cast("int"), "alerta_id", "tipo", "estado", "fecha", "paciente_nombre", "paciente_apellido")


def active_alert_count(state: DataFrame) -> DataFrame:
    """Alerts still open, per alert type (0 for a type with none)."""
    counts = state.filter(F.col("estado") == OPEN_STATE).groupBy("tipo").agg(F.count(F.lit(1)).alias("activas"))
    types = state.sparkSession.createDataFrame([(t,) for t in ALERT_TYPES], "tipo string")
    return F.broadcast(types).join(counts, "tipo", "left").select(
        "tipo", F.coalesce("activas", F.lit(0).cast("bigint")).alias("activas"))


def alert_response_times(state: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Minutes from raise to attention of closed alerts, per alert type and state.

    Count and mean are exact; the median and 90th percentile are
    ``percentile_approx`` sketches, so a type holding most alerts never
    gathers its values in one task.
    """
    closed = state.filter(F.col("fecha_atencion").isNotNull()).select(
        "tipo", "estado",
        ((F.unix_micros(F.col("fecha_atencion").cast("timestamp"))
          - F.unix_micros(F.col("fecha").cast("timestamp"))) / F.lit(60_000_000.0)).alias("minutos"))
    return closed.groupBy("tipo", "estado").agg(
        F.count(F.lit(1)).alias("alertas"), F.avg("minutos").alias("minutos_promedio"),
        F.percentile_approx("minutos", 0.5, accuracy).alias("minutos_p50"),
        F.percentile_approx("minutos", 0.9, accuracy).alias("minutos_p90"))
