"""Streaming jobs replayed over stored tables.

A stored table is staged chunk by chunk in arrival order below the session's
shared folder; after each chunk the streaming query resumes from its
checkpoint and takes what is new as one micro-batch. Checkpoint and change log
lie next to the chunks. The returned frame is the final state read from the
change log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sanitas.session import new_output_dir
from sanitas.sources.documents import read_documents
from sanitas.sources.tables import open_dataset
from sanitas.streaming import alerts as sa
from sanitas.streaming import outbreaks as so
from sanitas.streaming import visits as sv
from sanitas.streaming.common import stage_arrivals

# A replayed table arrives in at least this many chunks, of at most so many rows.
MIN_CHUNKS = 3
CHUNK_ROWS = 20_000_000


def _replay(df: DataFrame, time_col: str, folder: str, consume: Callable[[], None]) -> None:
    """Stage ``df`` in arrival order and let the stream consume each chunk as it lands."""
    chunks = max(MIN_CHUNKS, -(-df.count() // CHUNK_ROWS))
    stage_arrivals(df, time_col, folder, chunks, after=consume)


def stream_alert_state_job(spark: SparkSession, path: str) -> DataFrame:
    db = open_dataset(spark, path)
    root = new_output_dir(spark, "alert-stream")
    _replay(db.alerta_eventos, "recibido_en", f"{root}/entrada",
            lambda: sa.run_alert_stream(spark, f"{root}/entrada", f"{root}/salida"))
    return sa.alert_state_from_log(spark, f"{root}/salida").select(
        "alerta_id", "estado", "atendida_por", "fecha_atencion")


STREAM_ALERT_STATE_SQL = """
WITH e AS (SELECT DISTINCT * FROM alerta_eventos),
r AS (SELECT alerta_id FROM e WHERE evento = 'alta' AND tipo IN ('SOS', 'urgencia', 'llamada')
      AND latitud IS NOT NULL AND longitud IS NOT NULL),
u AS (SELECT alerta_id, arg_max({'estado': estado, 'atendida_por': atendida_por, 'fecha': fecha}, (fecha, event_id)) AS u
      FROM e WHERE evento = 'actualizacion' AND estado IN ('atendida', 'cancelada') GROUP BY alerta_id)
SELECT DISTINCT r.alerta_id, coalesce(u.u.estado, 'activa') AS estado, u.u.atendida_por AS atendida_por,
       u.u.fecha AS fecha_atencion
FROM r LEFT JOIN u ON u.alerta_id = r.alerta_id
"""


def stream_outbreaks_job(spark: SparkSession, path: str) -> DataFrame:
    db = open_dataset(spark, path)
    root = new_output_dir(spark, "outbreak-stream")
    _replay(db.tratamientos, "created_at", f"{root}/entrada",
            lambda: so.run_outbreak_stream(spark, db, f"{root}/entrada", f"{root}/salida"))
    return so.outbreaks_from_log(spark, db, f"{root}/salida")


STREAM_OUTBREAKS_SQL = """
WITH l AS (SELECT CAST(r.fecha AS DATE) AS dv, s.nombre AS sector, pc.nombre AS patologia
           FROM tratamientos t JOIN registros r ON r.id = t.registro_id JOIN pacientes p ON p.id = r.paciente_id
           JOIN sectores s ON s.id = p.sector_id JOIN patologias_cie10 pc ON pc.id = t.patologia_id),
d AS (SELECT CAST(min(fecha) AS DATE) AS d0, CAST(max(fecha) AS DATE) AS d1 FROM registros),
w AS (SELECT CAST(dv + INTERVAL (k) DAY AS DATE) AS dia, sector, patologia FROM l, range(0, 8) AS g(k))
SELECT dia, sector, patologia, count(*) AS casos FROM w, d
WHERE dia BETWEEN d.d0 AND d.d1
GROUP BY dia, sector, patologia HAVING count(*) >= 3
"""


def stream_visit_documents_job(spark: SparkSession, path: str) -> DataFrame:
    db = open_dataset(spark, path)
    root = new_output_dir(spark, "visit-stream")
    _replay(read_documents(spark, path), "recibido_en", f"{root}/entrada",
            lambda: sv.run_visit_stream(spark, db, f"{root}/entrada", f"{root}/salida"))
    return sv.stream_status(spark, f"{root}/salida")
