"""Alert state as a streaming aggregation.

Events arrive late and twice. The state per alert is the batch aggregation
of :mod:`sanitas.operators.alerts` (the valid raise and the latest valid
update, by event time), which is insensitive to arrival order and repeated
deliveries, so no de-duplication state is needed. State is kept per alert
indefinitely because a closed alert may change again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.operators.alerts import RAISE, STATE_COLUMNS, alert_aggregation, raise_rejection, state_rows
from sanitas.sources.schemas import SCHEMAS
from sanitas.streaming.common import current_state, files_per_batch, run_available, write_changes


def run_alert_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> None:
    """Consume event files in ``source`` into the change log ``out/estado``.

    Rejected raises are appended to ``out/rechazos`` with their reason.
    Progress lives in ``out/_checkpoint``; rerunning resumes after the last
    committed micro-batch.
    """
    events = spark.readStream.schema(SCHEMAS["alerta_eventos"])\
        .options(**files_per_batch(max_files)).option("recursiveFileLookup", "true").parquet(source)

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_changes(state_rows(batch), batch_id, f"{out}/estado")

    rejected = events.filter(F.col("evento") == RAISE).withColumn("motivo", raise_rejection(events)) \
        .filter(F.col("motivo").isNotNull())
    agg = alert_aggregation(events)
    run_available(agg.writeStream.outputMode("update").foreachBatch(apply), f"{out}/_checkpoint")
    run_available(rejected.writeStream.format("parquet").option("path", f"{out}/rechazos"),
                  f"{out}/_checkpoint_rechazos")


def alert_state_from_log(spark: SparkSession, out: str) -> DataFrame:
    """Current state of every existing alert from the change log."""
    schema = state_rows(alert_aggregation(spark.createDataFrame([], SCHEMAS["alerta_eventos"]))).schema
    state = current_state(spark, f"{out}/estado", ["alerta_id"], schema)
    return state.filter("existe").select(*STATE_COLUMNS)
