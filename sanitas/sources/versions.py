"""Registry versions: which files make up each table, committed in one step.

A version lists one or more Parquet paths per table. A job that appends rows
adds a path and leaves the stored files where they are; a job that rewrites a
table names the new path only. The list is written last, as a single small
file, so all tables of a version take effect together and a run that breaks
off leaves the version before it in force. One job at a time may commit to a
registry folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sanitas.sources.schemas import SCHEMAS
from sanitas.sources.sinks import write_table
from sanitas.sources.tables import HealthData, table_path

VERSION_SCHEMA = T.StructType([T.StructField("version", T.LongType()), T.StructField("tabla", T.StringType()),
                               T.StructField("rutas", T.ArrayType(T.StringType()))])


def _latest(spark: SparkSession, registry: str) -> list:
    """Rows of the version in force: one per table; none before the first commit."""
    try:
        log = spark.read.schema(VERSION_SCHEMA).parquet(f"{registry}/versiones")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return log.join(log.agg(F.max("version").alias("version")), "version").collect()


def open_version(spark: SparkSession, registry: str) -> HealthData:
    """The registry as of its last committed version."""
    rows = _latest(spark, registry)
    if not rows:
        raise ValueError(f"no version has been committed to {registry}")
    return HealthData(spark, None, files={r["tabla"]: list(r["rutas"]) for r in rows})


def commit_version(db: HealthData, registry: str, out: str, rewritten: dict[str, DataFrame],
                   appended: dict[str, DataFrame]) -> HealthData:
    """Write changed tables below ``out`` and put them in force as the next version.

    ``rewritten`` holds whole new tables, ``appended`` only the rows to add to
    those of ``db``. Tables that ``db`` holds in memory are written as well.
    Returns the version, opened from storage.
    """
    whole = {**{name: db.table(name) for name in db.in_memory() if name not in rewritten}, **rewritten}
    files = {name: db.files(name) for name in SCHEMAS if db.files(name)}
    for name, rows in whole.items():
        files[name] = [write_table(rows, out, name)]
    for name, rows in appended.items():
        added = table_path(out, f"{name}_nuevos")
        write_table(rows.select(*SCHEMAS[name].fieldNames()), out, f"{name}_nuevos")
        files[name] = [*files[name], added]
    last = max((r["version"] for r in _latest(db.spark, registry)), default=0)
    db.spark.createDataFrame([(last + 1, name, paths) for name, paths in files.items()], VERSION_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(f"{registry}/versiones")
    return open_version(db.spark, registry)


def commit_write(db: HealthData, out: str, report: DataFrame, tables: dict[str, DataFrame], audit: DataFrame | None = None,
                 registry: str | None = None) -> tuple[HealthData, DataFrame]:
    """Put one write to the registry in force, with its report and its audit rows.

    ``report`` and the audit rows are written first and the new ``tables`` last,
    as the next version of ``registry``. Without one, ``out`` becomes a registry
    of its own. Returns the version, opened from storage, and the report.
    """
    registry = registry or out
    report.write.mode("overwrite").parquet(f"{out}/informe")
    if audit is not None:
        log_changes(audit, registry, out.rstrip("/").rsplit("/", 1)[-1])
    updated = commit_version(db, registry, out, tables, {})
    return updated, db.spark.read.schema(report.schema).parquet(f"{out}/informe")


def _audit_log(spark: SparkSession, registry: str, schema: T.StructType) -> DataFrame | None:
    """The registry's lasting audit table; None before its first row."""
    try:
        return spark.read.schema(schema).parquet(f"{registry}/auditoria_pacientes")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def log_writes(changes: DataFrame, registry: str, run_id: str) -> DataFrame:
    """Add the change rows of many writes, each named by ``fecha`` and ``lote``, to the lasting audit table.

    Writes that the table already holds are left out, so a write applied again
    adds nothing. Returns the rows of all such writes, old and new.
    """
    spark, known = changes.sparkSession, _audit_log(changes.sparkSession, registry, changes.schema)
    if known is not None:
        changes = changes.join(known.select("fecha", "lote").distinct(), ["fecha", "lote"], "left_anti").select(*changes.columns)
    changes.write.mode("overwrite").parquet(f"{registry}/auditoria_pacientes/escritura={run_id}")
    return _audit_log(spark, registry, changes.schema).filter(F.col("lote").isNotNull())


def log_changes(changes: DataFrame, registry: str, write_id: str) -> DataFrame:
    """Add one write's change rows to the registry's lasting audit table.

    Each write owns the folder of its ``write_id``, so a retried write replaces
    its rows instead of adding them twice. Returns the rows of this write.
    """
    path = f"{registry}/auditoria_pacientes/escritura={write_id}"
    changes.write.mode("overwrite").parquet(path)
    return changes.sparkSession.read.schema(changes.schema).parquet(path)
