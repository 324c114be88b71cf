"""Durable writes: new table versions and exported documents.

Plain Parquet tables cannot be updated in place, so a write operator computes
the next version of a table and saves it to a new folder. A retried job
rewrites the same folder (mode ``overwrite`` on a path it owns), so task or
job retries after an executor loss never leave half a version behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sanitas.sources.schemas import SCHEMAS
from sanitas.sources.tables import HealthData, table_path


# Within-file sort order of fact tables: rows that queries filter or join
# together sit in the same Parquet row groups, so min/max statistics let the
# reader skip the rest (visits by time, children by their parent key).
SORT_KEYS = {
    "registros": ["fecha", "id"],
    "tratamientos": ["registro_id", "id"],
    "medicamentos": ["tratamiento_id", "id"],
    "registro_vacunacion": ["paciente_id", "id"],
    "pacientes": ["id"],
}


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Save one table version as ``<root>/<name>.parquet`` and return the path.

    Columns are written in the declared order of the table's schema, and
    fact tables are sorted within each output file by :data:`SORT_KEYS`
    (a per-partition sort, no shuffle).
    """
    path = table_path(root, name)
    cols = [f.name for f in SCHEMAS[name].fields] if name in SCHEMAS else df.columns
    out = df.select(*cols)
    if name in SORT_KEYS:
        out = out.sortWithinPartitions(*SORT_KEYS[name])
    out.write.mode("overwrite").parquet(path)
    return path


def write_version(spark: SparkSession, db: HealthData, root: str, names: list[str]) -> HealthData:
    """Write the named tables of ``db`` below ``root``; return a bundle reading them back.

    Reading the written files back cuts the lineage of the new version, so
    later steps start from files, not from the plan that produced them.
    """
    frames = {}
    for name in names:
        write_table(db.table(name), root, name)
        frames[name] = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return db.replace(**frames)


def export_json(df: DataFrame, path: str) -> str:
    """Write rows as JSON lines, keeping NULL fields as explicit nulls."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return path
