"""Typed access to the registry tables of one data folder.

:class:`HealthData` is the bundle every operator takes. Tables are read
lazily with their declared schema (``spark.read.schema(...).parquet``), so
Catalyst prunes columns and pushes filters into the Parquet scan of each query.
Write operators return a new bundle whose changed tables point at new frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.sources.schemas import CATALOGS, COLUMN_DEFAULTS, SCHEMAS, STORED_TABLES

# Largest catalog we broadcast. Catalogs are bounded by their domain (the full
# ICD-10 has about 14k level-3/4 codes); anything larger goes through the
# planner's normal size-checked join selection instead.
MAX_BROADCAST_ROWS = 200_000


def table_path(root: str, name: str) -> str:
    """Location of one table below a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def with_defaults(df: DataFrame, name: str) -> DataFrame:
    """Fill the schema's column defaults where a value is missing."""
    defaults = COLUMN_DEFAULTS.get(name, {})
    if not defaults:
        return df
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


class HealthData:
    """Registry tables of one data folder, plus any replaced in memory.

    ``db.pacientes`` etc. return the table as a DataFrame. ``db.replace(...)``
    returns a bundle with some tables swapped, which is how write operators
    hand on the next version of the registry.
    """

    def __init__(self, spark: SparkSession, root: str | None,
                 frames: dict[str, DataFrame] | None = None,
                 sizes: dict[str, int] | None = None,
                 files: dict[str, list[str]] | None = None):
        self.spark = spark
        self.root = root
        self._replaced = set(frames or {})
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._sizes: dict[str, int] = dict(sizes or {})
        self._files: dict[str, list[str]] = dict(files or {})

    def files(self, name: str) -> list[str]:
        """Parquet paths that hold the table; none for one held in memory."""
        if name in self._replaced:
            return []
        return self._files.get(name) or ([table_path(self.root, name)] if self.root else [])

    def in_memory(self) -> list[str]:
        """Names of the tables that have no files of their own."""
        return sorted(self._replaced)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            paths = self.files(name)
            if not paths:
                raise KeyError(f"table {name} is not loaded")
            self._frames[name] = self.spark.read.schema(SCHEMAS[name]).parquet(*paths)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def replace(self, **frames: DataFrame) -> "HealthData":
        sizes = {k: v for k, v in self._sizes.items() if k not in frames}
        merged = {**{k: self._frames[k] for k in self._replaced}, **frames}
        return HealthData(self.spark, self.root, merged, sizes, self._files)

    def catalog(self, name: str) -> DataFrame:
        """A catalog table, broadcast when its row count is within bounds.

        The count is taken once per bundle (a footer-only scan for Parquet).
        Beyond :data:`MAX_BROADCAST_ROWS` the frame is returned unhinted and
        the planner chooses a shuffled join.
        """
        df = self.table(name)
        if self.rows(name) <= MAX_BROADCAST_ROWS:
            return F.broadcast(df)
        return df

    def rows(self, name: str) -> int:
        """Row count of a table, taken once per bundle."""
        if name not in self._sizes:
            self._sizes[name] = self.table(name).count()
        return self._sizes[name]

    def active_patients(self) -> DataFrame:
        """Patients not soft-deleted (a missing flag is not active)."""
        return self.pacientes.filter(F.col("activo"))


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                    partitions: int = 64, key: str = "id") -> DataFrame:
    """Partitioned read of one table of the live operational database.

    The key's bounds come from one small query; Spark then issues
    ``partitions`` range queries on ``key`` in parallel. Columns are cast to
    the declared schema, so the result is interchangeable with a Parquet read.
    """
    bounds = spark.read.jdbc(url, f"(SELECT min({key}) AS lo, max({key}) AS hi FROM {name}) b",
                             properties=properties).first()
    lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
    raw = spark.read.jdbc(url, name, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                          numPartitions=partitions, properties=properties)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def open_dataset(spark: SparkSession, root: str) -> HealthData:
    """Bundle over the tables stored in ``root`` (one Parquet file per table)."""
    return HealthData(spark, root)


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                      bound: int | None = None) -> DataFrame:
    """Broadcast ``df`` only if it holds at most ``max_rows`` rows.

    For small derived frames (a request list, a seed catalog) whose size is
    not known in advance. ``bound`` is an upper bound already known to the
    caller (for instance the row count of the batch the frame derives from);
    when given, no extra job runs. Otherwise ``limit(max_rows + 1)`` bounds
    the cost of counting.
    """
    size = bound if bound is not None else df.limit(max_rows + 1).count()
    if size <= max_rows:
        return F.broadcast(df)
    return df


def load_report(db: HealthData) -> DataFrame:
    """Row count per stored table and how many rows needed a column default.

    Each table is read with its declared schema; defaults are those of
    :data:`COLUMN_DEFAULTS`. One aggregate per table, unioned.
    """
    parts = []
    for name in STORED_TABLES:
        df = db.table(name)
        defaults = COLUMN_DEFAULTS.get(name, {})
        if defaults:
            missing = F.lit(False)
            for col in defaults:
                missing = missing | F.col(col).isNull()
            needed = F.count_if(missing)
        else:
            needed = F.lit(0).cast("bigint")
        parts.append(df.agg(F.count(F.lit(1)).alias("filas"),
                            needed.alias("con_defecto"))
                     .select(F.lit(name).alias("tabla"), "filas", "con_defecto"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = ["HealthData", "open_dataset", "read_jdbc_table", "with_defaults", "table_path",
           "bounded_broadcast", "load_report", "CATALOGS", "MAX_BROADCAST_ROWS"]
