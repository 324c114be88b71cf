"""Building blocks shared by the report operators."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sanitas.functions.dates import as_timestamp, completed_years
from sanitas.operators.keys import positions
from sanitas.sources.tables import HealthData

# Dashboard age bands as (label, display order); ages are completed years.
AGE_BANDS = [("Menor de 18", 1), ("18-35", 2), ("36-50", 3), ("51-65", 4),
             ("Mayor de 65", 5), ("Sin datos", 6)]

# Label shared by NULL and empty recorded sex.
UNSPECIFIED_SEX = "No especificado"

# Default dashboard period: the first half of 2025.
DEFAULT_FROM = "2025-01-01 00:00:00"
DEFAULT_TO = "2025-07-01 00:00:00"


@dataclass(frozen=True)
class Period:
    """Inclusive visit-time range; it filters only when both bounds are set.

    A date-only bound means midnight, so ``to="2025-06-30"`` excludes the rest
    of that day.
    """

    start: object = DEFAULT_FROM
    end: object = DEFAULT_TO

    @property
    def active(self) -> bool:
        return self.start is not None and self.end is not None

    def condition(self, ts: Column) -> Column:
        if not self.active:
            return F.lit(True)
        return ts.between(as_timestamp(self.start), as_timestamp(self.end))

    def start_col(self) -> Column:
        return as_timestamp(self.start) if self.start is not None else F.lit(None).cast("timestamp_ntz")

    def end_col(self) -> Column:
        return as_timestamp(self.end) if self.end is not None else F.lit(None).cast("timestamp_ntz")


def period_visits(db: HealthData, period: Period, *cols: str) -> DataFrame:
    """Visits in the period (the filter reaches the Parquet scan)."""
    v = db.registros
    if period.active:
        v = v.filter(period.condition(F.col("fecha")))
    return v.select(*cols) if cols else v


def period_lines(db: HealthData, period: Period) -> DataFrame:
    """Diagnosis lines of visits in the period: ``registro_id, patologia_id``.

    Joins lines to the filtered visits on the visit id; without a period
    every line counts and the visit scan is skipped.
    """
    lines = db.tratamientos.select("id", "registro_id", "patologia_id")
    if not period.active:
        return lines
    visits = period_visits(db, period, "id").withColumnRenamed("id", "registro_id")
    return lines.join(visits, "registro_id", "left_semi")


def age_band(age: Column) -> Column:
    """Dashboard band label for an age in completed years (NULL -> ``Sin datos``)."""
    return (F.when(age.isNull(), "Sin datos")
            .when(age < 18, "Menor de 18")
            .when(age <= 35, "18-35")
            .when(age <= 50, "36-50")
            .when(age <= 65, "51-65")
            .otherwise("Mayor de 65"))


def band_order(band: Column) -> Column:
    expr = None
    for label, order in AGE_BANDS:
        expr = (F.when(band == label, order) if expr is None
                else expr.when(band == label, order))
    return expr.cast("int")


def patient_age(as_of) -> Column:
    return completed_years(F.col("fecha_nacimiento"), as_of)


def top_k(df: DataFrame, order: list[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank column.

    ``orderBy().limit()`` plans as a per-partition top-k plus a final merge,
    so only ``k`` rows per partition move; the rank is numbered on those.
    Without ``k`` all rows are numbered, by distributed positions; ``order``
    must then be unique.
    """
    if k is None:
        return positions(df, order, "_pos").withColumn(rank_col, (F.col("_pos") + 1).cast("int")).drop("_pos")
    ranked = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return ranked.withColumn(rank_col, F.row_number().over(w))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with a per-group rank.

    Run on pre-aggregated rows; Spark adds a per-partition group limit before
    the window's shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def default_sector_coordinates() -> tuple[float, float]:
    """Map centre used for sectors without coordinates."""
    return (10.5076, -66.9312)
