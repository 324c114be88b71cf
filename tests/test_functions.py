"""Column helpers: exact rounding, calendar ages, date parsing, names and JSON literals."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from sanitas.functions.dates import card_months, completed_months, completed_years, parse_visit_time
from sanitas.functions.numbers import mean_1dp, percent_1dp


def test_half_up_rounding_is_exact(spark):
    rows = [(23, 80), (1, 8), (1, 3), (0, 0), (-1, 4), (5, 2)]
    df = spark.createDataFrame(rows, "a long, b long")
    out = [(r["p"], r["m"]) for r in df.select(percent_1dp(F.col("a"), F.col("b")).alias("p"),
                                              mean_1dp(F.col("a"), F.col("b")).alias("m")).collect()]
    assert out == [(Decimal("28.8"), Decimal("0.3")), (Decimal("12.5"), Decimal("0.1")),
                   (Decimal("33.3"), Decimal("0.3")), (Decimal("0.0"), Decimal("0.0")),
                   (Decimal("-25.0"), Decimal("-0.3")), (Decimal("250.0"), Decimal("2.5"))]


def test_calendar_ages_at_month_ends_and_leap_days(spark):
    rows = [(dt.date(2000, 2, 29), dt.date(2001, 2, 28)), (dt.date(2000, 1, 31), dt.date(2000, 2, 29)),
            (dt.date(2010, 6, 15), dt.date(2026, 6, 15)), (dt.date(2026, 3, 1), dt.date(2026, 1, 1))]
    df = spark.createDataFrame(rows, "b date, a date")
    out = [tuple(r) for r in df.select(completed_years(F.col("b"), F.col("a")), completed_months(F.col("b"), F.col("a")),
                                       card_months(F.col("b"), F.col("a"))).collect()]
    assert out == [(0, 11, 11), (0, 0, 0), (16, 192, 191), (-1, -2, -2)]


def test_visit_time_shapes(spark):
    df = spark.createDataFrame([("2025-08-15T13:49:43",), ("15/08/2025 13:49",), ("31/02/2025 10:00",),
                                ("2025-08-15",), (None,)], "t string")
    out = [r[0] for r in df.select(parse_visit_time(F.col("t"))).collect()]
    assert out == [dt.datetime(2025, 8, 15, 13, 49, 43), dt.datetime(2025, 8, 15, 13, 49), None, None, None]
