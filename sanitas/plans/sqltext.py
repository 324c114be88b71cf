"""Snippets for the DuckDB statements that state what each report returns.

The reports' reference SQL is kept beside each job as a constant and run by
the test-suite over the same Parquet tables registered as views. These
helpers only spell the registry's age rules in that SQL dialect.
"""

from __future__ import annotations


def age_years(birth: str, as_of: str) -> str:
    """Completed years from ``birth`` to the date literal ``as_of``."""
    a = f"DATE '{as_of}'"
    return (f"(year({a}) - year({birth}) - CASE WHEN month({a}) < month({birth}) "
            f"OR (month({a}) = month({birth}) AND day({a}) < day({birth})) THEN 1 ELSE 0 END)")


def age_months(birth: str, as_of: str) -> str:
    """Completed calendar months from ``birth`` to ``as_of``."""
    a = f"DATE '{as_of}'"
    return (f"(12 * (year({a}) - year({birth})) + month({a}) - month({birth}) "
            f"- CASE WHEN day({a}) < day({birth}) THEN 1 ELSE 0 END)")


def band(age: str) -> str:
    return (f"CASE WHEN {age} IS NULL THEN 'Sin datos' WHEN {age} < 18 THEN 'Menor de 18' "
            f"WHEN {age} <= 35 THEN '18-35' WHEN {age} <= 50 THEN '36-50' "
            f"WHEN {age} <= 65 THEN '51-65' ELSE 'Mayor de 65' END")


def band_order(b: str) -> str:
    return (f"CASE {b} WHEN 'Menor de 18' THEN 1 WHEN '18-35' THEN 2 WHEN '36-50' THEN 3 "
            f"WHEN '51-65' THEN 4 WHEN 'Mayor de 65' THEN 5 ELSE 6 END")


def tenths(num: str, den: str, factor: int = 1) -> str:
    """Half-up one-decimal value of ``factor * num / den`` as DECIMAL; 0 if ``den`` is 0."""
    n = f"(({num})::BIGINT * {10 * factor})"
    d = f"(({den})::BIGINT)"
    return (f"(CASE WHEN {d} IS NULL OR {d} = 0 THEN 0 "
            f"WHEN {n} >= 0 THEN (2 * {n} + {d}) // (2 * {d}) "
            f"ELSE -((-2 * {n} + {d}) // (2 * {d})) END)")


def decimal_1dp(num: str, den: str, factor: int = 1, precision: int = 6) -> str:
    return f"(({tenths(num, den, factor)})::DECIMAL({precision},0) / 10)::DECIMAL({precision},1)"
