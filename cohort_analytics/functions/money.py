"""Money, score and status expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.schemas import MONEY, SCORE, TOTAL


def zero_total() -> Column:
    return F.lit(0).cast(TOTAL)


def money(col: Column) -> Column:
    return col.cast(MONEY)


def total(col: Column) -> Column:
    """Sums and balances are reported as decimal(18,2)."""
    return col.cast(TOTAL)


def sum_total(col: Column | str) -> Column:
    """Sum of money, 0 when there is nothing to sum."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)


def balance_status(paid: Column, expected: Column) -> Column:
    """'Cleared' when paid covers expected, 'Partial' when something is paid."""
    return (F.when(paid >= expected, F.lit("Cleared"))
            .when(paid > 0, F.lit("Partial"))
            .otherwise(F.lit("Not Paid")))


# Percentages are carried at twenty decimal places. A mean that is exactly half
# a cent may come out a few of those digits short, so means are rounded to
# sixteen places before they are rounded to cents.


def percentage_fine(score: str = "score", max_score: str = "max_score") -> Column:
    """score x 100 / max_score at twenty decimal places; NULL when max_score is 0."""
    return F.expr(f"CAST({score} * 100 AS DECIMAL(20,14)) / nullif(CAST({max_score} AS DECIMAL(5,2)), 0)")


def mean_percentage() -> Column:
    """Mean of the per-mark percentages, rounded half away from zero to two places."""
    return round2(F.round(F.avg(percentage_fine()), 16))


def percentage_fine_sql(score: str = "score", max_score: str = "max_score") -> str:
    """A percentage at nine places as integer units (DuckDB dialect)."""
    n = f"(CAST({score} * 100 AS HUGEINT) * 100000000000)"
    d = f"nullif(CAST({max_score} * 100 AS HUGEINT), 0)"
    q = f"((abs({n}) * 2 + abs({d})) // (abs({d}) * 2))"
    return f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"


def mean_units_to_cents_sql(units_sum: str, count: str, unit_digits: int = 9) -> str:
    """Round sum/count (in units of 10^-unit_digits) half away from zero to
    two places, as an exact DECIMAL (DuckDB dialect)."""
    scale = 10 ** (unit_digits - 2)
    den = f"(CAST({count} AS HUGEINT) * {scale})"
    q = f"((abs({units_sum}) * 2 + {den}) // ({den} * 2))"
    return f"(CAST(CASE WHEN {units_sum} < 0 THEN -{q} ELSE {q} END AS DECIMAL(18,0)) * 0.01)"


def round2(col: Column, precision: int = 5) -> Column:
    """Round half away from zero to two places."""
    return F.round(col, 2).cast(T.DecimalType(precision, 2))


def score(col: Column) -> Column:
    return col.cast(SCORE)


def currency_text(col: Column) -> Column:
    """Thousands separators and two decimals; rounded half up before formatting."""
    return F.format_number(F.round(col, 2), 2)
