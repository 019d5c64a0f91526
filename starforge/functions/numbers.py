"""Numeric helpers: shares, rounding, missing values and per-column mapping."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_of_total(part: Column | str, total: Column | str) -> Column:
    """``part / total * 100``; NULL when either is NULL or the total is 0."""
    return F.try_divide(_col(part).cast("double"), _col(total)) * F.lit(100.0)


def round_to_decimal(value: Column | str, scale: int = 2, precision: int = 5) -> Column:
    """Round half up to ``scale`` places, then fix the decimal type (NULL if too wide)."""
    return F.round(_col(value), scale).try_cast(f"decimal({precision},{scale})")


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating-point columns."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def apply_to_columns(
    df: DataFrame, columns: Iterable[str], fn: Callable[[Column], Column]
) -> DataFrame:
    """Replace each listed column by ``fn`` of itself, in one projection.

    ``fn`` may build a native expression, or wrap a ``pandas_udf``.
    """
    return df.withColumns({c: fn(F.col(c)) for c in columns})
