"""Projection, renaming, casting and row-filter operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType, DoubleType, IntegerType, LongType, ShortType,
)

from starforge.functions.numbers import is_missing


def select_mapped(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep, rename and order columns by ``{old: new}``; unmapped columns are dropped."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position; the list must match the column count."""
    if len(names) != len(df.columns):
        raise ValueError(
            f"expected {len(df.columns)} names for columns {df.columns}, got {len(names)}"
        )
    return df.toDF(*names)


def rename_by_name(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename some columns and keep the rest in place."""
    return df.withColumnsRenamed(dict(mapping))


def select_mapped_cast(
    df: DataFrame, mapping: Mapping[str, tuple[str, str | DataType]]
) -> DataFrame:
    """``select_mapped`` plus a cast per column from ``{old: (new, type)}``.

    Casts are ``try_cast``: a value that does not fit becomes NULL.
    """
    return df.select(
        *[F.col(old).try_cast(t).alias(new) for old, (new, t) in mapping.items()]
    )


def bulk_cast(df: DataFrame, columns: Iterable[str], type_name: str | DataType) -> DataFrame:
    """Cast the listed columns to one type in place, in a single projection."""
    return df.withColumns({c: F.col(c).try_cast(type_name) for c in columns})


def select_by_suffix(df: DataFrame, suffix: str) -> list[str]:
    """Names of the columns ending in ``suffix`` (such as ``_date``), in order."""
    return [c for c in df.columns if c.endswith(suffix)]


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.dropna(how="any", subset=list(columns))


def exclude_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """``NOT IN`` a literal list. Rows whose value is NULL are dropped as well."""
    return df.where(~F.col(column).isin(list(values)))


def replace_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace whole values once by ``mapping``; a replaced value is not looked up again."""
    if not mapping:
        return df
    return df.replace(dict(mapping), subset=[column])


def missing_shares(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: total rows and the missing count of each column (NULL, or NaN in floats)."""
    columns = list(columns or df.columns)
    return df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(is_missing(df, c)).alias(c) for c in columns],
    )


def drop_sparse_columns(df: DataFrame, max_share: float = 0.5) -> DataFrame:
    """Drop columns whose missing share exceeds ``max_share``; exactly equal is kept.

    One aggregate row decides the output schema, so this starts one job.
    """
    counts = missing_shares(df).first()
    total = counts["__rows"]
    if total == 0:
        return df
    keep = [c for c in df.columns if counts[c] / total <= max_share]
    return df.select(*keep)


_INTEGER_WIDTHS = [
    (ShortType(), -(2**15), 2**15 - 1),
    (IntegerType(), -(2**31), 2**31 - 1),
    (LongType(), -(2**63), 2**63 - 1),
]


# Decimal numbers, with or without an exponent; Spark's cast would also take suffixes such as 12D.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the columns as numbers and narrow each to the smallest lossless integer type.

    A value that parses as a finite number (outer blanks allowed) keeps it; any
    other text, the empty string included, becomes NULL. A column whose non-NULL
    values are all whole becomes smallint, int or bigint, the narrowest holding
    them all; otherwise double. One aggregate row picks the types.
    """
    text = {c: F.trim(F.col(c).cast("string")) for c in columns}
    parsed = {c: F.when(t.rlike(NUMBER), t).try_cast("double") for c, t in text.items()}
    finite = {c: F.when(F.abs(v) != F.lit(float("inf")), v) for c, v in parsed.items()}
    staged = df.withColumns(finite)
    stats = staged.agg(
        *[F.min(c).alias(f"{c}__min") for c in columns],
        *[F.max(c).alias(f"{c}__max") for c in columns],
        *[F.coalesce(F.bool_and(F.col(c) == F.floor(c)), F.lit(True)).alias(f"{c}__whole")
          for c in columns],
    ).first()
    out = {}
    for c in columns:
        lo, hi, whole = stats[f"{c}__min"], stats[f"{c}__max"], stats[f"{c}__whole"]
        target: DataType = DoubleType()
        if whole:
            if lo is None:
                target = ShortType()
            else:
                for t, tmin, tmax in _INTEGER_WIDTHS:
                    if lo >= tmin and hi <= tmax:
                        target = t
                        break
        # Plain digits keep all their places; a double holds only 53 bits of them.
        out[c] = F.coalesce(text[c].try_cast(target), parsed[c].try_cast(target)) if whole else finite[c]
    return df.withColumns(out)
