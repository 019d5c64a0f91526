"""Profiling: missing values, column summaries and table shapes.

Each profile is one aggregate over its input (one scan), unpivoted into rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.numbers import is_missing
from starforge.session import checkpointed


def _unpivot(df: DataFrame, ids: Sequence[str], columns: Sequence[str], value: str) -> DataFrame:
    return df.unpivot(list(ids), list(columns), "column_name", value)


def missing_profile(
    df: DataFrame, nan_is_missing: bool = True, segment: str | None = None
) -> DataFrame:
    """Percent of missing values per column, rounded half-to-even to a whole
    number; only columns whose rounded value is above 0.

    Missing is NULL, or NaN in floating-point columns unless ``nan_is_missing``
    is off. With ``segment``, the profile is computed per value of that column
    (NULL being a segment of its own) over the other columns.
    """
    columns = [c for c in df.columns if c != segment]
    test = (lambda c: is_missing(df, c)) if nan_is_missing else (lambda c: F.col(c).isNull())
    aggs = [F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(test(c)).cast("bigint").alias(c) for c in columns]]
    if segment is None:
        counts = df.agg(*aggs)
        ids: list[str] = ["__rows"]
    else:
        counts = df.groupBy(F.col(segment).alias("segment")).agg(*aggs)
        ids = ["segment", "__rows"]
    rows = _unpivot(counts, ids, columns, "__missing")
    pct = F.bround(F.col("__missing") / F.col("__rows") * F.lit(100.0), 0).cast("int")
    keep = [c for c in ids if c != "__rows"]
    return (rows.select(*keep, "column_name", pct.alias("missing_pct"))
            .where(F.col("missing_pct") > 0))


def missing_matrix(df: DataFrame, block: F.Column) -> DataFrame:
    """Missing share per (block, column) for the columns missing anywhere.

    Shares of 0 are kept for those columns. The per-block counts (one row per
    block) are kept as a checkpoint; one aggregate over them tells which
    columns are missing anywhere, and only those are unpivoted.
    """
    columns = list(df.columns)
    counts = checkpointed(df.groupBy(block.alias("block")).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(is_missing(df, c)).cast("bigint").alias(c) for c in columns]))
    totals = counts.agg(*[F.sum(c).alias(c) for c in columns]).first()
    present = [c for c in columns if totals[c]]
    if not present:
        return counts.select(F.col("block"), F.lit(None).cast("string").alias("column_name"),
                             F.lit(None).cast("double").alias("missing_share")).limit(0)
    rows = _unpivot(counts, ["block", "__rows"], present, "__missing")
    return rows.select("block", "column_name",
                       (F.col("__missing") / F.col("__rows")).alias("missing_share"))


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """Count, distinct count, most frequent value (ties to the smallest) and its frequency."""
    freq = (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")))
    top = F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value")))
    return freq.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        top.alias("__top"),
    ).select("count", "unique", F.col("__top.value").alias("top"),
             (-F.col("__top.neg")).cast("bigint").alias("freq"))


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table: position, name, type, row and column counts.

    Schemas are metadata; the row counts are one aggregate per table, unioned
    into a single job.
    """
    spark = next(iter(tables.values())).sparkSession
    schema_rows = [
        (name, i + 1, f.name, f.dataType.simpleString(), len(df.columns))
        for name, df in tables.items() for i, f in enumerate(df.schema.fields)
    ]
    schemas = spark.createDataFrame(
        schema_rows, "table_name string, position int, column_name string, data_type string, "
                     "column_count int")
    counts = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("__table"), "row_count")
        counts = c if counts is None else counts.unionAll(c)
    joined = schemas.join(F.broadcast(counts), schemas["table_name"] == counts["__table"])
    return joined.select("table_name", "position", "column_name", "data_type", "row_count",
                         "column_count")


def non_empty_flags(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, has_rows): 1 if the table has a row; each test reads at most one row."""
    out = None
    for name, df in tables.items():
        flag = df.limit(1).agg(F.count(F.lit(1)).cast("int").alias("has_rows")).select(
            F.lit(name).alias("table_name"), "has_rows")
        out = flag if out is None else out.unionAll(flag)
    return out
