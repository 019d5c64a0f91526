"""Tables stored so that a filter on any of a few columns reads only some of their blocks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import bounded_broadcasts
from starforge.sources.sinks import write_parquet

ROWS_PER_BLOCK = 1_000_000
_BITS = 12


def _places(rows: DataFrame, column: str) -> DataFrame:
    """Each value of a column with the share of rows below it, as a whole number of a few bits, and its rank.

    Values with many rows take up much room, so that the others don't crowd one
    end. The window runs over the column's different values, not over its rows.
    """
    counts = rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    upwards = Window.orderBy("value")
    below = F.sum("n").over(upwards.rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("value", F.floor(F.coalesce(below, F.lit(0)) * F.lit(1 << _BITS) / total).alias("place"),
                         F.row_number().over(upwards).alias("rank"))


def _curve(places: Sequence[Column]) -> Column:
    """Place on a space-filling curve: the bits of all columns' places in turn, the highest first."""
    bits = [F.shiftleft(F.shiftright(p, bit).bitwiseAND(F.lit(1).cast("long")), bit * len(places) + i)
            for bit in range(_BITS) for i, p in enumerate(places)]
    return reduce(Column.__add__, bits)


def store_clustered(rows: DataFrame, path: str, columns: Sequence[str], tie: str, rows_per_block: int = ROWS_PER_BLOCK) -> None:
    """Store rows that are near in all ``columns`` together, replacing what is at ``path``.

    A block is a file. ``tie`` is a column with many values; it divides rows that
    are equal in all ``columns``, however many they are.
    """
    sides = bounded_broadcasts({c: _places(rows, c) for c in columns}, materialize=True)
    blocks = max(1, -(-rows.count() // rows_per_block))
    keyed = rows
    for i, c in enumerate(columns):
        side = sides[c].select(F.col("value").alias(f"__value{i}"), F.col("place").alias(f"__place{i}"))
        keyed = keyed.join(side, keyed[c].eqNullSafe(side[f"__value{i}"]), "left")
    keyed = keyed.withColumn("__curve", _curve([F.col(f"__place{i}") for i in range(len(columns))]))
    write_parquet(keyed.repartitionByRange(blocks, "__curve", tie).sortWithinPartitions("__curve", tie).select(*rows.columns), path)


def blocks_to_read(stored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How many of a stored table's blocks a filter on one value must read, on average: (column_name, blocks, to_read).

    The others can be skipped by their smallest and largest value. A block must
    be read for every value between these two, so their ranks say for how many.
    """
    ends = (stored.groupBy(F.col("_metadata.file_path").alias("block"))
            .agg(*[f(c).alias(f"{f.__name__}_{i}") for i, c in enumerate(columns) for f in (F.min, F.max)]))
    reports = []
    for i, c in enumerate(columns):
        rank = _places(stored.where(F.col(c).isNotNull()), c).select("value", "rank")
        low, high = rank.withColumnRenamed("rank", "low"), rank.withColumnRenamed("rank", "high")
        met = ends.join(low, F.col(f"min_{i}") == low["value"]).drop("value").join(high, F.col(f"max_{i}") == high["value"])
        values = rank.agg(F.max("rank").alias("values"))
        reports.append(met.agg(F.count(F.lit(1)).alias("blocks"), F.sum(F.col("high") - F.col("low") + 1).alias("reads"))
                       .withColumn("values", F.lit(values.first()[0]))
                       .select(F.lit(c).alias("column_name"), "blocks", (F.col("reads") / F.col("values")).alias("to_read")))
    return reduce(DataFrame.unionAll, reports)
