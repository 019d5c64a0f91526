"""How far the distributions of numeric columns move from one month to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A sketch of this size gives shares that are exact to about 0.003.
SKETCH_SIZE = 2000
# Quantiles that stand for a distribution, each for an equal share of its values.
_POINTS = 400
_SHARES = [(i + 0.5) / _POINTS for i in range(_POINTS)]


def drift_by_month(rows: DataFrame, columns: Sequence[str], year: str, month: str) -> DataFrame:
    """Distance between each month's and the month before's distribution of every column.

    0 means equal distributions, 1 that they don't overlap; the result is within
    0.01 of the exact distance. NULL and NaN are no values. A column needs values
    in both months to have a row. Returns column_name, report_year, report_month
    and distance.

    Each month becomes one small mergeable sketch per column, all in one pass;
    what follows works on a few hundred quantiles of each.
    """
    number = (F.col(year) * 12 + F.col(month) - 1).cast("int")
    sketches = (rows.where(F.col(year).isNotNull() & F.col(month).isNotNull()).groupBy(number.alias("at"))
                .agg(*[F.kll_sketch_agg_double(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(SKETCH_SIZE)).alias(c)
                       for c in columns]))
    each = (sketches.select("at", F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("sketch")) for c in columns])))
            .where(F.col("sketch").isNotNull() & (F.kll_sketch_get_n_double("sketch") > 0)))
    points = each.select("column_name", "at", F.explode(F.kll_sketch_get_quantile_double("sketch", F.lit(_SHARES))).alias("x"))
    # A month's points count up for itself and down for the month after it. Their running
    # sum is how far the two shares of values up to x are apart.
    both = points.select("column_name", "x", F.explode(F.array(F.struct(F.col("at").alias("at"), F.lit(1).alias("side")),
                                                               F.struct((F.col("at") + 1).alias("at"), F.lit(-1).alias("side")))).alias("m"))
    steps = (both.groupBy("column_name", "m.at", "x")
             .agg(F.sum("m.side").alias("step"), F.max("m.side").alias("later"), F.min("m.side").alias("earlier")))
    upwards = Window.partitionBy("column_name", "at").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    gaps = (steps.withColumn("gap", F.abs(F.sum("step").over(upwards)) / F.lit(float(_POINTS)))
            .groupBy("column_name", "at").agg(F.max("gap").alias("distance"), F.max("later").alias("later"), F.min("earlier").alias("earlier")))
    return (gaps.where((F.col("later") == 1) & (F.col("earlier") == -1))
            .select("column_name", F.floor(F.col("at") / 12).cast("smallint").alias("report_year"),
                    (F.col("at") % 12 + 1).cast("smallint").alias("report_month"), "distance"))
