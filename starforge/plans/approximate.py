"""Approximate aggregates for very large fact tables.

Sketch-based aggregates keep a fixed-size state per group, merged map-side, so
their cost does not grow with the distinct values of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.plans.arrivals import fact_frame


def approx_distinct_per_group(
    fact: DataFrame, group: str, value: str, lg_k: int = 14, alias: str = "distinct_admissions",
) -> DataFrame:
    """Distinct non-NULL values per non-NULL group, estimated in one pass.

    Each task keeps one HyperLogLog sketch per group (``2^lg_k`` registers,
    about 0.8% error at 14), which the final aggregate merges. Small groups are
    counted exactly: a sketch lists its values until they outgrow the list.
    """
    present = fact.where(F.col(group).isNotNull())
    return present.groupBy(group).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)), F.lit(0)).cast("bigint").alias(alias))


def approx_quantiles(
    fact: DataFrame, group: str, value: str, quantiles: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles per group; the rank error is at most 1/``accuracy`` of n."""
    probs = list(quantiles.values())
    pct = F.percentile_approx(value, probs, accuracy)
    per_group = (fact.where(F.col(value).isNotNull())
                 .groupBy(group).agg(pct.alias("__q")))
    return per_group.select(group, *[F.col("__q")[i].cast("int").alias(name)
                                     for i, name in enumerate(quantiles)])


def heavy_hitters(fact: DataFrame, group: str, min_share: float) -> DataFrame:
    """Groups (non-NULL) holding at least ``min_share`` of all rows, with their counts.

    Counts are exact per group, combined map-side; the total comes from a
    window over the per-group counts, one row per distinct group.
    """
    counts = fact.groupBy(group).agg(F.count(F.lit(1)).alias("arrivals"))
    total = F.sum("arrivals").over(Window.partitionBy())
    return (counts.withColumn("__total", total)
            .where(F.col(group).isNotNull()
                   & (F.col("arrivals") >= F.lit(min_share) * F.col("__total")))
            .select(group, "arrivals"))


def run_approx_distinct_admissions_per_port(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_per_group(fact_frame(spark, data_dir), "us_airport_code",
                                     "admission_number")


def run_approx_stay_quantiles_by_visa_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_quantiles(fact_frame(spark, data_dir), "visa_type_code", "stay_days",
                            {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def run_approx_top_residence_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitters(fact_frame(spark, data_dir), "residence_country_code", 0.01)
