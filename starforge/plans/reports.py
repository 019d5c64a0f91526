"""Wide reports over the fact: all subtotals at once, unusual days, and a store that serves filters well."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.operators.clustering import ROWS_PER_BLOCK, blocks_to_read, store_clustered
from starforge.plans.arrivals import fact_frame
from starforge.schemas import STAR
from starforge.session import checkpointed, run_folder

log = logging.getLogger(__name__)

ROLLUP_COLUMNS = ["us_state_code", "residence_country_code", "visa_mode_id", "arrival_month"]

WEEKS_BEFORE = 8
# How many times the usual spread a day must be off to be reported.
UNUSUAL_SPREADS = 5


def arrivals_rollup(fact: DataFrame) -> DataFrame:
    """Arrivals by state, residence country, visa mode and month, with every subtotal.

    ``grouped_by`` names the columns that a row breaks down by: so a NULL in one
    of them is a value, in any other a subtotal. The forms are counted once; the
    subtotals are made from those counts.
    """
    counts = (fact.withColumn("arrival_month", F.trunc("arrival_date", "month")).groupBy(*ROLLUP_COLUMNS)
              .agg(F.count(F.lit(1)).alias("n")))
    names = F.array_compact(F.array(*[F.when(F.grouping(c) == 0, F.lit(c)) for c in ROLLUP_COLUMNS]))
    return counts.cube(*ROLLUP_COLUMNS).agg(names.alias("grouped_by"), F.sum("n").alias("arrivals"))


def _median(values: F.Column) -> F.Column:
    """The median of eight numbers; NULL for fewer than five."""
    in_order = F.sort_array(values)
    low, high = (F.get(in_order, F.lit(i)) for i in (WEEKS_BEFORE // 2 - 1, WEEKS_BEFORE // 2))
    return (low + high) / F.lit(2.0)


def unusual_arrival_days(fact: DataFrame) -> DataFrame:
    """Days on which a port's arrivals are far from those of the eight weeks before, same weekday.

    ``usual`` is the median of those eight days and ``spread`` their median
    distance from it, at least 1, so single odd days don't move them. Days
    without arrivals count as 0. Windows run over one port's days.
    """
    months = F.make_date("report_year", "report_month", F.lit(1))
    first, last = fact.agg(F.min(months), F.last_day(F.max(months))).first()
    if first is None:
        first, last = "1970-01-01", "1970-01-01"
    counts = (fact.where(F.col("arrival_date").between(F.lit(first), F.lit(last))).groupBy("us_airport_code", "arrival_date")
              .agg(F.count(F.lit(1)).alias("n")))
    calendar = fact.select("us_airport_code").distinct().select(
        "us_airport_code", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("arrival_date"),
        F.lit(0).cast("long").alias("n"))
    days = counts.unionAll(calendar).groupBy("us_airport_code", "arrival_date").agg(F.sum("n").alias("arrivals"))
    weeks = Window.partitionBy("us_airport_code", F.dayofweek("arrival_date")).orderBy("arrival_date").rowsBetween(-WEEKS_BEFORE, -1)
    judged = days.withColumn("before", F.collect_list("arrivals").over(weeks)).where(F.size("before") == WEEKS_BEFORE)
    usual = judged.withColumn("usual", _median(F.col("before")))
    spread = F.greatest(_median(F.transform("before", lambda x: F.abs(x - F.col("usual")))), F.lit(1.0))
    return (usual.withColumn("spread", spread)
            .where(F.abs(F.col("arrivals") - F.col("usual")) > F.lit(UNUSUAL_SPREADS) * F.col("spread"))
            .select("us_airport_code", "arrival_date", "arrivals", "usual", "spread"))


def store_clustered_fact(spark: SparkSession, fact: DataFrame, path: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Store the fact so that one port or one day is read from few blocks, and log from how many; return the stored fact."""
    columns = ["us_airport_code", "arrival_date"]
    store_clustered(fact, path, columns, "id", rows_per_block)
    stored = spark.read.schema(STAR["fact_immigration"]).parquet(path)
    for column, blocks, to_read in blocks_to_read(stored, columns).collect():
        log.info("a filter on one %s reads %.1f of %d blocks", column, to_read, blocks)
    return stored


def run_arrivals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals_rollup(fact_frame(spark, data_dir))


def run_unusual_arrival_days(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["us_airport_code", "arrival_date", "report_year", "report_month"]
    return unusual_arrival_days(fact_frame(spark, data_dir).select(*columns))


def run_clustered_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clustered fact of a data folder; return it."""
    fact = checkpointed(fact_frame(spark, data_dir))  # it is read for its values' places, its size and its order
    return store_clustered_fact(spark, fact, f"{run_folder(spark, 'clustered')}/fact_immigration")
