"""The monthly refresh: rebuild the dimensions, replace one report month of
facts, extend the date dimension, and check all eight tables.

Every step is safe to repeat, so a run that stops midway can be restarted:

1. The seven dimensions not derived from the facts are rebuilt and replaced
   (written before any fact).
2. The month's facts replace only that month's partition, also if none are
   left; forms of other report months in the input are not written.
3. Dates of the month's stored facts that the date dimension lacks are
   appended (an anti join), so the dimension never loses earlier months' dates
   and a re-run adds nothing.
4. The check suite runs over the stored tables and raises once on failure.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starforge.operators.quality import Check, default_suite, require_passed, run_checks
from starforge.operators.validate import KeySet
from starforge.plans.arrivals import build_dim_date, build_fact, model_inputs, read_fact
from starforge.plans.star import dimension_frames, read_star
from starforge.schemas import STAR, STAR_TABLES
from starforge.session import run_folder
from starforge.sources.sinks import write_parquet, write_tables


def _stored_dates(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(STAR["dim_date"]).parquet(path)
    except AnalysisException:
        return None


def extend_dates(spark: SparkSession, fact: DataFrame, path: str) -> None:
    """Append the dates of ``fact`` that the stored date dimension lacks."""
    dates, existing = build_dim_date(fact), _stored_dates(spark, path)
    if existing is None:
        write_parquet(dates, path)
    else:
        known = existing.select(F.col("date").alias("__d"))
        dates.join(known, dates["date"] == F.col("__d"), "left_anti").write.mode("append").parquet(path)


def refresh_month(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    year: int,
    month: int,
    suite: list[Check] | None = None,
    raw: DataFrame | None = None,
    bindings: Mapping[str, KeySet] | None = None,
) -> DataFrame:
    """Run the monthly refresh for one report month; return the check report.

    ``raw`` may hold the month's delivered forms (for example read from the
    month's own file); by default the arrival forms of ``data_dir`` are read
    and only the requested report month is kept. Rows of other months are
    never written by this run. ``bindings`` may carry dictionary keys gathered
    earlier in the same application.
    """
    write_tables({f"{warehouse}/{table}": df
                  for table, df in dimension_frames(spark, data_dir).items()})

    all_raw, keys = model_inputs(spark, data_dir, bindings)
    month_raw = (all_raw if raw is None else raw).where((F.col("i94yr") == F.lit(float(year)))
                          & (F.col("i94mon") == F.lit(float(month))))
    fact = build_fact(month_raw, keys).where(
        (F.col("report_year") == year) & (F.col("report_month") == month))
    fact_path = f"{warehouse}/fact_immigration"
    # The month's own folder is overwritten, so a month without valid forms becomes empty.
    (fact.drop("report_year", "report_month").write.mode("overwrite")
     .parquet(f"{fact_path}/report_year={year}/report_month={month}"))

    stored_month = read_fact(spark, fact_path).where(
        (F.col("report_year") == year) & (F.col("report_month") == month))
    extend_dates(spark, stored_month, f"{warehouse}/dim_date")

    tables = read_star(spark, warehouse)
    report = run_checks(spark, suite or default_suite(STAR_TABLES), tables)
    return require_passed(report)


def report_months(raw: DataFrame) -> list[tuple[int, int]]:
    """The distinct (year, month) report periods of the raw forms, ascending.

    One row per month, so the list is small whatever the input size.
    """
    rows = (raw.select(F.col("i94yr").cast("int").alias("y"), F.col("i94mon").cast("int").alias("m"))
            .where(F.col("y").isNotNull() & F.col("m").isNotNull())
            .distinct().orderBy("y", "m").collect())
    return [(r["y"], r["m"]) for r in rows]


def run_monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every report month in order, then the first month again; return the fact."""
    warehouse = run_folder(spark, "refresh")
    raw, bindings = model_inputs(spark, data_dir)
    months = report_months(raw)
    for year, month in months + months[:1]:
        refresh_month(spark, data_dir, warehouse, year, month, bindings=bindings)
    return read_fact(spark, f"{warehouse}/fact_immigration")

