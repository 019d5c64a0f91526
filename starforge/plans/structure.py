"""What the feed's tables reveal about themselves: keys, references between columns, and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.discovery import included_columns, minimal_keys
from starforge.operators.drift import drift_by_month
from starforge.plans.star import star_with_dates
from starforge.schemas import RAW_ARRIVALS
from starforge.sources.tables import Inputs

# The sources that come without a declared key.
SIDE_SOURCES = ["city_demographics", "airport_codes", "country_temperatures", "city_temperatures"]


def run_included_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """References that the star tables' values allow, declared or not."""
    tables = star_with_dates(spark, data_dir)
    return included_columns({"arrivals_fact" if t == "fact_immigration" else t: df for t, df in tables.items()})


def run_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every smallest key of each side source."""
    inputs = Inputs(spark, data_dir)
    rows = [(t, key) for t in SIDE_SOURCES for key in minimal_keys(inputs.table(t))]
    return spark.createDataFrame(rows, "table_name string, key_columns array<string>")


def run_column_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of every numeric column of the raw arrival forms."""
    columns = [f.name for f in RAW_ARRIVALS if f.dataType.typeName() == "double" and f.name not in ("i94yr", "i94mon")]
    return drift_by_month(Inputs(spark, data_dir).arrival_records, columns, "i94yr", "i94mon")
