"""Exploration jobs over the raw sources: profiles, samples, previews and typing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.columns import coerce_numeric, drop_sparse_columns, rename_positional
from starforge.operators.dedupe import preview_rows
from starforge.operators.profile import describe_column, missing_matrix, missing_profile
from starforge.operators.sample import sample_exact, sample_fraction
from starforge.sources.readers import select_period
from starforge.sources.tables import Inputs

# Width of the record-id blocks of the missing-value matrix.
MATRIX_BLOCK = 10_000


def run_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_profile(Inputs(spark, data_dir).arrival_records)


def run_missing_profile_us_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value percentages of the airport list per country segment."""
    return missing_profile(Inputs(spark, data_dir).airport_codes, nan_is_missing=False,
                           segment="iso_country")


def run_missing_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    block = F.floor(F.col("cicid") / F.lit(MATRIX_BLOCK)).cast("bigint")
    return missing_matrix(Inputs(spark, data_dir).arrival_records, block)


def run_describe_local_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_column(Inputs(spark, data_dir).airport_codes, "local_code")


def run_arrivals_sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 1% sample of the raw forms keyed on record id, at most 10,000 rows."""
    return sample_fraction(Inputs(spark, data_dir).arrival_records, 0.01, ["cicid"],
                           seed=42, cap=10_000)


def run_arrivals_sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_exact(Inputs(spark, data_dir).arrival_records, 10_000, seed=42)


def run_preview_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview_rows(Inputs(spark, data_dir).arrival_records, 10)


def run_arrivals_for_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw forms of report month ``apr16``."""
    return select_period(Inputs(spark, data_dir).arrival_records, "apr16")


def run_coerce_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Inputs(spark, data_dir).arrival_records.select("dtadfile", "fltno", "insnum")
    return coerce_numeric(raw, ["dtadfile", "fltno", "insnum"])


def run_drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_sparse_columns(Inputs(spark, data_dir).arrival_records, 0.5)


def run_rename_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    return rename_positional(Inputs(spark, data_dir).country_codes,
                             ["country_code", "country_name"])
