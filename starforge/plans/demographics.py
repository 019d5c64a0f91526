"""City demographics: cleaning and the state dimension."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import apply_to_columns, percent_of_total, round_to_decimal, upper_key
from starforge.operators.columns import select_by_suffix, select_mapped, select_mapped_cast
from starforge.operators.dedupe import pivot_measures, summarize_groups
from starforge.operators.validate import dictionary_keys, rule_flags
from starforge.schemas import STAR
from starforge.session import run_folder
from starforge.sources.sinks import write_parquet
from starforge.sources.tables import Inputs

# Race categories of the demographics source and the prefixes of their columns.
RACES = {
    "American Indian and Alaska Native": "indian",
    "Asian": "asian",
    "Black or African-American": "black",
    "Hispanic or Latino": "hispanic",
    "White": "white",
}

# Columns of the source with their clean names and types, in order.
CLEAN_COLUMNS = {
    "city": ("city", "string"), "state": ("us_state_name", "string"), "median_age": ("median_age", "float"),
    "male_population": ("male_count", "int"), "female_population": ("female_count", "int"),
    "total_population": ("total_population", "bigint"), "number_of_veterans": ("veteran_count", "int"),
    "foreign_born": ("foreigner_count", "int"), "average_household_size": ("avg_household_size", "float"),
    "state_code": ("us_state_code", "string"), "race": ("race", "string"), "count": ("race_count", "bigint"),
}

CITY_FIGURES = ["median_age", "male_count", "female_count", "total_population",
                "veteran_count", "foreigner_count", "avg_household_size"]


def clean_demographics(raw: DataFrame) -> DataFrame:
    """Rename and type the twelve columns; only the state code is changed (upper-cased)."""
    return apply_to_columns(select_mapped_cast(raw, CLEAN_COLUMNS), ["us_state_code"], upper_key)


def city_rows(clean: DataFrame) -> DataFrame:
    """One row per city (its name, state and seven figures) with a count per race.

    Races are pivoted over a fixed list, so no job discovers them; a repeated
    input row adds its race count again.
    """
    keys = ["city", "us_state_code", "us_state_name", *CITY_FIGURES]
    cities = pivot_measures(clean, keys, "race", RACES, {"race_count": "count"})
    shares = {
        f"{p}_pct": percent_of_total(f"{p}_count", "total_population")
        for p in ["male", "female", "veteran", "foreigner", *RACES.values()]
    }
    return cities.withColumns(shares)


def build_dim_us_state(clean: DataFrame) -> DataFrame:
    """One row per state: summed counts and city-averaged shares, sorted by code.

    Shares are plain means over cities (not population-weighted). NULLs are
    skipped; a measure NULL in every city stays NULL.
    """
    cities = city_rows(clean)
    shares = select_by_suffix(cities, "_pct")
    states = summarize_groups(
        cities, ["us_state_code", "us_state_name"],
        sums={**dict.fromkeys(select_by_suffix(cities, "_count"), "int"), "total_population": "bigint"},
        means={**dict.fromkeys(shares, "double"), "median_age": "float", "avg_household_size": "float"})
    return apply_to_columns(states, shares, round_to_decimal).select(*STAR["dim_us_state"].fieldNames())


def run_clean_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_demographics(Inputs(spark, data_dir).city_demographics)


def run_dim_us_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state dimension, store it sorted by state code, and return it."""
    dim = build_dim_us_state(clean_demographics(Inputs(spark, data_dir).city_demographics))
    path = f"{run_folder(spark, 'dims')}/dim_us_state"
    write_parquet(dim.orderBy("us_state_code"), path)
    return spark.read.schema(STAR["dim_us_state"]).parquet(path)


# Names of the demographics columns in analyses, in order.
ANALYSIS_NAMES = {
    "city": "city", "state": "state_name", "median_age": "median_age", "male_population": "male_population",
    "female_population": "female_population", "total_population": "total_population",
    "number_of_veterans": "veterans_count", "foreign_born": "foreigners_count",
    "average_household_size": "avg_household_size", "state_code": "state_code", "race": "race", "count": "race_count",
}


def validated_demographics(raw: DataFrame, states: DataFrame) -> DataFrame:
    """Demographics under their analysis names, without rows whose state code the dictionary lacks.

    Codes must match exactly; the share of rows removed is logged.
    """
    flagged = rule_flags(raw, {"state_code": dictionary_keys(states, "code")}, ["state_code"])
    rows, known = flagged.agg(F.count(F.lit(1)), F.count_if("__ok_state_code")).first()
    logging.getLogger(__name__).info("removed %.2f%% of %d demographic rows", 100 * (rows - known) / max(rows, 1), rows)
    return select_mapped(flagged.where("__ok_state_code"), ANALYSIS_NAMES)


def run_validated_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return validated_demographics(inputs.city_demographics, inputs.state_codes)
