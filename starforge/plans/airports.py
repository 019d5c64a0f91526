"""Airport list: cleaning, the airport dimension and the keep-last variant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import max_length_ok, region_suffix
from starforge.operators.columns import require_not_null
from starforge.operators.dedupe import dedupe_by_key, dedupe_keep_last
from starforge.operators.validate import dictionary_filter, dictionary_keys
from starforge.schemas import STAR
from starforge.session import run_folder
from starforge.sources.sinks import write_parquet
from starforge.sources.tables import Inputs

DIM_AIRPORT_COLUMNS = STAR["dim_us_airport"].fieldNames()


def us_only(airports: DataFrame) -> DataFrame:
    return airports.where(F.col("iso_country") == F.lit("US"))


def usable(airports: DataFrame) -> DataFrame:
    """Local code, name and region present, and a local code of at most five characters."""
    return require_not_null(airports, ["local_code", "name", "iso_region"]).where(max_length_ok("local_code", 5))


def one_per_code(airports: DataFrame) -> DataFrame:
    """One stable survivor per local code: the smallest row by the other columns."""
    return dedupe_by_key(airports, ["local_code"])


def shape_airports(airports: DataFrame) -> DataFrame:
    return airports.select(
        "local_code", "type", "name",
        F.col("elevation_ft").try_cast("float").alias("elevation_ft"),
        region_suffix("iso_region").alias("us_state_code"),
        "municipality", "coordinates")


def clean_airports(airports: DataFrame, states: DataFrame) -> DataFrame:
    """US airports with a usable code, one per code, state validated last.

    De-duplication precedes validation, so a code whose survivor has a bad
    region is dropped rather than replaced by another row.
    """
    shaped = shape_airports(one_per_code(usable(us_only(airports))))
    return dictionary_filter(shaped, {"us_state_code": dictionary_keys(states, "code")})


def airports_keep_last(airports: DataFrame) -> DataFrame:
    """The row with the greatest ident per (type, name, region), NULLs equal."""
    return dedupe_keep_last(airports, ["type", "name", "iso_region"], ["ident"])


def run_clean_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return clean_airports(inputs.airport_codes, inputs.state_codes)


def run_dim_us_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the airport dimension; return it."""
    path = f"{run_folder(spark, 'dims')}/dim_us_airport"
    write_parquet(run_clean_airports(spark, data_dir), path)
    return spark.read.schema(STAR["dim_us_airport"]).parquet(path)


def run_airports_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    return airports_keep_last(Inputs(spark, data_dir).airport_codes)
