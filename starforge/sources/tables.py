"""Access to the input tables of one data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.schemas import INPUTS

# Raw sources of the monthly job and the code dictionaries that validate them.
RAW_TABLES = [
    "arrival_records", "city_demographics", "airport_codes", "country_temperatures",
    "city_temperatures", "code_labels", "port_codes", "country_codes", "state_codes",
    "visa_modes", "visa_types", "arrival_modes",
]

DICTIONARY_TABLES = [
    "country_codes", "state_codes", "port_codes", "arrival_modes", "visa_modes", "visa_types",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table under its declared schema (no footer inference);
    columns are pruned and filters pushed to the scan by the planner."""
    schema = INPUTS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


class Inputs:
    """Lazy, attribute-style access to the tables of a data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
