"""Dimensions copied from code dictionaries, and dictionary key listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.dedupe import union_distinct
from starforge.schemas import STAR
from starforge.session import run_folder
from starforge.sources.readers import DICTIONARY_BINDINGS, dictionary_registry
from starforge.sources.sinks import write_parquet
from starforge.sources.tables import DICTIONARY_TABLES, Inputs


def build_dim_arrival_type(modes: DataFrame) -> DataFrame:
    return modes.select(F.col("id").try_cast("smallint").alias("id"), "name")


def build_dim_visa_mode(modes: DataFrame) -> DataFrame:
    """The source's ``mode`` column becomes ``name``."""
    return modes.select(F.col("id").try_cast("smallint").alias("id"), F.col("mode").alias("name"))


def build_dim_visa_type(types: DataFrame) -> DataFrame:
    return types.select("code", "mode", "description")


def _stored(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    path = f"{run_folder(spark, 'dims')}/{table}"
    write_parquet(df, path)
    return spark.read.schema(STAR[table]).parquet(path)


def run_dim_arrival_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, build_dim_arrival_type(Inputs(spark, data_dir).arrival_modes),
                   "dim_arrival_type")


def run_dim_visa_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, build_dim_visa_mode(Inputs(spark, data_dir).visa_modes),
                   "dim_visa_mode")


def run_dim_visa_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, build_dim_visa_type(Inputs(spark, data_dir).visa_types),
                   "dim_visa_type")


def all_dictionary_keys(inputs: Inputs) -> DataFrame:
    """(dictionary, key) for each dictionary's first column, as text."""
    frames = []
    for name in DICTIONARY_TABLES:
        t = inputs.table(name)
        frames.append(t.select(F.lit(name).alias("dictionary"),
                               F.col(t.columns[0]).cast("string").alias("key")))
    return union_distinct(frames)


def run_dictionary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_dictionary_keys(Inputs(spark, data_dir))


def run_dictionary_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """(column_name, key) for every column bound to a dictionary."""
    inputs = Inputs(spark, data_dir)
    tables = {t: inputs.table(t) for t in {b[0] for b in DICTIONARY_BINDINGS.values()}}
    registry = dictionary_registry(tables)
    frames = [k.select(F.lit(c).alias("column_name"), F.col("key").cast("string").alias("key"))
              for c, k in registry.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionAll(f)
    return out
