"""Forms that were set aside are loaded once the code dictionaries know their codes.

A folder holds one delivery of arrival forms. Its first load divides them into
facts and rejected forms; each replay validates the forms that are still
rejected, and those alone, against newer dictionaries. Every load writes its
facts and what it leaves rejected into folders of its own, and is entered in
``loads`` last. So a load that stopped midway doesn't count, and the next one
writes its folders again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from starforge.operators.validate import KeySet
from starforge.plans.arrivals import read_raw_arrivals
from starforge.plans.corrections import MONTH, judged_forms
from starforge.schemas import RAW_ARRIVALS, STAR
from starforge.sources.sinks import write_parquet


def _last_load(spark: SparkSession, folder: str) -> int | None:
    """Number of the newest complete load: 0 for the first one, None before it."""
    try:
        return spark.read.schema("load int").parquet(f"{folder}/loads").agg(F.max("load")).first()[0]
    except AnalysisException:  # nothing is loaded yet
        return None


def _load(spark: SparkSession, raw: DataFrame, bindings: Mapping[str, KeySet], folder: str, number: int) -> None:
    accepted, rejected = judged_forms(raw, bindings)
    write_parquet(accepted, f"{folder}/accepted/load={number}", partition_by=MONTH)
    write_parquet(rejected, f"{folder}/rejected/load={number}")
    spark.range(number, number + 1, numPartitions=1).select(F.col("id").cast("int").alias("load")).write.mode("append").parquet(f"{folder}/loads")


def load_delivery(spark: SparkSession, raw: DataFrame, bindings: Mapping[str, KeySet], folder: str) -> None:
    """Load the valid forms of a delivery and set the others aside; does nothing if that is done already."""
    if _last_load(spark, folder) is None:
        _load(spark, raw, bindings, folder, 0)


def replay_rejected(spark: SparkSession, bindings: Mapping[str, KeySet], folder: str) -> None:
    """Load the rejected forms that are valid by now; the others stay set aside, with the columns that still fail."""
    last = _last_load(spark, folder)
    if last is None:
        raise ValueError(f"nothing has been loaded into {folder}")
    _load(spark, read_raw_arrivals(spark, f"{folder}/rejected/load={last}"), bindings, folder, last + 1)


def loaded_forms(spark: SparkSession, folder: str) -> DataFrame:
    """The facts of all complete loads; ``replayed`` tells those that a replay added."""
    fact = STAR["fact_immigration"]
    stored = spark.read.schema(StructType([*fact, StructField("load", IntegerType())])).parquet(f"{folder}/accepted")
    return stored.where(F.col("load") <= _last_load(spark, folder)).select(*fact.fieldNames(), (F.col("load") > 0).alias("replayed"))


def rejected_forms(spark: SparkSession, folder: str) -> DataFrame:
    """The raw forms that are still set aside, with their ``failed_columns``."""
    schema = StructType([*RAW_ARRIVALS, StructField("failed_columns", ArrayType(StringType()))])
    return spark.read.schema(schema).parquet(f"{folder}/rejected/load={_last_load(spark, folder)}")
