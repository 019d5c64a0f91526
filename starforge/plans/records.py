"""Repeated and corrected arrival forms.

A form can arrive more than once (whole-row repeats) or be corrected later
(same record id, other values). Most forms arrive once: these are told apart by
their ids alone, and only the others are compared as whole rows. Every job here
aggregates with map-side combining, so a record id or a row repeated very many
times is collapsed inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.arrivals import build_fact, model_inputs
from starforge.operators.columns import bulk_cast
from starforge.operators.dedupe import duplicate_rows, split_repeated
from starforge.sources.tables import Inputs


def repeated_records(raw: DataFrame, report: tuple[str, ...] = ("cicid", "i94yr", "i94mon")) -> DataFrame:
    """Distinct whole rows occurring more than once, with their number of copies.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    _, repeated = split_repeated(raw, report)
    counts = repeated.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1).select(*report, "copies")


def corrected_records(raw: DataFrame, key: str = "cicid") -> DataFrame:
    """Record ids with two or more distinct versions and the columns that differ.

    A column differs when its non-NULL values are not all equal, or when some
    versions have it NULL and others do not.
    """
    versions = split_repeated(raw, [key])[1].distinct()
    others = [c for c in raw.columns if c != key]
    aggs = [F.count(F.lit(1)).alias("versions")]
    for c in others:
        aggs += [F.min(c).alias(f"__min_{c}"), F.max(c).alias(f"__max_{c}"),
                 F.count(c).alias(f"__n_{c}")]
    per_key = versions.groupBy(key).agg(*aggs).where(F.col("versions") >= 2)
    differs = {
        c: (F.col(f"__min_{c}") != F.col(f"__max_{c}"))
        | ((F.col(f"__n_{c}") > 0) & (F.col(f"__n_{c}") < F.col("versions")))
        for c in others
    }
    names = F.array(*[F.when(F.coalesce(d, F.lit(False)), F.lit(c)) for c, d in differs.items()])
    changed = F.array_sort(F.filter(names, lambda x: x.isNotNull()))
    return per_key.select(key, "versions", changed.alias("changed_columns"))


def latest_version(raw: DataFrame, key: str = "cicid", order: str = "depdate") -> DataFrame:
    """One row per record id: the version with the greatest ``order`` value.

    NULLs rank lowest (so a single version with a departure wins), and ties go
    to the smallest version by the remaining columns in table order, NULLs
    first. Exact repeats are identical and collapse by themselves. A single
    ``min`` over a struct picks the winner, combined map-side.
    """
    rest = [c for c in raw.columns if c not in (key, order)]
    rank = F.struct(
        F.col(order).isNull().alias("__missing"),
        (-F.col(order)).alias("__neg"),
        *[F.col(c) for c in rest],
        F.col(order),
    )
    once, repeated = split_repeated(raw, [key])
    return once.unionAll(repeated.groupBy(key).agg(F.min(rank).alias("__keep"))
                         .select(key, *[F.col(f"__keep.{c}").alias(c) for c in rest + [order]])
                         .select(*raw.columns))


def run_repeated_arrival_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_records(Inputs(spark, data_dir).arrival_records)


def run_corrected_arrival_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return corrected_records(Inputs(spark, data_dir).arrival_records)


def run_latest_arrival_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_version(Inputs(spark, data_dir).arrival_records)


def run_demographic_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repeat of a (city, state, race) beyond its first occurrence."""
    return duplicate_rows(Inputs(spark, data_dir).city_demographics, ["city", "state", "race"])


def returning_travellers(fact: DataFrame) -> DataFrame:
    """Admission numbers seen in two or more report months, with their months, ports and number of forms.

    Forms are first reduced to one row per traveller, month, port and id, so
    repeated rows and frequent travellers are combined before they are shuffled.
    """
    month = (F.col("report_year").cast("int") * 100 + F.col("report_month")).alias("month")
    seen = fact.where(F.col("admission_number").isNotNull()).select("admission_number", month, "us_airport_code", "id").distinct()
    return (seen.groupBy("admission_number").agg(
        F.sort_array(F.collect_set("month")).alias("months"),
        F.sort_array(F.collect_set("us_airport_code")).alias("ports"), F.count_distinct("id").alias("forms"))
        .where(F.size("months") > 1))


def fact_with_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of all arrival forms and of the further forms of travellers who came back."""
    raw, bindings = model_inputs(spark, data_dir)
    more = spark.read.parquet(f"{data_dir}/return_arrivals.parquet")  # whole numbers where the others have doubles
    numbers = [f.name for f in raw.schema if f.dataType.typeName() == "double"]
    return build_fact(raw.unionByName(bulk_cast(more, numbers, "double")), bindings)


def run_returning_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat visitors among all forms."""
    return returning_travellers(fact_with_returns(spark, data_dir))
