"""Stays without a recorded departure: who came back and so must have left, and who is overdue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.operators.columns import bulk_cast
from starforge.operators.dedupe import split_repeated
from starforge.plans.arrivals import build_fact, model_inputs
from starforge.plans.records import latest_version
from starforge.session import checkpointed


def open_stays(forms: DataFrame) -> DataFrame:
    """Forms without a departure date, from facts with one row per form.

    ``next_arrival_date`` is the traveller's first arrival on a later day, by
    admission number, whatever became of that stay; null if there is none or
    the form has no number. ``overdue`` stays have none, and the day until
    which the traveller was admitted lies before the newest arrival of all.

    Only travellers with several forms can come back, so only their arrivals are
    put in order, reduced to the days of each traveller before: one with very
    many forms has no more rows there than days.
    """
    forms = checkpointed(forms.select("id", "admission_number", "arrival_date", "allowed_stay_date", "departure_date"))
    newest = forms.agg(F.max("arrival_date")).scalar()
    arrivals = forms.where(F.col("admission_number").isNotNull() & F.col("arrival_date").isNotNull()).select("admission_number", "arrival_date")
    days = split_repeated(arrivals, ["admission_number"])[1].distinct()
    following = days.withColumn("next_arrival_date", F.lead("arrival_date").over(
        Window.partitionBy("admission_number").orderBy("arrival_date"))).where(F.col("next_arrival_date").isNotNull())
    still_open = forms.where(F.col("departure_date").isNull()).drop("departure_date")
    overdue = F.col("next_arrival_date").isNull() & (F.col("allowed_stay_date") < newest)
    return (still_open.join(following, ["admission_number", "arrival_date"], "left")
            .select("id", "admission_number", "arrival_date", "allowed_stay_date", "next_arrival_date",
                    F.coalesce(overdue, F.lit(False)).alias("overdue")))


def run_open_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open stays among the current versions of all arrival forms and the forms of travellers who came back."""
    raw, bindings = model_inputs(spark, data_dir)
    more = spark.read.parquet(f"{data_dir}/return_arrivals.parquet")  # whole numbers where the others have doubles
    numbers = [f.name for f in raw.schema if f.dataType.typeName() == "double"]
    forms = latest_version(raw).unionByName(latest_version(bulk_cast(more, numbers, "double")))
    return open_stays(build_fact(forms, bindings))
