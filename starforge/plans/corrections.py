"""Arrival forms that are corrected, rejected or still open.

- ``merge_delivery`` keeps the stored fact at one current row per form id while
  repeated and corrected forms arrive month after month.
- ``quarantine`` divides forms into valid facts and rejected forms with reasons.
- ``present_by_day`` counts who stays in each state on each day.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starforge.operators.validate import KeySet, rule_flags
from starforge.plans.arrivals import (
    ARRIVAL_RULES, arrival_bindings, build_fact, model_inputs, read_fact, read_raw_arrivals, type_arrivals,
    with_stay_days,
)
from starforge.plans.records import latest_version
from starforge.plans.refresh import extend_dates, report_months
from starforge.session import bounded_broadcast, checkpointed, run_folder
from starforge.sources.sinks import write_parquet
from starforge.sources.tables import Inputs

MONTH = ["report_year", "report_month"]

# Ids are small, so more of them than of whole rows may be sent to every task: some 60 MB.
KEYS_TO_BROADCAST = 1_000_000


def merge_delivery(
    spark: SparkSession, delivered: DataFrame, year: int, month: int, warehouse: str, bindings: Mapping[str, KeySet],
) -> None:
    """Merge the raw forms of one report month into the fact under ``warehouse``.

    The current version of an id is the newest of all deliveries so far; if it
    is invalid, the id has no fact. Only months that hold or get a delivered id
    are written again. Merging a delivery once more, for instance after a run
    that stopped midway, gives the same table, and so does any order.

    ``versions`` gets the newest version of each delivered id, valid or not, once
    its facts are stored. So forms found there are merged already. Of everything
    stored before only the ids are shuffled; whole rows are read for the few ids
    that come again.
    """
    versions, fact_path = f"{warehouse}/versions", f"{warehouse}/fact_immigration"
    # latest_version reads its rows four times: give it stored copies of only the rows that it compares.
    newest = latest_version(checkpointed(delivered))
    known, stored = _stored(read_fact, spark, fact_path), _stored(read_raw_arrivals, spark, versions)
    if stored is not None:
        same_month = stored.where((F.col("i94yr") == float(year)) & (F.col("i94mon") == float(month)))
        if not same_month.isEmpty():
            newest = newest.subtract(same_month)
    newest = checkpointed(newest)
    if known is not None and newest.isEmpty():
        return
    seen = [df.select(F.col(key).cast("bigint").alias("__id")) for df, key in ((stored, "cicid"), (known, "id")) if df is not None]
    rivals = newest
    if seen:
        ids = newest.select(F.col("cicid").cast("bigint").alias("__id"))
        again = bounded_broadcast(reduce(DataFrame.unionAll, seen).join(ids, "__id", "left_semi").distinct(), KEYS_TO_BROADCAST, materialize=True)
        if stored is not None:
            earlier = checkpointed(stored.join(again, stored["cicid"].cast("bigint") == again["__id"], "left_semi"))
            rivals = newest.unionByName(earlier)
    renewed = checkpointed(build_fact(latest_version(rivals), bindings))
    months = {tuple(r) for r in renewed.select(*MONTH).distinct().collect()}  # a few report months
    written = renewed
    if known is None:  # the first delivery
        months = months or {(year, month)}
    else:
        months |= {tuple(r) for r in known.join(again, known["id"] == again["__id"], "left_semi").select(*MONTH).distinct().collect()}
        touched = (F.col("report_year").cast("int") * 100 + F.col("report_month")).isin([y * 100 + m for y, m in months])
        written = checkpointed(known.where(touched).join(again, known["id"] == again["__id"], "left_anti")).unionByName(renewed)
    # Each month's own folder is overwritten, so a month without valid forms becomes empty.
    for y, m in sorted(months):
        (written.where((F.col("report_year") == y) & (F.col("report_month") == m)).drop(*MONTH)
         .write.mode("overwrite").parquet(f"{fact_path}/report_year={y}/report_month={m}"))
    extend_dates(spark, renewed, f"{warehouse}/dim_date")
    newest.write.mode("append").parquet(versions)


def _stored(read, spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, or None before the first delivery."""
    try:
        return read(spark, path)
    except AnalysisException:
        return None


def run_merge_arrival_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every report month in order, then the first once more; return the fact."""
    warehouse = run_folder(spark, "corrections")
    raw, bindings = model_inputs(spark, data_dir)
    months = report_months(raw)
    for year, month in months + months[:1]:
        delivered = raw.where((F.col("i94yr") == float(year)) & (F.col("i94mon") == float(month)))
        merge_delivery(spark, delivered, year, month, warehouse, bindings)
    return read_fact(spark, f"{warehouse}/fact_immigration")


def judged_forms(raw: DataFrame, bindings: Mapping[str, KeySet]) -> tuple[DataFrame, DataFrame]:
    """Valid forms as facts, and the others raw with ``failed_columns``, every column whose code no dictionary has. Ports are validated too."""
    rules = sorted([*ARRIVAL_RULES, "us_airport_code"])
    whole = raw.withColumn("__raw", F.struct(*raw.columns))
    flagged = rule_flags(type_arrivals(whole, keep=["__raw"]), bindings, rules)
    failed = F.filter(F.array(*[F.when(~F.col(f"__ok_{c}"), F.lit(c)) for c in rules]), lambda c: c.isNotNull())
    judged = flagged.withColumn("failed_columns", failed).drop(*[f"__ok_{c}" for c in rules])
    return (with_stay_days(judged.where(F.size("failed_columns") == 0).drop("__raw", "failed_columns")),
            judged.where(F.size("failed_columns") > 0).select("__raw.*", "failed_columns"))


def quarantine(spark: SparkSession, raw: DataFrame, bindings: Mapping[str, KeySet], folder: str) -> DataFrame:
    """Store valid forms as facts and the others, raw, with all columns that fail; return the rejected ones.

    The tables are ``accepted`` and ``rejected`` under ``folder``.
    """
    accepted, rejected = judged_forms(raw, bindings)
    write_parquet(accepted, f"{folder}/accepted", partition_by=MONTH)
    write_parquet(rejected, f"{folder}/rejected")
    rejected = spark.read.parquet(f"{folder}/rejected")
    return type_arrivals(rejected, keep=["failed_columns"]).select("id", *MONTH, "failed_columns")


def run_quarantine_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected arrival forms with every reason."""
    inputs = Inputs(spark, data_dir)
    return quarantine(spark, inputs.arrival_records, arrival_bindings(inputs, validate_ports=True),
                      run_folder(spark, "quarantine"))


def present_by_day(fact: DataFrame) -> DataFrame:
    """Travellers present and overdue per state and day, from facts with one row per form.

    A stay counts from arrival through departure, or through the latest arrival
    day of all forms if it is open or longer. Each stay adds one where it begins
    and takes one away after it ends; running sums over these few daily changes
    give the counts, so no stay is expanded into its days.
    """
    stays = checkpointed(fact.select("us_state_code", "arrival_date", "departure_date", "allowed_stay_date"))
    last = F.lit(stays.agg(F.max("arrival_date")).first()[0]).cast("date")
    until = F.least(F.coalesce("departure_date", last), last)
    late_from = F.greatest(F.col("arrival_date"), F.date_add("allowed_stay_date", 1))
    late = F.col("allowed_stay_date").isNotNull() & (late_from <= until)

    def change(day, present, overdue):
        return F.struct(day.alias("day"), F.lit(present).alias("p"), F.lit(overdue).alias("o"))

    changes = F.concat(
        F.array(change(F.col("arrival_date"), 1, 0), change(F.date_add(until, 1), -1, 0)),
        F.when(late, F.array(change(late_from, 0, 1), change(F.date_add(until, 1), 0, -1)))
        .otherwise(F.array().cast("array<struct<day:date,p:int,o:int>>")))
    daily = (stays.where(F.col("arrival_date") <= until).select("us_state_code", F.inline(changes))
             .groupBy("us_state_code", "day").agg(F.sum("p").alias("p"), F.sum("o").alias("o")))
    by_day = Window.partitionBy("us_state_code").orderBy("day")
    levels = daily.select("us_state_code", "day", F.lead("day").over(by_day).alias("next"),
                          F.sum("p").over(by_day).alias("present"), F.sum("o").over(by_day).alias("overdue"))
    return (levels.where(F.col("present") > 0)
            .select("us_state_code", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "present", "overdue"))


def run_travellers_present_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence per state and day, by the current version of every form."""
    raw, bindings = model_inputs(spark, data_dir)
    return present_by_day(build_fact(latest_version(raw), bindings))
