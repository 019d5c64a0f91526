"""Travellers who come back soon after they left, matched while both feeds of forms arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.operators.validate import KeySet
from starforge.plans.arrivals import clean_arrivals
from starforge.schemas import RAW_ARRIVALS, WHOLE_NUMBER_ARRIVALS
from starforge.streaming.arrivals import earlier_batches, form_stream, start_stream, write_batch

WITHIN_DAYS = 90


def quick_returns(forms: DataFrame, returns: DataFrame, within: int = WITHIN_DAYS) -> DataFrame:
    """Pairs of a departure and a later arrival of the same traveller, 0 to ``within`` days apart.

    Both frames hold clean forms and may be tables or streams. Repeated forms
    add nothing; a form delivered with several departure dates counts with each.

    Besides the traveller, both sides are joined by periods of ``within`` days,
    which a departure and the next period share. So a frequent traveller's forms
    are spread over tasks, and a form meets only those of about its own time.
    """
    left = (forms.where(F.col("admission_number").isNotNull() & F.col("departure_date").isNotNull())
            .select("admission_number", "id", "departure_date").dropDuplicates())
    came = (returns.where(F.col("admission_number").isNotNull() & F.col("arrival_date").isNotNull())
            .select("admission_number", F.col("id").alias("return_id"), F.col("arrival_date").alias("return_date")).dropDuplicates())

    def period(date: str) -> F.Column:
        return F.floor(F.unix_date(date) / F.lit(within + 1))

    left = left.withColumn("period", F.explode(F.array(period("departure_date"), period("departure_date") + 1)))
    came = came.withColumnRenamed("admission_number", "number").withColumn("return_period", period("return_date"))
    days = F.date_diff("return_date", "departure_date")
    return (left.join(came, (F.col("admission_number") == F.col("number")) & (F.col("period") == F.col("return_period"))
                      & days.between(0, within))
            .select("admission_number", "id", "departure_date", "return_id", "return_date", days.alias("days_away")))


def match_quick_returns(
    spark: SparkSession,
    landing: str,
    returns_landing: str,
    bindings: Mapping[str, KeySet],
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> StreamingQuery | None:
    """Add each quick return once, whichever of its two forms lands first.

    Forms may be months late, so none is dropped: a few columns of each valid
    form with an admission number are kept in tables beside the matches. In a
    micro-batch, new forms meet all returns, and earlier forms the new returns.
    """
    forms = clean_arrivals(form_stream(spark, landing, RAW_ARRIVALS, max_files_per_trigger), bindings)
    returns = clean_arrivals(form_stream(spark, returns_landing, WHOLE_NUMBER_ARRIVALS, max_files_per_trigger), bindings)
    landed = (forms.select(F.lit(False).alias("returned"), "admission_number", "id", F.col("departure_date").alias("date"))
              .unionAll(returns.select(F.lit(True), "admission_number", "id", "arrival_date"))
              .where(F.col("admission_number").isNotNull() & F.col("date").isNotNull()))

    def publish(batch: DataFrame, batch_id: int) -> None:
        kept = f"{out_path}/forms"
        earlier = earlier_batches(batch.sparkSession, kept, batch.schema, batch_id)
        write_batch(batch.distinct().join(earlier, batch.columns, "left_anti"), kept, batch_id)
        new = batch.sparkSession.read.schema(batch.schema).parquet(f"{kept}/batch={batch_id}")
        matches = quick_returns(_left(new), _came(new.unionAll(earlier))).unionAll(quick_returns(_left(earlier), _came(new)))
        write_batch(matches, f"{out_path}/matches", batch_id)

    return start_stream(landed.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint), every)


def _left(forms: DataFrame) -> DataFrame:
    return forms.where(~F.col("returned")).withColumnRenamed("date", "departure_date")


def _came(forms: DataFrame) -> DataFrame:
    return forms.where("returned").withColumnRenamed("date", "arrival_date")


def read_quick_returns(spark: SparkSession, out_path: str) -> DataFrame:
    """The quick returns that ``match_quick_returns`` has found."""
    found = spark.read.schema("admission_number bigint, id bigint, departure_date date, return_id bigint, return_date date, "
                              "days_away int").parquet(f"{out_path}/matches")
    return found.drop("batch")
