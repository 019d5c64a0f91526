"""Continuous ingest of arrival forms as files land in a folder.

Each job reads the landing folder as a file stream under the declared raw
schema and keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off without losing or repeating a form. Jobs either drain what has
landed and stop, or run on an interval. Dictionaries are static tables joined to
every micro-batch by broadcast.

What must be remembered from one micro-batch to the next is kept in tables, with
a folder for each batch that a repeated batch replaces. So it needs no memory on
the executors, and no files for each of many state partitions in every batch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from starforge.operators.validate import KeySet
from starforge.plans.analyses import arrivals_by_port_and_day
from starforge.plans.arrivals import build_fact
from starforge.schemas import RAW_ARRIVALS, STAR


def form_stream(spark: SparkSession, landing: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The forms that land in a folder, as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def arrival_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return form_stream(spark, landing, RAW_ARRIVALS, max_files_per_trigger)


def start_stream(writer, every: str | None) -> StreamingQuery | None:
    """Start the query. Without ``every`` it processes everything that has
    landed and stops (returning None once done); with ``every`` (such as
    ``"1 minute"``) it keeps running on that interval and the running query is
    returned to the caller."""
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return None


def write_batch(rows: DataFrame, table_path: str, batch_id: int) -> None:
    """Store what a micro-batch adds to a table; the same batch once more replaces it."""
    rows.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")


def earlier_batches(spark: SparkSession, table_path: str, schema: StructType, batch_id: int) -> DataFrame:
    """The rows that micro-batches before this one have stored."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(StructType([*schema, StructField("batch", LongType())])).parquet(table_path)
    return stored.where(F.col("batch") < batch_id).drop("batch")


def ingest_to_fact(
    spark: SparkSession,
    landing: str,
    bindings: Mapping[str, KeySet],
    fact_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> StreamingQuery | None:
    """Clean, validate and append every new form to the fact folder.

    The file sink commits each micro-batch atomically with the checkpoint, so
    after a restart every form is in the fact exactly once; repeated forms in
    the input stay repeated, as in the batch build.
    """
    fact = build_fact(arrival_stream(spark, landing, max_files_per_trigger), bindings)
    writer = (fact.writeStream.format("parquet")
              .partitionBy("report_year", "report_month")
              .option("path", fact_path).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return start_stream(writer, every)


def read_stream_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The committed rows of a streamed fact folder, in declared order and types."""
    fact = STAR["fact_immigration"]
    return spark.read.schema(fact).parquet(fact_path).select(*fact.fieldNames())


def maintain_port_daily_counts(
    spark: SparkSession,
    landing: str,
    bindings: Mapping[str, KeySet],
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> StreamingQuery | None:
    """Keep daily arrivals per port up to date, across restarts.

    No watermark is set: a late form still counts on its arrival day, so no
    row is discarded for lateness. Each micro-batch stores what it adds to the
    ports and days that it has forms of; ``read_port_daily_counts`` sums this up.
    """
    fact = build_fact(arrival_stream(spark, landing, max_files_per_trigger), bindings)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(arrivals_by_port_and_day(batch), table_path, batch_id)

    return start_stream(fact.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint), every)


def read_port_daily_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The current arrivals per port and day of a table that ``maintain_port_daily_counts`` keeps."""
    added = spark.read.schema("us_airport_code string, arrival_date date, arrivals bigint").parquet(table_path)
    return added.groupBy("us_airport_code", "arrival_date").agg(F.sum("arrivals").alias("arrivals"))


def dedupe_stream(
    spark: SparkSession,
    landing: str,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> StreamingQuery | None:
    """Pass on each distinct raw form once, also across restarts.

    Whole-row identity is the key (NULL equals NULL, NaN equals NaN), so later
    corrections with other values are distinct and all pass. Forms passed on
    before are those stored under ``out_path``; see ``read_distinct_forms``.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(unseen_forms(batch, earlier_batches(batch.sparkSession, out_path, RAW_ARRIVALS, batch_id)), out_path, batch_id)

    raw = arrival_stream(spark, landing, max_files_per_trigger)
    return start_stream(raw.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint), every)


def unseen_forms(forms: DataFrame, seen: DataFrame) -> DataFrame:
    """The distinct forms that are not among ``seen``.

    Equal forms belong to the same report month, so of those seen only the
    months that ``forms`` has are compared.
    """
    months = F.broadcast(forms.select(F.col("i94yr").alias("__year"), F.col("i94mon").alias("__month")).distinct())
    rivals = seen.join(months, F.col("i94yr").eqNullSafe(F.col("__year")) & F.col("i94mon").eqNullSafe(F.col("__month")), "left_semi")
    both = forms.withColumn("__seen", F.lit(False)).unionByName(rivals.withColumn("__seen", F.lit(True)))
    return both.groupBy(*forms.columns).agg(F.max("__seen").alias("__seen")).where(~F.col("__seen")).drop("__seen")


def read_distinct_forms(spark: SparkSession, out_path: str) -> DataFrame:
    """The forms that ``dedupe_stream`` has passed on."""
    return spark.read.schema(RAW_ARRIVALS).parquet(out_path).select(*RAW_ARRIVALS.fieldNames())
