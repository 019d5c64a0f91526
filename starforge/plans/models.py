"""Learned models over the arrival facts, trained and scored with Spark MLlib.

Rows with ``id % 5 = 0`` are held out for testing and the rest train, so the
split is repeatable and independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.arrivals import fact_frame
from starforge.session import checkpointed

CATEGORICAL = ["visa_type_code", "residence_country_code", "gender", "visa_mode_id",
               "arrival_type_id"]
NUMERIC = ["person_age"]


def _features(df: DataFrame) -> DataFrame:
    return df.withColumns({
        **{c: F.coalesce(F.col(c).cast("string"), F.lit("(missing)")) for c in CATEGORICAL},
        "person_age": F.coalesce(F.col("person_age").cast("double"), F.lit(-1.0)),
    })


def _is_test() -> F.Column:
    return F.pmod(F.col("id"), F.lit(5)) == 0


def _indexer(train: DataFrame) -> StringIndexerModel:
    """Indexes of all categories, learned in one pass."""
    return StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}__ix" for c in CATEGORICAL],
                         handleInvalid="keep").fit(train)


def _stages(indexer: StringIndexerModel, one_hot: bool):
    if one_hot:
        enc = OneHotEncoder(inputCols=[f"{c}__ix" for c in CATEGORICAL],
                            outputCols=[f"{c}__oh" for c in CATEGORICAL], handleInvalid="keep")
        inputs = [f"{c}__oh" for c in CATEGORICAL] + NUMERIC
        return [indexer, enc, VectorAssembler(inputCols=inputs, outputCol="features")]
    inputs = [f"{c}__ix" for c in CATEGORICAL] + NUMERIC
    return [indexer, VectorAssembler(inputCols=inputs, outputCol="features")]


def permitted_stay_model(fact: DataFrame) -> DataFrame:
    """Predict whether the permitted stay exceeds 90 days; one row per test row."""
    rows = _features(fact.where(F.col("stay_days").isNotNull())).withColumn(
        "label", (F.col("stay_days") > 90).cast("double"))
    train, test = rows.where(~_is_test()), rows.where(_is_test())
    indexer = _indexer(train)
    # A category needs a bin for each of its values and one for values not seen in training.
    bins = max(32, *(len(labels) + 1 for labels in indexer.labelsArray))
    tree = DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=10,
                                  maxBins=bins, seed=7)
    model = Pipeline(stages=_stages(indexer, one_hot=False) + [tree]).fit(train)
    return model.transform(test).select(
        "id", (F.col("prediction") > 0.5).alias("predicted"))


def overstay_risk_model(fact: DataFrame) -> DataFrame:
    """Probability of leaving after the admitted-until date, for held-out forms.

    Trained on forms with both dates known; returns the held-out forms with
    their predicted probability and the observed outcome.
    """
    known = fact.where(F.col("departure_date").isNotNull()
                       & F.col("allowed_stay_date").isNotNull())
    rows = _features(known).withColumn(
        "label", (F.col("departure_date") > F.col("allowed_stay_date")).cast("double"))
    train, test = rows.where(~_is_test()), rows.where(_is_test())
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01)
    model = Pipeline(stages=_stages(_indexer(train), one_hot=True) + [lr]).fit(train)
    scored = model.transform(test)
    return scored.select("id", vector_to_array("probability")[1].alias("overstay_probability"),
                         (F.col("label") > 0.5).alias("overstayed"))


def arrival_volume_forecast(fact: DataFrame) -> DataFrame:
    """Next month's arrivals per port from a least-squares trend over its report months.

    Monthly counts per port are aggregated first and kept as a checkpoint; the
    latest month is one scalar read from them. From a port's first month to the
    latest one, months without arrivals count as 0: they add nothing to the
    sums of the trend, so no rows are made for them. The forecast month follows
    the latest month in the data; a port that begins there repeats it, and
    forecasts are floored at 0. months_used counts months with arrivals.
    """
    monthly = checkpointed(
        fact.groupBy("us_airport_code", "report_year", "report_month")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("__m", F.col("report_year").cast("int") * 12
                    + F.col("report_month").cast("int") - 1))
    last = monthly.agg(F.max("__m")).first()[0]
    if last is None:
        last = -1
    monthly = monthly.withColumn("__next", F.lit(last + 1))
    per_port = monthly.groupBy("us_airport_code").agg(
        F.first("__next").alias("__next"),
        F.count(F.lit(1)).alias("months_used"),
        (F.first("__next") - F.min("__m")).cast("double").alias("__span"),
        F.sum("n").cast("double").alias("__sum"),
        # Months are counted back from the forecast month, which is 0.
        F.sum(F.col("n") * (F.col("__m") - F.col("__next"))).cast("double").alias("__weighted"),
        F.coalesce(F.max(F.when(F.col("__m") == F.col("__next") - 1, F.col("n"))), F.lit(0)).alias("last_month_arrivals"))
    span = F.col("__span")
    middle = -(span + 1) / 2
    mean = F.col("__sum") / span
    slope = F.try_divide(F.col("__weighted") - F.col("__sum") * middle, span * (span * span - 1) / 12)
    forecast = F.greatest(F.lit(0.0), F.coalesce(mean - slope * middle, mean))
    return per_port.select(
        "us_airport_code",
        F.floor(F.col("__next") / 12).cast("int").alias("forecast_year"),
        (F.pmod(F.col("__next"), F.lit(12)) + 1).cast("int").alias("forecast_month"),
        forecast.alias("forecast_arrivals"), "months_used", "last_month_arrivals")


def run_permitted_stay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return permitted_stay_model(fact_frame(spark, data_dir))


def run_overstay_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return overstay_risk_model(fact_frame(spark, data_dir))


def run_arrival_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_volume_forecast(fact_frame(spark, data_dir))
