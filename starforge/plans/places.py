"""The climate of destinations: airports and states next to the nearest measured places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.nearest import nearest_place
from starforge.plans.airports import clean_airports
from starforge.plans.arrivals import fact_frame
from starforge.session import checkpointed
from starforge.sources.tables import Inputs

_NUMBER = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"


def lettered_degrees(column: str) -> Column:
    """``12.34N`` or ``56.78W`` as signed degrees; anything else gives NULL."""
    value = F.regexp_extract(column, rf"^\s*({_NUMBER})\s*[NSEW]\s*$", 1).try_cast("double")
    return F.when(F.col(column).rlike(r"[SW]\s*$"), -value).otherwise(value)


def signed_degrees(column: str, place: int) -> Column:
    """One of the two numbers of ``"lon, lat"``, from 1; NULL unless the text is just two numbers."""
    return F.regexp_extract(column, rf"^\s*({_NUMBER})\s*,\s*({_NUMBER})\s*$", place).try_cast("double")


def measured_places(city_temps: DataFrame) -> DataFrame:
    """Every place with a reading: its names, coordinates as given and all-time mean temperature."""
    return (city_temps.where(F.col("average_temperature").isNotNull())
            .groupBy("city", "country", "latitude", "longitude")
            .agg(F.avg("average_temperature").alias("avg_temp_cels")))


def airport_nearest_climate(dim_us_airport: DataFrame, city_temps: DataFrame) -> DataFrame:
    """Each airport's nearest measured place in any country, its distance and mean temperature.

    Coordinates that aren't two numbers give NULL. ``latitude_text`` and
    ``longitude_text`` are the place's coordinates as given, which tell apart
    places of one name.
    """
    places = measured_places(city_temps).select(
        "city", "country", "avg_temp_cels", F.col("latitude").alias("latitude_text"), F.col("longitude").alias("longitude_text"),
        lettered_degrees("latitude").alias("latitude"), lettered_degrees("longitude").alias("longitude"))
    airports = dim_us_airport.select("local_code", "us_state_code", signed_degrees("coordinates", 2).alias("latitude"),
                                     signed_degrees("coordinates", 1).alias("longitude"))
    return nearest_place(airports, places, ["city", "country", "avg_temp_cels", "latitude_text", "longitude_text"])


def arrivals_by_state_climate(fact: DataFrame, nearest: DataFrame, city_temps: DataFrame) -> DataFrame:
    """Arrivals per destination state and calendar month next to the state's usual temperature then.

    That is the mean over the state's airports of what their nearest place
    measures in the month, all years together. States without an airport or
    without a reading keep their arrivals, with NULL as temperature.
    """
    place = ["city", "country", "latitude_text", "longitude_text"]
    normals = (city_temps.where(F.col("average_temperature").isNotNull())
               .groupBy("city", "country", F.col("latitude").alias("latitude_text"), F.col("longitude").alias("longitude_text"),
                        F.month("dt").alias("month"))
               .agg(F.avg("average_temperature").alias("usual")))
    # Many airports share a place: their number per state and place is joined, not each airport.
    near = nearest.where(F.col("city").isNotNull()).groupBy("us_state_code", *place).agg(F.count(F.lit(1)).alias("n"))
    states = (near.join(normals, place).groupBy("us_state_code", "month")
              .agg(F.sum("n").alias("airports"), (F.sum(F.col("usual") * F.col("n")) / F.sum("n")).alias("avg_temp_cels")))
    arrivals = fact.groupBy("us_state_code", F.month("arrival_date").alias("month")).agg(F.count(F.lit(1)).alias("arrivals"))
    return (arrivals.join(states, ["us_state_code", "month"], "left")
            .select("us_state_code", "month", "arrivals", F.coalesce("airports", F.lit(0).cast("long")).alias("airports"), "avg_temp_cels"))


def _nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return airport_nearest_climate(clean_airports(inputs.airport_codes, inputs.state_codes), inputs.city_temperatures)


def run_airport_nearest_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _nearest(spark, data_dir).select("local_code", "city", "country", "distance_km", "avg_temp_cels")


def run_arrivals_by_state_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals_by_state_climate(fact_frame(spark, data_dir), checkpointed(_nearest(spark, data_dir)),
                                     Inputs(spark, data_dir).city_temperatures)
