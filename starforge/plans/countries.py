"""Country temperatures and the country dimension."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.columns import exclude_values, replace_values, require_not_null
from starforge.operators.dedupe import grouped_mean
from starforge.operators.similar import similar_texts
from starforge.schemas import STAR
from starforge.session import bounded_broadcast, run_folder
from starforge.sources.sinks import write_parquet
from starforge.sources.tables import Inputs

# Temperature-source names that are removed before aliasing: their
# "(EUROPE)" rows carry the country's mainland series instead.
DROPPED_COUNTRY_NAMES = ["VESTMARK", "CORVANIA", "HOLMLAND", "ALBRECHT ISLES"]

# Whole-name aliases from the temperature source's spelling to the dictionary's,
# applied once, after the removal above.
COUNTRY_NAME_ALIASES = {
    "VESTMARK (EUROPE)": "VESTMARK",
    "CORVANIA (EUROPE)": "CORVANIA",
    "HOLMLAND (EUROPE)": "HOLMLAND",
    "ALBRECHT ISLES (EUROPE)": "ALBRECHT ISLES",
    "EAST TORVALE": "WEST TORVALE",
    "CÔTE DE LUMIÈRE": "LUMIERE COAST",
    "SAINT ÃLODIE": "SAINT ELODIE",
    "KESTREL ISLANDS (ISLAS KESTRA)": "KESTREL ISLANDS",
    "MARVELLIA (DEMOCRATIC REPUBLIC OF THE)": "ZANDORIA",
}


def clean_country_temperatures(
    readings: DataFrame,
    dropped: Sequence[str] = DROPPED_COUNTRY_NAMES,
    aliases: Mapping[str, str] = COUNTRY_NAME_ALIASES,
) -> DataFrame:
    """All-time mean per country name, reconciled with the dictionary's names.

    Order matters: NULL readings are dropped, means are taken per raw name, the
    name is upper-cased, the ``dropped`` names are removed, and then each
    remaining name is replaced once by ``aliases``.
    """
    means = (grouped_mean(require_not_null(readings, ["average_temperature"]), ["country"], "average_temperature", "avg_temp_cels")
             .select(F.upper("country").alias("name"), "avg_temp_cels"))
    kept = exclude_values(means, "name", list(dropped))
    return replace_values(kept, "name", dict(aliases))


def compared_name(name: str) -> Column:
    """A country name as it is compared: upper case, without an addition in brackets."""
    return F.trim(F.regexp_replace(F.upper(name), r"(?s)\(.*$", ""))


def country_name_candidates(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Dictionary names that an unmatched country of the temperature source may mean.

    Every name is listed whose spelling is at most a quarter of its length away,
    so that new aliases can be picked instead of searched for.
    """
    names = countries.select("code", "name", compared_name("name").alias("compared"))
    unmatched = (readings.select("country").distinct()
                 .join(countries.select("name"), F.upper("country") == F.col("name"), "left_anti")
                 .select("country", compared_name("country").alias("read")))
    return similar_texts(unmatched, names, "read", "compared").select("country", "code", "name", "distance")


def build_dim_country(countries: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Every dictionary country with the temperature whose name matches exactly.

    The few means are stored first, so all readings behind them are read once.
    """
    temps = bounded_broadcast(temperatures.select(
        F.col("name").alias("__name"), "avg_temp_cels"), materialize=True)
    joined = countries.join(temps, countries["name"] == temps["__name"], "left")
    return joined.select(F.col("code").cast("string").alias("code"), "name", "avg_temp_cels")


def run_clean_country_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_country_temperatures(Inputs(spark, data_dir).country_temperatures)


def run_country_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return country_name_candidates(inputs.country_temperatures, inputs.country_codes)


def country_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return build_dim_country(inputs.country_codes,
                             clean_country_temperatures(inputs.country_temperatures))


def run_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the country dimension; return it."""
    path = f"{run_folder(spark, 'dims')}/dim_country"
    write_parquet(country_frame(spark, data_dir), path)
    return spark.read.schema(STAR["dim_country"]).parquet(path)
