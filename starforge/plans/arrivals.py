"""Arrival forms: typing, validation, the fact table and the date dimension."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import (
    calendar_parts,
    code_text,
    days_between,
    epoch_days_to_date,
    normalize_code,
    parse_mdy,
    parse_ymd,
    whole_number,
)
from starforge.operators.validate import KeySet, dictionary_filter, inline_key_sets
from starforge.schemas import RAW_ARRIVALS, STAR
from starforge.session import run_folder
from starforge.sources.readers import dictionary_registry
from starforge.sources.sinks import write_parquet
from starforge.sources.tables import Inputs, table_path

# Validation order of the arrival rules (it matters only to the cleaning funnel).
ARRIVAL_RULES = [
    "birth_country_code", "residence_country_code", "us_state_code",
    "visa_mode_id", "visa_type_code", "arrival_type_id",
]

DATE_COLUMNS = ["added_date", "arrival_date", "allowed_stay_date", "departure_date"]


def type_arrivals(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Map 20 of the 28 raw columns to clean names and types, in one projection; ``keep`` names columns that stay."""
    return raw.select(
        whole_number("cicid", "bigint").alias("id"),
        whole_number("i94yr", "smallint").alias("report_year"),
        whole_number("i94mon", "smallint").alias("report_month"),
        code_text("i94cit").alias("birth_country_code"),
        code_text("i94res").alias("residence_country_code"),
        F.col("gender"),
        whole_number("biryear", "smallint").alias("birth_year"),
        whole_number("i94bir", "smallint").alias("person_age"),
        whole_number("admnum", "bigint").alias("admission_number"),
        parse_ymd("dtadfile").alias("added_date"),
        F.col("i94port").alias("us_airport_code"),
        F.col("i94addr").alias("us_state_code"),
        epoch_days_to_date("arrdate").alias("arrival_date"),
        whole_number("i94mode", "smallint").alias("arrival_type_id"),
        whole_number("i94visa", "smallint").alias("visa_mode_id"),
        F.col("visatype").alias("visa_type_code"),
        F.col("airline").alias("airline_code"),
        F.col("fltno").alias("flight_number"),
        parse_mdy("dtaddto").alias("allowed_stay_date"),
        epoch_days_to_date("depdate").alias("departure_date"),
        *keep,
    )


def arrival_bindings(inputs: Inputs, validate_ports: bool = False) -> dict[str, KeySet]:
    """Keys of the six arrival rules (plus ports when asked), gathered by one
    bounded job so every rule is an IN test."""
    tables = {t: inputs.table(t) for t in
              ["country_codes", "state_codes", "port_codes", "visa_modes", "visa_types",
               "arrival_modes"]}
    registry = inline_key_sets(dictionary_registry(tables))
    if validate_ports:
        registry["us_airport_code"] = registry["us_port"]
    return registry


def clean_arrivals(
    raw: DataFrame, bindings: Mapping[str, KeySet], validate_ports: bool = False
) -> DataFrame:
    """Typed arrival forms that pass every dictionary rule; repeats are kept."""
    order = ARRIVAL_RULES + (["us_airport_code"] if validate_ports else [])
    return dictionary_filter(type_arrivals(raw), bindings, order)


def with_stay_days(clean: DataFrame) -> DataFrame:
    """Append the permitted stay: admitted-until date minus arrival date, in days."""
    return clean.withColumn("stay_days", days_between("allowed_stay_date", "arrival_date"))


def build_fact(raw: DataFrame, bindings: Mapping[str, KeySet]) -> DataFrame:
    """The fact table: clean, validated forms plus ``stay_days``; nothing de-duplicated."""
    return with_stay_days(clean_arrivals(raw, bindings))


def build_dim_date(fact: DataFrame) -> DataFrame:
    """One calendar row per distinct non-NULL date in any date column of ``fact``.

    The four columns are exploded from one scan (a union would scan four times),
    and the distinct is combined map-side.
    """
    dates = (fact.select(F.explode(F.array(*DATE_COLUMNS)).alias("date"))
             .where(F.col("date").isNotNull())
             .distinct())
    return dates.select("date", *[v.alias(k) for k, v in calendar_parts("date").items()])


def clean_arrivals_wide(raw: DataFrame, bindings: Mapping[str, KeySet]) -> DataFrame:
    """The exploratory variant of arrival cleaning.

    Drops the sparse side fields, keeps raw names, keeps numeric codes numeric,
    strips and upper-cases the visa type before validation, validates ports as
    well, and leaves the admitted-until date as text.
    """
    typed = raw.select(
        whole_number("cicid").alias("cicid"),
        whole_number("i94yr").alias("i94yr"),
        whole_number("i94mon").alias("i94mon"),
        whole_number("i94cit").alias("i94cit"),
        whole_number("i94res").alias("i94res"),
        F.col("i94port"),
        epoch_days_to_date("arrdate").alias("arrdate"),
        whole_number("i94mode").alias("i94mode"),
        F.col("i94addr"),
        epoch_days_to_date("depdate").alias("depdate"),
        whole_number("i94bir").alias("i94bir"),
        whole_number("i94visa").alias("i94visa"),
        F.col("count").cast("double").alias("count"),
        parse_ymd("dtadfile").alias("dtadfile"),
        F.col("entdepa"), F.col("entdepd"), F.col("matflag"),
        whole_number("biryear").alias("biryear"),
        F.col("dtaddto"), F.col("gender"), F.col("airline"),
        whole_number("admnum").alias("admnum"),
        F.col("fltno"),
        normalize_code("visatype").alias("visatype"),
    )
    wide_bindings = {
        "i94cit": bindings["birth_country_code"],
        "i94res": bindings["residence_country_code"],
        "i94addr": bindings["us_state_code"],
        "i94visa": bindings["visa_mode_id"],
        "visatype": bindings["visa_type_code"],
        "i94mode": bindings["arrival_type_id"],
        "i94port": bindings["us_port"],
    }
    # Country codes are compared as decimal text, numeric ids as numbers.
    keyed = typed.withColumns({
        "__cit": F.col("i94cit").cast("string"),
        "__res": F.col("i94res").cast("string"),
    })
    rules = {
        "__cit": wide_bindings["i94cit"], "__res": wide_bindings["i94res"],
        "i94addr": wide_bindings["i94addr"], "i94visa": wide_bindings["i94visa"],
        "visatype": wide_bindings["visatype"], "i94mode": wide_bindings["i94mode"],
        "i94port": wide_bindings["i94port"],
    }
    return dictionary_filter(keyed, rules).drop("__cit", "__res")


# ---------------------------------------------------------------- jobs


def run_clean_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map, type and validate every raw arrival form of a data folder."""
    inputs = Inputs(spark, data_dir)
    return clean_arrivals(inputs.arrival_records, arrival_bindings(inputs))


def read_raw_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Raw arrival forms under their declared schema (no inference)."""
    return spark.read.schema(RAW_ARRIVALS).parquet(path)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """A stored fact folder, in declared column order and types.

    Partition values come back from folder names, so the declared schema is
    given to the reader to keep them smallint.
    """
    fact = STAR["fact_immigration"]
    return spark.read.schema(fact).parquet(path).select(*fact.fieldNames())


def transform_arrivals(
    spark: SparkSession,
    raw: DataFrame,
    bindings: Mapping[str, KeySet],
    fact_path: str,
    date_path: str,
) -> DataFrame:
    """Write the fact, partitioned by report year and month, then the date
    dimension from the same stored rows; return the stored fact."""
    write_parquet(build_fact(raw, bindings), fact_path,
                  partition_by=["report_year", "report_month"])
    fact = read_fact(spark, fact_path)
    write_parquet(build_dim_date(fact), date_path)
    return fact


def model_inputs(
    spark: SparkSession, data_dir: str, bindings: Mapping[str, KeySet] | None = None
) -> tuple[DataFrame, dict[str, KeySet]]:
    """The raw forms of a data folder and the dictionary keys that validate them
    (gathered now unless given)."""
    raw = read_raw_arrivals(spark, table_path(data_dir, "arrival_records"))
    if bindings is not None:
        return raw, dict(bindings)
    return raw, arrival_bindings(Inputs(spark, data_dir))


def run_arrivals_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the fact and date dimension of a data folder; return the fact."""
    raw, bindings = model_inputs(spark, data_dir)
    out = run_folder(spark, "arrivals")
    return transform_arrivals(spark, raw, bindings, f"{out}/fact_immigration", f"{out}/dim_date")


def run_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the date dimension of a data folder; return it.

    The dates come straight from the forms: only their date and code columns are read.
    """
    path = f"{run_folder(spark, 'dims')}/dim_date"
    write_parquet(build_dim_date(fact_frame(spark, data_dir)), path)
    return spark.read.schema(STAR["dim_date"]).parquet(path)


def fact_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact rows of a data folder as a plan (not stored), for analyses."""
    raw, bindings = model_inputs(spark, data_dir)
    return build_fact(raw, bindings)


def run_clean_arrivals_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return clean_arrivals_wide(inputs.arrival_records, arrival_bindings(inputs))
