"""The eight star tables of a data folder, and the checks run over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.profile import non_empty_flags, table_shapes
from starforge.operators.quality import (
    cleaning_funnel,
    column_violations,
    default_suite,
    foreign_key_orphans,
    funnel_rows,
    require_passed,
    run_checks,
    unique_key_violations,
)
from starforge.operators.validate import dictionary_keys, rule_flags
from starforge.plans.airports import clean_airports, one_per_code, shape_airports, usable
from starforge.plans.arrivals import (
    ARRIVAL_RULES,
    arrival_bindings,
    build_dim_date,
    build_fact,
    model_inputs,
    read_fact,
    read_raw_arrivals,
    transform_arrivals,
    type_arrivals,
)
from starforge.plans.countries import build_dim_country, clean_country_temperatures
from starforge.plans.demographics import build_dim_us_state, clean_demographics
from starforge.plans.dictionaries import (
    build_dim_arrival_type,
    build_dim_visa_mode,
    build_dim_visa_type,
)
from starforge.schemas import STAR, STAR_TABLES
from starforge.session import checkpointed
from starforge.sources.sinks import write_tables
from starforge.sources.tables import RAW_TABLES, Inputs, table_path


def dimension_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The seven dimensions that do not depend on the arrival forms."""
    inputs = Inputs(spark, data_dir)
    return {
        "dim_arrival_type": build_dim_arrival_type(inputs.arrival_modes),
        "dim_visa_type": build_dim_visa_type(inputs.visa_types),
        "dim_visa_mode": build_dim_visa_mode(inputs.visa_modes),
        "dim_country": build_dim_country(
            inputs.country_codes, clean_country_temperatures(inputs.country_temperatures)),
        "dim_us_airport": clean_airports(inputs.airport_codes, inputs.state_codes),
        "dim_us_state": build_dim_us_state(clean_demographics(inputs.city_demographics)),
    }


def star_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All eight star tables as plans over the data folder (nothing stored)."""
    inputs = Inputs(spark, data_dir)
    raw = read_raw_arrivals(spark, table_path(data_dir, "arrival_records"))
    fact = build_fact(raw, arrival_bindings(inputs))
    tables = dimension_frames(spark, data_dir)
    tables["dim_date"] = build_dim_date(fact)
    tables["fact_immigration"] = fact
    return {t: tables[t] for t in STAR_TABLES}


def read_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The stored star tables of ``folder``, in declared column order and types."""
    out = {t: spark.read.schema(STAR[t]).parquet(f"{folder}/{t}").select(*STAR[t].fieldNames())
           for t in STAR_TABLES if t != "fact_immigration"}
    out["fact_immigration"] = read_fact(spark, f"{folder}/fact_immigration")
    return {t: out[t] for t in STAR_TABLES}


def write_star(spark: SparkSession, data_dir: str, folder: str) -> dict[str, DataFrame]:
    """Build and store all eight star tables under ``folder``; return the stored tables.

    Dimensions are written first; the fact is written once, partitioned by
    report month, and the date dimension is derived from the stored fact.
    """
    write_tables({f"{folder}/{table}": df
                  for table, df in dimension_frames(spark, data_dir).items()})
    raw, bindings = model_inputs(spark, data_dir)
    transform_arrivals(spark, raw, bindings, f"{folder}/fact_immigration", f"{folder}/dim_date")
    return read_star(spark, folder)


def star_with_dates(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The star tables for checks, joins and exports.

    Only the date dimension is stored: one scan of the forms' date and code
    columns gives its few rows. The fact stays a plan, so each job computes just
    the columns it needs.
    """
    tables = star_frames(spark, data_dir)
    tables["dim_date"] = checkpointed(tables["dim_date"])
    return tables


def run_data_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default suite over the stored star tables; raise once if any check failed."""
    tables = star_with_dates(spark, data_dir)
    return require_passed(run_checks(spark, default_suite(STAR_TABLES), tables))


def run_check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_key_violations(star_with_dates(spark, data_dir))


def run_check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_violations(star_with_dates(spark, data_dir))


def run_check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = star_with_dates(spark, data_dir)
    return foreign_key_orphans(tables["fact_immigration"], tables)


def run_check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty flag of each of the twelve input tables."""
    inputs = Inputs(spark, data_dir)
    return non_empty_flags({t: inputs.table(t) for t in RAW_TABLES})


def run_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return table_shapes({t: inputs.table(t) for t in RAW_TABLES})


def run_cleaning_funnel_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    typed = type_arrivals(inputs.arrival_records)
    return cleaning_funnel(typed, arrival_bindings(inputs), ARRIVAL_RULES)


def airport_funnel(airports: DataFrame, states: DataFrame) -> DataFrame:
    """Rows left after each airport cleaning step, counted in one aggregate.

    Raw rows and per-code survivors are tagged and unioned, so the four step
    counts and the total come from a single aggregate row without a join
    between single-row results.
    """
    us = F.col("iso_country") == F.lit("US")
    req = (F.col("local_code").isNotNull() & F.col("name").isNotNull()
           & F.col("iso_region").isNotNull() & (F.length("local_code") <= 5))
    raw = airports.select(F.lit(0).alias("__tag"), us.alias("__us"), req.alias("__req"),
                          F.lit(False).alias("__valid"))
    survivors = shape_airports(one_per_code(usable(airports.where(us))))
    flagged = rule_flags(survivors, {"us_state_code": dictionary_keys(states, "code")},
                         ["us_state_code"])
    surv = flagged.select(F.lit(1).alias("__tag"), F.lit(True).alias("__us"),
                          F.lit(True).alias("__req"), F.col("__ok_us_state_code").alias("__valid"))
    tagged = raw.unionAll(surv)
    raw_row = F.col("__tag") == 0
    counts = tagged.agg(
        F.count_if(raw_row).alias("__total"),
        F.count_if(raw_row & F.col("__us")).alias("__us_only"),
        F.count_if(raw_row & F.col("__us") & F.coalesce(F.col("__req"), F.lit(False))).alias("__required"),
        F.count_if(~raw_row).alias("__one_per_code"),
        F.count_if(~raw_row & F.col("__valid")).alias("__valid_state"))
    return funnel_rows(counts, "__total", [
        ("us_only", "__us_only"), ("required", "__required"),
        ("one_per_code", "__one_per_code"), ("valid_state", "__valid_state")])


def run_cleaning_funnel_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return airport_funnel(inputs.airport_codes, inputs.state_codes)


def run_star_join_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    from starforge.operators.joins import star_join

    tables = star_with_dates(spark, data_dir)
    return star_join(tables["fact_immigration"], tables)
