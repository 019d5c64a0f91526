"""Loading star tables into a SQL warehouse: Spark catalog tables or JDBC.

Dimensions are replaced (truncate and reload, declared schema kept) and the
month's facts appended. A catalog target is a database of Parquet-backed
tables; a JDBC target is any external database reachable by URL.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.columns import rename_by_name
from starforge.operators.quality import Check, run_checks
from starforge.plans.star import star_with_dates
from starforge.schemas import STAR_TABLES
from starforge.session import checkpointed, run_folder
from starforge.sources.readers import read_text_fields
from starforge.sources.sinks import (
    create_star_schema,
    load_append,
    load_jdbc,
    load_replace,
    qualified,
)


def new_database_name(prefix: str = "starforge") -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _month_facts(fact: DataFrame, month: tuple[int, int] | None) -> DataFrame:
    if month is None:
        return fact
    year, m = month
    return fact.where((F.col("report_year") == year) & (F.col("report_month") == m))


def export_to_catalog(
    spark: SparkSession, tables: Mapping[str, DataFrame], database: str, location: str,
    create: bool = False, month: tuple[int, int] | None = None,
) -> DataFrame:
    """Load the star into catalog tables; return (table_name, mode, rows) after the load.

    ``create`` first drops the tables and makes them anew, for a first load.

    Dimensions are replaced; facts are appended, only those of report
    ``month`` (year, month) when given.
    """
    if create:
        create_star_schema(spark, database, location)
    report = []
    for table in STAR_TABLES:
        target = qualified(database, table)
        if table == "fact_immigration":
            load_append(spark, _month_facts(tables[table], month), target)
            mode = "append"
        else:
            load_replace(spark, tables[table], target)
            mode = "replace"
        report.append(spark.table(target).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(table).alias("table_name"), F.lit(mode).alias("mode"), "rows"))
    out = report[0]
    for r in report[1:]:
        out = out.unionAll(r)
    return out


def load_dictionary_table(spark: SparkSession, csv_path: str, table: str) -> None:
    """Replace a static dimension from a dictionary file with a header line.

    The header is skipped, whatever names it gives; columns go by position and
    are cast to the target table's declared types.
    """
    load_replace(spark, read_text_fields(spark, csv_path).toDF(*spark.table(table).columns), table)


def check_loaded(spark: SparkSession, database: str, suite: Sequence[Check]) -> DataFrame:
    """Run a check suite over the tables loaded into ``database``: (name, expected_result, actual, passed).

    Queries may name the tables with or without the database. Pass the report
    to ``require_passed`` to fail a run on it.
    """
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return rename_by_name(run_checks(spark, suite), {"expected": "expected_result"})
    finally:
        spark.catalog.setCurrentDatabase(before)


def export_to_jdbc(
    tables: Mapping[str, DataFrame], url: str, properties: Mapping[str, str] | None = None,
    schema: str | None = None, month: tuple[int, int] | None = None,
) -> None:
    """Truncate and reload the dimensions, then append the facts (of ``month``
    when given), over JDBC. The target tables must exist with their DDL."""
    for table in STAR_TABLES:
        name = f"{schema}.{table}" if schema else table
        if table == "fact_immigration":
            load_jdbc(_month_facts(tables[table], month), url, name, "append", properties)
        else:
            load_jdbc(tables[table], url, name, "overwrite", properties)


def run_export_star_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star of a data folder into a new catalog database: earlier months' facts first, then the latest month as each run does."""
    tables = star_with_dates(spark, data_dir)
    fact = checkpointed(tables["fact_immigration"])
    latest = fact.agg(F.max(F.struct("report_year", "report_month"))).first()[0]
    database, location = new_database_name(), run_folder(spark, "warehouse")
    create_star_schema(spark, database, location)
    if latest:
        earlier = (F.col("report_year") != latest[0]) | (F.col("report_month") != latest[1])
        load_append(spark, fact.where(earlier), qualified(database, "fact_immigration"))
    return export_to_catalog(spark, {**tables, "fact_immigration": fact}, database, location, month=latest)
