"""Writers and warehouse-table operations.

Star tables are catalog tables backed by Parquet folders. A load that replaces
a table first aligns the rows by column name to the target's declared order and
types, then uses ``insertInto``; loads never name a connection secret in logs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.schemas import STAR_DDL, STAR_TABLES


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    single_file: bool = False,
) -> None:
    """Replace ``path`` with the rows as Parquet. Writes in parallel unless a
    single file is asked for.

    Rows of one partition folder are brought together first, so that not every
    task leaves a file in every folder; Spark splits folders that are too large
    for one task.
    """
    out = df.coalesce(1) if single_file else df.hint("rebalance", *partition_by) if partition_by else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_tables(tables: Mapping[str, DataFrame], max_parallel: int = 4) -> None:
    """Replace each path (key) with its rows as Parquet, submitting up to
    ``max_parallel`` independent write jobs at once.

    Small tables leave most executor cores idle when written one after the
    other; Spark runs jobs submitted from several threads side by side.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        futures = [pool.submit(write_parquet, df, path) for path, df in tables.items()]
        for f in futures:
            f.result()


def write_csv(df: DataFrame, path: str, header: bool = False, sep: str = ",") -> None:
    """Replace ``path`` with comma text: quotes only where needed (doubled inside),
    NULL as an empty field, outer blanks kept, and no header line unless asked."""
    (df.write.mode("overwrite")
     .option("header", header).option("sep", sep)
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", '""')
     .csv(path))


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def create_star_schema(spark: SparkSession, database: str, location: str) -> None:
    """Drop the fact, then the dimensions, and recreate all eight empty tables.

    Tables are managed by the database, stored under its ``location``. The fact
    is partitioned by report year and month so that a month can be replaced or
    pruned on its own.
    """
    create_database(spark, database, location)
    for table in reversed(STAR_TABLES):
        spark.sql(f"DROP TABLE IF EXISTS {qualified(database, table)}")
    for table in STAR_TABLES:
        create_table(spark, database, table)


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def create_table(spark: SparkSession, database: str, table: str, ddl: str | None = None) -> None:
    """Create one star table (managed, Parquet) with its declared columns."""
    ddl = ddl or STAR_DDL[table]
    partition = " PARTITIONED BY (report_year, report_month)" if table == "fact_immigration" else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(database, table)} ({ddl}) "
              f"USING parquet{partition}")


def align_to_table(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Order and cast columns by name to the target table's declared layout."""
    target = spark.table(table).schema
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in target.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"rows lack columns {missing} of {table}")
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name)
                       for f in target.fields])


def load_replace(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Empty the table and load the rows, keeping its declared schema."""
    align_to_table(spark, df, table).write.insertInto(table, overwrite=True)


def load_append(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append the rows as they are: re-running a load appends them again."""
    align_to_table(spark, df, table).write.insertInto(table, overwrite=False)


def insert_select(spark: SparkSession, table: str, query: str) -> None:
    """Insert the result of a SQL query into a table, matching its column order."""
    load_append(spark, spark.sql(query), table)


def truncate_table(spark: SparkSession, table: str) -> None:
    """Remove every row and keep the schema."""
    spark.sql(f"TRUNCATE TABLE {table}")


def load_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Load rows into an external SQL warehouse over JDBC.

    ``mode="overwrite"`` truncates the existing table and reloads it (its DDL is
    kept); ``mode="append"`` adds rows. Connection properties are passed
    through and never logged.
    """
    writer = df.write.mode(mode).option("truncate", "true")
    writer.jdbc(url=url, table=table, properties=dict(properties or {}))
