"""Readers for delivered files: comma or other delimited text, Parquet, and the
statistical-package binary format; plus month selection and code dictionaries."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.operators.validate import dictionary_keys

# Three-letter month names of the monthly file tokens, January first.
MONTH_TOKENS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def may_break_lines(spark: SparkSession, path: str, sep: str = ",", escape: str = '"') -> bool:
    """Whether a record of delimited text may go on in the next line.

    None does if every line with a quote is whole by itself: each of its fields
    has no quote, or is quoted from end to end with doubled quotes inside.
    """
    if escape != '"' or len(sep) != 1:
        return True
    field = rf'(?:[^"\x{{{ord(sep):x}}}]*+|"(?:[^"]++|"")*+")'
    line = F.col("value")
    whole = F.when(line.contains('"'), line.rlike(rf"\A{field}(?:\x{{{ord(sep):x}}}{field})*+\z")).otherwise((line == "") | (F.trim(line) != ""))
    return not spark.read.text(path).where(~whole).isEmpty()


def read_text_fields(
    spark: SparkSession, path: str, sep: str = ",", header: bool = True, escape: str = '"', infer: bool = False,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read delimited text, every field as text unless types are inferred; outer blanks stay.

    A quoted field may hold line breaks, unless ``multi_line`` is off. Only files
    without such breaks can be divided among tasks, so with None the lines are
    looked through for them first.
    """
    if multi_line is None:
        multi_line = may_break_lines(spark, path, sep, escape)
    return (spark.read.option("header", header).option("sep", sep).option("multiLine", multi_line)
            .option("escape", escape).option("mode", "PERMISSIVE").option("inferSchema", infer)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    sep: str = ",",
    header: bool = True,
    escape: str = '"',
    multi_line: bool | None = None,
) -> DataFrame:
    """Read delimited text with a header.

    With a declared ``schema`` there is no inference pass: every field is read
    as text, columns are matched to the schema by name, case-insensitively and
    in any header order, and each is cast to its declared type (a value that
    does not parse becomes NULL). Empty fields are NULL; outer blanks and
    text such as ``NA`` stay part of the value. Without a schema, types are inferred as a one-off.
    """
    raw = read_text_fields(spark, path, sep, header, escape, infer=schema is None, multi_line=multi_line)
    if schema is None:
        return raw
    by_lower = {c.lower(): c for c in raw.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"{path}: header lacks declared columns {missing}")
    return raw.select(*[
        F.col(f"`{by_lower[f.name.lower()]}`").try_cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Comma-separated text with a header line."""
    return read_delimited(spark, path, schema=schema, sep=",")


def read_by_extension(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Open a dataset by its extension: ``.csv``, ``.sas7bdat`` or ``.parquet``.

    Any other extension raises ``ValueError`` before any data is read.
    """
    ext = os.path.splitext(path.rstrip("/"))[1].lower()
    if ext == ".csv":
        return read_csv(spark, path, schema)
    if ext == ".sas7bdat":
        from starforge.sources.sas import read_sas

        return read_sas(spark, path, schema=schema)
    if ext == ".parquet":
        df = spark.read.parquet(path)
        return df if schema is None else df.select(
            *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    raise ValueError(f"unsupported file extension {ext or '(none)'!r} for {path}")


def period_of_token(token: str) -> tuple[int, int]:
    """``apr16`` -> (2016, 4). Anything else raises ``ValueError``."""
    t = token.strip().lower()
    if len(t) != 5 or t[:3] not in MONTH_TOKENS or not t[3:].isdigit():
        raise ValueError(f"not a month token like 'apr16': {token!r}")
    return 2000 + int(t[3:]), MONTH_TOKENS.index(t[:3]) + 1


def token_of_period(year: int, month: int) -> str:
    return f"{MONTH_TOKENS[month - 1]}{year % 100:02d}"


def month_input_path(template: str, year: int, month: int) -> str:
    """The raw file of one report month from a path template with ``{token}``,
    such as ``/raw/i94_{token}_sub.sas7bdat`` -> ``/raw/i94_apr16_sub.sas7bdat``."""
    return template.format(token=token_of_period(year, month))


def select_period(
    raw: DataFrame, token: str, year_col: str = "i94yr", month_col: str = "i94mon"
) -> DataFrame:
    """The rows of one report month named by a token; the filter reaches the scan."""
    year, month = period_of_token(token)
    return raw.where((F.col(year_col) == F.lit(float(year)))
                     & (F.col(month_col) == F.lit(float(month))))


# Clean column -> (dictionary table, key column, comparison type). Countries are
# compared as decimal text because the clean country codes are text. The port
# dictionary is bound to ``us_port``, a name no clean column carries, so ports
# are not validated unless a caller binds ``us_airport_code`` too.
DICTIONARY_BINDINGS = {
    "birth_country_code": ("country_codes", "code", "string"),
    "residence_country_code": ("country_codes", "code", "string"),
    "us_state_code": ("state_codes", "code", "string"),
    "us_port": ("port_codes", "code", "string"),
    "visa_mode_id": ("visa_modes", "id", "smallint"),
    "visa_type_code": ("visa_types", "code", "string"),
    "arrival_type_id": ("arrival_modes", "id", "smallint"),
}


def dictionary_registry(
    tables: Mapping[str, DataFrame],
    bindings: Mapping[str, tuple[str, str, str]] = DICTIONARY_BINDINGS,
) -> dict[str, DataFrame]:
    """Column name -> key frame (one column ``key``, cast to the compared type)."""
    out = {}
    for column, (table, key, type_name) in bindings.items():
        keys = dictionary_keys(tables[table], key)
        out[column] = keys.select(F.col("key").try_cast(type_name).alias("key"))
    return out
