"""Code and key normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(value: Column | str, type_name: str = "bigint") -> Column:
    """A number (often delivered as double or text) as an integer type.

    Fractions truncate toward zero; NaN, unparseable text and values that do
    not fit give NULL rather than an error.
    """
    c = _col(value)
    return F.when(~F.isnan(c.try_cast("double")), c.try_cast("double").try_cast(type_name))


def code_text(value: Column | str) -> Column:
    """A numeric code as decimal digits without a fraction: 582.0 gives '582'."""
    return whole_number(value, "int").cast("string")


def upper_key(value: Column | str) -> Column:
    return F.upper(_col(value))


def normalize_code(value: Column | str) -> Column:
    """Strip outer white space, tabs included, then upper-case."""
    return F.upper(F.regexp_replace(_col(value), r"^\s+|\s+$", ""))


def region_suffix(value: Column | str) -> Column:
    """Characters 4 and 5 of an ISO region, upper-cased: ``US-ca`` gives ``CA``."""
    return F.upper(F.substring(_col(value), 4, 2))


def max_length_ok(value: Column | str, bound: int) -> Column:
    """True when the text has at most ``bound`` characters (NULL stays NULL)."""
    return F.length(_col(value)) <= bound
