"""Date conversions used by the arrival forms and the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.codes import whole_number

# Day zero of the arrival forms' day counts.
EPOCH = "1960-01-01"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_days_to_date(days: Column | str, epoch: str = EPOCH) -> Column:
    """Days since ``epoch`` (a number, possibly stored as double) to a date.

    Fractions are truncated; NULL, NaN and out-of-range values give NULL.
    """
    return F.date_add(F.lit(epoch).cast("date"), whole_number(days, "int"))


def parse_ymd(text: Column | str) -> Column:
    """``yyyyMMdd`` text (or number) to a date; anything else gives NULL."""
    return F.try_to_date(_col(text).cast("string"), "yyyyMMdd")


def parse_mdy(text: Column | str) -> Column:
    """``MMddyyyy`` text to a date.

    Seven-digit values lost their leading zero on the way (``7152016``) and are
    padded back. Longer or non-numeric text is not cut down to size, so
    ``07152016x`` stays invalid and gives NULL like ``D/S`` does.
    """
    c = _col(text).cast("string")
    padded = F.when(c.rlike("^[0-9]{7}$"), F.lpad(c, 8, "0")).otherwise(c)
    return F.try_to_date(padded, "MMddyyyy")


def days_between(end: Column | str, start: Column | str) -> Column:
    """Signed whole days from ``start`` to ``end``; NULL if either is NULL."""
    return F.datediff(_col(end), _col(start))


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """The date dimension's seven parts, as smallints.

    Sunday is day 1 of the week; ``week_of_year`` is the ISO-8601 week while
    ``year`` is the calendar year, so 2016-01-01 is year 2016, week 53.
    """
    d = _col(date)
    parts = {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "day_of_week": F.dayofweek(d),
        "day_of_month": F.dayofmonth(d),
        "day_of_year": F.dayofyear(d),
        "week_of_year": F.weekofyear(d),
    }
    return {name: value.cast("smallint") for name, value in parts.items()}
