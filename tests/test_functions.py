"""Edge cases of the column functions and the cleaning rules, on hand-made rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starforge.functions import (
    calendar_parts, code_text, epoch_days_to_date, normalize_code, parse_mdy, parse_ymd,
    percent_of_total, region_suffix, round_to_decimal,
)


def test_epoch_days(spark):
    df = spark.createDataFrame([(20545.0,), (0.0,), (-1.0,), (None,), (float("nan"),)], "d double")
    got = [r[0] for r in df.select(epoch_days_to_date("d")).collect()]
    assert got == [dt.date(2016, 4, 1), dt.date(1960, 1, 1), dt.date(1959, 12, 31), None, None]


def test_parse_mdy_pads_only_seven_digits(spark):
    rows = [("07152016",), ("7152016",), ("D/S",), ("02302016",), ("07152016x",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_mdy("s")).collect()]
    assert got == [dt.date(2016, 7, 15), dt.date(2016, 7, 15), None, None, None, None]


def test_parse_ymd(spark):
    rows = [("20160401",), ("2016013",), ("2016-04-0",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_ymd("s")).collect()]
    assert got == [dt.date(2016, 4, 1), None, None, None, None]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2016, 5, 1),), (dt.date(2016, 1, 1),)], "d date")
    parts = calendar_parts("d")
    rows = df.select(*[v.alias(k) for k, v in parts.items()]).collect()
    assert tuple(rows[0]) == (2016, 2, 5, 1, 1, 122, 17)
    assert rows[1]["year"] == 2016 and rows[1]["week_of_year"] == 53


def test_code_text_and_normalize(spark):
    df = spark.createDataFrame([(582.0, " b2", "US-ca"), (None, "VW\t", "US-U-A")],
                               "c double, v string, r string")
    rows = df.select(code_text("c"), normalize_code("v"), region_suffix("r")).collect()
    assert tuple(rows[0]) == ("582", "B2", "CA")
    assert tuple(rows[1]) == (None, "VW", "U-")


def test_percent_and_rounding(spark):
    df = spark.createDataFrame([(40, 100), (1, 0), (None, 5)], "p int, t bigint")
    got = [r[0] for r in df.select(percent_of_total("p", "t")).collect()]
    assert got == [40.0, None, None]
    r = spark.range(1).select(round_to_decimal(F.lit(47.245)), round_to_decimal(F.lit(1234.5)))
    assert tuple(r.first()) == (Decimal("47.25"), None)


def test_late_forms_tolerate_impossible_months(spark):
    from starforge.plans.analyses import late_forms_by_month

    df = spark.createDataFrame([(2016, 4, dt.date(2016, 3, 30)), (2016, 13, dt.date(2016, 3, 30)),
                                (None, 4, None)],
                               "report_year smallint, report_month smallint, arrival_date date")
    got = {(r[0], r[1]): (r["forms"], r["late"]) for r in late_forms_by_month(df).collect()}
    assert got == {(2016, 4): (1, 1), (2016, 13): (1, 0), (None, 4): (1, 0)}
