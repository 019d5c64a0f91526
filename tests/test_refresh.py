"""The monthly refresh is idempotent and safe to restart."""

import collections

import pytest
from pyspark.sql import functions as F
from starforge.plans.arrivals import read_fact
from starforge.plans.refresh import refresh_month, report_months
from starforge.plans.arrivals import read_raw_arrivals
from starforge.session import run_folder


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_month_redelivered_without_valid_forms_becomes_empty(spark, small_dir):
    warehouse = run_folder(spark, "refresh-test")
    raw = read_raw_arrivals(spark, f"{small_dir}/arrival_records.parquet")
    (y1, m1), (y2, m2) = report_months(raw)[:2]
    for year, month in ((y1, m1), (y2, m2)):
        refresh_month(spark, small_dir, warehouse, year, month)
    before = _rows(read_fact(spark, f"{warehouse}/fact_immigration").where(F.col("report_month") == m2))
    refresh_month(spark, small_dir, warehouse, y1, m1, raw=raw.withColumn("visatype", F.lit("none such")))
    after = read_fact(spark, f"{warehouse}/fact_immigration")
    assert before and _rows(after) == before
