"""Merged corrections, quarantined forms and daily presence."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from starforge.plans import corrections
from starforge.plans.arrivals import arrival_bindings, build_fact, model_inputs, read_fact, read_raw_arrivals
from starforge.plans.corrections import merge_delivery, present_by_day, quarantine
from starforge.plans.records import latest_version
from starforge.sources.tables import Inputs


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def deliveries(spark, small_dir):
    """Three made-up months of a few forms: repeats, a form that moves, and one whose correction is invalid."""
    raw, bindings = model_inputs(spark, small_dir)
    valid = latest_version(raw.where(F.col("cicid").isin(
        [r.id for r in build_fact(latest_version(raw), bindings).select("id").orderBy("id").limit(9).collect()])))
    some = valid.withColumns({"i94yr": F.lit(2016.0), "i94mon": F.lit(1.0), "depdate": F.lit(20500.0)}).collect()
    old = spark.createDataFrame([*some, some[0]], raw.schema)
    moved = spark.createDataFrame(some[:2], raw.schema).withColumns({"i94mon": F.lit(2.0), "depdate": F.lit(20600.0)})
    spoilt = (spark.createDataFrame(some[2:4], raw.schema)
              .withColumns({"i94mon": F.lit(3.0), "depdate": F.lit(20700.0), "i94addr": F.lit("no state")}))
    return {1: old.select(raw.columns), 2: moved.select(raw.columns), 3: spoilt.select(raw.columns)}, bindings


@pytest.mark.parametrize("order", [[1, 2, 3, 1], [3, 2, 1, 3]])
def test_merged_fact_has_the_current_version_of_each_form(spark, deliveries, tmp_path, order):
    by_month, bindings = deliveries
    for month in order:
        merge_delivery(spark, by_month[month], 2016, month, str(tmp_path), bindings)
    fact = read_fact(spark, f"{tmp_path}/fact_immigration")
    whole = by_month[1].unionByName(by_month[2]).unionByName(by_month[3])
    assert rows(fact) == rows(build_fact(latest_version(whole), bindings))
    assert sorted(r.report_month for r in fact.collect()) == [1] * 5 + [2] * 2
    dates = {r.date for r in spark.read.parquet(f"{tmp_path}/dim_date").collect()}
    assert {r.arrival_date for r in fact.collect()} <= dates


def test_merging_reads_a_delivery_and_the_stored_versions_once(spark, deliveries, tmp_path, monkeypatch):
    by_month, bindings = deliveries
    compared = []
    monkeypatch.setattr(corrections, "latest_version", lambda df: compared.append(df.inputFiles()) or latest_version(df))
    for month in (1, 2):
        by_month[month].write.parquet(f"{tmp_path}/delivered/{month}")
        delivered = read_raw_arrivals(spark, f"{tmp_path}/delivered/{month}")
        merge_delivery(spark, delivered, 2016, month, f"{tmp_path}/warehouse", bindings)
    assert len(compared) == 4 and all(compared)
    assert not [f for files in compared for f in files if str(tmp_path) in f]  # only stored copies are read again


def test_quarantine_divides_the_forms(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    bindings = arrival_bindings(inputs, validate_ports=True)
    rejected = quarantine(spark, inputs.arrival_records, bindings, str(tmp_path)).collect()
    accepted = read_fact(spark, f"{tmp_path}/accepted")
    assert accepted.count() + len(rejected) == inputs.arrival_records.count()
    ports = {r.code for r in inputs.port_codes.collect()}
    expected = build_fact(inputs.arrival_records, bindings).where(F.col("us_airport_code").isin(sorted(ports)))
    assert rows(accepted) == rows(expected)
    assert all(r.failed_columns and r.failed_columns == sorted(r.failed_columns) for r in rejected)
    assert any(len(r.failed_columns) > 1 for r in rejected)


def test_presence_equals_counting_day_by_day(spark):
    def day(n):
        return None if n is None else date(2016, 1, 1) + timedelta(n)

    # Made-up stays: state, arrival, departure, admitted until, as days of the year.
    stays = [("A", 0, 3, 1), ("A", 2, None, None), ("A", 2, None, 4), ("A", 5, 4, 9), ("B", 1, 1, 0),
             ("B", 6, 90, 7), ("B", 9, 9, 3), ("B", 1, 1, 0), ("C", 3, 5, 5), ("C", 8, 8, 8)]
    fact = spark.createDataFrame([(s, *map(day, d)) for s, *d in stays],
                                 "us_state_code string, arrival_date date, departure_date date, allowed_stay_date date")
    expected = {}
    for state, arrival, departure, allowed in stays:
        for n in range(arrival, 10):
            if departure is None or n <= departure:
                present, overdue = expected.get((state, day(n)), (0, 0))
                expected[state, day(n)] = present + 1, overdue + (allowed is not None and allowed < n)
    assert {(r.us_state_code, r.day): (r.present, r.overdue) for r in present_by_day(fact).collect()} == expected
