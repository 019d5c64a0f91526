"""Reports over small facts made up for the test."""

import datetime

import numpy as np
from pyspark.sql import functions as F

from starforge.operators.clustering import blocks_to_read, store_clustered
from starforge.plans import reports


def test_a_port_or_a_day_is_read_from_few_blocks(spark, tmp_path):
    random = np.random.default_rng(5)
    ports = ["HOT"] * 900 + [f"P{i:02}" for i in random.integers(0, 60, 8000)] + [None] * 20
    day = datetime.date(2016, 1, 1)
    rows = [(i, p, day + datetime.timedelta(int(d))) for i, (p, d) in enumerate(zip(ports, random.integers(0, 366, len(ports))))]
    rows += rows[:50]
    table = spark.createDataFrame(rows, "id long, port string, day date").repartition(7)
    path = str(tmp_path / "stored")
    for _ in range(2):  # storing again replaces
        store_clustered(table, path, ["port", "day"], "id", rows_per_block=90)
    stored = spark.read.schema(table.schema).parquet(path)
    assert sorted(map(str, stored.collect())) == sorted(map(str, table.collect()))
    files = stored.where("port is not null").groupBy(F.input_file_name()).agg(F.min("port"), F.max("port"), F.min("day"), F.max("day")).collect()
    report = {r.column_name: r for r in blocks_to_read(stored, ["port", "day"]).collect()}
    for at, (name, values) in enumerate([("port", {p for p in ports if p}), ("day", {r[2] for r in rows})]):
        touched = np.mean([sum(f[1 + 2 * at] <= v <= f[2 + 2 * at] for f in files) for v in values])
        assert touched < len(files) / 3 and abs(report[name].to_read - touched) < 1
    assert report["port"].blocks >= 90


def test_subtotals_and_missing_values_are_told_apart(spark):
    rows = [("AA", None, 1, datetime.date(2016, 1, 5)), ("AA", None, 1, datetime.date(2016, 1, 9)), (None, "101", None, None)]
    fact = spark.createDataFrame(rows, "us_state_code string, residence_country_code string, visa_mode_id smallint, arrival_date date")
    got = {(tuple(r.grouped_by), *r[:4]): r.arrivals for r in reports.arrivals_rollup(fact).collect()}
    assert len({k[0] for k in got}) == 16 and got[(), None, None, None, None] == 3
    assert got[("residence_country_code",), None, None, None, None] == 2
    assert got[("us_state_code", "arrival_month"), "AA", None, None, datetime.date(2016, 1, 1)] == 2


def test_a_closed_port_and_a_rush_are_unusual(spark):
    start, rows = datetime.date(2016, 1, 1), []
    for d in range(182):
        day = start + datetime.timedelta(d)
        rows += [("A", day, 2016, day.month)] * (0 if d == 100 else 60 if d == 150 else 20 + d % 3)
    rows += [("B", start, 2016, 1)] * 30 + [("B", datetime.date(2015, 12, 1), 2016, 1)] * 99  # the latter are before all report months
    fact = spark.createDataFrame(rows, "us_airport_code string, arrival_date date, report_year smallint, report_month smallint")
    got = reports.unusual_arrival_days(fact).collect()
    assert {(r[0], (r[1] - start).days, r[2]) for r in got} == {("A", 100, 0), ("A", 150, 60)}
    assert reports.unusual_arrival_days(fact.where("false")).count() == 0
