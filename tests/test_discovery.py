"""Keys, included columns and drift against plain versions, over small tables made up for the test and the small feed."""

from itertools import combinations

import numpy as np
import pytest

from starforge.operators import discovery
from starforge.operators.discovery import included_columns, minimal_keys
from starforge.operators.drift import drift_by_month
from starforge.plans import structure
from starforge.plans.star import star_with_dates
from starforge.schemas import RAW_ARRIVALS
from starforge.sources.tables import Inputs


def plain_keys(names, rows):
    rows = {tuple("NaN" if x != x else x for x in r) for r in rows}
    keys = []
    for size in range(1, len(names) + 1):
        for at in combinations(range(len(names)), size):
            if not any(set(k) <= set(at) for k in keys) and len({tuple(r[i] for i in at) for r in rows}) == len(rows):
                keys.append(at)
    return sorted(sorted(names[i] for i in k) for k in keys)


def test_smallest_keys_of_made_up_tables(spark):
    random = np.random.default_rng(7)
    for n, values in ((0, 1), (1, 1), (2, 2), (12, 2), (60, 3), (200, 5)):
        rows = [tuple([None, float("nan"), 0.0, 1.0, 2.0, 3.0][i] for i in random.integers(0, values + 1, 5)) for _ in range(n)]
        rows += rows[:3]
        table = spark.createDataFrame(rows, "e double, d double, `a.b` double, low double, high double")
        assert minimal_keys(table) == plain_keys(table.columns, rows)


@pytest.mark.parametrize("pairs", [1, 1000])
def test_key_search_gathers_whole_rows_only_for_found_pairs(spark, monkeypatch, pairs):
    frame, plans = type(spark.range(0)), []
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda df: plans.append(df._jdf.queryExecution().analyzed().toString()) or collect(df))
    monkeypatch.setattr(discovery, "_PAIRS", pairs)
    rows = [(i % 4, None if i % 5 == 0 else str(i // 3), [0.0, -0.0, float("nan"), None][i // 2 % 4], i // 7) for i in range(40)]
    assert minimal_keys(spark.createDataFrame(rows + rows[::3], "a int, b string, c double, d int")) == plain_keys("abcd", rows)
    assert sum("min(struct(" in p for p in plans) and max(p.count("min(struct(") for p in plans) == 1  # not once for each set


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_keys_of_the_side_sources(spark, data_root, folder):
    inputs = Inputs(spark, f"{data_root}/{folder}")
    got = {}
    for r in structure.run_candidate_keys(spark, f"{data_root}/{folder}").collect():
        got.setdefault(r.table_name, []).append(r.key_columns)
    for name in structure.SIDE_SOURCES:
        table = inputs.table(name)
        assert sorted(got[name]) == plain_keys(table.columns, map(tuple, table.collect()))


def plain_inclusions(tables):
    values = {}
    for t, df in tables.items():
        kinds = dict(df.dtypes)
        for c in df.columns:
            if kinds[c] in ("string", "date", "smallint", "int", "bigint"):
                values[t, c] = {str(r[0]) for r in df.select(c).distinct().collect() if r[0] is not None}
    return {(*a, *b, len(values[a])) for a in values for b in values if a != b and values[a] and values[a] <= values[b]}


def test_included_columns(spark, small_dir):
    wide = spark.createDataFrame([tuple(range(i, i + 70)) for i in range(3)], ", ".join(f"w{i} int" for i in range(70)))
    made_up = {"a": spark.createDataFrame([(1, "x", 0.5), (2, None, 1.5), (None, "x", 2.5)], "n long, t string, f double"),
               "b": spark.createDataFrame([("1", None), ("2", None), ("x", None)], "t string, none string"), "wide": wide}
    got = included_columns(made_up).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_inclusions(made_up)
    assert ("a", "n", "b", "t", 2) in got and ("a", "t", "b", "t", 1) in got
    star = {"arrivals_fact" if t == "fact_immigration" else t: df.cache() for t, df in star_with_dates(spark, small_dir).items()}
    assert {tuple(r) for r in structure.run_included_columns(spark, small_dir).collect()} == plain_inclusions(star)
    for df in star.values():  # later plans would read the cached rows
        df.unpersist()


def test_drift_is_near_the_exact_distance(spark, mid_dir):
    columns = [f.name for f in RAW_ARRIVALS if f.dataType.typeName() == "double" and f.name not in ("i94yr", "i94mon")]
    forms = Inputs(spark, mid_dir).arrival_records.select("i94yr", "i94mon", *columns).toPandas()
    got = {(r.column_name, r.report_year, r.report_month): r.distance for r in structure.run_column_drift_by_month(spark, mid_dir).collect()}
    months = {m: g for m, g in forms.groupby("i94mon")}
    expected = {}
    for m in range(2, 13):
        for c in columns:
            a, b = (np.sort(months[x][c].dropna().to_numpy()) for x in (m - 1, m))
            at = np.concatenate([a, b])
            expected[c, 2016, m] = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
    assert got.keys() == expected.keys()
    assert max(abs(got[k] - expected[k]) for k in got) < 0.01


def test_drift_over_a_gap_and_a_new_year(spark):
    nan = float("nan")
    rows = [(2015, 12, 1.0, 1.0), (2016, 1, 2.0, None), (2016, 1, nan, None), (2016, 3, 2.0, 1.0), (2016, 4, 2.0, nan), (None, 5, 9.0, 9.0)]
    got = drift_by_month(spark.createDataFrame(rows, "y int, m int, a double, b double"), ["a", "b"], "y", "m")
    assert sorted(map(tuple, got.collect())) == [("a", 2016, 1, 1.0), ("a", 2016, 4, 0.0)]
