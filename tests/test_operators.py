"""Operators checked against brute-force Python on small hand-made rows.

Every input includes NULLs, repeats and repeated keys.
"""

import collections
import random

import pytest
from pyspark.sql import functions as F

from starforge.operators.columns import (
    coerce_numeric, drop_sparse_columns, exclude_values, rename_positional, replace_values,
)
from starforge.operators.dedupe import dedupe_by_key, dedupe_keep_last, duplicate_rows
from starforge.operators.profile import describe_column, missing_profile
from starforge.operators.sample import sample_exact, sample_fraction
from starforge.operators.scan import running_max
from starforge.operators.validate import dictionary_filter, dictionary_keys

ROWS = [("a", 1, None), ("a", 1, None), ("a", 2, "x"), ("b", None, "y"), (None, 3, "z"),
        (None, 3, "z"), ("c", 5, None)]
SCHEMA = "k string, v int, s string"


def test_dedupe_by_key_is_smallest_and_independent_of_partitioning(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    want = {}
    for k, v, s in ROWS:
        key = (v is not None, v if v is not None else 0, s is not None, s or "")
        if k not in want or key < want[k][0]:
            want[k] = (key, (k, v, s))
    expected = sorted((r for _, r in want.values()), key=str)
    for parts in (1, 3, 7):
        got = sorted((tuple(r) for r in dedupe_by_key(df.repartition(parts), ["k"]).collect()), key=str)
        assert got == expected


def test_keep_last_uses_greatest_order(spark):
    df = spark.createDataFrame([("i1", "t", None), ("i3", "t", None), ("i2", "t", None),
                                ("i0", "u", "n")], "ident string, type string, name string")
    got = sorted(tuple(r) for r in dedupe_keep_last(df, ["type", "name"], ["ident"]).collect())
    assert got == [("i0", "u", "n"), ("i3", "t", None)]


def test_duplicate_rows_matches_brute_force(spark):
    rows = ROWS + [("a", 9, "q")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = collections.Counter(tuple(r) for r in duplicate_rows(df, ["k"]).collect())
    per_key = collections.defaultdict(list)
    for r in rows:
        per_key[r[0]].append(r)
    assert sum(got.values()) == sum(len(v) - 1 for v in per_key.values())
    for k, occ in per_key.items():
        listed = sum(n for r, n in got.items() if r[0] == k)
        assert listed == len(occ) - 1


def test_dictionary_filter_exact_and_null_fails(spark):
    df = spark.createDataFrame([("GB",), ("gb",), (None,), (" GB",)], "s string")
    keys = dictionary_keys(spark.createDataFrame([("GB",), ("GB",)], "code string"), "code")
    assert [r[0] for r in dictionary_filter(df, {"s": keys}).collect()] == ["GB"]


def test_exclude_and_replace(spark):
    df = spark.createDataFrame([("A",), ("B",), (None,), ("C",)], "n string")
    assert sorted(r[0] for r in exclude_values(df, "n", ["B"]).collect()) == ["A", "C"]
    swapped = replace_values(df, "n", {"A": "B", "B": "C"})
    assert sorted((r[0] or "") for r in swapped.collect()) == ["", "B", "C", "C"]


def test_missing_profile_rounds_half_to_even(spark):
    rows = [(None if i < 1 else 1.0, None if i < 100 else "x") for i in range(200)]
    df = spark.createDataFrame(rows, "a double, b string")
    got = {r[0]: r[1] for r in missing_profile(df).collect()}
    assert got == {"b": 50}
    kept = drop_sparse_columns(df, 0.5)
    assert kept.columns == ["a", "b"]


def test_describe_column_tie_goes_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), ("c",)], "x string")
    assert tuple(describe_column(df, "x").first()) == (5, 3, "a", 2)


def test_coerce_numeric_picks_narrowest(spark):
    df = spark.createDataFrame([(" 12 ", "70000", "1.5"), ("x", "", None), ("-3", "1", "2")],
                               "a string, b string, c string")
    out = coerce_numeric(df, ["a", "b", "c"])
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["smallint", "int", "double"]
    assert [tuple(r) for r in out.collect()] == [(12, 70000, 1.5), (None, None, None), (-3, 1, 2.0)]


def test_samples_repeat_and_stay_inside_input(spark):
    df = spark.range(5000).select(F.col("id").cast("double").alias("cicid"),
                                  (F.col("id") % 7).alias("g"))
    a = sorted(r[0] for r in sample_fraction(df, 0.1, ["cicid"], seed=3, cap=None).collect())
    b = sorted(r[0] for r in sample_fraction(df.repartition(5), 0.1, ["cicid"], seed=3,
                                             cap=None).collect())
    assert a == b and 350 < len(a) < 650
    capped = sample_fraction(df, 0.5, ["cicid"], seed=3, cap=100).collect()
    assert len(capped) == 100
    e1 = sorted(tuple(r) for r in sample_exact(df, 250, seed=9).collect())
    e2 = sorted(tuple(r) for r in sample_exact(df.repartition(4), 250, seed=9).collect())
    assert e1 == e2 and len(e1) == 250


def test_running_max_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([None, rnd.randint(0, 50)])) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "pos long, v int")
    out = running_max(df, "pos", {"m": F.col("v")}, chunk_rows=37)
    got = {r["pos"]: r["m"] for r in out.collect()}
    best = None
    for pos, v in rows:
        if v is not None:
            best = v if best is None else max(best, v)
        assert got[pos] == best
    before = running_max(df, "pos", {"m": F.col("v")}, chunk_rows=37, inclusive=False)
    got_b = {r["pos"]: r["m"] for r in before.collect()}
    assert got_b[1] is None and got_b[2] == rows[0][1]
    mixed = running_max(df, "pos", {"a": F.col("v"), "b": F.col("v")}, chunk_rows=37,
                        exclusive=["b"]).collect()
    for r in mixed:
        assert r["a"] == got[r["pos"]] and r["b"] == got_b[r["pos"]]


def test_rename_positional_checks_length(spark):
    df = spark.createDataFrame([(1, "x")], "a long, b string")
    assert rename_positional(df, ["c", "d"]).columns == ["c", "d"]
    with pytest.raises(ValueError):
        rename_positional(df, ["c"])


def test_repeat_rows_splits_large_counts(spark):
    from starforge.operators.dedupe import repeat_rows

    df = spark.createDataFrame([("a", 10), ("b", 0), (None, 3), ("c", 1)], "k string, n long")
    got = collections.Counter(r[0] for r in repeat_rows(df, "n", chunk=3).collect())
    assert got == {"a": 10, None: 3, "c": 1}


def test_summarize_groups_keeps_all_null_as_null(spark):
    from starforge.operators.dedupe import summarize_groups

    df = spark.createDataFrame([("x", 1, None), ("x", 3, None), ("y", None, 2.0)],
                               "k string, a int, b double")
    got = {r["k"]: (r["a"], r["b"]) for r in summarize_groups(
        df, ["k"], sums={"a": "int"}, means={"b": "float"}).collect()}
    assert got == {"x": (4, None), "y": (None, 2.0)}


def test_load_dictionary_table_replaces_and_keeps_schema(spark, tmp_path):
    from starforge.plans.warehouse import load_dictionary_table, new_database_name
    from starforge.sources.sinks import create_database, create_table, load_append, qualified

    db = new_database_name()
    create_database(spark, db, str(tmp_path / "wh"))
    create_table(spark, db, "dim_visa_mode")
    target = qualified(db, "dim_visa_mode")
    load_append(spark, spark.createDataFrame([(9, "old")], "id int, name string"), target)
    path = tmp_path / "visa_mode.csv"
    path.write_text("id,mode\n1,Business\n2,Pleasure\n3,Student\n", encoding="utf-8")
    load_dictionary_table(spark, str(path), target)
    rows = sorted(tuple(r) for r in spark.table(target).collect())
    assert rows == [(1, "Business"), (2, "Pleasure"), (3, "Student")]
    assert spark.table(target).schema.simpleString() == "struct<id:smallint,name:string>"


def test_inline_keys_survive_quotes_backslashes_and_accents(spark):
    # Made-up codes for the test, chosen to stress SQL literal escaping.
    odd = ["O'HARE", "back\\slash", "CÔTE", "semi;colon", "100%", ""]
    df = spark.createDataFrame([(k,) for k in odd + ["other", None]], "s string")
    keys = dictionary_keys(spark.createDataFrame([(k,) for k in odd], "code string"), "code")
    got = sorted(r[0] for r in dictionary_filter(df, {"s": keys}).collect())
    assert got == sorted(odd)
    nums = spark.createDataFrame([(1,), (2,), (None,)], "n smallint")
    num_keys = spark.createDataFrame([(2,), (70000,)], "key bigint")
    assert [r[0] for r in dictionary_filter(nums, {"n": num_keys}).collect()] == [2]


def test_small_column_and_row_operators(spark):
    from starforge.functions import apply_to_columns, upper_key
    from starforge.operators.columns import (
        bulk_cast, require_not_null, select_by_suffix, select_mapped,
        select_mapped_cast,
    )
    from starforge.operators.dedupe import grouped_mean, pivot_measures, union_distinct

    df = spark.createDataFrame(
        [("a", "1.5", "x", None), ("b", "bad", None, "2016-01-01"), ("a", None, "y", "")],
        "k string, n string, t string, arrival_date string")
    assert select_by_suffix(df, "_date") == ["arrival_date"]
    assert select_mapped(df, {"t": "text", "k": "key"}).columns == ["text", "key"]
    typed = select_mapped_cast(df, {"n": ("num", "double"), "k": ("key", "string")})
    assert sorted((r[0] is None, r[0] or 0) for r in typed.select("num").collect()) == [
        (False, 1.5), (True, 0), (True, 0)]
    assert [f.dataType.simpleString() for f in bulk_cast(df, ["n"], "int").schema.fields][1] == "int"
    assert require_not_null(df, ["t"]).count() == 2
    upper = apply_to_columns(df, ["k", "t"], upper_key)
    assert sorted((r["k"], r["t"] or "") for r in upper.collect()) == [("A", "X"), ("A", "Y"), ("B", "")]
    twice = union_distinct([df, df, df.limit(1)])
    assert twice.count() == 3
    nums = spark.createDataFrame([("a", 1.0), ("a", None), ("b", None), ("a", 3.0)], "k string, v double")
    assert {r[0]: r[1] for r in grouped_mean(nums, ["k"], "v", "m").collect()} == {"a": 2.0, "b": None}
    races = spark.createDataFrame([("c1", "Asian", 5), ("c1", "Asian", 2), ("c1", "Other", 9),
                                   ("c2", "White", 1)], "city string, race string, n long")
    piv = {r["city"]: (r["asian_count"], r["white_count"], r["indian_count"]) for r in pivot_measures(
        races, ["city"], "race",
        {"Asian": "asian", "White": "white", "American Indian and Alaska Native": "indian"},
        {"n": "count"}).collect()}
    assert piv == {"c1": (7, None, None), "c2": (None, 1, None)}


def test_text_with_line_breaks_quotes_and_commas_comes_back(spark, tmp_path):
    from starforge.sources.readers import read_csv, read_delimited
    from starforge.sources.sinks import write_csv

    # Made-up descriptions that hold every character with a meaning in delimited text.
    rows = [("1", 'a\nb'), ("2", 'say "x, y"\r\n'), ("3", ";,\"\n\n,"), ("4", None), ("5", " outer ")]
    df = spark.createDataFrame(rows, "code string, description string")
    for sep, read in ((",", read_csv), (";", lambda *a: read_delimited(*a, sep=";"))):
        path = str(tmp_path / f"text{ord(sep)}.csv")
        write_csv(df, path, header=True, sep=sep)
        assert sorted(map(tuple, read(spark, path, df.schema).collect())) == rows


def test_split_repeated_keeps_every_row_and_shuffles_keys_only(spark):
    from starforge.operators.dedupe import split_repeated

    # Made-up keys: most occur once, some twice, and NULL three times.
    rows = [(float(i), f"a{i}") for i in range(500)] + [(float(i), "b") for i in range(0, 500, 50)] + [(None, "c")] * 3
    df = spark.createDataFrame(rows, "k double, v string")
    once, repeated = split_repeated(df, ["k"])
    assert sorted(map(repr, once.unionAll(repeated).collect())) == sorted(map(repr, df.collect()))
    assert {r.k for r in repeated.collect()} >= {*map(float, range(0, 500, 50)), None} and once.count() > 450
    for part in (once, repeated):
        assert "Exchange hashpartitioning" not in part._jdf.queryExecution().executedPlan().toString()


def test_more_rows_are_spread_over_more_tasks(spark):
    from starforge.session import spread

    # Made-up ids in a row: Spark would join them to a few partitions, since they take so few bytes.
    rows = spread(spark.range(50_000).selectExpr("id % 40000 AS k"), ["k"], rows_per_task=1000)
    counted = rows.groupBy("k").count().groupBy(F.spark_partition_id()).agg(F.count("*").alias("keys"), F.sum("count").alias("n")).collect()
    assert len(counted) == 50 and max(r.keys for r in counted) < 1600 and sum(r.keys for r in counted) == 40_000
    assert sum(r.n for r in counted) == 50_000
