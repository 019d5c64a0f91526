"""Properties checked on generated rows (NULLs, repeats and odd text included)."""

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.operators.dedupe import dedupe_by_key
from starforge.operators.validate import dictionary_filter, dictionary_keys

codes = st.one_of(st.none(), st.sampled_from(["GB", "gb", " GB", "XS", "X", "", "99"]))
rows = st.lists(st.tuples(codes, st.one_of(st.none(), st.integers(-3, 3))), max_size=30)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(data=rows)
def test_kept_plus_removed_is_the_input(spark, data):
    df = spark.createDataFrame(data, "code string, n int")
    keys = dictionary_keys(spark.createDataFrame([("GB",), ("XS",), ("99",)], "code string"))
    kept = dictionary_filter(df, {"code": keys})
    removed = df.join(kept.select(F.col("code").alias("k")).distinct(),
                      df["code"] == F.col("k"), "left_anti")
    got = collections.Counter(map(tuple, kept.collect())) + collections.Counter(
        map(tuple, removed.collect()))
    assert got == collections.Counter(data)
    assert all(r["code"] in {"GB", "XS", "99"} for r in kept.collect())


@SETTINGS
@given(data=rows, parts=st.integers(1, 6))
def test_dedupe_ignores_partitioning(spark, data, parts):
    df = spark.createDataFrame(data, "code string, n int")
    one = sorted(map(tuple, dedupe_by_key(df.coalesce(1), ["code"]).collect()), key=str)
    many = sorted(map(tuple, dedupe_by_key(df.repartition(parts), ["code"]).collect()), key=str)
    assert one == many
    assert len(one) == len({r[0] for r in data})


def test_every_fact_date_is_in_the_date_dimension(spark, small_dir):
    from starforge.plans.star import run_check_foreign_keys

    rows = {r["fk_column"]: r["orphan_rows"] for r in run_check_foreign_keys(spark, small_dir).collect()}
    for c in ["added_date", "arrival_date", "allowed_stay_date", "departure_date"]:
        assert rows[c] == 0
