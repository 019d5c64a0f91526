"""Streaming jobs resume after a stop without losing or repeating rows."""

import collections
import datetime as dt

from pyspark.sql import functions as F

from starforge.plans.arrivals import build_fact
from starforge.schemas import RAW_ARRIVALS
from starforge.streaming.arrivals import (
    dedupe_stream, ingest_to_fact, maintain_port_daily_counts, read_distinct_forms, read_port_daily_counts, read_stream_fact,
)

NAMES = RAW_ARRIVALS.fieldNames()


def _form(cicid, res, state, visa="B2", dep=20600.0):
    row = dict.fromkeys(NAMES)
    row.update(cicid=float(cicid), i94yr=2016.0, i94mon=4.0, i94cit=101.0, i94res=res,
               i94port="P1", arrdate=20545.0, i94mode=1.0, i94addr=state, depdate=dep,
               i94visa=2.0, count=1.0, dtadfile="20160401", dtaddto="07152016", visatype=visa)
    return tuple(row[n] for n in NAMES)


def _keys(spark):
    return {
        "birth_country_code": spark.createDataFrame([("101",), ("102",)], "key string"),
        "residence_country_code": spark.createDataFrame([("101",), ("102",)], "key string"),
        "us_state_code": spark.createDataFrame([("SA",)], "key string"),
        "visa_mode_id": spark.createDataFrame([(2,)], "key smallint"),
        "visa_type_code": spark.createDataFrame([("B2",)], "key string"),
        "arrival_type_id": spark.createDataFrame([(1,)], "key smallint"),
    }


def test_ingest_resumes_without_loss_or_repeats(spark, tmp_path):
    # Made-up arrival forms for the test: one repeat, one bad state, one NULL residence.
    first = [_form(1, 101.0, "SA"), _form(1, 101.0, "SA"), _form(2, 102.0, "ZZ")]
    second = [_form(3, None, "SA"), _form(4, 102.0, "SA", dep=None)]
    landing = str(tmp_path / "landing")
    out, ckpt = str(tmp_path / "fact"), str(tmp_path / "ckpt")
    keys = _keys(spark)
    spark.createDataFrame(first, RAW_ARRIVALS).coalesce(1).write.mode("append").parquet(landing)
    ingest_to_fact(spark, landing, keys, out, ckpt)
    ingest_to_fact(spark, landing, keys, out, ckpt)
    spark.createDataFrame(second, RAW_ARRIVALS).coalesce(1).write.mode("append").parquet(landing)
    ingest_to_fact(spark, landing, keys, out, ckpt)
    got = collections.Counter(tuple(r) for r in read_stream_fact(spark, out).collect())
    batch = build_fact(spark.createDataFrame(first + second, RAW_ARRIVALS), keys)
    assert got == collections.Counter(tuple(r) for r in batch.collect())
    assert sum(got.values()) == 3
    assert all(r[12] == dt.date(2016, 4, 1) for r in got)


def test_dedupe_stream_remembers_rows_across_restarts(spark, tmp_path):
    rows = [_form(1, 101.0, "SA"), _form(1, 101.0, "SA"), _form(1, 101.0, "SA", dep=None)]
    landing = str(tmp_path / "landing")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    spark.createDataFrame(rows[:2], RAW_ARRIVALS).write.mode("append").parquet(landing)
    dedupe_stream(spark, landing, out, ckpt)
    spark.createDataFrame(rows, RAW_ARRIVALS).write.mode("append").parquet(landing)
    dedupe_stream(spark, landing, out, ckpt)
    got = spark.read.schema(RAW_ARRIVALS).parquet(out)
    assert got.count() == 2
    assert got.where(F.col("depdate").isNull()).count() == 1


def test_interval_trigger_returns_a_running_query(spark, tmp_path):
    landing = str(tmp_path / "landing")
    spark.createDataFrame([_form(7, 101.0, "SA")], RAW_ARRIVALS).write.parquet(landing)
    query = dedupe_stream(spark, landing, str(tmp_path / "out"), str(tmp_path / "ckpt"),
                          every="1 second")
    try:
        query.processAllAvailable()
        assert spark.read.schema(RAW_ARRIVALS).parquet(str(tmp_path / "out")).count() == 1
    finally:
        query.stop()


def test_port_counts_write_only_changed_days(spark, tmp_path):
    # Made-up forms: the second delivery adds one to a port and day, and repeats no other.
    landing, out, ckpt = (str(tmp_path / name) for name in ("landing", "counts", "ckpt"))
    other = list(_form(3, 101.0, "SA"))
    other[NAMES.index("i94port")] = "P2"
    for forms in ([_form(1, 101.0, "SA"), _form(2, 102.0, "SA"), tuple(other)], [_form(4, 102.0, "SA")]):
        spark.createDataFrame(forms, RAW_ARRIVALS).write.mode("append").parquet(landing)
        maintain_port_daily_counts(spark, landing, _keys(spark), out, ckpt)
    day = dt.date(2016, 4, 1)
    assert {tuple(r) for r in read_port_daily_counts(spark, out).collect()} == {("P1", day, 3), ("P2", day, 1)}
    assert spark.read.parquet(out).count() == 3


def test_streams_keep_no_state_partitions(spark, tmp_path):
    # Made-up forms: one comes twice in a delivery and once more in the next, with a NULL and a NaN.
    odd = _form(5, float("nan"), "SA")
    landing = str(tmp_path / "landing")
    for forms in ([_form(1, 101.0, "SA"), odd, odd], [odd, _form(1, 102.0, "SA")]):
        spark.createDataFrame(forms, RAW_ARRIVALS).write.mode("append").parquet(landing)
        dedupe_stream(spark, landing, str(tmp_path / "distinct"), str(tmp_path / "seen"))
        maintain_port_daily_counts(spark, landing, _keys(spark), str(tmp_path / "counts"), str(tmp_path / "counted"))
    got = read_distinct_forms(spark, str(tmp_path / "distinct"))
    assert got.columns == NAMES and sorted(r.cicid for r in got.collect()) == [1, 1, 5]
    assert not (tmp_path / "seen/state").exists() and not (tmp_path / "counted/state").exists()
