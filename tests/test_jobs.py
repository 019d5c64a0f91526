"""Jobs without a fixed result, checked by brute force or held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.plans import approximate, climate, models
from starforge.plans.arrivals import fact_frame
from starforge.sources.labels import label_entries
from starforge.sources.readers import period_of_token, read_by_extension, read_csv
from starforge.sources.sinks import write_csv


def test_approximate_aggregates_within_bounds(spark, mid_dir):
    fact = fact_frame(spark, mid_dir)
    exact = {r[0]: r[1] for r in fact.where(F.col("us_airport_code").isNotNull())
             .groupBy("us_airport_code").agg(F.countDistinct("admission_number")).collect()}
    approx = {r[0]: r[1] for r in approximate.approx_distinct_per_group(
        fact, "us_airport_code", "admission_number").collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    q = approximate.approx_quantiles(fact, "visa_type_code", "stay_days", {"p50": 0.5, "p90": 0.9})
    values = {}
    for r in fact.where(F.col("stay_days").isNotNull()).select("visa_type_code", "stay_days").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in q.collect():
        s = sorted(values[r["visa_type_code"]])
        n = len(s)
        for col, p in (("p50", 0.5), ("p90", 0.9)):
            lo = np.searchsorted(s, r[col], "left")
            hi = np.searchsorted(s, r[col], "right")
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_climate_clusters_match_numpy_lloyd(spark, mid_dir):
    readings = spark.read.parquet(f"{mid_dir}/country_temperatures.parquet")
    got = {r[0]: r[1] for r in climate.climate_clusters(readings).collect()}
    prof = climate.monthly_profiles(readings).orderBy("country").collect()
    names = [r["country"] for r in prof]
    pts = np.array([[r[f"m{m}"] for m in range(1, 13)] for r in prof])
    centers = pts[:4].copy()
    assign = None
    for _ in range(100):
        d = ((pts[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for j in range(4):
            if (assign == j).any():
                centers[j] = pts[assign == j].mean(axis=0)
    order = np.argsort(centers.mean(axis=1), kind="stable")
    rank = {old: new for new, old in enumerate(order)}
    expected = {n: rank[a] for n, a in zip(names, assign)}
    assert got == expected


def test_permitted_stay_model_beats_mode_majority(spark, mid_dir):
    fact = fact_frame(spark, mid_dir).where(F.col("stay_days").isNotNull())
    pred = models.permitted_stay_model(fact_frame(spark, mid_dir))
    test = fact.where(F.pmod("id", F.lit(5)) == 0).select("id", (F.col("stay_days") > 90).alias("y"),
                                                          "visa_mode_id")
    train = fact.where(F.pmod("id", F.lit(5)) != 0)
    majority = {r[0]: r[1] for r in train.groupBy("visa_mode_id").agg(
        (F.avg((F.col("stay_days") > 90).cast("double")) > 0.5).alias("m")).collect()}
    rows = test.collect()
    base = np.mean([majority.get(r["visa_mode_id"], False) == r["y"] for r in rows])
    labels = {}
    for r in rows:
        labels.setdefault(r["id"], []).append(r["y"])
    preds = pred.collect()
    assert len(preds) == len(rows)
    acc = np.mean([p["predicted"] == labels[p["id"]][0] for p in preds])
    assert acc >= base - 0.01


def test_label_entries_on_made_up_text(spark):
    # Made-up label text for the test, in the layout of the code-label file.
    text = [
        "/* comment with 1 = 'x' ; */",
        "  value i94cntyl",
        "   101 =  'ALPHA  '",
        "   102 =  'INVALID: BETA'",
        "   103 =  'Collapsed (x)' ;",
        "   104 = 'AFTER END'",
        "  value $i94prtl",
        "\t'AB1'\t=\t'O''TOWN, XX   '",
        "\t'AB2'\t=\t'No PORT Code (AB2)'",
        "\t;",
    ]
    lines = spark.createDataFrame([(i + 1, t) for i, t in enumerate(text)], "line_no long, line string")
    got = sorted(tuple(r) for r in label_entries(lines).collect())
    assert got == [
        ("i94cntyl", "101", "ALPHA", "valid"),
        ("i94cntyl", "102", "INVALID: BETA", "invalid"),
        ("i94cntyl", "103", "Collapsed (x)", "collapsed"),
        ("i94prtl", "AB1", "O'TOWN, XX", "valid"),
        ("i94prtl", "AB2", "No PORT Code (AB2)", "no_code"),
    ]


def test_labels_ignore_comments_and_take_every_entry_of_a_line(spark):
    # Made-up label text for the test.
    text = [
        "value $first /* opens here",
        "  1 = 'IN A COMMENT' ; value other",
        "  still */ 2 = 'B' 3 = 'C; /* no comment */'  /*4 = 'D'*/",
        "  /* don't */ '5 ' = 'E' ; 6 = 'AFTER END'",
        "7 = 'OUTSIDE'",
        "value second 8 = 'H';",
        "9 = 'OUTSIDE TOO'",
    ]
    lines = spark.createDataFrame([(i + 1, t) for i, t in enumerate(text)], "line_no long, line string")
    assert sorted(tuple(r)[:3] for r in label_entries(lines).collect()) == [
        ("first", "2", "B"), ("first", "3", "C; /* no comment */"), ("first", "5", "E"), ("second", "8", "H")]


def test_sources_round_trip_and_errors(spark, tmp_path):
    rows = [("a, b", 1.5, None), ('say "hi"', None, " x "), ("NA", 2.0, "")]
    df = spark.createDataFrame(rows, "t string, d double, u string")
    path = str(tmp_path / "rows.csv")
    write_csv(df, path, header=True)
    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        [("a, b", 1.5, None), ('say "hi"', None, " x "), ("NA", 2.0, None)], key=str)
    with pytest.raises(ValueError, match="txt"):
        read_by_extension(spark, str(tmp_path / "rows.txt"))
    assert period_of_token("apr16") == (2016, 4)
    with pytest.raises(ValueError):
        period_of_token("abc16")


def test_volume_forecast_counts_missing_months_as_zero(spark, mid_dir):
    fact = fact_frame(spark, mid_dir)
    got = {r["us_airport_code"]: r for r in models.arrival_volume_forecast(fact).collect()}
    counts = {}
    for r in fact.select("us_airport_code", "report_year", "report_month").collect():
        port = counts.setdefault(r[0], {})
        month = r[1] * 12 + r[2] - 1
        port[month] = port.get(month, 0) + 1
    last = max(m for port in counts.values() for m in port)
    assert got.keys() == counts.keys()
    for port, months in counts.items():
        x = np.arange(min(months), last + 1)
        y = np.array([months.get(m, 0) for m in x], float)
        want = max(0.0, np.polyval(np.polyfit(x - last, y, 1), 1) if len(x) > 1 else y[0])
        row = got[port]
        assert (row["forecast_year"], row["forecast_month"]) == ((last + 1) // 12, (last + 1) % 12 + 1)
        assert row["last_month_arrivals"] == months.get(last, 0)
        assert row["forecast_arrivals"] == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_coerce_numeric_keeps_digits_and_rejects_suffixes(spark):
    from starforge.operators.columns import coerce_numeric

    rows = [("9007199254740993", "1.5", "12"), ("12D", "7f", " 3 "), ("1e3", "", None)]
    got = coerce_numeric(spark.createDataFrame(rows, "a string, b string, c string"), ["a", "b", "c"])
    assert [t for _, t in got.dtypes] == ["bigint", "double", "smallint"]
    assert {tuple(r) for r in got.collect()} == {(9007199254740993, 1.5, 12), (None, None, 3), (1000, None, None)}



def test_overstay_model_scores_held_out_rows(spark, mid_dir):
    fact = fact_frame(spark, mid_dir)
    out = models.overstay_risk_model(fact).collect()
    held = fact.where(F.col("departure_date").isNotNull() & F.col("allowed_stay_date").isNotNull()
                      & (F.pmod("id", F.lit(5)) == 0)).count()
    assert len(out) == held
    probs = np.array([r["overstay_probability"] for r in out])
    labels = np.array([r["overstayed"] for r in out])
    assert ((probs >= 0) & (probs <= 1)).all()
    if 0 < labels.sum() < len(labels):
        pos, neg = probs[labels], probs[~labels]
        auc = (pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean()
        assert auc > 0.5


def test_header_byte_order_mark_and_case(spark, tmp_path):
    from starforge.schemas import ddl_schema

    path = tmp_path / "bom.csv"
    path.write_bytes("﻿CICID,Gender\n1.0,F\n2.0,\n".encode("utf-8"))
    df = read_csv(spark, str(path), ddl_schema("cicid double, gender string"))
    assert df.columns == ["cicid", "gender"]
    assert sorted(map(tuple, df.collect()), key=str) == [(1.0, "F"), (2.0, None)]


def test_month_tokens_and_file_templates():
    from starforge.sources.readers import month_input_path, token_of_period

    assert token_of_period(2016, 12) == "dec16"
    assert period_of_token(" APR16 ") == (2016, 4)
    assert month_input_path("/raw/i94_{token}_sub.sas7bdat", 2016, 1) == "/raw/i94_jan16_sub.sas7bdat"
    for bad in ["apr", "apr2016", "xyz16", "", "13-16"]:
        with pytest.raises(ValueError):
            period_of_token(bad)


def test_returning_travellers_over_both_deliveries(spark, small_dir):
    from starforge.plans.arrivals import build_fact, model_inputs
    from starforge.plans.records import run_returning_travellers

    raw, keys = model_inputs(spark, small_dir)
    more = spark.read.parquet(f"{small_dir}/return_arrivals.parquet").selectExpr(
        *[f"cast(`{f.name}` as {f.dataType.simpleString()}) as `{f.name}`" for f in raw.schema])
    seen = {}
    for part in (raw, more):
        for r in build_fact(part, keys).collect():
            if r.admission_number is not None:
                seen.setdefault(r.admission_number, []).append((r.report_year * 100 + r.report_month, r.us_airport_code, r.id))
    want = {n: (sorted({m for m, _, _ in x}), sorted({p for _, p, _ in x if p is not None}), len({i for _, _, i in x}))
            for n, x in seen.items() if len({m for m, _, _ in x}) > 1}
    got = {r.admission_number: (r.months, r.ports, r.forms) for r in run_returning_travellers(spark, small_dir).collect()}
    assert want and got == want


def test_delimited_text_without_line_breaks_in_fields_is_divided_among_tasks(spark, tmp_path):
    from starforge.schemas import ddl_schema
    from starforge.sources.readers import may_break_lines, read_csv

    schema = ddl_schema("a string, b string")
    # Made-up fields: quotes, separators and, in the second folder, a line break after a stray quote.
    for name, broken, rest in (("whole", False, ['say ""hi"", you', '"']), ("broken", True, ["two\nlines"])):
        rows = [("x" * 50, str(i)) for i in range(2000)] + [(text, "z") for text in rest]
        path = str(tmp_path / name)
        spark.createDataFrame(rows, schema).coalesce(1).write.option("header", True).option("escape", '"').csv(path)
        assert may_break_lines(spark, path) == broken
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
        try:
            back = read_csv(spark, path, schema)
            assert (back.rdd.getNumPartitions() > 1) != broken
            assert sorted(map(tuple, back.collect())) == sorted(rows)
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
