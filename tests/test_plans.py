"""Physical-plan properties: scans once, no Python per row, pushdown and pruning."""

import contextlib
import io

import pytest

from starforge.plans import analyses, arrivals, exploration, star
from starforge.plans.arrivals import build_dim_date, fact_frame
from starforge.plans.countries import build_dim_country, country_frame

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def arrival_scans(text: str) -> int:
    return sum(1 for line in text.splitlines()
               if line.startswith("Location:") and "arrival_records" in line)


@pytest.mark.parametrize("job", [
    arrivals.run_clean_arrivals, analyses.run_arrivals_by_month,
    analyses.run_rolling_7day_port_arrivals, star.run_cleaning_funnel_arrivals,
    exploration.run_missing_profile,
])
def test_no_python_evaluation(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_date_dimension_profile_and_funnel_scan_once(spark, small_dir):
    for df in [build_dim_date(fact_frame(spark, small_dir)),
               exploration.run_missing_profile(spark, small_dir),
               star.run_cleaning_funnel_arrivals(spark, small_dir)]:
        assert arrival_scans(plan_text(df)) == 1


def test_validation_is_pushed_to_the_scan_and_columns_pruned(spark, small_dir):
    text = plan_text(analyses.run_arrivals_by_month(spark, small_dir))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("In(i94addr" in line and "In(visatype" in line for line in pushed)
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all(line.count(":") <= 9 for line in read)
    assert "BroadcastExchange" not in text and "SortMergeJoin" not in text


def test_hot_keys_are_combined_before_the_shuffle(spark, small_dir):
    from starforge.plans import records

    port_days = plan_text(analyses.run_arrivals_by_port_and_day(spark, small_dir))
    latest = plan_text(records.run_latest_arrival_version(spark, small_dir))
    repeats = plan_text(records.run_repeated_arrival_records(spark, small_dir))
    assert "partial_count" in port_days
    assert "partial_min" in latest
    assert "partial_count" in repeats


def test_country_dimension_keeps_no_scan_of_the_temperatures(spark, small_dir):
    files = country_frame(spark, small_dir).inputFiles()
    assert files and not [f for f in files if "country_temperatures" in f]


def test_country_dimension_of_repeated_and_missing_names(spark):
    countries = spark.createDataFrame([(1, "A"), (2, None), (3, "B")], "code int, name string")
    means = spark.createDataFrame([("A", 1.0), ("A", 2.0), (None, 3.0), ("C", 4.0)], "name string, avg_temp_cels double")
    got = {tuple(r) for r in build_dim_country(countries, means).collect()}
    assert got == {("1", "A", 1.0), ("1", "A", 2.0), ("2", None, None), ("3", "B", None)}
