"""Set-aside forms are loaded once their codes are known, and stays without a departure are followed up."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from starforge.plans.arrivals import arrival_bindings
from starforge.plans.corrections import judged_forms
from starforge.plans.replays import load_delivery, loaded_forms, rejected_forms, replay_rejected
from starforge.plans.stays import open_stays
from starforge.sources.sinks import write_parquet
from starforge.sources.tables import Inputs


def rows(df):
    return Counter(tuple(map(str, r)) for r in df.collect())


@pytest.fixture(scope="module")
def dictionaries(spark, odd_dir):
    """Full dictionary keys, and older ones that lack some visa types and ports."""
    full = arrival_bindings(Inputs(spark, odd_dir), validate_ports=True)
    older = full | {k: full[k][::2] for k in ("visa_type_code", "us_airport_code")}
    return older, full


def test_replay_loads_what_became_valid(spark, odd_dir, tmp_path, dictionaries):
    older, full = dictionaries
    raw, folder = Inputs(spark, odd_dir).arrival_records, str(tmp_path)
    load_delivery(spark, raw, older, folder)
    load_delivery(spark, raw, full, folder)  # already loaded: changes nothing
    first = rows(loaded_forms(spark, folder).where("not replayed").drop("replayed"))
    assert first == rows(judged_forms(raw, older)[0])
    for _ in range(2):
        replay_rejected(spark, full, folder)
        accepted, rejected = judged_forms(raw, full)
        assert rows(loaded_forms(spark, folder).drop("replayed")) == rows(accepted)
        assert rows(loaded_forms(spark, folder).where("replayed").drop("replayed")) == rows(accepted) - first
        assert rows(rejected_forms(spark, folder)) == rows(rejected)


def test_a_replay_that_stopped_midway_does_not_count(spark, odd_dir, tmp_path, dictionaries):
    older, full = dictionaries
    raw, folder = Inputs(spark, odd_dir).arrival_records, str(tmp_path)
    load_delivery(spark, raw, older, folder)
    before = rows(loaded_forms(spark, folder))
    # What a replay leaves behind that ended before it was entered in the list of loads.
    write_parquet(judged_forms(raw, full)[0].limit(3), f"{folder}/accepted/load=1", partition_by=["report_year", "report_month"])
    assert rows(loaded_forms(spark, folder)) == before
    replay_rejected(spark, full, folder)
    assert rows(loaded_forms(spark, folder).drop("replayed")) == rows(judged_forms(raw, full)[0])


def test_partition_folders_hold_few_files(spark, tmp_path):
    table = spark.range(0, 4000, numPartitions=16).select("id", (F.col("id") % 3).alias("part"))
    write_parquet(table, str(tmp_path / "out"), partition_by=["part"])
    stored = spark.read.parquet(str(tmp_path / "out"))
    assert stored.count() == 4000 and len(stored.inputFiles()) == 3


def test_open_stays_equal_looking_through_all_forms(spark):
    def day(n):
        return None if n is None else date(2016, 1, 1) + timedelta(n)

    # Made-up forms: admission number, arrival, admitted until and departure, as days of the year.
    forms = [(1, 0, 5, None), (1, 0, 5, None), (1, 3, 9, 4), (1, 7, 8, None), (2, 1, None, None), (2, 1, 3, 2), (3, 2, 10, None),
             (3, 2, 9, None), (None, 1, 4, None), (None, 5, 20, None), (4, None, 3, None), (4, 6, 7, None), (5, 10, 12, 11)]
    table = spark.createDataFrame([(i, a, *map(day, d)) for i, (a, *d) in enumerate(forms)],
                                  "id long, admission_number long, arrival_date date, allowed_stay_date date, departure_date date")
    expected = set()
    for i, (number, arrival, allowed, departure) in enumerate(forms):
        if departure is None:
            later = [a for n, a, *_ in forms if n == number and None not in (n, a, arrival) and a > arrival]
            following = min(later, default=None)
            expected.add((i, number, day(arrival), day(allowed), day(following), following is None and allowed is not None and allowed < 10))
    assert set(map(tuple, open_stays(table).collect())) == expected
    assert open_stays(table.limit(0)).count() == 0
