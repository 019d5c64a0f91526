"""Frequent port sequences against a plain search over all travellers' arrivals."""

from collections import Counter

import pytest

from starforge.plans import routes
from starforge.plans.records import fact_with_returns


def plain_sequences(rows, per_sequence):
    arrivals = {}
    for traveller, *visit in {tuple(r) for r in rows}:
        if None not in (traveller, *visit):
            arrivals.setdefault(traveller, []).append(visit)
    arrivals = [[port for _, _, port in sorted(visits)] for visits in arrivals.values() if len({v[1] for v in visits}) > 1]
    needed, found = max(2, len(arrivals) / per_sequence), {}

    def grow(ports, places):
        following = {}
        for who, start in places:
            for at in range(start, len(arrivals[who])):
                following.setdefault(arrivals[who][at], {}).setdefault(who, at + 1)
        for port, reached in following.items():
            if len(reached) >= needed and ports[-1:] != (port,):
                found[ports + (port,)] = len(reached)
                grow(ports + (port,), list(reached.items()))

    grow((), [(who, 0) for who in range(len(arrivals))])
    return {ports: n for ports, n in found.items() if len(ports) > 1}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sequences_of_all_lengths(spark, data_root, folder):
    fact = fact_with_returns(spark, f"{data_root}/{folder}")
    expected = plain_sequences(fact.select("admission_number", "arrival_date", "id", "us_airport_code").collect(), routes.TRAVELLERS_PER_SEQUENCE)
    got = Counter({tuple(r.ports): r.travellers for r in routes.run_frequent_port_sequences(spark, f"{data_root}/{folder}").collect()})
    assert got == expected and max(map(len, got)) > 2


def test_one_day_and_one_traveller(spark):
    columns = "admission_number long, arrival_date string, id long, us_airport_code string"
    rows = [(t, "2016-01-05", i, p) for t in (1, 2) for i, p in enumerate("ABA")] + [(3, "2016-01-05", 7, "A"), (3, "2016-03-05", 7, "B")]
    fact = spark.createDataFrame(rows, columns).selectExpr("admission_number", "to_date(arrival_date) AS arrival_date", "id", "us_airport_code")
    got = {"".join(r.ports): r.travellers for r in routes.frequent_port_sequences(fact).collect()}
    assert got == {"AB": 2, "BA": 2, "ABA": 2}


def test_more_arrivals_are_searched_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(routes, "VISITS_PER_TASK", 2)
    # Made-up travellers who all go from A to B a month later, and some who come once.
    fact = spark.range(140).selectExpr(
        "id % 100 AS admission_number", "id", "add_months(date'2016-01-05', int(id / 100)) AS arrival_date", "IF(id < 100, 'A', 'B') AS us_airport_code")
    spark.sparkContext.setJobGroup("routes", "port sequences")
    got = [(r.ports, r.travellers) for r in routes.frequent_port_sequences(fact).collect()]
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("routes") for s in tracker.getJobInfo(job).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert got == [(["A", "B"], 40)] and max(s.numTasks for s in stages if s) >= 80 // 2
