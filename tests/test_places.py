"""Nearest places against brute force, over coordinates made up for the test."""

import math

import numpy as np
import pytest

from starforge.operators.nearest import nearest_place
from starforge.plans import places


def km(a, b):
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("spread", [180, 3])  # all over the world, or one crowded corner far from many points
def test_nearest_of_all_places(spark, spread):
    random = np.random.default_rng(spread)
    spots = [(f"p{i % 90:02}", i % 3, round(float(random.uniform(-spread / 2, spread / 2)), 2), round(float(random.uniform(-spread, spread)), 2))
             for i in range(200)]
    spots += [("north", 1, 89.9, 10.0), ("west", 1, 5.0, -179.9), ("b", 2, 40.0, 11.0), ("a", 2, 40.0, 9.0), ("a", 1, 40.0, 9.0)]
    points = [(i, float(lat), float(lon)) for i, (lat, lon) in enumerate(
        [(89.5, -170), (5, 179.9), (40, 10), (-90, 0), (90, 180), (0, -180), *zip(random.uniform(-90, 90, 150), random.uniform(-180, 180, 150))])]
    points += [(1000, None, 3.0), (1001, 2.0, None), (7, 89.5, -170.0)]  # without coordinates; an id given twice
    got = nearest_place(spark.createDataFrame(points, "id long, latitude double, longitude double"),
                        spark.createDataFrame(spots, "name string, kind int, latitude double, longitude double"), ["name", "kind"]).collect()
    assert len(got) == len(points)
    where = {(i, lat, lon): (name, kind, d) for i, lat, lon, name, kind, d in got}
    for i, lat, lon in points:
        if lat is None or lon is None:
            assert where[i, lat, lon] == (None, None, None)
            continue
        d, name, kind = min((round(km((lat, lon), s[2:]), 6), s[0], s[1]) for s in spots)
        assert where[i, lat, lon][:2] == (name, kind)
        assert where[i, lat, lon][2] == pytest.approx(d, abs=1e-5)


def test_no_places(spark):
    points = spark.createDataFrame([(1, 2.0, 3.0)], "id long, latitude double, longitude double")
    none = spark.createDataFrame([], "name string, latitude double, longitude double")
    assert nearest_place(points, none, ["name"]).collect() == [(1, 2.0, 3.0, None, None)]


def test_coordinates_are_two_numbers_or_null(spark):
    rows = spark.createDataFrame([("-77.5, 38.25",), ("1,2",), ("1",), ("a, 2",), ("1, 2, 3",), ("NaN, 2",), (None,), ("",)], "c string")
    got = [tuple(r) for r in rows.select(places.signed_degrees("c", 1), places.signed_degrees("c", 2)).collect()]
    assert got == [(-77.5, 38.25), (1.0, 2.0)] + [(None, None)] * 6
