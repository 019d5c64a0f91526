"""Nearest places on a sphere, found through grid cells that grow until they hold one."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import bounded_broadcast, checkpointed

EARTH_RADIUS_KM = 6371.0
# Distances are compared to the micrometre, so that rounding errors don't part equal ones.
_DISTANCE_DIGITS = 9
_AXES = ("x", "y", "z")


def _on_unit_sphere(latitude: str, longitude: str) -> dict[str, Column]:
    """A place in space: there, cells need no care at the poles or where longitudes wrap around."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def _cell(side: float, steps: dict[str, Column] | None = None) -> Column:
    """Number of the cube with edges of ``side`` that holds a point, or of one some steps away."""
    number = F.lit(0).cast("long")
    for axis in _AXES:
        at = F.floor(F.col(axis) / F.lit(side)) + (steps[axis] if steps else F.lit(0))
        number = number * F.lit(1 << 21) + at + F.lit(1 << 20)
    return number


def _distance_km() -> Column:
    """Great-circle distance from the straight line between (x, y, z) and (px, py, pz)."""
    chord = F.sqrt(sum((F.pow(F.col(a) - F.col(f"p{a}"), F.lit(2)) for a in _AXES), F.lit(0.0)))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(chord / F.lit(2.0), F.lit(1.0)))


def nearest_place(points: DataFrame, places: DataFrame, columns: list[str]) -> DataFrame:
    """Add to each point the ``columns`` of the nearest place, and ``distance_km``.

    Both frames have ``latitude`` and ``longitude`` in degrees. Among places at
    the same distance the one with the smallest ``columns``, in their order,
    counts. A point without coordinates, or without any place, gets nulls.

    A point looks for places in its own cell and the 26 around it. What it finds
    no further away than a cell's edge is the nearest of all; otherwise it looks
    again with cells of twice that size. The first size follows from the number of
    places, so most points need one or two rounds. No point meets all places.
    """
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    # Of places at one spot only the smallest can win; fewer rows then share a cell.
    spots = checkpointed(places.where(located).groupBy("latitude", "longitude")
                         .agg(F.min(F.struct(*columns)).alias("place"))
                         .select("place", *[c.alias(f"p{a}") for a, c in _on_unit_sphere("latitude", "longitude").items()]))
    n = spots.count()
    given = points.schema
    nothing = [F.lit(None).cast(t).alias(c) for c, t in places.select(*columns).dtypes] + [F.lit(None).cast("double").alias("distance_km")]
    result = points.where(~located if n else F.lit(True)).select("*", *nothing)
    if not n:
        return result
    left = checkpointed(points.where(located).withColumn("__point", F.monotonically_increasing_id())
                        .withColumns(_on_unit_sphere("latitude", "longitude")))
    side = max(math.sqrt(4 * math.pi / n), 1e-5)
    near = F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)]))
    while True:
        around = spots
        for axis in _AXES:
            around = around.withColumn(f"d{axis}", near)
        # Cells are named from the places' coordinates; the points' own cells need no steps.
        around = around.select("place", *[f"p{a}" for a in _AXES], *[F.col(f"p{a}").alias(a) for a in _AXES], *[f"d{a}" for a in _AXES])
        around = around.select("place", *[f"p{a}" for a in _AXES], _cell(side, {a: F.col(f"d{a}") for a in _AXES}).alias("__cell"))
        met = left.withColumn("__cell", _cell(side)).join(bounded_broadcast(around), "__cell")
        best = (met.withColumn("km", _distance_km())
                .groupBy("__point").agg(F.min(F.struct(F.round("km", _DISTANCE_DIGITS).alias("rounded"), "place", "km")).alias("best")))
        reach = 2 * EARTH_RADIUS_KM * math.asin(min(side / 2, 1.0)) * (1 - 1e-9)
        found = left.join(best, "__point", "left")
        final = F.col("best").isNotNull() & ((F.col("best.km") <= reach) | F.lit(side >= 2))
        found = checkpointed(found.withColumn("__final", final))
        result = result.unionByName(found.where("__final").select(
            *given.fieldNames(), *[F.col(f"best.place.{c}").alias(c) for c in columns], F.col("best.km").alias("distance_km")))
        left = found.where(~F.col("__final")).drop("best", "__final")
        if left.isEmpty():
            return result
        side *= 2
