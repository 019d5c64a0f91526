"""Climate profiles of countries: monthly normals clustered with k-means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.analyses import country_monthly_climate_normals
from starforge.session import checkpointed
from starforge.sources.tables import Inputs

MONTHS = list(range(1, 13))


def monthly_profiles(readings: DataFrame) -> DataFrame:
    """One row per country with all twelve monthly normals (``m1`` .. ``m12``)."""
    normals = country_monthly_climate_normals(readings)
    wide = normals.groupBy("country").agg(
        *[F.first(F.when(F.col("month") == m, F.col("normal")), ignorenulls=True).alias(f"m{m}")
          for m in MONTHS])
    return wide.dropna(subset=[f"m{m}" for m in MONTHS])


def _distance(center: list[float]) -> Column:
    return sum(((F.col(f"m{m}") - F.lit(float(c))) ** 2 for m, c in zip(MONTHS, center)),
               F.lit(0.0))


def _assign(centers: list[list[float]]) -> Column:
    """Index of the nearest centre; ties go to the lower index."""
    best = F.lit(0)
    best_d = _distance(centers[0])
    for j in range(1, len(centers)):
        d = _distance(centers[j])
        best = F.when(d < best_d, F.lit(j)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def kmeans_profiles(
    points: DataFrame, k: int = 4
) -> tuple[DataFrame, list[list[float]]]:
    """Lloyd's k-means over the profile vectors, seeded with the first ``k``
    countries by name (code-point order).

    The points stay distributed; only the ``k`` centres (12 numbers each) pass
    through the driver. Each iteration is one aggregate: it assigns every point
    to its nearest centre, averages the clusters, and counts the points whose
    assignment differs from the one under the previous centres. Iteration stops
    when none does, which always happens: each round brings the points closer to
    their centres, and there are only so many ways to divide them. A centre that loses all its points keeps its place.
    """
    cols = [f"m{m}" for m in MONTHS]
    points = checkpointed(points)
    seeds = points.orderBy("country").limit(k).collect()
    centers = [[float(r[c]) for c in cols] for r in seeds]
    previous: list[list[float]] | None = None
    while True:
        current = _assign(centers)
        before = _assign(previous) if previous is not None else F.lit(-1)
        groups = (points.groupBy(current.alias("cluster"))
                  .agg(*[F.avg(c).alias(c) for c in cols],
                       F.count_if(current != before).alias("__moved"))
                  .collect())
        moved = sum(r["__moved"] for r in groups)
        if previous is not None and moved == 0:
            break
        new_centers = [list(c) for c in centers]
        for r in groups:
            new_centers[r["cluster"]] = [float(r[c]) for c in cols]
        previous, centers = centers, new_centers
    return points.withColumn("cluster", _assign(centers)), centers


def climate_clusters(readings: DataFrame, k: int = 4) -> DataFrame:
    """Country -> cluster 0..k-1, numbered by ascending mean of the final centre."""
    assigned, centers = kmeans_profiles(monthly_profiles(readings), k)
    order = sorted(range(len(centers)), key=lambda j: (sum(centers[j]) / len(centers[j]), j))
    renumber = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    return assigned.select("country", renumber[F.col("cluster")].cast("int").alias("cluster"))


def run_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate_clusters(Inputs(spark, data_dir).country_temperatures)
