"""Repeatable sampling keyed on row content, independent of partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_63 = float(2**63)


def unit_hash(seed: int, *cols: Column | str) -> Column:
    """A value in [0, 1) that depends only on the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))).cast("double") / F.lit(_TWO_63)


def sample_fraction(
    df: DataFrame,
    fraction: float,
    key: Sequence[str],
    seed: int = 42,
    cap: int | None = 10_000,
) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by its key and the seed.

    Rows with equal keys decide alike. If more than ``cap`` rows qualify, the
    ones with the smallest decision values stay (a bounded top-k per task).
    """
    u = unit_hash(seed, *key)
    picked = df.withColumn("__u", u).where(F.col("__u") < F.lit(fraction))
    if cap is not None:
        picked = picked.orderBy("__u", *[F.col(c).asc_nulls_first() for c in df.columns]).limit(cap)
    return picked.drop("__u")


def sample_exact(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows (or all, if fewer), by a seeded order of row content."""
    order = unit_hash(seed, *df.columns)
    return (df.withColumn("__u", order)
            .orderBy("__u", *[F.col(c).asc_nulls_first() for c in df.columns])
            .limit(n)
            .drop("__u"))
