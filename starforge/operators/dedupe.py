"""Aggregation, de-duplication and set operators.

Every operator here aggregates with partial (map-side) aggregation: a key that
holds a large share of the rows is combined inside each task before the
shuffle, so no single task receives a hot key's raw rows. Only ``split_repeated``
sends bare keys uncombined, since most of them occur once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import checkpointed, spread


def grouped_mean(df: DataFrame, keys: Sequence[str], value: str, alias: str) -> DataFrame:
    """Mean of the non-NULL values per key."""
    return df.groupBy(*keys).agg(F.avg(value).alias(alias))


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack same-shaped frames by column name and remove duplicates once."""
    return reduce(lambda a, b: a.unionByName(b), frames).distinct()


# Places for marks of repeated keys: 16 MB of bits, in blocks as large as Spark's bitmaps.
MARKS, MARKS_PER_BLOCK = 1 << 27, 1 << 15


def split_repeated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose key occurs once, and all rows of keys that occur more often.

    Only the keys are shuffled, over more tasks the more rows there are. Those
    that repeat leave a mark at a hashed place of a bitmap, which every task
    gets, so rows without a mark stay where they are. Some unrepeated keys share
    a place with a repeated one: their rows are among the second, so treat these
    as rows that may repeat.
    """
    place = F.xxhash64(*keys).bitwiseAND(F.lit(MARKS - 1))
    within = F.col("__place").bitwiseAND(F.lit(MARKS_PER_BLOCK - 1))
    block = F.floor(F.col("__place") / MARKS_PER_BLOCK)
    repeated = spread(df.select(*keys), keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    # Marks of a block meet before they become bits, so no task makes bits for all blocks.
    placed = repeated.select(place.alias("__place")).select(block.alias("__block"), within.alias("__within")).repartition("__block")
    marks = F.broadcast(checkpointed(placed.groupBy("__block").agg(F.bitmap_construct_agg("__within").alias("__marks"))))
    byte = F.conv(F.hex(F.substring("__marks", F.floor(within / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (within % 8).cast("int")) == 1, F.lit(False))
    placed = df.withColumn("__place", place).join(marks, block == F.col("__block"), "left")
    return placed.where(~marked).select(*df.columns), placed.where(marked).select(*df.columns)


def dedupe_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the smallest by the remaining columns in order, NULLs first.

    Deterministic (unlike ``dropDuplicates``) and combined map-side.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    return (df.groupBy(*keys)
            .agg(F.min(F.struct(*rest)).alias("__keep"))
            .select(*keys, "__keep.*")
            .select(*df.columns))


def dedupe_keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the last by ``order`` (then by the other columns), NULL keys equal."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    return (df.groupBy(*keys)
            .agg(F.max(F.struct(*order, *rest)).alias("__keep"))
            .select(*keys, "__keep.*")
            .select(*df.columns))


# Copies of one row generated by a single task; larger counts are split first.
REPEAT_CHUNK = 100_000


def repeat_rows(df: DataFrame, copies: str, chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Emit each row ``copies`` times (rows with fewer than one copy vanish).

    A row's copies are first cut into chunks of at most ``chunk``; the chunk
    rows are spread over tasks by hash, and each task then expands its chunks.
    A row repeated a billion times is thus written by many tasks, not one.
    """
    positive = df.where(F.col(copies) > 0).withColumn(copies, F.col(copies).cast("bigint"))
    n_chunks = F.ceil(F.col(copies) / F.lit(chunk)).cast("int")
    chunks = positive.withColumn("__chunk", F.explode(F.sequence(F.lit(0), n_chunks - 1)))
    size = F.least(F.lit(chunk).cast("bigint"), F.col(copies) - F.col("__chunk") * F.lit(chunk))
    spread = chunks.withColumn("__size", size.cast("int")).repartition(
        F.xxhash64(*[F.col(c) for c in df.columns if c != copies], F.col("__chunk")))
    return (spread.withColumn("__n", F.explode(F.sequence(F.lit(1), F.col("__size"))))
            .drop("__n", "__size", "__chunk", copies))


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every occurrence beyond the first of each key, as whole rows.

    The first occurrence of a key is taken to be its smallest version by the
    remaining columns. Work is done on per-version counts, so a key with many
    copies is pre-aggregated map-side and is never gathered in one task.
    """
    rest = [c for c in df.columns if c not in keys]
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    if not rest:
        return repeat_rows(versions.withColumn("__copies", F.col("__copies") - 1), "__copies")
    firsts = versions.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("__first"))
    firsts = firsts.select(*[F.col(k).alias(f"__k_{k}") for k in keys], "__first")
    on = reduce(lambda a, b: a & b,
                [versions[k].eqNullSafe(firsts[f"__k_{k}"]) for k in keys])
    joined = versions.join(firsts, on, "inner")
    is_first = F.struct(*rest).eqNullSafe(F.col("__first"))
    extra = joined.select(
        *df.columns,
        (F.col("__copies") - F.when(is_first, 1).otherwise(0)).alias("__copies"))
    return repeat_rows(extra, "__copies")


def pivot_measures(
    df: DataFrame,
    keys: Sequence[str],
    pivot_column: str,
    values: Mapping[str, str],
    measures: Mapping[str, str],
) -> DataFrame:
    """Pivot a category column into one summed column per (category, measure).

    ``values`` maps each category to the prefix of its output columns and
    ``measures`` maps each measure column to the suffix, so ``Asian`` with
    ``race_count -> count`` gives ``asian_count``. The categories are listed,
    so no job discovers them, other categories are ignored, and a category
    absent from the data gives NULL columns.
    """
    aggs = [F.sum(F.when(F.col(pivot_column) == F.lit(cat), F.col(m))).alias(f"{prefix}_{suffix}")
            for cat, prefix in values.items() for m, suffix in measures.items()]
    return df.groupBy(*keys).agg(*aggs)


def summarize_groups(
    df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, str] | None = None,
    means: Mapping[str, str] | None = None,
) -> DataFrame:
    """Per group, sums and unweighted means of columns, each cast to a type.

    ``sums`` and ``means`` map a column to the type of its result. NULLs are
    skipped and a column NULL throughout a group stays NULL (not 0). One
    aggregate, combined map-side.
    """
    aggs = [F.sum(c).cast(t).alias(c) for c, t in (sums or {}).items()]
    aggs += [F.avg(c).cast(t).alias(c) for c, t in (means or {}).items()]
    return df.groupBy(*keys).agg(*aggs)


def preview_rows(df: DataFrame, n: int = 10, order: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows by ``order`` (default: all columns, NULLs first), as a top-k."""
    order = list(order or df.columns)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
