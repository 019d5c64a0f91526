"""Dictionary validation: keep rows whose codes are in their code dictionaries.

Dictionaries are small, fixed tables. Their keys are gathered once per job,
behind a row bound, and each rule becomes an ``IN`` hash-set test evaluated
inside the scan's generated code: no join, no shuffle, no extra broadcast job
per rule. A key set beyond the bound stays a DataFrame and its rule becomes a
left semi join, which Spark broadcasts when the set is small enough or
shuffles (with adaptive skew handling) when it is not.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Largest total number of dictionary keys gathered into IN tests for one job.
MAX_INLINE_KEYS = 50_000

KeySet = Union[DataFrame, list]


def dictionary_keys(
    dictionary: DataFrame, key_column: str | None = None, distinct: bool = False
) -> DataFrame:
    """The valid key set of a dictionary: its first (or named) column, as ``key``.

    Semi joins and IN tests ignore repeated keys, so the distinct (a shuffle)
    is only taken when asked for.
    """
    key_column = key_column or dictionary.columns[0]
    keys = dictionary.select(F.col(key_column).alias("key"))
    return keys.distinct() if distinct else keys


def inline_key_sets(
    bindings: Mapping[str, KeySet], max_keys: int = MAX_INLINE_KEYS
) -> dict[str, KeySet]:
    """Gather the DataFrame key sets into Python lists with one bounded job.

    All frames are unioned (keys as text, tagged by column) and at most
    ``max_keys + 1`` rows are collected. If the bound holds, every set becomes
    a list of keys in its own type; otherwise the frames are returned as given.
    """
    frames = {c: k for c, k in bindings.items() if isinstance(k, DataFrame)}
    out: dict[str, KeySet] = dict(bindings)
    if not frames:
        return out
    tagged = [k.select(F.lit(c).alias("c"), F.col("key").cast("string").alias("k"))
              for c, k in frames.items()]
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionAll(t)
    # One task reads the small dictionaries and stops after max_keys + 1 rows;
    # a plain limit would scan partitions in growing rounds, one job each.
    rows = union.coalesce(1).limit(max_keys + 1).collect()
    if len(rows) > max_keys:
        return out
    for c, frame in frames.items():
        is_text = isinstance(frame.schema["key"].dataType, StringType)
        keys = {r["k"] for r in rows if r["c"] == c and r["k"] is not None}
        out[c] = sorted(keys if is_text else {int(k) for k in keys})
    return out


def _sql_literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(int(value))


def _member(column: str, keys: list) -> Column:
    """``column IN (keys)`` as one expression (a hash set for long lists).

    Built as SQL text so that a long key list costs one call into the JVM.
    """
    if not keys:
        return F.lit(False) & F.col(column).isNotNull()
    return F.expr(f"`{column}` IN ({', '.join(_sql_literal(k) for k in keys)})")


def dictionary_filter(
    df: DataFrame,
    bindings: Mapping[str, KeySet],
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose every bound column holds a key of its dictionary.

    ``bindings`` maps a column to its keys: a list (see ``inline_key_sets``) or
    a one-column ``key`` frame cast to the compared type. A column the frame
    does not have is skipped, NULL never matches, and matching is exact.
    """
    names = [c for c in (order or list(bindings)) if c in df.columns and c in bindings]
    keys = inline_key_sets({c: bindings[c] for c in names})
    out = df
    for c in names:
        k = keys[c]
        if isinstance(k, list):
            out = out.where(_member(c, k))
        else:
            side = k.withColumnRenamed("key", f"__key_{c}")
            out = out.join(side, out[c] == side[f"__key_{c}"], "left_semi")
    return out


def rule_flags(df: DataFrame, bindings: Mapping[str, KeySet], order: Sequence[str]) -> DataFrame:
    """Add a boolean ``__ok_<column>`` per rule instead of filtering (NULL gives false)."""
    keys = inline_key_sets({c: bindings[c] for c in order})
    out = df
    for c in order:
        k = keys[c]
        if isinstance(k, list):
            out = out.withColumn(f"__ok_{c}", F.coalesce(_member(c, k), F.lit(False)))
        else:
            side = k.select(F.col("key").alias(f"__key_{c}")).distinct()
            out = (out.join(side, out[c] == side[f"__key_{c}"], "left")
                   .withColumn(f"__ok_{c}", F.col(f"__key_{c}").isNotNull())
                   .drop(f"__key_{c}"))
    return out
