"""Runs of neighbouring keys, the same ones each time, for work that needs rows in order."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RUNS = 1 << 16
_CELL_BITS = 12
_STEP = 256


def longs(values: list[int]) -> Column:
    """A constant array of whole numbers; one literal, however many."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def _cells(rows: DataFrame, key: str, lo: int, hi: int, most: int) -> Iterator[tuple[int, int]]:
    """First key and number of rows of consecutive cells between two keys; crowded cells are divided further."""
    bits = max(0, (hi - lo).bit_length() - _CELL_BITS)
    counted = (rows.filter(F.col(key).between(lo, hi)).groupBy(F.shiftright(key, bits).alias("cell"))
               .agg(F.min(key), F.count(F.lit(1))).orderBy("cell").collect())
    for cell, first, n in counted:
        if n > most and bits:
            yield from _cells(rows, key, first, min(hi, ((cell + 1) << bits) - 1), most)
        else:
            yield first, n


def run_starts(rows: DataFrame, key: str, run_rows: int) -> list[int]:
    """The first keys of runs of about ``run_rows`` rows each, 65,536 runs at most.

    They follow from the keys alone, not from partitions or sampling. The
    driver gets counts of a few thousand cells, never the keys themselves.
    """
    lo, hi, n = rows.agg(F.min(key), F.max(key), F.count(key)).first()
    if not n:
        return []
    most = max(run_rows, -(-n // MAX_RUNS))
    starts, size = [lo], 0
    for first, count in _cells(rows, key, lo, hi, most):
        if size and size + count > most:
            starts.append(first)
            size = 0
        size += count
    return starts


def run_of(key: str, starts: list[int]) -> Column:
    """Number of the run that a key belongs to, from 0."""
    if len(starts) < 2:
        return F.lit(0)
    # Two short scans: first every 256th start, then the 256 after it.
    coarse = F.size(F.filter(longs(starts[_STEP::_STEP] or [starts[-1] + 1]), lambda s: s <= F.col(key))) * _STEP \
        if len(starts) > _STEP else F.lit(0)
    return coarse + F.size(F.filter(F.slice(longs(starts), coarse + 1, F.lit(_STEP)), lambda s: s <= F.col(key))) - 1
