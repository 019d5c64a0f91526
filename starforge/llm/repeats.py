"""Text that repeats within or across documents, found to the byte and removed.

The corpus is parsed at rolling-hash triggers: in every stretch of ``length``
bytes the 80 bytes with the smallest hash are its trigger, wherever the stretch
stands. Neighbouring stretches with one trigger form a phrase. Copies of a text
parse alike, so a highly repetitive corpus has few different phrases, and only
phrases that share their trigger with another one can hold repeats. The suffixes
of that dictionary, each continued by what follows in the parse up to
``length`` bytes, are named by hash instead of being sorted: equal names are
the neighbours that a suffix array would put side by side.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.text import encoded, keeps_columns, mixed, slices
from starforge.session import checkpointed

LENGTH = 200
# Longer than common lines, so that sharing a line alone makes no two phrases candidates.
TRIGGER = 80
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# A longer text is parsed in parts of this size; the parts overlap, so no stretch is lost.
_PART_BYTES = 1 << 20
_PLACE_BITS = 24


class RollingHash:
    """Hashes of any stretch of a byte array, from sums of its bytes times powers of a number."""

    _powers = np.ones((2, 1), np.uint64)

    def __init__(self, data: np.ndarray):
        if RollingHash._powers.shape[1] <= len(data):
            factors = np.full((2, 2 * len(data) + 1), 1, np.uint64)
            factors[0, 1:], factors[1, 1:] = _BASE, _INVERSE
            RollingHash._powers = np.multiply.accumulate(factors, axis=1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._powers[0, :len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self._powers[1, starts] + (ends - starts).astype(np.uint64))


def phrases(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Parse texts: for each phrase its text's number, first stretch, number of stretches less one, trigger and hash.

    The parts of long texts are parsed a few at a time, so that a place among
    them fits its bits and memory doesn't grow with the text.
    """
    most = min(1 << _PLACE_BITS, 2 * (_PART_BYTES + length))
    step = min(_PART_BYTES, most - length + 1)
    found, parts, room = [], [], most
    for i, text in enumerate(texts):
        for at in range(0, max(len(text) - length + 1, 0), step):
            part = text[at:at + step + length - 1]
            if len(part) > room:
                found.append(_parse_parts(parts, length))
                parts, room = [], most
            parts.append((i, at, part))
            room -= len(part)
    if parts:
        found.append(_parse_parts(parts, length))
    return tuple(map(np.concatenate, zip(*found))) if found else tuple(np.empty(0, np.int64) for _ in range(5))


def _parse_parts(parts: list[tuple[int, int, bytes]], length: int) -> tuple[np.ndarray, ...]:
    """Phrases of some parts, each given with its text's number and its place there; together they have 2^24 bytes at most."""
    number, base, pieces = zip(*parts)
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes) - sizes
    trigger = min(TRIGGER, length)
    rolling = RollingHash(data)
    at = np.arange(len(data) - trigger + 1)
    grams = rolling.of(at, at + trigger)
    low = np.uint64(_PLACE_BITS)
    least = (grams >> low << low) | at.astype(np.uint64)  # of equal triggers the first counts
    width, span = length - trigger + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
    place = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    # Stretches that lie within one part, as runs with one trigger.
    part = np.repeat(np.arange(len(parts)), sizes)[:len(place)]
    inside = np.flatnonzero(np.arange(len(place)) + length <= (begins + sizes)[part])
    new = np.ones(len(inside), bool)
    new[1:] = (place[inside[1:]] != place[inside[:-1]]) | (part[inside[1:]] != part[inside[:-1]])
    first = inside[new]
    last = inside[np.append(np.flatnonzero(new)[1:], len(inside)) - 1]
    found = part[first]
    return (np.array(number)[found], first - begins[found] + np.array(base)[found], last - first,
            grams[place[first]].view(np.int64), rolling.of(first, last + length).view(np.int64))


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts with a key that follows from the row, so that it is the same whenever it is computed."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "text")


def _parse(docs: DataFrame, length: int) -> DataFrame:
    def parse(batches):
        for rows in slices(batches):
            number, *columns = phrases(encoded(rows), length)
            keys = rows.column("key").to_numpy()[number]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (keys, *columns)],
                                             ["key", "start", "more", "trigger", "phrase"])

    return _keyed(docs).mapInArrow(parse, "key long, start long, more long, trigger long, phrase long")


def _stretches(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Names of all stretches of the wanted phrases: (phrase, at, name). Texts travel compressed."""

    def squeeze(batches):
        packer = zstandard.ZstdCompressor(level=1)
        for rows in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column("key"), pa.array([packer.compress(t) for t in encoded(rows)], pa.binary())], ["key", "packed"])

    def name(batches):
        opener = zstandard.ZstdDecompressor()
        for batch in batches:
            for packed, places in zip(batch.column("packed"), batch.column("places")):
                text = opener.decompress(packed.as_py())
                found = places.values.flatten()
                phrase, start, more = (c.to_numpy() for c in found)
                rolling = RollingHash(np.frombuffer(text, np.uint8))
                counts = more + 1
                at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                first = np.repeat(start, counts) + at
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(phrase, counts)), pa.array(at), pa.array(rolling.of(first, first + length).view(np.int64))],
                    ["phrase", "at", "name"])

    texts = _keyed(docs).filter(F.octet_length("text") >= length).mapInArrow(squeeze, "key long, packed binary")
    by_text = wanted.groupBy("key").agg(F.collect_list(F.struct("phrase", "start", "more")).alias("places"))
    return texts.dropDuplicates(["key"]).join(by_text, "key").select("packed", "places").mapInArrow(
        name, "phrase long, at long, name long")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Stretches of ``length`` bytes that start anywhere else too, per text: (key, spans of first and past-last byte)."""
    parsed = checkpointed(_parse(docs, length))
    triggers = (parsed.groupBy("trigger").agg(F.count(F.lit(1)).alias("n"), F.min("phrase").alias("lo"), F.max("phrase").alias("hi"))
                .filter("n > 1").select("trigger", (F.col("lo") < F.col("hi")).alias("varies")))
    repetitive = checkpointed(parsed.join(triggers, "trigger").select("key", "start", "more", "phrase", "varies"))
    dictionary = checkpointed(repetitive.groupBy("phrase").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "start", "more")).alias("one"), F.max("varies").alias("varies")))
    # A phrase that occurs twice is repeated throughout. Of others, those stretches are that another phrase has too.
    # Rows of one name meet in one task, but only as three numbers each, sorted on disk if they are many.
    alike = Window.partitionBy("name")
    named = _stretches(docs, dictionary.filter("varies").select("phrase", "one.*"), length).select(
        "phrase", "at", (F.min("phrase").over(alike) < F.max("phrase").over(alike)).alias("shared"))
    partly = checkpointed(named.filter("shared").groupBy("phrase").agg(F.min("at").alias("lo"), F.max("at").alias("hi")))
    whole = dictionary.filter("n > 1").select("phrase", F.lit(0).cast("long").alias("lo"), F.col("one.more").alias("hi"))
    # All stretches of a phrase hold its trigger, so those between the first and the last repeated one leave no gap.
    covered = whole.unionAll(partly.join(whole, "phrase", "left_anti"))
    return repetitive.join(covered, "phrase").groupBy("key").agg(F.sort_array(F.collect_set(F.struct(
        (F.col("start") + F.col("lo")).alias("first"), (F.col("start") + F.col("hi") + length).alias("past")))).alias("spans"))


def cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the given spans, sorted by start, and the number of separate runs removed."""
    kept, runs, end = [], 0, 0
    begun = False
    for first, past in spans:
        if first > end or not begun:
            kept.append(text[end:first])
            runs += 1
        begun, end = True, max(end, past)
    return b"".join([*kept, text[end:]]), runs


def _with_spans(docs: DataFrame, length: int) -> DataFrame:
    spans = repeated_spans(docs, length).withColumnRenamed("key", "_key").withColumnRenamed("spans", "_spans")
    return docs.join(spans, F.xxhash64(docs["doc_id"], docs["text"]) == F.col("_key"), "left").drop("_key")


def _removed(rows: pa.RecordBatch) -> list[tuple[bytes, int]]:
    spans = rows.column("_spans").to_pylist()
    return [cut(t, [(s["first"], s["past"]) for s in found or []]) for t, found in zip(encoded(rows), spans)]


def measure_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What removing all repeats of ``length`` bytes leaves of each text.

    Every byte goes that a string of ``length`` bytes covers which also starts
    anywhere else in the input, the same text included; no copy is spared.
    Returns doc_id, n_bytes, n_removed, n_spans (runs removed) and kept_sha256.
    Null and shorter texts lose nothing; a repeated row is a copy.
    """

    def measure(batches):
        for rows in slices(batches):
            sizes, kept = [len(t) for t in encoded(rows)], _removed(rows)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([n - len(k) for n, (k, _) in zip(sizes, kept)], pa.int64()),
                 pa.array([runs for _, runs in kept], pa.int64()), pa.array([sha256(k).hexdigest() for k, _ in kept])],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _with_spans(docs.select(F.col("doc_id").cast("long"), "text"), length).mapInArrow(
        measure, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


@keeps_columns
def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents without their repeats; columns as given.

    Bytes of a character that is cut in two go with it. A text that consists of
    repeats becomes empty; a null text stays null.
    """
    names = docs.columns

    def replace(batches):
        for rows in slices(batches):
            texts = [None if was is None else k.decode("utf-8", "ignore")
                     for was, (k, _) in zip(rows.column("text").to_pylist(), _removed(rows))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if n == "text" else rows.column(n) for n in names], names)

    return _with_spans(docs, length).mapInArrow(replace, docs.schema)


def run_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats of 200 bytes across all documents."""
    return measure_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
