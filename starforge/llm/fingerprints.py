"""Document fingerprints that can be merged and compared at very unequal lengths.

A threshold-scaled sketch keeps every shingle hash below a fixed fraction of
the hash range. Two sketches keep the same hashes of what their texts share,
so the share of a short text inside a long one can be read off them, and the
sketch of a collection is the union of its documents' sketches.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starforge.llm.ranges import longs, run_of, run_starts
from starforge.llm.text import mixed

SHINGLE_WORDS = 5
FRACTION = 1 / 8
# Texts with up to so many different shingles keep all their hashes: an eighth of them would say too little.
FEW_SHINGLES = 128
HASH_BITS = 48
# Documents that one sorted run holds.
RUN_ROWS = 1_000


def _below(hashes: np.ndarray, fraction: float) -> np.ndarray:
    return hashes[:int(np.searchsorted(hashes, int(fraction * (1 << HASH_BITS))))]


def sketch(text: str, fraction: float = FRACTION) -> tuple[np.ndarray, float]:
    """Sorted distinct 48-bit shingle hashes below a fraction of the range, and that fraction.

    Shingles are five words in a row, A-Z in lower case, split at ASCII white
    space; a shorter text is one shingle, a text without words has none. Texts
    with few shingles, or none below ``fraction``, keep all hashes (fraction 1),
    so that only texts without words have an empty sketch.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64), 1.0
    single = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    hashes = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + single[i:i + len(hashes)]
    hashes = np.unique(mixed(hashes) >> np.uint64(64 - HASH_BITS))
    kept = _below(hashes, fraction)
    return (kept, fraction) if len(hashes) > FEW_SHINGLES and len(kept) else (hashes, 1.0)


def likeness(one: tuple[np.ndarray, float], other: tuple[np.ndarray, float]) -> tuple[float | None, float | None]:
    """Estimated resemblance (shared of all shingles) and containment (shared of the smaller text's).

    Both sketches count at the coarser of their fractions. What nothing is left
    to tell from is None.
    """
    if not len(one[0]) or not len(other[0]):
        return (1.0, 1.0) if len(one[0]) == len(other[0]) else (0.0, 0.0)
    fraction = min(one[1], other[1])
    a, b = (_below(hashes, fraction) for hashes, _ in (one, other))
    shared = len(np.intersect1d(a, b, assume_unique=True))
    smaller, either = min(len(a), len(b)), len(a) + len(b) - shared
    return shared / either if either else None, shared / smaller if smaller else None


def as_text(hashes: np.ndarray) -> str:
    """The sketch as text: 12 hexadecimal digits a hash, ascending."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes().hex()


def _runs(docs: DataFrame) -> DataFrame:
    """All documents in runs of neighbouring doc_ids, each with the first document of the next run as well."""
    docs = docs.withColumn("order", F.coalesce("doc_id", F.lit(-1 << 63)))
    starts = run_starts(docs, "order", RUN_ROWS)
    docs = docs.withColumn("run", run_of("order", starts))
    own = F.struct(F.col("run"), F.lit(0).alias("guest"))
    # The first document of a run also ends the run before it; that of the first run ends the last.
    ahead = F.struct(F.pmod(F.col("run") - 1, F.lit(max(1, len(starts)))).alias("run"), F.lit(1).alias("guest"))
    begins = F.col("order") == F.element_at(longs(starts or [0]), F.col("run") + 1)
    return (docs.withColumn("place", F.explode(F.when(begins, F.array(own, ahead)).otherwise(F.array(own))))
            .select("place.run", "place.guest", "doc_id", "text").repartition("run")
            .sortWithinPartitions("run", "guest", "doc_id", "text"))


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy, and compare the fingerprints.

    The edited copy has its last half replaced by the beginning of the next
    document by ascending doc_id (after the last: the first). Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint; near_edited and
    near_next: estimated resemblance to the edited copy and to the next
    document; held_by_edited and held_by_next: estimated containment of the
    smaller text in the larger, null if the smaller has too few shingles to tell.
    A null text counts as empty, and two empty
    texts are alike; rows with equal doc_ids follow each other by text; a
    single document is its own next one; no rows give no rows.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
             "near_edited", "near_next", "held_by_edited", "held_by_next"]
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64())] + [(n, pa.string()) for n in names[2:5]]
                       + [(n, pa.float64()) for n in names[5:]])

    def compared(doc, following):
        doc_id, text, own = doc
        half = len(text) // 2
        edited = text[:len(text) - half] + following[1][:half]
        changed = sketch(edited)
        near, held = zip(likeness(own, changed), likeness(own, following[2]))
        return (doc_id, len(text), sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                as_text(own[0]), as_text(changed[0]), *near, *held)

    def walk(batches):
        last_run, before, out = None, None, []
        for batch in batches:
            for run, guest, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                doc = (doc_id, text or "", sketch(text or ""))
                if run == last_run and before is not None:
                    out.append(compared(before, doc))
                before, last_run = (None if guest else doc), run
                if len(out) >= 500:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                    out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    kinds = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    return _runs(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
        walk, kinds + "near_edited double, near_next double, held_by_edited double, held_by_next double")


def run_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and their edited copies."""
    return compare_with_edited(spark.read.parquet(f"{data_dir}/documents.parquet"))
