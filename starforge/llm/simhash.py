"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Ball hashing finds the close pairs without comparing all: each fingerprint
emits the points around it, and two fingerprints at most three bits apart emit
a common one, half way between them. One of two neighbouring points suffices as
meeting place, so every fingerprint of even parity emits the 64 points one bit
away, and every odd one itself and the 2,016 points two bits away; all those
points are odd. Odd fingerprints two bits apart meet at the even points next to
them. Fingerprints that share no four of seven blocks with another one can have
none within three bits and are left out first, which spares nearly all unique
documents the cost of their balls.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starforge.llm.components import connected_components
from starforge.llm.text import encoded, keeps_columns, row_key, slices
from starforge.session import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BLOCKS = 7


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one UTF-8 text: a bit is 1 if over half the shingle hashes have it.

    A-Z count as lower case; words are runs of anything but ASCII white space;
    a text with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        rows = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, carried: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, print): the SimHash of every text as a signed 64-bit number; null text counts as empty.

    Columns of whole numbers named in ``carried`` stand between the two.
    """
    names = ["doc_id", *carried, "print"]

    def prints(batches):
        for rows in slices(batches):
            found = np.array([simhash(t, shingle_words) for t in encoded(rows)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*(rows.column(n) for n in names[:-1]), pa.array(found)], names)

    return docs.select(F.col("doc_id").cast("long"), *carried, "text").mapInArrow(prints, ", ".join(f"{n} long" for n in names))


def _crowded(prints: DataFrame) -> DataFrame:
    """The distinct fingerprints that agree with another one in all but three of seven blocks."""
    cuts = [round(i * 64 / BLOCKS) for i in range(BLOCKS + 1)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, BLOCKS - MAX_BITS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("print", F.posexplode(F.array(*map(F.lit, signed))).alias("mask", "bits")).select(
        "print", "mask", F.col("bits").bitwiseAND(F.col("print")).alias("bits"))
    shared = keyed.groupBy("mask", "bits").agg(F.min("print").alias("lo"), F.max("print").alias("hi")).filter("lo < hi")
    return keyed.join(shared, ["mask", "bits"], "left_semi").select("print").distinct()


def close_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most three bits apart, directly or by way of others.

    At a meeting point everyone is within three bits of any fingerprint one bit
    away, so a link from each to the smallest such one says all there is to
    say, and no group is expanded into pairs. At most 2,081 fingerprints can
    meet at a point.
    """
    odd = F.expr("bit_count(print) % 2 = 1")
    balls = (checkpointed(_crowded(prints))
             .select("print", odd.alias("odd"), F.explode(F.when(odd, F.expr("sequence(-1, 63)"))
                                                          .otherwise(F.expr("sequence(0, 63)"))).alias("i"))
             .select("print", "i", F.explode(F.when(F.col("odd") & (F.col("i") >= 0), F.expr("sequence(i, 63)"))
                                             .otherwise(F.array("i"))).alias("j"))
             .select("print", F.expr("""print ^ if(i < 0, 0L, shiftleft(1L, i)) ^ if(i = j, 0L, shiftleft(1L, j))""")
                     .alias("point"), (F.col("i") != F.col("j")).cast("int").alias("far"), (F.col("i") < 0).alias("self"))
             .select("print", "point", F.when(F.col("self"), 0).otherwise(F.col("far")).alias("far")))
    at_point = Window.partitionBy("point").orderBy("far", "print").rowsBetween(Window.unboundedPreceding, 0)
    met = balls.select(F.col("print").alias("b"), F.first("print").over(at_point).alias("a"),
                       F.first("far").over(at_point).alias("hub_far"))
    return (met.filter("hub_far = 0 AND a != b").select("a", "b").distinct()
            .filter(F.expr(f"bit_count(a ^ b) <= {MAX_BITS}")))


def _components(prints: DataFrame, first: Column) -> DataFrame:
    """The component of every distinct fingerprint, by its root, and the aggregate ``first`` of its rows: (print, first, root)."""
    distinct = checkpointed(prints.groupBy("print").agg(first.alias("first")))
    roots = connected_components(close_links(distinct.select("print"))).withColumnRenamed("node", "print")
    return distinct.join(roots, "print", "left").select("print", "first", F.coalesce("root", "print").alias("root"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Fingerprint and component of every document: (doc_id, fingerprint, component_id).

    Documents belong together if their fingerprints differ in at most three
    bits, or if others connect them so. component_id is the smallest doc_id of
    the component. Equal texts meet in one fingerprint before anything is
    compared, so copies cost nothing. A null or empty text has fingerprint zero
    and is linked like any other; repeated rows stay; no rows give no rows.
    """
    prints = checkpointed(fingerprints(docs))
    labelled = _components(prints, F.min("doc_id"))
    smallest = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    components = labelled.join(smallest, "root").select("print", "component_id")
    return prints.join(components, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


@keeps_columns
def one_per_group(docs: DataFrame) -> DataFrame:
    """Keep, of each group of near-duplicate documents, the one with the smallest doc_id; columns as given.

    Rows are told apart by doc_id and text together, so different texts stay
    even if they have no doc_id or share one. A row without a doc_id stands for
    its group only if none has one. Of repeated rows a single one stays.
    """
    key = row_key()
    prints = checkpointed(fingerprints(docs.select("doc_id", "text", key.alias("key")), carried=("key",)))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))
    kept = _components(prints, first).groupBy("root").agg(F.min("first").alias("first")).select(F.col("first.key").alias("_key"))
    return docs.withColumn("_key", key).join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
