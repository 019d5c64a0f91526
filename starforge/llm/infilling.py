"""Texts rearranged so that a model learns to fill in a missing middle.

Two cuts between words part a text into prefix, middle and suffix, and the
middle moves to the end. The cuts are drawn as ranks among the text's word
ends. A learned index turns a rank into a place: line segments fitted to all
word ends predict it, and a stored correction of one byte makes it exact, so a
long text needs one byte for each word instead of a list of places.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.text import encoded, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
REARRANGED_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80  # of the rearranged texts

MAX_CORRECTION = 127  # what fits a signed byte
PART_BYTES = 1 << 20  # text whose word ends are fitted at once
_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def word_ends(data: np.ndarray, more: bool) -> np.ndarray:
    """Places in UTF-8 bytes where a word ends and white space or the text's end follows.

    White space belongs to the word after it; at the text's end it stands
    alone. With ``more`` the last byte only shows what follows.
    """
    white = _WHITE[data]
    ends = np.flatnonzero(~white[:-1] & white[1:]) + 1
    return ends if more or not len(data) else np.append(ends, len(data))


class RankIndex:
    """Maps a rank to the place of a text's rank-th word end; rank 0 is the text's beginning."""

    def __init__(self, text: bytes, part: int = PART_BYTES):
        data = np.frombuffer(text, np.uint8)
        self.first, self.place, self.slope, corrections = [], [], [], []
        self.words = -1
        for at in range(0, len(data) or 1, part):
            places = at + word_ends(data[at:at + part + 1], at + part < len(data))
            self._fit(places if at else np.append(0, places), corrections)
        self.correction = np.concatenate(corrections)
        self.first, self.place, self.slope = (np.concatenate(x) for x in (self.first, self.place, self.slope))

    def _fit(self, places: np.ndarray, corrections: list[np.ndarray]) -> None:
        """Add segments for further places, halving each one until all its corrections are small."""
        if not len(places):
            return
        correction = np.empty(len(places), np.int8)
        starts, ends, kept = np.array([0]), np.array([len(places)]), []
        while len(starts):
            sizes = ends - starts
            slope = (places[ends - 1] - places[starts]) / np.maximum(sizes - 1, 1)
            begins = np.cumsum(sizes) - sizes
            steps = np.arange(sizes.sum()) - np.repeat(begins, sizes)
            ranks = np.repeat(starts, sizes) + steps
            off = places[ranks] - np.repeat(places[starts], sizes) - np.floor(np.repeat(slope, sizes) * steps).astype(np.int64)
            fits = np.maximum.reduceat(np.abs(off), begins) <= MAX_CORRECTION
            inside = np.repeat(fits, sizes)
            correction[ranks[inside]] = off[inside]
            kept.append((starts[fits], slope[fits]))
            starts, ends = starts[~fits], ends[~fits]
            middle = (starts + ends) // 2
            starts, ends = np.append(starts, middle), np.append(middle, ends)
        starts, slope = (np.concatenate(x) for x in zip(*kept))
        order = np.argsort(starts)
        self.first.append(starts[order] + self.words + 1)
        self.place.append(places[starts[order]])
        self.slope.append(slope[order])
        corrections.append(correction)
        self.words += len(places)

    def __getitem__(self, rank: int) -> int:
        at = np.searchsorted(self.first, rank, side="right") - 1
        return int(self.place[at] + np.floor(self.slope[at] * (rank - self.first[at])) + self.correction[rank])


def rearranged(text: bytes, doc_id: int | None, seed: int = SEED) -> tuple[int, str, int | None, int | None, bytes]:
    """A text's number of words, form, code points in prefix and middle, and the rearranged text.

    All draws follow from the seed and the document's id. A text that holds a
    marker of its own stays plain, since it could not be restored.
    """
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, share, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    index = RankIndex(text)
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    if not text or share % 100 >= REARRANGED_PERCENT or any(m in text for m in markers):
        return index.words, "plain", None, None, text
    a, b = (index[rank] for rank in sorted((one % (index.words + 1), two % (index.words + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    p, s, m = markers
    form, out = ("spm", [s, suffix, p, prefix, m, middle]) if order % 100 < SUFFIX_FIRST_PERCENT \
        else ("psm", [p, prefix, s, suffix, m, middle])
    return index.words, form, len(prefix.decode()), len(middle.decode()), b"".join(out)


def rearrange_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Rearrange every whole text: (doc_id, n, form, prefix_chars, middle_chars, text).

    ``form`` is plain (unchanged), psm (prefix, suffix, middle) or spm (suffix,
    prefix, middle). A null text counts as empty and stays plain. Documents
    without an id share their draws, not their cuts' places.
    """

    def rearrange(batches):
        for rows in slices(batches):
            found = [rearranged(text, doc_id, seed) for text, doc_id in zip(encoded(rows), rows.column("doc_id").to_pylist())]
            n, form, prefix, middle, text = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(text, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string")


def restored(text: str, form: str) -> Column:
    """The original text of a rearranged one, from its columns ``text`` and ``form`` alone."""
    parts = F.split(F.col(text), "<[PSM]>")
    in_order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    return (F.when(F.col(form) == "psm", F.concat(*[parts[i] for i in in_order["psm"]]))
            .when(F.col(form) == "spm", F.concat(*[parts[i] for i in in_order["spm"]])).otherwise(F.col(text)))


def run_rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all rearranged documents and of the texts restored from them."""
    rows = rearrange_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("text", 256).alias("output_sha256"), F.sha2(restored("text", "form"), 256).alias("restored_sha256"))
