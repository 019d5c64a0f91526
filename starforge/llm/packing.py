"""Documents packed into token sequences of a fixed length.

Best-fit with bounded space: a piece goes to the open sequence with the least
room that still holds it. The open sequences stand in a bit set keyed by their
free room, so the best one is the lowest set bit at or above the piece's
length. A fixed number may be open; when one more is needed, the fullest closes.
"""

from __future__ import annotations

import os
from functools import cache
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm.text import WordIds, slices
from starforge.session import checkpointed

CAPACITY = 4096
END_ID = 1
OPEN_SEQUENCES = 8192
# Pieces packed by one task; what its last sequences leave free is all that dividing the work costs.
SHARD_PIECES = 50_000
VOCABULARY = "word_bpe_49k.json"
TOGETHER = 64  # words encoded by one call


@cache
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a vocabulary file, read once by each worker process."""
    return Tokenizer.from_file(path)


class WordTokens(WordIds):
    """Ids of a tokenizer that never joins characters across white space."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = tokenizer(path)

    def split(self, texts: pa.Array) -> pa.Array:
        # A full stop or comma at a word's end is a token of its own; parting it leaves fewer words to encode.
        parted = pc.replace_substring_regex(texts.fill_null(""), r"([A-Za-z])([.,])(\s|$)", r"\1 \2\3")
        # Outer white space leaves empty words, which have no ids.
        return pc.ascii_split_whitespace(parted).cast(pa.list_(pa.binary()))

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words together as short texts; a token belongs to the word in which it begins."""
        ids, sizes = [], []
        for at in range(0, len(words), TOGETHER):
            group = b" ".join(words[at:at + TOGETHER]).decode("utf-8", "replace")
            found = self.tokenizer.encode(group, add_special_tokens=False)
            begins = np.cumsum([0, *(len(w) + 1 for w in group.split(" ")[:-1])])
            places = np.fromiter(map(itemgetter(0), found.offsets), np.int64)
            ids.append(np.array(found.ids, np.uint32))
            sizes.append(np.bincount(np.searchsorted(begins, places, side="right") - 1, minlength=len(begins)))
        return np.concatenate(ids), np.concatenate(sizes)


def token_pieces(docs: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise whole texts, end each with id 1 and cut those that are too long.

    Returns doc_id, piece (from 0), start, length and ids_crc32. A null or empty
    text is the end id alone.
    """

    def cut(batches):
        tokens = WordTokens(path)
        for rows in slices(batches):
            ids, borders = tokens.encode(rows.column("text"))
            out = []
            for doc_id, a, b in zip(rows.column("doc_id").to_pylist(), borders.tolist(), borders[1:].tolist()):
                whole = np.append(ids[a:b], np.uint32(END_ID)).astype("<u4")
                for piece, start in enumerate(range(0, len(whole), capacity)):
                    part = whole[start:start + capacity]
                    out.append((doc_id, piece, start, len(part), crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


class BestFit:
    """Assigns pieces to sequences as they come."""

    def __init__(self, capacity: int = CAPACITY, most_open: int = OPEN_SEQUENCES):
        self.capacity, self.most_open = capacity, most_open
        self.free = 0  # bit r is set if an open sequence has r tokens of room
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = self.begun = 0

    def _take(self, room: int) -> int:
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.free ^= 1 << room
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for a piece."""
        fitting = self.free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            if self.open >= self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
            room, sequence = self.capacity, self.begun
            self.begun += 1
        left = room - length
        if left:
            self.by_room[left].append(sequence)
            self.free |= 1 << left
            self.open += 1
        return sequence, self.capacity - room


def pack(pieces: DataFrame, capacity: int = CAPACITY, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` of at most ``capacity``.

    Long pieces come first within a task, so that short ones fill what they
    leave. Each of a sequence's pieces begins where the one before it ends.
    """
    pieces = checkpointed(pieces)
    shards = max(1, -(-pieces.count() // SHARD_PIECES))
    dealt = (pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
             .repartition(shards, "shard").sortWithinPartitions("shard", F.desc("length"), "doc_id", "piece"))

    def place(batches):
        at, bins = None, None
        for batch in batches:
            found = []
            for shard, length in zip(batch.column("shard").to_pylist(), batch.column("length").to_pylist()):
                if shard != at:
                    at, bins = shard, BestFit(capacity, most_open)
                sequence, offset = bins.place(length)
                found.append((shard << 32 | sequence, offset))
            sequences, offsets = zip(*found) if found else ((), ())
            kept = batch.drop_columns(["shard"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                                             [*kept.schema.names, "sequence_id", "offset"])

    kinds = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    return dealt.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Pack all documents; ``path`` is the vocabulary file, by default the one in $TOKENIZER_DIR."""
    return pack(token_pieces(docs, path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of all documents."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
