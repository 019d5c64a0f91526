"""Helpers that hand text columns to Python tasks in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that one vectorised step looks at: large enough to keep numpy busy, small
# enough that its 8-byte work arrays stay far below an executor's memory.
BLOCK_BYTES = 1 << 20

# Words whose ids a task remembers; then it starts afresh, which costs time but changes nothing.
KEPT_WORDS = 400_000


def keeps_columns(operate: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator that returns documents with their columns see only the ones it knows by name.

    The others have neutral names meanwhile, so none can clash with its own.
    """

    @wraps(operate)
    def apply(docs: DataFrame, *args, **kwargs) -> DataFrame:
        known = ("doc_id", "text", "lang")
        named = docs.toDF(*[c if c in known else f"given_{i}" for i, c in enumerate(docs.columns)])
        return operate(named, *args, **kwargs).toDF(*docs.columns)

    return apply


def row_key() -> Column:
    """Tells documents apart by id and text together: ids may be missing or shared."""
    return F.xxhash64("doc_id", "text")


def slices(batches, column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with about ``size`` bytes of text; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def encoded(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's texts as UTF-8 bytes; null counts as empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def packed(batch: pa.RecordBatch, column: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offsets where each begins and the last ends."""
    texts = encoded(batch, column)
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=offsets[1:])
    return np.frombuffer(b"".join(texts), np.uint8), offsets


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The pieces of ``values`` that begin at ``starts`` and have ``sizes`` elements, in a row."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class WordIds:
    """Token ids of texts by way of their words, each of which is encoded once.

    A subclass says how texts divide into words (``split``, an array of lists
    of bytes) and encodes many words at once (``encode_words``: all ids in a
    row, and how many each has).
    """

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.ids, self.sizes = np.empty(0, np.uint32), np.empty(0, np.int64)
        self.starts = np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's begin and the last one's end."""
        if len(self.number) > KEPT_WORDS:
            self.forget()
        words = self.split(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.number]
        if new:
            ids, sizes = self.encode_words(new)
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
            self.starts = np.cumsum(self.sizes) - self.sizes
        numbers = np.fromiter(map(self.number.__getitem__, distinct), np.int64)[coded.indices.to_numpy()]
        sizes = self.sizes[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        borders = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])
        return gathered(self.ids, self.starts[numbers], sizes), ends[borders]
