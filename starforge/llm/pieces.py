"""Texts as subword pieces of a vocabulary, and back.

The segmentation with the largest sum of log scores is found by Viterbi search
over a double-array trie of the pieces. Blanks become part of the pieces that
follow them; characters that no piece covers fall back to their bytes, so every
text can be restored.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starforge.llm.text import WordIds, encoded, gathered, slices

MARKER = "▁".encode()  # stands for a blank in pieces
VOCABULARY = "piece_bpe_32k.model"
# How much worse than the rarest piece a character without a piece counts.
UNKNOWN_PENALTY = 10.0


class DoubleArrayTrie:
    """Byte strings in two arrays: the child of state s by byte b is base[s] + b if its owner is s."""

    WINDOW = 1024

    def __init__(self, keys: list[bytes]):
        children: list[dict[int, int]] = [{}]
        value = [-1]
        for number, key in enumerate(keys):
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    value.append(-1)
                node = children[node][byte]
            value[node] = number
        used = np.zeros(4 * len(children) + 2 * self.WINDOW, bool)
        self.base, self.owner, self.value = (np.full(len(used), x, np.int32) for x in (0, -1, -1))
        used[0] = True
        place, free = {0: 0}, 1
        for node, below in enumerate(children):  # parents come before their children
            if not below:
                continue
            while used[free:free + self.WINDOW].mean() > 0.9:
                free += self.WINDOW
            keys_below = np.array(sorted(below))
            base = free
            while True:  # the first base, a window at a time, that puts all children on free places
                taken = np.zeros(self.WINDOW, bool)
                for byte in keys_below:
                    taken |= used[base + byte:base + byte + self.WINDOW]
                if not taken.all():
                    break
                base += self.WINDOW
            base += int(taken.argmin())
            at = place[node]
            self.base[at] = base
            for byte, child in below.items():
                here = base + byte
                used[here], place[child] = True, here
                self.owner[here], self.value[here] = at, value[child]


class PieceModel:
    """Pieces with log scores. ``byte_ids`` are the ids of the 256 fallback bytes."""

    def __init__(self, pieces: list[bytes], ids: list[int], scores: list[float], byte_ids: list[int]):
        self.trie = DoubleArrayTrie(pieces)
        self.ids, self.scores = np.array(ids, np.uint32), np.array(scores)
        self.byte_ids, self.unknown = np.array(byte_ids, np.uint32), min(scores) - UNKNOWN_PENALTY
        texts = dict(zip(ids, (p.replace(MARKER, b" ") for p in pieces))) | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        known = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.piece_bytes = np.frombuffer(b"".join(known), np.uint8)
        self.piece_sizes = np.array([len(k) for k in known], np.int64)
        self.piece_starts = np.cumsum(self.piece_sizes) - self.piece_sizes
        if any(MARKER in p.lstrip(MARKER) for p in pieces if p.strip(MARKER)):
            raise ValueError("a piece holds a blank after other characters; words can't be encoded one by one")

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a vocabulary file.

        Where its scores are merge ranks instead of logarithms, a piece of rank
        r gets the log probability that Zipf's law gives the r-th most frequent.
        """
        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        bytes_ = sorted((int(model.id_to_piece(i)[3:5], 16), i) for i in every if model.is_byte(i))
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = np.array([model.get_score(i) for i in plain])
        if scores.min() < -1000:
            rank = np.empty(len(plain))
            rank[np.argsort(-scores, kind="stable")] = np.arange(1, len(plain) + 1)
            scores = -np.log(rank) - np.log((1 / rank).sum())
        return cls([model.id_to_piece(i).encode() for i in plain], plain, scores.tolist(), [i for _, i in bytes_])

    def segment(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Best pieces of many words at once: all ids in a row, and how many each word has.

        The search goes over places in the words; at each one all words that
        are long enough walk the trie together.
        """
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        lengths = np.array([len(words[i]) for i in order], np.int64)
        data = np.frombuffer(b"".join(words[i] + b"\xff" for i in order), np.uint8)
        starts = np.cumsum(lengths + 1) - lengths - 1
        best, came = np.full(len(data), -np.inf), np.full(len(data), -1, np.int64)
        piece = np.full(len(data), -1, np.int64)
        best[starts] = 0.0
        base, owner, value = self.trie.base, self.trie.owner, self.trie.value
        begins_char = (data & 0xC0) != 0x80
        char_end = np.append(np.flatnonzero(begins_char), len(data))
        char_end = char_end[np.searchsorted(char_end, np.arange(len(data)), side="right").clip(max=len(char_end) - 1)]
        for place in range(int(lengths[0]) if len(words) else 0):
            first = starts[:np.searchsorted(-lengths, -place, side="left")] + place
            first = first[begins_char[first]]
            state, at, start = np.zeros(len(first), np.int64), first, first
            covered = np.zeros(len(first), bool)
            row = np.arange(len(first))
            while len(at):
                following = base[state] + data[at].astype(np.int64)
                on = (owner[following] == state) & (data[at] != 0xFF)
                state, at, start, row = following[on], at[on] + 1, start[on], row[on]
                found = value[state]
                ends = np.flatnonzero(found >= 0)
                covered[row[ends[at[ends] == char_end[start[ends]]]]] = True
                total = best[start[ends]] + self.scores[found[ends]]
                better = total > best[at[ends]]
                ends, total = ends[better], total[better]
                best[at[ends]], came[at[ends]], piece[at[ends]] = total, start[ends], found[ends]
            bare = first[~covered]
            total = best[bare] + self.unknown
            better = total > best[char_end[bare]]
            bare = bare[better]
            best[char_end[bare]], came[char_end[bare]], piece[char_end[bare]] = total[better], bare, -1
        ids: list = [None] * len(words)
        self_ids, bytes_ = self.ids.tolist(), self.byte_ids.tolist()
        came, piece, raw = came.tolist(), piece.tolist(), data.tobytes()
        for number, start, length in zip(order, starts.tolist(), lengths.tolist()):
            at, back = start + length, []
            while at > start:
                before = came[at]
                if piece[at] >= 0:
                    back.append(self_ids[piece[at]])
                else:
                    back.extend(bytes_[b] for b in reversed(raw[before:at]))
                at = before
            ids[number] = back[::-1]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of ids: pieces with blanks for markers, fallback bytes as they are, without the first blank."""
        return gathered(self.piece_bytes, self.piece_starts[ids], self.piece_sizes[ids]).tobytes()[1:]


class PieceIds(WordIds):
    """Pieces of whole texts; a word is a run of blanks and what follows it."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model

    def split(self, texts: pa.Array) -> pa.Array:
        return pa.array([re.findall(rb" +[^ ]*", b" " + text.replace(MARKER, b" ")) if text else []
                         for text in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.binary()))

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # In groups whose work arrays fit a processor's cache, words of like length together.
        by_length = sorted(range(len(words)), key=lambda i: len(words[i]))
        sizes, ids = np.empty(len(words), np.int64), []
        for at in range(0, len(words), 8192):
            group = by_length[at:at + 8192]
            found, sizes[group] = self.model.segment([words[i].replace(b" ", MARKER) for i in group])
            ids.append(found)
        sorted_sizes = sizes[by_length]
        starts = np.empty(len(words), np.int64)
        starts[by_length] = np.cumsum(sorted_sizes) - sorted_sizes
        return gathered(np.concatenate(ids), starts, sizes), sizes


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Pieces of every whole text: (doc_id, n_ids, ids, n_byte_ids, log_score, restored).

    ``path`` is the vocabulary file, by default the one in $TOKENIZER_DIR.
    n_byte_ids counts fallback bytes; log_score is the sum of the pieces' log
    scores, fallback bytes left out; restored says whether decoding the ids
    gives the text back, which only a text with marker characters of its own
    can fail. A null or empty text has no pieces.
    """
    loaded = PieceModel.load(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    shared = docs.sparkSession.sparkContext.broadcast(loaded)  # as large as the vocabulary: a few MB

    def encode(batches):
        model = shared.value
        pieces = PieceIds(model)
        score = np.zeros(len(model.piece_sizes))
        score[model.ids] = model.scores
        is_byte = np.zeros(len(score), bool)
        is_byte[model.byte_ids] = True
        for rows in slices(batches):
            texts = encoded(rows)
            ids, borders = pieces.encode(rows.column("text"))
            parts = list(zip(borders[:-1].tolist(), borders[1:].tolist()))
            sums = np.concatenate([[0.0], np.cumsum(score[ids])])[borders]
            in_bytes = np.concatenate([[0], np.cumsum(is_byte[ids])])[borders]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(borders)),
                 pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(ids.astype(np.int32))),
                 pa.array(np.diff(in_bytes)), pa.array(np.diff(sums)),
                 pa.array([model.decode(ids[a:b]) == t for (a, b), t in zip(parts, texts)])],
                ["doc_id", "n_ids", "ids", "n_byte_ids", "log_score", "restored"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, n_ids long, ids array<int>, n_byte_ids long, log_score double, restored boolean")


def run_piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents."""
    return encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
