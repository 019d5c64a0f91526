"""Token counts of whole texts, without their tokens.

A text's tokens never cross its pre-tokens (a word with its blank, a mark, a
run of white space), and few different ones make up most text. So a task counts
the pieces of each distinct pre-token once, joins these counts to how often
each document has it, and adds up. No list of token ids is ever made.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm.text import KEPT_WORDS, slices

VOCABULARY = "byte_bpe_50k.json"
LIMIT = 512
TOGETHER = 4096  # pre-tokens handed to the tokenizer by one call

# A text is cut behind a Latin letter before anything that isn't one, and behind a visible
# ASCII character before white space: pre-tokens always end there. What lies between two
# cuts is one pre-token or a few; other scripts and runs of marks stay in one piece.
_LATIN = r"A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}"
_CUTS = rf"([{_LATIN}])([\x01-@\[-`{{-~])|([!-~])([\t-\r ])"
_CUT = "\x00"


@cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    """The tokenizer of a vocabulary, built once by each worker process."""
    return Tokenizer.from_str(vocabulary)


class PieceCounts:
    """How many tokens each text has, by way of its distinct pre-tokens."""

    def __init__(self, vocabulary: str):
        self.tokenizer = _tokenizer(vocabulary)
        # Texts with these are counted as a whole: the tokenizer looks for them before it cuts.
        self.whole = [_CUT, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        self.known: dict[str, int] = {}

    def _pieces(self, pretokens: list[str]) -> np.ndarray:
        """Number of pieces of each pre-token; new ones are encoded, once."""
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        new = [p for p in pretokens if p not in self.known]
        for at in range(0, len(new), TOGETHER):
            group = new[at:at + TOGETHER]
            self.known.update(zip(group, map(len, self.tokenizer.encode_batch_fast(group, add_special_tokens=False))))
        return np.fromiter(map(self.known.__getitem__, pretokens), np.int64, len(pretokens))

    def count(self, texts: pa.Array) -> np.ndarray:
        texts = texts.fill_null("")
        whole = np.zeros(len(texts), bool)
        for special in self.whole:
            whole |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        plain = pc.if_else(pa.array(whole), "", texts)
        # Cuts that share a character need a second pass: a match consumes both its neighbours.
        for _ in range(2):
            plain = pc.replace_substring_regex(plain, _CUTS, rf"\1\3{_CUT}\2\4")
        found = pc.split_pattern(plain, _CUT)
        coded = found.flatten().dictionary_encode()
        pieces = self._pieces(coded.dictionary.to_pylist())
        borders = np.concatenate([[0], np.cumsum(pc.list_value_length(found).to_numpy())])
        counts = np.diff(np.concatenate([[0], np.cumsum(pieces[coded.indices.to_numpy()])])[borders])
        for at in np.flatnonzero(whole):
            counts[at] = len(self.tokenizer.encode(texts[int(at)].as_py(), add_special_tokens=False))
        return counts


def count_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Tokens of every whole text: (doc_id, n_bytes, n_tokens); a null text counts as empty.

    ``path`` is the vocabulary file, by default the one in $TOKENIZER_DIR. It is
    read here and sent to the tasks, so that executors need no copy of it.
    """
    tokenizer = Tokenizer.from_file(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer.to_str())  # as large as the vocabulary: a few MB

    def count(batches):
        pieces = PieceCounts(shared.value)
        for rows in slices(batches):
            texts = rows.column("text")
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), pa.array(pieces.count(texts))],
                ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and whether each is over the limit of a short context."""
    counts = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
