"""Token counts against the tokenizer itself, over texts made up for the test."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from starforge.llm import token_counts

# Parts that meet in every order: contractions, marks, kinds of white space, other scripts, a special token.
PARTS = ["a", "B", "'s", "'", "don't", " ", "  ", "\n", "\t", " ", "é", "ß", "日本", "1", "23", ".", ",", "!", "<|endoftext|>",
         "\x00", "\x1c", "\u0085", "x-ray", "×", "ñ", "🎉", "_", " the", " heingha", "　", "\r\n"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))


def test_counts_equal_the_tokenizers(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(token_counts, "KEPT_WORDS", 500)
    random = np.random.default_rng(8)
    texts = [None, "", " ", "word " * 20_000, "a" * 30_000, "日本" * 3000]
    texts += ["".join(random.choice(PARTS[:int(random.choice([18, len(PARTS)]))], int(n))) for n in random.integers(1, 60, 3000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_bytes int").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs).collect()}
    assert got == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}


def test_no_documents(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0
