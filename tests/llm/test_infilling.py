"""Rearranged texts against a plain version and an exact round trip; all texts are made up for the test."""

import re
from hashlib import sha256

import numpy as np
import pytest

from starforge.llm import infilling

WORDS = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


def made_up(random, sizes):
    parts = ["a", "é", "日", " ", "\n", "\t\t", "word", "x" * 300, " ", "\x1c", "<P", ">"]
    return ["".join(random.choice(parts, int(n))) for n in sizes]


@pytest.mark.parametrize("part", [infilling.PART_BYTES, 64, 7])
def test_ranks_lead_to_word_ends(part):
    random = np.random.default_rng(1)
    for text in ["", " ", "one", "a " * 5000 + "b" * 40_000 + " c" * 5000, *made_up(random, random.integers(1, 400, 150))]:
        ends = np.cumsum([0, *(len(w.encode()) for w in re.findall(WORDS, text))]).tolist()
        index = infilling.RankIndex(text.encode(), part)
        assert index.words == len(ends) - 1
        assert [index[rank] for rank in range(len(ends))] == ends


def plain_form(doc_id, text):
    words = re.findall(WORDS, text)
    digest = sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(words), "plain", None, None, text
    a, b = sorted(x % (len(words) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(words[:a]), "".join(words[a:b]), "".join(words[b:])
    if h[3] % 100 < 80:
        return len(words), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(words), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_rearranged_and_restored(spark):
    random = np.random.default_rng(3)
    texts = [None, "", " ", "<P>", "a <M> b", *made_up(random, random.integers(1, 80, 400)), "long text " * 30_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, form string").repartition(4)
    rows = infilling.rearrange_documents(docs)
    got = {r.doc_id: r for r in rows.withColumn("restored", infilling.restored("text", "form")).collect()}
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(texts):
        assert got[i][1:] == (*plain_form(i, text or ""), text or "")


def test_no_id_and_no_documents(spark):
    schema = "doc_id long, text string"
    twice = infilling.rearrange_documents(spark.createDataFrame([(None, "one two three")] * 2, schema)).collect()
    assert twice[0] == twice[1]
    assert infilling.rearrange_documents(spark.createDataFrame([], schema)).count() == 0
