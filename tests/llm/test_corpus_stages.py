"""Stages that filter documents, and all of them in a row, over documents made up for the test."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starforge.llm import language, quality, repeats, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept_id int, _key int, _spans int, kept int, key int"
COMMON = {"en": "the the of of and and to in is that it was for on are as with by".split(),
          "de": "der die die und und ist nicht sich mit von zu den das ein auch auf im".split()}


def prose(random, lang, n):
    endings = {"en": ["ing", "tion", "er"], "de": ["ung", "keit", "en"]}[lang]
    rare = lambda: "".join(random.choice(["an", "er", "on", "th", "re", "st", "il"], 2)) + str(random.choice(endings))
    return " ".join(str(random.choice(COMMON[lang])) if random.random() < 0.4 else rare() for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(21)
    good = [(i, prose(random, "de" if i % 3 == 0 else "en", 300), "de" if i % 3 == 0 else "en") for i in range(60)]
    # Without an id, or with one that others have: good ones, and bad ones that must not hide behind them.
    good += [(None, prose(random, "en", 300), "en"), (None, prose(random, "en", 310), "en"), (5, prose(random, "en", 320), "en")]
    bad = [(None, "12 | 34 | 56 " * 80, "en"), (None, None, "en"), (5, "", None), (None, "word " * 200, "en"), (7, "too short", "en")]
    return good, bad


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "made up", len(t or ""), 1, 2, 3, 4, 5) for i, t, lang in rows], SCHEMA)


def test_rows_are_judged_by_their_own_text(spark, rows):
    good, bad = rows
    docs = table(spark, good + bad)
    known = language.with_known_language(docs)
    assert known.columns == docs.columns and {None, ""}.isdisjoint(r.text for r in known.collect())
    assert known.count() >= len(good)
    kept = quality.good_documents(docs)
    assert sorted(map(str, kept.collect())) == sorted(map(str, table(spark, good).collect()))
    for stage in (simhash.one_per_group, repeats.remove_repeats):
        assert sorted(map(str, stage(table(spark, good)).collect())) == sorted(map(str, table(spark, good).collect()))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
def test_all_stages_in_a_row(spark, rows, tmp_path):
    good, bad = rows
    passage = prose(np.random.default_rng(2), "en", 60)
    shared = [(100, good[1][1] + " " + passage, "en"), (101, good[2][1] + " " + passage, "en")]
    copies = [(200, good[4][1], "en"), (201, good[4][1] + " more", "en")]
    table(spark, good + bad + shared + copies).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(str(tmp_path / name.replace(" ", "_")))
        docs = spark.read.parquet(str(tmp_path / name.replace(" ", "_")))
    left = docs.collect()
    ids = [r.doc_id for r in left]
    assert {*range(60), 100, 101} - {1, 2} <= {*ids} and not {200, 201} & {*ids} and ids.count(None) == 2 and ids.count(5) == 2
    assert all(passage not in r.text and r.n_chars == len(r.text) for r in left)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(packed.select("doc_id").distinct().collect(), key=str) == sorted({(i,) for i in ids}, key=str)
    ends = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r.n == r.end <= 4096 for r in ends)


def test_no_documents(spark, tmp_path):
    none = table(spark, [])
    for stage in (language.with_known_language, quality.good_documents, simhash.one_per_group, repeats.remove_repeats):
        assert stage(none).count() == 0 and stage(none).columns == none.columns
