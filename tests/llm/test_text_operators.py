"""The text operators against brute-force versions, exact round trips and held-out accuracy.

All texts are made up for the tests, odd rows included: null and empty texts,
repeated rows, white space alone, very long words, and a column that clashes
with the operators' own names.
"""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from starforge.llm import fingerprints, language, licenses, packing, pieces, quality, repeats, simhash, warc

VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")
ODD = [None, "", " \n\t ", "word", "a" * 5000, "ñandú 日本語 🎉 l'été", "The end.\n\nThe end.\nTHE END", "x " * 700, "0 1 2"]


@pytest.fixture(scope="module")
def docs(spark):
    random = np.random.default_rng(5)
    common = "the of and to in a is that it was for on are as with".split()
    made = ["".join(random.choice(["an", "er", "on", "th", "re", "st"], 3)) for _ in range(300)]
    texts = [" ".join(random.choice(common + made, int(n))) for n in random.integers(20, 400, 40)]
    texts += [texts[0], texts[1] + " more", texts[2][:300] + " middle " + texts[3][:400], *ODD,
              "Released under the MIT License. All rights reserved, all rights reserved.", "CC BY cc by"]
    rows = [(i, t, None if t is None else "en", "words") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string").repartition(5)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_licence_phrases_stand_where_they_are_found(docs, texts):
    got = by_id(licenses.scan_licences(docs))
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate({c: c + 32 for c in range(65, 91)}))
        places = [(at, label) for phrase, label in licenses.PHRASES.items()
                  for at in range(len(words)) if words[at:at + len(phrase.split())] == phrase.split()]
        assert (got[i].n_words, got[i].n_base) == (len(words), len(places))
        assert got[i].first_word == min((at for at, _ in places), default=None)
        assert got[i].last_word == max((at for at, _ in places), default=None)
        assert got[i].base_labels == ",".join(sorted({label for _, label in places}))
    assert "mit,reserved" in {r.labels for r in got.values()}


def test_fingerprints_compare_neighbours(docs, texts, monkeypatch):
    monkeypatch.setattr(fingerprints, "RUN_ROWS", 7)  # several runs
    got, order = by_id(fingerprints.compare_with_edited(docs)), sorted(texts)
    assert got.keys() == texts.keys()
    for i, following in zip(order, order[1:] + order[:1]):
        half = len(texts[i]) // 2
        edited = texts[i][:len(texts[i]) - half] + texts[following][:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].n_chars == len(texts[i])
    assert got[0].fingerprint == got[40].fingerprint != got[1].fingerprint
    assert np.mean([got[i].near_edited - got[i].near_next for i in range(40)]) > 0.15


def test_short_passages_are_found_or_unknown():
    # Made-up texts: passages of a longer one, and two short texts that share half their words.
    random = np.random.default_rng(9)
    words = prose(random, ["the", "of"], 3000).split()
    whole = fingerprints.sketch(" ".join(words))
    held = [fingerprints.likeness(fingerprints.sketch(" ".join(words[at:at + 10])), whole)[1] for at in range(0, 2000, 10)]
    assert set(held) == {None, 1.0}
    near, contained = fingerprints.likeness(*(fingerprints.sketch(" ".join(words[at:at + 24])) for at in (0, 12)))
    assert (near, contained) == (8 / 32, 8 / 20)


def test_repeats_are_removed_to_the_byte(docs, texts):
    for length in (200, 30):
        seen = Counter(t[i:i + length] for t in (x.encode() for x in texts.values()) for i in range(len(t) - length + 1))
        got = by_id(repeats.measure_repeats(docs, length))
        for i, text in texts.items():
            data = text.encode()
            gone = np.zeros(len(data), bool)
            for at in range(len(data) - length + 1):
                if seen[data[at:at + length]] > 1:
                    gone[at:at + length] = True
            kept = bytes(b for b, g in zip(data, gone) if not g)
            assert (got[i].n_removed, got[i].kept_sha256) == (gone.sum(), hashlib.sha256(kept).hexdigest())
            assert got[i].n_spans == (np.diff(gone.astype(int), prepend=0) == 1).sum()
    assert repeats.remove_repeats(docs).columns == docs.columns


def test_long_texts_are_parsed_at_the_same_triggers(monkeypatch):
    # Made-up text, many times longer than the places that the fewer bits tell apart.
    random = np.random.default_rng(6)
    texts = [random.integers(97, 123, n, np.uint8).tobytes() for n in (30_000, 150, 700, 5_000)]

    def triggers():
        number, start, more, trigger, _ = repeats.phrases(texts)
        return {(i, at): t for i, s, m, t in zip(*(c.tolist() for c in (number, start, more, trigger))) for at in range(s, s + m + 1)}

    expected = triggers()
    assert len(expected) == sum(max(len(t) - 199, 0) for t in texts)
    monkeypatch.setattr(repeats, "_PLACE_BITS", 12)
    assert triggers() == expected


def test_archives_give_the_pages_back(spark, tmp_path):
    html = ["<p>one</p>", "<p>two</p>", "<p>one</p>", None, "", "é" * 900, "<p>one</p>"]
    pages = spark.createDataFrame([(i - 2, f"http://site.example/{i} x", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    names = []
    for run in ("a", "b"):
        folder = f"file://{tmp_path}/{run}"
        manifest = warc.write_archives(pages, folder, max_file_bytes=600)
        names.append(sorted(map(tuple, manifest.collect())))
        got = {r["page_id"]: r for r in warc.read_archives(manifest, folder).collect()}
    assert names[0] == names[1] and len(names[0]) > 1  # rolled files, the same each time
    for i, h in enumerate(html):
        last = max(k for k, other in enumerate(html) if (other or "") == (h or ""))
        row = got[i - 2]
        assert row.payload_bytes == len((h or "").encode()) and row.payload_digest == warc.digest((h or "").encode())
        assert (row.record_type, row.refers_to) == (("response", None) if i == last else ("revisit", last - 2))


@pytest.mark.skipif(not VOCABULARIES, reason="no vocabulary files")
def test_pieces_match_the_library_and_decode(docs, texts):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    path = os.path.join(VOCABULARIES, pieces.VOCABULARY)
    model = pieces.PieceModel.load(path)
    scores = dict(zip(model.ids.tolist(), model.scores.tolist()))
    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    proto.trainer_spec.model_type = 1  # unigram
    for number, piece in enumerate(proto.pieces):
        piece.score = scores.get(number, 0.0)
    library = SentencePieceProcessor(model_proto=proto.SerializeToString())
    got = by_id(pieces.encode_documents(docs))
    for i, text in texts.items():
        best = sum(scores.get(p, 0.0) for p in library.encode(text))
        assert got[i].restored and math.isclose(got[i].log_score, best, rel_tol=1e-5, abs_tol=1e-5)


def test_languages_of_held_out_documents_and_spans(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = language.learn_languages(docs.filter(~language.held_out()))
    got = by_id(language.label_languages(docs.filter(language.held_out()), model))
    truth = {r["doc_id"]: r["lang"] for r in docs.collect()}
    assert np.mean([truth[i] == r.lang_pred for i, r in got.items()]) > 0.9
    odd = by_id(language.label_languages(spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string"), model))
    assert [odd[i].lang_pred for i in (0, 1, 2, 8)] == ["und"] * 4 and odd[0].score == 0
    texts = [r["text"] for r in docs.limit(60).collect()] + [" ".join(r["text"][:200] for r in docs.limit(20).collect())]
    words, labels = model.spans(texts)
    scores = model.word_scores(words)
    for number in range(len(texts)):  # the short cut for texts in one language changes no score
        own = np.flatnonzero(words.text == number)
        value = lambda path: scores[own, path].sum() - language.SWITCH_PENALTY * (np.diff(path) != 0).sum()
        assert math.isclose(value(labels[own]), value(language.best_path(scores[own])), rel_tol=1e-5)
    nothing = language.learn_languages(docs.limit(0))
    assert {r.lang_pred for r in language.label_languages(docs.limit(3), nothing).collect()} == {"und"}


def test_short_texts_in_two_languages_are_told_from_a_third():
    # Made-up scores: each word gains less than a switch costs, both together gain more.
    class Fixed(language.LanguageModel):
        def word_scores(self, words):
            return np.array([[0, 10, -100], [0, -100, 10], [0, 10, -100], [0, -1, -1]], np.float32)

    _, labels = Fixed(["en", "fr", "de"], np.empty(0), np.empty(0)).spans(["mot wort", "mot word"])
    assert language.SWITCH_PENALTY > 10 and labels.tolist()[:2] == [1, 2]
    assert labels.tolist()[2:] == [1, 1]


def test_quality_counts(docs, texts):
    got = by_id(quality.quality_verdicts(docs))
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        repeated = {at + k for at, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert got[i].n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert got[i].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (got[i].base_failed and got[i].kept)


def prose(random, common, n, share=0.35):
    """Made-up text of n words, a share of them the given common ones."""
    rare = ["".join(random.choice(["an", "er", "on", "th", "re", "st", "il"], 3)) for _ in range(n)]
    return " ".join(random.choice(common) if random.random() < share else w for w in rare)


def test_tables_are_rejected_at_any_length(spark):
    # Made-up prose, and made-up tables: cells with a few common words between them.
    random = np.random.default_rng(3)
    common = "the the the of of and and to in a is that it was for on are as with by".split()
    sizes = [60, 80, 120, 250, 600, 2000] * 10
    texts = [prose(random, common, n, 0.2) for n in sizes]
    tables = [" ".join(w + (" |" if k % 9 == 0 else "") for k, w in enumerate(
        w for w in prose(random, common, 2 * n, 0.2).split() if w not in common or random.random() < 0.05)) for n in sizes[:6]]
    rows = [(i, t, "en") for i, t in enumerate(texts + tables)]
    got = by_id(quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert [i for i in range(len(texts)) if not got[i].kept] == []
    assert [i for i in range(len(texts), len(rows)) if got[i].kept] == []


def test_texts_without_a_language_are_judged_by_the_nearest(spark):
    # Made-up prose in a frequent and a rare language, some of it without a label.
    random = np.random.default_rng(4)
    common = {"en": "the the of and to in is that it was".split(), "de": "der der die und ist nicht sich mit von zu".split()}
    rows = [(i, prose(random, common["de" if i % 8 == 0 else "en"], 400), "de" if i % 8 == 0 else "en") for i in range(80)]
    rows = [(i, t, None if i % 16 in (0, 1, 2, 3, 4, 5, 6, 7) else lang) for i, t, lang in rows]
    got = by_id(quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert len(got) == 80 and all(r.kept for r in got.values())
    alone = [(i, t, None) for i, t, _ in rows if i % 8]
    assert quality.quality_verdicts(spark.createDataFrame(alone, "doc_id long, text string, lang string")).filter("kept").count() == 70


@pytest.mark.skipif(not VOCABULARIES, reason="no vocabulary files")
def test_packing_holds_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(VOCABULARIES, packing.VOCABULARY))
    rows = packing.pack_documents(docs).collect()
    got = {(r.doc_id, r.piece): r for r in rows}
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            row = got.pop((i, piece))
            assert (row.start, row.length, row.ids_crc32) == (start, len(ids[start:start + 4096]), zlib.crc32(ids[start:start + 4096]))
    assert not got
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 4096 and len(ends) == -(-sum(ends.values()) // 4096)


def test_best_fit_closes_the_fullest():
    bins = packing.BestFit(capacity=10, most_open=2)
    assert [bins.place(n) for n in (7, 6, 3, 5, 4, 9)] == [(0, 0), (1, 0), (0, 7), (2, 0), (1, 6), (3, 0)]


def test_fingerprints_a_few_bits_apart_are_linked(spark, docs, texts):
    got = by_id(simhash.near_duplicates(docs))
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == {i: simhash.simhash(t.encode()) for i, t in texts.items()}
    assert got[40].component_id == 0
    random = np.random.default_rng(1)
    prints = {int(x) for x in random.integers(0, 1 << 63, 30)}
    for x in list(prints):  # clouds of one to three bits, even and odd
        for bits in random.integers(0, 64, (6, 3)):
            prints.add(x ^ (1 << int(bits[0])) ^ (1 << int(bits[1])) ^ (1 << int(bits[2])))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    links = simhash.close_links(spark.createDataFrame([(signed(x),) for x in prints], "print long")).collect()
    root = {signed(x): signed(x) for x in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for r in links:
        assert ((r.a ^ r.b) & ((1 << 64) - 1)).bit_count() <= 3
        root[find(r.a)] = find(r.b)
    for a in prints:
        assert all(find(signed(a)) == find(signed(b)) for b in prints if (a ^ b).bit_count() <= 3)


def test_different_texts_stay_without_ids_of_their_own(spark):
    # Made-up texts: four without an id, two that share one, a copy with an id, and a row that is there twice.
    random = np.random.default_rng(8)
    texts = [prose(random, ["the", "of"], 100) for _ in range(7)]
    rows = [*((None, t) for t in texts[:4]), (5, texts[4]), (5, texts[5]), (7, texts[0]), (8, texts[6]), (8, texts[6])]
    got = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.columns == ["doc_id", "text"]
    expected = [*((None, t) for t in texts[1:4]), (5, texts[4]), (5, texts[5]), (7, texts[0]), (8, texts[6])]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
