"""Licence texts are found with changed words, and never without their key phrases."""

import random

from starforge.llm import licenses

SCHEMA = "doc_id long, text string"


def plain_labels(words, known):
    """Labels by trying every place: the key phrases stand near it, and three of ten template words or more are in place."""
    out = set()
    for t in known:
        for start in range(-licenses.SHIFT, len(words)):
            in_place = sum(0 <= start + q < len(words) and words[start + q] == w for q, w in enumerate(t.words))
            shift = 0 if t.phrase else licenses.SHIFT
            near = all(any(tuple(words[max(0, start + q + s):][:len(key)]) == key and start + q + s >= 0 for s in range(-shift, shift + 1))
                       for q, key in t.keys)
            if near and in_place >= (1.0 if t.phrase else 0.3) * len(t.words):
                out.add(t.label)
    return ",".join(sorted(out))


def test_notices_are_found_as_by_trying_every_place(spark):
    # Made-up files: filler words around a licence text that is whole, has a word changed or added, or lacks a key phrase.
    rng = random.Random(7)
    known = licenses.templates()
    texts, expected = [], []
    for t in known:
        if t.phrase:
            continue
        words = [w.decode() for w in t.words]
        free = [q for q in range(len(words)) if not any(at <= q < at + len(key) for at, key in t.keys)]
        changed, added, broken = words.copy(), words.copy(), words.copy()
        changed[rng.choice(free)] = "zebra"
        added.insert(rng.choice([q for q in free if q == 0 or q - 1 in free]), "zebra")
        broken[t.keys[-1][0]] = "zebra"
        for version, found in ((words, True), (changed, True), (added, True), (broken, False)):
            filler = ["".join(rng.choices("klmnop", k=5)) for _ in range(40)]
            texts.append(" ".join(filler[:20] + version + filler[20:]))
            expected.append((t.label, found))
    got = {r.doc_id: r for r in licenses.scan_licences(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()}
    for i, (text, (label, found)) in enumerate(zip(texts, expected)):
        assert got[i].labels == plain_labels(licenses.licence_words(text.encode()), known), text
        assert (label in got[i].labels.split(",")) == found, text


def test_two_licences_in_one_file(spark):
    known = [t for t in licenses.templates() if not t.phrase and len(t.words) > 20]
    text = " filler ".join(b" ".join(t.words).decode() for t in known)
    [row] = licenses.scan_licences(spark.createDataFrame([(1, text)], SCHEMA)).collect()
    assert {t.label for t in known} <= set(row.labels.split(",")) and row.score == 1.0
