"""Quality verdicts learn each language from the documents."""

import math
import random
import re
from collections import Counter, defaultdict

from starforge.llm import quality

SCHEMA = "doc_id long, text string, lang string"
CLASSES = {"upper": "[A-Z]", "digits": "[0-9]", "symbols": "[#*$%&|<>]", "marks": r"[!\"'()+,./:;=?@\[\\\]^_`{}~-]", "spaces": r"[ \t-\r]"}


def made_up(rng, common, letters, n, share):
    """Made-up text of n words, a share of them the given common ones."""
    return " ".join(rng.choice(common) if rng.random() < share else "".join(rng.choices(letters, k=6)) for _ in range(n))


def distance(p, q):
    """Jensen-Shannon distance of two histograms, given as shares."""
    part = lambda x, y: x * math.log2(2 * x / (x + y)) if x else 0.0
    return math.sqrt(max(0.0, sum(part(p[k], q[k]) + part(q[k], p[k]) for k in p.keys() | q.keys()) / 2))


def test_word_lists_are_rejected_in_any_language(spark):
    # Made-up prose and lists of words in three languages, two of them not in Latin letters.
    rng = random.Random(5)
    languages = {"ru": ("и в не на что он с как это по но из".split(), "абвгдеклмнорст"),
                 "el": ("και το να η του με για από στο που είναι δεν".split(), "αβγδεκλμνοπρστ"),
                 "en": ("the of and to in a is that it was for on".split(), "abcdeghilmnorst")}
    rows, lists = [], set()
    for lang, (common, letters) in languages.items():
        for k in range(45):
            if k % 9 == 0:
                lists.add(len(rows))
            rows.append((len(rows), made_up(rng, common, letters, 300, 0.0 if k % 9 == 0 else 0.35), lang))
    kept = {r.doc_id for r in quality.quality_verdicts(spark.createDataFrame(rows, SCHEMA)).filter("kept").collect()}
    assert kept == {r[0] for r in rows} - lists


def test_distances_equal_plain_histograms(spark):
    # Made-up texts with capitals, digits and signs in two languages, one of them short.
    rng = random.Random(6)
    rows = [(i, made_up(rng, "Uno dos, 3 #4 el la".split() if i % 3 else "Eins zwei; der die".split(), "abcdeé", 40 + 20 * i, 0.4),
             "es" if i % 3 else "de") for i in range(12)]
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text.lower()) for i, text, _ in rows}
    by_lang, chars = defaultdict(Counter), defaultdict(Counter)

    def classes(text):
        found = Counter({name: len(re.findall(pattern, text)) for name, pattern in CLASSES.items()})
        found["letters"] = len(text) - found.total()
        return found

    for i, text, lang in rows:
        by_lang[lang].update(words[i])
        chars[lang].update(classes(text))
    common = {w for counts in by_lang.values() for w, n in counts.items() if w.isalpha() and n >= counts.total() / 250}
    assert set(quality.common_words(spark.createDataFrame(rows, SCHEMA))) == common

    def shares(counts):
        return Counter({k: n / counts.total() for k, n in counts.items()})

    def grouped(counts):
        found = Counter({w: n for w, n in counts.items() if w in common})
        found[""] = counts.total() - found.total()
        return found

    for r in quality.quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect():
        _, text, lang = rows[r.doc_id]
        if r.n_words < quality.MIN_HISTOGRAM_WORDS:
            assert r.word_distance is None
        else:
            assert math.isclose(r.word_distance, distance(shares(grouped(Counter(words[r.doc_id]))), shares(grouped(by_lang[lang]))), abs_tol=1e-6)
        assert math.isclose(r.class_distance, distance(shares(classes(text)), shares(chars[lang])), abs_tol=1e-6)


def test_odd_rows_have_no_common_words(spark):
    assert quality.common_words(spark.createDataFrame([], SCHEMA)) == []
    assert quality.common_words(spark.createDataFrame([(1, None, "en"), (2, "", None), (3, " \n", "en"), (4, "12 12 |", "en")], SCHEMA)) == []
