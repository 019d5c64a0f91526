"""Licence notices in documents, found through a positional index of rare words.

The index knows every place of every word in the licence texts, and how rare the
word is in the corpus. Of the words that a file shares with a licence text, the
rarest are looked up: one at position p in the file and q in the licence text
proposes that the text begins at p - q. Where enough of them agree, the key
phrases are verified: they must stand there, word for word. Other words may be
changed, added or missing.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.licence_texts import NOTICES
from starforge.llm.text import encoded, slices

# Phrases whose every place counts, with the label each gives.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Rare words that are looked up for each file and licence text, how many of them must agree on the place, and how many
# words a key phrase may be away from where they expect it, for words that were added or left out before it.
RARE_WORDS = 8
AGREEING = 3
SHIFT = 8

# Makes every ASCII byte but letters and digits a blank and A-Z lower case; bytes of other characters stay.
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def licence_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_WORD_BYTES).split()


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[bytes, ...]
    keys: tuple[tuple[int, tuple[bytes, ...]], ...]  # where each key phrase begins, and its words
    phrase: bool


def templates(phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> list[Template]:
    """Templates of the phrases (all key phrase) and of the notices."""
    out = []
    for label, text, phrase in [(v, f"*{k}*", True) for k, v in phrases.items()] + [(*n, False) for n in notices]:
        words, keys = [], []
        for number, part in enumerate(text.split("*")):
            found = licence_words(part.encode())
            if number % 2:
                keys.append((len(words), tuple(found)))
            words += found
        out.append(Template(label, tuple(words), tuple(keys), phrase))
    return out


def document_frequencies(docs: DataFrame, known: list[Template]) -> dict[bytes, int]:
    """In how many documents each template word occurs, over all documents; as many rows as the templates have words."""
    wanted = frozenset(w for t in known for w in t.words)

    def count(batches):
        found = Counter()
        for rows in slices(batches):
            for text in encoded(rows):
                found.update(wanted.intersection(licence_words(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in counted.collect()}


class RareWordIndex:
    """Postings of the words of all templates, the rarest of which are looked up for each text."""

    def __init__(self, known: list[Template], frequencies: dict[bytes, int]):
        self.known = known
        self.places: list[dict[bytes, list[int]]] = []
        for t in known:
            places = defaultdict(list)
            for at, word in enumerate(t.words):
                places[word].append(at)
            # By falling inverse document frequency.
            self.places.append({w: places[w] for w in sorted(places, key=lambda w: (frequencies.get(w, 0), w))})
        self.required = [frozenset(w for _, key in t.keys for w in key) for t in known]
        self.some_required = frozenset(min(r, key=lambda w: (frequencies.get(w, 0), w)) for r in self.required)

    def matches(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """(template number, word position of its first key phrase, share of the template's words found in place)."""
        if self.some_required.isdisjoint(words):
            return []
        present = set(words)
        chosen = {number: list(islice(filter(present.__contains__, self.places[number]), RARE_WORDS))
                  for number, required in enumerate(self.required) if required <= present}
        wanted = {w for rare in chosen.values() for w in rare}
        here = defaultdict(list)
        for at, word in enumerate(words):
            if word in wanted:
                here[word].append(at)
        return [m for number, rare in chosen.items() for m in self._places(number, rare, here, words)]

    def _places(self, number: int, rare: list[bytes], here: dict[bytes, list[int]], words: list[bytes]) -> list[tuple[int, int, float]]:
        t, places = self.known[number], self.places[number]
        votes = Counter()
        for word in rare:
            votes.update({at - q for at in here[word] for q in places[word]})
        needed, shift = min(AGREEING, len(rare)), 0 if t.phrase else SHIFT
        found = {}
        for start, n in votes.items():
            if n >= needed:
                keys = [_nearest(words, key, start + q, shift) for q, key in t.keys]
                if None not in keys:
                    same = sum(a == b for a, b in zip(words[max(0, start):start + len(t.words)], t.words[max(0, -start):]))
                    found[keys[0]] = max(found.get(keys[0], 0.0), same / len(t.words))
        return [(number, at, share) for at, share in found.items()]


def _nearest(words: list[bytes], key: tuple[bytes, ...], expected: int, shift: int) -> int | None:
    """Where the key phrase stands, at most ``shift`` words from the expected place."""
    for at in sorted(range(max(0, expected - shift), expected + shift + 1), key=lambda at: abs(at - expected)):
        if tuple(words[at:at + len(key)]) == key:
            return at
    return None


def scan_licences(docs: DataFrame, known: list[Template] | None = None) -> DataFrame:
    """Licence labels and phrase places of every document.

    Returns doc_id; n_words; n_base, first_word and last_word: number of places
    of the phrases, and the first and last word position where one begins
    (null without any); base_labels and labels: distinct labels of the phrases,
    and of phrases and notices, sorted and joined by commas; score: the share
    of the best matching template's words that stand in place, 0 without a
    match. A null text counts as empty; repeated rows stay; whole texts are
    read, however long.
    """
    known = templates() if known is None else known
    index = RareWordIndex(known, document_frequencies(docs, known))

    def scan(batches):
        for rows in slices(batches):
            out = []
            for text in encoded(rows):
                words = licence_words(text)
                found = index.matches(words)
                base = [(at, known[n].label) for n, at, _ in found if known[n].phrase]
                out.append({
                    "n_words": len(words), "n_base": len(base),
                    "first_word": min((at for at, _ in base), default=None),
                    "last_word": max((at for at, _ in base), default=None),
                    "base_labels": ",".join(sorted({label for _, label in base})),
                    "labels": ",".join(sorted({known[n].label for n, _, _ in found})),
                    "score": max((share for _, _, share in found), default=0.0)})
            columns = pa.RecordBatch.from_pylist(out, schema=pa.schema(
                [(c, pa.int64()) for c in ("n_words", "n_base", "first_word", "last_word")]
                + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns.columns], ["doc_id", *columns.schema.names])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")


def run_licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices over all documents."""
    return scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
