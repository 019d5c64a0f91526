"""Language labels for the spans of a text, and its main language.

Every word is scored in each language by its letter trigrams. Only languages
that are written in the word's script are candidates. The best labelling of all
words, where each change of language costs a penalty, gives the spans.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.text import keeps_columns, row_key, slices

# Trigrams are hashed into so many cells for each language, which bounds the model.
CELLS = 1 << 16
SWITCH_PENALTY = 12.0
# A language is a candidate for a script that holds at least this share of its letters.
MIN_SCRIPT_SHARE = 0.001
UNKNOWN = "und"

# First code points of script ranges: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic, Thai and
# neighbours, Georgian, Hangul, other, Greek and Latin extensions, kana, Han, Hangul syllables, presentation forms.
SCRIPT_STARTS = np.array([0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x10A0, 0x1100, 0x1200, 0x1E00,
                          0x1F00, 0x2C00, 0x3040, 0x3100, 0xAC00, 0xD7B0, 0xF900, 0xFB00])
SCRIPTS = len(SCRIPT_STARTS)
_is_letter: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """For each code point whether it is a letter; made once in each Python process."""
    if not _is_letter:
        _is_letter.append(np.array([chr(i).isalpha() for i in range(0x110000)]))
    return _is_letter[0]


@dataclass
class Words:
    """The words of a block of texts: trigram cells of their letters, and where words and texts begin."""

    cells: np.ndarray  # of each letter
    starts: np.ndarray  # of each word, the index of its first letter
    script: np.ndarray  # of each word
    text: np.ndarray  # of each word, the number of its text
    place: np.ndarray  # of each word, its first character in the text

    @classmethod
    def of(cls, texts: list[str]) -> Words:
        """Words are runs of letters; upper and lower case count alike."""
        lowered = [t.lower() for t in texts]
        code = np.frombuffer(("\n".join(["", *lowered, ""])).encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[code]
        code = np.where(letter, code, 0).astype(np.uint32)
        at = np.flatnonzero(letter)
        hashed = code[at - 1] * np.uint32(0x9E3779B1) ^ code[at] * np.uint32(0x85EBCA77) ^ code[at + 1] * np.uint32(0xC2B2AE3D)
        hashed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        starts = np.flatnonzero(~letter[at - 1])
        first = at[starts]
        begins = np.cumsum([1, *(len(t) + 1 for t in lowered)])[:-1]
        text = np.searchsorted(begins, first, side="right") - 1
        return cls((hashed >> np.uint32(16)).astype(np.int64), starts,
                   np.searchsorted(SCRIPT_STARTS, code[first], side="right") - 1, text, first - begins[text])

    def lengths(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.cells))


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # cells x languages: log probability of a trigram
    written: np.ndarray  # scripts x languages: whether the language uses the script

    def word_scores(self, words: Words) -> np.ndarray:
        scores = np.stack([np.add.reduceat(self.scores[:, k][words.cells], words.starts)
                           for k in range(len(self.languages))], axis=1)
        allowed = self.written[words.script]
        allowed |= ~allowed.any(axis=1, keepdims=True)  # nobody's script: no evidence either way
        return np.where(allowed, scores, scores.min(axis=1, keepdims=True) - 2 * SWITCH_PENALTY)

    def spans(self, texts: list[str]) -> tuple[Words, np.ndarray]:
        """The words of the texts and the language number of each word on the best path."""
        words = Words.of(texts)
        if not len(words.starts) or not self.languages:
            return words, np.zeros(len(words.starts), np.int64)
        scores = self.word_scores(words)
        firsts = np.flatnonzero(np.diff(words.text, prepend=-1))
        totals = np.add.reduceat(scores, firsts, axis=0)
        count = np.diff(firsts, append=len(scores))
        best = totals.argmax(axis=1)
        labels = np.repeat(best, count)
        # Neighbouring words in other languages, one or several, pay only if they gain more than one switch costs. Where
        # they don't even if each word takes its best other language, the single best language is the best path;
        # elsewhere the path is searched word by word.
        gains = (scores - scores[np.arange(len(scores)), labels][:, None]).astype(np.float64)
        gains[np.arange(len(scores)), labels] = gains.min()
        gain = gains.max(axis=1)
        apart = np.repeat(np.arange(len(firsts)) * (2 * np.abs(gain).sum() + 1), count)
        sums = np.cumsum(gain) - apart
        lowest = np.minimum.accumulate(sums - gain)
        mixed = np.maximum.reduceat(sums - lowest, firsts) > SWITCH_PENALTY
        for k in np.flatnonzero(mixed):
            labels[firsts[k]:firsts[k] + count[k]] = best_path(scores[firsts[k]:firsts[k] + count[k]])
        return words, labels


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Viterbi: the labels (columns) with the largest sum of scores less the penalty for each change."""
    came, value = [], scores[0].tolist()
    for row in scores[1:].tolist():
        top = max(value)
        source = value.index(top)
        came.append([k if v >= top - penalty else source for k, v in enumerate(value)])
        value = [r + max(v, top - penalty) for r, v in zip(row, value)]
    label = value.index(max(value))
    path = [label]
    for back in reversed(came):
        label = back[label]
        path.append(label)
    return np.array(path[::-1])


def _texts(rows) -> list[str]:
    return [t or "" for t in rows.column("text").to_pylist()]


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Learn from all documents with a language: their trigram counts and scripts.

    Counts are summed within tasks and by Spark; the driver gets 65,556 numbers
    for each language at most.
    """

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for rows in slices(batches):
            words = Words.of(_texts(rows))
            by_text = rows.column("lang").to_pylist()
            letters = np.repeat(words.text, words.lengths())
            names = sorted(set(by_text))
            number = np.array([names.index(x) for x in by_text])
            trigrams = np.bincount(number[letters] * CELLS + words.cells, minlength=len(names) * CELLS).reshape(-1, CELLS)
            scripts = np.bincount(number[words.text] * SCRIPTS + words.script, words.lengths(), len(names) * SCRIPTS)
            for k, name in enumerate(names):
                found = np.concatenate([trigrams[k], scripts.astype(np.int64)[k * SCRIPTS:(k + 1) * SCRIPTS]])
                sums[name] = sums[name] + found if name in sums else found
        for name, found in sums.items():
            cells = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(cells)), pa.array(cells.astype(np.int32)),
                                              pa.array(found[cells])], ["lang", "cell", "n"])

    counted = (docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
               .mapInArrow(count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    table = np.zeros((CELLS + SCRIPTS, len(languages)))
    for k, name in enumerate(languages):
        own = counted[counted["lang"] == name]
        table[own["cell"].to_numpy(), k] = own["n"].to_numpy()
    trigrams, scripts = table[:CELLS], table[CELLS:]
    scores = np.log((trigrams + 0.5) / (trigrams.sum(axis=0) + 0.5 * CELLS)).astype(np.float32)
    return LanguageModel(languages, scores, scripts >= MIN_SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1))


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Main language and spans of every document: (doc_id, lang_pred, score, spans).

    lang_pred is the language with the most letters, ``und`` if the text is
    null or has no letter or nothing was learned; score is the share of letters
    in it, 0 for ``und``. A span is the first character of a run of words in
    one language, and that language. Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 0.3 MB for each language

    def label(batches):
        known = shared.value
        for rows in slices(batches):
            words, labels = known.spans(_texts(rows))
            size = max(1, len(known.languages))
            letters = np.bincount(words.text * size + labels, words.lengths(), rows.num_rows * size).reshape(-1, size)
            total, best = letters.sum(axis=1), letters.argmax(axis=1)
            sure = (total > 0) & bool(known.languages)
            names = np.array([*known.languages, UNKNOWN], object)
            changed = np.flatnonzero((np.diff(words.text, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0)) if known.languages else []
            spans = pa.StructArray.from_arrays(
                [pa.array(words.place[changed], pa.int64()), pa.array(names[labels[changed]], pa.string())], ["start", "lang"])
            ends = np.searchsorted(words.text[changed], np.arange(rows.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(names[np.where(sure, best, -1)], pa.string()),
                 pa.array(np.where(sure, letters.max(axis=1) / np.maximum(total, 1), 0.0)),
                 pa.ListArray.from_arrays(pa.array(ends), spans)], ["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        label, "doc_id long, lang_pred string, score double, spans array<struct<start: long, lang: string>>")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept for testing: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


@keeps_columns
def with_known_language(docs: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Keep documents of which at least half the letters are in one language; columns as given.

    The languages are learned from the documents' own labels. Texts without a
    letter go, and so do texts that change languages throughout. Each row is
    judged by its own text, whatever its doc_id.
    """
    found = label_languages(docs.select(row_key().alias("doc_id"), "text"), learn_languages(docs))
    kept = found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_share)).select(F.col("doc_id").alias("kept")).distinct()
    return docs.withColumn("key", row_key()).join(kept, F.col("key") == F.col("kept"), "left_semi").drop("key")


def run_language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learned from the three quarters that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = label_languages(docs, learn_languages(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")
