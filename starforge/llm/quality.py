"""Rule-based quality verdicts from how far a document strays from its language.

Two histograms of every document are compared with those of all documents in
its language by Jensen-Shannon distance: how its characters divide into
classes, and how often it uses each of the language's common words and others.
Common words are learned from the documents, so any language can be judged.
Ordinary prose is close to both; tables, shouting, symbol noise and the like are far from one.
Everything runs as DataFrame expressions, without Python on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.text import keeps_columns, row_key
from starforge.session import bounded_broadcast, checkpointed

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Distances (0 to 1) beyond which a document is rejected, and the least number of
# characters or words that a histogram needs before its distance counts.
MAX_CLASS_DISTANCE = 0.26
MAX_WORD_DISTANCE = 0.34
# Chance alone takes short texts far from their language, by about a number over the root of their words, so the limits
# of both word distances fall with the length, towards what a text's style explains. Many words that are each rare
# leave much to chance, the more so the more common words a language has: by the root of their number over 8 ln 2. The
# share of all common words together tells lists from prose in short texts too.
STYLE_DISTANCE = 0.1
WORD_CHANCE, COMMON_CHANCE = 3.0, 0.6
MIN_CHARS = 200
MIN_HISTOGRAM_WORDS = 50

# A language's common words are those that make up this share of its words at least, so it has 250 at most. They are
# looked for in languages with this share of all words at least, so 10,000 at most; references cover every language.
COMMON_SHARE = 1 / 250
LANGUAGE_SHARE = 1 / 10_000

SPACE = "[ \\t-\\r]"
# Character classes as patterns of everything outside them; what none holds is letters of any script.
CLASSES = {"upper": "[^A-Z]+", "digits": "[^0-9]+", "symbols": "[^#*$%&|<>]+", "marks": "[^!\"'()+,./:;=?@\\[\\\\\\]^_`{}~-]+"}
SHARES = [*CLASSES, "spaces", "letters"]


# Three-word windows that occur twice or more in a text. Most texts have none, which a distinct count tells. In the
# others each window becomes one number, its hash in the high bits and its position in the low ones; sorted, equal
# windows are neighbours. The hash keeps the 64 bits less those that the positions need.
WINDOWS = "if(n_words < 4, array(), transform(sequence(1, n_words - 2), i -> xxhash64(words[i - 1], words[i], words[i + 1])))"
LOW_BITS = "shiftleft(1L, cast(ceil(log2(n_words + 1)) as int)) - 1"
KEYS = """if(size(array_distinct(windows)) = size(windows), array(),
    sort_array(transform(windows, (x, i) -> (x & ~low) | (i + 1))))"""


def common_words(docs: DataFrame) -> list[str]:
    """The common words of all languages, in lower case, counted over all documents; only words of nothing but letters."""
    words = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.explode(F.split(F.lower("text"), f"{SPACE}+")).alias("word"))
    counts = words.filter("word != ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    large = totals.filter(F.col("total") >= LANGUAGE_SHARE * totals.agg(F.sum("total")).scalar())
    common = counts.join(F.broadcast(large), "lang").filter(
        (F.col("n") >= COMMON_SHARE * F.col("total")) & F.col("word").rlike("^\\p{L}+$"))
    return sorted(r["word"] for r in common.select("word").distinct().collect())


def measures(docs: DataFrame, listed: list[str]) -> DataFrame:
    """Counts of every document: words, their characters, symbols, repeats, character classes and which of the ``listed`` words it has."""
    split = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("lang"),
                        F.coalesce("text", F.lit("")).alias("text")).select(
        "*", F.filter(F.split("text", f"{SPACE}+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \\t-\\r]")).alias("lines"))
    counted = split.select(
        "doc_id", "lang", "words", F.size("words").alias("n_words"), F.char_length("text").alias("chars"),
        F.char_length(F.array_join("words", "")).alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        *[F.char_length(F.regexp_replace("text", outside, "")).alias(c) for c, outside in CLASSES.items()])
    keyed = counted.withColumns({"low": F.expr(LOW_BITS), "windows": F.expr(WINDOWS)}).withColumn("keys", F.expr(KEYS))
    # Windows equal to a neighbour, by position; each adds the words that the one before it has not covered.
    hits = keyed.withColumn("hits", F.expr("""sort_array(transform(filter(keys, (x, i) ->
        (i > 0 and (x & ~low) = (get(keys, i - 1) & ~low)) or coalesce((x & ~low) = (get(keys, i + 1) & ~low), false)),
        x -> x & low))"""))
    repeated = F.expr("aggregate(transform(hits, (x, i) -> if(i = 0, 3L, least(3L, x - get(hits, i - 1)))), 0L, (a, b) -> a + b)")
    common = F.sort_array(F.filter(F.transform("words", F.lower), lambda w: w.isin(listed)))
    whole = [F.col(c).cast("long") for c in ("n_words", "word_chars")]
    return hits.select(
        "doc_id", "lang", *whole, F.col("symbols").cast("long").alias("n_symbols"), F.col("n_dup_lines").cast("long"),
        repeated.alias("n_repeat_words"), "chars", *CLASSES, (F.col("chars") - F.col("word_chars")).alias("spaces"),
        (F.col("word_chars") - sum(F.col(c) for c in CLASSES)).alias("letters"), common.alias("common"))


def language_references(measured: DataFrame) -> DataFrame:
    """Per language, the share of each character class and of each common word over all its documents."""
    classes = measured.groupBy("lang").agg(
        *[F.sum(c).alias(c) for c in SHARES], F.sum("chars").alias("chars"), F.sum("n_words").alias("total"),
        F.sum(F.size("common")).alias("found")).select(
        "lang", "total", *[F.coalesce(F.try_divide(c, "chars"), F.lit(0.0)).alias(f"ref_{c}") for c in SHARES],
        (1 - F.coalesce(F.try_divide("found", "total"), F.lit(0.0))).alias("ref_other"))
    words = measured.select("lang", F.explode("common").alias("word")).groupBy("lang", "word").count()
    words = words.groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("word", "count"))).alias("counts"))
    return classes.join(words, "lang", "left").select(
        "*", F.coalesce(F.transform_values("counts", lambda _, n: n / F.col("total")),
                        F.create_map().cast("map<string,double>")).alias("ref_words")).drop("counts", "total")


FOUND_WORDS, OTHER_WORDS = "(size(common) / greatest(n_words, 1))", "((n_words - size(common)) / greatest(n_words, 1))"


def _divergence(p: str, q: str) -> str:
    """SQL for one class's part of the Jensen-Shannon divergence, in bits."""
    part = lambda x: f"if({x} > 0, {x} * log2(2 * {x} / ({p} + {q})), 0D)"
    return f"({part(p)} + {part(q)}) / 2"


def _word_divergence(reference: str = "") -> str:
    """SQL for the divergence of a text's ``shares`` of common words from a reference, whose columns have the prefix."""
    # A word of the reference that the text lacks adds half its share.
    found = f"transform(shares, s -> struct(s.p as p, coalesce(try_element_at({reference}ref_words, s.word), 0D) as q))"
    return f"""(aggregate({found}, 0D, (a, s) -> a + {_divergence('s.p', 's.q')} - s.q / 2)
        + (1 - {reference}ref_other) / 2 + {_divergence(OTHER_WORDS, f'{reference}ref_other')})"""


def _with_nearest_language(measured: DataFrame, references: DataFrame) -> DataFrame:
    """Give texts without a language the one whose common words they are nearest to; without any languages they stay so."""
    labelled = references.filter("lang != ''").agg(F.collect_list(F.struct("lang", "ref_other", "ref_words")).alias("known"))
    nearest = F.expr(f"array_min(transform(known, r -> struct({_word_divergence('r.')} as far, r.lang as lang))).lang")
    found = measured.filter("lang = ''").crossJoin(F.broadcast(labelled)).withColumn("lang", F.coalesce(nearest, "lang"))
    return measured.filter("lang != ''").unionByName(found.drop("known"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts, distances from the language's references and verdict of every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words; base_failed: fewer than 50 words, or over half of them in
    repeated three-word windows; kept: not base_failed, neither distance
    beyond its limit, and about as many common words in all as its language has;
    class_distance and word_distance, null where the text is too short to tell,
    which never rejects it. A null text has no words. A text with a null or
    empty language is judged by the nearest of the others' languages; if none
    has a language, all are taken as one. Repeated rows stay.
    """
    measured = checkpointed(measures(docs, common_words(docs)))
    # Common words come sorted: a word's count is the distance between the ends of neighbouring runs.
    ends = measured.withColumn("ends", F.expr("""filter(transform(common, (w, i) ->
        if(w <=> get(common, i + 1), -1, i + 1)), e -> e > 0)"""))
    shares = ends.withColumn("shares", F.expr("""transform(ends, (e, k) -> struct(
        (e - coalesce(if(k > 0, get(ends, k - 1), 0), 0)) / n_words as p, common[e - 1] as word))"""))
    references = bounded_broadcast(language_references(measured), materialize=True)
    joined = _with_nearest_language(shares, references).join(references, "lang")
    by_class = " + ".join(_divergence(f"({c} / chars)", f"ref_{c}") for c in SHARES)
    by_word = F.expr(_word_divergence())
    by_common = F.expr(f"{_divergence(FOUND_WORDS, '(1 - ref_other)')} + {_divergence(OTHER_WORDS, 'ref_other')}")
    far = lambda value: F.sqrt(F.greatest(value, F.lit(0.0)))
    limit = lambda chance: STYLE_DISTANCE + chance / F.sqrt("n_words")
    n_common = F.size(F.filter(F.map_values("ref_words"), lambda share: share >= COMMON_SHARE))
    word_chance = F.greatest(F.lit(WORD_CHANCE), F.sqrt(n_common / (8 * math.log(2))))
    return (joined.withColumn("class_distance", F.when(F.col("chars") >= MIN_CHARS, far(F.expr(by_class))))
            .withColumn("word_distance", F.when(F.col("n_words") >= MIN_HISTOGRAM_WORDS, far(by_word)))
            .withColumn("common_distance", F.when(F.col("n_words") >= MIN_HISTOGRAM_WORDS, far(by_common)))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE)
                     & F.coalesce(F.col("word_distance") <= F.least(F.lit(MAX_WORD_DISTANCE), limit(word_chance)), F.lit(True))
                     & F.coalesce(F.col("common_distance") <= limit(COMMON_CHANCE), F.lit(True))).alias("kept"),
                    "class_distance", "word_distance"))


@keeps_columns
def good_documents(docs: DataFrame) -> DataFrame:
    """Keep the documents with a good verdict; columns as given. Each row is judged by its own text, whatever its doc_id."""
    verdicts = quality_verdicts(docs.select(row_key().alias("doc_id"), "text", "lang"))
    # Equal texts under one doc_id may have different languages; one good verdict keeps them.
    kept = verdicts.filter("kept").select(F.col("doc_id").alias("kept")).distinct()
    return docs.withColumn("key", row_key()).join(kept, F.col("key") == F.col("kept"), "left_semi").drop("key")


def run_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts over all documents."""
    return quality_verdicts(spark.read.parquet(f"{data_dir}/documents.parquet"))
