"""Code tables extracted from the code-label text of the arrival forms.

The text holds blocks that start with ``value NAME`` (``$NAME`` for text codes)
and list ``KEY = 'LABEL'`` entries until the first ``;`` outside quotes.
Comments may stand anywhere, over several lines too, and are ignored. Lines are
rows of a table with their line numbers, so the extraction is a distributed
job: each line learns from running maxima over line numbers whether it begins
inside a comment and which block encloses it, and regular expressions then
find its entries, of which a line may hold several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.scan import running_max
from starforge.sources.tables import Inputs

# A block header: "value NAME" or "value $NAME", any case.
BLOCK_START = r"(?i)^\s*value\s+\$?([A-Za-z0-9_]+)"
# An entry: quoted or bare key, "=", then a quoted label that may hold doubled quotes.
ENTRY = r"(?:'([^']*)'|([^\s=';]+))\s*=\s*'((?:[^']|'')*)'"
QUOTED = r"'(?:[^']|'')*'"
COMMENT = r"/\*.*?\*/"
# What stands before a line's first ";" outside quotes.
BEFORE_END = r"^((?:[^';]|'(?:[^']|'')*'|')*)"

# Label prefixes that mark a code as not usable, and the status each gives.
STATUS_PREFIXES = [
    ("INVALID:", "invalid"),
    ("Collapsed", "collapsed"),
    ("No Country Code", "no_code"),
    ("No PORT Code", "no_code"),
]


def label_entries(lines: DataFrame, line_no: str = "line_no", text: str = "line") -> DataFrame:
    """(format, code, label, status) for every entry of every value block."""
    line = F.col("__line")
    # What closed comments and quotes leave of a line shows whether a comment stays open after it.
    opens = F.regexp_replace(line, f"{QUOTED}|{COMMENT}", "").contains("/*")
    marked = running_max(
        lines.select(F.col(line_no).alias("__no"), F.col(text).alias("__line")), "__no",
        {"__comment": F.when(opens | line.contains("*/"), F.struct("__no", opens.alias("open")))}, inclusive=False)
    rest = F.when(F.coalesce("__comment.open", F.lit(False)),
                  F.when(line.contains("*/"), F.regexp_replace(line, r"^.*?\*/", "")).otherwise("")).otherwise(line)
    plain = marked.select("__no", F.regexp_replace(rest, rf"({QUOTED})|{COMMENT}|/\*.*$", "$1").alias("__line"))
    is_start = line.rlike(BLOCK_START)
    with_block = running_max(plain, "__no", {
        "__block": F.when(is_start, F.struct(F.col("__no").alias("no"),
                                             F.lower(F.regexp_extract(line, BLOCK_START, 1)).alias("fmt"))),
        "__last_end": F.when(F.regexp_replace(line, QUOTED, "").contains(";"), F.col("__no")),
    }, exclusive=["__last_end"])
    inside = F.col("__block").isNotNull() & (F.col("__last_end").isNull() | (F.col("__last_end") < F.col("__block.no")))
    body = F.regexp_extract(F.regexp_replace(line, BLOCK_START, ""), BEFORE_END, 1)
    entries = with_block.where(inside).select(
        "__block", F.explode(F.regexp_extract_all(body, F.lit(ENTRY), 0)).alias("__entry"))
    # One of the two kinds of key is empty.
    code = F.trim(F.concat(F.regexp_extract("__entry", ENTRY, 1), F.regexp_extract("__entry", ENTRY, 2)))
    label = F.regexp_replace(F.regexp_replace(F.regexp_extract("__entry", ENTRY, 3), " +$", ""), "''", "'")
    status = F.lit("valid")
    for prefix, name in reversed(STATUS_PREFIXES):
        status = F.when(label.startswith(prefix), F.lit(name)).otherwise(status)
    return entries.select(F.col("__block.fmt").alias("format"), code.alias("code"),
                          label.alias("label"), status.alias("status"))


# Label-text formats compared with the dictionaries:
# format -> (dictionary table, key column, name column).
LABEL_DICTIONARIES = {
    "i94cntyl": ("country_codes", "code", "name"),
    "i94prtl": ("port_codes", "code", "port"),
    "i94model": ("arrival_modes", "id", "name"),
    "i94addrl": ("state_codes", "code", "state"),
}


def label_drift(entries: DataFrame, dictionaries: dict[str, DataFrame]) -> DataFrame:
    """Codes only in the label text, only in a dictionary, or named differently.

    The label entries are extracted once; their valid rows are tagged with the
    dictionary their format corresponds to, the four dictionaries are stacked
    as (dictionary, code, name), and one full outer join on (dictionary, code)
    compares the two sides.
    """
    to_table = F.create_map(*[x for fmt, (table, _, _) in LABEL_DICTIONARIES.items()
                              for x in (F.lit(fmt), F.lit(table))])
    labelled = (entries.where((F.col("status") == "valid")
                              & F.col("format").isin(list(LABEL_DICTIONARIES)))
                .select(to_table[F.col("format")].alias("__ld"), F.col("code").alias("__lc"),
                        "label"))
    stacked = None
    for table, key, name in LABEL_DICTIONARIES.values():
        side = dictionaries[table].select(F.lit(table).alias("__dd"),
                                          F.col(key).cast("string").alias("__dc"),
                                          F.col(name).alias("name"))
        stacked = side if stacked is None else stacked.unionAll(side)
    joined = labelled.join(stacked, (labelled["__ld"] == stacked["__dd"])
                           & (labelled["__lc"] == stacked["__dc"]), "full_outer")
    kind = (F.when(F.col("__dc").isNull(), F.lit("only_label"))
            .when(F.col("__lc").isNull(), F.lit("only_dictionary"))
            .when(~F.col("label").eqNullSafe(F.col("name")), F.lit("renamed")))
    return (joined.select(F.coalesce("__ld", "__dd").alias("dictionary"),
                          F.coalesce("__lc", "__dc").alias("code"),
                          kind.alias("kind"), "label", "name")
            .where(F.col("kind").isNotNull()))


def run_label_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_entries(Inputs(spark, data_dir).code_labels)


def run_dictionary_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    tables = {t: inputs.table(t) for t, _, _ in LABEL_DICTIONARIES.values()}
    return label_drift(label_entries(inputs.code_labels), tables)
