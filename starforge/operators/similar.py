"""Pairs of texts that differ in a few characters, found through letter groups that they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One edit is allowed for so many characters of the longer text.
CHARACTERS_PER_EDIT = 4
_LONGEST_GROUP = 3


def _groups_to_meet(text: str) -> Column:
    """Cut a text into one group more than edits can spoil: at least one is then whole in any similar text.

    With a quarter of the longer text's length as limit, a text of n characters
    is at most n / 3 edits from a similar one, so its groups have 3 letters or fewer.
    """
    n = F.char_length(text)
    groups = F.floor(n / F.lit(CHARACTERS_PER_EDIT - 1)).cast("int") + 1

    def begin(i: Column) -> Column:
        return F.floor(i * n / groups).cast("int")

    return F.transform(F.sequence(F.lit(0), groups - 1), lambda i: F.struct(
        F.substring(F.col(text), begin(i) + 1, begin(i + 1) - begin(i)).alias("letters"), begin(i).alias("at")))


def _all_groups(text: str) -> Column:
    """Every group of up to 3 letters of a text, with its place; the empty text has one empty group."""
    n = F.char_length(text)
    every = F.flatten(F.transform(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), lambda at: F.transform(
        F.sequence(F.lit(1), F.lit(_LONGEST_GROUP)), lambda size: F.struct(
            F.substring(F.col(text), at + 1, size).alias("letters"), at.alias("at")))))
    return F.array_distinct(every)


def similar_texts(left: DataFrame, right: DataFrame, left_text: str, right_text: str) -> DataFrame:
    """Rows of both sides whose texts are at most a quarter of the longer one's length apart, with ``distance``.

    The distance is the fewest characters to insert, delete or replace. Column
    names of the two sides must differ; repeated pairs of rows come once. Null
    is similar to nothing. Only texts that share a letter group at about the
    same place are compared, and no similar pair is missed.
    """
    ours = left.where(F.col(left_text).isNotNull()).withColumn("__group", F.explode(_all_groups(left_text)))
    theirs = right.where(F.col(right_text).isNotNull()).withColumn("__other", F.explode(_groups_to_meet(right_text)))
    most = F.floor(F.greatest(F.char_length(left_text), F.char_length(right_text)) / F.lit(CHARACTERS_PER_EDIT)).cast("int")
    near = ((F.col("__group.letters") == F.col("__other.letters")) & (F.abs(F.col("__group.at") - F.col("__other.at")) <= most)
            & (F.abs(F.char_length(left_text) - F.char_length(right_text)) <= most))
    return (ours.join(theirs, near).withColumn("distance", F.levenshtein(F.col(left_text), F.col(right_text)))
            .where(F.col("distance") <= most).drop("__group", "__other").distinct())
