"""What tables reveal about their own structure: keys, and columns that hold other columns' values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType

from starforge.session import checkpointed

_BITS = 63  # columns that one long can tell apart
_PAIRS = 1000  # pairs of rows compared in each round for each set of columns that is no key


def included_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Pairs of columns where every value of the first also occurs in the second.

    Text, integer and date columns of all tables are compared as text; NULL is no
    value, and a column without values is included in nothing. Returns
    table_name, column_name, in_table, in_column and distinct_values, the number
    of different values of the first.

    An index from each value to the columns that hold it, as bits, is built in
    one pass. Few different sets of columns come out of it, and pairs are
    counted on those: a column is included where all its values' sets say so.
    """
    columns = [(t, f.name) for t, df in tables.items() for f in df.schema if isinstance(f.dataType, (StringType, IntegralType, DateType))]
    number = {c: i for i, c in enumerate(columns)}
    words = [f"bits{i}" for i in range(-(-len(columns) // _BITS))]

    def held(table: str, name: str) -> Column:
        at = number[table, name]
        bits = [F.lit(1 << at % _BITS if at // _BITS == i else 0).cast("long").alias(w) for i, w in enumerate(words)]
        return F.struct(F.col(name).cast("string").alias("value"), *bits)

    values = reduce(DataFrame.unionAll, [
        df.select(F.inline(F.array(*[held(t, f) for f in df.columns if (t, f) in number])))
        for t, df in tables.items() if any(c[0] == t for c in columns)])
    index = values.where(F.col("value").isNotNull()).groupBy("value").agg(*[F.bit_or(w).alias(w) for w in words])
    sets = index.groupBy(*words).agg(F.count(F.lit(1)).alias("n"))
    members = F.array_compact(F.array(*[
        F.when(F.col(words[i // _BITS]).bitwiseAND(F.lit(1 << i % _BITS)) != 0, F.lit(i)) for i in range(len(columns))]))
    pairs = (sets.select("n", members.alias("members")).select("n", "members", F.explode("members").alias("a"))
             .select("n", "a", F.explode("members").alias("b")).groupBy("a", "b").agg(F.sum("n").alias("shared")))
    # A column shares all its values with itself; the pair is kept until that number has been compared.
    per_column = pairs.groupBy("a").agg(F.max(F.when(F.col("a") == F.col("b"), F.col("shared"))).alias("distinct_values"),
                                        F.collect_list(F.struct("b", "shared")).alias("others"))
    found = (per_column.select("a", "distinct_values", F.inline("others"))
             .where((F.col("shared") == F.col("distinct_values")) & (F.col("a") != F.col("b"))))
    table_of, name_of = (F.array(*[F.lit(c[i]) for c in columns]) for i in (0, 1))
    return found.select(table_of[F.col("a")].alias("table_name"), name_of[F.col("a")].alias("column_name"),
                        table_of[F.col("b")].alias("in_table"), name_of[F.col("b")].alias("in_column"), "distinct_values")


def _smallest_outside(agreeing: Iterable[int], n: int) -> list[int]:
    """The smallest sets of ``n`` columns (as bits) that lie in none of the given sets; at least one column each."""
    every = (1 << n) - 1
    found = [1 << i for i in range(n)]
    for agree in agreeing:
        differ = every & ~agree
        kept = [x for x in found if x & differ]
        wider = {x | 1 << i for x in found if not x & differ for i in range(n) if differ >> i & 1}
        found = kept + [x for x in wider if not any(k & x == k for k in kept)
                        and not any(w != x and w & x == w for w in wider)]
    return found


def minimal_keys(table: DataFrame) -> list[list[str]]:
    """All smallest sets of columns in which no two different rows agree, as sorted names.

    Rows that repeat whole count as one; NULL equals NULL and NaN equals NaN.

    Two different rows that agree in some columns rule out every set of only
    those. So sets are tried level by level, in rounds: the smallest that
    nothing found so far rules out are grouped by, all in one job. A set whose
    groups hold no two rows is a key and nothing wider is tried; the others give
    new pairs of rows. Rows are numbered, so only a set's own columns and these
    numbers are shuffled for it. Whole rows meet for a few pairs of each set: one
    is enough to rule it out, more of them save rounds. Only the sets of columns
    in which such pairs agree reach the driver.
    """
    names = table.columns
    columns = [f"c{i}" for i in range(len(names))]
    different = table.select(*[F.col(f"`{c}`").alias(x) for c, x in zip(names, columns)]).distinct()
    rows = checkpointed(different.withColumn("row", F.monotonically_increasing_id()))
    agrees = [F.when(F.col(f"low.{c}").eqNullSafe(F.col(f"high.{c}")), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
              for i, c in enumerate(columns)]
    agreeing: set[int] = set()
    keys: set[int] = set()
    while True:
        tried = [x for x in _smallest_outside(agreeing, len(names)) if x not in keys]
        if not tried:
            break
        pairs = reduce(DataFrame.unionAll, [
            rows.groupBy(*[c for i, c in enumerate(columns) if x >> i & 1])
            .agg(F.min("row").alias("first"), F.max("row").alias("last")).where(F.col("first") < F.col("last"))
            .select(F.lit(x).cast("long").alias("tried"), "first", "last").limit(_PAIRS)
            for x in tried]).collect()
        keys |= set(tried) - {p.tried for p in pairs}
        if pairs:
            ends = table.sparkSession.createDataFrame(
                [(n, row) for n, p in enumerate({(p.first, p.last) for p in pairs}) for row in p], "pair int, row long")
            witnesses = (rows.join(F.broadcast(ends), "row").groupBy("pair")
                         .agg(F.min(F.struct(*columns)).alias("low"), F.max(F.struct(*columns)).alias("high"))
                         .select(reduce(Column.__add__, agrees).alias("agree")).distinct().collect())
            agreeing |= {w.agree for w in witnesses}
    return sorted(sorted(names[i] for i in range(len(names)) if key >> i & 1) for key in keys)
