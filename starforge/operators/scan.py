"""Running values over an ordered table without gathering it into one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import bounded_broadcast


def running_max(
    df: DataFrame, order: str, values: Mapping[str, Column], chunk_rows: int = 100_000,
    inclusive: bool = True, exclusive: Sequence[str] = (),
) -> DataFrame:
    """Add, per row, the maximum of each value over all rows up to it by ``order``.

    ``order`` must be a whole-number position. Rows are split into chunks of
    ``chunk_rows`` positions: a window inside each chunk gives the local running
    maximum, a window over the one-row-per-chunk summary gives each chunk's
    carry-in from the chunks before it, and the two are combined. No window
    holds more than one chunk, so the scan parallelises over chunks. With
    ``inclusive=False`` each row sees only the rows before it; ``exclusive``
    names single values that see only earlier rows while the others include
    the row itself. All values share one window, summary and carry.
    """
    chunk = F.floor(F.col(order) / F.lit(chunk_rows)).cast("bigint")
    staged = df.withColumn("__chunk", chunk).withColumns(
        {f"__v_{name}": expr for name, expr in values.items()})
    ordered = Window.partitionBy("__chunk").orderBy(order)
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    before_row = ordered.rowsBetween(Window.unboundedPreceding, -1)

    def frame_of(name: str):
        return before_row if (not inclusive or name in exclusive) else upto

    local = staged.withColumns({f"__l_{n}": F.max(f"__v_{n}").over(frame_of(n)) for n in values})
    summary = staged.groupBy("__chunk").agg(*[F.max(f"__v_{n}").alias(f"__s_{n}") for n in values])
    before = Window.orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(F.col("__chunk").alias("__c"),
                           *[F.max(f"__s_{n}").over(before).alias(f"__c_{n}") for n in values])
    carry = bounded_broadcast(carry)
    joined = local.join(carry, local["__chunk"] == carry["__c"], "left")
    out = joined.withColumns({
        name: F.when(F.col(f"__c_{name}").isNull(), F.col(f"__l_{name}"))
              .when(F.col(f"__l_{name}").isNull(), F.col(f"__c_{name}"))
              .otherwise(F.greatest(F.col(f"__l_{name}"), F.col(f"__c_{name}")))
        for name in values})
    return out.drop("__chunk", "__c", *[f"__{p}_{n}" for n in values for p in ("v", "l", "c")])
