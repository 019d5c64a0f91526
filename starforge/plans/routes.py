"""Orders of ports of entry that many returning travellers use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.dedupe import split_repeated
from starforge.plans.records import fact_with_returns
from starforge.session import bounded_broadcast, checkpointed, spread

# A sequence counts as frequent if one traveller in so many uses it, and at least two do.
TRAVELLERS_PER_SEQUENCE = 1000

# Arrivals whose onward journeys one task looks for: each may continue many sequences.
VISITS_PER_TASK = 50_000


def frequent_port_sequences(fact: DataFrame, per_sequence: int = TRAVELLERS_PER_SEQUENCE) -> DataFrame:
    """Sequences of two or more ports that at least one in ``per_sequence`` travellers uses, with their number.

    A traveller is an admission number with two different form ids or more, and
    uses a sequence if they arrive at its ports in its order, whatever lies
    between. No port follows itself directly in a sequence. Arrivals of a day go
    by form id. Repeated forms change nothing.

    Sequences grow port by port. Of each traveller and frequent sequence only
    the earliest arrival that completes it is kept; the next port is looked for
    behind it. It is found among the arrivals of the same month, or else among
    the first arrivals at each port in later months: so even a daily commuter's
    arrivals are spread over months and never gathered. The number of tasks
    grows with the arrivals, so each one's share stays small.
    """
    at = F.struct("arrival_date", "id", F.col("us_airport_code").alias("port"))
    forms = checkpointed(fact.where(F.col("admission_number").isNotNull() & F.col("arrival_date").isNotNull() & F.col("us_airport_code").isNotNull())
                         .select(F.col("admission_number").alias("traveller"), F.trunc("arrival_date", "month").alias("month"), at.alias("at")))
    forms = checkpointed(split_repeated(forms, ["traveller"])[1])
    travellers = checkpointed(forms.groupBy("traveller").agg((F.min("at.id") < F.max("at.id")).alias("returns")).where("returns").select("traveller"))
    needed = max(2, -(-travellers.count() // per_sequence))
    visits = checkpointed(spread(forms, forms.columns).distinct().join(travellers, "traveller", "left_semi"))
    tasks = max(fact.sparkSession.sparkContext.defaultParallelism, -(-visits.count() // VISITS_PER_TASK))
    firsts = checkpointed(visits.groupBy("traveller", "month", "at.port").agg(F.min("at").alias("at")))

    def frequent(reached: DataFrame) -> tuple[DataFrame, DataFrame]:
        """What many travellers have reached, and how many of them."""
        reached = checkpointed(reached)
        counts = checkpointed(reached.groupBy("ports").agg(F.count(F.lit(1)).alias("travellers")).where(F.col("travellers") >= needed))
        kept = reached.join(bounded_broadcast(counts.select("ports")), "ports", "left_semi")
        return kept.select("traveller", "ports", F.col("at").alias("last"), F.trunc("at.arrival_date", "month").alias("last_month")), counts

    reached, _ = frequent(firsts.groupBy("traveller", F.array("port").alias("ports")).agg(F.min("at").alias("at")))
    visits, firsts = visits.repartition(tasks, "traveller", "month"), firsts.drop("port").repartition(tasks, "traveller")
    found = []
    while True:
        same = reached.repartition(tasks, "traveller", "last_month").join(visits, (reached["traveller"] == visits["traveller"]) & (F.col("last_month") == F.col("month")) & (F.col("at") > F.col("last")))
        later = reached.repartition(tasks, "traveller").join(firsts, (reached["traveller"] == firsts["traveller"]) & (F.col("month") > F.col("last_month")))
        onward = (same.select(reached["traveller"], "ports", "last", "at").unionAll(later.select(reached["traveller"], "ports", "last", "at"))
                  .where(F.col("at.port") != F.col("last.port")))
        reached, counts = frequent(onward.groupBy("traveller", F.array_append("ports", F.col("at.port")).alias("ports")).agg(F.min("at").alias("at")))
        found.append(counts)
        if counts.isEmpty():
            break
    result = found[0]
    for counts in found[1:]:
        result = result.unionAll(counts)
    return result


def run_frequent_port_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes over all arrival forms and the further forms of travellers who came back."""
    return frequent_port_sequences(fact_with_returns(spark, data_dir))
