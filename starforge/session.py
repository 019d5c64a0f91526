"""Session-level helpers: where shared files go, and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a join side may have before we stop hinting a broadcast.
# A dictionary or dimension row is well under 1 kB, so this keeps a broadcast
# below roughly 200 MB on the executors.
BROADCAST_MAX_ROWS = 200_000

# Rows of a few numbers that one task groups: some 100 MB in its hash table.
ROWS_PER_TASK = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, taken from ``spark.checkpoint.dir``
    (or from a checkpoint folder already set on the context).

    On a cluster the setting must name shared storage. Only in local mode, and
    only when neither is set, a fresh temporary folder is registered as the
    context's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/starforge/{label}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, materialize: bool = False
) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it has at most ``max_rows`` rows.

    The proof is a row count. With ``materialize`` the frame is first stored
    in the shared folder, so that the proof and the join read the same
    computed rows: worth it for a side derived from inputs that grow with the
    data, not for one built from small tables or already-stored rows. Beyond
    the bound the frame is returned unhinted, so Spark plans a shuffle join
    (with adaptive skew handling) instead.
    """
    if materialize:
        df = checkpointed(df)
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def bounded_broadcasts(
    frames: dict[str, DataFrame], max_rows: int = BROADCAST_MAX_ROWS, materialize: bool = False,
) -> dict[str, DataFrame]:
    """``bounded_broadcast`` for several independent frames, proven by one job.

    The row counts of all frames are unioned into a single small result, so
    the proofs cost one job rather than one per frame.
    """
    if not frames:
        return {}
    staged = {k: (checkpointed(df) if materialize else df) for k, df in frames.items()}
    counts = None
    for key, df in staged.items():
        c = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(key).alias("k"), "n")
        counts = c if counts is None else counts.unionAll(c)
    sizes = {r["k"]: r["n"] for r in counts.collect()}
    return {k: (F.broadcast(df) if sizes[k] <= max_rows else df) for k, df in staged.items()}


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage: store the rows as Parquet in a new folder under the shared
    folder and continue from the stored copy.

    The rows are computed once (an eager ``Dataset.checkpoint`` computes them
    twice unless persisted), survive the loss of any executor, and later
    counts or scans read compact columnar files.
    """
    spark = df.sparkSession
    path = run_folder(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Distribute rows by ``keys`` over as many tasks as their number needs.

    Spark sizes shuffled partitions by compressed bytes, to which ids in a row
    shrink to almost nothing, so a task could get many millions of them. The
    rows are counted first: store them before if they are costly to compute.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))
    return df.repartition(tasks, *keys)
