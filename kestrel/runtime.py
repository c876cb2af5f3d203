"""Session-level helpers: the shared working folder and bounded broadcasts.

Jobs that must cut lineage or write intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared by every
executor, so a checkpoint or an intermediate table survives the loss of the
executor that wrote it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables (movies, links, per-file offsets) are broadcast only when
# they have at most this many rows and about this many bytes of data; beyond
# either bound the join falls back to a shuffle join, where adaptive
# execution splits skewed partitions.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000
DEFAULT_BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set up for ``DataFrame.checkpoint``.

    The setting is read from the session. Only a local-mode session without
    one gets a fresh temporary folder; a cluster session must name a shared
    folder, since a machine-local one would not outlive its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="kestrel-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/kestrel-runs/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared run folder and read it back.

    Cuts lineage, so work before this point is not repeated and survives the
    loss of executors, and nothing stays cached on them. Joins with a stored
    table shuffle both sides, which lets adaptive execution split a hot key.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fits_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS, max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES
) -> bool:
    """Whether ``df`` is within both bounds.

    One aggregation counts the rows and the bytes of their JSON text, a
    close stand-in for their size in memory.
    """
    size = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    rows, data_bytes = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return rows <= max_rows and data_bytes <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS, max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES
) -> DataFrame:
    """Mark ``df`` for broadcast only after measuring that it is small.

    Above either bound the frame is returned unmarked, so the planner uses a
    shuffle join instead of shipping an unbounded table to every executor.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data set folder holding one Parquet file or folder per table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
