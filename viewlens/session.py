"""Session settings the library relies on, and the shared folder for stored tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# SQL settings every job needs: all times are UTC instants, and Parquet written by
# the library keeps microsecond timestamps so row-group filters can use them.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Writers of date folders keep the files of that many dates open side by side. Otherwise
    # every task sorts all its rows by date first, which spills more than it writes.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    # Each open file holds one row group in memory, and a row group is read by one task: smaller
    # ones than the usual 128 MB keep many open files affordable and large files shared out.
    "parquet.block.size": str(16 << 20),
    # Rule counts are summed over the progress reports of every micro-batch of a refresh.
    "spark.sql.streaming.numRecentProgressUpdates": "1000000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the library's semantics depend on."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stored tables, stream checkpoints and lineage checkpoints go below it. On a
    cluster the setting must point at storage every executor can reach, so it is
    read from the session and a missing setting is an error. Only a local-mode
    session (one machine, as in tests) gets a fresh folder of its own when unset.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(or call SparkContext.setCheckpointDir) before running stored-table jobs"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="viewlens-"))
        path = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/viewlens/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where one aggregated result feeds several branches of a plan (for example
    totals that are both returned and ranked): without it each branch would rescan
    and re-aggregate the raw rows. The checkpoint lives in the shared checkpoint
    folder, so it survives the loss of an executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
