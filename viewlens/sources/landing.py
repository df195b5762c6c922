"""The landing zone: captured snapshots written as gzip Parquet in local-date folders,
and compaction of many small landed files into few large ones per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.functions.time import LOCAL_ZONE, utc_date
from viewlens.session import configure
from viewlens.sources.schemas import CAPTURED, PARTITION_COLUMN, SNAPSHOTS

# A stream skips files this much older than the newest it has read. Restored or copied files
# can carry any modification time, so the limit is set beyond all of them.
MAX_FILE_AGE = "36500d"
# Files written per day when compacting; each gets a share of the day's rows.
FILES_PER_DAY = 4
# Upper bound of rows per compacted file, so a very large day still splits.
MAX_ROWS_PER_FILE = 5_000_000


def landing_parts(ts: str = "timestamp", zone: str = LOCAL_ZONE) -> list:
    """Unpadded local year, month and day of the poll: the landing folder names."""
    local = F.from_utc_timestamp(F.col(ts), zone)
    return [F.year(local).alias("year"), F.month(local).alias("month"), F.dayofmonth(local).alias("day")]


def landing_stamp(ts: str = "timestamp", zone: str = LOCAL_ZONE) -> Column:
    """The poll's local time as a file stamp, such as ``2024-01-09_13-05-00``."""
    return F.date_format(F.from_utc_timestamp(F.col(ts), zone), "yyyy-MM-dd_HH-mm-ss")


def read_snapshots(spark: SparkSession, root: str, streaming: bool = False, max_files: int | None = None) -> DataFrame:
    """Snapshot files below ``root`` at any folder depth, with the declared schema.

    Nested ``Y/M/D`` or ``year=/month=/day=`` folders are both found; the folder
    names never become columns. ``streaming=True`` reads each new file once, at
    most ``max_files`` files per micro-batch.
    """
    configure(spark)
    reader = (spark.readStream if streaming else spark.read).schema(SNAPSHOTS).option("recursiveFileLookup", "true")
    if streaming:
        reader = reader.option("maxFileAge", MAX_FILE_AGE)
    if streaming and max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(root)


def write_snapshots(captured: DataFrame, root: str, zone: str = LOCAL_ZONE, keep: tuple[str, ...] = ()) -> None:
    """Append captured rows as gzip Parquet under ``year=/month=/day=/poll=`` of the poll's local time.

    Appending only adds new files with fresh names: landed files are never
    rewritten, so an incremental reader never sees a row twice. The write is one
    job with Spark's commit protocol, so a failure (for example a malformed page)
    lands nothing. ``keep`` names further columns to store; snapshot readers ignore them.
    """
    rows = captured.select(*[f.name for f in CAPTURED.fields], *keep, *landing_parts("timestamp", zone), landing_stamp("timestamp", zone).alias("poll"))
    (
        rows.write.mode("append")
        .option("compression", "gzip")
        .partitionBy("year", "month", "day", "poll")
        .parquet(root)
    )


def compact(landed: DataFrame, out: str, files_per_day: int = FILES_PER_DAY) -> None:
    """Rewrite landed rows into a few large files per UTC date of the poll, unchanged.

    Rows are spread over ``files_per_day`` tasks per date by a hash of the row, so
    one very large day is written by several tasks instead of one. NULL poll
    instants form their own folder. The output goes to its own location; the
    landed files are left untouched so the incremental reader never re-ingests.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in landed.columns]), F.lit(files_per_day))
    (
        landed.withColumn(PARTITION_COLUMN, utc_date("timestamp"))
        .repartition(F.col(PARTITION_COLUMN), bucket)
        .write.mode("errorifexists")
        .option("compression", "zstd")
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .partitionBy(PARTITION_COLUMN)
        .parquet(out)
    )
