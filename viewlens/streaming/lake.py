"""Layout of the stored tables under one root folder, and their readers and writers.

Bronze, silver and gold are Parquet tables partitioned by ``snapshot_date`` (the
UTC date of the poll), so trailing-window reads prune whole days. Each streaming
table owns a checkpoint folder next to it; a table and its checkpoint belong
together and are started afresh as a pair.

Nothing stored is ever deleted or overwritten in place. Tables that are revised
(gold, per-poll totals, channel sketches, the views) are append-only: a revision
writes the dates (or the view) it replaces to a ``version`` folder of its own, and
readers take the newest of each. A folder counts only once its write has completed,
which Spark marks with a ``_SUCCESS`` file, so what a crash left half-written is
never read. A rebuild is a lake of its own below the root, and expiry a date before
which readers see nothing.
"""

from __future__ import annotations

import re
import time
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewlens.session import configure
from viewlens.sources import schemas

# Stored views recomputed at each refresh: name -> (family, timescale).
VIEWS = {
    "top_games_hour": ("top_games", "hour"),
    "top_games_day": ("top_games", "day"),
    "top_games_week": ("top_games", "week"),
    "top_streamers_hour": ("top_streamers", "hour"),
    "top_streamers_day": ("top_streamers", "day"),
    "top_streamers_week": ("top_streamers", "week"),
    "latest_stream_metrics": ("latest_stream_metrics", None),
    "latest_stream_metrics_hour": ("latest_stream_metrics", "hour"),
    "latest_stream_metrics_day": ("latest_stream_metrics", "day"),
    "latest_stream_metrics_week": ("latest_stream_metrics", "week"),
    "unique_streamers": ("unique_streamers", None),
}

LAYER_SCHEMAS = {
    "bronze": schemas.with_partition(schemas.BRONZE),
    "silver": schemas.with_partition(schemas.SILVER),
    "gold": schemas.with_partition(schemas.GOLD),
    "game_days": schemas.with_partition(schemas.GAME_DAYS),
    "streamer_days": schemas.with_partition(schemas.STREAMER_DAYS),
    "history_silver": schemas.with_partition(schemas.SILVER),
    "site_totals": schemas.with_partition(schemas.SITE_TOTALS),
    "channel_sketches": schemas.with_partition(schemas.CHANNEL_SKETCHES),
}


@dataclass(frozen=True)
class Lake:
    """The stored tables of one deployment, below ``root``."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def view(self, name: str) -> str:
        return f"{self.root}/views/{name}"


VERSION_COLUMN = "version"
BATCH_COLUMN = "batch"
BUCKET_COLUMN = "bucket"
# Keyed tables are stored in this many buckets, by a hash of the key. A table keeps the number
# it was begun with.
KEY_BUCKETS = 256
# Layers whose old dates can expire.
EXPIRING_LAYERS = ("silver", "gold", "game_days", "streamer_days")
# Layers revised by writing new versions of their date partitions.
VERSIONED_LAYERS = ("gold", "game_days", "streamer_days", "site_totals", "channel_sketches")


def new_version() -> int:
    """A write version: later writes get larger numbers."""
    return time.time_ns()


def partition_values(files: list[str], column: str) -> list[str]:
    pattern = re.compile(rf"/{column}=([^/]+)(?:/|$)")
    return [m.group(1) for m in (pattern.search(f) for f in files) if m]


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a glob pattern (through the cluster's file system client)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def newest_folders(spark: SparkSession, path: str, column: str | None = None) -> dict[str | None, str]:
    """The newest completely written ``version`` folder below ``path``, or, with ``column``,
    below each of its ``column=`` folders, by that column's value."""
    below = f"{path}/{column}=*" if column else path
    newest: dict[str | None, tuple[int, str]] = {}
    for marker in matching_paths(spark, f"{below}/{VERSION_COLUMN}=*/_SUCCESS"):
        folder = marker.rpartition("/")[0]
        key = partition_values([folder], column)[0] if column else None
        version = int(folder.rpartition("=")[2])
        newest[key] = max(newest.get(key, (version, folder)), (version, folder))
    return {key: folder for key, (_, folder) in newest.items()}


def latest_dates(spark: SparkSession, path: str) -> dict[date, str]:
    """Folder of the newest completely written version of each date of a revised layer."""
    complete = {marker.rpartition("/")[0] for marker in matching_paths(spark, f"{path}/{VERSION_COLUMN}=*/_SUCCESS")}
    latest: dict[date, tuple[int, str]] = {}
    for folder in matching_paths(spark, f"{path}/{VERSION_COLUMN}=*/{schemas.PARTITION_COLUMN}=*-*"):
        version, _, day = folder.rpartition(f"/{schemas.PARTITION_COLUMN}=")
        if version in complete:
            found = (int(version.rpartition("=")[2]), folder)
            latest[date.fromisoformat(day)] = max(latest.get(date.fromisoformat(day), found), found)
    return {day: folder for day, (_, folder) in latest.items()}


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store what a micro-batch adds to a table, in a folder of its own."""
    df.write.parquet(f"{path}/{BATCH_COLUMN}={batch_id}/{VERSION_COLUMN}={new_version()}")


def stored_batches(spark: SparkSession, path: str) -> dict[int, str]:
    """Folder of each micro-batch that was written completely."""
    return {int(batch): folder for batch, folder in newest_folders(spark, path, BATCH_COLUMN).items()}


def write_buckets(df: DataFrame, path: str, key: str, batch_id: int) -> None:
    """Store the rows of some buckets of a table anew, as a micro-batch leaves them."""
    bucketed = df.withColumn(BUCKET_COLUMN, bucket_of(key)).repartition(BUCKET_COLUMN)
    bucketed.write.partitionBy(BUCKET_COLUMN).parquet(f"{path}/{BATCH_COLUMN}={batch_id}/{VERSION_COLUMN}={new_version()}")


def bucket_of(key: str) -> Column:
    """The bucket of a keyed table in which a key's rows lie."""
    return F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS)).cast("int")


def newest_buckets(spark: SparkSession, path: str) -> dict[int, str]:
    """Folder of the newest completely written version of each bucket of a keyed table."""
    newest: dict[int, tuple[int, str]] = {}
    complete = {folder: batch for batch, folder in stored_batches(spark, path).items()}
    for folder in matching_paths(spark, f"{path}/{BATCH_COLUMN}=*/{VERSION_COLUMN}=*/{BUCKET_COLUMN}=*"):
        written, _, bucket = folder.rpartition(f"/{BUCKET_COLUMN}=")
        if written in complete:
            newest[int(bucket)] = max(newest.get(int(bucket), (-1, "")), (complete[written], folder))
    return {bucket: folder for bucket, (_, folder) in newest.items()}


def read_buckets(spark: SparkSession, path: str, schema: StructType, buckets: Iterable[int] | None = None) -> DataFrame:
    """The current rows of a keyed table, of all its buckets or of some."""
    newest = newest_buckets(spark, path)
    folders = [folder for bucket, folder in sorted(newest.items()) if buckets is None or bucket in buckets]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def newest_date(df: DataFrame) -> date | None:
    """The newest date partition of a stored table, from its file listing (no job)."""
    dates = [date.fromisoformat(d) for d in partition_values(df.inputFiles(), schemas.PARTITION_COLUMN)]
    return max(dates) if dates else None


def make_folder(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def expire_before(spark: SparkSession, lake: Lake, day: date) -> None:
    """Hide the dates before ``day`` of silver and gold from every reader, for good.

    The streams that fill the tables are not touched, so refreshes carry on, and rows of an
    expired date that arrive later stay hidden too. The expired date folders can be removed
    at leisure.
    """
    make_folder(spark, f"{lake.root}/expired/before={day.isoformat()}")


def first_kept_date(spark: SparkSession, lake: Lake) -> date | None:
    """The date before which silver and gold have expired, if any has."""
    days = partition_values(matching_paths(spark, f"{lake.root}/expired/before=*"), "before")
    return max(map(date.fromisoformat, days), default=None)


def mark_complete(spark: SparkSession, lake: Lake) -> None:
    """Let ``open_lake`` find a rebuilt lake."""
    make_folder(spark, f"{lake.root}/complete")


def open_lake(spark: SparkSession, root: str) -> Lake:
    """The stored tables below ``root``: those of the latest completed rebuild, if there is one."""
    rebuilt = matching_paths(spark, f"{root}/rebuilt/*/complete")
    return Lake(max(rebuilt).rpartition("/")[0]) if rebuilt else Lake(root)


def read_layer(
    spark: SparkSession,
    lake: Lake,
    name: str,
    since: datetime | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a stored layer; ``since`` also bounds the date partitions so the scan prunes days.

    For revised layers, the newest version of each date is read as an explicit list of
    folders, so older versions are never listed into the scan and no per-date predicate
    grows with the history. Expired dates are left out.
    """
    configure(spark)
    schema = schema or LAYER_SCHEMAS[name]
    path = lake.table(name)
    bounds = [since.date() if since else None, first_kept_date(spark, lake) if name in EXPIRING_LAYERS else None]
    first = max((day for day in bounds if day), default=None)
    if name in VERSIONED_LAYERS:
        folders = [folder for day, folder in sorted(latest_dates(spark, path).items()) if not first or day >= first]
        if not folders:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", path).parquet(*folders).drop(VERSION_COLUMN)
    df = spark.read.schema(schema).parquet(path)
    return df.where(F.col(schemas.PARTITION_COLUMN) >= F.lit(first)) if first else df


def stream_layer(spark: SparkSession, lake: Lake, name: str, max_files: int | None = None) -> DataFrame:
    """Read the new rows of a stored streaming layer (through its commit log)."""
    configure(spark)
    reader = spark.readStream.schema(LAYER_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(lake.table(name))


def write_dates(df: DataFrame, path: str) -> None:
    """Supersede the date partitions present in ``df`` with a new version (append-only)."""
    df.write.partitionBy(schemas.PARTITION_COLUMN).parquet(f"{path}/{VERSION_COLUMN}={new_version()}")


def write_view(df: DataFrame, lake: Lake, name: str) -> None:
    """Store a new version of a view; readers see it once the write commits.

    Each version is its own folder, so even an empty view is stored with its schema.
    """
    write_version(df, lake.view(name))


def write_version(df: DataFrame, path: str) -> None:
    """Write ``df`` whole as a new ``version=`` folder below ``path``."""
    df.write.mode("errorifexists").parquet(f"{path}/{VERSION_COLUMN}={new_version()}")


def read_view(spark: SparkSession, lake: Lake, family: str, scale: str | None = None) -> DataFrame:
    """Pick the stored view for a family and timescale; unknown combinations raise ValueError."""
    key = None
    for name, (fam, sc) in VIEWS.items():
        if fam == family and sc == (scale.lower() if scale else None):
            key = name
    if key is None:
        raise ValueError(f"no stored view for family={family!r} timescale={scale!r}")
    return read_view_named(spark, lake, key)


def read_view_named(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """The newest stored version of a view."""
    configure(spark)
    return read_newest(spark, lake.view(name))


def read_newest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table that is written whole each time."""
    return spark.read.parquet(newest_folders(spark, path)[None])
