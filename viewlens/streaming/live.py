"""Continuously maintained tables fed by the landing stream.

* ``history_silver``: every valid landed row, any age (no recency admission), as a
  checkpointed file-sink table partitioned by poll date.
* ``site_totals``: per-poll site totals, revised per touched date like gold.
* ``channel_sketches``: per day and game, a mergeable sketch of distinct channels.
* ``game_peaks``: all-time peak single-stream audience per game, a streaming
  aggregation whose state is one row per game.
* ``dedup``: each (poll, stream) emitted once, when it first lands.
* hourly event-time windows of hours watched per game, closed by a watermark.
* ``stream_state``: one current row per broadcast, upserted per micro-batch.
* ``name_history``: the display-name dimension, re-derived for touched channels.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.functions.measures import sum_hours
from viewlens.operators import broadcasts, layers, sketches
from viewlens.operators.quality import COPY_TIE_BREAKS, observation_hash, repeated_observations
from viewlens.sources import schemas
from viewlens.streaming.lake import (
    Lake,
    bucket_of,
    read_buckets,
    read_layer,
    stored_batches,
    stream_layer,
    write_batch,
    write_buckets,
    write_version,
)
from viewlens.streaming.pipeline import MAX_FILES_PER_BATCH, drain, landing_stream, maintain_by_date

# How late an event may arrive and still count in its hourly window.
WINDOW_LATENESS = "3 days 6 hours"


def ingest_history(spark: SparkSession, landing: str, lake: Lake) -> list:
    """Append every newly landed valid row (no recency admission) to ``history_silver``."""
    rows = layers.with_snapshot_date(layers.to_silver(landing_stream(spark, landing)))
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", lake.checkpoint("history_silver"))
        .partitionBy(schemas.PARTITION_COLUMN)
        .trigger(availableNow=True)
        .start(lake.table("history_silver"))
    )
    return drain(query)


def site_totals(silver: DataFrame) -> DataFrame:
    """Per poll: viewer sum, rows and distinct games ('' is a game)."""
    return silver.groupBy("timestamp").agg(
        F.sum("viewer_count").alias("total_viewers"),
        F.count(F.lit(1)).alias("streams"),
        F.count_distinct("game_id").alias("games"),
    )


def update_site_totals(spark: SparkSession, lake: Lake) -> list:
    """Revise per-poll site totals for every date with new history rows."""
    return maintain_by_date(spark, lake, "history_silver", {"site_totals": site_totals})


def read_site_totals(spark: SparkSession, lake: Lake) -> DataFrame:
    """The current per-poll site totals."""
    return read_layer(spark, lake, "site_totals").drop(schemas.PARTITION_COLUMN)


def day_sketches(silver: DataFrame) -> DataFrame:
    """Per poll date and game: rows and the HLL sketch of distinct channels."""
    return sketches.daily_streamer_sketches(silver).withColumnRenamed("day", schemas.PARTITION_COLUMN)


def update_channel_sketches(spark: SparkSession, lake: Lake) -> list:
    """Revise the per-day channel sketches for every date with new history rows."""
    return maintain_by_date(spark, lake, "history_silver", {"channel_sketches": day_sketches})


def approx_channels(spark: SparkSession, lake: Lake, since) -> DataFrame:
    """Distinct-channel estimates per game from the stored daily sketches since a date."""
    return sketches.distinct_from_sketches(read_layer(spark, lake, "channel_sketches", since=since))


def weekly_active_channels(spark: SparkSession, lake: Lake, days: int = 7) -> DataFrame:
    """Per day and game: rows and distinct channels of the ``days`` days up to it, from the stored daily sketches alone."""
    stored = read_layer(spark, lake, "channel_sketches").withColumnRenamed(schemas.PARTITION_COLUMN, "day")
    return sketches.trailing_channels(stored, days)


def peak_key() -> F.Column:
    """Orders a game's candidate peaks: largest audience, earliest, smallest stream and channel."""
    return F.struct(
        (-F.col("viewer_count")).alias("neg_viewers"),
        F.col("timestamp"),
        F.col("stream_id").isNull().alias("no_stream"),
        F.col("stream_id"),
        F.col("user_id").isNull().alias("no_user"),
        F.col("user_id"),
    )


def update_game_peaks(spark: SparkSession, lake: Lake) -> list:
    """Maintain the all-time peak audience per game as a streaming aggregation.

    The state is one row per game (the smallest ``peak_key``), so it stays as small
    as the category list however long the history grows. Each micro-batch writes
    the complete table as a new version.
    """
    rows = stream_layer(spark, lake, "history_silver", MAX_FILES_PER_BATCH).where(F.col("viewer_count").isNotNull())
    peaks = rows.groupBy("game_id", "game_name").agg(F.min(peak_key()).alias("p"))

    def store(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "game_id",
            "game_name",
            (-F.col("p.neg_viewers")).alias("peak_viewers"),
            F.col("p.timestamp").alias("peak_at"),
            F.col("p.stream_id").alias("stream_id"),
            F.col("p.user_id").alias("user_id"),
        )
        write_version(out, lake.table("game_peaks"))

    query = (
        peaks.writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", lake.checkpoint("game_peaks"))
        .trigger(availableNow=True)
        .start()
    )
    return drain(query)


def copy_preference() -> F.Column:
    """Orders copies of one observation: earliest landing, then largest audience and smallest ids."""
    return F.struct(
        F.col("landed_at"),
        F.col("viewer_count").isNull(),
        -F.col("viewer_count"),
        *[x for c in COPY_TIE_BREAKS for x in (F.col(c).isNull(), F.col(c))],
    )


DEDUP_COLUMNS = [f.name for f in schemas.SILVER.fields] + ["landed_at"]


def update_dedup(spark: SparkSession, landing: str, lake: Lake) -> list:
    """Store each (poll, stream) when it first lands.

    Per micro-batch, copies within the batch collapse to the preferred one (the
    earliest landing, then the fixed tie-breaks). It is stored unless an earlier batch
    stored one at least as good, looked up only in the dates this batch touches. Files can
    be read in another order than they landed, so a later batch may bring a better copy;
    ``read_dedup`` then prefers that. A replayed batch writes nothing.
    """
    rows = layers.to_silver(landing_stream(spark, landing), keep=("landed_at",))
    path = lake.table("dedup")

    def store(batch: DataFrame, batch_id: int) -> None:
        done = stored_batches(spark, path)
        if batch_id in done:
            return
        seen = None
        if done:
            days = [r[0] for r in batch.select(F.to_date("timestamp")).distinct().collect()]
            seen = spark.read.parquet(*done.values()).where(F.to_date("timestamp").isin(days))
            if days:
                seen = seen.where(F.col("timestamp") >= F.lit(min(days)).cast("timestamp"))
        repeated = repeated_observations(batch, seen)
        is_repeated = observation_hash() == F.col("key")
        fresh = preferred_copies(batch.join(repeated, is_repeated, "left_semi"))
        if seen is not None:
            stored = seen.join(repeated, is_repeated, "left_semi")
            stored = stored.select(F.col("timestamp").alias("at"), F.col("stream_id").alias("id"), copy_preference().alias("stored"))
            same = (F.col("timestamp") == F.col("at")) & (F.col("stream_id") == F.col("id"))
            fresh = fresh.join(stored, same & (F.col("stored") <= copy_preference()), "left_anti")
        single = batch.join(repeated, is_repeated, "left_anti").select(*DEDUP_COLUMNS)
        write_batch(single.unionByName(fresh), path, batch_id)

    query = (
        rows.writeStream.foreachBatch(store)
        .option("checkpointLocation", lake.checkpoint("dedup"))
        .trigger(availableNow=True)
        .start()
    )
    return drain(query)


def preferred_copies(rows: DataFrame) -> DataFrame:
    """The preferred copy of each (poll, stream)."""
    return rows.groupBy("timestamp", "stream_id").agg(F.min_by(F.struct(*DEDUP_COLUMNS), copy_preference()).alias("r")).select("r.*")


def read_dedup(spark: SparkSession, lake: Lake) -> DataFrame:
    """One row per (poll, stream): the copy that landed first."""
    rows = spark.read.parquet(*stored_batches(spark, lake.table("dedup")).values())
    repeated = repeated_observations(rows)
    is_repeated = observation_hash() == F.col("key")
    return rows.join(repeated, is_repeated, "left_anti").unionByName(preferred_copies(rows.join(repeated, is_repeated, "left_semi")))


def hourly_game_windows(silver_stream: DataFrame, lateness: str = WINDOW_LATENESS) -> DataFrame:
    """Hours watched per game in hourly event-time windows, final once the watermark passes."""
    return (
        silver_stream.withWatermark("timestamp", lateness)
        .groupBy(F.window("timestamp", "1 hour").alias("w"), "game_id", "game_name")
        .agg(sum_hours("viewer_count").alias("hours_watched"), F.count(F.lit(1)).alias("observations"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "game_id",
            "game_name",
            "hours_watched",
            "observations",
        )
    )


def update_hourly_windows(spark: SparkSession, lake: Lake, lateness: str = WINDOW_LATENESS) -> list:
    """Append each closed hourly window of hours watched per game."""
    windows = hourly_game_windows(stream_layer(spark, lake, "history_silver", MAX_FILES_PER_BATCH), lateness)
    query = (
        windows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", lake.checkpoint("hourly_windows"))
        .trigger(availableNow=True)
        .start(lake.table("hourly_windows"))
    )
    return drain(query)


def touched_buckets(rows: DataFrame, key: str) -> set[int]:
    """The buckets of a keyed table in which the keys of ``rows`` lie."""
    return {r[0] for r in rows.select(bucket_of(key)).distinct().collect()}


def update_stream_state(spark: SparkSession, lake: Lake, source: str = "silver") -> list:
    """Upsert one current row per broadcast from each micro-batch of new silver rows.

    The batch is reduced per stream_id and merged with the stored state of the buckets
    it touches, which alone are stored anew. Merging is associative and keeps the
    newest poll's values, so a late, older row never overwrites a newer one. A replayed
    batch that was stored writes nothing.
    """
    path = lake.table("stream_state")

    def store(batch: DataFrame, batch_id: int) -> None:
        if batch_id in stored_batches(spark, path):
            return
        stored = read_buckets(spark, path, schemas.STREAM_STATE, touched_buckets(batch, "stream_id"))
        write_buckets(broadcasts.merge_stream_state(stored, broadcasts.stream_state(batch)), path, "stream_id", batch_id)

    query = (
        stream_layer(spark, lake, source, MAX_FILES_PER_BATCH)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", lake.checkpoint("stream_state"))
        .trigger(availableNow=True)
        .start()
    )
    return drain(query)


def read_stream_state(spark: SparkSession, lake: Lake) -> DataFrame:
    """The newest stored state of every broadcast."""
    return read_buckets(spark, lake.table("stream_state"), schemas.STREAM_STATE)


def update_name_history(spark: SparkSession, lake: Lake, source: str = "history_silver") -> list:
    """Maintain the display-name dimension (one row per run of a name) from new rows.

    Per micro-batch, each touched channel's runs are re-derived from its earliest
    new row on (a late row can split a run), reading only the stored rows from that
    instant on: the history read is bounded by date partitions to the oldest new
    row of the batch. Only the buckets of these channels are read and stored anew, and
    a replayed batch that was stored writes nothing.
    """
    path = lake.table("name_history")

    def store(batch: DataFrame, batch_id: int) -> None:
        if batch_id in stored_batches(spark, path):
            return
        since = batch.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("timestamp").alias("t"))
        oldest = since.agg(F.min("t")).first()[0]
        if oldest is None:
            return
        rows = read_layer(spark, lake, source, since=oldest).join(since.select("user_id"), "user_id", "left_semi")
        stored = read_buckets(spark, path, schemas.NAME_HISTORY, touched_buckets(since, "user_id"))
        write_buckets(broadcasts.merge_name_history(stored, rows, since), path, "user_id", batch_id)

    query = (
        stream_layer(spark, lake, source, MAX_FILES_PER_BATCH)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", lake.checkpoint("name_history"))
        .trigger(availableNow=True)
        .start()
    )
    return drain(query)


def read_name_history(spark: SparkSession, lake: Lake) -> DataFrame:
    """The newest stored version of the display-name dimension."""
    return read_buckets(spark, lake.table("name_history"), schemas.NAME_HISTORY)
