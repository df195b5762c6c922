"""Trends over the whole valid history: daily peaks, hour-of-day profile, new channels,
daily game totals, rolling and smoothed game audiences.

Snapshot-level work is done on per-snapshot totals (one row per poll, or per poll
and game), never on raw rows, so windows over time see bounded partitions.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from viewlens.functions.measures import SAMPLE_MINUTES, hours_watched
from viewlens.functions.time import LOCAL_ZONE, TIMESCALES, to_instant, utc_date

# Weight of the newest value in the exponentially smoothed game audience.
SMOOTHING_ALPHA = 0.3


def snapshot_totals(silver: DataFrame) -> DataFrame:
    """One row per poll instant: viewer sum and row count."""
    return silver.groupBy("timestamp").agg(
        F.sum("viewer_count").alias("total_viewers"), F.count(F.lit(1)).alias("rows")
    )


def peak_concurrency(silver: DataFrame) -> DataFrame:
    """Per UTC day: the poll with the most viewers (earliest on ties), its viewers and streams."""
    per_snapshot = snapshot_totals(silver).withColumn("day", utc_date("timestamp"))
    # min_by over (NULL total last, -total, timestamp) = largest total, earliest instant.
    key = F.struct(F.col("total_viewers").isNull(), -F.col("total_viewers"), F.col("timestamp"))
    best = F.min_by(F.struct("timestamp", "total_viewers", "rows"), key)
    return per_snapshot.groupBy("day").agg(best.alias("peak"), F.count(F.lit(1)).alias("snapshots")).select(
        "day",
        F.col("peak.timestamp").alias("peak_at"),
        F.col("peak.total_viewers").alias("peak_viewers"),
        F.col("peak.rows").alias("streams"),
        "snapshots",
    )


def hourly_profile(silver: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Per local hour of day: polls, mean and largest site total."""
    per_snapshot = snapshot_totals(silver).withColumn(
        "local_hour", F.hour(F.from_utc_timestamp("timestamp", zone)).cast("int")
    )
    return per_snapshot.groupBy("local_hour").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg("total_viewers").alias("avg_viewers"),
        F.max("total_viewers").alias("max_viewers"),
    )


def new_streamers_daily(silver: DataFrame, key: str = "user_id") -> DataFrame:
    """Per UTC day: distinct active values of ``key`` (channels by default) and those seen
    for the first time in the history. NULL keys are ignored.

    Rows are reduced to distinct (key, day) pairs first, so both counts are plain
    counts over small grouped sets rather than distinct aggregates over raw rows.
    """
    channel_days = (
        silver.where(F.col(key).isNotNull())
        .select(key, utc_date("timestamp").alias("day"))
        .distinct()
    )
    first_day = channel_days.groupBy(key).agg(F.min("day").alias("day"))
    active = channel_days.groupBy("day").agg(F.count(F.lit(1)).alias("active"))
    new = first_day.groupBy("day").agg(F.count(F.lit(1)).alias("new"))
    return active.join(new, "day", "left").select("day", "active", F.coalesce("new", F.lit(0)).alias("new"))


def game_hours_daily(gold: DataFrame) -> DataFrame:
    """Per UTC day and game: hours watched, peaks of snapshot totals, snapshots."""
    return gold.groupBy(utc_date("timestamp").alias("day"), "game_id", "game_name").agg(
        hours_watched(F.sum("total_viewer_count")).alias("hours_watched"),
        F.max("total_viewer_count").alias("max_viewer_count"),
        F.max("total_streamers").alias("max_streamers_count"),
        F.count_distinct("timestamp").alias("snapshots"),
    )


def game_growth(silver: DataFrame, as_of: datetime | str | None) -> DataFrame:
    """Per game: hours watched in the week before ``as_of`` and in the week ahead of that, and why they differ.

    Hours are samples times the mean audience of a sample. ``by_streams`` is the part of the
    change that comes from the number of samples, at the average of both means;
    ``by_audience`` the part that comes from the means, at the average number of samples. They
    add up to the change. A week without samples takes the other week's mean, so a game that
    is new or gone changed by its streams alone. Samples without a viewer count are left out.
    """
    end, week = to_instant(as_of), TIMESCALES["week"]
    rows = silver.where((F.col("timestamp") >= F.lit(end - 2 * week)) & (F.col("timestamp") < F.lit(end)) & F.col("viewer_count").isNotNull())
    now = F.col("timestamp") >= F.lit(end - week)
    hours = lambda of: F.coalesce(F.sum(F.when(of, F.col("viewer_count"))), F.lit(0)) * (SAMPLE_MINUTES / 60)
    games = rows.groupBy("game_id").agg(
        F.count_if(~now).alias("samples_before"),
        F.count_if(now).alias("samples_now"),
        hours(~now).alias("hours_before"),
        hours(now).alias("hours_now"),
    )
    mean = {w: F.try_divide(f"hours_{w}", F.col(f"samples_{w}").cast("double")) for w in ("before", "now")}
    before, after = F.coalesce(mean["before"], mean["now"]), F.coalesce(mean["now"], mean["before"])
    return games.select(
        "*",
        (F.col("hours_now") - F.col("hours_before")).alias("change"),
        ((F.col("samples_now") - F.col("samples_before")) * (before + after) / 2).alias("by_streams"),
        ((after - before) * (F.col("samples_now") + F.col("samples_before")) / 2).alias("by_audience"),
    )


def rolling_game_hours(gold: DataFrame) -> DataFrame:
    """Per gold row: the game's hours watched over the 24 hours ending at that poll.

    A range window over the poll instant (in microseconds) covers (t - 24h, t].
    Partitions are one game's polls, bounded by the history length whatever the
    game's share of rows.
    """
    micros = F.unix_micros("timestamp")
    day = 24 * 3600 * 1_000_000
    window = Window.partitionBy("game_id", "game_name").orderBy(micros).rangeBetween(-day + 1, 0)
    return gold.select(
        "timestamp",
        "game_id",
        "game_name",
        hours_watched(F.sum("total_viewer_count").over(window)).alias("hours_24h"),
        F.count(F.lit(1)).over(window).alias("snapshots_24h"),
    )


SMOOTHED_SCHEMA = StructType(
    [
        StructField("timestamp", TimestampType()),
        StructField("game_id", StringType()),
        StructField("game_name", StringType()),
        StructField("total_viewer_count", LongType()),
        StructField("smoothed", DoubleType()),
    ]
)


def exponential_smoothing(values: np.ndarray, alpha: float = SMOOTHING_ALPHA, state: float = np.nan) -> np.ndarray:
    """s = alpha * x + (1 - alpha) * s_prev, starting at the first value; NaN keeps s."""
    out = np.empty(len(values))
    for i, x in enumerate(values):
        if not np.isnan(x):
            state = x if np.isnan(state) else alpha * x + (1 - alpha) * state
        out[i] = state
    return out


def _smooth_partition(batches):
    """Smooth sorted (game, time) rows, carrying each game's state across Arrow batches."""
    last_key, state = None, np.nan
    names = [f.name for f in SMOOTHED_SCHEMA.fields]
    for frame in batches:
        counts = frame["total_viewer_count"].astype("Int64")
        x = counts.astype("float64").to_numpy(na_value=np.nan)
        keys = list(zip(frame["game_id"], frame["game_name"]))
        out = np.empty(len(x))
        start = 0
        while start < len(x):
            end = start
            while end < len(x) and keys[end] == keys[start]:
                end += 1
            if keys[start] != last_key:
                last_key, state = keys[start], np.nan
            out[start:end] = exponential_smoothing(x[start:end], state=state)
            state = out[end - 1]
            start = end
        yield frame.assign(total_viewer_count=counts, smoothed=out)[names]


def smoothed_game_viewers(gold: DataFrame) -> DataFrame:
    """Per gold row: the game's exponentially smoothed viewer total across its polls.

    The recursion is sequential in time, so gold rows (one per poll and game) are
    hash-partitioned by game and sorted by time inside each partition; one
    Arrow-batched pandas pass per partition then carries each game's state. A
    game's series is bounded by the history length, whatever its share of raw rows.
    """
    cols = [f.name for f in SMOOTHED_SCHEMA.fields if f.name != "smoothed"]
    ordered = (
        gold.select(*cols)
        .repartition("game_id", "game_name")
        .sortWithinPartitions("game_id", "game_name", "timestamp")
    )
    return ordered.mapInPandas(_smooth_partition, SMOOTHED_SCHEMA)
