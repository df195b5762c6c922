"""Site-wide totals: newest snapshot, trailing windows, names and the viewer series."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.functions.measures import format_count, series_label, sum_hours
from viewlens.functions.time import since, window_start
from viewlens.operators.rankings import trailing


def latest_snapshot(silver: DataFrame) -> DataFrame:
    """Rows at the table-wide newest poll instant (not the newest row per stream).

    The newest instant is an uncorrelated scalar subquery, planned once and
    compared to each row; no join or shuffle.
    """
    newest = silver.select(F.max("timestamp")).scalar()
    return silver.where(F.col("timestamp") == newest)


def _site_measures() -> list:
    return [
        F.sum("viewer_count").alias("total_viewers"),
        F.count("stream_id").alias("total_streams"),
        F.count_distinct("game_id").alias("unique_games"),
    ]


def latest_metrics(silver: DataFrame) -> DataFrame:
    """One row: viewers, streams and distinct games of the newest snapshot."""
    return latest_snapshot(silver).agg(*_site_measures())


def latest_metrics_formatted(latest: DataFrame) -> DataFrame:
    """The headline cards: the latest totals as text with thousands separators."""
    return latest.select(*[format_count(c).alias(c) for c in ("total_viewers", "total_streams", "unique_games")])


def window_metrics(silver: DataFrame, scale: str, as_of: datetime | str | None) -> DataFrame:
    """One row over the trailing window: viewer-samples, observations, games, hours watched."""
    return trailing(silver, scale, as_of).agg(*_site_measures(), sum_hours("viewer_count").alias("hours_watched"))


def merge_window_metrics(game_days: DataFrame) -> DataFrame:
    """The row of ``window_metrics`` from the per-day game totals of a window."""
    return game_days.agg(
        F.sum("viewer_samples").alias("total_viewers"),
        F.coalesce(F.sum("observations"), F.lit(0)).alias("total_streams"),
        F.count_distinct("game_id").alias("unique_games"),
        sum_hours("viewer_samples").alias("hours_watched"),
    )


def unique_streamers(silver: DataFrame) -> DataFrame:
    """Every distinct display name ever seen (exact text; NULL is one row)."""
    return silver.select("user_name").distinct()


def for_streamer(df: DataFrame, name: str | None) -> DataFrame:
    """Rows of one display name, matched exactly as a value; ``None`` or ``''`` keeps all rows."""
    return df.where(F.col("user_name") == F.lit(name)) if name else df


def viewer_series(
    silver: DataFrame,
    as_of: datetime | str | None,
    streamer: str | None = None,
) -> DataFrame:
    """Total viewers per snapshot over the trailing week, site-wide or for one display name.

    The name matches exactly as a column predicate (never spliced into SQL text);
    ``None`` or ``''`` means the whole site. Snapshots without rows are absent.
    Rows come back ordered by the instant, not by the label.
    """
    rows = for_streamer(silver.where(since("timestamp", window_start(as_of, "week"))), streamer)
    return (
        rows.groupBy("timestamp")
        .agg(F.sum("viewer_count").alias("total_viewers"))
        .select("timestamp", series_label("timestamp").alias("label"), "total_viewers")
        .orderBy("timestamp")
    )
