"""Trailing-window game and streamer rankings, and the leaderboards served from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.measures import hours_watched, sum_hours
from viewlens.functions.time import since, utc_date, window_start
from viewlens.session import materialize
from viewlens.sources.schemas import PARTITION_COLUMN


def trailing(df: DataFrame, scale: str, as_of: datetime | str | None) -> DataFrame:
    """Rows with ``timestamp >= as_of - scale``: inclusive, no upper bound."""
    return df.where(since("timestamp", window_start(as_of, scale)))


def dense_ranks_desc(df: DataFrame, ranks: dict[str, str]) -> DataFrame:
    """Add global descending dense ranks (ties share, no gaps, NULL last), one per measure.

    A window over all rows would pull every row into one task. Instead only the
    distinct values of each measure are ranked, then joined back null-safely. For
    non-negative integer measures, d distinct values sum to at least d(d-1)/2, so
    d <= sqrt(2 * total): the ranked set stays tiny next to the rows (about 30,000
    values for a week of the whole site's hours). Every ranked set is taken from
    ``df`` itself, so the joins do not feed each other. AQE broadcasts a ranked set
    when its measured size is under the broadcast threshold and shuffles otherwise.
    """
    out = df
    for measure, rank_name in ranks.items():
        value = f"__{rank_name}_value"
        ranked = (
            df.select(F.col(measure).alias(value))
            .distinct()
            .withColumn(rank_name, F.dense_rank().over(Window.orderBy(F.col(value).desc_nulls_last())))
        )
        out = out.join(ranked, out[measure].eqNullSafe(ranked[value]), "inner").drop(value)
    return out


def game_days(silver: DataFrame) -> DataFrame:
    """Per UTC day and game: totals from which those of any longer window follow."""
    polls = silver.groupBy("timestamp", "game_id", "game_name").agg(
        F.sum("viewer_count").alias("viewers"), F.count("user_id").alias("streamers"), F.count("stream_id").alias("streams")
    )
    return polls.groupBy(utc_date("timestamp").alias(PARTITION_COLUMN), "game_id", "game_name").agg(
        F.sum("viewers").alias("viewer_samples"),
        F.sum("streams").alias("observations"),
        F.max("viewers").alias("max_viewer_count"),
        F.max("streamers").alias("max_streamers_count"),
    )


def merge_game_days(days: DataFrame) -> DataFrame:
    """Per game: hours watched and peaks over all the days given, as ``game_totals`` has them."""
    return days.groupBy("game_id", "game_name").agg(
        sum_hours("viewer_samples").alias("hours_watched"),
        F.max("max_viewer_count").alias("max_viewer_count"),
        F.max("max_streamers_count").alias("max_streamers_count"),
    )


def streamer_days(silver: DataFrame) -> DataFrame:
    """Per UTC day and streamer: totals from which those of any longer window follow."""
    return silver.groupBy(utc_date("timestamp").alias(PARTITION_COLUMN), "user_id", "user_name").agg(
        F.sum("viewer_count").alias("viewer_samples"), F.max("viewer_count").alias("max_viewers")
    )


def merge_streamer_days(days: DataFrame) -> DataFrame:
    """Per streamer: largest audience and hours watched over all the days given."""
    return days.groupBy("user_id", "user_name").agg(
        F.max("max_viewers").alias("max_viewers"), sum_hours("viewer_samples").alias("hours_watched")
    )


def game_totals(gold: DataFrame, scale: str, as_of: datetime | str | None) -> DataFrame:
    """Per (game_id, game_name) over the window: hours watched and peaks of snapshot totals."""
    return (
        trailing(gold, scale, as_of)
        .groupBy("game_id", "game_name")
        .agg(
            hours_watched(F.sum("total_viewer_count")).alias("hours_watched"),
            F.max("total_viewer_count").alias("max_viewer_count"),
            F.max("total_streamers").alias("max_streamers_count"),
        )
    )


def top_games(gold: DataFrame, scale: str, as_of: datetime | str | None) -> DataFrame:
    """Every game of the window with dense ranks by hours watched and by peak viewers."""
    return rank_games(game_totals(gold, scale, as_of))


def rank_games(totals: DataFrame) -> DataFrame:
    """Game totals with their dense ranks."""
    totals = materialize(totals)
    ranked = dense_ranks_desc(totals, {"hours_watched": "rank_by_hours_watched", "max_viewer_count": "rank_by_max_viewer"})
    return ranked.select(
        "game_id",
        "game_name",
        "hours_watched",
        "max_viewer_count",
        "max_streamers_count",
        F.col("rank_by_hours_watched").cast("int"),
        F.col("rank_by_max_viewer").cast("int"),
    )


def streamer_totals(silver: DataFrame, scale: str, as_of: datetime | str | None) -> DataFrame:
    """Per (user_id, user_name) over the window: largest single audience and hours watched."""
    return (
        trailing(silver, scale, as_of)
        .groupBy("user_id", "user_name")
        .agg(F.max("viewer_count").alias("max_viewers"), sum_hours("viewer_count").alias("hours_watched"))
    )


def top_streamers(silver: DataFrame, scale: str, as_of: datetime | str | None) -> DataFrame:
    """Every streamer of the window with dense ranks by hours watched and by peak audience."""
    return rank_streamers(streamer_totals(silver, scale, as_of))


def rank_streamers(totals: DataFrame) -> DataFrame:
    """Streamer totals with their dense ranks."""
    totals = materialize(totals)
    ranked = dense_ranks_desc(totals, {"hours_watched": "rank_by_hours_watched", "max_viewers": "rank_by_max_viewers"})
    return ranked.select(
        "user_id",
        "user_name",
        "max_viewers",
        "hours_watched",
        F.col("rank_by_hours_watched").cast("int"),
        F.col("rank_by_max_viewers").cast("int"),
    )


def _leaderboard(ranked: DataFrame, order: list, n: int) -> DataFrame:
    """First ``n`` rows in ``order`` with their 1-based position.

    ``orderBy`` next to ``limit`` plans as a top-k (TakeOrderedAndProject): each
    task keeps n rows, so only n rows per task reach the final merge.
    """
    top = ranked.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def leaderboard_order(id_col: str, name_col: str) -> list:
    """Hours watched descending (NULL last), then id and name ascending (NULL first)."""
    return [F.col("hours_watched").desc_nulls_last(), F.col(id_col).asc_nulls_first(), F.col(name_col).asc_nulls_first()]


def game_leaderboard(top_games_view: DataFrame, n: int = 100) -> DataFrame:
    """The dashboard's game table: first n games by hours watched, ids breaking ties."""
    board = _leaderboard(top_games_view, leaderboard_order("game_id", "game_name"), n)
    return board.select(
        "position",
        "game_id",
        F.col("game_name").alias("Name"),
        F.col("hours_watched").alias("Hours Watched"),
        F.col("max_viewer_count").alias("Highest # of Viewers"),
        F.col("max_streamers_count").alias("Highest # of Streamers"),
        "rank_by_hours_watched",
    )


def streamer_leaderboard(top_streamers_view: DataFrame, n: int = 1000) -> DataFrame:
    """The dashboard's streamer table: first n streamers by hours watched, ids breaking ties."""
    board = _leaderboard(top_streamers_view, leaderboard_order("user_id", "user_name"), n)
    return board.select(
        "position",
        "user_id",
        F.col("user_name").alias("Name"),
        F.col("hours_watched").alias("Hours Watched"),
        F.col("max_viewers").alias("Highest # of Viewers"),
        "rank_by_hours_watched",
    )
