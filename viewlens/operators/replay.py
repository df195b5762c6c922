"""Replay the dashboard's game ranking as it stood after each scheduled refresh.

At refresh r the pipeline had seen the rows landed by r. Rather than rebuilding
silver and gold once per refresh, each row is routed to the few refreshes whose
trailing window contains it: rows are first reduced to one partial per (poll,
landed file, game), then each partial is matched against the refresh list with an
array ``filter`` (the list is a handful of instants per day of replay, fixed by the
schedule, not by the data). A partial reaches at most window/6h + 1 refreshes, so
the expansion stays a small constant factor; there is no join with the schedule.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.measures import hours_watched
from viewlens.functions.time import scale_length
from viewlens.operators.layers import drop_invalid
from viewlens.session import materialize


def polls_at_refreshes(snapshots: DataFrame, refreshes: list[datetime], scale: str = "day", days: int = 7) -> DataFrame:
    """Per refresh, and per poll and game in the window trailing it: streamers and viewers.

    ``landed`` tells whether the rows had landed by the refresh (``landed_at <= r``). Only
    polls up to the refresh count; silver rules and the recency admission apply as of r.
    """
    length = scale_length(scale)
    first, last = min(refreshes), max(refreshes)
    # Only polls inside some refresh's window matter: a plain range on the poll
    # instant, pushed to the scan, so the replay reads just its own period.
    in_period = (F.col("timestamp") >= F.lit(first - length)) & (F.col("timestamp") <= F.lit(last))
    partials = (
        drop_invalid(snapshots.where(in_period))
        .groupBy("timestamp", "landed_at", "game_id", "game_name")
        .agg(F.count("user_id").alias("streamers"), F.sum("viewer_count").alias("viewers"))
    )
    schedule = F.array(*[F.lit(r) for r in sorted(refreshes)])
    window_secs = int(length.total_seconds())

    def visible(r):
        admitted = F.col("timestamp") >= F.date_trunc("day", r) - F.expr(f"INTERVAL {days} DAYS")
        in_window = F.col("timestamp") >= r - F.expr(f"INTERVAL {window_secs} SECONDS")
        return (F.col("timestamp") <= r) & in_window & admitted

    routed = partials.withColumn("as_of", F.explode(F.filter(schedule, visible)))
    return routed.withColumn("landed", F.col("landed_at") <= F.col("as_of")).drop("landed_at")


def game_totals_at_refreshes(snapshots: DataFrame, refreshes: list[datetime], scale: str = "day", days: int = 7) -> DataFrame:
    """Per (refresh, game): hours watched and peaks over the window trailing each refresh, from
    the rows that had landed by then."""
    published = polls_at_refreshes(snapshots, refreshes, scale, days).where("landed")
    gold = published.groupBy("as_of", "timestamp", "game_id", "game_name").agg(
        F.sum("streamers").alias("total_streamers"), F.sum("viewers").alias("total_viewer_count")
    )
    totals = gold.groupBy("as_of", "game_id", "game_name").agg(
        hours_watched(F.sum("total_viewer_count")).alias("hours_watched"),
        F.max("total_viewer_count").alias("max_viewer_count"),
        F.max("total_streamers").alias("max_streamers_count"),
        F.sum("total_viewer_count").alias("viewer_sum"),
    )
    by_hours = Window.partitionBy("as_of").orderBy(F.col("hours_watched").desc_nulls_last())
    return totals.withColumn("rank_by_hours_watched", F.dense_rank().over(by_hours).cast("int"))


def late_file_corrections(snapshots: DataFrame, refreshes: list[datetime], scale: str = "day") -> DataFrame:
    """Each game's hours and rank as published at every refresh, and as they are once all files have landed.

    Both rankings come from the same pass over the rows. A game that is in one of them only
    has NULL in the other; ``correction`` reads NULL hours as 0.
    """
    totals = (
        polls_at_refreshes(snapshots, refreshes, scale)
        .groupBy("as_of", "game_id", "game_name")
        .agg(
            F.max("landed").alias("published"),
            hours_watched(F.sum(F.when(F.col("landed"), F.col("viewers")))).alias("published_hours"),
            hours_watched(F.sum("viewers")).alias("final_hours"),
        )
    )
    rank = lambda hours, *within: F.dense_rank().over(Window.partitionBy("as_of", *within).orderBy(F.col(hours).desc_nulls_last())).cast("int")
    return totals.select(
        "as_of",
        "game_id",
        "game_name",
        "published_hours",
        "final_hours",
        (F.coalesce("final_hours", F.lit(0)) - F.coalesce("published_hours", F.lit(0))).alias("correction"),
        F.when(F.col("published"), rank("published_hours", "published")).alias("published_rank"),
        rank("final_hours").alias("final_rank"),
    )


def rank_history(snapshots: DataFrame, refreshes: list[datetime], n: int = 100, scale: str = "day") -> DataFrame:
    """The first n rows of the game leaderboard after every refresh."""
    ranked = game_totals_at_refreshes(snapshots, refreshes, scale)
    order = Window.partitionBy("as_of").orderBy(
        F.col("hours_watched").desc_nulls_last(), F.col("game_id").asc_nulls_first(), F.col("game_name").asc_nulls_first()
    )
    return (
        ranked.withColumn("position", F.row_number().over(order).cast("int"))
        .where(F.col("position") <= n)
        .select("as_of", "position", "game_id", "game_name", "hours_watched", "rank_by_hours_watched")
    )


def rank_changes(snapshots: DataFrame, refreshes: list[datetime], scale: str = "day") -> DataFrame:
    """Each game's rank at every refresh but the first, with its rank at the previous one."""
    ordered = sorted(refreshes)
    index = F.array_position(F.array(*[F.lit(r) for r in ordered]), F.col("as_of")).cast("int")
    # One row per refresh and game; checkpointed once because both join sides read it.
    ranked = materialize(
        game_totals_at_refreshes(snapshots, ordered, scale).select(
            "as_of", index.alias("i"), "game_id", "game_name", F.col("rank_by_hours_watched").alias("rank")
        )
    )
    prev = ranked.select(
        (F.col("i") + 1).alias("p_i"), F.col("game_id").alias("p_game_id"), F.col("game_name").alias("p_game_name"),
        F.col("rank").alias("prev_rank"),
    )
    same = (
        (F.col("i") == F.col("p_i"))
        & F.col("game_id").eqNullSafe(F.col("p_game_id"))
        & F.col("game_name").eqNullSafe(F.col("p_game_name"))
    )
    return (
        ranked.where(F.col("i") > 1)
        .join(prev, same, "left")
        .select("as_of", "game_id", "game_name", "rank", "prev_rank", (F.col("prev_rank") - F.col("rank")).alias("moved"))
    )


def share_history(snapshots: DataFrame, refreshes: list[datetime], n: int = 8, scale: str = "day") -> DataFrame:
    """The top-n-plus-Other share chart as it stood after every refresh.

    Per refresh: the first n games of the leaderboard with their hours (NULL read
    as 0), then ``Other`` = the refresh's site hours (rounded once from the window's
    viewer sum) minus the sum of those n values, unclamped. Totals per refresh and
    game are checkpointed once; the site total is a per-refresh sum of them.
    """
    totals = materialize(game_totals_at_refreshes(snapshots, refreshes, scale))
    order = Window.partitionBy("as_of").orderBy(
        F.col("hours_watched").desc_nulls_last(), F.col("game_id").asc_nulls_first(), F.col("game_name").asc_nulls_first()
    )
    top = (
        totals.withColumn("position", F.row_number().over(order).cast("int"))
        .where(F.col("position") <= n)
        .select("as_of", "position", F.col("game_name").alias("name"), F.coalesce("hours_watched", F.lit(0)).alias("hours_watched"))
    )
    site = totals.groupBy("as_of").agg(F.coalesce(hours_watched(F.sum("viewer_sum")), F.lit(0)).alias("site"))
    used = top.groupBy("as_of").agg(F.count(F.lit(1)).alias("k"), F.sum("hours_watched").alias("used"))
    other = site.join(used, "as_of", "left").select(
        "as_of",
        (F.coalesce("k", F.lit(0)) + 1).cast("int").alias("position"),
        F.lit("Other").alias("name"),
        (F.col("site") - F.coalesce("used", F.lit(0))).cast("bigint").alias("hours_watched"),
    )
    return top.unionByName(other)
