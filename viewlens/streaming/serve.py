"""Answer logged dashboard requests in one batch from the stored views and silver.

Every answer row has the same shape: ``request_id, view, timescale, position,
label, value, timestamp``. Leaderboards, metric cards and name searches come from
the stored views, which are bounded (100 games, 1,000 streamers and one-row cards
per timescale), so they are broadcast and joined to the requests by timescale.
Viewer series come from stored silver. Requests with an unusable timescale get no
answer (they belong in the rejected-requests table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.functions.time import DASHBOARD_TIMESCALES, window_start
from viewlens.operators import rankings, serving
from viewlens.streaming.lake import Lake, read_layer, read_view

ANSWER_COLUMNS = ["request_id", "view", "timescale", "position", "label", "value", "timestamp"]


def _tagged(frames: dict[str, DataFrame]) -> DataFrame:
    """Union per-timescale frames with the dashboard's timescale name as a column."""
    out = None
    for timescale, df in frames.items():
        df = df.withColumn("timescale", F.lit(timescale))
        out = df if out is None else out.unionByName(df)
    return out


def _cards(df: DataFrame, measures: list[str]) -> DataFrame:
    """One-row metric cards stacked into (position, label, value) rows."""
    stacked = ", ".join(f"{i + 1}, '{m}', CAST(`{m}` AS BIGINT)" for i, m in enumerate(measures))
    return df.selectExpr(f"stack({len(measures)}, {stacked}) AS (position, label, value)")


def serve_requests(spark: SparkSession, lake: Lake, requests: DataFrame) -> DataFrame:
    """Answer every valid request; see the module docstring for the answer shape."""
    valid = requests.where(~serving.request_is_invalid()).select("request_id", "requested_at", "view", "timescale", "argument")
    scales = {name: scale for name, scale in DASHBOARD_TIMESCALES.items()}

    games = _tagged({t: rankings.game_leaderboard(read_view(spark, lake, "top_games", s), 100) for t, s in scales.items()})
    games = games.select("timescale", "position", F.col("Name").alias("label"), F.col("Hours Watched").alias("value"))
    streamers = _tagged(
        {t: rankings.streamer_leaderboard(read_view(spark, lake, "top_streamers", s), 1000) for t, s in scales.items()}
    )
    streamers = streamers.select("timescale", "position", F.col("Name").alias("label"), F.col("Hours Watched").alias("value"))
    windows = _tagged(
        {
            t: _cards(read_view(spark, lake, "latest_stream_metrics", s), ["total_viewers", "total_streams", "unique_games", "hours_watched"])
            for t, s in scales.items()
        }
    )
    latest = _cards(read_view(spark, lake, "latest_stream_metrics"), ["total_viewers", "total_streams", "unique_games"])

    def by_scale(view: str, answers: DataFrame) -> DataFrame:
        asks = valid.where(F.col("view") == view)
        return asks.join(F.broadcast(answers), "timescale").select(
            "request_id", "view", "timescale", F.col("position").cast("int"), "label", F.col("value").cast("bigint"),
            F.lit(None).cast("timestamp").alias("timestamp"),
        )

    latest_rows = valid.where(F.col("view") == "latest_metrics").crossJoin(F.broadcast(latest)).select(
        "request_id", "view", "timescale", F.col("position").cast("int"), "label", F.col("value").cast("bigint"),
        F.lit(None).cast("timestamp").alias("timestamp"),
    )
    week_board = rankings.streamer_leaderboard(read_view(spark, lake, "top_streamers", "week"), 1000)
    searches = serving.batch_search(week_board, valid).join(valid.select("request_id", "view", "timescale"), "request_id").select(
        "request_id", "view", "timescale", "position", F.col("user_name").alias("label"),
        F.lit(None).cast("bigint").alias("value"), F.lit(None).cast("timestamp").alias("timestamp"),
    )
    # A series reaches back a week from its request; older days of silver are not read.
    (first,) = valid.where(F.col("view") == "viewers").agg(F.min("requested_at")).first()
    silver = read_layer(spark, lake, "silver", since=first and window_start(first, "week"))
    series = serving.requested_series(silver, valid).join(
        valid.select("request_id", "view", "timescale"), "request_id"
    ).select(
        "request_id", "view", "timescale", F.lit(None).cast("int").alias("position"), "label",
        F.col("total_viewers").alias("value"), "timestamp",
    )
    parts = [
        by_scale("top_games", games),
        by_scale("top_streamers", streamers),
        by_scale("stream_metrics", windows),
        latest_rows,
        searches,
        series,
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*ANSWER_COLUMNS)
