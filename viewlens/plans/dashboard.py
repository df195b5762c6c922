"""Jobs behind the stored views and the dashboard, over a folder of input tables.

Each job takes ``(spark, tables_dir)`` plus its parameters and returns a lazy
DataFrame. Silver is derived from the landed snapshot rows with the recency
admission at ``as_of``; gold is aggregated from that silver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.functions.time import DASHBOARD_TIMESCALES, DEFAULT_AS_OF, TIMESCALES, scale_length, to_instant
from viewlens.operators import layers, metrics, rankings, result_cache, serving
from viewlens.session import materialize
from viewlens.sources import tables

AsOf = datetime | str | None


# Stands for the name of the trailing week's most watched streamer.
MOST_WATCHED = object()


def silver(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF, strict_user_id: bool = False) -> DataFrame:
    """silver(as_of): snapshot rows admitted by recency at as_of, then validated."""
    return layers.silver_as_of(tables.snapshots(spark, tables_dir), to_instant(as_of), strict_user_id=strict_user_id)


def silver_strict(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Silver that also drops rows with a NULL user_id."""
    return silver(spark, tables_dir, as_of, strict_user_id=True)


def gold(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Per-snapshot, per-game totals of silver(as_of)."""
    return layers.game_metrics(silver(spark, tables_dir, as_of))


def top_games(spark: SparkSession, tables_dir: str, scale: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    return rankings.top_games(gold(spark, tables_dir, as_of), scale, to_instant(as_of))


def top_streamers(spark: SparkSession, tables_dir: str, scale: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    return rankings.top_streamers(silver(spark, tables_dir, as_of), scale, to_instant(as_of))


def top_games_hour(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Every game of the trailing hour, ranked by hours watched and by peak viewers."""
    return top_games(spark, tables_dir, "hour", as_of)


def top_games_day(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Every game of the trailing day, ranked by hours watched and by peak viewers."""
    return top_games(spark, tables_dir, "day", as_of)


def top_games_week(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Every game of the trailing week, ranked by hours watched and by peak viewers."""
    return top_games(spark, tables_dir, "week", as_of)


def top_streamers_hour(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Every streamer of the trailing hour, ranked by hours watched and by peak audience."""
    return top_streamers(spark, tables_dir, "hour", as_of)


def top_streamers_day(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Every streamer of the trailing day, ranked by hours watched and by peak audience."""
    return top_streamers(spark, tables_dir, "day", as_of)


def top_streamers_week(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Every streamer of the trailing week, ranked by hours watched and by peak audience."""
    return top_streamers(spark, tables_dir, "week", as_of)


def latest_metrics(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Viewers, streams and distinct games of the newest snapshot in silver."""
    return metrics.latest_metrics(silver(spark, tables_dir, as_of))


def latest_metrics_formatted(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The three headline cards as text with thousands separators."""
    return metrics.latest_metrics_formatted(latest_metrics(spark, tables_dir, as_of))


def window_metrics(spark: SparkSession, tables_dir: str, scale: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    return metrics.window_metrics(silver(spark, tables_dir, as_of), scale, to_instant(as_of))


def window_metrics_hour(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Site totals over the trailing hour."""
    return window_metrics(spark, tables_dir, "hour", as_of)


def window_metrics_day(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Site totals over the trailing day."""
    return window_metrics(spark, tables_dir, "day", as_of)


def window_metrics_week(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Site totals over the trailing week."""
    return window_metrics(spark, tables_dir, "week", as_of)


def unique_streamers(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Every distinct display name in silver."""
    return metrics.unique_streamers(silver(spark, tables_dir, as_of))


def viewer_series(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Site-wide viewers per snapshot over the trailing week."""
    return metrics.viewer_series(silver(spark, tables_dir, as_of), to_instant(as_of))


def viewer_series_streamer(
    spark: SparkSession, tables_dir: str, name: str | None | object = MOST_WATCHED, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Viewers per snapshot over the trailing week for one display name: by default the
    week's most watched streamer's. None or '' means the whole site."""
    if name is MOST_WATCHED:
        first = top_streamers(spark, tables_dir, "week", as_of).orderBy(F.desc("hours_watched"), "user_id", "user_name").first()
        name = first["user_name"] if first else None
    return metrics.viewer_series(silver(spark, tables_dir, as_of), to_instant(as_of), name)


def game_leaderboard(spark: SparkSession, tables_dir: str, scale: str = "week", n: int = 100, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The first n games by hours watched, with display names."""
    return rankings.game_leaderboard(top_games(spark, tables_dir, _scale(scale), as_of), n)


def streamer_leaderboard(
    spark: SparkSession, tables_dir: str, scale: str = "week", n: int = 1000, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """The first n streamers by hours watched, with display names."""
    return rankings.streamer_leaderboard(top_streamers(spark, tables_dir, _scale(scale), as_of), n)


def _scale(timescale: str) -> str:
    scale_length(timescale)  # raises ValueError on an unknown timescale
    return timescale.lower()


def _require_dashboard_timescale(timescale: str) -> None:
    if timescale not in DASHBOARD_TIMESCALES:
        raise ValueError(f"unknown timescale {timescale!r}; expected one of {', '.join(DASHBOARD_TIMESCALES)}")


def game_share(spark: SparkSession, tables_dir: str, timescale: str = "Hour", as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Top eight games plus Other for the share chart."""
    _require_dashboard_timescale(timescale)
    board = game_leaderboard(spark, tables_dir, timescale, 8, as_of)
    return serving.top_share(board, window_metrics(spark, tables_dir, _scale(timescale), as_of))


def streamer_share(spark: SparkSession, tables_dir: str, timescale: str = "Hour", as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Top eight streamers plus Other for the share chart."""
    _require_dashboard_timescale(timescale)
    board = streamer_leaderboard(spark, tables_dir, timescale, 8, as_of)
    return serving.top_share(board, window_metrics(spark, tables_dir, _scale(timescale), as_of))


def search_streamers(spark: SparkSession, tables_dir: str, term: str | None = None, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Weekly top-1000 names starting with ``term``, case-insensitively, in leaderboard order."""
    return serving.search_streamers(streamer_leaderboard(spark, tables_dir, "week", 1000, as_of), term)


def batch_search_requests(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Every logged name search answered against one weekly top-1000 leaderboard."""
    board = streamer_leaderboard(spark, tables_dir, "week", 1000, as_of)
    return serving.batch_search(board, tables.dashboard_requests(spark, tables_dir))


def requested_streamer_series(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Every logged viewer-series request: the week of totals before each request."""
    return serving.requested_series(silver(spark, tables_dir, as_of), tables.dashboard_requests(spark, tables_dir))


def request_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard load per hour, view and timescale."""
    return serving.request_mix(tables.dashboard_requests(spark, tables_dir))


def replay_result_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which logged requests the two-hour result cache answers, and which cost a query."""
    return result_cache.replay_cache(tables.dashboard_requests(spark, tables_dir)).select("request_id", "hit", "runs_query")


def answer_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How old the figures were that each logged request was shown."""
    return result_cache.answer_freshness(tables.dashboard_requests(spark, tables_dir), tables.snapshots(spark, tables_dir))


def rule_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of each named data-quality rule over every landed row."""
    return layers.rule_failures(tables.snapshots(spark, tables_dir))


def views(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF, strict_user_id: bool = False) -> dict[str, DataFrame]:
    """The eleven views behind the dashboard, by the name of their job.

    Those of one window share its daily totals per game, which are computed once.
    """
    rows = silver(spark, tables_dir, as_of, strict_user_id)
    found = {"latest_metrics": metrics.latest_metrics(rows), "unique_streamers": metrics.unique_streamers(rows)}
    for scale in TIMESCALES:
        recent = rankings.trailing(rows, scale, to_instant(as_of))
        games = materialize(rankings.game_days(recent))
        found[f"top_games_{scale}"] = rankings.rank_games(rankings.merge_game_days(games))
        found[f"window_metrics_{scale}"] = metrics.merge_window_metrics(games)
        found[f"top_streamers_{scale}"] = rankings.rank_streamers(rankings.merge_streamer_days(rankings.streamer_days(recent)))
    return found


def history_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid landed row whatever its age (no recency admission)."""
    return layers.silver_as_of(tables.snapshots(spark, tables_dir), days=None)


def history_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold over the whole valid history."""
    return layers.game_metrics(history_silver(spark, tables_dir))


def trailing_week(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """silver(as_of) restricted to the trailing week."""
    return rankings.trailing(silver(spark, tables_dir, as_of), "week", to_instant(as_of))


def trailing_week_rows(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Valid snapshot rows (all landed columns) of the trailing week."""
    as_of = to_instant(as_of)
    rows = layers.valid_rows(tables.snapshots(spark, tables_dir), as_of)
    return rankings.trailing(rows, "week", as_of)
