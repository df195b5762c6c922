"""Analytics jobs over a folder of input tables: breakdowns of the trailing week,
history trends, capture audits and per-broadcast timelines.

Each job takes ``(spark, tables_dir)`` plus its parameters and returns a lazy
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlens.functions.time import DEFAULT_AS_OF, REFRESH_TIMES, local_instant, refresh_schedule, to_instant
from viewlens.operators import audiences, breakdowns, broadcasts, history, layers, quality, replay
from viewlens.plans.dashboard import AsOf, history_gold, history_silver, silver, top_games_week, trailing_week, trailing_week_rows
from viewlens.sources import pages, tables


# Trailing-week breakdowns ---------------------------------------------------------


def distinct_streamers_per_game(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Distinct channels and broadcasts per game over the trailing week."""
    return breakdowns.distinct_streamers_per_game(trailing_week(spark, tables_dir, as_of))


def tag_hours(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Hours watched and channels per stream tag over the trailing week."""
    return breakdowns.tag_hours(trailing_week_rows(spark, tables_dir, as_of))


def mature_share(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Share of weekly hours watched on mature-flagged streams."""
    return breakdowns.mature_share(trailing_week_rows(spark, tables_dir, as_of))


def language_hours(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Hours watched and audience share per broadcast language over the trailing week."""
    return breakdowns.language_hours(trailing_week(spark, tables_dir, as_of))


def streamer_game_mix(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """How each channel's weekly hours split across its games."""
    return breakdowns.streamer_game_mix(trailing_week(spark, tables_dir, as_of))


def genre_hours(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Hours watched per catalog genre over the trailing week."""
    return breakdowns.genre_hours(trailing_week(spark, tables_dir, as_of), tables.game_catalog(spark, tables_dir))


def enrich_top_games(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The weekly game ranking with catalog metadata."""
    return breakdowns.enrich_top_games(top_games_week(spark, tables_dir, as_of), tables.game_catalog(spark, tables_dir))


def game_language_pivot(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Weekly hours per game, one column per major language."""
    return breakdowns.game_language_pivot(trailing_week(spark, tables_dir, as_of))


def hours_rollup(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Weekly hours by language and game with subtotals and a grand total."""
    return breakdowns.hours_rollup(trailing_week(spark, tables_dir, as_of))


def top_games_by_language(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The ten most watched games of the week within each language."""
    return breakdowns.top_games_by_language(trailing_week(spark, tables_dir, as_of))


def top_streamers_per_game(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The ten most watched channels of the week within each game."""
    return breakdowns.top_streamers_per_game(trailing_week(spark, tables_dir, as_of))


def game_streamer_concentration(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Share of each game's weekly audience held by its top channel."""
    return breakdowns.game_streamer_concentration(trailing_week(spark, tables_dir, as_of))


# History trends ----------------------------------------------------------------


def peak_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the poll with the most concurrent viewers."""
    return history.peak_concurrency(history_silver(spark, tables_dir))


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site audience by local hour of day."""
    return history.hourly_profile(history_silver(spark, tables_dir))


def new_streamers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active and first-seen channels."""
    return history.new_streamers_daily(history_silver(spark, tables_dir))


def unique_streamers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily distinct display names and names seen for the first time."""
    return history.new_streamers_daily(history_silver(spark, tables_dir), "user_name")


def game_hours_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily hours and peaks per game over the whole history."""
    return history.game_hours_daily(history_gold(spark, tables_dir))


def rolling_game_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game and poll, hours watched over the 24 hours ending at the poll."""
    return history.rolling_game_hours(history_gold(spark, tables_dir))


def smoothed_game_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponentially smoothed viewer total per game across polls."""
    return history.smoothed_game_viewers(history_gold(spark, tables_dir))


# Capture and quality audits -----------------------------------------------------


def duplicate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed observations listed more than once."""
    return quality.duplicate_observations(tables.snapshots(spark, tables_dir))


def snapshot_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missed polls: breaks in the 15-minute cadence."""
    return quality.snapshot_gaps(tables.snapshots(spark, tables_dir))


def missed_poll_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours watched per game, and an estimate of those that failed polls left uncounted."""
    return audiences.missed_poll_hours(history_gold(spark, tables_dir), snapshot_gaps(spark, tables_dir))


def related_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games streamed by the same channels, with their similarity."""
    return audiences.related_games(history_silver(spark, tables_dir))


def suggest_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten games for every channel that it has not streamed yet, closest to its own first."""
    return audiences.suggest_games(history_silver(spark, tables_dir), tables.game_catalog(spark, tables_dir))


def game_growth(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Which games gained or lost hours since the week before, by more streams or by larger audiences."""
    return history.game_growth(history_silver(spark, tables_dir), as_of)


def streamer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the channels first seen on a day, the share live again on each later day."""
    return audiences.streamer_retention(history_silver(spark, tables_dir))


def snapshot_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture health per poll."""
    return quality.snapshot_sizes(tables.snapshots(spark, tables_dir))


def profile_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily NULLs, blanks, distinct and new values of every landed column."""
    return quality.profile_landing(tables.snapshots(spark, tables_dir))


def landing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay between each poll and the arrival of its files."""
    return quality.landing_lag(tables.snapshots(spark, tables_dir))


def streamer_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels seen under more than one display name."""
    return quality.streamer_renames(history_silver(spark, tables_dir))


def game_name_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories seen under more than one name."""
    return quality.game_name_drift(history_silver(spark, tables_dir), tables.game_catalog(spark, tables_dir))


def uncatalogued_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed categories missing from the catalog, with their audience."""
    return quality.uncatalogued_games(history_silver(spark, tables_dir), tables.game_catalog(spark, tables_dir))


def dedup_observations(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Silver with repeated observations collapsed to one."""
    return quality.dedup_observations(silver(spark, tables_dir, as_of))


def page_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record fields in raw pages beyond, or missing from, the declared record."""
    return pages.page_schema_drift(tables.response_pages(spark, tables_dir))


def explode_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stream record of every raw page."""
    return pages.explode_pages(tables.response_pages(spark, tables_dir))


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed snapshot rows plus not-yet-landed page records, matched by column name."""
    landed = tables.snapshots(spark, tables_dir)
    fresh = pages.capture(tables.response_pages(spark, tables_dir))
    return pages.union_batches(landed, fresh).select(*landed.columns)


def backfill_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rebuilt from the whole history with the recency admission off."""
    return history_silver(spark, tables_dir)


def backfill_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold of the whole valid history."""
    return layers.game_metrics(history_silver(spark, tables_dir))


# Per-broadcast timelines -------------------------------------------------------


def stream_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per broadcast over the whole history."""
    return broadcasts.stream_summaries(history_silver(spark, tables_dir))


def game_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category changes inside broadcasts."""
    return broadcasts.game_switches(history_silver(spark, tables_dir))


def viewer_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audience change of every broadcast between its consecutive polls."""
    return broadcasts.viewer_deltas(history_silver(spark, tables_dir))


def current_stream_state(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """One current row per broadcast of silver(as_of)."""
    return broadcasts.stream_state(silver(spark, tables_dir, to_instant(as_of)))


def streamer_name_history(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Display-name runs of every channel in silver(as_of)."""
    return broadcasts.streamer_name_history(silver(spark, tables_dir, to_instant(as_of)))


# Refresh replay ------------------------------------------------------------------

# The past week of scheduled refreshes replayed by the rank history jobs.
REPLAY_START = local_instant(2024, 3, 4, REFRESH_TIMES[0])
REPLAY_END = local_instant(2024, 3, 11, REFRESH_TIMES[0])


def rank_history(spark: SparkSession, tables_dir: str, start: AsOf = REPLAY_START, end: AsOf = REPLAY_END) -> DataFrame:
    """The daily game leaderboard (first 100 rows) after every scheduled refresh."""
    refreshes = refresh_schedule(to_instant(start), to_instant(end))
    return replay.rank_history(tables.snapshots(spark, tables_dir), refreshes, 100, "day")


def rank_changes(spark: SparkSession, tables_dir: str, start: AsOf = REPLAY_START, end: AsOf = REPLAY_END) -> DataFrame:
    """How each game's daily rank moved between consecutive scheduled refreshes."""
    refreshes = refresh_schedule(to_instant(start), to_instant(end))
    return replay.rank_changes(tables.snapshots(spark, tables_dir), refreshes, "day")


def game_share_history(spark: SparkSession, tables_dir: str, start: AsOf = REPLAY_START, end: AsOf = REPLAY_END) -> DataFrame:
    """The daily top-eight-plus-Other share chart after every scheduled refresh."""
    refreshes = refresh_schedule(to_instant(start), to_instant(end))
    return replay.share_history(tables.snapshots(spark, tables_dir), refreshes, 8, "day")


def late_file_corrections(spark: SparkSession, tables_dir: str, start: AsOf = REPLAY_START, end: AsOf = REPLAY_END) -> DataFrame:
    """How far each published daily game ranking was off because files landed late."""
    refreshes = refresh_schedule(to_instant(start), to_instant(end))
    return replay.late_file_corrections(tables.snapshots(spark, tables_dir), refreshes, "day")
