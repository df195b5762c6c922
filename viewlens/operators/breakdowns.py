"""Breakdowns of a trailing window of silver: by game, language, tag, genre and channel.

Every breakdown is one grouped aggregation (partial aggregation before the
shuffle). Distinct counts run as Spark's two-phase distinct aggregation. The
catalog of categories is a few thousand rows and is joined with a plain
equi-join, which AQE turns into a broadcast only after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.measures import hours_watched, ratio, sum_hours

# Languages with their own column in the game-by-language pivot, in column order.
PIVOT_LANGUAGES = ("en", "es", "de", "ja", "ko", "pt", "fr", "ru")


def distinct_streamers_per_game(week: DataFrame) -> DataFrame:
    """Per game: distinct channels, distinct broadcasts, observations and hours watched."""
    return week.groupBy("game_id", "game_name").agg(
        F.count_distinct("user_id").alias("streamers"),
        F.count_distinct("stream_id").alias("streams"),
        F.count(F.lit(1)).alias("observations"),
        sum_hours("viewer_count").alias("hours_watched"),
    )


def tag_hours(week_rows: DataFrame) -> DataFrame:
    """Per stream tag: hours watched and distinct channels; untagged rows count under NULL.

    A row counts once under each distinct tag of its list.
    """
    tags = F.array_distinct(F.col("tags"))
    tagged = week_rows.select(
        F.explode(F.when(F.size(tags) > 0, tags).otherwise(F.array(F.lit(None).cast("string")))).alias("tag"),
        "viewer_count",
        "user_id",
    )
    return tagged.groupBy("tag").agg(
        sum_hours("viewer_count").alias("hours_watched"),
        F.count_distinct("user_id").alias("streamers"),
    )


def _with_share(grouped: DataFrame, total_sum: DataFrame) -> DataFrame:
    """Join one-row window totals onto per-group sums and divide."""
    return grouped.crossJoin(total_sum).withColumn("share", ratio("viewer_sum", "total_sum"))


def mature_share(week_rows: DataFrame) -> DataFrame:
    """Per mature flag: hours watched, share of the window's viewer-samples, channels."""
    grouped = week_rows.groupBy("is_mature").agg(
        F.sum("viewer_count").alias("viewer_sum"), F.count_distinct("user_id").alias("streamers")
    )
    total = week_rows.agg(F.sum("viewer_count").alias("total_sum"))
    return _with_share(grouped, total).select(
        "is_mature", hours_watched("viewer_sum").alias("hours_watched"), "share", "streamers"
    )


def language_hours(week: DataFrame) -> DataFrame:
    """Per broadcast language (exact text, '' and NULL kept): hours, channels, share."""
    grouped = week.groupBy("language").agg(
        F.sum("viewer_count").alias("viewer_sum"), F.count_distinct("user_id").alias("streamers")
    )
    total = week.agg(F.sum("viewer_count").alias("total_sum"))
    return _with_share(grouped, total).select(
        "language", hours_watched("viewer_sum").alias("hours_watched"), "streamers", "share"
    )


def streamer_game_mix(week: DataFrame) -> DataFrame:
    """Per channel and game: hours watched and the game's share of the channel's viewer-samples."""
    per_game = (
        week.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "game_id", "game_name")
        .agg(F.sum("viewer_count").alias("viewer_sum"))
    )
    channel_total = F.sum("viewer_sum").over(Window.partitionBy("user_id"))
    return per_game.select(
        "user_id",
        "game_id",
        "game_name",
        hours_watched("viewer_sum").alias("hours_watched"),
        ratio("viewer_sum", channel_total).alias("share"),
    )


def genre_hours(week: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per genre of the catalog: hours watched, games and channels.

    Rows of uncatalogued games, or games without genres, count under NULL. The
    week is reduced to (game, channel) partial sums before the catalog join, so
    the join sees one row per game and channel instead of every observation.
    """
    per_user = week.groupBy("game_id", "user_id").agg(F.sum("viewer_count").alias("viewer_sum"))
    genres = catalog.select("game_id", F.array_distinct("genres").alias("genres"))
    joined = per_user.join(genres, "game_id", "left")
    exploded = joined.select(
        F.explode(
            F.when(F.size(F.coalesce("genres", F.array())) > 0, F.col("genres")).otherwise(
                F.array(F.lit(None).cast("string"))
            )
        ).alias("genre"),
        "game_id",
        "user_id",
        "viewer_sum",
    )
    return exploded.groupBy("genre").agg(
        hours_watched(F.sum("viewer_sum")).alias("hours_watched"),
        F.count_distinct("game_id").alias("games"),
        F.count_distinct("user_id").alias("streamers"),
    )


def enrich_top_games(top_games_view: DataFrame, catalog: DataFrame) -> DataFrame:
    """Weekly game ranking with catalog metadata (NULL where the catalog has no row)."""
    meta = catalog.select(
        "game_id", F.col("name").alias("catalog_name"), "box_art_url", "igdb_id", "genres", "first_release"
    )
    return top_games_view.join(meta, "game_id", "left").select(*top_games_view.columns, *meta.columns[1:])


def game_language_pivot(week: DataFrame) -> DataFrame:
    """Per game, hours watched in each major language plus all others.

    Written as conditional sums in one aggregation rather than ``pivot``, which
    would need an extra pass to find the pivot values.
    """
    major = F.col("language").isin(*PIVOT_LANGUAGES)
    cells = [
        hours_watched(F.sum(F.when(F.col("language") == code, F.col("viewer_count")))).alias(f"hours_{code}")
        for code in PIVOT_LANGUAGES
    ]
    other = hours_watched(F.sum(F.when(~F.coalesce(major, F.lit(False)), F.col("viewer_count")))).alias("hours_other")
    return week.groupBy("game_id", "game_name").agg(*cells, other)


def hours_rollup(week: DataFrame) -> DataFrame:
    """Hours and distinct streams by (language, game), per language, and in total.

    ``level`` is 0 for detail rows, 1 for language subtotals, 2 for the grand total,
    so a NULL language or game in a detail row is never mistaken for a subtotal.
    """
    return (
        week.rollup("language", "game_id")
        .agg(
            F.grouping_id().alias("gid"),
            sum_hours("viewer_count").alias("hours_watched"),
            F.count_distinct("stream_id").alias("streams"),
        )
        .select(
            F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int").alias("level"),
            "language",
            "game_id",
            "hours_watched",
            "streams",
        )
    )


def top_games_by_language(week: DataFrame, n: int = 10) -> DataFrame:
    """The n most watched games within each language.

    Rows are first reduced to one per (language, game); the per-language window
    then ranks games, whose number per language is bounded by the catalog size.
    """
    per_game = week.groupBy("language", "game_id", "game_name").agg(sum_hours("viewer_count").alias("hours_watched"))
    order = [F.col("hours_watched").desc_nulls_last(), F.col("game_id").asc_nulls_first(), F.col("game_name").asc_nulls_first()]
    ranked = per_game.withColumn("position", F.row_number().over(Window.partitionBy("language").orderBy(*order)).cast("int"))
    return ranked.where(F.col("position") <= n).select("language", "position", "game_id", "game_name", "hours_watched")


def top_streamers_per_game(week: DataFrame, n: int = 10) -> DataFrame:
    """The n most watched channels within each game."""
    per_user = week.groupBy("game_id", "game_name", "user_id", "user_name").agg(
        sum_hours("viewer_count").alias("hours_watched"), F.max("viewer_count").alias("max_viewers")
    )
    order = [F.col("hours_watched").desc_nulls_last(), F.col("user_id").asc_nulls_first(), F.col("user_name").asc_nulls_first()]
    window = Window.partitionBy("game_id", "game_name").orderBy(*order)
    ranked = per_user.withColumn("position", F.row_number().over(window).cast("int"))
    return ranked.where(F.col("position") <= n).select(
        "game_id", "game_name", "position", "user_id", "user_name", "hours_watched", "max_viewers"
    )


def game_streamer_concentration(week: DataFrame) -> DataFrame:
    """Per game: number of channels and the share of its audience held by the top channel."""
    per_user = (
        week.where(F.col("user_id").isNotNull())
        .groupBy("game_id", "game_name", "user_id")
        .agg(F.sum("viewer_count").alias("viewer_sum"))
    )
    # The smallest (sum is NULL, -sum, user_id) is the largest sum, smallest id on ties;
    # a NULL sum orders after every number.
    best = F.min_by(
        F.struct("user_id", "viewer_sum"),
        F.struct(F.col("viewer_sum").isNull(), -F.col("viewer_sum"), F.col("user_id")),
    )
    per_game = per_user.groupBy("game_id", "game_name").agg(
        F.count(F.lit(1)).alias("channels"),
        best.alias("top"),
        F.sum("viewer_sum").alias("game_sum"),
    )
    return per_game.select(
        "game_id",
        "game_name",
        "channels",
        F.col("top.user_id").alias("top_user_id"),
        ratio("top.viewer_sum", "game_sum").alias("top_share"),
    )
