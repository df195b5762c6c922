"""Dashboard serving: share charts, name search, request validation and batch answers.

Request text (streamer names, search terms) is only ever compared as column
values; it is never turned into query text.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.measures import has_prefix, series_label
from viewlens.functions.time import DASHBOARD_TIMESCALES

# Views that need a timescale, and the rest (which ignore it).
TIMESCALE_VIEWS = ("top_games", "top_streamers", "stream_metrics")
PLAIN_VIEWS = ("latest_metrics", "viewers", "streamer_list")


def top_share(board: DataFrame, window_totals: DataFrame, n: int = 8) -> DataFrame:
    """First ``n`` leaderboard rows plus an ``Other`` slice: site hours minus their sum.

    Hours are read as integers with NULL as 0. ``Other`` is not clamped, so it can
    be negative when the separately rounded parts exceed the rounded total. With an
    empty window the result is only ``Other`` = 0. Both inputs are bounded (n rows
    and one row), so the final combination never shuffles data of any size.
    """
    top = board.where(F.col("position") <= n).select(
        F.col("position").cast("int"),
        F.col("Name").alias("name"),
        F.coalesce(F.col("Hours Watched"), F.lit(0)).cast("bigint").alias("hours_watched"),
    )
    used = top.agg(F.count(F.lit(1)).alias("k"), F.coalesce(F.sum("hours_watched"), F.lit(0)).alias("used"))
    site = window_totals.select(F.coalesce(F.col("hours_watched"), F.lit(0)).cast("bigint").alias("site"))
    other = used.crossJoin(site).select(
        (F.col("k") + 1).cast("int").alias("position"),
        F.lit("Other").alias("name"),
        (F.col("site") - F.col("used")).cast("bigint").alias("hours_watched"),
    )
    return top.unionByName(other)


def search_streamers(board: DataFrame, term: str | None) -> DataFrame:
    """Leaderboard rows whose name starts with ``term``, case-insensitively, in position order.

    ``None`` or ``''`` keeps every row. A NULL name never matches a non-empty term.
    """
    rows = board if not term else board.where(has_prefix("Name", F.lit(term)))
    return rows.select("position", F.col("Name").alias("user_name")).orderBy("position")


def batch_search(board: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer every ``streamer_list`` request at once against one leaderboard.

    A term matches a name when it equals the lower-cased name's prefix of the
    same length, so the leaderboard is turned into its table of lower-cased
    prefixes (one row per name and prefix length, at most n names times their
    length) and requests are equi-joined to it on the lower-cased term: one hash
    lookup per request instead of a comparison with every name. The prefix table
    is bounded by the leaderboard size, so it is broadcast, and a popular term
    never concentrates in one task. Requests with no term get the whole board.
    """
    searches = requests.where(F.col("view") == "streamer_list").select("request_id", "argument")
    names = board.select("position", F.col("Name").alias("user_name"))
    lowered = F.lower(F.col("user_name"))
    prefixes = names.select(
        "position", "user_name", F.explode(F.sequence(F.lit(1), F.length(lowered))).alias("chars")
    ).select("position", "user_name", lowered.substr(F.lit(1), F.col("chars")).alias("prefix"))
    with_term = searches.where(F.col("argument") != "").select("request_id", F.lower("argument").alias("prefix"))
    matched = with_term.join(F.broadcast(prefixes.where(F.col("prefix") != "")), "prefix")
    everything = searches.where(F.col("argument").isNull() | (F.col("argument") == "")).crossJoin(F.broadcast(names))
    return matched.select("request_id", "position", "user_name").unionByName(
        everything.select("request_id", "position", "user_name")
    )


def request_is_invalid() -> F.Column:
    """True when a view needs a timescale and the given one is not exactly Hour, Day or Week."""
    ok = F.col("timescale").isin(*DASHBOARD_TIMESCALES)
    return F.col("view").isin(*TIMESCALE_VIEWS) & ~F.coalesce(ok, F.lit(False))


def reject_invalid_requests(requests: DataFrame) -> DataFrame:
    """Requests that would become broken queries, unchanged."""
    return requests.where(request_is_invalid()).select("request_id", "requested_at", "view", "timescale", "argument")


def request_mix(requests: DataFrame) -> DataFrame:
    """Requests per UTC hour, view and timescale as given, with invalid and session counts."""
    return requests.groupBy(F.date_trunc("hour", "requested_at").alias("hour"), "view", "timescale").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(request_is_invalid()).alias("invalid"),
        F.count_distinct("session_id").alias("sessions"),
    )


def requested_series(silver: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer every ``viewers`` request: the totals per snapshot from a week before it.

    The window has no upper bound, so a request matches a suffix of the series. Rows
    older than every window are not read. Totals per poll are taken for the whole site,
    and per name only for the names asked for; each request is then expanded to the UTC
    days from its window start to the newest day and equi-joined on day (and name), so
    the join emits only the rows it returns plus at most one partial day per request.
    """
    asks = requests.where(F.col("view") == "viewers").select(
        "request_id",
        (F.col("requested_at") - F.expr("INTERVAL 7 DAYS")).alias("start"),
        F.when(F.col("argument") != "", F.col("argument")).alias("name"),
    )
    silver = silver.where(F.col("timestamp") >= asks.select(F.min("start")).scalar())
    total = F.sum("viewer_count").alias("total_viewers")
    site = silver.groupBy("timestamp").agg(total)
    names = asks.where(F.col("name").isNotNull()).select(F.col("name").alias("user_name")).distinct()
    named = silver.join(names, "user_name", "left_semi").groupBy("timestamp", "user_name").agg(total)
    last_day = site.agg(F.max(F.to_date("timestamp")).alias("last_day"))
    first_day = F.to_date("start")
    days = asks.crossJoin(last_day).select(
        "request_id",
        "start",
        "name",
        F.explode(F.when(first_day <= F.col("last_day"), F.sequence(first_day, F.col("last_day")))).alias("day"),
    )
    site_rows = (
        days.where(F.col("name").isNull())
        .join(site.withColumn("day", F.to_date("timestamp")), "day")
        .where(F.col("timestamp") >= F.col("start"))
    )
    named_rows = (
        days.where(F.col("name").isNotNull())
        .join(named.withColumn("day", F.to_date("timestamp")).withColumnRenamed("user_name", "name"), ["day", "name"])
        .where(F.col("timestamp") >= F.col("start"))
    )
    cols = ["request_id", "timestamp", series_label("timestamp").alias("label"), "total_viewers"]
    return site_rows.select(*cols).unionByName(named_rows.select(*cols))


def positions(df: DataFrame, partition: list[str], order: list) -> DataFrame:
    """1-based position within each partition."""
    return df.withColumn("position", F.row_number().over(Window.partitionBy(*partition).orderBy(*order)).cast("int"))
