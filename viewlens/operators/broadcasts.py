"""Per-broadcast and per-channel timelines: summaries, game switches, audience deltas,
the current state of each broadcast, and the history of channel names.

Ordered work (neighbour comparisons, runs) uses windows partitioned by broadcast or
channel after reducing to one row per poll, so a partition holds at most one row
per poll of that broadcast or channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.measures import hours_watched


def _nulls_last(*cols: str) -> list:
    return [x for c in cols for x in (F.col(c).isNull(), F.col(c))]


def stream_summaries(silver: DataFrame) -> DataFrame:
    """One row per broadcast: who, when, how long, peak and mean audience, hours, games.

    Two grouped passes instead of several distinct aggregates (which Spark would
    expand into one copy of every row per distinct column): first per (broadcast,
    poll), which also collapses repeated rows map-side, then per broadcast, where
    the number of polls is a plain count. A broadcast's distinct games are a set
    bounded by the categories it played.
    """
    polls = silver.groupBy("stream_id", "timestamp").agg(
        F.min("user_id").alias("user_id"),
        F.min("started_at").alias("started_at"),
        F.max("viewer_count").alias("peak"),
        F.sum("viewer_count").alias("viewer_sum"),
        F.count("viewer_count").alias("viewer_rows"),
        F.collect_set("game_id").alias("games"),
    )
    per_stream = polls.groupBy("stream_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("started_at").alias("started_at"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max("peak").alias("peak_viewers"),
        F.sum("viewer_sum").alias("viewer_sum"),
        F.sum("viewer_rows").alias("viewer_rows"),
        F.array_distinct(F.flatten(F.collect_set("games"))).alias("games"),
    )
    return per_stream.select(
        "stream_id",
        "user_id",
        "started_at",
        "first_seen",
        "last_seen",
        "snapshots",
        "peak_viewers",
        F.when(F.col("viewer_rows") > 0, F.col("viewer_sum") / F.col("viewer_rows")).alias("avg_viewers"),
        hours_watched("viewer_sum").alias("hours_watched"),
        F.size("games").cast("bigint").alias("games"),
    )


def _per_poll_game(silver: DataFrame) -> DataFrame:
    """One observation per (broadcast, poll): the smallest (game_id, game_name), NULL first."""
    key = F.struct(F.col("game_id").isNotNull(), F.col("game_id"), F.col("game_name").isNotNull(), F.col("game_name"))
    return silver.groupBy("stream_id", "timestamp").agg(
        F.min_by(F.struct("game_id", "game_name"), key).alias("g"), F.min("user_id").alias("user_id")
    )


def game_switches(silver: DataFrame) -> DataFrame:
    """Category changes inside a broadcast between consecutive polls (NULL compared as a value)."""
    polls = _per_poll_game(silver)
    by_time = Window.partitionBy("stream_id").orderBy("timestamp")
    stream_user = F.min("user_id").over(Window.partitionBy("stream_id"))
    steps = polls.select(
        "stream_id",
        stream_user.alias("user_id"),
        F.col("timestamp").alias("switched_at"),
        F.lag("g").over(by_time).alias("prev"),
        "g",
        F.row_number().over(by_time).alias("n"),
    )
    changed = (F.col("n") > 1) & ~F.col("prev.game_id").eqNullSafe(F.col("g.game_id"))
    return steps.where(changed).select(
        "stream_id",
        "user_id",
        "switched_at",
        F.col("prev.game_id").alias("from_game_id"),
        F.col("prev.game_name").alias("from_game_name"),
        F.col("g.game_id").alias("to_game_id"),
        F.col("g.game_name").alias("to_game_name"),
    )


def viewer_deltas(silver: DataFrame) -> DataFrame:
    """Audience change of each broadcast from one of its polls to the next."""
    polls = silver.groupBy("stream_id", "timestamp").agg(F.max("viewer_count").alias("viewers"))
    by_time = Window.partitionBy("stream_id").orderBy("timestamp")
    steps = polls.select(
        "stream_id",
        "timestamp",
        F.lag("timestamp").over(by_time).alias("prev_timestamp"),
        "viewers",
        F.lag("viewers").over(by_time).alias("prev_viewers"),
    )
    return steps.where(F.col("prev_timestamp").isNotNull()).withColumn(
        "delta", F.col("viewers") - F.col("prev_viewers")
    )


# Current-state columns of a broadcast, in output order.
STATE_COLUMNS = (
    "stream_id",
    "first_seen",
    "last_seen",
    "observations",
    "user_id",
    "user_name",
    "game_id",
    "game_name",
    "viewer_count",
    "started_at",
)


def _latest_key() -> F.Column:
    """Orders candidate rows: newest poll, largest audience, then smallest game, name, channel (NULL last)."""
    return F.struct(
        -F.unix_micros("timestamp"),
        F.col("viewer_count").isNull(),
        -F.col("viewer_count"),
        *_nulls_last("game_id", "user_name", "user_id", "game_name"),
    )


def stream_state(silver: DataFrame) -> DataFrame:
    """One current row per broadcast from a set of observations."""
    latest = F.min_by(F.struct("user_id", "user_name", "game_id", "game_name", "viewer_count"), _latest_key())
    agg = silver.groupBy("stream_id").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("observations"),
        latest.alias("l"),
        F.min("started_at").alias("started_at"),
    )
    return agg.select(
        "stream_id",
        "first_seen",
        "last_seen",
        "observations",
        *[F.col(f"l.{c}").alias(c) for c in ("user_id", "user_name", "game_id", "game_name", "viewer_count")],
        "started_at",
    )


def merge_stream_state(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert a batch's per-broadcast state into the stored state.

    Rows are combined per stream_id: counts add, instants take min/max, and the
    descriptive columns come from the newest poll, so a late, older row never
    overwrites a newer one. Merging is associative, so any split of the input into
    batches gives the same table.
    """
    both = state.select(*STATE_COLUMNS).unionByName(updates.select(*STATE_COLUMNS))
    key = F.struct(
        -F.unix_micros("last_seen"),
        F.col("viewer_count").isNull(),
        -F.col("viewer_count"),
        *_nulls_last("game_id", "user_name", "user_id", "game_name"),
    )
    latest = F.min_by(F.struct("user_id", "user_name", "game_id", "game_name", "viewer_count"), key)
    agg = both.groupBy("stream_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("observations").alias("observations"),
        latest.alias("l"),
        F.min("started_at").alias("started_at"),
    )
    return agg.select(
        "stream_id",
        "first_seen",
        "last_seen",
        "observations",
        *[F.col(f"l.{c}").alias(c) for c in ("user_id", "user_name", "game_id", "game_name", "viewer_count")],
        "started_at",
    )


def streamer_name_history(silver: DataFrame) -> DataFrame:
    """Slowly changing dimension of display names: one row per run of a name.

    Rows of a channel are ordered by (timestamp, user_name); a run is a maximal
    stretch with the same name. A run starts where the name differs from the previous
    row's (a lag comparison); each run's start and the next run's start give the validity interval.
    Partitions are one channel's rows.
    """
    # Repeats of a (channel, poll, name) never change the runs, so they are collapsed
    # first: a channel's partition then holds at most one row per poll and name.
    rows = silver.where(F.col("user_id").isNotNull()).select("user_id", "user_name", "timestamp").distinct()
    order = Window.partitionBy("user_id").orderBy("timestamp", F.col("user_name").asc_nulls_first())
    same_as_previous = F.lag("user_name").over(order).eqNullSafe(F.col("user_name"))
    flagged = rows.withColumn("starts", (F.row_number().over(order) == 1) | ~same_as_previous)
    runs = flagged.where("starts").select("user_id", "user_name", F.col("timestamp").alias("valid_from"))
    by_start = Window.partitionBy("user_id").orderBy("valid_from", F.col("user_name").asc_nulls_first())
    return runs.select(
        "user_id",
        "user_name",
        "valid_from",
        F.lead("valid_from").over(by_start).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_name_history(stored: DataFrame, rows: DataFrame, since: DataFrame) -> DataFrame:
    """Re-derive the name runs of channels that received rows, from their earliest new row on.

    ``stored`` holds the current runs, ``since`` one row per touched channel with
    ``t``, the earliest instant among its new rows, and ``rows`` the channel's
    stored rows from ``t`` on (old and new). Runs that start before ``t`` are
    unchanged; the row just before ``t`` belongs to the last of them, so its name
    decides whether the first row from ``t`` starts a new run. Only the rows from
    ``t`` on are read again, so a late file costs the days it touches, not the
    channel's whole history.
    """
    keep_cols = ["user_id", "user_name", "valid_from"]
    untouched = stored.join(since, "user_id", "left_anti").select(*keep_cols, "valid_to", "is_current")
    prefix = stored.join(since, "user_id").where(F.col("valid_from") < F.col("t")).select(*keep_cols)
    before = prefix.groupBy("user_id").agg(
        F.max_by("user_name", F.struct("valid_from", F.col("user_name").isNotNull(), "user_name")).alias("prev_name"),
        F.lit(True).alias("has_prefix"),
    )
    tail = (
        rows.where(F.col("user_id").isNotNull())
        .join(since, "user_id")
        .where(F.col("timestamp") >= F.col("t"))
        .select("user_id", "user_name", "timestamp")
        .distinct()
        .join(before, "user_id", "left")
    )
    order = Window.partitionBy("user_id").orderBy("timestamp", F.col("user_name").asc_nulls_first())
    first = F.row_number().over(order) == 1
    previous = F.when(first, F.col("prev_name")).otherwise(F.lag("user_name").over(order))
    same = F.when(first & F.col("has_prefix").isNull(), F.lit(False)).otherwise(previous.eqNullSafe(F.col("user_name")))
    starts = tail.withColumn("starts", ~same).where("starts").select(*keep_cols[:2], F.col("timestamp").alias("valid_from"))
    runs = prefix.unionByName(starts)
    by_start = Window.partitionBy("user_id").orderBy("valid_from", F.col("user_name").asc_nulls_first())
    rebuilt = runs.withColumn("valid_to", F.lead("valid_from").over(by_start)).withColumn(
        "is_current", F.col("valid_to").isNull()
    )
    return untouched.unionByName(rebuilt)
