"""Capture and data-quality audits: repeats, missed polls, landing delays, renames,
category name drift, uncatalogued categories and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from viewlens.functions.measures import hours_watched
from viewlens.functions.time import utc_date
from viewlens.session import new_run_dir

# A poll is expected every 15 minutes; a break longer than this is a gap.
POLL_SECONDS = 900
GAP_SECONDS = 20 * 60
# A landed file is late when it arrives more than this long after its poll.
LATE_SECONDS = 3600


def observation_hash() -> F.Column:
    """Equal for all copies of one observation: a hash of its (poll, stream)."""
    return F.xxhash64("timestamp", "stream_id")


def repeated_observations(rows: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Hashes of the observations that occur more than once in ``rows``, or in both ``rows`` and ``seen``.

    Few observations are repeated, so only their hashes are shuffled to find them. The
    result is stored: its size is then known, and while it is small, whole rows are compared
    with it where they are.
    """
    keys = rows.select(observation_hash().alias("key"), F.lit(1).alias("new"))
    if seen is not None:
        keys = keys.unionAll(seen.select(observation_hash(), F.lit(0)))
    counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("new").alias("new"))
    folder = new_run_dir(rows.sparkSession, "repeated")
    counts.where("n > 1 AND new = 1").select("key").write.parquet(folder)
    return rows.sparkSession.read.schema("key long").parquet(folder)


def duplicate_observations(snapshots: DataFrame) -> DataFrame:
    """(timestamp, stream_id) pairs listed more than once: copies, landings, identical or not.

    ``identical`` is true when all copies agree on every column except landed_at
    (NULLs equal). Hashes of the keys tell which rows are repeated; only these are then
    counted per landed file and per distinct content (the copies are identical exactly when
    there is one). NULL poll instants are a key value like any other.
    """
    keys = ["timestamp", "stream_id"]
    content = [c for c in snapshots.columns if c != "landed_at"]
    rows = snapshots.join(repeated_observations(snapshots), observation_hash() == F.col("key"), "left_semi")
    per_key = (
        rows.groupBy(*keys, "landed_at")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*keys)
        .agg(F.sum("n").alias("copies"), F.count("landed_at").alias("landings"))
        .where(F.col("copies") > 1)
    )
    contents = (
        rows.groupBy(*content)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("contents"))
        .select(F.col("timestamp").alias("c_ts"), F.col("stream_id").alias("c_id"), "contents")
    )
    joined = per_key.join(
        contents, F.col("timestamp").eqNullSafe(F.col("c_ts")) & F.col("stream_id").eqNullSafe(F.col("c_id")), "left"
    )
    return joined.select(*keys, "copies", "landings", (F.col("contents") == 1).alias("identical"))


def snapshot_gaps(snapshots: DataFrame) -> DataFrame:
    """Breaks of more than 20 minutes between consecutive poll instants.

    Poll instants are reduced to distinct values first (a few per hour of history)
    before the ordered window compares neighbours.
    """
    polls = snapshots.where(F.col("timestamp").isNotNull()).select("timestamp").distinct()
    nxt = F.lead("timestamp").over(Window.orderBy("timestamp"))
    pairs = polls.select(F.col("timestamp").alias("gap_start"), nxt.alias("gap_end"))
    seconds = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return pairs.where(seconds > GAP_SECONDS * 1_000_000).select(
        "gap_start",
        "gap_end",
        (F.round(seconds / F.lit(POLL_SECONDS * 1_000_000.0)) - 1).cast("bigint").alias("missed_polls"),
    )


def snapshot_sizes(snapshots: DataFrame) -> DataFrame:
    """Per poll: rows, distinct streams, repeats, viewers, landed files and their arrival span."""
    return (
        snapshots.where(F.col("timestamp").isNotNull())
        .groupBy("timestamp")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("stream_id").alias("streams"),
            F.sum("viewer_count").alias("total_viewers"),
            F.count_distinct("landed_at").alias("files"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .select(
            "timestamp",
            "rows",
            "streams",
            (F.col("rows") - F.col("streams")).alias("repeats"),
            "total_viewers",
            "files",
            "first_landed",
            "last_landed",
        )
    )


def profile_landing(snapshots: DataFrame) -> DataFrame:
    """Per UTC date of arrival and column: rows, NULLs, blanks, distinct values, and values never seen before.

    One scan: every row is turned into one entry per column, and entries are counted by day,
    column and value before they are shuffled, so a value that most rows share costs one row
    per task. The day a value was first seen is a minimum over its days, which are few. A
    blank is the empty text or the empty list.
    """
    lists = [f.name for f in snapshots.schema.fields if isinstance(f.dataType, ArrayType)]
    text = lambda name: F.to_json(name) if name in lists else F.col(name).cast("string")
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), text(c).alias("value")) for c in snapshots.columns])
    values = (
        snapshots.select(utc_date("landed_at").alias("day"), F.inline(entries))
        .groupBy("day", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("first_day", F.min("day").over(Window.partitionBy("column_name", "value")))
    )
    blank = F.col("value") == F.when(F.col("column_name").isin(lists), "[]").otherwise("")
    rows_where = lambda test: F.sum(F.when(test, F.col("n")).otherwise(0))
    return values.groupBy("day", "column_name").agg(
        F.sum("n").alias("rows"),
        rows_where(F.col("value").isNull()).alias("nulls"),
        rows_where(blank).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.count_if(F.col("value").isNotNull() & (F.col("day") == F.col("first_day"))).alias("new_values"),
    )


def landing_lag(snapshots: DataFrame) -> DataFrame:
    """Per landed file (poll, arrival): rows, whole seconds of delay, late flag."""
    files = snapshots.where(F.col("timestamp").isNotNull()).groupBy("timestamp", "landed_at").agg(
        F.count(F.lit(1)).alias("rows")
    )
    lag = F.floor((F.unix_micros("landed_at") - F.unix_micros("timestamp")) / F.lit(1_000_000)).cast("bigint")
    return files.select("timestamp", "landed_at", "rows", lag.alias("lag_seconds")).withColumn(
        "is_late", F.col("lag_seconds") > LATE_SECONDS
    )


def streamer_renames(silver: DataFrame) -> DataFrame:
    """Channels seen under two or more display names, one row per (channel, name)."""
    names = (
        silver.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "user_name")
        .agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"), F.count(F.lit(1)).alias("rows"))
    )
    per_user = Window.partitionBy("user_id")
    return (
        names.withColumn("names", F.count("user_name").over(per_user))
        .withColumn("lower_names", F.size(F.collect_set(F.lower("user_name")).over(per_user)))
        .where(F.col("names") >= 2)
        .select("user_id", "user_name", "first_seen", "last_seen", "rows", (F.col("lower_names") == 1).alias("case_only"))
    )


def game_name_drift(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Categories seen under two or more names, one row per (category, name), with the catalog name."""
    names = (
        silver.where(F.col("game_id").isNotNull() & F.col("game_name").isNotNull())
        .groupBy("game_id", "game_name")
        .agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"), F.count(F.lit(1)).alias("rows"))
    )
    drifting = names.withColumn("names", F.count(F.lit(1)).over(Window.partitionBy("game_id"))).where(F.col("names") >= 2)
    current = catalog.select("game_id", F.col("name").alias("catalog_name"))
    return drifting.join(current, "game_id", "left").select(
        "game_id",
        "game_name",
        "first_seen",
        "last_seen",
        "rows",
        "catalog_name",
        F.coalesce(F.col("game_name") == F.col("catalog_name"), F.lit(False)).alias("is_current"),
    )


def uncatalogued_games(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Categories with rows but no catalog entry, with their audience and names used.

    Rows are reduced per (category, name) before the anti-join with the catalog.
    """
    per_name = (
        silver.where(F.col("game_id").isNotNull() & (F.col("game_id") != ""))
        .groupBy("game_id", "game_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("viewer_count").alias("viewer_sum"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    missing = per_name.join(catalog.select("game_id"), "game_id", "left_anti")
    return missing.groupBy("game_id").agg(
        F.array_sort(F.collect_set("game_name")).alias("names"),
        F.sum("rows").alias("rows"),
        hours_watched(F.sum("viewer_sum")).alias("hours_watched"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


# Ordering that picks the kept copy of a repeated observation: largest viewers
# (NULL last), then smallest user_id, game_id, user_name, game_name (NULL last);
# language and started_at settle copies equal in all of those.
COPY_TIE_BREAKS = ("user_id", "game_id", "user_name", "game_name", "language", "started_at")


def _copy_rank_key() -> F.Column:
    return F.struct(
        F.col("viewer_count").isNull(),
        -F.col("viewer_count"),
        *[x for c in COPY_TIE_BREAKS for x in (F.col(c).isNull(), F.col(c))],
    )


def dedup_observations(silver: DataFrame) -> DataFrame:
    """One silver row per (timestamp, stream_id), keeping the preferred copy.

    ``min_by`` over the preference key is an ordinary aggregate with partial
    aggregation, so a heavily repeated key costs one partial row per task.
    """
    cols = silver.columns
    kept = silver.groupBy("timestamp", "stream_id").agg(F.min_by(F.struct(*cols), _copy_rank_key()).alias("row"))
    return kept.select(*[F.col(f"row.{c}").alias(c) for c in cols])
