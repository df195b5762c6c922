"""The scheduled refresh: landed files -> bronze -> silver -> gold -> stored views.

Bronze and silver are Structured Streaming queries with a Parquet file sink and a
checkpoint, run with ``trigger(availableNow=True)``: each refresh reads exactly
the files and rows that are new since the last one, a rerun without new input
adds nothing, and a restart after a stop neither loses nor repeats rows.

Gold has no watermark: a late file must revise old snapshots. Its stream of new
silver rows goes to ``foreachBatch``, which recomputes gold for just the dates the
batch touched from stored silver and writes them as a new version of those date
partitions. That is exact for late rows and safe to replay (recomputing a date
twice gives the same rows), and it needs no state store.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.functions.time import TIMESCALES, admission_floor, run_instant, since, window_start
from viewlens.operators import layers, metrics, rankings
from viewlens.sources import pages, schemas
from viewlens.sources.landing import landing_parts, landing_stamp, read_snapshots, write_snapshots
from viewlens.streaming.lake import (
    VIEWS,
    Lake,
    expire_before,
    first_kept_date,
    mark_complete,
    matching_paths,
    new_version,
    newest_date,
    open_lake,
    read_layer,
    read_view,
    stored_batches,
    stream_layer,
    write_batch,
    write_dates,
    write_view,
)

# Upper bound of landed files per micro-batch, so one refresh after a long outage
# still runs in bounded batches.
MAX_FILES_PER_BATCH = 1000


def drain(query) -> list:
    """Wait for an availableNow query and return its progress reports."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return list(query.recentProgress)


def landing_stream(spark: SparkSession, landing: str, max_files: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """New snapshot files below ``landing`` (any folder depth), read with the declared schema.

    ``landed_at`` is the file's arrival: a ``landed_at`` column when the files carry
    one (an exported landing history), else the file's modification time.
    """
    files = read_snapshots(spark, landing, streaming=True, max_files=max_files)
    return files.withColumn("landed_at", F.coalesce(F.col("landed_at"), F.col("_metadata.file_modification_time")))


def ingest_bronze(spark: SparkSession, landing: str, lake: Lake, as_of: datetime | str | None = None, days: int | None = 7) -> list:
    """Append newly landed rows to bronze that were recent at their own refresh (``recent_at_refresh``).

    ``as_of`` is when this run takes place (default: now). Without ``days`` every row with a
    poll instant is kept.
    """
    landed = landing_stream(spark, landing)
    if days is None:
        admitted = layers.admit_recent(landed, None, None)
    else:
        admitted = landed.where(layers.recent_at_refresh(run_instant(as_of), days))
    rows = layers.with_snapshot_date(layers.project_bronze(admitted))
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", lake.checkpoint("bronze"))
        .partitionBy(schemas.PARTITION_COLUMN)
        .trigger(availableNow=True)
        .start(lake.table("bronze"))
    )
    return drain(query)


def refine_silver(spark: SparkSession, lake: Lake, strict_user_id: bool = False) -> dict[str, int]:
    """Append new valid bronze rows to silver; return rows read and failures per rule."""
    bronze = stream_layer(spark, lake, "bronze", MAX_FILES_PER_BATCH)
    rules = layers.rule_predicates(strict_user_id)
    observed = bronze.observe(
        "silver_rules", F.count(F.lit(1)).alias("rows"), *[F.count_if(~p).alias(n) for n, p in rules.items()]
    )
    silver = layers.with_snapshot_date(layers.to_silver(observed, strict_user_id))
    query = (
        silver.writeStream.format("parquet")
        .option("checkpointLocation", lake.checkpoint("silver"))
        .partitionBy(schemas.PARTITION_COLUMN)
        .trigger(availableNow=True)
        .start(lake.table("silver"))
    )
    counts = {"rows": 0, **{name: 0 for name in rules}}
    for progress in drain(query):
        row = progress.observedMetrics.get("silver_rules")
        if row is not None:
            for key in counts:
                counts[key] += int(row[key] or 0)
    return counts


def maintain_by_date(
    spark: SparkSession,
    lake: Lake,
    source: str,
    targets: dict[str, Callable[[DataFrame], DataFrame]],
) -> list:
    """Keep each target equal to its function of ``source`` per date, driven by the source's new rows.

    The distinct dates that new source rows touch (a short list: one per day of poll
    history) are recomputed from the stored source and written as a new version of those
    dates. All new files make one micro-batch, of which only the dates are read: with
    several, each would recompute the same dates in full.
    """

    def refresh_dates(batch: DataFrame, batch_id: int) -> None:
        dates = [r[0] for r in batch.select(schemas.PARTITION_COLUMN).distinct().collect()]
        if not dates:
            return
        stored = read_layer(spark, lake, source).where(F.col(schemas.PARTITION_COLUMN).isin(dates))
        for target, compute in targets.items():
            out = compute(stored)
            if schemas.PARTITION_COLUMN not in out.columns:
                out = layers.with_snapshot_date(out)
            write_dates(out, lake.table(target))

    query = (
        stream_layer(spark, lake, source)
        .writeStream.foreachBatch(refresh_dates)
        .option("checkpointLocation", lake.checkpoint(next(iter(targets))))
        .trigger(availableNow=True)
        .start()
    )
    return drain(query)


def update_names(spark: SparkSession, lake: Lake) -> list:
    """Append display names never seen before, from each micro-batch of new silver rows.

    A batch's distinct names are anti-joined (NULL equal to NULL) with the names of
    earlier batches, so the names table only ever grows by new names and the view
    of every distinct name never rescans silver. A replayed batch that already
    committed writes nothing.
    """
    path = lake.table("names")

    def store(batch: DataFrame, batch_id: int) -> None:
        done = stored_batches(spark, path)
        if batch_id in done:
            return
        fresh = batch.select("user_name").distinct()
        if done:
            seen = spark.read.parquet(*done.values()).select(F.col("user_name").alias("seen"))
            fresh = fresh.join(seen, fresh["user_name"].eqNullSafe(seen["seen"]), "left_anti")
        write_batch(fresh, path, batch_id)

    query = (
        stream_layer(spark, lake, "silver", MAX_FILES_PER_BATCH)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", lake.checkpoint("names"))
        .trigger(availableNow=True)
        .start()
    )
    return drain(query)


def update_gold(spark: SparkSession, lake: Lake) -> list:
    """Revise gold, and the daily totals behind the views, for every date that received new silver rows."""
    daily = {"game_days": rankings.game_days, "streamer_days": rankings.streamer_days}
    return maintain_by_date(spark, lake, "silver", {"gold": layers.game_metrics, **daily})


def window_days(spark: SparkSession, lake: Lake, name: str, compute: Callable[[DataFrame], DataFrame], start: datetime) -> DataFrame:
    """Daily totals of the trailing window from ``start`` on: the stored ones of its whole days,
    and those of its first day from the silver rows that lie in the window."""
    whole = read_layer(spark, lake, name, since=start + timedelta(days=1))
    silver = read_layer(spark, lake, "silver", since=start)
    first = silver.where((F.col(schemas.PARTITION_COLUMN) == F.lit(start.date())) & since("timestamp", start))
    return whole.unionByName(compute(first))


def compute_views(spark: SparkSession, lake: Lake, as_of: datetime | str | None = None) -> dict[str, DataFrame]:
    """The eleven views for one ``as_of`` (default: now), from the stored daily totals (lazy).

    Of silver, only the newest day and the first day of each window are read.
    """
    as_of = run_instant(as_of)
    games, streamers = (
        {scale: window_days(spark, lake, name, compute, window_start(as_of, scale)) for scale in TIMESCALES}
        for name, compute in (("game_days", rankings.game_days), ("streamer_days", rankings.streamer_days))
    )
    silver_all = read_layer(spark, lake, "silver")
    # The newest poll lies in the newest date partition, so only that day is scanned.
    newest = newest_date(silver_all)
    silver_newest = silver_all.where(F.col(schemas.PARTITION_COLUMN) == F.lit(newest)) if newest else silver_all
    names = stored_batches(spark, lake.table("names"))
    views: dict[str, DataFrame] = {}
    for name, (family, scale) in VIEWS.items():
        if family == "top_games":
            df = rankings.rank_games(rankings.merge_game_days(games[scale]))
        elif family == "top_streamers":
            df = rankings.rank_streamers(rankings.merge_streamer_days(streamers[scale]))
        elif family == "latest_stream_metrics" and scale is None:
            df = metrics.latest_metrics(silver_newest)
        elif family == "latest_stream_metrics":
            df = metrics.merge_window_metrics(games[scale])
        elif names:
            df = spark.read.parquet(*names.values())
        else:
            df = metrics.unique_streamers(silver_all)
        views[name] = df
    return views


def materialize_views(spark: SparkSession, lake: Lake, as_of: datetime | str | None = None) -> list[str]:
    """Recompute and store every view for one ``as_of`` (each superseded whole)."""
    written = []
    for name, df in compute_views(spark, lake, as_of).items():
        write_view(df, lake, name)
        written.append(name)
    return written


def refresh(spark: SparkSession, landing: str, lake: Lake, as_of: datetime | str | None = None) -> dict[str, int]:
    """One scheduled refresh as of ``as_of`` (default: now): drain new files through
    bronze, silver and gold, then recompute the views."""
    as_of = run_instant(as_of)
    ingest_bronze(spark, landing, lake, as_of)
    counts = refine_silver(spark, lake)
    update_gold(spark, lake)
    update_names(spark, lake)
    materialize_views(spark, lake, as_of)
    return counts


def capture_pages(spark: SparkSession, fetched: DataFrame, landing: str) -> None:
    """Land the records of API pages that have not been landed before.

    Landed files carry the page's ``fetch_id``, which no reader of snapshots sees. Only the
    folders of the pages' own polls can hold them already, so no others are looked through.
    All new pages land in one write: a body that is not valid JSON fails it, and nothing lands.
    """
    polls = fetched.select(*landing_parts("polled_at"), landing_stamp("polled_at").alias("poll")).distinct().collect()
    folders = [f for p in polls for f in matching_paths(spark, f"{landing}/year={p.year}/month={p.month}/day={p.day}/poll={p.poll}")]
    if folders:
        known = spark.read.schema("fetch_id long").option("recursiveFileLookup", "true").parquet(*folders)
        fetched = fetched.join(known.where("fetch_id IS NOT NULL").distinct(), "fetch_id", "left_anti")
    write_snapshots(pages.capture(fetched, keep=("fetch_id",)), landing, keep=("fetch_id",))


def refresh_with_pages(
    spark: SparkSession, fetched: DataFrame, landing: str, lake: Lake, as_of: datetime | str | None = None
) -> DataFrame:
    """From newly fetched API pages to the ranking of the day's games: land them, refresh, read the view.

    Pages that were landed by an earlier run are passed over, so a second run changes nothing.
    """
    capture_pages(spark, fetched, landing)
    refresh(spark, landing, lake, as_of)
    return read_view(spark, lake, "top_games", "day")


def rebuild(spark: SparkSession, landing: str, root: str) -> Lake:
    """Replace the stored tables below ``root`` by ones built from every landed row.

    The recency admission is off, so every row with a poll instant is kept. The rebuilt
    tables are filled by the same streams as the old ones, so scheduled refreshes carry on
    where the rebuild ended. ``open_lake`` finds them once they are complete; until then, and
    if the rebuild fails, it finds the old ones. Nothing of those is removed.
    """
    before = first_kept_date(spark, open_lake(spark, root))
    lake = Lake(f"{root}/rebuilt/{new_version()}")
    ingest_bronze(spark, landing, lake, days=None)
    refine_silver(spark, lake)
    update_gold(spark, lake)
    update_names(spark, lake)
    if before:
        expire_before(spark, lake, before)
    mark_complete(spark, lake)
    return lake


def retain_recent(spark: SparkSession, lake: Lake, as_of: datetime | str | None = None, days: int = 7) -> None:
    """Expire the dates of silver and gold older than as_of's UTC date minus ``days``.

    Windows inside the retention give the same results as before. Names once seen stay in
    the view of all names.
    """
    expire_before(spark, lake, admission_floor(run_instant(as_of), days).date())
