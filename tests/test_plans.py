"""Physical plans have the shape the design relies on."""

from __future__ import annotations

import re
from datetime import datetime, timezone

import pyarrow.parquet as pq

from viewlens.operators import layers, models, quality
from viewlens.plans import dashboard
from viewlens.session import configure, new_run_dir
from viewlens.sources import tables
from viewlens.streaming import live
from viewlens.streaming.lake import Lake, read_layer, write_batch


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_bounds_reach_the_scan(spark, sf001):
    text = plan(dashboard.window_metrics_week(spark, sf001))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp," in text


def test_leaderboard_is_a_top_k(spark, sf001):
    text = plan(dashboard.game_leaderboard(spark, sf001, "week", 100))
    assert "TakeOrderedAndProject" in text


def test_core_views_run_without_python(spark, sf001):
    for job in (dashboard.top_games_week, dashboard.top_streamers_week, dashboard.latest_metrics, dashboard.viewer_series):
        text = plan(job(spark, sf001))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text and "PythonUDF" not in text


def test_stored_layers_prune_dates(spark, sf001):
    lake = Lake(new_run_dir(spark, "lake"))
    rows = layers.with_snapshot_date(layers.silver_as_of(tables.snapshots(spark, sf001)))
    rows.write.partitionBy("snapshot_date").parquet(lake.table("silver"))
    recent = read_layer(spark, lake, "silver", since=datetime(2024, 3, 9, tzinfo=timezone.utc))
    text = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_date" in text and "2024-03-09" in text
    assert recent.select("snapshot_date").distinct().count() == 2


def test_date_folders_are_written_without_sorting(spark):
    folder = new_run_dir(spark, "dated")
    spark.sql(f"CREATE TABLE dated_rows (n LONG, day DATE) USING parquet PARTITIONED BY (day) LOCATION '{folder}'")
    try:
        text = spark.sql("EXPLAIN INSERT INTO dated_rows SELECT id, DATE'2024-01-01' + CAST(id AS INT) FROM range(9)").first()[0]
    finally:
        spark.sql("DROP TABLE dated_rows")
    assert "InsertIntoHadoopFsRelationCommand" in text and "Sort" not in text


def test_large_files_are_shared_out(spark, tmp_path):
    numbers = configure(spark).range(0, 3_000_000, 1, 1).selectExpr("xxhash64(id) AS n")
    numbers.write.parquet(str(tmp_path / "numbers"))
    (file,) = (tmp_path / "numbers").glob("*.parquet")
    assert pq.ParquetFile(file).num_row_groups > 1


def test_admission_and_parsing_are_compiled(spark, sf001):
    admitted = tables.snapshots(spark, sf001).where(layers.recent_at_refresh("2024-03-11"))
    (line,) = [x for x in plan(layers.to_silver(admitted)).splitlines() if "Filter (" in x]
    assert "*(" in line and "lambda" not in line


def test_titles_are_shuffled_whole(spark, sf001):
    text = plan(models.predict_title_languages(tables.past_videos(spark, sf001)))
    assert "hashpartitioning(channel" in text and not re.search(r"hashpartitioning\([^)]*\brun#", text)


def test_single_observations_are_not_shuffled(spark, sf001):
    lake = Lake(new_run_dir(spark, "lake"))
    rows = layers.to_silver(tables.snapshots(spark, sf001), keep=("landed_at",)).dropDuplicates(["timestamp", "stream_id"])
    write_batch(rows.select(*live.DEDUP_COLUMNS), lake.table("dedup"), 0)
    singles = plan(live.read_dedup(spark, lake)).split("SortAggregate")[0]
    assert "LeftAnti, BuildRight" in singles and "Exchange hashpartitioning" not in singles


def test_only_repeated_rows_are_compared_in_full(spark, sf001):
    text = plan(quality.duplicate_observations(tables.snapshots(spark, sf001)))
    below = text[text.rindex("title") :]
    assert "LeftSemi, BuildRight" in text and "SortMergeJoin LeftSemi" not in text and "Exchange hashpartitioning" not in below
