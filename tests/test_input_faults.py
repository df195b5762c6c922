"""Malformed pages, restored files, exact chart names, empty ids and missed polls."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from viewlens.functions.measures import valid_started_at
from viewlens.operators import models, sketches
from viewlens.plans import dashboard
from viewlens.sources import landing, pages, schemas


# Deliberately broken bodies, made up for the test.
@pytest.mark.parametrize("body", ["", '{"data": []} rest', '{"data": []}{"data": []}', '{"data": []},{}', "[1]"])
def test_anything_but_one_json_object_fails(spark, body):
    rows = spark.createDataFrame([(1, None, 0, body)], "fetch_id long, polled_at timestamp, page_no int, body string")
    for parse in (pages.explode_pages, pages.page_schema_drift, pages.page_cursors):
        with pytest.raises(Exception):
            parse(rows).collect()


def test_restored_file_with_an_old_time_is_read(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/stream_snapshots.parquet").limit(1).select(*[f.name for f in schemas.SNAPSHOTS.fields])
    root = str(tmp_path / "landing")
    for _ in range(2):
        rows.coalesce(1).write.mode("append").parquet(root)
    files = sorted(f for f in os.listdir(root) if f.endswith(".parquet"))
    os.utime(f"{root}/{files[0]}", (1_600_000_000, 1_600_000_000))
    query = (
        landing.read_snapshots(spark, root, streaming=True).writeStream.format("memory").queryName("restored")
        .option("checkpointLocation", str(tmp_path / "stream")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert spark.table("restored").count() == 2


@pytest.mark.parametrize("share", [dashboard.game_share, dashboard.streamer_share])
@pytest.mark.parametrize("timescale", ["hour", " Week", "Month", ""])
def test_charts_take_only_the_dashboard_spelling(spark, sf001, share, timescale):
    with pytest.raises(ValueError):
        share(spark, sf001, timescale)


def test_empty_channel_id_counts(spark):
    rows = spark.createDataFrame(
        [(dt.datetime(2024, 3, 5), "1", "a", x) for x in ("", "7", "7", None)], "timestamp timestamp, game_id string, game_name string, user_id string"
    )
    assert sketches.approx_distinct_streamers(rows).first()["approx_streamers"] == 2


def test_start_without_seconds_is_an_instant(spark):
    rows = spark.createDataFrame([("2024-03-10T12:00Z",), ("2024-03-10",)], "t string")
    assert [r[0] for r in rows.select(valid_started_at("t")).collect()] == [True, False]


def test_missed_poll_leaves_a_steady_forecast(spark):
    start = dt.datetime(2024, 3, 4)
    times = [start + dt.timedelta(minutes=15 * k) for k in range(7 * 96) if k not in (5, 96 * 6 + 7)]
    gold = spark.createDataFrame([(t, "1", "a", 100) for t in times], "timestamp timestamp, game_id string, game_name string, total_viewer_count long")
    found = models.forecast_game_viewers(gold, "2024-03-11T00:00:00Z").agg(F.min("forecast_viewers"), F.max("forecast_viewers"), F.count("*")).first()
    assert tuple(found) == (100, 100, 96)


def test_game_of_the_first_days_is_forecast(spark):
    rows = [(dt.datetime(2024, 2, 26) + dt.timedelta(hours=6 * k), "1" if k < 4 else "2", "a", 140) for k in range(14 * 4)]
    gold = spark.createDataFrame(rows, "timestamp timestamp, game_id string, game_name string, total_viewer_count long")
    count = lambda days: models.forecast_game_viewers(gold, "2024-03-11T00:00:00Z", days).where("game_id = '1'").count()
    assert (count(None), count(7)) == (96, 0)


def test_named_streamer_is_matched_exactly(spark, sf001):
    whole = dashboard.viewer_series_streamer(spark, sf001, None).count()
    assert 0 < dashboard.viewer_series_streamer(spark, sf001).count() <= whole
    assert dashboard.viewer_series_streamer(spark, sf001, "no' such % name").count() == 0
