"""Queries whose result cannot be stated as exact SQL, checked against brute force,
round trips or held-out accuracy on the test tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F
from viewlens.functions.time import to_instant
from viewlens.operators import layers, metrics, models, rankings, serving
from viewlens.operators import sketches as sketch_operators
from viewlens.plans import analytics, dashboard, reference_sql, sketches, storage
from viewlens.plans import models as plans
from viewlens.sources import tables

UTC = timezone.utc


def test_approx_distinct_streamers(spark, sf001):
    approx = {(r.game_id, r.game_name): (r.observations, r.approx_streamers) for r in sketches.approx_distinct_streamers_per_game(spark, sf001).collect()}
    exact = {(r.game_id, r.game_name): (r.observations, r.streamers) for r in analytics.distinct_streamers_per_game(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    within = 0
    for key, (obs, est) in approx.items():
        true_obs, true = exact[key]
        assert obs == true_obs
        if true < 100:
            assert est == true
        within += abs(est - true) <= 0.05 * true
    assert within >= 0.99 * len(approx)


def test_channels_of_trailing_days(spark, sf001):
    history = dashboard.history_silver(spark, sf001)
    found = sketch_operators.trailing_channels(sketch_operators.daily_streamer_sketches(history), days=3).collect()
    rows, channels = Counter(), defaultdict(set)
    seen = history.select(F.to_date("timestamp").alias("day"), "game_id", "user_id").collect()
    last = max(r.day for r in seen)
    for r in seen:
        for later in range(3):
            day = r.day + timedelta(days=later)
            if day <= last:
                rows[day, r.game_id] += 1
                channels[day, r.game_id] |= {r.user_id} - {None}
    assert {(r.day, r.game_id): r.observations for r in found} == rows
    wrong = [r for r in found if abs(r.approx_channels - len(channels[r.day, r.game_id])) > 0.05 * len(channels[r.day, r.game_id])]
    assert len(wrong) <= 0.01 * len(found)
    assert all(r.approx_channels == len(channels[r.day, r.game_id]) for r in found if len(channels[r.day, r.game_id]) < 100)


def test_approx_quantiles_rank_error(spark, sf001):
    week = dashboard.trailing_week(spark, sf001).where(F.col("viewer_count").isNotNull())
    values = defaultdict(list)
    for r in week.select("game_id", "game_name", "viewer_count").collect():
        values[(r.game_id, r.game_name)].append(r.viewer_count)
    for r in sketches.approx_viewer_quantiles(spark, sf001).collect():
        xs = np.sort(values[(r.game_id, r.game_name)])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo, hi = np.searchsorted(xs, v, "left") + 1, np.searchsorted(xs, v, "right")
            assert lo <= hi and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters(spark, sf001):
    week = dashboard.trailing_week(spark, sf001).where(F.col("user_id").isNotNull() & F.col("viewer_count").isNotNull())
    sums = {r.user_id: r.s for r in week.groupBy("user_id").agg(F.sum("viewer_count").alias("s")).collect()}
    total = sum(sums.values())
    got = {r.user_id: r.approx_viewers for r in sketches.approx_top_streamers(spark, sf001).collect()}
    assert len(got) <= 200
    assert {u for u, s in sums.items() if s >= 0.005 * total} <= set(got)
    assert all(sums[u] >= 0.0025 * total for u in got)
    assert all(abs(v - sums[u]) <= 0.0005 * total for u, v in got.items())


def test_smoothing_matches_recursion(spark, sf001):
    gold = dashboard.history_gold(spark, sf001).collect()
    series = defaultdict(list)
    for r in gold:
        series[(r.game_id, r.game_name)].append((r.timestamp, r.total_viewer_count))
    expected = {}
    for key, points in series.items():
        s = None
        for ts, x in sorted(points):
            if x is not None:
                s = x if s is None else 0.3 * x + 0.7 * s
            expected[(ts, *key)] = s
    got = analytics.smoothed_game_viewers(spark, sf001).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r.timestamp, r.game_id, r.game_name)]
        assert (e is None and (r.smoothed is None or math.isnan(r.smoothed))) or abs(r.smoothed - e) < 1e-6 * max(1.0, abs(e))


def test_rank_history_equals_batch_leaderboards(spark, sf001):
    history = analytics.rank_history(spark, sf001).collect()
    instants = sorted({r.as_of for r in history})
    snapshots = storage.tables.snapshots(spark, sf001)
    for r_at in (instants[0], instants[len(instants) // 2], instants[-1]):
        cut = to_instant(r_at.replace(tzinfo=UTC))
        seen = snapshots.where((F.col("landed_at") <= F.lit(cut)) & (F.col("timestamp") <= F.lit(cut)))
        silver = storage.layers.silver_as_of(seen, cut)
        board = rankings.game_leaderboard(rankings.top_games(storage.layers.game_metrics(silver), "day", cut), 100)
        expected = sorted((b.position, b.game_id, b.Name, b["Hours Watched"], b.rank_by_hours_watched) for b in board.collect())
        got = sorted((h.position, h.game_id, h.game_name, h.hours_watched, h.rank_by_hours_watched) for h in history if h.as_of == r_at)
        assert got == expected


def test_rank_changes_follow_history(spark, sf001):
    changes = analytics.rank_changes(spark, sf001).collect()
    for r in changes:
        assert (r.moved is None) == (r.prev_rank is None)
        if r.moved is not None:
            assert r.moved == r.prev_rank - r.rank


def test_forecast_beats_yesterday_on_held_out_day(spark, sf001):
    held_out = datetime(2024, 3, 10, tzinfo=UTC)
    forecast = models.forecast_game_viewers(dashboard.history_gold(spark, sf001), held_out)
    gold = dashboard.history_gold(spark, sf001)
    slot = F.floor((F.unix_seconds("timestamp") - F.unix_seconds(F.date_trunc("day", "timestamp"))) / 900)
    actual = gold.where(F.to_date("timestamp") == F.lit(held_out.date())).groupBy("game_id", "game_name", slot.alias("slot")).agg(
        F.sum("total_viewer_count").alias("y")
    )
    yesterday = gold.where(F.to_date("timestamp") == F.lit(datetime(2024, 3, 9).date())).groupBy(
        "game_id", "game_name", slot.alias("slot")
    ).agg(F.sum("total_viewer_count").alias("d"))
    f = forecast.withColumn("slot", F.floor((F.unix_seconds("forecast_at") - F.unix_seconds(F.lit(held_out))) / 900))
    keys = ["game_id", "game_name", "slot"]
    joined = f.join(actual, keys, "left").join(yesterday, keys, "left").fillna(0, ["y", "d"])
    errors = joined.agg(
        F.avg(F.abs(F.col("forecast_viewers") - F.col("y"))).alias("model"), F.avg(F.abs(F.col("d") - F.col("y"))).alias("naive")
    ).first()
    assert errors.model <= errors.naive


def test_language_model_not_worse_than_majority(spark, sf001):
    report = models.title_language_model(dashboard.trailing_week_rows(spark, sf001)).collect()
    assert report and report[0].accuracy >= report[0].baseline_accuracy - 0.02
    assert sum(r.support for r in report) == sum(r.predicted for r in report)


def test_every_past_video_gets_a_language(spark, sf001):
    rows = plans.title_language_model(spark, sf001).collect()
    assert len({r.video_id for r in rows}) == len(rows) == tables.past_videos(spark, sf001).count()
    labelled = [r for r in rows if r.language]
    assert {r.predicted for r in rows} <= {r.language for r in labelled}
    assert sum(r.language == r.predicted for r in labelled) >= 0.85 * len(labelled)


def test_own_channel_has_no_part_in_a_title_language(spark):
    rows = [(1, "a", "hello", "en"), (2, "a", "hello", "en"), (3, "b", "hello", "de"), (4, None, None, None)]
    videos = spark.createDataFrame(rows, "video_id long, user_id string, title string, language string")
    found = {r.video_id: r.predicted for r in models.predict_title_languages(videos).collect()}
    assert found == {1: "de", 2: "de", 3: "en", 4: "en"}
    alone = models.predict_title_languages(videos.where("user_id = 'a'")).collect()
    assert [r.predicted for r in alone] == [None, None]


def test_clusters_assign_nearest_centre(spark, sf001):
    rows = models.game_audience_clusters(dashboard.history_gold(spark, sf001)).collect()
    hours = [f"h{h:02d}" for h in range(24)]
    members = defaultdict(list)
    for r in rows:
        members[r.cluster].append(np.array([r[h] for h in hours]))
    centres = {c: np.mean(v, axis=0) for c, v in members.items()}
    misplaced = 0
    for r in rows:
        x = np.array([r[h] for h in hours])
        assert abs(x.sum() - 1.0) < 1e-6 or x.sum() == 0
        best = min(centres, key=lambda c: np.sum((x - centres[c]) ** 2))
        misplaced += np.sum((x - centres[best]) ** 2) < np.sum((x - centres[r.cluster]) ** 2) - 1e-9
    assert misplaced <= 0.02 * len(rows)


def test_anomalies_flag_an_injected_spike(spark):
    # Made-up audience deltas: a steady broadcast with one inflated jump.
    rows = [("s", datetime(2024, 1, 1, i // 4, 15 * (i % 4), tzinfo=UTC), 100, 100 + i % 3, i % 3) for i in range(20)]
    rows.append(("s", datetime(2024, 1, 1, 6, 0, tzinfo=UTC), 101, 5000, 4899))
    deltas = spark.createDataFrame(rows, "stream_id string, timestamp timestamp, prev_viewers bigint, viewers bigint, delta bigint")
    flagged = models.audience_anomalies(deltas).collect()
    assert [(r.delta, r.kind) for r in flagged] == [(4899, "jump")]


def test_capture_round_trip(spark, sf001):
    landed = storage.capture_snapshots(spark, sf001)
    direct = storage.pages.capture(storage.tables.response_pages(spark, sf001))
    assert landed.exceptAll(direct).count() == 0 and direct.exceptAll(landed).count() == 0


def test_union_batches_counts(spark, sf001):
    both = analytics.union_batches(spark, sf001)
    pages = analytics.explode_pages(spark, sf001).count()
    assert both.count() == storage.tables.snapshots(spark, sf001).count() + pages
    assert both.where(F.col("landed_at").isNull()).count() >= pages


def test_page_schema_drift_counts(spark, sf001):
    drift = {(r.field, r.status): r.records for r in analytics.page_schema_drift(spark, sf001).collect()}
    records = analytics.explode_pages(spark, sf001).count()
    assert all(0 < n <= records for n in drift.values())


def test_share_history_equals_batch_share(spark, sf001):
    history = analytics.game_share_history(spark, sf001).collect()
    instants = sorted({r.as_of for r in history})
    snapshots = storage.tables.snapshots(spark, sf001)
    for r_at in (instants[1], instants[-1]):
        cut = to_instant(r_at.replace(tzinfo=UTC))
        seen = snapshots.where((F.col("landed_at") <= F.lit(cut)) & (F.col("timestamp") <= F.lit(cut)))
        silver = layers.silver_as_of(seen, cut)
        board = rankings.game_leaderboard(rankings.top_games(layers.game_metrics(silver), "day", cut), 8)
        expected = sorted(tuple(r) for r in serving.top_share(board, metrics.window_metrics(silver, "day", cut)).collect())
        got = sorted((h.position, h.name, h.hours_watched) for h in history if h.as_of == r_at)
        assert got == expected


def test_page_cursors_count_every_record(spark, sf001):
    cursors = storage.pages.page_cursors(storage.tables.response_pages(spark, sf001))
    assert cursors.agg(F.sum("records")).first()[0] == analytics.explode_pages(spark, sf001).count()
    # A made-up final page: records, then an empty pagination object.
    last = spark.createDataFrame(
        [(1, datetime(2024, 1, 1, tzinfo=UTC), 0, '{"data": [{"id": "1"}], "pagination": {}}')],
        "fetch_id bigint, polled_at timestamp, page_no int, body string",
    )
    row = storage.pages.page_cursors(last).first()
    assert (row.records, row.cursor) == (1, None)
