"""The replayed result cache against a plain dictionary, over a log made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from viewlens.functions.time import last_refresh, next_refresh
from viewlens.operators import result_cache

START = datetime(2024, 3, 9, tzinfo=timezone.utc)
LOG = "request_id long, requested_at timestamp, session_id string, view string, timescale string, argument string"
VIEWS = ("top_games", "top_streamers", "stream_metrics", "latest_metrics", "viewers", "streamer_list", "unknown")


def by_dictionary(log):
    """The same rules, one request after another."""
    stored, found = {}, {}

    def ask(name, at):
        if name in stored and at - stored[name][0] < timedelta(hours=2):
            return True, stored[name][1]
        stored[name] = (at, at)
        return False, at

    for request_id, at, _, view, timescale, argument in sorted(log, key=lambda r: (r[1], r[0])):
        if view == "unknown" or (view in VIEWS[:3] and timescale not in ("Hour", "Day", "Week")):
            continue
        detail = timescale if view in VIEWS[:3] else argument if view != "latest_metrics" else None
        hit, queried = ask((view, detail), at)
        runs = not hit
        if view == "streamer_list" and not hit:
            fresh, queried = ask(("top_streamers", "Week"), at)
            stored[view, detail] = (at, queried)
            runs = not fresh
        found[request_id] = (hit, runs, queried)
    return found


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_cache_equals_a_dictionary(spark, batch_rows):
    rng = random.Random(5)
    log = [
        (k, START + timedelta(minutes=rng.randrange(2_000)), "s", rng.choice(VIEWS), rng.choice(["Hour", "Week", "week", None]), rng.choice([None, "", "a", "A"]))
        for k in range(3_000)
    ]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        rows = result_cache.replay_cache(spark.createDataFrame(log, LOG)).selectExpr("*", "unix_micros(queried_at) AS micros").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    micros = lambda t: (t - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
    expected = {k: (hit, runs, micros(at)) for k, (hit, runs, at) in by_dictionary(log).items()}
    assert len(rows) == len(expected)
    assert {r.request_id: (r.hit, r.runs_query, r.micros) for r in rows} == expected


def test_empty_log_and_no_stored_polls(spark, sf001):
    snapshots = spark.read.parquet(f"{sf001}/stream_snapshots.parquet").limit(0)
    one = spark.createDataFrame([(1, START, "s", "latest_metrics", None, None)], LOG)
    assert result_cache.replay_cache(one.limit(0)).count() == 0
    (row,) = result_cache.answer_freshness(one, snapshots).collect()
    assert row.newest_snapshot is None and row.age_seconds is None


def test_refreshes_around_an_instant(spark):
    # Clocks in Chicago go forward on 10 March 2024: six local hours are five hours there.
    rows = spark.sql("SELECT explode(array('2024-03-10 06:10:01', '2024-03-10 06:10:00', '2024-03-10 11:10:02')) AS t").selectExpr("CAST(t AS timestamp) AS t")
    found = [tuple(map(str, r)) for r in rows.select(last_refresh("t").cast("string"), next_refresh("t").cast("string")).collect()]
    assert found == [
        ("2024-03-10 06:10:01", "2024-03-10 06:10:01"),
        ("2024-03-10 00:10:01", "2024-03-10 06:10:01"),
        ("2024-03-10 11:10:01", "2024-03-10 17:10:01"),
    ]
