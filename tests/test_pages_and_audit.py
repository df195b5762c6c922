"""Taking in API pages, and row accounting across the stored tables, on small rows made up for the tests."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone

import pytest

from test_refresh import captured
from viewlens.operators import audiences
from viewlens.plans import storage
from viewlens.session import new_run_dir
from viewlens.sources import landing, pages, schemas, tables
from viewlens.streaming import audit, pipeline
from viewlens.streaming.lake import Lake, read_layer, read_view

UTC = timezone.utc
AT = datetime(2024, 1, 10, 10, tzinfo=UTC)


def fetched(spark, bodies, first=0):
    rows = [(first + i, AT, i, b if isinstance(b, str) else json.dumps({"data": b})) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.RESPONSE_PAGES)


def test_unexpected_fields_are_rescued(spark):
    records = [
        {"id": "1", "viewer_count": 5, "tags": ["a", None], "is_mature": True, "user_name": None},
        {"id": 7, "viewer_count": "5", "tags": "a", "is_mature": 1, "user_name": ["x"]},
        {"viewer_count": 5.0, "tags": ["a", 1], "Id": 'q"\n[é]', "extra": None, "a.b": {"c": [1, "2", {}]}},
        {"viewer_count": 1 << 63, "tags": [], "is_mature": "true"},
    ]
    found = pages.rescue_records(fetched(spark, [records, "{}", []])).orderBy("position").collect()
    assert [r.position for r in found] == [0, 1, 2, 3]
    plain, retyped, extra, large = found
    assert (plain.id, plain.viewer_count, plain.tags, plain.is_mature, plain.rescued_fields, plain.rescued) == ("1", 5, ["a", None], True, [], None)
    assert (retyped.id, retyped.viewer_count, retyped.tags, retyped.is_mature) == (None,) * 4
    assert json.loads(retyped.rescued) == records[1] and retyped.rescued_fields == sorted(records[1])
    assert json.loads(extra.rescued) == records[2] and extra.rescued_fields == ["Id", "a.b", "extra", "tags", "viewer_count"]
    assert json.loads(large.rescued) == {"viewer_count": 1 << 63, "is_mature": "true"} and large.tags == []
    with pytest.raises(Exception, match="(?i)json|malformed"):
        pages.rescue_records(fetched(spark, ["{bad"])).collect()  # corrupted on purpose


def test_rows_stored_before_a_new_column_stay_readable(spark, tmp_path):
    fetched(spark, [[{"id": "1", "new": 2}]]).write.parquet(tables.table_path(str(tmp_path), "response_pages"))
    table = str(tmp_path / "records")
    old = spark.createDataFrame([(9, AT, 0, "old")], "fetch_id long, polled_at timestamp, position int, id string")
    old.write.parquet(table)
    found = {r.id: r for r in storage.ingest_evolving_pages(spark, str(tmp_path), table).collect()}
    assert found["old"].rescued is None and found["1"].rescued == '{"new":2}'


def test_pages_land_once_and_bad_ones_not_at_all(spark):
    root, lake = new_run_dir(spark, "landing"), Lake(new_run_dir(spark, "lake"))
    landing.write_snapshots(captured(spark, [{"stream_id": "a", "viewer_count": 10, "timestamp": AT}]), root)
    record = {"id": "b", "user_id": "2", "game_id": "7", "game_name": "G", "viewer_count": 30, "started_at": "2024-01-10T00:00:00Z"}
    as_of = datetime(2024, 1, 10, 12, tzinfo=UTC)
    for _ in range(2):
        top = pipeline.refresh_with_pages(spark, fetched(spark, [[record], [record]]), root, lake, as_of).collect()
        assert [(r.game_id, r.max_viewer_count, r.hours_watched) for r in top] == [("7", 70, 18)]
        assert read_layer(spark, lake, "silver").count() == 3
    with pytest.raises(Exception):
        pipeline.refresh_with_pages(spark, fetched(spark, [[record], "{bad"], first=5), root, lake, as_of)  # corrupted on purpose
    assert read_layer(spark, lake, "silver").count() == 3 and read_view(spark, lake, "top_games", "day").collect() == top


def test_lost_rows_show_in_the_reconciliation(spark):
    root, lake = new_run_dir(spark, "landing"), Lake(new_run_dir(spark, "lake"))
    old = datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        {"stream_id": "a", "viewer_count": 10, "timestamp": AT}, {"stream_id": "a", "viewer_count": 10, "timestamp": AT},
        {"stream_id": "b", "timestamp": AT}, {"stream_id": "c", "started_at": "unknown", "timestamp": AT},
        {"stream_id": "d", "timestamp": old}, {"stream_id": "e"},
    ]
    landing.write_snapshots(captured(spark, rows), root)
    as_of = datetime(2024, 1, 10, 12, tzinfo=UTC)
    pipeline.refresh(spark, root, lake, as_of)
    landed = landing.read_snapshots(spark, root)
    found = {r.day: tuple(r)[1:] for r in audit.reconcile_layers(spark, lake, landed, as_of).collect()}
    assert found == {AT.date(): (4, 0, 4, 1, 3, 20, 20, True), old.date(): (1, 1, 0, 0, 0, 0, 0, True), None: (1, 1, 0, 0, 0, 0, 0, True)}
    more = landed.unionByName(landed.where("stream_id = 'b'"))  # as if the tables had lost one of these
    balanced = {r.day: r.balanced for r in audit.reconcile_layers(spark, lake, more, as_of).collect()}
    assert balanced == {AT.date(): False, old.date(): True, None: True}


def test_missed_hours_of_absent_games(spark):
    at = lambda h, m=0: datetime(2024, 1, 10, h, m, tzinfo=UTC)
    gold = spark.createDataFrame(
        [(at(10), "1", None, 1, 40), (at(11), "1", None, 1, 80), (at(11), "2", "B", 1, 8), (at(13), "3", "C", 1, None)], schemas.GOLD
    )
    gaps = spark.createDataFrame([(at(10), at(11), 3), (at(11), at(12), 3)], "gap_start timestamp, gap_end timestamp, missed_polls long")
    found = {r.game_id: (r.measured_hours, r.missed_hours) for r in audiences.missed_poll_hours(gold, gaps).collect()}
    # Game 1: 3 polls from 40 to 80, then 3 from 80 to 0. Game 2: from 0 to 8 and back.
    assert found == {"1": (30.0, (180 + 120) / 4), "2": (2.0, (12 + 12) / 4), "3": (0.0, 0.0)}


def test_retention_and_related_games(spark):
    at = lambda d: datetime(2024, 1, d, 10, tzinfo=UTC)
    rows = [("u", "1", 1), ("u", "1", 1), ("u", "2", 3), ("v", "2", 1), ("v", "1", 2), ("w", "3", 2), (None, "3", 1), ("w", "", 4), ("x", None, 2)]
    silver = spark.createDataFrame([(u, g, at(d)) for u, g, d in rows], "user_id string, game_id string, timestamp timestamp")
    found = {(r.cohort_day, r.days_since): (r.cohort, r.active) for r in audiences.streamer_retention(silver).collect()}
    first, second = date(2024, 1, 1), date(2024, 1, 2)
    assert found == {(first, 0): (2, 2), (first, 1): (2, 1), (first, 2): (2, 1), (second, 0): (2, 2), (second, 2): (2, 1)}
    assert [tuple(r) for r in audiences.related_games(silver).collect()] == [("1", "2", 2, 2, 2, 1.0)]
