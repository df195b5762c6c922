"""Hand-made rows for the rules the test tables cannot pin down exactly."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from viewlens.functions.measures import format_count, hours_watched, parse_started_at, series_label
from viewlens.operators import layers, metrics, rankings, serving
from viewlens.sources.schemas import SNAPSHOTS

UTC = timezone.utc
AS_OF = datetime(2024, 1, 10, 12, 0, tzinfo=UTC)


def at(h: int, m: int = 0, s: int = 0, day: int = 10) -> datetime:
    return datetime(2024, 1, day, h, m, s, tzinfo=UTC)


def snapshot_rows(spark, rows):
    """Snapshot rows from dicts; unspecified columns are NULL (rows made up for the test)."""
    names = [f.name for f in SNAPSHOTS.fields]
    base = {"started_at": "2024-01-10T00:00:00Z", "landed_at": at(12)}
    return spark.createDataFrame([tuple({**base, **r}.get(n) for n in names) for r in rows], SNAPSHOTS)


def test_hours_round_half_up_once(spark):
    df = spark.createDataFrame([(1,), (2,), (6,), (10,), (None,)], "s bigint")
    assert [r[0] for r in df.select(hours_watched("s")).collect()] == [0, 1, 2, 3, None]


def test_rank_after_rounding_nulls_last(spark):
    rows = [("a", "A", 10), ("b", "B", 12), ("c", "C", 4), ("d", "D", None)]
    silver = spark.createDataFrame(
        [(g, at(11, 30), v, "u", "1", n, g, "en", at(0)) for g, n, v in rows],
        "stream_id string, timestamp timestamp, viewer_count bigint, user_name string, user_id string, "
        "game_name string, game_id string, language string, started_at timestamp",
    )
    top = rankings.top_games(layers.game_metrics(silver), "day", AS_OF)
    got = {r.game_id: (r.hours_watched, r.rank_by_hours_watched) for r in top.collect()}
    assert got == {"a": (3, 1), "b": (3, 1), "c": (1, 2), "d": (None, 3)}


def test_peaks_are_of_snapshot_totals(spark):
    snaps = snapshot_rows(
        spark,
        [
            {"stream_id": "s1", "user_id": "1", "game_id": "7", "game_name": "G", "viewer_count": 10, "timestamp": at(11, 30)},
            {"stream_id": "s2", "user_id": "2", "game_id": "7", "game_name": "G", "viewer_count": 20, "timestamp": at(11, 30)},
            {"stream_id": "s3", "user_id": "3", "game_id": "7", "game_name": "G", "viewer_count": 25, "timestamp": at(11, 45)},
        ],
    )
    gold = layers.game_metrics(layers.silver_as_of(snaps, AS_OF))
    row = rankings.top_games(gold, "day", AS_OF).first()
    assert (row.max_viewer_count, row.max_streamers_count, row.hours_watched) == (30, 2, 14)


def test_window_edges_inclusive_no_upper_bound(spark):
    snaps = snapshot_rows(
        spark,
        [
            {"stream_id": "a", "user_id": "1", "viewer_count": 1, "timestamp": at(10, 59, 59)},
            {"stream_id": "b", "user_id": "1", "viewer_count": 1, "timestamp": at(11)},
            {"stream_id": "c", "user_id": "1", "viewer_count": 1, "timestamp": at(12, 15)},
        ],
    )
    hour = rankings.trailing(layers.silver_as_of(snaps, AS_OF), "hour", AS_OF)
    assert sorted(r.stream_id for r in hour.collect()) == ["b", "c"]


def test_admission_edge(spark):
    snaps = snapshot_rows(
        spark,
        [
            {"stream_id": "old", "user_id": "1", "viewer_count": 1, "timestamp": datetime(2024, 1, 2, 23, 59, 59, tzinfo=UTC)},
            {"stream_id": "new", "user_id": "1", "viewer_count": 1, "timestamp": datetime(2024, 1, 3, 0, 0, tzinfo=UTC)},
        ],
    )
    silver = layers.silver_as_of(snaps, AS_OF)
    assert [r.stream_id for r in silver.collect()] == ["new"]
    assert rankings.trailing(silver, "week", AS_OF).count() == 0


def test_null_user_counts_viewers_not_streamers(spark):
    snaps = snapshot_rows(spark, [{"stream_id": "s", "user_id": None, "game_id": "7", "viewer_count": 8, "timestamp": at(11)}])
    gold = layers.game_metrics(layers.silver_as_of(snaps, AS_OF)).first()
    assert (gold.total_streamers, gold.total_viewer_count) == (0, 8)
    assert layers.silver_as_of(snaps, AS_OF, strict_user_id=True).count() == 0


@pytest.mark.parametrize("text", ["x", "", None, "unknown", "0000-00-00T00:00:00Z", "2024"])
def test_bad_started_at_dropped_without_error(spark, text):
    snaps = snapshot_rows(spark, [{"stream_id": "s", "user_id": "1", "viewer_count": 1, "timestamp": at(11), "started_at": text}])
    assert layers.silver_as_of(snaps, AS_OF).count() == 0


def test_started_at_parses_offsets(spark):
    df = spark.createDataFrame([("2024-03-01T18:02:11Z",), ("2024-03-01T20:02:11+02:00",)], "s string")
    values = [r[0] for r in df.select(parse_started_at("s")).collect()]
    assert values[0] == values[1] == datetime(2024, 3, 1, 18, 2, 11)


def test_repeats_counted_and_renames_split(spark):
    rows = [
        {"stream_id": "s", "user_id": "1", "user_name": "Ann", "viewer_count": 4, "timestamp": at(11)},
        {"stream_id": "s", "user_id": "1", "user_name": "Ann", "viewer_count": 4, "timestamp": at(11)},
        {"stream_id": "t", "user_id": "1", "user_name": "ann", "viewer_count": 4, "timestamp": at(11, 15)},
    ]
    top = rankings.top_streamers(layers.silver_as_of(snapshot_rows(spark, rows), AS_OF), "day", AS_OF)
    got = {r.user_name: r.hours_watched for r in top.collect()}
    assert got == {"Ann": 2, "ann": 1}


def test_blank_game_is_a_game(spark):
    rows = [{"stream_id": str(i), "user_id": "1", "game_id": g, "viewer_count": 1, "timestamp": at(11)} for i, g in enumerate(["", None, "7"])]
    latest = metrics.latest_metrics(layers.silver_as_of(snapshot_rows(spark, rows), AS_OF)).first()
    assert latest.unique_games == 2


def _board(spark, hours):
    rows = [(i + 1, f"g{i}", f"G{i}", h) for i, h in enumerate(hours)]
    return spark.createDataFrame(rows, "position int, game_id string, Name string, `Hours Watched` bigint")


def test_other_can_be_negative(spark):
    board = _board(spark, [1] * 8)
    totals = spark.createDataFrame([(4,)], "hours_watched bigint")
    share = {r.name: r.hours_watched for r in serving.top_share(board, totals).collect()}
    assert share["Other"] == -4 and len(share) == 9


def test_few_or_no_rows(spark):
    totals = spark.createDataFrame([(10,)], "hours_watched bigint")
    out = serving.top_share(_board(spark, [3, 2, 1]), totals).orderBy("position").collect()
    assert [(r.position, r.name, r.hours_watched) for r in out][-1] == (4, "Other", 4)
    empty_totals = spark.createDataFrame([(None,)], "hours_watched bigint")
    out = serving.top_share(_board(spark, []).limit(0), empty_totals).collect()
    assert [(r.position, r.name, r.hours_watched) for r in out] == [(1, "Other", 0)]


def test_empty_window_metrics(spark):
    snaps = snapshot_rows(spark, [{"stream_id": "s", "user_id": "1", "viewer_count": 1, "timestamp": at(1, day=5)}])
    row = metrics.window_metrics(layers.silver_as_of(snaps, AS_OF), "hour", AS_OF).first()
    assert tuple(row) == (None, 0, 0, None)


def test_series_sorted_by_instant_not_label(spark):
    rows = [
        {"stream_id": "a", "user_id": "1", "viewer_count": 1, "timestamp": datetime(2024, 1, 9, 23, 0, tzinfo=UTC)},
        {"stream_id": "b", "user_id": "1", "viewer_count": 2, "timestamp": datetime(2024, 1, 10, 1, 0, tzinfo=UTC)},
    ]
    series = metrics.viewer_series(layers.silver_as_of(snapshot_rows(spark, rows), AS_OF), AS_OF).collect()
    assert [r.label for r in series] == ["Jan 9 23:00", "Jan 10 01:00"]


def test_search_is_literal_prefix(spark):
    # Names made up for the test, including pattern characters and quotes.
    names = ["Ab_c", "abXc", "it's \"quoted\"", None]
    board = spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, Name string")
    assert [r.user_name for r in serving.search_streamers(board, "AB_").collect()] == ["Ab_c"]
    assert [r.user_name for r in serving.search_streamers(board, "IT'S \"").collect()] == ["it's \"quoted\""]
    assert serving.search_streamers(board, "").count() == 4
    assert serving.search_streamers(board, None).count() == 4


def test_label_and_count_formats(spark):
    df = spark.createDataFrame([(1234567, at(1, 2, day=9))], "n bigint, t timestamp")
    row = df.select(format_count("n"), series_label("t")).first()
    assert tuple(row) == ("1,234,567", "Jan 9 01:02")


def test_unknown_timescale_raises(spark):
    from viewlens.plans import dashboard

    with pytest.raises(ValueError):
        dashboard.game_leaderboard(spark, "/nonexistent", "Month")


def test_malformed_page_fails(spark):
    from viewlens.sources.pages import explode_pages

    # A deliberately corrupted page body, made up for the test.
    pages = spark.createDataFrame([(1, at(0), 0, "{bad")], "fetch_id bigint, polled_at timestamp, page_no int, body string")
    with pytest.raises(Exception):
        explode_pages(pages).collect()


def test_pages_explode_in_order(spark):
    from viewlens.sources.pages import explode_pages

    bodies = [
        "{}",
        '{"data": [{"viewer_count": 1000, "title": "a"}, {"viewer_count": 2000, "title": "b"}], "pagination": {"cursor": "1234"}}',
        '{"data": [{"viewer_count": 3000}, {"viewer_count": 4000, "tag_ids": ["x"]}], "pagination": {}}',
        '{"data": []}',
    ]
    pages = spark.createDataFrame(
        [(i, at(0), i, b) for i, b in enumerate(bodies)], "fetch_id bigint, polled_at timestamp, page_no int, body string"
    )
    out = explode_pages(pages).orderBy("page_no", "position").collect()
    assert [r.viewer_count for r in out] == [1000, 2000, 3000, 4000]
    assert [r.position for r in out] == [0, 1, 0, 1]
    assert out[2].title is None


def test_local_landing_date(spark):
    from viewlens.sources.landing import landing_parts

    df = spark.createDataFrame([(datetime(2024, 1, 10, 3, 0, tzinfo=UTC),)], "timestamp timestamp")
    assert tuple(df.select(*landing_parts()).first()) == (2024, 1, 9)


def test_name_history_merge_splits_runs_with_late_rows(spark):
    from viewlens.operators import broadcasts

    schema = "user_id string, user_name string, timestamp timestamp"
    first = [("1", "Ann", at(1)), ("1", "Ann", at(2)), ("1", "Ann", at(3)), ("2", "Bo", at(1))]
    late = [("1", "ann", at(2, 30)), ("1", "Ann", at(0, 30))]
    stored = broadcasts.streamer_name_history(spark.createDataFrame(first, schema))
    everything = spark.createDataFrame(first + late, schema)
    since = spark.createDataFrame(late, schema).groupBy("user_id").agg(F.min("timestamp").alias("t"))
    merged = broadcasts.merge_name_history(stored, everything, since)
    expected = broadcasts.streamer_name_history(everything)
    cols = ["user_id", "user_name", "valid_from", "valid_to", "is_current"]
    assert sorted(map(tuple, merged.select(*cols).collect())) == sorted(map(tuple, expected.select(*cols).collect()))
    runs = [(r.user_name, r.valid_from.hour) for r in expected.where("user_id = '1'").orderBy("valid_from").collect()]
    assert runs == [("Ann", 0), ("ann", 2), ("Ann", 3)]


def test_batch_search_matches_single_search(spark):
    # Names and search terms made up for the test: pattern characters, quotes, case, NULL.
    names = ["Ab_c", "abXc", "it's \"quoted\"", None, "ÄÖ", "aa"]
    board = spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, Name string")
    terms = ["AB_", "ab", "a", "", None, "IT'S", "äö", "zz", "Ab_c_longer"]
    requests = spark.createDataFrame(
        [(i, "streamer_list", t) for i, t in enumerate(terms)] + [(99, "viewers", "a")],
        "request_id bigint, view string, argument string",
    )
    got = sorted(tuple(r) for r in serving.batch_search(board, requests).collect())
    expected = sorted(
        (i, r.position, r.user_name) for i, t in enumerate(terms) for r in serving.search_streamers(board, t).collect()
    )
    assert got == expected
