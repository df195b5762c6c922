"""The incremental refresh on hand-made landing files: late rows, reruns and stored views."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from viewlens.functions.time import next_refresh, window_start
from viewlens.operators import layers, metrics, quality, rankings
from viewlens.session import new_run_dir
from viewlens.sources import landing, pages
from viewlens.sources.schemas import CAPTURED
from viewlens.streaming import live, pipeline
from viewlens.streaming.lake import Lake, matching_paths, open_lake, read_layer, read_view

UTC = timezone.utc


def captured(spark, rows):
    """Captured snapshot rows (made up for the test); unspecified columns are NULL."""
    names = [f.name for f in CAPTURED.fields]
    base = {"user_id": "1", "user_name": "Ann", "game_id": "7", "game_name": "G", "started_at": "2024-01-10T00:00:00Z"}
    return spark.createDataFrame([tuple({**base, **r}.get(n) for n in names) for r in rows], CAPTURED)


def test_late_file_revises_gold_once(spark):
    root = new_run_dir(spark, "landing")
    lake = Lake(new_run_dir(spark, "lake"))
    t1, t2 = datetime(2024, 1, 10, 10, 0, tzinfo=UTC), datetime(2024, 1, 10, 10, 15, tzinfo=UTC)
    as_of = datetime(2024, 1, 10, 12, 0, tzinfo=UTC)
    first = captured(spark, [{"stream_id": "a", "viewer_count": 10, "timestamp": t1}, {"stream_id": "b", "viewer_count": 5, "timestamp": t2}])
    landing.write_snapshots(first, root)
    pipeline.refresh(spark, root, lake, as_of)
    late = captured(spark, [{"stream_id": "c", "user_id": "2", "viewer_count": 7, "timestamp": t1}])
    landing.write_snapshots(late, root)
    counts = pipeline.refresh(spark, root, lake, as_of)
    rerun = pipeline.refresh(spark, root, lake, as_of)
    assert counts["rows"] == 1 and rerun["rows"] == 0
    gold = {(r.timestamp.hour, r.timestamp.minute): (r.total_streamers, r.total_viewer_count) for r in read_layer(spark, lake, "gold").collect()}
    assert gold == {(10, 0): (2, 17), (10, 15): (1, 5)}
    expected = layers.game_metrics(layers.silver_as_of(first.unionByName(late), as_of)).collect()
    assert sorted(map(tuple, expected)) == sorted(
        tuple(r) for r in read_layer(spark, lake, "gold").select("timestamp", "game_id", "game_name", "total_streamers", "total_viewer_count").collect()
    )
    assert read_layer(spark, lake, "bronze").count() == 3
    top = read_view(spark, lake, "top_games", "day").first()
    assert (top.hours_watched, top.max_viewer_count, top.max_streamers_count) == (6, 17, 2)
    assert read_view(spark, lake, "latest_stream_metrics").first().total_viewers == 5
    assert sorted(r.user_name for r in read_view(spark, lake, "unique_streamers").collect()) == ["Ann"]


def test_malformed_page_lands_nothing(spark):
    root = new_run_dir(spark, "landing")
    # A good page and a deliberately corrupted one, made up for the test.
    bodies = ['{"data": [{"id": "1", "viewer_count": 3}]}', "{bad"]
    raw = spark.createDataFrame(
        [(i, datetime(2024, 1, 10, 3, tzinfo=UTC), i, b) for i, b in enumerate(bodies)],
        "fetch_id bigint, polled_at timestamp, page_no int, body string",
    )
    try:
        landing.write_snapshots(pages.capture(raw), root)
    except Exception:
        pass
    else:
        raise AssertionError("a malformed page must fail the capture")
    landed = [f for _, _, names in os.walk(root.removeprefix("file:")) for f in names if f.endswith(".parquet")]
    assert landed == []


def test_landing_folders_use_local_date(spark):
    root = new_run_dir(spark, "landing")
    rows = captured(spark, [{"stream_id": "a", "viewer_count": 1, "timestamp": datetime(2024, 1, 10, 3, tzinfo=UTC)}])
    landing.write_snapshots(rows, root)
    files = spark.read.parquet(root).inputFiles()
    assert all("/year=2024/month=1/day=9/poll=2024-01-09_21-00-00/" in f for f in files)
    back = landing.read_snapshots(spark, root)
    assert back.count() == 1 and "year" not in back.columns
    assert back.select(F.col("stream_id")).first()[0] == "a"


def gold_of(spark, lake):
    return {(r.timestamp.day, r.total_viewer_count) for r in read_layer(spark, lake, "gold").collect()}


def test_refreshes_carry_on_after_rebuild_and_expiry(spark):
    root, base = new_run_dir(spark, "landing"), new_run_dir(spark, "lake")
    day = lambda d: datetime(2024, 1, d, 10, tzinfo=UTC)
    old = captured(spark, [{"stream_id": "a", "viewer_count": 10, "timestamp": day(1)}, {"stream_id": "b", "viewer_count": 5, "timestamp": day(18)}])
    landing.write_snapshots(old, root)
    pipeline.refresh(spark, root, open_lake(spark, base), day(20))
    assert gold_of(spark, open_lake(spark, base)) == {(18, 5)}
    pipeline.rebuild(spark, root, base)
    lake = open_lake(spark, base)
    assert gold_of(spark, lake) == {(1, 10), (18, 5)}
    landing.write_snapshots(captured(spark, [{"stream_id": "c", "viewer_count": 7, "timestamp": day(20)}]), root)
    pipeline.refresh(spark, root, lake, day(20))
    assert gold_of(spark, lake) == {(1, 10), (18, 5), (20, 7)}
    assert read_layer(spark, lake, "silver").count() == 3
    week = read_view(spark, lake, "top_games", "week").collect()
    pipeline.retain_recent(spark, lake, day(20), 7)
    assert gold_of(spark, lake) == {(18, 5), (20, 7)}
    # A row of an expired day that still arrives stays hidden.
    landing.write_snapshots(captured(spark, [{"stream_id": "d", "viewer_count": 3, "timestamp": day(12)}]), root)
    pipeline.refresh(spark, root, lake, day(19))
    assert gold_of(spark, lake) == {(18, 5), (20, 7)} and read_layer(spark, lake, "silver").count() == 2
    pipeline.refresh(spark, root, lake, day(20))
    assert read_view(spark, lake, "top_games", "week").collect() == week


def test_half_written_results_do_not_count(spark):
    root, lake = new_run_dir(spark, "landing"), Lake(new_run_dir(spark, "lake"))
    at = datetime(2024, 1, 10, 10, tzinfo=UTC)
    landing.write_snapshots(captured(spark, [{"stream_id": "a", "viewer_count": 10, "timestamp": at}]), root)
    # What a stopped job may leave: folders with files, but without the mark of a completed write.
    unmarked = spark.createDataFrame([("Half",)], "user_name string")
    newest = 8_000_000_000_000_000_000
    for folder in (f"{lake.table('names')}/batch=0/version=1", f"{lake.view('unique_streamers')}/version={newest}"):
        unmarked.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)
    pipeline.refresh(spark, root, lake, at)
    assert [r.user_name for r in read_view(spark, lake, "unique_streamers").collect()] == ["Ann"]


def test_first_landed_copy_is_kept_in_any_order(spark):
    root, lake = new_run_dir(spark, "landing"), Lake(new_run_dir(spark, "lake"))
    at = datetime(2024, 1, 10, 10, tzinfo=UTC)
    for hour, viewers in ((14, 3), (12, 1), (13, 2)):
        copy = captured(spark, [{"stream_id": "a", "viewer_count": viewers, "timestamp": at}])
        copy.withColumn("landed_at", F.lit(at.replace(hour=hour))).write.mode("append").parquet(root)
        live.update_dedup(spark, root, lake)
    assert [(r.landed_at.hour, r.viewer_count) for r in live.read_dedup(spark, lake).collect()] == [(12, 1)]


def test_repeats_within_and_across_files_are_stored_once(spark):
    root, lake = new_run_dir(spark, "landing"), Lake(new_run_dir(spark, "lake"))
    at = datetime(2024, 1, 10, 10, tzinfo=UTC)
    # Of "b", the second file has two copies and the first one has another; "c" is new and repeated.
    for hour, streams in ((12, "ab"), (13, "bbccd")):
        rows = [{"stream_id": s, "viewer_count": n, "timestamp": at} for n, s in enumerate(streams)]
        captured(spark, rows).withColumn("landed_at", F.lit(at.replace(hour=hour))).write.mode("append").parquet(root)
        live.update_dedup(spark, root, lake)
    stored = spark.read.parquet(lake.table("dedup"))
    assert sorted((r.stream_id, r.landed_at.hour, r.viewer_count) for r in stored.collect()) == [("a", 12, 0), ("b", 12, 1), ("c", 13, 3), ("d", 13, 4)]
    assert live.read_dedup(spark, lake).count() == 4


def test_copies_with_swapped_nulls_are_not_identical(spark):
    at = datetime(2024, 1, 10, 10, tzinfo=UTC)
    pairs = {
        "equal": ({"title": "x"}, {"title": "x"}),
        "swapped": ({"title": "x", "language": None}, {"title": None, "language": "x"}),
        "tags": ({"tags": ["a", None]}, {"tags": [None, "a"]}),
        "empty": ({"tags": []}, {"tags": None}),
    }
    rows = captured(spark, [{"stream_id": name, "timestamp": at, **copy} for name, both in pairs.items() for copy in both])
    found = quality.duplicate_observations(rows.withColumn("landed_at", F.lit(at)))
    assert {r.stream_id: (r.copies, r.landings, r.identical) for r in found.collect()} == {name: (2, 1, name == "equal") for name in pairs}


def test_compaction_keeps_rows_one_folder_per_day(spark, sf001):
    from viewlens.sources import tables

    snaps = tables.snapshots(spark, sf001)
    out = new_run_dir(spark, "compacted")
    landing.compact(snaps, out)
    back = spark.read.parquet(out)
    folders = {f.split("/snapshot_date=")[1].split("/")[0] for f in back.inputFiles()}
    days = {str(r[0]) for r in snaps.select(F.to_date("timestamp")).distinct().collect() if r[0] is not None}
    assert days <= folders and folders - days <= {"__HIVE_DEFAULT_PARTITION__"}
    cols = snaps.columns
    assert back.select(*cols).exceptAll(snaps).count() == 0 and snaps.exceptAll(back.select(*cols)).count() == 0


def test_late_refresh_keeps_what_punctual_ones_keep(spark):
    at = lambda d, h: datetime(2024, 3, d, h, tzinfo=UTC)
    landed = lambda rows: captured(spark, [{"stream_id": s, "viewer_count": 1, "timestamp": t} for s, t, _ in rows]).join(
        spark.createDataFrame([(s, a) for s, _, a in rows], "stream_id string, landed_at timestamp"), "stream_id"
    )
    # (row, poll, arrival): the second is too old at its own refresh, the third only at later ones.
    first = [("recent", at(10, 3), at(10, 4)), ("stale", at(1, 3), at(10, 4)), ("just", at(3, 1), at(10, 4))]
    second = [("next", at(11, 3), at(11, 4)), ("crossed", at(3, 23), at(10, 23).replace(minute=30))]
    stored = []
    for runs in ([(first, at(10, 7)), (second, at(11, 7))], [(first + second, at(13, 7))]):
        root, lake = new_run_dir(spark, "landing"), Lake(new_run_dir(spark, "lake"))
        for rows, as_of in runs:
            landed(rows).write.mode("append").parquet(root)
            pipeline.ingest_bronze(spark, root, lake, as_of)
        stored.append(sorted(r.stream_id for r in read_layer(spark, lake, "bronze").collect()))
    # "crossed" landed after the last refresh of the 10th, and is eight days old at the next one.
    assert stored == [["just", "next", "recent"]] * 2


def test_next_refresh_follows_the_local_clock(spark):
    at = lambda text: datetime.fromisoformat(text + "+00:00")
    cases = {  # clocks go forward on 10 March 2024 at 08:00 UTC
        "2024-03-09T06:10:01": "2024-03-09T06:10:01",
        "2024-03-09T06:10:02": "2024-03-09T12:10:01",
        "2024-03-10T00:10:02": "2024-03-10T06:10:01",
        "2024-03-10T06:10:02": "2024-03-10T11:10:01",
        "2024-03-10T23:30:00": "2024-03-11T05:10:01",
    }
    found = spark.createDataFrame([(at(k),) for k in cases], "t timestamp").select("t", next_refresh("t").alias("r"))
    assert {r.t.astimezone(UTC): r.r.astimezone(UTC) for r in found.collect()} == {at(k): at(v) for k, v in cases.items()}


def test_stored_views_equal_their_definitions(spark):
    root, lake = new_run_dir(spark, "landing"), Lake(new_run_dir(spark, "lake"))
    rows = [
        {"stream_id": f"s{k}", "user_id": str(k % 5) if k % 7 else None, "user_name": f"N{k % 6}", "game_id": str(k % 4), "game_name": f"G{k % 3}",
         "viewer_count": k * k % 101 if k % 11 else None, "timestamp": datetime(2024, 1, 1 + k % 10, k % 24, 15 * (k % 4), tzinfo=UTC)}
        for k in range(400)
    ]
    landing.write_snapshots(captured(spark, rows), root)
    as_of = datetime(2024, 1, 10, 13, 20, tzinfo=UTC)
    pipeline.refresh(spark, root, lake, as_of)
    silver = read_layer(spark, lake, "silver").drop("snapshot_date")
    gold = layers.game_metrics(silver)
    for scale in ("hour", "day", "week"):
        for family, wanted in (
            ("top_games", rankings.top_games(gold, scale, as_of)),
            ("top_streamers", rankings.top_streamers(silver, scale, as_of)),
            ("latest_stream_metrics", metrics.window_metrics(silver, scale, as_of)),
        ):
            view = read_view(spark, lake, family, scale)
            assert view.columns == wanted.columns
            assert sorted(map(str, view.collect())) == sorted(map(str, wanted.collect())), (family, scale)


def test_refresh_reads_only_edge_days_of_silver(spark):
    root, lake = new_run_dir(spark, "landing"), Lake(new_run_dir(spark, "lake"))
    days = [datetime(2024, 1, d, 10, tzinfo=UTC) for d in range(3, 11)]
    landing.write_snapshots(captured(spark, [{"stream_id": "a", "viewer_count": 1, "timestamp": t} for t in days]), root)
    as_of = datetime(2024, 1, 10, 9, tzinfo=UTC)
    pipeline.refresh(spark, root, lake, as_of)
    totals = pipeline.window_days(spark, lake, "game_days", rankings.game_days, window_start(as_of, "week"))
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert "(snapshot_date" in plan and "= 2024-01-03)" in plan
    assert sorted(r.snapshot_date.day for r in totals.collect()) == list(range(3, 11))


def test_upserts_store_only_touched_buckets(spark):
    root, lake = new_run_dir(spark, "landing"), Lake(new_run_dir(spark, "lake"))
    at = lambda h: datetime(2024, 1, 10, h, tzinfo=UTC)
    names = lambda ids, name, h: [{"stream_id": f"s{i}", "user_id": str(i), "user_name": name, "viewer_count": h, "timestamp": at(h)} for i in ids]
    for rows in (names(range(40), "Old", 10), names([3], "New", 12), names([3], "Late", 11)):
        landing.write_snapshots(captured(spark, rows), root)
        live.ingest_history(spark, root, lake)
        live.update_stream_state(spark, lake, "history_silver")
        live.update_name_history(spark, lake)
    state = {r.stream_id: r for r in live.read_stream_state(spark, lake).collect()}
    assert len(state) == 40 and (state["s3"].user_name, state["s3"].viewer_count, state["s3"].observations) == ("New", 12, 3)
    runs = live.read_name_history(spark, lake).where("user_id = '3'").orderBy("valid_from").collect()
    assert [(r.user_name, r.is_current) for r in runs] == [("Old", False), ("Late", False), ("New", True)]
    for table in ("stream_state", "name_history"):
        folders = matching_paths(spark, f"{lake.table(table)}/batch=*/version=*/bucket=*")
        per_batch = [sum(f"/batch={batch}/" in f for f in folders) for batch in range(3)]
        assert per_batch[0] > 20 and per_batch[1:] == [1, 1]


def test_many_new_files_recompute_a_date_once(spark, monkeypatch):
    monkeypatch.setattr(pipeline, "MAX_FILES_PER_BATCH", 1)
    root, lake = new_run_dir(spark, "landing"), Lake(new_run_dir(spark, "lake"))
    polls = [datetime(2024, 1, 10, hour, tzinfo=UTC) for hour in (8, 9, 10)]
    for poll in polls:
        landing.write_snapshots(captured(spark, [{"stream_id": "a", "viewer_count": 4, "timestamp": poll}]), root)
        pipeline.ingest_bronze(spark, root, lake, datetime(2024, 1, 10, 12, tzinfo=UTC))
    pipeline.refine_silver(spark, lake)
    pipeline.update_gold(spark, lake)
    assert sorted(r.timestamp.hour for r in read_layer(spark, lake, "gold").collect()) == [8, 9, 10]
    assert len(matching_paths(spark, f"{lake.table('gold')}/version=*")) == 1
