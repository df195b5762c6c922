"""Properties that hold for any input: rank equivalence, sums preserved, partitioning-independence."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from viewlens.operators import layers, rankings, serving
from viewlens.plans import dashboard

measures = st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=6)), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=measures)
def test_distinct_value_rank_equals_window_rank(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, m bigint")
    ours = rankings.dense_ranks_desc(df, {"m": "r"}).select("k", "r")
    plain = df.select("k", F.dense_rank().over(Window.orderBy(F.col("m").desc_nulls_last())).alias("r"))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, plain.collect()))


def test_gold_preserves_viewer_sum(spark, sf001):
    silver = dashboard.silver(spark, sf001)
    gold = layers.game_metrics(silver)
    assert silver.agg(F.sum("viewer_count")).first()[0] == gold.agg(F.sum("total_viewer_count")).first()[0]
    assert silver.agg(F.count("user_id")).first()[0] == gold.agg(F.sum("total_streamers")).first()[0]


def test_share_adds_up_to_site_hours(spark, sf001):
    for timescale in ("Hour", "Day", "Week"):
        share = dashboard.game_share(spark, sf001, timescale)
        site = dashboard.window_metrics(spark, sf001, timescale.lower()).first().hours_watched or 0
        assert share.agg(F.sum("hours_watched")).first()[0] == site


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            top = dashboard.top_streamers_week(spark, sf001).collect()
            board = serving.search_streamers(dashboard.streamer_leaderboard(spark, sf001), "a").collect()
            results.append((sorted(map(tuple, top), key=repr), [tuple(r) for r in board]))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
