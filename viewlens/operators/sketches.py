"""Approximate aggregates in bounded memory: distinct channels, audience quantiles and
heavy-hitter channels.

Distinct counts use Spark's built-in HLL sketches (mergeable, so daily sketches can
be stored and combined over any window). Quantiles use ``percentile_approx``. Heavy
hitters use a weighted Misra-Gries summary per partition, then an exact recount of
the few candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# HLL register count 2^14: relative standard error about 0.8%, and small sets are
# kept exactly as coupon lists before the sketch switches to registers.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
# Heavy hitters: report channels holding at least this share of viewer-samples.
HEAVY_SHARE = 0.005
# Counters per partition summary; any channel above total/(k+1) in a partition survives.
SUMMARY_COUNTERS = 1_000


def daily_streamer_sketches(silver: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per UTC day and game: row count and an HLL sketch of its non-NULL channels.

    Sketches are small binary values that merge exactly (the union of sketches is
    the sketch of the union), so a day's sketch can be stored once and combined
    into any trailing window without rescanning its rows.
    """
    return silver.groupBy(F.to_date("timestamp").alias("day"), "game_id", "game_name").agg(
        F.count(F.lit(1)).alias("observations"),
        F.hll_sketch_agg("user_id", lg_k).alias("channels"),
        # The sketch leaves out the empty id, which is a channel like any other.
        F.coalesce(F.max((F.col("user_id") == "").cast("int")), F.lit(0)).alias("empty_id"),
    )


def distinct_from_sketches(sketches: DataFrame) -> DataFrame:
    """Per game: total observations and the distinct-channel estimate of the merged sketches."""
    return sketches.groupBy("game_id", "game_name").agg(
        F.sum("observations").alias("observations"),
        (F.hll_sketch_estimate(F.hll_union_agg("channels", True)) + F.max("empty_id")).alias("approx_streamers"),
    )


def trailing_channels(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Per UTC day and game: rows, and an estimate of distinct channels, of the ``days`` days up to it.

    ``sketches`` holds the summaries of single days. Each goes to the windows it is part of, up
    to the newest day there is, where the sketches are merged.
    """
    newest = sketches.select(F.max("day")).scalar()
    windows = F.explode(F.sequence(F.col("day"), F.least(F.date_add("day", days - 1), newest)))
    return (
        sketches.withColumn("day", windows)
        .groupBy("day", "game_id")
        .agg(
            F.sum("observations").alias("observations"),
            (F.hll_sketch_estimate(F.hll_union_agg("channels", True)) + F.max("empty_id")).alias("approx_channels"),
        )
    )


def approx_distinct_streamers(week: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per game: exact observations and an HLL estimate of distinct non-NULL channels,
    merged from per-day sketches."""
    return distinct_from_sketches(daily_streamer_sketches(week, lg_k))


def approx_viewer_quantiles(week: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per game: count of non-NULL audiences and approximate p50, p90, p99."""
    rows = week.where(F.col("viewer_count").isNotNull())
    q = F.percentile_approx("viewer_count", list(QUANTILES), accuracy)
    return (
        rows.groupBy("game_id", "game_name")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "game_id",
            "game_name",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


_CANDIDATE = StructType([StructField("user_id", StringType())])


def _misra_gries(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Weighted Misra-Gries over one partition, batch by batch, in O(k + batch) memory.

    After each batch the counters are merged; if more than k remain, the (k+1)-th
    largest value is subtracted from all and non-positive counters dropped. Every
    key whose partition weight exceeds (partition total)/(k+1) is kept.
    """
    counters = pd.Series(dtype="float64")
    for frame in batches:
        sums = frame.groupby("user_id", sort=False)["viewer_count"].sum().astype("float64")
        counters = counters.add(sums, fill_value=0.0)
        if len(counters) > k:
            cut = np.partition(counters.to_numpy(), len(counters) - k - 1)[len(counters) - k - 1]
            counters = counters[counters > cut] - cut
    yield pd.DataFrame({"user_id": counters.index.astype("object")})


def approx_top_streamers(week: DataFrame, share: float = HEAVY_SHARE, k: int = SUMMARY_COUNTERS) -> DataFrame:
    """Channels holding at least ``share`` of the window's viewer-samples.

    Pass 1 runs a bounded Misra-Gries summary per partition: a channel above
    share x total overall is above share x (partition total) in some partition,
    and k + 1 > 1/share guarantees it survives there. The union of the summaries
    is at most k keys per partition. Pass 2 sums the candidates' viewers exactly
    (a semi-join with the candidates), so reported values are exact and at most
    1/share channels qualify.
    """
    if (k + 1) * share <= 1:
        raise ValueError("k must exceed 1/share so every heavy channel survives the summary")
    rows = week.where(F.col("user_id").isNotNull() & F.col("viewer_count").isNotNull()).select("user_id", "viewer_count")
    candidates = rows.mapInPandas(lambda it: _misra_gries(it, k), _CANDIDATE).distinct()
    total = rows.agg(F.sum("viewer_count").alias("total"))
    exact = rows.join(candidates, "user_id", "left_semi").groupBy("user_id").agg(F.sum("viewer_count").alias("approx_viewers"))
    return (
        exact.crossJoin(total)
        .where(F.col("approx_viewers") >= F.lit(share) * F.col("total"))
        .select("user_id", "approx_viewers")
    )
