"""Approximate-aggregate jobs over the trailing week of silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlens.functions.time import DEFAULT_AS_OF
from viewlens.operators import sketches
from viewlens.plans.dashboard import AsOf, trailing_week


def approx_distinct_streamers_per_game(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """HLL estimate of distinct channels per game over the trailing week."""
    return sketches.approx_distinct_streamers(trailing_week(spark, tables_dir, as_of))


def approx_viewer_quantiles(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Approximate median, p90 and p99 single-stream audience per game over the trailing week."""
    return sketches.approx_viewer_quantiles(trailing_week(spark, tables_dir, as_of))


def approx_top_streamers(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Channels holding at least 0.5% of the week's viewer-samples, found in bounded memory."""
    return sketches.approx_top_streamers(trailing_week(spark, tables_dir, as_of))
