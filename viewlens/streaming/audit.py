"""Checks of the stored tables: row accounting, so that a silent loss shows, and comparison of
two versions of the dashboard views."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.functions.time import utc_date
from viewlens.operators import layers
from viewlens.sources.schemas import PARTITION_COLUMN
from viewlens.streaming.lake import Lake, read_layer, read_view_named

COUNTS = ("landed", "not_admitted", "bronze", "invalid", "silver", "silver_viewers", "gold_viewers")


def reconcile_layers(
    spark: SparkSession, lake: Lake, landed: DataFrame, as_of: datetime | str | None = None, days: int = 7
) -> DataFrame:
    """Per UTC date of the poll: every row of ``landed`` as stored or dropped for a known reason.

    ``landed`` holds the landed rows that refreshes up to ``as_of`` have read. What bronze,
    silver and gold hold is counted in the stored tables. A day is balanced if each landed row is
    in bronze or was not admitted, each bronze row in silver or invalid, and gold has silver's
    viewers. Dates that have expired from silver and gold do not balance.
    """
    admitted = layers.recent_at_refresh(as_of, days)
    valid = F.lit(True)
    for rule in layers.rule_predicates().values():
        valid = valid & rule
    rows = F.count(F.lit(1))
    day = F.col(PARTITION_COLUMN)
    parts = [
        landed.groupBy(utc_date("timestamp").alias("day")).agg(rows.alias("landed"), F.count_if(~admitted).alias("not_admitted")),
        read_layer(spark, lake, "bronze").groupBy(day.alias("day")).agg(rows.alias("bronze"), F.count_if(~valid).alias("invalid")),
        read_layer(spark, lake, "silver").groupBy(day.alias("day")).agg(rows.alias("silver"), F.sum("viewer_count").alias("silver_viewers")),
        read_layer(spark, lake, "gold").groupBy(day.alias("day")).agg(F.sum("total_viewer_count").alias("gold_viewers")),
    ]
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part, allowMissingColumns=True)
    days_ = both.groupBy("day").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNTS])
    balanced = (
        (F.col("landed") == F.col("not_admitted") + F.col("bronze"))
        & (F.col("bronze") == F.col("invalid") + F.col("silver"))
        & (F.col("silver_viewers") == F.col("gold_viewers"))
    )
    return days_.withColumn("balanced", balanced)


def compare_views(spark: SparkSession, production: Lake, development: Lake, names: Iterable[str]) -> DataFrame:
    """Per stored view: rows in each version, and rows without a partner in the other.

    The versions are compared as collections of whole rows: a row repeated more often in one
    counts there for the difference, and NULL equals NULL. Equal rows are counted together
    before the shuffle.
    """

    def compare(name: str) -> DataFrame:
        sides = [read_view_named(spark, lake, name) for lake in (production, development)]
        columns = sides[0].columns
        both = sides[0].withColumn("__side", F.lit(1)).unionByName(sides[1].withColumn("__side", F.lit(-1)))
        rows = both.groupBy(*columns).agg(F.count_if(F.col("__side") == 1).alias("p"), F.count_if(F.col("__side") == -1).alias("d"))
        total = lambda count: F.coalesce(F.sum(count), F.lit(0))
        return rows.agg(
            total(F.col("p")).alias("production_rows"),
            total(F.col("d")).alias("development_rows"),
            total(F.greatest(F.col("p") - F.col("d"), F.lit(0))).alias("only_production"),
            total(F.greatest(F.col("d") - F.col("p"), F.lit(0))).alias("only_development"),
        ).select(F.lit(name).alias("view"), "*")

    return reduce(DataFrame.unionByName, [compare(name) for name in names])
