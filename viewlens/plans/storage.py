"""Jobs that store their result, then return what was stored.

Each job writes to a fresh folder below the session's shared folder
(``spark.checkpoint.dir``) and reads the stored table back, so the returned rows
are exactly what a later reader would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.functions.time import DEFAULT_AS_OF
from viewlens.operators import layers, serving
from viewlens.plans import dashboard
from viewlens.session import configure, new_run_dir
from viewlens.sources import landing, pages, schemas, tables
from viewlens.streaming.audit import compare_views
from viewlens.streaming.lake import Lake, write_view


def capture_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land raw API pages as stamped snapshot rows in local-date folders, then read them back."""
    root = new_run_dir(spark, "landing")
    landing.write_snapshots(pages.capture(tables.response_pages(spark, tables_dir)), root)
    return spark.read.schema(schemas.CAPTURED).option("recursiveFileLookup", "true").parquet(root)


def ingest_evolving_pages(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Append the records of raw API pages to a stored table, whatever fields they have, and return the table.

    ``table`` is its folder (default: a new one). It is read with the declared columns, so rows
    stored when the record had fewer fields stay readable: what they lack is NULL.
    """
    table = table or new_run_dir(spark, "records")
    pages.rescue_records(tables.response_pages(spark, tables_dir)).write.mode("append").parquet(table)
    return spark.read.schema(schemas.RESCUED_RECORDS).parquet(table)


def compact_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the landed history into a few files per UTC date, in its own location."""
    out = new_run_dir(spark, "compacted")
    snapshots = tables.snapshots(spark, tables_dir)
    landing.compact(snapshots, out)
    configure(spark)
    return spark.read.parquet(out).select(*[f.name for f in schemas.SNAPSHOTS.fields])


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the rows the silver rules drop, with their reasons, and return them."""
    out = new_run_dir(spark, "quarantine")
    layers.quarantine(tables.snapshots(spark, tables_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def reject_invalid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the dashboard requests with an unusable timescale, and return them."""
    out = new_run_dir(spark, "rejected_requests")
    serving.reject_invalid_requests(tables.dashboard_requests(spark, tables_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("request_id", "requested_at", "view", "timescale", F.col("argument"))


def compare_rule_change(spark: SparkSession, tables_dir: str, as_of: dashboard.AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Store the dashboard views as they are and as the strict user rule would make them, each
    in a place of their own, and count the rows in which they differ."""
    production, development = Lake(new_run_dir(spark, "production")), Lake(new_run_dir(spark, "development"))
    for lake, strict in ((production, False), (development, True)):
        views = dashboard.views(spark, tables_dir, as_of, strict_user_id=strict)
        for name, view in views.items():
            write_view(view, lake, name)
    return compare_views(spark, production, development, views)
