"""Readers for the input tables, each with its declared schema.

A folder of tables holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlens.session import configure
from viewlens.sources import schemas

TABLE_SCHEMAS = {
    "stream_snapshots": schemas.SNAPSHOTS,
    "response_pages": schemas.RESPONSE_PAGES,
    "game_catalog": schemas.GAME_CATALOG,
    "dashboard_requests": schemas.DASHBOARD_REQUESTS,
    "past_videos": schemas.PAST_VIDEOS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference, no extra columns)."""
    configure(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stream_snapshots")


def response_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "response_pages")


def game_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "game_catalog")


def dashboard_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dashboard_requests")


def past_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "past_videos")
