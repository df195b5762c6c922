"""Helpers that several corpus operators use: stored intermediate tables, row filtering
by key, and connected components of a link table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewlens.session import new_run_dir

BATCH_ROWS = 1_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage with a table that outlives any executor, and gives the optimizer
    the true size, so later joins broadcast it only when it is small.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def each_text(column: pa.Array, step: int = 256) -> Iterator[str]:
    """The texts of an Arrow column, null as empty, of which only a few are Python strings at a time."""
    for at in range(0, len(column), step):
        for text in column.slice(at, step).to_pylist():
            yield text or ""


def map_batches(df: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with few rows in a batch: documents can be long, and both Spark and
    its Python workers hold whole batches."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return df.mapInArrow(task, schema)


def keep_decided(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``decisions`` keeps, with all their columns.

    ``decisions`` has one row per row of ``docs``: ``doc_id``, ``text_hash`` (xxhash64 of
    the text) and ``kept``. Rows equal in id and text are interchangeable: when some of
    them are kept and others are not, one is kept.
    """
    verdicts = stored(
        decisions.groupBy("doc_id", "text_hash")
        .agg(F.count_if("kept").alias("n_kept"), F.count(F.lit(1)).alias("n"))
        .filter("n_kept < n")
        .select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), "n_kept"),
        "verdicts",
    )
    same = docs["doc_id"].eqNullSafe(verdicts["__id"]) & (F.xxhash64(docs["text"]) == verdicts["__hash"])
    kept = docs.join(verdicts, same, "left_anti")
    split = verdicts.filter("n_kept > 0")
    if split.isEmpty():
        return kept
    same = docs["doc_id"].eqNullSafe(split["__id"]) & (F.xxhash64(docs["text"]) == split["__hash"])
    return kept.unionByName(docs.join(split, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a long, b long)``; the component is
    its smallest node.

    Alternates two star contractions until nothing changes: every node's larger neighbours
    are tied to its smallest neighbour, then its smaller ones. The number of rounds grows
    with the logarithm of the longest chain, and every step is a grouped minimum and a
    join, so neither a long chain nor a node with very many links meets in one task.
    """

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    seen = mark(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = stored(small.filter("a <> b").distinct(), "links")
        now = mark(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
