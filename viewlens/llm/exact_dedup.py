"""Exact de-duplication: documents whose texts are equal apart from white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlens.llm.shared import keep_decided, stored, text_or_empty

# The characters that do not count: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def content_hash(text: Column) -> Column:
    """128-bit MD5 digest."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Every document with the one that stays of its group of equal texts.

    Documents are grouped by a 128-bit hash of the text without white space. Inside each
    group the bytes are compared with one member's, so documents that only share the hash
    are told apart. The row with the longest original text, then the smallest ``doc_id``
    (null last) stays; of repeated rows one stays. A null text counts as empty.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, text_hash`` (xxhash64 of the
    original text), one row per row of ``docs``.

    Grouping moves only ids and hashes and combines before the shuffle. Texts are moved
    once, for the groups of two or more, in joins with stored tables, whose hot keys adaptive execution splits.
    """
    bare = F.translate(text_or_empty(), WHITE_SPACE, "")
    texts = docs.select("doc_id", bare.alias("bare"), F.col("text"))
    keys = stored(
        texts.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            digest(F.col("bare")).alias("hash"),
            F.sha2("bare", 256).alias("text_sha256"),
            F.length(text_or_empty()).cast("long").alias("n_chars"),
            F.xxhash64("text").alias("text_hash"),
        ),
        "content-keys",
    )
    shared = stored(keys.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash"), "shared-hashes")

    members = stored(
        texts.select(digest(F.col("bare")).alias("hash"), "bare").join(shared, "hash"), "shared-texts"
    )
    first = stored(members.groupBy("hash").agg(F.min("bare").alias("first")), "first-texts")
    # Texts that differ from their group's first text: collisions of the hash. Normally none.
    # Grouping them only once stored leaves the join free to split a hot hash.
    other = stored(
        members.join(first, "hash").filter("bare <> first").select("hash", F.sha2("bare", 256).alias("text_sha256"), "bare"),
        "collisions",
    ).distinct()
    classed = keys.join(other, ["hash", "text_sha256"], "left") if not other.isEmpty() else keys.withColumn("bare", F.lit(None).cast("string"))
    classed = classed.withColumn("bare", F.coalesce("bare", F.lit("")))

    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row")))
    groups = stored(
        classed.groupBy("hash", "bare")
        .agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1")
        .select("hash", "bare", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row")),
        "groups",
    )
    alone = F.col("keep_row").isNull()
    return classed.join(groups, ["hash", "bare"], "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    return keep_decided(docs, exact_duplicates(docs))
