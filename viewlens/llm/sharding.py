"""Sharding: documents dealt into shards of nearly equal bytes, equal texts together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewlens.llm.shared import stored, text_or_empty

# Texts fall into this many ordered groups by their hash. It bounds what the partition
# search reads, whatever the size of the corpus.
ATOMIC_GROUPS = 1 << 17
# Fixed bytes that a document takes besides its text.
ROW_BYTES = 16
# Rows of a shard are numbered in this many parts side by side.
NUMBERED_PARTS = 256


def cut_points(sizes: np.ndarray, shards: int) -> list[int]:
    """Where to cut ordered groups into ``shards`` runs so that the largest is smallest.

    Returns ``shards - 1`` ascending positions; a run ends before each. The smallest
    feasible capacity is found by binary search, each capacity checked by filling runs
    greedily. Within that capacity each run ends where it comes nearest to an equal share of
    what is left, so that no run stays short because those before it were filled up.
    """
    total = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))

    def cuts(capacity: int) -> list[int]:
        at, found = 0, []
        while at < len(sizes) and len(found) <= shards:
            at = int(np.searchsorted(total, total[at] + capacity, side="right")) - 1
            found.append(at)
        return found

    low = max(int(sizes.max(initial=0)), -(-int(total[-1]) // shards))
    high = low + int(sizes.max(initial=0))
    while low < high:
        middle = (low + high) // 2
        if len(cuts(middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    # Where the last runs can begin at the earliest, the last one first.
    earliest = [len(sizes)]
    for _ in range(shards):
        earliest.append(int(np.searchsorted(total, total[earliest[-1]] - low)))
    at, found = 0, []
    for left in range(shards, 1, -1):
        share = total[at] + (total[-1] - total[at]) / left
        near = int(np.searchsorted(total, share))
        if near and share - total[near - 1] < total[near] - share:
            near -= 1
        full = int(np.searchsorted(total, total[at] + low, side="right")) - 1
        at = min(max(near, at + 1, earliest[left - 1]), full)
        found.append(at)
    return found


def shard_by_bytes(docs: DataFrame, shards: int = 40, groups: int = ATOMIC_GROUPS) -> DataFrame:
    """Every document with its shard, 0 to ``shards`` - 1, and its place in the shard.

    Groups of equal texts are never divided. They are ordered by the hash of the text, in
    ``groups`` atomic runs of neighbouring hashes, and the ordered sizes are cut into
    contiguous shards whose largest is as small as possible. Only the run sizes, at most
    ``groups`` numbers, are read by the search. A text that alone outweighs a shard makes
    that shard as large as its copies.

    Returns ``doc_id, size, text_crc32, shard, slot``. A null text is empty. Slots are
    gapless from 0; parts of each shard are numbered side by side, then shifted by what the
    parts before them hold, so no task sorts a whole shard.
    """
    text = text_or_empty()
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(groups)).cast("int").alias("run"),
            F.pmod(F.monotonically_increasing_id(), F.lit(NUMBERED_PARTS)).cast("int").alias("part"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "sized-rows",
    )
    sizes = np.zeros(groups, dtype=np.int64)
    for run, size in rows.groupBy("run").agg(F.sum("size")).toLocalIterator():
        sizes[run] = size
    cuts = cut_points(sizes, shards)
    placed = rows.withColumn("shard", sum((F.when(F.col("run") >= c, 1).otherwise(0) for c in cuts), F.lit(0)))

    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "row"))
    return placed.withColumn("inside", inside).join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("inside") - 1).alias("slot")
    )
