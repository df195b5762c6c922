"""Near-duplicate documents by SimHash fingerprints within a few bits of each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.llm.shared import connected_components, each_text, keep_decided, map_batches, stored

HASH_SEED = 42
# Bucket members compared in one task; larger buckets are divided into pairs of tiles.
TILE = 16_384
# Groups up to this size are compared all at once, larger ones by a search from member to member.
SMALL_GROUP = 64


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash of the word shingles, signed. Letters A-Z count as a-z, words are
    parted by ASCII white space, repeated shingles count each time. Fewer words than a
    shingle form one shingle; no words give 0."""
    import xxhash

    words = b" ".join((text or "").encode("utf-8", "replace").lower().split())
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    count = max(1, len(gaps) + 2 - shingle_words)
    starts = np.concatenate(([0], gaps + 1))[:count].tolist()
    ends = np.concatenate((gaps[shingle_words - 1 :], [len(words)]))[:count].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(words[s:e], HASH_SEED) for s, e in zip(starts, ends, strict=True)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 65_536):
        ones += np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id, fingerprint long, text_hash`` of every document."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = pa.array([fingerprint(x, shingle_words) for x in each_text(part["text"])], pa.int64())
            yield pa.RecordBatch.from_arrays([part["doc_id"], found, part["text_hash"]], ["doc_id", "fingerprint", "text_hash"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    return map_batches(rows, batches, "doc_id long, fingerprint long, text_hash long")


def segments(max_bits: int) -> list[tuple[int, int]]:
    """``max_bits + 1`` segments (first bit, width) that make up the 64 bits."""
    ends = [64 * k // (max_bits + 1) for k in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(ends, ends[1:])]


def within_ring(differing: np.ndarray, start: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether the chain of segments from ``start`` keeps its cumulative differences within
    the proportional budget, ``length * max_bits / segments``, at every length.

    If two fingerprints differ in at most ``max_bits`` bits in all, such a chain starts at
    some segment, so checking it in every bucket loses no pair.
    """
    parts = segments(max_bits)
    counts = np.stack([np.bitwise_count((differing >> np.uint64(a)) & np.uint64((1 << w) - 1)) for a, w in parts]).astype(np.int64)
    total, good, at = np.zeros(len(differing), np.int64), np.ones(len(differing), bool), np.arange(len(differing))
    for length in range(1, len(parts) + 1):
        total += counts[(start + length - 1) % len(parts), at]
        good &= total * len(parts) <= length * max_bits
    return good


def spanning_links(prints: np.ndarray, start: int, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the members of one large bucket as all its links would."""
    left, links = np.arange(1, len(prints)), []
    queue = [0]
    while len(left):
        if not queue:
            queue.append(left[0])
            left = left[1:]
            continue
        here = queue.pop()
        differing = prints[left] ^ prints[here]
        near = np.bitwise_count(differing) <= max_bits
        links += [(here, k) for k in left[near]]
        queue += left[near].tolist()
        left = left[~near]
    return links


def links_in_buckets(prints: np.ndarray, group: np.ndarray, start: np.ndarray, max_bits: int) -> np.ndarray:
    """Linked pairs of rows within runs of equal ``group``; enough to connect all that are linked."""
    edges = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True])))
    sizes = np.diff(edges)
    found = []
    for first, size in zip(edges[:-1][sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True):
        pairs = spanning_links(prints[first : first + size], int(start[first]), max_bits)
        if pairs:
            found.append(np.array(pairs) + first)
    size_of = np.repeat(sizes, sizes)
    rows = np.flatnonzero((size_of > 1) & (size_of <= SMALL_GROUP))
    for step in range(1, SMALL_GROUP):
        rows = rows[rows + step < len(group)]
        rows = rows[group[rows + step] == group[rows]]
        if not len(rows):
            break
        differing = prints[rows] ^ prints[rows + step]
        ring = within_ring(differing, start[rows], max_bits)
        near = rows[ring][np.bitwise_count(differing[ring]) <= max_bits]
        found.append(np.stack([near, near + step], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 2), np.int64)


def near_links(prints: DataFrame, max_bits: int = 4, tile: int = TILE) -> DataFrame:
    """``(a, b)``: links between distinct fingerprints at most ``max_bits`` apart, enough to
    connect all that are linked. ``prints`` has one column, ``fingerprint``, without repeats.

    Two such fingerprints share one of ``max_bits + 1`` segments entirely and differ in at
    most one bit of the next (see ``within_ring``), so also share half of that one: these
    are the buckets. Buckets beyond ``tile`` members are divided, and each pair of parts
    is compared by itself.
    """
    parts = segments(max_bits)
    keys = []
    for k, (first, width) in enumerate(parts):
        after, wide = parts[(k + 1) % len(parts)]
        own = F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))
        for h, (a, w) in enumerate(((after, wide // 2), (after + wide // 2, wide - wide // 2))):
            half = F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << w) - 1))
            keys.append(F.struct(F.lit(k).alias("start"), F.xxhash64(F.lit(2 * k + h), own, half).alias("bucket")))
    rows = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")
    large = stored(rows.groupBy("bucket").count().filter(F.col("count") > tile), "large-buckets")
    share = F.ceil(F.col("count") / tile).cast("int")
    own = F.pmod(F.hash("fingerprint"), F.col("shares"))
    tiles = F.transform(F.sequence(F.lit(0), F.col("shares") - 1), lambda s: F.xxhash64("bucket", F.least(s, own), F.greatest(s, own)))
    dealt = (
        rows.join(large, "bucket", "left")
        .withColumn("shares", share)
        .select("fingerprint", "start", F.explode(F.when(F.col("shares").isNull(), F.array("bucket")).otherwise(tiles)).alias("bucket"))
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            bucket = rest["bucket"].to_numpy()
            whole = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            if whole:
                yield linked(rest.iloc[:whole])
                rest = rest.iloc[whole:]
        if rest is not None and len(rest):
            yield linked(rest)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fingerprint"].to_numpy()
        pairs = links_in_buckets(values.view(np.uint64), rows["bucket"].to_numpy(), rows["start"].to_numpy(), max_bits)
        return pd.DataFrame({"a": values[pairs[:, 0]], "b": values[pairs[:, 1]]})

    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Every document with its fingerprint and the group of documents it is linked to.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits; a
    group is everything reachable over links. Returns ``doc_id, fingerprint long,
    component_id`` (smallest ``doc_id`` of the group), ``component`` (a key of the group that
    is never null) and ``text_hash``, one row per row of ``docs``. Texts without words have fingerprint 0 and link like any other; null is empty.

    Copies collapse to one fingerprint before the search, and each task returns only the
    links that hold its groups together, so a group of copies never becomes all its pairs.
    """
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    points = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "points")
    groups = stored(connected_components(near_links(points.select("fingerprint"), max_bits)), "components")
    linked = points.join(groups, points["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    least = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    named = linked.join(least, "component").select("fingerprint", "component", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "component", "text_hash")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group: that of the smallest ``doc_id`` (null last),
    then of the smallest text hash; of repeated rows one stays."""
    rows = near_duplicates(docs, shingle_words, max_bits).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, "near-duplicates")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "row")
    # Stored, so that adaptive execution can split a large group in the join.
    chosen = stored(rows.groupBy("component").agg(F.min(order).alias("chosen")), "chosen")
    return keep_decided(
        docs, rows.join(chosen, "component").select("doc_id", "text_hash", order.eqNullSafe(F.col("chosen")).alias("kept"))
    )
