"""Benchmark decontamination: documents that hold a passage of a benchmark item."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlens.llm.shared import stored, text_or_empty

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
# Items longer than this are looked for in parts of this many words.
ITEM_WORDS = 8_000
# Fingerprints have 60 bits in 20 blocks of 3. Two that differ in at most RADIUS bits agree
# in at least one block. Windows of the least similarity differ in about 9 bits, but some in
# over 14.
BLOCKS = 20
RADIUS = BLOCKS - 1
# A window is also tried up to this many words before and after where a shared shingle puts it,
SHIFTS = 2
# and at this many steps on either side, up to as many words as a similar window can lack.
STEPS = 4
# Shingles of more items than this are looked up only as far as an item's others don't suffice.
COMMON = 100
# One bit in each of four counters of 15 bits, side by side in a long.
COUNTERS = 1 | 1 << 15 | 1 << 30 | 1 << 45


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingle_hashes(words: str, stride: int = 1) -> Column:
    """Hash of the run of five words at every ``stride``-th word; fewer words are one shingle,
    none give no shingle."""
    at = lambda i, k: F.get(F.col(words), i + k)
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS, F.lit(stride)), lambda i: F.xxhash64(*(at(i, k) for k in range(SHINGLE_WORDS))))
    few = F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
    return F.when(F.size(words) >= SHINGLE_WORDS, runs).otherwise(few)


def simhash(shingles: str) -> Column:
    """60-bit SimHash of an array of at most 16,383 hashes: a bit is set if it is in over half.

    Four bits are counted at a time, in counters that share a long; a last addition carries
    into the top bit of each counter that exceeds half.
    """
    half = (F.lit(16_383) - F.size(shingles)).cast("long") * F.lit(COUNTERS)
    bits = []
    for k in range(15):
        count = counted(shingles, k)
        over = F.shiftrightunsigned(count * 2 + half, 14).bitwiseAND(F.lit(COUNTERS))
        bits.append(F.shiftleft(over, k))
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def counted(shingles: str, k: int) -> Column:
    def add(count: Column, h: Column) -> Column:
        return count + F.shiftrightunsigned(h, k).bitwiseAND(F.lit(COUNTERS))

    return F.aggregate(shingles, F.lit(0).cast("long"), add)


def numbered(shingles: Column) -> Column:
    """Shingles as a set in which repeats differ, so that set sizes weigh each by its count."""
    ordered = F.array_sort(shingles)
    return F.transform(ordered, lambda h, i: F.xxhash64(h, i - F.array_position(ordered, h)))


def misses(n: int, least: float) -> int:
    """How many of ``n`` shingles a window similar enough to an item of as many can lack."""
    return n - math.ceil(2 * n * least / (1 + least) - 1e-9)


def safe_stride(lengths: list[int], least: float) -> int:
    """The widest step, up to 4, at which a window similar enough to an item still shares a
    shingle: it shares all but so few that not every one of the places read can miss."""
    return max([s for s in (2, 3, 4) if all(m // s > misses(m, least) for n in lengths for m in range(n - misses(n, least), n + 1))], default=1)


def lacking(least: float) -> Column:
    """``misses`` of the column ``length``."""
    return F.col("length") - F.ceil(2 * F.col("length") * least / (1 + least) - 1e-9)


def shingle_places(items: DataFrame, stride: int, least: float) -> DataFrame:
    """Where each item has which shingle, without common shingles that the item can spare.

    Of the shingles read at every ``stride``-th word of a similar window, some more are shared
    than the one that is needed. So many of an item's places, those of the commonest shingles
    first, are left out: a phrase that thousands of items begin with would bring each of them
    to every document with that phrase.
    """
    places = items.select("item_key", "length", F.posexplode("shingles").alias("place", "shingle")).distinct()
    common = places.groupBy("shingle").agg(F.count(F.lit(1)).alias("items")).filter(F.col("items") > COMMON)
    places = places.join(common, "shingle", "left")
    spare = F.floor((F.col("length") - lacking(least)) / stride) - lacking(least) - 1
    rank = F.row_number().over(Window.partitionBy("item_key", "length").orderBy(F.desc_nulls_last("items"), "place"))
    ranked = places.withColumn("rank", rank)
    return ranked.filter(F.col("items").isNull() | (F.col("rank") > spare)).select("shingle", "item_key", "length", "place")


def blocks(fingerprint: str) -> Column:
    """Number of each 3-bit block, times 8, plus its value."""
    return F.explode(F.array(*(F.lit(8 * b) + F.shiftright(fingerprint, 3 * b).bitwiseAND(F.lit(7)) for b in range(BLOCKS))))


def first_agreeing(differing: Column, block: Column) -> Column:
    """Whether all blocks below this one differ, so that a pair is compared once."""
    lowest = F.lit(sum(1 << 3 * b for b in range(BLOCKS)))
    marks = differing.bitwiseOR(F.shiftright(differing, 1)).bitwiseOR(F.shiftright(differing, 2)).bitwiseAND(lowest)
    number = F.shiftright(block, 3).cast("int")
    below = F.call_function("shiftleft", F.lit(1).cast("long"), number * 3) - 1
    return F.bit_count(marks.bitwiseAND(below)) == number


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Passages of ``benchmark (item_id, text)`` in ``docs``.

    Returns ``doc_id, text_hash, item_id, similarity, first_word`` for every document and
    item of which some window as long as the item has a weighted Jaccard similarity of
    ``least`` or more on shingles of five words, counted with their repeats; the most
    similar, then first, window is given. Case and punctuation do not count. Items of fewer
    than five words match only documents of just these words; items without words match none.

    A window can be similar only if it shares most shingles with the item, so reading every
    few words (see ``safe_stride``) meets a shared one. It tells which item to compare, and
    how window and item are aligned but for words put in or left out, for which windows around
    that place are tried as well: all near it, and some as far as a similar one can lie. The
    SimHash fingerprints of these item-sized windows are joined to that of the item block by
    block, which finds all within ``RADIUS`` bits, and the shingles of these pairs are
    compared exactly. Items of equal shingles are looked for once. Only ids, hashes and the
    texts of documents with a shared shingle are shuffled.
    """
    whole = benchmark.select("item_id", words_of(text_or_empty()).alias("words"))
    part = F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(ITEM_WORDS)), lambda s: F.slice("words", s, ITEM_WORDS)))
    items = whole.select("item_id", part.alias("words")).filter("size(words) > 0").withColumn("shingles", shingle_hashes("words"))
    items = items.select("item_id", "shingles", F.size("shingles").alias("length")).withColumn("item_print", simhash("shingles"))
    items = items.withColumn("item_set", numbered(F.col("shingles"))).withColumn("item_key", F.xxhash64("shingles"))
    items = stored(items, "benchmark-items")
    lengths = [n for (n,) in items.select("length").distinct().collect()]
    stride = safe_stride(lengths, least)
    places = stored(shingle_places(items, stride, least), "benchmark-shingles")

    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    worded = keyed.select("doc_id", "text_hash", words_of(text_or_empty()).alias("words"))
    # The hashes are made inside the generator: as a column, they would be made again to test
    # that the array is not empty.
    starts = worded.select("doc_id", "text_hash", F.posexplode(shingle_hashes("words", stride)).alias("at", "shingle"))
    compared = ["doc_id", "text_hash", "item_key", "length"]
    far = [F.round(lacking(least) * k / STEPS).cast("int") for k in range(-STEPS, STEPS + 1) if k]
    shift = F.explode(F.array_distinct(F.array(*map(F.lit, range(-SHIFTS, SHIFTS + 1)), *far))).alias("shift")
    starts = starts.join(places, "shingle").select(*compared, (F.col("at") * stride - F.col("place")).alias("aligned")).distinct()
    starts = starts.select(*compared, "aligned", shift)
    starts = starts.select(*compared, F.greatest(F.col("aligned") + F.col("shift"), F.lit(0)).alias("first_word"))
    starts = stored(starts.distinct(), "window-starts")

    # Stored, these few ids have a known size: small ones are broadcast, and the texts stay in place.
    at = stored(starts.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct(), "documents-with-starts")
    near = keyed.join(at, keyed["doc_id"].eqNullSafe(at["id"]) & (keyed["text_hash"] == at["hash"]), "left_semi")
    near = near.dropDuplicates(["doc_id", "text_hash"]).withColumn("words", words_of(text_or_empty()))
    near = near.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), shingle_hashes("words").alias("shingles"))
    near = stored(near, "near-texts")
    windows = near.join(starts, near["id"].eqNullSafe(starts["doc_id"]) & (near["hash"] == starts["text_hash"])).select(
        *compared, "first_word", F.slice("shingles", F.col("first_word") + 1, F.col("length")).alias("shingles")
    )
    windows = windows.withColumn("window_print", simhash("shingles")).withColumn("window_set", numbered(F.col("shingles"))).drop("shingles")

    differing = F.col("window_print").bitwiseXOR(F.col("item_print"))
    pairs = windows.withColumn("block", blocks("window_print")).join(
        items.select("item_id", "item_key", "length", "item_print", "item_set", blocks("item_print").alias("block")), ["item_key", "length", "block"]
    )
    shared = F.size(F.array_intersect("window_set", "item_set"))
    similarity = shared / (F.size("window_set") + F.size("item_set") - shared)
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("place")))
    return (
        pairs.filter((F.bit_count(differing) <= RADIUS) & first_agreeing(differing, F.col("block")))
        .select("doc_id", "text_hash", "item_id", "first_word", similarity.alias("similarity"))
        .filter(F.col("similarity") >= least)
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "text_hash", "item_id", "best.similarity", (-F.col("best.place")).alias("first_word"))
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """``docs`` without those that hold a passage of the benchmark."""
    leaks = benchmark_leaks(docs, benchmark, least).select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct()
    leaks = stored(leaks, "leaks")
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["__id"]) & (F.xxhash64(docs["text"]) == leaks["__hash"]), "left_anti")
