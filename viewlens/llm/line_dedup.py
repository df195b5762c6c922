"""Removal of lines that many documents share, by probing compact arrays of repeated lines."""

from __future__ import annotations

import io
import string
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.llm.shared import each_text, map_batches, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Repeated lines in one shard of the index, about 22 bytes each.
SHARD_LINES = 1_000_000
# Repeated lines, the most frequent ones, that every task holds in memory: about 90 MB.
LOCAL_LINES = 4_000_000
# The id that stands for a null one: it comes last.
NO_ID = (1 << 63) - 1


def mixed(low: np.ndarray, high: np.ndarray, level: int) -> np.ndarray:
    """A 64-bit hash of 128-bit hashes, another one for each level."""

    def scatter(z: np.ndarray) -> np.ndarray:
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))

    return scatter(low ^ scatter(high + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))))


class LineIndex(NamedTuple):
    """A minimal perfect hash over distinct line hashes, and the arrays that it indexes.

    Each level is a row of bits, twice as many as there are hashes left: a hash that meets no
    other on its bit sets it, the others go on to the next level. A hash's slot is the number
    of bits set before its own. ``fingerprints`` holds the upper half of each hash, which tells
    lines that are not in the index.
    """

    sizes: np.ndarray
    words: np.ndarray
    ranks: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray
    owners: np.ndarray

    @classmethod
    def build(cls, low: np.ndarray, high: np.ndarray, counts: np.ndarray, owners: np.ndarray) -> LineIndex:
        levels, left = [], np.arange(low.size)
        while left.size:
            size = 2 * left.size
            at = (mixed(low[left], high[left], len(levels)) % np.uint64(size)).astype(np.int64)
            hits = np.bincount(at, minlength=size)
            levels.append(hits == 1)
            left = left[hits[at] > 1]
        bits = np.concatenate([*levels, np.zeros(64, bool)])
        words = np.packbits(bits[: bits.size // 64 * 64], bitorder="little").view("<u8")
        ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.uint32)[:-1]]).astype(np.uint32)
        index = cls(np.array([x.size for x in levels], np.int64), words, ranks, *(np.empty(0),) * 3)
        order = np.empty(low.size, np.int64)
        order[index.slots(low, high)] = np.arange(low.size)
        return index._replace(fingerprints=high[order], counts=counts[order], owners=owners[order])

    def slots(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The slot of each hash; -1, or any slot, for one that is not in the index."""
        found, open_, start = np.full(low.size, -1), np.arange(low.size), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = start + (mixed(low[open_], high[open_], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            before = word & ((np.uint64(1) << bit) - np.uint64(1))
            found[open_[hit]] = (self.ranks[at >> 6] + np.bitwise_count(before))[hit]
            open_, start = open_[~hit], start + size
        return found

    def repeats(self, low: np.ndarray, high: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Whether each line is in the index, and another document than ``ids`` keeps it."""
        slot = self.slots(low, high)
        return (slot >= 0) & (self.fingerprints[slot] == high) & (self.owners[slot] != ids)

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self._asdict())
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> LineIndex:
        return cls(**np.load(io.BytesIO(data)))


def line_hashes(lines: list[str], min_chars: int) -> list[bytes]:
    """128-bit hashes of the lines without outer white space, A-Z lower-cased; empty for short ones."""
    keys = [line.strip(WHITE_SPACE) for line in lines]
    keys = [key.lower() if key.isascii() else key.translate(LOWER) for key in keys]
    return [blake2b(key.encode(), digest_size=16).digest() if len(key) >= min_chars else b"" for key in keys]


def halves(hashes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(b"".join(hashes), "<u8").reshape(-1, 2)
    return both[:, 0], both[:, 1]


def held_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``(low, high, owner)``: the hash of each different line of each document, with its id."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, ids = [], []
            for doc_id, text in zip(batch["owner"].to_pylist(), each_text(batch["text"]), strict=True):
                own = set(line_hashes(text.split("\n"), min_chars)) - {b""}
                hashes += own
                ids += [doc_id] * len(own)
            low, high = halves(hashes)
            yield pa.RecordBatch.from_arrays([pa.array(x.view("<i8")) for x in (low, high)] + [pa.array(ids, pa.int64())], ["low", "high", "owner"])

    return map_batches(docs, lines, "low long, high long, owner long")


def index_shards(repeated: DataFrame, shards: int) -> DataFrame:
    """``(shard, index)``: a ``LineIndex`` for each shard of ``repeated (low, high, n, owner)``."""

    def build(table: pa.Table) -> pa.Table:
        low, high, n, owner = (table[x].to_numpy() for x in ("low", "high", "n", "owner"))
        index = LineIndex.build(low.view("<u8"), high.view("<u8"), n.astype(np.uint32), owner)
        return pa.table({"shard": table["shard"][:1], "index": pa.array([index.dump()], pa.binary())})

    return repeated.withColumn("shard", F.pmod("low", F.lit(shards))).groupBy("shard").applyInArrow(build, "shard long, index binary")


def routed_repeats(docs: DataFrame, repeated: DataFrame, shards: int, min_chars: int) -> DataFrame:
    """``(owner, dropped)``: per document id, the hashes of its lines that another document keeps.

    For lines beyond those every task holds: each shard of the index goes to one task, and the
    hashes of the documents' lines to their shard's. As the most frequent lines are not among
    them, no shard is asked much more often than others.
    """
    lines = held_lines(docs, min_chars).withColumn("shard", F.pmod("low", F.lit(shards)))
    both = index_shards(repeated, shards).unionByName(lines, allowMissingColumns=True)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, own = None, None
        for batch in batches:
            shard = batch["shard"].to_numpy()
            cuts = np.flatnonzero(np.diff(shard, prepend=shard[:1] - 1)).tolist()
            for start, end in zip(cuts, [*cuts[1:], shard.size], strict=True):
                if batch["index"][start].is_valid:  # comes first in its shard
                    index, own = LineIndex.load(batch["index"][start].as_py()), shard[start]
                    start += 1
                if own != shard[start - 1 if start == end else start] or start == end:
                    continue  # no repeated line in this shard, or no line to look up
                part = batch.slice(start, end - start)
                low, high, ids = (part[x].to_numpy() for x in ("low", "high", "owner"))
                found = index.repeats(low.view("<u8"), high.view("<u8"), ids)
                yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (ids, low, high)], ["owner", "low", "high"])

    sorted_ = both.repartition("shard").sortWithinPartitions("shard", F.col("index").isNull())
    found = sorted_.mapInArrow(probe, "owner long, low long, high long").distinct()
    return found.groupBy("owner").agg(F.collect_list(F.struct("low", "high")).alias("dropped"))


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 10, min_documents: int = 2, local_lines: int = LOCAL_LINES, shard_lines: int = SHARD_LINES
) -> DataFrame:
    """Every document without the lines that another document keeps.

    Lines end at line feeds and are equal if the same apart from white space at both ends and
    the case of A-Z. A line of at least ``min_chars`` characters that stands in at least
    ``min_documents`` documents stays only in the document of the smallest ``doc_id`` (null
    last), there as often as it occurs. Rows with that id all keep it. Null and empty texts
    have one empty line.

    Returns ``doc_id, text, n_lines`` (before) and ``n_dropped``, one row per row of ``docs``.

    Only 16-byte hashes and ids of lines are shuffled. The repeated ones are indexed in shards,
    and each task probes the shards of the ``local_lines`` most frequent ones in memory while it
    reads the documents. What is beyond these is looked up where its shard lies.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("owner"), "text")
    lines = held_lines(texts.select("owner", "text"), min_chars)
    repeated = stored(
        lines.groupBy("low", "high").agg(F.count(F.lit(1)).alias("n"), F.min("owner").alias("owner")).filter(F.col("n") >= min_documents),
        "repeated-lines",
    )
    # Frequencies by powers of two: at most 64 rows.
    level = F.floor(F.log2("n"))
    local, least = 0, 64
    for row in sorted(repeated.groupBy(level.alias("level")).count().collect(), reverse=True):
        if local + row["count"] > local_lines:
            break
        local, least = local + row["count"], row["level"]
    held = index_shards(repeated.filter(level >= least), -(-local // shard_lines) or 1).orderBy("shard")
    held = docs.sparkSession.sparkContext.broadcast([bytes(row["index"]) for row in held.collect()] if local else [])

    rest = repeated.filter(level < least)
    n_rest = rest.count()
    if n_rest:
        texts = texts.join(routed_repeats(texts.select("owner", "text"), rest, -(-n_rest // shard_lines), min_chars), "owner", "left")
    else:
        texts = texts.withColumn("dropped", F.lit(None).cast("array<struct<low: long, high: long>>"))

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = [LineIndex.load(data) for data in held.value]
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                owners = part["owner"].to_pylist()
                split = [text.split("\n") for text in each_text(part["text"])]
                hashes = [line_hashes(x, min_chars) for x in split]
                long_ = [h for own in hashes for h in own if h]
                low, high = halves(long_)
                ids = np.repeat(np.array(owners, np.int64), [sum(map(bool, own)) for own in hashes])
                gone = np.zeros(low.size, bool)
                shard = low.view("<i8") % max(len(shards), 1)
                for number, index in enumerate(shards):
                    asked = np.flatnonzero(shard == number)
                    gone[asked] = index.repeats(low[asked], high[asked], ids[asked])
                drop = {(i, h) for i, h, x in zip(ids.tolist(), long_, gone.tolist(), strict=True) if x}
                for owner, found in zip(owners, part["dropped"].to_pylist(), strict=True):
                    for x in found or ():
                        drop.add((owner, x["low"].to_bytes(8, "little", signed=True) + x["high"].to_bytes(8, "little", signed=True)))
                kept = [
                    [line for line, h in zip(lines, own, strict=True) if not h or (owner, h) not in drop]
                    for owner, lines, own in zip(owners, split, hashes, strict=True)
                ]
                n_lines = np.array([len(x) for x in split], np.int64)
                n_kept = np.array([len(x) for x in kept], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(["\n".join(x) for x in kept], pa.string()), pa.array(n_lines), pa.array(n_lines - n_kept)],
                    ["doc_id", "text", "n_lines", "n_dropped"],
                )

    return map_batches(texts, without, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_lines long, n_dropped long")
