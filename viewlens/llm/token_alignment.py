"""Alignment of two tokenizers over a corpus: which tokens of one end where tokens of the other do."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from viewlens.llm.shared import each_text, map_batches, stored

# The split pattern that belongs to the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Documents are numbered in blocks of at most so many, with at most about so many links.
BLOCK_DOCS = 8192
BLOCK_LINKS = 4_000_000
DOC_COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256")
INDEX_COLUMNS = (
    "block long, number long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
    "a int, b int, plane int, n long, docs binary"
)
RESULT_COLUMNS = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long"


class TokenizerPair:
    """Token ids of a text by a byte-level tokenizer (A, a rank file) and a piece model with
    byte fallback (B), both of the text with a space before it, and the bytes of every token."""

    def __init__(self, ranks_path: str, model_path: str):
        import sentencepiece
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_a[rank] = token
        self.bytes_b = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            own = bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            self.bytes_b.append(b"" if self.b.is_control(i) or self.b.is_unknown(i) else own)
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in own]) for own in (self.bytes_a, self.bytes_b))
        # Ids as text, with each sign that can follow one.
        count = max(len(self.bytes_a), len(self.bytes_b))
        self.written = [f"{i}{sign}" for sign in ",|;" for i in range(count)]
        self.count = count

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids by A and by B; none where either does not give back the text's bytes."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            whole = b" " + text.encode()
            a = self.a.encode_ordinary(" " + text) if text else []
            same = whole == b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b))
            yield np.array(a if same else [], np.int64), np.array(b if same else [], np.int64)

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, str]:
        """The places in ``a`` and in ``b`` of the tokens that end together, and the groups
        between these ends as text."""
        if not a.size:
            return a, b, ""
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        is_end = np.zeros(int(ends_a[-1]) + 1, bool)
        is_end[ends_b] = True
        last_a = is_end[ends_a]
        is_end[:] = False
        is_end[ends_a] = True
        last_b = is_end[ends_b]
        links_a, links_b = np.flatnonzero(last_a), np.flatnonzero(last_b)
        # In the text, a group's tokens of A come before its tokens of B.
        signs = np.empty(a.size + b.size, np.int64)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        signs[np.arange(a.size) + np.concatenate([[0], links_b + 1])[group_a]] = a + self.count * last_a
        signs[np.arange(b.size) + links_a[group_b] + 1] = b + 2 * self.count * last_b
        return links_a, links_b, "".join(map(self.written.__getitem__, signs.tolist()))[:-1]


def bitmap_rows(held: np.ndarray, plane: int) -> Iterator[dict[str, pa.Array]]:
    """Posting columns for ``held``, sorted integers that each name a pair of ids and a document.

    A pair's bitmap is a list of 16-bit document numbers, or plain bits where these are shorter.
    """
    pair, start, n = np.unique(held // BLOCK_DOCS, return_index=True, return_counts=True)
    docs, is_plain = (held % BLOCK_DOCS).astype("<u2"), 16 * n > BLOCK_DOCS
    bits = np.zeros((int(is_plain.sum()), BLOCK_DOCS), bool)
    bits[np.repeat(np.arange(len(bits)), n[is_plain]), docs[np.repeat(is_plain, n)]] = True
    plain, listed = np.packbits(bits, axis=1), docs[np.repeat(~is_plain, n)]
    for chosen, data, sizes in ((~is_plain, listed, 2 * n[~is_plain]), (is_plain, plain, np.full(len(bits), BLOCK_DOCS // 8))):
        ends = pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        yield {
            "a": pa.array((pair[chosen] >> 32).astype(np.int32)),
            "b": pa.array((pair[chosen] & 0xFFFFFFFF).astype(np.int32)),
            "plane": pa.array(np.full(sizes.size, plane, np.int32)),
            "n": pa.array(n[chosen]),
            "docs": pa.Array.from_buffers(pa.binary(), sizes.size, [None, ends, pa.py_buffer(data.tobytes())]),
        }


def numbers(n: np.ndarray, bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``bitmaps`` that hold a document, and its number, for each bit set in any."""
    is_plain = 16 * n > BLOCK_DOCS
    data = lambda chosen, kind: np.frombuffer(b"".join(bitmaps.filter(pa.array(chosen)).to_pylist()), kind)
    row, number = np.nonzero(np.unpackbits(data(is_plain, np.uint8).reshape(-1, BLOCK_DOCS // 8), axis=1))
    return (
        np.concatenate([np.repeat(np.flatnonzero(~is_plain), n[~is_plain]), np.flatnonzero(is_plain)[row]]),
        np.concatenate([data(~is_plain, "<u2"), number]),
    )


def pair_index(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """An inverted index of the pairs of tokens that end together, with the documents themselves.

    Documents are numbered in blocks as tasks read them. A row with ``number`` is a document:
    its id, its tokens and its groups. A row with ``a`` and ``b`` is a posting of these two ids
    in a block: in plane -1 a bitmap of the documents that hold the pair, in plane k those whose
    further occurrences of it have the k-th binary digit set.
    """
    schema = T.StructType.fromDDL(INDEX_COLUMNS)
    arrow = to_arrow_schema(schema)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = TokenizerPair(ranks_path, model_path)
        block = TaskContext.get().partitionId() << 32
        rows, links, n_links = [], [], 0

        def batch(columns: dict[str, pa.Array]) -> pa.RecordBatch:
            size = len(next(iter(columns.values())))
            columns["block"] = pa.array(np.full(size, block))
            return pa.RecordBatch.from_arrays([columns.get(x.name, pa.nulls(size, x.type)) for x in arrow], schema=arrow)

        def flush() -> Iterator[pa.RecordBatch]:
            columns = zip(("number", *DOC_COLUMNS), zip(*rows, strict=True), strict=True)
            yield batch({name: pa.array(own, arrow.field(name).type) for name, own in columns})
            held, times = np.unique(np.concatenate(links), return_counts=True)
            if held.size:
                planes = [(-1, held)] + [(k, held[(times - 1) >> k & 1 == 1]) for k in range(int(times.max() - 1).bit_length())]
                yield from (batch(columns) for plane, own in planes for columns in bitmap_rows(own, plane))

        for part in (x.slice(at, 64) for x in batches for at in range(0, x.num_rows, 64)):
            for doc_id, (a, b) in zip(part["doc_id"].to_pylist(), tokenizers.encode(list(each_text(part["text"]))), strict=True):
                at_a, at_b, groups = tokenizers.align(a, b)
                digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                links.append(((a[at_a] << 32) + b[at_b]) * BLOCK_DOCS + len(rows))
                rows.append((len(rows), doc_id, a.size, b.size, at_a.size, digest))
                n_links += at_a.size
                if len(rows) == BLOCK_DOCS or n_links >= BLOCK_LINKS:
                    yield from flush()
                    rows, links, n_links, block = [], [], 0, block + 1
        if rows:
            yield from flush()

    return stored(map_batches(docs.select(F.col("doc_id").cast("long"), "text"), index, schema), "pair-index")


def pair_counts(index: DataFrame) -> DataFrame:
    """``(a, b, documents, links)`` for every pair of ids that end together anywhere."""
    found = F.when(F.col("plane") < 0, F.col("n"))
    links = F.sum(F.col("n") * F.expr("shiftleft(1L, greatest(plane, 0))"))
    return index.filter("a IS NOT NULL").groupBy("a", "b").agg(F.sum(found).alias("documents"), links.alias("links"))


def token_alignment(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document.

    Both tokenize a space and the text. Two tokens are linked where they end at the same byte;
    these ends cut the tokens into groups. A link's count is how many links of all documents
    join the same two ids. Texts that are null or empty, or that a tokenizer does not give back
    byte by byte, have no tokens.

    Returns ``doc_id, n_a, n_b`` (tokens), ``n_groups, n_links, n_best`` (links whose count is
    the highest of their id of B), ``count_sum`` (over links) and ``groups_sha256``, of the
    groups written like ``a1,a2|b1;a3|b2``; one row per row of ``docs``.

    Pairs are counted by adding up the bits of an inverted index; their counts return to the
    documents through its postings, block by block. ``ranks_path`` and ``model_path`` name files
    that every executor can read.
    """
    index = pair_index(docs, ranks_path, model_path)
    pairs = stored(pair_counts(index).select("a", "b", "links"), "pair-counts")
    best = pairs.groupBy("b").agg(F.max("links").alias("most"))
    scores = pairs.join(best, "b").select("a", "b", "links", (F.col("links") == F.col("most")).cast("long").alias("is_best"))
    postings = index.filter("a IS NOT NULL").select("block", "a", "b", "plane", "n", "docs").join(scores, ["a", "b"]).drop("a", "b")
    own = index.filter("number IS NOT NULL").select("block", "number", *DOC_COLUMNS)

    def add_up(table: pa.Table) -> pa.Table:
        rows = table.filter(table["number"].is_valid()).sort_by("number")
        table = table.filter(table["number"].is_null())
        count_sum, n_best = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for part in table.to_batches(100_000):
            row, number = numbers(part["n"].to_numpy(), part["docs"])
            times = 1 << np.maximum(part["plane"].to_numpy(), 0).astype(np.int64)
            np.add.at(count_sum, number, (times * part["links"].to_numpy())[row])
            np.add.at(n_best, number, (times * part["is_best"].to_numpy())[row])
        columns = {x: rows[x] for x in DOC_COLUMNS}
        # Each group ends in one link.
        return pa.table({**columns, "n_links": rows["n_groups"], "n_best": n_best, "count_sum": count_sum})

    return own.unionByName(postings, allowMissingColumns=True).groupBy("block").applyInArrow(add_up, RESULT_COLUMNS)
