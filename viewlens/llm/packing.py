"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import itertools
import sys
import threading
import types
import zlib
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.llm.shared import map_batches

# Appended to every document.
END_TOKEN = 1
# Documents are packed together in blocks of about this many tokens.
BLOCK_TOKENS = 1 << 21
# A piece of n tokens costs n + n * n / ATTENTION_SCALE: the linear layers, then attention.
ATTENTION_SCALE = 1024
IDLE_SECONDS = 30
# Words whose ids a worker process remembers: as many of the latest, and at most as many of
# those before them.
REMEMBERED_WORDS = 500_000
# Texts tokenized at once: their equal words are looked up once.
TOKENIZED_TEXTS = 500
# Marks at the end of a word that are tokenized apart from its letters. Those that end special
# tokens are not among them.
END_MARKS = "!\"#$%&'()*+,-./:;?"

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def byte_letters() -> dict[str, str]:
    """The letters by which byte-level tokenizers write the bytes that aren't printable in Latin-1."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(byte): chr(256 + i) for i, byte in enumerate(x for x in range(256) if x not in own)}


class WordTokenizer:
    """Token ids of whole texts, for lower-case byte-level BPE tokenizers with word ends.

    Each space-separated word is tokenized once and remembered. As such tokenizers lower the
    case and part letters from punctuation, marks at the end of a word are tokenized by
    themselves. What is left mostly has letters only, and goes straight to the merge step,
    many words at once.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.merger = Tokenizer.from_file(path)
        self.merger.normalizer = normalizers.Sequence([])
        self.merger.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.letters = {byte: letter for byte, letter in byte_letters().items() if byte > "~"}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.remembered = remembered
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _tokenize(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _merge(self, stems: list[str]) -> Iterator[bytes]:
        """Ids of words of lower-case letters only."""
        for at in range(0, len(stems), 10_000):
            text = " ".join(stems[at : at + 10_000])
            if not text.isascii():
                text = text.encode().decode("latin-1")
                for byte, letter in self.letters.items():
                    text = text.replace(byte, letter)
            ids = np.array(self.merger.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            packed, start = ids.tobytes(), 0
            for end in (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist():
                yield packed[start:end]
                start = end

    def _learn(self, words: list[str]) -> None:
        """Remember ``words``. Makes room first, and calls back what was set aside."""
        if len(self.words) > self.remembered:
            self.words, self.older = {}, self.words
        plain, stems, ends, others = [], [], [], []
        for word in words:
            if word in self.older:
                self.words[word] = self.older[word]
                continue
            stem = word.rstrip(END_MARKS)
            lower = stem.lower()
            # A capital sigma at the end lowers to another letter in Python.
            if lower.isalpha() and lower.islower() and (lower.isascii() or "Σ" not in stem and is_normalized("NFC", lower)):
                plain.append(word)
                stems.append(lower)
                ends.append(word[len(stem) :])
            else:
                others.append(word)
        self.words.update(zip(others, self._tokenize(others), strict=True))
        marks = list(set(ends))
        marks = dict(zip(marks, self._tokenize(marks), strict=True))
        for word, ids, end in zip(plain, self._merge(stems), ends, strict=True):
            self.words[word] = ids + marks[end] if end else ids

    def ids(self, texts: pa.Array) -> list[bytes]:
        """Little-endian 32-bit ids of each text; a null text has none."""
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        places = split.flatten().dictionary_encode()
        words = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.words.get, words))
        new = [word for word, ids in zip(words, found, strict=True) if ids is None]
        if new:
            self._learn(new)
            found = [self.words[word] if ids is None else ids for word, ids in zip(words, found, strict=True)]
        # The ids of all texts one after another, and where each word's and each text's begin.
        joined = pa.array(found, pa.large_binary()).take(places.indices)
        _, starts, packed = joined.buffers()
        bounds = np.frombuffer(starts, np.int64)[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        packed = memoryview(packed or b"")
        return [bytes(packed[start:end]) for start, end in itertools.pairwise(bounds)]


def tokenizer_of(path: str) -> WordTokenizer:
    """The process's tokenizer of ``path``: Spark keeps worker processes for many tasks.

    It is let go when no task has asked for it for ``IDLE_SECONDS``, so that its memory is
    free for other work of the process.
    """
    kept = vars(sys.modules.setdefault("_viewlens_tokenizers", types.ModuleType("_viewlens_tokenizers")))
    if "timer" in kept:
        kept["timer"].cancel()
    kept["timer"] = threading.Timer(IDLE_SECONDS, kept.pop, (path, None))
    kept["timer"].daemon = True
    kept["timer"].start()
    return kept.setdefault(path, kept.get(path) or WordTokenizer(path))


def pack(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that hold all tokens of the
    documents in as few sequences as can be.

    Documents of a whole sequence or more first fill sequences by themselves. What is left
    of each is assigned in descending length to the sequence of the lowest cost so far that
    has room for it, cost being linear plus quadratic in each piece. Only a piece that fits
    nowhere is cut, over the sequences with most room.
    """
    pieces, sequence = [], 0
    for document in np.flatnonzero(lengths >= capacity):
        for start in range(0, int(lengths[document]) - capacity + 1, capacity):
            pieces.append((int(document), start, capacity, sequence, 0))
            sequence += 1
    rest = lengths % capacity
    count = -(-int(rest.sum()) // capacity)
    cost, used = np.zeros(count), np.zeros(count, np.int64)
    for document in np.argsort(-rest, kind="stable"):
        left, start = int(rest[document]), int(lengths[document] - rest[document])
        while left:
            open_ = np.where(used + left <= capacity, cost, np.inf)
            to = int(np.argmin(open_))
            if open_[to] == np.inf:
                to = int(np.argmin(used))
            size = min(left, capacity - int(used[to]))
            pieces.append((int(document), start, size, sequence + to, int(used[to])))
            used[to] += size
            cost[to] += size + size * size / ATTENTION_SCALE
            start, left = start + size, left - size
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Every document's tokens in sequences of at most ``capacity`` tokens.

    A document is its ids followed by ``END_TOKEN``; a null text has only that. Returns one
    row per piece: ``doc_id, start`` (tokens of the document before it), ``length,
    ids_crc32`` (of the little-endian 32-bit ids), ``doc_tokens, sequence_id, offset``
    (place in the sequence, gapless from 0). Rows with equal ids are packed as documents
    of their own.

    Documents are packed in blocks of about ``block_tokens`` tokens as a task reads them, so
    nothing is shuffled, memory is bounded, and a block leaves less than one sequence of
    padding. ``tokenizer_path`` names a file that every executor can read, of a tokenizer
    that drops white space.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 36
        end = np.array([END_TOKEN], "<u4").tobytes()

        def rows(ids: list[int | None], tokens: list[bytes]) -> pa.RecordBatch:
            nonlocal sequence
            lengths = np.array([len(x) // 4 for x in tokens], np.int64)
            pieces = pack(lengths, capacity)
            out = [
                (ids[d], s, n, zlib.crc32(tokens[d][4 * s : 4 * (s + n)]), int(lengths[d]), sequence + q, o)
                for d, s, n, q, o in pieces
            ]
            sequence += max(q for *_, q, _ in pieces) + 1
            names = [column.split()[0] for column in SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out, strict=True)], names)

        ids, tokens, held = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, TOKENIZED_TEXTS):
                part = batch.slice(at, TOKENIZED_TEXTS)
                for doc_id, found in zip(part["doc_id"].to_pylist(), tokenizer.ids(part["text"]), strict=True):
                    ids.append(doc_id)
                    tokens.append(found + end)
                    held += len(found) // 4 + 1
                if held >= block_tokens:
                    yield rows(ids, tokens)
                    ids, tokens, held = [], [], 0
        if ids:
            yield rows(ids, tokens)

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), packed, SCHEMA)
