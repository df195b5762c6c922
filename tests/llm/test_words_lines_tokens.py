"""Spelling variants, lines shared by documents and token alignment against brute force, on small
rows made up for the tests: nulls, empty and repeated rows, ties, clashing column names."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from viewlens.llm import line_dedup, packing, queries, spelling, token_alignment

# The extra columns have names that the operators use themselves.
DOCS = "doc_id long, text string, word string, owner int, block string, n long"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 7, "y", 1) for i, t in rows], DOCS)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_near_words_equal_brute_force(spark):
    rng = random.Random(4)
    words = {"aaaaaa", "aaaaaaa", "aaaaab", "éaaaaa", "abababab", "bababab"}
    while len(words) < 500:
        base = list(rng.choice(sorted(words)) if rng.random() < 0.7 else "".join(rng.choices("abcé", k=rng.randint(6, 10))))
        at = rng.randrange(len(base))
        base[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "é"])
        if len(base) >= 6:
            words.add("".join(base))
    wanted = {(a, b) for a in words for b in words if distance(a, b) == 1}
    found = spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string"))
    assert {tuple(r) for r in found.collect()} == wanted


def test_spelling_variants_and_odd_rows(spark):
    rows = [(1, "Streams " * 150), (2, "streamz, " * 30 + "stréams " * 30), (3, "streemz " * 6), (4, None), (5, ""), (None, "éclair " * 5), (6, "short rare12rare")]
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs(spark, rows)).collect()}
    assert found == {
        "streams": (None, "streams", 150, 2, None),
        "streamz": ("streams", "streams", 30, 2, 150),
        "stréams": ("streams", "streams", 30, 1, 150),
        "streemz": ("streamz", "streams", 6, 1, 30),
        "éclair": (None, "éclair", 5, 0, None),
    }
    assert spelling.spelling_variants(docs(spark, [])).count() == 0
    # Of equally frequent forms the first in code-point order counts.
    tied = spelling.spelling_variants(docs(spark, [(1, "planet " * 50 + "planez " * 50 + "planes " * 5)]))
    assert {r.word: r.form for r in tied.collect()} == {"planes": "planet", "planet": None, "planez": None}


LINES = [
    (3, "Terms of service\nown text of three\n terms OF service\t"),
    (1, "terms of service\r\nTERMS OF SERVICE\nshort"),
    (2, "short\nterms of service\n"),
    (4, "terms of service"),
    (5, None),
    (6, ""),
    (None, "terms of service\nÉcole privée\nécole privée"),
    (7, "ÉCOLE PRIVÉE\nécole privée"),
    (8, "said twice by eight"),
    (8, "said twice by eight"),
]


@pytest.mark.parametrize("limits", [{}, {"local_lines": 0, "shard_lines": 1}, {"local_lines": 60, "shard_lines": 20}])
def test_repeated_lines_equal_brute_force(spark, limits):
    rng = random.Random(5)
    rows = LINES + [(k, "\n".join(f"common line {int(rng.paretovariate(0.7)) % 400}" for _ in range(rng.randint(1, 9)))) for k in range(20, 120)]
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    first, held = {}, collections.Counter()
    for doc_id, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            held[k] += 1
            first[k] = min(first.get(k, 1e9), 1e9 if doc_id is None else doc_id)
    wanted = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        stays = lambda k: len(k) < 10 or held[k] < 2 or first[k] == (1e9 if doc_id is None else doc_id)
        kept = [line for line in lines if stays(key(line))]
        wanted.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = [tuple(r) for r in line_dedup.drop_repeated_lines(docs(spark, rows), **limits).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_repeated_lines_of_no_documents(spark):
    assert line_dedup.drop_repeated_lines(docs(spark, [])).count() == 0


def test_token_alignment_equals_brute_force(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    texts = ["The cat's hat, isn't  it?", None, "", "Größe 世界 🙂\n\tx<|endoftext|></s>", "the cat " * 3000, "a▁b", "The cat's hat, isn't  it?", "the cat sat"]
    rows = list(enumerate(texts)) + [(None, "the hat"), (7, "the cat sat")]
    # Ends of tokens in bytes: a byte-level token has one character for each byte.
    piece_bytes = lambda i: 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())
    aligned, counts = [], collections.Counter()
    for _, text in rows:
        groups, ids_a, ids_b = [], [], []
        if text and "▁" not in text:
            encoded = a.encode(" " + text, add_special_tokens=False)
            ids_a, ids_b = encoded.ids, b.encode(text)
            at_a = [sum(map(len, encoded.tokens[: k + 1])) for k in range(len(ids_a))] if len(ids_a) < 100 else None
            at_b = [sum(map(piece_bytes, ids_b[: k + 1])) for k in range(len(ids_b))] if at_a else None
            if at_a is None:  # of the long text every word is one token
                groups = [([x], [y]) for x, y in zip(ids_a, ids_b, strict=True)][: len(ids_b)]
            else:
                start = 0
                for end in sorted(set(at_a) & set(at_b)):
                    within = lambda ids, ends: [i for i, e in zip(ids, ends, strict=True) if start < e <= end]
                    groups.append((within(ids_a, at_a), within(ids_b, at_b)))
                    start = end
        counts.update((x[-1], y[-1]) for x, y in groups)
        aligned.append((len(ids_a), len(ids_b), groups))
    most = collections.Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    wanted = []
    for (doc_id, _), (n_a, n_b, groups) in zip(rows, aligned, strict=True):
        links = [(x[-1], y[-1]) for x, y in groups]
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if written else ""
        wanted.append((doc_id, n_a, n_b, len(groups), digest, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links)))
    found = token_alignment.token_alignment(docs(spark, rows), f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)


def test_pair_counts_have_documents_and_links(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model"
    rows = [(k, "cat " * (k + 1)) for k in range(1500)]  # enough documents for plain bitmaps
    pairs = token_alignment.pair_counts(token_alignment.pair_index(docs(spark, rows).coalesce(1), *files))
    assert max((r.documents, r.links) for r in pairs.collect()) == (1500, 1500 * 1501 // 2)
    assert token_alignment.token_alignment(docs(spark, []), *files).count() == 0


def test_corpus_jobs_of_a_folder(spark, tmp_path):
    docs(spark, LINES).write.parquet(f"{tmp_path}/documents.parquet")
    lines = {r.doc_id: r for r in queries.repeated_lines(spark, str(tmp_path)).collect()}
    assert (lines[4].n_lines, lines[4].n_dropped, lines[4].kept_sha256) == (1, 1, hashlib.sha256(b"").hexdigest())
    scores = queries.token_alignment_scores(spark, str(tmp_path))
    assert scores.count() == len(LINES)


def test_word_ids_equal_the_tokenizers_own():
    # Made up for the test: marks, special tokens, capitals and accents at the ends of words.
    texts = [
        None,
        "",
        "Straße!!! don't... dogs' $$$ naïve&&& ΟΔΟΣ. été, THE*** x=1; (a)b) İs­o\u0085u",
        "a<|endoftext|>. <|endoftext|>?! <|startoftext|>\n\nthe the, 12,5% ñandú.  e tail\t%%%",
    ]
    tokenizer = packing.WordTokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", remembered=3)
    own = [tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    for _ in range(3):  # words are forgotten and called back in between
        assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.ids(pa.array(texts))] == own
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.ids(pa.array(texts).slice(2))] == own[2:]


def test_near_words_are_searched_once(spark):
    words = spark.createDataFrame([("garden",), ("gardens",), ("harbour",)], "word string")
    near = spelling.near_words(words)
    assert {tuple(r) for r in near.collect()} == {("garden", "gardens"), ("gardens", "garden")}
    assert near._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
