"""Corpus operators against brute force, exact round trips and held-out labels, on small rows
made up for the tests: nulls, empty and repeated rows, ties, clashing column names."""

from __future__ import annotations

import hashlib
import itertools
import os
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewlens.llm import (
    decontamination, exact_dedup, near_dedup, packing, page_text, personal_data, quotations, sharding, toxicity, web_archive,
)

# The extra columns have names that the operators use themselves.
DOCS = "doc_id long, text string, hash string, kept int, component string"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 7, "y") for i, t in rows], DOCS)


ODD = [(1, "a b c"), (2, "a  b\nc "), (3, None), (4, ""), (None, "abc"), (5, "other words"), (5, "other words"), (6, " \t")]


def test_exact_duplicates(spark):
    for digest in (exact_dedup.content_hash, lambda text: F.substring(F.md5(text), 1, 1)):  # the second collides often
        rows = ODD + [(k, f"text {k % 40}") for k in range(100, 180)]
        found = exact_dedup.exact_duplicates(docs(spark, rows), digest).collect()
        bare = lambda t: "".join((t or "").split())
        groups = {}
        for i, t in rows:
            groups.setdefault(bare(t), []).append((-len(t or ""), i is None, i or 0))
        assert len(found) == len(rows)
        assert sum(r.kept for r in found) == len(groups)
        by_digest = {hashlib.sha256(t.encode()).hexdigest(): sorted(members) for t, members in groups.items()}
        for r in found:
            members = by_digest[r.text_sha256]
            assert r.group_size == len(members)
            assert (r.keep_id or 0) == members[0][2]
    kept = exact_dedup.drop_exact_duplicates(docs(spark, ODD))
    assert kept.columns == ["doc_id", "text", "hash", "kept", "component"]
    assert sorted(r.doc_id for r in kept.collect()) == [2, 5, 6]


def test_near_links_equal_brute_force(spark):
    random = np.random.default_rng(3)
    centres = random.integers(0, 1 << 63, 12, dtype=np.uint64)
    prints = {int(np.uint64(c).view(np.int64)) for c in centres}
    for _ in range(300):  # chains of small changes
        value = np.uint64(random.choice(centres))
        for bit in random.integers(0, 64, random.integers(1, 8)):
            value ^= np.uint64(1) << np.uint64(bit)
        prints.add(int(value.view(np.int64)))
    prints = sorted(prints)

    def roots(pairs):
        parent = {p: p for p in prints}

        def top(p):
            while parent[p] != p:
                p = parent[p]
            return p

        for a, b in pairs:
            parent[top(a)] = top(b)
        groups = {}
        for p in prints:
            groups.setdefault(top(p), set()).add(p)
        return {frozenset(g) for g in groups.values()}

    wanted = roots((a, b) for a, b in itertools.combinations(prints, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for tile in (16_384, 3):  # the second divides nearly every bucket
        assert roots(tuple(r) for r in near_dedup.near_links(table, 4, tile).collect()) == wanted


def test_near_duplicates_and_odd_rows(spark):
    text = " ".join(f"w{k * k % 97}" for k in range(400))
    rows = ODD + [(20, text), (21, text + " end"), (22, text)]
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs(spark, rows)).collect()}
    assert found[20] == found[21] == found[22] == 20
    assert found[3] == found[4] == found[6] == 3
    left = [r.doc_id for r in near_dedup.drop_near_duplicates(docs(spark, rows)).collect()]
    assert len(left) == len(set(left)) and 20 in left and 21 not in left
    assert near_dedup.near_duplicates(docs(spark, [])).count() == 0


def test_packing_holds_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rows = dict(enumerate(["The cat's hat, isn't it?", None, "", "ΣΑΣ, É.É é. A.B...,, x y\tz 12,5", "word " * 5000, "<|endoftext|> a"]))
    pieces = packing.pack_documents(docs(spark, rows.items()), path, capacity=512).collect()
    for doc_id, text in rows.items():
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert sum(p.length for p in own) * 4 == len(ids) == own[0].doc_tokens * 4
        assert all(p.ids_crc32 == zlib.crc32(ids[4 * p.start : 4 * (p.start + p.length)]) for p in own)
    for _, sequence in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), lambda p: p.sequence_id):
        at = 0
        for piece in sequence:
            assert piece.offset == at
            at += piece.length
        assert at <= 512


def test_cut_points_are_the_best(spark):
    random = np.random.default_rng(5)
    for _ in range(30):
        sizes, shards = random.integers(0, 20, 8), int(random.integers(1, 5))
        runs = lambda cuts: max(int(sizes[a:b].sum()) for a, b in zip((0, *cuts), (*cuts, 8)))
        best = min(runs(c) for c in itertools.combinations_with_replacement(range(9), shards - 1))
        assert runs(sharding.cut_points(sizes, shards)) == best
    even = np.full(1000, 10)
    even[500] = 700  # one heavy group takes nothing from the other shards
    shares = [int(x.sum()) for x in np.split(even, sharding.cut_points(even, 40))]
    assert max(shares) <= 710 and sorted(shares)[1] >= 230 and len(shares) == 40
    found = sharding.shard_by_bytes(docs(spark, ODD * 5), shards=3).collect()
    assert len(found) == len(ODD) * 5
    for shard in range(3):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_personal_data(spark):
    rows = [
        (1, "é mail a.b@x.example.org, card 4111 1111 1111 1111 or 4111111111111112; 10.0.0.1 and 300.1.1.1"),
        (2, "call +1 (555) 010-9999 now, account DE89 3704 0044 0532 0130 00 and GB00 1234 5678 9012 34"),
        (3, None), (4, "9" * 50_000), (5, "a@b.c_d@e.f 1.2.3.4.5.6.7.8"),
    ]
    found = {r.doc_id: [(s.kind, r.text[s.start : s.end]) for s in r.spans] for r in personal_data.personal_data(docs(spark, rows)).collect()}
    assert found[1] == [("email", "a.b@x.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111")]
    assert found[2] == [("phone", "+1 (555) 010-9999"), ("iban", "DE89 3704 0044 0532 0130 00")]
    assert found[3] == found[4] == []
    assert found[5] == [("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]


def test_benchmark_leaks(spark):
    item = " ".join(f"item{k}" for k in range(40))
    before = " ".join(f"own{k}" for k in range(33))
    swapped = item.replace("item39", "changed")
    rows = [(1, f"{before} {item.upper().replace(' ', ', ')} {before}"), (2, f"{before}\n{swapped}"), (3, before), (4, item[: len(item) // 2]), *ODD]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "other words")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_leaks(docs(spark, rows), bench).collect()}
    assert set(found) == {(1, 7), (2, 7), (5, 9)}
    assert found[1, 7].similarity == 1 and found[1, 7].first_word == 33
    assert decontamination.drop_leaks(docs(spark, rows), bench).count() == len(rows) - 4
    assert decontamination.benchmark_leaks(docs(spark, rows), bench.limit(0)).count() == 0


def test_edited_passages_are_found(spark):
    # Two of 100 words changed leave a similarity of 86 / 106, just above the least one.
    random = np.random.default_rng(4)
    items = [[f"item{i}x{k}" for k in range(100)] for i in range(3)]
    rows = []
    for k in range(900):
        words = list(items[k % 3])
        first, second = int(random.integers(5, 45)), int(random.integers(50, 95))
        words[first], words[second] = f"new{k}", f"other{k}"
        rows.append((k, " ".join(words)))
    bench = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    found = decontamination.benchmark_leaks(docs(spark, rows), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k % 3) for k in range(900)}


def shingle_counts(words):
    return Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))


def test_leaks_equal_a_comparison_of_all_windows(spark, monkeypatch):
    # Items begin alike. Passages have words swapped, put in and left out, up to eight at once.
    monkeypatch.setattr(decontamination, "COMMON", 3)
    random = np.random.default_rng(8)
    begin = [f"question{k}" for k in range(12)]
    items = [begin + [f"item{i}x{k}" for k in range(int(random.integers(30, 200)))] for i in range(12)]
    rows = []
    for d in range(240):
        words = list(items[d % 12])
        for e in range(int(random.integers(1, 4))):
            at, size = int(random.integers(0, len(words))), int(random.integers(1, 9))
            new = [f"new{d}x{e}x{k}" for k in range(size)]
            words[at : at + (size if random.random() < 0.6 else 0)] = new if random.random() < 0.6 else []
        rows.append((d, " ".join([f"own{d}x{k}" for k in range(int(random.integers(0, 40)))] + words + begin)))
    similar = set()
    for d, text in rows:
        words = text.split()
        for i, item in enumerate(items):
            whole = shingle_counts(item)
            for first in range(len(words)):
                window = shingle_counts(words[first : first + len(item)])
                if (window & whole).total() >= 0.8 * (window | whole).total():
                    similar.add((d, i))
                    break
    bench = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs(spark, rows), bench).collect()}
    assert len(similar) > 60 and found <= similar
    assert len(found) >= 0.95 * len(similar)


def test_quotations_are_linked_and_removed(spark):
    # A chat made up for the test.
    rows = [
        (1, 0, "user", "Where is the Station?\nI am late."), (1, 1, "assistant", "Behind the park."), (1, 2, "user", "> where is the station\n\nNever mind."),
        (1, 3, "assistant", ">> Where is the station?\n> Never mind.\nGood luck!"), (2, 0, "user", "> not found\nHello"), (None, 1, None, None),
    ]
    chat = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.turn): (r.thread, r.reply_to, r.text) for r in quotations.linked_conversations(chat).collect()}
    assert found[1, 2] == (0, 0, "Never mind.")
    assert found[1, 3] == (0, 2, "Good luck!")
    assert found[1, 1] == (1, None, "Behind the park.")
    assert found[2, 0] == (0, None, "Hello")
    assert len(found) == len(rows)


def test_latest_source_of_repeated_lines(spark):
    # Messages made up for the test: a few lines that very many turns write or quote.
    random = np.random.default_rng(5)
    said = {(int(c), int(t)): "".join(random.choice(["> a", "> b", "a", "b", "c"], 1)) for c, t in zip(random.integers(0, 3, 300), random.permutation(5000)[:300])}
    expected = {}
    for (c, t), line in said.items():
        sources = [u for (d, u), other in said.items() if d == c and u < t and "> " + other == line]
        if sources:
            expected[c, t] = max(sources)
    chat = spark.createDataFrame([(c, t, "user", line) for (c, t), line in said.items()], "conv_id long, turn int, role string, text string")
    found = quotations.linked_conversations(chat).filter("reply_to is not null").collect()
    assert {(r.conv_id, r.turn): r.reply_to for r in found} == expected


def test_toxicity_learns_from_labels(spark):
    # "grunkel" and words beginning with "zarv" stand for insults that no list has.
    random = np.random.default_rng(1)
    words = [f"{a}{b}{c}" for a in ("ba", "lo", "mi") for b in ("ren", "tul", "fos") for c in ("da", "ke", "so", "ni")]
    rows = []
    for k in range(600):
        text = [str(w) for w in random.choice(words, 30)]
        if k % 5 == 0:
            text[7] = "Grunkel" if k % 2 else f"zarv{random.choice(words)}"
        rows.append((k, " ".join(text)))
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(400)], "doc_id long, toxic int")
    table = docs(spark, rows + [(None, None), (1000, "")])
    grammar = toxicity.fit_grammar(table, labels)
    score = {r.doc_id: r.score for r in toxicity.toxicity(table, grammar).collect()}
    assert all((score[k] >= 0.5) == (k % 5 == 0) for k in range(400, 600))
    assert score[None] < 0.5 and score[1000] < 0.5
    assert toxicity.drop_toxic(table, grammar).count() == 602 - 120
    assert toxicity.fit_grammar(table.withColumn("toxic", F.lit(5)), labels) == grammar  # a clashing column
    assert toxicity.fit_grammar(table, labels.limit(0)) == toxicity.plain_grammar()
    classes = toxicity.plain_grammar().classes()
    assert toxicity.clause_counts("You idiot! He said you are an idiot. You are not an idiot. I will kill you; it will kill time.", classes) == [1, 0, 1, 1, 1, 0, 0]


def test_insult_without_target_is_not_enough(spark):
    rows = docs(spark, [(1, "The idiot wind blew."), (2, "You are an idiot.")])
    score = {r.doc_id: r.score for r in toxicity.toxicity(rows, toxicity.plain_grammar()).collect()}
    assert score[1] < 0.5 <= score[2]


def test_words_that_clean_texts_use_once_are_learned(spark):
    # Words beginning with "morv" are made up: toxic texts repeat them, a tenth of the clean ones has one.
    random = np.random.default_rng(2)
    words = [f"{a}{b}{c}" for a in ("ba", "lo", "mi") for b in ("ren", "tul", "fos") for c in ("da", "ke", "so", "ni")]
    rows = []
    for k in range(900):
        text = [str(w) for w in random.choice(words, 30)]
        for at in range(4 if k % 5 == 0 else int(k % 10 == 1)):
            text[at * 7] = f"morv{random.choice(words)}"
        rows.append((k, " ".join(text)))
    table = docs(spark, rows)
    grammar = toxicity.fit_grammar(table, spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(700)], "doc_id long, toxic int"))
    score = {r.doc_id: r.score for r in toxicity.toxicity(table, grammar).collect()}
    assert all((score[k] >= 0.5) == (k % 5 == 0) for k in range(700, 900))


def test_page_text_on_layouts_left_out(spark):
    pages = page_text.example_pages()
    right = total = 0
    for k in range(0, len(pages), 3):
        field = page_text.Field(pages[:k] + pages[k + 1 :])
        found = field.labels(pages[k][0])
        right, total = right + sum(a == b for a, b in zip(found, pages[k][1], strict=True)), total + len(found)
    assert right / total >= 0.85
    html = "<html><script>var a='</p>'</script><nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>One  two\nthree &lt;four&gt;.<p>Five six.</article><footer>&copy; me</footer>"
    rows = spark.createDataFrame([(1, "u", html), (2, None, None), (None, "v", "")], "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in page_text.page_texts(rows).collect()}
    assert found == {1: ("A & B One two three <four>. Five six.", 37), 2: ("", 0), None: ("", 0)}


def test_broken_pages_take_linear_time():
    # Made-up pages of half a megabyte, each of one unfinished or deeply nested piece.
    field = page_text.Field(page_text.example_pages())
    began = time.process_time()
    for piece in ("<a ", "<div>x", "</x>", "<b>x", '<a href="', "<x y='>", "<td><p>x", "<ul><b>x</li>"):
        page_text.main_text(piece * (500_000 // len(piece)), field)
    assert time.process_time() - began < 60


def test_archives_round_trip(spark, tmp_path):
    rows = [(k, f"https://www.site{k % 3}.example/{k}", f"<p>é {k % 4}</p>") for k in range(20)] + [(50, None, None), (51, "http://[", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    captures = web_archive.write_archives(pages, f"file://{tmp_path}/warc")
    index = web_archive.build_index(captures)
    found = {r.page_id: r for r in web_archive.read_archives(web_archive.indexed_captures(index), f"file://{tmp_path}/warc").collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        last = max(i for i, _, other in rows if (other or "") == (html or ""))
        r = found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), web_archive.payload_digest(payload))
        assert (r.record_type, r.refers_to) == (("response", None) if page_id == last else ("revisit", last))
        assert (bytes(r.payload) if r.payload is not None else None) == (payload if page_id == last else None)
    wanted = web_archive.find_captures(index, ["http://www.site1.example/4", "http://nowhere.example/"]).collect()
    assert [r.page_id for r in wanted] == [4]
    assert web_archive.url_key("https://www.example.org/a?b") == "org,example,www)/a?b"
