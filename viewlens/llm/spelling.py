"""Grouping of spelling variants: frequent words, and rare words one letter away from them."""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.llm.shared import stored, text_or_empty

# Words are maximal runs of Latin letters, written with at most 90 different ones once A-Z
# are lower-cased; so there are at most 8,100 pairs of adjacent letters.
WORD = "([A-Za-zÀ-ÿ]+)"
# A word's form has at least this many times its own occurrences, so a chain of forms is
# shorter than 32 words in any corpus that fits 64-bit counts.
FORM_RATIO = 5
CHAIN_DOUBLINGS = 5


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)``: every word of the texts, A-Z lower-cased, with its occurrences."""
    runs = docs.select(F.explode(F.regexp_extract_all(text_or_empty(), F.lit(WORD), 1)).alias("run"))
    lower = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    # Counted as written first, so that only distinct runs are lower-cased.
    return runs.groupBy("run").count().groupBy(lower.alias("word")).agg(F.sum("count").alias("n"))


def bigram_order(words: DataFrame) -> dict[str, tuple[int, int]]:
    """Every pair of adjacent letters with its place from rarest to most frequent, and its frequency."""
    places = F.sequence(F.lit(1), F.length("word") - 1)
    bigrams = words.select(F.explode(F.transform(places, lambda i: F.substring("word", i, F.lit(2)))).alias("bigram"))
    found = sorted((row["count"], row["bigram"]) for row in bigrams.groupBy("bigram").count().collect())
    return {bigram: (place, count) for place, (count, bigram) in enumerate(found)}


def signature(word: str, order: dict[str, tuple[int, int]]) -> tuple[int, list[int], list[int]]:
    """Where a word of four letters or more is looked up, and where it is found.

    Returns the place in ``order`` of the last bigram of its gram prefix, the positions of
    that prefix (its three rarest bigrams, and any equal to the third), and the positions of
    its pivots: the two disjoint bigrams of the prefix that are least frequent together.
    """
    ranks = [order[word[i : i + 2]] for i in range(len(word) - 1)]
    last = sorted(ranks)[2][0]
    prefix = [i for i, (rank, _) in enumerate(ranks) if rank <= last]
    # single[k]: cheapest bigram among the first k of the prefix; pair: cheapest disjoint two so far.
    single, pair = [(float("inf"), -1)], (float("inf"), -1, -1)
    for k, i in enumerate(prefix):
        cost = ranks[i][1]
        ended = k - 1 if k and prefix[k - 1] == i - 1 else k  # those that end before i
        before, j = single[ended]
        pair = min(pair, (before + cost, j, i))
        single.append(min(single[k], (cost, i)))
    return last, prefix, list(pair[1:])


def signatures(words: DataFrame) -> DataFrame:
    """``(word, last, key, rest, pivot)``: a row for each bigram of a word's gram prefix and each side of it.

    One edit leaves a bigram either all letters before it or all letters after it. A key is
    therefore the word up to the bigram's end, or from its start: the strictest limit on the
    bigram's position that loses no word one edit away. ``rest`` is the word without these letters.
    """
    order = bigram_order(words)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word in batch["word"].to_pylist():
                last, prefix, pivots = signature(word, order)
                for i in prefix:
                    rows.append((word, last, "<" + word[: i + 2], word[i + 2 :], i in pivots))
                    rows.append((word, last, ">" + word[i:], word[:i], i in pivots))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["word", "last", "key", "rest", "pivot"])

    return words.select("word").mapInArrow(keys, "word string, last long, key string, rest string, pivot boolean")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near)``, both ways: all pairs of ``words`` that differ by one inserted, deleted
    or replaced letter. Words need four letters or more.

    An edit spoils at most one of two disjoint bigrams, so one pivot of a word is left in the
    other word; and it belongs to the other's gram prefix if that reaches as far as the own one
    in the order of frequency. For each pair this holds one way at least. Pairs are verified
    in the join, by the letters that their key leaves open, and only true ones are passed on.
    """
    keys = stored(signatures(words), "word-keys")
    probe = keys.filter("pivot").select("word", "last", "key", "rest")
    found = keys.select(F.col("word").alias("near"), F.col("last").alias("near_last"), "key", F.col("rest").alias("near_rest"))
    close = (F.col("last") <= F.col("near_last")) & (F.levenshtein("rest", "near_rest", 1) == 1)
    pairs = probe.join(found, (probe["key"] == found["key"]) & close)
    # Turned round as they are found: a union would search for them twice.
    both = F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))
    return pairs.select(F.inline(both)).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``forms (word, form)``: the last word of each chain of forms."""
    found = forms.select("word", F.col("form").alias("root"))
    for _ in range(CHAIN_DOUBLINGS):  # each round doubles the steps taken
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = stored(found.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        moved = not found.filter("next IS NOT NULL").isEmpty()
        found = found.drop("next")
        if not moved:
            break
    return found


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """Every word of the texts with the frequent word it seems to be a variant of.

    Words are runs of Latin letters, A-Z lower-cased, with at least ``min_letters`` letters
    (four or more) and ``min_count`` occurrences. Two are near if they differ by one inserted,
    deleted or replaced letter. A word's form is its most frequent near word (of equals, the
    first in code-point order), if that occurs at least ``FORM_RATIO`` times as often.

    Returns ``word, form, root, n, n_near, form_n``: ``root`` follows the forms to the last and
    is the word itself where it has none. Null and empty texts have no words; repeated rows
    count each time; only ``text`` is read. No words: no rows.
    """
    if min_letters < 4:
        raise ValueError("min_letters must be at least 4")
    words = word_counts(docs).filter((F.length("word") >= min_letters) & (F.col("n") >= min_count))
    words = stored(words, "words")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct(-F.col("near_n"), F.col("near")))
    near = near_words(words).join(counts, "near").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.col1") >= FORM_RATIO * F.col("n")
    linked = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.col1")).alias("form_n"),
        ),
        "forms",
    )
    last = roots(linked.filter("form IS NOT NULL").select("word", "form"))
    return linked.join(last, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
