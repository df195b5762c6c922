"""Toxicity of texts by a weighted grammar of clauses, with its insults learned from labels."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.llm.shared import each_text, map_batches, stored

# Words of the transducers, in English, German, French and Spanish. Insults are added from labels.
INSULTS = "idiot idiota imbecile imbécile imbécil moron scumbag dumbass arschloch drecksau connard salaud pendejo gilipollas"
THREATS = "kill murder strangle töten umbringen tuer étrangler matar degollar"
TARGETS = "you your yourself he she they him her them du dich ihr euch dir tu toi vous te usted ustedes ti"
NEGATIONS = "not never isn't aren't nicht kein keine niemals ne pas jamais nunca jamás"
REPORTS = "said says wrote called quoted according sagte schrieb nannte laut dit écrit selon dijo escribió según"

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, HINT, END = "oitanrh."
# What a matched clause counts as, with the weight it has before any label is seen. Hints are
# words that clean texts use now and then, and toxic ones again and again.
# An insult without a target is weak evidence until labels say more.
CLAUSES = {"aimed": 3.0, "plain": 1.0, "negated": 0.5, "reported": 1.0, "threat": 3.0, "hinted": 1.0, "repeated": 1.0}
PRIOR_BIAS = -3.0
# Words after a negation that it still covers.
NEGATION_REACH = 3

TOKENS = re.compile(r"[^\W_]+(?:'[^\W_]+)?|[.!?;\n]")
PREFIXES = range(4, 9)
# A pattern is learned if the odds of a toxic text are this many times higher with it, and
# chance would bring its counts about less than once in so many cases.
LEAST_ODDS = 4.0
CHANCE = 1e10
# Learned patterns with more clean texts than this for each toxic one are only hints.
HINT_SHARE = 0.02
# Labelled rows that the grammar is fitted on, about; more labels are sampled by their id's hash.
SAMPLE_ROWS = 10_000


class WordClasses(dict):
    """Class of each lower-case word: listed words, then learned beginnings of words."""

    def __init__(self, listed: dict[str, str], beginnings: dict[str, str]):
        super().__init__(listed)
        self.listed, self.beginnings = listed, beginnings

    def __missing__(self, word: str) -> str:
        if len(self) > 100_000:
            self.clear()
            self.update(self.listed)
        kinds = {self.beginnings.get(word[:k]) for k in PREFIXES}
        kind = INSULT if INSULT in kinds else HINT if HINT in kinds else OTHER
        self[word] = kind
        return kind


@dataclass
class Grammar:
    """Words of each class, and the weight of each kind of clause."""

    words: dict[str, str]
    beginnings: dict[str, str] = field(default_factory=dict)
    weights: tuple[float, ...] = tuple(CLAUSES.values())
    bias: float = PRIOR_BIAS

    def classes(self) -> WordClasses:
        return WordClasses(self.words, self.beginnings)


def plain_grammar() -> Grammar:
    """The grammar before any label is seen."""
    lists = {TARGET: TARGETS, NEGATION: NEGATIONS, REPORT: REPORTS, THREAT: THREATS, INSULT: INSULTS}
    return Grammar({word: kind for kind, words in lists.items() for word in words.split()} | dict.fromkeys(".!?;\n", END))


def clause_counts(text: str, classes: WordClasses) -> list[int]:
    """How many clauses of each kind in ``CLAUSES`` the text has.

    The word transducer turns the text into classes. In each clause, reported speech covers
    all that follows it, a negation the next few words; an insult or threat is counted by
    the outermost cover it stands under, else by whether the clause names a target. A threat
    without a target is none. Hints count wherever they stand, those after the first also as
    repeated.
    """
    codes = "".join(map(classes.__getitem__, TOKENS.findall(text.lower())))
    counts = dict.fromkeys(CLAUSES, 0)
    counts["hinted"] = codes.count(HINT)
    counts["repeated"] = max(0, counts["hinted"] - 1)
    if INSULT not in codes and THREAT not in codes:
        return list(counts.values())
    for clause in codes.split(END):
        for at in [k for k, code in enumerate(clause) if code in (INSULT, THREAT)]:
            threat, aimed = clause[at] == THREAT, TARGET in clause
            if threat and not aimed:
                continue
            if REPORT in clause[:at]:
                counts["reported"] += 1
            elif NEGATION in clause[max(0, at - NEGATION_REACH) : at]:
                counts["negated"] += 1
            else:
                counts["threat" if threat else "aimed" if aimed else "plain"] += 1
    return list(counts.values())


def features(counts: np.ndarray) -> np.ndarray:
    """Counts grow in effect with their logarithm."""
    return np.log2(1 + counts)


def word_patterns(text: str) -> tuple[int, list[str]]:
    """A signature that near copies share, and the words and beginnings of words in the text."""
    import xxhash

    tokens = TOKENS.findall(text.lower())
    words = {x for x in tokens if len(x) > 2}
    patterns = words | {w[:k] + "*" for w in words for k in PREFIXES if len(w) > k}
    runs = map(" ".join, zip(tokens, tokens[1:], tokens[2:]))
    return min((xxhash.xxh64_intdigest(run) >> 1 for run in runs), default=0), list(patterns)


def chosen_patterns(counts: pd.DataFrame, toxic: int, clean: int) -> dict[str, str]:
    """Patterns that stand in toxic texts far oftener than chance allows, each as general as
    the labels support and no more, with their class: insult or hint.

    ``counts`` has the toxic and clean texts with each pattern. They are judged by log-odds,
    and by how far the toxic share departs from that of all texts for so many texts.
    """
    rate = (toxic + 1) / (toxic + clean + 2)
    t, c = counts["toxic"].to_numpy(float), counts["clean"].to_numpy(float)
    odds = np.log((t + 0.5) / (toxic - t + 0.5)) - np.log((c + 0.5) / (clean - c + 0.5))
    share = t / (t + c)
    support = t * np.log(share / rate) + c * np.log(np.maximum(1 - share, 1e-12) / (1 - rate))
    good = counts.assign(support=support)[(t >= 8) & (odds >= math.log(LEAST_ODDS)) & (support >= math.log(CHANCE))]
    chosen: dict[str, int] = {}
    kinds = {}
    order = sorted(good.itertuples(), key=lambda x: (-x.support, -len(x.pattern.rstrip("*")), "*" in x.pattern, x.pattern))
    for row in order:
        stem = row.pattern.rstrip("*")
        covered = any(stem.startswith(other[:-1]) for other in chosen if other.endswith("*"))
        # A beginning that says no more than a longer one or a word already chosen.
        wider = sum(m for other, m in chosen.items() if other.startswith(stem)) >= 0.9 * row.toxic
        if not covered and not wider:
            chosen[row.pattern] = row.toxic
            kinds[row.pattern] = INSULT if row.clean <= HINT_SHARE * row.toxic else HINT
    return kinds


def fit_weights(counts: np.ndarray, toxic: np.ndarray) -> tuple[tuple[float, ...], float]:
    """Logistic weights of the clause kinds, drawn to the prior ones where labels say little."""
    x = np.column_stack([features(counts), np.ones(len(counts))])
    prior = np.array([*CLAUSES.values(), PRIOR_BIAS])
    w = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + (w - prior)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w))
        w = w - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return tuple(np.maximum(w[:-1], 0).tolist()), float(w[-1])


# Labelled documents are sampled by a hash in this range, wide enough for any number of them.
SAMPLE_RANGE = 1 << 60


def fit_grammar(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Grammar:
    """A grammar fitted on about ``sample_rows`` of the labelled documents.

    ``labels`` has ``doc_id, toxic``; null labels are left out, and a document labelled both
    ways counts as toxic. Near copies count once when words are judged. Without labels, or
    without toxic ones, the plain grammar is returned.
    """
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = stored(known, "labels")
    share = min(1.0, sample_rows / max(1, known.count()))
    known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_RANGE)) < int(share * SAMPLE_RANGE))
    sample = stored(docs.select("doc_id", "text").join(known, "doc_id").select("text", F.col("toxic").cast("int").alias("toxic")), "labelled-sample")

    def patterns(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            # A text has thousands of patterns, so only those of a few texts are held.
            for at in range(0, len(part), 50):
                some = part[at : at + 50]
                found = [word_patterns(x or "") for x in some["text"]]
                yield pd.DataFrame({"signature": [s for s, _ in found], "toxic": some["toxic"].to_numpy(), "patterns": [p for _, p in found]})

    rows = stored(sample.mapInPandas(patterns, "signature long, toxic int, patterns array<string>").dropDuplicates(["signature"]), "patterns")
    totals = dict(rows.groupBy("toxic").count().collect())
    grammar = plain_grammar()
    if not totals.get(1):
        return grammar
    counts = (
        rows.select("toxic", F.explode("patterns").alias("pattern"))
        .groupBy("pattern")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
        .filter((F.col("toxic") >= 8) & (F.col("toxic") * totals.get(0, 0) >= F.col("clean") * totals[1]))
        .toPandas()
    )
    learned = chosen_patterns(counts, totals.get(1, 0), totals.get(0, 0))
    grammar.words |= {x: kind for x, kind in learned.items() if not x.endswith("*")}
    grammar.beginnings = {x[:-1]: kind for x, kind in learned.items() if x.endswith("*")}

    def counted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes = grammar.classes()
        for part in parts:
            yield pd.DataFrame({"counts": [clause_counts(x or "", classes) for x in part["text"]], "toxic": part["toxic"]})

    fitted = sample.mapInPandas(counted, "counts array<int>, toxic int").toPandas()
    grammar.weights, grammar.bias = fit_weights(np.array(fitted["counts"].tolist()), fitted["toxic"].to_numpy())
    return grammar


def toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``doc_id, text_hash, score`` of every document, 0 to 1; only the text is judged, all of
    it. A null text is empty and has the score of a text without any matched clause."""

    def scored(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, weights = grammar.classes(), np.array(grammar.weights)
        for part in parts:
            if part.num_rows:
                counts = np.array([clause_counts(x, classes) for x in each_text(part["text"])])
                score = 1 / (1 + np.exp(-np.clip(features(counts) @ weights + grammar.bias, -30, 30)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["text_hash"], pa.array(score)], ["doc_id", "text_hash", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return map_batches(rows, scored, "doc_id long, text_hash long, score double")


def drop_toxic(docs: DataFrame, grammar: Grammar, limit: float = 0.5) -> DataFrame:
    """``docs`` without the texts that score ``limit`` or more, all columns kept."""
    names = docs.columns

    def kept(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, weights = grammar.classes(), np.array(grammar.weights)
        at = names.index("text")
        for part in parts:
            if part.num_rows:
                counts = np.array([clause_counts(x, classes) for x in each_text(part.column(at))])
                score = 1 / (1 + np.exp(-np.clip(features(counts) @ weights + grammar.bias, -30, 30)))
                yield part.filter(pa.array(score < limit))

    return map_batches(docs, kept, docs.schema)
