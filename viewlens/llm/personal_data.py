"""Personal data in texts: pattern proposals, checksum validation, context scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlens.llm.shared import text_or_empty

# Patterns that propose spans. A match starts where an earlier match ended or where no
# longer one could have started before it, so long runs of letters or digits are read once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}+",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
BASE_KINDS = ("email", "ip", "card", "phone")
# A text without this character, or without a match of this pattern, has no span of the kind.
NEEDS = {"email": "@", "phone": "+"}
# Words that make a span more likely when they stand in the CONTEXT_CHARS before it.
CONTEXT = {
    "email": "mail|contact|write|reach",
    "ip": r"\bip\b|address|host|server|login",
    "card": "card|visa|credit|debit|pay|karte|carte|tarjeta",
    "phone": "phone|call|tel|mobile|fax|ruf",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "ssn": "ssn|social security",
}
CONTEXT_CHARS = 40
# Score of a span by its pattern and checksum alone, and what a context word adds.
PLAIN_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "ssn": 0.3}
CONTEXT_BONUS = 0.3
LEAST_SCORE = 0.5


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the digits of ``number`` pass the Luhn checksum."""
    backwards = F.split(F.reverse(digits(number)), "")
    doubled = F.transform(
        F.filter(backwards, lambda c: c != ""),
        lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an account number passes the mod-97 check: letters count as 10 to 35, and the
    first four characters stand last."""
    bare = F.regexp_replace(account, " ", "")
    moved = F.split(F.concat(F.substring(bare, 5, 40), F.substring(bare, 1, 4)), "")

    def step(rest: Column, c: Column) -> Column:
        letter = c.between("A", "Z")
        return F.when(letter, (rest * 100 + F.ascii(c) - 55) % 97).otherwise((rest * 10 + F.ascii(c) - 48) % 97)

    return F.aggregate(F.filter(moved, lambda c: c != ""), F.lit(0), step) == 1


def valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        byte = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return found.rlike(rf"^{byte}(?:\.{byte}){{3}}$")
    if kind == "card":
        return passes_luhn(found)
    if kind == "phone":
        return F.length(digits(found)).between(9, 15)
    if kind == "iban":
        return passes_mod97(found)
    return F.lit(True)


def spans_of(kind: str) -> Column:
    """The validated spans of one kind in column ``text``, in order, with their scores.

    Positions come from the lengths of what lies between the matches.
    """
    pieces = F.arrays_zip(F.split("text", PATTERNS[kind], -1).alias("gap"), F.col(kind).alias("found"))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,found:string,score:double>>")

    def step(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        near = F.lower(F.substring(piece["gap"], -CONTEXT_CHARS, CONTEXT_CHARS)).rlike(CONTEXT[kind])
        score = F.least(F.lit(1.0), F.lit(PLAIN_SCORE[kind]) + F.when(near, CONTEXT_BONUS).otherwise(0.0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["found"].alias("found"), score.alias("score"))
        good = piece["found"].isNotNull() & valid(kind, piece["found"]) & (score >= LEAST_SCORE)
        return F.struct(end.alias("at"), F.when(good, F.array_append(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.when(F.size(kind) > 0, F.aggregate(pieces, start, step, lambda seen: seen["spans"])).otherwise(empty)


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, text, spans`` of every document: emails, IP addresses, payment cards, phone
    numbers, bank accounts (IBAN) and US social security numbers.

    Patterns propose leftmost, non-overlapping spans of each kind over the whole text.
    Checksums (Luhn, mod 97) and number ranges confirm them; a word of the kind's context
    shortly before raises the score, which social security numbers need to be reported.
    Each span has ``kind, start, end`` (code points, end exclusive), ``found, score``;
    spans are ordered by kind, then start. A null text is empty and has none.
    """
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    for kind, pattern in PATTERNS.items():
        found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        if kind in NEEDS:
            found = F.when(F.contains("text", F.lit(NEEDS[kind])), found).otherwise(F.array().cast("array<string>"))
        rows = rows.withColumn(kind, found)
    return rows.select("doc_id", "text", F.concat(*(spans_of(kind) for kind in PATTERNS)).alias("spans"))
