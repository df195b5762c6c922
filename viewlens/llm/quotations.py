"""Chat formatting: quoted passages linked to the messages they come from, and left out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewlens.llm.shared import stored, text_or_empty

# A quoted line starts with one ">" for each level of quotation, spaces between them or not.
QUOTE_MARKS = r"^(?:[ \t]*>)+[ \t]?"
# Turns of a conversation that are searched for a line's source at once.
STRETCH = 1_000


def normalised(text: Column) -> Column:
    """Text in lower case with letters and digits only, parted by single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def message_lines(messages: DataFrame) -> DataFrame:
    """``messages`` with ``lines``: each line's quotation ``level`` and ``body``."""

    def parsed(line: Column) -> Column:
        marks = F.regexp_extract(line, QUOTE_MARKS, 0)
        return F.struct(
            F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"), F.regexp_replace(line, QUOTE_MARKS, "").alias("body")
        )

    return messages.withColumn("lines", F.transform(F.split("text", "\r?\n"), parsed))


def passages(messages: DataFrame) -> DataFrame:
    """``conversation, turn, level, line, passage_hash`` of every quoted or own paragraph line
    with words, in messages with ``lines``."""
    line = F.posexplode("lines").alias("line", "part")
    rows = messages.select("conversation", "turn", line).select("conversation", "turn", "line", "part.level", normalised(F.col("part.body")).alias("plain"))
    return rows.filter("plain <> ''").select("conversation", "turn", "line", "level", F.xxhash64("plain").alias("passage_hash"))


def latest_sources(quotes: DataFrame, written: DataFrame) -> DataFrame:
    """``quotes`` with ``source``: the latest earlier turn that wrote the same line.

    Quotes and sources of a line are one sequence in order of turns, so a line that many
    messages write and quote never becomes all its pairs. Sequences are divided into stretches
    of ``STRETCH`` turns that tasks read side by side; what the stretches before one have
    written comes from one row for each.
    """
    line = ["conversation", "passage_hash"]
    stretch = F.floor(F.col("turn") / STRETCH).alias("stretch")
    quoted = quotes.select(*line, "turn", "level", F.lit(None).cast(written.schema["source"].dataType).alias("source"))
    both = quoted.unionByName(written.withColumn("turn", F.col("source")), allowMissingColumns=True)
    both = both.filter("conversation is not null and turn is not null").select("*", stretch)
    inside = Window.partitionBy(*line, "stretch").orderBy(F.col("turn").cast("long")).rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*line).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(*line, "stretch").agg(F.max("source").alias("last")).select(*line, "stretch", F.max("last").over(before).alias("carried"))
    nearest = both.withColumn("near", F.max("source").over(inside)).filter("level is not null").drop("source")
    found = nearest.join(carried.filter("carried is not null"), [*line, "stretch"], "left")
    return found.select("conversation", "turn", "level", F.coalesce("near", "carried").alias("source")).filter("source is not null")


def linked_conversations(conversations: DataFrame) -> DataFrame:
    """Messages of ``conversations (conv_id, turn, role, text)`` without what they quote, each
    with the message it replies to.

    Quoted lines are hashed after normalising and joined to the same lines in earlier
    messages of the conversation. A message replies to the latest earlier message that
    wrote, at the outermost level, a line it quotes at the first level; deeper levels count
    only where no first-level line is found. A thread is a message with all that replies to
    it, directly or not; messages that quote nothing found start one.

    Returns ``conv_id, thread, turn, role, text, reply_to, quoted_lines``. Sorting by
    ``conv_id, thread, turn`` gives reply order: no reply comes before its original. Rows
    that repeat a turn are kept, and linked as one message. Rows without a conversation or a
    turn are kept and never linked; null texts are empty.

    Every step is a join on hashes or a step up the reply links, doubled each round, so a
    very long conversation never meets in one task.
    """
    rows = conversations.select("conv_id", "turn", "role", text_or_empty().alias("text"))
    rows = message_lines(rows.withColumn("conversation", F.col("conv_id")))
    quoting = rows.filter(F.exists("lines", lambda x: x["level"] > 0))
    quotes = stored(passages(quoting).filter("level > 0").select("conversation", "turn", "level", "passage_hash").distinct(), "quotes")
    wanted = quotes.select("conversation", "passage_hash").distinct()
    written = passages(rows).filter("level = 0").join(wanted, ["conversation", "passage_hash"], "left_semi")
    written = written.select("conversation", "passage_hash", F.col("turn").alias("source")).distinct()
    found = latest_sources(quotes, written)
    nearest = F.max(F.struct((-F.col("level")).alias("level"), "source"))
    parents = stored(
        found.groupBy("conversation", "turn").agg(nearest.alias("best")).select("conversation", "turn", F.col("best.source").alias("reply_to")),
        "replies",
    )

    tops = parents.select("conversation", "turn", F.col("reply_to").alias("thread"))
    while not tops.isEmpty():
        above = tops.select("conversation", F.col("turn").alias("thread"), F.col("thread").alias("higher"))
        raised = stored(tops.join(above, ["conversation", "thread"], "left"), "threads")
        tops = raised.select("conversation", "turn", F.coalesce("higher", "thread").alias("thread"))
        if raised.filter("higher is not null").isEmpty():
            break

    own = F.filter("lines", lambda x: x["level"] == 0)
    threads = parents.join(tops, ["conversation", "turn"]).select(F.col("conversation").alias("c"), F.col("turn").alias("t"), "reply_to", "thread")
    return rows.join(threads, (F.col("conversation") == F.col("c")) & (F.col("turn") == F.col("t")), "left").select(
        "conv_id",
        F.coalesce("thread", "turn").alias("thread"),
        "turn",
        "role",
        F.btrim(F.array_join(F.transform(own, lambda x: x["body"]), "\n"), F.lit(" \t\r\n")).alias("text"),
        "reply_to",
        (F.size("lines") - F.size(own)).alias("quoted_lines"),
    )
