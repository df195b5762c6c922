"""How channels and their games relate over the whole history: games with channels in common,
channels that keep streaming, and hours that failed polls left uncounted."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.measures import SAMPLE_MINUTES
from viewlens.functions.time import utc_date
from viewlens.session import materialize

# Similarities that one task holds at once, at 8 bytes each.
BLOCK_CELLS = 8_000_000
# Sets of games, about, that are scored together against a block of games.
SETS_PER_PART = 50_000


def channel_games(silver: DataFrame) -> DataFrame:
    """Each channel with each game it streamed, once."""
    return silver.where("user_id IS NOT NULL AND game_id <> ''").select("user_id", "game_id").distinct()


def related_games(silver: DataFrame) -> DataFrame:
    """Every pair of games that some channel streamed both of, with their Jaccard similarity.

    Each channel's distinct games (at most the number of categories) are paired where the
    channel lies, and pairs are counted before they are shuffled, so neither a popular game
    nor a channel with many rows gathers in one task.
    """
    channels = channel_games(silver)
    sizes = channels.groupBy("game_id").agg(F.count(F.lit(1)).alias("channels"))
    games = channels.groupBy("user_id").agg(F.array_sort(F.collect_list("game_id")).alias("games"))
    firsts = games.select("games", F.posexplode("games").alias("at", "game_a"))
    pairs = firsts.select("game_a", F.explode(F.slice("games", F.col("at") + 2, F.size("games"))).alias("game_b"))
    shared = pairs.groupBy("game_a", "game_b").agg(F.count(F.lit(1)).alias("shared"))
    side = lambda x: sizes.select(F.col("game_id").alias(f"game_{x}"), F.col("channels").alias(f"channels_{x}"))
    either = F.col("channels_a") + F.col("channels_b") - F.col("shared")
    return (
        shared.join(side("a"), "game_a")
        .join(side("b"), "game_b")
        .select("game_a", "game_b", "channels_a", "channels_b", "shared", (F.col("shared") / either).alias("similarity"))
    )


def suggest_games(silver: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` games for every channel that it has not streamed, closest first.

    A game's score is the sum of its similarity (see ``related_games``) to the games that the
    channel streams. Channels that stream the same games get the same suggestions, so these
    are worked out once for each set of games: the many channels of one popular game cost as
    much as a single one. Scores are ranked to nine decimals, ties by game id.
    """
    sets = channel_games(silver).groupBy("user_id").agg(F.array_sort(F.collect_list("game_id")).alias("games"))
    sets = materialize(sets.select("user_id", "games", F.sha2(F.to_json("games"), 256).alias("set")))
    streamed = sets.groupBy("set").agg(F.first("games").alias("games"))
    names = catalog.select(F.col("game_id").alias("game"), F.col("name").alias("game_name"))
    # Stored, so that the join can split the channels of a very common set.
    best = materialize(closest_games(streamed, related_games(silver), n).join(names, "game", "left"))
    return sets.join(best, "set").select("user_id", "position", F.col("game").alias("game_id"), "game_name", "score")


def closest_games(streamed: DataFrame, related: DataFrame, n: int) -> DataFrame:
    """The ``n`` best-scored games outside each set of ``streamed (set, games)``, with ``position`` and ``score``.

    Nearly every game is related to some game of a set, so scores are never rows of their own:
    a task adds up those of many sets for a block of games, and only the best of each block
    are shuffled. Blocks get narrower as games get more, which bounds a task's memory.
    """
    streamed = materialize(streamed)
    # One row per game. Numbers follow the order of ids, by which ties are settled.
    games = streamed.select(F.explode("games").alias("game")).distinct()
    games = materialize(games.select("game", (F.row_number().over(Window.orderBy("game")) - 1).alias("number")))
    n_games = max(games.count(), 1)
    width = max(BLOCK_CELLS // n_games, 1)
    blocks, parts = -(-n_games // width), max(-(-streamed.count() // SETS_PER_PART), 1)
    number = lambda name: games.select(F.col("game").alias(f"game_{name}"), F.col("number").alias(name))
    pairs = materialize(related.join(number("a"), "game_a").join(number("b"), "game_b").select("a", "b", "similarity"))
    either_way = pairs.toDF("game", "other", "similarity").union(pairs.select("b", "a", "similarity"))
    rows = either_way.groupBy(F.floor(F.col("other") / width).cast("int").alias("block"), "game").agg(
        F.collect_list("other").alias("others"), F.collect_list("similarity").alias("similarity")
    )
    rows = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    sets = streamed.select("set", F.explode("games").alias("game")).join(games, "game")
    sets = sets.groupBy("set").agg(F.array_sort(F.collect_list("number")).alias("games"))
    sets = sets.withColumn("part", F.pmod(F.xxhash64("set"), F.lit(parts)).cast("int"))
    sets = sets.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def best_of_block(key: tuple, sets: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        first = int(key[0]) * width
        similarity = np.zeros((n_games, min(width, n_games - first)))
        for game, others, values in zip(rows["game"], rows["others"], rows["similarity"]):
            similarity[game, others - first] = values
        found = []
        for name, own in zip(sets["set"], sets["games"]):
            scores = similarity[own].sum(axis=0)
            scores[own[(own >= first) & (own < first + width)] - first] = 0
            rounded = scores.round(9)
            least = np.partition(rounded, -n)[-n] if len(rounded) > n else 0
            at = np.flatnonzero((scores > 0) & (rounded >= least))
            at = at[np.argsort(-rounded[at], kind="stable")][:n]
            found.append((name, at + first, scores[at]))
        best = pd.DataFrame(found, columns=["set", "number", "score"])
        return best.explode(["number", "score"]).dropna().astype({"number": "int32", "score": "float64"})

    keys = ("block", "part")
    best = sets.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(best_of_block, "set string, number int, score double")
    best_first = Window.partitionBy("set").orderBy(F.round("score", 9).desc(), "number")
    best = best.withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= n)
    return best.join(games, "number").select("set", "game", "position", "score")


def streamer_retention(silver: DataFrame) -> DataFrame:
    """Per day on which channels were first seen, and number of days since: how many were live again.

    A channel's days are a set bounded by the length of the history, so one shuffle by
    channel is enough; what follows counts pairs of days.
    """
    days = silver.where("user_id IS NOT NULL").select("user_id", utc_date("timestamp").alias("day")).distinct()
    channels = days.groupBy("user_id").agg(F.min("day").alias("cohort_day"), F.collect_list("day").alias("days"))
    live = channels.select("cohort_day", F.explode("days").alias("day"))
    counts = live.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_since")).agg(F.count(F.lit(1)).alias("active"))
    cohort = F.max("active").over(Window.partitionBy("cohort_day"))  # all of it is live on its first day
    return counts.select("cohort_day", "days_since", cohort.alias("cohort"), "active", (F.col("active") / cohort).alias("share"))


def missed_poll_hours(gold: DataFrame, gaps: DataFrame) -> DataFrame:
    """Per game: the hours that were measured, and an estimate of those that missed polls left out.

    A game's audience at missed polls lies on the line between its audiences at both ends of
    the gap, so each end counts for half the missed polls. One pass over gold, which is joined
    with one weight per end of a gap.
    """
    half = (F.col("missed_polls") / 2).alias("polls")
    ends = gaps.select(F.explode(F.array("gap_start", "gap_end")).alias("timestamp"), half)
    weights = ends.groupBy("timestamp").agg(F.sum("polls").alias("polls"))
    hours = SAMPLE_MINUTES / 60
    total = lambda value: (F.coalesce(F.sum(value), F.lit(0)) * hours).cast("double")
    return (
        gold.join(weights, "timestamp", "left")
        .groupBy("game_id", "game_name")
        .agg(
            total(F.col("total_viewer_count")).alias("measured_hours"),
            total(F.col("total_viewer_count") * F.col("polls")).alias("missed_hours"),
        )
    )
