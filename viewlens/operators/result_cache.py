"""The dashboard's result cache: which requests it answers, and how old its answers are.

The dashboard keeps every query result for two hours after it was read and shows it to all
sessions. Replaying the request log against these rules tells which requests cost a query.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.time import last_refresh, next_refresh, utc_date
from viewlens.operators.layers import drop_invalid
from viewlens.operators.serving import PLAIN_VIEWS, TIMESCALE_VIEWS, request_is_invalid
from viewlens.session import materialize

LIFETIME = timedelta(hours=2)
# A name search that is not in the cache reads this leaderboard, which is cached as well.
SEARCHED_BOARD = "top_streamers:Week"
ANSWERED = "request_id long, at long, view string, stored_id long, stored_at long"


def result_name() -> Column:
    """What tells a request's result from others: the view with its timescale, or with its
    argument as given (NULL and '' differ), or the view alone."""
    detail = F.when(F.col("view").isin(*TIMESCALE_VIEWS), F.col("timescale")).when(F.col("view") != "latest_metrics", F.col("argument"))
    return F.concat("view", F.coalesce(F.concat(F.lit(":"), detail), F.lit("")))


def answers(asks: DataFrame, lifetime: timedelta = LIFETIME) -> DataFrame:
    """``asks (request_id, at, view, result)`` with the request that stored the result shown,
    and when; ``at`` and ``stored_at`` are microseconds.

    The requests for one result pass in order of time. Whether a result is still fresh
    depends on the one before it, so only the result last stored is remembered, and a very
    popular one needs no more memory than others.
    """
    micros = lifetime // timedelta(microseconds=1)

    def replayed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = held_id = held_at = None
        for part in parts:
            results, ids, at = (part[c].to_numpy() for c in ("result", "request_id", "at"))
            stored_id, stored_at = np.empty_like(ids), np.empty_like(at)
            changes = np.flatnonzero(results[1:] != results[:-1]) + 1
            for start, end in pairwise([0, *changes, len(part)] if len(part) else []):
                fresh = start
                if results[start] == held:
                    fresh += np.searchsorted(at[start:end], held_at + micros)
                    stored_id[start:fresh], stored_at[start:fresh] = held_id, held_at
                held = results[start]
                while fresh < end:
                    held_id, held_at = ids[fresh], at[fresh]
                    until = fresh + np.searchsorted(at[fresh:end], held_at + micros)
                    stored_id[fresh:until], stored_at[fresh:until] = held_id, held_at
                    fresh = until
            yield part[["request_id", "at", "view"]].assign(stored_id=stored_id, stored_at=stored_at)

    ordered = asks.repartition("result").sortWithinPartitions("result", "at", "request_id")
    return ordered.mapInPandas(replayed, ANSWERED)


def replay_cache(requests: DataFrame) -> DataFrame:
    """Every valid request with ``requested_at, hit, runs_query, queried_at``.

    ``queried_at`` is when the figures shown were read from the stored tables. A name search
    that is not in the cache takes its names from the week's leaderboard: it runs a query only
    if that is not in the cache either, and its figures are as old as that result.
    """
    valid = requests.where(F.col("view").isin(*TIMESCALE_VIEWS, *PLAIN_VIEWS) & ~request_is_invalid())
    asks = valid.select("request_id", F.unix_micros("requested_at").alias("at"), "view", result_name().alias("result"))
    missed = F.col("request_id") == F.col("stored_id")
    is_search = F.col("view") == "streamer_list"

    # Answered once: the searches among them are read again for the leaderboard they ask for.
    direct = materialize(answers(asks.where(F.col("result") != SEARCHED_BOARD)))
    searches = direct.where(is_search & missed).select("request_id", "at", "view", F.lit(SEARCHED_BOARD).alias("result"))
    board = materialize(answers(asks.where(F.col("result") == SEARCHED_BOARD).unionByName(searches)))

    plain = direct.where(~is_search).unionByName(board.where(~is_search))
    plain = plain.select("request_id", "at", (~missed).alias("hit"), missed.alias("runs_query"), F.col("stored_at").alias("queried"))
    read = board.where(is_search).select(F.col("request_id").alias("stored_id"), missed.alias("read_anew"), F.col("stored_at").alias("queried"))
    found = direct.where(is_search).drop("stored_at").join(read, "stored_id")
    found = found.select("request_id", "at", (~missed).alias("hit"), (missed & F.col("read_anew")).alias("runs_query"), "queried")
    return plain.unionByName(found).select(
        "request_id", F.timestamp_micros("at").alias("requested_at"), "hit", "runs_query", F.timestamp_micros("queried").alias("queried_at")
    )


def newest_at_refresh(snapshots: DataFrame, days: int = 7) -> DataFrame:
    """Per scheduled refresh that stored rows: the newest poll among them.

    Rows are reduced to one per poll and landed file first. Those too old at their own
    refresh, and invalid ones, are never stored.
    """
    landed = drop_invalid(snapshots).select("timestamp", "landed_at").distinct()
    arrived = landed.withColumn("refreshed_at", next_refresh("landed_at"))
    recent = arrived.where(utc_date("timestamp") >= F.date_sub(utc_date("refreshed_at"), days))
    return recent.groupBy("refreshed_at").agg(F.max("timestamp").alias("newest"))


def answer_freshness(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """How old the newest poll behind each answer was when the visitor saw it.

    Cached answers show what was stored when they were read; the stored tables show what had
    landed by the refresh before that. The running newest poll is taken over refreshes, of
    which there are four a day whatever the number of rows.
    """
    seen = materialize(replay_cache(requests).withColumn("refreshed_at", last_refresh("queried_at")))
    asked = seen.select("refreshed_at", F.lit(None).cast("timestamp").alias("newest")).distinct()
    refreshes = newest_at_refresh(snapshots).unionByName(asked).groupBy("refreshed_at").agg(F.max("newest").alias("newest"))
    so_far = F.max("newest").over(Window.orderBy("refreshed_at").rowsBetween(Window.unboundedPreceding, 0))
    stored = refreshes.select("refreshed_at", so_far.alias("newest_snapshot"))
    age = F.floor((F.unix_micros("requested_at") - F.unix_micros("newest_snapshot")) / 1_000_000).cast("bigint")
    return seen.join(stored, "refreshed_at").select("request_id", "queried_at", "refreshed_at", "newest_snapshot", age.alias("age_seconds"))
