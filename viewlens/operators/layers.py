"""Bronze, silver and gold: the validated layers every view is computed from.

Each transform takes and returns a DataFrame and works the same on a batch or a
streaming input, so the incremental pipeline and the batch jobs share the code.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlens.functions.measures import parse_started_at, valid_started_at
from viewlens.functions.time import admission_floor, next_refresh, since, to_instant, utc_date
from viewlens.sources.schemas import BRONZE, PARTITION_COLUMN, SILVER

# The named drop rules of silver, in report order. The user rule tests the poll
# instant, not user_id; ``strict_user_id`` is the rule that was evidently meant.
RULES = ("valid_timestamp", "valid_user_id", "valid_started_at_timestamp")
STRICT_RULE = "strict_user_id"


def rule_predicates(strict_user_id: bool = False) -> dict[str, Column]:
    """Each rule as a Column that is true when the row passes (never NULL)."""
    rules = {
        "valid_timestamp": F.col("timestamp").isNotNull(),
        "valid_user_id": F.col("timestamp").isNotNull(),
        "valid_started_at_timestamp": valid_started_at("started_at"),
    }
    if strict_user_id:
        rules[STRICT_RULE] = F.col("user_id").isNotNull()
    return rules


def admit_recent(df: DataFrame, as_of: datetime | str | None, days: int | None = 7) -> DataFrame:
    """Keep rows whose UTC poll date is on or after the date of ``as_of`` minus ``days``.

    NULL poll instants never pass. ``days=None`` turns the recency admission off
    (backfills); the NULL test still applies.
    """
    if days is None:
        return df.where(F.col("timestamp").isNotNull())
    return df.where(since("timestamp", admission_floor(as_of, days)))


def recent_at_refresh(as_of: datetime | str | None, days: int = 7) -> Column:
    """Whether a landed row was recent at its own refresh: the first scheduled one at or after
    it landed, or the one that runs as of ``as_of`` if that comes earlier.

    A refresh that runs late, or makes up for several missed ones, therefore keeps the same
    rows as punctual ones. Without a poll instant a row never passes.

    A refresh follows within two days of any landing, so rows polled well inside the limit pass
    by their dates alone. Only the others are held against the schedule, which costs far more.
    """
    polled = utc_date("timestamp")
    own = F.least(next_refresh("landed_at"), F.lit(to_instant(as_of)))
    within = polled >= F.date_sub(utc_date("landed_at"), days - 2)
    return F.when(within, True).otherwise(F.coalesce(polled >= F.date_sub(utc_date(own), days), F.lit(False)))


def project_bronze(df: DataFrame) -> DataFrame:
    """The declared bronze columns with their declared types, in order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in BRONZE.fields])


def drop_invalid(df: DataFrame, strict_user_id: bool = False) -> DataFrame:
    """Drop rows failing any silver rule (all rules pass = row kept)."""
    keep = None
    for predicate in rule_predicates(strict_user_id).values():
        keep = predicate if keep is None else keep & predicate
    return df.where(keep)


def project_silver(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver columns: bronze minus login and mature flag, ``started_at`` parsed.

    ``keep`` names extra input columns to carry along after the silver columns.
    """
    cols = [
        parse_started_at("started_at").alias("started_at") if f.name == "started_at" else F.col(f.name)
        for f in SILVER.fields
    ]
    return df.select(*cols, *keep)


def to_silver(df: DataFrame, strict_user_id: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Validated silver rows from bronze-shaped (or wider) rows; repeats are kept."""
    return project_silver(drop_invalid(df, strict_user_id), keep)


def silver_as_of(
    snapshots: DataFrame,
    as_of: datetime | str | None = None,
    days: int | None = 7,
    strict_user_id: bool = False,
) -> DataFrame:
    """Batch silver: admitted by recency at ``as_of``, then validated.

    ``days=None`` gives the history silver (every valid row, whatever its age).
    """
    return to_silver(admit_recent(snapshots, as_of, days), strict_user_id)


def valid_rows(snapshots: DataFrame, as_of: datetime | str | None = None, days: int | None = 7) -> DataFrame:
    """Snapshot rows (all columns) that pass admission and the silver rules."""
    return drop_invalid(admit_recent(snapshots, as_of, days))


def game_metrics(silver: DataFrame) -> DataFrame:
    """Gold: per (timestamp, game_id, game_name) streamer count and viewer sum.

    ``total_streamers`` counts non-NULL user_id rows (repeats included, not distinct).
    Partial aggregation happens map-side, so a hugely popular game costs one
    partial row per task before the shuffle.
    """
    return silver.groupBy("timestamp", "game_id", "game_name").agg(
        F.count("user_id").alias("total_streamers"),
        F.sum("viewer_count").alias("total_viewer_count"),
    )


def with_snapshot_date(df: DataFrame) -> DataFrame:
    """Add the stored tables' partition column: the UTC date of the poll instant."""
    return df.withColumn(PARTITION_COLUMN, utc_date("timestamp"))


def rule_failures(snapshots: DataFrame, strict_user_id: bool = True) -> DataFrame:
    """One row per rule: rows violating it, and the total row count.

    A single pass with conditional counts; the per-rule rows come from a
    ``stack`` of the one aggregated row.
    """
    rules = rule_predicates(strict_user_id)
    counts = snapshots.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(~pred).alias(name) for name, pred in rules.items()],
    )
    stacked = ", ".join(f"'{name}', `{name}`" for name in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stacked}) AS (rule, failed)", "rows").select(
        "rule", F.col("failed").cast("bigint"), F.col("rows").cast("bigint")
    )


def quarantine(snapshots: DataFrame) -> DataFrame:
    """Rows the silver rules drop, with the names of the rules they fail, in rule order."""
    rules = rule_predicates()
    reasons = F.filter(
        F.array(*[F.when(~pred, F.lit(name)) for name, pred in rules.items()]),
        lambda r: r.isNotNull(),
    )
    return snapshots.withColumn("reasons", reasons).where(F.size("reasons") > 0)
