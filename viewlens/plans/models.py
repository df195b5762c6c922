"""Model jobs: forecasts, a title language classifier, anomaly flags and game clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlens.functions.time import DEFAULT_AS_OF
from viewlens.operators import broadcasts, models
from viewlens.plans.dashboard import AsOf, history_gold, history_silver
from viewlens.sources import tables


def viewer_forecast(spark: SparkSession, tables_dir: str, as_of: AsOf = DEFAULT_AS_OF, history_days: int | None = None) -> DataFrame:
    """Each game's viewer total forecast for every poll of the day starting at as_of, from all days before it."""
    return models.forecast_game_viewers(history_gold(spark, tables_dir), as_of, history_days)


def title_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every past video as its title tells it, learned from other channels' videos."""
    return models.predict_title_languages(tables.past_videos(spark, tables_dir))


def audience_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poll-to-poll audience changes unlike the broadcast's own history."""
    return models.audience_anomalies(broadcasts.viewer_deltas(history_silver(spark, tables_dir)))


def game_audience_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games grouped by the shape of their daily audience curve."""
    return models.game_audience_clusters(history_gold(spark, tables_dir))
