"""Learned views of the audience: viewer forecasts, a title language classifier,
audience anomaly flags and clusters of games by daily audience shape.

Features are built with DataFrame aggregations and fitted with Spark ML, so the
work is distributed; nothing is collected to the driver except fitted model
parameters.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.time import to_instant
from viewlens.session import materialize

# Polls per day at the 15-minute cadence.
SLOTS_PER_DAY = 96
SLOT_SECONDS = 900


def _slot(ts: str = "timestamp") -> F.Column:
    """Quarter-hour slot of the UTC day (0..95)."""
    seconds = F.unix_seconds(F.col(ts)) - F.unix_seconds(F.date_trunc("day", F.col(ts)))
    return F.floor(seconds / SLOT_SECONDS).cast("int")


def forecast_game_viewers(gold: DataFrame, train_end: datetime | str, history_days: int | None = None) -> DataFrame:
    """Forecast each game's viewer total for every poll of the day after ``train_end``.

    forecast = m + a * (d - m), where m is the game's mean at that quarter hour over
    the history days and d its value on the last day. The history is every stored day
    before the forecast one, or the last ``history_days`` of them. The blend weight ``a`` is
    learned by least squares on the last history day (predicted from the days
    before it), then applied to the next day. A game absent from a slot counts 0
    there, but a day without any poll in a slot is left out of it. Everything is per (game, quarter hour) aggregation; the fitted weight is
    one number.
    """
    end = to_instant(train_end)
    forecast_day = datetime.combine(end.date(), datetime.min.time(), tzinfo=end.tzinfo)
    next_day = F.lit(forecast_day)
    # Days are counted back from the forecast one.
    last = -1
    history = gold.where(F.col("timestamp") < next_day)
    if history_days is not None:
        history = history.where(F.col("timestamp") >= F.lit(forecast_day - timedelta(days=history_days)))
    cells = history.select(
        "game_id",
        "game_name",
        F.datediff(F.to_date("timestamp"), F.to_date(next_day)).alias("day"),
        _slot().alias("slot"),
        F.coalesce(F.col("total_viewer_count"), F.lit(0)).cast("double").alias("y"),
    )

    def day_sum(cond: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, F.col("y"))), F.lit(0.0))

    stats = cells.groupBy("game_id", "game_name", "slot").agg(
        day_sum(F.lit(True)).alias("all_days"),
        day_sum(F.col("day") < last).alias("before_last"),
        day_sum(F.col("day") == last).alias("last_day"),
        day_sum(F.col("day") == last - 1).alias("day_before"),
    )
    # Days of the history with a poll in each slot: at most 96 rows.
    polls = cells.select("slot", "day").distinct().groupBy("slot").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("day") < last).alias("days_before"),
        F.max((F.col("day") == last).cast("int")).alias("last_polled"),
        F.max((F.col("day") == last - 1).cast("int")).alias("before_polled"),
    )
    stats = stats.join(polls, "slot")
    m_fit = F.col("before_last") / F.greatest(F.col("days_before"), F.lit(1))
    blend = stats.filter("last_polled = 1 and before_polled = 1").agg(
        F.try_divide(F.sum((F.col("last_day") - m_fit) * (F.col("day_before") - m_fit)), F.sum((F.col("day_before") - m_fit) ** 2)).alias("a")
    ).select(F.least(F.greatest(F.coalesce("a", F.lit(0.0)), F.lit(0.0)), F.lit(1.0)).alias("a"))
    games = cells.select("game_id", "game_name").distinct()
    grid = games.select("game_id", "game_name", F.explode(F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1))).alias("slot"))
    same = (
        grid["game_id"].eqNullSafe(stats["game_id"])
        & grid["game_name"].eqNullSafe(stats["game_name"])
        & (grid["slot"] == stats["slot"])
    )
    m = F.coalesce(stats["all_days"] / stats["days"], F.lit(0.0))
    d = F.when(stats["last_polled"] == 0, m).otherwise(F.coalesce(stats["last_day"], F.lit(0.0)))
    return (
        grid.join(stats, same, "left")
        .crossJoin(blend)
        .select(
            grid["game_id"],
            grid["game_name"],
            (next_day + F.make_dt_interval(F.lit(0), F.lit(0), grid["slot"] * 15, F.lit(0))).alias("forecast_at"),
            (m + F.col("a") * (d - m)).alias("forecast_viewers"),
            F.col("a").alias("blend"),
        )
    )


def title_language_model(rows: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Train a character n-gram naive Bayes classifier of language from title; report held-out quality.

    Rows are reduced to distinct (channel, title, language) first. The split is by
    channel (a hash of user_id), so titles a channel reuses never appear on both
    sides. Returns one row per language of the held-out set: support, rows
    predicted as it, correct predictions, precision and recall, plus the overall
    held-out accuracy and the majority-class baseline on every row.
    """
    data = (
        rows.where(F.col("title").isNotNull() & F.col("language").isNotNull() & (F.col("language") != ""))
        .select("user_id", "title", "language")
        .distinct()
    )
    bucket = F.abs(F.xxhash64(F.coalesce("user_id", F.lit("")), F.lit(seed))) % 1000
    train = data.where(bucket >= int(test_fraction * 1000))
    test = data.where(bucket < int(test_fraction * 1000))
    indexer = StringIndexer(inputCol="language", outputCol="label", handleInvalid="keep")
    chars = RegexTokenizer(inputCol="title", outputCol="chars", pattern="", gaps=True, toLowercase=True, minTokenLength=1)
    pairs = NGram(n=2, inputCol="chars", outputCol="pairs")
    tf_chars = HashingTF(inputCol="chars", outputCol="f_chars", numFeatures=1 << 12)
    tf_pairs = HashingTF(inputCol="pairs", outputCol="f_pairs", numFeatures=1 << 16)
    features = VectorAssembler(inputCols=["f_chars", "f_pairs"], outputCol="features")
    bayes = NaiveBayes(modelType="multinomial", smoothing=0.5)
    model = Pipeline(stages=[indexer, chars, pairs, tf_chars, tf_pairs, features, bayes]).fit(train)
    labels = model.stages[0].labels
    scored = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(model.transform(test))
    scored = scored.select("language", "predicted")
    per_language = scored.groupBy("language").agg(
        F.count(F.lit(1)).alias("support"), F.count_if(F.col("language") == F.col("predicted")).alias("correct")
    )
    predicted = scored.groupBy(F.col("predicted").alias("language")).agg(F.count(F.lit(1)).alias("predicted"))
    overall = scored.agg(
        (F.count_if(F.col("language") == F.col("predicted")) / F.count(F.lit(1))).alias("accuracy"),
    )
    majority = per_language.agg((F.max("support") / F.sum("support")).alias("baseline_accuracy"))
    return (
        per_language.join(predicted, "language", "full")
        .select(
            "language",
            F.coalesce("support", F.lit(0)).alias("support"),
            F.coalesce("predicted", F.lit(0)).alias("predicted"),
            F.coalesce("correct", F.lit(0)).alias("correct"),
        )
        .withColumn("precision", F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")))
        .withColumn("recall", F.when(F.col("support") > 0, F.col("correct") / F.col("support")))
        .crossJoin(overall)
        .crossJoin(majority)
    )


# Added to the count of every word or pair of characters, of which a language is taken to have so many.
RUN_SMOOTHING = 0.1
RUNS_PER_LANGUAGE = 10_000
# Up to so many different runs, their counts are sent to every task; more are joined by a shuffle.
BROADCAST_RUNS = 200_000


def predict_title_languages(videos: DataFrame) -> DataFrame:
    """``video_id, language, predicted`` of every video: its own language and the one its title tells.

    A naive Bayes classifier over words and pairs of characters (runs). It is made of counts, so each
    channel's own are subtracted before its titles are judged: every video is predicted
    from the labelled videos of all other channels and of no others. Videos without a
    language (null or empty) are predicted but not learned from. ``predicted`` is null
    only if no other channel has a labelled video.
    """
    # A prefix tells a missing channel id from an empty one.
    channel = F.coalesce(F.concat(F.lit("="), "user_id"), F.lit("")).alias("channel")
    text = F.concat(F.lit(" "), F.lower(F.trim(F.coalesce("title", F.lit("")))), F.lit(" ")).alias("text")
    keyed = videos.select("video_id", "language", channel, text)
    labelled = keyed.where("language <> ''")
    languages = sorted(r.language for r in labelled.select("language").distinct().collect())
    if not languages:
        return videos.select("video_id", "language", F.lit(None).cast("string").alias("predicted"))
    at = range(len(languages))

    pairs = F.transform(F.sequence(F.lit(1), F.length("text") - 1), lambda i: F.substring(F.col("text"), i, F.lit(2)))
    runs = F.concat(F.transform(F.split(F.trim("text"), r"\s+"), lambda word: F.concat(F.lit("="), word)), pairs)
    run = F.explode(runs).alias("run")

    def per_language(prefix: str, value: F.Column) -> list[F.Column]:
        return [F.sum(F.when(F.col("language") == name, value).otherwise(0)).alias(f"{prefix}{k}") for k, name in enumerate(languages)]

    def summed(prefix: str, to: str) -> list[F.Column]:
        return [F.sum(f"{prefix}{k}").alias(f"{to}{k}") for k in at]

    one = F.lit(1)
    # A title has about a hundred runs, so only whole titles are shuffled. The runs of a channel are
    # then in one task; a given number of partitions keeps Spark from merging them by the titles' size.
    partitions = int(videos.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    titles = keyed.repartition(partitions, "channel").groupBy("channel", "text").agg(*per_language("own", one))
    told = titles.select("channel", "text", run, *(f"own{k}" for k in at))
    every = materialize(told.groupBy("run").agg(*summed("own", "all")))
    if every.count() <= BROADCAST_RUNS:
        every = F.broadcast(every)
    of_channel = Window.partitionBy("channel", "run")
    own = told.select("channel", "text", "run", *(F.sum(f"own{k}").over(of_channel).alias(f"own{k}") for k in at))
    own_size = labelled.groupBy("channel").agg(*per_language("own_videos", one), *per_language("own_runs", F.size(runs)))
    size = own_size.agg(*summed("own_videos", "videos"), *summed("own_runs", "runs"))

    def others(total: str, own: str) -> F.Column:
        return F.coalesce(F.col(total), F.lit(0)) - F.coalesce(F.col(own), F.lit(0))

    fits = (
        own.join(every, "run")
        .groupBy("channel", "text")
        .agg(F.count(one).alias("length"), *(F.sum(F.log(others(f"all{k}", f"own{k}") + RUN_SMOOTHING)).alias(f"fit{k}") for k in at))
        .join(own_size, "channel", "left")
        .crossJoin(F.broadcast(size))
    )
    scores = []
    for k, name in enumerate(languages):
        n_videos, n_runs = others(f"videos{k}", f"own_videos{k}"), others(f"runs{k}", f"own_runs{k}")
        score = F.log(n_videos) + F.col(f"fit{k}") - F.col("length") * F.log(n_runs + RUN_SMOOTHING * RUNS_PER_LANGUAGE)
        scores.append(F.struct(F.when(n_videos > 0, score).alias("score"), F.lit(name).alias("language")))
    best = F.array_max(F.filter(F.array(*scores), lambda x: x["score"].isNotNull()))["language"]
    return keyed.join(fits.select("channel", "text", best.alias("predicted")), ["channel", "text"]).select("video_id", "language", "predicted")


# A poll-to-poll change is anomalous when it is this many robust deviations from
# the broadcast's typical change, and at least this large in viewers.
ANOMALY_Z = 6.0
ANOMALY_MIN_VIEWERS = 50
# Broadcasts need this many changes before their history counts as a baseline.
ANOMALY_MIN_HISTORY = 8


def audience_anomalies(deltas: DataFrame, z: float = ANOMALY_Z, min_viewers: int = ANOMALY_MIN_VIEWERS) -> DataFrame:
    """Flag poll-to-poll audience jumps or drops unlike the broadcast's own history.

    Each broadcast's changes give a robust baseline: the median change and the
    median absolute deviation (both approximate percentiles, per broadcast). A
    change is flagged when |delta - median| > z * 1.4826 * MAD and |delta| is at
    least ``min_viewers``. Returns flagged changes with their robust score.
    """
    valid = deltas.where(F.col("delta").isNotNull())
    center = valid.groupBy("stream_id").agg(
        F.percentile_approx("delta", 0.5, 1000).alias("median"), F.count(F.lit(1)).alias("changes")
    )
    with_center = valid.join(center, "stream_id")
    spread = with_center.groupBy("stream_id").agg(
        F.percentile_approx(F.abs(F.col("delta") - F.col("median")), 0.5, 1000).alias("mad")
    )
    scale = F.greatest(F.col("mad") * 1.4826, F.lit(1.0))
    scored = with_center.join(spread, "stream_id").withColumn("score", (F.col("delta") - F.col("median")) / scale)
    return scored.where(
        (F.col("changes") >= ANOMALY_MIN_HISTORY) & (F.abs("score") > z) & (F.abs("delta") >= min_viewers)
    ).select(
        "stream_id",
        "timestamp",
        "prev_viewers",
        "viewers",
        "delta",
        "median",
        "mad",
        "score",
        F.when(F.col("delta") > 0, "jump").otherwise("drop").alias("kind"),
    )


def daily_shapes(gold: DataFrame) -> DataFrame:
    """Per game: share of its viewer-samples in each UTC hour of the day (24 values summing to 1)."""
    per_hour = gold.groupBy("game_id", "game_name", F.hour("timestamp").alias("hour")).agg(
        F.coalesce(F.sum("total_viewer_count"), F.lit(0)).cast("double").alias("v")
    )
    totals = F.sum("v").over(Window.partitionBy("game_id", "game_name"))
    shares = per_hour.withColumn("share", F.when(totals > 0, F.col("v") / totals).otherwise(F.lit(0.0)))
    cols = [F.max(F.when(F.col("hour") == h, F.col("share"))).alias(f"h{h:02d}") for h in range(24)]
    wide = shares.groupBy("game_id", "game_name").agg(*cols)
    return wide.fillna(0.0)


def game_audience_clusters(gold: DataFrame, k: int = 6, seed: int = 11, max_iter: int = 50) -> DataFrame:
    """Cluster games by the shape of their daily audience curve with k-means.

    Lloyd iterations run until the centres move less than the tolerance (or
    ``max_iter``). Games with no viewers have an all-zero shape and form their own
    cluster. Returns each game's cluster, its distance to the centre, and the
    number of iterations the fit took.
    """
    shapes = daily_shapes(gold)
    hours = [f"h{h:02d}" for h in range(24)]
    vectors = VectorAssembler(inputCols=hours, outputCol="features").transform(shapes)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-6, featuresCol="features", predictionCol="cluster").fit(vectors)
    iterations = model.summary.numIter
    centers = model.clusterCenters()
    assigned = model.transform(vectors)
    center_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    distance = F.sqrt(
        F.aggregate(
            F.zip_with(F.array(*[F.col(h) for h in hours]), F.element_at(center_col, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    return assigned.select(
        "game_id",
        "game_name",
        F.col("cluster").cast("int"),
        distance.alias("distance"),
        F.lit(iterations).cast("int").alias("iterations"),
        *hours,
    )
