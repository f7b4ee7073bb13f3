"""Which free listeners will switch to the paid level, from their early behaviour.

A listener's early days are the first ``EARLY_DAYS`` after sign-up. Who is paid by then is
left out, since their switch is no prediction. The outcome is whether they are seen at the
paid level between the end of the early days and ``HORIZON_DAYS`` after sign-up, so that
everyone has the same time to switch however long the log runs.

A logistic regression learns from the listeners who signed up before a given time and gives
the others a probability. Features are the logarithms of how often a listener saw each page,
and of their sessions and active days. Classes aren't reweighted: the mean of the
probabilities follows the true share of switches. Features are stored once, for the fit
reads them many times.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.session import work_dir
from playmart.sources.tables import read_table

DAY_MS = 86_400_000
EARLY_DAYS, HORIZON_DAYS = 7, 30
LEARN_BEFORE = "2018-08-01"

# Pages counted as early-behaviour features, with the feature name of each.
FEATURE_PAGES = {
    "NextSong": "plays", "Thumbs Up": "thumbs_up", "Thumbs Down": "thumbs_down",
    "Add to Playlist": "playlist_adds", "Add Friend": "friend_adds", "Roll Advert": "adverts",
    "Upgrade": "upgrade_visits", "Help": "help_visits", "Settings": "settings_visits",
}
FEATURES = [*FEATURE_PAGES.values(), "sessions", "active_days"]


def early_features(events: DataFrame) -> DataFrame:
    """Per listener with early events, none of them paid: sign-up, features and outcome."""
    signed_up = events.groupBy("userId").agg(F.min("registration").alias("signed_up"))
    ev = events.join(signed_up, "userId").withColumn("age", F.col("ts") - F.col("signed_up"))
    early = (F.col("age") >= 0) & (F.col("age") < EARLY_DAYS * DAY_MS)
    later = (F.col("age") >= EARLY_DAYS * DAY_MS) & (F.col("age") < HORIZON_DAYS * DAY_MS)
    paid = F.col("level") == "paid"
    counts = {name: F.count_if(early & (F.col("page") == page)) for page, name in FEATURE_PAGES.items()}
    counts["sessions"] = F.count_distinct(F.when(early, F.col("sessionId")))
    counts["active_days"] = F.count_distinct(F.when(early, F.floor(F.col("age") / DAY_MS)))
    return (ev.groupBy("userId", "signed_up")
            .agg(*[F.log1p(n.cast("double")).alias(name) for name, n in counts.items()],
                 F.count_if(early).alias("early_events"), F.count_if(early & paid).alias("early_paid"),
                 (F.count_if(later & paid) > 0).alias("converted"))
            .where("early_events > 0 AND early_paid = 0").drop("early_events", "early_paid"))


def fit_conversion_model(known: DataFrame) -> PipelineModel:
    """Fit on listeners with a known outcome, of whom some switched and some didn't."""
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
             StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
             LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)]
    return Pipeline(stages=steps).fit(known.withColumn("label", F.col("converted").cast("double")))


def score(known: DataFrame, others: DataFrame) -> DataFrame:
    """``user_id, converted, conversion_probability`` of the others, learnt from the known.

    Where all known listeners did the same, or there are none, everyone gets the known share of
    switches, or 0.
    """
    counts = known.agg(F.count_if("converted").alias("switched"), F.count("*").alias("all")).first()
    if counts["switched"] in (0, counts["all"]):
        probability = F.lit(counts["switched"] / max(counts["all"], 1))
    else:
        others = fit_conversion_model(known).transform(others)
        probability = vector_to_array("probability")[1]
    return others.select(F.col("userId").alias("user_id"), "converted", probability.alias("conversion_probability"))


def predict_paid_conversion(spark: SparkSession, data_dir: str, learn_before: str = LEARN_BEFORE) -> DataFrame:
    """Score the new listeners who signed up from ``learn_before`` (UTC) on, learning from the earlier ones."""
    path = f"{work_dir(spark, 'conversion')}/features"
    early_features(read_table(spark, data_dir, "new_listener_events")).write.parquet(path)
    features = spark.read.parquet(path)
    split = F.unix_millis(F.lit(f"{learn_before} 00:00:00+00:00").cast("timestamp"))
    return score(features.where(F.col("signed_up") < split), features.where(F.col("signed_up") >= split))
