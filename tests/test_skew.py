"""A hot artist holding a third of all plays is split across tasks by the shuffle join."""

from pyspark.sql import functions as F

from playmart.operators.joins import join_any_key
from tests.helpers import normalized

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def test_hot_artist_is_split(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    try:
        # Made-up plays: artist "Hot" has a third of them; other artists and titles spread out.
        plays = spark.range(0, 30000).select(
            F.when(F.col("id") % 3 == 0, F.lit("Hot")).otherwise(F.concat(F.lit("A"), (F.col("id") % 500)
                                                                          .cast("string"))).alias("artist"),
            F.concat(F.lit("T"), (F.col("id") % 700).cast("string")).alias("song"),
            F.col("id").alias("play_id"))
        songs = spark.range(0, 300).select(
            F.when(F.col("id") < 3, F.lit("Hot")).otherwise(F.concat(F.lit("A"), F.col("id").cast("string")))
            .alias("artist_name"),
            F.concat(F.lit("T"), (F.col("id") * 7).cast("string")).alias("title"),
            F.col("id").alias("song_id"))
        # The join output itself, as the fact job writes it.
        joined = join_any_key(plays, songs, [("artist", "artist_name"), ("song", "title")]).select("play_id", "song_id")
        rows = joined.collect()  # runs this plan, so its final adaptive plan can be read
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in plan, plan
        literal = plays.join(songs, (F.col("artist") == F.col("artist_name")) | (F.col("song") == F.col("title")))
        assert normalized(rows) == normalized(literal.select("play_id", "song_id").collect())
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)



def test_hot_artist_is_split_before_an_aggregation(spark):
    """With the recommended force setting, a skewed join feeding an aggregation is split too."""
    settings = {**SETTINGS, "spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # Made-up plays: user "26" has a third of them.
        plays = spark.range(0, 30000).select(
            F.when(F.col("id") % 3 == 0, F.lit("26")).otherwise((F.col("id") % 900).cast("string")).alias("userId"),
            F.col("id").alias("ts"))
        cancels = spark.range(0, 900).select(F.col("id").cast("string").alias("c_user"),
                                             F.lit(15000).alias("cancel_ts"))
        before_cancel = (plays.join(cancels, F.col("userId") == F.col("c_user"))
                         .where(F.col("ts") < F.col("cancel_ts")).groupBy("c_user").count())
        rows = before_cancel.collect()
        plan = before_cancel._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in plan, plan
        expected = plays.where((F.col("userId") == "26") & (F.col("ts") < 15000)).count()
        assert {r.c_user: r["count"] for r in rows}["26"] == expected
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
