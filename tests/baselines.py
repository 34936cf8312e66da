"""Simple baselines the tests compare learned models with."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def popular_unplayed(train: DataFrame, k: int = 10) -> DataFrame:
    """Baseline: the k training-most-played songs each user has not played."""
    plays = train.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
    pop = plays.groupBy("song_id").agg(F.count(F.lit(1)).alias("pop"))
    top = pop.withColumn("r", F.row_number().over(Window.orderBy(F.desc("pop"), F.asc("song_id"))))
    played = plays.select("user_id", "song_id").distinct()
    counts = played.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    cand = counts.join(top, top["r"] <= counts["n"] + k).select("user_id", "song_id", "pop", "r")
    fresh = cand.join(played, ["user_id", "song_id"], "left_anti")
    return fresh.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy("r"))).where(
        F.col("rank") <= k
    ).select("user_id", "rank", "song_id")
