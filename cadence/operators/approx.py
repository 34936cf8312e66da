"""Sketch-based estimates: bounded memory per group, mergeable across tasks.

All sketches are Spark built-ins (DataSketches HLL, frequent items, and
Greenwald-Khanna quantiles), so they aggregate partially on every task and
ship small binary sketches through the shuffle instead of raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.events import distinct_events, is_play
from cadence.functions.time import epoch_millis_to_timestamp


def distinct_estimate(col: str, lg_k: int) -> F.Column:
    """HLL estimate of distinct non-NULL values with 2**lg_k buckets.

    Small groups stay in the sketch's exact list/set modes, so counts below a
    few hundred come back exact; relative standard error is about
    1.04 / sqrt(2**lg_k) beyond that (0.8% at 14, 0.4% at 16).
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_listeners_per_song(songplays: DataFrame, lg_k: int = 14) -> DataFrame:
    return (
        songplays.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(distinct_estimate("user_id", lg_k).alias("listeners_estimate"))
    )


def approx_daily_active_users(events: DataFrame, lg_k: int = 16) -> DataFrame:
    plays = events.where(is_play()).select(
        F.to_date(epoch_millis_to_timestamp("ts")).alias("activity_date"),
        F.when(F.col("userId") != F.lit(""), F.col("userId")).alias("user"),
    )
    return plays.groupBy("activity_date").agg(distinct_estimate("user", lg_k).alias("active_estimate"))


def approx_play_length_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90, p99 of play length per level; rank error at most n / accuracy."""
    plays = distinct_events(events).where(is_play() & F.col("length").isNotNull() & ~F.isnan("length"))
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return plays.groupBy("level").agg(q.alias("_q")).select(
        "level",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_top_songs(events: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """At most k (song, artist) pairs with the most distinct plays, from a frequent-items sketch.

    The sketch tracks ``tracked`` items per task and merges across tasks; its
    count error is about 3.5 / tracked of all plays (0.035% at 10,000).
    """
    plays = distinct_events(events).where(
        is_play() & F.col("song").isNotNull() & F.col("artist").isNotNull()
    )
    item = F.to_json(F.struct("song", "artist"))
    top = plays.select(item.alias("_item")).agg(F.expr(f"approx_top_k(_item, {k}, {tracked})").alias("_top"))
    return top.select(F.explode("_top").alias("_t")).select(
        F.from_json("_t.item", "song string, artist string").alias("_p"), F.col("_t.count").cast("double").alias("est_plays")
    ).select("_p.song", "_p.artist", "est_plays")
