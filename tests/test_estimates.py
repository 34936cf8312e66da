"""Sketch estimates within their stated bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from cadence.functions.events import distinct_events, is_play
from cadence.functions.time import epoch_millis_to_timestamp
from cadence.operators import approx, model, sampling
from cadence.plans.inputs import listen_events, staged_events, staged_songs
from tests.compare import data_dir


def test_listeners_per_song(spark):
    root = data_dir("sf0.01")
    facts = model.songplay_facts(staged_events(spark, root), staged_songs(spark, root))
    est = {r.song_id: r.listeners_estimate for r in approx.approx_listeners_per_song(facts).collect()}
    exact = {
        r.song_id: r.n
        for r in facts.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.countDistinct("user_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert est[k] == n
        else:
            assert abs(est[k] - n) <= 0.05 * n


def test_daily_active(spark):
    events = listen_events(spark, data_dir("sf0.01"))
    est = {r.activity_date: r.active_estimate for r in approx.approx_daily_active_users(events).collect()}
    plays = events.where(is_play())
    exact = plays.groupBy(F.to_date(epoch_millis_to_timestamp("ts")).alias("d")).agg(
        F.countDistinct(F.when(F.col("userId") != "", F.col("userId"))).alias("n")
    )
    exact_by_day = {r.d: r.n for r in exact.collect()}
    assert est.keys() == exact_by_day.keys()
    for d, n in exact_by_day.items():
        assert abs(est[d] - n) <= 0.02 * n


def test_quantiles_rank_error(spark):
    events = listen_events(spark, data_dir("sf0.01"))
    got = {r.level: r for r in approx.approx_play_length_quantiles(events).collect()}
    plays = distinct_events(events).where(is_play() & F.col("length").isNotNull())
    for level, row in got.items():
        values = sorted(r.length for r in plays.where(F.col("level") == level).select("length").collect())
        n = len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo, hi = math.floor((q - 0.01) * n), math.ceil((q + 0.01) * n)
            assert values[max(lo - 1, 0)] <= v <= values[min(hi, n - 1)]


def test_top_pairs(spark):
    events = listen_events(spark, data_dir("sf0.01"))
    got = {(r.song, r.artist): r.est_plays for r in approx.approx_top_songs(events).collect()}
    plays = distinct_events(events).where(is_play() & F.col("song").isNotNull() & F.col("artist").isNotNull())
    p = distinct_events(events).where(is_play()).count()
    exact = {(r.song, r.artist): r.n for r in plays.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert len(got) <= 20
    for pair, e in got.items():
        assert abs(e - exact[pair]) <= 0.001 * p
    twentieth = sorted(exact.values(), reverse=True)[19]
    for pair, n in exact.items():
        if n > twentieth + 0.002 * p:
            assert pair in got


def test_stratified_sample_bounds(spark):
    events = listen_events(spark, data_dir("sf0.01"))
    sample = sampling.sample_by_stratum(events, "page", 0.01, seed=5)
    ident = [c for c in events.columns if c != "arrived_at"]
    assert sample.count() == sample.select(*ident).distinct().count()
    kept = {r.page: r.n for r in sample.groupBy("page").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = {r.page: r.n for r in distinct_events(events).groupBy("page").agg(F.count(F.lit(1)).alias("n")).collect()}
    for page, n in sizes.items():
        k = kept.get(page, 0)
        if n < 100:
            assert k >= 1
        else:
            assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
