"""Cheap estimates and samples for dashboards and exploration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import approx, model, sampling
from cadence.plans.inputs import listen_events, staged_events, staged_songs


def approx_listeners_per_song(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listeners per song, estimated with HLL sketches over the fact table."""
    facts = model.songplay_facts(staged_events(spark, root), staged_songs(spark, root))
    return approx.approx_listeners_per_song(facts)


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_active_users(listen_events(spark, root))


def approx_play_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_play_length_quantiles(listen_events(spark, root))


def approx_top_songs(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_songs(listen_events(spark, root))


def sample_plays_by_page(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A one-percent sample of distinct events, stratified by page; rare pages keep one."""
    return sampling.sample_by_stratum(listen_events(spark, root), "page", fraction, seed)


