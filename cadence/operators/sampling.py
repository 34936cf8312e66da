"""Stratified sampling of events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.events import event_columns


def uniform_draw(cols: list[str], seed: int) -> F.Column:
    """A repeatable draw in [0, 1) from a 64-bit hash of the row's values and a seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (F.abs(h % F.lit(1 << 53)) / F.lit(float(1 << 53))).cast("double")


def sample_by_stratum(events: DataFrame, stratum: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each distinct event with probability ``fraction`` within its stratum.

    The draw is a hash of the event's identifying columns, so every copy of an
    event gets the same draw and the sample is de-duplicated afterwards, on the
    small sampled part only.  Each stratum also keeps its lowest-draw event
    (a ``min_by`` aggregate, so a dominant stratum is combined per task rather
    than joined), so rare strata are never empty; that adds at most one row per
    stratum.
    """
    ident = event_columns(events)
    drawn = events.withColumn("_u", uniform_draw(ident, seed))
    lowest = drawn.groupBy(stratum).agg(F.min_by(F.struct(*events.columns), F.col("_u")).alias("_row")).select("_row.*")
    kept = drawn.where(F.col("_u") < F.lit(fraction)).select(*events.columns).unionByName(lowest)
    extra = [c for c in events.columns if c not in ident]
    return kept.groupBy(*ident).agg(*[F.min(c).alias(c) for c in extra]).select(*events.columns)
