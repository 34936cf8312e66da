"""Data-quality reports on matching plays to the catalogue and on event delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.events import distinct_events, is_play
from cadence.functions.text import loose_key
from cadence.functions.time import epoch_millis_to_timestamp, seconds_between


def _catalogue_pairs(records: DataFrame) -> DataFrame:
    return (
        records.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
        .select("title", "artist_name")
        .distinct()
    )


def distinct_plays(events: DataFrame) -> DataFrame:
    return distinct_events(events).where(is_play())


def unmatched_plays(events: DataFrame, records: DataFrame) -> DataFrame:
    """(song, artist, plays, near_match) for played pairs with no exact catalogue record.

    Plays are counted per pair before the anti-join, so the join sees one row
    per pair.  The loose key (NFC, trimmed, case-folded) is computed only on the
    distinct unmatched pairs and the distinct catalogue pairs.
    """
    pairs = distinct_plays(events).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    cat = _catalogue_pairs(records)
    unmatched = pairs.join(
        cat, (pairs["song"] == cat["title"]) & (pairs["artist"] == cat["artist_name"]), "left_anti"
    )
    loose_cat = cat.select(loose_key("title").alias("_t"), loose_key("artist_name").alias("_a")).distinct()
    keyed = unmatched.select("song", "artist", "plays", loose_key("song").alias("_t"), loose_key("artist").alias("_a"))
    hits = loose_cat.withColumn("_hit", F.lit(True))
    joined = keyed.join(hits, ["_t", "_a"], "left")
    return joined.select(
        "song",
        "artist",
        F.col("plays").cast("bigint").alias("plays"),
        (F.coalesce(F.col("_hit"), F.lit(False)) & F.col("song").isNotNull() & F.col("artist").isNotNull()).alias(
            "near_match"
        ),
    )


def match_rate_by_day(events: DataFrame, records: DataFrame) -> DataFrame:
    """(play_date, plays, matched, match_rate) of distinct plays per wall-clock day."""
    per_pair = (
        distinct_plays(events)
        .groupBy(F.to_date(epoch_millis_to_timestamp("ts")).alias("play_date"), "song", "artist")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    cat = _catalogue_pairs(records).withColumn("_hit", F.lit(True))
    flagged = per_pair.join(
        cat, (per_pair["song"] == cat["title"]) & (per_pair["artist"] == cat["artist_name"]), "left"
    )
    return (
        flagged.groupBy("play_date")
        .agg(
            F.sum("_n").cast("bigint").alias("plays"),
            F.coalesce(F.sum(F.when(F.col("_hit"), F.col("_n"))), F.lit(0)).cast("bigint").alias("matched"),
        )
        .withColumn("match_rate", F.col("matched") / F.col("plays"))
    )


def artist_name_variants(records: DataFrame) -> DataFrame:
    """(artist_id, names, n_names) for artist ids printed under two or more names."""
    return (
        records.where(F.col("artist_name").isNotNull())
        .groupBy("artist_id")
        .agg(F.array_sort(F.collect_set("artist_name")).alias("names"))
        .withColumn("n_names", F.size("names").cast("int"))
        .where(F.col("n_names") >= 2)
    )


def ambiguous_song_matches(records: DataFrame, events: DataFrame) -> DataFrame:
    """(title, artist_name, song_ids, n_song_ids, plays) for pairs with several song ids."""
    ambiguous = (
        records.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
        .groupBy("title", "artist_name")
        .agg(F.array_sort(F.collect_set("song_id")).alias("song_ids"))
        .withColumn("n_song_ids", F.size("song_ids").cast("int"))
        .where(F.col("n_song_ids") >= 2)
    )
    plays = distinct_plays(events).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("_plays"))
    joined = ambiguous.join(
        plays, (ambiguous["title"] == plays["song"]) & (ambiguous["artist_name"] == plays["artist"]), "left"
    )
    return joined.select(
        "title", "artist_name", "song_ids", "n_song_ids", F.coalesce("_plays", F.lit(0)).cast("bigint").alias("plays")
    )


def late_arrivals(events: DataFrame, late_after_seconds: float = 3600.0) -> DataFrame:
    """(event_date, events, late_events, max_delay_seconds) per wall-clock event day."""
    ts = epoch_millis_to_timestamp("ts")
    delay = seconds_between(ts, F.col("arrived_at"))
    return (
        events.select(F.to_date(ts).alias("event_date"), delay.alias("_delay"))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("_delay") > late_after_seconds).alias("late_events"),
            F.max("_delay").alias("max_delay_seconds"),
        )
    )


def status_errors_by_page(events: DataFrame) -> DataFrame:
    """(page, status, events, share) over distinct events; share within the page."""
    counts = distinct_events(events).groupBy("page", "status").agg(F.count(F.lit(1)).alias("events"))
    per_page = Window.partitionBy("page")
    return counts.withColumn("share", F.col("events") / F.sum("events").over(per_page))
