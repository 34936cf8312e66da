"""Jobs that maintain state across loads: merged facts, current users, level history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.keys import surrogate_key
from cadence.operators import history, model
from cadence.plans.inputs import listen_events, staged_songs
from cadence.plans.warehouse import Warehouse
from cadence.session import ensure_checkpoint_dir
from cadence.specs import SONGPLAYS, TIME, Column, TableSpec

# Events that arrived before this moment form the songplays already loaded.
INCREMENT_CUTOFF = "2026-04-10 00:00:00"

USERS_CURRENT = TableSpec(
    "users_current",
    (
        Column("user_id", "int"),
        Column("first_name", "string", 25),
        Column("last_name", "string", 25),
        Column("gender", "string", 1),
        Column("level", "string", 5),
        Column("location", "string", 50),
        Column("last_play", "timestamp_ntz"),
        Column("last_arrived_at", "timestamp_ntz"),
    ),
    primary_key="user_id",
    distribution_key="user_id",
    sort_keys=("user_id",),
)

#: (user_id, ts, level) of every event that the level history was derived from.
LEVEL_POINTS = "level_points"

USERS_LEVEL_HISTORY = TableSpec(
    "users_level_history",
    (
        Column("user_id", "int"),
        Column("level", "string", 5),
        Column("valid_from", "timestamp_ntz"),
        Column("valid_to", "timestamp_ntz"),
        Column("is_current", "boolean"),
    ),
    distribution_key="user_id",
    sort_keys=("user_id", "valid_from"),
)


def merge_songplays(wh: Warehouse, new_facts: DataFrame) -> DataFrame:
    """Append the facts that are not stored yet, numbered after the current maximum id; extend ``time``.

    Stored rows are neither changed nor rewritten.  Repeating a merge that stopped
    midway adds what is missing.
    """
    columns = model.FACT_COLUMNS
    existing = wh.table(SONGPLAYS.name)
    top = existing.agg(F.coalesce(F.max("songplay_id"), F.lit(0))).first()[0]
    ensure_checkpoint_dir(wh.spark)
    fresh = new_facts.select(*columns).subtract(existing.select(*columns)).checkpoint()
    merged = wh.write(surrogate_key(fresh, "songplay_id", start=top + 1, buckets=wh.buckets), SONGPLAYS, mode="append")
    if wh.exists(TIME.name):
        new_times = new_facts.select("start_time").subtract(wh.table(TIME.name).select("start_time"))
        wh.write(model.build_time(new_times), TIME, mode="append")
    else:
        wh.write(model.build_time(merged), TIME)
    return merged


def merge_songplays_increment(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build songplays from events that arrived before the cutoff, then merge the later ones.

    The result equals one full build's rows; earlier facts keep their ids and
    new facts get ids above the earlier maximum.
    """
    wh = warehouse or Warehouse.for_source(spark, root, purpose="merged")
    events = listen_events(spark, root)
    songs = staged_songs(spark, root)
    earlier = model.stage_listen_events(events.where(F.col("arrived_at") < F.lit(INCREMENT_CUTOFF).cast("timestamp_ntz")))
    later = model.stage_listen_events(events.where(F.col("arrived_at") >= F.lit(INCREMENT_CUTOFF).cast("timestamp_ntz")))
    songplays = wh.write(model.build_songplays(earlier, songs, buckets=wh.buckets), SONGPLAYS)
    wh.write(model.build_time(songplays), TIME)
    return merge_songplays(wh, model.songplay_facts(later, songs))


def upsert_users(wh: Warehouse, candidates: DataFrame) -> DataFrame:
    """Merge candidate rows into ``users_current``: update known users, insert new ones."""
    if wh.exists(USERS_CURRENT.name):
        candidates = wh.read_snapshot(USERS_CURRENT.name).unionByName(candidates)
    return wh.write(history.latest_per_user(candidates), USERS_CURRENT)


def upsert_users_latest(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """One current row per user from their latest play, merged into the stored table."""
    wh = warehouse or Warehouse.for_source(spark, root)
    stored = upsert_users(wh, history.latest_user_candidates(listen_events(spark, root)))
    return stored.select(*history.LATEST_USER_COLUMNS)


def merge_level_history(wh: Warehouse, points: DataFrame) -> DataFrame:
    """Merge (user_id, ts, level) points of any age into the stored level history.

    All points are kept in ``level_points``, to which only new ones are appended.
    The history of each user in ``points`` is derived again from all their points,
    so an event that arrives late splits a stretch where it belongs; other users'
    rows stay.  Repeating a merge that stopped midway completes it.
    """
    ensure_checkpoint_dir(wh.spark)
    fresh = points.subtract(wh.table(LEVEL_POINTS).select(*points.columns)) if wh.exists(LEVEL_POINTS) else points
    known = wh.write_plain(fresh.checkpoint(), LEVEL_POINTS, mode="append")
    if not wh.exists(USERS_LEVEL_HISTORY.name):
        return wh.write(history.level_history(known), USERS_LEVEL_HISTORY)
    touched = points.select("user_id").distinct()
    derived = history.level_history(known.join(touched, "user_id", "left_semi"))
    others = wh.read_snapshot(USERS_LEVEL_HISTORY.name).join(touched, "user_id", "left_anti")
    return wh.write(others.unionByName(derived), USERS_LEVEL_HISTORY)


def users_level_history(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Validity intervals of each user's subscription level, merged into the stored history."""
    wh = warehouse or Warehouse.for_source(spark, root)
    return merge_level_history(wh, history.level_change_points(listen_events(spark, root)))


# The latest play's profile per logged-in user, NULL lowest in every tie-break.
UPSERT_USERS_LATEST_SQL = """
SELECT user_id, first_name, last_name, gender, level, location, last_play FROM (
  SELECT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender,
         level, location, epoch_ms(ts) AS last_play,
         row_number() OVER (PARTITION BY TRY_CAST(userId AS INTEGER)
                            ORDER BY ts DESC, arrived_at DESC NULLS LAST, level DESC NULLS LAST,
                                     lastName DESC NULLS LAST, firstName DESC NULLS LAST,
                                     gender DESC NULLS LAST) AS rn
  FROM listen_events
  WHERE page = 'NextSong' AND userId <> '' AND TRY_CAST(userId AS INTEGER) IS NOT NULL
) WHERE rn = 1
"""

# Stretches of equal level per user, ordered by ts then level.
USERS_LEVEL_HISTORY_SQL = """
WITH p AS (
  SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, ts, level FROM listen_events
  WHERE userId <> '' AND TRY_CAST(userId AS INTEGER) IS NOT NULL
), o AS (
  SELECT *, lag(level) OVER w AS prev, row_number() OVER w AS rn FROM p
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, level NULLS FIRST)
), s AS (SELECT user_id, ts, level FROM o WHERE rn = 1 OR prev IS DISTINCT FROM level)
SELECT user_id, level, epoch_ms(ts) AS valid_from, epoch_ms(lead(ts) OVER w) AS valid_to,
       lead(ts) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY user_id ORDER BY ts, level NULLS FIRST)
"""
