"""Slowly changing user state: latest profile per user and level validity intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.events import is_play, user_id_int
from cadence.functions.time import epoch_millis_to_timestamp
from cadence.operators.sequence import with_previous

LATEST_USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level", "location", "last_play"]


def latest_user_candidates(events: DataFrame) -> DataFrame:
    """Plays of logged-in users as upsert candidates, with their tie-break fields."""
    return events.where(is_play() & (F.col("userId") != F.lit(""))).select(
        user_id_int("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        "location",
        epoch_millis_to_timestamp("ts").alias("last_play"),
        F.col("arrived_at").alias("last_arrived_at"),
    )


def latest_per_user(candidates: DataFrame) -> DataFrame:
    """One row per user_id: the candidate with the latest play.

    Ties go to the later arrival, then the greater level, last name, first name
    and gender (NULL lowest).  ``max_by`` is an aggregate, so it combines
    partially on every task: a heavy user is one running maximum per task, and
    applying candidates in any batch order gives the same row.
    """
    order = F.struct("last_play", "last_arrived_at", "level", "last_name", "first_name", "gender")
    value = F.struct(
        "first_name", "last_name", "gender", "level", "location", "last_play", "last_arrived_at"
    )
    return (
        candidates.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max_by(value, order).alias("_v"))
        .select("user_id", "_v.*")
    )


def level_change_points(events: DataFrame) -> DataFrame:
    """(user_id, ts, level) of every event of a logged-in user, repeats collapsed."""
    return (
        events.where(F.col("userId") != F.lit(""))
        .select(user_id_int("userId").alias("user_id"), F.col("ts").cast("bigint").alias("ts"), "level")
        .where(F.col("user_id").isNotNull())
        .distinct()
    )


def level_history(points: DataFrame) -> DataFrame:
    """(user_id, level, valid_from, valid_to, is_current): one row per stretch at one level.

    ``points`` are (user_id, ts, level), ts in epoch ms, ordered per user by ts
    then level.  A stretch starts where the level differs from the previous
    point; it is valid until the next stretch starts.  The previous point is
    found per (user, hour) with a carry across hours, so a heavy user is not
    one task; the stretch starts are few and get a plain per-user window.
    """
    linked = with_previous(points, ["user_id"], ["ts", "level"], ["level"], F.floor(F.col("ts") / F.lit(3_600_000)))
    starts = linked.where(~F.col("has_prev") | ~F.col("prev_level").eqNullSafe(F.col("level"))).select(
        "user_id", "ts", "level"
    )
    w = Window.partitionBy("user_id").orderBy("ts", "level")
    nxt = F.lead("ts").over(w)
    return starts.select(
        F.col("user_id").cast("int"),
        "level",
        epoch_millis_to_timestamp("ts").alias("valid_from"),
        epoch_millis_to_timestamp(nxt).alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )
