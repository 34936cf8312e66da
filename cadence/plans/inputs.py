"""The raw input tables of a folder, typed for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators.model import stage_listen_events, stage_song_records
from cadence.sources.tables import read_table

LISTEN_EVENTS = "listen_events"
SONG_RECORDS = "song_records"
LOG_LINES = "log_lines"
SONG_LINES = "song_lines"
STORE_OBJECTS = "store_objects"
LOAD_HISTORY = "load_history"


def listen_events(spark: SparkSession, root: str) -> DataFrame:
    """Parsed app events with their raw names and types."""
    return read_table(spark, root, LISTEN_EVENTS)


def song_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SONG_RECORDS)


def staged_events(spark: SparkSession, root: str) -> DataFrame:
    """App events in the staging schema (typed ids and timestamps)."""
    return stage_listen_events(listen_events(spark, root))


def staged_songs(spark: SparkSession, root: str) -> DataFrame:
    return stage_song_records(song_records(spark, root))
