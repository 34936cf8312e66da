"""Column expressions shared by the jobs: built-in Spark expressions, except the Unicode
normalisers in `text` (`nfc`, `loose_key`), which are Arrow-batched pandas UDFs."""

from cadence.functions.time import calendar_parts, epoch_millis_to_timestamp, seconds_between
from cadence.functions.events import (
    PLAY_PAGE,
    event_columns,
    is_play,
    user_id_int,
)
from cadence.functions.keys import composite_key, fill_nulls, surrogate_key
from cadence.functions.text import char_length, byte_length

__all__ = [
    "PLAY_PAGE",
    "byte_length",
    "calendar_parts",
    "char_length",
    "composite_key",
    "epoch_millis_to_timestamp",
    "event_columns",
    "fill_nulls",
    "is_play",
    "seconds_between",
    "surrogate_key",
    "user_id_int",
]
