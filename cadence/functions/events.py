"""Expressions over app events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The page value that marks a song play.
PLAY_PAGE = "NextSong"
# Pages and auth values that only exist because an account was cancelled.
CANCEL_PAGES = ("Cancel", "Cancellation Confirmation")
CHURN_PAGE = "Cancellation Confirmation"
CANCELLED_AUTH = "Cancelled"


def is_play(page: str = "page") -> Column:
    return F.col(page) == F.lit(PLAY_PAGE)


def user_id_int(col: str = "userId") -> Column:
    """The text user id as an integer; ``""`` and non-numeric text give NULL."""
    return F.expr(f"try_cast(nullif(`{col}`, '') AS INT)")


def event_columns(events: DataFrame, exclude: tuple[str, ...] = ("arrived_at",)) -> list[str]:
    """Columns that identify an event: every column except the delivery time."""
    return [c for c in events.columns if c not in exclude]


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event: rows equal in all columns but ``arrived_at`` count once.

    Spark's distinct treats NULLs as equal, as required.  The shuffle hashes all
    identifying columns (``ts`` among them), so no single key concentrates rows.
    """
    return events.select(*event_columns(events)).distinct()
