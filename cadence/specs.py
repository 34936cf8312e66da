"""Table definitions of the warehouse, as plain data.

Loading, writing, profiling and auditing are driven by these specs, so the
music model is one instance of generic, schema-driven code.  Widths are the
declared text limits; they are checked by the audits, never enforced by
truncation, because Spark string columns carry no width.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str
    width: int | None = None
    not_null: bool = False
    source_key: str | None = None  # JSON key feeding the column, when it differs from the name

    @property
    def key(self) -> str:
        return self.source_key or self.name

    @property
    def spark_type(self) -> T.DataType:
        return _TYPES[self.dtype]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: str | None = None
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)
    distribution_key: str | None = None
    sort_keys: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def not_null_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.not_null]

    @property
    def widths(self) -> dict[str, int]:
        return {c.name: c.width for c in self.columns if c.width is not None}

    def ddl_columns(self) -> str:
        return ", ".join(f"`{c.name}` {c.dtype.upper()}" for c in self.columns)


def _c(name, dtype, width=None, not_null=False, source_key=None):
    return Column(name, dtype, width, not_null, source_key)


# Raw app events as typed by the staging load; session_id is fed by the JSON key sessionId.
STAGING_EVENTS = TableSpec(
    "staging_events",
    (
        _c("artist", "string", 255),
        _c("auth", "string", 15),
        _c("firstName", "string", 25),
        _c("gender", "string", 1),
        _c("itemInSession", "int"),
        _c("lastName", "string", 25),
        _c("length", "double"),
        _c("level", "string", 5),
        _c("location", "string", 50),
        _c("method", "string", 10),
        _c("page", "string", 20),
        _c("registration", "double"),
        _c("session_id", "bigint", source_key="sessionId"),
        _c("song", "string", 255),
        _c("status", "int"),
        _c("ts", "timestamp_ntz"),
        _c("userAgent", "string", 255),
        _c("userId", "int"),
    ),
    distribution_key="ts",
)

# Song catalogue records; JSON keys equal column names.
STAGING_SONGS = TableSpec(
    "staging_songs",
    (
        _c("artist_id", "string", 25),
        _c("artist_latitude", "double"),
        _c("artist_location", "string", 255),
        _c("artist_longitude", "double"),
        _c("artist_name", "string", 255),
        _c("duration", "double"),
        _c("num_songs", "int"),
        _c("song_id", "string", 25),
        _c("title", "string", 255),
        _c("year", "int"),
    ),
    distribution_key="artist_id",
)

SONGPLAYS = TableSpec(
    "songplays",
    (
        _c("songplay_id", "bigint", not_null=True),
        _c("start_time", "timestamp_ntz", not_null=True),
        _c("user_id", "int", not_null=True),
        _c("level", "string", 5, not_null=True),
        _c("song_id", "string", 25),
        _c("artist_id", "string", 25),
        _c("session_id", "bigint", not_null=True),
        _c("location", "string", 50, not_null=True),
        _c("user_agent", "string", 255, not_null=True),
    ),
    primary_key="songplay_id",
    foreign_keys={
        "start_time": ("time", "start_time"),
        "user_id": ("users", "user_id"),
        "song_id": ("songs", "song_id"),
        "artist_id": ("artists", "artist_id"),
    },
    distribution_key="song_id",
    sort_keys=("user_id", "artist_id", "start_time"),
)

USERS = TableSpec(
    "users",
    (
        _c("user_id", "int", not_null=True),
        _c("first_name", "string", 25, not_null=True),
        _c("last_name", "string", 25, not_null=True),
        _c("gender", "string", 1, not_null=True),
        _c("level", "string", 5, not_null=True),
    ),
    primary_key="user_id",
    distribution_key="user_id",
    sort_keys=("user_id",),
)

SONGS = TableSpec(
    "songs",
    (
        _c("song_id", "string", 25, not_null=True),
        _c("title", "string", 255),
        _c("artist_id", "string", 25, not_null=True),
        _c("year", "int", not_null=True),
        _c("duration", "double", not_null=True),
    ),
    primary_key="song_id",
    distribution_key="song_id",
)

ARTISTS = TableSpec(
    "artists",
    (
        _c("artist_id", "string", 25, not_null=True),
        _c("name", "string", 255, not_null=True),
        _c("location", "string", 255),
        _c("latitude", "double"),
        _c("longitude", "double"),
    ),
    primary_key="artist_id",
    distribution_key="artist_id",
)

TIME = TableSpec(
    "time",
    (
        _c("start_time", "timestamp_ntz", not_null=True),
        _c("hour", "int", not_null=True),
        _c("day", "int", not_null=True),
        _c("week", "int", not_null=True),
        _c("month", "int", not_null=True),
        _c("year", "int", not_null=True),
        _c("weekday", "int", not_null=True),
    ),
    primary_key="start_time",
    distribution_key="start_time",
    sort_keys=("start_time",),
)

# Lines that a load could not accept, kept for repair or replay.
REJECTED_LINES = TableSpec(
    "rejected_lines",
    (
        _c("table_name", "string"),
        _c("source_file", "string"),
        _c("line_no", "int"),
        _c("reason", "string"),
        _c("line", "string"),
    ),
)

# Files taken by each load run, so a restart skips what is done.
LOAD_HISTORY = TableSpec(
    "load_history",
    (
        _c("object_key", "string"),
        _c("loaded_at", "timestamp_ntz"),
        _c("rows_loaded", "bigint"),
        _c("run_id", "string"),
    ),
)

STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
# Creation order: staging first, dimensions before the fact that references them.
CREATE_ORDER = (STAGING_EVENTS, STAGING_SONGS, USERS, SONGS, ARTISTS, TIME, SONGPLAYS)
# Drop order: the fact before its dimensions.
DROP_ORDER = (STAGING_EVENTS, STAGING_SONGS, SONGPLAYS, USERS, SONGS, ARTISTS, TIME)

# The text widths a suggested schema rounds up to.
WIDTH_STEPS = (1, 5, 10, 15, 20, 25, 50, 255)
