"""Audits of the built star schema and data-quality reports on matching and delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import audit, quality
from cadence.plans.inputs import listen_events, song_records
from cadence.plans.model import stored
from cadence.specs import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS, STAR_TABLES

# Code-point widths of the raw text columns against their declared limits.
_WIDTH_ROWS = [("listen_events", c.name, c.width) for c in STAGING_EVENTS.columns if c.width] + [
    ("song_records", c.name, c.width) for c in STAGING_SONGS.columns if c.width
]
CHECK_WIDTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({w} AS INTEGER) AS width, "
    f"COUNT(*) FILTER (WHERE length({c}) > {w}) AS violations, CAST(MAX(length({c})) AS INTEGER) AS max_chars "
    f"FROM {t}"
    for t, c, w in _WIDTH_ROWS
)

# Artist ids printed under two or more names.
ARTIST_NAME_VARIANTS_SQL = """
SELECT artist_id, names, CAST(len(names) AS INTEGER) AS n_names FROM (
  SELECT artist_id, list_sort(list(DISTINCT artist_name)) AS names
  FROM song_records WHERE artist_name IS NOT NULL GROUP BY artist_id
) WHERE len(names) >= 2
"""

_DISTINCT_EVENTS_SQL = """
WITH ev AS (
  SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
         method, page, registration, sessionId, song, status, ts, userAgent, userId
  FROM listen_events
), plays AS (SELECT * FROM ev WHERE page = 'NextSong')
"""

# (title, artist) pairs with several song ids, and their distinct plays.
AMBIGUOUS_SONG_MATCHES_SQL = (
    _DISTINCT_EVENTS_SQL
    + """, amb AS (
  SELECT title, artist_name, list_sort(list(DISTINCT song_id)) AS song_ids
  FROM song_records WHERE title IS NOT NULL AND artist_name IS NOT NULL
  GROUP BY title, artist_name HAVING COUNT(DISTINCT song_id) >= 2
)
SELECT a.title, a.artist_name, a.song_ids, CAST(len(a.song_ids) AS INTEGER) AS n_song_ids,
       (SELECT COUNT(*) FROM plays p WHERE p.song = a.title AND p.artist = a.artist_name) AS plays
FROM amb a
"""
)

# Distinct plays per day and how many find an exact catalogue record.
MATCH_RATE_BY_DAY_SQL = (
    _DISTINCT_EVENTS_SQL
    + """, cat AS (SELECT DISTINCT title, artist_name FROM song_records)
SELECT CAST(epoch_ms(ts) AS DATE) AS play_date, COUNT(*) AS plays,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM cat c WHERE c.title = p.song AND c.artist_name = p.artist)) AS matched,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM cat c WHERE c.title = p.song AND c.artist_name = p.artist)) / COUNT(*) AS match_rate
FROM plays p GROUP BY 1
"""
)

# Unmatched played pairs and whether a loose (NFC, trimmed, lower-cased) match exists.
UNMATCHED_PLAYS_SQL = (
    _DISTINCT_EVENTS_SQL
    + """, cat AS (SELECT DISTINCT title, artist_name FROM song_records WHERE title IS NOT NULL AND artist_name IS NOT NULL),
loose AS (
  SELECT DISTINCT lower(trim(nfc_normalize(title))) AS t, lower(trim(nfc_normalize(artist_name))) AS a FROM cat
), un AS (
  SELECT song, artist, COUNT(*) AS plays FROM plays p
  WHERE NOT EXISTS (SELECT 1 FROM cat c WHERE c.title = p.song AND c.artist_name = p.artist)
  GROUP BY song, artist
)
SELECT song, artist, plays,
       COALESCE(song IS NOT NULL AND artist IS NOT NULL AND EXISTS (
         SELECT 1 FROM loose l WHERE l.t = lower(trim(nfc_normalize(un.song)))
                                 AND l.a = lower(trim(nfc_normalize(un.artist)))), false) AS near_match
FROM un
"""
)

# Late events per event day (over one hour after ts).
LATE_ARRIVALS_SQL = """
SELECT CAST(epoch_ms(ts) AS DATE) AS event_date, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE epoch_us(arrived_at) - ts * 1000 > 3600000000) AS late_events,
       MAX((epoch_us(arrived_at) - ts * 1000) / 1000000.0) AS max_delay_seconds
FROM listen_events GROUP BY 1
"""

# Distinct events per (page, status) and their share of the page.
STATUS_ERRORS_BY_PAGE_SQL = (
    _DISTINCT_EVENTS_SQL
    + """
SELECT page, status, COUNT(*) AS events,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY page) AS share
FROM ev GROUP BY page, status
"""
)


def _stored(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {spec.name: stored(spark, root, spec) for spec in STAR_TABLES}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in the declared NOT NULL columns of each star table; rows are kept."""
    tables = _stored(spark, root)
    return audit.union_all([audit.check_not_null(tables[spec.name], spec) for spec in STAR_TABLES])


def check_widths(spark: SparkSession, root: str) -> DataFrame:
    """Raw text values longer than the staging tables' declared widths."""
    return audit.check_widths(listen_events(spark, root), "listen_events", STAGING_EVENTS.widths).unionByName(
        audit.check_widths(song_records(spark, root), "song_records", STAGING_SONGS.widths)
    )


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Declared primary-key values held by more than one row of the built star schema."""
    tables = _stored(spark, root)
    specs = {spec.name: spec for spec in STAR_TABLES}
    return audit.union_all([audit.check_primary_key(tables[n], n, specs[n].primary_key) for n in specs])


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Songplays values with no row in the referenced dimension."""
    tables = _stored(spark, root)
    refs = {col: (tables[t], c) for col, (t, c) in SONGPLAYS.foreign_keys.items()}
    return audit.check_foreign_keys(tables["songplays"], refs)


def unmatched_plays(spark: SparkSession, root: str) -> DataFrame:
    return quality.unmatched_plays(listen_events(spark, root), song_records(spark, root))


def match_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    return quality.match_rate_by_day(listen_events(spark, root), song_records(spark, root))


def artist_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.artist_name_variants(song_records(spark, root))


def ambiguous_song_matches(spark: SparkSession, root: str) -> DataFrame:
    return quality.ambiguous_song_matches(song_records(spark, root), listen_events(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrivals(listen_events(spark, root))


def status_errors_by_page(spark: SparkSession, root: str) -> DataFrame:
    return quality.status_errors_by_page(listen_events(spark, root))


_STAR_SQL = """
WITH plays AS (
  SELECT epoch_ms(ts) AS start_time, TRY_CAST(NULLIF(userId, '') AS INTEGER) AS user_id, level,
         song, artist, sessionId AS session_id, location, userAgent AS user_agent,
         firstName, lastName, gender
  FROM listen_events WHERE page = 'NextSong'
), facts AS (
  SELECT DISTINCT p.start_time, p.user_id, p.level, s.song_id, s.artist_id, p.session_id, p.location, p.user_agent
  FROM plays p JOIN song_records s ON p.song = s.title AND p.artist = s.artist_name
), users AS (
  SELECT DISTINCT user_id, firstName AS first_name, lastName AS last_name, gender, level FROM plays
), songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records),
artists AS (
  SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude
  FROM song_records
), time AS (SELECT DISTINCT start_time FROM facts)
"""


def _nulls(table: str, cols: list[str]) -> list[str]:
    return [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS violations FROM {table}"
        for c in cols
    ]


# NULLs in each declared NOT NULL column of the star tables (songplay ids are never NULL).
CHECK_NOT_NULL_SQL = _STAR_SQL + "\nUNION ALL\n".join(
    ["SELECT 'songplays' AS table_name, 'songplay_id' AS column_name, CAST(0 AS BIGINT) AS violations"]
    + _nulls("facts", ["start_time", "user_id", "level", "session_id", "location", "user_agent"])
    + _nulls("users", ["user_id", "first_name", "last_name", "gender", "level"])
    + _nulls("songs", ["song_id", "artist_id", "year", "duration"])
    + _nulls("artists", ["artist_id", "name"])
    + _nulls("time", ["start_time"])
    + [f"SELECT 'time', '{c}', COUNT(*) FILTER (WHERE start_time IS NULL) FROM time" for c in ("hour", "day", "week", "month", "year", "weekday")]
).replace("SELECT 'facts'", "SELECT 'songplays'")

# Declared primary-key values held by two or more rows (songplay ids and start times are unique).
CHECK_PRIMARY_KEYS_SQL = _STAR_SQL + """
SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, COUNT(*) AS n FROM users
WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'songs', song_id, COUNT(*) FROM songs WHERE song_id IS NOT NULL GROUP BY song_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'artists', artist_id, COUNT(*) FROM artists WHERE artist_id IS NOT NULL GROUP BY artist_id HAVING COUNT(*) > 1
"""

# Fact values with no dimension row, and NULL fact values, per foreign key.
CHECK_FOREIGN_KEYS_SQL = _STAR_SQL + """
SELECT 'start_time' AS column_name,
       COUNT(*) FILTER (WHERE start_time IS NOT NULL AND start_time NOT IN (SELECT start_time FROM time WHERE start_time IS NOT NULL)) AS orphans,
       COUNT(*) FILTER (WHERE start_time IS NULL) AS null_values FROM facts
UNION ALL
SELECT 'user_id', COUNT(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)),
       COUNT(*) FILTER (WHERE user_id IS NULL) FROM facts
UNION ALL
SELECT 'song_id', COUNT(*) FILTER (WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs WHERE song_id IS NOT NULL)),
       COUNT(*) FILTER (WHERE song_id IS NULL) FROM facts
UNION ALL
SELECT 'artist_id', COUNT(*) FILTER (WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL)),
       COUNT(*) FILTER (WHERE artist_id IS NULL) FROM facts
"""
