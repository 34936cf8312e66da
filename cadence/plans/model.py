"""Jobs that build and store the star schema from the parsed event and song tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import analytics, model
from cadence.plans.inputs import listen_events, song_records, staged_events, staged_songs
from cadence.plans.warehouse import Warehouse
from cadence.specs import ARTISTS, SONGPLAYS, SONGS, TIME, USERS, TableSpec

# Shared SQL text: the matched, de-duplicated plays of the fact table.
SONGPLAY_FACTS_SQL = """
WITH plays AS (
  SELECT epoch_ms(ts) AS start_time, TRY_CAST(NULLIF(userId, '') AS INTEGER) AS user_id, level,
         song, artist, sessionId AS session_id, location, userAgent AS user_agent
  FROM listen_events WHERE page = 'NextSong'
), facts AS (
  SELECT DISTINCT p.start_time, p.user_id, p.level, s.song_id, s.artist_id, p.session_id,
         p.location, p.user_agent
  FROM plays p JOIN song_records s ON p.song = s.title AND p.artist = s.artist_name
)
"""

# Distinct user profiles and levels over all plays.
BUILD_USERS_SQL = """
SELECT DISTINCT TRY_CAST(NULLIF(userId, '') AS INTEGER) AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level
FROM listen_events WHERE page = 'NextSong'
"""

# Distinct song tuples of the catalogue.
BUILD_SONGS_SQL = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records"

# Distinct artist variants of the catalogue.
BUILD_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records
"""

# Calendar parts of the fact's distinct start times (ISO week, Sunday = 0).
BUILD_TIME_SQL = (
    SONGPLAY_FACTS_SQL
    + """
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM (SELECT DISTINCT start_time FROM facts)
"""
)

# The exploratory fact: two NULL-safe left lookups over raw records, repeats kept.
SONGPLAY_CANDIDATES_SQL = """
WITH plays AS (SELECT * FROM listen_events WHERE page = 'NextSong'),
a AS (
  SELECT p.*, r.artist_id FROM plays p
  LEFT JOIN song_records r ON p.artist IS NOT DISTINCT FROM r.artist_name
)
SELECT a.ts, a.userId, a.level, s.song_id, a.artist_id, a.sessionId, a.location, a.userAgent
FROM a LEFT JOIN song_records s
  ON a.song IS NOT DISTINCT FROM s.title AND a.artist_id IS NOT DISTINCT FROM s.artist_id
"""


def star_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Where the star schema of a folder's parsed events and song records is stored."""
    return Warehouse.for_source(spark, root, purpose="events")


def build_songplays(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build and store the songplays fact (clustered by song_id, sorted by user, artist, time)."""
    wh = warehouse or star_warehouse(spark, root)
    facts = model.build_songplays(staged_events(spark, root), staged_songs(spark, root), buckets=wh.buckets)
    return wh.write(facts, SONGPLAYS)


def build_users(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or star_warehouse(spark, root)
    return wh.write(model.build_users(staged_events(spark, root)), USERS)


def build_songs(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or star_warehouse(spark, root)
    return wh.write(model.build_songs(staged_songs(spark, root)), SONGS)


def build_artists(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or star_warehouse(spark, root)
    return wh.write(model.build_artists(staged_songs(spark, root)), ARTISTS)


def build_time(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the time dimension of the stored songplays, sorted by start_time."""
    wh = warehouse or star_warehouse(spark, root)
    return wh.write(model.build_time(stored(spark, root, SONGPLAYS, wh)), TIME)


def stored(spark: SparkSession, root: str, spec: TableSpec, warehouse: Warehouse | None = None) -> DataFrame:
    """A stored star table, built first only if it is missing: reports read it and never replace it."""
    wh = warehouse or star_warehouse(spark, root)
    build = {SONGPLAYS.name: build_songplays, USERS.name: build_users, SONGS.name: build_songs, ARTISTS.name: build_artists, TIME.name: build_time}
    return wh.table(spec.name) if wh.exists(spec.name) else build[spec.name](spark, root, wh)


def songplay_candidates(spark: SparkSession, root: str) -> DataFrame:
    """The exploratory fact used for profiling plays (unmatched plays and repeats kept)."""
    return model.songplay_candidates(listen_events(spark, root), song_records(spark, root))


def weekly_song_chart(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The weekly song chart, answered from the stored songplays and songs."""
    return analytics.weekly_song_chart(*(stored(spark, root, spec, warehouse) for spec in (SONGPLAYS, SONGS)))


# Songs ranked per week by plays; earlier rank and weeks so far come from the same song's other weeks.
WEEKLY_SONG_CHART_SQL = (
    SONGPLAY_FACTS_SQL
    + """, counts AS (
  SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start, song_id, COUNT(*) AS play_count FROM facts GROUP BY ALL
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY week_start ORDER BY play_count DESC, song_id) AS chart_rank FROM counts
)
SELECT r.week_start, r.chart_rank, r.song_id,
       COALESCE((SELECT MIN(title) FROM song_records s WHERE s.song_id = r.song_id), '') AS title, r.play_count,
       (SELECT chart_rank FROM ranked p WHERE p.song_id = r.song_id AND p.week_start + 7 = r.week_start) AS previous_rank,
       (SELECT COUNT(*) FROM ranked p WHERE p.song_id = r.song_id AND p.week_start <= r.week_start) AS weeks_on_chart
FROM ranked r
"""
)


def artist_royalty_shares(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Each month's royalties split among artists, by all plays and by each listener's own plays."""
    return analytics.artist_royalty_shares(stored(spark, root, SONGPLAYS, warehouse))


# Shares of distinct plays; the listener share averages over a month's users.
ARTIST_ROYALTY_SHARES_SQL = (
    SONGPLAY_FACTS_SQL
    + """, p AS (
  SELECT DISTINCT * EXCLUDE (song_id), CAST(date_trunc('month', start_time) AS DATE) AS month FROM facts WHERE user_id IS NOT NULL
), u AS (SELECT month, user_id, COUNT(*) AS n FROM p GROUP BY ALL),
m AS (SELECT month, COUNT(*) AS users, SUM(n) AS n FROM u GROUP BY ALL)
SELECT month, artist_id, COUNT(*) AS plays, COUNT(*) / any_value(m.n) AS pool_share, SUM(1 / u.n) / any_value(m.users) AS listener_share
FROM p JOIN u USING (month, user_id) JOIN m USING (month) GROUP BY ALL
"""
)


def listening_cube(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Plays, listeners and songs by artist, month, level and gender in every combination, stored for dashboards."""
    wh = warehouse or star_warehouse(spark, root)
    return wh.write_plain(analytics.listening_cube(*(stored(spark, root, spec, wh) for spec in (SONGPLAYS, USERS))), "listening_cube")


# All groupings of the facts by four dimensions.
LISTENING_CUBE_SQL = (
    SONGPLAY_FACTS_SQL
    + f""", genders AS (SELECT user_id, MIN(gender) AS gender FROM ({BUILD_USERS_SQL}) WHERE user_id IS NOT NULL GROUP BY 1),
p AS (
  SELECT facts.*, gender, CAST(date_trunc('month', start_time) AS DATE) AS month FROM facts LEFT JOIN genders USING (user_id)
)
SELECT concat_ws('+', CASE GROUPING(artist_id) WHEN 0 THEN 'artist_id' END, CASE GROUPING(month) WHEN 0 THEN 'month' END,
                 CASE GROUPING(level) WHEN 0 THEN 'level' END, CASE GROUPING(gender) WHEN 0 THEN 'gender' END) AS grouped_by,
       artist_id, month, level, gender, COUNT(*) AS play_count, COUNT(DISTINCT user_id) AS listeners, COUNT(DISTINCT song_id) AS songs
FROM p GROUP BY CUBE (artist_id, month, level, gender)
"""
)
