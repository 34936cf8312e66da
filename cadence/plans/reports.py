"""Analysts' reports over the stored star schema and the parsed input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import analytics, audience, engagement
from cadence.plans.inputs import listen_events, song_records
from cadence.plans.model import SONGPLAY_FACTS_SQL, stored
from cadence.specs import SONGPLAYS, SONGS, USERS

# Plays per title, same titles merged, unknown titles as ''.
TOP_SONGS_SQL = (
    SONGPLAY_FACTS_SQL
    + """, songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records)
SELECT COALESCE(s.title, '') AS song, COUNT(f.user_id) AS play_count
FROM facts f LEFT JOIN songs s ON f.song_id = s.song_id
GROUP BY 1 ORDER BY play_count DESC, song
"""
)

# Plays per (gender, title); a user with several users rows counts once per row.
TOP_SONGS_BY_GENDER_SQL = (
    SONGPLAY_FACTS_SQL
    + """, songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records),
users AS (
  SELECT DISTINCT TRY_CAST(NULLIF(userId, '') AS INTEGER) AS user_id, firstName, lastName, gender, level
  FROM listen_events WHERE page = 'NextSong'
)
SELECT u.gender, COALESCE(s.title, '') AS song, COUNT(f.user_id) AS play_count
FROM facts f JOIN users u ON f.user_id = u.user_id LEFT JOIN songs s ON f.song_id = s.song_id
GROUP BY 1, 2 ORDER BY play_count DESC, u.gender NULLS FIRST, song
"""
)


def _star(spark: SparkSession, root: str):
    return tuple(stored(spark, root, spec) for spec in (SONGPLAYS, USERS, SONGS))


def top_songs(spark: SparkSession, root: str) -> DataFrame:
    """Song titles ranked by songplays; the analysts' first example query."""
    facts, _, songs = _star(spark, root)
    return analytics.top_songs(facts, songs)


def top_songs_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Songplays per user gender and title; the analysts' second example query."""
    facts, users, songs = _star(spark, root)
    return analytics.top_songs_by_gender(facts, users, songs)


# Shared SQL text: events with repeats and redeliveries removed.
DISTINCT_EVENTS_SQL = """
WITH ev AS (
  SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
         method, page, registration, sessionId, song, status, ts, userAgent, userId
  FROM listen_events
), plays AS (SELECT * FROM ev WHERE page = 'NextSong')
"""

# The ten most played titles within each gender.
TOP_SONGS_WITHIN_GENDER_SQL = (
    SONGPLAY_FACTS_SQL
    + """, songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records),
users AS (
  SELECT DISTINCT TRY_CAST(NULLIF(userId, '') AS INTEGER) AS user_id, firstName, lastName, gender, level
  FROM listen_events WHERE page = 'NextSong'
), counts AS (
  SELECT u.gender, COALESCE(s.title, '') AS song, COUNT(f.user_id) AS play_count
  FROM facts f JOIN users u ON f.user_id = u.user_id LEFT JOIN songs s ON f.song_id = s.song_id
  GROUP BY 1, 2
)
SELECT gender, CAST(rank AS INTEGER) AS rank, song, play_count FROM (
  SELECT *, row_number() OVER (PARTITION BY gender ORDER BY play_count DESC, song) AS rank FROM counts
) WHERE rank <= 10
"""
)

# Songplays and distinct listeners per artist.
TOP_ARTISTS_SQL = (
    SONGPLAY_FACTS_SQL
    + """
SELECT artist_id, COUNT(*) AS play_count, COUNT(DISTINCT user_id) AS listeners
FROM facts WHERE artist_id IS NOT NULL GROUP BY artist_id ORDER BY play_count DESC, artist_id
"""
)

# Songplays per hour of day.
PLAYS_BY_HOUR_OF_DAY_SQL = (
    SONGPLAY_FACTS_SQL + "SELECT CAST(hour(start_time) AS INTEGER) AS hour, COUNT(*) AS play_count FROM facts GROUP BY 1"
)

# Songplays and listeners per weekday (Sunday = 0).
PLAYS_BY_WEEKDAY_SQL = (
    SONGPLAY_FACTS_SQL
    + "SELECT CAST(dayofweek(start_time) AS INTEGER) AS weekday, COUNT(*) AS play_count, "
    "COUNT(DISTINCT user_id) AS listeners FROM facts GROUP BY 1"
)

# Songplays and listeners per day and level.
DAILY_PLAYS_BY_LEVEL_SQL = (
    SONGPLAY_FACTS_SQL
    + "SELECT CAST(start_time AS DATE) AS play_date, level, COUNT(*) AS play_count, "
    "COUNT(DISTINCT user_id) AS listeners FROM facts GROUP BY 1, 2"
)

# One activity profile per logged-in user over distinct events.
USER_ACTIVITY_SUMMARY_SQL = (
    DISTINCT_EVENTS_SQL
    + """
SELECT TRY_CAST(userId AS INTEGER) AS user_id, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays, COUNT(DISTINCT sessionId) AS sessions,
       epoch_ms(MIN(ts)) AS first_event, epoch_ms(MAX(ts)) AS last_event,
       COALESCE(SUM(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listening_seconds
FROM ev WHERE userId <> '' GROUP BY 1
"""
)

# One summary row per app session over distinct events.
SESSION_SUMMARY_SQL = (
    DISTINCT_EVENTS_SQL
    + """
SELECT sessionId AS session_id, MIN(TRY_CAST(NULLIF(userId, '') AS INTEGER)) AS user_id,
       epoch_ms(MIN(ts)) AS session_start, epoch_ms(MAX(ts)) AS session_end,
       (MAX(ts) - MIN(ts)) / 1000.0 AS duration_seconds, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays
FROM ev GROUP BY sessionId
"""
)

# Users who confirmed a cancellation, with level, plays before and active days.
CHURNED_USERS_SQL = (
    DISTINCT_EVENTS_SQL
    + """, u AS (SELECT *, TRY_CAST(userId AS INTEGER) AS user_id FROM ev WHERE userId <> ''),
c AS (
  SELECT user_id, MIN(ts) AS cts FROM u WHERE page = 'Cancellation Confirmation' GROUP BY user_id
)
SELECT c.user_id, epoch_ms(c.cts) AS churned_at,
       (SELECT MIN(level) FROM u WHERE u.user_id = c.user_id AND u.page = 'Cancellation Confirmation' AND u.ts = c.cts) AS level_at_churn,
       (SELECT COUNT(*) FROM u WHERE u.user_id = c.user_id AND u.page = 'NextSong' AND u.ts < c.cts) AS plays_before,
       (SELECT COUNT(DISTINCT CAST(epoch_ms(u.ts) AS DATE)) FROM u WHERE u.user_id = c.user_id) AS active_days
FROM c
"""
)

# Catalogue size per release year.
CATALOGUE_BY_RELEASE_YEAR_SQL = """
SELECT c.year, c.songs, c.artists, h.total_hours FROM (
  SELECT year, COUNT(DISTINCT song_id) AS songs, COUNT(DISTINCT artist_id) AS artists FROM song_records GROUP BY year
) c JOIN (
  SELECT year, COALESCE(SUM(duration), 0) / 3600.0 AS total_hours
  FROM (SELECT DISTINCT year, song_id, duration FROM song_records) GROUP BY year
) h ON c.year IS NOT DISTINCT FROM h.year
"""

# Daily and trailing seven-day distinct listeners over the whole play range.
ROLLING_ACTIVE_USERS_SQL = """
WITH a AS (
  SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, CAST(epoch_ms(ts) AS DATE) AS d
  FROM listen_events WHERE page = 'NextSong' AND userId <> ''
), cal AS (
  SELECT CAST(unnest(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY)) AS DATE) AS activity_date FROM a
)
SELECT activity_date,
       (SELECT COUNT(DISTINCT user_id) FROM a WHERE a.d = cal.activity_date) AS active_1d,
       (SELECT COUNT(DISTINCT user_id) FROM a WHERE a.d BETWEEN cal.activity_date - 6 AND cal.activity_date) AS active_7d
FROM cal
"""

# Plays, listeners and hours per level over distinct plays.
LISTENING_TIME_BY_LEVEL_SQL = (
    DISTINCT_EVENTS_SQL
    + """
SELECT level, COUNT(*) AS plays, COUNT(DISTINCT NULLIF(userId, '')) AS listeners,
       COALESCE(SUM(length), 0) / 3600.0 AS listening_hours
FROM plays GROUP BY level
"""
)

# Weekly cohorts (Monday weeks) and how many return in later weeks.
WEEKLY_RETENTION_COHORTS_SQL = """
WITH w AS (
  SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id,
         CAST(date_trunc('week', CAST(epoch_ms(ts) AS DATE)) AS DATE) AS week
  FROM listen_events WHERE page = 'NextSong' AND userId <> ''
), c AS (SELECT user_id, MIN(week) AS cohort_week FROM w GROUP BY user_id),
s AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       COUNT(*) AS active_users, s.cohort_size
FROM w JOIN c USING (user_id) JOIN s USING (cohort_week)
GROUP BY c.cohort_week, week_offset, s.cohort_size
"""

# Consecutive plays within sessions, ordered by ts then itemInSession.
SONG_TRANSITIONS_SQL = (
    DISTINCT_EVENTS_SQL
    + """, o AS (
  SELECT song, artist,
         lag(song) OVER w AS from_song, lag(artist) OVER w AS from_artist,
         row_number() OVER w AS rn
  FROM plays WHERE sessionId IS NOT NULL
  WINDOW w AS (PARTITION BY sessionId ORDER BY ts, itemInSession, artist NULLS FIRST, auth NULLS FIRST,
               firstName NULLS FIRST, gender NULLS FIRST, lastName NULLS FIRST, length NULLS FIRST,
               level NULLS FIRST, location NULLS FIRST, method NULLS FIRST, page NULLS FIRST,
               registration NULLS FIRST, song NULLS FIRST, status NULLS FIRST, userAgent NULLS FIRST,
               userId NULLS FIRST)
)
SELECT from_song, from_artist, song AS to_song, artist AS to_artist, COUNT(*) AS transitions
FROM o WHERE rn > 1 GROUP BY 1, 2, 3, 4
"""
)

# The twenty locations with the most distinct plays.
TOP_LOCATIONS_SQL = (
    DISTINCT_EVENTS_SQL
    + """
SELECT location, COUNT(*) AS plays, COUNT(DISTINCT NULLIF(userId, '')) AS listeners
FROM plays WHERE location IS NOT NULL GROUP BY location ORDER BY plays DESC, location LIMIT 20
"""
)


def top_songs_within_gender(spark: SparkSession, root: str) -> DataFrame:
    facts, users, songs = _star(spark, root)
    return analytics.top_songs_within_gender(facts, users, songs)


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return stored(spark, root, SONGPLAYS)


def top_artists(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_artists(_facts(spark, root))


def plays_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.plays_by_hour_of_day(_facts(spark, root))


def plays_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return analytics.plays_by_weekday(_facts(spark, root))


def daily_plays_by_level(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_plays_by_level(_facts(spark, root))


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return engagement.user_activity_summary(listen_events(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return engagement.session_summary(listen_events(spark, root))


def churned_users(spark: SparkSession, root: str) -> DataFrame:
    return engagement.churned_users(listen_events(spark, root))


def catalogue_by_release_year(spark: SparkSession, root: str) -> DataFrame:
    return engagement.catalogue_by_release_year(song_records(spark, root))


def rolling_active_users(spark: SparkSession, root: str) -> DataFrame:
    return engagement.rolling_active_users(listen_events(spark, root))


def listening_time_by_level(spark: SparkSession, root: str) -> DataFrame:
    return engagement.listening_time_by_level(listen_events(spark, root))


def weekly_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return engagement.weekly_retention_cohorts(listen_events(spark, root))


def song_transitions(spark: SparkSession, root: str) -> DataFrame:
    return engagement.song_transitions(listen_events(spark, root))


def top_locations(spark: SparkSession, root: str) -> DataFrame:
    return engagement.top_locations(listen_events(spark, root))


def listening_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per-user listening sessions split by thirty minutes without a play."""
    return engagement.listening_sessions(listen_events(spark, root))


# Sessions of distinct plays per logged-in user, split after more than thirty minutes without a play.
LISTENING_SESSIONS_SQL = """
WITH ev AS (
  SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
         method, page, registration, sessionId, song, status, ts, userAgent, userId
  FROM listen_events WHERE page = 'NextSong' AND userId <> ''
), p AS (
  SELECT TRY_CAST(userId AS INTEGER) AS user_id, ts FROM ev WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL
), g AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 1800000 THEN 0 ELSE 1 END AS s FROM p
), n AS (
  SELECT *, SUM(s) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS k FROM g
)
SELECT user_id, epoch_ms(MIN(ts)) AS session_start, epoch_ms(MAX(ts) + 1800000) AS session_end, COUNT(*) AS plays
FROM n GROUP BY user_id, k
"""


def session_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How long listening sessions last and how many plays they hold, as quantiles per level."""
    return engagement.session_length_distribution(listen_events(spark, root))


# Sessions split after more than thirty minutes without a play; quantiles are values that occur.
SESSION_LENGTH_DISTRIBUTION_SQL = """
WITH p AS (
  SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
         method, page, registration, sessionId, song, status, ts, userAgent, userId
  FROM listen_events WHERE page = 'NextSong' AND userId <> ''
), g AS (
  SELECT userId, ts, level,
         CASE WHEN ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) <= 1800000 THEN 0 ELSE 1 END AS s
  FROM p
), n AS (
  SELECT *, SUM(s) OVER (PARTITION BY userId ORDER BY ts, s DESC ROWS UNBOUNDED PRECEDING) AS k FROM g
), f AS (
  SELECT *, MIN(ts) OVER (PARTITION BY userId, k) AS t0 FROM n
), x AS (
  SELECT MIN(level) FILTER (WHERE ts = t0) AS level, (MAX(ts) - MIN(ts)) / 1000.0 AS len, COUNT(*) AS plays
  FROM f GROUP BY userId, k
)
SELECT level, COUNT(*) AS sessions,
       quantile_disc(len, 0.5) AS length_p50, quantile_disc(len, 0.9) AS length_p90, quantile_disc(len, 0.99) AS length_p99,
       quantile_disc(plays, 0.5) AS plays_p50, quantile_disc(plays, 0.9) AS plays_p90, quantile_disc(plays, 0.99) AS plays_p99
FROM x GROUP BY level
"""


def peak_concurrent_plays(spark: SparkSession, root: str) -> DataFrame:
    """Each date's largest number of songs playing at the same moment, to plan streaming capacity."""
    return audience.peak_concurrent_plays(listen_events(spark, root))


# Plays cut at midnight; running count of starts and ends per date, ends first.
PEAK_CONCURRENT_PLAYS_SQL = (
    DISTINCT_EVENTS_SQL
    + """, p AS (
  SELECT epoch_ms(ts) AS t0, epoch_ms(ts) + to_microseconds(CAST(round(length * 1000000) AS BIGINT)) AS t1
  FROM plays WHERE length > 0 AND isfinite(length)
), d AS (
  SELECT t0, t1, unnest(generate_series(date_trunc('day', t0), t1 - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS midnight FROM p
), moves AS (
  SELECT midnight, greatest(t0, midnight) AS moment, 1 AS change FROM d
  UNION ALL SELECT midnight, t1, -1 FROM d
), running AS (
  SELECT midnight, moment, SUM(change) OVER (PARTITION BY midnight ORDER BY moment RANGE UNBOUNDED PRECEDING) AS n FROM moves
)
SELECT CAST(midnight AS DATE) AS play_date, CAST(MAX(n) AS BIGINT) AS peak_plays, arg_min(moment, (-n, moment)) AS peak_at
FROM running GROUP BY midnight
"""
)


def related_artists(spark: SparkSession, root: str) -> DataFrame:
    """For each artist, the ten artists most often heard in the same sessions ("fans also like")."""
    return audience.related_artists(stored(spark, root, SONGPLAYS))


# Every pair of artists of every session, counted; the ten most similar per artist.
RELATED_ARTISTS_SQL = (
    SONGPLAY_FACTS_SQL
    + """, heard AS (SELECT DISTINCT session_id, artist_id FROM facts WHERE artist_id IS NOT NULL),
n AS (SELECT artist_id, COUNT(*) AS sessions FROM heard GROUP BY 1),
pairs AS (
  SELECT x.artist_id, y.artist_id AS related_artist_id, COUNT(*) AS shared_sessions
  FROM heard x JOIN heard y ON x.session_id = y.session_id AND x.artist_id <> y.artist_id GROUP BY ALL
), scored AS (
  SELECT pairs.*, shared_sessions / (a.sessions + b.sessions - shared_sessions) AS similarity
  FROM pairs JOIN n a USING (artist_id) JOIN n b ON b.artist_id = related_artist_id
)
SELECT artist_id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS rank, related_artist_id, shared_sessions, similarity
FROM scored WINDOW w AS (PARTITION BY artist_id ORDER BY similarity DESC, related_artist_id) QUALIFY rank <= 10
"""
)
