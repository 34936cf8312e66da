"""Small hand-checkable inputs built by the tests (all names, ids and values are made up)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Song records: line 2 repeats line 1; AR1 has two names; SO3 and SO4 share title and
# artist; SO5 has no title.
SONG_LINES = [
    '{"song_id":"SO1","title":"Dawn","artist_id":"AR1","artist_name":"Ash","artist_location":"Oslo","artist_latitude":59.5,"artist_longitude":10.5,"duration":200.5,"num_songs":1,"year":2001}',
    '{"song_id":"SO1","title":"Dawn","artist_id":"AR1","artist_name":"Ash","artist_location":"Oslo","artist_latitude":59.5,"artist_longitude":10.5,"duration":200.5,"num_songs":1,"year":2001}',
    '{"song_id":"SO2","title":"Dusk","artist_id":"AR1","artist_name":"Ash feat. Bo","artist_location":"","duration":180.0,"num_songs":1,"year":0}',
    '{"song_id":"SO3","title":"Dawn","artist_id":"AR2","artist_name":"Björn","duration":99.25,"num_songs":1,"year":1999}',
    '{"song_id":"SO4","title":"Dawn","artist_id":"AR2","artist_name":"Björn","duration":101.0,"num_songs":1,"year":2005}',
    '{"song_id":"SO5","title":null,"artist_id":"AR3","artist_name":"Cy","duration":60.0,"num_songs":1,"year":2010}',
]

# Events: a Sunday play; its duplicate; the same user after an upgrade in ISO week 1 of
# the next year; a play matching two songs in ISO week 53; an unknown song; a case
# mismatch; a NULL song; a logged-out visit.
EVENT_LINES = [
    '{"page":"NextSong","ts":1541289600123,"userId":"1","firstName":"Ada","lastName":"Ng","gender":"F","level":"free","song":"Dawn","artist":"Ash","sessionId":10,"location":"Bern","userAgent":"ua1"}',
    '{"page":"NextSong","ts":1541289600123,"userId":"1","firstName":"Ada","lastName":"Ng","gender":"F","level":"free","song":"Dawn","artist":"Ash","sessionId":10,"location":"Bern","userAgent":"ua1"}',
    '{"page":"NextSong","ts":1546300799999,"userId":"1","firstName":"Ada","lastName":"Ng","gender":"F","level":"paid","song":"Dusk","artist":"Ash feat. Bo","sessionId":11,"location":"Bern","userAgent":"ua1"}',
    '{"page":"NextSong","ts":1609459200000,"userId":"2","firstName":"Ben","lastName":"Oz","gender":"M","level":"free","song":"Dawn","artist":"Björn","sessionId":20,"location":"Lima","userAgent":"ua2"}',
    '{"page":"NextSong","ts":1609459260000,"userId":"2","firstName":"Ben","lastName":"Oz","gender":"M","level":"free","song":"Lost","artist":"Ash","sessionId":20,"location":"Lima","userAgent":"ua2"}',
    '{"page":"NextSong","ts":1609459320000,"userId":3,"firstName":"Cam","lastName":"Li","gender":"F","level":"free","song":"dawn","artist":"Ash","sessionId":30,"location":"Pune","userAgent":"ua3"}',
    '{"page":"NextSong","ts":1609459380000,"userId":3,"firstName":"Cam","lastName":"Li","gender":"F","level":"free","song":null,"artist":"Cy","sessionId":30,"location":"Pune","userAgent":"ua3"}',
    '{"page":"Home","ts":1609459440000,"userId":"","auth":"Logged Out","level":"free","sessionId":40}',
]

RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("itemInSession", T.IntegerType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", T.DoubleType()),
        T.StructField("sessionId", T.LongType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("ts", T.LongType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

SONG_RECORD_SCHEMA = (
    "song_id string, num_songs int, artist_id string, artist_latitude double, artist_longitude double, "
    "artist_location string, artist_name string, title string, duration double, year int"
)


def lines_frame(spark: SparkSession, lines: list[str], source: str = "fixture.json") -> DataFrame:
    return spark.createDataFrame(
        [(source, i + 1, line) for i, line in enumerate(lines)], "source_file string, line_no int, line string"
    )


def raw_events(spark: SparkSession) -> DataFrame:
    """The event lines as a parsed events table (raw names and types)."""
    fields = T.StructType([f for f in RAW_EVENT_SCHEMA.fields if f.name != "arrived_at"])
    parsed = lines_frame(spark, EVENT_LINES).select(F.from_json("line", fields).alias("e"), "line_no")
    arrival = F.timestamp_add("SECOND", F.col("line_no"), F.expr("TIMESTAMP_NTZ'2026-03-01 00:00:00'"))
    return parsed.select("e.*", arrival.alias("arrived_at"))


def raw_songs(spark: SparkSession) -> DataFrame:
    return lines_frame(spark, SONG_LINES).select(F.from_json("line", SONG_RECORD_SCHEMA).alias("s")).select("s.*")
