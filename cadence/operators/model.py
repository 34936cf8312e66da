"""Star-schema builders: staging rows -> songplays, users, songs, artists, time.

Every builder is a plain projection plus ``distinct`` over the whole projected
row (NULLs equal), never a de-duplication on the declared key: a user who
changes level, or an artist printed under two names, keeps one row per
variant.  Keys declared by the model are therefore not unique; the audits
report it instead of hiding it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.events import is_play, user_id_int
from cadence.functions.keys import surrogate_key
from cadence.functions.time import calendar_parts, epoch_millis_to_timestamp
from cadence.specs import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS

FACT_COLUMNS = [c for c in SONGPLAYS.names if c != "songplay_id"]


def stage_listen_events(events: DataFrame) -> DataFrame:
    """Parsed app events (raw names and types) -> the staging events schema.

    ``sessionId`` becomes ``session_id``, ``ts`` (epoch ms) a wall-clock
    timestamp and ``userId`` an integer (``""`` gives NULL).
    """
    return events.select(
        *[
            (
                F.col("sessionId").cast("bigint").alias("session_id")
                if c.name == "session_id"
                else epoch_millis_to_timestamp(F.col("ts").cast("bigint")).alias("ts")
                if c.name == "ts"
                else user_id_int("userId").alias("userId")
                if c.name == "userId"
                else F.col(c.name).cast(c.spark_type).alias(c.name)
            )
            for c in STAGING_EVENTS.columns
        ]
    )


def stage_song_records(records: DataFrame) -> DataFrame:
    """Parsed song records -> the staging songs schema (same names, declared types)."""
    return records.select(*[F.col(c.name).cast(c.spark_type).alias(c.name) for c in STAGING_SONGS.columns])


def catalogue_keys(staging_songs: DataFrame) -> DataFrame:
    """Distinct (title, artist_name, song_id, artist_id): the match side of the fact join.

    Repeated records collapse here, before any shuffle with the events, which
    shrinks the join's build side; NULL titles or names can never match.
    """
    return (
        staging_songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
        .select("title", "artist_name", "song_id", "artist_id")
        .distinct()
    )


def songplay_facts(staging_events: DataFrame, staging_songs: DataFrame) -> DataFrame:
    """Distinct matched plays, without their generated id.

    A play (page ``NextSong``) pairs with every catalogue record whose title and
    artist name equal its song and artist exactly; unmatched plays drop out and a
    pair with two song ids yields two facts.  The join is a plain equi-join, so
    Spark broadcasts the catalogue when its measured size allows and otherwise
    sort-merges, splitting hot (song, artist) keys with adaptive skew handling.
    """
    plays = staging_events.where(is_play()).select(
        F.col("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song",
        "artist",
        "session_id",
        "location",
        F.col("userAgent").alias("user_agent"),
    )
    cat = catalogue_keys(staging_songs)
    matched = plays.join(
        cat, (plays["song"] == cat["title"]) & (plays["artist"] == cat["artist_name"]), "inner"
    )
    return matched.select(*FACT_COLUMNS).distinct()


def build_songplays(staging_events: DataFrame, staging_songs: DataFrame, buckets: int | None = None) -> DataFrame:
    """The songplays fact: distinct matched plays numbered 1..n after de-duplication."""
    facts = songplay_facts(staging_events, staging_songs)
    return surrogate_key(facts, "songplay_id", buckets=buckets).select(*SONGPLAYS.names)


def build_users(staging_events: DataFrame) -> DataFrame:
    """Distinct (user, names, gender, level) over all plays, matched to the catalogue or not."""
    return (
        staging_events.where(is_play())
        .select(
            F.col("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def build_songs(staging_songs: DataFrame) -> DataFrame:
    """Distinct song tuples, with no filtering or cleaning."""
    return staging_songs.select("song_id", "title", "artist_id", "year", "duration").distinct()


def build_artists(staging_songs: DataFrame) -> DataFrame:
    """Distinct (artist, name, place); empty strings stay empty strings."""
    return staging_songs.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def build_time(songplays: DataFrame) -> DataFrame:
    """Calendar parts of each distinct start time of the fact (matched plays only).

    De-duplicating before computing the parts keeps the work proportional to
    distinct timestamps.
    """
    return songplays.select("start_time").distinct().select("start_time", *calendar_parts("start_time"))


def _songs_of_plays(plays: DataFrame, by_artist: DataFrame, by_song: DataFrame, eq) -> DataFrame:
    """(_name, _title, _songs): what the song lookup finds for the plays of an artist name and title.

    ``_songs`` holds (_id, song_id, _w2) for the artist ids of that name, or for
    the id NULL where no record has the name.
    """
    known = by_artist.join(by_song, eq(by_artist["artist_id"], by_song["_id"])).select("_name", "_title", "_id", "song_id", "_w2")
    unknown = plays.select("artist", "song").distinct().join(by_artist, eq(plays["artist"], by_artist["_name"]), "left_anti")
    nameless = by_song.where(eq(F.col("_id"), F.lit(None).cast("string")))
    unknown = unknown.join(nameless, eq(unknown["song"], nameless["_title"])).select(F.col("artist").alias("_name"), "_title", "_id", "song_id", "_w2")
    return known.union(unknown).groupBy("_name", "_title").agg(F.collect_list(F.struct("_id", "song_id", "_w2")).alias("_songs"))


def songplay_candidates_weighted(events: DataFrame, song_records: DataFrame, null_safe: bool = True, apart: bool = False) -> DataFrame:
    """The exploratory fact as (row, weight): weight copies of each row.

    Each play looks up every record of its artist name (taking its artist id),
    then every record with its title and that artist id (taking its song id);
    both lookups are left joins that treat NULL as equal to NULL (plain equality
    with ``null_safe=False``).  Repeated records are counted first, so copies
    become a weight.  Artists that share a name multiply the plays; that happens
    in the last join, so the multiplied rows are never shuffled.

    With ``apart``, a column of that name is true where no other row has the same
    values, even with NULL read as empty text: only the remaining rows need grouping.
    """
    eq = (lambda a, b: a.eqNullSafe(b)) if null_safe else (lambda a, b: a == b)
    moment = ["ts", "userId", "level", "sessionId", "location", "userAgent"]
    plays = events.where(is_play()).select(*moment, "song", "artist")
    counted = plays.withColumn("_w0", F.lit(1))
    if apart:
        same = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in moment])
        counted = plays.withColumn("_moment", same).repartition("_moment").groupBy("_moment", *plays.columns).agg(F.count(F.lit(1)).alias("_w0"))
        counted = counted.withColumn("_others", F.count(F.lit(1)).over(Window.partitionBy("_moment")) - 1).drop("_moment")

    by_artist = song_records.groupBy(F.col("artist_name").alias("_name"), "artist_id").agg(F.count(F.lit(1)).alias("_w1"))
    by_song = song_records.groupBy(F.col("title").alias("_title"), F.col("artist_id").alias("_id"), "song_id").agg(F.count(F.lit(1)).alias("_w2"))
    songs = _songs_of_plays(plays, by_artist, by_song, eq).withColumnRenamed("_name", "_artist")
    found = counted.join(songs, eq(counted["artist"], songs["_artist"]) & eq(counted["song"], songs["_title"]), "left")
    found = found.join(by_artist, eq(found["artist"], by_artist["_name"]), "left")
    own = F.filter("_songs", lambda s: s["_id"].eqNullSafe(F.col("artist_id")))
    rows = found.select("*", F.explode_outer(own).alias("_song"))
    empty = lambda c: F.coalesce(c, F.lit("")) == ""
    unclear = (F.col("_w1").isNotNull() & empty(F.col("artist_id"))) | (F.col("_song").isNotNull() & empty(F.col("_song.song_id")))
    return rows.select(
        "ts",
        "userId",
        "level",
        F.col("_song.song_id").alias("song_id"),
        "artist_id",
        "sessionId",
        "location",
        "userAgent",
        (F.col("_w0") * F.coalesce("_w1", F.lit(1)) * F.coalesce("_song._w2", F.lit(1))).cast("bigint").alias("weight"),
        # One sum rather than two conditions, so that both kinds of rows read the same shuffled plays.
        *([(F.col("_others") + unclear.cast("int") == 0).alias("apart")] if apart else []),
    )


CANDIDATE_COLUMNS = ["ts", "userId", "level", "song_id", "artist_id", "sessionId", "location", "userAgent"]


def songplay_candidates(events: DataFrame, song_records: DataFrame, null_safe: bool = True) -> DataFrame:
    """Every play with artist and song ids looked up separately; repeats kept.

    A play repeats once per record of its artist and per matching song record.
    """
    weighted = songplay_candidates_weighted(events, song_records, null_safe)
    return weighted.select(*CANDIDATE_COLUMNS, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("weight"))).alias("_copy")).drop(
        "_copy"
    )
