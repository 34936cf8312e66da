"""Hand-derived answers on a fourteen-record fixture."""

from pyspark.sql import functions as F

from cadence.operators import audit, model
from cadence.sources.json_lines import accepted_rows, parse_json_lines
from cadence.specs import STAGING_EVENTS, STAGING_SONGS
from tests.fixtures import EVENT_LINES, SONG_LINES, lines_frame, raw_events, raw_songs


def _staging(spark):
    events = accepted_rows(parse_json_lines(lines_frame(spark, EVENT_LINES), STAGING_EVENTS), STAGING_EVENTS)
    songs = accepted_rows(parse_json_lines(lines_frame(spark, SONG_LINES), STAGING_SONGS), STAGING_SONGS)
    return events, songs


def test_songplays_pairs_and_ids(spark):
    events, songs = _staging(spark)
    sp = model.build_songplays(events, songs).collect()
    assert sorted((r.user_id, r.song_id) for r in sp) == [(1, "SO1"), (1, "SO2"), (2, "SO3"), (2, "SO4")]
    assert sorted(r.songplay_id for r in sp) == [1, 2, 3, 4]


def test_dimensions(spark):
    events, songs = _staging(spark)
    users = model.build_users(events).collect()
    assert sorted((r.user_id, r.level) for r in users) == [(1, "free"), (1, "paid"), (2, "free"), (3, "free")]
    assert model.build_songs(songs).count() == 5
    artists = model.build_artists(songs).collect()
    assert len(artists) == 4 and sum(r.artist_id == "AR1" for r in artists) == 2
    assert [r.location for r in artists if r.name == "Ash feat. Bo"] == [""]


def test_time_parts_sunday_zero_and_iso_week(spark):
    events, songs = _staging(spark)
    t = model.build_time(model.songplay_facts(events, songs)).collect()
    got = sorted((r.hour, r.day, r.week, r.month, r.year, r.weekday) for r in t)
    assert got == sorted([(0, 4, 44, 11, 2018, 0), (23, 31, 1, 12, 2018, 1), (0, 1, 53, 1, 2021, 5)])


def test_time_is_independent_of_session_zone(spark):
    events, songs = _staging(spark)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = sorted(tuple(r) for r in model.build_time(model.songplay_facts(events, songs)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    base = sorted(tuple(r) for r in model.build_time(model.songplay_facts(events, songs)).collect())
    assert shifted == base


def test_primary_key_repeats(spark):
    events, songs = _staging(spark)
    users = audit.check_primary_key(model.build_users(events), "users", "user_id").collect()
    artists = audit.check_primary_key(model.build_artists(songs), "artists", "artist_id").collect()
    songs_pk = audit.check_primary_key(model.build_songs(songs), "songs", "song_id").collect()
    assert [(r.key_value, r.n) for r in users] == [("1", 2)]
    assert [(r.key_value, r.n) for r in artists] == [("AR1", 2)]
    assert songs_pk == []


def test_songplay_candidates_repeat_per_record(spark):
    cand = model.songplay_candidates(raw_events(spark), raw_songs(spark))
    assert cand.count() == 18
    assert cand.where(F.col("song_id").isNull()).count() == 4
