"""Audits find planted violations and report zero where there are none."""

import datetime as dt

from cadence.operators import audit
from cadence.plans import staging
from cadence.plans.warehouse import Warehouse
from cadence.specs import SONGPLAYS, STAGING_EVENTS, USERS
from tests.compare import data_dir

T0 = dt.datetime(2026, 3, 1, 12, 0, 0, 123000)


def _songplays(spark):
    # Made-up facts: row 2 lacks a user id, row 3 points at an unknown song, row 4 has no song.
    rows = [
        (1, T0, 7, "free", "SO1", "AR1", 10, "Bern", "ua"),
        (2, T0, None, "free", "SO1", "AR1", 10, "Bern", "ua"),
        (3, T0, 7, "paid", "SO9", "AR1", 11, "Bern", "ua"),
        (3, T0, 8, "paid", None, "AR2", 12, "Lima", "ua"),
    ]
    return spark.createDataFrame(rows, SONGPLAYS.schema)


def test_not_null_counts_planted_nulls(spark):
    got = {r.column_name: r.violations for r in audit.check_not_null(_songplays(spark), SONGPLAYS).collect()}
    assert got["user_id"] == 1 and got["songplay_id"] == 0 and set(got) == set(SONGPLAYS.not_null_columns)


def test_widths_count_code_points(spark):
    # Made-up locations: 50 composed characters fit; a decomposed accent makes 51 code points.
    df = spark.createDataFrame([("\u00e9" * 50,), ("e\u0301" + "x" * 49,), (None,)], "location string")
    got = audit.check_widths(df, "staging_events", {"location": STAGING_EVENTS.column("location").width}).collect()
    assert [(r.violations, r.max_chars) for r in got] == [(1, 51)]


def test_primary_key_and_foreign_keys(spark):
    sp = _songplays(spark)
    dup = audit.check_primary_key(sp, "songplays", "songplay_id").collect()
    assert [(r.key_value, r.n) for r in dup] == [("3", 2)]
    users = spark.createDataFrame([(7, "A", "B", "F", "free"), (8, "C", "D", "M", "paid")], USERS.schema)
    songs = spark.createDataFrame([("SO1",)], "song_id string")
    artists = spark.createDataFrame([("AR1",), ("AR2",)], "artist_id string")
    times = spark.createDataFrame([(T0,)], "start_time timestamp_ntz")
    refs = {"start_time": (times, "start_time"), "user_id": (users, "user_id"), "song_id": (songs, "song_id"), "artist_id": (artists, "artist_id")}
    got = {r.column_name: (r.orphans, r.null_values) for r in audit.check_foreign_keys(sp, refs).collect()}
    assert got == {"start_time": (0, 0), "user_id": (0, 1), "song_id": (1, 1), "artist_id": (0, 0)}


def test_no_orphans_after_a_full_load(spark):
    root = data_dir("sf0.001")
    wh = Warehouse(spark, database="test_full_load_orphans")
    staging.run_etl(spark, root, wh)
    refs = {col: (wh.table(t), c) for col, (t, c) in SONGPLAYS.foreign_keys.items()}
    got = audit.check_foreign_keys(wh.table("songplays"), refs).collect()
    assert all(r.orphans == 0 for r in got)
    ids = [r.songplay_id for r in wh.table("songplays").select("songplay_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
