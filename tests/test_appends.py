"""Loads from files, appends that are stopped midway, and strict loads."""

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from cadence.plans import appends
from cadence.plans.warehouse import Warehouse
from cadence.sources.files import read_lines
from cadence.specs import ARTISTS, SONGPLAYS, SONGS, STAGING_EVENTS, STAGING_SONGS, TIME, USERS
from tests.compare import check_against_sql
from tests.fixtures import EVENT_LINES, SONG_LINES

TABLES = (STAGING_EVENTS, STAGING_SONGS, SONGPLAYS, USERS, SONGS, ARTISTS, TIME)


def write_files(root, files):
    for key, lines in files.items():
        os.makedirs(os.path.dirname(f"{root}/{key}"), exist_ok=True)
        with open(f"{root}/{key}", "w", encoding="utf-8", newline="") as file:
            file.write("\n".join(lines))


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, f"w{uuid.uuid4().hex[:10]}", buckets=3)


@pytest.fixture
def folder(tmp_path):
    write_files(tmp_path, {"log_data/2026/a b+c%20.json": EVENT_LINES[:3], "song_data/A/one.json": SONG_LINES[:2], "song_data/notes.txt": ["x"]})
    (tmp_path / "paths.json").write_text(json.dumps({"jsonpaths": [f"$['{c.key}']" for c in STAGING_EVENTS.columns]}))
    return str(tmp_path)


def contents(wh):
    """All stored rows without the ids and loads that are free."""
    return {s.name: sorted(map(str, wh.table(s.name).select(*[c for c in s.names if c != "songplay_id"]).collect())) for s in TABLES}


def test_lines_of_a_file_in_many_splits_keep_their_numbers(spark, tmp_path):
    lines = [f"{i} é\r x" if i % 7 else "" for i in range(5000)]
    write_files(tmp_path, {"log_data/big one.json": lines, "log_data/x/small.json": ["only"], "other/not.json": ["no"]})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        found = read_lines(spark, str(tmp_path), prefix="log_data").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.source_file, r.line_no, r.line) for r in found) == [
        *sorted(("log_data/big one.json", i + 1, line) for i, line in enumerate(lines) if i + 1 < len(lines) or line),
        ("log_data/x/small.json", 1, "only"),
    ]


def test_appending_files_equals_one_load(spark, warehouse, folder):
    paths = f"{folder}/paths.json"
    first = {r.songplay_id: str(r[1:]) for r in appends.run_etl_from_files(spark, folder, paths, warehouse).collect()}
    write_files(folder, {"log_data/2026/b.json": [*EVENT_LINES[3:], "{broken"], "song_data/B/two.json": SONG_LINES[2:]})
    appends.run_etl_from_files(spark, folder, paths, warehouse, append=True)
    grown = contents(warehouse)
    appends.run_etl_from_files(spark, folder, paths, warehouse, append=True)
    assert contents(warehouse) == grown
    rejected = warehouse.table("rejected_event_lines").collect()
    assert [(r.source_file, r.line_no, r.line) for r in rejected] == [("log_data/2026/b.json", len(EVENT_LINES) - 2, "{broken")]
    facts = warehouse.table("songplays").collect()
    assert len({r.songplay_id for r in facts}) == len(facts)
    assert first.items() <= {r.songplay_id: str(r[1:]) for r in facts}.items()
    whole = Warehouse(spark, f"{warehouse.database}_whole", buckets=3)
    appends.run_etl_from_files(spark, folder, paths, whole)
    assert contents(whole) == grown


def test_an_append_stopped_at_any_write_loses_and_repeats_nothing(spark, warehouse, folder, monkeypatch):
    paths = f"{folder}/paths.json"
    appends.run_etl_from_files(spark, folder, paths, warehouse)
    write_files(folder, {"log_data/2026/b.json": EVENT_LINES[3:], "song_data/B/two.json": SONG_LINES[2:]})
    writes = 0

    def stopping(name, write):
        def run(self, *args, **kwargs):
            nonlocal writes
            if writes == 0:
                raise KeyboardInterrupt(name)
            writes -= 1
            return write(self, *args, **kwargs)

        return run

    for name in ("add_load", "write", "write_plain"):
        monkeypatch.setattr(Warehouse, name, stopping(name, getattr(Warehouse, name)))
    stops = []
    for allowed in (0, 1, 2, 1, 2, 1):
        writes = allowed
        with pytest.raises(KeyboardInterrupt) as stop:
            appends.run_etl_from_files(spark, folder, paths, warehouse, append=True)
        stops.append(str(stop.value))
    assert {"add_load", "write"} <= set(stops)
    writes = 1000
    appends.run_etl_from_files(spark, folder, paths, warehouse, append=True)
    whole = Warehouse(spark, f"{warehouse.database}_whole", buckets=3)
    appends.run_etl_from_files(spark, folder, paths, whole)
    assert contents(warehouse) == contents(whole)


def test_the_path_file_alone_maps_values(spark, warehouse, folder):
    names = [c.key for c in STAGING_EVENTS.columns]
    names[0] = names[1] = "song"
    with open(f"{folder}/paths.json", "w") as file:
        json.dump({"jsonpaths": [f"$['{name}']" for name in names]}, file)
    appends.run_etl_from_files(spark, folder, f"{folder}/paths.json", warehouse)
    staged = warehouse.table("staging_events")
    assert staged.count() > 0
    assert staged.where(~(F.col("artist").eqNullSafe(F.col("song")) & F.col("auth").eqNullSafe(F.col("song")))).isEmpty()


def test_append_report_matches_sql(spark, sf0001):
    check_against_sql(appends.run_etl_append(spark, sf0001), sf0001, appends.RUN_ETL_APPEND_SQL)


def test_a_refused_table_keeps_its_content(spark, warehouse):
    good = [("S1", "t" * 255, "A1", 2000, 1.0)]
    songs = lambda rows: spark.createDataFrame(rows, "song_id string, title string, artist_id string, year int, duration double")
    counts = warehouse.write_if_clean(songs(good), SONGS)
    assert (counts["row_count"], counts["bad_rows"]) == (1, 0)
    bad = [("S2", "é" * 256, None, 2000, 1.0), ("S3", None, "A", None, 1.0), ("S4", "ok", "A", 1, 1.0)]
    counts = warehouse.write_if_clean(songs(bad), SONGS)
    assert (counts["row_count"], counts["bad_rows"]) == (3, 2)
    assert {c: n for c, n in counts.items() if n and "row" not in c} == {"title": 1, "artist_id": 1, "year": 1}
    assert [tuple(r) for r in warehouse.table("songs").collect()] == good
    assert len(os.listdir(f"{warehouse.root.removeprefix('file:')}/songs")) == 1
