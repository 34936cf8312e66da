"""Loading JSON-lines files from a folder tree, by key name or by JSON path position."""

import os
import tempfile

from pyspark.sql import functions as F

from cadence.operators import model
from cadence.sources import files
from cadence.sources.files import load_json_files, read_lines, with_json_paths
from cadence.sources.json_lines import accepted_rows
from cadence.sources.manifest import list_files, read_json_lines
from cadence.specs import STAGING_EVENTS, STAGING_SONGS
from tests.fixtures import EVENT_LINES, SONG_LINES, raw_events, raw_songs


def _write_tree(files):
    root = tempfile.mkdtemp(prefix="files-test-")
    for key, lines in files.items():
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    return root


def test_nested_files_and_stray_text(spark):
    root = _write_tree(
        {
            "song_data/A/B/C/TR1.json": SONG_LINES[:3],
            "song_data/A/D/TR2.json": SONG_LINES[3:],
            "song_data/A/notes.txt": ["not data"],
        }
    )
    listed = {os.path.basename(r.path): r.length for r in list_files(spark, root).collect()}
    assert set(listed) == {"TR1.json", "TR2.json"}
    lines = read_lines(spark, root).collect()
    assert sorted((r.source_file, r.line_no) for r in lines if r.line) == sorted(
        [("song_data/A/B/C/TR1.json", i) for i in (1, 2, 3)] + [("song_data/A/D/TR2.json", i) for i in (1, 2, 3)]
    )
    songs = accepted_rows(load_json_files(spark, root, STAGING_SONGS), STAGING_SONGS)
    assert songs.count() == 6
    assert read_json_lines(spark, root).count() == 6


def test_small_files_share_tasks(spark):
    root = _write_tree({f"song_data/{i % 20}/TR{i}.json": SONG_LINES[:1] for i in range(400)})
    own = spark.conf.get("spark.sql.files.openCostInBytes")
    lines = read_lines(spark, root)
    assert lines.count() == 400
    stored = set(lines.inputFiles())
    assert len(stored) <= 8, "400 small files are read by one task a core"
    assert spark.conf.get("spark.sql.files.openCostInBytes") == own


def test_small_and_large_files_have_the_same_lines(spark, monkeypatch):
    # Made up for the test: a byte order mark, a byte that is no UTF-8, carriage returns, blank lines, no last line break.
    contents = {"a": b"\xef\xbb\xbf{}\n\n\xff\r\n", "b": "é\n世\n\n".encode(), "c": b"", "d": b"\n", "e": b"x\ny"}
    root = tempfile.mkdtemp(prefix="files-test-")
    for name, content in contents.items():
        with open(os.path.join(root, f"{name}.json"), "wb") as file:
            file.write(content)
    found = []
    for small in (1 << 20, -1):
        monkeypatch.setattr(files, "_SMALL", small)
        lines = read_lines(spark, root).select("source_file", "line_no", F.col("line").cast("binary"))
        found.append(sorted((name, at, bytes(line)) for name, at, line in lines.collect()))
    assert found[0] == found[1]
    assert [x[2] for x in found[0]] == [b"{}", b"", b"\xff\r", "é".encode(), "世".encode(), b"", b"", b"x", b"y"]


def test_json_paths_map_by_position(spark):
    root = _write_tree({"log_data/2026/03/a.json": EVENT_LINES})
    paths = [f"$['{c.key}']" for c in STAGING_EVENTS.columns]
    by_path = accepted_rows(load_json_files(spark, root, STAGING_EVENTS, paths), STAGING_EVENTS)
    by_name = accepted_rows(load_json_files(spark, root, STAGING_EVENTS), STAGING_EVENTS)
    assert sorted(map(str, by_path.collect())) == sorted(map(str, by_name.collect()))
    assert by_path.where(F.col("session_id").isNotNull()).count() == len(EVENT_LINES)
    swapped = with_json_paths(STAGING_EVENTS, ["$.artist", "$.auth", *paths[2:]])
    assert swapped.column("artist").key == "artist"


def test_candidates_without_null_safety(spark):
    strict = model.songplay_candidates(raw_events(spark), raw_songs(spark), null_safe=False)
    assert strict.count() == 18
    assert strict.where(F.col("song_id").isNull()).count() == 5
