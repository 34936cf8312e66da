"""Staging loads against a brute-force Python reading of the same lines."""

import duckdb
import pytest
from pyspark.sql import functions as F

from cadence.plans import staging
from cadence.plans.warehouse import Warehouse
from cadence.sources.json_lines import accepted_rows, infer_json_schema, parse_json_lines, rejected_lines
from cadence.specs import STAGING_EVENTS, STAGING_SONGS
from tests.compare import assert_same_rows, data_dir, rows_of_spark
from tests.fixtures import lines_frame
from tests.brute_force_parsing import load

COLUMNS = [(c.name, c.key, c.dtype) for c in STAGING_EVENTS.columns]

# Made-up log lines covering the odd cases a load must handle.
ODD_LINES = [
    '{"page":"NextSong","ts":1541289600123,"userId":"7","sessionId":5,"song":"A","artist":"B","location":"' + "x" * 51 + '"}',
    '{"page":"NextSong","ts":"1541289600124","userId":7,"sessionId":"5","itemInSession":"3"}',
    '{"page":"NextSong","ts":1541289600125,"userId":"","sessionId":5}',
    '{"page":"Home","ts":1541289600126,"userId":"abc","sessionId":5}',
    '{"page":"Home","ts":1541289600127,"userId":"8","sessionId":5,"itemInSession":1.5}',
    '{"page":"Home","ts":1541289600128,"userId":"8","sessionId":5,"itemInSession":2.0}',
    '{"page":"Home","ts":1541289600129,"userId":"8"',
    '{"page":"Home","ts":1}{"page":"Home","ts":2}',
    '{"page":"Home","ts":1},{"page":"Home","ts":2}',
    "",
    "   ",
    '  {"page":"About","ts":1541289600130,"userId":"9","sessionId":6,"extra":{"k":[1,2]},"Page":"x"}  ',
    '{"page":"Home","ts":true,"userId":"9","sessionId":6}',
    '{"page":"Home","ts":1541289600131,"userId":"9","sessionId":6,"length":"NaN"}',
    '{"page":"Home","ts":1541289600132,"userId":"9","sessionId":6,"registration":"1.5e12","length":""}',
    "[1, 2]",
    '"just text"',
    '{"page":"Home","ts":1541289600133,"userId":"99999999999","sessionId":6}',
    "{'page': 'Home'}",
]


def test_odd_lines_match_brute_force(spark):
    parsed = parse_json_lines(lines_frame(spark, ODD_LINES), STAGING_EVENTS)
    accepted, rejects = load([("fixture.json", i + 1, line) for i, line in enumerate(ODD_LINES)], COLUMNS)
    assert_same_rows(rows_of_spark(accepted_rows(parsed, STAGING_EVENTS)), accepted)
    assert_same_rows(rows_of_spark(rejected_lines(parsed)), rejects)
    reasons = {r.line_no: r.reason for r in rejected_lines(parsed).collect()}
    assert reasons[7] == "malformed" and reasons[8] == "malformed" and reasons[9] == "malformed"
    assert reasons[4] == "bad_value" and reasons[5] == "bad_value" and reasons[13] == "bad_value"
    assert 10 not in reasons and 11 not in reasons and 6 not in reasons


def test_empty_input(spark):
    empty = spark.createDataFrame([], "source_file string, line_no int, line string")
    assert parse_json_lines(empty, STAGING_EVENTS).count() == 0


@pytest.mark.parametrize("table,spec", [("log_lines", STAGING_EVENTS), ("song_lines", STAGING_SONGS)])
def test_tables_match_brute_force(spark, table, spec):
    root = data_dir("sf0.01")
    rows = duckdb.sql(f"SELECT source_file, line_no, line FROM '{root}/{table}.parquet'").fetchall()
    accepted, rejects = load(rows, [(c.name, c.key, c.dtype) for c in spec.columns])
    parsed = parse_json_lines(spark.read.parquet(f"{root}/{table}.parquet"), spec)
    assert_same_rows(rows_of_spark(accepted_rows(parsed, spec)), accepted)
    assert_same_rows(rows_of_spark(rejected_lines(parsed)), rejects)


def test_load_staging_counts_add_up(spark):
    root = data_dir("sf0.001")
    wh = Warehouse(spark, database="test_load_staging")
    report = {r.table_name: r for r in staging.load_staging(spark, root, wh).collect()}
    for table, spec in (("log_lines", STAGING_EVENTS), ("song_lines", STAGING_SONGS)):
        non_blank = spark.read.parquet(f"{root}/{table}.parquet").where(F.trim("line") != "").count()
        r = report[spec.name]
        assert r.loaded_rows + r.rejected_lines == non_blank
    again = {r.table_name: r for r in staging.load_staging(spark, root, wh).collect()}
    assert again == report


def test_fail_on_reject(spark):
    wh = Warehouse(spark, database="test_fail_on_reject")
    bad = lines_frame(spark, ['{"page":"Home"', '{"page":"Home","ts":1}'])
    with pytest.raises(staging.RejectedLinesError):
        staging._load(wh, bad, STAGING_EVENTS, "rejects", on_reject="fail")


def test_infer_schema_kinds(spark):
    lines = lines_frame(
        spark,
        [
            '{"a": 1, "b": 1.5, "c": "x", "d": true, "e": null, "f": 1}',
            '{"a": 2, "b": 2, "c": "y", "d": false, "f": "1"}',
            '{"a": 3, "b": 1.0, "g": 1.0}',
            "not json",
        ],
    )
    got = {r.field: (r.inferred_type, r.non_null, r.present) for r in infer_json_schema(lines).collect()}
    assert got == {
        "a": ("bigint", 3, 3),
        "b": ("double", 3, 3),
        "c": ("string", 2, 2),
        "d": ("boolean", 2, 2),
        "e": ("string", 0, 1),
        "f": ("string", 2, 2),
        "g": ("double", 1, 1),
    }


def test_incremental_load_skips_done_lines_and_reruns_empty(spark):
    root = data_dir("sf0.01")
    wh = Warehouse(spark, database="test_incremental")
    first = staging.incremental_load_new_files(spark, root, wh)
    hist = spark.read.parquet(f"{root}/load_history.parquet")
    done = {r.object_key: r.m for r in hist.groupBy("object_key").agg(F.max("rows_loaded").alias("m")).collect()}
    for r in first.select("source_file", "line_no").collect():
        assert r.source_file.startswith("log_data/") and r.line_no > done.get(r.source_file, 0)
    appended = wh.table("staging_events").count()
    assert appended == first.count()
    staging.incremental_load_new_files(spark, root, wh)
    assert wh.table("staging_events").count() == appended


def test_numbers_are_decimal_and_nothing_follows_the_object(spark):
    # Lines made up for the test.
    lines = ['{"length":"12.5"}', '{"length":"12.5d"}', '{"length":"1f"}', '{"length":"0x1p3"}', '{"userId":"7f"}', '{"userId":1}] [{"userId":2}', '{"userId":1} {"userId":2}']
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "source_file string, line_no int, line string")
    found = [r.reason for r in parse_json_lines(df, STAGING_EVENTS).orderBy("line_no").collect()]
    assert found == [None, "bad_value", "bad_value", "bad_value", "bad_value", "malformed", "malformed"]


@pytest.mark.parametrize("before", [staging.create_star_tables, staging.load_staging_events])
def test_incremental_load_completes_any_earlier_state(spark, sf0001, before):
    wh = Warehouse(spark, database=f"test_after_{before.__name__}")
    staging.incremental_load_new_files(spark, sf0001, wh).count()
    loaded = wh.table(STAGING_EVENTS.name).count()
    before(spark, sf0001, wh)
    full = wh.table(STAGING_EVENTS.name).count()
    staging.incremental_load_new_files(spark, sf0001, wh).count()
    assert loaded > 0
    assert wh.table(STAGING_EVENTS.name).count() == (full or loaded)


def test_failed_overwrite_leaves_the_table(spark):
    wh = Warehouse(spark, database="test_failed_overwrite")
    wh.write_plain(spark.range(3), "numbers")
    with pytest.raises(Exception, match="made to fail"):
        wh.write_plain(spark.range(5).selectExpr("id + assert_true(id < 2, 'made to fail') IS NULL AS id"), "numbers")
    assert wh.table("numbers").count() == 3
    wh.write_plain(spark.range(5), "numbers")
    assert wh.table("numbers").count() == 5


def stop_after(monkeypatch, table):
    """Let the process end right after it has written ``table``."""

    def stopping(write):
        def stop(self, df, target, mode="overwrite"):
            write(self, df, target, mode)
            if getattr(target, "name", target) == table:
                raise KeyboardInterrupt
            return self.table(getattr(target, "name", target))

        return stop

    for name in ("write", "write_plain"):
        monkeypatch.setattr(Warehouse, name, stopping(getattr(Warehouse, name)))


@pytest.mark.parametrize("table", [STAGING_EVENTS.name, staging.WAREHOUSE_LOAD_HISTORY, staging.REJECTED_EVENT_LINES, staging.OPEN_LOAD])
def test_a_stop_between_writes_loads_every_line_once(spark, sf0001, monkeypatch, table):
    wh = Warehouse(spark, database=f"test_stopped_after_{table}")
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        stop_after(patched, table)
        staging.incremental_load_new_files(spark, sf0001, wh)
    accepted = staging.incremental_load_new_files(spark, sf0001, wh)
    assert wh.table(STAGING_EVENTS.name).count() == accepted.count() > 0
    rejected = wh.table(staging.REJECTED_EVENT_LINES)
    assert rejected.count() == rejected.select("source_file", "line_no").distinct().count()


def test_a_stopped_full_load_is_not_loaded_again(spark, sf0001, monkeypatch):
    wh = Warehouse(spark, database="test_stopped_full_load")
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        stop_after(patched, STAGING_EVENTS.name)
        staging.load_staging_events(spark, sf0001, wh)
    loaded = wh.table(STAGING_EVENTS.name).count()
    staging.incremental_load_new_files(spark, sf0001, wh)
    assert wh.table(STAGING_EVENTS.name).count() == loaded > 0
