"""Staging loads: raw JSON lines -> typed staging tables, with quarantined rejects.

The event load maps JSON keys to columns by position of the column list
(``sessionId`` fills ``session_id``); the song load matches keys to column
names.  Each load parses every line once, keeps the parsed frame on the
executors while it writes the accepted rows and the rejected lines, and
replaces the staging table, so a re-run never appends twice.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import audit, model
from cadence.plans.inputs import LOAD_HISTORY, LOG_LINES, SONG_LINES, STORE_OBJECTS
from cadence.plans.warehouse import Warehouse
from cadence.sources.json_lines import accepted_rows, infer_json_schema, parse_json_lines, rejected_lines
from cadence.sources.manifest import list_source_files as manifest
from cadence.sources.tables import read_table
from cadence.specs import (
    ARTISTS,
    CREATE_ORDER,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    TableSpec,
)

REJECTED_EVENT_LINES = "rejected_event_lines"
REJECTED_SONG_LINES = "rejected_song_lines"
WAREHOUSE_LOAD_HISTORY = "load_history"
#: The history rows of a load that has begun, with the staging table's row count before and after it.
OPEN_LOAD = "open_load"
#: The history rows of a full load that has begun, with the folder of the staging table that it replaces.
OPEN_FULL_LOAD = "open_full_load"


class RejectedLinesError(RuntimeError):
    """Raised by a load run with ``on_reject="fail"`` when any line was rejected."""


class InterruptedLoadError(RuntimeError):
    """Raised when a stopped append left only some of its files; a full event load replaces the table."""


def _load(
    wh: Warehouse, lines: DataFrame, spec: TableSpec, reject_table: str, on_reject: str
) -> tuple[DataFrame, DataFrame]:
    parsed = parse_json_lines(lines, spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = rejected_lines(parsed)
        quarantine = wh.write_plain(rejects, reject_table)
        if on_reject == "fail" and not quarantine.isEmpty():
            raise RejectedLinesError(f"{spec.name}: lines were rejected; see {reject_table}")
        wh.write(accepted_rows(parsed, spec), spec)
    finally:
        parsed.unpersist()
    return wh.table(spec.name), wh.table(reject_table)


def _load_record(lines: DataFrame) -> DataFrame:
    """Load-history rows for a run that loads ``lines``: per file, its last line number."""
    run_id = f"run-{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:6]}"
    files = lines.groupBy(F.col("source_file").alias("object_key")).agg(F.max("line_no").cast("bigint").alias("rows_loaded"))
    return files.select("object_key", F.localtimestamp().alias("loaded_at"), "rows_loaded", F.lit(run_id).alias("run_id"))


def load_staging_events(
    spark: SparkSession, root: str, warehouse: Warehouse | None = None, on_reject: str = "report"
) -> DataFrame:
    """Load ``log_lines`` into ``staging_events``; rejected lines go to quarantine.

    ``on_reject="fail"`` raises when any line is rejected, after writing the
    quarantine and before writing the table.  All files count as loaded, so
    ``incremental_load_new_files`` takes up only what lands later.
    """
    wh = warehouse or Warehouse.for_source(spark, root)
    lines = read_table(spark, root, LOG_LINES)
    record = _load_record(lines).persist(StorageLevel.MEMORY_AND_DISK)
    record.count()  # before the load: a line that lands meanwhile stays pending
    replaced = wh.location(STAGING_EVENTS.name) if wh.exists(STAGING_EVENTS.name) else ""
    wh.write_plain(record.withColumn("replaced", F.lit(replaced)), OPEN_FULL_LOAD)
    staged, _ = _load(wh, lines, STAGING_EVENTS, REJECTED_EVENT_LINES, on_reject)
    wh.write_plain(record, WAREHOUSE_LOAD_HISTORY)
    wh.forget(OPEN_LOAD)
    wh.forget(OPEN_FULL_LOAD)
    record.unpersist()
    return staged


def reject_bad_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """(source_file, line_no, reason, line) of event lines the staging load rejects."""
    return rejected_lines(parse_json_lines(read_table(spark, root, LOG_LINES), STAGING_EVENTS))


def load_staging_songs(
    spark: SparkSession, root: str, warehouse: Warehouse | None = None, on_reject: str = "report"
) -> DataFrame:
    """Load ``song_lines`` into ``staging_songs``; rejected lines go to quarantine."""
    wh = warehouse or Warehouse.for_source(spark, root)
    staged, _ = _load(wh, read_table(spark, root, SONG_LINES), STAGING_SONGS, REJECTED_SONG_LINES, on_reject)
    return staged


def _load_report(wh: Warehouse) -> DataFrame:
    parts = []
    for spec, rej in ((STAGING_EVENTS, REJECTED_EVENT_LINES), (STAGING_SONGS, REJECTED_SONG_LINES)):
        loaded = wh.table(spec.name).agg(F.count(F.lit(1)).alias("loaded_rows"))
        rejected = wh.table(rej).agg(F.count(F.lit(1)).alias("rejected_lines"))
        named = F.lit(spec.name).alias("table_name")
        parts.append(loaded.select(named, "loaded_rows").join(rejected.select(named, "rejected_lines"), "table_name"))
    return parts[0].unionByName(parts[1])


def load_staging(
    spark: SparkSession, root: str, warehouse: Warehouse | None = None, on_reject: str = "report"
) -> DataFrame:
    """Run both staging loads, events then songs; report rows loaded and lines rejected."""
    wh = warehouse or Warehouse.for_source(spark, root)
    load_staging_events(spark, root, wh, on_reject)
    load_staging_songs(spark, root, wh, on_reject)
    return _load_report(wh)


def run_etl(spark: SparkSession, root: str, warehouse: Warehouse | None = None, on_reject: str = "report") -> DataFrame:
    """Load staging from raw lines, then build and store the five star tables.

    Returns (table_name, row_count) for the seven tables.  Each table is written
    clustered by its distribution key and sorted by its sort key; ``time`` is
    built from the stored ``songplays``.  NOT NULL and primary-key violations of
    the star tables are written to ``not_null_violations`` and
    ``key_violations``; no row is dropped for them.
    """
    wh = warehouse or Warehouse.for_source(spark, root)
    load_staging(spark, root, wh, on_reject)
    events, songs = wh.table(STAGING_EVENTS.name), wh.table(STAGING_SONGS.name)
    songplays = wh.write(model.build_songplays(events, songs, buckets=wh.buckets), SONGPLAYS)
    wh.write(model.build_users(events), USERS)
    wh.write(model.build_songs(songs), SONGS)
    wh.write(model.build_artists(songs), ARTISTS)
    wh.write(model.build_time(songplays), TIME)
    star = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
    nn = [audit.check_not_null(wh.table(s.name), s) for s in star]
    pk = [audit.check_primary_key(wh.table(s.name), s.name, s.primary_key) for s in star]
    wh.write_plain(audit.union_all(nn), "not_null_violations")
    wh.write_plain(audit.union_all(pk), "key_violations")
    counts = [
        wh.table(s.name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(s.name).alias("table_name"), "row_count")
        for s in (STAGING_EVENTS, STAGING_SONGS, *star)
    ]
    return audit.union_all(counts)


def create_star_tables(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Drop and recreate the seven tables, empty and typed; report (table_name, row_count)."""
    wh = warehouse or Warehouse.for_source(spark, root)
    wh.reset(CREATE_ORDER)
    for table in (OPEN_FULL_LOAD, OPEN_LOAD, WAREHOUSE_LOAD_HISTORY):  # the emptied staging table holds no file any more
        wh.forget(table)
    return audit.union_all(
        [
            wh.table(s.name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(s.name).alias("table_name"), "row_count")
            for s in CREATE_ORDER
        ]
    )


def list_source_files(spark: SparkSession, root: str) -> DataFrame:
    """The JSON data files under the log and song prefixes, with their sizes."""
    return manifest(read_table(spark, root, STORE_OBJECTS))


def infer_event_schema(spark: SparkSession, root: str) -> DataFrame:
    """Each top-level key of the raw log objects with its inferred type and fill counts."""
    return infer_json_schema(read_table(spark, root, LOG_LINES))


def pending_event_lines(spark: SparkSession, root: str, history: DataFrame | None = None) -> DataFrame:
    """Log lines not yet loaded: beyond the most lines any run took from their file.

    Files are the store's ``log_data/*.json`` objects; history rows for keys no
    longer in the store are ignored.
    """
    files = manifest(read_table(spark, root, STORE_OBJECTS), prefixes=("log_data/",)).select(
        F.col("object_key").alias("source_file")
    )
    hist = history if history is not None else read_table(spark, root, LOAD_HISTORY)
    done = hist.groupBy(F.col("object_key").alias("source_file")).agg(F.max("rows_loaded").alias("_done"))
    lines = read_table(spark, root, LOG_LINES)
    return (
        lines.join(files, "source_file", "left_semi")
        .join(done, "source_file", "left")
        .where(F.col("line_no") > F.coalesce(F.col("_done"), F.lit(0)))
        .drop("_done")
    )


def _settle_open_load(wh: Warehouse) -> None:
    """Record a stopped load whose rows are in the staging table; forget one whose rows are not."""
    if wh.exists(OPEN_FULL_LOAD):
        begun = wh.table(OPEN_FULL_LOAD)
        load = begun.first()
        if load and wh.exists(STAGING_EVENTS.name) and wh.location(STAGING_EVENTS.name) != load.replaced:
            wh.write_plain(begun.drop("replaced"), WAREHOUSE_LOAD_HISTORY)
            wh.forget(OPEN_LOAD)
        wh.forget(OPEN_FULL_LOAD)
    if not wh.exists(OPEN_LOAD):
        return
    begun = wh.table(OPEN_LOAD)
    load = begun.first()
    if load and load.rows_before < load.rows_after:
        rows = wh.table(STAGING_EVENTS.name).count()
        if rows == load.rows_after:
            known = wh.exists(WAREHOUSE_LOAD_HISTORY) and not wh.table(WAREHOUSE_LOAD_HISTORY).where(F.col("run_id") == load.run_id).isEmpty()
            if not known:
                wh.write_plain(begun.drop("rows_before", "rows_after"), WAREHOUSE_LOAD_HISTORY, mode="append")
        elif rows != load.rows_before:
            raise InterruptedLoadError(
                f"{STAGING_EVENTS.name} holds {rows} rows, neither the {load.rows_before} before {load.run_id} nor the {load.rows_after} after it"
            )
    wh.forget(OPEN_LOAD)


def incremental_load_new_files(
    spark: SparkSession, root: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Restart the event load after a stop, loading each pending line exactly once.

    Returns the accepted pending lines (source_file, line_no and the staging
    columns) relative to the given load history.  Appends to ``staging_events``
    only lines that neither that history nor this warehouse's own history has
    recorded, then records one history row per file (its line count), so a
    second run right after appends nothing.  Before it appends, a load notes the
    row counts that tell the next one whether its rows arrived, so a stop
    between any two writes neither loses nor repeats a line.
    """
    wh = warehouse or Warehouse.for_source(spark, root)
    _settle_open_load(wh)
    given = read_table(spark, root, LOAD_HISTORY)
    pending = parse_json_lines(pending_event_lines(spark, root, given), STAGING_EVENTS)
    result = accepted_rows(pending, STAGING_EVENTS, keep=("source_file", "line_no"))

    own = wh.table(WAREHOUSE_LOAD_HISTORY) if wh.exists(WAREHOUSE_LOAD_HISTORY) else None
    history = given if own is None else given.unionByName(own)
    todo = pending_event_lines(spark, root, history)
    record = _load_record(todo).persist(StorageLevel.MEMORY_AND_DISK)
    record.count()  # before the load: a line that lands meanwhile stays pending
    parsed = parse_json_lines(todo, STAGING_EVENTS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not wh.exists(STAGING_EVENTS.name):
            wh.create([STAGING_EVENTS])
        accepted = accepted_rows(parsed, STAGING_EVENTS)
        before = wh.table(STAGING_EVENTS.name).count()
        counts = F.lit(before).alias("rows_before"), F.lit(before + accepted.count()).alias("rows_after")
        wh.write_plain(record.select("*", *counts), OPEN_LOAD)
        rejects = rejected_lines(parsed)
        if wh.exists(REJECTED_EVENT_LINES):
            known = wh.table(REJECTED_EVENT_LINES).select("source_file", "line_no")
            rejects = rejects.join(known, ["source_file", "line_no"], "left_anti").select(*rejects.columns)
        wh.write_plain(rejects, REJECTED_EVENT_LINES, mode="append")
        wh.write(accepted, STAGING_EVENTS, mode="append")
        wh.write_plain(record, WAREHOUSE_LOAD_HISTORY, mode="append")
        wh.forget(OPEN_LOAD)
        record.unpersist()
    finally:
        parsed.unpersist()
    return result


def _duck_lines(table: str, where: str = "") -> str:
    """DuckDB text: non-blank trimmed lines, whether each is one JSON object, typed values."""
    return f"""
WITH l AS (
  SELECT source_file, line_no, line,
         regexp_replace(line, '^[ \\t\\n\\x0b\\f\\r]+|[ \\t\\n\\x0b\\f\\r]+$', '', 'g') AS t
  FROM {table} {where}
), v AS (
  SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS ok
  FROM l WHERE t <> ''
)"""


def _duck_value(key: str, dtype: str) -> tuple[str, str]:
    """(typed value, is-bad) DuckDB expressions for one column read from object text ``t``."""
    r = f"CASE WHEN ok THEN json_extract_string(t, '$.\"{key}\"') END"
    ty = f"CASE WHEN ok THEN json_type(t, '$.\"{key}\"') END"
    if dtype == "string":
        return r, "false"
    s = f"trim({r})"
    if dtype in ("int", "bigint", "timestamp_ntz"):
        target = "INTEGER" if dtype == "int" else "BIGINT"
        as_double = f"TRY_CAST({s} AS DOUBLE)"
        whole = f"CASE WHEN {as_double} = floor({as_double}) THEN TRY_CAST({as_double} AS {target}) END"
        text = (
            f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS {target}) ELSE {whole} END"
        )
        typed = (
            f"CASE WHEN {ty} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({r} AS {target}) "
            f"WHEN {ty} = 'DOUBLE' THEN {whole} "
            f"WHEN {ty} = 'VARCHAR' AND {r} <> '' THEN {text} END"
        )
    else:
        typed = (
            f"CASE WHEN {ty} IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST({r} AS DOUBLE) "
            f"WHEN {ty} = 'VARCHAR' AND {r} <> '' AND isfinite(TRY_CAST({s} AS DOUBLE)) THEN TRY_CAST({s} AS DOUBLE) END"
        )
    bad = f"({r} IS NOT NULL AND NOT ({ty} = 'VARCHAR' AND {r} = '') AND ({typed}) IS NULL)"
    if dtype == "timestamp_ntz":
        typed = f"epoch_ms({typed})"
    return typed, bad


def duckdb_load_sql(spec, table: str, rejected: bool = False, keep: bool = False, where: str = "") -> str:
    """DuckDB SQL stating a staging load: accepted rows, or rejected lines with reasons."""
    values = [(c.name, *_duck_value(c.key, c.dtype)) for c in spec.columns]
    any_bad = " OR ".join(f"COALESCE({b}, false)" for _, _, b in values)
    judged = (
        _duck_lines(table, where)
        + f""", j AS (
  SELECT *, CASE WHEN NOT ok THEN 'malformed' WHEN {any_bad} THEN 'bad_value' END AS reason FROM v
)"""
    )
    if rejected:
        return judged + "\nSELECT source_file, line_no, reason, line FROM j WHERE reason IS NOT NULL"
    head = "source_file, line_no, " if keep else ""
    cols = ", ".join(f"{typed} AS {name}" for name, typed, _ in values)
    return judged + f"\nSELECT {head}{cols} FROM j WHERE reason IS NULL"


# The accepted event rows of a staging load of every log line.
LOAD_STAGING_EVENTS_SQL = duckdb_load_sql(STAGING_EVENTS, "log_lines")
# The event lines a staging load rejects, with the reason.
REJECT_BAD_EVENT_LINES_SQL = duckdb_load_sql(STAGING_EVENTS, "log_lines", rejected=True)
# The accepted song rows of a staging load of every song line.
LOAD_STAGING_SONGS_SQL = duckdb_load_sql(STAGING_SONGS, "song_lines")
# Rows loaded and lines rejected per staging table.
LOAD_STAGING_SQL = f"""
SELECT 'staging_events' AS table_name,
       (SELECT COUNT(*) FROM ({LOAD_STAGING_EVENTS_SQL})) AS loaded_rows,
       (SELECT COUNT(*) FROM ({REJECT_BAD_EVENT_LINES_SQL})) AS rejected_lines
UNION ALL
SELECT 'staging_songs',
       (SELECT COUNT(*) FROM ({LOAD_STAGING_SONGS_SQL})),
       (SELECT COUNT(*) FROM ({duckdb_load_sql(STAGING_SONGS, "song_lines", rejected=True)}))
"""
# Pending log lines (beyond the most lines any run took from their file), loaded.
INCREMENTAL_LOAD_NEW_FILES_SQL = duckdb_load_sql(
    STAGING_EVENTS,
    "log_lines",
    keep=True,
    where="""WHERE source_file IN (
    SELECT object_key FROM store_objects WHERE starts_with(object_key, 'log_data/') AND ends_with(object_key, '.json'))
  AND line_no > COALESCE((SELECT MAX(rows_loaded) FROM load_history h WHERE h.object_key = log_lines.source_file), 0)""",
)
# The JSON data files under the log and song prefixes.
LIST_SOURCE_FILES_SQL = """
SELECT object_key, size_bytes FROM store_objects
WHERE (starts_with(object_key, 'log_data/') OR starts_with(object_key, 'song_data/')) AND ends_with(object_key, '.json')
"""

# Row counts of the seven tables of a full load and build from the raw lines.
RUN_ETL_SQL = f"""
WITH se AS ({LOAD_STAGING_EVENTS_SQL}),
ss AS ({LOAD_STAGING_SONGS_SQL}),
facts AS (
  SELECT DISTINCT e.ts, e.userId, e.level, s.song_id, s.artist_id, e.session_id, e.location, e.userAgent
  FROM se e JOIN ss s ON e.song = s.title AND e.artist = s.artist_name WHERE e.page = 'NextSong'
)
SELECT 'staging_events' AS table_name, (SELECT COUNT(*) FROM se) AS row_count
UNION ALL SELECT 'staging_songs', (SELECT COUNT(*) FROM ss)
UNION ALL SELECT 'songplays', (SELECT COUNT(*) FROM facts)
UNION ALL SELECT 'users', (SELECT COUNT(*) FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM se WHERE page = 'NextSong'))
UNION ALL SELECT 'songs', (SELECT COUNT(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM ss))
UNION ALL SELECT 'artists', (SELECT COUNT(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM ss))
UNION ALL SELECT 'time', (SELECT COUNT(DISTINCT ts) FROM facts)
"""

# Top-level keys of the log objects: JSON type of their values and how often they are present.
INFER_EVENT_SCHEMA_SQL = (
    _duck_lines("log_lines")
    + """, kv AS (
  SELECT unnest(json_keys(t)) AS field, t FROM v WHERE ok
), typed AS (
  SELECT field, json_type(t, '$."' || field || '"') AS ty, json_extract(t, '$."' || field || '"')::VARCHAR AS raw FROM kv
), k AS (
  SELECT field,
         CASE WHEN ty = 'NULL' THEN 'null'
              WHEN ty = 'BOOLEAN' THEN 'boolean'
              WHEN ty = 'VARCHAR' THEN 'string'
              WHEN ty = 'BIGINT' OR (ty = 'UBIGINT' AND TRY_CAST(raw AS BIGINT) IS NOT NULL) THEN 'int64'
              WHEN ty IN ('UBIGINT', 'DOUBLE') AND regexp_full_match(raw, '-?[0-9]+') THEN 'big'
              WHEN ty IN ('UBIGINT', 'DOUBLE') THEN 'fraction'
              ELSE 'other' END AS kind
  FROM typed
)
SELECT field,
       CASE WHEN COUNT(*) FILTER (WHERE kind <> 'null') = 0 THEN 'string'
            WHEN COUNT(*) FILTER (WHERE kind = 'int64') = COUNT(*) FILTER (WHERE kind <> 'null') THEN 'bigint'
            WHEN COUNT(*) FILTER (WHERE kind IN ('int64', 'big', 'fraction')) = COUNT(*) FILTER (WHERE kind <> 'null')
                 AND COUNT(*) FILTER (WHERE kind = 'fraction') > 0 THEN 'double'
            WHEN COUNT(*) FILTER (WHERE kind = 'boolean') = COUNT(*) FILTER (WHERE kind <> 'null') THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       COUNT(*) FILTER (WHERE kind <> 'null') AS non_null,
       COUNT(*) AS present
FROM k GROUP BY field
"""
)

# Seven empty tables after a reset.
CREATE_STAR_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, CAST(0 AS BIGINT) AS row_count" for s in CREATE_ORDER
)
