"""An ETL whose tables grow load by load: every file is loaded once, whatever stops in between.

The staging tables hold one partition per load, which appears whole or not at all.
Each staged row names its file, so the tables themselves tell which files are
loaded.  The star tables then gain the rows that the new loads give and that they
don't hold yet; repeating that step adds nothing.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.keys import surrogate_key
from cadence.operators import audit, model
from cadence.plans.inputs import LOG_LINES, SONG_LINES, STORE_OBJECTS
from cadence.plans.staging import REJECTED_EVENT_LINES, REJECTED_SONG_LINES, RejectedLinesError, duckdb_load_sql
from cadence.plans.warehouse import Warehouse
from cadence.session import checkpoint_root, ensure_checkpoint_dir
from cadence.sources.files import read_json_paths, read_lines, with_json_paths
from cadence.sources.json_lines import accepted_rows, parse_json_lines, rejected_lines
from cadence.sources.manifest import list_source_files
from cadence.sources.tables import read_table
from cadence.specs import ARTISTS, SONGPLAYS, SONGS, STAGING_EVENTS, STAGING_SONGS, TIME, USERS, TableSpec

STAR = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
#: The staging loads whose rows the star tables hold.
STAR_LOADS = "star_loads"


def stage_files(wh: Warehouse, lines: DataFrame, spec: TableSpec, rejects: str, on_reject: str = "report") -> None:
    """Load the files of ``lines`` (source_file, line_no, line) that ``spec``'s table doesn't hold yet, as one load.

    Rejected lines go to the table ``rejects`` first; ``on_reject="fail"`` raises
    if there are any, and leaves the staging table as it was.
    """
    spark, table = wh.spark, spec.name
    for load in wh.loads(rejects) - wh.loads(table):  # of a load that stopped before its rows appeared
        wh.drop_load(rejects, load)
    for known in (table, rejects):
        if wh.loads(known):
            lines = lines.join(wh.table(known).select("source_file").distinct(), "source_file", "left_anti")
    folder = f"{checkpoint_root(spark)}/parsed-{uuid4()}"
    parse_json_lines(lines, spec).write.parquet(folder)
    parsed = spark.read.parquet(folder)
    if wh.exists(table) and parsed.isEmpty():
        return
    load, refused = uuid4().hex, rejected_lines(parsed)
    wh.add_load(refused, rejects, load)
    if on_reject == "fail" and not refused.isEmpty():
        raise RejectedLinesError(f"{table}: lines were rejected; see {rejects}")
    accepted = accepted_rows(parsed, spec, keep=("source_file",))
    wh.add_load(accepted.hint("rebalance").sortWithinPartitions(spec.distribution_key), table, load)


def _add_missing(wh: Warehouse, rows: DataFrame, spec: TableSpec) -> None:
    """Append the distinct ``rows`` that the table doesn't hold; NULLs are equal."""
    wh.write(wh.conform(rows, spec).subtract(wh.table(spec.name)), spec, mode="append")


def extend_star(wh: Warehouse) -> None:
    """Bring the star tables up to date with the staging tables.

    New facts come from plays of new loads with any song, and from earlier plays
    with songs of new loads.  Stored rows and their ids stay.
    """
    ensure_checkpoint_dir(wh.spark)
    wh.create(STAR)
    done = {r.load for r in wh.table(STAR_LOADS).collect()} if wh.exists(STAR_LOADS) else set()
    events, songs = wh.table(STAGING_EVENTS.name), wh.table(STAGING_SONGS.name)
    loads = {spec.name: wh.loads(spec.name) for spec in (STAGING_EVENTS, STAGING_SONGS)}
    fresh = lambda spec: F.col("load").isin(*(loads[spec.name] - done))
    new_events, new_songs = events.where(fresh(STAGING_EVENTS)), songs.where(fresh(STAGING_SONGS))

    facts = model.songplay_facts(new_events, songs)
    if loads[STAGING_EVENTS.name] & done:
        facts = facts.union(model.songplay_facts(events.where(~fresh(STAGING_EVENTS)), new_songs)).distinct()
    facts = facts.checkpoint()
    stored = wh.table(SONGPLAYS.name)
    top = stored.agg(F.max("songplay_id")).first()[0] or 0
    missing = facts.subtract(stored.select(*facts.columns)).checkpoint()
    wh.write(surrogate_key(missing, "songplay_id", start=top + 1, buckets=wh.buckets), SONGPLAYS, mode="append")
    _add_missing(wh, model.build_users(new_events), USERS)
    _add_missing(wh, model.build_songs(new_songs), SONGS)
    _add_missing(wh, model.build_artists(new_songs), ARTISTS)
    _add_missing(wh, model.build_time(facts), TIME)
    names = sorted(set.union(*loads.values()))
    wh.write_plain(wh.spark.createDataFrame([(name,) for name in names], "load string"), STAR_LOADS)


def load_lines(
    wh: Warehouse, events: DataFrame, songs: DataFrame, event_spec: TableSpec = STAGING_EVENTS, append: bool = True, on_reject: str = "report"
) -> None:
    """Stage the files of both kinds that are not loaded yet and extend the star tables; without ``append``, start anew."""
    if not append:
        for table in (STAR_LOADS, REJECTED_EVENT_LINES, REJECTED_SONG_LINES, *(s.name for s in (*STAR, STAGING_EVENTS, STAGING_SONGS))):
            wh.forget(table)
    stage_files(wh, events, event_spec, REJECTED_EVENT_LINES, on_reject)
    stage_files(wh, songs, STAGING_SONGS, REJECTED_SONG_LINES, on_reject)
    extend_star(wh)


def run_etl_from_files(
    spark: SparkSession, folder: str, json_paths: str, warehouse: Warehouse | None = None, append: bool = False, on_reject: str = "report"
) -> DataFrame:
    """Run the whole ETL on the JSON files under ``folder``; returns the stored songplays.

    Events are all ``.json`` files below ``log_data``, songs those below
    ``song_data``.  The file ``json_paths`` lists one JSON path per column of
    ``staging_events``, in its order; song keys match column names.  With
    ``append``, only files that are not loaded yet are, and tables only grow.
    """
    wh = warehouse or Warehouse.for_source(spark, folder, purpose="files")
    spec = with_json_paths(STAGING_EVENTS, read_json_paths(spark, json_paths))
    events, songs = (read_lines(spark, folder, prefix=prefix) for prefix in ("log_data", "song_data"))
    load_lines(wh, events, songs, spec, append, on_reject)
    return wh.table(SONGPLAYS.name)


def _row_counts(wh: Warehouse, name: str) -> DataFrame:
    tables = (STAGING_EVENTS, STAGING_SONGS, *STAR)
    counts = [wh.table(s.name).agg(F.count(F.lit(1)).alias(name)).select(F.lit(s.name).alias("table_name"), name) for s in tables]
    return audit.union_all(counts)


def run_etl_append(spark: SparkSession, root: str, warehouse: Warehouse | None = None, since: str = "2026-04-10") -> DataFrame:
    """Fill a warehouse with the files written before ``since``, then append all others; reports what each table gained.

    (table_name, rows_before, rows_added) for the two staging and five star tables.
    """
    wh = warehouse or Warehouse.for_source(spark, root, purpose="appended")
    objects = read_table(spark, root, STORE_OBJECTS)
    earlier = F.col("last_modified") < F.lit(since).cast(objects.schema["last_modified"].dataType)

    def lines(table: str, files: DataFrame) -> DataFrame:
        return read_table(spark, root, table).join(files.select(F.col("object_key").alias("source_file")), "source_file", "left_semi")

    first, every = list_source_files(objects.where(earlier)), list_source_files(objects)
    load_lines(wh, lines(LOG_LINES, first), lines(SONG_LINES, first), append=False)
    before = _row_counts(wh, "rows_before").checkpoint()
    load_lines(wh, lines(LOG_LINES, every), lines(SONG_LINES, every))
    after = _row_counts(wh, "rows_after")
    return before.join(after, "table_name").select("table_name", "rows_before", (F.col("rows_after") - F.col("rows_before")).alias("rows_added"))


def _star_rows_sql(files: str) -> str:
    """DuckDB SQL: rows of the seven tables of an ETL over all lines of the given files."""
    listed = f"WHERE source_file IN (SELECT object_key FROM store_objects WHERE ends_with(object_key, '.json') AND {files})"
    return f"""
  WITH se AS MATERIALIZED ({duckdb_load_sql(STAGING_EVENTS, "log_lines", where=listed + " AND starts_with(source_file, 'log_data/')")}),
  ss AS MATERIALIZED ({duckdb_load_sql(STAGING_SONGS, "song_lines", where=listed + " AND starts_with(source_file, 'song_data/')")}),
  facts AS (
    SELECT DISTINCT e.ts, e.userId, e.level, s.song_id, s.artist_id, e.session_id, e.location, e.userAgent
    FROM se e JOIN ss s ON e.song = s.title AND e.artist = s.artist_name WHERE e.page = 'NextSong'
  )
  SELECT 'staging_events' AS table_name, COUNT(*) AS n FROM se
  UNION ALL SELECT 'staging_songs', COUNT(*) FROM ss
  UNION ALL SELECT 'songplays', COUNT(*) FROM facts
  UNION ALL SELECT 'users', COUNT(*) FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM se WHERE page = 'NextSong')
  UNION ALL SELECT 'songs', COUNT(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM ss)
  UNION ALL SELECT 'artists', COUNT(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM ss)
  UNION ALL SELECT 'time', COUNT(DISTINCT ts) FROM facts"""


# Rows of each table after a load of the files written before 10 April 2026, and what one load of all files has beyond them.
RUN_ETL_APPEND_SQL = f"""
SELECT a.table_name, a.n AS rows_before, b.n - a.n AS rows_added
FROM ({_star_rows_sql("last_modified < TIMESTAMP '2026-04-10'")}) a JOIN ({_star_rows_sql("true")}) b USING (table_name)
"""

# The facts of an ETL over all log and song lines, without their free ids.
ETL_FACTS_SQL = f"""
WITH se AS ({duckdb_load_sql(STAGING_EVENTS, "log_lines")}), ss AS ({duckdb_load_sql(STAGING_SONGS, "song_lines")})
SELECT DISTINCT e.ts AS start_time, e.userId AS user_id, e.level, s.song_id, s.artist_id, e.session_id, e.location, e.userAgent AS user_agent
FROM se e JOIN ss s ON e.song = s.title AND e.artist = s.artist_name WHERE e.page = 'NextSong'
"""
