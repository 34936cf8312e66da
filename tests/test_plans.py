"""Physical plan shape: pushdown, no Python in the hot path, co-located bucketed joins."""

from pyspark.sql import functions as F

from cadence.operators import model
from cadence.plans import reports
from cadence.plans.inputs import staged_events, staged_songs
from cadence.plans.warehouse import Warehouse
from cadence.specs import SONGPLAYS, SONGS
from tests.compare import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    root = data_dir("sf0.001")
    plan = _plan(model.songplay_facts(staged_events(spark, root), staged_songs(spark, root)))
    assert "EqualTo(page,NextSong)" in plan
    scans = [line for line in plan.split("\n") if "listen_events.parquet" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema:")[1]
        assert "registration" not in schema and "arrived_at" not in schema and "auth" not in schema


def test_reports_read_only_what_they_need_of_the_stored_star(spark):
    plan = _plan(reports.top_songs(spark, data_dir("sf0.001")))
    assert "listen_events" not in plan and "song_records" not in plan
    schemas = {line.split("ReadSchema: ")[1].split(">")[0] + ">" for line in plan.split("\n") if "ReadSchema:" in line}
    assert schemas == {"struct<user_id:int,song_id:string>", "struct<song_id:string,title:string>"}


def test_no_python_in_the_builders(spark):
    root = data_dir("sf0.001")
    events, songs = staged_events(spark, root), staged_songs(spark, root)
    for df in (model.build_songplays(events, songs), model.build_users(events), model.build_time(model.songplay_facts(events, songs))):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_bucketed_fact_joins_songs_without_exchange(spark):
    root = data_dir("sf0.001")
    wh = Warehouse(spark, database="test_bucketed", buckets=8)
    events, songs = staged_events(spark, root), staged_songs(spark, root)
    wh.write(model.build_songplays(events, songs, buckets=8), SONGPLAYS)
    wh.write(model.build_songs(songs), SONGS)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = wh.table("songplays").join(wh.table("songs"), "song_id")
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_surrogate_key_has_no_global_sort(spark):
    df = spark.range(100).select((F.col("id") % 7).alias("a"))
    from cadence.functions.keys import surrogate_key

    plan = _plan(surrogate_key(df.distinct(), "k"))
    assert "rangepartitioning" not in plan
