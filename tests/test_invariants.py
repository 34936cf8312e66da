"""Properties the model keeps whatever the input layout."""

from pyspark.sql import functions as F

from cadence.functions.keys import surrogate_key
from cadence.operators import model
from cadence.plans import history
from cadence.plans.inputs import staged_events, staged_songs
from cadence.plans.warehouse import Warehouse
from tests.compare import data_dir


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_duplicated_and_repartitioned_input_changes_nothing(spark):
    root = data_dir("sf0.001")
    events, songs = staged_events(spark, root), staged_songs(spark, root)
    doubled = events.unionByName(events).repartition(13)
    songs2 = songs.unionByName(songs).repartition(5)
    assert _sorted(model.songplay_facts(events, songs)) == _sorted(model.songplay_facts(doubled, songs2))
    assert _sorted(model.build_users(events)) == _sorted(model.build_users(doubled))
    assert _sorted(model.build_artists(songs)) == _sorted(model.build_artists(songs2))


def test_surrogate_ids_are_one_to_n(spark):
    df = spark.range(0, 1000).select((F.col("id") % 97).alias("a"), (F.col("id") % 13).alias("b")).distinct()
    ids = [r.k for r in surrogate_key(df, "k", buckets=7).collect()]
    assert sorted(ids) == list(range(1, df.count() + 1))
    again = {tuple(r) for r in surrogate_key(df.repartition(3), "k", buckets=7).collect()}
    assert again == {tuple(r) for r in surrogate_key(df, "k", buckets=7).collect()}


def test_time_holds_exactly_the_fact_times(spark):
    root = data_dir("sf0.001")
    facts = model.songplay_facts(staged_events(spark, root), staged_songs(spark, root))
    times = model.build_time(facts)
    assert times.count() == facts.select("start_time").distinct().count()
    assert facts.join(times, "start_time", "left_anti").count() == 0


def test_merge_increment_equals_full_build_and_keeps_ids(spark):
    root = data_dir("sf0.001")
    wh = Warehouse(spark, database="test_merge_increment")
    merged = history.merge_songplays_increment(spark, root, wh)
    full = model.songplay_facts(staged_events(spark, root), staged_songs(spark, root))
    cols = model.FACT_COLUMNS
    assert _sorted(merged.select(*cols)) == _sorted(full)
    n = merged.count()
    assert merged.select("songplay_id").distinct().count() == n
    times = wh.table("time")
    assert merged.join(times, "start_time", "left_anti").count() == 0


def test_rerun_replaces_tables(spark):
    from cadence.plans import model as jobs

    root = data_dir("sf0.001")
    wh = Warehouse(spark, database="test_rerun")
    first = jobs.build_users(spark, root, wh).count()
    second = jobs.build_users(spark, root, wh).count()
    assert first == second


def test_merge_keeps_existing_ids_and_numbers_new_ones_above(spark):
    from cadence.plans.inputs import listen_events

    root = data_dir("sf0.001")
    wh = Warehouse(spark, database="test_merge_ids")
    merged = history.merge_songplays_increment(spark, root, wh)
    events = listen_events(spark, root)
    earlier = model.stage_listen_events(events.where(F.col("arrived_at") < F.lit(history.INCREMENT_CUTOFF)))
    existing = model.build_songplays(earlier, staged_songs(spark, root), buckets=wh.buckets)
    cols = model.FACT_COLUMNS
    key = lambda r: tuple((v is None, str(v)) for v in (r[c] for c in cols))
    before = {key(r): r.songplay_id for r in existing.collect()}
    top = max(before.values(), default=0)
    for r in merged.collect():
        if key(r) in before:
            assert r.songplay_id == before[key(r)]
        else:
            assert r.songplay_id > top
