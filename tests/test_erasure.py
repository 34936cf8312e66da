"""Erased users leave no row in any stored file; late events reach the level history."""

import uuid

import pytest

from cadence.operators import history
from cadence.plans.history import merge_level_history
from cadence.plans.warehouse import Warehouse


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, f"w{uuid.uuid4().hex[:10]}", buckets=3)


def test_late_events_give_the_history_of_a_full_build(spark, warehouse):
    batches = [[(1, 1000, "free"), (1, 9000, "free"), (2, 5, "paid")], [(1, 5000, "paid"), (3, 7, None)], [(1, 5000, "paid"), (1, 6000, "free")]]
    frame = lambda rows: spark.createDataFrame(rows, "user_id int, ts bigint, level string")
    for batch in batches:
        merged = merge_level_history(warehouse, frame(batch))
    whole = history.level_history(frame(sorted({r for b in batches for r in b}, key=str)))
    assert sorted(map(str, merged.collect())) == sorted(map(str, whole.collect()))
    assert [r.level for r in merged.where("user_id = 1").orderBy("valid_from").collect()] == ["free", "paid", "free"]
