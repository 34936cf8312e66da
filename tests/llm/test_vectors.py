import numpy as np
import pytest

from cadence.llm.near_vectors import near_duplicate_vectors
from cadence.llm.top_k import top_k

VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    noisy = base[rng.integers(0, 60, 400) // 3] + rng.normal(size=(400, 16)) * 0.05
    return np.concatenate([base, noisy]).astype(np.float32)


ODD = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, [], 1), (1004, [1.0, None], 1), (1005, [1.0, 2.0], 1)]


def test_links_match_brute_force(spark, vectors):
    labels = [i % 2 if i % 50 else None for i in range(len(vectors))]
    rows = [(i, v.tolist(), labels[i]) for i, v in enumerate(vectors)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows + rows[:5] + ODD, VECTORS), list_size=100, block=64).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    linked = (unit @ unit.T >= 0.98) & same
    np.fill_diagonal(linked, False)
    component = np.arange(len(vectors))
    for _ in component:
        component = np.minimum(component, np.where(linked, component[None], len(vectors)).min(1))
    pairs = linked.sum()
    assert pairs > 1000
    assert sum(found[i].n_links for i in range(len(vectors))) >= 0.99 * pairs
    assert all(found[i].n_links <= linked[i].sum() for i in range(len(vectors)))
    assert np.mean([found[i].component_id == component[i] for i in range(len(vectors))]) > 0.99
    assert all(found[i].n_links == 0 and found[i].kept for i, *_ in ODD)


def test_no_link_between_lists_is_lost(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(1000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    base[:, :2] *= 4  # so that lists part along two directions
    copies = base.copy()
    copies[:, :2] += rng.normal(size=(1000, 2)) * 0.12  # and copies differ in the same two
    points = np.concatenate([base, copies]).astype(np.float32)
    found = near_duplicate_vectors(spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(points)], VECTORS), list_size=100).collect()
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.98
    assert linked.sum() > 2500
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate((linked.sum(1) - 1).tolist()))


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    values = rng.integers(-4, 5, (300, 6))  # few distinct scores, so many ties
    values[7] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    items = spark.createDataFrame([*rows, rows[3], (None, [1] * 6), (900, None), (901, []), (902, [1])], "vec_id long, values array<long>")
    found = {}
    for r in top_k(items.where("vec_id % 7 = 0"), items, k=10, block=64).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 300, 7):
        scores = values @ values[q]
        assert found[q] == [(i, scores[i]) for i in np.lexsort((np.arange(300), -scores)) if i != q][:10]
    assert set(found) == set(range(0, 300, 7))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert near_duplicate_vectors(empty).count() == 0
    items = spark.createDataFrame([], "vec_id long, values array<long>")
    assert top_k(items, items).count() == 0


def test_scores_beyond_64_bits_count_as_the_largest(spark):
    largest = 2**63 - 1
    items = spark.createDataFrame([(1, [largest, 1]), (2, [largest, 5]), (3, [-largest, 0]), (4, [1, 1])], "vec_id long, values array<long>")
    found = top_k(items.where("vec_id = 1"), items, k=3).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, largest), (4, largest), (3, -(2**63))]
