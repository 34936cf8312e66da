import re
from collections import Counter

import numpy as np

from cadence.llm.near_documents import dart_signatures, near_duplicate_classes
from tests.llm.made_up import prose


def bag(text):
    words = re.findall(r"\w+", text.lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    common = sum((a & b).values())
    return common / (sum(a.values()) + sum(b.values()) - common)


def brute_force(texts):
    """Smallest index reachable over links of at least 0.8, or of equal wordless texts."""
    bags = [bag(t or "") for t in texts]
    linked = lambda i, j: texts[i] is not None and texts[j] is not None and (
        similarity(bags[i], bags[j]) >= 0.8 if bags[i] and bags[j] else texts[i] == texts[j]
    )
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if linked(i, j) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return dict(enumerate(group))


def changed(text, every, seed):
    words = text.split()
    for i in range(seed % every, len(words), every):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def test_classes_match_brute_force(documents):
    base = prose(150, 1)
    texts = [
        base, base.upper() + "!", None, None, "", "", "?!", "?!", "one two", "One, two", "la " * 200, "la " * 170, "la " * 90,
        *[changed(base, 40 + 7 * (i % 8), i) for i in range(40)],
        *[prose(60, 100 + i) for i in range(10)],
    ]
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(texts)).collect()}
    assert found == brute_force(texts)


def test_repeated_rows_share_a_class_and_rows_without_id_are_left_out(spark):
    rows = [(3, prose(20, 1)), (3, prose(20, 1)), (None, prose(20, 1)), (5, prose(20, 1))]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.class_id, r.kept) for r in found) == [(3, 3, True), (3, 3, True), (5, 3, False)]


def test_empty_table(documents):
    assert near_duplicate_classes(documents(["a"]).limit(0)).count() == 0


def test_signatures_agree_as_often_as_weights_overlap():
    elements = np.tile(np.arange(1, 41, dtype=np.uint64), 2)
    counts = np.array([3] * 40 + [1] * 20 + [5] * 20)
    signature = dart_signatures(elements, counts, np.repeat([0, 1], 40), 2, 4096)
    expected = np.minimum(counts[:40], counts[40:]).sum() / np.maximum(counts[:40], counts[40:]).sum()
    assert abs((signature[0] == signature[1]).mean() - expected) < 0.03
