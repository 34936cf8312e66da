import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm.passages import Sequence, agree, repeated_passages, without_spans
from tests.llm.made_up import prose


def test_finds_passages_wherever_they_stand(documents):
    passages = [prose(55, i) for i in range(8)]
    texts = [prose(100, 1000), None, "", *[f"{prose(30 + i, 100 + i)} {passages[i % 8]}, {prose(20, 200 + i)}" for i in range(24)]]
    found = repeated_passages(documents(texts)).collect()
    assert {r.doc_id for r in found if r.kept} == set(range(3, 11))
    assert {r.doc_id for r in found if not r.kept} == set(range(11, 27))
    for r in found:
        assert texts[r.doc_id][r.begin : r.end] in passages[(r.doc_id - 3) % 8]
        assert r.kept_doc_id == 3 + (r.doc_id - 3) % 8


def test_finds_every_copy_of_over_50_words_whole(documents):
    passages = [prose(51 + i % 5, 5000 + i) for i in range(150)]
    texts = passages + [f"{prose(40, 7000 + i)} {passage} {prose(40, 8000 + i)}" for i, passage in enumerate(passages)]
    found = {(r.doc_id, texts[r.doc_id][r.begin : r.end]) for r in repeated_passages(documents(texts)).collect()}
    assert {(i, passages[i % 150]) for i in range(300)} <= found


def test_leaves_phrases_of_up_to_50_words(documents):
    texts = [f"{prose(60, 300 + i)} {prose(n, n)} {prose(60, 400 + i)}" for i, n in enumerate([12, 12, 30, 30, 50, 50])]
    assert repeated_passages(documents(texts)).count() == 0


def changed_copy(text, changes, seed):
    """The text with single words changed, left out or added anywhere."""
    rng, words = random.Random(seed), text.split()
    for nth, at in enumerate(sorted(rng.sample(range(len(words)), changes), reverse=True)):
        words[at : at + 1] = [["changed"], [], [words[at], "added"]][(seed + nth) % 3 if changes > 1 else 0]
    return " ".join(words)


@pytest.mark.parametrize(("size", "changes", "least"), [(80, 1, 0.9), (200, 4, 0.95), (400, 12, 0.95)])
def test_finds_changed_copies(documents, size, changes, least):
    originals = [prose(size, 90_000 + seed) for seed in range(60)]
    copies = [f"{prose(40, i)} {changed_copy(text, changes, i)} {prose(40, 500 + i)}" for i, text in enumerate(originals)]
    found = repeated_passages(documents(originals + copies)).where("not kept").collect()
    assert all(r.kept_doc_id == r.doc_id - 60 for r in found)
    words = Counter()
    for r in found:
        words[r.doc_id] += r.words
    assert sum(n >= 0.6 * size for n in words.values()) >= least * 60


def shared_words(one, other):
    """Words of ``other`` that lie in runs of over 50 words which ``one`` holds too."""
    runs = {tuple(one[i : i + 51]) for i in range(len(one) - 50)}
    return {i for j in range(len(other) - 50) if tuple(other[j : j + 51]) in runs for i in range(j, j + 51)}


def test_equals_comparing_all_pairs(documents):
    rng = random.Random(8)
    parts = [prose(rng.choice([20, 45, 51, 60, 90, 300]), 400 + i) for i in range(12)]
    texts = [" ".join(f"{prose(rng.randint(0, 40), 1000 * i + k)} {rng.choice(parts)}" for k in range(rng.randint(0, 4))) for i in range(40)]
    found = {}
    for r in repeated_passages(documents(texts)).where("not kept").collect():
        words = range(len(texts[r.doc_id][: r.begin].split()), len(texts[r.doc_id][: r.end].split()))
        found.setdefault(r.doc_id, set()).update(words)
    for i, text in enumerate(texts):
        wanted = set().union(*(shared_words(other.split(), text.split()) for other in texts[:i]))
        assert found.get(i, set()) == wanted


def test_finds_passages_around_a_phrase_that_an_earlier_document_has_alone(documents):
    texts, wanted = [], set()
    for i in range(20):
        phrase = prose(40, 20_000 + i)
        passage = f"{prose(i % 13, 21_000 + i)} {phrase} {prose(12 - i % 13, 22_000 + i)}".strip()
        around = lambda text, k, i=i: f"{prose(30, 23_000 + 10 * i + k)} {text} {prose(30, 24_000 + 10 * i + k)}"
        if i % 2:  # the earlier document has the phrase alone, then the passage too
            texts += [f"{around(phrase, 0)} {around(passage, 1)}", around(passage, 2)]
        else:
            texts += [around(phrase, 0), around(passage, 1), around(passage, 2)]
        wanted |= {(len(texts) - 2, passage), (len(texts) - 1, passage)}
    assert {(r.doc_id, texts[r.doc_id][r.begin : r.end]) for r in repeated_passages(documents(texts)).collect()} == wanted


def test_finds_changed_passages_around_a_phrase_that_earlier_documents_have_alone(documents):
    texts, wanted = [], {}
    for i in range(12):
        around = lambda text, k, i=i: f"{prose(30, 33_000 + 10 * i + k)} {text} {prose(30, 34_000 + 10 * i + k)}"
        phrase, before, after = prose(30, 30_000 + i), prose(14, 31_000 + i), prose(14, 32_000 + i)
        passage = f"{before} {phrase} {after}"
        words = passage.split()
        words[7], words[50] = "changed", "words"  # so no more than 42 words in a row are equal
        texts += [around(phrase, 0), around(f"{phrase} {prose(9, 35_000 + i)}", 1), around(passage, 2), around(" ".join(words), 3)]
        wanted[len(texts) - 1] = len(texts) - 2
    found = repeated_passages(documents(texts)).where("not kept").collect()
    assert {r.doc_id: r.kept_doc_id for r in found} == wanted
    assert all(r.words == 58 for r in found)


def test_walks_through_small_changes_to_the_edge():
    numbers = lambda *parts: Sequence(np.concatenate([np.asarray(part, np.uint32) for part in parts]))
    x = numbers(range(100))
    changed = numbers(range(40), [7, 7], range(41, 70), range(500, 600))
    assert agree(x, x) == (100, 100)
    assert agree(x, changed) == (70, 71)
    assert agree(x.before(60), changed.before(61)) == (60, 61)
    assert agree(numbers([]), x) == agree(x, numbers(range(1000, 1100))) == (0, 0)


def test_empty_table(documents):
    assert repeated_passages(documents(["a"]).limit(0)).count() == 0


def test_cuts_spans_from_text(spark):
    df = spark.createDataFrame([("äbcdef", [(1, 3), (4, 5)]), ("äbcdef", [(0, 4), (1, 2), (3, 5)]), ("ab", None), (None, None)], "t string, s array<struct<begin:int,end:int>>")
    assert [r[0] for r in df.select(without_spans(F.col("t"), F.col("s"))).collect()] == ["ädf", "f", "ab", None]
