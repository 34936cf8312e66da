import re
from collections import Counter, defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from cadence.llm.filter_audit import audit_orders, failed_filters
from cadence.llm.term_matrix import document_term_matrix, row_totals, segments
from tests.llm.made_up import prose

ODD = [None, "", "", " ", "a\tb c\x0bd\x1ce", "A B", "X" * 10, "a | b", "word " * 250, prose(250, 1), prose(250, 1), "É " * 300]


def test_matrix_holds_the_word_counts_of_every_text(documents):
    texts = [*ODD, *[prose(30 + i, i % 7) for i in range(40)]]
    shards = document_term_matrix(documents(texts).drop("lang"), most_words=500).collect()
    assert len(shards) > 3
    names, seen = {}, set()
    for shard in shards:
        for i, row in enumerate(shard.rows):
            cells = slice(shard.bounds[i], shard.bounds[i + 1])
            wanted = Counter(re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or ""))
            assert sorted(shard.counts[cells]) == sorted(wanted.values())
            assert len(set(shard.terms[cells])) == len(wanted)
            seen.add(row.doc_id)
            if len(wanted) == 1:
                names.setdefault(*wanted, set()).update(shard.terms[cells])
    assert seen == set(range(len(texts)))
    assert all(len(terms) == 1 for terms in names.values())


def test_equal_words_have_equal_numbers_in_all_shards(documents):
    shards = document_term_matrix(documents(["b a", "c b", "a c", "b"]).repartition(4), most_words=1).collect()
    terms = {row.doc_id: set(s.terms[s.bounds[i] : s.bounds[i + 1]]) for s in shards for i, row in enumerate(s.rows)}
    assert len(set.union(*terms.values())) == 3
    assert terms[0] & terms[1] == terms[3] and len(terms[0] & terms[2]) == len(terms[1] & terms[2]) == 1


def test_segments_keep_words_whole():
    text = b"ab  cde f " * 50 + b"x" * 100
    parts = list(segments(text, 7))
    assert len(parts) > 10
    assert b"".join(parts) == text
    assert [w for part in parts for w in part.split()] == text.split()


def test_totals_without_other_columns(documents):
    found = row_totals(document_term_matrix(documents(["a a b", None]).select("text")))
    assert sorted((r.words, r.distinct) for r in found.collect()) == [(0, 0), (3, 2)]
    assert row_totals(document_term_matrix(documents(["a"]).limit(0))).count() == 0


def brute_force(rows, labels):
    """Applies all orders of the filters to every document, one after another."""
    seen, failing = set(), []
    for i, text, part in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)]
        fails += [bool(re.search(r"[#$%&*|]", text)), text in seen]
        seen.add(text)
        failing.append((part, {name for name, fail in zip("ABCDE", fails) if fail}, *labels.get(i, (0, 0))))
    out = defaultdict(lambda: [0] * 7)
    for order in permutations("ABCDE"):
        for part, fails, good, toxic in failing:
            gone = False
            for step, name in enumerate(order, 1):
                counts = out[part, "".join(order), step]
                removed = name in fails and not gone
                counts[1] += removed
                counts[2] += name in fails and gone
                counts[3] += fails == {name}
                counts[4] += removed and good == 1
                counts[5] += removed and toxic == 1
                gone = gone or removed
                counts[0] += not gone
    shapley = Counter()
    for (part, order, step), counts in out.items():
        shapley[part, order[step - 1]] += counts[1]
    for (part, order, step), counts in out.items():
        counts[6] = shapley[part, order[step - 1]]
    return {key: tuple(counts) for key, counts in out.items()}


def test_audit_equals_applying_every_order(spark, documents):
    texts = [*ODD, *[prose(150 + 9 * i, i) + ("$" if i % 3 else " ABCDEFGH" * 9) for i in range(15)], *ODD]
    parts = ["aa", "bb", ""]
    docs = documents(texts, [parts[i % 3] or None for i in range(len(texts))]).withColumn("part", F.coalesce("lang", F.lit("")))
    labels = {i: (i % 2, i % 5 == 0) for i in range(0, len(texts), 2)}
    labelled = spark.createDataFrame([(i, int(a), int(b)) for i, (a, b) in labels.items()] + [(0, None, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = audit_orders(failed_filters(docs), labelled).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == brute_force([(i, t or "", parts[i % 3]) for i, t in enumerate(texts)], labels)
    assert len(found) == 3 * 120 * 5


def test_rows_without_id_and_empty_tables(spark, documents):
    docs = documents(["a", "a", "a"]).withColumn("doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id"))).withColumn("part", F.lit("x"))
    assert sorted((r.doc_id or 0, r.failed >> 4) for r in failed_filters(docs).collect()) == [(0, 0), (1, 0), (2, 1)]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_orders(failed_filters(docs.limit(0)), labels).count() == 0
