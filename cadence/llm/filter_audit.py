"""What each quality filter removes, alone and after others, in every order in which they can be applied.

Documents are counted by the set of filters that they fail, so all orders are
worked out from a few counts per part of the corpus.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.term_matrix import document_term_matrix, row_totals

FILTERS = "ABCDE"


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed): ``failed`` has bit i set if a document fails filter i of ``FILTERS``.

    A: under 200 words.  B: under half of the words are distinct.  C: over 3 % of
    the characters are capitals A to Z.  D: a character of ``#$%&*|``.  E: the same
    text as a document with a smaller id.  ``docs`` has (doc_id, text, part); a null
    text is empty, a document without an id repeats none and is repeated by none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    docs = docs.select(
        "doc_id",
        "part",
        F.sha2(text, 256).alias("digest"),
        (100 * capitals.cast("long") > 3 * F.length(text).cast("long")).alias("C"),
        text.rlike("[#$%&*|]").alias("D"),
        text.alias("text"),
    )
    # Originals are joined by id, which spreads them, and not by digest, which many copies share.
    originals = docs.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("original", F.lit(True))
    rows = row_totals(document_term_matrix(docs)).join(originals, ["doc_id", "digest"], "left")
    fails = [
        F.col("words") < 200,
        100 * F.col("distinct") < 50 * F.col("words"),
        F.col("C"),
        F.col("D"),
        F.col("original").isNull() & F.col("doc_id").isNotNull(),
    ]
    bits = sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))
    return rows.select("doc_id", "part", bits.alias("failed"))


def audit_orders(failed: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, with how many documents that step keeps and removes.

    ``failed`` has (doc_id, part, failed), ``labels`` (doc_id, quality, toxic);
    repeated labels of a document count if any of them is 1.  ``redundant``
    documents fail the step's filter but were removed before, ``unique_fails`` fail
    no other filter, and ``shapley`` sums up what the filter removes over all orders.
    """
    labels = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("bad"))
    count = lambda flag: F.count(F.when(F.col(flag), 1))
    sets = (
        failed.join(labels, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(F.count(F.lit(1)).alias("n"), count("good").alias("good"), count("bad").alias("bad"))
    )
    parts = sets.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "bad")).alias("sets"))
    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    steps = parts.select("part", "sets", F.explode(orders).alias("filter_order")).select(
        "*", F.posexplode(F.split("filter_order", "")).alias("before", "name")
    )
    bit = lambda name: F.call_function("shiftleft", F.lit(1), F.instr(F.lit(filters), name) - 1)
    before = F.slice(F.split("filter_order", ""), 1, F.col("before"))
    steps = steps.withColumns({"own": bit(F.col("name")), "earlier": F.aggregate(before, F.lit(0), lambda bits, name: bits + bit(name))})

    def total(which, value=lambda s: s["n"]) -> Column:
        return F.aggregate(F.filter("sets", which), F.lit(0).cast("long"), lambda sum_, s: sum_ + value(s))

    fails = lambda s: s["failed"].bitwiseAND(F.col("own")) != 0
    left = lambda s: s["failed"].bitwiseAND(F.col("earlier")) == 0
    removed = lambda s: fails(s) & left(s)
    # Of n! orders, a filter comes first among the k that a document fails in one of k.
    share = lambda s: s["n"] * (factorial(len(filters)) / F.bit_count(s["failed"])).cast("long")
    return steps.select(
        "part",
        "filter_order",
        (F.col("before") + 1).alias("step"),
        total(lambda s: left(s) & ~fails(s)).alias("kept"),
        total(removed).alias("removed"),
        total(lambda s: fails(s) & ~left(s)).alias("redundant"),
        total(lambda s: s["failed"] == F.col("own")).alias("unique_fails"),
        total(removed, lambda s: s["good"]).alias("good_lost"),
        total(removed, lambda s: s["bad"]).alias("toxic_lost"),
        total(fails, share).alias("shapley"),
    )
