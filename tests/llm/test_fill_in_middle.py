import re

import numpy as np
from pyspark.sql import functions as F

from cadence.llm.fill_in_middle import Chunks, chunk_ends, draws, fill_in_middle, restore
from tests.llm.made_up import prose

ODD = [None, "", "\n", "\n\n\n", "one line", "ends\n", "é\n漢字 😀\nx", "a<P>b\nc", "a<\nS>b\n", "x\r\ny"]


def long_text(seed):
    return "".join(prose(12, seed + i) + "\n" * (i % 3) for i in range(300))


def expected(text, drawn, percent=100, suffix_first=50):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    if not text or drawn[2] % 100 >= percent or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in drawn[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if drawn[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_cutting_by_pattern_and_restores(documents):
    shared = long_text(1)
    texts = [*ODD, *[long_text(1000 * i) for i in range(5)], *[f"{prose(i, i)}\n{shared}" for i in range(20)]]
    docs = documents(texts).repartition(3)
    for options in ({}, {"percent": 50, "suffix_first": 20, "seed": 3}):
        parts = fill_in_middle(F.col("text"), F.col("doc_id"), **options)
        seed = options.pop("seed", 7)
        found = docs.select("text", draws(F.col("doc_id"), seed).alias("drawn"), parts.alias("parts"))
        found = found.withColumn("back", restore(F.col("parts.output"), F.col("parts.form"))).collect()
        assert len(found) == len(texts)
        for r in found:
            assert tuple(r.parts) == expected(r.text or "", r.drawn, **options)
            assert r.back == (r.text or "")


def test_null_keys_and_empty_tables(documents):
    docs = documents(["a\nb\n"]).withColumn("doc_id", F.lit(None).cast("long"))
    parts = fill_in_middle(F.col("text"), F.col("doc_id"))
    assert docs.select(parts.alias("p")).first().p.form in ("psm", "spm")
    assert docs.limit(0).select(parts).count() == 0


def test_shared_passages_have_equal_chunks():
    shared = long_text(7).encode()
    texts = [b"x" * 777 + shared, b"another start " * 30 + shared]
    bounds = np.cumsum([0, *map(len, texts)])
    joined = b"".join(texts)
    cuts = [0, *chunk_ends(np.frombuffer(joined, np.uint8), bounds).tolist()]
    chunks = [joined[a:b] for a, b in zip(cuts, cuts[1:])]
    assert b"".join(chunks) == joined
    chunks_of_both = Chunks()
    list(chunks_of_both.documents(texts))
    assert len(chunks_of_both.known) < 0.6 * len(chunks)
