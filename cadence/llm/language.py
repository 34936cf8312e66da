"""Language identification: averaged hashed character n-grams under a linear softmax.

The classifier is fitted with stochastic gradient descent in numpy on a bounded
sample of labelled documents.  Since everything after the averaging is linear,
a fitted model is one small table of scores per n-gram bucket, and a text of any
length is scored by averaging rows of that table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.words import mix, slices

UNDETERMINED = "und"
BUCKET_BITS = 16
_LENGTHS = (1, 2, 3, 4)


@cache
def _lowered_letters() -> np.ndarray:
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            table[code] = ord(char.lower()[0])
    return table


def subwords(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, bounds): hashed n-grams of the lower-cased letters of each text, word edges included."""
    joined = "\n".join(text or "" for text in texts) + "\n"
    codes = _lowered_letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    starts = np.concatenate([[0], np.cumsum([len(text or "") + 1 for text in texts])])
    # Runs of other characters count as one word edge.
    keep = codes > 0
    keep[1:] |= codes[:-1] > 0
    kept = np.concatenate([[0], np.cumsum(keep)])[starts]
    codes = codes[keep].astype(np.uint64)
    if not len(codes):
        return np.zeros(0, np.int32), np.zeros(len(starts), np.int64)
    grams = np.zeros((len(codes), len(_LENGTHS)), np.int32)
    value = np.zeros(len(codes), np.uint64)
    alive = np.ones(len(codes), bool)
    before = codes
    for n in range(len(_LENGTHS)):
        value = value * np.uint64(0x9E3779B97F4A7C15) + before + np.uint64(1)
        grams[:, n] = np.where(alive, mix(value) >> np.uint64(64 - BUCKET_BITS), -1)
        # An n-gram reaches back to the edge before its word and no further.
        alive &= (before > 0) if n else True
        before = np.concatenate([[np.uint64(0)], before[:-1]])
    grams = grams.reshape(-1)
    there = grams >= 0
    bounds = np.concatenate([[0], np.cumsum(there)])[kept * len(_LENGTHS)]
    return grams[there], bounds


@dataclass
class LanguageModel:
    """``table[bucket, language]`` holds the scores to average; ``threshold`` is the calibrated rejection."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    threshold: float

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and calibrated probability per text; ``und`` with 0 where there is no letter or no language."""
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if not self.languages:
            return names, scores
        for a, b in slices(texts):
            buckets, bounds = subwords(texts[a:b])
            full = np.flatnonzero(np.diff(bounds))
            full = full[[any(map(str.isalpha, texts[a + i])) for i in full]]
            if not len(full):
                continue
            sizes = np.diff(bounds)[full]
            sums = np.stack([np.add.reduceat(column[buckets], bounds[full]) for column in self.table.T], 1)
            logits = sums / sizes[:, None] + self.bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            odds /= odds.sum(1, keepdims=True)
            for i, best, score in zip(full, odds.argmax(1), odds.max(1), strict=True):
                names[a + i], scores[a + i] = self.languages[best], score
        return names, scores


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit(
    samples: list[tuple[str, np.ndarray]],
    dimensions: int = 16,
    epochs: int = 12,
    rate: float = 0.5,
    false_rejections: float = 0.001,
    seed: int = 7,
) -> LanguageModel:
    """Fit on (language, n-gram buckets) pairs; every fifth pair calibrates probabilities and rejection."""
    samples = [(lang, grams) for lang, grams in samples if len(grams)]
    languages = sorted({lang for lang, _ in samples})
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros(0), 1.0)
    rng = np.random.default_rng(seed)
    samples = [samples[i] for i in rng.permutation(len(samples))]
    target = np.array([languages.index(lang) for lang, _ in samples])
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    weights = rng.normal(0, 0.1, (dimensions, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    held = np.arange(len(samples)) % 5 == 4 if len(samples) >= 10 else np.zeros(len(samples), bool)
    learned = np.flatnonzero(~held)

    def averages(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        grams = np.concatenate([samples[i][1] for i in chosen])
        sizes = np.array([len(samples[i][1]) for i in chosen])
        return np.add.reduceat(vectors[grams], np.cumsum(sizes) - sizes) / sizes[:, None], grams, sizes

    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(learned), max(1, len(learned) // 32)):
            mean, grams, sizes = averages(batch)
            error = _softmax(mean @ weights + bias)
            error[np.arange(len(batch)), target[batch]] -= 1
            back = (error @ weights.T) / sizes[:, None]
            weights -= step * mean.T @ error / len(batch)
            bias -= step * error.mean(0)
            order = np.argsort(grams, kind="stable")
            rows, first = np.unique(grams[order], return_index=True)
            # Sparse gradients: each n-gram's vector takes the full step of its documents.
            vectors[rows] -= 20 * step * np.add.reduceat(np.repeat(back, sizes, 0)[order], first).astype(np.float32)

    checked = np.flatnonzero(held) if held.any() else learned
    logits = np.concatenate([averages(part)[0] @ weights + bias for part in np.array_split(checked, -(-len(checked) // 64))])
    rows = np.arange(len(checked))
    sharpness = np.geomspace(0.1, 10, 41)
    loss = [-np.log(_softmax(logits * s)[rows, target[checked]] + 1e-9).mean() for s in sharpness]
    scale = sharpness[int(np.argmin(loss))]
    chance = 1 / len(languages)
    accepted = np.quantile(_softmax(logits * scale).max(1), false_rejections)
    # Halfway between guessing and the least certain labelled documents.
    threshold = (chance + float(accepted)) / 2 if len(languages) > 1 else 0.0
    return LanguageModel(languages, (vectors @ weights * scale).astype(np.float32), bias * scale, threshold)


def fit_on_documents(
    docs: DataFrame, per_language: int = 1500, grams_per_document: int = 400, text: str = "text", lang: str = "lang", key: str = "doc_id"
) -> LanguageModel:
    """Fit on about ``per_language`` documents of each non-null language, chosen by a hash of ``key``.

    At most ``grams_per_document`` n-grams, spread evenly over the whole text,
    represent a document, so what reaches the driver is bounded by the two
    parameters and the number of languages.
    """
    labelled = docs.where(F.col(lang).isNotNull())
    counts = {r[lang]: r["count"] for r in labelled.groupBy(lang).count().collect()}
    share = F.lit(0.0)
    for name, count in counts.items():
        share = F.when(F.col(lang) == name, min(1.0, per_language / count)).otherwise(share)
    drawn = F.pmod(F.xxhash64(F.col(key), F.lit("language sample")), F.lit(1_000_003)) < share * 1_000_003
    chosen = labelled.where(drawn).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def represent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, out = batch.column(1).to_pylist(), []
            for a, b in slices(texts):
                buckets, bounds = subwords(texts[a:b])
                for i in range(b - a):
                    own = buckets[bounds[i] : bounds[i + 1]]
                    spread = np.linspace(0, len(own) - 1, min(len(own), grams_per_document)).astype(int)
                    out.append(own[spread].astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["lang", "grams"])

    rows = chosen.mapInArrow(represent, "lang string, grams binary").collect() if counts else []
    rows.sort(key=lambda r: (r["lang"], bytes(r["grams"])))
    return fit([(r["lang"], np.frombuffer(r["grams"], "<i4")) for r in rows])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``, judged on the whole text alone.

    A null text or one without letters is ``und``, with score 0 and rejected; so
    is everything if the model knows no language.  Columns that have these names
    are replaced and others pass through, the text only with ``keep_text``; rows
    are never dropped or merged.
    """
    docs = docs.drop("lang_pred", "score", "accepted")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)
    passed = [i for i in range(len(docs.columns)) if keep_text or i != at]
    schema = T.StructType([docs.schema.fields[i] for i in passed])
    schema = schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            names, scores = known.predict(batch.column(at).to_pylist())
            accepted = [n != UNDETERMINED and s >= known.threshold for n, s in zip(names, scores, strict=True)]
            columns = [*(batch.column(i) for i in passed), pa.array(names, pa.string()), pa.array(scores), pa.array(accepted, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """True for the third of documents that is never learned from; a null id is not held out."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1, F.lit(False))
