"""Near-duplicate vectors by product quantisation.

Unit vectors are listed under their nearest coarse centre, and what is left of
each is coded per subspace.  A vector probes its own list and all others that can
hold a neighbour.  Distances looked up from the codes, less the known error of each
code, discard most candidates, and the exact cosine decides the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.linking import components
from cadence.llm.top_k import usable
from cadence.session import ensure_checkpoint_dir


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)


def k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """At most ``k`` centres of ``points``."""
    centres = points[rng.permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        own = nearest(points, centres)
        counts = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


@dataclass
class Quantiser:
    """Coarse ``centres`` and, per subspace (a slice of the dimensions), a codebook for residuals."""

    centres: np.ndarray
    parts: list[slice]
    books: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, subspaces: int = 8, codes: int = 64, seed: int = 5) -> Quantiser:
        rng = np.random.default_rng(seed)
        centres = k_means(sample, lists, rng)
        rest = sample - centres[nearest(sample, centres)]
        edges = np.linspace(0, sample.shape[1], min(subspaces, sample.shape[1]) + 1).astype(int)
        parts = [slice(a, b) for a, b in zip(edges, edges[1:], strict=False)]
        return cls(centres, parts, [k_means(rest[:, p], codes, rng) for p in parts])

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(list, codes, error): error is the distance between a vector and what its codes stand for."""
        own = nearest(vectors, self.centres)
        rest = vectors - self.centres[own]
        codes = np.stack([nearest(rest[:, p], book) for p, book in zip(self.parts, self.books, strict=True)], 1).astype(np.uint8)
        coded = np.concatenate([book[codes[:, i]] for i, book in enumerate(self.books)], 1)
        return own, codes, np.linalg.norm(rest - coded, axis=1)

    def probes(self, vectors: np.ndarray, own: np.ndarray, reach: float) -> np.ndarray:
        """Which lists can hold a neighbour: those whose border lies within ``reach``."""
        squares = (self.centres**2).sum(1) - 2 * vectors @ self.centres.T
        apart = np.sqrt(np.maximum(((self.centres[own][:, None] - self.centres[None]) ** 2).sum(2), 1e-12))
        return (squares - squares[np.arange(len(own)), own][:, None]) / (2 * apart) <= reach

    def distances(self, vectors: np.ndarray, centre: int, codes: np.ndarray) -> np.ndarray:
        """Distance of each vector to what each row of ``codes`` stands for, summed from lookup tables."""
        rest = vectors - self.centres[centre]
        total = np.zeros((len(vectors), len(codes)), np.float32)
        for i, (part, book) in enumerate(zip(self.parts, self.books, strict=True)):
            table = ((rest[:, part][:, None] - book[None]) ** 2).sum(2).astype(np.float32)
            total += table[:, codes[:, i]]
        return np.sqrt(total)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 without overflow."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rooted(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A label per row and column of a boolean link matrix; linked rows and columns share theirs."""
    rows, columns = links.shape
    row = np.arange(rows)
    while True:
        column = np.where(links, row[:, None], rows).min(0, initial=rows)
        better = np.minimum(row, np.where(links, column[None], rows).min(1, initial=rows))
        if (better == row).all():
            return row, column
        row = better


def near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.98,
    list_size: int = 8192,
    sample_size: int = 20_000,
    block: int = 1024,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector with an id.

    Vectors are linked if their labels are equal and their cosine, in double
    precision, reaches ``cosine``.  Null, empty and zero vectors, vectors with a
    null or non-finite component and those without a label link with nothing;
    only vectors of equal length are compared.  Rows that repeat an id count as
    one vector, the first in array order.  Other columns are ignored.

    The quantiser is fitted on about ``sample_size`` vectors; every vector is
    listed.  Lists are cut into blocks of about ``block`` vectors, so no list has
    to fit into one task, and a block sends on one link per vector rather than
    every pair.  Every list whose border lies within the distance of a link is
    probed, so no link is lost.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = (
        vectors.where(F.col(vec_id).isNotNull())
        .select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("v"))
        .withColumn("v", F.when(usable(F.col("v")) & F.exists("v", lambda x: x != 0) & F.col("label").isNotNull(), F.col("v")))
    )
    rows = rows.groupBy("id").agg(F.min_by(F.struct("label", "v"), F.struct(F.col("v").isNull(), "v", "label")).alias("x")).select("id", "x.*")
    valid = rows.where(F.col("v").isNotNull()).withColumn("dims", F.size("v"))
    answers = None
    for dims, count in sorted((r["dims"], r["count"]) for r in valid.groupBy("dims").count().collect()):
        found = _links(valid.where(F.col("dims") == dims), dims, count, cosine, list_size, sample_size, block)
        answers = found if answers is None else answers.union(found)
    if answers is None:
        return rows.select(F.col("id").alias(vec_id), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    answers = answers.checkpoint()
    groups = components(answers.where(F.col("root").isNotNull()).select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = answers.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    component = F.coalesce("component", "id")
    return (
        rows.select("id").join(counts, "id", "left").join(groups, "id", "left")
        .select(F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
    )


def _links(valid: DataFrame, dims: int, count: int, cosine: float, list_size: int, sample_size: int, block: int) -> DataFrame:
    """(id, n_links, root): partial counts, and links that connect what is linked."""
    spark = valid.sparkSession
    drawn = F.pmod(F.xxhash64("id", F.lit("quantiser")), F.lit(1_000_003)) < int(1_000_003 * min(1.0, sample_size / count)) + 1
    sample = np.array([r["v"] for r in valid.where(drawn).select("v").collect()], float).reshape(-1, dims)
    sample = unit(sample if len(sample) else np.ones((1, dims)))
    shared = spark.sparkContext.broadcast(Quantiser.fit(sample, max(1, min(count // list_size, len(sample) // 20))))
    radius = float(np.sqrt(2 - 2 * cosine))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantiser = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                points = unit(part.column("v").flatten().to_numpy().reshape(-1, dims))
                own, codes, error = quantiser.encode(points)
                near = quantiser.probes(points, own, radius + 1e-6)
                near[np.arange(len(own)), own] = True
                probes = pa.ListArray.from_arrays(np.concatenate([[0], near.sum(1).cumsum()]).astype(np.int32), pa.array(np.nonzero(near)[1].astype(np.int32)))
                packed = [pa.array([x.tobytes() for x in y], pa.binary()) for y in (points, codes)]
                columns = [part.column("id"), part.column("label"), packed[0], packed[1], pa.array(error), pa.array(own.astype(np.int32)), probes]
                yield pa.RecordBatch.from_arrays(columns, ["id", "label", "point", "codes", "error", "list", "probes"])

    coded = valid.select("id", "label", "v").mapInArrow(
        encode, "id long, label string, point binary, codes binary, error double, list int, probes array<int>"
    ).checkpoint()
    asking = coded.select("id", "label", "point", F.explode("probes").alias("list"))

    def blocks(df: DataFrame, fields: list[str], name: str) -> DataFrame:
        sizes = df.groupBy("label", "list").agg(F.ceil(F.count(F.lit(1)) / block).alias("cuts"))
        part = F.pmod(F.xxhash64("id", F.lit(name)), F.col("cuts"))
        return df.join(sizes, ["label", "list"]).groupBy("label", "list", part.alias(name)).agg(F.collect_list(F.struct(*fields)).alias(name + "s"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantiser = shared.value
        for batch in batches:
            for centre, asks, holds in zip(batch.column("list"), batch.column("asks"), batch.column("holds"), strict=True):
                asks, holds = asks.values, holds.values
                a, b = (x.field("id").to_numpy() for x in (asks, holds))
                x, y = (np.frombuffer(b"".join(z.field("point").to_pylist())).reshape(-1, dims) for z in (asks, holds))
                codes = np.frombuffer(b"".join(holds.field("codes").to_pylist()), np.uint8).reshape(len(b), -1)
                near = quantiser.distances(x, centre.as_py(), codes) <= radius + holds.field("error").to_numpy() + 1e-3
                near &= a[:, None] != b[None]
                rows, columns = np.nonzero(near)
                for start in range(0, len(rows), 100_000):
                    r, c = rows[start : start + 100_000], columns[start : start + 100_000]
                    near[r, c] = np.einsum("ij,ij->i", x[r], y[c]) >= cosine
                counts = near.sum(1)
                row, column = rooted(near)
                linked, met = np.flatnonzero(counts), np.flatnonzero(near.any(0))
                ids = np.concatenate([a[linked], b[met]])
                roots = np.concatenate([a[row[linked]], a[column[met]]])
                links = np.concatenate([counts[linked], np.zeros(len(met), int)])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(roots)], ["id", "n_links", "root"])

    pairs = blocks(asking, ["id", "point"], "ask").join(blocks(coded, ["id", "point", "codes", "error"], "hold"), ["label", "list"])
    return pairs.select("list", "asks", "holds").mapInArrow(compare, "id long, n_links long, root long")
