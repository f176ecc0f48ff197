"""Nearest vectors by inner product, from one-bit codes.

Vectors are scaled to length one and turned by a random rotation; the signs of their
coordinates, packed, are the code. With a correction for how well a code points along its
vector, the bits estimate every inner product, within a bound that holds nearly always.
Only vectors whose estimate may still reach the nearest found so far are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnforge.llm.storage import stored, with_package

#: Queries sent to the tasks at once, and vectors that a task compares with them at once.
QUERIES, ROWS = 4096, 2048
#: Width of the error bound in standard deviations.
BOUND = 3.0


def rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))[0]


def encode(vectors: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, and by how much to scale and how far to trust what they estimate."""
    length = np.linalg.norm(vectors, axis=1)
    unit = vectors / length[:, None] @ turned
    along = np.abs(unit).sum(1) / np.sqrt(unit.shape[1])  # inner product of vector and code
    error = length * np.sqrt(np.maximum(0, 1 - along**2) / max(1, unit.shape[1] - 1)) / along
    return np.packbits(unit > 0, axis=1), length / along, error


class Nearest:
    """The k nearest vectors of each query in one task, found block by block."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.turned = rotation(queries.shape[1])
        self.projected = (queries @ self.turned / np.sqrt(queries.shape[1])).T.astype(np.float32)
        self.lengths = np.linalg.norm(queries, axis=1).astype(np.float32)
        self.found = np.empty(0, [("query", np.int64), ("id", np.int64), ("score", float)])
        self.least = np.full(len(ids), -np.inf)  # score of the k-th found

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        bits, scale, error = encode(vectors, self.turned)
        signs = np.unpackbits(bits, axis=1, count=vectors.shape[1]).astype(np.float32) * 2 - 1
        highest = signs @ self.projected
        highest *= scale.astype(np.float32)[:, None]
        # Single precision may be off by a millionth of the lengths or so.
        off = (BOUND * error + 1e-5 * scale).astype(np.float32)
        highest += off[:, None] * self.lengths
        asked = np.flatnonzero(np.isin(ids, self.ids))
        own, query = np.nonzero(ids[asked, None] == self.ids)
        highest[asked[own], query] = -np.inf
        near = highest >= self.least
        if len(ids) > self.k and np.count_nonzero(near) > 8 * self.k * len(self.ids):
            # k vectors surely reach the k-th largest lower bound.
            lowest = highest - 2 * off[:, None] * self.lengths
            near &= highest >= np.partition(lowest, -self.k, axis=0)[-self.k]
        row, query = np.nonzero(near)
        found = np.empty(len(row), self.found.dtype)
        for a in range(0, len(row), 1 << 17):
            b = slice(a, a + (1 << 17))
            found["score"][b] = np.einsum("ij,ij->i", vectors[row[b]], self.queries[query[b]])
        found["query"], found["id"] = query, ids[row]
        found = np.concatenate([self.found, found])
        found = found[np.lexsort((found["id"], -found["score"], found["query"]))]
        first = np.searchsorted(found["query"], found["query"])
        self.found = found[np.arange(len(found)) - first < self.k]
        ends = np.searchsorted(self.found["query"], np.arange(len(self.ids)), "right")
        full = np.flatnonzero(np.diff(ends, prepend=0) == self.k)
        self.least[full] = self.found["score"][ends[full] - 1]


def nearest_vectors(df: DataFrame, queries: Column, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score) for the rows that `queries` selects: the k others with the
    largest inner products, ties to the smaller id.

    A row is known by its id, which must not be null; repeated rows count once. Vectors that are null,
    empty or zero, or hold null or non-finite components, take no part; nor do those
    of another width than most. Queries are taken in blocks of fixed size, each against all rows.
    """
    spark = with_package(df).sparkSession
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asked"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = rows.where(F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)).distinct()
    rows = stored(rows, "vectors")
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = "query_id long, id long, score double"
    if not width:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    rows = rows.where(F.size("vector") == width.width)
    asked = rows.where("asked").select("id", "vector", F.xxhash64("id").alias("order"))
    blocks = -(-asked.count() // (QUERIES // 2))  # dealt by a hash, blocks differ a little in size
    found = []
    for block in range(blocks):
        own = asked.where(F.pmod("order", F.lit(blocks)) == block).select("id", "vector").toArrow()
        shared = spark.sparkContext.broadcast((own.column("id").to_numpy(), _matrix(own.column("vector").combine_chunks())))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            near = Nearest(*shared.value, k)
            for batch in batches:
                for a in range(0, len(batch), ROWS):
                    part = batch.slice(a, ROWS)
                    near.add(part.column(0).to_numpy(), _matrix(part.column(1)))
            yield pa.RecordBatch.from_arrays([pa.array(near.ids[near.found["query"]]), pa.array(near.found["id"].copy()), pa.array(near.found["score"].copy())], names=["query_id", "id", "score"])

        found.append(stored(rows.select("id", "vector").mapInArrow(search, schema), "nearest"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return every.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
