"""Near-duplicate embeddings: links by cosine, from small-world graphs of shards, and their groups.

Vectors are dealt at random to shards of bounded size. One task builds the graph of a shard,
and checks it: made-up neighbours of some of its vectors, hardly nearer than a link asks,
must be led back to them; the beam widens until nearly all are. Then every vector searches
every shard. Where links fill much of a beam there may be more of them, so that vector is
compared with the whole shard. Each link is confirmed in double precision.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.llm.components import components
from churnforge.llm.small_world import Graph, build, search
from churnforge.llm.storage import mounted_folder, stored, with_package
from churnforge.llm.vectors import finite, matrix, of_common_width

#: Most vectors in a shard, about; fewest where there are several; and how many there are if the fewest allow it.
MOST, FEWEST, SHARDS = 1 << 17, 1 << 10, 4
#: Share of made-up neighbours that must lead back, how many are tried, and how much nearer they are than needed.
RECALL, TRIED, NEARER = 0.99, 512, 0.005
#: First beam, and queries that search a shard at once.
BEAM, QUERIES = 16, 512
#: Single precision may be off by less than this.
ROUNDING = 1e-5


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def widened(graph: Graph, least: float) -> int:
    """The smallest beam, by doubling, that passes the check."""
    pick = np.random.default_rng(len(graph.vectors))
    own = pick.integers(0, len(graph.vectors), TRIED)
    known = graph.vectors[own]
    aside = pick.normal(size=known.shape)
    aside -= known * np.einsum("ij,ij->i", aside, known)[:, None]
    length = np.linalg.norm(aside, axis=1, keepdims=True)
    share = min(1.0, least + NEARER)
    near = (known * share + aside / np.where(length > 0, length, 1) * np.sqrt(1 - share**2)).astype(np.float32)
    beam = BEAM
    while beam < len(graph.vectors):
        nodes, scores = search(graph, near, beam)
        led_back = (nodes == own[:, None]).any(1) | crowded(scores, least)
        if led_back.mean() >= RECALL:
            break
        beam *= 2
    return beam


def crowded(scores: np.ndarray, least: float) -> np.ndarray:
    """Whether links take half of the beam, so that it may have missed some."""
    return (scores >= least - ROUNDING).sum(1) >= scores.shape[1] // 2


def _save_shard(rows: pa.Table, folder: str, least: float) -> pa.Table:
    """Build, check and save the graph of one shard. It appears under its name only when complete, so a
    repeated task does no harm."""
    shard = rows["shard"][0].as_py()
    rows = rows.sort_by("node")
    order = np.random.default_rng(len(rows)).permutation(len(rows))
    exact = unit(matrix(rows["vector"]))[order]
    graph = build(exact.astype(np.float32))
    beam = widened(graph, least)
    path = os.path.join(folder, f"making-{shard}-{uuid.uuid4().hex}")
    os.mkdir(path)
    arrays = {"node": rows["node"].to_numpy()[order], "copies": rows["copies"].to_numpy()[order], "exact": exact, "vectors": graph.vectors, "beam": np.array(beam)}
    for name, values in (arrays | {f"layer{i}": links for i, links in enumerate(graph.layers)}).items():
        np.save(os.path.join(path, f"{name}.npy"), values)
    try:
        os.rename(path, os.path.join(folder, str(shard)))
    except OSError:
        if not os.path.isdir(os.path.join(folder, str(shard))):
            raise
    return pa.table({"shard": [shard], "rows": [len(rows)], "beam": [beam]})


def _links(batches: Iterator[pa.RecordBatch], folder: str, shards: int, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        ids, copies, exact = batch.column(0).to_numpy(), batch.column(1).to_numpy(), unit(matrix(batch.column(2)))
        for shard in range(shards):
            path = os.path.join(folder, str(shard))
            if not os.path.isdir(path):
                continue  # no vector was dealt to it
            load = lambda name: np.asarray(np.load(os.path.join(path, f"{name}.npy"), mmap_mode="r"))
            own, own_copies, vectors, sure = load("node"), load("copies"), load("vectors"), load("exact")
            layers = sum(name.startswith("layer") for name in os.listdir(path))
            graph, beam = Graph(vectors, [load(f"layer{i}") for i in range(layers)]), int(load("beam"))
            for a in range(0, len(ids), QUERIES):
                queries = exact[a : a + QUERIES].astype(np.float32)
                nodes, scores = search(graph, queries, beam)
                whole = np.flatnonzero(crowded(scores, least)) if nodes.shape[1] < len(own) else np.empty(0, np.int64)
                scores[whole] = -np.inf
                row, column = np.nonzero(scores >= least - ROUNDING)
                found = [(row, nodes[row, column])]
                for b in range(0, len(whole), 64):
                    row, node = np.nonzero(queries[whole[b : b + 64]] @ vectors.T >= least - ROUNDING)
                    found.append((whole[b : b + 64][row], node))
                for row, node in found:
                    row = row + a
                    keep = own[node] != ids[row]
                    row, node = row[keep], node[keep]
                    keep = np.einsum("ij,ij->i", exact[row], sure[node]) >= least
                    row, node = row[keep], node[keep]
                    x, y, m, n = ids[row], own[node], copies[row], own_copies[node]
                    first = x < y
                    columns = [np.where(first, x, y), np.where(first, y, x), np.where(first, m, n), np.where(first, n, m)]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["a", "b", "copies_a", "copies_b"])


def similar_vectors(df: DataFrame, least: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, n_links, component_id) for every vector: how many others have at least that cosine with it,
    and the smallest id that links lead to, its own included.

    Repeated rows count once. Equal vectors are compared once and counted as often as they stand.
    Vectors that are null, empty or zero, hold null or non-finite components, or have another width than
    most link with nothing; so do rows with a null id.
    """
    spark = with_package(df).sparkSession
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).distinct()
    fits = F.col("id").isNotNull() & finite("vector") & F.exists("vector", lambda x: x != 0)
    digest = F.when(fits, F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")))
    rows = stored(rows.withColumn("digest", digest), "vectors")
    nodes = of_common_width(rows.where("digest is not null")).groupBy("digest")
    nodes = stored(nodes.agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "distinct-vectors")
    count = nodes.count()
    shards = max(1, min(SHARDS, count // FEWEST), -(-count // MOST))
    folder = mounted_folder(spark, "small-worlds")
    dealt = nodes.select("node", "copies", "vector", F.pmod(F.xxhash64("node"), F.lit(shards)).alias("shard"))

    def save(rows: pa.Table) -> pa.Table:
        return _save_shard(rows, folder, least)

    built = dealt.groupBy("shard").applyInArrow(save, "shard long, rows long, beam long")
    if (built.agg(F.sum("rows")).first()[0] or 0) != count:
        raise RuntimeError("vectors changed while their graphs were built")
    search_all = partial(_links, folder=folder, shards=shards, least=least)
    found = nodes.select("node", "copies", "vector").repartition(max(shards, spark.sparkContext.defaultParallelism * 2)).mapInArrow(search_all, "a long, b long, copies_a long, copies_b long")
    links = stored(found.distinct(), "links")
    both = links.select(F.col("a").alias("node"), F.col("copies_b").alias("others")).union(links.select("b", "copies_a"))
    linked = both.groupBy("node").agg(F.sum("others").alias("others")).join(components(links.select("a", "b")), "node", "left")
    groups = nodes.drop("vector").join(linked, "node", "left")
    groups = groups.select("digest", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    return rows.join(groups, "digest", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
