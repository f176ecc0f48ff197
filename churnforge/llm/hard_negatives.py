"""Hard negatives for contrastive training: rows of other labels that come close to a positive.

An anchor's positives are its nearest rows of the same label. The negatives of a positive
score no higher than it and at least a given share of its score. These windows overlap, so
they are not searched one by one: the positives' scores, as upper limits, cut all scores
into slots that don't overlap. Tasks keep the best few rows of each slot, and merging the
slots from the lowest up gives the best rows below every limit in one go.

Components are scaled and rounded down to whole numbers first, so scores are exact and ties
fall the same way however the rows are dealt.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnforge.llm.storage import stored, with_package
from churnforge.llm.vectors import finite, matrix, of_common_width

#: Anchors that go to the tasks at once.
ANCHORS = 8192
#: Scores that a task works out at once, and the size from which scaled components could overflow a score.
SCORES, LARGEST = 1 << 21, 1 << 24
NO_LIMIT = -(1 << 56)


class Best:
    """The best k rows of each cell so far; higher scores first, then smaller ids."""

    def __init__(self, cells: int, k: int):
        self.k, self.least = k, np.full(cells, np.iinfo(np.int64).min)
        self.cell = self.id = self.score = np.empty(0, np.int64)

    def add(self, cell: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        cell, ids, score = (np.concatenate(x) for x in ((self.cell, cell), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, -score, cell))
        cell = cell[order]
        rank = np.arange(len(cell)) - np.searchsorted(cell, cell)
        self.cell, self.id, self.score = (x[rank < self.k] for x in (cell, ids[order], score[order]))
        full = rank == self.k - 1
        self.least[cell[full]] = score[order][full]


def _scores(batch: pa.RecordBatch, anchors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, labels, scores against all anchors) for a few rows of a batch at a time."""
    if not len(batch):
        return
    ids, labels, rows = batch.column(0).to_numpy(), batch.column(1).to_numpy(), matrix(batch.column(2)).astype(np.int64)
    if rows.shape[1] * float(np.abs(rows).max(initial=0)) * float(np.abs(anchors).max(initial=0)) < 1 << 53:
        rows, anchors = rows.astype(float), anchors.astype(float)  # exact, and faster
    step = max(16, SCORES // len(anchors))
    for a in range(0, len(ids), step):
        yield ids[a : a + step], labels[a : a + step], (rows[a : a + step] @ anchors.T).astype(np.int64)


def _best_of(best: Best, slot: int, slots: int, ids: np.ndarray, scores: np.ndarray, fits: np.ndarray) -> None:
    """Add those scores (row, anchor) that fit to the anchors' cells of one slot."""
    fits &= scores >= best.least[slot::slots]
    if np.count_nonzero(fits) > 8 * best.k * scores.shape[1] and len(ids) > best.k:
        # Only the best k of these rows can stay, and those that tie with them.
        fits &= scores >= np.partition(np.where(fits, scores, np.iinfo(np.int64).min), -best.k, axis=0)[-best.k]
    row, anchor = np.nonzero(fits)
    if len(row):
        best.add(anchor * slots + slot, ids[row], scores[row, anchor])


def _found(best: Best, ids: np.ndarray, slots: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids[best.cell // slots]), pa.array((best.cell % slots).astype(np.int32)), pa.array(best.id), pa.array(best.score)], names=["anchor_id", "slot", "id", "score"])


def _positives(batches: Iterator[pa.RecordBatch], shared, k: int) -> Iterator[pa.RecordBatch]:
    own, own_labels, anchors = shared.value[:3]
    best = Best(len(own), k)
    for batch in batches:
        for ids, labels, scores in _scores(batch, anchors):
            _best_of(best, 0, 1, ids, scores, (labels[:, None] == own_labels) & (ids[:, None] != own))
    yield _found(best, own, 1)


def _negatives(batches: Iterator[pa.RecordBatch], shared, k: int, percent: int) -> Iterator[pa.RecordBatch]:
    own, own_labels, anchors, limits = shared.value
    slots = limits.shape[1]
    lowest = -(-percent * limits // 100)  # rounded up
    below = np.concatenate([limits[:, 1:], np.full((len(own), 1), NO_LIMIT)], axis=1)
    best = Best(len(own) * slots, k)
    for batch in batches:
        for ids, labels, scores in _scores(batch, anchors):
            other = labels[:, None] != own_labels
            for slot in range(slots):
                # Positives above this slot's limit ask for even higher scores than this one does.
                fits = other & (scores <= limits[:, slot]) & (scores > below[:, slot]) & (scores >= lowest[:, slot])
                _best_of(best, slot, slots, ids, scores, fits)
    yield _found(best, own, slots)


def _merged(batches: Iterator[pa.RecordBatch], k: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The negatives of every positive of an anchor, from the best rows of its slots."""
    schema = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("rank", pa.int32()), ("negative_id", pa.int64()), ("positive_score", pa.int64()), ("negative_score", pa.int64())])
    for batch in batches:
        found = []
        for x in batch.to_pylist():
            slots: dict[int, list[tuple[int, int]]] = {}
            for row in x["rows"]:
                slots.setdefault(row["slot"], []).append((-row["score"], row["id"]))
            below: list[tuple[int, int]] = []
            for positive in sorted(x["positives"], key=lambda p: -p["slot"]):
                below = list(islice(heapq.merge(sorted(slots.get(positive["slot"], [])), below), k))
                fit = [(-score, row) for score, row in below if -100 * score >= percent * positive["score"]]
                found += [(x["anchor_id"], positive["id"], rank, row, positive["score"], score) for rank, (score, row) in enumerate(fit, 1)]
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema)


def _best_rows(df: DataFrame, k: int) -> DataFrame:
    """The best k of what the tasks found for each slot of each anchor."""
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id"))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(df: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: Column | str = "label",
                   positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that
    `anchors` selects: for each of an anchor's nearest rows of its label, the nearest rows of other
    labels that score at most as high, but at least so many percent of it.

    Nearness is the inner product of floor(scale * component); ties go to the smaller id. Rows
    with a null id or label, a null vector, or a null or non-finite component take no part; nor do
    vectors of another width than most, and those with a scaled component of 2^24 or more,
    whose scores may not fit 64 bits. Repeated rows count once. A positive without such negatives,
    or with a score below zero, has no row. Anchors are taken in blocks of fixed size.
    """
    spark = with_package(df).sparkSession
    label = df[label] if isinstance(label, str) else label
    rows = df.select(F.col(key).cast("long").alias("id"), label.cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asked"))
    fits = F.forall("vector", lambda x: F.abs(x) < LARGEST / scale)
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite("vector") & fits)
    rows = stored(rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("int"))).distinct(), "vectors")
    rows = of_common_width(rows)
    asked = rows.where("asked").select("id", "label", "vector", F.xxhash64("id").alias("order"))
    blocks = -(-asked.count() // (ANCHORS // 2))  # dealt by a hash, blocks differ a little in size
    kind, rows = "anchor_id long, slot int, id long, score long", rows.select("id", "label", "vector")
    every = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for block in range(blocks):
        own = asked.where(F.pmod("order", F.lit(blocks)) == block).toArrow()
        ids, labels, vectors = own["id"].to_numpy(), own["label"].to_numpy(), matrix(own["vector"]).astype(np.int64)
        if not len(ids):
            continue
        shared = spark.sparkContext.broadcast((ids, labels, vectors))
        near = stored(_best_rows(rows.mapInArrow(partial(_positives, shared=shared, k=positives), kind), positives), "positives")
        near = near.select("anchor_id", (F.col("rank") - 1).alias("slot"), "id", "score")
        limits = np.full((len(ids), positives), NO_LIMIT)
        found = near.toArrow()  # a few for each anchor of the block
        order = np.argsort(ids)
        limits[order[np.searchsorted(ids[order], found["anchor_id"].to_numpy())], found["slot"].to_numpy()] = found["score"].to_numpy()
        limited = spark.sparkContext.broadcast((ids, labels, vectors, limits))
        slots = _best_rows(rows.mapInArrow(partial(_negatives, shared=limited, k=negatives, percent=percent), kind), negatives)
        slots = slots.groupBy("anchor_id").agg(F.collect_list(F.struct("slot", "score", "id")).alias("rows"))
        near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("slot", "id", "score")).alias("positives"))
        every = every.union(stored(near.join(slots, "anchor_id").mapInArrow(partial(_merged, k=negatives, percent=percent), every.schema), "negatives"))
    return every
