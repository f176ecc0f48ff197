"""Near-duplicate texts by MinHash with tensored tables.

A table's key joins one half key from each of two collections, so HALF_KEYS + HALF_KEYS
half keys of HALF_WIDTH minhashes serve HALF_KEYS * HALF_KEYS tables. Texts with
equal keys are candidates; every link is confirmed on the full shingle sets.
With p = similarity ** HALF_WIDTH, a pair meets in a table with the chance
(1 - (1 - p) ** HALF_KEYS) ** 2: 0.999 at a similarity of 0.75, 0.9999 at 0.8.

Texts with equal sets are one node from the start. Large groups are never paired
off. Nodes of which too many shingles occur nowhere else can have no link and are
left out first; so go texts that merely share a common passage. A table's members
are then compared with its least node, and only members that are still in
different components with each other. Of those, most pairs below the similarity are
refuted by the parity of their shingle counts before any set is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.llm.components import components
from churnforge.llm.storage import stored, with_package
from churnforge.llm.word_arrays import constants, mixed, windows, words

SHINGLE, PERCENT = 5, 75
HALF_WIDTH, HALF_KEYS = 3, 14
HASHES = 2 * HALF_WIDTH * HALF_KEYS
#: Longs in the bitmap of wanted texts, 1 MB.
FILTER_WORDS = 1 << 17
#: Longs of shingle parity kept for each node.
PARITY_WORDS = 8


def _long(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _lists(x: np.ndarray) -> pa.Array:
    """Rows of a matrix as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), _long(np.ascontiguousarray(x).reshape(-1)))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first text, the sorted distinct shingles of each text from there on)."""
    for found in words(texts):
        hashes, counts = windows(found, size)
        sets, end = [], 0
        for n in counts.tolist():
            own = np.sort(hashes[end : end + n])
            sets.append(own[np.append(True, own[1:] != own[:-1])] if n else own)
            end += n
        yield found.first, sets


def signatures(df: DataFrame, key: str, text: str, size: int = SHINGLE) -> DataFrame:
    """(id, text_key, n_shingles, node, left, right) for each row. The node, a hash of
    the set, is null for a text without words."""
    rows = with_package(df).select(F.col(key).alias("id"), F.xxhash64(F.col(text)).alias("text_key"), F.col(text).cast("string").alias("text"))
    kind = dict(rows.dtypes)["id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = constants(HASHES, 3)
        for batch in batches:
            for first, sets in shingle_sets(batch.column(2), size):
                n = np.array([len(x) for x in sets], dtype=np.int64)
                full = np.flatnonzero(n)
                least = np.zeros((len(sets), HASHES), np.uint64)
                node = np.zeros(len(sets), np.uint64)
                if len(full):
                    flat, starts = np.concatenate(sets), np.cumsum(n[full]) - n[full]
                    node[full] = mixed(np.add.reduceat(mixed(flat), starts) + n[full].astype(np.uint64))
                    for k, factor in enumerate(factors):
                        least[full, k] = np.minimum.reduceat((flat ^ (factor >> np.uint64(7))) * factor, starts)
                halves = mixed(least).reshape(len(sets), 2 * HALF_KEYS, HALF_WIDTH)
                halves = mixed((halves * constants(HALF_WIDTH, 4)).sum(axis=2, dtype=np.uint64) + np.arange(2 * HALF_KEYS, dtype=np.uint64))
                own = batch.slice(first, len(sets))
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), pa.array(n), pa.array(node.view(np.int64), mask=n == 0), _lists(halves[:, :HALF_KEYS]), _lists(halves[:, HALF_KEYS:])],
                    names=["id", "text_key", "n_shingles", "node", "left", "right"],
                )

    return rows.mapInArrow(run, f"id {kind}, text_key long, n_shingles long, node long, left array<long>, right array<long>")


def _tables(nodes: DataFrame) -> DataFrame:
    """(table, node) for all keys that may have several nodes. Only half keys that occur
    twice are joined to table keys, which spares most texts all of them."""
    halves = nodes.select("node", F.explode(F.concat("left", "right")).alias("half"))
    again = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    live = halves.join(again, "half", "left_semi").groupBy("node").agg(F.collect_set("half").alias("live"))
    live = live.join(nodes.select("node", "left", "right"), "node")
    live = live.select("node", F.array_intersect("left", "live").alias("left"), F.array_intersect("right", "live").alias("right"))
    return live.select("node", F.explode("left").alias("half"), "right").select("node", "half", F.explode("right").alias("other")).select(F.xxhash64("half", "other").alias("table"), "node")


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """PARITY_WORDS longs for each set: a bit is on if an odd number of shingles fall on it.

    Shingles that two sets share cancel out, so the bits in which the sets differ are at
    most as many as the shingles that only one of them has.
    """
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    word = (flat >> np.uint64(6)).astype(np.int64) % PARITY_WORDS
    odd = np.zeros(len(sets) * PARITY_WORDS, np.uint64)
    np.bitwise_xor.at(odd, owner * PARITY_WORDS + word, np.uint64(1) << (flat & np.uint64(63)))
    return odd.reshape(-1, PARITY_WORDS)


def _sets(nodes: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """(node, shingles, parity) for nodes (node, text_key), from texts (text_key, text).

    A bitmap of fixed size, which may let others through but misses none, tells Python
    which texts to cut up, so that no other text is shuffled.
    """
    word = F.shiftrightunsigned("text_key", 6).bitwiseAND(F.lit(FILTER_WORDS - 1))
    bits = nodes.groupBy(word.alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(text_key & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_WORDS, np.int64)
    bitmap[bits.column("word").to_numpy()] = bits.column("bits").to_numpy()
    shared = nodes.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            batch = batch.filter(pa.array((shared.value[(keys >> 6) & (FILTER_WORDS - 1)] >> (keys & 63)) & 1 == 1))
            for first, found in shingle_sets(batch.column(1), size):
                flat = _long(np.concatenate(found))
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), flat)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(found)), lists, _lists(parities(found))], names=["text_key", "shingles", "parity"])

    return texts.mapInArrow(run, "text_key long, shingles array<long>, parity array<long>").join(nodes, "text_key").dropDuplicates(["node"]).select("node", "shingles", "parity")


def _linkable(sets: DataFrame) -> DataFrame:
    """(node, n, shared) of the nodes that may have a link: shared is how many of their n
    shingles another node has too, and bounds every intersection."""
    alone = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("other"))
    alone = alone.where("node = other").groupBy("node").agg(F.count("*").alias("alone"))
    counted = sets.select("node", F.size("shingles").alias("n")).join(alone, "node", "left")
    return counted.select("node", "n", F.expr("n - coalesce(alone, 0)").alias("shared")).where(f"100 * shared >= {PERCENT} * n")


def _possible(a: str, b: str) -> str:
    """Whether two nodes' sizes and shared shingles allow the least similarity."""
    return f"{a}.node <> {b}.node and {100 + PERCENT} * least({a}.shared, {b}.shared) >= {PERCENT} * ({a}.n + {b}.n)"


def _near(a: str, b: str) -> str:
    """Whether two nodes' parities allow the least similarity; true of every link."""
    apart = " + ".join(f"bit_count({a}.parity[{k}] ^ {b}.parity[{k}])" for k in range(PARITY_WORDS))
    return f"{100 + PERCENT} * ({apart}) <= {100 - PERCENT} * ({a}.n + {b}.n)"


def _least_meeting(a: str, b: str) -> str:
    """Whether this is the table of the least halves that two nodes share, so that each pair is made once."""
    halves = ", ".join(f"array_min(array_intersect({a}.{side}, {b}.{side}))" for side in ("left", "right"))
    return f"{a}.table = xxhash64({halves})"


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose full sets are similar enough."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = a.values.to_numpy(), b.values.to_numpy()
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= PERCENT * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return pairs.select("a", "b", "set_a", "set_b").mapInArrow(run, "a long, b long")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE) -> DataFrame:
    """(id, text_key, n_shingles, component_id, leads) for each row of df.

    Rows are linked if their sets of distinct five-word shingles have a similarity of 0.75
    or more; component_id is the least id reachable over links. text_key is xxhash64 of the
    text and tells rows of one id apart. A text that is null or has no words is linked with
    nothing and has its own id; null ids take part but name a component only if all its
    ids are null. leads marks one id and text of each component, the least; repeated rows
    may both have it. Other columns of df are not read.
    """
    signed = stored(signatures(df, key, text, size), "signatures")
    texts = df.select(F.xxhash64(F.col(text)).alias("text_key"), F.col(text).cast("string").alias("text"))
    nodes = signed.where("node is not null").select("node", "text_key", "left", "right").dropDuplicates(["node"])
    nodes = stored(nodes, "nodes")
    tables = _tables(nodes)
    several = tables.groupBy("table").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least <> most").select("table")
    tables = stored(tables.join(several, "table", "left_semi"), "met")
    met = stored(nodes.select("node", "text_key").join(tables.select("node").distinct(), "node", "left_semi"), "met-nodes")
    linkable = stored(_linkable(_sets(met, texts, size)), "linkable")
    sets = stored(_sets(met.join(linkable, "node", "left_semi"), texts, size), "sets")
    tables = stored(tables.join(linkable, "node").select("table", "node", "n", "shared"), "tables")

    first = tables.groupBy("table").agg(F.min(F.struct("node", "n", "shared")).alias("first")).select("table", "first.*")
    pairs = tables.alias("x").join(first.alias("y"), F.expr(f"x.table = y.table and {_possible('x', 'y')}"))
    links = stored(_confirmed(pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), sets), "confirmed")
    found = stored(components(links), "components")
    placed = tables.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = placed.groupBy("table", "component").agg(F.count("*").alias("size"))
    main = parts.groupBy("table").agg(F.max(F.struct("size", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1").select("table", F.col("main.component").alias("main"))
    marks = sets.select("node", "parity").join(nodes.select("node", "left", "right"), "node")
    placed = stored(placed.join(main, "table").join(marks, "node"), "placed")
    apart = F.expr(f"x.table = y.table and x.component <> y.component and (y.component = y.main or x.node < y.node) and {_possible('x', 'y')} and {_near('x', 'y')} and {_least_meeting('x', 'y')}")
    rest = placed.where("component <> main").alias("x").join(placed.alias("y"), apart)
    rest = rest.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
    found = components(links.union(_confirmed(rest, sets)))

    rows = signed.select("id", "text_key", "n_shingles", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    rows = stored(rows.select("id", "text_key", "n_shingles", "component"), "grouped")
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")
    first = rows.where("component is not null").groupBy("component").agg(F.min(order).alias("first"))
    leads = F.col("component").isNull() | (order == F.col("first"))
    return rows.join(first, "component", "left").select("id", "text_key", "n_shingles", F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component_id"), leads.alias("leads"))


def without_copies(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of df for each group of near-duplicates, with all its columns."""
    leaders = near_duplicates(df, key, text).where("leads").select(F.col("id").alias("leader_id"), F.col("text_key").alias("leader_text")).distinct()
    rows = df.withColumn("copy_text", F.xxhash64(F.col(text)))
    rows = rows.join(leaders, F.col(key).eqNullSafe(F.col("leader_id")) & (F.col("copy_text") == F.col("leader_text")), "left_semi")
    return rows.dropDuplicates([key, "copy_text"]).drop("copy_text")
