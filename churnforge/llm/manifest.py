"""Merkle manifest of a dataset, with a proof for every row.

Each group of rows is a tree of its own over the digests of its rows in order; the roots
of the groups, in order of their names, are the leaves of the tree above. In every tree
FANOUT neighbours become the digest of their joined digests (the last may have fewer)
until one is left. Whoever holds the root can check any row against it with the few
digests beside its way up, and a changed row no longer leads there.

Proofs are made for runs of neighbouring rows at a time. A run needs few digests that it
can't work out itself: it names them all at once, gets them in one join, and all its rows
share what lies between.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnforge.llm.storage import stored, with_package

FANOUT = 3
#: Levels that one task builds over its share of a tree, and rows whose proofs are made together.
LEVELS, RUN = 8, 4096
#: Number of the tree above all groups.
TOP = -1

PROOF = "struct<subroot: string, root: string, before: array<string>, after: array<string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each with its length in front, so that no two rows are written alike; null is a dash."""
    text = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in text)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a row with this digest leads to; it belongs to the dataset if that is proof.root."""
    beside = F.zip_with(proof["before"], proof["after"], lambda before, after: F.struct(before.alias("before"), after.alias("after")))
    return F.aggregate(beside, leaf, lambda digest, x: F.sha2(F.concat(x["before"], digest, x["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one text, from the lowest level up and from left to right."""
    return F.array_join(F.zip_with(proof["before"], proof["after"], lambda before, after: F.concat(before, after)), "")


def _joined(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """The rows with their place in that order, from 0. No task holds more than its range of them."""
    laid = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("laid", F.monotonically_increasing_id())
    laid = stored(laid, "ordered")
    part = F.shiftright("laid", 33)
    # One row for each partition.
    starts = laid.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = starts.select("part", F.coalesce(before, F.lit(0)).alias("start"))
    place = F.col("start") + F.col("laid").bitwiseAND(F.lit((1 << 33) - 1))
    return laid.join(F.broadcast(starts), part == F.col("part")).withColumn(name, place).drop("laid", "part", "start")


def height(size: int) -> int:
    """Levels above the leaves of a tree of that many."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def _build(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """All nodes above the given ones: up to so many levels, or to the root of the tree."""
    for batch in batches:
        found = []
        for x in batch.to_pylist():
            first, size, level = x["share"] * FANOUT**levels, x["size"], x["level"]
            digests = [node["digest"] for node in sorted(x["nodes"], key=lambda node: node["place"])]
            for _ in range(levels):
                if size == 1:
                    break
                digests = [_joined(digests[i : i + FANOUT]) for i in range(0, len(digests), FANOUT)]
                first, size, level = first // FANOUT, -(-size // FANOUT), level + 1
                found += [(x["tree"], size, level, first + i, digest) for i, digest in enumerate(digests)]
        yield pa.RecordBatch.from_pylist([dict(zip(("tree", "size", "level", "place", "digest"), x)) for x in found], _NODES)


_NODES = pa.schema([("tree", pa.int64()), ("size", pa.int64()), ("level", pa.int32()), ("place", pa.int64()), ("digest", pa.string())])


def tree_nodes(leaves: DataFrame, largest: int, levels: int = LEVELS) -> DataFrame:
    """Every node of many trees from their leaves (tree, size, level, place, digest); size
    counts the nodes of that level in the tree. Each pass builds so many levels."""
    every = level = leaves
    for built in range(levels, height(largest) + levels, levels):
        shares = level.where("size > 1").groupBy("tree", "size", "level", F.floor(F.col("place") / FANOUT**levels).alias("share"))
        nodes = shares.agg(F.collect_list(F.struct("place", "digest")).alias("nodes"))
        found = stored(nodes.mapInArrow(partial(_build, levels=levels), "tree long, size long, level int, place long, digest string"), "nodes")
        every, level = every.union(found), found.where(F.col("level") == built)
    return every


def missing(size: int, places: set[int]) -> Iterator[tuple[int, int]]:
    """(level, place) of the fewest nodes that lead from these leaves to the root."""
    level = 0
    while size > 1:
        above = {place // FANOUT for place in places}
        for up in above:
            yield from ((level, place) for place in range(up * FANOUT, min(size, (up + 1) * FANOUT)) if place not in places)
        places, size, level = above, -(-size // FANOUT), level + 1


def climb(size: int, known: dict[int, str], fetched: dict[tuple[int, int], str]) -> tuple[str, dict[int, tuple[list[str], list[str]]]]:
    """The root, and for each leaf the digests before and after it on every level."""
    levels = []
    while size > 1:
        beside, above = {}, {}
        for up in {place // FANOUT for place in known}:
            places = range(up * FANOUT, min(size, (up + 1) * FANOUT))
            run = [known[place] if place in known else fetched[len(levels), place] for place in places]
            above[up] = _joined(run)
            beside |= {place: ("".join(run[:i]), "".join(run[i + 1 :])) for i, place in enumerate(places) if place in known}
        levels.append(beside)
        known, size = above, -(-size // FANOUT)
    proofs: dict[int, tuple[list[str], list[str]]] = {0: ([], [])}
    for beside in reversed(levels):
        proofs = {place: ([before, *proofs[place // FANOUT][0]], [after, *proofs[place // FANOUT][1]]) for place, (before, after) in beside.items()}
    return known[0], proofs


def _trees(rows: pa.Table) -> dict[int, tuple[int, list[int]]]:
    """Size and row numbers of each tree in a run."""
    found: dict[int, tuple[int, list[int]]] = {}
    for i, (tree, size) in enumerate(zip(rows["tree"].to_pylist(), rows["size"].to_pylist())):
        found.setdefault(tree, (size, []))[1].append(i)
    return found


def _wanted(rows: pa.Table) -> pa.Table:
    places, trees = rows["place"].to_pylist(), _trees(rows)
    found = [(tree, *x) for tree, (size, own) in trees.items() for x in missing(size, {places[i] for i in own})]
    found += [(TOP, *x) for x in missing(rows["trees"][0].as_py(), set(trees))]
    columns = list(zip(*found)) or [[], [], []]
    run = pa.array([rows["run"][0].as_py()] * len(found), pa.int64())
    return pa.table([run, pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int64())], names=["run", "tree", "level", "place"])


def _proofs(rows: pa.Table, nodes: pa.Table) -> pa.Table:
    fetched: dict[int, dict[tuple[int, int], str]] = {}
    for tree, level, place, digest in zip(*(nodes[name].to_pylist() for name in ("tree", "level", "place", "digest"))):
        fetched.setdefault(tree, {})[level, place] = digest
    places, digests = rows["place"].to_pylist(), rows["digest"].to_pylist()
    own, roots = [None] * len(places), {}
    for tree, (size, at) in _trees(rows).items():
        roots[tree], proofs = climb(size, {places[i]: digests[i] for i in at}, fetched.get(tree, {}))
        for i in at:
            own[i] = (tree, proofs[places[i]])
    root, above = climb(rows["trees"][0].as_py(), roots, fetched.get(TOP, {})) if roots else (None, {})
    found = [{"subroot": roots[tree], "root": root, "before": before + above[tree][0], "after": after + above[tree][1]} for tree, (before, after) in own]
    kind = pa.struct([("subroot", pa.string()), ("root", pa.string()), ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string()))])
    return pa.table([rows["row"], pa.array(found, kind)], names=["row", "proof"])


def with_proofs(df: DataFrame, digest: str, group: str, order: str, levels: int = LEVELS, run: int = RUN) -> DataFrame:
    """All rows with `proof`: the roots of the row's group and of the dataset, and the digests
    before and after its own on each level.

    Rows of a group stand by `order`, then by digest; null comes first, as a group and in a
    group. Repeated rows are leaves of their own. The digest must not be null. An input
    column named proof is replaced. An empty table has no root and gives no rows.
    """
    df = with_package(df)
    rows = df.select(F.struct(*(df[name] for name in df.columns if name != "proof")).alias("row"))
    rows = numbered(rows, [F.col("row")[name] for name in (group, order, digest)], "rank")
    groups = rows.groupBy(F.col("row")[group].alias("group")).agg(F.min("rank").alias("first"), F.count("*").alias("size"))
    groups = stored(numbered(groups, [F.col("group")], "tree"), "groups")
    trees, largest = groups.agg(F.count("*"), F.max("size")).first()
    rows = rows.join(groups, F.col("row")[group].eqNullSafe(F.col("group")))
    rows = rows.select("row", "tree", "size", (F.col("rank") - F.col("first")).alias("place"), F.col("row")[digest].alias("digest"),
                       F.floor(F.col("rank") / run).alias("run"), F.lit(trees).alias("trees"))
    rows = stored(rows, "leaves")
    nodes = tree_nodes(rows.select("tree", "size", F.lit(0).alias("level"), "place", "digest"), largest or 0, levels)
    subroots = nodes.where("size = 1").select(F.lit(TOP).cast("long").alias("tree"), F.lit(trees).cast("long").alias("size"), F.lit(0).alias("level"), F.col("tree").alias("place"), "digest")
    nodes = nodes.union(tree_nodes(subroots, trees, levels))
    wanted = rows.select("run", "tree", "size", "place", "trees").groupBy("run").applyInArrow(_wanted, "run long, tree long, level int, place long")
    fetched = stored(nodes.drop("size").join(wanted, ["tree", "level", "place"]), "fetched")
    kind = rows.schema["row"].dataType.simpleString()
    made = rows.groupBy("run").cogroup(fetched.groupBy("run")).applyInArrow(_proofs, f"row {kind}, proof {PROOF}")
    return made.select("row.*", "proof")
