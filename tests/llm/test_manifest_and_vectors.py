"""The Merkle manifest, hard negatives and near-duplicate vectors against plain versions of themselves."""

import hashlib
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnforge.llm import hard_negatives, manifest, reports, similar_vectors, small_world


def joined(digests):
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def tree(leaves):
    """The root, and for each leaf all digests beside its way up."""
    beside, places = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, place in enumerate(places):
            first = place // 3 * 3
            beside[i] += [x for j, x in enumerate(leaves[first : first + 3], first) if j != place]
            places[i] = place // 3
        leaves = [joined(leaves[i : i + 3]) for i in range(0, len(leaves), 3)]
    return leaves[0], beside


@pytest.mark.parametrize("levels, run", [(1, 7), (8, 4096)])
def test_proofs_equal_those_of_whole_trees(spark, levels, run):
    pick = random.Random(1)
    # Null keys, null and non-ASCII groups, repeated rows and a column with the name of the result.
    rows = [(i if i % 40 else None, pick.choice(["a", "a", "b", None, "é", f"own {i % 7}"]), hashlib.sha256(str(i).encode()).hexdigest(), i) for i in range(250)]
    rows += rows[:5]
    df = spark.createDataFrame(rows, "key long, group string, leaf string, proof int").repartition(5)
    found = manifest.with_proofs(df, "leaf", "group", "key", levels, run)
    found = found.select("*", manifest.siblings(F.col("proof")).alias("beside"), manifest.folded(F.col("leaf"), F.col("proof")).alias("root")).collect()
    order = lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2])
    groups = [[r[2] for r in own] for _, own in itertools.groupby(sorted(rows, key=order), key=lambda r: r[1])]
    trees = [tree(leaves) for leaves in groups]
    root, above = tree([subroot for subroot, _ in trees])
    expected = sorted((leaf, subroot, "".join(x + up)) for leaves, (subroot, beside), up in zip(groups, trees, above) for leaf, x in zip(leaves, beside))
    assert sorted((r.leaf, r.proof.subroot, r.beside) for r in found) == expected
    assert {r.root for r in found} == {r.proof.root for r in found} == {root}


def test_proofs_of_one_row_and_of_none(spark):
    df = spark.createDataFrame([(1, None, "ab")], "key long, group string, leaf string")
    row = manifest.with_proofs(df, "leaf", "group", "key").first()
    assert row.proof.root == row.proof.subroot == "ab" and row.proof.before == row.proof.after == []
    assert manifest.with_proofs(df.limit(0), "leaf", "group", "key").count() == 0


def test_changed_documents_do_not_lead_to_the_root(spark, tmp_path):
    rows = [(i, text, "en", "own", None) for i, text in enumerate([None, "", "one line", "two\nlines", "\n"] * 8)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    import zlib

    texts = {r[0]: r[1] for r in rows}
    for row in reports.prove_documents(spark, str(tmp_path)).collect():
        text = texts[row.doc_id]
        changed = zlib.crc32(str(row.doc_id).encode()) % 2 == 0 and "\n" in (text or "")
        assert row.verified == (row.folded_root == row.root) == (not changed)
        value = "-" if text is None else f"{len(text.encode())}:{text}"
        assert row.leaf == joined([f"{len(str(row.doc_id))}:{row.doc_id}", "3:own", "2:en", "-", value])


def vectors(n, seed=3, width=8):
    pick = np.random.default_rng(seed)
    found = pick.normal(size=(n, width))
    found[n // 2 :] = found[: n - n // 2] + pick.normal(size=(n - n // 2, width)) * 0.1
    return found.round(3)


def odd_vectors(n):
    rows = [(i, [float(x) for x in v], i % 5) for i, v in enumerate(vectors(n))]
    rows += [(9000, None, 1), (9100, [], 1), (9200, [0.0] * 8, 1), (9300, [1.0, None] * 4, 1), (9400, [math.nan] * 8, 2), (9500, [math.inf] * 8, 2),
             (9600, rows[3][1], None), (9700, [1.0] * 3, 1), (None, rows[3][1], 1), (9800, [1e9] * 8, 1)]
    return rows + [rows[0], rows[4]] + [(10000 + i, rows[7][1], 2) for i in range(12)]


SCHEMA = "vec_id long, embedding array<double>, label int"


def test_hard_negatives_equal_brute_force(spark):
    rows = odd_vectors(300)
    df = spark.createDataFrame(rows, SCHEMA).withColumn("id", F.lit("clash")).withColumn("slot", F.lit(0)).repartition(4)
    found = {tuple(r) for r in hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()}
    usable = {i: (np.floor(256 * np.array(v)).astype(int), label) for i, v, label in rows if i is not None and label is not None and i not in range(9000, 9200) and i not in (9300, 9400, 9500, 9700, 9800)}
    expected = set()
    for a in (i for i in usable if i % 10 == 0):
        score = {i: int(usable[i][0] @ usable[a][0]) for i in usable if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if usable[i][1] == usable[a][1]][:5]:
            fit = [i for i in order if usable[i][1] != usable[a][1] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            expected |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fit[:5], 1)}
    assert found == expected and len(expected) > 100


def test_similar_vectors_equal_brute_force(spark):
    rows = odd_vectors(3000)
    found = {r.id: (r.n_links, r.component_id) for r in similar_vectors.similar_vectors(spark.createDataFrame(rows, SCHEMA).withColumn("node", F.lit(1)), 0.97).collect()}
    bad = {9000, 9100, 9200, 9300, 9400, 9500, 9700, None}
    usable = {i: v for i, v, _ in rows if i not in bad}
    ids, x = list(usable), similar_vectors.unit(np.array(list(usable.values())))
    near = x @ x.T >= 0.97
    np.fill_diagonal(near, False)
    group = np.array(ids)
    while True:
        least = np.minimum(group, np.where(near, group, 1 << 40).min(1))
        if (least == group).all():
            break
        group = least
    right = [found[i] == (n, component) for i, n, component in zip(ids, near.sum(1), group)]
    assert np.mean(right) > 0.99 and near.sum() > 3000
    assert all(found[i] == (0, i) for i in bad) and set(found) == bad | set(ids)


def test_graph_search_finds_the_nearest():
    found = similar_vectors.unit(np.random.default_rng(1).normal(size=(4000, 32))).astype(np.float32)
    graph = small_world.build(found)
    nodes, _ = small_world.search(graph, found[:500], 64)
    exact, _ = small_world.nearest_of_all(found, found[:500], 10)
    assert np.mean([np.isin(a, b).mean() for a, b in zip(exact, nodes)]) > 0.9


@pytest.mark.parametrize("run", [lambda df: hard_negatives.hard_negatives(df, F.lit(True)), similar_vectors.similar_vectors])
def test_no_vectors(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0
