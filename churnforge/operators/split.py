"""Seeded, exact-size, class-proportional holdout and stratified folds.

Membership is a pure function of (seed, purpose, row_id): each class is
ordered by ``md5("<seed>:<purpose>:<row_id>")`` (then row_id) and the first
``quota`` rows of the class are test. Reruns, partition counts and input order
cannot change it. Ranks come from ``bucketed_row_number`` so a large class is
spread over thousands of tasks instead of one.

Quotas follow the largest-remainder rule: the test side holds
``ceil(test_size * n)`` rows; class c first gets ``floor(test_size * n_c)``
and the leftover rows go one each to the classes with the largest fractional
remainders, ties to the lower label. The arithmetic is exact (fractions).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.operators.ranking import bucketed_row_number, hash_bucket

TEST = "test"
TRAIN = "train_val"


def _fraction(x) -> Fraction:
    return Fraction(str(x)) if not isinstance(x, Fraction) else x


def class_quotas(class_counts: dict, test_size=0.2) -> dict:
    """Test rows per class by the largest-remainder rule."""
    ts = _fraction(test_size)
    n = sum(class_counts.values())
    n_test = math.ceil(ts * n)
    base = {c: math.floor(ts * k) for c, k in class_counts.items()}
    rem = {c: ts * k - base[c] for c, k in class_counts.items()}
    leftover = n_test - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-rem[c], c))
    for c in order[:leftover]:
        base[c] += 1
    return base


def count_classes(df: DataFrame, label: str) -> dict:
    """Rows per class: one tiny aggregate brought to the driver."""
    return {r[0]: int(r[1]) for r in df.groupBy(label).count().collect()}


def seeded_hash(seed: int, purpose: str, row_id: Column | str = "row_id") -> Column:
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    return F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), rid.cast("string")))


def _map_by_label(label: str, values: dict, dtype: str = "long") -> Column:
    expr = None
    for c, v in values.items():
        cond = F.col(label).eqNullSafe(F.lit(c))
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return (expr if expr is not None else F.lit(None)).cast(dtype)


def _class_rank(df: DataFrame, label: str, seed: int, purpose: str, row_id: str, name: str) -> DataFrame:
    h = seeded_hash(seed, purpose, row_id)
    hashed = df.withColumn("_h", h)
    ranked = bucketed_row_number(
        hashed, [label], hash_bucket(F.col("_h")), [F.col("_h"), F.col(row_id)], name
    )
    return ranked.drop("_h")


def stratified_split(
    df: DataFrame,
    label: str,
    test_size=0.2,
    seed: int = 42,
    row_id: str = "row_id",
    purpose: str = "split",
    split_col: str = "split",
    class_counts: dict | None = None,
) -> DataFrame:
    """Add ``split`` ('test' or 'train_val') to rows that carry a unique ``row_id``."""
    counts = class_counts or count_classes(df, label)
    quotas = class_quotas(counts, test_size)
    ranked = _class_rank(df, label, seed, purpose, row_id, "_rank")
    return ranked.withColumn(
        split_col,
        F.when(F.col("_rank") <= _map_by_label(label, quotas), F.lit(TEST)).otherwise(F.lit(TRAIN)),
    ).drop("_rank")


def stratified_kfold(
    df: DataFrame,
    label: str,
    k: int = 5,
    seed: int = 42,
    row_id: str = "row_id",
    purpose: str = "fold",
    fold_col: str = "fold",
    class_counts: dict | None = None,
) -> DataFrame:
    """Add ``fold`` (0..k-1) to training rows: classes dealt round-robin.

    Within a class consecutive hash-ordered rows go to consecutive folds, and
    the counter runs on from one class to the next, so fold sizes differ by at
    most one within each class and overall.
    """
    counts = class_counts or count_classes(df, label)
    offsets, run = {}, 0
    for c in sorted(counts):
        offsets[c] = run
        run += counts[c]
    ranked = _class_rank(df, label, seed, purpose, row_id, "_rank")
    return ranked.withColumn(
        fold_col, F.pmod(_map_by_label(label, offsets) + F.col("_rank") - 1, F.lit(k)).cast("long")
    ).drop("_rank")


def split_and_fold(
    df: DataFrame,
    label: str,
    test_size=0.2,
    k: int = 5,
    seed: int = 42,
    row_id: str = "row_id",
) -> DataFrame:
    """Holdout then folds in one frame: test rows get a NULL fold."""
    counts = count_classes(df, label)
    quotas = class_quotas(counts, test_size)
    split = stratified_split(df, label, test_size, seed, row_id, class_counts=counts)
    train_counts = {c: counts[c] - quotas[c] for c in counts}
    train = stratified_kfold(split.where(F.col("split") == TRAIN), label, k, seed, row_id, class_counts=train_counts)
    test = split.where(F.col("split") == TEST).withColumn("fold", F.lit(None).cast("long"))
    return train.unionByName(test)
