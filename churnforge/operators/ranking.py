"""Distributed running totals and ranks.

A window partitioned by a class label puts a whole class on one task, and an
unpartitioned window puts the table on one task. Instead rows are spread over
ordered buckets of the sort key; per-bucket totals (a table of size
groups x buckets, independent of row count) give each bucket its offset, and
the window runs inside each (group, bucket). The sort key must be monotone in
the bucket number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_row_number(
    df: DataFrame,
    group_cols: list[str],
    bucket: Column,
    order_cols: list[Column],
    name: str = "rank",
) -> DataFrame:
    """1-based row number within ``group_cols`` ordered by (bucket, *order_cols).

    ``bucket`` must be a non-negative integer that is non-decreasing in the
    ordering. Equivalent to ``row_number().over(partitionBy(groups).orderBy(...))``
    but each task only sees one bucket of one group.
    """
    b = "_bucket"
    with_b = df.withColumn(b, bucket.cast("long"))
    totals = with_b.groupBy(*group_cols, b).agg(F.count(F.lit(1)).alias("_bn"))
    w_off = Window.partitionBy(*group_cols).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_bn").over(w_off), F.lit(0))).drop("_bn")
    joined = with_b.join(offsets, [*group_cols, b], "inner")
    w = Window.partitionBy(*group_cols, b).orderBy(*order_cols)
    return joined.withColumn(name, F.row_number().over(w) + F.col("_off")).drop(b, "_off")


def hash_bucket(hex_hash: Column, hex_digits: int = 3) -> Column:
    """Integer prefix of a hex digest: 16**hex_digits ordered buckets."""
    return F.conv(F.substring(hex_hash, 1, hex_digits), 16, 10).cast("long")


def with_least_hashes(df: DataFrame, hashed: Column, most: int) -> DataFrame:
    """The ``most`` rows with the least 64-bit hashes and up to 1/4096 of the others; all if there are fewer.

    A sort with a limit sends so many rows of every partition to one task. Rows per
    range of hashes tell beforehand which ranges are needed. Cache ``df``: it is read twice.
    """
    bucket = F.shiftright(hashed, 52)
    total = 0
    for row in sorted(df.groupBy(bucket.alias("bucket")).count().collect()):
        total += row["count"]
        if total >= most:
            return df.where(bucket <= row.bucket)
    return df


def bucketed_cumsum(
    df: DataFrame,
    group_cols: list[str],
    bucket: Column,
    order_cols: list[Column],
    sum_cols: list[str],
    prefix: str = "cum_",
) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` within groups, ordered by (bucket, *order_cols).

    Same layout as ``bucketed_row_number``: per-bucket totals give offsets, the
    window runs inside (group, bucket). Order keys must be unique within a
    group for the running sum to be well defined row by row.
    """
    b = "_bucket"
    with_b = df.withColumn(b, bucket.cast("long"))
    totals = with_b.groupBy(*group_cols, b).agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    w_off = Window.partitionBy(*group_cols).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, b,
        *[F.coalesce(F.sum(f"_t_{c}").over(w_off), F.lit(0)).alias(f"_o_{c}") for c in sum_cols],
    )
    joined = with_b.join(offsets, [*group_cols, b], "inner")
    w = Window.partitionBy(*group_cols, b).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    out = joined.withColumns({f"{prefix}{c}": F.sum(c).over(w) + F.col(f"_o_{c}") for c in sum_cols})
    return out.drop(b, *[f"_o_{c}" for c in sum_cols])
