"""Column profiles: missing values, cardinality, summary statistics, correlations.

Profiles of many columns run as one aggregation over the wide table (Spark
plans several distinct counts as one Expand + partial aggregation) and are
then turned into one row per column with ``stack``-style unpivots. Exact
quantiles avoid holding a column in one task's memory: values are first
reduced to (column, value, count), and running counts are taken over that
reduced table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnforge.functions.columns import spark_type_name
from churnforge.operators.ranking import bucketed_cumsum

QUANTILE_BUCKETS = 1024


def _rows_from_struct_array(agg: DataFrame, structs: list[Column]) -> DataFrame:
    return agg.select(F.inline(F.array(*structs)))


def _as_number(df: DataFrame, c: str) -> Column:
    """A double that is equal for equal values of the column (dates and timestamps as day or microsecond counts)."""
    dt = df.schema[c].dataType
    if isinstance(dt, T.TimestampType) or isinstance(dt, T.TimestampNTZType):
        return F.unix_micros(F.col(c).cast("timestamp")).cast("double")
    if isinstance(dt, T.DateType):
        return F.unix_date(F.col(c)).cast("double")
    return F.col(c).cast("double")


def missing_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """column, missing_count, missing_pct (4 decimals), n_unique (non-null), dtype; most missing first.

    Values are unpivoted into narrow (column, value) pairs and reduced with
    partial aggregation, rather than one wide distinct count per column.
    """
    cols = cols or df.columns
    types = {f.name: spark_type_name(f.dataType) for f in df.schema.fields}
    wide = df.select(*[_as_number(df, c).alias(c) for c in cols])
    long = wide.unpivot([], cols, "column", "value")
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_c"))
    per_col = per_value.groupBy("column").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("_c")).otherwise(0)).alias("missing_count"),
        F.count("value").alias("n_unique"), F.sum("_c").alias("_n"))
    type_df = df.sparkSession.createDataFrame([(c, types[c]) for c in cols], "column string, dtype string")
    rows = per_col.join(F.broadcast(type_df), "column").select(
        "column", F.col("missing_count").cast("long").alias("missing_count"),
        F.round(F.lit(100.0) * F.col("missing_count") / F.col("_n"), 4).alias("missing_pct"),
        F.col("n_unique").cast("long").alias("n_unique"), "dtype")
    return rows.orderBy(F.col("missing_count").desc(), F.col("column").asc())


def approx_missing_profile(df: DataFrame, cols: list[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """Exact missing counts and HyperLogLog++ distinct estimates (relative std error ``rsd``)."""
    cols = cols or df.columns
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_m{i}"), F.approx_count_distinct(F.col(c), rsd).alias(f"_u{i}")]
    agg = df.agg(*aggs)
    return _rows_from_struct_array(agg, [
        F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").cast("long").alias("missing_count"),
                 F.col(f"_u{i}").cast("long").alias("n_unique_approx"))
        for i, c in enumerate(cols)
    ])


def cardinality(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct values counting missing as one value, and the ratio to row count (4 decimals)."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        aggs += [(F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("long"))).alias(f"_u{i}")]
    agg = df.agg(*aggs)
    rows = _rows_from_struct_array(agg, [
        F.struct(F.lit(c).alias("column"), F.col(f"_u{i}").cast("long").alias("n_unique"),
                 F.round(F.col(f"_u{i}") / F.col("_n"), 4).alias("unique_ratio"))
        for i, c in enumerate(cols)
    ])
    return rows.orderBy(F.col("n_unique").desc(), F.col("column").asc())


def long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value) pairs of the non-null values, all cast to double."""
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    return wide.unpivot([], cols, "column", "value").where(F.col("value").isNotNull())


def describe(df: DataFrame, cols: list[str], qs: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quantiles and max per column.

    Quantiles use linear interpolation between order statistics at position
    q * (count - 1). Values are reduced to (column, value, count) before the
    running count, so a column costs as much as its distinct values.
    """
    long = long_values(df, cols)
    moments = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_c"))
    # Running counts per column without putting a whole column on one task: equal-width value
    # buckets (monotone in the value) spread an identifier-like column over many tasks.
    rng = moments.select("column", F.col("min").alias("_lo"), F.col("max").alias("_hi"),
                         F.col("count").alias("_total"))
    ranged = counts.join(rng, "column")
    width = F.col("_hi") - F.col("_lo")
    bucket = F.when(width > 0, F.least(F.floor((F.col("value") - F.col("_lo")) / width * QUANTILE_BUCKETS),
                                       F.lit(QUANTILE_BUCKETS - 1))).otherwise(F.lit(0))
    cum = bucketed_cumsum(ranged, ["column"], bucket, [F.col("value")], ["_c"]).withColumnRenamed("cum__c", "_cum")
    aggs = []
    for j, q in enumerate(qs):
        pos = F.lit(q) * (F.col("_total") - 1)
        lo = F.floor(pos)
        hi = F.least(lo + 1, F.col("_total") - 1)
        aggs += [F.min(F.when(F.col("_cum") > lo, F.col("value"))).alias(f"_lo{j}"),
                 F.min(F.when(F.col("_cum") > hi, F.col("value"))).alias(f"_hi{j}"),
                 F.first(pos - lo).alias(f"_fr{j}")]
    quant = cum.groupBy("column").agg(*aggs)
    names = {0.25: "p25", 0.5: "p50", 0.75: "p75"}
    quant = quant.select("column", *[
        (F.col(f"_lo{j}") + (F.col(f"_hi{j}") - F.col(f"_lo{j}")) * F.col(f"_fr{j}")).alias(names.get(q, f"p{int(q*100)}"))
        for j, q in enumerate(qs)])
    spark = df.sparkSession
    all_cols = spark.createDataFrame([(c,) for c in cols], "column string")
    out = all_cols.join(moments, "column", "left").join(quant, "column", "left")
    return out.select("column", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"), "mean", "std",
                      "min", *[names.get(q, f"p{int(q*100)}") for q in qs], "max")


def pair_correlations(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Pearson r per (kept, dropped) pair over rows where both are present.

    r = sxy / sqrt(sxx * syy) from Spark's central-moment aggregates; NULL
    under 2 rows or for a constant column (no division by zero).
    """
    if not pairs:
        return df.sparkSession.createDataFrame([], "pair string, kept string, dropped string, n long, corr double")
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_count(y, x).alias(f"_n{i}"), F.regr_sxy(y, x).alias(f"_sxy{i}"),
                 F.regr_sxx(y, x).alias(f"_sxx{i}"), F.regr_syy(y, x).alias(f"_syy{i}")]
    agg = df.agg(*aggs)
    structs = []
    for i, (a, b) in enumerate(pairs):
        r = F.when(F.col(f"_n{i}") >= 2, F.try_divide(F.col(f"_sxy{i}"), F.sqrt(F.col(f"_sxx{i}") * F.col(f"_syy{i}"))))
        structs.append(F.struct(F.lit(f"{a}-{b}").alias("pair"), F.lit(a).alias("kept"), F.lit(b).alias("dropped"),
                                F.coalesce(F.col(f"_n{i}"), F.lit(0)).cast("long").alias("n"), r.alias("corr")))
    return _rows_from_struct_array(agg, structs)
