"""Classification metrics over scored tables ``(group..., label, score)``.

Point metrics at a threshold are four conditional counts. Ranking metrics
(exact ROC-AUC and step-wise average precision) group rows by distinct score
and need running totals in descending score order; those run through
``bucketed_cumsum`` so one huge run is spread over many tasks. Everything is
a single pass of partial aggregation over the raw rows; later steps only touch
per-score or per-threshold aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnforge.functions.columns import safe_ratio
from churnforge.operators.ranking import bucketed_cumsum

# Thresholds of the two search grids, in hundredths: 0.10..0.90 and 0.05..0.70.
GRIDS: dict[str, tuple[int, int]] = {"accuracy": (10, 90), "recall": (5, 70)}
RANK_BUCKETS = 1024


# Logged rows equal on this key are copies of one another.
SCORE_KEY = ["run_id", "split", "row_key"]


def scored(df: DataFrame) -> DataFrame:
    """Repeated rows once, rows with a null or NaN score left out.

    Deduplicating on the key instead of every column is equivalent because
    rows equal on the key are copies, and it lets the scan read only the
    columns a report uses.
    """
    return df.dropDuplicates(SCORE_KEY).where(F.col("score").isNotNull() & ~F.isnan("score"))


def confusion_counts(positive: Column, label: Column | str = "label") -> list[Column]:
    """tn, fp, fn, tp aggregates for a predicted-positive condition."""
    y = F.col(label) if isinstance(label, str) else label
    return [
        F.count_if(~positive & (y != 1)).alias("tn"),
        F.count_if(positive & (y != 1)).alias("fp"),
        F.count_if(~positive & (y == 1)).alias("fn"),
        F.count_if(positive & (y == 1)).alias("tp"),
    ]


def point_metric_columns(tn="tn", fp="fp", fn="fn", tp="tp") -> dict[str, Column]:
    """accuracy, recall, precision, f1 and the [tn, fp, fn, tp] matrix; 0 on empty denominators."""
    tn_, fp_, fn_, tp_ = (F.col(c) for c in (tn, fp, fn, tp))
    return {
        "accuracy": safe_ratio(tp_ + tn_, tn_ + fp_ + fn_ + tp_),
        "recall": safe_ratio(tp_, tp_ + fn_),
        "precision": safe_ratio(tp_, tp_ + fp_),
        "f1": safe_ratio(2 * tp_, 2 * tp_ + fp_ + fn_),
        "tn_fp_fn_tp": F.array(tn_.cast("long"), fp_.cast("long"), fn_.cast("long"), tp_.cast("long")),
    }


def score_counts(df: DataFrame, group_cols: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Rows reduced to (group, score, p, q): positives and negatives per distinct score.

    This is the sufficient statistic of every metric here; building it once
    and deriving sweeps and ranking metrics from it scans the rows once.
    """
    return df.groupBy(*group_cols, score).agg(
        F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) != 1).alias("q"))


def rank_bucket(score: str) -> Column:
    """Ranges of scores in descending order, for running totals."""
    return F.lit(RANK_BUCKETS - 1) - F.least(
        F.greatest(F.floor(F.col(score) * RANK_BUCKETS), F.lit(0)), F.lit(RANK_BUCKETS - 1)
    )


def ranking_metrics(df: DataFrame, group_cols: list[str], label: str = "label", score: str = "score",
                    counted: bool = False) -> DataFrame:
    """Per group: n, n_positive, exact roc_auc (ties half) and average precision.

    Rows are first reduced to (group, score) with p positives and q negatives;
    TP/FP are inclusive running totals in descending score order.
    ROC-AUC = sum q*(TP - p/2) / (P*N), NULL when a class is absent.
    AP = sum p*TP/(TP+FP) / P, 0 when P = 0.
    """
    per_score = df if counted else score_counts(df, group_cols, label, score)
    # Descending score order maps to ascending bucket number.
    bucket = F.col("_bucket") if "_bucket" in per_score.columns else rank_bucket(score)
    cum = bucketed_cumsum(per_score, group_cols, bucket, [F.col(score).desc()], ["p", "q"])
    agg = cum.groupBy(*group_cols).agg(
        (F.sum("p") + F.sum("q")).alias("n"),
        F.sum("p").alias("n_positive"),
        F.sum("q").alias("_N"),
        F.sum(F.col("q") * (F.col("cum_p") - F.col("p") / 2.0)).alias("_s_roc"),
        F.sum(F.col("p") * F.col("cum_p") / (F.col("cum_p") + F.col("cum_q"))).alias("_s_ap"),
    )
    return agg.select(
        *group_cols,
        F.col("n").cast("long").alias("n"),
        F.col("n_positive").cast("long").alias("n_positive"),
        F.when((F.col("n_positive") > 0) & (F.col("_N") > 0),
               F.col("_s_roc") / (F.col("n_positive") * F.col("_N"))).alias("roc_auc"),
        F.when(F.col("n_positive") > 0, F.col("_s_ap") / F.col("n_positive")).otherwise(F.lit(0.0)).alias("pr_auc"),
    )


def counts_at_threshold(counts: DataFrame, group_cols: list[str], threshold: Column | float,
                        score: str = "score") -> DataFrame:
    """Per group from (group, score, p, q) counts: n, tn/fp/fn/tp and point metrics at ``score >= threshold``."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    pos = F.col(score) >= t
    agg = counts.groupBy(*group_cols).agg(
        F.sum(F.col("p") + F.col("q")).cast("long").alias("n"),
        F.sum(F.when(~pos, F.col("q")).otherwise(0)).cast("long").alias("tn"),
        F.sum(F.when(pos, F.col("q")).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(~pos, F.col("p")).otherwise(0)).cast("long").alias("fn"),
        F.sum(F.when(pos, F.col("p")).otherwise(0)).cast("long").alias("tp"))
    return agg.withColumns(point_metric_columns())


def metrics_at_threshold(df: DataFrame, group_cols: list[str], threshold: Column | float,
                         label: str = "label", score: str = "score") -> DataFrame:
    """Per group: n, tn/fp/fn/tp and point metrics with ``score >= threshold`` positive."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    agg = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), *confusion_counts(F.col(score) >= t, label))
    return agg.withColumns(point_metric_columns())


def grid_index(score: Column, lo: int, hi: int) -> Column:
    """Largest m in [lo-1, hi] with m/100 <= score, comparing against the doubles m/100.0.

    ``floor(score * 100)`` alone misplaces values such as 0.29, so the
    candidate is corrected by comparing with the grid doubles themselves.
    """
    c = F.floor(score * 100)
    m = (F.when((c + 1) / F.lit(100.0) <= score, c + 1)
         .when(c / F.lit(100.0) <= score, c)
         .otherwise(c - 1))
    return F.least(F.greatest(m, F.lit(lo - 1)), F.lit(hi)).cast("long")


def threshold_sweep(df: DataFrame, group_cols: list[str], grids: dict[str, tuple[int, int]] | None = None,
                    label: str = "label", score: str = "score", counted: bool = False) -> DataFrame:
    """Point metrics at every grid threshold, one row per (group, grid, threshold).

    One aggregation reduces rows to (group, grid index) counts; a dense
    (group x grid) table then gets descending running sums, so the cost after
    the scan is proportional to groups x grid size, not rows.
    """
    grids = grids or GRIDS
    lo = min(a for a, _ in grids.values())
    hi = max(b for _, b in grids.values())
    spark = df.sparkSession
    counts = df if counted else score_counts(df, group_cols, label, score)
    per_bucket = counts.groupBy(*group_cols, grid_index(F.col(score), lo, hi).alias("m")).agg(
        F.sum("p").alias("p"), F.sum("q").alias("q"))
    levels = spark.range(lo - 1, hi + 1).withColumnRenamed("id", "m")
    dense = (per_bucket.select(*group_cols).distinct().crossJoin(F.broadcast(levels))
             .join(per_bucket, [*group_cols, "m"], "left")
             .fillna(0, subset=["p", "q"]))
    w = (Window.partitionBy(*group_cols).orderBy(F.col("m").desc())
         .rowsBetween(Window.unboundedPreceding, 0))
    tot = Window.partitionBy(*group_cols)
    cum = dense.select(
        *group_cols, "m",
        F.sum("p").over(w).alias("tp"), F.sum("q").over(w).alias("fp"),
        F.sum("p").over(tot).alias("P"), F.sum("q").over(tot).alias("N"),
    )
    grid_rows = [(name, m) for name, (a, b) in grids.items() for m in range(a, b + 1)]
    grid_df = spark.createDataFrame(grid_rows, "grid string, m long")
    out = cum.join(F.broadcast(grid_df), "m").select(
        *group_cols, "grid", (F.col("m") / F.lit(100.0)).alias("threshold"),
        (F.col("N") - F.col("fp")).alias("tn"), "fp", (F.col("P") - F.col("tp")).alias("fn"), "tp",
    )
    return out.withColumns(point_metric_columns())
