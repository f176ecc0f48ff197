"""Calibrated churn probabilities by isotonic regression.

Neighbouring scores whose churn shares fall are pooled until shares only rise. Pools may
be formed in any order, so each range of scores is pooled in its own task first and only
the few pools left are merged over a whole run.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.plans.score_reports import run_counts, scored_rows

POOL = "run_id long, low double, high double, n long, positive long"
#: Ranges of scores that are pooled apart, between 0 and 1.
RANGES = 256


def pool(rows: pd.DataFrame) -> pd.DataFrame:
    """Merge neighbours (run_id, low, high, n, positive) until the churn share rises from each to the next."""
    pools: list[list] = []
    for run, low, high, n, positive in rows.sort_values("low").itertuples(index=False, name=None):
        while pools and pools[-1][4] * n >= positive * pools[-1][3]:
            _, low, _, before, churned = pools.pop()
            n, positive = n + before, positive + churned
        pools.append([run, low, high, n, positive])
    return pd.DataFrame(pools, columns=rows.columns)


def calibration_curves(counts: DataFrame) -> DataFrame:
    """(run_id, pools) from counts (run_id, score, p, q) of positives and negatives; pools are in score order."""
    points = counts.select("run_id", F.col("score").alias("low"), F.col("score").alias("high"), (F.col("p") + F.col("q")).alias("n"), F.col("p").alias("positive"))
    columns = points.columns
    parts = points.groupBy("run_id", F.floor(F.col("low") * RANGES).alias("range")).applyInPandas(lambda rows: pool(rows[columns]), POOL)
    pools = parts.groupBy("run_id").applyInPandas(pool, POOL)
    return pools.groupBy("run_id").agg(F.sort_array(F.collect_list(F.struct("low", "high", (F.col("positive") / F.col("n")).alias("share")))).alias("pools"))


def calibrated_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out scores with churn probabilities learned from the run's out-of-fold scores.

    The curve is flat within a pool and beyond both ends, and straight between pools. Runs
    without out-of-fold scores are left out.
    """
    counts = run_counts(spark, folder)
    curves = calibration_curves(counts.where("split = 'train_val'"))
    scores = counts.where("split = 'test'").select("run_id", "score").join(curves, "run_id")
    below = F.array_max(F.filter("pools", lambda x: x["low"] <= F.col("score")))
    above = F.array_min(F.filter("pools", lambda x: x["low"] > F.col("score")))
    placed = scores.select("run_id", "score", below.alias("a"), above.alias("b"))
    between = F.expr("least(b.share, a.share + (b.share - a.share) * ((score - a.high) / (b.low - a.high)))")
    value = F.when(F.col("a").isNull(), F.col("b.share")).when(F.col("b").isNull() | (F.col("score") <= F.col("a.high")), F.col("a.share")).otherwise(between)
    values = placed.select("run_id", "score", value.alias("calibrated"))
    rows = scored_rows(spark, folder).where("split = 'test'").select("run_id", "row_key", "label", "score")
    return rows.join(values, ["run_id", "score"]).select("run_id", "row_key", "label", "score", "calibrated")
