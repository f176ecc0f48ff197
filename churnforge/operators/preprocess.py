"""Fitted preprocessing: imputation, one-hot encoding and scaling.

Statistics are learned on fitting rows with a few aggregations and applied
unchanged to any other rows as plain column expressions (so the transform
stays inside whole-stage codegen):

* nominal columns: most frequent value (ties to the smallest), then one 0/1
  indicator per level seen in fitting, levels ascending, none dropped; an
  unseen level gives all zeros;
* other columns: exact median (mean of the two middle values), then,
  optionally, (x - mean) / scale with the population std and scale 1 for a
  constant column;
* a column with no value in the fitting rows is dropped.

Fitted statistics are a handful of numbers per column, so they are held on
the driver; the rows never are.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnforge.operators.profile import QUANTILE_BUCKETS, describe


def _level_name(level: float) -> str:
    return str(int(level)) if float(level).is_integer() else str(level).replace(".", "_")


@dataclass
class Encoding:
    nominal: list[str]
    numeric: list[str]
    modes: dict[str, float | None]
    levels: dict[str, list[float]]
    medians: dict[str, float | None]
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)
    scaled: bool = True

    def scale_of(self, c: str) -> float:
        s = self.stds.get(c) or 0.0
        # The std of equal values may differ from 0 by rounding.
        return s if s > 1e-12 * abs(self.means.get(c) or 0.0) else 1.0

    @property
    def kept_nominal(self) -> list[str]:
        return [c for c in self.nominal if self.modes.get(c) is not None]

    @property
    def kept_numeric(self) -> list[str]:
        return [c for c in self.numeric if self.medians.get(c) is not None]

    def feature_names(self) -> list[str]:
        names = [f"nominal__{c}_{_level_name(v)}" for c in self.kept_nominal for v in self.levels[c]]
        return names + [f"numeric__{c}" for c in self.kept_numeric]

    def feature_columns(self) -> list[Column]:
        cols: list[Column] = []
        for c in self.kept_nominal:
            x = F.coalesce(F.col(c).cast("double"), F.lit(self.modes[c]))
            cols += [(x == F.lit(v)).cast("double") for v in self.levels[c]]
        for c in self.kept_numeric:
            x = F.coalesce(F.col(c).cast("double"), F.lit(float(self.medians[c])))
            if self.scaled:
                x = (x - F.lit(self.means[c])) / F.lit(self.scale_of(c))
            cols.append(x)
        return cols

    def transform(self, df: DataFrame, output: str = "features") -> DataFrame:
        """Append the encoded vector as ``array<double>``."""
        return df.withColumn(output, F.array(*self.feature_columns()))

    def numpy_transform(self, columns: dict[str, np.ndarray], n: int) -> np.ndarray:
        """The same encoding applied inside a task to n rows, given as numbers by column with NaN where missing."""
        parts = []
        for c in self.kept_nominal:
            x = columns[c]
            x = np.where(np.isnan(x), self.modes[c], x)
            parts.append(np.stack([(x == v).astype(float) for v in self.levels[c]], axis=1))
        for c in self.kept_numeric:
            x = columns[c]
            x = np.where(np.isnan(x), float(self.medians[c]), x)
            if self.scaled:
                x = (x - self.means[c]) / self.scale_of(c)
            parts.append(x[:, None])
        return np.hstack(parts) if parts else np.zeros((n, 0))


def fit_nominal(df: DataFrame, cols: list[str]) -> tuple[dict[str, float | None], dict[str, list[float]]]:
    """Modes (ties to the smallest value) and levels seen after mode imputation, in one job.

    Values are reduced to (column, value, count) in Spark; the result has one
    row per distinct nominal value, which is bounded by the columns' cardinality.
    """
    if not cols:
        return {}, {}
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    counts = wide.unpivot([], cols, "column", "value").groupBy("column", "value").count().collect()
    modes, levels = {}, {}
    for c in cols:
        present = [(r["value"], r["count"]) for r in counts if r["column"] == c and r["value"] is not None]
        has_null = any(r["column"] == c and r["value"] is None for r in counts)
        if not present:
            modes[c] = None
            continue
        modes[c] = min(present, key=lambda t: (-t[1], t[0]))[0]
        lv = {v for v, _ in present} | ({modes[c]} if has_null else set())
        levels[c] = sorted(float(v) for v in lv)
    return modes, levels


def _imputed_moments(n: int, k: int, a: float | None, v: float | None, m: float) -> tuple[float, float]:
    """Mean and population std after filling n - k missing values with m (see ``fit_numeric``)."""
    a = m if a is None else a
    v = 0.0 if v is None else v
    mean = (k * a + (n - k) * m) / n
    var = (k * (v + (a - mean) ** 2) + (n - k) * (m - mean) ** 2) / n
    return mean, max(var, 0.0) ** 0.5


def fit_numeric(df: DataFrame, cols: list[str], scaled: bool) -> tuple[dict, dict, dict]:
    """Exact medians and, after median imputation, means and population stds, in one job.

    The imputed moments follow from those of the present values by the
    parallel-variance rule: with n rows, k present values of mean a and
    population variance v, and the median m filling the other n - k,
    mean = (k a + (n - k) m) / n and
    var = (k (v + (a - mean)^2) + (n - k) (m - mean)^2) / n.
    Spark's mean and variance aggregates are numerically stable, unlike raw
    sums of squares.
    """
    if not cols:
        return {}, {}, {}
    med = describe(df, cols, qs=(0.5,)).select("column", "count", "p50")
    sums = df.agg(F.count(F.lit(1)).alias("_n"), *[F.avg(F.col(c).cast("double")).alias(f"a_{c}") for c in cols],
                  *[F.var_pop(F.col(c).cast("double")).alias(f"v_{c}") for c in cols])
    rows = med.crossJoin(sums).collect()
    medians, means, stds = {}, {}, {}
    for r in rows:
        c = r["column"]
        medians[c] = r["p50"]
        if not scaled or r["p50"] is None:
            continue
        n, k, m = r["_n"], r["count"], r["p50"]
        means[c], stds[c] = _imputed_moments(n, k, r[f"a_{c}"], r[f"v_{c}"], m)
    return {c: medians.get(c) for c in cols}, means, stds


def fit_encoding(df: DataFrame, nominal: list[str], numeric: list[str], scaled: bool = True) -> Encoding:
    """Learn the statistics of an encoding on ``df`` (the fitting rows)."""
    modes, levels = fit_nominal(df, nominal)
    medians, means, stds = fit_numeric(df, numeric, scaled)
    return Encoding(nominal, numeric, modes, levels, medians, means, stds, scaled)


def _joined_moments(parts: list[tuple]) -> tuple[int, int, float | None, float | None]:
    """Rows, present values, their mean and population variance over parts that have these each."""
    n, k = sum(p[0] for p in parts), sum(p[1] for p in parts)
    if not k:
        return n, 0, None, None
    present = [p[1:] for p in parts if p[1]]
    mean = sum(c * a for c, a, _ in present) / k
    return n, k, mean, sum(c * (v + (a - mean) ** 2) for c, a, v in present) / k


def _medians_without_each_fold(rows: DataFrame, spans: list[tuple], k: int) -> dict[tuple[str, int], float | None]:
    """The exact median of each column over the rows outside each fold.

    spans: column, least and greatest value, and the number of values outside each fold. Values
    are counted by range first; only those in the ranges that hold a middle value are looked at one by one.
    """
    if not spans:
        return {}
    known = rows.sparkSession.createDataFrame([s[:3] for s in spans], "column string, _least double, _most double")
    width = F.col("_most") - F.col("_least")
    bucket = F.when(width > 0, F.least(F.floor((F.col("value") - F.col("_least")) / width * QUANTILE_BUCKETS), F.lit(QUANTILE_BUCKETS - 1))).otherwise(F.lit(0))
    values = rows.unpivot(["_fold"], [s[0] for s in spans], "column", "value").where(F.col("value").isNotNull()) \
        .join(F.broadcast(known), "column").select("_fold", "column", "value", bucket.cast("long").alias("_range"))
    outside = [F.count_if(F.col("_fold") != f).alias(f"_c{f}") for f in range(k)]
    by_column: dict[str, list] = {}
    for r in values.groupBy("column", "_range").agg(*outside).collect():
        by_column.setdefault(r["column"], []).append(r)
    # (column, range, fold) and how many values lie before the range; places of the two middle values, one if their number is odd.
    needed, places = {}, {}
    for column, _, _, *counts in spans:
        for f, n in enumerate(counts):
            before = 0
            places[column, f] = ((n - 1) // 2, n // 2) if n else ()
            for r in sorted(by_column[column], key=lambda r: r["_range"]):
                if any(before <= place < before + r[f"_c{f}"] for place in places[column, f]):
                    needed[column, r["_range"], f] = before
                before += r[f"_c{f}"]
    wanted = [(c, at, *(needed.get((c, at, f)) for f in range(k))) for c, at in sorted({key[:2] for key in needed})]
    starts = rows.sparkSession.createDataFrame(wanted, "column string, _range long, " + ", ".join(f"_b{f} long" for f in range(k)))
    counted = values.join(F.broadcast(starts.select("column", "_range")), ["column", "_range"]).groupBy("column", "_range", "value").agg(*outside)
    up_to = Window.partitionBy("column", "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = counted.select("column", "_range", "value", *[F.sum(f"_c{f}").over(up_to).alias(f"_up{f}") for f in range(k)]) \
        .join(F.broadcast(starts), ["column", "_range"])
    limits = rows.sparkSession.createDataFrame([(c, *(x for f in range(k) for x in (places[c, f] or (None, None)))) for c, *_ in spans],
                                               "column string, " + ", ".join(f"_lo{f} long, _hi{f} long" for f in range(k)))
    middle = lambda f, place: F.min(F.when(F.col(f"_b{f}") + F.col(f"_up{f}") > F.col(f"{place}{f}"), F.col("value")))
    found = running.join(F.broadcast(limits), "column").groupBy("column").agg(
        *[F.array(middle(f, "_lo"), middle(f, "_hi")).alias(f"m{f}") for f in range(k)]).collect()
    return {(r["column"], f): None if r[f"m{f}"][0] is None else r[f"m{f}"][0] + (r[f"m{f}"][1] - r[f"m{f}"][0]) * 0.5 for r in found for f in range(k)}


def fit_fold_encodings(df: DataFrame, nominal: list[str], numeric: list[str], k: int, scaled: bool = True,
                       fold_col: str = "fold") -> dict[int, Encoding]:
    """One encoding per fold f, each fitted on the rows outside fold f, in a few Spark jobs.

    Values are counted and moments taken once for each fold. What a fitting set has
    follows from the other folds' moments, and from all counts less those of fold f.
    """
    rows = df.where(F.col(fold_col).isNotNull()).select(
        F.col(fold_col).alias("_fold"), *[F.col(c).cast("double").alias(c) for c in nominal + numeric])
    nom_counts = {f: {} for f in range(k)}
    if nominal:
        for r in rows.unpivot(["_fold"], nominal, "column", "value").groupBy("_fold", "column", "value").count().collect():
            for f in range(k):
                if f != r["_fold"]:
                    own = nom_counts[f].setdefault(r["column"], {})
                    own[r["value"]] = own.get(r["value"], 0) + r["count"]
    moments = {f: {} for f in range(k)}
    medians_of = {}
    if numeric:
        found = rows.groupBy("_fold").agg(F.count(F.lit(1)).alias("n"), *[
            F.struct(F.count(c).alias("k"), F.avg(c).alias("a"), F.var_pop(c).alias("v"), F.min(c).alias("lo"), F.max(c).alias("hi")).alias(f"m{i}")
            for i, c in enumerate(numeric)]).collect()
        for f in range(k):
            for i, c in enumerate(numeric):
                moments[f][c] = _joined_moments([(r["n"], *r[f"m{i}"][:3]) for r in found if r["_fold"] != f])
        spans = [(c, *(pick(x) for pick, x in ((min, [r[f"m{i}"]["lo"] for r in found if r[f"m{i}"]["k"]]),
                                               (max, [r[f"m{i}"]["hi"] for r in found if r[f"m{i}"]["k"]]))),
                  *(moments[f][c][1] for f in range(k))) for i, c in enumerate(numeric) if any(r[f"m{i}"]["k"] for r in found)]
        medians_of = _medians_without_each_fold(rows, spans, k)
    out = {}
    for f in range(k):
        modes, levels = {}, {}
        for c in nominal:
            counts = nom_counts[f].get(c, {})
            present = [(v, n) for v, n in counts.items() if v is not None]
            has_null = None in counts
            if not present:
                modes[c] = None
                continue
            modes[c] = min(present, key=lambda t: (-t[1], t[0]))[0]
            levels[c] = sorted(float(v) for v in ({v for v, _ in present} | ({modes[c]} if has_null else set())))
        medians, means, stds = {}, {}, {}
        for c in numeric:
            m = medians[c] = medians_of.get((c, f))
            if scaled and m is not None:
                means[c], stds[c] = _imputed_moments(*moments[f][c], m)
        out[f] = Encoding(nominal, numeric, modes, levels, medians, means, stds, scaled)
    return out
