"""How often to use each document so that the corpus has the wanted share of each domain.

A classifier learned from a labelled table gives each document its chances of belonging to
each domain. A document's rate says how often it is used. Least squares, by projected
gradient, fit rates so that the expected tokens of each domain match the targets while
rates stay close to one. Each pass is one sum over all documents; the driver sees one
number for each domain.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.llm.expressions import free_name
from churnforge.llm.storage import stored, with_package
from churnforge.llm.word_arrays import text_slices, words

FEATURES = 2048
#: Most labelled texts that a domain is learned from, drawn by a hash.
SAMPLE = 400
#: Weight of keeping rates near one, the step, and when to stop: the largest change of a domain's share of its target.
NEAR_ONE, STEP, TOLERANCE, PASSES = 0.01, 0.9, 1e-3, 60


#: Chances below this count as none. The most that a row may be used, unless told otherwise.
NEGLIGIBLE, MOST = 0.2, 20.0


class Domains(NamedTuple):
    names: tuple[str, ...]
    weights: np.ndarray
    offsets: np.ndarray


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first text, how often each hashed pair of bytes occurs in each text, as the root of its share)."""
    for first, data, offsets in text_slices(texts):
        sizes, pairs = np.diff(offsets), data.astype(np.int64)
        pairs = (pairs * 31 + np.append(pairs[1:], 0) * 257) % FEATURES
        owner = np.repeat(np.arange(len(sizes)), sizes)
        counts = np.bincount(owner * FEATURES + pairs, minlength=len(sizes) * FEATURES).reshape(-1, FEATURES)
        yield first, np.sqrt(counts / np.maximum(1, sizes)[:, None])


def _sure_chances(x: np.ndarray, weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Chances without negligible ones, which would add up to whole texts of a rare domain."""
    y = _chances(x, weights, offsets)
    y[y < np.minimum(NEGLIGIBLE, y.max(1, keepdims=True))] = 0
    return y / y.sum(1, keepdims=True)


def _chances(x: np.ndarray, weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    y = x @ weights + offsets
    y = np.exp(y - y.max(1, keepdims=True))
    return y / y.sum(1, keepdims=True)


def learn_domains(df: DataFrame, keys: DataFrame, names: tuple[str, ...], key: str = "doc_id", domain: str = "domain", text: str = "text", sample: int = SAMPLE) -> Domains:
    """Train on at most `sample` rows of each named domain, drawn from those whose key is in `keys`
    (one column, `key`). A domain without rows is never predicted.

    Only keys are drawn and joined; the chosen ones, of bounded number, then fetch their texts, of
    which the driver gets the features.
    """
    df = with_package(df)
    drawable = df.where(F.col(domain).isin(*names)).select(F.col(key).alias("key"), F.col(domain).alias("domain")).join(keys.select(F.col(key).alias("key")), "key", "left_semi")
    drawn = None
    for name in names:
        some = drawable.where(F.col("domain") == name).orderBy(F.xxhash64("key"), "key").limit(sample)
        drawn = some if drawn is None else drawn.union(some)
    texts = df.select(F.col(key).alias("key"), F.col(domain).alias("domain"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    texts = texts.join(F.broadcast(stored(drawn.distinct(), "sample")), ["key", "domain"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, x in features(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(x)), pa.array(list(x))], names=["domain", "x"])

    found = texts.select("domain", "text").mapInArrow(run, "domain string, x array<double>").toArrow()
    x, drawn_from = pc.list_flatten(found["x"]).to_numpy().reshape(-1, FEATURES), found["domain"].to_numpy()
    del found  # the driver holds the features no more often than it must
    order = np.lexsort([*x.T[:8], drawn_from])  # rounding must not depend on the order of rows
    x, y = x[order], drawn_from[order, None] == np.array(names, object)
    weights, offsets = np.zeros((FEATURES, len(names))), np.where(y.any(0), 0.0, -30.0) if len(y) else np.full(len(names), -30.0)
    for _ in range(300 if len(x) else 0):
        miss = (_chances(x, weights, offsets) - y) / len(x)
        weights -= 20 * (x.T @ miss + 1e-5 * weights)
        offsets -= miss.sum(0)
    return Domains(tuple(names), weights, offsets)


def with_domains(df: DataFrame, domains: Domains, text: str = "text") -> DataFrame:
    """Add mix_tokens (words of the whole text; none for null) and mix_domains (a chance for each domain)."""
    df = with_package(df).drop("mix_tokens", "mix_domains")
    shared = df.sparkSession.sparkContext.broadcast(domains)
    source = df.select("*", F.coalesce(F.col(text).cast("string"), F.lit("")).alias(free_name(df, "mix_text")))
    schema = df.select("*", F.lit(0).cast("long").alias("mix_tokens"), F.array(F.lit(0.0)).alias("mix_domains")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, weights, offsets = shared.value
        for batch in batches:
            texts = batch.columns[-1]
            for (first, x), found in zip(features(texts), words(texts)):
                own = batch.slice(first, len(x)).columns[:-1]
                yield pa.RecordBatch.from_arrays([*own, pa.array(found.counts), pa.array(list(_sure_chances(x, weights, offsets)))], names=schema.names)

    return source.mapInArrow(run, schema)


def fit_rates(df: DataFrame, targets: list[float], least: float = 0.0, most: float = MOST) -> Column:
    """The rate of each row of df (mix_tokens, mix_domains), as a column over them.

    targets: wanted tokens of each domain, as shares of all tokens in df. No rate is below
    `least`; where that keeps a domain above its target, all targets grow alike until it
    fits, so that the shares are right in a larger corpus. No rate is above `most`, so a domain
    with too few tokens stays below its target, and one without any has none. If rates still
    change after PASSES passes, those nearest to the targets are taken. `domain_tokens` tells what they reach.
    """
    df = stored(df.select("mix_tokens", "mix_domains"), "domains")
    pulls: list[list[float]] = []
    # A row's rate follows from the pulls of all passes so far.
    pull = lambda p: F.aggregate(F.zip_with("mix_domains", p, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    step = lambda rate, p: F.least(F.lit(float(most)), F.greatest(F.lit(float(least)), rate - STEP * (pull(p) + NEAR_ONE * (rate - 1))))

    def rate() -> Column:
        steps = F.array(*(F.array(*map(F.lit, p)) for p in pulls)) if pulls else F.array().cast("array<array<double>>")
        return F.aggregate(steps, F.lit(max(1.0, float(least))), step)

    total = df.agg(F.sum("mix_tokens")).first()[0]
    if not total:
        return rate()
    wanted, before = np.array(targets, float), None
    nearest = np.inf, 0
    for done in range(PASSES):
        now = np.array(domain_tokens(df, rate(), len(targets)), float) / total
        scale = np.maximum(now if before is None else scale, 1e-6)  # shares at rates of one: small domains move as fast as large ones
        if before is None:
            bound_by = wanted > 0
            wanted = wanted * max(1.0, (min(1.0, least) * now[bound_by] / wanted[bound_by]).max(initial=0))
        elif np.abs((now - before) / scale).max() < TOLERANCE:
            return rate()
        nearest = min(nearest, (np.abs(now - wanted).max(), done))
        before = now
        pulls.append(((now - wanted) / scale).tolist())
    del pulls[nearest[1] :]
    return rate()


def domain_tokens(df: DataFrame, rate: Column, domains: int) -> tuple[float, ...]:
    """Expected tokens of each domain if each row is used at its rate."""
    tokens = F.col("mix_tokens") * rate
    return tuple(df.agg(*(F.sum(tokens * F.get("mix_domains", F.lit(k))) for k in range(domains))).first())


def copies(rate: Column, *keys: str) -> Column:
    """A whole number of uses whose mean is the rate; keys decide on the odd one."""
    return F.floor(rate + F.pmod(F.xxhash64(*keys), F.lit(1 << 20)) / float(1 << 20)).cast("int")
