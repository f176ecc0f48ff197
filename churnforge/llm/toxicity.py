"""Toxicity of texts from their words' parts.

A word is the bag of its character n-grams, hashed; n-gram vectors are averaged over a
window of words and go into a linear softmax, all trained together. Misspelt or new
words thus share the vectors of the words they resemble. A text is as toxic as its
worst window, so that a long text can't hide a few words. Labels hold for whole texts:
training starts from any of their windows and goes on with those that score highest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.llm.expressions import free_name
from churnforge.llm.storage import with_package
from churnforge.llm.word_arrays import constants, mixed

BUCKETS, WIDTH = 1 << 17, 8
SIZES = (3, 4, 5, 6)
WINDOW, STEP = 6, 3
#: Most texts of each class that a model learns from, drawn by a hash of their id.
SAMPLE = 1500
ROUNDS, PASSES, RATE = 4, 20, 0.05
REMEMBERED = 500_000

_WORDS = re.compile(r"[^\W\d_]+").findall


def parts(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words' n-grams, each word's ends marked, and how many each word has."""
    letters = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    lengths = np.array([len(w) + 2 for w in words], np.int64)
    owner = np.repeat(np.arange(len(words)), lengths)
    buckets, owners = [], []
    for n in SIZES:
        many = len(letters) - n + 1
        if many > 0:
            whole = owner[:many] == owner[n - 1 :]
            grams = sum(letters[k : many + k] * c for k, c in enumerate(constants(n, n)))[whole]
            buckets.append((mixed(grams) % np.uint64(BUCKETS)).astype(np.int64))
            owners.append(owner[:many][whole])
    owners = np.concatenate(owners)
    return np.concatenate(buckets)[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(words))


class Model(NamedTuple):
    weights: np.ndarray  #: of each bucket; the vectors times the softmax's difference
    offset: float
    slope: float  #: from a text's worst window to the log odds of its label
    shift: float


def _windows(n: int) -> tuple[np.ndarray, np.ndarray]:
    starts = np.arange(0, max(1, n - WINDOW + STEP), STEP)
    return starts, np.minimum(starts + WINDOW, n)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(texts: list[str], labels: np.ndarray, seed: int = 1) -> Model:
    """Learn from texts and their labels, 0 or 1. With one class only, every text scores alike."""
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(BUCKETS, np.float32), 0.0, 0.0, 5.0 if len(labels) and labels[0] else -5.0)
    random = np.random.default_rng(seed)
    known: dict[str, int] = {}
    words = [np.array([known.setdefault(w, len(known)) for w in _WORDS(t.lower())], np.int64) for t in texts]
    if not known:
        return Model(np.zeros(BUCKETS, np.float32), 0.0, 0.0, 0.0)
    grams, sizes = parts(list(known))
    bags = np.split(grams, np.cumsum(sizes)[:-1])
    vectors, out, offset = random.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32), random.normal(0, 0.5, WIDTH).astype(np.float32), 0.0
    steps = [np.full((BUCKETS, 1), 1e-6, np.float32), 1e-6, 1e-6]
    own = [(w, *_windows(len(w)), y) for w, y in zip(words, labels) if len(w)]
    for turn in range(ROUNDS):
        weights = vectors @ out
        value = np.add.reduceat(weights[grams], np.cumsum(sizes) - sizes)
        rows, wanted = [], []
        for w, starts, ends, y in own:
            sums, counts = np.append(0, np.cumsum(value[w])), np.append(0, np.cumsum(sizes[w]))
            score = (sums[ends] - sums[starts]) / (counts[ends] - counts[starts])
            best = np.argsort(-score)[: 2 if y else 3] if turn else random.integers(len(starts), size=4)
            rows += [np.concatenate([bags[i] for i in w[starts[k] : ends[k]]]) for k in best]
            wanted += [y] * len(best)
        flat, n = np.concatenate(rows), np.array([len(r) for r in rows])
        begin, row, y = np.cumsum(n) - n, np.repeat(np.arange(len(n)), n), np.array(wanted, float)
        used, where = np.unique(flat, return_inverse=True)
        balance = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
        for _ in range(PASSES):
            mean = np.add.reduceat(vectors[flat], begin) / n[:, None]
            miss = (_sigmoid(mean @ out * 10 + offset) - y) * balance * 10
            # Every n-gram of a row moves along the same direction, so one sum a bucket is enough.
            pull = np.bincount(where, (miss / n)[row], len(used))[:, None] * out + 1e-6 * vectors[used]
            toward, up = mean.T @ miss, miss.sum() / 10
            steps[0][used] += (pull**2).mean(1, keepdims=True)
            steps[1] += (toward**2).mean()
            steps[2] += up**2
            vectors[used] -= 5 * RATE * pull / np.sqrt(steps[0][used])
            out = out - RATE * toward / np.sqrt(steps[1])
            offset -= RATE * up / np.sqrt(steps[2])
    model = Model((vectors @ out * 10).astype(np.float32), float(offset), 1.0, 0.0)
    score = Scorer(model)
    worst, y = np.array([score.worst(t) for t in texts]), labels.astype(float)
    # A score of 0.7 lies midway between all but the extreme texts of either class.
    centre = (np.quantile(worst[y == 1], 0.02) + np.quantile(worst[y == 0], 0.98)) / 2
    slope = 8 / max(1e-3, np.median(worst[y == 1]) - np.median(worst[y == 0]))
    shift = np.log(0.7 / 0.3) - slope * centre
    return model._replace(slope=float(slope), shift=float(shift))


class Scorer:
    def __init__(self, model: Model):
        self.model = model
        self.known: dict[str, int] = {}
        self.values = np.zeros((1024, 2))

    def worst(self, text: str) -> float:
        """Log odds of the worst window; those of an empty one without words."""
        words = _WORDS(text.lower())
        if not words:
            return self.model.offset
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        if new := list(set(words).difference(known)):
            at = len(known)
            while at + len(new) > len(self.values):
                self.values = np.concatenate([self.values, np.zeros_like(self.values)])
            grams, sizes = parts(new)
            self.values[at : at + len(new)] = np.stack([np.add.reduceat(self.model.weights[grams], np.cumsum(sizes) - sizes), sizes], 1)
            known.update(zip(new, range(at, at + len(new))))
        sums = np.zeros((len(words) + 1, 2))
        np.cumsum(self.values[np.fromiter(map(known.__getitem__, words), np.int64, len(words))], axis=0, out=sums[1:])
        starts, ends = _windows(len(words))
        total = sums[ends] - sums[starts]
        return float((total[:, 0] / total[:, 1]).max()) + self.model.offset

    def score(self, text: str) -> float:
        return float(_sigmoid(self.model.slope * self.worst(text) + self.model.shift))


def learn(df: DataFrame, labels: DataFrame, key: str, label: str, text: str = "text", sample: int = SAMPLE) -> Model:
    """Train on at most `sample` texts of each class, whatever the tables' size. df and labels
    share `key`; rows with a null label or key teach nothing."""
    rows = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).distinct()
    order = F.xxhash64("key")
    chosen = rows.where("label = 1").orderBy(order, "key").limit(sample).union(rows.where("label = 0").orderBy(order, "key").limit(sample))
    texts = df.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    found = texts.join(F.broadcast(chosen), "key").select("key", "text", "label").toPandas().sort_values(["key", "label", "text"])
    return train(found.text.tolist(), found.label.to_numpy())


def score_toxicity(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add toxicity, 0 to 1, of each row's whole text; null counts as empty. A column of that
    name is replaced; all others stay. The model, of fixed size, is broadcast."""
    df = with_package(df).drop("toxicity")
    shared = df.sparkSession.sparkContext.broadcast(model)
    source = df.withColumn(free_name(df, "scored_text"), F.coalesce(F.col(text).cast("string"), F.lit("")))
    schema = df.withColumn("toxicity", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            scores = [scorer.score(t.as_py()) for t in batch.columns[-1]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], names=schema.names)

    return source.mapInArrow(run, schema)
