"""Interpolated modified Kneser-Ney bigram model, counted in Spark.

Words are hashed. The vocabulary is cut into ranges of hashes; in each range a sorted
array of hashes, with counts beside it, lies in files of the shared folder. A word's
number is its place in that order, so a pair of words is one 64-bit key, and pairs
are stored in sorted arrays as well. Workers map the files into memory and score
texts by binary search. Nothing but the ranges' sizes reaches the driver.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.llm.expressions import free_name
from churnforge.llm.storage import mounted_folder, stored, with_package
from churnforge.llm.word_arrays import words

#: The hash of the mark behind a text, which counts as a token.
END = np.uint64(1)
#: Tokens that a file of the model is laid out for, and those counted together before they are sent on.
FILE_TOKENS, COUNTED_TOKENS = 1_000_000, 2_000_000
#: Files that a worker keeps open.
OPEN_FILES = 256
BASE_ADDED = 0.1


def tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, hashes of words and ends, tokens in each text)."""
    for found in words(texts):
        yield found.first, np.insert(found.hashes, np.cumsum(found.counts), END), found.counts + 1


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sums of their values' rows."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[starts], np.add.reduceat(values[order], starts) if len(keys) else values


def _parts(part: np.ndarray, keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """A row for each part, with its keys and values as bytes; parts ascend."""
    cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.empty(0, np.int64)
    ends = np.append(cuts[1:], len(part))
    return pa.RecordBatch.from_arrays(
        [pa.array(part[cuts].astype(np.int64)), pa.array([keys[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()), pa.array([values[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())],
        names=["part", "keys", "counts"],
    )


PARTS = "part long, keys binary, counts binary"


def _merged(table: pa.Table, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    keys = np.frombuffer(b"".join(x.as_buffer() for x in table.column("keys")), np.uint64)
    values = np.frombuffer(b"".join(x.as_buffer() for x in table.column("counts")), np.int64).reshape(-1, width)
    return table.column("part")[0].as_py(), *_summed(keys, values)


def _save(folder: str, name: str, array: np.ndarray) -> None:
    """Put a whole file in place at once: a task that is run again does no harm."""
    own = f"{folder}/.{name}-{uuid.uuid4().hex}"
    array.tofile(own)
    os.replace(own, f"{folder}/{name}")


def _count_kind(most: int) -> type:
    return np.uint32 if most < 2**32 else np.uint64


def _mapped(path: str, kind: type, width: int = 1) -> np.ndarray:
    array = np.memmap(path, kind, "r") if os.path.getsize(path) else np.empty(0, kind)
    return array.reshape(-1, width) if width > 1 else array


class Model(NamedTuple):
    """Where the files lie, and the few numbers that all workers need."""

    folder: str
    bits: int  #: the vocabulary has 2 ** bits ranges
    offsets: np.ndarray  #: the number of each range's first word
    tokens: int
    texts: int
    pair_files: int
    pairs: int  #: distinct ones
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    words_ending: tuple[int, ...]  #: how many words end 1, 2, and more distinct pairs

    @property
    def types(self) -> int:
        return int(self.offsets[-1])


class Vocabulary:
    def __init__(self, model: Model):
        self.model = model
        self.files: dict[tuple[str, int], np.ndarray] = {}

    def file(self, name: str, part: int, kind: type, width: int = 1) -> np.ndarray:
        if (name, part) not in self.files:
            if len(self.files) >= OPEN_FILES:
                self.files.clear()
            self.files[name, part] = _mapped(f"{self.model.folder}/{name}-{part}", kind, width)
        return self.files[name, part]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of sorted hashes; -1 where unknown."""
        bits, out = self.model.bits, np.full(len(hashes), -1, np.int64)
        cuts = np.searchsorted(hashes >> np.uint64(64 - bits) if bits else np.zeros(len(hashes), np.uint64), np.arange(2**bits + 1, dtype=np.uint64))
        for part in np.flatnonzero(np.diff(cuts)):
            own, known = hashes[cuts[part] : cuts[part + 1]], self.file("words", part, np.uint64)
            at = np.minimum(np.searchsorted(known, own), max(0, len(known) - 1))
            if len(known):
                out[cuts[part] : cuts[part + 1]] = np.where(known[at] == own, self.model.offsets[part] + at, -1)
        return out

    def values(self, name: str, numbers: np.ndarray, width: int = 1) -> np.ndarray:
        """Rows of a file beside the vocabulary, for sorted numbers. The mark before a text
        has the number behind the last word's, and files of its own."""
        out = np.zeros((len(numbers), width), np.int64)
        cuts = np.append(np.searchsorted(numbers, self.model.offsets), len(numbers))
        for part in np.flatnonzero(np.diff(cuts)):
            own = numbers[cuts[part] : cuts[part + 1]] - self.model.offsets[part]
            out[cuts[part] : cuts[part + 1]] = self.file(name, part, np.int64, width)[own].reshape(-1, width)
        return out


def _pair_files(keys: np.ndarray, voc: Vocabulary) -> np.ndarray:
    """Deals sorted pairs to files in their order, those of a very frequent left word to several."""
    left, right = _sides(keys)
    before = voc.values("before", left, 2).astype(float)
    place = before[:, 0] + before[:, 1] * (right / (voc.model.types + 1))
    return np.minimum(place * voc.model.pair_files / (voc.model.tokens + voc.model.texts), voc.model.pair_files - 1).astype(np.int64)


def _sides(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(2**32 - 1)).astype(np.int64)


def _pairs(numbers: np.ndarray, counts: np.ndarray, begin: int) -> np.ndarray:
    """A key for each token and the one before it; begin stands before a text."""
    left = np.append(begin, numbers[:-1])
    left[np.cumsum(counts) - counts] = begin
    return left.astype(np.uint64) << np.uint64(32) | numbers.astype(np.uint64)


def _counted(df: DataFrame, count: Callable[[list], pa.RecordBatch]) -> DataFrame:
    """count() gets the tokens of many texts at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for _, hashes, counts in tokens(batch.column(0)):
                held.append((hashes, counts))
                n += len(hashes)
                if n >= COUNTED_TOKENS:
                    yield count(held)
                    held, n = [], 0
        if held:
            yield count(held)

    return df.mapInArrow(run, PARTS)


def _discounts(n: np.ndarray) -> tuple[float, ...]:
    """The three discounts, from how many counts are 1, 2, 3 and 4; 0.5, 1 and 1.5 where there are too few."""
    if not all(n):
        return 0.5, 1.0, 1.5
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k) for k in (1, 2, 3))


def fit(df: DataFrame, text: str = "text") -> Model | None:
    """Learn from all texts; null counts as empty. None if there is no text at all."""
    spark = with_package(df).sparkSession
    texts = df.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    if not size[0]:
        return None
    folder = mounted_folder(spark, "ngram-model")
    bits = max(0, int(size[1] / 6 / FILE_TOKENS)).bit_length()

    def count_words(held: list) -> pa.RecordBatch:
        hashes, n = np.unique(np.concatenate([h for h, _ in held]), return_counts=True)
        return _parts(hashes >> np.uint64(64 - bits) if bits else np.zeros(len(hashes), np.uint64), hashes, n)

    def save_words(table: pa.Table) -> pa.Table:
        part, hashes, n = _merged(table, 1)
        _save(folder, f"words-{part}", hashes)
        _save(folder, f"counts-{part}", n)
        return pa.table({"part": [part], "types": [len(hashes)], "tokens": [int(n.sum())]})

    saved = _counted(texts, count_words).groupBy("part").applyInArrow(save_words, "part long, types long, tokens long").toPandas().set_index("part").reindex(range(2**bits), fill_value=0)
    for part in range(2**bits):  # ranges without a word
        if not saved.types[part]:
            _save(folder, f"words-{part}", np.empty(0, np.uint64))
            _save(folder, f"counts-{part}", np.empty(0, np.int64))
    before = np.cumsum([0, *saved.tokens]).tolist()
    total = before[-1]
    if saved.types.sum() >= 2**32 - 1:
        raise ValueError("a pair of words is one 64-bit key, so there may be 2^32 - 2 different words at most")
    model = Model(folder, bits, np.cumsum([0, *saved.types]), total, size[0], 1 + total // FILE_TOKENS, 0, (), (), ())

    # Beside each word: the tokens before it in the vocabulary's order, and its own.
    _save(folder, f"before-{2**bits}", np.array([total, size[0]]))

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.column(0).to_pylist():
                n = _mapped(f"{folder}/counts-{part}", np.int64)
                _save(folder, f"before-{part}", np.stack([before[part] + np.cumsum(n) - n, n], 1))
            yield batch

    spark.range(2**bits, numPartitions=2**bits).mapInArrow(lay_out, "id long").count()

    def count_pairs(held: list) -> pa.RecordBatch:
        voc = Vocabulary(model)
        hashes, counts = np.concatenate([h for h, _ in held]), np.concatenate([n for _, n in held])
        known, back = np.unique(hashes, return_inverse=True)
        keys, n = np.unique(_pairs(voc.find(known)[back], counts, model.types), return_counts=True)
        return _parts(_pair_files(keys, voc), keys, n)

    def save_pairs(table: pa.Table) -> pa.Table:
        """Save a range of pairs; send on, for each word, how many pairs with counts 1, 2 and more
        it begins, and how many it ends."""
        part, keys, n = _merged(table, 1)
        n = n.reshape(-1)
        _save(folder, f"pairs-{part}", keys)
        _save(folder, f"pair-counts-{part}", n.astype(_count_kind(n.max(initial=0))))
        left, right = _sides(keys)

        def sent(number: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            return _parts(np.searchsorted(model.offsets, number, "right") - 1, number.astype(np.uint64), values)

        starts = np.flatnonzero(np.append(True, left[1:] != left[:-1])) if len(left) else np.empty(0, np.int64)
        begun = np.zeros((len(starts), 4), np.int64)
        for k, kind in enumerate((n == 1, n == 2, n > 2)) if len(left) else ():
            begun[:, k] = np.add.reduceat(kind, starts, dtype=np.int64)
        batches = [sent(left[starts], begun)]
        number, times = np.unique(right, return_counts=True)
        ended = np.zeros((len(number), 4), np.int64)
        ended[:, 3] = times
        tally = np.array([[(n == k).sum() for k in (1, 2, 3, 4)] + [len(n)]])
        return pa.Table.from_batches([*batches, sent(number, ended), _parts(np.array([-1]), np.array([part], np.uint64), tally)])

    sides = stored(_counted(texts, count_pairs).groupBy("part").applyInArrow(save_pairs, PARTS), "ngram-sides")
    tallies = np.array([np.frombuffer(r.counts, np.int64) for r in sides.where("part < 0").collect()])

    def save_sides(table: pa.Table) -> pa.Table:
        part, numbers, values = _merged(table, 4)
        whole = np.zeros((saved.types[part] if part < 2**bits else 1, 4), np.int64)
        whole[numbers.astype(np.int64) - model.offsets[part]] = values
        _save(folder, f"sides-{part}", whole)
        return pa.table({"part": [part], "counts": [[int((whole[:, 3] == k).sum()) for k in (1, 2, 3, 4)]]})

    ends = sides.where("part >= 0").groupBy("part").applyInArrow(save_sides, "part long, counts array<long>").where(F.col("part") < 2**bits).collect()
    for part in range(2**bits):
        if not saved.types[part]:
            _save(folder, f"sides-{part}", np.empty((0, 4), np.int64))
    ending = np.sum([r.counts for r in ends], 0)
    return model._replace(
        pairs=int(tallies[:, 4].sum()), pair_discounts=_discounts(tallies[:, :4].sum(0)), word_discounts=_discounts(ending),
        words_ending=(int(ending[0]), int(ending[1]), model.types - int(ending[0] + ending[1])),
    )


def _log_chances(hashes: np.ndarray, counts: np.ndarray, voc: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token: how often it was learned, and its log10 probability by its own count and by the model."""
    model = voc.model
    known, back = np.unique(hashes, return_inverse=True)
    number = voc.find(known)
    order = np.argsort(number, kind="stable")[(number < 0).sum() :]
    seen, ending = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
    seen[order] = voc.values("before", number[order], 2)[:, 1]
    ending[order] = voc.values("sides", number[order], 4)[:, 3]
    base = np.log10((seen + BASE_ADDED) / (model.tokens + BASE_ADDED * (model.types + 1)))
    less = np.array([0.0, *model.word_discounts])
    spare = np.dot(less[1:], model.words_ending) / model.pairs / (model.types + 1)
    word = ((ending - less[np.minimum(ending, 3)]) / model.pairs + spare)[back]

    # A context or word that was never learned leaves the word's own probability.
    keys = _pairs(np.where(number < 0, 2**32 - 1, number)[back], counts, model.types)
    distinct, where = np.unique(keys, return_inverse=True)
    left, right = _sides(distinct)
    usable = left <= model.types
    context, sides = voc.values("before", left[usable], 2)[:, 1], voc.values("sides", left[usable], 4)[:, :3]
    met = np.zeros(len(context), np.int64)
    learned = np.flatnonzero(right[usable] < model.types)
    own = distinct[usable][learned]
    part = _pair_files(own, voc)
    cuts = np.searchsorted(part, np.arange(model.pair_files + 1))
    for k in np.flatnonzero(np.diff(cuts)):
        stored_keys = voc.file("pairs", k, np.uint64)
        if len(stored_keys):
            wanted = own[cuts[k] : cuts[k + 1]]
            wide = os.path.getsize(f"{model.folder}/pair-counts-{k}") > 4 * len(stored_keys)
            at = np.minimum(np.searchsorted(stored_keys, wanted), len(stored_keys) - 1)
            met[learned[cuts[k] : cuts[k + 1]]] = np.where(stored_keys[at] == wanted, voc.file("pair-counts", k, np.uint64 if wide else np.uint32)[at], 0)
    less = np.array([0.0, *model.pair_discounts])
    direct, kept = np.zeros(len(distinct)), np.ones(len(distinct))
    direct[usable] = (met - less[np.minimum(met, 3)]) / context
    kept[usable] = sides @ less[1:] / context
    return seen[back], base[back], np.log10(direct[where] + kept[where] * word)


def score_texts(df: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """Add n_tokens, n_known (tokens that were learned), train_tokens (long), base_score (log10
    probability by single tokens) and score (by the model) of each row's whole text.

    A null text counts as empty and has its end as the only token. Without a model, which
    knows no token, both scores are 0. Columns of these names are replaced; others stay.
    """
    added = {"n_tokens": "long", "n_known": "long", "train_tokens": "long", "base_score": "double", "score": "double"}
    df = with_package(df).drop(*(added.keys() - {text}))
    source = df.select("*", F.coalesce(F.col(text).cast("string"), F.lit("")).alias(free_name(df, "scored_text")))
    schema = df.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in added.items())).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voc = Vocabulary(model) if model else None
        for batch in batches:
            for first, hashes, counts in tokens(batch.column(batch.num_columns - 1)):
                starts, none = np.cumsum(counts) - counts, np.zeros(len(hashes))
                seen, base, chance = _log_chances(hashes, counts, voc) if voc else (none, none, none)
                own = batch.slice(first, len(counts))
                values = [counts, np.add.reduceat((seen > 0).astype(np.int64), starts), np.full(len(counts), model.tokens if model else 0), np.add.reduceat(base, starts), np.add.reduceat(chance, starts)]
                yield pa.RecordBatch.from_arrays([own.column(i) for i in range(batch.num_columns - 1)] + [pa.array(x) for x in values], names=schema.names)

    return source.mapInArrow(run, schema)
