"""Byte-level BPE: texts to token ids and back.

Merging keeps a segment tree over byte positions. The leaf of a token's first
byte holds the rank of the pair that it forms with the next token, and each
inner node the least (rank, position) below it, so the root names the leftmost
pair of lowest rank. A merge changes three leaves, each in logarithmic time,
which keeps very long runs without a break cheap.

The different words of many texts are merged together: their trees are the rows of
a matrix, and each step makes the next merge of every word that has one left.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.llm.expressions import free_name
from churnforge.llm.storage import with_package

#: Splits a text into the pieces that are merged on their own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of the texts that are encoded together.
TOGETHER = 1 << 22
#: Bytes of the words that are merged in matrices; longer ones are merged one by one.
WIDTHS = (8, 16, 32, 64)
#: Words in a matrix, few enough for a processor's cache.
ROWS = 1 << 12


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    n = len(piece)
    if piece in ranks:
        return [ranks[piece]]
    size = 1 << (n - 2).bit_length()
    none = (len(ranks) + 1 << 32) * n  # above every rank * n + position
    get = ranks.get
    tree = [none] * (2 * size)
    for i in range(n - 1):
        if (rank := get(piece[i : i + 2])) is not None:
            tree[size + i] = rank * n + i
    for k in range(size - 1, 0, -1):
        tree[k] = min(tree[2 * k], tree[2 * k + 1])
    after, before = list(range(1, n + 2)), list(range(-1, n))

    def put(i: int, value: int) -> None:
        k = size + i
        tree[k] = value
        while k > 1:
            low, other = tree[k], tree[k ^ 1]
            k >>= 1
            if other < low:
                low = other
            if tree[k] == low:
                return
            tree[k] = low

    while (best := tree[1]) < none:
        i = best % n
        gone = after[i]
        end = after[gone]
        after[i] = end
        before[end] = i
        if gone < n - 1:
            put(gone, none)
        rank = get(piece[i : after[end]]) if end < n else None
        put(i, none if rank is None else rank * n + i)
        if i:
            left = before[i]
            rank = get(piece[left:end])
            put(left, none if rank is None else rank * n + left)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class PairRanks:
    """The rank of each pair of tokens that merge into another, in a sorted table."""

    def __init__(self, ranks: dict[bytes, int]):
        self.none = max(ranks.values()) + 1
        halves = ((ranks.get(t[:i]), ranks.get(t[i:]), rank) for t, rank in ranks.items() for i in range(1, len(t)))
        pairs = np.array([x for x in halves if None not in x] or [(self.none,) * 3], np.int64)
        keys = pairs[:, 0] * (self.none + 1) + pairs[:, 1]
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], pairs[order, 2]
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)])
        self.of_bytes = self(self.bytes[:, None], self.bytes)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs; `none` where they don't merge."""
        keys = left * (self.none + 1) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], self.none)


def merge_together(pieces: list[bytes], width: int, pairs: PairRanks) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of pieces of 1 to `width` bytes (a power of two), one after the other, and their number for each piece."""
    n, none = len(pieces), pairs.none * width
    sizes = np.fromiter(map(len, pieces), np.int64, n)
    letters = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), np.uint8).reshape(n, width)
    at = np.arange(width)
    kept = at < sizes[:, None]
    # One more token behind the last byte, which merges with nothing.
    tokens = np.full((n, width + 1), pairs.none)
    tokens[:, :-1][kept] = pairs.bytes[letters[kept]]
    after = np.tile(np.arange(1, width + 2), (n, 1))
    before = np.tile(np.maximum(np.arange(-1, width), 0), (n, 1))
    tree = np.full((n, 2 * width), none)
    first = pairs.of_bytes[letters[:, :-1], letters[:, 1:]]
    tree[:, width:-1] = np.where(kept[:, 1:] & (first < pairs.none), first * width + at[:-1], none)
    level = width
    while level > 1:
        tree[:, level // 2 : level] = tree[:, level : 2 * level].reshape(n, level // 2, 2).min(axis=2)
        level //= 2
    rows = np.arange(n)
    while len(rows := rows[tree[rows, 1] < none]):
        rank, i = np.divmod(tree[rows, 1], width)
        gone = after[rows, i]
        end = after[rows, gone]
        tokens[rows, i], after[rows, i], before[rows, end], kept[rows, gone] = rank, end, i, False
        tree[rows, width + gone] = none
        # The first token has itself before it, so its leaf is set twice.
        left = before[rows, i]
        for start, stop in ((left, i), (i, end)):
            found = pairs(tokens[rows, start], tokens[rows, stop])
            tree[rows, width + start] = np.where(found < pairs.none, found * width + start, none)
        node = width + np.stack([left, i, gone])
        while node[0, 0] > 1:
            node >>= 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
    return tokens[:, :-1][kept], kept.sum(axis=1)


def _distinct(words: Iterable[str]) -> tuple[pa.Array, pa.Array]:
    """The different words, and the place of each word among them."""
    coded = pa.array(list(words), pa.string()).dictionary_encode()
    return coded.dictionary, coded.indices


def _lists(values: pa.Array | np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """Values cut into lists behind the given numbers of them."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values))


def _joined(lists: pa.ListArray, places: pa.Array, sizes: Iterable[int]) -> pa.ListArray:
    """The lists at the given places, each `size` of them joined into one."""
    taken = lists.take(places)
    ends = np.cumsum(np.fromiter(sizes, np.int64))
    return _lists(taken.values, taken.offsets.to_numpy()[ends])


class ByteBpe:
    """An encoding given by its ranks and split pattern.

    No match of the pattern may run on over a space behind a character that isn't white space.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.pairs = PairRanks(ranks)
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(by_rank.get, range(self.pairs.none)), pa.binary())
        self.names = pa.array(map(str, range(self.pairs.none)))
        white = r"\p{White_Space}"
        self.pieces = regex.compile(pattern.replace(r"\s", white).replace(r"\S", white.replace("p", "P", 1))).findall
        self.spaced = regex.compile(r"\s ").search

    def __reduce__(self) -> tuple:
        return ByteBpe, (self.ranks, self.pattern)

    def _words(self, text: str) -> list[str]:
        """The text cut before its spaces, where no piece runs on."""
        if self.spaced(text) or text[:1] == " ":
            return self.pieces(text)
        head, *rest = text.split(" ")
        return [head, *map(" ".__add__, rest)]

    def _merged(self, pieces: pa.Array) -> pa.ListArray:
        """Token ids of each piece."""
        data = pieces.cast(pa.binary())
        whole = pc.index_in(data, self.tokens).fill_null(-1).to_numpy()
        widths = np.where(whole < 0, np.searchsorted(WIDTHS, pc.binary_length(data).to_numpy()), -1)
        places = [np.flatnonzero(widths < 0)]
        ids, sizes = [whole[places[0]]], [np.ones(len(places[0]), np.int64)]
        for i, width in enumerate(WIDTHS):
            some = np.flatnonzero(widths == i)
            for start in range(0, len(some), ROWS):
                places.append(some[start : start + ROWS])
                found = merge_together(data.take(pa.array(places[-1])).to_pylist(), width, self.pairs)
                ids.append(found[0])
                sizes.append(found[1])
        for place in np.flatnonzero(widths == len(WIDTHS)):
            places.append(np.array([place]))
            ids.append(np.array(merge(data[place].as_py(), self.ranks)))
            sizes.append(np.array([len(ids[-1])]))
        lists = _lists(np.concatenate(ids).astype(np.int32), np.concatenate(sizes).cumsum())
        return lists.take(pa.array(np.argsort(np.concatenate(places))))

    def encode_all(self, texts: list[str]) -> pa.ListArray:
        """Token ids of each text; different words are split into pieces once, and different pieces merged once."""
        parts = list(map(self._words, texts))
        words, of_texts = _distinct(chain.from_iterable(parts))
        split = list(map(self.pieces, words.to_pylist()))
        pieces, of_words = _distinct(chain.from_iterable(split))
        return _joined(_joined(self._merged(pieces), of_words, map(len, split)), of_texts, map(len, parts))

    def encode(self, text: str) -> list[int]:
        return self.encode_all([text])[0].as_py()

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), b"")

    def decode(self, ids: list[int]) -> bytes:
        return self.decode_all(pa.array([ids], pa.list_(pa.int32())))[0].as_py()

    def listed(self, ids: pa.ListArray) -> pa.Array:
        """Each list of ids as decimal numbers, joined by commas."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.names.take(ids.values)), ",")


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a .tiktoken file: a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_texts(df: DataFrame, ranks_path: str, text: str = "text", pattern: str = SPLIT_PATTERN, keep_ids: bool = True) -> DataFrame:
    """Add the tokens of each row's whole text; a null text counts as empty.

    Adds token_ids array<int> (if keep_ids), n_tokens long, ids_sha256 (of the decimal ids joined by
    commas) and decoded_sha256 (of the bytes that the ids decode to). Columns of these
    names are replaced; all others stay. The ranks, a file of fixed size on the driver's
    machine, are broadcast.
    """
    added = {"token_ids": "array<int>"} if keep_ids else {}
    added |= {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    df = with_package(df).drop(*({"token_ids", *added} - {text}))
    # Workers keep the value of a broadcast from task to task.
    encoding = df.sparkSession.sparkContext.broadcast(ByteBpe(read_ranks(ranks_path), pattern))
    source = df.withColumn(free_name(df, "token_text"), F.coalesce(F.col(text).cast("string"), F.lit("")))
    schema = df.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in added.items())).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding.value
        for batch in chain.from_iterable(map(_slices, batches)):
            ids = bpe.encode_all(batch.column(batch.num_columns - 1).to_pylist())
            columns = [*batch.columns[:-1], *([ids] if keep_ids else []), pc.list_value_length(ids).cast(pa.int64())]
            columns += [_digests(bpe.listed(ids)), _digests(bpe.decode_all(ids))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(run, schema)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows in order, cut so that a slice has no more than TOGETHER bytes of text (its last column) before its last row."""
    ends = pc.binary_length(batch.column(batch.num_columns - 1)).to_numpy().cumsum(dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // TOGETHER)) + 1
    for start, stop in pairwise([0, *cuts.tolist(), batch.num_rows]):
        yield batch.slice(start, stop - start)


def _digests(values: pa.Array) -> pa.Array:
    return pa.array((hashlib.sha256(value.as_buffer()).hexdigest() for value in values), pa.string())
