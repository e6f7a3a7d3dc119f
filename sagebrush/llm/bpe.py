"""Byte-pair encoding and decoding of whole texts.

The distinct words of a batch are encoded together with an index from each
mergeable pair to all its positions.  Ranks that have positions are taken in
ascending order; a rank is applied to all its positions at once, and only the
lists of the pairs that this makes are extended.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from sagebrush.llm.batches import map_batches, read_table
from sagebrush.llm.vocabulary import Vocabulary, default_vocabulary, load_vocabulary


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


class PairMerger:
    """Applies a vocabulary's merges to many words at once."""

    def __init__(self, vocabulary: Vocabulary):
        self.left, self.right, self.result = np.array(vocabulary.merges, np.int64).reshape(-1, 3).T
        keys = self.left << 32 | self.right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.inner = np.array(vocabulary.inner, np.int64)
        self.final = np.array(vocabulary.final, np.int64)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in a row, and the number of each piece's."""
        stops = np.cumsum([len(p) for p in pieces], dtype=np.int64)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        symbols = np.append(self.inner[data], -1)
        symbols[stops - 1] = self.final[data[stops - 1]]
        self._merge(symbols, stops)
        alive = symbols[:-1] >= 0
        return symbols[:-1][alive], np.diff(np.append(0, np.cumsum(alive))[np.append(0, stops)])

    def _merge(self, symbols: np.ndarray, stops: np.ndarray) -> None:
        none = len(symbols) - 1  # the position that stands for "no neighbour"
        after, before = np.arange(1, none + 2), np.arange(-1, none)
        after[stops - 1] = none
        before[np.append(0, stops[:-1])] = none
        positions: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            key = symbols[at] << 32 | symbols[after[at]]
            found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = (self.keys[found] == key) & (after[at] != none)
            ranks, at = self.order[found[hit]], at[hit]
            by_rank = np.argsort(ranks, kind="stable")
            ranks, at = ranks[by_rank], at[by_rank]
            starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for start, stop in zip(starts, starts[1:] if len(ranks) else ()):
                rank = int(ranks[start])
                if rank not in positions:
                    heapq.heappush(active, rank)
                positions[rank].append(at[start:stop])

        index(np.arange(none))
        while active:
            rank = heapq.heappop(active)
            at = _distinct(np.concatenate(positions.pop(rank)))
            at = at[(symbols[at] == self.left[rank]) & (symbols[after[at]] == self.right[rank])]
            if self.left[rank] == self.right[rank] and len(at) > 1:
                # In a run of equal symbols every second pair counts, from the left.
                place = np.arange(len(at))
                begins = np.append(True, after[at[:-1]] != at[1:])
                at = at[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = self.result[rank], -1
            after[at] = after[gone]
            before[after[at]] = at
            ahead = before[at]
            index(_distinct(np.concatenate([at, ahead[ahead != none]])))


class WordEncoder:
    """Ids of words, remembered while memory allows."""

    #: Words remembered; beyond it the memory is emptied, which changes no result.
    REMEMBERED = 1_000_000
    #: Different words merged at once; each of their letters takes some 100 bytes meanwhile.
    MERGED = 100_000

    def __init__(self, path: str):
        self.vocabulary = load_vocabulary(path)
        self.merger = PairMerger(self.vocabulary)
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> None:
        new = words - self.known.keys()
        if len(self.known) + len(new) > self.REMEMBERED:
            self.known, new = {}, words
        for word in [word for word in new if word[0] == 255]:
            new.remove(word)
            self.known[word] = int(word[1:]).to_bytes(4, "little")
        ordered = list(new)
        for start in range(0, len(ordered), self.MERGED):
            self._learn(ordered[start:start + self.MERGED])

    def _learn(self, new: list[bytes]) -> None:
        parts = list(map(self.vocabulary.pieces, new))
        plain = [piece for pieces in parts for piece in pieces]
        if plain:
            ids, counts = self.merger.encode(plain)
            data = ids.astype("<u4").tobytes()
            bounds = np.append(0, np.cumsum(counts) * 4)[np.cumsum([0, *map(len, parts)])].tolist()
            self.known.update(zip(new, map(data.__getitem__, map(slice, bounds, bounds[1:]))))
        else:
            self.known.update(dict.fromkeys(new, b""))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        words, new = self.vocabulary.words, set()
        for text in texts:
            new.update(words(text or ""))
        self.learn(new)
        # Cutting each text again costs less than keeping the words of all.
        return [b"".join(map(self.known.__getitem__, words(text or ""))) for text in texts]


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def encode_texts(df: DataFrame, text: str, vocabulary: str, key: str) -> DataFrame:
    """``key`` and ``token_ids`` (array of int) of every whole ``text``.

    A null text counts as empty and gives an empty array.  Repeated rows stay.
    """
    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = word_encoder(vocabulary).encode(batch.column(1).to_pylist())
        offsets = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
        values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), values)], ["key", "token_ids"])

    kind = df.schema[key].dataType.simpleString()
    return (map_batches(df.select(F.col(key), F.col(text)), encode, f"key {kind}, token_ids array<int>", rows=10_000)
            .withColumnRenamed("key", key))


def decode_tokens(df: DataFrame, vocabulary: str) -> DataFrame:
    """``df`` with ``decoded``: the tokens of ``token_ids`` joined by spaces, special
    ones included, as the vocabulary has no decoder of its own.  Null stays null."""
    kept = [c for c in df.columns if c != "decoded"]

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column(kept.index("token_ids"))
        tokens = pa.array(load_vocabulary(vocabulary).tokens).take(ids.flatten())
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        offsets = pa.array(np.cumsum([0, *lengths], dtype=np.int32))
        decoded = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " ")
        decoded = pc.if_else(ids.is_valid(), decoded, pa.scalar(None, pa.string()))
        return pa.RecordBatch.from_arrays([*batch.columns, decoded], [*kept, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*kept).schema)
    return map_batches(df.select(*kept), decode, f"{schema}, decoded string")


@functools.lru_cache(maxsize=1)
def _numerals(count: int) -> list[str]:
    return list(map(str, range(count)))


def recoded_digests(df: DataFrame, text: str, vocabulary: str, key: str) -> DataFrame:
    """``key``, ``n_tokens`` and the SHA-256 digests of every ``text``'s ids (decimal, joined
    by spaces) and of what they decode to.

    Encoding, decoding and digests are one step, in which one text at a time is written out;
    a null text counts as empty.  Repeated rows stay.
    """
    def recode(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = word_encoder(vocabulary)
        tokens = encoder.vocabulary.tokens
        numerals, rows = _numerals(len(tokens)), []
        for data in encoder.encode(batch.column(1).to_pylist()):
            ids = np.frombuffer(data, "<u4").tolist()
            rows.append((len(ids), *(hashlib.sha256(" ".join(map(names.__getitem__, ids)).encode()).hexdigest()
                                     for names in (numerals, tokens))))
        columns = zip(*rows) if rows else [[]] * 3
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string())))],
            ["key", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = df.schema[key].dataType.simpleString()
    return map_batches(df.select(F.col(key), F.col(text)), recode,
                       f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string",
                       rows=4000).withColumnRenamed("key", key)


def encode_and_decode(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: the number of tokens and digests of its ids and of the decoded text."""
    return recoded_digests(read_table(spark, root, "documents"), "text", vocabulary or default_vocabulary(), "doc_id")
