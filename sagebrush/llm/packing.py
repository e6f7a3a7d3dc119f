"""Pack tokenized documents into training sequences of a fixed length.

Only the histogram of lengths is needed to plan: *patterns* of two or three
documents that fill a sequence are enumerated, non-negative least squares fits
how often to repeat each so that together they use up the histogram, and the
repeats are rounded down.  What is left over is packed best-fit, longest first,
again on counts.  The plan's size depends on the sequence length, not on the
number of documents; every document finds its place in it by its rank among the
documents of its length.
"""

from __future__ import annotations

import bisect
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sagebrush.llm.batches import map_batches, read_table
from sagebrush.llm.bpe import word_encoder
from sagebrush.llm.vocabulary import default_vocabulary
from sagebrush.session import materialize

#: Lengths that serve as a pattern's middle member, spread over the histogram.
MIDDLES = 24
#: Steps of the least-squares fit; it only affects how much is left for best-fit.
STEPS = 200
#: Documents of one length that one task ranks.
RANK_BLOCK = 100_000


def enumerate_patterns(counts: np.ndarray) -> np.ndarray:
    """Patterns as rows of three lengths, longest first, 0 for none.

    ``counts[n]`` is the number of documents of length ``n``; ``len(counts) - 1``
    is the sequence length.
    """
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    share = np.cumsum(counts[lengths]) / max(1, counts.sum())
    middles = np.unique(lengths[np.searchsorted(share, (np.arange(MIDDLES) + 0.5) / MIDDLES)])
    first, middle = (x.ravel() for x in np.meshgrid(lengths, np.append(0, middles)))
    fits = first + middle <= capacity
    first, middle = first[fits], middle[fits]
    # The longest present length that still fits fills the sequence up.
    present = np.append(0, lengths)
    last = present[np.searchsorted(present, capacity - first - middle, side="right") - 1]
    return np.unique(np.sort(np.stack([first, middle, last], 1), axis=1)[:, ::-1], axis=0)


def fit_repeats(counts: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """How often to use each pattern: non-negative least squares on the histogram
    by accelerated projected gradients."""
    target = counts / max(1, counts.max())
    target[0] = 0

    def used(repeats: np.ndarray) -> np.ndarray:
        total = np.bincount(patterns.ravel(), np.repeat(repeats, 3), len(counts))
        total[0] = 0  # "no document" may be used freely
        return total

    # A bound of the largest curvature: the most rows and columns can add up to.
    step = 1 / max(1, 3 * used(np.ones(len(patterns))).max())
    repeats = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(STEPS):
        gradient = (used(ahead) - target)[patterns].sum(axis=1)
        new = np.maximum(0, ahead - step * gradient)
        grown = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = new + (momentum - 1) / grown * (new - repeats)
        repeats, momentum = new, grown
    return repeats * max(1, counts.max())


def plan_sequences(counts: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """Groups of equal sequences: how many, and the (length, times) runs in each."""
    left = counts.astype(np.int64)
    capacity = len(left) - 1
    groups: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}  # by free room
    if left.any():
        patterns = enumerate_patterns(left)
        repeats = np.floor(fit_repeats(left, patterns)).astype(np.int64)
        for at in np.argsort(-repeats, kind="stable"):
            if not repeats[at]:
                break
            lengths, times = np.unique(patterns[at][patterns[at] > 0], return_counts=True)
            n = int(min(repeats[at], (left[lengths] // times).min()))
            if n:
                left[lengths] -= n * times
                groups.setdefault(capacity - int((lengths * times).sum()), []).append(
                    (n, list(zip(lengths.tolist(), times.tolist()))))
    rooms = sorted(groups)
    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            at = bisect.bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            each = min(room // length, n)
            if at < len(rooms):
                many, runs = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[at]
                taken = min(many, n // each)
                if many > taken:
                    _keep(groups, rooms, room, (many - taken, runs))
            else:
                taken, runs = n // each, []
            n -= taken * each
            _keep(groups, rooms, room - each * length, (taken, [*runs, (length, each)]))
    return [group for same in groups.values() for group in same]


def _keep(groups: dict, rooms: list[int], room: int, group: tuple) -> None:
    if room not in groups:
        groups[room] = []
        bisect.insort(rooms, room)
    groups[room].append(group)


def plan_places(groups: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """The plan by length and rank.  Columns: length, first rank, first sequence,
    documents of this run in each sequence, offset of the first."""
    ranks: dict[int, int] = {}
    places, sequence = [], 0
    for many, runs in groups:
        offset = 0
        for length, times in runs:
            places.append((length, ranks.get(length, 0), sequence, times, offset))
            ranks[length] = ranks.get(length, 0) + many * times
            offset += length * times
        sequence += many
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def rank_by_length(pieces: DataFrame, counts: dict[int, int], order: list[str]) -> DataFrame:
    """``pieces`` with ``rank``, from 0 among those of equal ``length``.

    A length that many pieces share is ranked in blocks, whose sizes are then summed.
    """
    spark = pieces.sparkSession
    blocks = spark.createDataFrame([(n, 1 + c // RANK_BLOCK) for n, c in counts.items()] or [(0, 1)],
                                   "length bigint, blocks bigint")
    blocked = pieces.join(F.broadcast(blocks), "length").withColumn(
        "block", F.pmod(F.xxhash64(*order), "blocks")).drop("blocks")
    sizes = blocked.groupBy("length", "block").count()
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    ranked = blocked.withColumn(
        "within", F.row_number().over(Window.partitionBy("length", "block").orderBy(*order)) - 1)
    return (ranked.join(sizes, ["length", "block"])
            .withColumn("rank", F.col("before") + F.col("within")).drop("block", "before", "within"))


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in sequences of at
    most ``capacity`` tokens.

    ``length`` (1 to ``capacity``) is the only input of the plan; ``order`` names
    columns that tell pieces apart (equal rows are interchangeable).  ``pieces`` is
    read three times, so pass a stored table.  No rows give no rows.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    places = plan_places(plan_sequences(histogram))
    starts = places[:, 0] << 48 | places[:, 1]
    ranked = rank_by_length(pieces, counts, order)
    columns = [c for c in ranked.columns if c != "rank"]

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
        run = places[np.searchsorted(starts, length << 48 | rank, side="right") - 1]
        sequence, nth = np.divmod(rank - run[:, 1], run[:, 3])
        found = {"sequence_id": run[:, 2] + sequence, "offset": run[:, 4] + nth * length}
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in columns), *map(pa.array, found.values())], [*columns, *found])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.select(*columns).schema)
    return map_batches(ranked, place, f"{schema}, sequence_id bigint, offset bigint", rows=100_000)


def tokenized_pieces(documents: DataFrame, vocabulary: str, capacity: int, end_token: int) -> DataFrame:
    """Each document's ids, closed by ``end_token``, cut every ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32`` (of little-endian unsigned
    32-bit ids).  A null text is empty: one piece that is only the end token.
    """
    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc, ids in zip(batch.column(0).to_pylist(), word_encoder(vocabulary).encode(batch.column(1).to_pylist())):
            ids += end_token.to_bytes(4, "little")
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                data = ids[at:at + 4 * capacity]
                rows.append((doc, piece, at // 4, len(data) // 4, zlib.crc32(data)))
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        types = [batch.schema.field(0).type, pa.int32(), *[pa.int64()] * 3]
        columns = zip(*rows) if rows else [[]] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), cut,
                       f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint", rows=10_000)


def pack_texts(documents: DataFrame, vocabulary: str | None = None, capacity: int = 4096,
               end_token: int = 1) -> DataFrame:
    """Tokenize and pack every document of ``documents`` (``doc_id``, ``text``)."""
    pieces = materialize(tokenized_pieces(documents, vocabulary or default_vocabulary(), capacity, end_token),
                         "tokenized-pieces")
    return pack(pieces, capacity, ["doc_id", "piece", "start", "ids_crc32"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens."""
    return pack_texts(read_table(spark, root, "documents"))
