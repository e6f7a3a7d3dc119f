"""Remove passages that occur more than once in a corpus.

A repeat of ``window`` words holds at least one whole block of ``(window + 1) // 2``
words of any fixed cutting of its text.  So the index takes only each text's
non-overlapping blocks, every rolling window of that length probes it, and the blocks
that something else hits anchor the search.  Around anchors alone the windows of full
length are compared, which extends the hits to the maximal exact repeats.

Hashes travel packed, one row for each batch of texts and range of hash values, so a
window costs a few bytes in a shuffle, and a range holds about as many windows at any
size of the corpus.  Answers name places in a batch, whose list of texts travels once.  Half a hash is enough to find anchors, as a false one only has more
windows compared; windows of full length decide what is removed and keep all 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sagebrush.llm.batches import map_batches, read_table
from sagebrush.llm.windows import rolling_hashes, whole_windows, word_hashes
from sagebrush.session import materialize

#: Bytes of text whose windows share a range of hash values.
RANGE_BYTES = 12_000_000

_CODEC = "zstd"
_PACKED = "part int, batch bigint, keys binary, stops binary, hashes binary, places binary"


def _steps(places: np.ndarray) -> bytes:
    """Ascending places in few bytes, for :func:`_places`."""
    steps = np.diff(places.astype(np.uint32), prepend=np.uint32(0)).tobytes()
    return len(places).to_bytes(4, "little") + pa.compress(steps, _CODEC, asbytes=True)


def _places(steps: bytes) -> np.ndarray:
    size = int.from_bytes(steps[:4], "little")
    return np.cumsum(np.frombuffer(pa.decompress(steps[4:], 4 * size, _CODEC), np.uint32), dtype=np.uint32)


def _pack(keys: np.ndarray, stops: np.ndarray, hashes: np.ndarray, places: np.ndarray, parts: int,
          kept: type = np.uint64) -> pa.RecordBatch:
    """Rows of :data:`_PACKED`: the batch's different windows, by range of hash values, and
    one row with its texts and the places of windows that repeat within the batch.

    A passage that many texts share so travels once for each batch.  The low bits that fit
    ``kept`` tell windows of a range apart."""
    order = np.argsort(hashes, kind="stable")
    first = np.append(True, hashes[order[1:]] != hashes[order[:-1]])[:len(order)]
    within = np.sort(places[order[~first | np.append(~first[1:], False)[:len(order)]]])
    once = np.sort(order[first])
    hashes, places = hashes[once], places[once]
    part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    low, places = hashes[order].astype(kept), places[order]
    batch = int(np.bitwise_xor.reduce(keys * np.arange(1, 2 * len(keys), 2))) if len(keys) else 0
    rows = [(at, batch, None, None, low[a:b].tobytes(), _steps(places[a:b]))
            for at, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
    rows.append((batch % parts, batch, keys.tobytes(), stops.astype(np.uint32).tobytes(), None,
                 _steps(within)))
    types = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      ["part", "batch", "keys", "stops", "hashes", "places"])


_HITS = "batch bigint, keys binary, stops binary, places binary"


def _repeated(kept: type = np.uint64) -> Callable[[pa.Table], pa.Table]:
    """Turns the rows of a range into :data:`_HITS`: the places, in their batch, of windows
    that another batch holds too.  Rows with a batch's texts pass through."""
    def match(table: pa.Table) -> pa.Table:
        rows = table.select(["batch", "keys", "stops", "hashes", "places"]).to_pylist()
        found = [(row["batch"], row["keys"], row["stops"], row["places"]) for row in rows if row["hashes"] is None]
        rows = [row for row in rows if row["hashes"] is not None]
        hashes = np.concatenate([np.zeros(0, kept), *(np.frombuffer(row["hashes"], kept) for row in rows)])
        order = np.argsort(hashes, kind="stable")
        equal = hashes[order[1:]] == hashes[order[:-1]]
        repeated = np.zeros(len(hashes), bool)
        repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
        at = 0
        for row in rows:
            places = _places(row["places"])
            hit = places[repeated[at:at + len(places)]]
            at += len(places)
            if len(hit):
                found.append((row["batch"], None, None, _steps(hit)))
        types = [pa.int64(), *[pa.binary()] * 3]
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*found)) or [()] * 4, types)],
                        ["batch", "keys", "stops", "places"])

    return match


def _batches(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys and ends of a batch's texts, and the places of all its repeated windows.  Batches of
    equal rows share a number, but then also all their places."""
    rows = table.to_pylist()
    places = np.unique(np.concatenate([_places(row["places"]) for row in rows])).astype(np.int64)
    for keys, stops in {(row["keys"], row["stops"]) for row in rows if row["keys"] is not None}:
        yield np.frombuffer(keys, np.int64), np.frombuffer(stops, np.uint32).astype(np.int64), places


def anchor_blocks(texts: DataFrame, block: int, window: int, parts: int) -> DataFrame:
    """``row_key`` and ``anchors``: the text's blocks that some other window equals."""
    def probe(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, stops = word_hashes(batch.column(1).to_pylist())
        lengths = np.diff(np.append(0, stops))
        whole = whole_windows(stops, block)
        whole &= np.repeat(lengths >= window, lengths)[:len(whole)]
        return _pack(batch.column(0).to_numpy(), stops, rolling_hashes(hashes, block)[whole],
                     np.flatnonzero(whole), parts, np.uint32)

    def anchor(table: pa.Table) -> pa.Table:
        keys, blocks = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for owners, stops, places in _batches(table):
            text = np.searchsorted(stops, places, side="right")
            within = places - np.append(0, stops)[text]
            reference = within % block == 0
            keys.append(owners[text[reference]])
            blocks.append(within[reference] // block)
        return pa.table({"row_key": np.concatenate(keys), "anchor": np.concatenate(blocks)})

    hits = (map_batches(texts, probe, _PACKED, rows=4000)
            .groupBy("part").applyInArrow(_repeated(np.uint32), _HITS)
            .groupBy("batch").applyInArrow(anchor, "row_key bigint, anchor bigint"))
    return hits.groupBy("row_key").agg(F.collect_set("anchor").alias("anchors"))


def repeated_spans(texts: DataFrame, window: int, parts: int) -> DataFrame:
    """``row_key`` and the ``starts`` and ``ends`` of its words in repeats of ``window``
    words or more; ``texts`` has ``row_key`` and ``text``."""
    block = (window + 1) // 2
    # Written first, so that Spark knows its size: the texts stay where they are if it is small.
    anchored = texts.join(materialize(anchor_blocks(texts, block, window, parts), "anchors"), "row_key")

    def extend(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, stops = word_hashes(batch.column(1).to_pylist())
        anchors = batch.column(2)
        firsts = np.append(0, stops)[:-1]
        places = (np.repeat(firsts, np.diff(anchors.offsets.to_numpy()))
                  + anchors.flatten().to_numpy() * block)
        # A window of full length has its first whole block within its first half.
        near = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(near, np.maximum(places - block + 1, np.repeat(firsts, np.diff(anchors.offsets.to_numpy()))), 1)
        np.add.at(near, places + 1, -1)
        whole = whole_windows(stops, window)
        whole &= np.cumsum(near)[:len(whole)] > 0
        return _pack(batch.column(0).to_numpy(), stops, rolling_hashes(hashes, window)[whole],
                     np.flatnonzero(whole), parts)

    def join_up(table: pa.Table) -> pa.Table:
        found = [[np.zeros(0, np.int64)] * 3]
        for keys, stops, places in _batches(table):
            if not len(places):
                continue
            edges = np.bincount(places, minlength=stops[-1] + 1) - np.bincount(places + window, minlength=stops[-1] + 1)
            covered = np.cumsum(edges) > 0
            change = np.diff(covered, prepend=False)
            change[stops[:-1]] |= covered[stops[:-1]]  # a span ends with its text
            starts = np.flatnonzero(change & covered)
            ends = np.flatnonzero(np.append(change, True)[1:] & covered) + 1
            text = np.searchsorted(stops, starts, side="right")
            first = np.append(0, stops)[text]
            found.append((keys[text], starts - first, ends - first))
        columns = [np.concatenate(c) for c in zip(*found)]
        return pa.table(columns, ["row_key", "start", "end"])

    spans = (map_batches(anchored.select("row_key", "text", "anchors"), extend, _PACKED, rows=4000)
             .groupBy("part").applyInArrow(_repeated(), _HITS)
             .groupBy("batch").applyInArrow(join_up, "row_key bigint, start bigint, end bigint"))
    return spans.groupBy("row_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def remove_repeats(documents: DataFrame, window: int = 35, key: str = "doc_id") -> DataFrame:
    """``documents`` with every word removed that lies in a run of ``window`` words
    which also starts anywhere else, the same text included.

    ``text`` becomes the kept words joined by single spaces; ``n_words`` and
    ``n_removed`` count words before and removed.  Texts without a repeat are joined
    the same way; a null text has no words and becomes empty.  All copies of a passage
    go.  Repeated rows are repeats of each other.
    """
    if window < 2:
        raise ValueError("a repeat has two words at least")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 8 + size // RANGE_BYTES
    row_key = F.xxhash64(key, "text")
    spans = materialize(repeated_spans(documents.select(row_key.alias("row_key"), "text"), window, parts), "spans")
    columns = [c for c in documents.columns if c not in ("n_words", "n_removed")]
    rows = documents.select(row_key.alias("row_key"), F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"))
    joined = rows.join(spans, "row_key", "left").select("row", "spans")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, counts, removed = [], [], []
        at, given = columns.index("text"), batch.column(0).flatten()
        for text, spans in zip(given[at].to_pylist(), batch.column(1).to_pylist()):
            words = (text or "").encode().split()
            counts.append(len(words))
            for span in sorted(spans or [], key=lambda s: -s["start"]):
                del words[span["start"]:span["end"]]
            removed.append(counts[-1] - len(words))
            texts.append(b" ".join(words).decode())
        kept = [pa.array(texts, pa.string()) if i == at else given[i] for i in range(len(columns))]
        return pa.RecordBatch.from_arrays([*kept, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                                          [*columns, "n_words", "n_removed"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*columns).schema)
    return map_batches(joined, cut, f"{schema}, n_words bigint, n_removed bigint")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many lie in repeats of 35 words or more, and a
    digest of the rest."""
    cut = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
