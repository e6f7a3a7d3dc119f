"""Align the tokens of two tokenizers over the same text.

Texts are told apart by their whole content: each distinct text is tokenized and aligned
once, and counts as often as it occurs.  Two tokens are linked if their byte ranges
overlap.  What a link is worth depends on how many documents hold the same pair of ids
linked, which takes a second pass: the first one keeps each run of texts as one row with
its links in compact form, so only a run's different pairs are joined with their counts.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sagebrush.llm.batches import map_batches, read_table
from sagebrush.llm.vocabulary import byte_characters
from sagebrush.session import materialize

#: Bytes of text that are aligned in one go, and that share a row of links at least.
_CHUNK, _RUN = 1 << 20, 8 << 20
_CODEC = "zstd"
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def default_tokenizers() -> tuple[str, str]:
    """A byte-level and a word-piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


class ByteLevelTokens:
    """A ``tokenizers`` file with byte-level tokens; special strings are plain text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        byte = {character: i for i, character in enumerate(byte_characters())}
        size = self.tokenizer.get_vocab_size()
        self.bytes = [bytes(byte.get(c, 0) for c in self.tokenizer.id_to_token(i)) for i in range(size)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        found = self.tokenizer.encode_batch_fast([" " + text for text in texts], add_special_tokens=False)
        return [encoding.ids for encoding in found]


class PieceTokens:
    """A ``sentencepiece`` model, which puts a space before each text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_file=path)
        self.bytes = [bytes([int(self.model.id_to_piece(i)[3:-1], 16)]) if self.model.is_byte(i)
                      else self.model.id_to_piece(i).replace("▁", " ").encode()
                      for i in range(self.model.get_piece_size())]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def _numerals(count: int) -> np.ndarray:
    """Each number's digits, and room for a sign behind them; unused bytes are 0."""
    width = len(str(count - 1))
    table = np.zeros((count, width + 1), np.uint8)
    table[:, :width] = np.array([str(i) for i in range(count)], f"S{width}").view(np.uint8).reshape(count, width)
    return table


def _spells(side: ByteLevelTokens | PieceTokens, ids: Iterable[int], texts: list[str]) -> bool:
    """Whether the tokens' bytes are those of the texts, each behind a space."""
    return b"".join(map(side.bytes.__getitem__, ids)) == "".join([" " + text for text in texts]).encode()


class Aligner:
    def __init__(self, a: ByteLevelTokens, b: PieceTokens):
        self.a, self.b = a, b
        self.sizes = [np.array([len(token) for token in side.bytes]) for side in (a, b)]
        self.numerals = _numerals(max(len(a.bytes), len(b.bytes)))

    def align(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[bytes | None]]:
        """Per text :data:`COUNTS`, and its groups in writing, or None if a tokenizer does
        not give the text back as it is; and all texts' links in order, as id of A times the
        size of B's vocabulary plus id of B."""
        ids = self.a.encode(texts), self.b.encode(texts)
        whole = np.ones(len(texts), bool)
        for side, found in zip((self.a, self.b), ids):
            if not _spells(side, chain.from_iterable(found), texts):
                whole &= [_spells(side, one, [text]) for one, text in zip(found, texts)]
        counts, groups = np.zeros((len(texts), len(COUNTS)), np.int64), [None] * len(texts)
        places = np.flatnonzero(whole)
        if not len(places):
            return counts, np.zeros(0, np.int64), groups
        number_a, number_b = (np.array([len(side[i]) for i in places]) for side in ids)
        a, b = (np.fromiter(chain.from_iterable(side[i] for i in places), np.int64) for side in ids)
        ends_a, ends_b = (np.cumsum(sizes[side]) for sizes, side in zip(self.sizes, (a, b)))
        # Each place where a token of either side ends closes one link.
        marks = np.zeros(ends_a[-1] + 1, np.uint8)
        marks[ends_a] = 1
        marks[ends_b] += 2
        marks = marks[np.flatnonzero(marks)]
        closes_a, closes_b, closes_both = marks & 1 == 1, marks >= 2, marks == 3
        at_a, at_b, group = (np.cumsum(closes) - closes for closes in (closes_a, closes_b, closes_both))
        last = np.flatnonzero(closes_a)[np.cumsum(number_a) - 1]  # the texts' last links
        counts[places] = np.stack([number_a, number_b, np.diff(group[last], prepend=-1),
                                   np.diff(last, prepend=-1)], 1)

        # Numerals of both sides in the order of groups, with signs between them.
        a_until, b_until = (np.append(0, np.cumsum(closes)[closes_both]) for closes in (closes_a, closes_b))
        order_a = np.arange(len(a)) + b_until[group[closes_a]]
        order_b = np.arange(len(b)) + a_until[group[closes_b] + 1]
        signed = np.empty((len(a) + len(b), self.numerals.shape[1]), np.uint8)
        signed[order_a], signed[order_b] = self.numerals[a], self.numerals[b]
        signed[order_a, -1] = np.where(closes_both[closes_a], ord("|"), ord(","))
        signed[order_b, -1] = np.where(closes_both[closes_b], ord(";"), ord(","))
        signed[order_b[np.cumsum(number_b) - 1], -1] = 0
        used = signed != 0
        written = signed[used].tobytes()
        cuts = np.append(0, np.cumsum(used.sum(1))[np.cumsum(number_a + number_b) - 1]).tolist()
        for place, start, stop in zip(places, cuts, cuts[1:]):
            groups[place] = written[start:stop]
        return counts, a[at_a] * len(self.b.bytes) + b[at_b], groups


#: Where a space begins or ends the text or stands beside white space, tokens may reach across it.
_JOINED = re.compile(r"^ | $|  |\s \s")


def words(text: str) -> list[str]:
    """Parts of a text that both tokenizers encode one by one as they do in the text."""
    if not text:
        return []
    return [text] if _JOINED.search(text) else text.split(" ")


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start .. start + length - 1`` of every pair, in a row."""
    stops = np.cumsum(lengths)
    return np.arange(stops[-1] if len(stops) else 0) + np.repeat(starts - stops + lengths, lengths)


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sums of runs of ``lengths`` values."""
    total = np.append(np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, 0), 0)
    stops = np.cumsum(lengths)
    return total[stops] - total[stops - lengths]


def align_texts(aligner: Aligner, texts: list[str], copies: np.ndarray) -> dict:
    """What one run of different texts holds: :data:`COUNTS` and digest of each; its different
    id ``pairs``, in how many documents each is ``held``; and texts as words, words as pairs."""
    index: dict[str, int] = {}
    parts = [words(text) for text in texts]
    sequence = np.fromiter((index.setdefault(word, len(index)) for part in parts for word in part), np.int64)
    lengths = np.array([len(part) for part in parts], np.int64)
    found = []
    known, size, chunk = list(index), 0, []
    for at, word in enumerate(known):
        chunk.append(word)
        size += len(word)
        if size > _CHUNK or at == len(known) - 1:
            found.append(aligner.align(chunk))
            chunk, size = [], 0
    counts = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *(part[0] for part in found)])
    links = np.concatenate([np.zeros(0, np.int64), *(part[1] for part in found)])
    groups = [group for part in found for group in part[2]]

    bad = np.array([group is None for group in groups], bool)
    broken = _sums(bad[sequence].astype(np.int64), lengths) > 0
    sequence, lengths = sequence[~np.repeat(broken, lengths)], np.where(broken, 0, lengths)
    places, digests = sequence.tolist(), []
    for stop, length in zip(np.cumsum(lengths).tolist(), lengths.tolist()):
        written = b";".join([groups[word] for word in places[stop - length:stop]])
        digests.append(hashlib.sha256(written).hexdigest() if length else "")

    pairs, link_pairs = np.unique(links, return_inverse=True)
    word_links = counts[:, COUNTS.index("n_links")]
    word_starts = np.cumsum(word_links) - word_links
    used = _distinct(np.repeat(np.arange(len(texts)), lengths) << 32 | sequence)
    text, word = used >> 32, used & 0xFFFFFFFF
    held = np.repeat(text, word_links[word]) << 32 | link_pairs[_ragged(word_starts[word], word_links[word])]
    held = _distinct(held)
    held = np.bincount(held & 0xFFFFFFFF, copies[held >> 32], len(pairs)).astype(np.int64)
    return {"counts": _sums(counts[sequence], lengths), "digests": digests, "pairs": pairs, "held": held,
            "text_words": lengths, "words": sequence, "word_links": word_links, "links": link_pairs}


@functools.lru_cache(maxsize=1)
def load_aligner(a: str, b: str) -> Aligner:
    return Aligner(ByteLevelTokens(a), PieceTokens(b))


_TEXT = "key string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_RUN_SCHEMA = (f"run string, texts array<struct<{_TEXT}>>, pairs array<long>, held array<long>, "
               "text_words binary, words binary, word_links binary, links binary")
_PACKED = ("text_words", "words", "word_links", "links")
_RESULTS = (*COUNTS, "n_best", "count_sum", "groups_sha256")


def _pack(values: np.ndarray) -> bytes:
    return len(values).to_bytes(8, "little") + pa.compress(values.astype("<u4").tobytes(), _CODEC, asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    return np.frombuffer(pa.decompress(packed[8:], size * 4, _CODEC), "<u4").astype(np.int64)


def _runs(texts: DataFrame, a: str, b: str) -> DataFrame:
    """Aligns ``text`` with its number of ``copies``; a row for each run of texts."""
    names = [part.split()[0] for part in _TEXT.split(", ")]

    def row(run: list[str], copies: list[int]) -> dict:
        done = align_texts(load_aligner(a, b), run, np.array(copies))
        keys = [hashlib.sha256(text.encode()).hexdigest() for text in run]
        rows = zip(keys, *done["counts"].T.tolist(), done["digests"])
        return {"run": keys[0], "texts": [dict(zip(names, values)) for values in rows],
                "pairs": done["pairs"], "held": done["held"], **{name: _pack(done[name]) for name in _PACKED}}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, copies, size = [], [], 0
        for batch in batches:
            for text, count in zip(batch.column(0), batch.column(1).to_pylist()):
                waiting.append(text.as_py())
                copies.append(count)
                size += len(waiting[-1])
                if size >= _RUN:
                    yield pa.RecordBatch.from_pylist([row(waiting, copies)], schema)
                    waiting, copies, size = [], [], 0
        if waiting:
            yield pa.RecordBatch.from_pylist([row(waiting, copies)], schema)

    text = pa.struct([(name, pa.string() if name in ("key", "groups_sha256") else pa.int64()) for name in names])
    schema = pa.schema([("run", pa.string()), ("texts", pa.list_(text)), ("pairs", pa.list_(pa.int64())),
                        ("held", pa.list_(pa.int64())), *((name, pa.binary()) for name in _PACKED)])
    return texts.select("text", "copies").mapInArrow(run, _RUN_SCHEMA)


def _weighed(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The texts of runs with the worth of their links, from ``answers`` to the runs' pairs."""
    rows = []
    for run in batch.to_pylist():
        worth = np.zeros((len(run["answers"] or ()), 2), np.int64)
        for answer in run["answers"] or ():
            worth[answer["place"]] = answer["best"], answer["documents"]
        text_words, words, word_links, links = (_unpack(run[name]) for name in _PACKED)
        of_words = _sums(worth[links], word_links)
        for text, (best, total) in zip(run["texts"], _sums(of_words[words], text_words).tolist()):
            rows.append({**text, "n_best": best, "count_sum": total})
    names = [part.split()[0] for part in _WEIGHED.split(", ")]
    kinds = [pa.string() if "string" in part else pa.int64() for part in _WEIGHED.split(", ")]
    return pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, kinds))))


_WEIGHED = f"{_TEXT}, n_best long, count_sum long"


def align_tokens(df: DataFrame, text: str = "text", tokenizers: tuple[str, str] | None = None) -> DataFrame:
    """``df`` with measures of how the tokens of two tokenizers meet in each ``text``.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the parts between places where tokens of
    both sides end, ``n_links`` the overlapping pairs of tokens.  A pair of ids counts once
    for each row that holds it linked: ``count_sum`` adds this up over a text's links, and
    ``n_best`` counts the links to the partner that A's id has most often, ties included.
    ``groups_sha256`` is the digest of the groups, as ``a1,a2|b1;a3|b2``.

    Null and empty texts, and those that a tokenizer does not give back as they are, have
    zeros and an empty digest.  Repeated rows stay; columns named like a result are replaced.
    """
    a, b = tokenizers or default_tokenizers()
    texts = (df.select(F.col(text).alias("text")).where("text != ''")
             .groupBy("text").agg(F.count(F.lit(1)).alias("copies")))
    runs = materialize(_runs(texts, a, b), "aligned")
    held = (runs.select(F.explode(F.arrays_zip("pairs", "held")).alias("p"))
            .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.held").alias("documents")))
    # An id of A has at most as many partners as B has tokens.
    partners = Window.partitionBy(F.floor(F.col("pair") / len(load_aligner(a, b).b.bytes)))
    known = held.withColumn("best", (F.col("documents") == F.max("documents").over(partners)).cast("long"))
    asked = runs.select("run", F.posexplode("pairs").alias("place", "pair")).join(known, "pair")
    answers = asked.groupBy("run").agg(F.collect_list(F.struct("place", "documents", "best")).alias("answers"))
    weighed = map_batches(runs.select("run", "texts", *_PACKED).join(answers, "run", "left"), _weighed, _WEIGHED, rows=1)
    kept = [c for c in df.columns if c not in _RESULTS]
    keyed = df.select(*kept, F.sha2(F.col(text), 256).alias("_text_key"))
    measures = weighed.withColumnRenamed("key", "_text_key")
    counted = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in _RESULTS[:-1]]
    return keyed.join(measures, "_text_key", "left").select(
        *kept, *counted, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def document_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how byte-level and word-piece tokens of its text meet."""
    return align_tokens(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")
