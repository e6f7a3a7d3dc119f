"""Token counts from a finite-state form of a byte-pair vocabulary.

The vocabulary is compiled into a deterministic transducer over byte symbols.
After each symbol of a piece the byte-pair encoding of what was read ends in one
certain token, so a state needs only the text that may still become part of a
longer token, and which tokens end where in it.  Each transition carries the
number of tokens it adds (negative where symbols fuse tokens).  Transitions are
compiled when first used.

A long text is counted in chunks.  A chunk's *state map* tells what it does from
any entering state: white space resets the transducer, so the map is the word
parts at both edges and the count between them.  Maps compose associatively and
are combined pairwise, as in a parallel prefix scan.
"""

from __future__ import annotations

import functools
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sagebrush.llm.batches import map_batches, read_table
from sagebrush.llm.vocabulary import default_vocabulary, load_vocabulary

#: Characters in a chunk.
CHUNK = 1 << 20


class Transducer:
    def __init__(self, path: str):
        self.vocabulary = load_vocabulary(path)
        self.rank = {(a, b): rank for rank, (a, b, _) in enumerate(self.vocabulary.merges)}
        self.parts = {made: (rank, a, b) for rank, (a, b, made) in enumerate(self.vocabulary.merges)}
        # Symbols are characters: a byte inside a piece, or 256 more for its last byte.
        number = {i: chr(b) for b, i in enumerate(self.vocabulary.inner)}
        number |= {i: chr(256 + b) for b, i in enumerate(self.vocabulary.final)}
        self.token_of = dict(zip(number.values(), number))
        spelled = dict(number)
        for a, b, made in self.vocabulary.merges:
            spelled[made] = spelled[a] + spelled[b]
            self.token_of[spelled[made]] = made
        self.open = {text[:n] for text in self.token_of for n in range(len(text))}
        #: A state: text since the earliest token that may still grow, whether that
        #: text begins the piece, and per place in it the last token that ends there
        #: and how many tokens fewer there are up to it.
        self.states: list[tuple] = []
        self.number: dict[tuple, int] = {}
        self.moves: dict[int, tuple[int, int]] = {}
        self.start = self._state(("", True, ((None, 0),)))
        self.counts: dict[bytes, int] = {}

    def _state(self, state: tuple) -> int:
        if state not in self.number:
            self.number[state] = len(self.states)
            self.states.append(state)
        return self.number[state]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether neighbours ``left`` and ``right`` are what merging makes of their
        text: undoing the merges inside them from the last to the first, no pair
        across their border was ever due earlier."""
        due = len(self.rank)
        while True:
            if self.rank.get((left, right), due) < due:
                return False
            made_left, made_right = self.parts.get(left), self.parts.get(right)
            if made_left is None and made_right is None:
                return True
            if made_right is None or made_left and made_left[0] > made_right[0]:
                due, left = made_left[0], made_left[2]
            else:  # of equal pairs the left one is merged first
                due, right = made_right[0] + 1, made_right[1]

    def _compile(self, state: int, symbol: str) -> tuple[int, int]:
        text, begins, ends = self.states[state]
        text += symbol
        for at, (before, fewer) in enumerate(ends):
            token = self.token_of.get(text[at:])
            if token is not None and (before is None or self._stay_apart(before, token)):
                break
        added = 1 - fewer
        places = [(last, less + added) for last, less in ends] + [(token, 0)]
        keep = next(n for n in range(len(text) + 1) if text[n:] in self.open)
        target = self._state((text[keep:], begins and not keep, tuple(places[keep:])))
        self.moves[state << 9 | ord(symbol)] = move = (target, added)
        return move

    def count_piece(self, piece: bytes) -> int:
        state, total, moves = self.start, 0, self.moves
        for byte in piece[:-1]:
            state, added = moves.get(state << 9 | byte) or self._compile(state, chr(byte))
            total += added
        last = 256 + piece[-1]
        return total + (moves.get(state << 9 | last) or self._compile(state, chr(last)))[1]

    #: Words and transitions remembered; beyond it memory is emptied, which changes no result.
    REMEMBERED = 600_000

    def count_word(self, word: bytes) -> int:
        if word[0] == 255:
            return 1
        if len(self.moves) > self.REMEMBERED:
            self.moves.clear(), self.number.clear(), self.states.clear()
            self.start = self._state(("", True, ((None, 0),)))
        return sum(map(self.count_piece, self.vocabulary.pieces(word)))

    def count(self, text: str) -> int:
        """Tokens of a text that begins and ends at a word border."""
        total, counts = 0, self.counts
        for word in self.vocabulary.words(text):
            found = counts.get(word)
            if found is None:
                if len(counts) > self.REMEMBERED:
                    counts.clear()
                found = counts[word] = self.count_word(word)
            total += found
        return total


_EDGES = re.compile(r"([^ \t-\r]*)(?:([ \t-\r].*[ \t-\r]|[ \t-\r])([^ \t-\r]*))?", re.DOTALL)

#: What a chunk does: text before its first white space, tokens between, text after
#: its last white space; without white space all is in the first and the rest None.
StateMap = tuple[str, int | None, str]


def state_map(transducer: Transducer, chunk: str) -> StateMap:
    head, middle, tail = _EDGES.fullmatch(chunk).groups()
    return (head, None, "") if middle is None else (head, transducer.count(middle), tail)


def compose(transducer: Transducer, first: StateMap, second: StateMap) -> StateMap:
    if first[1] is None:
        return first[0] + second[0], second[1], second[2]
    if second[1] is None:
        return first[0], first[1], first[2] + second[0]
    return first[0], first[1] + transducer.count(first[2] + second[0]) + second[1], second[2]


def count_tokens(transducer: Transducer, text: str, chunk: int = CHUNK) -> int:
    if len(text) <= chunk:
        return transducer.count(text)
    maps = [state_map(transducer, text[at:at + chunk]) for at in range(0, len(text), chunk)]
    while len(maps) > 1:
        odd = maps[-1:] if len(maps) % 2 else []
        maps = [compose(transducer, a, b) for a, b in zip(maps[::2], maps[1::2])] + odd
    head, middle, tail = maps[0]
    return transducer.count(head) + (middle or 0) + transducer.count(tail)


@functools.lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    return Transducer(path)


def with_token_counts(df: DataFrame, text: str, vocabulary: str, key: str) -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole ``text``.

    A null text counts as empty and has no bytes and no tokens.  Repeated rows stay.
    """
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counter = transducer(vocabulary)
        counts = [count_tokens(counter, x) if x else 0 for x in batch.column(2).to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(counts, pa.int64())],
                                          ["key", "n_bytes", "n_tokens"])

    kind = df.schema[key].dataType.simpleString()
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return (map_batches(df.select(F.col(key), size, F.col(text)), count,
                        f"key {kind}, n_bytes bigint, n_tokens bigint")
            .withColumnRenamed("key", key))


def document_token_counts(spark: SparkSession, root: str, vocabulary: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Per document: bytes, tokens, and whether there are more than ``limit`` tokens."""
    counted = with_token_counts(read_table(spark, root, "documents"), "text",
                                vocabulary or default_vocabulary(), key="doc_id")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
