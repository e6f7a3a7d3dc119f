"""Quality rules as a short-circuit cascade.

A document is kept if it breaks no rule, so the order of the rules changes only the
work.  On a sample each rule's seconds and share of rejected documents are measured;
rules run in order of rejections per second, each only on what the earlier ones left.
"""

from __future__ import annotations

import functools
import time
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sagebrush.llm.batches import map_batches, read_table

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
#: Documents on which the rules' order is estimated.
SAMPLE = 500


class Page:
    """A text and its measures, each taken once, when a rule first asks for it."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.data = self.text.encode()
        self.words = self.data.split()
        self.n_words = len(self.words)

    @functools.cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, " \t\n\v\f\r"))

    @functools.cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @functools.cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.data.split(b"\n") if line.strip()]

    @functools.cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @functools.cached_property
    def n_repeat_words(self) -> int:
        """Words in a window of :data:`WINDOW` words that the text holds twice or more."""
        windows = self.n_words - WINDOW + 1
        if windows < 2:
            return 0
        number = {word: i for i, word in enumerate(set(self.words))}
        ids = np.fromiter(map(number.__getitem__, self.words), np.uint64, self.n_words) + np.uint64(1)
        ids = (ids * np.uint64(0x9E3779B97F4A7C15)) ^ (ids * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(29))
        hashed = np.zeros(windows, np.uint64)
        for at in range(WINDOW):
            hashed = hashed * np.uint64(0xD6E8FEB86659FD93) + ids[at:at + windows]
        order = np.argsort(hashed)
        equal = hashed[order[1:]] == hashed[order[:-1]]
        covered = np.zeros(self.n_words + 1, np.int64)
        repeated = np.zeros(windows, bool)
        repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
        covered[:windows] += repeated
        covered[WINDOW:WINDOW + windows] -= repeated
        return int(np.count_nonzero(np.cumsum(covered)))

    @property
    def base_failed(self) -> bool:
        """Too short, or more than 30 % of it repeats."""
        return self.n_words < 20 or 100 * self.n_repeat_words > 30 * self.n_words


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Page], bool]


RULES = [
    Rule("too short or repeated", lambda page: page.base_failed),
    Rule("over one symbol in ten words", lambda page: 10 * page.n_symbols > page.n_words),
    Rule("over 40 % repeated lines", lambda page: 10 * page.n_dup_lines > 4 * len(page.lines)),
    Rule("words of under 2 or over 15 letters on average",
         lambda page: not 2 * page.n_words <= page.word_chars <= 15 * page.n_words),
    Rule("under 5 % different words", lambda page: 20 * len(set(page.words)) < page.n_words),
    Rule("over 30 % capitals", lambda page: 10 * sum(map(str.isupper, page.text)) > 3 * page.word_chars),
    Rule("over 80 % of words with an exclamation mark",
         lambda page: 10 * sum(b"!" in word for word in page.words) > 8 * page.n_words),
    Rule("under half letters", lambda page: 2 * sum(map(str.isalpha, page.text)) < page.word_chars),
]


def order_rules(texts: list[str | None], rules: list[Rule]) -> list[Rule]:
    """``rules`` by rejections per second on ``texts``, the best first."""
    worth = {}
    for rule in rules:
        pages = [Page(text) for text in texts]
        began = time.perf_counter()
        rejected = sum(map(rule.rejects, pages))
        worth[rule.name] = rejected / (time.perf_counter() - began + 1e-9)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def apply_rules(documents: DataFrame, rules: list[Rule] | None = None, key: str = "doc_id") -> DataFrame:
    """``key``, the base measures of every whole ``text`` and whether it is ``kept``.

    A null text has no words and is not kept.  Repeated rows stay.
    """
    rules = RULES if rules is None else rules
    ordered = order_rules([row[0] for row in documents.select("text").limit(SAMPLE).collect()], rules)
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    names = [rule.name for rule in ordered]

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        cascade = sorted(rules, key=lambda rule: names.index(rule.name))
        rows = []
        for page in map(Page, batch.column(1).to_pylist()):
            kept = not any(rule.rejects(page) for rule in cascade)
            rows.append((*(getattr(page, name) for name in measures), page.base_failed, kept and not page.base_failed))
        columns = list(zip(*rows)) or [()] * 7
        types = [pa.int64()] * 5 + [pa.bool_()] * 2
        return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)],
                                          ["key", *measures, "base_failed", "kept"])

    kind = documents.schema[key].dataType.simpleString()
    schema = ", ".join([f"key {kind}", *(f"{name} bigint" for name in measures), "base_failed boolean, kept boolean"])
    return map_batches(documents.select(key, "text"), measure, schema).withColumnRenamed("key", key)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measure every document and keep those that break no rule."""
    return apply_rules(read_table(spark, root, "documents"))
