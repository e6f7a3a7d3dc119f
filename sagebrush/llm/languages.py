"""Language identification with one Bloom filter for all languages.

Each slot of the filter holds a bit mask of languages.  Adding a letter n-gram to a
language sets that language's bit in the n-gram's slots; the masks in an n-gram's
slots, combined with *and*, name all languages that hold it.  A text is scored by
the number of its n-grams in each language, less what the filter's share of false
positives alone would give.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sagebrush.llm.batches import held_out, map_batches, read_table
from sagebrush.llm.characters import SPACE, code_points, letter_table

UNKNOWN = "und"
#: Letters in an n-gram; the space beside a word counts as one.
GRAM = 4
#: Slots of the filter, and slots per n-gram.
SLOTS = 1 << 20
PROBES = 3
#: Documents to learn each language from, and n-grams kept for each.
TRAINING_DOCUMENTS = 600
GRAMS = 30_000
#: A text is in a language if that holds this part of the share of n-grams that it holds
#: of nearly all texts it was learned from.
FAMILIAR = 0.5

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                         0xD6E8FEB86659FD93], np.uint64)


def gram_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each n-gram, in order; none if the text has no letter."""
    codes = letter_table()[code_points(text)]
    codes = np.concatenate([[SPACE], np.where(codes == 0, SPACE, codes), [SPACE] * (GRAM - 1)]).astype(np.uint64)
    size = len(codes) - GRAM + 1
    hashed = sum(codes[at:at + size] * _MULTIPLIERS[at] for at in range(GRAM))
    # An n-gram counts if its second letter is one, so spaces in a row add nothing.
    hashed = hashed[codes[1:size + 1] != SPACE]
    return (hashed ^ hashed >> np.uint64(31)) * _MULTIPLIERS[1]


def probes(hashed: np.ndarray) -> list[np.ndarray]:
    return [(hashed >> np.uint64(20 * nth) & np.uint64(SLOTS - 1)).astype(np.int64) for nth in range(PROBES)]


@dataclass
class LanguageFilter:
    languages: list[str]  # bit by bit, the most frequent first
    masks: np.ndarray
    least_known: float = 0.0  # share of n-grams that its language holds of any text in one

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        """``grams``: the n-gram hashes of each language, 64 languages at most."""
        if len(grams) > 64:
            raise ValueError(f"a slot's mask has room for 64 languages, not {len(grams)}")
        masks = np.zeros(SLOTS, np.uint64)
        for bit, hashed in enumerate(grams.values()):
            for slots in probes(hashed):
                masks[np.unique(slots)] |= np.uint64(1 << bit)
        return cls(list(grams), masks)

    def false_positives(self) -> np.ndarray:
        """The chance of each language to seem to hold an n-gram that it lacks."""
        return np.array([(self.masks >> np.uint64(bit) & np.uint64(1)).mean() ** PROBES
                         for bit in range(len(self.languages))])

    def predict(self, text: str | None, chance: np.ndarray) -> tuple[str, float, float]:
        """The language with most n-grams, the more frequent one on a tie, its share of
        all languages' n-grams, and the share of the text's n-grams that it holds.
        ``und`` and 0 for a text without letters."""
        hashed = gram_hashes(text or "")
        if not len(hashed) or not self.languages:
            return UNKNOWN, 0.0, 0.0
        first, *others = probes(hashed)
        held = self.masks[first]
        for slots in others:
            held &= self.masks[slots]
        counts = np.array([np.count_nonzero(held & np.uint64(1 << bit)) for bit in range(len(self.languages))])
        true = np.maximum(0, (counts - len(hashed) * chance) / (1 - np.minimum(chance, 0.99)))
        best = int(np.argmax(true))
        return self.languages[best], float(true[best] / max(true.sum(), 1e-9)), float(true[best] / len(hashed))


def learn_languages(labelled: DataFrame) -> LanguageFilter:
    """Learn from ``text`` and ``lang`` of about :data:`TRAINING_DOCUMENTS` rows per
    language, chosen by a hash of the text.

    A language holds its most frequent n-grams, except those that are several times
    as frequent in another one.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    many = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(many, key=lambda name: (-many[name], name))
    spread, bound = 1 << 30, F.lit(0)
    for name, count in many.items():
        bound = F.when(F.col("lang") == name, int(min(1, TRAINING_DOCUMENTS / count) * spread)).otherwise(bound)
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(spread)) < bound)

    def count_grams(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = {}
        for text, lang in zip(*(column.to_pylist() for column in batch.columns)):
            found.setdefault(lang, []).append(np.unique(gram_hashes(text)))
        rows = [(lang, *np.unique(np.concatenate(each), return_counts=True)) for lang, each in found.items()]
        return pa.RecordBatch.from_arrays([
            pa.array([lang for lang, grams, _ in rows for _ in grams], pa.string()),
            pa.array(np.concatenate([np.zeros(0, np.int64), *(g.view(np.int64) for _, g, _ in rows)])),
            pa.array(np.concatenate([np.zeros(0, np.int64), *(n for *_, n in rows)]))], ["lang", "gram", "documents"])

    counted = (map_batches(sample, count_grams, "lang string, gram bigint, documents bigint")
               .groupBy("lang", "gram").agg(F.sum("documents").alias("documents")).where("documents > 1"))
    sampled = {name: min(count, TRAINING_DOCUMENTS) for name, count in many.items()}
    table = counted.toPandas()
    table["share"] = table["documents"] / table["lang"].map(sampled).astype(float)
    highest = table.groupby("gram")["share"].transform("max")
    table = table[table["share"] * 4 > highest].sort_values(["share", "gram"], ascending=[False, True])
    learned = LanguageFilter.build({
        name: table.loc[table["lang"] == name, "gram"].to_numpy(np.int64)[:GRAMS].view(np.uint64)
        for name in languages})
    known = (identify_languages(sample, learned, "lang").where("lang = lang_pred")
             .groupBy("lang").agg(F.percentile_approx("lang_known", 0.01).alias("known")).collect())
    learned.least_known = FAMILIAR * min((row["known"] for row in known), default=0.0)
    return learned


def identify_languages(documents: DataFrame, languages: LanguageFilter, key: str = "doc_id") -> DataFrame:
    """``key``, ``lang_pred``, ``lang_score`` and ``lang_known`` of every whole ``text``:
    its language, and that language's share of all languages' n-grams and of the text's.
    Repeated rows stay."""
    shared = documents.sparkSession.sparkContext.broadcast(languages)
    chance = languages.false_positives()

    def identify(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shared.value.predict(text, chance) for text in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array([name for name, _, _ in found], pa.string()),
                                           pa.array([score for _, score, _ in found], pa.float64()),
                                           pa.array([known for *_, known in found], pa.float64())],
                                          ["key", "lang_pred", "lang_score", "lang_known"])

    kind = documents.schema[key].dataType.simpleString()
    return (map_batches(documents.select(key, "text"), identify,
                        f"key {kind}, lang_pred string, lang_score double, lang_known double")
            .withColumnRenamed("key", key))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; a quarter is held out from learning."""
    documents = read_table(spark, root, "documents")
    languages = learn_languages(documents.where(~held_out("doc_id")))
    return identify_languages(documents, languages).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
