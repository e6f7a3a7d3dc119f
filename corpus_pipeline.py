"""Prepare a text corpus for training: filter, remove duplicates and repeats, pack.

Each stage takes the documents that the one before it kept, and returns documents in
the same columns; the last returns the packed pieces.  :func:`run` writes each stage's
result as Parquet and reads it again as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sagebrush.llm import languages, near_duplicates, packing, repeats, toxicity
from sagebrush.llm.batches import read_table
from sagebrush.session import materialize

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    scores = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels")))
    return docs.join(scores.where(scores["toxicity"] >= TOXIC_FROM), "doc_id", "left_anti")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the corpus's languages.  If no language could be
    learned, all stay."""
    learned = languages.learn_languages(docs)
    if not learned.languages:
        return docs
    found = languages.identify_languages(docs, learned)
    foreign = (F.col("lang_pred") == languages.UNKNOWN) | (F.col("lang_known") < learned.least_known)
    return docs.join(found.where(foreign), "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of near duplicates, the one with the smallest id.

    Rows are told apart by id and text, so a document that was delivered twice stays
    once, and different texts under one id are compared like any others.
    """
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    classes = near_duplicates.near_duplicate_classes(keyed, key="row_key").distinct()
    kept = (keyed.select("doc_id", "row_key").join(classes, "row_key").groupBy("class_id")
            .agg(F.min(F.struct("doc_id", "row_key")).alias("kept")).select("kept.row_key"))
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(*docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur more than once, and documents of which nothing is left."""
    cut = repeats.remove_repeats(docs)
    return cut.where("n_removed = 0 or text != ''").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack what is left into training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
