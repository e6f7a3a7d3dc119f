"""Toxicity by a string-kernel support vector machine, trained on labelled sentences.

The kernel compares two words by the subsequences of five letters that they share (the
start of a word counts as a letter), where up to two letters may be skipped in all, at a
discount, so insults with inserted or swapped characters stay close to the plain ones.
Everything but letters is dropped inside words, and words of single letters are joined.
Words of fewer than four letters have no subsequence and are never insults.

A sentence has the label of its text and is as toxic as its most toxic word, which is
its *witness*.  Training starts with the words that surely prefer toxic texts as
witnesses and then lets the machine choose them anew.  Nyström's method turns a word's
kernel values with *landmarks*, words of the training texts, into features.  The
decision is a weighted sum of kernel values with fixed strings, hence a sum of one
weight per subsequence: scoring looks these weights up and never compares strings.

Words that look like an insult also turn up by chance, so a text is scored by how many
such words it has, and by their share of all.
"""

from __future__ import annotations

import functools
import itertools
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sagebrush.llm.batches import held_out, map_batches, read_table
from sagebrush.llm.characters import SPACE, code_points, letter_table

LETTERS, SKIPPED = 5, 2
#: Offsets of a subsequence's letters, and its weight: half for each skipped letter.
SUBSEQUENCES = [((0, *(int(at) for at in np.cumsum(steps))), 0.5 ** (sum(steps) - LETTERS + 1))
                for steps in itertools.product(range(1, SKIPPED + 2), repeat=LETTERS - 1)
                if sum(steps) - LETTERS + 1 <= SKIPPED]
REACH = max(offsets[-1] for offsets, _ in SUBSEQUENCES)
#: Slots for the weights of subsequences.
SLOTS = 1 << 24
#: Landmarks: so many of the most telling words, and as many of the most common harmless ones.
LANDMARKS = 150
#: A telling word's odds in toxic texts: their logarithm less two standard errors exceeds this.
SURE = 0.8
#: How much more all harmless words weigh in training than all witnesses.
HARMLESS_WEIGHT = 60.0
#: How often witnesses are chosen.
CHOICES = 3
#: Labelled documents to train on, half of either label.
TRAINING_DOCUMENTS = 1600
SENTENCE_END = re.compile(r"[.!?]+(?=\s|$)|[\n。！？]+")

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                         0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


@dataclass
class Words:
    codes: np.ndarray  # letters of all texts in a row, each word behind a space
    starts: np.ndarray  # where each word begins
    firsts: np.ndarray  # each text's first word

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts) if len(self.starts) else np.zeros(0)

    def scale(self) -> np.ndarray:
        """The kernel's norm depends on a word's length only."""
        return 1 / np.sqrt(np.diff(np.append(self.starts, len(self.codes))) + 4).astype(np.float32)

    def evidence(self, decisions: np.ndarray) -> np.ndarray:
        """Of each text, how many words are toxic and their share, as logarithms."""
        if not len(self.firsts):
            return np.zeros((0, 2))
        toxic = np.add.reduceat((decisions > 0).astype(float), self.firsts)
        words = np.diff(np.append(self.firsts, len(self.starts)))
        return np.column_stack([np.log1p(toxic), np.log((toxic + 0.1) / (words + 10))])


def cut_words(texts: list[str]) -> Words:
    """The words of each text; a text has one at least, which may be empty."""
    codes = letter_table()[code_points("".join([f" {text}   " for text in texts]))]
    begins = np.zeros(len(codes), bool)
    begins[np.cumsum([0, *(len(text) + 4 for text in texts)])[:-1]] = True
    kept = codes > 0
    codes, begins = codes[kept], begins[kept]
    # A space between two words of one letter joins them.
    space = codes == SPACE
    single, joins = np.zeros(len(codes), bool), np.zeros(len(codes), bool)
    single[1:-1] = space[:-2] & space[2:] & ~space[1:-1]
    joins[1:-1] = space[1:-1] & single[:-2] & single[2:]
    codes, begins = codes[~joins], begins[~joins]
    space = codes == SPACE
    starting = space & (begins | np.append(codes[1:] != SPACE, False))  # of several spaces the last
    kept = starting | ~space
    codes, begins, starting = codes[kept], begins[kept], starting[kept]
    starts = np.flatnonzero(starting)
    return Words(codes, starts, np.searchsorted(starts, np.flatnonzero(begins)))


def subsequence_slots(codes: np.ndarray) -> list[tuple[np.ndarray, float]]:
    """For each kind of subsequence its slot at each place, -1 where it would leave
    the word, and its weight."""
    size = len(codes)
    padded = np.append(codes, np.full(REACH, SPACE, np.uint32)).astype(np.uint64)
    hashed = [padded * multiplier for multiplier in _MULTIPLIERS]
    inside = {0: np.ones(size, bool)}  # the space before a word counts as its first letter
    for span in range(1, REACH + 1):
        inside[span] = inside[span - 1] & (padded[span:span + size] != SPACE)
    found = []
    for offsets, weight in SUBSEQUENCES:
        total = sum(h[offset:offset + size] for h, offset in zip(hashed, offsets))
        slots = (total * _MULTIPLIERS[0] >> np.uint64(40)).astype(np.int32)
        slots[~inside[offsets[-1]]] = -1
        found.append((slots, weight))
    return found


def weight_table(slots: np.ndarray, weights: np.ndarray) -> np.ndarray:
    table = np.zeros(SLOTS + 1, np.float32)  # the last slot, -1, stays 0
    table[slots] = weights
    return table


def distinct_words(cut: Words) -> tuple[Words, np.ndarray]:
    """Each different word once, and which of them every word is."""
    lengths = np.diff(np.append(cut.starts, len(cut.codes)))
    within = np.arange(len(cut.codes)) - np.repeat(cut.starts, lengths)
    powers = np.cumprod(np.full(lengths.max(initial=0) + 1, _MULTIPLIERS[0]))
    hashed = np.add.reduceat((cut.codes + np.uint64(1)) * powers[within], cut.starts)
    _, first, which = np.unique(hashed, return_index=True, return_inverse=True)
    starts = np.cumsum(lengths[first]) - lengths[first]
    taken = np.repeat(cut.starts[first] - starts, lengths[first]) + np.arange(lengths[first].sum())
    return Words(cut.codes[taken], starts, np.arange(len(starts))), which


def word_decisions(cut: Words, table: np.ndarray) -> np.ndarray:
    if not len(cut.starts):
        return np.zeros(0, np.float32)
    cut, which = distinct_words(cut)
    values = np.zeros(len(cut.codes), np.float32)
    for slots, weight in subsequence_slots(cut.codes):
        values += np.float32(weight) * table[slots]
    return (cut.sums(values) * cut.scale())[which]


@dataclass
class ToxicityModel:
    slots: np.ndarray  # with a weight; the others weigh nothing
    weights: np.ndarray
    bias: float
    curve: np.ndarray  # of the logistic curve that turns evidence into scores; the last is its intercept

    @functools.cached_property
    def table(self) -> np.ndarray:
        return weight_table(self.slots, self.weights)

    def evidence(self, texts: list[str]) -> np.ndarray:
        cut = cut_words(texts)
        return cut.evidence(word_decisions(cut, self.table) + self.bias)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """0 to 1 for each whole text; a null text scores as an empty one."""
        found = self.evidence([text or "" for text in texts]) @ self.curve[:-1] + self.curve[-1]
        return 1 / (1 + np.exp(-np.clip(found, -500, 500)))


def train_machine(inputs: np.ndarray, signs: np.ndarray, balance: np.ndarray, penalty: float = 1e-5) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps.  The
    last column of ``inputs`` is all ones, its weight the bias."""
    weights = np.zeros(inputs.shape[1])
    ridge = penalty * np.eye(len(weights))
    ridge[-1, -1] = 1e-9
    for _ in range(15):
        inside = np.flatnonzero(signs * (inputs @ weights.astype(np.float32)) < 1)
        curve, slope = ridge.copy(), np.zeros(len(weights))
        for at in range(0, len(inside), 10_000):  # a copy of few rows at a time
            rows = inside[at:at + 10_000]
            weighted = inputs[rows] * balance[rows, None]
            curve += weighted.T @ inputs[rows]
            slope += weighted.T @ signs[rows]
        new = np.linalg.solve(curve, slope)
        if np.allclose(new, weights, atol=1e-4):
            break
        weights = new
    return weights


def subsequence_counts(words: list[str], place: np.ndarray, width: int) -> np.ndarray:
    """Each word's weight in each of ``width`` subsequences, by ``place`` of their slots."""
    cut = cut_words(words)
    owner = np.repeat(np.arange(len(words)), np.diff(np.append(cut.starts[cut.firsts], len(cut.codes))))
    found = np.zeros(len(words) * width, np.float32)
    for slots, weight in subsequence_slots(cut.codes):
        columns = place[slots]
        hit = columns < width
        np.add.at(found, owner[hit] * width + columns[hit], np.float32(weight))
    return found.reshape(-1, width) * cut.scale()[cut.firsts][:, None]


class LabelledSentences:
    """The different sentences of labelled texts, as numbers of their different words.
    A sentence that several texts of one label share counts for the first of these only."""

    def __init__(self, texts: list[str], toxic: np.ndarray):
        first: dict[tuple[str, int], int] = {}
        for i, text in enumerate(texts):
            for sentence in SENTENCE_END.split(text.lower()):
                first.setdefault((sentence.strip(), int(toxic[i])), i)
        number: dict[str, int] = {"": 0}
        held = [[0] + [number.setdefault("".join(filter(str.isalpha, word)), len(number))
                       for word in sentence.split()] for sentence, _ in first]
        lengths = [len(ids) for ids in held]
        self.words = list(number)
        self.word = np.concatenate([np.array(ids) for ids in held])
        self.starts = np.cumsum([0, *lengths[:-1]])
        self.sentence = np.repeat(np.arange(len(held)), lengths)
        self.text = np.repeat(np.fromiter(first.values(), int), lengths)
        self.toxic = np.repeat(np.array([label == 1 for _, label in first]), lengths)

    def texts_with(self, chosen: np.ndarray) -> np.ndarray:
        """In how many texts each word is among the ``chosen`` places."""
        pairs = np.unique(self.text[chosen] * len(self.words) + self.word[chosen])
        counts = np.bincount(pairs % len(self.words), minlength=len(self.words))
        counts[0] = 0
        return counts

    def witnesses(self, decisions: np.ndarray) -> np.ndarray:
        """Places of the most toxic word of each toxic sentence, if the machine takes it for toxic."""
        found = decisions[self.word]
        highest = np.maximum.reduceat(found, self.starts)[self.sentence]
        return self.toxic & (found == highest) & (found > 0)


def fit(texts: list[str], toxic: np.ndarray, share: float) -> ToxicityModel:
    """Train on labelled documents; ``share`` is the share of toxic ones among all."""
    nothing = np.zeros(0, int), np.zeros(0), -1.0
    if not len(toxic) or toxic.min() == toxic.max():  # one label only: nothing to tell apart
        return ToxicityModel(*nothing, np.array([0, 0, 5.0 if toxic.any() else -5.0]))
    sentences = LabelledSentences(texts, toxic)
    ones, zeros = sentences.texts_with(sentences.toxic), sentences.texts_with(~sentences.toxic)
    odds = np.log((ones + 0.5) / (zeros + 0.5) * (toxic == 0).sum() / (toxic == 1).sum())
    sure = odds - 2 * np.sqrt(1 / (ones + 0.5) + 1 / (zeros + 0.5))
    telling = [i for i in np.argsort(-sure, kind="stable")[:LANDMARKS].tolist() if sure[i] > SURE]
    if not telling:
        return ToxicityModel(*nothing, np.array([0, 0, np.log(share / (1 - share))]))

    common = np.argsort(-zeros, kind="stable")[:LANDMARKS + len(telling)]
    common = common[(zeros[common] > 0) & ~np.isin(common, telling)][:LANDMARKS]
    slots, marks = landmark_weights([sentences.words[i] for i in [*telling, *common]])
    # Nyström: features are kernel values with the landmarks times the inverse root
    # of the landmarks' own kernel.
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    root = (vectors / np.sqrt(np.maximum(values, 1e-3 * values.max()))).astype(np.float32)
    features = word_features(sentences.words, slots, marks.T @ root)

    witnesses = np.zeros(len(ones))
    witnesses[telling] = ones[telling]
    harmless = np.flatnonzero(zeros)
    spread = HARMLESS_WEIGHT * np.sqrt(zeros[harmless]) / np.sqrt(zeros[harmless]).sum()
    for _ in range(CHOICES):
        chosen = np.flatnonzero(witnesses)
        if not len(chosen):
            break
        machine = train_machine(features[np.append(chosen, harmless)],
                                np.repeat(np.array([1, -1], np.float32), [len(chosen), len(harmless)]),
                                np.append(witnesses[chosen] / witnesses.sum(), spread).astype(np.float32))
        witnesses = sentences.texts_with(sentences.witnesses(features @ machine.astype(np.float32)))
    model = ToxicityModel(slots, marks.T @ (root @ machine[:-1]), float(machine[-1]), np.zeros(3))
    evidence = np.concatenate([model.evidence(texts[at:at + 50]) for at in range(0, len(texts), 50)])
    model.curve = _logistic(evidence, toxic, share)
    return model


def word_features(words: list[str], slots: np.ndarray, mapped: np.ndarray) -> np.ndarray:
    """A row per word: the sum of ``mapped`` over its subsequences, and a one."""
    place = np.full(SLOTS + 1, len(slots), np.int32)
    place[slots] = np.arange(len(slots))
    found = np.ones((len(words), mapped.shape[1] + 1), np.float32)
    for at in range(0, len(words), 2000):
        cut = cut_words(words[at:at + 2000])
        values = np.zeros((len(cut.codes), mapped.shape[1]), np.float32)
        for asked, weight in subsequence_slots(cut.codes):
            hit = np.flatnonzero(place[asked] < len(slots))
            values[hit] += np.float32(weight) * mapped[place[asked[hit]]]
        found[at:at + 2000, :-1] = np.add.reduceat(values, cut.starts[cut.firsts]) * cut.scale()[cut.firsts][:, None]
    return found


def landmark_weights(landmarks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The slots that landmarks use, and each one's weights in them."""
    slots = np.unique(np.concatenate([slots for slots, _ in subsequence_slots(cut_words(landmarks).codes)]))
    slots = slots[slots >= 0]
    place = np.full(SLOTS + 1, len(slots), np.int64)
    place[slots] = np.arange(len(slots))
    return slots, subsequence_counts(landmarks, place, len(slots))


def _logistic(evidence: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """The weights of the evidence, and an intercept, for the chance of a toxic label."""
    n1, n0 = (toxic == 1).sum(), (toxic == 0).sum()
    target = np.where(toxic == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    weight = np.where(toxic == 1, share / max(1, n1), (1 - share) / max(1, n0)) * len(toxic)
    inputs = np.column_stack([evidence, np.ones(len(toxic))])
    found = np.zeros(inputs.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        curve = (inputs * (weight * chance * (1 - chance))[:, None]).T @ inputs + 1e-2 * np.eye(len(found))
        found = found + np.linalg.solve(curve, inputs.T @ (weight * (target - chance)) - 1e-2 * found)
    return found


def train_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on about :data:`TRAINING_DOCUMENTS` ``documents`` outside the held-out quarter,
    half of either label (``toxic`` 0 or 1), chosen by a hash.

    The sample is drawn from ``labels``, so only its texts are looked up."""
    labelled = labels.select("doc_id", "toxic").where(~held_out("doc_id")).where("toxic in (0, 1)")
    many = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    spread = 1 << 30
    bound = F.lit(0)
    for label, count in many.items():
        bound = F.when(F.col("toxic") == label, int(min(1, TRAINING_DOCUMENTS / 2 / count) * spread)).otherwise(bound)
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(spread)) < bound)
    # The sample is as large as the parameter says, however many labels there are.
    sampled = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id")
    rows = sorted((row["text"], row["toxic"]) for row in sampled.select("text", "toxic").distinct().collect())
    share = many.get(1, 0) / max(1, sum(many.values()))
    return fit([text for text, _ in rows], np.array([toxic for _, toxic in rows], int), share)


def score_toxicity(documents: DataFrame, model: ToxicityModel, key: str = "doc_id") -> DataFrame:
    """``key`` and ``toxicity`` (0 to 1) of every whole ``text``; a null text scores as
    an empty one.  Repeated rows stay."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = shared.value.scores(batch.column(1).to_pylist())
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["key", "toxicity"])

    kind = documents.schema[key].dataType.simpleString()
    return (map_batches(documents.select(key, "text"), score, f"key {kind}, toxicity double", rows=200)
            .withColumnRenamed("key", key))


def document_toxicity(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Score every document; ``predicted`` is 1 from ``threshold`` on.  A quarter of the
    documents is held out from training."""
    documents = read_table(spark, root, "documents")
    model = train_toxicity(documents, read_table(spark, root, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"))
