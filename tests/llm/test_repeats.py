"""Repeat removal against a plain count of all windows."""

import random
import re
from collections import Counter

import pytest

from sagebrush.llm.repeats import remove_repeats
from sagebrush.llm.windows import rolling_hashes, word_hashes


def plain(texts, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    count = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    kept = []
    for words in split:
        gone = {j for i in range(len(words) - window + 1) if count[tuple(words[i:i + window])] > 1
                for j in range(i, i + window)}
        kept.append((len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return kept


@pytest.mark.parametrize("window", [5, 8, 35])
def test_removes_what_a_count_of_all_windows_finds(spark, window):
    pick = random.Random(window)
    words = ["a", "b", "né", "x\xa0y", "d,"] + [f"w{i}" for i in range(300)]
    passages = [[pick.choice(words) for _ in range(pick.randint(window - 2, 3 * window))] for _ in range(12)]
    texts = []
    for _ in range(120):
        parts = []
        for _ in range(pick.randint(0, 4)):
            parts += pick.choice(passages) if pick.random() < 0.4 else [pick.choice(words) for _ in range(pick.randint(1, 40))]
        texts.append(pick.choice([" ", "\n", "\t \x0b"]).join(parts))
    texts += [None, "", " \n", texts[0], "z " * (3 * window), "one"]
    # "spans", "row_key" and "n_words" clash with names the operator uses.
    df = spark.createDataFrame([(i, t, i, "s", "k") for i, t in enumerate(texts)],
                               "doc_id long, text string, n_words int, spans string, row_key string").repartition(3)
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(df, window).collect()}
    assert [found[i] for i in range(len(texts))] == plain(texts, window)


def test_different_windows_of_many_are_never_taken_for_repeats(spark):
    pick = random.Random(9)
    words = [f"w{i}" for i in range(150)]  # runs of three words recur, those of five hardly do
    texts = [" ".join(pick.choices(words, k=10_000)) for _ in range(100)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(df, 5).collect()}
    wrong = [i for i, expected in enumerate(plain(texts, 5)) if found[i] != expected]
    assert not wrong


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_equal_words_and_runs_have_equal_hashes():
    hashes, stops = word_hashes(["one two one", None, "", " two  one\n"])
    assert stops.tolist() == [3, 3, 3, 5]
    assert len(set(hashes.tolist())) == 2 and hashes[0] == hashes[2] == hashes[4]
    runs = rolling_hashes(hashes, 2).tolist()
    assert runs[1] == runs[3] and runs[0] != runs[1]
