"""Near-duplicate classes against all pairs of a small corpus."""

import random

import numpy as np

from sagebrush.llm.components import connected_components
from sagebrush.llm.near_duplicates import (led_pairs, near_duplicate_classes, possible_rows, signatures,
                                            weighted_shingles)


def plain_classes(texts, threshold=0.8):
    split = [(t or "").split() for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} or {tuple(w)} for w in split]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) - 1e-9:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return label


def test_classes_equal_those_of_all_pairs(spark):
    pick = random.Random(5)
    texts = []
    for _ in range(12):
        words = [f"w{pick.randint(0, 400)}" for _ in range(pick.randint(40, 200))]
        for _ in range(pick.randint(1, 9)):
            copy = list(words)
            for _ in range(pick.choice([0, 0, 1, 2])):
                copy[pick.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [None, "", "one two", "one  two\n", "three", texts[0]]
    # "digest", "id" and "a" clash with names the operator uses.
    df = spark.createDataFrame([(i, t, "x", i, 0) for i, t in enumerate(texts)],
                               "doc_id long, text string, digest string, id int, a int")
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(df).collect()}
    assert [found[i] for i in range(len(texts))] == plain_classes(texts)
    assert near_duplicate_classes(df.limit(0)).count() == 0


def test_signatures_estimate_weighted_similarity():
    elements = np.arange(1, 301, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    left, right = np.ones(300), np.r_[np.full(150, 3.0), np.ones(150)]
    rows = signatures(np.repeat([0, 1], 300), np.tile(elements, 2), np.r_[left, right], 2)
    p, q = left / left.sum(), right / right.sum()
    expected = sum(1 / np.maximum(p / p[i], q / q[i]).sum() for i in range(300))
    assert abs((rows[0] == rows[1]).mean() - expected) < 0.12


def test_repeated_lines_do_not_change_a_signature():
    pick = random.Random(6)
    lines = [" ".join(f"w{pick.randint(0, 9999)}" for _ in range(40)) for _ in range(2)]
    texts = [" ".join([lines[0]] * times + [lines[1]]) for times in (2, 100)]
    owners, shingles, weights, _ = weighted_shingles(texts)
    rows = signatures(owners, shingles, weights, 2)
    assert (rows[0] == rows[1]).all()


def test_components_of_chains_and_rings(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (205, 201)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100, 205: 201, 201: 201}


def test_a_pair_is_compared_once_for_all_its_buckets(spark):
    members = spark.createDataFrame([(band, i) for band in range(32) for i in range(5)], "band long, id long")
    leaders = spark.createDataFrame([(band, 0) for band in range(32)], "band long, a long")
    rows = led_pairs(members, leaders).collect()
    assert sorted((r.a, r.b, sorted(r.bands)) for r in rows) == [(0, b, list(range(32))) for b in range(1, 5)]


def test_most_other_rows_are_dropped_before_they_move(spark):
    rows = spark.range(-50_000, 50_000)
    ids = rows.where("id % 10 = 0")
    found = possible_rows(rows, ids)
    assert found.where("id % 10 = 0").count() == 10_000
    assert found.count() < 30_000
