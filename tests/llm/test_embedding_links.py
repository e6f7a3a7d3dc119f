"""Embedding links against all pairs."""

import numpy as np

from sagebrush.llm.embedding_links import link_embeddings


def test_links_equal_those_of_all_pairs(spark):
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(60, 16))
    vectors = np.concatenate([c + 0.06 * pick.normal(size=(pick.integers(1, 30), 16)) for c in centres])
    vectors = np.concatenate([vectors, vectors[:5], np.repeat(vectors[:1], 40, axis=0)])
    labels = [int(i) % 2 if i % 50 else None for i in pick.integers(0, 1000, len(vectors))]
    rows = [(i, v.tolist(), label, 1) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16]
    rows += [(len(rows) + i, v, 0, 1) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, id int")  # "id" clashes
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_embeddings(df).collect()}

    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    known = np.array([-1 - i if label is None else label for i, label in enumerate(labels)])
    linked = (units @ units.T >= 0.93) & (known[:, None] == known) & ~np.eye(len(units), dtype=bool)
    expected = linked.sum(axis=1)
    counts = np.array([found[i][0] for i in range(len(units))])
    assert (counts <= expected).all() and counts.sum() >= 0.98 * expected.sum()
    assert all(found[i] == (0, i) for i in range(len(units), len(rows)))
    component = np.arange(len(units))
    while (lower := np.where(linked, component, len(units)).min(axis=1).clip(max=component)).tolist() != component.tolist():
        component = lower
    assert np.mean([found[i][1] == c for i, c in enumerate(component)]) > 0.98
    assert link_embeddings(df.limit(0)).count() == 0


def test_links_of_a_large_tight_group_and_of_scattered_pairs(spark):
    pick = np.random.default_rng(8)

    def around(centres, cosine):
        noise = pick.normal(size=centres.shape)
        noise -= (noise * centres).sum(axis=1, keepdims=True) * centres
        noise /= np.linalg.norm(noise, axis=1, keepdims=True)
        return cosine * centres + np.sqrt(1 - cosine ** 2) * noise

    single = pick.normal(size=(1501, 64))
    single /= np.linalg.norm(single, axis=1, keepdims=True)
    group = around(np.repeat(single[:1], 4000, axis=0), 0.95 ** 0.5)
    vectors = np.concatenate([group, single[1:], around(single[1:], 0.935)])
    df = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in link_embeddings(df).collect()}
    expected = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    counts = np.array([found[i] for i in range(len(vectors))])
    assert (counts <= expected).all()
    assert counts[:4000].sum() >= 0.98 * expected[:4000].sum()
    assert counts[4000:].sum() >= 0.9 * expected[4000:].sum()
