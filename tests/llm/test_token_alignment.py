"""Token alignment against a plain comparison of all byte ranges."""

import hashlib
import random
from collections import Counter

import pytest

from sagebrush.llm.token_alignment import align_tokens, default_tokenizers, load_aligner

#: Made up for the tests: white space, marks and special strings that tokens may reach across.
PARTS = [*"aehinost  \n\t.,'09é▁中😀", " the", " of", "ing", "<|endoftext|>", "<s>", "<0x41>", "\r\n", "\xa0", "\x85", "\x1c"]


def links_of(aligner, text):
    """Both sides' ids, and the groups' and the links' places, found by trying all pairs."""
    sides = [side.encode([text])[0] for side in (aligner.a, aligner.b)]
    ranges = []
    for side, ids in zip((aligner.a, aligner.b), sides):
        if text == "" or b"".join(side.bytes[i] for i in ids) != b" " + text.encode():
            return [], [], [], []
        ends = [sum(len(side.bytes[i]) for i in ids[:n]) for n in range(len(ids) + 1)]
        ranges.append(list(zip(ends, ends[1:])))
    links = [(i, j) for i, (s, e) in enumerate(ranges[0]) for j, (t, f) in enumerate(ranges[1]) if s < f and t < e]
    cuts = [0, *sorted({e for _, e in ranges[0]} & {e for _, e in ranges[1]})]
    groups = [[[ids[n] for n, (s, e) in enumerate(r) if a <= s and e <= b] for ids, r in zip(sides, ranges)]
              for a, b in zip(cuts, cuts[1:])]
    return *sides, groups, links


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    made = ["".join(pick.choices(PARTS, k=pick.randint(0, 25))) for _ in range(400)]
    texts = [*made, None, "", " ", "x", "The same text.", "The same text.", "The same text.", "a  b", "to the end " * 40]
    return [(i % 400, text, "x") for i, text in enumerate(texts)]


def test_measures_equal_a_plain_comparison(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, n_a string")
    found = Counter(tuple(r) for r in align_tokens(df).collect())
    aligner = load_aligner(*default_tokenizers())
    parts = [links_of(aligner, text or "") for _, text, _ in rows]
    held = Counter(pair for a, b, _, links in parts for pair in {(a[i], b[j]) for i, j in links})
    most = Counter()
    for (a, _), count in held.items():
        most[a] = max(most[a], count)
    expected = Counter()
    for (doc_id, text, _), (a, b, groups, links) in zip(rows, parts):
        counts = [held[a[i], b[j]] for i, j in links]
        best = sum(count == most[a[i]] for count, (i, _) in zip(counts, links))
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if links else ""
        expected[doc_id, text, len(a) if links else 0, len(b) if links else 0, len(groups), len(links),
                 best, sum(counts), digest] += 1
    assert list((found - expected).items())[:3] == list((expected - found).items())[:3]
    assert found == expected


def test_no_rows(spark, rows):
    assert align_tokens(spark.createDataFrame(rows, "doc_id long, text string, x string").limit(0)).collect() == []
