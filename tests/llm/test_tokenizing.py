"""Encoding, counting and packing against the tokenizers library."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sagebrush.llm.bpe import decode_tokens, encode_texts, recoded_digests, word_encoder
from sagebrush.llm.packing import pack_texts, plan_places, plan_sequences
from sagebrush.llm.token_counts import count_tokens, transducer, with_token_counts
from sagebrush.llm.vocabulary import default_vocabulary

#: Made up for the tests: scripts, marks, white space and special strings that cutting must respect.
PARTS = [*"aabcdehilnorst''  \n\t!?.,#0139ÀéßΣσİıẞ́̈\xa0\x1c\x85​　中かな한ة😀²Ⅷ_-",
         "<|endoftext|>", "<|startoftext|>", "<|", "'s", "'ll", "aaaa", "hello", "the"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary())


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(7)
    made = ["".join(pick.choices(PARTS, k=pick.randint(0, 40))) for _ in range(1500)]
    return [*made, "", "a" * 5000, "ha" * 3000, "the cat " * 3000, "one", "one"]


def test_ids_equal_the_library(texts, library):
    ids = word_encoder(default_vocabulary()).encode(texts)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == expected


@pytest.mark.parametrize("chunk", [7, 1 << 20])
def test_counts_equal_the_library(texts, library, chunk):
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [count_tokens(transducer(default_vocabulary()), t, chunk) for t in texts] == expected


def test_round_trip_keeps_rows_and_nulls(spark, library):
    # "decoded", "key" and "n_tokens" clash with names the operators use.
    rows = [(1, "It's 42!", "x", 5), (2, None, None, None), (3, "", "y", 1), (1, "It's 42!", "x", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, decoded string, n_tokens int")
    found = decode_tokens(encode_texts(df, "text", default_vocabulary(), "doc_id"), default_vocabulary()).collect()
    expected = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t, *_ in rows]
    assert sorted((r.doc_id, r.token_ids) for r in found) == sorted(expected)
    assert all(r.decoded == library.decode(r.token_ids, skip_special_tokens=False) for r in found)
    counted = with_token_counts(df, "text", default_vocabulary(), "doc_id").collect()
    assert sorted((r.doc_id, r.n_tokens) for r in counted) == sorted((i, len(x)) for i, x in expected)
    assert with_token_counts(df.limit(0), "text", default_vocabulary(), "doc_id").count() == 0


def test_plan_uses_each_length_exactly_and_wastes_little():
    lengths = np.clip(np.random.default_rng(3).lognormal(6.5, 1, 20_000).astype(int), 1, 4096)
    lengths[:7000] = 1500  # a third of one length
    counts = np.bincount(lengths, minlength=4097)
    groups, used = plan_sequences(counts), np.zeros(4097, int)
    for many, runs in groups:
        assert sum(length * times for length, times in runs) <= 4096
        for length, times in runs:
            used[length] += many * times
    assert (used == counts).all()
    assert sum(many for many, _ in groups) <= 1.02 * lengths.sum() / 4096 + 1
    assert plan_places(plan_sequences(np.zeros(9, int))).shape == (0, 5)


def test_packed_pieces_tile_their_sequences(spark, library):
    rows = [(i, None if i % 7 == 0 else "word " * (i * i % 90)) for i in range(120)] + [(500, "cat " * 700)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    packed = pack_texts(df, capacity=64).collect()
    places, by_doc = defaultdict(list), defaultdict(list)
    for row in packed:
        places[row.sequence_id].append((row.offset, row.length))
        by_doc[row.doc_id].append(row)
    for found in places.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 64
    for doc, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted(by_doc[doc], key=lambda r: r.piece)
        assert [(p.start, p.length, p.ids_crc32) for p in pieces] == [
            (s, len(ids[s:s + 64]), zlib.crc32(ids[s:s + 64].tobytes())) for s in range(0, len(ids), 64)]
    assert pack_texts(df.limit(0), capacity=64).count() == 0


def test_digests_equal_the_library(spark, texts, library):
    rows = [*enumerate([*texts[:300], "a" * 5000, "one", "one"]), (7, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    expected = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        written = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        expected.append((i, len(ids), *(hashlib.sha256(w.encode()).hexdigest() for w in written)))
    found = recoded_digests(df, "text", default_vocabulary(), "doc_id")
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert recoded_digests(df.limit(0), "text", default_vocabulary(), "doc_id").collect() == []
