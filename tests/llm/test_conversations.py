"""Conversation repair against a search through all edits.  All turns are made up."""

import itertools
import random

from sagebrush.llm.conversations import Row, cheapest_edits, repair_conversations


def all_repairs(rows, expected, at=0, said=0):
    """(cost, edits) of every repair of ``rows[at:]``; ``expected`` is the role that must come
    next, ``said`` the number of turns so far."""
    if at == len(rows) and expected in "^u":
        yield 0, ""
    if said <= len(rows) + 1 and expected != "x":
        role = "u" if expected == "^" else expected
        for cost, edits in all_repairs(rows, "a" if role == "u" else "u", at, said + 1):
            yield cost + 5, "I" + edits
    if at < len(rows):
        row = rows[at]
        for cost, edits in all_repairs(rows, expected, at + 1, said):
            yield cost + 2, "D" + edits
        if not row.must_go:
            role = "u" if expected == "^" else expected
            own = row.initial == role
            for cost, edits in all_repairs(rows, "a" if role == "u" else "u", at + 1, said + 1):
                yield cost + (not own) + 5 * row.truncated, ("K" if own else "R") + edits
            if expected == "^" and row.initial == "s":
                # A system turn alone is no conversation: something has to follow.
                for cost, edits in all_repairs(rows, "u", at + 1, said + 1):
                    if edits.strip("D"):
                        yield cost + 5 * row.truncated, "K" + edits


def test_cheapest_edits_equal_a_full_search():
    pick = random.Random(5)
    kinds = [Row(*kind) for kind in itertools.product("sua ", (False, True), (False, True)) if kind[1:] != (True, True)]
    cases = [tuple(pick.choices(kinds, k=pick.randint(0, 4))) for _ in range(300)]
    cases += [tuple(Row(role, False, pick.random() < .2) for role in pick.choices("sua", k=5)) for _ in range(40)]
    for rows in cases:
        assert cheapest_edits(rows) == min(all_repairs(rows, "^")), rows


def test_long_conversation():
    rows = tuple(Row("ua"[i % 2], i % 50 == 7, False) for i in range(2000))
    cost, edits = cheapest_edits(rows)
    assert edits.count("D") >= 40 and cost < 200


def test_repaired_turns(spark):
    said = [
        (1, None, "system", "Be kind.", 9), (1, 1, "user", "Hello.", 9), (1, 1, "user", "Hello.", 9),
        (1, 4, "user", "Hi!", 9),
        (2, 0, None, None, 9), (2, None, None, "  ", 9),
        (3, 0, "user", "Why?", 9), (3, 1, "assistant", "Because", 9),
        (None, 5, "user", "Yes. " * 20000, 9), (None, 6, "assistant", "No.", 9),
    ]
    df = spark.createDataFrame(said, "conv_id long, turn int, role string, text string, audit int")
    found = {r["conv_id"]: r for r in repair_conversations(df).collect()}
    assert len(found) == 4
    first = found[1]
    assert (first["gaps"], first["duplicate"], first["illegal"], first["cost"], first["audit"]) == (2, 1, 2, 3, "KKDR")
    assert [tuple(t) for t in first["turns"]] == [
        ("system", "Be kind."), ("user", "Hello."), ("assistant", "Hi!")]
    assert (found[2]["blank"], found[2]["gaps"], found[2]["audit"], found[2]["turns"]) == (2, 0, "DD", [])
    assert (found[3]["truncated"], found[3]["cost"], found[3]["audit"]) == (1, 4, "DD")
    assert found[None]["audit"] == "KK"
    assert repair_conversations(df.limit(0)).collect() == []
