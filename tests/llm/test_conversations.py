"""Conversation repair against a plain search over all edits.  All turns are made up for the test."""

import hashlib
import random

import pytest

from perfledger.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_repair(turns):
    """Faults, least cost and least audit of one conversation, by going through its turns for every state."""
    turns = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, faults = set(), []
    for _, role, text in turns:
        spoken = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not spoken else "duplicate" if (role, text) in seen else "truncated" if spoken[-1] not in ".!?" else "")
        seen.add((role, text))

    def insert(ways):
        for _ in range(3):
            for said, new, role in (("", "u", "user"), ("s", "u", "user"), ("u", "a", "assistant"), ("a", "u", "user")):
                if said in ways:
                    cost, audit, out = ways[said]
                    put(ways, new, (cost + 5, audit + "I", (*out, f"{role}:")))

    def put(ways, said, found):
        if said not in ways or found[:2] < ways[said][:2]:
            ways[said] = found

    ways = {"": (0, "", ())}
    for (_, role, text), fault in zip(turns, faults):
        insert(ways)
        after = {}
        for said, (cost, audit, out) in ways.items():
            put(after, said, (cost + 2, audit + "D", out))
            if fault in ("blank", "duplicate"):
                continue
            extra = 5 * (fault == "truncated")
            allowed = {"": "su", "s": "u", "u": "a", "a": "u"}[said]
            if role[:1] and role[:1] in allowed:
                put(after, role[0], (cost + extra, audit + "K", (*out, f"{role}:{text}")))
            for new in ("user", "assistant"):
                if new[0] in allowed:
                    put(after, new[0], (cost + extra + 1, audit + "R", (*out, f"{new}:{text}")))
        ways = after
    insert(ways)
    cost, audit, out = min(ways[end] for end in ("", "a") if end in ways)
    numbers = {t for t, *_ in turns if t is not None}
    initials = [role[:1] for _, role, _ in turns]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        audit,
        hashlib.sha256("\n".join(out).encode()).hexdigest() if out else None,
    )


def odd_turns(seed, count, longest):
    draw = random.Random(seed)
    rows = []
    for conv_id in [None, *range(count)]:
        for turn in range(draw.randint(1, longest)):
            role = draw.choice(["user", "assistant"] * 4 + ["system", "tool", "", None]) if draw.random() < 0.4 else ("user", "assistant")[turn % 2]
            text = draw.choice(["Yes.", "No!", "Why?", "Well", "", " \n", None, "é", "word " * 5 + str(draw.randint(0, 99)) + ". "])
            rows.append((conv_id, draw.choice([turn, turn, turn, turn + 1, None]), role, text))
    return rows


@pytest.mark.parametrize("block_bits,longest", [(10, 9), (2, 25)])
def test_repair_equals_plain_search(spark, monkeypatch, block_bits, longest):
    monkeypatch.setattr(conversations, "BLOCK_BITS", block_bits)
    rows = odd_turns(block_bits, 60, longest)
    report, repaired = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    digests = {r["conv_id"]: r["sha256"] for r in conversations.conversation_digests(repaired).collect()}
    found = {r["conv_id"]: (*r[1:], digests.get(r["conv_id"])) for r in report.collect()}
    expected = {c: plain_repair([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert report.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert found == expected


def test_clean_conversation_stays_and_extra_columns_are_ignored(spark):
    rows = [(1, 0, "system", "Be kind.", 5), (1, 1, "user", "Hello?", 6), (1, 2, "assistant", "Hello!", 7)]
    report, repaired = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA + ", seq long"))
    assert report.first()["audit"] == "KKK" and report.first()["cost"] == 0
    assert [(r["role"], r["text"]) for r in repaired.orderBy("start", "step").collect()] == [r[2:4] for r in rows]


def test_empty_table_has_no_conversations(spark):
    report, repaired = conversations.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == 0 and conversations.conversation_digests(repaired).count() == 0


def test_edits_of_a_very_long_conversation():
    codes = "ua" * 500 + "x" + "ua" * 11
    assert conversations.cheapest_edits(codes) == (2, "K" * 1000 + "D" + "K" * 22)
