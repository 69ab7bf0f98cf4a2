"""Repairs against a plain search over all edits.  All conversations are made up for the tests."""

from __future__ import annotations

import random
from functools import lru_cache
from hashlib import sha256

from orderwash.llm import conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
FULL = {"u": "user", "a": "assistant"}


def brute_force(rows):
    """Faults and the best repair of one conversation, given as (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))

    @lru_cache(None)
    def best(i, last, inserts=0):
        ways = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def add(cost, letter, message, rest):
            if rest:
                ways.append((cost + rest[0], letter + rest[1], message + rest[2]))

        if i < len(rows):
            _, role, text = rows[i]
            add(2, "D", (), best(i + 1, last))
            if faults[i] not in ("blank", "duplicate"):
                more = 5 if faults[i] else 0
                if role[:1] and role[:1] in FOLLOWS[last]:
                    add(more, "K", ((role, text),), best(i + 1, role[0]))
                for new in set(FOLLOWS[last]) & set(FULL):
                    add(more + 1, "R", ((FULL[new], text),), best(i + 1, new))
        if inserts < 3:
            for new in set(FOLLOWS[last]) & set(FULL):
                add(5, "I", ((FULL[new], ""),), best(i, new, inserts + 1))
        return min(ways) if ways else None

    cost, audit, messages = best(0, "")
    turns = {t for t, *_ in rows if t is not None}
    return {"gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0, "cost": cost, "audit": audit,
            "illegal": sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")}}, list(messages)


def made_up(seed: int, n: int):
    draw = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "and then", " \n", "", None, "Fine. ", "é　"]
    return [(draw.choice([None, *range(n + 2)]), draw.choice(roles), draw.choice(texts) if draw.random() < .4 else f"Line {i}." if i % 5 else f"line {i}")
            for i in range(n)]


def test_repairs_are_the_cheapest(spark):
    talks = {i: made_up(i, i % 9 + 1) for i in range(300)} | {None: made_up(5, 4)}
    talks |= {1000 + i: made_up(i, 150 + i) for i in range(3)}  # longer than one block
    talks[2000] = [(i, "tool", f"Part {i}.") for i in range(201)]  # two ways stay open up to the end
    rows = [(key, *message, 1) for key, talk in talks.items() for message in talk]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, id int")
    plans = conversations.plan_repairs(frame).cache()
    repaired = conversations.repair(frame, plans)
    got, digest = {}, {r.conv_id: r.sha256 for r in conversations.digests(repaired).collect()}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        got.setdefault(r.conv_id, []).append((r.role, r.text))
    assert plans.count() == len(talks)
    for r in plans.collect():
        report, messages = brute_force(talks[r.conv_id])
        assert {k: r[k] for k in report} == report, r.conv_id
        assert got.get(r.conv_id, []) == messages
        if messages:
            assert digest[r.conv_id] == sha256("\n".join(f"{a}:{b}" for a, b in messages).encode()).hexdigest()


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    plans = conversations.plan_repairs(none)
    assert plans.count() == 0 and conversations.digests(conversations.repair(none, plans)).count() == 0
