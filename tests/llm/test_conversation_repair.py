"""Repairs against a search over all edits.  All turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import lru_cache
from hashlib import sha256

from pricewatch.llm.conversation_repair import Repair

BLANKS = " \t\n\v\f\r"
TEXTS = ["Hello.", "Why?", "no end", "", " \n", "ok! ", "x" * 9, None, "Hello."]
ROLES = ["user", "assistant", "system", "user", "assistant", "tool", None]


def repaired_plainly(turns):
    """Report of one conversation, (turn, role, text) in order."""
    turns = [(t, " " if role is None else role, text or "") for t, role, text in turns]
    faults = []
    for i, (_, role, text) in enumerate(turns):
        body = text.strip(BLANKS)
        faults.append("blank" if not body else "duplicate" if (role, text) in [x[1:] for x in turns[:i]]
                      else "truncated" if body[-1] not in ".!?" else "")

    @lru_cache(None)
    def best(i, last, inserted):
        """(cost, audit, turns) of the cheapest way from turn i on."""
        due = "assistant" if last == "u" else "user"
        ways = []
        if i == len(turns):
            if last in ("", "a"):
                ways.append((0, "", ()))
        else:
            _, role, text = turns[i]

            def add(cost, edit, last, line):
                rest = best(i + 1, last, 0)
                ways.append((cost + rest[0], edit + rest[1], line + rest[2]))

            add(3, "D", last, ())
            if faults[i] not in ("blank", "duplicate"):
                more = int(faults[i] == "truncated")
                add(2 + more, "R", due[0], (f"{due}:{text}",))
                if role[:1] == due[0] or role[:1] == "s" and last == "":
                    add(more, "K", role[0], (f"{role}:{text}",))
        if inserted < 2:
            rest = best(i, due[0], inserted + 1)
            ways.append((2 + rest[0], "I" + rest[1], (f"{due}:",) + rest[2]))
        return min(ways, default=(10**9, "", ()))

    cost, audit, lines = best(0, "", 0)
    numbers = {t for t, *_ in turns if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, sha256("\n".join(lines).encode()).hexdigest()), list(lines)


def test_every_repair_is_the_cheapest(spark):
    choice = random.Random(5)
    conversations = {c: [(choice.choice([i, i, i + 3, None, 2]), choice.choice(ROLES), choice.choice(TEXTS) if choice.random() < 0.5 else f"Turn {i}.")
                         for i in range(choice.randint(1, 9))] for c in [None, *range(400)]}
    conversations[1000] = [(i, choice.choice(ROLES), f"Turn {i}" + choice.choice([".", ""])) for i in range(300)]
    rows = [(c, *turn, "x") for c, turns in conversations.items() for turn in turns]
    repair = Repair(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string").coalesce(1))
    found = {r.conv_id: tuple(r)[1:] for r in repair.report().collect()}
    lines = defaultdict(list)
    for r in sorted(repair.repaired_turns().collect(), key=lambda r: r.position):
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert found.keys() == conversations.keys()
    for c, turns in conversations.items():
        turns = sorted(turns, key=lambda t: -1 if t[0] is None else t[0])
        report, texts = repaired_plainly(turns)
        assert (found[c], lines[c]) == (report, texts), turns


def test_conversations_longer_than_a_batch(spark, monkeypatch):
    monkeypatch.setattr("pricewatch.llm.conversation_repair.ROWS_AT_ONCE", 64)
    turns = spark.range(20_000).selectExpr("id % 7 * (id % 2) as conv_id", "id as turn", "if(id % 5 = 0, 'assistant', 'user') as role",
                                           "concat('Text ', id, '.') as text")
    found = Repair(turns).report().collect()
    assert len(found) == 7
    for r in found:
        assert r.cost == sum({"K": 0, "D": 3, "I": 2, "R": 2}[e] for e in r.audit)
        assert r.blank == r.duplicate == r.truncated == 0 and len(r.audit) >= 1428


def test_no_turns(spark):
    repair = Repair(spark.createDataFrame([], "conv_id string, turn long, role string, text string"))
    assert repair.report().collect() == repair.repaired_turns().collect() == []
