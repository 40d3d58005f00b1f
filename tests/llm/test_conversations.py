"""Conversation repair against a shortest-path search. All conversations are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from subscriber_analytics.llm import conversations

ROWS = "conv_id long, turn long, role string, text string, cost string"


def cheapest(rows):
    """(cost, edits, repaired lines) by Dijkstra's algorithm over (cost, edits)."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, state, lines = heapq.heappop(heap)
        if at == len(rows) and state in ("", "a"):
            return cost, edits, lines
        if (at, state) in done:
            continue
        done.add((at, state))
        follow = "a" if state == "u" else "u"
        name = "assistant" if follow == "a" else "user"
        heapq.heappush(heap, (cost + 2, edits + "I", at, follow, (*lines, f"{name}:")))
        if at == len(rows):
            continue
        role, text, fault = rows[at]
        heapq.heappush(heap, (cost + 3, edits + "D", at + 1, state, lines))
        if fault in ("blank", "duplicate"):
            continue
        short = fault == "truncated"
        if role[0] in {"": "su", "s": "u", "u": "a", "a": "u"}[state]:
            heapq.heappush(heap, (cost + short, edits + "K", at + 1, role[0], (*lines, f"{role}:{text}")))
        heapq.heappush(heap, (cost + 2 + short, edits + "R", at + 1, follow, (*lines, f"{name}:{text}")))


def expected(rows):
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, marked = set(), []
    for _, role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        marked.append((role, text, fault))
    turns = {t for t, _, _ in rows if t is not None}
    cost, edits, lines = cheapest(marked)
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **{kind: sum(f == kind for _, _, f in marked) for kind in ("blank", "duplicate", "truncated")},
        "illegal": sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
        "cost": cost,
        "audit": edits,
        "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


def made_up(seed, length):
    rng = random.Random(seed)
    turns = [None if rng.random() < 0.03 else rng.randrange(2 * length) for _ in range(length)]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    texts = ["Yes.", "No!", "why", None, " \t", "Ünd?", "cut sho", *(f"Line {i}." for i in range(3 * length))]
    return [(t, rng.choice(roles), rng.choice(texts)) for t in turns]


@pytest.fixture(scope="module")
def talks():
    found = {i: made_up(i, 1 + i % 12) for i in range(150)}
    found[1000] = made_up(1000, 700)  # spans partitions
    found[1001] = [(3, "user", "Again.")] * 400
    found[1002] = [(None, None, None)]
    return found


@pytest.fixture(scope="module")
def messages(spark, talks):
    rows = [(c, *row, "its own") for c, rows in talks.items() for row in rows]
    random.Random(5).shuffle(rows)
    return conversations.repaired_messages(spark.createDataFrame(rows, ROWS).repartition(5)).persist()


def test_repairs_match_a_shortest_path_search(messages, talks):
    report = {r["conv_id"]: r.asDict() for r in conversations.conversation_report(messages).collect()}
    digests = {r["conv_id"]: r.asDict() for r in conversations.repair_digests(messages).collect()}
    assert messages.where("conv_id = 1000").select("part").distinct().count() > 1
    assert set(report) == set(digests) == set(talks)
    for name, rows in talks.items():
        assert report[name] | digests[name] == {"conv_id": name} | expected(rows), name


def test_edits_name_every_message_and_keep_its_text(messages):
    rows = messages.where("conv_id = 1001").orderBy("part", "place").collect()
    assert [(r["edit"], r["times"], r["role"], r["text"]) for r in rows] == [
        ("K", 1, "user", "Again."), ("D", 399, None, None), ("I", 1, "assistant", ""),
    ]


def test_empty_table(spark):
    messages = conversations.repaired_messages(spark.createDataFrame([], ROWS))
    assert messages.count() == conversations.conversation_report(messages).count() == conversations.repair_digests(messages).count() == 0


def test_messages_without_conversation_are_one(spark):
    messages = conversations.repaired_messages(spark.createDataFrame([(None, 1, "user", "Hm.", ""), (None, 2, "assistant", "Ah.", "")], ROWS))
    assert conversations.repair_digests(messages).first()["audit"] == "KK"
