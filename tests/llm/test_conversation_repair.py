"""Repairs against a shortest-path search over all edits, for whole chats and for chats cut into pieces."""

import hashlib
import heapq
import random

import pytest

from ledgerlens.llm.conversation_repair import chat_reports, repair_chats

SCHEMA = "conv_id bigint, turn bigint, role string, text string, chat string, piece string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Dijkstra's search over (turns read, last role letter), by cost and then by the edits' letters."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, i, last, out = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, edits, out
        if (i, last) in done:
            continue
        done.add((i, last))
        fitting = "a" if last == "u" else "u"
        name = {"a": "assistant", "u": "user"}[fitting]
        heapq.heappush(heap, (cost + 3, edits + "I", i, fitting, out + (f"{name}:",)))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, last, out))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + 3 + extra, edits + "R", i + 1, fitting, out + (f"{name}:{text}",)))
                if role[:1] and role[0] in NEXT[last]:
                    heapq.heappush(heap, (cost + extra, edits + "K", i + 1, role[0], out + (f"{role}:{text}",)))


def plain_report(rows):
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows))
    turns, seen, counts = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for *_, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        turns.append((role, text, fault))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, edits, out = cheapest(turns)
    return (*counts.values(), illegal, cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest())


def made_up_chats():
    """Chat turns invented for this test, many of them damaged."""
    rng = random.Random(11)
    rows = []
    for chat in range(120):
        for turn in range(rng.choice([1, 2, 4, 9, 25])):
            role = rng.choice(["user", "assistant"] * 5 + ["system", "tool", "", None])
            text = rng.choice([f"Hello {turn}.", f"No end {turn}", "Yes!", " \n", None, "Ünd?", "x" * 3000 + "."])
            rows.append((chat, rng.choice([turn, turn, turn, None]), role, text, "c", "p"))
    return rows + [(None, 1, "user", "Lost.", None, None)]


@pytest.mark.parametrize("piece_rows", [1000, 3])
def test_repairs_are_the_cheapest_and_least(spark, piece_rows):
    rows = made_up_chats()
    got = chat_reports(repair_chats(spark.createDataFrame(rows, SCHEMA).repartition(3), piece_rows=piece_rows)).collect()
    want = {c: plain_report([r[1:4] for r in rows if r[0] == c]) for c in range(120)}
    assert {r["chat"]: tuple(r)[1:] for r in got} == want
    assert len(got) == 120


def test_no_rows_give_no_chats(spark):
    assert chat_reports(repair_chats(spark.createDataFrame([], SCHEMA))).collect() == []
