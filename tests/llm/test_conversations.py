"""Repair of conversations, against a search through all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from retailscope.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, at string, step string, copies string, key string"
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def _brute(turns):
    """Dijkstra's search over (turns read, last role), ordered by cost and then by the letters."""
    faults, seen = [], set()
    for _, role, text in turns:
        bare = re.sub(r"[\x20\x09-\x0D]+", "", text)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, state, out = heapq.heappop(heap)
        if at == len(turns) and state in ("", "a"):
            break
        if (at, state) in done:
            continue
        done.add((at, state))
        to = _NEXT[state]
        name = {"u": "user", "a": "assistant"}[to]
        heapq.heappush(heap, (cost + 3, audit + "I", at, to, (*out, f"{name}:")))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, state, out))
            if faults[at] not in ("blank", "duplicate"):
                more = 3 * (faults[at] == "truncated")
                heapq.heappush(heap, (cost + 3 + more, audit + "R", at + 1, to, (*out, f"{name}:{text}")))
                if role[:1] == to or (role[:1] == "s" and state == ""):
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, role[0], (*out, f"{role}:{text}")))
    numbers = [turn for turn, _, _ in turns if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def _conversations():
    rng = random.Random(5)
    texts = ["Yes.", "No", "What? ", "", " \n", "Well!\t", "É", "a longer answer. "]
    out = {i: [(k, rng.choice(["system", "user", "user", "assistant", "assistant", "tool", " "]), f"{rng.choice(texts)}{rng.choice(['', k])}") for k in range(rng.randint(1, 14))] for i in range(150)}
    out[200] = [(None, "user", "Hi."), (None, "user", "Hi."), (3, "user", "Hi."), (9, "assistant", "")]
    out[201] = [(k, "user" if k % 3 else "assistant", f"{k}.") for k in range(400)]  # longer than a piece
    out[202] = [(k, "user", " ") for k in range(50)]
    return out


@pytest.mark.parametrize("piece", [1 << 12, 8, 1])
def test_edits_are_the_cheapest(spark, monkeypatch, piece):
    monkeypatch.setattr(conversations, "PIECE", piece)
    made = _conversations()
    rows = [(i, *turn, *"xxxx") for i, turns in made.items() for turn in turns]
    random.Random(1).shuffle(rows)
    found = conversations.audits(conversations.repair(spark.createDataFrame(rows, SCHEMA)))
    assert {row[0]: tuple(row[1:]) for row in found.collect()} == {i: _brute(turns) for i, turns in made.items()}


def test_repaired_turns_and_odd_rows(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hello."), (None, 0, None, "Hi."), (None, 0, None, "Hi."), (None, None, "user", None)]
    steps = conversations.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("at", "step")
    got = [(r.conv_id, r.edit, r.new_role, r.new_text, r.times) for r in steps.collect()]
    assert [r for r in got if r[0] == 1] == [(1, "K", "user", "Hi.", 1), (1, "R", "assistant", "Hello.", 1)]
    assert [r[1:] for r in got if r[0] is None] == [("D", None, None, 1), ("D", None, None, 1), ("D", None, None, 1)]
    none = spark.createDataFrame([], SCHEMA)
    assert conversations.audits(conversations.repair(none)).collect() == []
