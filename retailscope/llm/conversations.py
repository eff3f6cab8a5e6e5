"""Repair the structure of conversations with the cheapest edits.

A repaired conversation is empty, or has an optional system turn and then
pairs of a user and an assistant turn. Reading one leaves a state: nothing yet,
after the system turn, after a user turn, after an assistant turn. Costs are
vectors with one number for each state. Forward costs from the beginning and
backward costs from the end meet in the middle; the crossing with the least sum
splits the conversation into two that are solved alike, so no table of all
turns and states is kept. Of equally cheap edits, those whose letters come
first in the alphabet are taken.

Spark sorts the turns of all conversations into pieces of bounded length. One
pass over the pieces of a conversation from the last to the first carries the
backward costs, one from the first to the last the state, and then all pieces
are solved side by side. Texts take no part in this; they are joined to the
edits at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import count, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType, StringType, StructField, StructType

from retailscope.llm.text import sorted_table

#: Edits and their costs: delete a turn, insert one without text, keep one, give it another role.
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}

#: Added for a truncated turn that stays.
TRUNCATED = 3

#: States: nothing yet, after a system, a user, an assistant turn.
STATES = range(4)

#: The state after each initial of a role that may follow, and the turn that can be inserted or made.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
NEXT = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}

#: More than any difference between states that can matter: from each state a few edits lead to every later one.
NEVER = 1 << 10

#: Turns of a piece at most.
PIECE = 1 << 12


def _reduced(costs: list[int]) -> tuple[int, tuple[int, ...]]:
    """The least cost, and by how much the others are higher."""
    least = min(costs)
    return least, tuple(min(c - least, NEVER) for c in costs)


@cache
def before(turn: str, costs: tuple[int, ...], ends: tuple[int, ...]) -> tuple[int, tuple[int, ...], tuple[int, ...], tuple[str, ...]]:
    """Backward costs before a turn, from those after it.

    ``turn`` is the initial of its role and of its fault; blank and duplicate turns are deleted. Returns what all
    costs have in common, the costs by state, where the best way from each state
    ends (``ends`` says so for the states after the turn), and the edits of this turn.
    """
    role, fault = turn
    direct = []
    for state in STATES:
        ways = [(COSTS["D"] + costs[state], "D", ends[state])]
        if fault not in "bd":
            extra = TRUNCATED * (fault == "t")
            to = NEXT[state]
            ways.append((COSTS["R"] + extra + costs[to], "R", ends[to]))
            if (to := FOLLOWS[state].get(role)) is not None:
                ways.append((COSTS["K"] + extra + costs[to], "K", ends[to]))
        direct.append(min(ways))
    best = direct
    for _ in range(2):  # a third turn inserted leads back to a state that one or two reach
        best = [min(way, (COSTS["I"] + best[to][0], "I" + best[to][1], best[to][2])) for way, to in zip(direct, NEXT)]
    total, edits, found = zip(*best)
    return *_reduced(total), found, edits


@cache
def after(turn: str, costs: tuple[int, ...]) -> tuple[int, ...]:
    """Forward costs after a turn, from those before it, less what they have in common."""
    whole = [min(cost + _between(turn, state, to) for state, cost in enumerate(costs)) for to in STATES]
    return _reduced(whole)[1]


@cache
def _between(turn: str, state: int, to: int) -> int:
    common, costs, _, _ = before(turn, _only(to), tuple(STATES))
    return min(NEVER, common + costs[state])


def _only(state: int) -> tuple[int, ...]:
    return tuple(NEVER * (s != state) for s in STATES)


#: Costs after the last turn: a conversation may end with nothing or an assistant turn; else turns are inserted.
END = tuple(0 if state in (0, 3) else COSTS["I"] * (1 + (NEXT[state] != 3)) for state in STATES)


def backward(turns: list[str], costs: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[int, ...]]:
    """Costs before the first of the turns, and where the best way from each state ends after the last."""
    ends = tuple(STATES)
    for turn in reversed(turns):
        _, costs, ends, _ = before(turn, costs, ends)
    return costs, ends


def solve(turns: list[str], state: int, costs: tuple[int, ...]) -> tuple[list[str], int]:
    """The edits of each turn, from the state before the first and the costs after the last, and the state after the last."""
    if len(turns) == 1:
        _, _, ends, edits = before(turns[0], costs, tuple(STATES))
        return [edits[state]], ends[state]
    half = len(turns) // 2
    first, second = turns[:half], turns[half:]
    onward, _ = backward(second, costs)
    so_far = _only(state)
    for turn in first:
        so_far = after(turn, so_far)
    meet = [a + b for a, b in zip(so_far, onward)]
    crossings = [s for s in STATES if meet[s] == min(meet)]
    if len(crossings) > 1:  # equally cheap: cross where the edits that come first in the alphabet lead
        crossings = [backward(first, onward)[1][state]]
    left, crossing = solve(first, state, _only(crossings[0]))
    right, end = solve(second, crossing, costs)
    return left + right, end


def _steps(edits: str, state: int) -> list[dict[str, str | None]]:
    """The edits of a turn, each with the role that an inserted or changed turn gets."""
    out = []
    for edit in edits:
        if edit in "IR":
            state = NEXT[state]
        out.append({"edit": edit, "new_role": ROLES[state] if edit in "IR" else None})
    return out


def _carried(df: DataFrame, step: Callable[[dict, object], tuple[dict, object]], added: dict[str, tuple[DataType, pa.DataType]]) -> DataFrame:
    """Add the columns that ``step(row, carry)`` returns. The carry that it also returns goes to the next row with the same conv_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, carry = object(), None
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                if row["conv_id"] != own:
                    own, carry = row["conv_id"], None
                new, carry = step(row, carry)
                row |= new
            yield pa.RecordBatch.from_pylist(rows, pa.schema([*batch.schema, *((name, kind) for name, (_, kind) in added.items())]))

    return df.mapInArrow(run, StructType([*df.schema, *(StructField(name, kind) for name, (kind, _) in added.items())]))


_INT = IntegerType(), pa.int32()
_INTS = ArrayType(IntegerType()), pa.list_(pa.int32())
_STEPS = (
    ArrayType(StructType([StructField("edit", StringType()), StructField("new_role", StringType())])),
    pa.list_(pa.struct([("edit", pa.string()), ("new_role", pa.string())])),
)


def solve_pieces(pieces: DataFrame) -> DataFrame:
    """Solve conversations that are cut into pieces.

    ``pieces`` has ``conv_id``, ``piece``, by which the pieces of a conversation
    are in order, and ``codes``, two letters for each turn. Adds ``edits``, the
    steps of each turn, and ``closing``, the turns inserted after the last piece.
    """

    def from_last(row: dict, costs: tuple[int, ...] | None) -> tuple[dict, tuple[int, ...]]:
        further, ends = backward(row["codes"], costs or END)
        return {"costs": costs or END, "ends": ends, "last": int(costs is None)}, further

    def from_first(row: dict, state: int | None) -> tuple[dict, int]:
        return {"state": state or 0}, row["ends"][state or 0]

    def alone(row: dict, _: None) -> tuple[dict, None]:
        edits, _ = solve(row["codes"], row["state"], tuple(row["costs"]))
        steps, state = [], row["state"]
        for turn, own in zip(row["codes"], edits):
            steps.append(_steps(own, state))
            for edit in own:
                state = state if edit == "D" else FOLLOWS[state][turn[0]] if edit == "K" else NEXT[state]
        return {"edits": steps, "closing": _steps("I" * (END[state] // COSTS["I"]), state) if row["last"] else []}, None

    known = _carried(
        pieces.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("piece")), from_last, {"costs": _INTS, "ends": _INTS, "last": _INT}
    )
    begun = _carried(known.repartition("conv_id").sortWithinPartitions("conv_id", "piece"), from_first, {"state": _INT})
    each = ArrayType(_STEPS[0]), pa.list_(_STEPS[1])
    return _carried(begun.repartition("conv_id", "piece"), alone, {"edits": each, "closing": _STEPS})


_TURN = ("conv_id", "turn", "role", "digest")


def _plain(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(name, F.lit(" ")) for name in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def find_faults(turns: DataFrame) -> DataFrame:
    """One row for each different turn of a conversation, with the number of its ``copies`` and its ``fault``.

    A turn of nothing but spaces is blank, one whose role and text came up
    earlier in the conversation is a duplicate, and one that doesn't end in a
    full stop, question or exclamation mark is truncated.
    """
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    rows = _plain(turns).select(*_TURN, F.left("text", F.lit(32)).alias("opening"), last.alias("last"))
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    same = F.struct("conv_id", "role", "digest")  # equal also where a part is null
    firsts = rows.groupBy(same.alias("same")).agg(F.count("*").alias("turns"), F.min(F.struct("turn")).alias("first")).where("turns > 1")
    fault = F.when(F.col("last") == "", "blank").when(F.struct("turn") > F.col("first"), "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    return rows.join(firsts, same == F.col("same"), "left").select(*_TURN, "opening", "copies", fault.alias("fault"))


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits that give every conversation a proper structure.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A conversation's
    turns are read in the order of ``turn`` (nulls first), then ``role`` and the
    text's opening. Returns a row for each step: ``conv_id``; ``at`` and
    ``step``, by which the steps are in order; ``edit``, a letter of ``COSTS``;
    ``turn``, ``role`` and ``fault`` as they were (null for inserted turns);
    ``new_role`` and ``new_text`` (null for deleted turns); and ``times``, the
    number of equal turns that the step deletes. A null role or text counts as a
    space, a null conv_id as a conversation. An empty table gives an empty result.
    """
    ordered = sorted_table(find_faults(turns), "conversation_turns", "conv_id", F.asc_nulls_first("turn"), "role", "opening", "digest")
    initial = F.left("role", F.lit(1))
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), F.coalesce(F.left("fault", F.lit(1)), F.lit("-")))
    pieces = (
        ordered.groupBy("conv_id", F.col("at").bitwiseAND(-PIECE).alias("piece"))
        .agg(F.array_sort(F.collect_list(F.struct("at", code.alias("code")))).alias("rows"))  # PIECE at most
        .select("conv_id", "piece", F.col("rows.at").alias("rows"), F.col("rows.code").alias("codes"))
    )
    edits = solve_pieces(pieces).select(F.posexplode("rows").alias("n", "at"), F.get("edits", F.col("n")).alias("edits"), F.expr("if(n = size(rows) - 1, closing, array())").alias("closing"))
    more = F.when(F.col("copies") > 1, F.array(F.struct(F.lit("D").alias("edit"), F.lit(None).cast("string").alias("new_role")))).otherwise(F.array())
    steps = (
        ordered.join(edits, "at")
        .select(*_TURN, "copies", "fault", "at", F.size("edits").alias("own"), F.posexplode(F.concat("edits", more, "closing")).alias("step", "did"))
        .select("*", "did.*")
        .withColumn("copy", (F.col("step") == F.col("own")) & (F.col("copies") > 1))
    )
    texts = _plain(turns).groupBy(F.struct(*_TURN).alias("key")).agg(F.any_value("text").alias("text"))
    stays = F.col("edit").isin("K", "R")
    inserted = F.col("edit") == "I"
    return steps.join(texts, F.when(stays, F.struct(*_TURN)) == F.col("key"), "left").select(
        "conv_id", "at", "step", "edit",
        F.when(~inserted, F.col("turn")).alias("turn"),
        F.when(~inserted, F.col("role")).alias("role"),
        F.when(~inserted, F.when(F.col("copy") & (F.coalesce("fault", F.lit("")) != "blank"), "duplicate").otherwise(F.col("fault"))).alias("fault"),
        F.when(stays | inserted, F.coalesce("new_role", "role")).alias("new_role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("new_text"),
        F.when(F.col("copy"), F.col("copies") - 1).otherwise(1).alias("times"),
    )


def audits(steps: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what its repair did, from the steps of :func:`repair`.

    Returns ``conv_id``; ``gaps``, the numbers missing between the first and the
    last turn; the number of ``blank``, ``duplicate`` and ``truncated`` turns;
    ``illegal``, the neighbours whose roles don't follow each other; ``cost``;
    ``audit``, the letters of all edits; and ``repaired_sha256`` of the repaired
    turns as lines of ``role:text``. Texts are hashed as they pass, so a
    conversation may be larger than a worker's memory.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    kinds = {"conv_id": steps.schema["conv_id"].dataType} | dict.fromkeys(counts, LongType()) | {"audit": StringType(), "repaired_sha256": StringType()}

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, done in groupby(groupby(rows, key=lambda row: row["conv_id"]), key=lambda _, n=count(): next(n) // 1000):
            found = [_audit(conv_id, own) for conv_id, own in done]
            yield pa.RecordBatch.from_pylist(found)

    ordered = steps.repartition("conv_id").sortWithinPartitions("conv_id", "at", "step")
    return ordered.mapInArrow(summarise, StructType([StructField(name, kind) for name, kind in kinds.items()]))


def _audit(conv_id: object, steps: Iterator[dict]) -> dict:
    found = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
    first = last = None
    distinct, before_it, letters, digest, lines = 0, None, [], hashlib.sha256(), 0
    for row in steps:
        edit, fault, times = row["edit"], row["fault"], row["times"]
        letters.append(edit * times)
        found["cost"] += COSTS[edit] * times + TRUNCATED * (fault == "truncated" and edit != "D")
        if fault:
            found[fault] += times
        if edit != "I":
            role, turn = row["role"][:1], row["turn"]
            found["illegal"] += (before_it is not None and before_it + role not in ("su", "ua", "au")) + times - 1
            before_it = role
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
        if edit != "D":
            digest.update(f"{'\n' * (lines > 0)}{row['new_role']}:{row['new_text']}".encode())
            lines += 1
    gaps = last - first + 1 - distinct if distinct else 0
    return {"conv_id": conv_id, "gaps": gaps, **found, "audit": "".join(letters), "repaired_sha256": digest.hexdigest()}
