"""The cheapest edits that turn damaged chats into well-formed ones.

A well-formed chat is empty, or has an optional system turn and then turns of
user and assistant in pairs. A turn may be kept, deleted, given to the other
side (rerole), or an empty turn may be inserted, each at a cost. The cheapest
edits are a shortest path through four states (nothing yet, after system, after
user, after assistant), found by a Viterbi pass from the last turn to the first and traced
from the first to the last.

One chat may be very long, so long ones are cut into pieces that are solved in
parallel. Each piece starts from a guess of the costs to its right. It is then
rerun from the costs that its neighbour found, but only until both runs differ
by a constant: from there on, all choices are the same. This is repeated until no
piece has a new neighbour. As choices depend on cost differences only, every
piece can then be traced by itself once its first state is known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlens.llm.storage import bound_batches, join_measured, shuffle_partitions, stored
from ledgerlens.operators.ordering import ordered_chunks

PIECE_ROWS = 1000
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
NEVER = 1 << 30
# States: 0 nothing yet, 1 after system, 2 after user, 3 after assistant. A chat may end in 0 or 3.
FOLLOWS = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
# The state after the turn that fits next, which is what a rerole or an insertion gives.
FITTING = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}
FAULTS = ("blank", "duplicate", "truncated", "illegal")


class Step(NamedTuple):
    """One turn of the backward pass."""

    costs: tuple[int, ...]  # cheapest way to the end from each state before the turn, less the smallest
    moves: tuple[tuple[str, int], ...]  # for each of those states: the edits up to and with this turn, and the state after it


def _with_insertions(costs: list[int], moves: list[tuple[str, int]]) -> Step:
    """Let empty turns be inserted first; of equally cheap edits, the ASCII-least win."""
    for _ in range(2):
        for state, after in enumerate(FITTING):
            edits, end = moves[after]
            costs[state], *move = min((costs[state], *moves[state]), (INSERT + costs[after], "I" + edits, end))
            moves[state] = tuple(move)
    least = min(costs)
    return Step(tuple(c - least for c in costs), tuple(moves))


@lru_cache(maxsize=None)  # a turn has few kinds and costs differ by little, so there are few distinct steps
def step(kind: str, costs: tuple[int, ...]) -> Step:
    """One turn before ``costs``. ``kind`` is the role's initial and K (sound), T (truncated) or D (must go)."""
    role, fault = kind
    found, moves = [], []
    for state in range(4):
        options = [(DELETE + costs[state], "D", state)]
        if fault != "D":
            extra, after = TRUNCATED * (fault == "T"), FOLLOWS.get(role, (None,) * 4)[state]
            options.append((REROLE + extra + costs[FITTING[state]], "R", FITTING[state]))
            if after is not None:
                options.append((extra + costs[after], "K", after))
        cost, *move = min(options)
        found.append(cost)
        moves.append(tuple(move))
    return _with_insertions(found, moves)


END = _with_insertions([0, NEVER, NEVER, 0], [("", s) for s in range(4)])


def left_costs(kinds: str, right: tuple[int, ...], before: tuple[tuple[int, ...], tuple[int, ...]] | None = None) -> tuple[int, ...]:
    """The costs left of a piece, given those to its right.

    ``before`` has the right and left costs of an earlier run; as soon as both
    runs differ by a constant, the earlier result holds.
    """
    old = before and before[0]
    for i in range(len(kinds) - 2, -1, -2):
        if right == old:
            return before[1]
        right = step(kinds[i:i + 2], right).costs
        old = old and step(kinds[i:i + 2], old).costs
    return right


def trace(kinds: str, right: tuple[int, ...], start: int, last: bool) -> tuple[list[str], int]:
    """The cheapest edits from state ``start``, one text per turn (and one after the last turn of a chat), and the state at the end."""
    steps = []
    for i in range(len(kinds) - 2, -1, -2):
        steps.append(step(kinds[i:i + 2], right))
        right = steps[-1].costs
    edits = []
    for s in [*reversed(steps), *([END] if last else [])]:
        done, start = s.moves[start]
        edits.append(done)
    return edits, start


def examine(turns: list[dict], before: str = "") -> tuple[str, dict[str, int]]:
    """The kind of every turn as ``step`` takes it, and how many have which fault; ``before`` is the role letter just before them.

    A turn's first fault counts: blank (no character other than space and the
    controls 9 to 13), duplicate (role and text as earlier in the chat), truncated
    (no ``.``, ``!`` or ``?`` at the end). Illegal are neighbours whose roles can't follow each other.
    """
    kinds, seen, counts = [], set(), dict.fromkeys(FAULTS, 0)
    for turn in turns:
        said, words = (turn["role"], turn["text"]), turn["text"].rstrip(" \t\n\v\f\r")
        fault = "blank" if not words else "duplicate" if turn["repeated"] or said in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add(said)
        letter = turn["role"][:1] if turn["role"][:1] in FOLLOWS else "-"
        if fault:
            counts[fault] += 1
        counts["illegal"] += bool(before) and before + letter not in ("su", "ua", "au")
        before = letter
        kinds.append(letter + {None: "K", "truncated": "T"}.get(fault, "D"))
    return "".join(kinds), counts


def apply_edits(turns: list[dict], kinds: str, edits: list[str], state: int) -> tuple[list[tuple[str, str]], int]:
    """The repaired (role, text) turns, and what the edits cost."""
    repaired, cost = [], 0
    for i, done in enumerate(edits):
        for edit in done:
            if edit == "D":
                cost += DELETE
                continue
            state = FOLLOWS[kinds[2 * i]][state] if edit == "K" else FITTING[state]
            if edit == "I":
                cost += INSERT
                repaired.append((ROLES[state], ""))
            else:
                cost += REROLE * (edit == "R") + TRUNCATED * (kinds[2 * i + 1] == "T")
                repaired.append((turns[i]["role"] if edit == "K" else ROLES[state], turns[i]["text"]))
    return repaired, cost


def examine(turns: list[dict], before: str = "") -> tuple[str, dict[str, int]]:
    """The kind of every turn as ``step`` takes it, and how many have which fault; ``before`` is the role letter just before them.

    A turn's first fault counts: blank (no character other than space and the
    controls 9 to 13), duplicate (role and text as earlier in the chat), truncated
    (no ``.``, ``!`` or ``?`` at the end). Illegal are neighbours whose roles can't follow each other.
    """
    kinds, seen, counts = [], set(), dict.fromkeys(FAULTS, 0)
    for turn in turns:
        said, words = (turn["role"], turn["text"]), turn["text"].rstrip(" \t\n\v\f\r")
        fault = "blank" if not words else "duplicate" if turn["repeated"] or said in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add(said)
        letter = turn["role"][:1] if turn["role"][:1] in FOLLOWS else "-"
        if fault:
            counts[fault] += 1
        counts["illegal"] += bool(before) and before + letter not in ("su", "ua", "au")
        before = letter
        kinds.append(letter + {None: "K", "truncated": "T"}.get(fault, "D"))
    return "".join(kinds), counts


def apply_edits(turns: list[dict], kinds: str, edits: list[str], state: int) -> tuple[list[tuple[str, str]], int]:
    """The repaired (role, text) turns, and what the edits cost."""
    repaired, cost = [], 0
    for i, edit in ((i, edit) for i, done in enumerate(edits) for edit in done):
        if edit == "D":
            cost += DELETE
            continue
        state = FOLLOWS[kinds[2 * i]][state] if edit == "K" else FITTING[state]
        if edit == "I":
            cost += INSERT
            repaired.append((ROLES[state], ""))
        else:
            cost += REROLE * (edit == "R") + TRUNCATED * (kinds[2 * i + 1] == "T")
            repaired.append((turns[i]["role"] if edit == "K" else ROLES[state], turns[i]["text"]))
    return repaired, cost


def _mapped(df: DataFrame, fields: str, row: Callable[[dict], dict]) -> DataFrame:
    """Apply ``row`` to every row of ``df``; the results keep its chat and piece and add ``fields``."""
    schema = T.StructType([df.schema["chat"], df.schema["piece"], *T.StructType.fromDDL(fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            yield pa.RecordBatch.from_pylist([{"chat": r["chat"], "piece": r["piece"], **row(r)} for r in batch.to_pylist()], schema=arrow)

    return df.mapInArrow(run, schema)


def _settled(pieces: DataFrame) -> DataFrame:
    """Every piece of the long chats with its turns, the costs to its right, its first state, and whether it is the last one."""
    def guess(r: dict) -> dict:
        kinds, _ = examine(r["turns"])
        return {"kinds": kinds, "right": END.costs, "left": left_costs(kinds, END.costs)}

    def rerun(r: dict) -> dict:
        left = left_costs(r["kinds"], tuple(r["next"]), (tuple(r["right"]), tuple(r["left"])))
        return {"kinds": r["kinds"], "right": r["next"], "left": left}

    fields, order = "kinds string, right array<int>, left array<int>", Window.partitionBy("chat").orderBy("piece")
    runs = stored(_mapped(pieces, fields, guess), "chat-pieces")
    while True:
        ends = F.array(*[F.lit(c) for c in END.costs])
        found = stored(runs.select("chat", "piece", "right", F.coalesce(F.lead("left").over(order), ends).alias("next")), "chat-costs")
        if found.where("right <> next").isEmpty():
            break
        runs = stored(_mapped(runs.join(found.drop("right"), ["chat", "piece"]), fields, rerun), "chat-pieces")

    def passage(r: dict) -> dict:
        return {"ends": [trace(r["kinds"], tuple(r["right"]), s, False)[1] for s in range(4)], "closing": r["kinds"][-2:-1]}

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, state, starts = pdf.sort_values("piece"), 0, []
        for ends in pdf["ends"]:
            starts.append(state)
            state = int(ends[state])
        last = [False] * (len(pdf) - 1) + [True]
        return pdf[["chat", "piece"]].assign(start=starts, before=pdf["closing"].shift(fill_value=""), last=last)

    # A few bytes for each piece.
    passages = _mapped(runs, "ends array<int>, closing string", passage)
    chained = passages.groupBy("chat").applyInPandas(chain, T.StructType(
        [*passages.schema.fields[:2], *T.StructType.fromDDL("start int, before string, last boolean")]))
    return pieces.join(runs.select("chat", "piece", "right"), ["chat", "piece"]).join(chained, ["chat", "piece"])


def repair_chats(rows: DataFrame, chat: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                 piece_rows: int = PIECE_ROWS) -> DataFrame:
    """The repaired chats: (chat, piece, whole, audit, cost, turns, blank, duplicate, truncated, illegal).

    A chat has one row (``whole``), or several pieces in order if it has more than
    ``piece_rows`` turns. ``turns`` are the repaired (role, text) turns, ``audit`` the edits in order:
    K keep, R give to the other side, D delete, I insert an empty turn. Blank and repeated turns must go, and a
    truncated turn that stays costs extra. Of equally cheap edits the ASCII-least are taken. Turns are ordered by
    turn (null first), then role and text. A null role or text counts as one space; rows without a chat are left out.
    """
    bound_batches(rows)
    body = rows.select(F.col(chat).alias("chat"), F.col(turn).alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"),
                       F.coalesce(text, F.lit(" ")).alias("text")).where("chat is not null")
    long = stored(body.groupBy("chat").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > piece_rows), "long-chats")
    n_long = long.agg(F.sum("n")).first()[0] or 0

    def gathered(turns: DataFrame) -> DataFrame:
        """Bounded lists: at most ``piece_rows`` turns each."""
        return turns.groupBy("chat", "piece").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "repeated"))).alias("turns"))

    def repair(r: dict) -> dict:
        kinds, counts = examine(r["turns"], r["before"])
        edits, _ = trace(kinds, tuple(r["right"]), r["start"], r["last"])
        repaired, cost = apply_edits(r["turns"], kinds, edits, r["start"])
        return {"whole": r["whole"], "audit": "".join(edits), "cost": cost, "turns": [{"role": a, "text": b} for a, b in repaired], **counts}

    fields = "whole boolean, audit string, cost long, turns array<struct<role: string, text: string>>, " + ", ".join(f"{f} long" for f in FAULTS)
    marked = long.select("chat", F.lit(True).alias("long"))
    split = join_measured(body, marked, "chat", "left", 16) if n_long else body.withColumn("long", F.lit(None).cast("boolean"))
    short = gathered(split.where("long is null").select("*", F.lit(0).cast("long").alias("piece"), F.lit(False).alias("repeated")))
    settled = short.select("*", F.lit(True).alias("whole"), F.lit(0).alias("start"), F.lit("").alias("before"), F.lit(True).alias("last"),
                           F.array(*[F.lit(c) for c in END.costs]).alias("right"))
    if n_long:
        cut = ordered_chunks(split.where("long").drop("long"), "chat", ["turn", "role", "text"], piece_rows, n_long, "piece")
        said = cut.withColumn("said", F.sha2(F.concat_ws("\n", "role", "text"), 256))
        first = said.groupBy("chat", "said").agg(F.min("piece").alias("first"))
        again = said.join(first, ["chat", "said"]).withColumn("repeated", F.col("first") < F.col("piece"))
        settled = settled.unionByName(_settled(stored(gathered(again), "long-chats")).withColumn("whole", F.lit(False)))
    return _mapped(settled, fields, repair)


def chat_reports(repaired: DataFrame) -> DataFrame:
    """One row per repaired chat: its faults, cost, ``audit``, and ``repaired_sha256`` of its ``role:text`` turns, joined by line feeds."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    names = [*FAULTS, "cost"]
    whole = repaired.where("whole").select("chat", *names, "audit", F.sha2(lines, 256).alias("repaired_sha256"))
    pieces = repaired.where("not whole").select("chat", "piece", *names, "audit", F.size("turns").alias("n"), lines.alias("lines"))
    schema = whole.schema

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A digest needs all its bytes in order, so the pieces of a chat pass through one task, one at a time."""
        rows = (r for batch in batches for r in batch.to_pylist())
        for chat, group in groupby(rows, key=lambda r: r["chat"]):
            sums, audit, sha, begun = dict.fromkeys(names, 0), [], hashlib.sha256(), False
            for r in group:
                sums = {k: v + r[k] for k, v in sums.items()}
                audit.append(r["audit"])
                if r["n"]:
                    sha.update(("\n" * begun + r["lines"]).encode())
                    begun = True
            row = {"chat": chat, **sums, "audit": "".join(audit), "repaired_sha256": sha.hexdigest()}
            yield pa.RecordBatch.from_pylist([row], schema=to_arrow_schema(schema))

    joined = pieces.repartition(shuffle_partitions(repaired), "chat").sortWithinPartitions("chat", "piece")
    return whole.unionByName(joined.mapInArrow(digest, schema))
