"""Repairing conversations: the cheapest edits that make the roles of their turns alternate properly."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from math import inf, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from .files import settled
from .groups import group_edges, key_groups

SPACE = r"\x20\x09-\x0D"
#: A repaired conversation is empty, or an optional system turn and then pairs of a user and an assistant turn.
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: In each state, the role that a new turn must have, and the state behind it.
NEEDED = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
LEGAL_PAIRS = ("su", "ua", "au")
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: Turns as the search sees them: the initial of the role (a dot for any other), and whether the text is cut off; or one that must go.
TURNS = [(initial, cut) for initial in "uas." for cut in (0, 1)]
GONE = len(TURNS)


def _with_inserts(costs: list[float]) -> tuple[float, ...]:
    for _ in range(2):
        costs = [min(c, INSERT + costs[NEEDED[s][1]]) for s, c in enumerate(costs)]
    return tuple(costs)


#: What is still to pay in each state when no turn is left.
END = _with_inserts([0, inf, inf, 0])


def _choices(state: int, turn: int, after: tuple[float, ...]) -> list[tuple[str, float, int]]:
    """Ways to deal with a turn, in the order of their letters: the letter, all costs from here on, and the next state."""
    ways = [("D", DELETE + after[state], state)]
    if turn != GONE:
        initial, cut = TURNS[turn]
        role, behind = NEEDED[state]
        if initial == role[0]:
            ways.append(("K", cut * TRUNCATED + after[behind], behind))
        elif initial == "s" and state == START:
            ways.append(("K", cut * TRUNCATED + after[SYSTEM], SYSTEM))
        ways.append(("R", REROLE + cut * TRUNCATED + after[behind], behind))
    return ways


@cache
def costs_before(turn: int, after: tuple[float, ...]) -> tuple[tuple[float, ...], float]:
    """The costs in each state before a turn, from those behind it: above their least, and that least.

    Few such differences exist, so the cache stays small however long the conversations are.
    """
    costs = _with_inserts([min(c for _, c, _ in _choices(s, turn, after)) for s in range(4)])
    return tuple(c - min(costs) for c in costs), min(costs)


@cache
def least_letters(state: int, turn: int, after: tuple[float, ...]) -> tuple[str, int]:
    """The first letters, in ASCII order, that stay cheapest: turns inserted before this one, then what happens to it."""
    costs = [c + costs_before(turn, after)[1] for c in costs_before(turn, after)[0]]
    letters = ""
    while True:
        ways = [*_choices(state, turn, after), ("I", INSERT + costs[NEEDED[state][1]], NEEDED[state][1])]
        letter, _, state = min(w for w in ways if w[1] == costs[state])
        letters += letter
        if letter != "I":
            return letters, state


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The least cost of repairing a conversation, and of all edits with this cost, the ones that come first in ASCII order.

    Letters: D deletes a turn, I inserts one, K keeps one, R gives one another role. Costs are
    worked out from the end and kept only at every block of about the square root of the
    length. The walk from the start then works out one block at a time again.
    """
    block = isqrt(len(turns)) + 1
    after, total, kept = END, 0, [END]
    for i in range(len(turns) - 1, -1, -1):
        after, more = costs_before(turns[i], after)
        total += more
        if i % block == 0:
            kept.append(after)
    total += after[START]
    state, letters = START, []
    for at in range(0, len(turns), block):
        kept.pop()
        behind = [kept[-1]]
        for turn in reversed(turns[at + 1 : at + block]):
            behind.append(costs_before(turn, behind[-1])[0])
        for turn in turns[at : at + block]:
            more, state = least_letters(state, turn, behind.pop())
            letters.append(more)
    while state not in (START, ASSISTANT):
        letters.append("I")
        state = NEEDED[state][1]
    return int(total), "".join(letters)


def repaired_turns(audit: str, system_first: bool) -> Iterator[tuple[str, str | None]]:
    """For each letter that leaves a turn in place, the letter and the turn's role if it is a new one."""
    state = START
    for letter in audit:
        if letter == "K" and state == START and system_first:
            state = SYSTEM
            yield letter, None
        elif letter != "D":
            role, state = NEEDED[state]
            yield letter, None if letter == "K" else role


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
EDITS = "position long, content binary, role string"


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per conversation one row of the report, and one for each turn of the repaired conversation."""
    initials = np.array(list("uas."))
    for rows in key_groups(batches, ["conv_id"]):
        report, edits = [], {"conv_id": [], "position": [], "content": [], "role": []}
        edges = group_edges(rows, ["conv_id"])
        kinds, empty, cut = (rows[c].to_numpy() for c in ("kind", "blank", "cut"))
        content = rows["content"].combine_chunks()
        for a, b in zip(edges, edges[1:]):
            conv, own = rows["conv_id"][a].as_py(), content[a:b]
            turns = pc.drop_null(rows["turn"].slice(a, b - a)).to_numpy()
            gaps = int(turns[-1]) - int(turns[0]) - int((turns[1:] != turns[:-1]).sum()) if len(turns) else 0
            seen = np.ones(b - a, bool)
            seen[np.unique(own.dictionary_encode().indices.to_numpy(), return_index=True)[1]] = False
            blank = empty[a:b]
            repeated = seen & ~blank
            truncated = cut[a:b] & ~blank & ~repeated
            codes = np.where(blank | repeated, GONE, 2 * kinds[a:b] + truncated).astype("uint8")
            cost, audit = cheapest_edits(codes.tobytes())
            said = initials[kinds[a:b]]
            illegal = b - a - 1 - int(np.isin(np.char.add(said[:-1], said[1:]), LEGAL_PAIRS).sum())
            report.append((conv, gaps, int(blank.sum()), int(repeated.sum()), int(truncated.sum()), illegal, cost, audit))
            places = iter(np.flatnonzero([x != "D" for x in audit if x != "I"]).tolist())
            first = next((k for k, x in enumerate(x for x in audit if x != "I") if x != "D"), None)
            for position, (letter, role) in enumerate(repaired_turns(audit, first is not None and kinds[a + first] == 2)):
                edits["conv_id"].append(conv)
                edits["position"].append(position)
                edits["content"].append(None if letter == "I" else own[next(places)].as_py())
                edits["role"].append(role)
        columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        types = [pa.int64()] * 7 + [pa.string()]
        names = [*columns, "position", "content", "role"]
        told = [pa.array(c, t) for c, t in zip(zip(*report), types)]
        yield pa.RecordBatch.from_arrays([*told, pa.nulls(len(report), pa.int64()), pa.nulls(len(report), pa.binary()), pa.nulls(len(report), pa.string())], names)
        n = len(edits["conv_id"])
        blanks = [pa.nulls(n, t) for t in types[1:]]
        yield pa.RecordBatch.from_arrays([pa.array(edits["conv_id"], pa.int64()), *blanks, pa.array(edits["position"], pa.int64()), pa.array(edits["content"], pa.binary()), pa.array(edits["role"], pa.string())], names)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repairs the structure of conversations given as ``turns`` (conv_id, turn, role, text).

    Turns follow each other by ``turn``, nulls first; those with the same number stand in an
    order that depends on their content only. Blank turns and ones that repeat an earlier role
    and text are deleted. The others are kept, given another role or deleted, and empty turns
    are inserted, so that an optional system turn and pairs of user and assistant turns remain,
    at the least cost; a turn that does not end with a stop counts a little extra.

    Returns two tables. The report has one row per conversation: gaps in the numbering; blank,
    duplicate and truncated turns (a turn counts once, in this order); illegal neighbours; the
    cost; and ``audit``, the edits as letters (see :func:`cheapest_edits`). The other table
    holds the repaired turns: conv_id, position, role, text. Null roles and texts count as
    empty. Rows without a conv_id are left out; an empty table gives empty tables.

    A task that searches a conversation sees 16 bytes of each text. The texts themselves are
    spread by turn, so a conversation of any length is no burden on one task's memory.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    known = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"), content.alias("content"))
    initial = F.left("role", F.lit(1))
    kind = F.when(initial == "u", 0).when(initial == "a", 1).when(initial == "s", 2).otherwise(3)
    brief = known.select(
        "conv_id", "turn", "content", kind.alias("kind"), (~F.col("text").rlike(f"[^{SPACE}]")).alias("blank"),
        (~F.col("text").rlike(rf"[.!?][{SPACE}]*+\z")).alias("cut"),
    )
    ordered = brief.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "content")
    found = settled(ordered.mapInArrow(_repair, f"{REPORT}, {EDITS}"), "repairs")
    report = found.where("audit is not null").select(*[c.split()[0] for c in REPORT.split(", ")])
    edits = found.where("position is not null").select("conv_id", "position", "content", F.col("role").alias("new_role"))
    texts = known.groupBy("conv_id", "content").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    repaired = edits.join(texts, ["conv_id", "content"], "left")
    return report, repaired.select("conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def transcript_hashes(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation written as lines of ``role:text``: conv_id, sha256.

    ``turns`` has conv_id, position, role and text. Texts pass through in order, one batch at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != current:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = conv, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_pylist([{"conv_id": c, "sha256": h} for c, h in done], pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())]))
        if state:
            yield pa.RecordBatch.from_pylist([{"conv_id": current, "sha256": state.hexdigest()}])

    ordered = turns.select("conv_id", "position", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(run, "conv_id long, sha256 string")
