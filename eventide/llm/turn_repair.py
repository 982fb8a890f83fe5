r"""Repair the turn structure of conversations with the cheapest edits.

A well-formed conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Blank turns and repeats of an earlier turn must
be deleted. Every other turn may be kept, given another role, or deleted, and
empty turns may be inserted. The edits of least total cost win; of equal ones,
those whose initials (``D``, ``I``, ``K``, ``R``) read first in ASCII order.

Costs are found backwards from the last turn, for many conversations at once.
Every turn and state of the grammar is then a node whose pointer follows its
least cheapest edit. Pointers are doubled, and nodes ranked by the initials of
their next 1, 2, 4, ... edits, until they reach the end. Conversations of equal
rank share one path, which is read off the doubled pointers.

Turns are counted and sorted by Spark. One conversation needs a few bytes for
each of its turns in one place, as its edits do; texts are only streamed.

Defined results for odd input: null roles and texts are empty; null turn numbers
come first, and turns of equal number are ordered by role and text; repeated rows
are repeated turns; a role that doesn't begin like one of the three is no legal
role; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
RE_ROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: States of the grammar: nothing yet, after the system, a user, an assistant turn.
USER, ASSISTANT = 2, 3
#: What a new turn must be in each state, which is also the next state.
NEXT = np.array([USER, USER, ASSISTANT, USER])
#: Next state when a turn is kept, by its kind (system, user, assistant, other) and the state; -1: not allowed.
KEEP = np.array([[1, -1, -1, -1], [USER, USER, -1, USER], [-1, -1, ASSISTANT, -1], [-1, -1, -1, -1]])
#: A turn's fault: none, it must be deleted, or its text breaks off.
FINE, MUST_GO, CUT = range(3)
EDITS = np.array(["", "D", "I", "K", "R"])
NEVER = 1 << 60


def _arcs(kind: np.ndarray, fault: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cost and next state of keeping each turn, and of giving it a new role, by state."""
    cut = np.where(fault == MUST_GO, NEVER, np.where(fault == CUT, TRUNCATED, 0))[:, None]
    state = KEEP[kind]
    return np.where(state < 0, NEVER, cut), cut + RE_ROLE


def cheapest_edits(conversations: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Least cost and least edits of each conversation, given as ``3 * kind + fault`` of its turns."""
    lengths = np.array([len(c) for c in conversations], dtype=np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    ends = starts + lengths
    codes = np.zeros(int((lengths + 1).sum()), dtype=np.int64)
    for start, turns in zip(starts, conversations):
        codes[start:start + len(turns)] = turns
    kind, fault = codes // 3, codes % 3
    keep_cost, role_cost = _arcs(kind, fault)
    keep_state = np.maximum(KEEP[kind], 0)

    # The cost from each turn and state to the end; all conversations take a step back together.
    cost = np.tile(np.array([0, 2 * INSERT, INSERT, 0]), (len(codes), 1))
    longest = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[longest], -np.arange(lengths.max(initial=0) + 1), side="right")
    for back in range(1, len(active)):
        at = ends[longest[:active[back]]] - back
        ahead = cost[at + 1]
        step = np.minimum(DELETE + ahead, np.minimum(
            keep_cost[at] + np.take_along_axis(ahead, keep_state[at], 1), role_cost[at] + ahead[:, NEXT]))
        after = step.copy()
        after[:, USER] = np.minimum(step[:, USER], INSERT + step[:, ASSISTANT])
        after[:, ASSISTANT] = np.minimum(step[:, ASSISTANT], INSERT + step[:, USER])
        after[:, :USER] = np.minimum(step[:, :USER], INSERT + after[:, [USER]])
        cost[at] = after

    # Nodes are numbered 4 * turn + state. An edit is on a cheapest path if it leads to the rest of the cost.
    here = np.arange(len(codes))[:, None]
    following = np.minimum(here + 1, len(codes) - 1)
    last = np.zeros((len(codes), 1), dtype=bool)
    last[ends] = True
    state = np.arange(4)[None, :]
    options = [(4 * following + state, DELETE, ~last), (4 * here + NEXT, INSERT, True),
               (4 * following + keep_state, keep_cost, ~last), (4 * following + NEXT, role_cost, ~last)]
    flat = cost.ravel()
    edit = np.zeros(cost.shape, dtype=np.int64)
    pointer = 4 * here + state
    for number, (target, price, allowed) in reversed(list(enumerate(options, 1))):
        cheapest = allowed & (price + flat[target] == cost)
        edit, pointer = np.where(cheapest, number, edit), np.where(cheapest, target, pointer)
    edit, pointer = edit.ravel(), pointer.ravel()

    rank, doubled = edit, [pointer]
    while edit[pointer].any():
        rank = np.unique(rank * (len(rank) + 5) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
        doubled.append(pointer)
    # Of nodes with the same rank, one path is read.
    _, chosen, which = np.unique(rank[4 * starts], return_index=True, return_inverse=True)
    audits = []
    for node in 4 * starts[chosen]:
        path = np.array([node])
        for pointer in doubled:
            if not edit[path[-1]]:
                break
            path = np.concatenate((path, pointer[path]))
        audits.append("".join(EDITS[edit[path]]))
    return cost[starts, 0], np.array(audits, dtype=object)[which]


def in_order(turns: DataFrame) -> DataFrame:
    """``conv_id, at, turn, role, text`` with the place of every turn in its conversation, from 1."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("at", F.row_number().over(order).cast("long")))


def inspect(ordered: DataFrame) -> DataFrame:
    """Faults of every conversation, with the edits that repair it.

    ``ordered`` comes from ``in_order``. Returns ``conv_id``; ``gaps``, the turn
    numbers missing between the first and the last; the numbers of ``blank``,
    ``duplicate`` and ``truncated`` turns, each counted for its first fault;
    ``illegal``, the neighbours whose roles can't follow each other; ``cost`` and
    ``audit``, the initials of the edits.
    """
    @F.pandas_udf("struct<cost: bigint, audit: string>")
    def plan(turns: pd.Series) -> pd.DataFrame:
        cost, audit = cheapest_edits(turns.tolist())
        return pd.DataFrame({"cost": cost, "audit": audit})

    order = Window.partitionBy("conv_id").orderBy("at")
    initial = F.substring("role", 1, 1)
    said = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(said == "", "blank")
             .when(F.col("at") > F.min("at").over(Window.partitionBy("conv_id", "role", "text")), "duplicate")
             .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("none"))
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    rows = ordered.select("conv_id", "at", "turn", initial.alias("initial"), kind.alias("kind"), fault.alias("fault"))
    code = 3 * F.col("kind") + F.when(F.col("fault") == "none", FINE).when(F.col("fault") == "truncated", CUT).otherwise(MUST_GO)
    rows = rows.select(
        "conv_id", "at", "turn", "fault", code.alias("code"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
        (~F.concat(F.lag("initial").over(order), "initial").isin("su", "ua", "au")).alias("illegal"))
    found = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.sort_array(F.collect_list(F.struct("at", "code"))).alias("turns"))
    return found.withColumn("plan", plan("turns.code")).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "plan.cost", "plan.audit")


def apply_edits(ordered: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns, ``conv_id, at, role, text``, together and in order within each partition.

    ``ordered`` comes from ``in_order`` and ``audits`` from ``inspect``. Each
    conversation's edits come first in a sorted stream, and its turns after them.
    """
    stream = (ordered.select("conv_id", "at", "role", "text")
              .unionByName(audits.select("conv_id", F.lit(0).cast("long").alias("at"), F.lit("").alias("role"), F.col("audit").alias("text")))
              .repartition("conv_id").sortWithinPartitions("conv_id", "at"))
    columns = ["conv_id", "at", "role", "text"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, done, state, placed, conversation = "", 0, 0, 0, None

        def insertions() -> Iterator[tuple]:
            nonlocal done, state, placed
            while edits[done:done + 1] == "I":
                state, done, placed = int(NEXT[state]), done + 1, placed + 1
                yield conversation, placed, "user" if state == USER else "assistant", ""

        for batch in batches:
            out: list[tuple] = []
            for conv_id, at, role, text in zip(*(batch.column(c).to_pylist() for c in columns)):
                if at == 0:
                    edits, done, state, placed, conversation = text, 0, 0, 0, conv_id
                    out += insertions()
                    continue
                edit, done = edits[done], done + 1
                if edit != "D":
                    if edit == "R":
                        state = int(NEXT[state])
                        role = "user" if state == USER else "assistant"
                    else:
                        state = {"s": 1, "u": USER, "a": ASSISTANT}[role[0]]
                    placed += 1
                    out.append((conv_id, placed, role, text))
                out += insertions()
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[k] for row in out], batch.schema.field(c).type) for k, c in enumerate(columns)], names=columns)

    return stream.mapInArrow(apply, stream.schema)


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` of the lines ``role:text`` of each conversation of ``apply_edits``.

    Texts are hashed as they stream by, so a long conversation isn't held in memory.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, conversation, id_type = None, None, None
        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            done = []
            for conv_id, at, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if at == 1:
                    if state is not None:
                        done.append((conversation, state.hexdigest()))
                    state, conversation = hashlib.sha256(), conv_id
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield _pairs(done, id_type)
        if state is not None:
            yield _pairs([(conversation, state.hexdigest())], id_type)

    return repaired.mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")


def _pairs(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([a for a, _ in rows], id_type), pa.array([b for _, b in rows], pa.string())],
                                      names=["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conversations``: its faults in ``turns``, its edits and a digest of the repaired turns.

    A conversation without turns has zeros, no edits, and the digest of an empty text.
    """
    ordered = in_order(turns).checkpoint()
    audits = inspect(ordered).checkpoint()
    hashed = digests(apply_edits(ordered, audits))
    ids = conversations.select("conv_id").distinct()
    found = ids.join(audits, ids["conv_id"].eqNullSafe(audits["conv_id"]), "left").select(ids["conv_id"], *[
        F.coalesce(c, F.lit("" if c == "audit" else 0)).alias(c) for c in audits.columns[1:]])
    return found.join(hashed, found["conv_id"].eqNullSafe(hashed["conv_id"]), "left").select(
        found["*"], F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
