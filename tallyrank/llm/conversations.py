"""Conversations repaired with the cheapest edits that give them a lawful order of roles.

A lawful conversation is empty, or begins with at most one system turn and
then alternates between user and assistant, ending with the assistant. A
conversation's rows lie together in one partition, sorted by turn, and pass
through two scans that carry a few numbers from batch to batch: the first,
from the last turn to the first, notes on each row the best edit for every
state the conversation may be in there; the second, from the first turn on,
follows those notes. Spark's sorts between the scans spill rows and notes to
disk, so a conversation may be longer than memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: States: 0 nothing yet, 1 after the system turn, 2 a user waits for an answer, 3 answered.
AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: The one role, of user and assistant, that each state takes next.
NEXT = ("user", "user", "assistant", "user")
#: What may follow each state when no row is left: inserted turns until it is lawful.
ENDING = ("", INSERT * 2, INSERT, "")

REPAIRED = "conv_id long, place long, edit string, turn long, role string, text string, given_role string, fault string"
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
SPACE = " \t\n\x0b\x0c\r"


def _ranked(best: list[tuple]) -> tuple[tuple[int, int], ...]:
    """Cost above the least, and alphabetical rank of the edits, of each state."""
    order = sorted({b[1:] for b in best})
    least = min(b[0] for b in best)
    return tuple((b[0] - least, order.index(b[1:])) for b in best)


START = _ranked([(INSERT_COST * len(e), e) for e in ENDING])


@lru_cache(None)
def best_edits(later: tuple[tuple[int, int], ...], initial: str, fault: str | None) -> tuple[tuple[tuple[int, int], ...], int]:
    """What ``later`` becomes one row earlier, and the row's best edit for each state.

    Four bits for each state hold the edit and how many turns are inserted
    before it. Costs are kept as differences, so few distinct arguments occur.
    """
    best, notes = [], 0
    extra = TRUNCATED_COST if fault == "truncated" else 0
    for first in range(4):
        options, state = [], first
        for inserted in range(4):
            edits = [(DELETE, DELETE_COST, state)]
            if fault not in ("blank", "duplicate"):
                edits.append((REROLE, REROLE_COST + extra, AFTER[state, NEXT[state][0]]))
                if (state, initial) in AFTER:
                    edits.append((KEEP, extra, AFTER[state, initial]))
            for edit, cost, then in edits:
                options.append((INSERT_COST * inserted + cost + later[then][0], INSERT * inserted + edit, later[then][1], inserted))
            state = AFTER[state, NEXT[state][0]]
        cost, edits, rank, inserted = min(options)
        best.append((cost, edits, rank))
        notes |= (4 * inserted + (KEEP, REROLE, DELETE).index(edits[-1])) << 4 * first
    return _ranked(best), notes


def _noting(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows from the last turn to the first, each with its number from the end and its notes."""
    current, later, step = None, START, 0
    for batch in batches:
        steps, notes = [], []
        for conv, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "given_role", "fault")), strict=True):
            if conv != current:
                current, later, step = conv, START, 0
            later, note = best_edits(later, role[:1], fault)
            steps.append(step)
            notes.append(note)
            step += 1
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(steps, pa.int64()), pa.array(notes, pa.int32())],
                                         names=[*batch.schema.names, "step", "notes"])


def _following(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits, in the order of the repaired conversation."""
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string()),
                        ("text", pa.string()), ("given_role", pa.string()), ("fault", pa.string())])
    state = place = 0
    for batch in batches:
        rows = []

        def insert(conv):
            nonlocal state, place
            rows.append((conv, place, INSERT, None, NEXT[state], "", None, None))
            state, place = AFTER[state, NEXT[state][0]], place + 1

        for conv, turn, role, text, fault, step, notes in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "given_role", "text", "fault", "step", "notes")), strict=True):
            note = notes >> 4 * state & 15
            for _ in range(note // 4):
                insert(conv)
            edit = (KEEP, REROLE, DELETE)[note % 4]
            own = NEXT[state] if edit == REROLE else role
            rows.append((conv, place, edit, turn, own, text, role, fault))
            place += 1
            if edit != DELETE:
                state = AFTER[state, own[0]]
            if step == 0:
                for _ in ENDING[state]:
                    insert(conv)
                state = place = 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def repaired(conversations: DataFrame) -> DataFrame:
    """Every turn with the edit that repairs its conversation most cheaply, and the turns to insert.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left
    out. Edits are K (keep), R (another role, costs 2), D (delete, 3) and I
    (insert an empty turn, 2). Blank turns, and those whose role and text the
    conversation has had before, must go; one that doesn't end with ``.``,
    ``!`` or ``?`` is truncated and costs 1 if it stays. Of equally cheap
    repairs the one whose edits come first in the alphabet is taken. A null
    role or text counts as one space, turns without a number come first, and
    turns of one number are ordered by role and text. Rows come out in the
    order of ``place`` within each conversation, which lies in one partition.
    """
    space = F.lit(" ")
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                 F.coalesce("role", space).alias("given_role"), F.coalesce("text", space).alias("text"))
    same = Window.partitionBy("conv_id", "given_role", "text").orderBy(F.col("turn").asc_nulls_first())
    shown = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(shown == "", "blank").when(F.col("nth") > 1, "duplicate")
              .when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "truncated"))
    turns = turns.repartition("conv_id").withColumn("nth", F.row_number().over(same)).withColumn("fault", fault)
    last_first = turns.sortWithinPartitions("conv_id", F.col("turn").desc_nulls_last(), F.desc("given_role"), F.desc("text"), F.desc("nth")).drop("nth")
    noted = last_first.mapInArrow(_noting, "conv_id long, turn long, given_role string, text string, fault string, step long, notes int")
    return noted.sortWithinPartitions("conv_id", F.desc("step")).mapInArrow(_following, REPAIRED)


def _reporting(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, types[kind]) for name, kind in map(str.split, REPORT.split(", "))])
    current, faults, audit = None, {}, []

    def packed(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    def report():
        gaps = high - low + 1 - turns if turns else 0
        return (current, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, "".join(audit), digest.hexdigest())

    for batch in batches:
        rows = []
        for conv, edit, turn, role, text, given, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edit", "turn", "role", "text", "given_role", "fault")), strict=True):
            if not audit or conv != current:
                if audit:
                    rows.append(report())
                current, faults, audit, digest = conv, dict.fromkeys(("blank", "duplicate", "truncated"), 0), [], hashlib.sha256()
                low = high = before = None
                turns = illegal = cost = lines = 0
            audit.append(edit)
            cost += {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[edit]
            if edit != INSERT:
                if fault:
                    faults[fault] += 1
                    cost += TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
                illegal += before is not None and before + given[:1] not in ("su", "ua", "au")
                before = given[:1]
                if turn is not None:
                    low, turns, high = turn if low is None else low, turns + (turn != high), turn
            if edit != DELETE:
                digest.update(f"{chr(10) * (lines > 0)}{role}:{text}".encode())
                lines += 1
        if rows:
            yield packed(rows)
    if audit:
        yield packed([report()])


def repair_reports(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repaired``: missing turn numbers, faults, neighbouring roles out of order, and the repair's cost, edits and digest.

    Reads ``edits`` as ``repaired`` returns them, in their order.
    """
    return edits.mapInArrow(_reporting, REPORT)
