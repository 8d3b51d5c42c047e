"""Conversation repair against a search through all repairs; all turns are made up for the test."""

import hashlib
import random
import re
from itertools import count

import pytest

from tallyrank.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, notes string"
LAWFUL = re.compile("(s?(ua)+)?")


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        shown = text.rstrip(" \t\n\x0b\x0c\r")
        found.append("blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows):
    """The least cost and, of its repairs, the first by their edits: every sequence of edits is tried, cheapest first."""
    found = faults(rows)
    for limit in count():
        done = []

        def go(i, cost, audit, lines):
            if cost > limit:
                return
            if i == len(rows) and LAWFUL.fullmatch("".join(x[0] for x in lines)):
                done.append((cost, audit, lines))
            for role in ("user", "assistant"):
                go(i, cost + 2, audit + "I", [*lines, f"{role}:"])
            if i < len(rows):
                _, role, text = rows[i]
                go(i + 1, cost + 3, audit + "D", lines)
                if found[i] in (None, "truncated"):
                    extra = found[i] == "truncated"
                    go(i + 1, cost + extra, audit + "K", [*lines, f"{role}:{text}"])
                    for other in ("user", "assistant"):
                        go(i + 1, cost + 2 + extra, audit + "R", [*lines, f"{other}:{text}"])

        go(0, 0, "", [])
        if done:
            return min(done)


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(5)
    talks = {}
    for conv in range(150):
        rows = [(rng.choice([None, *range(5)]), rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]), rng.choice(["Yes.", "No!", "Well", "", " \n", None, "Why? ", f"So {conv}."]))
                for _ in range(rng.randrange(1, 5))]
        talks[conv] = rows
    return talks


def test_repairs_are_the_cheapest_and_first_of_all(spark, talks):
    df = spark.createDataFrame([(c, *r, "x") for c, rows in talks.items() for r in rows], SCHEMA)
    edits = conversations.repaired(df)
    got = {r.conv_id: r for r in conversations.repair_reports(edits).collect()}
    assert set(got) == set(talks)
    for conv, rows in talks.items():
        rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
        cost, audit, lines = cheapest(rows)
        turns = {t for t, *_ in rows if t is not None}
        found = faults(rows)
        assert (got[conv].cost, got[conv].audit) == (cost, audit), rows
        assert got[conv].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert got[conv].gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert [got[conv].blank, got[conv].duplicate, got[conv].truncated] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got[conv].illegal == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))


def test_a_long_conversation_goes_through_many_batches(spark):
    df = spark.range(60_000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Line ', id, '.') text")
    df = df.where("turn != 31000")
    edits = conversations.repaired(df).where("edit != 'K'").collect()
    assert [(e.edit, e.place, e.role) for e in edits] == [("I", 31000, "user")]


def test_no_conversations(spark):
    assert conversations.repair_reports(conversations.repaired(spark.createDataFrame([], SCHEMA))).count() == 0
