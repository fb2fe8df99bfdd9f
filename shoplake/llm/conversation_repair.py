"""Repair the turn structure of conversations at the least cost.

A conversation is sound if it is empty or has an optional system row followed
by user and assistant rows in turn, ending with the assistant. Every row can be
kept (K, free), given the role user or assistant (R), or deleted (D), and empty
rows of the user or assistant can be inserted (I) anywhere. Blank rows and rows
seen earlier in their conversation must go; a row whose text stops in mid
sentence costs extra if it stays. Of all cheapest lists of edits, the one that
comes first in ASCII order is taken: its letters are the *audit*.

The cost is a shortest path over four states (nothing yet, a system row, a user
row last, an assistant row last). Rows of equal role and fault are one run. A
run is passed at once, by min-plus products with the binary powers of its
symbol's transition; the powers are kept. The choices inside a run are then
unrolled by halves.

Conversations are dealt out by id and sorted by Spark. Each row passes as a
stream, so a worker holds one symbol for each run of a conversation and its
audit, never its texts. The audit of one conversation is one value, as is the
digest of its repaired text, so a conversation stays in one task.

Rows are ordered by turn (null first), then role and text. A null role or text
counts as one space; a null id is a conversation of its own; rows with an empty
or unknown role have to be given a role or deleted. Repeated rows are
duplicates. Columns other than the four are ignored; an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

SPACE = " \t\n\x0b\x0c\r"

#: The state that a system, user or assistant row leads to, by the state before it; None: not allowed.
STEPS = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
#: The state after an inserted row.
INSERTED = (2, 2, 3, 2)
#: Cost of ending in each state, with the rows that must still be inserted.
ENDING = (0, 2 * INSERT, INSERT, 0)

FIELDS = {
    "gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long",
    "cost": "long", "audit": "string",
}

# -- costs -----------------------------------------------------------------

def edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """(letter, cost, next state) of what can be done with a row, in ASCII order.

    ``symbol`` is ``-`` for a row that must go, else the role's initial (``x``:
    another role), in upper case if the text is truncated.
    """
    found = [("D", DELETE, state)]
    if symbol != "-":
        extra = TRUNCATED if symbol.isupper() else 0
        kept = STEPS.get(symbol.lower(), (None,) * 4)[state]
        if kept is not None:
            found.append(("K", extra, kept))
        found += [("R", REROLE + extra, STEPS[role][state]) for role in "ua" if STEPS[role][state] is not None]
    return found


@lru_cache(maxsize=None)
def transition(symbol: str, power: int) -> tuple[tuple[float, ...], ...]:
    """Least costs from state to state over ``2**power`` rows of one symbol, insertions before each row included."""
    if power:
        half = transition(symbol, power - 1)
        return tuple(tuple(min(a + half[k][q] for k, a in enumerate(row)) for q in range(4)) for row in half)
    costs = [[min([c for _, c, to in edits(symbol, p) if to == q], default=inf) for q in range(4)] for p in range(4)]
    for _ in range(3):
        costs = [[min(c, INSERT + costs[INSERTED[p]][q]) for q, c in enumerate(row)] for p, row in enumerate(costs)]
    return tuple(map(tuple, costs))


def before(symbol: str, count: int, after: tuple[float, ...]) -> tuple[float, ...]:
    """Least cost to the end from each state ahead of ``count`` equal rows, given that behind them."""
    for power in range(count.bit_length()):
        if count >> power & 1:
            after = tuple(min(a + b for a, b in zip(row, after)) for row in transition(symbol, power))
    return after


@lru_cache(maxsize=4096)
def choices(symbol: str, power: int, state: int, after: tuple[float, ...]) -> tuple[str, int]:
    """Letters of the first cheapest edits of ``2**power`` equal rows, and the state behind them."""
    ahead = before(symbol, 1 << max(0, power - 1), after)
    if power:
        first, state = choices(symbol, power - 1, state, relative(ahead))
        second, state = choices(symbol, power - 1, state, after)
        return first + second, state
    letters = ""
    while True:
        left = ahead[state]
        options = [(x, to) for x, cost, to in edits(symbol, state) if cost + after[to] == left]
        if options and options[0][0] == "D" or INSERT + ahead[INSERTED[state]] != left:
            return letters + options[0][0], options[0][1]
        letters, state = letters + "I", INSERTED[state]


def relative(costs: tuple[float, ...]) -> tuple[float, ...]:
    """Costs less the least of them: few such tuples occur, so choices repeat."""
    return tuple(c - min(costs) for c in costs)


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and audit of a conversation given as (symbol, number of rows) runs."""
    behind = [ENDING]
    for symbol, count in reversed(runs):
        behind.append(before(symbol, count, behind[-1]))
    cost, state, audit = behind.pop()[0], 0, []
    for symbol, count in runs:
        after = behind.pop()
        for power in reversed(range(count.bit_length())):
            if count >> power & 1:
                count -= 1 << power
                letters, state = choices(symbol, power, state, relative(before(symbol, count, after)))
                audit.append(letters)
    audit.append("I" * (ENDING[state] // INSERT))
    return int(cost), "".join(audit)


def edited(audit: str, rows: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """(letter, role, text) of the repaired conversation; ``rows`` are its (role, text) in order."""
    rows, state = iter(rows), 0
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rows)
        if letter == "D":
            continue
        if letter == "K":
            state = STEPS[role[0]][state]
        else:
            state = INSERTED[state]
            role = "assistant" if state == 3 else "user"
        yield letter, role, text


# -- streams of rows ---------------------------------------------------------

def _marked(rows: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Rows of whole conversations in order, each with its fault and symbol.

    Rows without a fault column come from ``ids`` and stand for no row.
    """
    rows = rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                       F.coalesce("text", F.lit(" ")).alias("text"))
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id").distinct(), allowMissingColumns=True)
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    spoken = F.rtrim("text", F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin(*STEPS), initial).otherwise("x")
    fault = (F.when(F.col("text").isNull(), None).when(spoken == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(spoken, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""))
    return (
        rows.repartition("conv_id").withColumn("copy", F.row_number().over(copies)).withColumn("fault", fault)
        .withColumn("symbol", F.when(F.col("fault").isin("blank", "duplicate"), "-")
                    .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
        .select("conv_id", "turn", "role", "text", "fault", "symbol")
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    )


def _tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for part in range(0, batch.num_rows, 1000):
            yield from zip(*(c.to_pylist() for c in batch.slice(part, 1000).columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, most_chars: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches of at most 1000 rows and, but for one long row, ``most_chars`` characters of text."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(x) for x in row if isinstance(x, str))
        if len(held) == 1000 or chars > most_chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _with_audits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Pass all rows on, numbered from 0, and after each conversation a row numbered -1 with its findings."""
    for conv_id, group in groupby(rows, key=lambda r: r[0]):
        runs, faults, illegal, last = [], {"": 0, "blank": 0, "duplicate": 0, "truncated": 0}, 0, None
        first_turn = last_turn = None
        turns = n = 0
        for _, turn, role, text, fault, symbol in group:
            if fault is None:
                continue
            yield (conv_id, n, role, text) + (None,) * len(FIELDS)
            n += 1
            faults[fault] += 1
            if turn is not None and turn != last_turn:
                first_turn, last_turn, turns = turn if first_turn is None else first_turn, turn, turns + 1
            if last is not None and last + role[:1] not in ("su", "ua", "au"):
                illegal += 1
            last = role[:1]
            if runs and runs[-1][0] == symbol:
                runs[-1] = (symbol, runs[-1][1] + 1)
            else:
                runs.append((symbol, 1))
        gaps = last_turn - first_turn + 1 - turns if turns else 0
        yield (conv_id, -1, None, None, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal,
               *cheapest_edits(runs))


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple[tuple, Iterator[tuple[str, str, str]]]]:
    """For each conversation its (id, findings ...) and the stream of its repaired rows."""
    for conv_id, group in groupby(rows, key=lambda r: r[0]):
        findings = next(group)[4:]
        yield (conv_id, *findings), edited(findings[-1], ((r[2], r[3]) for r in group))


def _map_repaired(rows: DataFrame, ids: DataFrame | None, added: str, work) -> DataFrame:
    """Apply ``work`` to the stream of repaired conversations of each task."""
    from pyspark.sql.pandas.types import to_arrow_schema

    marked = _marked(rows, ids)
    key = StructType([marked.schema["conv_id"]])
    inner = StructType(key.fields + StructType.fromDDL(
        "n long, role string, text string, " + ", ".join(map(" ".join, FIELDS.items()))).fields)
    outer = StructType(key.fields + StructType.fromDDL(added).fields)
    inner_arrow, outer_arrow = to_arrow_schema(inner), to_arrow_schema(outer)
    audited = marked.mapInArrow(lambda b: _batches(_with_audits(_tuples(b)), inner_arrow), inner)
    return audited.sortWithinPartitions("conv_id", "n").mapInArrow(
        lambda b: _batches(work(_repaired(_tuples(b))), outer_arrow), outer)


# -- operations --------------------------------------------------------------

def repair_conversations(rows: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, position, role, text, edit).

    ``position`` counts from 0; ``edit`` is K, R or I.
    """
    def work(conversations):
        for (conv_id, *_), repaired in conversations:
            for n, (letter, role, text) in enumerate(repaired):
                yield conv_id, n, role, text, letter

    return _map_repaired(rows, None, "position long, role string, text string, edit string", work)


def repair_report(rows: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Per conversation: faults found, cost and audit of the repair, and a digest of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring rows whose roles
    may not follow each other. The digest is over ``role:text`` lines. ``ids``
    names conversations (``conv_id``) to report even if they have no row.
    """
    def work(conversations):
        for findings, repaired in conversations:
            digest = hashlib.sha256()
            for n, (_, role, text) in enumerate(repaired):
                digest.update(f"{chr(10) if n else ''}{role}:{text}".encode())
            yield *findings, digest.hexdigest()

    return _map_repaired(rows, ids, ", ".join(map(" ".join, FIELDS.items())) + ", repaired_sha256 string", work)
