"""Repairs against a search over all lists of edits. All conversations are made up for the tests."""

import hashlib
import re
from itertools import groupby, product
from random import Random

from shoplake.llm.conversation_repair import cheapest_edits, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, cost string, n int"


def search(symbols, most_inserts=6):
    """(cost, audit) by trying every choice for every row, and every number of insertions between rows."""
    best = (10 ** 9, "")

    def go(i, roles, cost, audit, inserts):
        nonlocal best
        if (cost, audit) > best and cost > best[0]:
            return
        if i == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        if roles and not re.fullmatch("s?(ua)*u?", roles):
            return
        if inserts:
            for r in "ua":
                go(i, roles + r, cost + 3, audit + "I", inserts - 1)
        if i < len(symbols):
            s = symbols[i]
            go(i + 1, roles, cost + 4, audit + "D", inserts)
            if s != "-":
                extra = 3 if s.isupper() else 0
                if s.lower() != "x":
                    go(i + 1, roles + s.lower(), cost + extra, audit + "K", inserts)
                for r in "ua":
                    go(i + 1, roles + r, cost + 3 + extra, audit + "R", inserts)

    go(0, "", 0, "", most_inserts)
    return best


def runs(symbols):
    return [(s, len(list(g))) for s, g in groupby(symbols)]


def test_cheapest_edits_equal_an_exhaustive_search():
    for n in range(4):
        for symbols in product("-suaxSUAX" if n < 3 else "-suaU", repeat=n):
            assert cheapest_edits(runs(symbols)) == search(symbols), symbols
    draw = Random(3)
    for _ in range(150):
        symbols = [x for _ in range(3) for x in draw.choice("-suaxSUAX") * draw.choice([1, 1, 2, 3])][:6]
        assert cheapest_edits(runs(symbols)) == search(symbols), symbols


def test_a_long_run_equals_single_rows():
    for symbol in "uaxU-s":
        whole = cheapest_edits([("s", 1), (symbol, 1001), ("a", 2)])
        assert whole == cheapest_edits([("s", 1)] + [(symbol, 1)] * 1001 + [("a", 1)] * 2)
        assert cheapest_edits([(symbol, 1 << 20)])[0] > 0


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hello!"),
    (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 5, "assistant", "cut off in the mid"),
    (3, 0, "user", "Same."), (3, 0, "user", "Same."), (3, 1, "assistant", None), (3, None, None, "Who?"),
    (4, 0, "assistant", " \n"), (None, 7, "tool", "é" * 5000 + "."), (5, 3, "", "No role."),
]


def plain(rows):
    """The report of one conversation's (turn, role, text) rows, step by step."""
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    symbols, faults, seen = [], [], set()
    for _, role, text in rows:
        spoken = text.rstrip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not spoken else "duplicate" if (role, text) in seen
                 else "truncated" if spoken[-1] not in ".!?" else "")
        seen.add((role, text))
        faults.append(fault)
        known = role[0] if role[:1] in ("s", "u", "a") else "x"
        symbols.append("-" if fault in ("blank", "duplicate") else known.upper() if fault else known)
    cost, audit = search(symbols)
    out, i = [], 0
    for letter in audit:
        role, text = ("", "") if letter == "I" else rows[i][1:]
        i += letter != "I"
        if letter in "IR":
            role = "assistant" if out and out[-1][0] == "u" else "user"
        if letter != "D":
            out.append(f"{role}:{text}")
    turns = {t for t, *_ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()), out


def test_report_and_rows_over_odd_conversations(spark):
    df = spark.createDataFrame([(*r, "another column", 1) for r in ROWS], SCHEMA)
    ids = spark.createDataFrame([(1,), (9,), (9,), (None,)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in repair_report(df, ids).collect()}
    want = {c: plain([r[1:] for r in ROWS if r[0] == c]) for c in {r[0] for r in ROWS} | {9}}
    assert got == {c: w[0] for c, w in want.items()}
    assert got[9] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    rows = sorted(repair_conversations(df).collect(), key=lambda r: (r.conv_id or 0, r.position))
    for c, (_, lines) in want.items():
        assert [f"{r.role}:{r.text}" for r in rows if r.conv_id == c] == lines


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_report(none).count() == repair_conversations(none).count() == 0
