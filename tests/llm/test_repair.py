import hashlib
import re
from itertools import product

import numpy as np
import pytest

from carelake.llm.repair import cheapest, digest_repairs, repair_chats, span

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, step string"


def by_trial(marks):
    """Every way to edit a short conversation, with up to three insertions at each place."""
    fills = ["", *("".join(p) for n in (1, 2, 3) for p in product("ua", repeat=n))]

    def ways(i):
        for fill in fills:
            if i == len(marks):
                yield 3 * len(fill), "I" * len(fill), fill
                continue
            mark = marks[i]
            extra = 3 if mark in "SUA_" else 0
            edits = [(4, "D", "")]
            if mark not in "bd":
                edits += [(extra, "K", mark.lower())] + [(3 + extra, "R", r) for r in "ua"]
            for cost, letter, role in edits:
                for later, audit, roles in ways(i + 1):
                    yield 3 * len(fill) + cost + later, "I" * len(fill) + letter + audit, fill + role + roles
    return min((cost, audit) for cost, audit, roles in ways(0) if SOUND.fullmatch(roles))


@pytest.mark.parametrize("length", [0, 1, 2])
def test_cheapest_edits_of_short_conversations(length):
    for marks in product("sua-SUA_bd", repeat=length):
        assert cheapest(span("".join(marks))) == by_trial(marks), marks


def in_order(marks):
    """The cheapest edits of any conversation, turn after turn."""
    steps = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}

    def insert(best):
        for _ in range(4):
            for (p, initial), q in steps.items():
                if initial != "s" and p in best:
                    found = best[p][0] + 3, best[p][1] + "I"
                    best[q] = min(best.get(q, found), found)
        return best

    best = insert({0: (0, "")})
    for mark in marks:
        after = {}

        def offer(q, cost, audit, after=after):
            after[q] = min(after.get(q, (cost, audit)), (cost, audit))

        for p, (cost, audit) in best.items():
            offer(p, cost + 4, audit + "D")
            for (before, initial), q in steps.items():
                if before == p and mark not in "bd":
                    extra = 3 if mark in "SUA_" else 0
                    if initial == mark.lower():
                        offer(q, cost + extra, audit + "K")
                    if initial != "s":
                        offer(q, cost + 3 + extra, audit + "R")
        best = insert(after)
    return min(best[q] for q in (0, 3) if q in best)


def test_long_conversations():
    rng = np.random.default_rng(5)
    for length in (3, 5, 9, 40, 333):
        for _ in range(40):
            marks = "".join(rng.choice(list("sua-SUA_bd"), length, p=[.05, .3, .3, .05, .02, .08, .08, .02, .05, .05]))
            assert cheapest(span(marks)) == in_order(marks), marks


def report(rows):
    """What is wrong with one conversation and how it is repaired, from its rows in order."""
    seen, marks = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        cut = not words.endswith((".", "!", "?"))
        if not words or (role, text) in seen:
            marks.append("d" if words else "b")
        else:
            marks.append("SUA_"["sua".find(role[:1]) if role else -1] if cut else role[:1] if role[:1] in ("s", "u", "a") else "-")
        seen.add((role, text))
    cost, audit = in_order(marks)
    odd, left, out = (len(audit) - audit.count("D")) % 2, iter(rows), []
    for letter in audit:
        _, role, text = next(left) if letter != "I" else (None, None, "")
        if letter != "D":
            out.append(f"{role if letter == 'K' else ('user', 'assistant')[(len(out) + odd) % 2]}:{text}")
    turns = [t for t, _, _ in rows if t is not None]
    initials = [r[:1] for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, marks.count("b"), marks.count("d"), sum(m in "SUA_" for m in marks),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_reports(spark):
    # Invented and deliberately damaged turns.
    rng = np.random.default_rng(3)
    texts = ["Yes.", "No!", "What?", "cut off", " \t", "", "Line\nbreak.\n", "x" * 5000 + ".", None]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None, "Sys"]
    rows = [(conv, int(t) if t else None, roles[rng.integers(9)], texts[rng.integers(9)], "x")
            for conv in [*range(40), None] for t in rng.integers(0, 30, rng.integers(1, 12))]
    rows += [(77, t, ("user", "assistant")[t % 2], f"Turn {t % 40}." if t % 3 else "cut", "x") for t in range(200) if t % 17]
    frame = spark.createDataFrame(rows, SCHEMA)
    only = spark.createDataFrame([(999,)], "conv_id long")
    wanted = {999: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}
    for conv in {r[0] for r in rows}:
        own = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x, _ in rows if c == conv]
        digest = [hashlib.md5((hashlib.md5(r.encode()).hexdigest() + x).encode()).hexdigest() for _, r, x in own]
        order = sorted(range(len(own)), key=lambda i: (own[i][0] is not None, own[i][0] or 0, own[i][1], digest[i]))
        wanted[conv] = report([own[i] for i in order])
    for block in (7, 1000):
        found = digest_repairs(repair_chats(frame.repartition(3), block), frame.select("conv_id").union(only)).collect()
        assert len(found) == len(wanted) and {r[0]: tuple(r)[1:] for r in found} == wanted
    assert repair_chats(frame.limit(0)).count() == 0
