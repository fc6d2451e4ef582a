"""Repair of conversations whose turns are lost, repeated, blank or out of order.

A grammar in Chomsky normal form describes every sequence of edits that leaves a sound conversation. Its symbols ``(p, q)``
stand for turns that lead from state ``p`` of a conversation to ``q``, with the rules ``(p, r) -> (p, q) (q, r)``. For each span of
turns a cell holds the cheapest edits for every symbol, and longer spans are joined from two shorter ones. As any span of a symbol
can be cut anywhere, one cut is enough, and the time for a conversation grows with its length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from carelake.session import ship_package

# States: nothing so far, after a system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}  # keep, give another role, delete, insert
TRUNCATED_COST = 3
Cell = dict[tuple[int, int], tuple[int, str]]  # by symbol: the least cost, and of equal ones the first in order of its edits


def join(left: Cell, right: Cell) -> Cell:
    """The cell of a span from those of its two parts."""
    out: Cell = {}
    for (p, q), (cost, edits) in left.items():
        for r in range(4):
            if (q, r) in right:
                more, later = right[q, r]
                found = cost + more, edits + later
                if (p, r) not in out or found < out[p, r]:
                    out[p, r] = found
    return out


def insertions() -> Cell:
    """What can be inserted where no turn stands: nothing, or turns that lead from one state to another."""
    single = {(p, p): (0, "") for p in range(4)} | {(p, q): (COSTS["I"], "I") for (p, initial), q in STEPS.items() if initial != "s"}
    cell, longer = single, join(single, single)
    while longer != cell:
        cell, longer = longer, join(longer, single)
    return cell


INSERTIONS = insertions()


# One letter for each turn: blank, duplicate, or the role's initial (else -), in capitals (else _) if the text is cut off.
BLANK, DUPLICATE, CUT_OFF = "b", "d", "SUA_"


def mark_of(initial: str, blank: bool, duplicate: bool, truncated: bool) -> str:
    if blank or duplicate:
        return BLANK if blank else DUPLICATE
    return CUT_OFF["sua".find(initial) if initial else -1] if truncated else initial if initial in ("s", "u", "a") else "-"


@lru_cache(None)
def turn_cell(mark: str) -> Cell:
    """The cell of one turn: blank and duplicate ones must go, others can also stay or get another role."""
    cell = {(p, p): (COSTS["D"], "D") for p in range(4)}
    if mark not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if mark in CUT_OFF else 0
        for (p, initial), q in STEPS.items():
            ways = [(COSTS["K"] + extra, "K")] * (initial == mark.lower()) + [(COSTS["R"] + extra, "R")] * (initial != "s")
            if ways:
                cell[p, q] = min(ways)
    return join(join(INSERTIONS, cell), INSERTIONS)


@lru_cache(20_000)
def short_span(marks: str) -> Cell:
    return join(short_span(marks[:len(marks) // 2]), short_span(marks[len(marks) // 2:])) if len(marks) > 1 else turn_cell(marks)


def join_all(cells: list[Cell]) -> Cell:
    """The cell of neighbouring spans together: joined in pairs, the pairs in pairs, and so on."""
    while len(cells) > 1:
        cells = [join(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0] if cells else INSERTIONS


def span(marks: str, short: int = 8) -> Cell:
    return join_all([short_span(marks[i:i + short]) for i in range(0, len(marks), short)])


def cheapest(cell: Cell) -> tuple[int, str]:
    """The least cost of a whole conversation, and its edits."""
    return min(cell[EMPTY, end] for end in (EMPTY, ASSISTANT))


def in_streams(rows: DataFrame, by: list[str], order: list[str], work: Callable[[tuple, Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Run ``work`` on each group's key and its rows in order. Rows are read and written as a stream, so a group of any size needs little memory."""
    spark, width = rows.sparkSession, len(by)
    ship_package(spark)
    out = to_arrow_schema(spark.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        made = (row for key, group in groupby(read, lambda row: row[:width]) for row in work(key, group))
        while part := list(islice(made, 5000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), out, strict=True)], schema=out)

    names = by + [c for c in rows.columns if c not in by]
    return rows.repartition(*by).sortWithinPartitions(*by, *order).select(*names).mapInArrow(run, schema)


def repair_chats(turns: DataFrame, block: int = 1000) -> DataFrame:
    """Edit conversations (conv_id, turn, role, text) so that they read ``system? (user assistant)+``, or are empty, at the least cost.

    A turn can be kept, given the role user or assistant (cost 3) or deleted (4), and an empty turn of either role inserted
    anywhere (3). Blank turns and repetitions of an earlier turn's role and text must be deleted; a text that does not end in
    ``.``, ``!`` or ``?`` counts as cut off and costs 3 more if it stays. Of equally cheap edits, those first in the alphabet are taken.

    Returns one row for each edit, in order of ``step`` (from 0): conv_id, step, edit (K, R, D or I), fault (blank, duplicate,
    truncated or null), turn and old_role (null if inserted), role and text (null if deleted).

    Turns are ordered by number, null first, and equal ones by role and text. Null roles and texts count as one space; rows with
    a null conv_id are one conversation. Other columns are not read. A long conversation is parsed in blocks of ``block`` turn numbers, in
    separate tasks; only the edits, one letter for each turn, come together.
    """
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    at = F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63)))
    rows = turns.select("conv_id", F.floor(at / block).alias("block"), F.lit(1).alias("kind"), at.alias("at"), role.alias("role"),
                        F.md5(F.concat(F.md5(role), text)).alias("digest"), text.alias("text"))
    key, own, order = f"conv_id {turns.select('conv_id').dtypes[0][1]}", ["conv_id", "block"], ["kind", "at", "role", "digest"]

    # Turns that an earlier block of the same conversation holds too.
    held = rows.select(*own, "digest").distinct()
    first = held.groupBy("conv_id", "digest").agg(F.min("block").alias("first"), F.count("*").alias("n")).where("n > 1")
    seen = held.alias("h").join(first.alias("f"), F.expr("h.conv_id <=> f.conv_id AND h.digest = f.digest AND h.block > f.first")).select("h.*")
    short = rows.select(*own, *order, (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"), (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"))

    def parse(key: tuple, group: Iterator[tuple]) -> Iterator[tuple]:
        seen, marks = set(), []
        for _, _, kind, _, role, digest, blank, truncated in group:
            if kind:
                marks.append(mark_of(role[:1], blank, digest in seen, truncated))
            seen.add(digest)
        marks = "".join(marks)
        yield *key, marks, [(p, q, cost, edits) for (p, q), (cost, edits) in span(marks).items()]

    cells = in_streams(short.unionByName(seen.withColumn("kind", F.lit(0)), allowMissingColumns=True), own, order, parse,
                       f"{key}, block long, marks string, cell array<struct<p:int,q:int,cost:long,edits:string>>")

    def choose(key: tuple, group: Iterator[tuple]) -> Iterator[tuple]:
        parts = [(block, marks, {(c["p"], c["q"]): (c["cost"], c["edits"]) for c in cell}) for _, block, marks, cell in group]
        _, edits = cheapest(join_all([cell for _, _, cell in parts]))
        length, step, place = len(edits) - edits.count("D"), 0, 0
        for i, (block, marks, _) in enumerate(parts):
            end, left = step, len(marks)
            while left or end < len(edits) and i == len(parts) - 1:
                left -= edits[end] != "I"
                end += 1
            yield *key, block, marks, edits[step:end], step, place + length % 2
            place += end - step - edits.count("D", step, end)
            step = end

    # place: how many repaired turns come before, and one more if the first is a system turn. So users have even places.
    chosen = in_streams(cells, ["conv_id"], ["block"], choose, f"{key}, block long, marks string, edits string, step long, place long")

    def edit(key: tuple, group: Iterator[tuple]) -> Iterator[tuple]:
        *_, marks, edits, step, place = next(group)
        marks = iter(marks)
        for step, letter in enumerate(edits, step):
            new_role, new_text = ("user", "assistant")[place % 2], ""
            turn = old_role = fault = None
            if letter != "I":
                _, _, _, turn, old_role, _, old_text, *_ = next(group)
                turn = None if turn == -(1 << 63) else turn
                mark = next(marks)
                fault = {BLANK: "blank", DUPLICATE: "duplicate"}.get(mark, "truncated" if mark in CUT_OFF else None)
                new_role, new_text = (None, None) if letter == "D" else (old_role if letter == "K" else new_role, old_text)
            place += letter != "D"
            yield key[0], step, letter, fault, turn, old_role, new_role, new_text

    both = rows.unionByName(chosen.withColumn("kind", F.lit(0)), allowMissingColumns=True)
    return in_streams(both, own, order, edit, f"{key}, step long, edit string, fault string, turn long, old_role string, role string, text string")


def digest_repairs(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of ``conversations``: what was wrong with it, and a digest of its repaired turns.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` the neighbouring turns whose roles may not
    follow each other, ``audit`` holds the edits. A conversation without any turn has zeros and empty texts. A SHA-256 digest reads
    a conversation's text in order, so one task does so for each; it keeps no text.
    """

    def digest(key: tuple, group: Iterator[tuple]) -> Iterator[tuple]:
        faults, audit, sha = {"blank": 0, "duplicate": 0, "truncated": 0}, [], hashlib.sha256()
        first = last = before = None
        numbers = illegal = cost = written = 0
        for _, _, letter, fault, turn, old_role, role, text in group:
            audit.append(letter)
            cost += COSTS[letter] + (TRUNCATED_COST if fault == "truncated" and letter != "D" else 0)
            if fault:
                faults[fault] += 1
            if letter != "I":
                illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                before = old_role[:1]
                if turn is not None:
                    numbers += turn != last
                    first, last = turn if first is None else first, turn
            if letter != "D":
                sha.update(("\n" * (written > 0) + f"{role}:{text}").encode())
                written += 1
        yield *key, 0 if first is None else last - first + 1 - numbers, *faults.values(), illegal, cost, "".join(audit), sha.hexdigest()

    columns = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    schema = f"conv_id {edits.dtypes[0][1]}, " + ", ".join(f"{name} {'long' if value == 0 else 'string'}" for name, value in columns.items())
    found = in_streams(edits, ["conv_id"], ["step"], digest, schema)
    every = conversations.select("conv_id").distinct()
    return every.alias("e").join(found.alias("f"), F.expr("e.conv_id <=> f.conv_id"), "left").select(
        "e.conv_id", *(F.coalesce(F.col(f"f.{name}"), F.lit(value).cast("long") if value == 0 else F.lit(value)).alias(name) for name, value in columns.items()))


