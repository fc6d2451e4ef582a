"""Chat formatting with any template, and where each turn lies in the formatted text.

The template is a black box: a function from a list of ``{"role", "text"}`` turns to one string.
It is rendered for one more turn at a time; what the output gained is that turn's span.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import ship_package

Turn = dict[str, str]
Template = Callable[[list[Turn]], str]

CONTROL = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<\\(\\*)\|")
MARKED_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash into every ``<|`` (and one more where backslashes stand already)."""
    return CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def marked_turns(turns: list[Turn]) -> str:
    """A template with ``<|im_start|>role``, the text and ``<|im_end|>`` for each turn.

    No text or role can hold a marker, as both are escaped; line breaks in roles are escaped too.
    """
    return "".join(
        f"<|im_start|>{escape(turn['role'].replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n'))}\n{escape(turn['text'])}<|im_end|>\n"
        for turn in turns)


marked_turns.context = 1  # each turn is written by itself


def read_marked_turn(piece: str) -> Turn:
    """The turn that :func:`marked_turns` wrote as ``piece``."""
    role, text = MARKED_TURN.fullmatch(piece).groups()
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return {"role": role, "text": unescape(text)}


def render_turn(template: Template, history: list[Turn], turn: Turn, learn: bool) -> tuple[int, int, str, int | None, int | None]:
    """Render one more turn and compare with the output before it.

    Returns the length of the output before, how much of it still stands, what follows that, and, if
    ``learn``, where the turn's own text begins and ends in it. Two renderings with different
    one-letter texts part where the text begins; what they are longer than the text's end follows it.
    """
    before, after = template(history) if history else "", template([*history, turn])
    stands = len(before) if after.startswith(before) else len(os.path.commonprefix([before, after]))
    if not learn:
        return len(before), stands, after[stands:], None, None
    probes = [template([*history, {**turn, "text": letter}]) for letter in "ab"]
    begin = len(os.path.commonprefix(probes))
    return len(before), stands, after[stands:], begin - stands, len(after) - (len(probes[0]) - begin - 1) - stands


def format_chats(turns: DataFrame, template: Template = marked_turns, learned_roles: tuple[str, ...] = ("assistant",), context: int | None = None) -> DataFrame:
    """Format conversations (conv_id, turn, role, text), one output row for each turn.

    - ``position``: the turn's place in its conversation, from 0, by turn number; equal numbers
      are ordered by role and text, and null ones come first.
    - ``start``, ``piece``: keep so many code points of the conversation's text so far and append ``piece``.
      For most templates ``start`` is the length so far.
    - ``rewrites_history``: the template changed what it had written for earlier turns, so spans given for
      them after ``start`` no longer hold.
    - ``loss_start``, ``loss_end``: the turn's own text within ``piece``, for learned roles, else null.

    A turn is rendered after all turns before it, so time grows with the square of a conversation's length. For a template
    that depends on no more than the last few turns, ``context`` (or the template's attribute of that name) says how
    many, at least 1; time and memory for each turn are then bounded. The turns of one
    conversation follow each other in one task, one at a time. Null roles and texts count as empty, rows with
    a null conv_id as one conversation. Repeated rows are turns of their own. Other columns are not read.
    """
    ship_package(turns.sparkSession)
    context = getattr(template, "context", None) if context is None else context
    if context is not None and context < 1:
        raise ValueError("context must be at least 1")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, history, position, length = object(), [], 0, 0
        for batch in batches:
            out = []
            for conv, role, text in zip(batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None), batch["role"], batch["text"], strict=True):
                if conv != current:
                    current, history, position, length = conv, [], 0, 0
                turn = {"role": role, "text": text}
                before, stands, piece, begin, end = render_turn(template, history, turn, role in learned_roles)
                start = length - before + stands
                out.append((conv, position, role, start, piece, stands < before, begin, end))
                history, position, length = [*history, turn][-(context or 0):], position + 1, start + len(piece)
            frame = pd.DataFrame(out, columns=["conv_id", "position", "role", "start", "piece", "rewrites_history", "loss_start", "loss_end"])
            yield frame.astype({"conv_id": "Int64", "loss_start": "Int64", "loss_end": "Int64"})

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInPandas(
        run, "conv_id long, position long, role string, start long, piece string, rewrites_history boolean, loss_start long, loss_end long")


def digest_chats(formatted: DataFrame) -> DataFrame:
    """Read conversations back from rows of :func:`format_chats` with :func:`marked_turns`.

    One row for each conversation: its turns, and digests of all turns and of the text under the loss mask.
    Rows must come as ``format_chats`` leaves them, a conversation's one after the other in one partition;
    each is read and dropped, so a conversation of any length needs little memory.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            done = []
            for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                if row.position == 0:
                    if current:
                        done.append(close(current))
                    current = [row.conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turn = read_marked_turn(row.piece)
                current[1] += 1
                current[2].update(f"{turn['role']}\n{turn['text']}\n".encode())
                if row.loss_start is not None:
                    learned = unescape(row.piece[int(row.loss_start):int(row.loss_end)])
                    current[3] += len(learned)
                    current[4].update(learned.encode())
                current[5] += len(row.piece)
            yield frame(done)
        if current:
            yield frame([close(current)])

    def close(c: list) -> tuple:
        return c[0], c[1], c[2].hexdigest(), c[3], c[4].hexdigest(), c[5]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]).astype({"conv_id": "Int64"})

    return formatted.mapInPandas(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
