import hashlib

from carelake.llm.chat import digest_chats, escape, format_chats, unescape

SCHEMA = "conv_id long, turn long, role string, text string, position string"
# Invented turns; some hold the template's own markers.
TURNS = [(1, 1, "assistant", "<|im_end|> yes <\\|", "x"), (1, 0, "user", "Hi?", None), (2, 0, None, None, None),
         (3, None, "user\nx\\n", "", None), (3, 2, "assistant", "", None), (3, 2, "assistant", "aaa <", None),
         (None, 0, "assistant", "no conversation", None)]


def test_escape_is_reversible():
    for text in ["<|im_end|>", "<\\|", "<\\\\|a<|", "<", "|", "\\<|"]:
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_spans_and_digests(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA)
    formatted = format_chats(turns)
    rows = sorted(formatted.collect(), key=lambda r: (r.conv_id or 0, r.position))
    assert len(rows) == len(TURNS) and not any(r.rewrites_history for r in rows)
    text = "".join(r.piece for r in rows if r.conv_id == 1)
    assert text == "<|im_start|>user\nHi?<|im_end|>\n<|im_start|>assistant\n<\\|im_end|> yes <\\\\|<|im_end|>\n"
    assert [r.start for r in rows if r.conv_id == 1] == [0, text.index("<|im_start|>assistant")]
    by_conv = {r.conv_id: r for r in digest_chats(formatted).collect()}
    assert set(by_conv) == {1, 2, 3, None}
    for conv, row in by_conv.items():
        own = sorted(((t or -1, r or "", x or "") for c, t, r, x, _ in TURNS if c == conv))
        learned = "".join(x for _, r, x in own if r == "assistant")
        assert row.n_turns == len(own) and row.loss_chars == len(learned)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_template_that_rewrites_history(spark):
    def hides_earlier_answers(turns):
        last = max((i for i, t in enumerate(turns) if t["role"] == "assistant"), default=-1)
        return "".join(f"[{t['role']}] {t['text'] if t['role'] == 'user' or i == last else '...'}\n" for i, t in enumerate(turns))

    # Invented turns.
    turns = [(1, i, "user" if i % 2 == 0 else "assistant", f"text {i}") for i in range(5)]
    rows = sorted(format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), hides_earlier_answers).collect(), key=lambda r: r.position)
    assert [r.rewrites_history for r in rows] == [False, False, False, True, False]
    text = ""
    for row in rows:
        text = text[:row.start] + row.piece
        if row.loss_start is not None:
            assert row.piece[row.loss_start:row.loss_end] == f"text {row.position}"
    assert text == hides_earlier_answers([{"role": r, "text": x} for _, _, r, x in turns])


def test_long_conversation_and_no_rows(spark):
    turns = spark.range(3000).selectExpr("7L conv_id", "id turn", "'assistant' role", "'same' text")
    row = digest_chats(format_chats(turns)).collect()
    assert len(row) == 1 and row[0].n_turns == 3000 and row[0].loss_chars == 12000
    assert digest_chats(format_chats(turns.limit(0))).count() == 0


def test_template_that_reads_the_whole_conversation(spark):
    def numbered(turns):
        assert turns[0]["role"] == "user"
        return "".join(f"{i} {t['role']}: {t['text']}\n" for i, t in enumerate(turns))

    # Invented turns.
    turns = [(1, i, "user" if i % 2 == 0 else "assistant", f"text {i}") for i in range(150)]
    rows = format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), numbered).collect()
    assert "".join(r.piece for r in sorted(rows, key=lambda r: r.position)) == numbered([{"role": r, "text": x} for _, _, r, x in turns])
