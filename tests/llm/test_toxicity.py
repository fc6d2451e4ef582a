import random

from carelake.llm.toxicity import AIMING, CLAUSES, END, INSULT, NEGATING, REPORTING, Grammar, Symbols, learn_grammar, matches, score_toxicity


def test_clauses_decide_what_a_word_counts_for():
    # made-up sentences
    of = lambda text: matches(text, Symbols({"blorg": 0.5}))
    assert Symbols({"blorg": 0.5})["blorgish"] == (INSULT, 0.5)
    assert of("What a moron") == [1, 0, 0, 0, 0]
    assert of("You are a moron") == [0, 1, 0, 0, 0]
    assert of("You are not a moron") == [0, 0, 1, 0, 0]
    assert of("She said he is a moron") == [0, 0, 0, 1, 0]
    assert of("They came. Moron, blorgen") == [1.5, 0, 0, 0, 0]
    assert of("I will hurt you") == of("You I will hurt") == of("We will kill them. Fine") == [0, 0, 0, 0, 1]
    assert of("It may hurt. You know") == [0] * 5 and of("I will not hurt you") == [0, 0, 1, 0, 0]
    assert matches("Kill. I kill you", Symbols({"kill": 0.5})) == [0.5, 0, 0, 0, 1]


def test_composed_transducer_equals_running_one_after_another():
    def run(transducer, symbols):
        state, written = 0, []
        for symbol in symbols:
            state, out = transducer[state][symbol]
            written.append(out)
        return written

    rng = random.Random(6)
    for _ in range(300):
        symbols = [rng.randrange(END + 1) for _ in range(40)]
        assert run(CLAUSES, symbols) == run(AIMING, run(REPORTING, run(NEGATING, symbols)))


def test_learns_unknown_words_and_scores_odd_rows(spark):
    # invented words; those that begin with zork are insults here
    rng = random.Random(5)
    text = lambda i: " ".join("w" + "".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(30)) + (f" zork{'abcdefg'[i % 7]}n" if i % 3 == 0 else "")
    rows = [(i, text(i), "x") for i in range(240)]
    docs = spark.createDataFrame([*rows, rows[0], (None, None, None), (900, "", "y"), (901, "zorkan " * 50_000, "y")], "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([*((i, int(i % 3 == 0)) for i in range(180)), (None, 1), (5, None)], "doc_id long, toxic int")
    scored = score_toxicity(docs, learn_grammar(docs, labels)).collect()
    assert len(scored) == 244 and all(0 <= r.toxicity <= 1 for r in scored)
    assert all((r.toxicity >= 0.3) == (r.doc_id % 3 == 0) for r in scored if r.doc_id is not None and 180 <= r.doc_id < 240)
    assert {r.doc_id: r.toxicity < 0.3 for r in scored if not r.text} == {None: True, 900: True}
    assert learn_grammar(docs, labels.limit(0)) == Grammar({})
    assert score_toxicity(docs.limit(0), Grammar({})).count() == 0
