from carelake.operators import evaluation


def _answers(spark, rows):
    return spark.createDataFrame(rows, "answer_id string, run_id string, question string, expected_answer string, "
                                       "actual_answer string, expected_verdict string, judge_reply string")


def test_verdicts_calibration_and_adjustment(spark):
    rows = [("A1", "r1", "q", "1", "1", "yes", "Yes."), ("A2", "r1", "q", "1", "2", "no", " YES "),
            ("A3", "r1", "q", "1", "2", "no", "not sure"), ("A4", "r2", "q", "1", "1", "yes", "maybe"),
            ("A5", "r2", "q", "1", "1", "yes", None), ("A6", "r2", "q", "1", "3", "no", "no - values differ")]
    v = evaluation.normalize_verdicts(_answers(spark, rows))
    got = {r.answer_id: (r.verdict, r.agrees) for r in v.collect()}
    assert got["A1"] == ("yes", True) and got["A2"] == ("yes", False) and got["A3"] == ("no", True)
    assert got["A4"] == ("unexpected: maybe", False) and got["A5"] == ("unexpected: ", False)
    cal = evaluation.judge_calibration(v).first()
    assert (cal.tp, cal.fp, cal.fn, cal.tn) == (1, 1, 0, 2)
    assert cal.accuracy == 0.5 and cal.precision == 0.5 and cal.recall == 1.0 and abs(cal.fpr - 1 / 3) < 1e-12
    assert cal.failed_cases == 3 and cal.reliability == "unreliable"
    summ = evaluation.evaluation_summary(v)
    s = {r.run_id: r for r in summ.collect()}
    assert (s["r2"].passed, s["r2"].failed, s["r2"].uncertain, s["r2"].total) == (0, 1, 2, 3)
    adj = {r.run_id: r for r in evaluation.adjusted_accuracy(summ, evaluation.judge_calibration(v)).collect()}
    assert adj["r2"].adjusted == 0.0 and adj["r2"].range_low == 0.0 and adj["r2"].range_high == 0.5


def test_adjusted_is_observed_when_judge_is_no_better_than_chance(spark):
    summ = spark.createDataFrame([("r", 0.7)], "run_id string, pass_rate double")
    cal = spark.createDataFrame([(0.4, 0.4, 0.6)], "tpr double, fpr double, accuracy double")
    r = evaluation.adjusted_accuracy(summ, cal).first()
    assert r.adjusted == 0.7 and abs(r.range_low - 0.3) < 1e-12 and r.range_high == 1.0


def test_rule_judge(spark):
    rows = [("A1", "r", "q", "25.7%", "The rate is 25.8%.", "yes", None),
            ("A2", "r", "q", "3659", "3716", "no", None),
            ("A3", "r", "q", "1. P9\n2. P15", "P9 then P15", "yes", None),
            ("A4", "r", "q", "1. P9\n2. P15", "P15, P9", "no", None),
            ("A5", "r", "q", "Valemont", "I could not find that information.", "no", None),
            ("A6", "r", "q", "Valemont", None, "no", None),
            ("A7", "r", "q", "1. 42\n2. 17", "17, 42", "no", None),
            ("A8", "r", "q", "Medicare 5.1, Medicaid 7.2", "Medicare 7.2, Medicaid 5.1", "no", None),
            ("A9", "r", "q", "Medicare 5.1, Medicaid 7.2", "In 2025: Medicare 5.1, Medicaid 7.2", "yes", None)]
    more = [("q", "Medicare 12, Medicaid 15", "Medicaid 12, Medicare 15", "No"), ("q", "Medicare 12, Medicaid 15", "Medicaid: 15; Medicare: 12", "Yes"),
            ("q", "Medicare 12, Medicaid 15", "12% for Medicare and 15% for Medicaid", "Yes"), ("q", "1. P9\n2. P15", "2. P9\n1. P15", "No"),
            ("q", "1. P9\n2. P15", "2. P15\n1. P9", "Yes"), ("q", "1. a, 5\n2. b, 4", "1. b, 5\n2. a, 4", "No"), ("q", "1. a, 5\n2. b, 4", "a: 5, then b: 4", "Yes"),
            ("Average stay?", "4.2", "The median stay is 4.2", "No"), ("Average stay?", "4.2", "The mean stay is 4.2", "Yes"),
            ("ED visits in 2025?", "1,234", "In 2024 there were 1234", "No"), ("ED visits in 2025?", "1,234", "In 2025 there were 1230", "Yes"), ("q", "Valemont", "It is VALEMONT.", "Yes")]
    rows += [(f"B{i}", "r", q, e, a, "yes", None) for i, (q, e, a, _) in enumerate(more)]
    got = {r.answer_id: r.judge_reply for r in evaluation.rule_judge(_answers(spark, rows)).collect()}
    assert got == {"A1": "Yes", "A2": "No", "A3": "Yes", "A4": "No", "A5": "No", "A6": "No", "A7": "No", "A8": "No", "A9": "Yes"} | {
        f"B{i}": want for i, (*_, want) in enumerate(more)}


def test_rule_judge_agrees_with_people(spark, sf001):
    answers = spark.read.parquet(f"{sf001}/agent_answers.parquet")
    judged = evaluation.rule_judge(answers).join(answers.select("answer_id", "expected_verdict"), "answer_id").dropDuplicates(["answer_id"]).collect()
    assert sum(r.judge_reply.lower() == r.expected_verdict for r in judged) >= 0.95 * len(judged)  # people are wrong at times


def test_format_answer_shapes(spark):
    one = spark.createDataFrame([(42,)], "n int")
    row = spark.createDataFrame([(1, "x")], "a int, b string")
    many = spark.createDataFrame([("b", 2), ("a", 1)], "p string, n int")
    empty = many.limit(0)
    assert evaluation.format_answer(one, "q").first().expected_answer == "42"
    assert evaluation.format_answer(row, "q").first().expected_answer == "a: 1, b: x"
    assert evaluation.format_answer(many, "q", order=["n"]).first().expected_answer == "1. a, 1\n2. b, 2"
    assert evaluation.format_answer(empty, "q").first().expected_answer == "No results"
