"""Scoring a question-answering assistant: expected answers, judging, and judge calibration.

Verdicts are free text from a judge (a model or the rule-based judge here); they are
normalized, calibrated against human labels, and used to correct each run's pass rate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import codes
from carelake.functions.exprs import count_if, safe_div

WS = r"^\s+|\s+$"


def _norm(c: Column) -> Column:
    return F.lower(F.regexp_replace(F.coalesce(c, F.lit("")), WS, ""))


def format_answer(result: DataFrame, question: str, order: list[str] | None = None) -> DataFrame:
    """Render one query result as expected-answer text, as a one-row DataFrame.

    No rows: 'No results'; one value: the bare value; one row: 'col: v, ...'; several rows:
    a numbered list '1. v, ...' in ``order``.
    """
    cols = result.columns
    cells = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("NULL")) for c in cols]
    w = Window.orderBy(*(order or cols))
    rows = result.select(F.row_number().over(w).alias("_i"),
                         F.concat_ws(", ", *cells).alias("_plain"),
                         F.concat_ws(", ", *[F.concat(F.lit(f"{c}: "), v) for c, v in zip(cols, cells)]).alias("_named"))
    g = rows.agg(F.count(F.lit(1)).alias("_n"), F.first("_plain").alias("_p"), F.first("_named").alias("_nm"),
                 F.sort_array(F.collect_list(F.struct("_i", "_plain"))).alias("_all"))
    listed = F.array_join(F.transform("_all", lambda s: F.concat(s["_i"].cast("string"), F.lit(". "), s["_plain"])), "\n")
    text = (F.when(F.col("_n") == 0, "No results").when((F.col("_n") == 1) & F.lit(len(cols) == 1), F.col("_p"))
            .when(F.col("_n") == 1, F.col("_nm")).otherwise(listed))
    return g.select(F.lit(question).alias("question"), text.alias("expected_answer"))


def normalize_verdicts(answers: DataFrame) -> DataFrame:
    """Map judge replies to 'yes', 'no' or 'unexpected: <text>' and compare with the label."""
    t = _norm(F.col("judge_reply"))
    verdict = F.when(t.startswith("yes"), "yes").when(t.startswith("no"), "no").otherwise(F.concat(F.lit("unexpected: "), t))
    agrees = (verdict == _norm(F.col("expected_verdict"))) & verdict.isin("yes", "no")
    return answers.select("answer_id", "run_id", "expected_verdict", verdict.alias("verdict"),
                          F.coalesce(agrees, F.lit(False)).alias("agrees"))


def judge_calibration(verdicts: DataFrame) -> DataFrame:
    """Confusion counts and rates of the judge against human labels ('yes' is positive)."""
    exp = _norm(F.col("expected_verdict"))
    v = F.col("verdict")
    g = verdicts.agg(
        count_if((exp == "yes") & (v == "yes")).alias("tp"), count_if((exp == "no") & (v == "yes")).alias("fp"),
        count_if((exp == "yes") & (v == "no")).alias("fn"), count_if((exp == "no") & (v == "no")).alias("tn"),
        F.count(F.lit(1)).alias("_all"), count_if(~F.col("agrees")).alias("failed_cases"))
    z = F.lit(0.0)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    precision = F.coalesce(safe_div(tp, tp + fp), z)
    recall = F.coalesce(safe_div(tp, tp + fn), z)
    accuracy = F.coalesce(safe_div(tp + tn, F.col("_all")), z)
    f1 = F.coalesce(safe_div(2 * precision * recall, precision + recall), z)
    fpr = F.coalesce(safe_div(fp, fp + tn), z)
    reliability = (F.when(accuracy >= codes.JUDGE_RELIABLE, "reliable")
                   .when(accuracy >= codes.JUDGE_MODERATE, "moderate").otherwise("unreliable"))
    return g.select("tp", "fp", "fn", "tn", precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
                    accuracy.alias("accuracy"), recall.alias("tpr"), fpr.alias("fpr"), reliability.alias("reliability"),
                    "failed_cases")


def evaluation_results(answers: DataFrame) -> DataFrame:
    """Per run and question: the answer and its normalized verdict."""
    v = normalize_verdicts(answers).select("answer_id", "verdict", "agrees")
    return answers.select("answer_id", "run_id", "question", "expected_answer", "actual_answer").join(v, "answer_id")


def evaluation_summary(verdicts: DataFrame) -> DataFrame:
    v = F.col("verdict")
    g = verdicts.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total"), count_if(v == "yes").alias("passed"), count_if(v == "no").alias("failed"),
        count_if(v.startswith("unexpected")).alias("uncertain"))
    return g.withColumn("pass_rate", safe_div("passed", "total"))


def _clamp01(c: Column) -> Column:
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), c))


def adjusted_accuracy(summary: DataFrame, calibration: DataFrame) -> DataFrame:
    """Pass rate corrected for the judge's error rates, with a +/- (1 - accuracy) range."""
    j = summary.withColumns({c: calibration.select(c).scalar() for c in ("tpr", "fpr", "accuracy")})
    obs = F.col("pass_rate")
    adj = F.when(F.col("tpr") > F.col("fpr"), _clamp01((obs - F.col("fpr")) / (F.col("tpr") - F.col("fpr")))).otherwise(obs)
    j = j.select("run_id", obs.alias("observed"), adj.alias("adjusted"), "accuracy")
    margin = 1 - F.col("accuracy")
    return j.select("run_id", "observed", "adjusted", _clamp01(F.col("adjusted") - margin).alias("range_low"),
                    _clamp01(F.col("adjusted") + margin).alias("range_high"))


REFUSALS = r"(could not find|can't find|cannot find|unable to|don't have|do not have|not available|no information|i'm sorry|sorry)"
NUMBER = r"(?<![A-Za-z0-9.])-?\d+(?:,\d{3})*(?:\.\d+)?"
LIST_MARK = r"(?m)^\s*\d+\.\s+"
NAME_FIRST = rf"([^\n;,:]*?)[,:\s]*({NUMBER})"
NAME_LAST = rf"({NUMBER})%?([^\n;,:0-9]*)"
PERIOD = r"\b(20\d\d|q[1-4]|january|february|march|april|june|july|august|september|october|november|december)\b"
STATISTICS = {"mean": r"\b(average|mean)\b", "median": r"\bmedian\b", "total": r"\b(total|sum)\b", "maximum": r"\b(maximum|highest|most)\b",
              "minimum": r"\b(minimum|lowest|fewest)\b"}


def _plain(text: Column) -> Column:
    return F.trim(F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")))


def _pairs(text: Column, pattern: str, name: int) -> Column:
    """The numbers of a text, each with the name before or after it."""
    names, values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) for group in (name, 3 - name))
    return F.zip_with(names, values, lambda n, v: F.struct(_plain(n).alias("name"), F.regexp_replace(v, ",", "").cast("double").alias("value")))


def _by_rank(text: Column) -> Column:
    """The lines of a text, numbered ones in the order of their numbers, without these."""
    rank = lambda line: F.regexp_extract(line, r"(?:^|\s)(\d+)\.\s", 1).try_cast("int")
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(F.coalesce(rank(line), i).alias("rank"), i.alias("i"), line.alias("line")))
    return F.regexp_replace(F.array_join(F.transform(F.array_sort(lines), lambda x: x["line"]), "\n"), LIST_MARK, "")


def rule_judge(answers: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Judge answers with fixed rules, in Spark expressions.

    - Empty answers and refusals fail.
    - Every expected number must appear within ``tolerance`` (relative), next to its own name if it has one.
    - Expected names must appear, ignoring case, formatting and extra context.
    - Ranked lists must keep their order; lines numbered otherwise are put in the order of their numbers first.
    - An answer fails that names another period, or another statistic, than the question and the expected answer do.
    """
    ranked = F.col("expected_answer").rlike(LIST_MARK)
    exp, act = F.regexp_replace("expected_answer", LIST_MARK, ""), _by_rank(F.coalesce("actual_answer", F.lit("")))

    def close(x: Column, y: Column) -> Column:
        return F.abs(x - y) <= F.lit(tolerance) * F.greatest(F.abs(x), F.lit(1e-9))

    def named(pattern: str, name: int) -> Column:
        there = _pairs(act, pattern, name)
        return F.forall(wanted, lambda w: F.exists(there, lambda t: close(w["value"], t["value"]) & (
            (w["name"] == "") | F.concat(F.lit(" "), t["name"], F.lit(" ")).contains(F.concat(F.lit(" "), w["name"], F.lit(" "))))))

    def in_order(places: Column) -> Column:
        return F.forall(F.zip_with(places, F.slice(places, 2, F.greatest(F.size(places), F.lit(1))), lambda p, after: after.isNull() | (after > p)), lambda ok: ok)

    wanted, given = _pairs(exp, NAME_FIRST, 1), _pairs(act, NAME_FIRST, 1)
    matched = F.aggregate(given, F.lit(0), lambda n, g: n + F.when(close(F.get(wanted, n)["value"], g["value"]), 1).otherwise(0))
    unnamed = F.forall(wanted, lambda w: w["name"] == "")
    numbers_ok = (named(NAME_FIRST, 1) | named(NAME_LAST, 2)) & (~(ranked | unnamed) | (matched == F.size(wanted)))
    items = F.filter(F.transform(F.split(exp, r"\n|;"), _plain), lambda item: item != "")
    places = F.transform(items, lambda item: F.instr(_plain(act), item))
    items_ok = F.forall(places, lambda p: p > 0) & in_order(places)

    asked = F.lower(F.concat_ws(" ", "question", "expected_answer"))
    periods = [F.regexp_extract_all(text, F.lit(PERIOD), F.lit(1)) for text in (asked, F.lower(act))]
    other_period = (F.size(periods[0]) > 0) & (F.size(F.array_except(periods[1], periods[0])) > 0)
    statistics = [F.filter(F.array(*(F.when(text.rlike(pattern), name) for name, pattern in STATISTICS.items())), lambda s: s.isNotNull()) for text in (asked, F.lower(act))]
    other_statistic = (F.size(statistics[0]) > 0) & (F.size(statistics[1]) > 0) & ~F.arrays_overlap(*statistics)

    refusal = F.lower(act).rlike(REFUSALS) | (F.regexp_replace(act, WS, "") == "")
    reason = (F.when(refusal, "no answer or a refusal").when(other_period, "another period").when(other_statistic, "another statistic")
              .when((F.size(wanted) > 0) & ~numbers_ok, "values differ").when((F.size(wanted) == 0) & ~items_ok, "entities missing or out of order").otherwise("matches"))
    return answers.withColumn("reason", reason).select(
        "answer_id", "run_id", "question", F.when(F.col("reason") == "matches", "Yes").otherwise("No").alias("judge_reply"), "reason")


def judge_with_model(answers: DataFrame, complete: Callable[[str, str, int, float], str]) -> DataFrame:
    """Ask a caller-supplied model for a verdict per answer, inside ``mapInPandas``."""
    from carelake.session import ship_package
    ship_package(answers.sparkSession)
    system = ("You judge whether an answer matches the expected answer. Rules: numbers within 1%; all expected "
              "entities present; rank order kept; formatting ignored; same statistic; extra context allowed; "
              "a refusal fails; same period. Reply Yes or No, then a reason.")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            replies = []
            for q, e, a in zip(pdf["question"], pdf["expected_answer"], pdf["actual_answer"]):
                try:
                    replies.append(complete(system, f"Question: {q}\nExpected: {e}\nActual: {a}", 50, 0.0))
                except Exception as exc:
                    replies.append(f"Error: {exc}")
            yield pd.DataFrame({"answer_id": pdf["answer_id"], "run_id": pdf["run_id"], "question": pdf["question"],
                                "judge_reply": replies})
    src = answers.select("answer_id", "run_id", "question", "expected_answer", "actual_answer")
    return src.mapInPandas(run, "answer_id string, run_id string, question string, judge_reply string")
