import itertools

from carelake.operators import metrics
from carelake.plans import readmission_model


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def _brute_ap(rows):
    P = sum(y for _, y in rows)
    ap, prev = 0.0, 0.0
    for t in sorted({s for s, _ in rows}, reverse=True):
        sel = [y for s, y in rows if s >= t]
        recall = sum(sel) / P
        ap += (recall - prev) * (sum(sel) / len(sel))
        prev = recall
    return ap


def test_auc_ap_and_curves_with_ties(spark):
    rows = [(0.0, 0), (0.2, 0), (0.2, 1), (0.5, 1), (0.5, 0), (1.0, 1), (0.5, 1), (0.2, 0)]
    df = spark.createDataFrame(rows, "readmission_risk_score double, actual_readmission int")
    m = metrics.ranking_metrics(df).first()
    assert abs(m.roc_auc - _brute_auc(rows)) < 1e-12
    assert abs(m.average_precision - _brute_ap(rows)) < 1e-12
    roc = {r.threshold: (r.fpr, r.tpr) for r in metrics.roc_curve(df).collect()}
    assert roc[0.0] == (1.0, 1.0) and roc[1.0] == (0.0, 0.25)


def test_single_class_gives_nulls(spark):
    df = spark.createDataFrame([(0.3, 0), (0.4, 0)], "readmission_risk_score double, actual_readmission int")
    m = metrics.ranking_metrics(df).first()
    assert m.roc_auc is None and m.grade is None
    pr = metrics.pr_curve(df).collect()
    assert all(r.recall is None for r in pr)


def test_classification_report_rows(spark):
    rows = [(0.6, 1), (0.7, 0), (0.2, 1), (0.1, 0), (0.5, 1)]
    df = spark.createDataFrame(rows, "readmission_risk_score double, actual_readmission int")
    rep = {r.label: r for r in metrics.classification_report(df).collect()}
    assert (rep["1"].tp, rep["1"].fp, rep["1"].fn, rep["1"].tn) == (1, 1, 2, 1)
    assert rep["1"].precision == 0.5 and abs(rep["1"].recall - 1 / 3) < 1e-12 and rep["1"].support == 3
    assert rep["accuracy"].f1_score == 0.4 and rep["accuracy"].precision is None and rep["accuracy"].support == 5


def test_rule_scores_and_tiers(spark, sf001):
    scores = readmission_model.rule_based_risk(spark, sf001)
    bad = scores.where("risk_points > 70 or risk_points < 8 or readmission_risk_score != risk_points / 100.0").count()
    assert bad == 0
    tiers = metrics.risk_tier_summary(scores)
    assert tiers.agg({"stays": "sum"}).first()[0] == scores.count()
