"""Ranking and classification metrics of a score against a 0/1 label, computed in Spark.

Curves and areas need running totals over the score order. They are computed over a
histogram of distinct scores with range-partitioned running sums, so no task ever holds
all rows and the result is exact (ties count one half in ROC AUC).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import codes
from carelake.functions.exprs import count_if, safe_div
from carelake.functions.ranking import running_totals


def score_histogram(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Positives and negatives per distinct score."""
    return scored.where(F.col(score).isNotNull()).groupBy(F.col(score).alias("threshold")).agg(
        count_if(F.col(label) == 1).alias("pos"), count_if(F.col(label) != 1).alias("neg"))


def _with_totals(hist: DataFrame) -> DataFrame:
    return hist.withColumns({"_P": hist.agg(F.sum("pos")).scalar(), "_N": hist.agg(F.sum("neg")).scalar()})


def threshold_counts(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Per distinct threshold t: TP and FP when predicting positive for score >= t."""
    from carelake.session import materialize
    hist = materialize(score_histogram(scored, score, label))
    run = running_totals(hist, "threshold", ["pos", "neg"], descending=True)
    return _with_totals(run.withColumnsRenamed({"run_pos": "tp", "run_neg": "fp"}))


def roc_curve(scored: DataFrame, score: str = "readmission_risk_score", label: str = "actual_readmission") -> DataFrame:
    t = threshold_counts(scored, score, label)
    return t.select(F.col("threshold").cast("double"), safe_div("fp", "_N").alias("fpr"), safe_div("tp", "_P").alias("tpr"))


def pr_curve(scored: DataFrame, score: str = "readmission_risk_score", label: str = "actual_readmission") -> DataFrame:
    t = threshold_counts(scored, score, label)
    return t.select(F.col("threshold").cast("double"), safe_div("tp", F.col("tp") + F.col("fp")).alias("precision"),
                    safe_div("tp", "_P").alias("recall"))


def _grade(auc: Column, steps: list[tuple[float, str]], last: str, strict: bool) -> Column:
    expr = None
    for bound, name in steps:
        cond = (auc > bound) if strict else (auc >= bound)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return F.when(auc.isNotNull(), expr.otherwise(last))


def ranking_metrics(scored: DataFrame, score: str = "readmission_risk_score",
                    label: str = "actual_readmission") -> DataFrame:
    """ROC AUC (Mann-Whitney, ties one half), average precision, grade and benchmark."""
    t = threshold_counts(scored, score, label)
    # Negatives scoring strictly below t = all negatives - negatives scoring >= t.
    below = F.col("_N") - F.col("fp")
    g = t.agg(
        F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("_u"),
        F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_ap"),
        F.first("_P").alias("_P"), F.first("_N").alias("_N"))
    both = (F.col("_P") > 0) & (F.col("_N") > 0)
    auc = F.when(both, F.col("_u") / (F.col("_P") * F.col("_N")))
    ap = F.when(both, F.col("_ap") / F.col("_P"))
    out = g.select(auc.alias("roc_auc"), ap.alias("average_precision"))
    return out.select("roc_auc", "average_precision",
                      _grade(F.col("roc_auc"), codes.AUC_GRADES, codes.AUC_GRADE_LAST, strict=False).alias("grade"),
                      _grade(F.col("roc_auc"), codes.AUC_BENCHMARKS, codes.AUC_BENCHMARK_LAST, strict=True).alias("benchmark"))


def ranking_metrics_by(scored: DataFrame, group: str, score: str = "readmission_risk_score", label: str = "actual_readmission") -> DataFrame:
    """ROC AUC and average precision, as in :func:`ranking_metrics`, for each value of ``group``."""
    from carelake.session import materialize
    hist = materialize(scored.groupBy(group, F.col(score).alias("threshold")).agg(
        count_if(F.col(label) == 1).alias("pos"), count_if(F.col(label) != 1).alias("neg")))
    run = running_totals(hist, "threshold", ["pos", "neg"], descending=True, partition_cols=[group])
    pos, neg = F.sum("pos"), F.sum("neg")
    wins = pos * neg - F.sum(F.col("pos") * F.col("run_neg")) + 0.5 * F.sum(F.col("pos") * F.col("neg"))
    precise = F.sum(F.col("pos") * F.col("run_pos") / (F.col("run_pos") + F.col("run_neg")))
    both = (pos > 0) & (neg > 0)
    return run.groupBy(group).agg(F.when(both, wins / (pos * neg)).alias("roc_auc"), F.when(both, precise / pos).alias("average_precision"))


def score_deciles(scored: DataFrame, group: str, key: str, score: str = "readmission_risk_score", label: str = "actual_readmission") -> DataFrame:
    """Tenths of each group in order of score (ties by key) with the range of scores and the observed rate.

    Sizes differ by at most one, larger ones first. Positions come from running counts over ranges of the score, so no task
    sorts a whole group.
    """
    rows = scored.select(group, key, score, label, F.struct(score, key).alias("order"), F.lit(1).alias("one"))
    placed = running_totals(rows, "order", ["one"], partition_cols=[group], bucket_key=score).join(
        F.broadcast(rows.groupBy(group).agg(F.count("*").alias("n"))), group)  # one row for each group
    size, larger, at = F.floor(F.col("n") / 10), F.col("n") % 10, F.col("run_one") - 1
    decile = F.when(at < larger * (size + 1), F.floor(at / (size + 1))).otherwise(larger + F.floor((at - larger * (size + 1)) / F.greatest(size, F.lit(1)))) + 1
    readmissions = count_if(F.col(label) == 1)
    return placed.groupBy(group, decile.cast("int").alias("decile")).agg(
        F.count("*").alias("stays"), F.min(score).alias("min_score"), F.max(score).alias("max_score"), F.avg(score).alias("mean_score"),
        readmissions.alias("readmissions"), (readmissions / F.count("*")).alias("observed_rate"))


def group_performance(scored: DataFrame, attributes: list[str], split: str = "split") -> DataFrame:
    """How a model serves the groups of each attribute: stays, readmissions, mean score, sensitivity and false alarms.

    Stays are summed once per combination of all attributes, and those few sums again for each attribute.
    """
    readmitted, predicted = F.col("actual_readmission") == 1, F.col("predicted_readmission") == 1
    sums = scored.groupBy(split, *attributes).agg(
        F.count("*").alias("stays"), count_if(readmitted).alias("readmissions"), F.sum("readmission_risk_score").alias("score"),
        count_if(readmitted & predicted).alias("found"), count_if(~readmitted & predicted).alias("alarms"))
    each = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("group_value")) for a in attributes]))
    total = sums.withColumn("group", each).groupBy("group.attribute", "group.group_value", split).agg(
        *[F.sum(c).alias(c) for c in ("stays", "readmissions", "score", "found", "alarms")])
    return total.select("attribute", "group_value", split, "stays", "readmissions", (F.col("score") / F.col("stays")).alias("mean_score"),
                        safe_div("found", "readmissions").alias("sensitivity"), safe_div("alarms", F.col("stays") - F.col("readmissions")).alias("false_alarm_rate"))


def feature_drift(stays: DataFrame, features: list[str], day: str) -> DataFrame:
    """How far each feature has moved in every quarter from all earlier ones: both means, and the largest distance of the distributions.

    The distance is the Kolmogorov-Smirnov statistic. Stays are counted by value of each feature, with a column for
    every quarter on record, and the shares up to a value come from running totals over ranges of values.
    """
    from carelake.session import materialize
    known = stays.where(F.col(day).isNotNull()).withColumn("quarter", F.concat(F.year(day), F.lit("Q"), F.quarter(day)))
    sizes = sorted((r["quarter"], r["count"]) for r in known.groupBy("quarter").count().collect())  # one row for each quarter
    empty = "feature string, quarter string, stays long, quarter_mean double, earlier_mean double, shift double"
    if len(sizes) < 2:
        return stays.sparkSession.createDataFrame([], empty)
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features]))
    columns = [f"n{i}" for i in range(len(sizes))]
    counts = materialize(known.select("quarter", values.alias("v")).groupBy("v.feature", "v.value").agg(
        *[count_if(F.col("quarter") == quarter).alias(c) for c, (quarter, _) in zip(columns, sizes, strict=True)]))
    run = running_totals(counts, "value", columns, partition_cols=["feature"])
    results = []
    for i, (quarter, size) in enumerate(sizes[1:], 1):
        before = sum(n for _, n in sizes[:i])
        distance = F.col(f"run_n{i}") / size - sum(F.col(f"run_{c}") for c in columns[:i]) / before
        results.append(F.struct(F.lit(quarter).alias("quarter"), F.lit(size).cast("long").alias("stays"), (F.sum(F.col("value") * F.col(f"n{i}")) / size).alias("quarter_mean"),
                                (F.sum(F.col("value") * sum(F.col(c) for c in columns[:i])) / before).alias("earlier_mean"), F.max(F.abs(distance)).alias("shift")))
    return run.groupBy("feature").agg(F.array(*results).alias("quarters")).select("feature", F.inline("quarters"))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(0.0)


def _ratio0(a: Column, b: Column) -> Column:
    return F.coalesce(safe_div(a, b), F.lit(0.0))


def classification_report(scored: DataFrame, score: str = "readmission_risk_score",
                          label: str = "actual_readmission", threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy and averages, with the
    confusion counts of class 1 on every row."""
    pred = F.col(score) > threshold
    actual = F.col(label) == 1
    c = scored.agg(count_if(pred & actual).alias("tp"), count_if(pred & ~actual).alias("fp"),
                   count_if(~pred & actual).alias("fn"), count_if(~pred & ~actual).alias("tn"))
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = _ratio0(tp, tp + fp), _ratio0(tp, tp + fn)
    p0, r0 = _ratio0(tn, tn + fn), _ratio0(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    acc = _ratio0(tp + tn, n)
    def w(a: Column, b: Column) -> Column:
        return _ratio0(a * s0 + b * s1, n)
    rows = F.array(
        F.struct(F.lit("0").alias("label"), p0.alias("precision"), r0.alias("recall"), f1_0.alias("f1_score"), s0.alias("support")),
        F.struct(F.lit("1").alias("label"), p1.alias("precision"), r1.alias("recall"), f1_1.alias("f1_score"), s1.alias("support")),
        F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), acc.alias("f1_score"), n.alias("support")),
        F.struct(F.lit("macro avg").alias("label"), ((p0 + p1) / 2).alias("precision"), ((r0 + r1) / 2).alias("recall"),
                 ((f1_0 + f1_1) / 2).alias("f1_score"), n.alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), w(p0, p1).alias("precision"), w(r0, r1).alias("recall"),
                 w(f1_0, f1_1).alias("f1_score"), n.alias("support")),
    )
    out = c.select("tp", "fp", "fn", "tn", F.explode(rows).alias("r"))
    return out.select(F.col("r.label").alias("label"), F.col("r.precision").cast("double").alias("precision"),
                      F.col("r.recall").cast("double").alias("recall"), F.col("r.f1_score").cast("double").alias("f1_score"),
                      F.col("r.support").cast("long").alias("support"), "tp", "fp", "fn", "tn")


def risk_tier_summary(scores: DataFrame) -> DataFrame:
    """Per tier: stays, mean score (3 decimals, exact on integer points) and readmissions."""
    from carelake.functions.exprs import ratio_half_up
    from carelake.operators.features import risk_tier
    tiered = scores.withColumn("risk_tier", risk_tier(F.col("readmission_risk_score")))
    g = tiered.where(F.col("risk_tier").isNotNull()).groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("stays"), F.sum("risk_points").alias("_pts"),
        F.sum("actual_readmission").cast("long").alias("actual_readmissions"))
    return g.select("risk_tier", "stays", ratio_half_up("_pts", F.col("stays") * 100, 3).alias("avg_score"),
                    "actual_readmissions")
