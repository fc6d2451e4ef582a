"""Data-quality audits and answer-evaluation jobs over one folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import codes
from carelake.operators import evaluation, measures, quality
from carelake.plans.layers import Layers, publish
from carelake.sources.tables import read_source


def _raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_source(spark, data_dir, name) for name in codes.CLINICAL_SOURCES}


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(_raw(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    tables: dict[str, DataFrame | None] = {}
    for name in codes.CLINICAL_SOURCES:
        try:
            tables[name] = read_source(spark, data_dir, name)
        except Exception:
            tables[name] = None
    return quality.quality_summary(tables)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    enc, pat = layers.encounters, layers.patients
    return quality.orphan_keys([
        ("readmissions_encounter", layers.readmissions, "index_encounter_id", enc, "encounter_id"),
        ("financial_encounter", layers.financial, "encounter_id", enc, "encounter_id"),
        ("population_health_patient", layers.population_health, "patient_id", pat, "patient_id"),
        ("ed_utilization_patient", layers.ed_utilization, "patient_id", pat, "patient_id"),
        ("readmissions_patient", layers.readmissions, "patient_id", pat, "patient_id"),
    ])


def description_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.description_coverage(read_source(spark, data_dir, "catalog_entries"))


def duplicate_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_column_names(read_source(spark, data_dir, "catalog_entries"))


def column_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_footprint(_raw(spark, data_dir))


def validity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validity_checks(_raw(spark, data_dir))


def _answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "agent_answers")


def normalize_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.normalize_verdicts(_answers(spark, data_dir))


def judge_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.judge_calibration(evaluation.normalize_verdicts(_answers(spark, data_dir)))


def evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-run, per-question results table and return the per-run summary."""
    answers = _answers(spark, data_dir)
    publish(evaluation.evaluation_results(answers), "data_agent_eval_results")
    return evaluation.evaluation_summary(evaluation.normalize_verdicts(answers))


def adjusted_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    verdicts = evaluation.normalize_verdicts(_answers(spark, data_dir))
    return evaluation.adjusted_accuracy(evaluation.evaluation_summary(verdicts), evaluation.judge_calibration(verdicts))


def judge_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every answer with the rule-based judge; compare with the human label."""
    answers = _answers(spark, data_dir)
    judged = evaluation.rule_judge(answers)
    labelled = evaluation.normalize_verdicts(
        judged.join(answers.select("answer_id", "expected_verdict"), "answer_id"))
    return judged.join(labelled.select("answer_id", "verdict", "expected_verdict", "agrees"), "answer_id")


def _pct_text(c) -> F.Column:
    return F.concat(F.format_number(c * 100, 1), F.lit("%"))


def format_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected answers of the ground-truth questions, computed from the tables."""
    layers = Layers(spark, data_dir)
    model = measures.reporting_model(layers.patients, layers.encounter_summary, layers.readmissions,
                                     layers.financial, layers.population_health)
    ed_by_year = measures.evaluate_measures(model, ["ed_visits"], by=[("gold_encounter_summary", "encounter_year")])
    ed = ed_by_year.where(F.col("encounter_year").isNotNull()).select(
        F.concat(F.lit("How many ED visits were there in "), F.col("encounter_year").cast("string"), F.lit("?")).alias("question"),
        F.col("ed_visits").cast("string").alias("expected_answer"))
    rate = measures.evaluate_measures(model, ["readmission_rate"]).select(_pct_text(F.col("readmission_rate")).alias("rate"))
    diabetes = measures.evaluate_measures(model, ["diabetes_prevalence"]).select(
        _pct_text(F.col("diabetes_prevalence")).alias("share"))
    top_fac = measures.top_facility_by_los(layers.encounter_summary).select("facility_name")
    top_pat = measures.top_patients_by_encounters(layers.encounter_summary, layers.patients)
    denial = measures.denial_rate_by_insurance(model).where(F.col("insurance_type").isNotNull())
    denial_row = denial.groupBy().pivot("insurance_type", ["Medicare", "Medicaid", "Commercial", "Self-Pay"]).agg(
        F.first(_pct_text(F.col("denial_rate"))))
    parts = [
        ed,
        evaluation.format_answer(rate, "What is the overall 30-day readmission rate?"),
        evaluation.format_answer(top_fac, "Which facility has the highest average length of stay?"),
        evaluation.format_answer(diabetes, "What share of patients have diabetes?"),
        evaluation.format_answer(top_pat.select("patient_id", "encounter_count"),
                                 "Who are the top 3 patients by encounter count?",
                                 order=[F.desc("encounter_count"), "patient_id"]).select(
            "question", F.regexp_replace("expected_answer", r", \d+(\n|$)", "$1").alias("expected_answer")),
        evaluation.format_answer(denial_row, "What is the claim denial rate by insurance type?"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
