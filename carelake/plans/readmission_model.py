"""Readmission feature, scorecard and model jobs over one folder of raw tables."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import analyses, features, metrics, ml
from carelake.plans.layers import Layers, publish
from carelake.session import checkpoint_root, materialize

log = logging.getLogger(__name__)


def _index(layers: Layers) -> DataFrame:
    return layers.readmissions


def demographic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return features.demographic_features(_index(layers), layers.patients)


def comorbidity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return features.comorbidity_features(_index(layers), layers.conditions)


def prior_utilization_features(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return features.prior_utilization_features(_index(layers), layers.encounters)


def vitals_features(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return features.vitals_features(_index(layers), layers.vitals)


def claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return features.claim_features(_index(layers), layers.claims)


def discharge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.discharge_features(_index(Layers(spark, data_dir)))


def medication_features(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return features.medication_features(_index(layers), layers.medications)


def training_table(layers: Layers) -> DataFrame:
    return features.readmission_training(_index(layers), layers.patients, layers.conditions, layers.encounters,
                                         layers.vitals, layers.claims, layers.medications)


def readmission_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table and its class balance; return the stored training table."""
    stored = publish(training_table(Layers(spark, data_dir)), "gold_readmission_training")
    balance = publish(features.class_balance(stored), "gold_readmission_class_balance")
    for row in balance.collect():
        log.info("class %s: %s rows (%.3f)", row["label"], row["rows"], row["share"])
    return stored


def rule_based_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return features.rule_based_risk(_index(layers), layers.patients, layers.conditions)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.stratified_split(training_table(Layers(spark, data_dir)))


def _model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the model of these very input files is kept: a changed, added or removed file leads to another path."""
    tables = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in ("encounters", "patients", "conditions", "vitals", "claims", "medications")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(tables)  # names, sizes and times only
    state = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{checkpoint_root(spark)}/carelake/models/readmission/{state[0]}-{state[1] & 0xFFFFFFFFFFFFFFFF:016x}"


def _search(spark: SparkSession, data_dir: str) -> tuple[ml.SearchResult, DataFrame, DataFrame]:
    layers = Layers(spark, data_dir)
    training = publish(training_table(layers), "gold_readmission_training")
    split = ml.stratified_split(training)
    train = training.join(split.where(F.col("split") == "train").select("index_encounter_id"), "index_encounter_id", "left_semi")
    result = ml.select_model(train)
    result.best.write().overwrite().save(_model_path(spark, data_dir))
    return result, training, split


def _saved_model(spark: SparkSession, data_dir: str) -> PipelineModel | None:
    try:
        return PipelineModel.load(_model_path(spark, data_dir))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # no model of these files yet


def _model_and_training(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    """The best model and the training table; if the model has to be searched first, the table that the search has stored."""
    model = _saved_model(spark, data_dir)
    if model is not None:
        return model, training_table(Layers(spark, data_dir))
    result, training, _ = _search(spark, data_dir)
    return result.best, training


def readmission_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the model families, save the best model and the trial history table."""
    result, _, _ = _search(spark, data_dir)
    return publish(result.trials, "readmission_model_trials")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.feature_importance(spark, _saved_model(spark, data_dir) or _search(spark, data_dir)[0].best)


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(ml.risk_scores(*_model_and_training(spark, data_dir)))


def readmission_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every index stay, write the scores table and log the test-split ROC AUC.

    The training table is written once and both the scoring and the split read it back.
    """
    model = _saved_model(spark, data_dir)
    if model is None:
        result, training, _ = _search(spark, data_dir)
        model = result.best
    else:
        training = publish(training_table(Layers(spark, data_dir)), "gold_readmission_training")
    stored = publish(ml.risk_scores(model, training), "gold_readmission_risk_scores")
    log.info("test ROC AUC %s", ml.test_auc(stored, ml.stratified_split(training)))
    return stored


def readmission_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observed readmission rate of each tenth of the predicted risk, for stays that the model learned from and others."""
    model, training = _model_and_training(spark, data_dir)
    training = materialize(training)
    scores = ml.risk_scores(model, training)
    return metrics.score_deciles(scores.join(ml.stratified_split(training).drop("label"), "index_encounter_id"), "split", "index_encounter_id")


def readmission_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each quarter's readmissions would have been predicted by a model trained before it."""
    layers = Layers(spark, data_dir)
    stays = features.known_at_discharge(layers.readmissions, layers.patients, layers.conditions, layers.encounters, layers.vitals, layers.claims, layers.medications)
    return ml.backtest(stays, layers.encounters.agg(F.max("encounter_date")).first()[0])


def readmission_fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the model finds readmissions equally well, and alarms as rarely, in every group of patients."""
    layers = Layers(spark, data_dir)
    model, training = _model_and_training(spark, data_dir)
    training = materialize(training)
    scores = ml.risk_scores(model, training).join(ml.stratified_split(training).drop("label"), "index_encounter_id")
    gender = F.when(F.col("gender") == "M", "Male").when(F.col("gender") == "F", "Female").otherwise(F.col("gender"))
    patients = layers.patients.select("patient_id", "race", gender.alias("gender"), "age_group", "insurance_type")
    return metrics.group_performance(scores.join(patients, "patient_id", "left"), ["race", "gender", "age_group", "insurance_type"])


def readmission_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each input of the model has shifted in every quarter, to tell when to train it again."""
    layers = Layers(spark, data_dir)
    days = layers.readmissions.select("index_encounter_id", "index_discharge_date")
    return metrics.feature_drift(materialize(training_table(layers).join(days, "index_encounter_id")), features.FEATURES, "index_discharge_date")


def top_risk_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.top_risk_patients(_scores(spark, data_dir))


def high_risk_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.high_risk_discharges(_scores(spark, data_dir), Layers(spark, data_dir).readmissions)


def rule_risk_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.ranking_metrics(rule_based_risk(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(rule_based_risk(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(rule_based_risk(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pr_curve(rule_based_risk(spark, data_dir))


def risk_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.risk_tier_summary(rule_based_risk(spark, data_dir))


def scorecard_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.scorecard_calibration(rule_based_risk(spark, data_dir))
