import datetime as dt

import pytest
from pyspark.sql import functions as F
from carelake.operators.features import FEATURES
from carelake.operators.metrics import ranking_metrics, ranking_metrics_by, score_deciles
from carelake.plans.layers import Layers
from carelake.operators.features import known_at_discharge


@pytest.fixture(scope="module")
def scored(spark):
    return spark.range(523).select((F.col("id") % 3).cast("string").alias("part"), F.col("id").alias("stay"), (F.pmod(F.hash("id"), F.lit(60)) / 60).alias("readmission_risk_score"),
                                   (F.pmod(F.hash("id", F.lit(1)), F.lit(4)) == 0).cast("int").alias("actual_readmission")).where("part <> '2' OR stay < 20").cache()


def test_deciles(scored):
    got = {(r.part, r.decile): r for r in score_deciles(scored, "part", "stay").collect()}
    for part in "012":
        rows = sorted((r.readmission_risk_score, r.stay, r.actual_readmission) for r in scored.where(F.col("part") == part).collect())
        sizes = [len(rows) // 10 + (i < len(rows) % 10) for i in range(10)]
        for i, size in enumerate(sizes):
            own = rows[sum(sizes[:i]):sum(sizes[:i + 1])]
            if not size:
                assert (part, i + 1) not in got
                continue
            r = got[part, i + 1]
            assert (r.stays, r.min_score, r.max_score, r.readmissions) == (size, own[0][0], own[-1][0], sum(o[2] for o in own))
            assert r.observed_rate == r.readmissions / r.stays and abs(r.mean_score - sum(o[0] for o in own) / size) < 1e-12


def test_metrics_by_group_equal_those_of_each(scored):
    for row in ranking_metrics_by(scored, "part").collect():
        own = ranking_metrics(scored.where(F.col("part") == row.part)).first()
        assert abs(row.roc_auc - own.roc_auc) < 1e-12 and abs(row.average_precision - own.average_precision) < 1e-12


def test_features_know_nothing_later(spark, sf0001):
    layers = Layers(spark, sf0001)

    def stays(until):
        cut = lambda df, date: df.where(F.col(date).isNull() | (F.to_date(date) <= F.lit(until)))
        index = layers.readmissions.where(F.col("index_discharge_date") <= F.lit(until))
        return known_at_discharge(index, layers.patients, cut(layers.conditions, "date_diagnosed"), cut(layers.encounters, "encounter_date"), cut(layers.vitals, "timestamp"),
                                  cut(layers.claims, "claim_date"), cut(layers.medications, "start_date"))

    early = {r.index_encounter_id: r for r in stays("2025-01-31").collect()}
    late = {r.index_encounter_id: r for r in stays("2026-12-31").collect()}
    assert len(early) > 10 and all(late[key] == row for key, row in early.items())
