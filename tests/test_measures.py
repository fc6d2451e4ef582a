import pytest
from pyspark.sql import functions as F

from carelake.operators import measures
from carelake.plans.layers import Layers


@pytest.fixture(scope="module")
def model(spark, sf001):
    layers = Layers(spark, sf001)
    return measures.reporting_model(layers.patients, layers.encounter_summary, layers.readmissions, layers.financial,
                                    layers.population_health)


def test_grouped_measures_sum_to_total(model):
    total = measures.evaluate_measures(model, ["total_encounters", "ed_visits", "total_claims"]).first()
    by = measures.evaluate_measures(model, ["total_encounters", "ed_visits", "total_claims"],
                                    by=[("silver_patients", "insurance_type")])
    sums = by.agg(*[F.sum(c).alias(c) for c in ["total_encounters", "ed_visits", "total_claims"]]).first()
    assert sums.total_encounters <= total.total_encounters  # unknown patients have no insurance row
    grouped = measures.evaluate_measures(model, ["total_encounters", "total_claims"],
                                         by=[("gold_encounter_summary", "insurance_type")])
    g = grouped.agg(F.sum("total_encounters").alias("e"), F.sum("total_claims").alias("c")).first()
    assert g.e == total.total_encounters and g.c == total.total_claims


def test_denial_rate_by_insurance_has_no_fan_out(model, spark, sf001):
    d = measures.denial_rate_by_insurance(model)
    distinct_claims = Layers(spark, sf001).claims.count()
    assert d.agg(F.sum("total_claims")).first()[0] == distinct_claims
    assert d.where(F.col("insurance_type").isNull()).count() == 1


def test_filter_two_hops_away(model):
    # Female patients -> their encounters -> the claims of those encounters.
    f = [("silver_patients", F.col("gender") == "Female")]
    claims = measures.evaluate_measures(model, ["total_claims"], filters=f).first().total_claims
    fin = model.tables["gold_financial"]
    summ = model.tables["gold_encounter_summary"]
    manual = fin.join(summ.where(F.col("gender") == "Female").select("encounter_id"), "encounter_id", "left_semi").count()
    assert claims == manual


def test_unreachable_filter_raises(model):
    with pytest.raises(ValueError):
        measures.evaluate_measures(model, ["total_encounters"], filters=[("gold_readmissions", F.col("was_readmitted"))])


def test_empty_selection_and_zero_denominator(model):
    f = [("silver_patients", F.col("patient_id") == "no such patient")]
    r = measures.evaluate_measures(model, ["total_encounters", "readmission_rate", "denial_rate"], filters=f).first()
    assert r.total_encounters == 0 and r.readmission_rate == 0.0 and r.denial_rate == 0.0


def test_volume_report_sets_add_up(spark, sf001):
    v = measures.volume_report(Layers(spark, sf001).encounter_summary)
    total = v.where("grouping_set = 'total'").first().total_encounters
    for s in ["month_type", "facility_type", "weekday"]:
        assert v.where(F.col("grouping_set") == s).agg(F.sum("total_encounters")).first()[0] == total
