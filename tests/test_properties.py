from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.functions.exprs import ratio_half_up
from carelake.plans import readmission_model, reports
from carelake.plans.layers import Layers


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**6)), min_size=50, max_size=50),
       st.integers(0, 3))
def test_ratio_half_up_is_exact(spark, pairs, scale):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.x for r in df.select(ratio_half_up("n", "d", scale, factor=100).alias("x")).collect()]
    q = Decimal(1).scaleb(-scale)
    want = [float((Decimal(100 * n) / Decimal(d)).quantize(q, rounding=ROUND_HALF_UP)) for n, d in pairs]
    assert got == want


def test_results_do_not_depend_on_partitioning(spark, sf001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            layers = Layers(spark, sf001)
            results.append((
                sorted(layers.readmissions.select("index_encounter_id", "readmit_encounter_id").collect()),
                reports.kpi_measures(spark, sf001).collect(),
                sorted(reports.charge_outliers(spark, sf001).collect()),
                sorted(readmission_model.stratified_split(spark, sf001).collect()),
                sorted(readmission_model.roc_curve(spark, sf001).collect()),
                sorted(layers.patient_360.select("patient_id", "total_charges", "denial_rate").collect()),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]


def test_one_row_per_inpatient_stay(spark, sf001):
    layers = Layers(spark, sf001)
    r = layers.readmissions
    assert r.count() == r.select("index_encounter_id").distinct().count() == \
        layers.encounters.where(F.col("encounter_type") == "Inpatient").count()
