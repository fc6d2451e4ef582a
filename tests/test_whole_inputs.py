import os

from pyspark.sql import functions as F
from carelake.plans.monitoring import vitals_stream_ingest
from carelake.streaming.vitals import department_census


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, scratch):
    messages = spark.read.parquet(os.path.join(sf0001, "vital_messages.parquet"))
    messages.repartition(3).write.parquet(f"{scratch}/vital_messages.parquet")
    expected = vitals_stream_ingest(spark, sf0001)
    found = vitals_stream_ingest(spark, scratch)
    assert found.count() == expected.count() > 0
    assert found.exceptAll(expected).isEmpty()


def test_small_groups_are_counted_exactly_by_sketches(spark):
    events = spark.range(300 * 49).select(
        (F.col("id") % 300).cast("string").alias("facility_name"), F.lit("ICU").alias("department"), F.concat(F.lit("P"), "id").alias("patient_id"),
        F.lit(80).alias("heart_rate"), F.lit(97).alias("spo2_percent"), F.lit(98.0).alias("temperature_f"), F.lit(False).alias("sirs_alert"),
        F.lit(0).alias("sirs_criteria_met"), F.timestamp_seconds(F.lit(1_700_000_000)).alias("event_time"))
    rows = department_census(events, approximate=True).select("patients", "alerting_patients").distinct().collect()
    assert [tuple(r) for r in rows] == [(49, 0)]
