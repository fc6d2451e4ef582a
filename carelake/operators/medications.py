"""Medication orders against hospital stays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.exprs import count_if


def medication_reconciliation(encounters: DataFrame, medications: DataFrame, bucket_days: int = 64) -> DataFrame:
    """What becomes of each medication at an inpatient discharge: continue, stop or new, and whether it doubles a drug class.

    Home orders started before admission and are active on that day; discharge orders are active on the day of discharge. Orders are
    filed under every ``bucket_days`` of their time and found under that of a date, so only orders of about that time meet a
    stay, and the years of a patient with very many are spread over the tasks.
    """
    def bucket(date: Column) -> Column:
        return F.floor(F.datediff(date, F.lit("1970-01-01").cast("date")) / bucket_days)

    stays = encounters.where("encounter_type = 'Inpatient' AND discharge_date >= encounter_date").select(
        "encounter_id", "patient_id", "encounter_date", F.explode(F.array(
            F.struct(F.lit("home").alias("at"), F.col("encounter_date").alias("date")),
            F.struct(F.lit("discharge").alias("at"), F.col("discharge_date").alias("date")))).alias("p")).select(
        "encounter_id", "patient_id", "p.at", "p.date", bucket(F.col("p.date")).alias("bucket"))
    latest = encounters.agg(F.max("discharge_date")).scalar()  # open orders are filed up to here
    orders = medications.withColumn("until", F.least(F.coalesce("end_date", latest), latest)).where("start_date <= until").select(
        "patient_id", "start_date", "end_date", F.lower(F.trim("medication_name")).alias("medication"), F.lower(F.trim("medication_class")).alias("class"),
        F.explode(F.sequence(bucket(F.col("start_date")), bucket(F.col("until")))).alias("bucket"))
    active = stays.join(orders, ["patient_id", "bucket"]).where(
        "start_date <= date AND (end_date IS NULL OR end_date >= date) AND (at = 'discharge' OR start_date < date)")

    leaving = F.when(F.col("at") == "discharge", F.col("medication"))
    same_class = Window.partitionBy("encounter_id", "class")
    doubled = F.col("class").isNotNull() & leaving.isNotNull() & (F.min(leaving).over(same_class) < F.max(leaving).over(same_class))
    counted = active.withColumn("doubled", doubled).groupBy("encounter_id", "patient_id", "medication").agg(
        count_if(F.col("at") == "home").alias("home_orders"), count_if(F.col("at") == "discharge").alias("discharge_orders"),
        F.coalesce(F.bool_or("doubled"), F.lit(False)).alias("duplicate_class"))
    action = F.when(F.col("home_orders") == 0, "new").when(F.col("discharge_orders") == 0, "stop").otherwise("continue")
    return counted.select("encounter_id", "patient_id", "medication", action.alias("action"), "discharge_orders", "duplicate_class")


def medication_adherence(medications: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """How steadily each patient takes each medication: the share of days that orders cover, and the longest gap.

    Days count from the first order's start to ``as_of``, by default the latest start of any order. Orders that start on the same day
    are merged first, so a patient's list is never longer than the days on record.
    """
    today = F.lit(as_of).cast("date") if as_of else medications.agg(F.max("start_date")).scalar()
    orders = medications.withColumn("today", today).where("start_date <= today").select(
        "patient_id", F.lower(F.trim("medication_name")).alias("medication"), "start_date", "today", F.least(F.coalesce("end_date", "today"), "today").alias("until"))
    key = ["patient_id", "medication"]
    days = orders.groupBy(*key, "start_date", "today").agg(
        F.count("*").alias("orders"), F.max(F.when(F.col("until") >= F.col("start_date"), F.col("until"))).alias("until"))
    history = Window.partitionBy(*key).orderBy("start_date")
    before = F.date_sub(F.min("start_date").over(history), 1)
    covered = F.coalesce(F.max("until").over(history.rowsBetween(Window.unboundedPreceding, -1)), before)  # last day covered so far
    days = days.withColumns({"before": before, "covered": covered})
    new = F.greatest(F.datediff("until", F.greatest("covered", F.date_sub("start_date", 1))), F.lit(0))
    gap = F.when(F.col("until").isNotNull(), F.datediff("start_date", "covered") - 1)
    total = days.groupBy(*key).agg(
        F.sum("orders").alias("orders"), F.min("start_date").alias("first_day"), F.max(F.datediff("today", "before")).alias("days_observed"),
        F.coalesce(F.sum(new), F.lit(0)).cast("int").alias("days_covered"), F.max(gap).alias("gap"),
        F.datediff(F.max("today"), F.coalesce(F.max("until"), F.max("before"))).alias("last_gap"))
    return total.select(*key, "orders", "first_day", "days_observed", "days_covered", (F.col("days_covered") / F.col("days_observed")).alias("adherence"),
                        F.greatest("gap", "last_gap", F.lit(0)).alias("longest_gap"))
