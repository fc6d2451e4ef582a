"""Bedside-monitor vital-sign events: parsing, SIRS scoring and look-back monitoring queries.

Parsing is stateless, so the same functions serve a batch DataFrame and a streaming one.
Look-back queries take an explicit ``as_of`` (default: the latest valid event time) in place
of the wall clock, so a replay gives the same answer: "the last N minutes" means
``as_of - N minutes < event_time <= as_of``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import codes
from carelake.functions.exprs import count_if, iso_utc_timestamp, pct_half_up, ratio_half_up
from carelake.operators.silver import sirs_count
from carelake.sources.schemas import VITAL_EVENT_DDL

EVENT_COLUMNS = ["msg_id", "received_at", "patient_id", "facility_name", "department", "condition", "event_time",
                 "heart_rate", "systolic_bp", "diastolic_bp", "temperature_f", "respiratory_rate", "spo2_percent",
                 "pain_level", "sirs_criteria_met", "sirs_alert"]


# from_json ignores text after an object, so the payload is read as a member of another one that ends with its hash.
# Only a payload that is one whole object leaves that hash readable. from_json also reads a numeric patient_id as
# text, so the raw text is checked for a quoted value after the key.
OBJECT_TEXT = r"^\s*\{"
STRING_PATIENT_ID = r'"patient_id"\s*:\s*"'


def _decoded(raw: DataFrame, *extra: str) -> DataFrame:
    """Add ``_j``, the parsed payload. An exploded column is computed once, however many columns are taken from it."""
    whole = F.xxhash64("value")
    read = F.from_json(F.concat(F.lit('{"message":'), "value", F.lit(',"whole":'), whole.cast("string"), F.lit("}")),
                       f"message STRUCT<{VITAL_EVENT_DDL}>, whole BIGINT")
    parsed = raw.select("msg_id", "received_at", "value", *extra, F.explode_outer(F.array(read)).alias("_read"))
    return parsed.select("msg_id", "received_at", "value", *extra, F.when(F.col("_read.whole") == whole, F.col("_read.message")).alias("_j"))


def _finite(c: str) -> Column:
    """A number, or NULL for the texts NaN and Infinity, which from_json takes for numbers."""
    return F.when(F.abs(c) < float("inf"), F.col(c))


def _valid_condition() -> Column:
    text = F.col("value")
    ts = iso_utc_timestamp(F.col("_j.timestamp"))
    return (F.coalesce(text.rlike(OBJECT_TEXT) & text.rlike(STRING_PATIENT_ID), F.lit(False))
            & F.coalesce(F.length("_j.patient_id") > 0, F.lit(False)) & ts.isNotNull())


def parse_vitals(raw: DataFrame, keep_value: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split raw messages (``msg_id``, ``received_at``, ``value``) into typed events and a
    quarantine of the rest with their raw text. Works on batch and streaming input.
    ``keep_value`` keeps the raw payload on the events (for de-duplication)."""
    d = _decoded(raw).withColumn("_ok", _valid_condition())
    valid = d.where("_ok").select(
        "msg_id", "received_at", *(["value"] if keep_value else []), *[F.col(f"_j.{c}").alias(c) for c in ["patient_id", "facility_name", "department", "condition"]],
        iso_utc_timestamp(F.col("_j.timestamp")).alias("event_time"),
        *[F.col(f"_j.{c}").try_cast("int").alias(c) for c in ["heart_rate", "systolic_bp", "diastolic_bp"]],
        _finite("_j.temperature_f").alias("temperature_f"),
        *[F.col(f"_j.{c}").try_cast("int").alias(c) for c in ["respiratory_rate", "spo2_percent", "pain_level", "sirs_criteria_met"]],
        F.col("_j.sirs_alert").alias("sirs_alert"))
    quarantine = d.where(~F.col("_ok")).select("msg_id", "received_at", F.col("value").alias("raw_value"))
    return valid, quarantine


def valid_events(raw: DataFrame) -> DataFrame:
    return parse_vitals(raw)[0]


DEDUP_COLUMNS = ["msg_id", "received_at", "patient_id", "event_time", "heart_rate", "temperature_f",
                 "respiratory_rate", "spo2_percent", "sirs_alert"]


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per distinct payload (``value``), keeping the lowest ``msg_id`` (batch form)."""
    g = events.groupBy("value").agg(F.min_by(F.struct(*DEDUP_COLUMNS), F.col("msg_id")).alias("r"))
    return g.select(*[F.col(f"r.{c}").alias(c) for c in DEDUP_COLUMNS])


def sirs_score(events: DataFrame) -> DataFrame:
    """Recomputed SIRS criteria and alert against the recorded values."""
    met = sirs_count(F.col("temperature_f"), F.col("heart_rate"), F.col("respiratory_rate"))
    return events.select(
        "msg_id", "patient_id", met.alias("criteria_met"), (met >= codes.SIRS_ALERT_MIN_CRITERIA).alias("sirs_alert"),
        F.col("sirs_criteria_met").alias("recorded_criteria_met"),
        F.coalesce(met == F.col("sirs_criteria_met"), F.lit(False)).alias("matches_record"))


def _fmt(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("NULL"))


def sirs_alert_feed(events: DataFrame) -> DataFrame:
    """One alert message per reading meeting two or more recomputed SIRS criteria."""
    met = sirs_count(F.col("temperature_f"), F.col("heart_rate"), F.col("respiratory_rate"))
    alerts = events.where(met >= codes.SIRS_ALERT_MIN_CRITERIA)
    msg = F.concat(F.lit("SIRS ALERT: "), _fmt(F.col("patient_id")), F.lit(" in "), _fmt(F.col("department")),
                   F.lit(" - Temp "), _fmt(F.col("temperature_f")), F.lit("F, HR "), _fmt(F.col("heart_rate")),
                   F.lit(", RR "), _fmt(F.col("respiratory_rate")))
    return alerts.select("msg_id", "patient_id", "department", "temperature_f", "heart_rate", "respiratory_rate",
                         msg.alias("message"))


def temperature_anomalies(events: DataFrame) -> DataFrame:
    t = F.col("temperature_f")
    kind = F.when(t > codes.SIRS_TEMP_HIGH, "fever").when(t < codes.SIRS_TEMP_LOW, "hypothermia")
    return events.select("msg_id", "patient_id", "facility_name", "department", "event_time", "temperature_f",
                         kind.alias("anomaly")).where(F.col("anomaly").isNotNull())


def latest_vitals(events: DataFrame) -> DataFrame:
    """Newest whole reading per patient (ties by highest ``msg_id``), alerting first."""
    cols = ["msg_id", "facility_name", "department", "event_time", "heart_rate", "systolic_bp", "diastolic_bp",
            "temperature_f", "respiratory_rate", "spo2_percent", "sirs_criteria_met", "sirs_alert"]
    g = events.groupBy("patient_id").agg(F.max_by(F.struct(*cols), F.struct("event_time", "msg_id")).alias("r"))
    return g.select("patient_id", *[F.col(f"r.{c}").alias(c) for c in cols]).orderBy(
        F.desc_nulls_last("sirs_alert"), "patient_id")


EPISODE_GAP = "5 minutes"


def alert_spells(events: DataFrame) -> DataFrame:
    """A patient's distinct alert readings in each five minutes: patient_id, spell (its start) and readings.

    ``events`` keep their payload (``value``); equal payloads are one reading. Any two readings of a spell are less than
    five minutes apart, so they belong to one episode. On a stream, the state of this aggregation is bounded by
    the readings of five minutes, and a late message changes one spell only.
    """
    met = sirs_count(F.col("temperature_f"), F.col("heart_rate"), F.col("respiratory_rate"))
    alerts = events.withColumn("criteria_met", met.cast("int")).where(met >= codes.SIRS_ALERT_MIN_CRITERIA)
    reading = F.struct("event_time", "criteria_met", "heart_rate", "spo2_percent", F.xxhash64("value").alias("payload"))
    return alerts.groupBy("patient_id", F.window("event_time", EPISODE_GAP).alias("spell")).agg(F.collect_set(reading).alias("readings")).select(
        "patient_id", F.col("spell.start").alias("spell"), "readings")


def sirs_episodes(spells: DataFrame) -> DataFrame:
    """Join spells of :func:`alert_spells` into episodes: each reading comes less than five minutes after the one before."""
    of = lambda name: F.transform("readings", lambda r: r[name])
    parts = spells.select(
        "patient_id", F.array_min(of("event_time")).alias("first"), F.array_max(of("event_time")).alias("last"), F.size("readings").alias("n"),
        F.array_max(of("criteria_met")).alias("met"), F.array_max(of("heart_rate")).alias("hr"), F.array_min(of("spo2_percent")).alias("spo2"))
    in_order = Window.partitionBy("patient_id").orderBy("first")
    begins = F.coalesce(F.col("first") >= F.lag("last").over(in_order) + F.expr(f"INTERVAL {EPISODE_GAP}"), F.lit(True))
    numbered = parts.withColumn("begins", begins.cast("int")).withColumn("episode", F.sum("begins").over(in_order))
    return numbered.groupBy("patient_id", "episode").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("alert_readings"),
        F.max("met").alias("max_criteria_met"), F.max("hr").alias("max_heart_rate"), F.min("spo2").alias("min_spo2")).drop("episode")


def with_as_of(events: DataFrame, as_of=None) -> DataFrame:
    """Attach the as-of time ``_as_of``: the given one or the latest event time."""
    ref = events.agg(F.max("event_time")).scalar() if as_of is None else F.lit(as_of).cast("timestamp")
    return events.withColumn("_as_of", ref)


def last_minutes(events: DataFrame, minutes: int, as_of=None) -> DataFrame:
    e = with_as_of(events, as_of)
    lo = F.col("_as_of") - F.expr(f"INTERVAL {minutes} MINUTES")
    return e.where((F.col("event_time") > lo) & (F.col("event_time") <= F.col("_as_of"))).drop("_as_of")


def _alert() -> Column:
    return F.coalesce(F.col("sirs_alert"), F.lit(False))


def _mean_half_up(c: str, scale: int) -> Column:
    return ratio_half_up(F.sum(c), F.count(c), scale)


def active_sirs_alerts(events: DataFrame, as_of=None, minutes: int = 5) -> DataFrame:
    recent = last_minutes(events, minutes, as_of).where(_alert())
    g = recent.groupBy("patient_id", "facility_name", "department").agg(
        F.max("event_time").alias("latest_reading"),
        _mean_half_up("heart_rate", 0).alias("avg_heart_rate"),
        F.round(F.avg(F.col("temperature_f").cast("decimal(12,4)")), 1).cast("double").alias("avg_temperature"),
        _mean_half_up("respiratory_rate", 0).alias("avg_respiratory_rate"),
        _mean_half_up("spo2_percent", 0).alias("avg_spo2"),
        F.count(F.lit(1)).alias("alert_count"))
    return g.orderBy(F.desc("alert_count"), "patient_id")


def patient_vitals_trend(events: DataFrame, patient_id: str = "P000000001") -> DataFrame:
    return events.where(F.col("patient_id") == patient_id).select(
        "msg_id", "event_time", "heart_rate", "temperature_f", "respiratory_rate", "spo2_percent", "sirs_alert"
    ).orderBy("event_time", "msg_id")


def department_census(events: DataFrame, as_of=None, minutes: int = 5, approximate: bool = False) -> DataFrame:
    """Patients, alerting and hypoxic patients, mean HR and SpO2 per facility and department.

    ``approximate`` uses HyperLogLog sketches (about 1% error, exact for small groups), which merge
    map-side and keep no per-patient state; exact counts are the default.
    """
    recent = last_minutes(events, minutes, as_of)
    if approximate:
        def distinct(c: Column) -> Column:
            return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, 14)), F.lit(0))
    else:
        def distinct(c: Column) -> Column:
            return F.countDistinct(c)
    return recent.groupBy("facility_name", "department").agg(
        distinct(F.col("patient_id")).alias("patients"),
        distinct(F.when(_alert(), F.col("patient_id"))).alias("alerting_patients"),
        F.avg("heart_rate").alias("avg_heart_rate"), F.avg("spo2_percent").alias("avg_spo2"),
        distinct(F.when(F.col("spo2_percent") < codes.HYPOXIA_SPO2, F.col("patient_id"))).alias("low_spo2_patients"))


PERCENTILES = [("hr_p50", "heart_rate", 0.5), ("hr_p95", "heart_rate", 0.95), ("temp_p50", "temperature_f", 0.5),
               ("temp_p95", "temperature_f", 0.95), ("spo2_p5", "spo2_percent", 0.05), ("spo2_p50", "spo2_percent", 0.5)]


def vitals_percentiles(events: DataFrame, as_of=None, minutes: int = 10, approximate: bool = False) -> DataFrame:
    """Nearest-rank percentiles per facility; ``approximate`` uses a mergeable sketch."""
    recent = last_minutes(events, minutes, as_of)
    if approximate:
        aggs = [F.percentile_approx(c, p, 10000).alias(n) for n, c, p in PERCENTILES]
    else:
        aggs = [F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {c})").alias(n) for n, c, p in PERCENTILES]
    g = recent.groupBy("facility_name").agg(*aggs)
    return g.select("facility_name", *[F.col(n).cast("double" if c == "temperature_f" else "int").alias(n)
                                       for n, c, _ in PERCENTILES])


def alert_timeline(events: DataFrame, as_of=None, minutes: int = 30) -> DataFrame:
    recent = last_minutes(events, minutes, as_of).where(_alert())
    g = recent.groupBy(F.window("event_time", "1 minute").alias("w"), "facility_name").agg(F.count(F.lit(1)).alias("alert_count"))
    return g.select(F.col("w.start").alias("window_start"), "facility_name", "alert_count")


def alert_patient_count(events: DataFrame, as_of=None, minutes: int = 5) -> DataFrame:
    recent = last_minutes(events, minutes, as_of)
    return recent.agg(F.countDistinct(F.when(_alert(), F.col("patient_id"))).alias("alerting_patients"))


def heart_rate_trend(events: DataFrame, patient_ids: Sequence[str] = ("P000000001",), as_of=None,
                     minutes: int = 10) -> DataFrame:
    recent = last_minutes(events, minutes, as_of)
    return recent.where(F.col("patient_id").isin(list(patient_ids))).select(
        "msg_id", "patient_id", "event_time", "heart_rate").orderBy("patient_id", "event_time", "msg_id")


def spo2_by_facility(events: DataFrame, as_of=None, minutes: int = 10) -> DataFrame:
    recent = last_minutes(events, minutes, as_of)
    g = recent.groupBy(F.window("event_time", "30 seconds").alias("w"), "facility_name").agg(
        _mean_half_up("spo2_percent", 1).alias("avg_spo2"))
    return g.select(F.col("w.start").alias("window_start"), "facility_name", "avg_spo2")


def alert_heatmap(events: DataFrame, as_of=None, minutes: int = 5) -> DataFrame:
    recent = last_minutes(events, minutes, as_of)
    g = recent.groupBy("facility_name", "department").agg(
        F.countDistinct("patient_id").alias("patients"),
        F.countDistinct(F.when(_alert(), F.col("patient_id"))).alias("alerting_patients"))
    return g.select("facility_name", "department", "patients", "alerting_patients",
                    pct_half_up("alerting_patients", "patients", 1).alias("alert_pct"))


def vitals_by_department(events: DataFrame, as_of=None) -> DataFrame:
    e = with_as_of(events, as_of).where(F.col("event_time") <= F.col("_as_of"))
    aggs = [F.count(F.lit(1)).alias("readings")]
    for short, c in [("hr", "heart_rate"), ("temp", "temperature_f"), ("rr", "respiratory_rate"), ("spo2", "spo2_percent")]:
        aggs += [F.avg(c).alias(f"avg_{short}"), F.min(c).alias(f"min_{short}"), F.max(c).alias(f"max_{short}")]
    return e.groupBy("facility_name", "department").agg(*aggs)


def rolling_vitals(events: DataFrame, minutes: int = 5, bucket_minutes: int = 60) -> DataFrame:
    """Trailing ``minutes`` mean HR and SpO2 per patient at every reading.

    A mean is the difference of two running sums: up to the reading, and up to ``minutes`` before it. Each reading is
    added once, so the time follows the number of readings, however dense they are. Sums run within (patient, time
    bucket); readings near the end of a bucket are copied into the next one, so a patient monitored for days is
    spread over many tasks.
    """
    width, bucket = (m * 60 * 1_000_000 for m in (minutes, bucket_minutes))
    e = events.select("msg_id", "patient_id", "event_time", "heart_rate", "spo2_percent", F.unix_micros("event_time").alias("_t"))
    e = e.withColumn("_b", F.floor(F.col("_t") / bucket)).withColumn("_end", F.lit(True))
    before = e.withColumns({"_b": F.col("_b") + 1, "_end": F.lit(None).cast("boolean")}).where(F.col("_b") * bucket - F.col("_t") <= width)
    starts = e.withColumns({"_t": F.col("_t") - width, "_end": F.lit(False), **{c: F.lit(None).cast("int") for c in ("heart_rate", "spo2_percent")}})
    upto = Window.partitionBy("patient_id", "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    sums = {f"{name}_{c}": of(c).over(upto) for c in ("heart_rate", "spo2_percent") for name, of in (("sum", F.sum), ("count", F.count))}
    run = e.unionByName(before).unionByName(starts).withColumns(sums).where(F.col("_end").isNotNull())

    def within(name: str) -> Column:
        at = [F.coalesce(F.max(F.when(F.col("_end") == end, F.col(name))), F.lit(0)) for end in (True, False)]
        return at[0] - at[1]

    means = run.groupBy("msg_id", "patient_id", "event_time").agg(
        *(F.try_divide(within(f"sum_{c}").cast("double"), within(f"count_{c}").cast("double")).alias(out) for c, out in (("heart_rate", "avg_hr_5m"), ("spo2_percent", "avg_spo2_5m"))),
        count_if(F.col("_end")).alias("copies"))
    return means.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("copies", "copy")


def message_latency(raw: DataFrame, late_after_seconds: int = 60) -> DataFrame:
    """Feed health per monitor gateway: messages, valid and quarantined counts, and the
    delivery delay (received_at minus event time) of valid messages, with late counts."""
    d = _decoded(raw, "source").withColumn("_ok", _valid_condition()).withColumn(
        "_delay", F.when(F.col("_ok"), F.unix_micros("received_at") - F.unix_micros(iso_utc_timestamp(F.col("_j.timestamp")))) / 1e6)
    late = F.col("_delay") > late_after_seconds
    g = d.groupBy("source").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.col("_ok").cast("long")).alias("valid_messages"),
        F.avg("_delay").alias("avg_delay_s"), F.max("_delay").alias("max_delay_s"),
        F.percentile_approx("_delay", 0.95, 10000).alias("p95_delay_s"),
        F.sum(F.when(late, 1).otherwise(0)).alias("late_messages"))
    return g.select("source", "messages", "valid_messages", (F.col("messages") - F.col("valid_messages")).alias("quarantined"),
                    "avg_delay_s", "p95_delay_s", "max_delay_s", "late_messages",
                    pct_half_up("late_messages", "valid_messages", 1).alias("late_pct"))


def gateway_duplicate_rate(raw: DataFrame) -> DataFrame:
    """Redelivered payloads per monitor gateway and hour of receipt.

    A message is a redelivery when a message with a lower ``msg_id`` carried the same payload
    text. The first delivery of each payload is found by one aggregation on the payload and
    joined back, so no payload is compared with another.
    """
    first = raw.groupBy("value").agg(F.min("msg_id").alias("_first"))
    flagged = raw.join(first, "value").select(
        "source", F.date_trunc("hour", "received_at").alias("hour"), (F.col("msg_id") != F.col("_first")).alias("_dup"))
    g = flagged.groupBy("source", "hour").agg(F.count(F.lit(1)).alias("messages"),
                                             F.sum(F.col("_dup").cast("long")).alias("redeliveries"))
    return g.withColumn("redelivery_pct", pct_half_up("redeliveries", "messages", 2))
