"""Vital-sign monitoring jobs: streams over the bedside-monitor messages, and look-back
queries over the parsed events with ``as_of`` at the latest valid event time."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import checkpoint_root, run_folder
from carelake.sources.tables import read_source, read_table
from carelake.streaming import sinks, vitals


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals.valid_events(read_source(spark, data_dir, "vital_messages"))


def _caught_up(progress: dict | None) -> bool:
    """True once a completed batch has reached every source's latest offset. A file source
    reports no latest offset; read without a per-trigger file limit, its first batch takes
    every file present, so a completed batch means it has caught up."""
    if not progress or not progress.get("sources"):
        return False
    def done(src: dict) -> bool:
        end, latest = src.get("endOffset"), src.get("latestOffset")
        if end in (None, "None"):
            return False
        return latest in (None, "None") or end == latest
    return all(done(src) for src in progress["sources"])


def _finish(query) -> None:
    """Run a streaming query until everything present has been processed, then stop it.

    With a processing-time trigger, ``processAllAvailable`` would wait for the next trigger
    interval to learn that no data is left; instead the query stops as soon as a completed
    batch has reached the latest offset of every source.
    """
    import time
    while query.isActive:
        if _caught_up(query.lastProgress):
            break
        time.sleep(0.1)
    if query.exception() is not None:
        raise query.exception()
    query.stop()


def vitals_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append messages that arrived since the last run to the event table of this feed; return the whole table.

    Each source folder has one event table, one quarantine and one checkpoint, in the shared checkpoint folder.
    """
    feed = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    events = f"vital_events_{feed}"
    query = sinks.ingest_vitals_stream(sinks.read_messages_stream(spark, data_dir), events, f"vital_quarantine_{feed}",
                                       f"{checkpoint_root(spark)}/carelake/vital_events/{feed}")
    _finish(query)
    return read_table(spark, events).select(*vitals.EVENT_COLUMNS)


def sirs_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join successive alerts of each patient into episodes, kept current from the stream, to show how long an alert has lasted."""
    base = run_folder(spark, "sirs_episodes")
    _finish(sinks.sirs_episodes_stream(sinks.read_messages_stream(spark, data_dir), f"{base}/spells", f"{base}/_checkpoint"))
    return sinks.read_episodes(spark, f"{base}/spells")


def vitals_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_folder(spark, "vitals_stream_dedup")
    q = sinks.dedup_vitals_stream(sinks.read_messages_stream(spark, data_dir), f"{base}/events", f"{base}/_checkpoint")
    _finish(q)
    return sinks.read_deduplicated(spark, f"{base}/events")


def latest_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest-reading-per-patient table from the stream; return it."""
    base = run_folder(spark, "latest_vitals")
    q = sinks.latest_vitals_stream(sinks.read_messages_stream(spark, data_dir), f"{base}/latest", f"{base}/_checkpoint")
    _finish(q)
    return sinks.read_current(spark, f"{base}/latest", ["patient_id"]).orderBy(F.desc_nulls_last("sirs_alert"), "patient_id")


def sirs_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_folder(spark, "sirs_alert_feed")
    q = sinks.sirs_alert_feed_stream(sinks.read_messages_stream(spark, data_dir), f"{base}/alerts", f"{base}/_checkpoint")
    _finish(q)
    return spark.read.parquet(f"{base}/alerts")


def sirs_monitor_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the active-alert view current on a 30-second trigger; return its final state."""
    base = run_folder(spark, "sirs_monitor_refresh")
    q = sinks.refresh_monitor(sinks.read_messages_stream(spark, data_dir), f"{base}/store", f"{base}/active",
                              f"{base}/_checkpoint")
    _finish(q)
    return spark.read.parquet(f"{base}/active")


def sirs_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals.sirs_score(_events(spark, data_dir))


def active_sirs_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals.active_sirs_alerts(_events(spark, data_dir))


def patient_vitals_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals.patient_vitals_trend(_events(spark, data_dir))


def department_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals.department_census(_events(spark, data_dir))


def approx_department_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals.department_census(_events(spark, data_dir), approximate=True)


def vitals_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals.vitals_percentiles(_events(spark, data_dir))


def approx_vitals_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals.vitals_percentiles(_events(spark, data_dir), approximate=True)


def alert_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals.alert_timeline(_events(spark, data_dir))


def alert_patient_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals.alert_patient_count(_events(spark, data_dir))


def heart_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals.heart_rate_trend(_events(spark, data_dir))


def spo2_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals.spo2_by_facility(_events(spark, data_dir))


def alert_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals.alert_heatmap(_events(spark, data_dir))


def vitals_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals.vitals_by_department(_events(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals.temperature_anomalies(_events(spark, data_dir))


def rolling_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals.rolling_vitals(_events(spark, data_dir))


def message_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals.message_latency(read_source(spark, data_dir, "vital_messages"))


def gateway_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals.gateway_duplicate_rate(read_source(spark, data_dir, "vital_messages"))
