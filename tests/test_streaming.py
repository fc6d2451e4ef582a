import os

from pyspark.sql import functions as F

from carelake.sources.tables import read_source
from carelake.streaming import vitals


def _stage(spark, sf0001, folder, ids):
    """Append a slice of the message table to ``folder`` as new Parquet part files."""
    msgs = read_source(spark, sf0001, "vital_messages")
    msgs.where(F.col("msg_id").isin(ids)).coalesce(1).write.mode("append").parquet(folder)


def test_parse_rules(spark):
    # Made-up monitor payloads covering the malformed cases.
    rows = [
        (1, '{"patient_id": "P1", "timestamp": "2026-03-31T06:00:05Z", "heart_rate": 95, "temperature_f": 98}'),
        (2, '{"patient_id": "P1", "timestamp": "2026-03-31T06:00:05.123Z", "heart_rate": "95"}'),
        (3, '{"patient_id": "P1", "timestamp": "2026-03-31 06:00:05", "heart_rate": 95}'),
        (4, '{"patient_id": "P1", "timest'),
        (5, '{"patient_id": "", "timestamp": "2026-03-31T06:00:05Z"}'),
        (6, '{"patient_id": 7, "timestamp": "2026-03-31T06:00:05Z"}'),
        (7, '[1, 2]'),
        (8, '{"patient_id": "P1", "timestamp": "2026-03-31T06:00:05Z"} trailing'),
        (9, '{"patient_id": "P1", "timestamp": "2026-03-31T06:00:05Z"}, {}'),
        (10, '{"patient_id": "P1", "timestamp": "2026-03-31T06:00:05Z", "heart_rate": 88.0, "pain_level": 1e30} '),
        (11, None),
        (12, '{"patient_id": "P1", "timestamp": "2026-03-31T06:00:05Z", "temperature_f": "NaN", "heart_rate": "Infinity"}'),
        (13, '{"patient_id": "P1", "timestamp": "2026-03-31T06:00:05Z"}] trailing'),
        (14, '{"patient_id": "P1", "timestamp": "2026-03-31T06:00:05Z"}, "whole": 1} trailing'),
    ]
    raw = spark.createDataFrame([(i, None, "gw", v) for i, v in rows], "msg_id long, received_at timestamp, source string, value string")
    valid, bad = vitals.parse_vitals(raw)
    got = {r.msg_id: r for r in valid.collect()}
    assert set(got) == {1, 2, 10, 12} and sorted(r.msg_id for r in bad.collect()) == [3, 4, 5, 6, 7, 8, 9, 11, 13, 14]
    assert got[12].temperature_f is None and got[12].heart_rate is None
    assert valid._jdf.queryExecution().executedPlan().toString().count("from_json") == 1
    assert got[10].heart_rate == 88 and got[10].pain_level is None
    assert got[1].heart_rate == 95 and got[1].temperature_f == 98.0 and got[2].heart_rate is None


def test_lookback_edges(spark):
    import datetime as dt
    base = dt.datetime(2026, 3, 31, 12, 0, 0)
    rows = [(1, "P1", base, True), (2, "P2", base - dt.timedelta(minutes=5), True),
            (3, "P3", base - dt.timedelta(minutes=4, seconds=59), True), (4, "P4", base, False)]
    ev = spark.createDataFrame(rows, "msg_id long, patient_id string, event_time timestamp, sirs_alert boolean")
    assert vitals.alert_patient_count(ev).first().alerting_patients == 2


def test_rolling_vitals_matches_brute_force(spark, sf0001):
    ev = vitals.valid_events(read_source(spark, sf0001, "vital_messages"))
    got = {r.msg_id: r.avg_hr_5m for r in vitals.rolling_vitals(ev, bucket_minutes=7).collect()}
    pdf = ev.select("msg_id", "patient_id", "event_time", "heart_rate").toPandas()
    for _, row in pdf.sample(40, random_state=1).iterrows():
        same = pdf[(pdf.patient_id == row.patient_id) & (pdf.event_time <= row.event_time)
                   & (pdf.event_time > row.event_time - __import__("pandas").Timedelta(minutes=5))]
        want = same.heart_rate.mean()
        assert (got[row.msg_id] is None and same.heart_rate.isna().all()) or abs(got[row.msg_id] - want) < 1e-9


def test_rolling_vitals_at_the_edges(spark):
    import datetime as dt
    start = dt.datetime(2026, 3, 31, 5, 55)
    # Made-up readings around a full hour; one comes twice, some measures are missing.
    rows = [(i, "P1", start + dt.timedelta(seconds=s), hr, None) for i, (s, hr) in enumerate([(0, 60), (1, 70), (299, None), (300, 90), (301, 100), (600, 110), (1000, None)])]
    frame = spark.createDataFrame([*rows, rows[3]], "msg_id long, patient_id string, event_time timestamp, heart_rate int, spo2_percent int")
    got = sorted((r.msg_id, r.avg_hr_5m, r.avg_spo2_5m) for r in vitals.rolling_vitals(frame).select("msg_id", "avg_hr_5m", "avg_spo2_5m").collect())
    want = []
    for i, _, at, *_ in [*rows, rows[3]]:
        own = [hr for _, _, t, hr, _ in [*rows, rows[3]] if hr is not None and at - dt.timedelta(minutes=5) < t <= at]
        want.append((i, sum(own) / len(own) if own else None, None))
    assert got == sorted(want)


def test_gateway_duplicate_rate_matches_brute_force(spark, sf0001):
    raw = read_source(spark, sf0001, "vital_messages")
    got = {(r.source, r.hour): (r.messages, r.redeliveries) for r in vitals.gateway_duplicate_rate(raw).collect()}
    pdf = raw.toPandas().sort_values("msg_id")
    pdf["dup"] = pdf.duplicated("value")
    pdf["hour"] = pdf.received_at.dt.floor("h").dt.tz_localize(None)
    want = {(s, h.to_pydatetime()): (len(g), int(g.dup.sum())) for (s, h), g in pdf.groupby(["source", "hour"])}
    assert got == want and sum(v[1] for v in want.values()) > 0


READING = '{"patient_id": "%s", "timestamp": "2026-03-31T06:0%d:00Z", "sirs_alert": true}'
