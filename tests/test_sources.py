import os

from pyspark.sql import functions as F

from carelake.operators import silver
from carelake.sources.tables import ingest_bronze, read_csv, write_csv
from helpers import raw_frame


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up patients with awkward text: a comma, a doubled quote, a line break, an empty column.
    rows = [{"patient_id": "P1", "first_name": 'Ann "Jo"', "last_name": "Smith, Jr.", "zip_code": "07302",
             "date_of_birth": "1980-02-29", "age": 44, "risk_score": 2.4, "city": "Line\nBreak", "state": "NJ"},
            {"patient_id": "P2", "first_name": "Bo", "last_name": "Ng  ", "zip_code": "00501", "date_of_birth": "bad",
             "age": None, "risk_score": None, "city": "", "state": "NY"}]
    frame = silver.patients_export_frame(raw_frame(spark, "patients", rows))
    path = os.path.join(scratch, "csv")
    write_csv(frame, path, silver.PATIENT_SOURCE_COLUMNS)
    schema = ", ".join(f"`{c}` STRING" for c in silver.PATIENT_SOURCE_COLUMNS)
    back = {r.patient_id: r for r in read_csv(spark, path, schema, multi_line=True).collect()}
    assert back["P1"].first_name == 'Ann "Jo"' and back["P1"].last_name == "Smith, Jr." and back["P1"].city == "Line\nBreak"
    assert back["P1"].zip_code == "07302" and back["P1"].risk_score == "2.4" and back["P1"].date_of_birth == "1980-02-29"
    assert back["P2"].age is None and back["P2"].date_of_birth is None and back["P2"].last_name == "Ng  "
    assert back["P2"].zip_code == "00501" and back["P2"].race is None and back["P2"].city == ""


def test_bronze_manifest_is_idempotent(spark, sf0001):
    first = {r.table_name: (r.row_count, r.column_count) for r in ingest_bronze(spark, sf0001, ["patients", "claims"], prefix="t_bronze_").collect()}
    again = {r.table_name: (r.row_count, r.column_count) for r in ingest_bronze(spark, sf0001, ["patients", "claims"], prefix="t_bronze_").collect()}
    assert first == again and first["patients"][1] == 13
    assert spark.table("t_bronze_patients").count() == first["patients"][0]
    assert spark.table("t_bronze_patients").schema["zip_code"].dataType.simpleString() == "string"


def test_ensure_append_and_read_table(spark, scratch):
    from pyspark.sql.types import StructType

    from carelake.sources.tables import append_records, ensure_table, read_table
    v1 = StructType.fromDDL("patient_id STRING, heart_rate INT")
    v2 = StructType.fromDDL("patient_id STRING, heart_rate INT, spo2_percent INT")
    ensure_table(spark, "t_events", v1, location=os.path.join(scratch, "t_events"))
    ensure_table(spark, "t_events", v1)  # a rerun changes nothing
    ensure_table(spark, "t_events", v2)  # a new column is added
    assert [f.name for f in spark.table("t_events").schema.fields] == ["patient_id", "heart_rate", "spo2_percent"]
    out = append_records(spark, [("P1", 80, 97), ("P2", None, None)], v2, table="t_events")
    out = append_records(spark, [("P3", 90, 95)], v2, table="t_events")
    assert out.count() == 3
    assert read_table(spark, "SELECT count(*) AS n FROM t_events WHERE heart_rate IS NOT NULL").first().n == 2
