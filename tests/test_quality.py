import os

from carelake.operators import quality


def test_null_profile_bands(spark):
    rows = [(i, None if i < 1 else "x", None if i < 4 else 1.0, None if i < 5 else "y") for i in range(20)]
    df = spark.createDataFrame(rows, "id int, a string, b double, c string")
    prof = {r.column_name: r for r in quality.null_profile({"t": df}).collect()}
    assert set(prof) == {"a", "b", "c"}
    assert (prof["a"].null_pct, prof["a"].status) == (5.0, "green")
    assert (prof["b"].null_pct, prof["b"].status) == (20.0, "yellow")
    assert (prof["c"].null_pct, prof["c"].status) == (25.0, "red")
    summ = quality.quality_summary({"t": df, "empty": df.limit(0), "gone": None})
    s = {r.table_name: r for r in summ.collect()}
    assert s["t"].status == "critical" and s["t"].columns_with_nulls == 3 and s["t"].max_null_pct == 25.0
    assert s["empty"].row_count == 0 and s["empty"].status == "ok" and s["gone"].status == "critical"


def test_orphans_are_distinct_and_null_safe(spark):
    child = spark.createDataFrame([("a",), ("b",), ("b",), (None,), (None,), ("z",)], "k string")
    parent = spark.createDataFrame([("a",), ("c",)], "k string")
    r = quality.orphan_keys([("check", child, "k", parent, "k")]).first()
    assert (r.orphan_count, r.orphans) == (3, "NULL,b,z")


def test_catalog_audits(spark):
    cat = spark.createDataFrame([
        ("table", "t1", "t1", "A table"), ("column", "t1", "id", "Key"), ("column", "t1", "x", "  "),
        ("column", "t2", "id", None), ("column", "t2", "y", "Y"), ("measure", "t1", "m", ""),
        ("column", "t1", "id", "Key"),
    ], "kind string, table_name string, name string, description string")
    cov = {r.kind: r for r in quality.description_coverage(cat).collect()}
    assert (cov["column"].objects, cov["column"].described, cov["column"].coverage_pct) == (4, 2, 50.0)
    assert cov["column"].undescribed == "t1.x, t2.id" and cov["table"].band == "complete"
    assert cov["all"].objects == 6 and cov["measure"].undescribed == "t1.m"
    dup = quality.duplicate_column_names(cat).collect()
    assert [(r.name, r.table_count, r.tables) for r in dup] == [("id", 2, "t1, t2")]


def test_validity_and_footprint(spark):
    from helpers import raw_frame
    pats = raw_frame(spark, "patients", [{"patient_id": "P1", "age": 17, "risk_score": 4.5},
                                         {"patient_id": "P1", "age": 17, "risk_score": 4.5},
                                         {"patient_id": "P2", "age": None, "risk_score": 5.0}])
    v = {(r.check, r.column): r.violations for r in quality.validity_checks({"patients": pats}).collect()}
    assert v == {("duplicate_key", "patient_id"): 1, ("out_of_range", "age"): 2, ("out_of_range", "risk_score"): 1}
    fp = {r.column_name: r for r in quality.column_footprint({"patients": pats}).collect()}
    assert fp["patient_id"].bytes == 6 and fp["patient_id"].distinct_values == 2 and fp["age"].bytes == 16


def test_damaged_table_gets_its_own_row(spark, scratch):
    good = spark.range(5)
    good.coalesce(1).write.parquet(f"{scratch}/bad")
    damaged = spark.read.parquet(f"{scratch}/bad")
    for name in os.listdir(f"{scratch}/bad"):
        if name.endswith(".parquet"):
            with open(f"{scratch}/bad/{name}", "wb") as file:  # deliberately corrupted for the test
                file.write(b"not a parquet file")
    got = {r.table_name: (r.row_count, r.status) for r in quality.quality_summary({"good": good, "bad": damaged}).collect()}
    assert got == {"good": (5, "ok"), "bad": (None, "critical")}
