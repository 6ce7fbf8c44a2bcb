"""Inspection of bronze rows."""

from orderflow.operators.bronze import duplicate_deliveries, repeated_files
from orderflow.schemas import BRONZE_SCHEMA, LANDING_FIELDS


def test_duplicate_deliveries_count_distinct_files_and_versions_in_one_shuffle(spark):
    # Made up for the test: NaN equals NaN, 0.0 equals -0.0, and a missing file name is no file.
    rows = [("a", 1.0, "f1"), ("a", 1.0, "f2"), ("a", 2.0, "f1"), ("b", float("nan"), "f1"), ("b", float("nan"), None),
            ("c", 0.0, None), ("c", -0.0, None), ("d", None, "f1"), ("d", 0.0, "f3"), ("once", 1.0, "f1")]
    known = "event_id string, total double, source_file string"
    bronze = spark.createDataFrame(rows, known).selectExpr(*[
        f.name if f.name in ("event_id", "total", "source_file") else f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
        for f in BRONZE_SCHEMA.fields])
    found = duplicate_deliveries(bronze)
    assert {r.event_id: (r.deliveries, r.files, r.versions) for r in found.collect()} == {
        "a": (3, 2, 2), "b": (2, 1, 1), "c": (2, 0, 1), "d": (2, 2, 2)}
    assert found._jdf.queryExecution().sparkPlan().toString().count("Expand") == 0


def test_only_rows_of_files_that_may_repeat_are_shuffled(spark):
    # Made-up landing rows: b repeats a, c doesn't.
    rows = [(f"{name}.csv", *[value] * len(LANDING_FIELDS)) for name, value in (("a", "1"), ("b", "1"), ("c", "2"))]
    raw = spark.createDataFrame(rows, ["source_file", *LANDING_FIELDS])
    files = spark.createDataFrame([("a.csv", 1), ("b.csv", 2), ("c.csv", 3)], ["source_file", "file_modified"])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        found = repeated_files(files, raw)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert [tuple(row) for row in found.collect()] == [("b.csv", 2, "a.csv", 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin [xxhash64(source_file" in plan
