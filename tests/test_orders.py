"""Jobs on orders over time against DuckDB, and small rows written by hand."""

import datetime as dt
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderflow.operators.bronze import repeated_files
from orderflow.operators.cities import city_names
from orderflow.operators.orders import state_history
from orderflow.operators.quantiles import exact_percentiles
from orderflow.plans import jobs as J
from orderflow.plans import sql_restatements_orders as R
from orderflow.schemas import RAW_SCHEMA

from compare import assert_same_rows, duck, spark_rows

CASES = {
    "order_lifecycle_durations": R.ORDER_LIFECYCLE_DURATIONS_SQL,
    "order_state_history": R.ORDER_STATE_HISTORY_SQL,
    "merchant_minute_rollup": R.MERCHANT_MINUTE_ROLLUP_SQL,
    "gold_merchant_performance": R.GOLD_MERCHANT_PERFORMANCE_SQL,
    "gold_open_orders": R.GOLD_OPEN_ORDERS_SQL,
    "customer_retention": R.CUSTOMER_RETENTION_SQL,
    "stalled_orders": R.STALLED_ORDERS_SQL,
    "repeated_landing_files": R.REPEATED_LANDING_FILES_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables, name, scale):
    folder = tables[scale]
    assert_same_rows(getattr(J, name)(spark, folder), duck(folder), CASES[name])


def test_busy_orders_are_split_without_changing_their_history(spark, tables):
    events = J.event_history(spark, tables["sf0.001"]).withColumn(
        "order_id", F.when(F.expr("crc32(order_id) % 3 > 0"), "o-1").otherwise(F.col("order_id")))
    whole, split = (Counter(spark_rows(state_history(events, hot_rows))) for hot_rows in (10 ** 9, 20))
    assert whole == split and len(whole) > 100


def test_events_are_shuffled_once_for_the_history_of_orders(spark, tables):
    history = state_history(J.event_history(spark, tables["sf0.001"]))
    history.collect()
    final = history._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("ShuffleQueryStage") == 1


def test_current_versions_hold_the_rebuilt_state(spark, tables):
    folder, columns = tables["odd"], ["order_id", "order_status", "total", "city"]
    current = J.order_state_history(spark, folder).filter("is_current").select(*columns)
    assert Counter(spark_rows(current)) == Counter(spark_rows(J.silver_state_rebuild(spark, folder).select(*columns)))


def test_percentiles_are_exact(spark):
    values = [("a", v) for v in range(-50, 9000, 7)] + [("b", 5)] * 9 + [("b", 4000)] + [("c", None)]
    found = {(r.k, r.percent): r.v for r in
             exact_percentiles(spark.createDataFrame(values, "k string, v long"), "k", "v", (50, 90, 100)).collect()}
    own = sorted(v for k, v in values if k == "a")
    assert found == {("a", 50): own[-(-len(own) * 50 // 100) - 1], ("a", 90): own[-(-len(own) * 90 // 100) - 1],
                     ("a", 100): own[-1], ("b", 50): 5, ("b", 90): 5, ("b", 100): 4000}


def test_spellings_of_a_city_share_a_name(spark):
    accented = "São Paulo"
    rows = ["Recife"] * 3 + ["RECIFE", "Recife ", "re​cife", None, " ", "​", accented] + \
        [unicodedata.normalize("NFD", accented)] * 2 + ["sao \t　 paulo"]
    found = {r.city: (r.city_name, r.orders) for r in
             city_names(spark.createDataFrame([(r,) for r in rows], "city string")).collect()}
    assert {found[c][0] for c in ("Recife", "RECIFE", "Recife ", "re​cife")} == {"Recife"}
    assert {found[c][0] for c in (accented, "sao \t　 paulo")} == {unicodedata.normalize("NFD", accented)}
    assert found[" "] == found["​"] == (None, 1) and found["Recife"][1] == 3 and None not in found


def test_one_more_repeat_makes_files_unequal(spark):
    time = dt.datetime(2024, 5, 10)
    lines = {"b": ["x", "y", "y"], "a": ["y", "x", "y"], "c": ["x", "y", "y", "y"], "d": ["x", "x", "y"], "e": [None]}
    rows = [(line, *[None] * 14, name, time) for name, own in lines.items() for line in own]
    files = spark.createDataFrame([(name, time, "") for name in [*lines, "empty", "empty too"]],
                                  "source_file string, file_modified timestamp, header string")
    found = repeated_files(files, spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert [(r.source_file, r.first_file, r.n_rows) for r in found] == [("b", "a", 3)]
