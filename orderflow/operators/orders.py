"""Orders over time: their versions, how long they took, how many are under way, who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.money import exact_sum
from orderflow.operators.latest import NEWEST_EVENT_ORDER
from orderflow.operators.quantiles import exact_percentiles
from orderflow.operators.sequence import equal_runs
from orderflow.schemas import CANCELLED, DELIVERED, ORDER_PAYLOAD


def state_history(events: DataFrame, hot_rows: int = 1_000_000) -> DataFrame:
    """Every version of each order's content with the time span in which it held.

    The order state keeps an order's newest event only; here each run of events
    with equal content is a version. It holds from the version time of its first
    event until that of the next version. All of an order's versions are found in
    one task, so events are shuffled once. Only orders with more than ``hot_rows``
    events are split across tasks.
    """
    known = events.filter("order_id IS NOT NULL")
    hot = known.groupBy("order_id").agg(F.expr("count(1) AS _n")).filter(f"_n > {hot_rows}").select("order_id")
    # Few orders can have so many events.
    return _whole_orders(known.join(F.broadcast(hot), "order_id", "left_anti")).unionByName(
        _split_orders(known.join(F.broadcast(hot), "order_id", "left_semi"), hot_rows))


def _whole_orders(events: DataFrame) -> DataFrame:
    """The versions of orders whose events fit in one task."""
    order = f"(PARTITION BY order_id ORDER BY {', '.join(f'{c} ASC NULLS FIRST' for c in NEWEST_EVENT_ORDER)})"
    placed = events.selectExpr(
        "order_id", *ORDER_PAYLOAD, "updated_at", f"row_number() OVER {order} AS _place",
        *[f"lag({c}) OVER {order} AS _{c}" for c in ORDER_PAYLOAD], "count(1) OVER (PARTITION BY order_id) AS _events")
    same = " AND ".join(f"{c} <=> _{c}" for c in ORDER_PAYLOAD)
    along = "(PARTITION BY order_id ORDER BY _place)"
    return placed.filter(f"_place = 1 OR NOT ({same})").selectExpr(
        "order_id", f"bigint(row_number() OVER {along}) AS version", *ORDER_PAYLOAD, "updated_at AS valid_from",
        f"lead(updated_at) OVER {along} AS valid_to", f"lead(_place) OVER {along} IS NULL AS is_current",
        f"coalesce(lead(_place) OVER {along}, _events + 1) - _place AS events")


def _split_orders(events: DataFrame, hot_rows: int) -> DataFrame:
    """The versions of orders with so many events that each is spread over many tasks."""
    runs = equal_runs(events, "order_id", NEWEST_EVENT_ORDER, ORDER_PAYLOAD, hot_rows=hot_rows)
    ranking = ", ".join(f"{c} IS NOT NULL, {c}" for c in NEWEST_EVENT_ORDER)
    first = f"min_by(struct({', '.join(ORDER_PAYLOAD)}, updated_at), struct({ranking})) AS first"
    versions = runs.groupBy("order_id", F.col("_run").alias("version")).agg(
        F.expr(first), F.expr("count(1) AS events"))
    # A version ends where the next one starts; joining them by number keeps a busy order spread out.
    following = versions.selectExpr("order_id", "version - 1 AS version", "first.updated_at AS valid_to", "true AS more")
    return versions.join(following, ["order_id", "version"], "left").selectExpr(
        "order_id", "version", *[f"first.{c}" for c in ORDER_PAYLOAD], "first.updated_at AS valid_from",
        "valid_to", "more IS NULL AS is_current", "events")


def lifecycle_durations(events: DataFrame) -> DataFrame:
    """Per order, when it was placed and finished, how it ended, and the whole seconds in between.

    An order that was both delivered and cancelled ended with whichever came first.
    """
    times = events.groupBy("order_id").agg(*[
        F.expr(f"min(event_ts) FILTER (WHERE order_status = '{status}') AS {name}")
        for status, name in (("PLACED", "placed_ts"), (DELIVERED, "_delivered"), (CANCELLED, "_cancelled"))])
    return (times.selectExpr("order_id", "placed_ts", "least(_delivered, _cancelled) AS finished_ts", "_delivered")
            .selectExpr("order_id", "placed_ts",
                        f"CASE WHEN _delivered = finished_ts THEN '{DELIVERED}' "
                        f"WHEN finished_ts IS NOT NULL THEN '{CANCELLED}' END AS outcome",
                        "finished_ts",
                        "floor((unix_micros(finished_ts) - unix_micros(placed_ts)) / 1000000) AS duration_seconds"))


def merchant_minutes(fact: DataFrame) -> DataFrame:
    """Orders and gross total per creation minute and merchant; an unknown merchant is a group of its own.

    Rows are summed up before they are shuffled, so a merchant with a large share
    of all orders sends one row per minute and task.
    """
    return (fact.filter("created_ts IS NOT NULL")
            .groupBy(F.expr("date_trunc('minute', created_ts) AS minute_ts"), "merchant_id")
            .agg(F.expr("count(1) AS orders_created"), exact_sum("total").alias("gross_total")))


def merchant_performance(fact: DataFrame, durations: DataFrame) -> DataFrame:
    """Per merchant: orders, how many were delivered and cancelled, revenue and delivery times."""
    fact = fact.filter("merchant_id IS NOT NULL")
    totals = fact.groupBy("merchant_id").agg(
        F.expr("count(1) AS orders"), F.expr(f"count_if(order_status = '{DELIVERED}') AS delivered"),
        F.expr(f"count_if(order_status = '{CANCELLED}') AS cancelled"), exact_sum("total").alias("gross_total"))
    delivered = fact.select("order_id", "merchant_id").join(
        durations.filter(f"outcome = '{DELIVERED}'").select("order_id", "duration_seconds"), "order_id")
    times = (exact_percentiles(delivered, "merchant_id", "duration_seconds", (50, 90)).groupBy("merchant_id")
             .agg(F.expr("max(duration_seconds) FILTER (WHERE percent = 50) AS median_seconds"),
                  F.expr("max(duration_seconds) FILTER (WHERE percent = 90) AS p90_seconds")))
    return totals.join(times, "merchant_id", "left").selectExpr(
        "merchant_id", "orders", "delivered", "cancelled", "cancelled / orders AS cancel_rate", "gross_total",
        "median_seconds", "p90_seconds")


def open_orders(fact: DataFrame, durations: DataFrame) -> DataFrame:
    """Per city and minute with a change: orders opened and closed, and how many are then in progress."""
    spans = fact.filter("created_ts IS NOT NULL").select("order_id", "city", "created_ts").join(
        durations.select("order_id", "finished_ts"), "order_id", "left")
    changes = spans.selectExpr("city", "inline(array(struct(created_ts AS at, 1 AS opened, 0 AS closed), "
                                       "struct(finished_ts AS at, 0 AS opened, 1 AS closed)))")
    minutes = (changes.filter("at IS NOT NULL").groupBy(F.expr("date_trunc('minute', at) AS minute_ts"), "city")
               .agg(F.expr("sum(opened) AS opened"), F.expr("sum(closed) AS closed")))
    return minutes.selectExpr(
        "*", "sum(opened - closed) OVER (PARTITION BY city ORDER BY minute_ts) AS open_orders")


def customer_retention(fact: DataFrame) -> DataFrame:
    """How many customers order again, by the day of their first order and the days since then."""
    days = (fact.filter("customer_id IS NOT NULL AND created_ts IS NOT NULL")
            .groupBy("customer_id", F.expr("to_date(created_ts) AS day")).agg(F.expr("count(1) AS orders")))
    cohorts = days.selectExpr("*", "min(day) OVER (PARTITION BY customer_id) AS cohort_day")
    active = (cohorts.groupBy("cohort_day", F.expr("datediff(day, cohort_day) AS day_number"))
              .agg(F.expr("count(1) AS active"), F.expr("sum(orders) AS orders")))
    # All customers of a cohort ordered on its first day. There is one row per cohort and day.
    return active.selectExpr(
        "cohort_day", "day_number",
        "max(CASE WHEN day_number = 0 THEN active END) OVER (PARTITION BY cohort_day) AS customers", "active", "orders",
    ).withColumn("retention", F.expr("active / customers"))
