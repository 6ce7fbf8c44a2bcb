"""Gold: the order fact, its dimensions and the per-minute rollup.

Every gold table derives from the current order state and the events table. The
fact is stored once and the dimensions and rollup are read from the stored
fact, so the join runs once per refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.money import exact_sum
from orderflow.schemas import FACT_COLUMNS, STATE_COLUMNS


def first_seen(events: DataFrame) -> DataFrame:
    """Earliest event time per order over all event types, as ``created_ts``."""
    return events.groupBy("order_id").agg(F.expr("min(event_ts) AS created_ts"))


def order_fact(state: DataFrame, events: DataFrame) -> DataFrame:
    """One row per state row, with the order's creation time (NULL without events).

    Both sides grow with the number of orders, so the join strategy is left to
    adaptive execution rather than forced to broadcast; the events side is
    aggregated to one row per order before it is shuffled.
    """
    return (state.select(*STATE_COLUMNS)
            .join(first_seen(events), "order_id", "left")
            .select(*FACT_COLUMNS))


def dim_city(fact: DataFrame, country: str = "BR") -> DataFrame:
    """Each distinct non-null city as exact text, with its country."""
    return fact.filter("city IS NOT NULL").select("city", F.lit(country).alias("country")).distinct()


def dim_merchant(fact: DataFrame) -> DataFrame:
    """Distinct (merchant, city) pairs; a NULL merchant is dropped, a NULL city kept.

    A merchant seen in several cities has several rows: the pair is the key.
    """
    return fact.filter("merchant_id IS NOT NULL").select("merchant_id", "city").distinct()


def orders_per_minute(fact: DataFrame) -> DataFrame:
    """Orders, gross total and average ticket per creation minute and city.

    Cancelled orders and NULL totals count as orders; NULL totals are left out
    of the sum and the mean. Minutes without orders have no row.
    """
    return (fact.filter("created_ts IS NOT NULL")
            .groupBy(F.expr("date_trunc('minute', created_ts) AS minute_ts"), "city")
            .agg(F.expr("count(1) AS orders_created"), exact_sum("total").alias("gross_total"),
                 F.expr("count(total) AS _priced"))
            .selectExpr("minute_ts", "city", "orders_created", "gross_total", "gross_total / _priced AS avg_ticket"))


def preview(rollup: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rollup rows by minute, then city with a NULL city first."""
    return rollup.orderBy(F.col("minute_ts").asc_nulls_first(),
                          F.col("city").asc_nulls_first()).limit(n)


def status_counts(state: DataFrame) -> DataFrame:
    """Orders per current status, largest first, ties by status."""
    return (state.groupBy("order_status").agg(F.count(F.lit(1)).alias("qtd"))
            .orderBy(F.col("qtd").desc(), F.col("order_status").asc_nulls_first()))


def merchant_multi_city(dim: DataFrame) -> DataFrame:
    """Merchants with two or more dimension rows, with their non-null cities sorted."""
    return (dim.groupBy("merchant_id")
            .agg(F.count(F.lit(1)).alias("n_cities"),
                 F.array_sort(F.collect_list("city")).alias("cities"))
            .filter(F.col("n_cities") >= 2))
