"""Newest row per key.

Both silver steps keep one row per key: the events table the last delivery of
each event_id, the state table the newest event of each order. A plain
``dropDuplicates`` keeps an arbitrary row, so the winner is chosen by an
explicit ranking with every tie broken. Spark plans the rank-1 filter as a
``WindowGroupLimit`` on both sides of the shuffle, so a hot key is cut down to
one row per map task before it moves. Merges into stored tables deal their rows
out by id ranges first, where this cut comes after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Delivery ranking of the events table: newest load, then version and event
# time, then file, then the payload in bronze column order.
EVENT_DEDUP_ORDER = (
    "ingestion_ts", "updated_at", "event_ts", "source_file", "order_id",
    "event_type", "customer_id", "merchant_id", "city", "payment_method",
    "order_status", "items_count", "subtotal", "delivery_fee", "discount", "total",
)


# Newest version, then event time, then load time, then the longer and larger id.
NEWEST_EVENT_ORDER = ("updated_at", "event_ts", "ingestion_ts", "length(event_id)", "event_id")


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The row of each key that comes first by ``order``, all descending with NULLs last.

    The ranking is given as SQL text: building it column by column takes longer
    than a small batch needs to run.
    """
    ranking = ", ".join(f"{expression} DESC NULLS LAST" for expression in order)
    rank = f"row_number() OVER (PARTITION BY {key} ORDER BY {ranking}) AS _rank"
    return df.selectExpr("*", rank).filter("_rank = 1").drop("_rank")
