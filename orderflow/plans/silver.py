"""Silver: the deduplicated events table and the current state per order.

``events`` keeps one row per event_id, the last delivery winning. ``state``
keeps one row per order_id, the newest version winning under a guard, with no
history (SCD type 1). Both are upserts written to a new table version.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.latest import EVENT_DEDUP_ORDER, NEWEST_EVENT_ORDER, latest_per_key
from orderflow.operators.upsert import (NEWER_OR_SAME_LOAD, NEWER_VERSION, NEWER_VERSION_NULL_OLDEST,
                                        kept_from_few, merge_plan, unique_source, upsert, upsert_in_place, written_by_few)
from orderflow.schemas import EVENT_COLUMNS, ORDER_PAYLOAD, STATE_COLUMNS
from orderflow.sources.tables import DEALT, Lake, dealt_by_range, key_range

log = logging.getLogger("orderflow")

EVENTS_TABLE = "silver_orders_events"
STATE_TABLE = "silver_orders_state"
# Storage keys: every merge joins the stored table on these.
EVENTS_KEY = "event_id"
STATE_KEY = "order_id"
#: Up to so many rows are sent to every task of a merge, so that the stored table needn't be shuffled.
FEW_ROWS = 500_000


def dedup_events(bronze: DataFrame) -> DataFrame:
    """One bronze row per event_id: the last delivery, every tie broken."""
    return latest_per_key(bronze, "event_id", EVENT_DEDUP_ORDER).select(*EVENT_COLUMNS)


def dealt_events(lake: Lake, bronze: DataFrame) -> DataFrame:
    """The rows of :func:`dedup_events`, dealt to tasks as the lake stores its events, so a merge needn't shuffle them."""
    dealt = dealt_by_range(bronze, EVENTS_KEY, lake.part_bits)
    return latest_per_key(dealt, ", ".join([*DEALT, EVENTS_KEY]), EVENT_DEDUP_ORDER).select(*DEALT, *EVENT_COLUMNS)


def merge_events(target: DataFrame, source: DataFrame, inserted: str | None = None) -> DataFrame:
    """Upsert deduplicated deliveries into the events table; a not-older load wins."""
    return upsert(target.select(*EVENT_COLUMNS), source.select(*EVENT_COLUMNS),
                  ["event_id"], EVENT_COLUMNS, NEWER_OR_SAME_LOAD, inserted=inserted)


def latest_orders(events: DataFrame) -> DataFrame:
    """Each non-null order's newest event, shaped as a state row."""
    top = latest_per_key(events.filter("order_id IS NOT NULL"), "order_id", NEWEST_EVENT_ORDER)
    return top.selectExpr("order_id", *ORDER_PAYLOAD, "event_type AS last_event_type",
                          "event_ts AS last_event_ts", "updated_at", "ingestion_ts")


def state_guard(null_safe: bool):
    return NEWER_VERSION_NULL_OLDEST if null_safe else NEWER_VERSION


def merge_state(target: DataFrame, source: DataFrame, null_safe: bool = False,
                inserted: str | None = None) -> DataFrame:
    """Upsert newest events into the state table under the version guard.

    By default a NULL version never compares, so a state row holding NULL
    ``updated_at`` is frozen; ``null_safe`` counts NULL as the oldest version.
    """
    return upsert(target.select(*STATE_COLUMNS), source.select(*STATE_COLUMNS),
                  ["order_id"], STATE_COLUMNS, state_guard(null_safe), inserted=inserted)


def events_merge_actions(target: DataFrame, source: DataFrame) -> DataFrame:
    """Per source event: inserted, updated or kept, and whether an update changed it."""
    plan = merge_plan(target, source, ["event_id"], EVENT_COLUMNS, NEWER_OR_SAME_LOAD, how="right_outer")
    same = " AND ".join(f"t_{c} <=> s_{c}" for c in EVENT_COLUMNS if c != "event_id")
    return plan.selectExpr("s_event_id AS event_id", "_action AS action",
                           f"_action = 'update' AND NOT ({same}) AS changed")


def state_merge_actions(target: DataFrame, source: DataFrame,
                        null_safe: bool = False) -> DataFrame:
    """Per source order: inserted, updated or kept by the state upsert."""
    plan = merge_plan(target, source, ["order_id"], STATE_COLUMNS, state_guard(null_safe), how="right_outer")
    return plan.selectExpr("s_order_id AS order_id", "_action AS action")


def touched_orders(before: DataFrame, after: DataFrame, event_ids: DataFrame) -> DataFrame:
    """Orders that some event ids belong to in the events table before or after a merge."""
    return (before.select("event_id", "order_id").unionByName(after.select("event_id", "order_id"))
            .join(event_ids, "event_id", "left_semi")
            .filter("order_id IS NOT NULL").select("order_id").distinct())


def _merged_in_place(lake: Lake, target: DataFrame, source: DataFrame, key: str, columns: Sequence[str], guard: str,
                     inserted: str | None = None) -> DataFrame:
    """The upsert of two sides that are each shuffled once, into the tasks that write their parts."""
    sides = [dealt_by_range(side, key, lake.part_bits) for side in (target.select(*columns), source)]
    return upsert_in_place(*sides, [key], columns, guard, DEALT, inserted)


def merge_into_parts(lake: Lake, table: str, key: str, columns: Sequence[str], guard: str, source: DataFrame,
                     keys: DataFrame) -> DataFrame:
    """Merge ``source`` into those parts of a stored table that hold ``keys``, and publish them.

    Where ``keys`` are few, only parts with updated rows are written anew. New
    rows are added to the other parts.
    """
    split_by, parts = key_range(key, lake.part_bits), lake.parts_of(table, keys)
    target = lake.read(lake.current[table], parts)
    if keys.count() > FEW_ROWS:
        merged = _merged_in_place(lake, target, source, key, columns, guard, "_inserted")
        return lake.replace_parts(table, merged, F.col("key_range"), parts, "_inserted", in_place=True)
    few = unique_source(source.select(*columns), [key]).persist()
    written = written_by_few(target, few, [key], columns, guard, "_inserted").persist()
    try:
        updated = lake.parts_of(table, written.filter("NOT _inserted").select(key)) | lake.crowded_parts(table)
        kept = kept_from_few(lake.read(lake.current[table], updated), few, [key], columns, guard)
        merged = kept.selectExpr("*", "false AS _inserted").unionByName(written.hint("rebalance", key))
        return lake.replace_parts(table, merged, split_by, updated, "_inserted", in_place=True)
    finally:
        written.unpersist()
        few.unpersist()


def publish_events(lake: Lake, initial: DataFrame | None, source: DataFrame,
                   event_ids: DataFrame | None = None) -> DataFrame:
    """Merge ``source`` into the lake's events table and publish it.

    The first merge starts from ``initial`` and writes the whole table. Later
    ones read and write only the parts that hold ``event_ids``, a cheaper way to
    the ids of ``source`` where there is one.
    """
    if EVENTS_TABLE not in lake.current:
        merged = _merged_in_place(lake, initial, source, EVENTS_KEY, EVENT_COLUMNS, NEWER_OR_SAME_LOAD)
        stored = lake.replace_parts(EVENTS_TABLE, merged, F.col("key_range"), in_place=True)
    else:
        stored = merge_into_parts(lake, EVENTS_TABLE, EVENTS_KEY, EVENT_COLUMNS, NEWER_OR_SAME_LOAD, source,
                                  source.select(EVENTS_KEY) if event_ids is None else event_ids)
    log.info("events: %d rows", lake.current[EVENTS_TABLE]["rows"])
    return stored


def publish_state(lake: Lake, initial: DataFrame | None, source: DataFrame, null_safe: bool = False,
                  order_ids: DataFrame | None = None) -> DataFrame:
    """Merge ``source`` into the lake's order state and publish it, like :func:`publish_events`."""
    if STATE_TABLE not in lake.current:
        merged = _merged_in_place(lake, initial, source, STATE_KEY, STATE_COLUMNS, state_guard(null_safe))
        stored = lake.replace_parts(STATE_TABLE, merged, F.col("key_range"), in_place=True)
    else:
        stored = merge_into_parts(lake, STATE_TABLE, STATE_KEY, STATE_COLUMNS, state_guard(null_safe), source,
                                  source.select(STATE_KEY) if order_ids is None else order_ids)
    log.info("orders: %d rows", lake.current[STATE_TABLE]["rows"])
    return stored
