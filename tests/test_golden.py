"""A small hand-checked case through bronze, silver and gold."""

import datetime as dt

from orderflow.operators.bronze import bronze_rows
from orderflow.operators.marts import dim_city, dim_merchant, order_fact, orders_per_minute
from orderflow.plans import silver as S
from orderflow.schemas import EVENT_SCHEMA, RAW_SCHEMA, STATE_SCHEMA, WRITER_LAYOUT

B1 = dt.datetime(2024, 2, 1, 1, tzinfo=dt.timezone.utc)
B2 = dt.datetime(2024, 2, 1, 2, tzinfo=dt.timezone.utc)

# Made-up events for the test: (batch, event, order, status, time, merchant, city, total)
ROWS = [
    (B1, "e-000001", "o-1", "PLACED", "10:00:05", "5001", "Santos", "50"),
    (B1, "e-000002", "o-1", "CONFIRMED", "10:00:05", "5001", "Santos", "50"),
    (B1, "e-000003", "o-2", "PLACED", "10:00:59", "5001", "Santos", "30"),
    (B1, "e-000006", "o-3", "CONFIRMED", "10:02:00", "5001", "Osasco", "20"),
    (B1, "e-000007", "o-4", "PLACED", "10:00:30", "5002", "Santos", None),
    (B1, "e-000008", "o-5", "PLACED", "10:01:00", None, None, "10"),
    (B2, "e-000003", "o-2", "PLACED", "10:00:59", "5001", "Santos", "30"),
    (B2, "e-000004", "o-2", "CANCELLED", "10:03:00", "5001", "Santos", "30"),
    (B2, "e-000005", "o-3", "PLACED", "10:01:10", "5001", "Osasco", "20"),
]


def raw(spark, batches):
    out = []
    for b, eid, oid, status, time, merchant, city, total in ROWS:
        if b not in batches:
            continue
        ts = f"2024-01-01T{time}Z"
        row = dict.fromkeys(WRITER_LAYOUT) | dict(
            event_id=eid, event_type="CREATED", event_ts=ts, updated_at=ts, order_id=oid,
            merchant_id=merchant, city=city, total=total, order_status=status)
        out.append(tuple(row[c] for c in WRITER_LAYOUT) + (f"batch_{b.hour}", b))
    return spark.createDataFrame(out, RAW_SCHEMA)


def rebuild(spark, batches):
    events = S.merge_events(spark.createDataFrame([], EVENT_SCHEMA),
                            S.dedup_events(bronze_rows(raw(spark, batches))))
    state = S.merge_state(spark.createDataFrame([], STATE_SCHEMA), S.latest_orders(events))
    return events, state, order_fact(state, events)


def test_golden_case(spark):
    events, state, fact = rebuild(spark, {B1, B2})
    assert events.count() == 8
    assert {r.order_id: r.order_status for r in state.collect()} == {
        "o-1": "CONFIRMED", "o-2": "CANCELLED", "o-3": "CONFIRMED", "o-4": "PLACED",
        "o-5": "PLACED"}
    assert sorted(r.city for r in dim_city(fact).collect()) == ["Osasco", "Santos"]
    assert sorted((r.merchant_id, r.city) for r in dim_merchant(fact).collect()) == [
        (5001, "Osasco"), (5001, "Santos"), (5002, "Santos")]
    got = sorted((r.minute_ts.strftime("%H:%M"), r.city or "", r.orders_created,
                  r.gross_total, r.avg_ticket) for r in orders_per_minute(fact).collect())
    assert got == [("10:00", "Santos", 3, 80.0, 40.0), ("10:01", "", 1, 10.0, 10.0),
                   ("10:01", "Osasco", 1, 20.0, 20.0)]


def test_first_batch_puts_osasco_at_its_later_minute(spark):
    _, _, fact = rebuild(spark, {B1})
    minutes = {(r.city, r.minute_ts.strftime("%H:%M")) for r in orders_per_minute(fact).collect()}
    assert ("Osasco", "10:02") in minutes
