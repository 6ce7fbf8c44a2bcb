"""Plain-Python statement of the refresh semantics, for small inputs.

Rows are dicts keyed by column name; timestamps are datetimes and NULL is None.
"""

from __future__ import annotations

from collections import defaultdict

from orderflow.operators.latest import EVENT_DEDUP_ORDER
from orderflow.schemas import ORDER_PAYLOAD


def _desc_key(row, cols):
    """Sort key putting the first row under DESC NULLS LAST first (use with max)."""
    key = []
    for c in cols:
        v = row[c]
        key.append((v is not None, v if v is not None else 0))
    return tuple(key)


def dedup(rows):
    best = {}
    for r in rows:
        k = _desc_key(r, EVENT_DEDUP_ORDER)
        if r["event_id"] not in best or k > best[r["event_id"]][0]:
            best[r["event_id"]] = (k, r)
    return {eid: r for eid, (k, r) in best.items()}


def merge_events(events: dict, source: dict) -> dict:
    out = dict(events)
    for eid, s in source.items():
        t = out.get(eid)
        if t is None or s["ingestion_ts"] >= t["ingestion_ts"]:
            out[eid] = s
    return out


def _latest_key(r):
    return (_desc_key(r, ("updated_at", "event_ts", "ingestion_ts"))
            + ((True, len(r["event_id"])), (True, r["event_id"])))


def latest(events: dict, orders=None) -> dict:
    best = {}
    for r in events.values():
        o = r["order_id"]
        if o is None or (orders is not None and o not in orders):
            continue
        if o not in best or _latest_key(r) > _latest_key(best[o]):
            best[o] = r
    return {o: dict({c: r[c] for c in ORDER_PAYLOAD}, order_id=o,
                    last_event_type=r["event_type"], last_event_ts=r["event_ts"],
                    updated_at=r["updated_at"], ingestion_ts=r["ingestion_ts"])
            for o, r in best.items()}


def _guard(t, s):
    su, tu = s["updated_at"], t["updated_at"]
    if su is None or tu is None:
        return False
    return su > tu or (su == tu and s["ingestion_ts"] > t["ingestion_ts"])


def merge_state(state: dict, source: dict) -> dict:
    out = dict(state)
    for o, s in source.items():
        t = out.get(o)
        if t is None or _guard(t, s):
            out[o] = s
    return out


def apply_batches(events: dict, state: dict, batches):
    """Merge each batch of bronze rows in turn, re-ranking the touched orders."""
    for rows in batches:
        source = dedup(rows)
        touched = {events[e]["order_id"] for e in source if e in events}
        events = merge_events(events, source)
        touched |= {events[e]["order_id"] for e in source}
        state = merge_state(state, latest(events, touched))
    return events, state


def minute_rollup(events: dict, state: dict):
    first = {}
    for r in events.values():
        o = r["order_id"]
        if o is not None and (o not in first or r["event_ts"] < first[o]):
            first[o] = r["event_ts"]
    groups = defaultdict(list)
    for o, s in state.items():
        created = first.get(o)
        if created is not None:
            groups[(created.replace(second=0, microsecond=0), s["city"])].append(s["total"])
    out = []
    for (minute, city), totals in groups.items():
        priced = [t for t in totals if t is not None]
        gross = round(sum(priced), 6) if priced else None
        out.append((minute, city, len(totals), gross,
                    None if gross is None else gross / len(priced)))
    return out
