"""The jobs' results restated as single DuckDB queries, for testing.

Each constant is one SELECT over views named like the source tables
(``landing_events``, ``landing_files``, ``event_history``, ``order_state``) and
states what the job of the same name returns, computed by another engine. The
typing of landing text is written out with the same accepted patterns as
:mod:`orderflow.functions.parsing`, because DuckDB's own casts accept more
(``3.0`` as an integer, for instance).
"""

from __future__ import annotations


def _ts(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
            f"THEN timezone('UTC', try_strptime({x}, '%Y-%m-%dT%H:%M:%SZ')) END")


def _int(x: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({x}) AS INTEGER) END")


def _double(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, "
            f"'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') "
            f"THEN TRY_CAST(regexp_replace({x}, '[dDfF]$', '') AS DOUBLE) "
            f"WHEN regexp_full_match(lower({x}), 'nan|[+-]?inf|[+-]?infinity') "
            f"THEN TRY_CAST({x} AS DOUBLE) END")


_TYPED = f"""
typed AS (
  SELECT event_id, order_id, event_type, {_ts('event_ts')} AS event_ts,
         {_int('customer_id')} AS customer_id, {_int('merchant_id')} AS merchant_id,
         city, payment_method, order_status, {_int('items_count')} AS items_count,
         {_double('subtotal')} AS subtotal, {_double('delivery_fee')} AS delivery_fee,
         {_double('discount')} AS discount, {_double('total')} AS total,
         {_ts('updated_at')} AS updated_at, file_modified AS ingestion_ts, source_file
  FROM landing_events
),
bronze AS (
  SELECT * FROM typed
  WHERE event_id IS NOT NULL AND order_id IS NOT NULL AND event_ts IS NOT NULL
    AND order_status IS NOT NULL
)"""

_EVENT_COLS = ("event_id, event_type, order_id, event_ts, customer_id, merchant_id, city, "
               "payment_method, order_status, items_count, subtotal, delivery_fee, discount, "
               "total, updated_at, ingestion_ts, source_file")
_STATE_COLS = ("order_id, customer_id, merchant_id, city, payment_method, order_status, "
               "items_count, subtotal, delivery_fee, discount, total, last_event_type, "
               "last_event_ts, updated_at, ingestion_ts")
_FACT_COLS = ("order_id, customer_id, merchant_id, city, payment_method, order_status, "
              "created_ts, last_event_ts, items_count, subtotal, delivery_fee, discount, "
              "total, last_event_type, updated_at")


def _prefixed(prefix: str, cols: str) -> str:
    return ", ".join(f"{prefix}.{c.strip()}" for c in cols.split(","))


def _pick(cols: str) -> str:
    return ", ".join(f"CASE WHEN take THEN s_{c.strip()} ELSE t_{c.strip()} END AS {c.strip()}"
                     for c in cols.split(","))


def _side(prefix: str, cols: str, table: str) -> str:
    body = ", ".join(f"{c.strip()} AS {prefix}_{c.strip()}" for c in cols.split(","))
    return f"SELECT {body}, TRUE AS {prefix}__present FROM {table}"


_SOURCE = f"""{_TYPED},
source AS (
  SELECT {_EVENT_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY
      ingestion_ts DESC NULLS LAST, updated_at DESC NULLS LAST, event_ts DESC NULLS LAST,
      source_file DESC NULLS LAST, order_id DESC NULLS LAST, event_type DESC NULLS LAST,
      customer_id DESC NULLS LAST, merchant_id DESC NULLS LAST, city DESC NULLS LAST,
      payment_method DESC NULLS LAST, order_status DESC NULLS LAST,
      items_count DESC NULLS LAST, subtotal DESC NULLS LAST, delivery_fee DESC NULLS LAST,
      discount DESC NULLS LAST, total DESC NULLS LAST) AS rn
    FROM bronze) WHERE rn = 1
),
ev_plan AS (
  SELECT *, CASE WHEN t__present IS NULL THEN 'insert'
                 WHEN s__present IS NULL THEN 'absent'
                 WHEN coalesce(s_ingestion_ts >= t_ingestion_ts, FALSE) THEN 'update'
                 ELSE 'keep' END AS action
  FROM ({_side('t', _EVENT_COLS, 'event_history')}) t
  FULL OUTER JOIN ({_side('s', _EVENT_COLS, 'source')}) s ON t.t_event_id = s.s_event_id
),
merged AS (
  SELECT {_pick(_EVENT_COLS)}
  FROM (SELECT *, action IN ('insert', 'update') AS take FROM ev_plan)
)"""


def _latest(events: str, name: str) -> str:
    return f"""{name} AS (
  SELECT order_id, customer_id, merchant_id, city, payment_method, order_status,
         items_count, subtotal, delivery_fee, discount, total,
         event_type AS last_event_type, event_ts AS last_event_ts, updated_at, ingestion_ts
  FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
      updated_at DESC NULLS LAST, event_ts DESC NULLS LAST, ingestion_ts DESC NULLS LAST,
      length(event_id) DESC NULLS LAST, event_id DESC NULLS LAST) AS rn
    FROM {events} WHERE order_id IS NOT NULL) WHERE rn = 1
)"""


def _state_plan(guard: str) -> str:
    return f"""{_latest('merged', 'latest')},
st_plan AS (
  SELECT *, CASE WHEN t__present IS NULL THEN 'insert'
                 WHEN s__present IS NULL THEN 'absent'
                 WHEN coalesce({guard}, FALSE) THEN 'update'
                 ELSE 'keep' END AS action
  FROM ({_side('t', _STATE_COLS, 'order_state')}) t
  FULL OUTER JOIN ({_side('s', _STATE_COLS, 'latest')}) s ON t.t_order_id = s.s_order_id
),
new_state AS (
  SELECT {_pick(_STATE_COLS)}
  FROM (SELECT *, action IN ('insert', 'update') AS take FROM st_plan)
)"""


_GUARD = ("s_updated_at > t_updated_at OR "
          "(s_updated_at = t_updated_at AND s_ingestion_ts > t_ingestion_ts)")
_GUARD_NULL_OLDEST = ("s_updated_at > t_updated_at "
                      "OR (s_updated_at IS NOT NULL AND t_updated_at IS NULL) "
                      "OR (s_updated_at IS NOT DISTINCT FROM t_updated_at "
                      "AND s_ingestion_ts > t_ingestion_ts)")


def exact_sum_sql(x: str) -> str:
    return (f"CASE WHEN max(CASE WHEN {x} IS NOT NULL AND (isnan({x}) OR isinf({x})) "
            f"THEN 1 END) IS NOT NULL THEN sum({x}) "
            f"ELSE CAST(sum(TRY_CAST({x} AS DECIMAL(38,9))) AS DOUBLE) END")


def _fact(state: str, events: str) -> str:
    return f"""fact AS (
  SELECT {_prefixed('s', _FACT_COLS).replace('s.created_ts', 'f.created_ts')}
  FROM {state} s
  LEFT JOIN (SELECT order_id, min(event_ts) AS created_ts FROM {events} GROUP BY order_id) f
    ON s.order_id = f.order_id
)"""


_MINUTE = f"""minute AS (
  SELECT date_trunc('minute', created_ts) AS minute_ts, city,
         count(*) AS orders_created, {exact_sum_sql('total')} AS gross_total,
         {exact_sum_sql('total')} / count(total) AS avg_ticket
  FROM fact WHERE created_ts IS NOT NULL
  GROUP BY 1, 2
)"""


def _cents(x: str) -> str:
    return (f"CASE WHEN {x} IS NOT NULL AND NOT isnan({x}) AND NOT isinf({x}) "
            f"THEN round(TRY_CAST({x} AS DECIMAL(38,9)), 2) END")


BRONZE_PROFILE_SQL = f"""WITH {_TYPED}
SELECT count(*) AS total, min(event_ts) AS min_event, max(event_ts) AS max_event FROM bronze"""

BRONZE_REJECTS_SQL = f"""WITH {_TYPED}
SELECT l.event_id, l.event_type, l.event_ts, l.updated_at, l.order_id, l.customer_id,
       l.merchant_id, l.city, l.payment_method, l.items_count, l.subtotal, l.delivery_fee,
       l.discount, l.total, l.order_status, l.source_file, l.file_modified,
       CASE WHEN l.event_id IS NULL THEN 'missing_event_id'
            WHEN l.order_id IS NULL THEN 'missing_order_id'
            WHEN {_ts('l.event_ts')} IS NULL THEN 'bad_event_ts'
            WHEN l.order_status IS NULL THEN 'missing_order_status' END AS reason
FROM landing_events l
WHERE l.event_id IS NULL OR l.order_id IS NULL OR {_ts('l.event_ts')} IS NULL
   OR l.order_status IS NULL"""

INGEST_FILE_AUDIT_SQL = f"""WITH k AS (
  SELECT source_file, event_id, {_ts('event_ts')} AS ts,
         event_id IS NOT NULL AND order_id IS NOT NULL AND {_ts('event_ts')} IS NOT NULL
         AND order_status IS NOT NULL AS kept
  FROM landing_events
), per AS (
  SELECT source_file, count(*) AS rows_read, count(*) FILTER (WHERE kept) AS rows_kept,
         count(DISTINCT event_id) FILTER (WHERE kept) AS distinct_events,
         min(ts) FILTER (WHERE kept) AS min_event_ts, max(ts) FILTER (WHERE kept) AS max_event_ts
  FROM k GROUP BY source_file
)
SELECT f.source_file, f.file_modified, coalesce(p.rows_read, 0) AS rows_read,
       coalesce(p.rows_kept, 0) AS rows_kept,
       coalesce(p.rows_read, 0) - coalesce(p.rows_kept, 0) AS rows_rejected,
       coalesce(p.distinct_events, 0) AS distinct_events, p.min_event_ts, p.max_event_ts
FROM landing_files f LEFT JOIN per p ON f.source_file = p.source_file"""

LANDING_HEADER_CHECK_SQL = """SELECT source_file, file_modified, header,
  CASE WHEN header = 'event_id,event_type,order_id,event_ts,customer_id,merchant_id,city,payment_method,order_status,items_count,subtotal,delivery_fee,discount,total,updated_at'
       THEN 'reader' ELSE 'unknown' END AS layout
FROM landing_files
WHERE header IS DISTINCT FROM 'event_id,event_type,event_ts,updated_at,order_id,customer_id,merchant_id,city,payment_method,items_count,subtotal,delivery_fee,discount,total,order_status'"""

DUPLICATE_DELIVERIES_SQL = f"""WITH {_TYPED}
SELECT event_id, count(*) AS deliveries, count(DISTINCT source_file) AS files,
       min(ingestion_ts) AS first_arrival, max(ingestion_ts) AS last_arrival,
       count(DISTINCT row(order_id, event_type, event_ts, customer_id, merchant_id, city,
                          payment_method, order_status, items_count, subtotal, delivery_fee,
                          discount, total, updated_at)) AS versions
FROM bronze GROUP BY event_id HAVING count(*) >= 2"""

LATE_ARRIVALS_SQL = f"""WITH {_TYPED}
SELECT event_id, order_id, event_ts, ingestion_ts, source_file,
       CAST(floor((epoch_us(ingestion_ts) - epoch_us(event_ts)) / 1000000) AS BIGINT)
         AS lag_seconds
FROM bronze WHERE epoch_us(ingestion_ts) - epoch_us(event_ts) > CAST(3600 AS BIGINT) * 1000000"""


def _failures(field: str, typed: str) -> str:
    return (f"SELECT '{field}' AS column_name, {field} AS raw_value, source_file "
            f"FROM landing_events WHERE {field} IS NOT NULL AND ({typed}) IS NULL")


CAST_FAILURES_SQL = "SELECT column_name, raw_value, count(*) AS failures, " \
    "count(DISTINCT source_file) AS files FROM (" + " UNION ALL ".join(
        [_failures(f, _ts(f)) for f in ("event_ts", "updated_at")]
        + [_failures(f, _int(f)) for f in ("customer_id", "merchant_id", "items_count")]
        + [_failures(f, _double(f)) for f in ("subtotal", "delivery_fee", "discount", "total")]
    ) + ") GROUP BY column_name, raw_value"

SILVER_EVENTS_MERGE_SQL = f"WITH {_SOURCE} SELECT * FROM merged"

SILVER_EVENTS_REBUILD_SQL = f"WITH {_SOURCE} SELECT * FROM source"

EVENTS_MERGE_ACTIONS_SQL = f"""WITH {_SOURCE}
SELECT s_event_id AS event_id, action,
       action = 'update' AND (""" + " OR ".join(
    f"t_{c.strip()} IS DISTINCT FROM s_{c.strip()}" for c in _EVENT_COLS.split(",")[1:]
) + """) AS changed
FROM ev_plan WHERE action <> 'absent'"""

SILVER_STATE_REBUILD_SQL = f"WITH {_SOURCE}, {_latest('merged', 'latest')} SELECT * FROM latest"

SILVER_STATE_MERGE_SQL = f"WITH {_SOURCE}, {_state_plan(_GUARD)} SELECT * FROM new_state"

SILVER_STATE_MERGE_NULL_SAFE_SQL = (
    f"WITH {_SOURCE}, {_state_plan(_GUARD_NULL_OLDEST)} SELECT * FROM new_state")

STATE_MERGE_ACTIONS_SQL = (f"WITH {_SOURCE}, {_state_plan(_GUARD)} "
                           "SELECT s_order_id AS order_id, action FROM st_plan "
                           "WHERE action <> 'absent'")

STATE_AS_OF_SQL = (f"WITH {_SOURCE.replace('FROM bronze) WHERE rn = 1', "FROM bronze WHERE ingestion_ts <= TIMESTAMPTZ '2024-05-11 00:00:00+00') WHERE rn = 1")}, "
                   f"{_latest('merged', 'latest')} SELECT * FROM latest")

_COMPARED = ("event_type, order_id, event_ts, customer_id, merchant_id, city, payment_method, "
             "order_status, items_count, subtotal, delivery_fee, discount, total, updated_at")

EVENT_CORRECTIONS_SQL = f"""WITH {_SOURCE}, c AS (
  SELECT s_event_id AS event_id, list_filter([""" + ", ".join(
    f"CASE WHEN t_{c.strip()} IS DISTINCT FROM s_{c.strip()} THEN '{c.strip()}' END"
    for c in _COMPARED.split(",")
) + """], lambda x: x IS NOT NULL) AS changed, action = 'update' AS applied
  FROM ev_plan WHERE action IN ('update', 'keep')
)
SELECT * FROM c WHERE len(changed) > 0"""

ORDER_ID_CORRECTIONS_SQL = f"""WITH {_SOURCE}
SELECT s_event_id AS event_id, t_order_id AS old_order_id, s_order_id AS new_order_id,
       EXISTS (SELECT 1 FROM merged m WHERE m.order_id = p.t_order_id) AS old_order_has_events
FROM ev_plan p
WHERE action = 'update' AND t_order_id IS DISTINCT FROM s_order_id"""

CREATED_MINUTE_SHIFTS_SQL = f"""WITH {_SOURCE},
b AS (SELECT order_id, min(event_ts) AS before_ts FROM event_history GROUP BY order_id),
a AS (SELECT order_id, min(event_ts) AS after_ts FROM merged GROUP BY order_id)
SELECT b.order_id, before_ts, after_ts,
       date_trunc('minute', before_ts) IS DISTINCT FROM date_trunc('minute', after_ts)
         AS minute_changed
FROM b JOIN a ON a.order_id = b.order_id
WHERE before_ts IS DISTINCT FROM after_ts"""

TIED_LATEST_EVENTS_SQL = """SELECT order_id, count(*) AS tied,
       list_sort(list(DISTINCT order_status)) AS statuses
FROM (SELECT *, rank() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
        event_ts DESC NULLS LAST, ingestion_ts DESC NULLS LAST) AS r FROM event_history)
WHERE r = 1 GROUP BY order_id HAVING count(*) >= 2"""

FROZEN_STATE_ROWS_SQL = """WITH f AS (SELECT order_id, order_status, last_event_ts
                                        FROM order_state WHERE updated_at IS NULL),
top AS (
  SELECT order_id, order_status FROM (
    SELECT e.*, row_number() OVER (PARTITION BY e.order_id ORDER BY
      updated_at DESC NULLS LAST, event_ts DESC NULLS LAST, ingestion_ts DESC NULLS LAST,
      length(event_id) DESC NULLS LAST, event_id DESC NULLS LAST) AS rn
    FROM event_history e) WHERE rn = 1
)
SELECT f.order_id, f.order_status, f.last_event_ts,
       (SELECT count(*) FROM event_history e
         WHERE e.order_id = f.order_id AND e.event_ts > f.last_event_ts) AS newer_events,
       t.order_status AS latest_status
FROM f LEFT JOIN top t ON t.order_id = f.order_id"""

STATE_WITHOUT_EVENTS_SQL = """SELECT order_id, order_status, last_event_ts, updated_at
FROM order_state s
WHERE NOT EXISTS (SELECT 1 FROM event_history e WHERE e.order_id = s.order_id)"""

ORDERS_LATEST_SQL = f"WITH {_latest('event_history', 'latest')} SELECT * FROM latest"

ORDER_FIRST_SEEN_SQL = """SELECT order_id, min(event_ts) AS created_ts FROM event_history
GROUP BY order_id"""

STATUS_FIRST_REACHED_SQL = """SELECT order_id, order_status, min(event_ts) AS first_ts,
       count(*) AS events
FROM event_history GROUP BY order_id, order_status"""

STATUS_COUNTS_SQL = """SELECT order_status, count(*) AS qtd FROM order_state
GROUP BY order_status ORDER BY qtd DESC, order_status ASC NULLS FIRST"""

STATUS_TRANSITIONS_SQL = """WITH o AS (
  SELECT event_id, order_id, event_ts, order_status,
         lag(order_status) OVER w AS previous_status, row_number() OVER w AS rn
  FROM event_history
  WINDOW w AS (PARTITION BY order_id ORDER BY event_ts, length(event_id), event_id)
), p AS (
  SELECT *, list_position(['PLACED', 'CONFIRMED', 'PREPARING', 'DISPATCHED', 'DELIVERED'],
                          previous_status) AS step FROM o
)
SELECT event_id, order_id, event_ts, order_status, previous_status,
  CASE WHEN rn = 1 THEN 'first'
       WHEN step BETWEEN 1 AND 4 AND order_status =
            ['PLACED', 'CONFIRMED', 'PREPARING', 'DISPATCHED', 'DELIVERED'][step + 1]
         THEN 'advance'
       WHEN order_status = 'CANCELLED' AND step >= 1 AND previous_status <> 'DELIVERED'
         THEN 'cancel'
       WHEN (order_status = 'DELIVERED' AND previous_status = 'DELIVERED')
         OR (order_status = 'CANCELLED' AND previous_status = 'CANCELLED')
         THEN 'terminal_repeat'
       ELSE 'invalid' END AS transition
FROM p"""

TOTAL_RECONCILIATION_SQL = f"""WITH c AS (
  SELECT *, {_cents('subtotal')} + {_cents('delivery_fee')} - {_cents('discount')} AS exp,
         {_cents('total')} AS tot
  FROM event_history
)
SELECT event_id, order_id, subtotal, delivery_fee, discount, total,
       CAST(exp AS DOUBLE) AS expected_total,
       CASE WHEN exp IS NULL OR tot IS NULL THEN NULL ELSE tot = exp END AS total_ok
FROM c"""

GOLD_ORDERS_FACT_SQL = f"WITH {_fact('order_state', 'event_history')} SELECT * FROM fact"

GOLD_DIM_CITY_SQL = (f"WITH {_fact('order_state', 'event_history')} "
                     "SELECT DISTINCT city, 'BR' AS country FROM fact WHERE city IS NOT NULL")

GOLD_DIM_MERCHANT_SQL = (f"WITH {_fact('order_state', 'event_history')} "
                         "SELECT DISTINCT merchant_id, city FROM fact "
                         "WHERE merchant_id IS NOT NULL")

GOLD_ORDERS_MINUTE_SQL = f"WITH {_fact('order_state', 'event_history')}, {_MINUTE} SELECT * FROM minute"

ROLLUP_PREVIEW_SQL = (f"WITH {_fact('order_state', 'event_history')}, {_MINUTE} "
                      "SELECT * FROM minute ORDER BY minute_ts ASC NULLS FIRST, "
                      "city ASC NULLS FIRST LIMIT 20")

MERCHANT_MULTI_CITY_SQL = f"""WITH {_fact('order_state', 'event_history')},
d AS (SELECT DISTINCT merchant_id, city FROM fact WHERE merchant_id IS NOT NULL)
SELECT merchant_id, count(*) AS n_cities, list_sort(list(city) FILTER (WHERE city IS NOT NULL))
       AS cities
FROM d GROUP BY merchant_id HAVING count(*) >= 2"""


# Building blocks for restating composite jobs elsewhere.
BRONZE_CTE = _TYPED
EVENTS_MERGE_CTE = _SOURCE
MINUTE_CTE = _MINUTE
STATE_GUARD = _GUARD


def state_merge_cte(guard: str = _GUARD) -> str:
    return _state_plan(guard)


def fact_cte(state: str, events: str) -> str:
    return _fact(state, events)
