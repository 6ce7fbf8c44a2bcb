"""DuckDB restatements of the jobs on orders over time, for testing."""

from orderflow.plans.sql_restatements import EVENTS_MERGE_CTE, exact_sum_sql, fact_cte, state_merge_cte

_CONTENT = ("customer_id, merchant_id, city, payment_method, order_status, items_count, subtotal, "
            "delivery_fee, discount, total")
_FACT = fact_cte("order_state", "event_history")

_DURATIONS = """times AS (
  SELECT order_id, min(event_ts) FILTER (WHERE order_status = 'PLACED') AS placed_ts,
         min(event_ts) FILTER (WHERE order_status = 'DELIVERED') AS d,
         min(event_ts) FILTER (WHERE order_status = 'CANCELLED') AS c
  FROM event_history GROUP BY order_id
),
ended AS (
  SELECT order_id, placed_ts, CASE WHEN d <= c OR (d IS NOT NULL AND c IS NULL) THEN 'DELIVERED'
                                   WHEN c IS NOT NULL THEN 'CANCELLED' END AS outcome, d, c
  FROM times
),
durations AS (
  SELECT order_id, placed_ts, outcome, CASE outcome WHEN 'DELIVERED' THEN d WHEN 'CANCELLED' THEN c END AS finished_ts,
         CAST(floor((epoch_us(CASE outcome WHEN 'DELIVERED' THEN d WHEN 'CANCELLED' THEN c END)
                     - epoch_us(placed_ts)) / 1000000.0) AS BIGINT) AS duration_seconds
  FROM ended
)"""

ORDER_LIFECYCLE_DURATIONS_SQL = f"WITH {_DURATIONS} SELECT * FROM durations"

ORDER_STATE_HISTORY_SQL = f"""WITH {EVENTS_MERGE_CTE},
placed AS (
  SELECT *, row_number() OVER o AS place, lag(ROW({_CONTENT})) OVER o AS before, ROW({_CONTENT}) AS content
  FROM merged
  WINDOW o AS (PARTITION BY order_id ORDER BY updated_at NULLS FIRST, event_ts NULLS FIRST,
               ingestion_ts NULLS FIRST, length(event_id), event_id)
),
numbered AS (
  SELECT *, sum(CASE WHEN place = 1 OR content IS DISTINCT FROM before THEN 1 ELSE 0 END)
            OVER (PARTITION BY order_id ORDER BY place) AS version
  FROM placed
),
versions AS (
  SELECT order_id, version, min(place) AS place, count(*) AS events FROM numbered GROUP BY order_id, version
)
SELECT v.order_id, CAST(v.version AS BIGINT) AS version, {_CONTENT}, n.updated_at AS valid_from,
       lead(n.updated_at) OVER w AS valid_to, lead(v.version) OVER w IS NULL AS is_current, v.events
FROM versions v JOIN numbered n ON v.order_id = n.order_id AND v.place = n.place
WINDOW w AS (PARTITION BY v.order_id ORDER BY v.version)"""

MERCHANT_MINUTE_ROLLUP_SQL = f"""WITH {_FACT}
SELECT date_trunc('minute', created_ts) AS minute_ts, merchant_id, count(*) AS orders_created,
       {exact_sum_sql('total')} AS gross_total
FROM fact WHERE created_ts IS NOT NULL GROUP BY 1, 2"""

GOLD_MERCHANT_PERFORMANCE_SQL = f"""WITH {_FACT}, {_DURATIONS}
SELECT merchant_id, count(*) AS orders, count(*) FILTER (WHERE order_status = 'DELIVERED') AS delivered,
       count(*) FILTER (WHERE order_status = 'CANCELLED') AS cancelled,
       count(*) FILTER (WHERE order_status = 'CANCELLED') / count(*) AS cancel_rate,
       {exact_sum_sql('total')} AS gross_total,
       quantile_disc(duration_seconds, 0.5) FILTER (WHERE outcome = 'DELIVERED') AS median_seconds,
       quantile_disc(duration_seconds, 0.9) FILTER (WHERE outcome = 'DELIVERED') AS p90_seconds
FROM fact LEFT JOIN durations USING (order_id) WHERE merchant_id IS NOT NULL GROUP BY merchant_id"""

GOLD_OPEN_ORDERS_SQL = f"""WITH {_FACT}, {_DURATIONS},
spans AS (SELECT city, created_ts, finished_ts FROM fact LEFT JOIN durations USING (order_id)
          WHERE created_ts IS NOT NULL),
changes AS (SELECT city, created_ts AS moment, 1 AS opened, 0 AS closed FROM spans
            UNION ALL SELECT city, finished_ts, 0, 1 FROM spans WHERE finished_ts IS NOT NULL)
SELECT date_trunc('minute', moment) AS minute_ts, city, CAST(sum(opened) AS BIGINT) AS opened,
       CAST(sum(closed) AS BIGINT) AS closed,
       CAST(sum(sum(opened) - sum(closed)) OVER (PARTITION BY city ORDER BY date_trunc('minute', moment)) AS BIGINT)
         AS open_orders
FROM changes GROUP BY 1, 2"""

CUSTOMER_RETENTION_SQL = f"""WITH {EVENTS_MERGE_CTE}, {state_merge_cte()}, {fact_cte('new_state', 'merged')},
days AS (SELECT customer_id, CAST(created_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS orders
         FROM fact WHERE customer_id IS NOT NULL AND created_ts IS NOT NULL GROUP BY 1, 2),
firsts AS (SELECT customer_id, min(day) AS cohort_day FROM days GROUP BY 1),
sizes AS (SELECT cohort_day, count(*) AS customers FROM firsts GROUP BY 1)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_number, customers, count(*) AS active,
       CAST(sum(orders) AS BIGINT) AS orders, count(*) / customers AS retention
FROM days JOIN firsts USING (customer_id) JOIN sizes USING (cohort_day) GROUP BY 1, 2, 3"""

REPEATED_LANDING_FILES_SQL = """WITH contents AS (
  SELECT source_file, count(*) AS n_rows, list_sort(list(CAST(
    {'a': event_id, 'b': event_type, 'c': event_ts, 'd': updated_at, 'e': order_id, 'f': customer_id,
     'g': merchant_id, 'h': city, 'i': payment_method, 'j': items_count, 'k': subtotal, 'l': delivery_fee,
     'm': discount, 'n': total, 'o': order_status} AS JSON)::VARCHAR)) AS content
  FROM landing_events GROUP BY source_file
)
SELECT source_file, file_modified, first_file, n_rows FROM (
  SELECT f.source_file, f.file_modified, n_rows,
         first_value(f.source_file) OVER (PARTITION BY content ORDER BY f.file_modified, f.source_file) AS first_file
  FROM landing_files f JOIN contents c ON f.source_file = c.source_file)
WHERE source_file <> first_file"""

STALLED_ORDERS_SQL = f"""WITH {EVENTS_MERGE_CTE},
followed AS (
  SELECT event_id, order_id, order_status, event_ts AS stalled_from, lead(event_ts) OVER (
           PARTITION BY order_id ORDER BY event_ts, length(event_id), event_id) AS resumed_ts,
         (SELECT max(ingestion_ts) FROM merged) AS now
  FROM merged
)
SELECT event_id, order_id, order_status, stalled_from, resumed_ts,
       (epoch_us(coalesce(resumed_ts, now)) - epoch_us(stalled_from)) // 1000000 AS stalled_seconds
FROM followed
WHERE order_status NOT IN ('DELIVERED', 'CANCELLED')
  AND epoch_us(coalesce(resumed_ts, now)) - epoch_us(stalled_from) > 3600000000"""
