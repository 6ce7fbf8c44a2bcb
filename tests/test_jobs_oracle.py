"""Each job against its restatement in DuckDB SQL, on the shared tables."""

import pytest

from orderflow.plans import jobs as J
from orderflow.plans import sql_restatements as R

from compare import assert_same_rows, duck

CASES = {
    "bronze_profile": R.BRONZE_PROFILE_SQL,
    "bronze_rejects": R.BRONZE_REJECTS_SQL,
    "ingest_file_audit": R.INGEST_FILE_AUDIT_SQL,
    "landing_header_check": R.LANDING_HEADER_CHECK_SQL,
    "duplicate_deliveries": R.DUPLICATE_DELIVERIES_SQL,
    "late_arrivals": R.LATE_ARRIVALS_SQL,
    "cast_failures": R.CAST_FAILURES_SQL,
    "silver_events_merge": R.SILVER_EVENTS_MERGE_SQL,
    "silver_events_rebuild": R.SILVER_EVENTS_REBUILD_SQL,
    "silver_state_merge": R.SILVER_STATE_MERGE_SQL,
    "silver_state_merge_null_safe": R.SILVER_STATE_MERGE_NULL_SAFE_SQL,
    "silver_state_rebuild": R.SILVER_STATE_REBUILD_SQL,
    "events_merge_actions": R.EVENTS_MERGE_ACTIONS_SQL,
    "state_merge_actions": R.STATE_MERGE_ACTIONS_SQL,
    "state_as_of": R.STATE_AS_OF_SQL,
    "event_corrections": R.EVENT_CORRECTIONS_SQL,
    "order_id_corrections": R.ORDER_ID_CORRECTIONS_SQL,
    "created_minute_shifts": R.CREATED_MINUTE_SHIFTS_SQL,
    "tied_latest_events": R.TIED_LATEST_EVENTS_SQL,
    "frozen_state_rows": R.FROZEN_STATE_ROWS_SQL,
    "state_without_events": R.STATE_WITHOUT_EVENTS_SQL,
    "status_first_reached": R.STATUS_FIRST_REACHED_SQL,
    "status_transitions": R.STATUS_TRANSITIONS_SQL,
    "total_reconciliation": R.TOTAL_RECONCILIATION_SQL,
    "gold_orders_fact": R.GOLD_ORDERS_FACT_SQL,
    "gold_dim_city": R.GOLD_DIM_CITY_SQL,
    "gold_dim_merchant": R.GOLD_DIM_MERCHANT_SQL,
    "gold_orders_minute": R.GOLD_ORDERS_MINUTE_SQL,
    "merchant_multi_city": R.MERCHANT_MULTI_CITY_SQL,
    "orders_latest": R.ORDERS_LATEST_SQL,
    "order_first_seen": R.ORDER_FIRST_SEEN_SQL,
}

ORDERED = {
    "status_counts": R.STATUS_COUNTS_SQL,
    "rollup_preview": R.ROLLUP_PREVIEW_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables, name, scale):
    folder = tables[scale]
    assert_same_rows(getattr(J, name)(spark, folder), duck(folder), CASES[name])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_job_matches_sql(spark, tables, name, scale):
    folder = tables[scale]
    assert_same_rows(getattr(J, name)(spark, folder), duck(folder), ORDERED[name],
                     ordered=True)
