"""Runnable jobs over a folder of lake tables.

Each job takes a Spark session and a folder holding ``<table>.parquet`` for the
tables it reads (``landing_events``, ``landing_files``, ``event_history``,
``order_state``) and returns its result as a DataFrame. Jobs that publish
tables write them under a new folder below the session's checkpoint root.

``landing_events`` holds raw landing lines as text, one row per CSV data line,
with the file each came from and when it landed; typing it gives exactly the
rows the streaming ingest appends to bronze.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.formatting import floor_to_seconds
from orderflow.operators import bronze as B
from orderflow.operators import marts as M
from orderflow.operators import orders as O
from orderflow.operators import quality as Q
from orderflow.operators.cities import city_names
from orderflow.operators.upsert import NEWER_OR_SAME_LOAD, changed_columns, merge_plan
from orderflow.plans import silver as S
from orderflow.plans.refresh import COUNTS_TABLE, Steps, log_counts, merge_batch
from orderflow.plans.gold import CITY_TABLE, FACT_TABLE, MERCHANT_TABLE, MINUTE_TABLE
from orderflow.schemas import EVENT_COLUMNS, RAW_SCHEMA, STATE_COLUMNS, WRITER_HEADER
from orderflow.session import prepare, run_root
from orderflow.sources.landing import read_export, to_landing_text, write_landing
from orderflow.sources.tables import Lake, as_view
from orderflow.streaming.stalls import watch_stalls


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _lake(spark: SparkSession, label: str) -> Lake:
    return Lake(spark, run_root(spark, label))


def utc(text: str) -> datetime:
    """A ``yyyy-MM-ddTHH:mm:ssZ`` parameter as an aware UTC datetime."""
    return datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)


# Bronze -------------------------------------------------------------------

def landing(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return _table(spark, folder, "landing_events")


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    """The typed, validated bronze rows of every landing line, repeats kept."""
    return B.bronze_rows(landing(spark, folder))


def bronze_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and event-time range of bronze."""
    return B.profile(bronze(spark, folder))


def bronze_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows that validation drops, with the reason, written to a quarantine table."""
    lake = _lake(spark, "rejects")
    return lake.publish(B.rejected_rows(landing(spark, folder)), "bronze_rejects")


def ingest_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: rows read, kept and rejected, distinct events, time range."""
    return B.file_audit(_table(spark, folder, "landing_files"), landing(spark, folder))


def landing_header_check(spark: SparkSession, folder: str,
                         expected: str = WRITER_HEADER) -> DataFrame:
    """Landing files whose header differs from ``expected``; ingest diverts them."""
    prepare(spark)
    return B.header_mismatches(_table(spark, folder, "landing_files"), expected)


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids delivered more than once, with delivery, file and version counts."""
    return B.duplicate_deliveries(bronze(spark, folder))


def late_arrivals(spark: SparkSession, folder: str, lag_seconds: int = 3600) -> DataFrame:
    """Deliveries that landed more than ``lag_seconds`` after their event time."""
    return B.late_arrivals(bronze(spark, folder), lag_seconds)


def cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values that fail typing, per field and text, with row and file counts."""
    return B.cast_failures(landing(spark, folder))


def repeated_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files whose rows all landed before in another file, so that they can be left out."""
    return B.repeated_files(_table(spark, folder, "landing_files"), landing(spark, folder))


# Silver -------------------------------------------------------------------

def event_history(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return _table(spark, folder, "event_history")


def order_state(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return _table(spark, folder, "order_state")


def events_source(spark: SparkSession, folder: str) -> DataFrame:
    """The merge source: bronze reduced to the last delivery of each event_id."""
    return S.dedup_events(bronze(spark, folder))


def merged_events(spark: SparkSession, folder: str) -> DataFrame:
    """The events table after the upsert, as a plan (nothing is written)."""
    return S.merge_events(event_history(spark, folder), events_source(spark, folder))


def silver_events_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the deduplicated bronze rows into the events table and publish it."""
    lake = _lake(spark, "events")
    return S.publish_events(lake, event_history(spark, folder), S.dealt_events(lake, bronze(spark, folder)))


def silver_events_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The events table rebuilt from bronze alone, one row per event_id."""
    return events_source(spark, folder)


def _state_merge(spark: SparkSession, folder: str, null_safe: bool) -> DataFrame:
    lake = _lake(spark, "state")
    events = S.publish_events(lake, event_history(spark, folder), S.dealt_events(lake, bronze(spark, folder)))
    return S.publish_state(lake, order_state(spark, folder), S.latest_orders(events),
                           null_safe)


def silver_state_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh events, then upsert each order's newest event into the state table."""
    return _state_merge(spark, folder, null_safe=False)


def silver_state_merge_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """The state upsert with NULL versions counted as oldest, so frozen rows advance."""
    return _state_merge(spark, folder, null_safe=True)


def silver_state_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Order state from the refreshed events alone: each order's newest event."""
    return S.latest_orders(merged_events(spark, folder))


def events_merge_actions(spark: SparkSession, folder: str) -> DataFrame:
    """For each source event: insert, update or keep, and whether an update changed it."""
    return S.events_merge_actions(event_history(spark, folder), events_source(spark, folder))


def state_merge_actions(spark: SparkSession, folder: str) -> DataFrame:
    """For each source order of the state upsert: insert, update or keep."""
    source = S.latest_orders(merged_events(spark, folder))
    return S.state_merge_actions(order_state(spark, folder), source)


def state_as_of(spark: SparkSession, folder: str,
                as_of: str = "2024-05-11T00:00:00Z") -> DataFrame:
    """Order state as it stood at load time ``as_of``: only bronze rows loaded by then."""
    cut = F.lit(utc(as_of))
    source = S.dedup_events(bronze(spark, folder).filter(F.col("ingestion_ts") <= cut))
    return S.latest_orders(S.merge_events(event_history(spark, folder), source))


_COMPARED = [c for c in EVENT_COLUMNS if c not in ("event_id", "ingestion_ts", "source_file")]


def event_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose re-delivery changes their content, with the changed columns."""
    plan = merge_plan(event_history(spark, folder), events_source(spark, folder), ["event_id"],
                      EVENT_COLUMNS, NEWER_OR_SAME_LOAD, check_unique=False, how="inner")

    def side(prefix):
        return lambda c: F.col(f"{prefix}{c}")

    changed = changed_columns(side("t_"), side("s_"), _COMPARED)
    return (plan.select(F.col("s_event_id").alias("event_id"), changed.alias("changed"),
                    (F.col("_action") == "update").alias("applied"))
            .filter(F.size("changed") > 0))


def order_id_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Events the refresh moves to another order, and whether the old order keeps events."""
    plan = merge_plan(event_history(spark, folder), events_source(spark, folder),
                      ["event_id"], EVENT_COLUMNS, NEWER_OR_SAME_LOAD, check_unique=False)
    moved = (plan.filter((F.col("_action") == "update")
                         & ~F.col("t_order_id").eqNullSafe(F.col("s_order_id")))
             .select(F.col("s_event_id").alias("event_id"),
                     F.col("t_order_id").alias("old_order_id"),
                     F.col("s_order_id").alias("new_order_id")))
    take = F.col("_action").isin("insert", "update")
    still = (plan.select(F.when(take, F.col("s_order_id")).otherwise(F.col("t_order_id"))
                         .alias("old_order_id"))
             .distinct().withColumn("old_order_has_events", F.lit(True)))
    return (moved.join(still, "old_order_id", "left")
            .select("event_id", "old_order_id", "new_order_id",
                    F.coalesce(F.col("old_order_has_events"), F.lit(False))
                    .alias("old_order_has_events")))


def created_minute_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose creation time moves with the refresh, and whether its minute moves."""
    before = M.first_seen(event_history(spark, folder)).withColumnRenamed("created_ts", "before_ts")
    after = M.first_seen(merged_events(spark, folder)).withColumnRenamed("created_ts", "after_ts")
    return (before.join(after, "order_id", "inner")
            .filter(~F.col("before_ts").eqNullSafe(F.col("after_ts")))
            .select("order_id", "before_ts", "after_ts",
                    (~F.date_trunc("minute", "before_ts")
                     .eqNullSafe(F.date_trunc("minute", "after_ts"))).alias("minute_changed")))


def stalled_orders(spark: SparkSession, folder: str, limit_seconds: int = 3600) -> DataFrame:
    """Unfinished orders that stood still for longer than the limit, watched while landing rows stream in.

    The rows are first dealt to files by landing time, each of which becomes a micro-batch.
    """
    lake = _lake(spark, "stalls")
    arriving = lake.path("arriving_rows")
    landing(spark, folder).select(*RAW_SCHEMA.names).repartitionByRange(4, "file_modified").write.parquet(arriving)
    rows = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", 1).parquet(arriving)
    return watch_stalls(lake, rows, event_history(spark, folder), f"{lake.root}/_checkpoints/stalls", limit_seconds)


def tied_latest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose newest event is ambiguous on version, event and load time."""
    return Q.tied_latest_events(event_history(spark, folder))


def frozen_state_rows(spark: SparkSession, folder: str) -> DataFrame:
    """State rows with NULL updated_at, the newer events they miss and the latest status."""
    return Q.frozen_state_rows(order_state(spark, folder), event_history(spark, folder))


def state_without_events(spark: SparkSession, folder: str) -> DataFrame:
    """State rows whose order has no event in the events table."""
    return Q.state_without_events(order_state(spark, folder), event_history(spark, folder))


def status_first_reached(spark: SparkSession, folder: str) -> DataFrame:
    """Per order and status, when it was first reached and how many events carry it."""
    return Q.status_first_reached(event_history(spark, folder))


def orders_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's newest event in the events table, shaped as a state row.

    Also named ``vw_latest_orders`` for the session, for SQL readers.
    """
    return as_view(S.latest_orders(event_history(spark, folder)), "vw_latest_orders")


def order_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's creation time: its earliest event time over all event types."""
    return M.first_seen(event_history(spark, folder))


def order_lifecycle_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, the seconds from its placement to its delivery or cancellation."""
    return O.lifecycle_durations(event_history(spark, folder))


def order_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each order's state with the time span in which it held."""
    return O.state_history(merged_events(spark, folder))


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per current status, largest first."""
    return M.status_counts(order_state(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's status change labelled against the order flow."""
    return Q.status_transitions(event_history(spark, folder))


def total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's total checked against its parts, to the cent."""
    return Q.reconcile_totals(event_history(spark, folder))


# Gold ---------------------------------------------------------------------

def fact_plan(spark: SparkSession, folder: str) -> DataFrame:
    return M.order_fact(order_state(spark, folder), event_history(spark, folder))


def gold_orders_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The BI order fact: current state with creation time, published."""
    return _lake(spark, "fact").publish(fact_plan(spark, folder), FACT_TABLE)


def gold_dim_city(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null cities of the fact with their country, published."""
    return _lake(spark, "dim-city").publish(M.dim_city(fact_plan(spark, folder)), CITY_TABLE)


def gold_dim_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct merchant and city pairs of the fact, published."""
    return _lake(spark, "dim-merchant").publish(M.dim_merchant(fact_plan(spark, folder)),
                                                MERCHANT_TABLE)


def gold_orders_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, gross total and average ticket per creation minute and city, published."""
    return _lake(spark, "minute").publish(M.orders_per_minute(fact_plan(spark, folder)),
                                          MINUTE_TABLE)


def rollup_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first twenty rollup rows by minute and city."""
    return M.preview(M.orders_per_minute(fact_plan(spark, folder)))


def merchant_multi_city(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants that appear with more than one city in the merchant dimension."""
    return M.merchant_multi_city(M.dim_merchant(fact_plan(spark, folder)))


def merchant_minute_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and gross total per creation minute and merchant."""
    return O.merchant_minutes(fact_plan(spark, folder))


def gold_merchant_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Scorecard per merchant: orders, cancellations, revenue and delivery times, published."""
    scores = O.merchant_performance(fact_plan(spark, folder), order_lifecycle_durations(spark, folder))
    return _lake(spark, "merchants").publish(scores, "gold_merchant_performance")


def gold_city_names(spark: SparkSession, folder: str) -> DataFrame:
    """One display name for all spellings of a city, published."""
    return _lake(spark, "cities").publish(city_names(fact_plan(spark, folder)), "gold_city_names")


def gold_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders in progress per city after each minute in which one opens or closes, published."""
    minutes = O.open_orders(fact_plan(spark, folder), order_lifecycle_durations(spark, folder))
    return _lake(spark, "open").publish(minutes, "gold_open_orders")


def refreshed_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact after all landing rows are merged, as a plan."""
    events = merged_events(spark, folder)
    return M.order_fact(S.merge_state(order_state(spark, folder), S.latest_orders(events)), events)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers come back to order again, by the day of their first order."""
    return O.customer_retention(refreshed_fact(spark, folder))


# Incremental refresh --------------------------------------------------------

def _hourly_bronze(lake: Lake, rows: DataFrame) -> DataFrame:
    """Bronze stored by landing hour, so each batch reads only its own partition."""
    hour = floor_to_seconds(F.col("ingestion_ts"), 3600)
    path = lake.path("bronze_by_hour")
    (rows.withColumn("batch_hour", F.date_format(hour, "yyyyMMddHH"))
     .write.partitionBy("batch_hour").parquet(path))
    return lake.spark.read.parquet(path)


def incremental_merge(lake: Lake, bronze_rows: DataFrame, events: DataFrame, state: DataFrame,
                      null_safe: bool = False, after_batch: Callable[[datetime], None] | None = None,
                      hours: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply landing hours in time order, publishing events and state after each.

    Per hour only that hour's bronze rows are read. The state upsert sees only
    the touched orders, those of the hour's event ids before and after the
    merge, each ranked over all its events in the current events table. An
    order never touched keeps its state row as it is. ``after_batch`` is called
    with the start of each hour once its tables are published. ``hours`` adds
    hours, as ``yyyyMMddHH``, whose files may have brought no valid row.
    """
    stored = _hourly_bronze(lake, bronze_rows)
    hours = sorted({str(r[0]) for r in stored.select("batch_hour").distinct().collect()} | set(hours or ()))
    for hour in hours:
        steps = Steps(lake, f"hour-{hour}")
        events_now, state_now = merge_batch(lake, stored.filter(F.col("batch_hour") == hour), events, state, steps,
                                            null_safe, rank_all=False)
        if after_batch:
            start = datetime.strptime(hour, "%Y%m%d%H").replace(tzinfo=timezone.utc)
            steps.once("after", lambda: after_batch(start))
        steps.finish()
    return (events_now, state_now) if hours else (events, state)


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly refresh: merge each landing hour in turn, starting from the stored tables."""
    lake = _lake(spark, "incremental")
    _, state = incremental_merge(lake, bronze(spark, folder), event_history(spark, folder),
                                 order_state(spark, folder))
    return state.select(*STATE_COLUMNS)


def refresh_batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The stored log of an hourly refresh: orders per status, all orders and all events after each hour."""
    lake = _lake(spark, "counts")
    rows = bronze(spark, folder)
    landed = F.date_format(floor_to_seconds(F.col("file_modified"), 3600), "yyyyMMddHH")
    hours = [r[0] for r in _table(spark, folder, "landing_files").select(landed).distinct().collect()]
    incremental_merge(lake, rows, event_history(spark, folder), order_state(spark, folder),
                      after_batch=lambda start: log_counts(lake, start), hours=hours)
    return lake.table(COUNTS_TABLE)


def incremental_vs_rebuild_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Orders where the hourly merged state differs from a one-pass rebuild."""
    inc = incremental_refresh(spark, folder)
    reb = silver_state_rebuild(spark, folder)
    return state_diff(inc, reb)


def state_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Per order: on one side only, or on both with the differing columns."""
    others = [c for c in STATE_COLUMNS if c != "order_id"]
    a = left.select(*[F.col(c).alias(f"a_{c}") for c in STATE_COLUMNS],
                    F.lit(True).alias("_a"))
    b = right.select(*[F.col(c).alias(f"b_{c}") for c in STATE_COLUMNS],
                     F.lit(True).alias("_b"))
    joined = a.join(b, F.col("a_order_id") == F.col("b_order_id"), "full_outer")
    side = (F.when(F.col("_b").isNull(), F.lit("incremental_only"))
            .when(F.col("_a").isNull(), F.lit("rebuild_only"))
            .otherwise(F.lit("both")))
    changed = F.when(side == "both", changed_columns(lambda c: F.col(f"a_{c}"),
                                                     lambda c: F.col(f"b_{c}"), others)) \
        .otherwise(F.array().cast("array<string>"))
    return (joined.select(F.coalesce("a_order_id", "b_order_id").alias("order_id"),
                          side.alias("side"), changed.alias("changed"))
            .filter((F.col("side") != "both") | (F.size("changed") > 0)))


# Export -------------------------------------------------------------------------

def landing_export(spark: SparkSession, folder: str, batch_seconds: int = 3600) -> DataFrame:
    """Export the events table as headed landing CSV batches by load hour.

    Returns the exported text rows with their batch; the files are written
    below a new folder under the checkpoint root, one folder per batch.
    """
    text = to_landing_text(event_history(spark, folder), batch_seconds)
    root = run_root(spark, "export")
    write_landing(text, root)
    return read_export(spark, root).select(*text.columns)
