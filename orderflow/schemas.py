"""Field layouts and table schemas of the order-event lake.

Every table is addressed by column name, never by position: the bronze table
has ``order_id`` before ``event_type`` while the events table has the reverse,
and both are strings, so a positional union would swap them silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 fields of a landing CSV line in the producer's (writer) layout.
WRITER_LAYOUT = (
    "event_id", "event_type", "event_ts", "updated_at", "order_id",
    "customer_id", "merchant_id", "city", "payment_method", "items_count",
    "subtotal", "delivery_fee", "discount", "total", "order_status",
)

# The same 15 fields in the order the bronze reader declares them.
READER_LAYOUT = (
    "event_id", "event_type", "order_id", "event_ts", "customer_id",
    "merchant_id", "city", "payment_method", "order_status", "items_count",
    "subtotal", "delivery_fee", "discount", "total", "updated_at",
)

LANDING_FIELDS = WRITER_LAYOUT

# Header lines of the two layouts, as written in the files.
WRITER_HEADER = ",".join(WRITER_LAYOUT)
READER_HEADER = ",".join(READER_LAYOUT)

TIMESTAMP_FIELDS = ("event_ts", "updated_at")
INT_FIELDS = ("customer_id", "merchant_id", "items_count")
MONEY_FIELDS = ("subtotal", "delivery_fee", "discount", "total")

# Landing fields in the order typing failures are reported.
TYPED_FIELDS = TIMESTAMP_FIELDS + INT_FIELDS + MONEY_FIELDS

# Fields without which bronze rejects a row, in the order they are checked.
REQUIRED_FIELDS = ("event_id", "order_id", "event_ts", "order_status")

FLOW = ("PLACED", "CONFIRMED", "PREPARING", "DISPATCHED", "DELIVERED")
CANCELLED = "CANCELLED"
DELIVERED = "DELIVERED"


def _spark_type(name: str) -> T.DataType:
    if name in TIMESTAMP_FIELDS or name in ("ingestion_ts", "last_event_ts",
                                            "created_ts", "file_modified"):
        return T.TimestampType()
    if name in INT_FIELDS:
        return T.IntegerType()
    if name in MONEY_FIELDS:
        return T.DoubleType()
    return T.StringType()


def struct(columns: tuple[str, ...]) -> T.StructType:
    """A nullable schema for ``columns`` with each column's lake type."""
    return T.StructType([T.StructField(c, _spark_type(c), True) for c in columns])


BRONZE_COLUMNS = (
    "event_id", "order_id", "event_type", "event_ts", "customer_id",
    "merchant_id", "city", "payment_method", "order_status", "items_count",
    "subtotal", "delivery_fee", "discount", "total", "updated_at",
    "ingestion_ts", "source_file",
)

EVENT_COLUMNS = (
    "event_id", "event_type", "order_id", "event_ts", "customer_id",
    "merchant_id", "city", "payment_method", "order_status", "items_count",
    "subtotal", "delivery_fee", "discount", "total", "updated_at",
    "ingestion_ts", "source_file",
)

# Payload columns an order carries from its newest event into its state.
ORDER_PAYLOAD = (
    "customer_id", "merchant_id", "city", "payment_method", "order_status",
    "items_count", "subtotal", "delivery_fee", "discount", "total",
)

STATE_COLUMNS = (
    ("order_id",) + ORDER_PAYLOAD
    + ("last_event_type", "last_event_ts", "updated_at", "ingestion_ts")
)

FACT_COLUMNS = (
    "order_id", "customer_id", "merchant_id", "city", "payment_method",
    "order_status", "created_ts", "last_event_ts", "items_count", "subtotal",
    "delivery_fee", "discount", "total", "last_event_type", "updated_at",
)

MINUTE_COLUMNS = ("minute_ts", "city", "orders_created", "gross_total", "avg_ticket")

RAW_COLUMNS = LANDING_FIELDS + ("source_file", "file_modified")

BRONZE_SCHEMA = struct(BRONZE_COLUMNS)
EVENT_SCHEMA = struct(EVENT_COLUMNS)
STATE_SCHEMA = struct(STATE_COLUMNS)
FACT_SCHEMA = struct(FACT_COLUMNS)
MINUTE_SCHEMA = T.StructType([
    T.StructField("minute_ts", T.TimestampType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("orders_created", T.LongType(), True),
    T.StructField("gross_total", T.DoubleType(), True),
    T.StructField("avg_ticket", T.DoubleType(), True),
])
RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in LANDING_FIELDS]
    + [T.StructField("source_file", T.StringType(), True),
       T.StructField("file_modified", T.TimestampType(), True)]
)
REFUSED_SCHEMA = struct(("source_file", "file_modified", "header", "_text"))
