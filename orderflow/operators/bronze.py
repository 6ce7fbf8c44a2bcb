"""Bronze: typing, validation and inspection of raw landing rows.

A raw landing row holds the 15 landing fields as text plus ``source_file`` and
``file_modified``. The same functions serve the streaming ingest and batch
jobs over a raw-text table, so both produce identical bronze rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.parsing import parse_timestamp, parser_for
from orderflow.schemas import (BRONZE_COLUMNS, LANDING_FIELDS, READER_HEADER,
                               REQUIRED_FIELDS, TYPED_FIELDS, WRITER_HEADER)

# Rejection reasons, in the order the checks run.
REJECT_REASONS = {
    "event_id": "missing_event_id",
    "order_id": "missing_order_id",
    "event_ts": "bad_event_ts",
    "order_status": "missing_order_status",
}


def typed_field(field: str) -> Column:
    parse = parser_for(field)
    return parse(F.col(field)) if parse else F.col(field)


def type_landing(raw: DataFrame, ingestion_ts: Column | None = None) -> DataFrame:
    """Convert raw text rows to bronze types; a bad value nulls only its cell.

    ``ingestion_ts`` defaults to the row's ``file_modified``: the time its file
    landed. Text fields keep their exact text, spaces and case included.
    """
    stamp = F.col("file_modified") if ingestion_ts is None else ingestion_ts
    exprs = {f: typed_field(f) for f in LANDING_FIELDS}
    exprs["ingestion_ts"] = stamp
    exprs["source_file"] = F.col("source_file")
    return raw.select(*[exprs[c].alias(c) for c in BRONZE_COLUMNS])


def is_valid(df: DataFrame) -> Column:
    """Typed rows bronze keeps: the four required fields are non-null."""
    cond = F.lit(True)
    for c in REQUIRED_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return cond


def bronze_rows(raw: DataFrame, ingestion_ts: Column | None = None) -> DataFrame:
    """Typed and validated bronze rows; repeats are kept."""
    typed = type_landing(raw, ingestion_ts)
    return typed.filter(is_valid(typed))


def reject_reason() -> Column:
    """The first failing check of a raw row, or NULL when bronze keeps it."""
    reason = None
    for c in REQUIRED_FIELDS:
        value = parse_timestamp(F.col(c)) if c == "event_ts" else F.col(c)
        branch = (F.when if reason is None else reason.when)(value.isNull(),
                                                             F.lit(REJECT_REASONS[c]))
        reason = branch
    return reason


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that bronze drops, with the reason; repeats are kept."""
    cols = [F.col(c) for c in LANDING_FIELDS] + [F.col("source_file"),
                                                 F.col("file_modified")]
    return (raw.select(*cols, reject_reason().alias("reason"))
            .filter(F.col("reason").isNotNull()))


def profile(bronze: DataFrame) -> DataFrame:
    """Row count and event-time range; ``(0, NULL, NULL)`` when empty."""
    return bronze.agg(F.count(F.lit(1)).alias("total"),
                      F.min("event_ts").alias("min_event"),
                      F.max("event_ts").alias("max_event"))


def cast_failures(raw: DataFrame) -> DataFrame:
    """Per typed field and raw text: rows whose non-null text fails typing."""
    failures = F.array(*[
        F.when(F.col(f).isNotNull() & typed_field(f).isNull(),
               F.struct(F.lit(f).alias("column_name"), F.col(f).alias("raw_value")))
        for f in TYPED_FIELDS
    ])
    return (raw.select(F.explode(F.filter(failures, lambda s: s.isNotNull())).alias("f"),
                       "source_file")
            .groupBy(F.col("f.column_name").alias("column_name"),
                     F.col("f.raw_value").alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.countDistinct("source_file").alias("files")))


def duplicate_deliveries(bronze: DataFrame) -> DataFrame:
    """Event ids delivered two or more times, with delivery and version counts.

    Files and versions are ranked within their event, so the highest rank is the
    number of distinct ones. All ranks share one shuffle by event id, and only
    repeated events are sorted by content.
    """
    content = ", ".join(c for c in BRONZE_COLUMNS if c not in ("event_id", "ingestion_ts", "source_file"))
    repeated = bronze.selectExpr(
        "*", "dense_rank() OVER (PARTITION BY event_id ORDER BY source_file NULLS LAST) AS _file",
        "count(1) OVER (PARTITION BY event_id) AS _deliveries").filter("_deliveries >= 2")
    versions = repeated.selectExpr("*", f"dense_rank() OVER (PARTITION BY event_id ORDER BY {content}) AS _version")
    return versions.groupBy("event_id").agg(
        F.expr("count(1) AS deliveries"),
        F.expr("coalesce(max(_file) FILTER (WHERE source_file IS NOT NULL), 0)").cast("bigint").alias("files"),
        F.min("ingestion_ts").alias("first_arrival"), F.max("ingestion_ts").alias("last_arrival"),
        F.max("_version").cast("bigint").alias("versions"))


def late_arrivals(bronze: DataFrame, lag_seconds: int = 3600) -> DataFrame:
    """Deliveries whose ingestion is more than ``lag_seconds`` after the event."""
    lag_micros = F.unix_micros("ingestion_ts") - F.unix_micros("event_ts")
    return (bronze.filter(lag_micros > F.lit(lag_seconds * 1_000_000))
            .select("event_id", "order_id", "event_ts", "ingestion_ts", "source_file",
                    F.floor(lag_micros / F.lit(1_000_000)).cast("bigint")
                    .alias("lag_seconds")))


def file_audit(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Rows read, kept and rejected per landing file, files without rows included."""
    event_ts = parse_timestamp(F.col("event_ts"))
    kept = F.lit(True)
    for c in REQUIRED_FIELDS:
        kept = kept & (event_ts if c == "event_ts" else F.col(c)).isNotNull()
    per_file = (raw.groupBy("source_file")
                .agg(F.count(F.lit(1)).alias("rows_read"),
                     F.count(F.when(kept, F.lit(1))).alias("rows_kept"),
                     F.countDistinct(F.when(kept, F.col("event_id"))).alias("distinct_events"),
                     F.min(F.when(kept, event_ts)).alias("min_event_ts"),
                     F.max(F.when(kept, event_ts)).alias("max_event_ts")))
    read = F.coalesce(F.col("rows_read"), F.lit(0)).cast("bigint")
    kept_n = F.coalesce(F.col("rows_kept"), F.lit(0)).cast("bigint")
    return (files.select("source_file", "file_modified")
            .join(per_file, "source_file", "left")
            .select("source_file", "file_modified", read.alias("rows_read"),
                    kept_n.alias("rows_kept"), (read - kept_n).alias("rows_rejected"),
                    F.coalesce(F.col("distinct_events"), F.lit(0)).cast("bigint")
                    .alias("distinct_events"),
                    "min_event_ts", "max_event_ts"))


def header_mismatches(files: DataFrame, expected: str = WRITER_HEADER) -> DataFrame:
    """Landing files whose header is not exactly ``expected``, with their layout."""
    layout = (F.when(F.col("header") == F.lit(READER_HEADER), F.lit("reader"))
              .otherwise(F.lit("unknown")))
    return (files.filter(~F.col("header").eqNullSafe(F.lit(expected)))
            .select("source_file", "file_modified", "header", layout.alias("layout")))


def repeated_files(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Landing files that hold the same rows, equally often, as an earlier file of another name.

    A fingerprint that doesn't depend on the order of rows finds files that may be
    equal: their number of rows and the sums of two hashes of each row. Only the
    rows of those files are then compared field by field with the earliest one.
    """
    text = "to_json(struct({}), map('ignoreNullFields', 'false'))".format(", ".join(LANDING_FIELDS))
    prints = raw.groupBy("source_file").agg(
        F.expr("count(1) AS n_rows"), F.expr(f"sum(CAST(xxhash64({text}) AS decimal(20, 0))) AS _a"),
        F.expr(f"sum(CAST(xxhash64(reverse({text})) AS decimal(20, 0))) AS _b"))
    alike = ["n_rows", "_a", "_b"]
    found = files.select("source_file", "file_modified").join(prints, "source_file")
    first = found.groupBy(*alike).agg(F.expr("min(struct(file_modified, source_file)).source_file AS first_file"))
    pairs = found.join(first, alike).filter("source_file <> first_file").drop("_a", "_b")
    # Other files' rows are left out before anything is shuffled. Every task gets the wanted files as
    # numbers; a file that shares its number with one of them drops out in the joins by name.
    wanted = pairs.selectExpr("explode(array(xxhash64(source_file), xxhash64(first_file))) AS _wanted").distinct()
    counted = raw.join(F.broadcast(wanted), F.expr("xxhash64(source_file) = _wanted"), "left_semi").groupBy("source_file", *LANDING_FIELDS).count()
    later = counted.join(pairs.select("source_file", "first_file"), "source_file")
    earliest = counted.selectExpr("source_file AS first_file", "count AS _n", *[f"{c} AS _{c}" for c in LANDING_FIELDS])
    same = " AND ".join(["later.first_file = earliest.first_file", "count = _n",
                         *[f"{c} <=> _{c}" for c in LANDING_FIELDS]])
    equal = (later.alias("later").join(earliest.alias("earliest"), F.expr(same))
             .groupBy("source_file").agg(F.expr("sum(count) AS _equal")))
    return (pairs.join(equal, "source_file").filter("_equal = n_rows")
            .select("source_file", "file_modified", "first_file", "n_rows"))
