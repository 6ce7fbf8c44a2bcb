"""Guarded upserts: every case of the events and state merges."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderflow.operators.upsert import kept_from_few, upsert, written_by_few
from orderflow.plans import silver as S
from orderflow.schemas import EVENT_COLUMNS, EVENT_SCHEMA, STATE_COLUMNS, STATE_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def ts(n):
    return None if n is None else T0 + dt.timedelta(hours=n)


def event(eid, u, i, total=10.0, order="o-1", status="PLACED"):
    row = dict.fromkeys(EVENT_COLUMNS)
    row.update(event_id=eid, event_type="CREATED", order_id=order, event_ts=ts(0),
               order_status=status, total=total, updated_at=ts(u), ingestion_ts=ts(i),
               source_file="f")
    return tuple(row[c] for c in EVENT_COLUMNS)


def state(oid, u, i, total=10.0, status="PLACED"):
    row = dict.fromkeys(STATE_COLUMNS)
    row.update(order_id=oid, order_status=status, total=total, last_event_type="CREATED",
               last_event_ts=ts(0), updated_at=ts(u), ingestion_ts=ts(i))
    return tuple(row[c] for c in STATE_COLUMNS)


# Made-up rows for the test. (target, source) as (updated_at, ingestion_ts);
# the payloads differ by total.
# Expected: which side wins for the events merge and for the state merge.
CASES = [
    (None, (1, 1), "source", "source"),
    ((1, 1), None, "target", "target"),
    ((1, 1), (1, 1), "source", "target"),
    ((1, 1), (1, 2), "source", "source"),
    ((2, 1), (1, 2), "source", "target"),
    ((1, 2), (2, 1), "target", "source"),
    ((None, 1), (2, 2), "source", "target"),
    ((1, 1), (None, 2), "source", "target"),
]


@pytest.mark.parametrize("target,source,events_win,state_win", CASES)
def test_merge_cases(spark, target, source, events_win, state_win):
    tgt_e = [event("e-1", *target, total=1.0)] if target else []
    src_e = [event("e-1", *source, total=2.0)] if source else []
    got = S.merge_events(spark.createDataFrame(tgt_e, EVENT_SCHEMA),
                         spark.createDataFrame(src_e, EVENT_SCHEMA)).collect()
    assert [r.total for r in got] == [2.0 if events_win == "source" else 1.0]
    tgt_s = [state("o-1", *target, total=1.0)] if target else []
    src_s = [state("o-1", *source, total=2.0)] if source else []
    got = S.merge_state(spark.createDataFrame(tgt_s, STATE_SCHEMA),
                        spark.createDataFrame(src_s, STATE_SCHEMA)).collect()
    assert [r.total for r in got] == [2.0 if state_win == "source" else 1.0]


def test_null_total_from_source_replaces_target(spark):
    got = S.merge_events(spark.createDataFrame([event("e-1", 1, 1, total=5.0)], EVENT_SCHEMA),
                         spark.createDataFrame([event("e-1", 2, 2, total=None)], EVENT_SCHEMA))
    assert got.first().total is None
    got = S.merge_state(spark.createDataFrame([state("o-1", 1, 1, total=5.0)], STATE_SCHEMA),
                        spark.createDataFrame([state("o-1", 2, 2, total=None)], STATE_SCHEMA))
    assert got.first().total is None


@pytest.mark.parametrize("target,source,want", [
    ((None, 1), (2, 2), "source"),
    ((None, 1), (None, 2), "source"),
    ((None, 2), (None, 1), "target"),
    ((1, 1), (None, 2), "target"),
    ((2, 1), (1, 2), "target"),
    ((1, 1), (1, 2), "source"),
])
def test_null_safe_state_guard(spark, target, source, want):
    got = S.merge_state(spark.createDataFrame([state("o-1", *target, total=1.0)], STATE_SCHEMA),
                        spark.createDataFrame([state("o-1", *source, total=2.0)], STATE_SCHEMA),
                        null_safe=True).first()
    assert got.total == (2.0 if want == "source" else 1.0)


def test_duplicate_source_keys_fail(spark):
    src = spark.createDataFrame([event("e-1", 1, 1), event("e-1", 2, 2)], EVENT_SCHEMA)
    tgt = spark.createDataFrame([], EVENT_SCHEMA)
    with pytest.raises(PySparkException):
        S.merge_events(tgt, src).collect()


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], EVENT_SCHEMA)
    assert S.merge_events(empty, empty).count() == 0
    one = spark.createDataFrame([event("e-1", 1, 1)], EVENT_SCHEMA)
    assert S.merge_events(one, empty).count() == 1
    assert S.merge_events(empty, one).count() == 1


def test_repeating_a_merge_changes_nothing(spark):
    tgt = spark.createDataFrame([event("e-1", 1, 1, 1.0), event("e-2", 1, 1, 1.0)], EVENT_SCHEMA)
    src = spark.createDataFrame([event("e-1", 2, 2, 2.0), event("e-3", 2, 2, 3.0)], EVENT_SCHEMA)
    once = S.merge_events(tgt, src)
    twice = S.merge_events(once, src)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_longer_event_id_wins_a_tie(spark):
    events = spark.createDataFrame([event("e-999999", 1, 1, 1.0, status="PLACED"),
                                    event("e-1000000", 1, 1, 2.0, status="CONFIRMED")],
                                   EVENT_SCHEMA)
    top = S.latest_orders(events).first()
    assert top.order_status == "CONFIRMED"


def test_correction_moves_event_to_another_order(spark):
    hist = spark.createDataFrame([event("e-1", 1, 1, order="o-1")], EVENT_SCHEMA)
    src = spark.createDataFrame([event("e-1", 2, 2, order="o-2")], EVENT_SCHEMA)
    merged = S.merge_events(hist, src)
    assert [r.order_id for r in merged.collect()] == ["o-2"]
    assert [r.order_id for r in S.latest_orders(merged).collect()] == ["o-2"]


def test_dedup_keeps_last_delivery(spark):
    rows = [event("e-1", 1, 1, 1.0), event("e-1", 1, 3, 3.0), event("e-1", 2, 2, 2.0)]
    got = S.dedup_events(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert [r.total for r in got] == [3.0]
    shuffled = spark.createDataFrame(rows[::-1], EVENT_SCHEMA).repartition(3)
    assert [r.total for r in S.dedup_events(shuffled).collect()] == [3.0]


def test_null_event_id_is_never_matched(spark):
    tgt = spark.createDataFrame([event(None, 1, 1, 1.0)], EVENT_SCHEMA)
    src = spark.createDataFrame([event(None, 1, 2, 2.0)], EVENT_SCHEMA)
    got = S.merge_events(tgt, src, ).select(F.col("total")).collect()
    assert sorted(r.total for r in got) == [1.0, 2.0]


def test_a_few_changes_give_the_rows_of_the_whole_upsert(spark):
    # Made-up rows: repeated and missing keys in the target, equal, older and newer ones in the source.
    columns, guard = ["k", "v", "ingestion_ts"], "s_ingestion_ts >= t_ingestion_ts"
    target = spark.createDataFrame([("a", 1, 5), ("a", 2, 9), ("b", 3, 5), (None, 4, 5), ("c", 5, None)],
                                   "k string, v int, ingestion_ts int")
    source = spark.createDataFrame([("a", 10, 7), ("b", 11, 4), (None, 12, 9), ("c", 13, 9), ("d", 14, None)],
                                   target.schema)
    whole = upsert(target, source, ["k"], columns, guard, inserted="new")
    written = written_by_few(target, source, ["k"], columns, guard, "new")
    parts = kept_from_few(target, source, ["k"], columns, guard).selectExpr("*", "false AS new").unionByName(written)
    assert sorted(map(repr, parts.collect())) == sorted(map(repr, whole.collect()))


def test_merging_dealt_sides_equals_the_join_and_shuffles_each_once(spark):
    from orderflow.operators.upsert import NEWER_VERSION, NEWER_VERSION_NULL_OLDEST, upsert_in_place
    from orderflow.sources.tables import DEALT, dealt_by_range

    # Made up for the test, with repeated and missing keys in the target.
    schema = "k string, updated_at int, ingestion_ts int, v double"
    target = spark.createDataFrame(
        [("a-1", 1, 1, 1.0), ("a-1", 9, 1, 1.5), ("a-2", None, 1, 2.0), (None, 1, 1, 3.0), ("x", 5, 5, 4.0),
         *((f"b-{i}", i % 7, 1, None) for i in range(500))], schema)
    source = spark.createDataFrame(
        [("a-1", 5, 1, None), ("a-2", 1, 1, float("nan")), (None, 2, 2, 6.0), ("x", 5, 5, 7.0), ("new", 1, 1, 8.0),
         *((f"b-{i}", 3, 2, float(i)) for i in range(250, 750))], schema)
    for guard in (NEWER_VERSION, NEWER_VERSION_NULL_OLDEST):
        joined = upsert(target, source, ["k"], target.columns, guard, inserted="new")
        dealt = upsert_in_place(dealt_by_range(target, "k", 6), dealt_by_range(source, "k", 6), ["k"], target.columns,
                                guard, DEALT, inserted="new")
        assert sorted(map(repr, dealt.drop(*DEALT).collect())) == sorted(map(repr, joined.collect()))
        plan = dealt._jdf.queryExecution().executedPlan().toString()
        assert plan.split("Initial Plan")[0].count("Exchange hashpartitioning") == 2
    with pytest.raises(Exception, match="several rows for key a-1"):
        upsert_in_place(dealt_by_range(target, "k", 6), dealt_by_range(target, "k", 6), ["k"], target.columns,
                        NEWER_VERSION, DEALT).collect()
