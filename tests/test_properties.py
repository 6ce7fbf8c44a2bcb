"""Properties: results ignore row order and partitioning; merges are idempotent;
keys stay unique; the rollup counts every fact row that has a creation time."""

from pyspark.sql import functions as F

from orderflow.operators.bronze import bronze_rows
from orderflow.operators.marts import order_fact, orders_per_minute
from orderflow.plans import silver as S
from orderflow.plans.jobs import _lake
from orderflow.sources.tables import PIECES, Lake

from compare import spark_rows


def _tables(spark, tables, scale="odd"):
    folder = tables[scale]
    return [spark.read.parquet(f"{folder}/{t}.parquet")
            for t in ("landing_events", "event_history", "order_state")]


def test_results_ignore_partitioning(spark, tables):
    raw, history, state = _tables(spark, tables)
    shuffled = raw.repartition(7, F.rand(3)).orderBy(F.rand(5))

    def run(landing):
        events = S.merge_events(history, S.dedup_events(bronze_rows(landing)))
        new_state = S.merge_state(state, S.latest_orders(events))
        return orders_per_minute(order_fact(new_state, events))

    assert sorted(spark_rows(run(raw)), key=repr) == sorted(spark_rows(run(shuffled)), key=repr)


def test_merges_keep_keys_unique_and_repeat_cleanly(spark, tables):
    raw, history, state = _tables(spark, tables)
    source = S.dedup_events(bronze_rows(raw))
    events = S.merge_events(history, source)
    assert events.count() == events.select("event_id").distinct().count()
    again = S.merge_events(events, source)
    assert sorted(spark_rows(events), key=repr) == sorted(spark_rows(again), key=repr)
    latest = S.latest_orders(events)
    once = S.merge_state(state, latest)
    assert once.count() == once.select("order_id").distinct().count()
    assert sorted(spark_rows(once), key=repr) == \
        sorted(spark_rows(S.merge_state(once, latest)), key=repr)


def test_rollup_counts_every_created_order(spark, tables):
    raw, history, state = _tables(spark, tables)
    fact = order_fact(state, history)
    rollup = orders_per_minute(fact)
    assert rollup.agg(F.sum("orders_created")).first()[0] == \
        fact.filter(F.col("created_ts").isNotNull()).count()


def test_a_merge_leaves_untouched_parts_alone(spark, tables):
    raw, history, _ = _tables(spark, tables, "sf0.001")
    lake = Lake(spark, _lake(spark, "test-parts").root, part_bits=8)
    S.publish_events(lake, history, S.dedup_events(bronze_rows(raw)))
    before = lake.current[S.EVENTS_TABLE]
    event = lake.table(S.EVENTS_TABLE).orderBy("event_id").limit(1).withColumn("city", F.lit("Natal"))
    unnumbered = event.withColumn("event_id", F.lit("no number"))
    S.publish_events(lake, None, event.unionByName(unnumbered))
    after = lake.current[S.EVENTS_TABLE]
    changed = {part for part in after["parts"] if after["parts"][part] != before["parts"].get(part)}
    assert len(before["parts"]) > 5 and len(changed) == 2
    assert after["rows"] == before["rows"] + 1 == lake.table(S.EVENTS_TABLE).count()
    lake.retire()
    assert lake.leftovers(S.EVENTS_TABLE) == []
    assert Lake(spark, lake.root).table(S.EVENTS_TABLE).filter("city = 'Natal'").count() >= 2


def test_kept_and_rejected_rows_add_up(spark, tables):
    from orderflow.operators.bronze import rejected_rows
    for scale in ("sf0.01", "odd"):
        raw = spark.read.parquet(f"{tables[scale]}/landing_events.parquet")
        kept, rejected = bronze_rows(raw).count(), rejected_rows(raw)
        assert kept + rejected.count() == raw.count()
        assert rejected.filter(F.col("reason").isNull()).count() == 0


def test_new_rows_are_added_to_a_part_without_writing_its_other_rows_again(spark, tables):
    _, history, _ = _tables(spark, tables, "sf0.001")
    lake = Lake(spark, _lake(spark, "test-pieces").root, part_bits=8)
    S.publish_events(lake, history, history.limit(0))
    before = lake.current[S.EVENTS_TABLE]
    event = history.orderBy("event_id").limit(1)
    for number in range(1, PIECES + 2):  # made-up ids that fall into the part of the first event
        S.publish_events(lake, None, event.withColumn("event_id", F.lit(f"x-{number}")))
        after = lake.current[S.EVENTS_TABLE]
        if number < PIECES:
            assert before["parts"].items() <= after["parts"].items()
        assert after["rows"] == before["rows"] + number == lake.table(S.EVENTS_TABLE).count()
    assert len([piece for piece in after["parts"] if piece.split("+")[0] == "0"]) < PIECES
