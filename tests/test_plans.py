"""Physical plans: no Python on the row path, filters and columns reach the scans."""

from orderflow.plans import jobs as J


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_job_plans(spark, tables):
    folder = tables["sf0.001"]
    for name in ("silver_events_merge", "gold_orders_minute", "status_transitions",
                 "cast_failures", "duplicate_deliveries", "frozen_state_rows"):
        plan = _plan(getattr(J, name)(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_scans_prune_columns_and_push_filters(spark, tables):
    df = J.frozen_state_rows(spark, tables["sf0.001"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNull(updated_at)]" in plan
    df = J.status_first_reached(spark, tables["sf0.001"])
    plan = _plan(df)
    assert "ReadSchema: struct<order_id:string,event_ts:timestamp,order_status:string>" in plan


def test_rank_one_windows_cut_hot_keys_before_the_shuffle(spark, tables):
    plan = _plan(J.silver_events_rebuild(spark, tables["sf0.001"]))
    # A partial WindowGroupLimit below the exchange keeps one row per key per task.
    before_shuffle = plan.split("Exchange hashpartitioning(event_id", 1)[1]
    assert "WindowGroupLimit" in before_shuffle
    plan = _plan(J.silver_state_rebuild(spark, tables["sf0.001"]))
    assert plan.count("WindowGroupLimit") >= 2


def test_aggregations_combine_map_side(spark, tables):
    plan = _plan(J.duplicate_deliveries(spark, tables["sf0.001"]))
    assert "partial_count" in plan
    from orderflow.operators.marts import orders_per_minute
    plan = _plan(orders_per_minute(J.fact_plan(spark, tables["sf0.001"])))
    assert "partial_count" in plan and "partial_min" in plan


def test_a_task_reads_few_megabytes_of_compressed_events(spark, tmp_path):
    from orderflow.session import prepare

    # Made-up random bytes: 160 MB in 40 files, more than two tasks may read.
    spark.range(40, numPartitions=40).selectExpr("randstr(4000000, 1) AS text").write.parquet(str(tmp_path / "rows"))
    tasks = prepare(spark).read.parquet(str(tmp_path / "rows")).rdd.getNumPartitions()
    assert tasks >= 10
