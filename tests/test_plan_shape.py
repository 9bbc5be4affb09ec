"""Physical plan properties that matter at scale."""

import os

from tickwise.plans import reports, scan


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_scan_pushes_the_lookback_and_prunes_columns(spark):
    plan = scan.watchlist_scan_job(spark, root())._jdf.queryExecution().executedPlan().toString()
    bars_scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "bars.parquet" in line][0]
    assert "PushedFilters: [IsNotNull(bar_ts), GreaterThanOrEqual(bar_ts" in bars_scan
    assert "ReadSchema: struct<ticker:string,bar_ts:timestamp,close:double,ingested_ts:timestamp>" in bars_scan


def test_signal_path_has_one_exchange_and_one_sort(spark):
    plan = scan.crossover_actions_job(spark, root())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Sort [") == 1


def test_latest_signal_cuts_old_bars_before_its_only_exchange(spark):
    plan = scan.latest_signal_job(spark, root())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan[plan.index("Exchange hashpartitioning") :]


def test_batch_plans_run_no_python(spark):
    for job in (scan.window_sweep_job, scan.signal_replay_job, reports.chart_series_job,
                reports.agenda_report_job, reports.bar_quality_report_job, reports.news_digest_job):
        plan = executed(job(spark, root()))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)


def test_top_news_limits_before_the_shuffle(spark):
    plan = executed(reports.top_news_job(spark, root()))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_per_key_counts_use_no_window_over_rows(spark):
    import re

    from tickwise.operators.quality import feed_quality
    from tickwise.sources.readers import read_table

    plan = executed(reports.earnings_ingest_job(spark, root()))
    assert "Window" not in plan
    # The only window of the feed statistics runs over (bar, revision) first arrivals.
    plan = executed(feed_quality(read_table(spark, root(), "bar_updates")))
    windows = [line for line in plan.splitlines() if re.match(r"\s*[:+\- ]*Window \[", line)]
    assert len(windows) == 1 and "min(_first" in windows[0], windows
