"""Physical plan shape: pruned scans, one shuffle per key, no row-at-a-time Python."""

import re

from tickwise.operators.indicators import add_all_features
from tickwise.plans import features, trades
from tickwise.plans.common import bars


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_preset_shuffles_once_on_symbol(spark, sf001):
    plan = _plan(add_all_features(bars(spark, sf001)))
    windows_input = plan.split("HashAggregate")[0]
    assert windows_input.count("Exchange hashpartitioning") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" in plan


def test_feature_job_deals_rows_by_symbol_and_block(spark, sf001):
    plan = _plan(features.all_features_job(spark, sf001))
    assert re.search(r"Exchange hashpartitioning\(symbol#\d+, _t#\d+L?, ", plan)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(trades.bars_1m_job(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<value:binary>" in scan


def test_filters_reach_the_scan(spark, sf001):
    from pyspark.sql import functions as F
    from tickwise.session import read_table

    df = read_table(spark, sf001, "bar_store").where(F.col("symbol") == "zorusdt").select("price")
    scan = [line for line in _plan(df).splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,zorusdt)]" in scan


def test_candles_aggregate_partially_before_the_shuffle(spark, sf001):
    plan = _plan(trades.ohlcv_candles_job(spark, sf001))
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + plan.count("SortAggregate") >= 4


def test_each_message_is_parsed_once(spark, sf001):
    plan = _plan(trades.bars_1m_job(spark, sf001))
    physical = plan[plan.rindex("== Physical Plan =="):] if "== Physical Plan ==" in plan else plan
    assert physical.count("from_json(") == 1
