"""Physical plans of the built-in queries stay JVM-side and partitioned."""

import pytest

from tickloom.operators import bars as B
from tickloom.plans import queries as Q
from tickloom.sources.tables import load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decode_reads_only_needed_columns(spark, sf0001):
    plan = _plan(Q.count_bars(spark, sf0001))
    assert "ReadSchema: struct<symbol:string,idx:bigint,price:double,volume:double>" in plan


def test_injection_joins_on_buckets(spark, sf0001):
    plan = _plan(Q.targeted_injection(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["batch_time_bars", "trade_time_bars"])
def test_bars_need_one_exchange_of_decoded_ticks(spark, sf0001, name):
    plan = _plan(getattr(Q, name)(spark, sf0001))
    exchanges = [line for line in plan.splitlines() if "Exchange " in line]
    assert len(exchanges) == 1 and "value" not in exchanges[0]
    assert "value#" not in plan[: plan.index("Exchange ")]


def test_bars_of_a_large_topic_are_cut_in_more_tasks(spark, sf0001):
    records = load(spark, sf0001, "tick_records")
    for cut in (B.record_time_bars, B.trade_time_bars):
        assert ", 41)" in next(line for line in _plan(cut(records, rows=20_000_000)).splitlines() if "Exchange " in line)


def test_only_records_set_aside_are_moved(spark, sf0001):
    plan = _plan(Q.decode_quarantine(spark, sf0001))
    assert plan.index("Exchange ") < plan.index("Generate ")


@pytest.mark.parametrize("name", ["bar_gap_fill", "batch_time_bars", "trade_time_bars"])
def test_bar_queries_deal_ticks_by_the_size_of_the_topic(spark, sf0001, monkeypatch, name):
    monkeypatch.setattr(B, "TICKS_PER_TASK", 50)
    tasks = load(spark, sf0001, "tick_records").count() // 50 + 1
    assert tasks > 8 and f", {tasks})" in _plan(getattr(Q, name)(spark, sf0001))
