"""Tests for the physical plan properties that keep the main jobs efficient at scale."""

import re

import pytest

from tickbars.operators.ordered import BLOCK_COLUMN
from tickbars.plans import all_queries


@pytest.fixture
def plan(spark, data_root, capsys):
    def explain(name: str) -> str:
        all_queries()[name](spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan_text: str) -> list[str]:
    """Return the physical operator names, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_candles_prune_columns_and_partially_aggregate_before_single_shuffle(plan):
    plan_text = plan("ohlcv_candles")
    assert get_plan_operators(plan_text).count("Exchange") == 1
    assert get_plan_operators(plan_text)[
        get_plan_operators(plan_text).index("Exchange") - 1
    ].endswith("Aggregate")
    assert (
        "IsNotNull(price)" in plan_text
        and "event_time" not in plan_text
        and "processed_at" not in plan_text
    )


def test_messages_are_parsed_in_one_operator_without_python_udfs(plan):
    plan_text = plan("arrival_order_candles")
    assert [
        node for node in re.split(r"\n(?=\(\d+\) )", plan_text) if "from_json" in node
    ][1:] == []
    assert (
        get_plan_operators(plan_text).count("Exchange") == 1
        and "Python" not in plan_text
    )


def test_global_top_n_avoids_shuffle_and_per_symbol_top_n_limits_before_shuffle(plan):
    global_operators = get_plan_operators(plan("latest_trades"))
    per_symbol_operators = get_plan_operators(plan("latest_trades_per_symbol"))
    assert (
        "TakeOrderedAndProject" in global_operators
        and "Exchange" not in global_operators
    )
    assert per_symbol_operators.index("WindowGroupLimit") < per_symbol_operators.index(
        "Exchange"
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("reconcile_candles", 2), ("volume_spikes", 2), ("sliding_candles", 2)],
)
def test_shuffle_counts(plan, name, shuffles):
    assert get_plan_operators(plan(name)).count("Exchange") == shuffles


def test_backtest_shuffles_signals_once_for_all_lookbacks(plan):
    partition_keys = re.findall(
        r"hashpartitioning\((.*?), \d+\)",
        re.sub(r"#\d+", "", plan("backtest_breakout_strategy")),
    )
    assert [
        key for key in partition_keys if BLOCK_COLUMN in key and "lookback" in key
    ] == []
    assert partition_keys.count("symbol, lookback") == 1


def test_markouts_aggregate_by_timestamp_before_shuffle_and_window(plan):
    operators = get_plan_operators(plan("trade_markouts"))
    assert (
        operators.index("SortAggregate")
        < operators.index("Exchange")
        < operators.index("Window")
    )


@pytest.mark.parametrize(
    "name", ["return_correlations", "turnover_in_common_quote", "late_trades_by_delay"]
)
def test_pairwise_and_as_of_queries_avoid_cross_joins(plan, name):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        get_plan_operators(plan(name))
    )
