"""Tests that block-partitioned scans match a sequential scan of the series and keep block sizes bounded."""

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.rows import (
    DAY_MS,
    MINUTE_MS,
    time_at_offset,
    candle,
    candles_of,
    trade,
    trades_of,
    collect_sorted_tuples,
)
from tickbars.analytics.backtest import breakout_backtest
from tickbars.analytics.correlation import return_correlations
from tickbars.analytics.flow import price_jumps
from tickbars.analytics.indicators import rsi_and_atr
from tickbars.analytics.price_moves import price_move_bars
from tickbars.operators.ordered import BLOCK_COLUMN, OrderedSeries, max_block_rows
from tickbars.operators.quantiles import bucketed_percentile
from tickbars.operators.trades import TRADE_ORDER
from tickbars.session import setting


@pytest.mark.parametrize("distinct_ids", [1, 1000], ids=["copies", "one instant"])
def test_skewed_timestamp_is_split_into_bounded_ordered_blocks(
    spark, tiny_blocks, distinct_ids
):
    rows = [trade(n % distinct_ids, 0, 1) for n in range(1000)] + [
        trade(n, n * DAY_MS, 1) for n in (-1, 1)
    ]
    series = OrderedSeries.of_events(trades_of(spark, rows), TRADE_ORDER)
    block_sizes = [
        row["count"] for row in series.rows.groupBy(BLOCK_COLUMN).count().collect()
    ]
    assert sum(block_sizes) == len(rows) and max(block_sizes) <= max_block_rows(
        series.rows
    )
    sort_keys = [
        tuple(row)
        for row in series.rows.orderBy(BLOCK_COLUMN, *TRADE_ORDER)
        .select(*TRADE_ORDER)
        .collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_lookback_spans_multiple_small_blocks(spark):
    rows_per_day = [1, 1, 9, 2, 1, 4, 3, 1]
    offsets = [
        day * DAY_MS + step * 5000
        for day, size in enumerate(rows_per_day)
        for step in range(size)
    ]
    series = OrderedSeries.of_bars(
        candles_of(spark, [candle(offset, 2**n) for n, offset in enumerate(offsets)])
    )
    rolling_sums = series.with_lookback(
        3,
        lambda df, window: df.withColumn(
            "recent", F.sum("close_price").over(window.rowsBetween(-3, 0))
        ),
    )
    expected = [
        (offset, sum(2**k for k in range(max(n - 3, 0), n + 1)))
        for n, offset in enumerate(offsets)
    ]
    assert (
        collect_sorted_tuples(rolling_sums.rows, "window_start", "recent") == expected
    )


def test_forward_fills_each_column_independently(spark):
    rows = [
        (0, 1, None),
        (5000, None, 7),
        (DAY_MS, None, None),
        (2 * DAY_MS, 2, None),
        (3 * DAY_MS, None, 8),
    ]
    series = OrderedSeries.of_bars(
        candles_of(
            spark, [candle(offset, close, low=low) for offset, close, low in rows]
        )
    )
    filled = collect_sorted_tuples(
        series.fill_forward("close_price", "low_price").rows,
        "window_start",
        "close_price",
        "low_price",
    )
    assert [row[1:] for row in filled] == [(1, None), (1, 7), (1, 7), (2, 7), (2, 8)]


def reference_breakout_backtest(closes: list[int], lookback: int, fee: float) -> tuple:
    equity = 1.0
    peak = 1.0
    max_drawdown = 0.0
    order_count = 0
    is_long = False
    long_signal = False
    for index, close in enumerate(closes):
        if is_long:
            equity *= close / closes[index - 1]
        if long_signal != is_long:
            is_long = long_signal
            order_count = order_count + 1
            equity = equity * (1 - fee)
        peak = max(peak, equity)
        max_drawdown = max(max_drawdown, 1 - equity / peak)
        if index >= lookback:
            prior_closes = closes[index - lookback : index]
            long_signal = close > max(prior_closes) or (
                long_signal and close >= min(prior_closes)
            )
    return order_count, np.log(equity), max_drawdown


def test_backtest_matches_reference_with_skewed_days_duplicates_and_nulls(spark):
    rng = random.Random(7)
    rows_per_day = [1, 2, 30, 1, 1, 7, 8, 40, 3, *[16] * 20]
    offsets = [
        day * DAY_MS + step * 5000
        for day, size in enumerate(rows_per_day)
        for step in range(size)
    ]
    price_paths = {
        "A": [rng.randint(90, 110) for _ in offsets],
        "B": [*range(1, 8), *[7] * 99, 1, 2],
        "C": [5],
    }
    rows = [
        candle(offset, close, symbol)
        for symbol in price_paths
        for offset, close in zip(offsets, price_paths[symbol])
    ]
    invalid_rows = [
        candle(offset + 1, close) for offset in offsets[::9] for close in (None, 0, -1)
    ]
    stale_rows = [
        candle(offset, 500, processed_at=time_at_offset(offset))
        for offset in offsets[::7]
    ]
    null_key_rows = [candle(0, 5, None), candle(0, 5, window_start=None)]
    candles = candles_of(
        spark, [*rows, *rows, *invalid_rows, *stale_rows, *null_key_rows]
    )
    expected = [
        (symbol, n, *reference_breakout_backtest(price_paths[symbol], n, 0.01))
        for symbol in price_paths
        for n in (1, 2, 5)
    ]
    assert collect_sorted_tuples(breakout_backtest(candles, (5, 1, 2, 5), 0.01)) == [
        pytest.approx(row) for row in expected
    ]
    assert breakout_backtest(candles_of(spark, []), (2,)).isEmpty()


def test_duplicates_across_block_boundary_produce_one_price_jump(spark, tiny_blocks):
    rows = [trade(n, 0, 100 + 10 * n) for n in range(30) for _ in range(25)]
    # Disable partition coalescing so blocks reach boundary handling out of order, as they would on a cluster.
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        jumps = collect_sorted_tuples(
            price_jumps(trades_of(spark, rows)), "trade_id", "previous_price"
        )
    assert jumps == [(n, 90 + 10 * n) for n in range(1, 30)]


def test_rsi_and_atr_carry_state_across_long_constant_price_run(spark):
    closes = [100, 103, 102] + [102] * 1500
    candles = candles_of(
        spark, [candle(n * 10 * MINUTE_MS, close) for n, close in enumerate(closes)]
    )
    *_, (_, rsi, atr) = collect_sorted_tuples(
        rsi_and_atr(candles), "window_start", "rsi", "atr"
    )
    assert (rsi, atr) == pytest.approx(
        (75, 4 / 14 * (13 / 14) ** (len(closes) - 15)), rel=1e-9, abs=0
    )


def test_price_move_bars_match_sequential_reference(spark, tiny_blocks):
    rng = random.Random(3)
    price_paths = {
        "rising": [1000 + n for n in range(300)],
        "flat": [1000] * 150 + [1005],
        "swinging": [1000 + 5 * (n % 2) for n in range(101)],
        "walking": np.cumsum(
            [1000] + [rng.choice([-1, 0, 1]) for _ in range(900)]
        ).tolist(),
    }
    expected = []
    for symbol, prices in sorted(price_paths.items()):
        bar_no, bar_prices = 1, []
        for index, price in enumerate(prices, start=1):
            bar_prices.append(price)
            is_closed = abs(price - bar_prices[0]) * 200 >= bar_prices[0]
            if is_closed or index == len(prices):
                expected.append(
                    (symbol, bar_no, bar_prices[0], len(bar_prices), is_closed)
                )
                bar_no, bar_prices = bar_no + 1, []
    rows = [
        trade(n, n * 6 * MINUTE_MS, price, symbol=name)
        for name in price_paths
        for n, price in enumerate(price_paths[name])
    ]
    actual = price_move_bars(trades_of(spark, rows))
    assert (
        collect_sorted_tuples(
            actual, "symbol", "bar_no", "open_price", "trade_count", "is_closed"
        )
        == expected
    )


@pytest.mark.parametrize("percent", [1, 50, 100])
def test_bucketed_percentile_is_exact_within_skewed_bucket(spark, percent):
    quantities = [1 + Decimal(n // 2) / 10**8 for n in range(333)] + [Decimal(10**9)]
    trades = trades_of(spark, [trade(0, 0, 1, quantity) for quantity in quantities])
    actual = bucketed_percentile(trades, ["symbol"], "quantity", percent, "value")
    assert collect_sorted_tuples(actual, "value") == [
        (quantities[-(-percent * len(quantities) // 100) - 1],)
    ]


def test_correlations_merge_across_tiles_and_shards(spark):
    rng = np.random.default_rng(5)
    minutes = [week * 7 * 24 * 60 + minute for week in range(3) for minute in range(12)]
    closes = {
        f"S{n}": {
            minute: int(rng.integers(90, 110))
            for minute in minutes
            if rng.random() < 0.9
        }
        for n in range(7)
    }
    closes["steady"] = {minute: 3 ** (minute % 60) for minute in minutes}
    returns = {
        symbol: {
            minute: np.log(close / series[minute - 1])
            for minute, close in series.items()
            if minute - 1 in series
        }
        for symbol, series in closes.items()
    }
    rows = [
        candle(minute * MINUTE_MS, close, symbol)
        for symbol in closes
        for minute, close in closes[symbol].items()
    ]
    actual = return_correlations(candles_of(spark, rows), symbols_per_tile=3).collect()
    assert len({row[:2] for row in actual}) == len(actual) == 28
    for symbol_a, symbol_b, shared_minutes, correlation in actual:
        paired_returns = [
            (returns[symbol_a][minute], returns[symbol_b][minute])
            for minute in returns[symbol_a]
            if minute in returns[symbol_b]
        ]
        assert shared_minutes == len(paired_returns)
        expected = (
            None
            if symbol_b == "steady"
            else pytest.approx(np.corrcoef(*zip(*paired_returns))[0, 1], abs=1e-12)
        )
        assert correlation == expected
