from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.rows import bars, candle, candles_of, trade, trades_of, collect_sorted_tuples
from tickbars.operators.candles import avg_price_bars, ohlcv_candles, sliding_candles
from tickbars.operators.history import get_complete_candles, fill_gaps, roll_up

# Out-of-order trades with timestamp ties at the open and close, a trade on a window boundary and an empty window.
TRADES = [
    trade(3, 2000, 105, "0.25"),
    trade(2, 0, 101, "0.2"),
    trade(1, 0, 100, "0.1"),
    trade(6, 4999, 103, 1),
    trade(5, 4999, 102, "0.45"),
    trade(4, 3000, 96, 2),
    trade(7, 5000, 110, "0.00000001"),
    trade(8, 16000, 120, 3),
    trade(1, 1000, 10, 5, symbol="B"),
]


@pytest.mark.parametrize("rows", [TRADES, TRADES[::-1]], ids=["as sent", "reversed"])
def test_candles_order_trades_by_time_and_id(spark, rows):
    assert collect_sorted_tuples(ohlcv_candles(trades_of(spark, rows))) == [
        (0, 5000, "A", 100, 105, 96, 103, 4, 6),
        (0, 5000, "B", 10, 10, 10, 10, 5, 1),
        (5000, 10000, "A", 110, 110, 110, 110, Decimal("0.00000001"), 1),
        (15000, 20000, "A", 120, 120, 120, 120, 3, 1),
    ]


def test_volume_is_null_on_decimal_overflow(spark):
    large_trades_df = trades_of(spark, [trade(n, 0, 1, 9 * 10**11) for n in range(2)])
    assert collect_sorted_tuples(
        ohlcv_candles(large_trades_df), "total_volume", "trade_count"
    ) == [(None, 2)]


def test_average_price_is_unweighted_and_rounds_half_away_from_zero(spark):
    rounding_tie_trades = [
        trade(n, 0, f"{sign}0.0000000{n}", symbol=sign) for sign in "+-" for n in (2, 3)
    ]
    avg_price_df = avg_price_bars(trades_of(spark, TRADES[:6] + rounding_tie_trades))
    assert collect_sorted_tuples(avg_price_df, "symbol", "avg_price") == [
        ("+", Decimal("0.00000003")),
        ("-", Decimal("-0.00000003")),
        ("A", Decimal("101.16666667")),
    ]


@pytest.mark.parametrize(("seconds", "slide"), [(10, 5), (10, 4), (5, 5)])
def test_sliding_candles_match_brute_force(spark, seconds, slide):
    sorted_trades = sorted(
        TRADES[:8], key=lambda row: (row["trade_time"], row["trade_id"])
    )
    first_ms = sorted_trades[0]["trade_time_ms"]
    expected = []
    for start in range(-20_000, 20_000, slide * 1000):
        prices = [
            row["price"]
            for row in sorted_trades
            if 0 <= row["trade_time_ms"] - first_ms - start < seconds * 1000
        ]
        if prices:
            expected.append(
                (start, prices[0], max(prices), min(prices), prices[-1], len(prices))
            )
    assert (
        bars(sliding_candles(trades_of(spark, TRADES[:8]), seconds, slide)) == expected
    )


def test_fills_short_gaps_across_midnight_and_skips_long_gaps(spark):
    candles_df = candles_of(
        spark, [candle(-10_000, 7), candle(5000, 8), candle(310_000, 9)]
    )
    filled_df = fill_gaps(get_complete_candles(candles_df))
    assert collect_sorted_tuples(
        filled_df, "window_start", "close_price", "trade_count", "is_filled"
    ) == [
        (-10_000, 7, 1, False),
        (-5000, 7, 0, True),
        (0, 7, 0, True),
        (5000, 8, 1, False),
        (310_000, 9, 1, False),
    ]


AMOUNTS = st.decimals(-1000, 1000, places=8)
ANY_TRADE = st.builds(
    trade,
    st.integers(0, 5),
    st.integers(-70_000, 70_000),
    AMOUNTS,
    AMOUNTS,
    st.sampled_from("AB"),
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(ANY_TRADE, min_size=20, max_size=60))
def test_candles_satisfy_invariants_and_roll_up_to_longer_intervals(spark, rows):
    trades_df = trades_of(spark, rows)
    candles_df = ohlcv_candles(trades_df)
    actual = candles_df.collect()
    assert all(
        row.low_price <= price <= row.high_price
        for row in actual
        for price in (row.open_price, row.close_price)
    )
    assert sum(row.trade_count for row in actual) == len(rows)
    assert sum(row.total_volume for row in actual) == sum(
        row["quantity"] for row in rows
    )
    assert bars(roll_up(candles_df, 60)) == bars(
        ohlcv_candles(trades_df.repartition(3), 60)
    )
