"""Query tests on small synthetic inputs, with expected results computed by hand independently of the reference SQL."""

from datetime import date
from math import log

import pytest

from tests.awkward import write_tables
from tests.rows import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    time_at_offset,
    candle,
    candles_of,
    message_rows,
    to_epoch_millis,
    make_payload,
    trade,
    collect_sorted_tuples,
)
from tickbars.analytics.backtest import breakout_backtest
from tickbars.plans import all_queries

pytestmark = pytest.mark.usefixtures("few_partitions")

MARKETS = [
    {"symbol": base + quote, "base_asset": base, "quote_asset": quote}
    for base, quote in (("A", "UQD"), ("B", "UQD"), ("A", "B"), ("B", "C"), ("X", "Y"))
]


@pytest.fixture
def result(spark, tmp_path):
    def run_query(name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        return collect_sorted_tuples(
            all_queries()[name](
                spark, str(write_tables(tmp_path, markets=MARKETS, **tables))
            ),
            *columns,
        )

    return run_query


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


def test_vwap_is_weighted_by_quantity_and_resets_daily(result):
    fills = [(0, 10, 1), (1, 20, 3), (MINUTE_MS, 30, 4), (DAY_MS, 5, 2), (0, 0, 1)]
    trades = [trade(n, *fill) for n, fill in enumerate(fills)]
    actual = result(
        "vwap_bars",
        "minute_start",
        "turnover",
        "vwap",
        "day_vwap",
        stored_trades=trades,
    )
    assert actual == [
        (0, 70, 17.5, 17.5),
        (MINUTE_MS, 120, 30, 23.75),
        (DAY_MS, 10, 5, 5),
    ]


def test_twap_forward_fills_price_across_idle_hours_and_excludes_time_before_first_trade(
    result,
):
    minutes_and_prices = [(30, 10), (45, 99), (45, 20), (3 * 60 + 15, 40)]
    trades = [
        trade(n, minute * MINUTE_MS, price)
        for n, (minute, price) in enumerate(minutes_and_prices)
    ]
    assert result("twap_bars", stored_trades=trades) == approx_rows(
        ("A", 0, 15, 1800), ("A", 3 * HOUR_MS, 35, 3600)
    )


def test_tick_bars_close_every_100_trades_across_hours(result):
    trades = [trade(n, n * MINUTE_MS, n + 1) for n in range(230)]
    actual = result(
        "tick_bars",
        "bar_no",
        "open_price",
        "close_price",
        "trade_count",
        stored_trades=trades[::-1],
    )
    assert actual == [(1, 1, 100, 100), (2, 101, 200, 100), (3, 201, 230, 30)]


def test_volume_bars_skip_bar_numbers_after_large_trade(result):
    trades = [
        trade(n, n * HOUR_MS, 5, quantity) for n, quantity in enumerate([1, 1, 60, 38])
    ]
    actual = result(
        "volume_bars", "trade_date", "bar_no", "total_volume", stored_trades=trades
    )
    assert actual == [(date(2024, 1, 1), *bar) for bar in ((1, 2), (2, 60), (32, 38))]


def test_rolling_day_window_start_is_inclusive(result):
    trades = [trade(1, 59_999, 50), trade(2, MINUTE_MS, 10, 2), trade(3, DAY_MS, 20, 4)]
    assert result("rolling_day_ticker", stored_trades=trades) == [
        ("A", MINUTE_MS, 50, 50, 50, 50, 1, 1, 1.0),
        ("A", 2 * MINUTE_MS, 50, 50, 10, 10, 3, 2, 0.2),
        ("A", DAY_MS + MINUTE_MS, 10, 20, 10, 20, 6, 2, 2.0),
    ]


def test_markouts_use_last_trade_at_or_before_horizon(result):
    offsets_and_prices = [(-5000, 1), (0, 9), (0, 2), (1, 3), (55_001, 4)]
    trades = [
        trade(n, offset, price) for n, (offset, price) in enumerate(offsets_and_prices)
    ]
    actual = result(
        "trade_markouts",
        "trade_id",
        "price_after_5s",
        "price_after_60s",
        stored_trades=trades + trades[:1],
    )
    assert actual == [(0, 2, 3), (0, 2, 3), (1, 3, 4), (2, 3, 4), (3, 3, 4), (4, 4, 4)]


def test_tick_rule_forward_fills_side_across_days(result):
    fills = [
        (0, 10, 1),
        (1, 10, 2),
        (2, 11, 4),
        (DAY_MS, 11, 8),
        (DAY_MS + 1, 9, 16),
        (DAY_MS + 2, 9, 32),
    ]
    trades = [trade(n, *fill) for n, fill in enumerate(fills)]
    assert result("tick_rule_order_flow", stored_trades=trades) == [
        ("A", 0, 4, 0, 3, 4),
        ("A", DAY_MS, 8, 48, 0, -36),
    ]


def test_taker_order_flow_splits_volume_by_maker_flag_and_compares_with_tick_rule(
    result,
):
    fills = [
        (10, 1, "false"),
        (11, 2, "false"),
        (11, 4, "true"),
        (9, 8, '"true"'),
        (9, 16, "true"),
        (0, 32, "true"),
    ]
    common_fields = f'"s":"A","E":1,"T":{to_epoch_millis(time_at_offset(0))}'
    payloads = [
        f'{{{common_fields},"t":{n},"p":{p},"q":{q},"m":{m}}}'
        for n, (p, q, m) in enumerate(fills)
    ]
    frames = [
        {"frame_id": n, "received_at": time_at_offset(0), "value": payload}
        for n, payload in enumerate(payloads)
    ]
    assert result("taker_order_flow", feed_frames=frames) == [
        ("A", 0, 3, 20, 8, 3, 2, pytest.approx(2 / 3))
    ]


def test_macd_is_seeded_with_first_close_and_ignores_gaps(result):
    candles = [candle(0, 1000), candle(5000, 0), candle(3 * DAY_MS, 1351)]
    expected = approx_rows(
        ("A", 0, 1000, 1000, 0, 0), ("A", 3 * DAY_MS, 1054, 1026, 28, 5.6)
    )
    assert result("ema_macd", stored_candles=candles) == expected


def test_max_drawdown_returns_earliest_on_tie(result):
    candles = [
        candle(day * DAY_MS, close) for day, close in enumerate([8, 10, 10, 5, 20, 10])
    ]
    assert result("max_drawdown", stored_candles=candles) == [
        ("A", 0.5, DAY_MS, 10, 3 * DAY_MS, 5)
    ]


def test_breakout_signal_executes_at_next_close(spark):
    # Buy signal at 12, filled at 11; sell signal at 8, filled at 5.5. Equity peaks at the close of 22, net of one fee.
    closes = [10, 11, 12, 11, 22, 8, 5.5, 6]
    candles_df = candles_of(
        spark, [candle(n * DAY_MS // 2, close) for n, close in enumerate(closes)]
    )
    actual = collect_sorted_tuples(
        breakout_backtest(candles_df, lookbacks=(2, 9), fee=0.1)
    )
    assert actual == approx_rows(
        ("A", 2, 2, log(0.9 * 0.5 * 0.9), 1 - 0.25 * 0.9), ("A", 9, 0, 0, 0)
    )


def test_turnover_uses_as_of_rate_and_counts_trades_without_rate(result):
    fills = [
        (0, 2, 1, "AB"),
        (1, 5, 1, "BUQD"),
        (1, 2, 3, "AB"),
        (2, 7, 1, "BUQD"),
        (3, 11, 2, "AUQD"),
        (4, 1, 1, "?"),
    ]
    trades = [trade(n, *fill) for n, fill in enumerate(fills)]
    assert result("turnover_in_common_quote", stored_trades=trades) == [
        ("A", 0, 52, 2, 1),
        ("B", 0, 12, 2, 0),
    ]


def test_cross_rate_requires_all_three_closes_in_same_minute(result):
    fills = [
        (0, 99, "AUQD"),
        (1, 12, "AUQD"),
        (2, 4, "BUQD"),
        (3, 6, "AB"),
        (MINUTE_MS, 3, "AB"),
    ]
    trades = [
        trade(n, offset, price, 1, symbol)
        for n, (offset, price, symbol) in enumerate(fills)
    ]
    assert result("cross_rate_deviations", stored_trades=trades) == [
        ("AB", "AUQD", "BUQD", 0, 6, 3, 2)
    ]


def test_asset_valuation_uses_direct_and_inverse_rates(result):
    trades = [
        trade(1, 0, price, 1, symbol)
        for symbol, price in {"BUQD": 4, "AB": 3, "BC": 8, "XY": 1}.items()
    ]
    assert result("asset_values_by_route", stored_trades=trades) == [
        *[
            ("A", 2, "AB", 12),
            ("B", 1, "BUQD", 4),
            ("C", 2, "BC", 0.5),
            ("UQD", 0, None, 1),
        ],
        *[(asset, None, None, None) for asset in "XY"],
    ]


def test_missing_offsets_are_counted_within_and_between_hours(result):
    messages = [
        *message_rows([b"ab"] * 2),
        *message_rows([None], 0, 4),
        *message_rows([b"c"], HOUR_MS, 8),
    ]
    actual = result(
        "log_partition_health",
        "hour_start",
        "payload_bytes",
        "missing_offsets",
        trade_log=messages,
    )
    assert actual == [(0, 4, 2), (HOUR_MS, 1, 3)]


def test_timestamps_in_wrong_unit_are_corrected(result):
    raw_timestamps = {
        1: to_epoch_millis(time_at_offset(0)),
        2: to_epoch_millis(time_at_offset(0)) // 1000,
        3: to_epoch_millis(time_at_offset(0)) * 1000,
        4: 5,
    }
    trades = [
        trade(trade_id, 0, 1) | {"trade_time_ms": timestamp}
        for trade_id, timestamp in raw_timestamps.items()
    ]
    actual = result(
        "misdated_trades", "trade_id", "sent_in", "corrected_time", stored_trades=trades
    )
    assert actual == [(2, "seconds", 0), (3, "microseconds", 0), (4, None, None)]


def test_symbol_matching_ignores_case_and_surrounding_whitespace(result):
    trades = [trade(1, 0, 1, 1, symbol) for symbol in ("AB", "ab", "ab", " AB ", "ZZ")]
    assert result("misspelled_symbols", stored_trades=trades) == [
        (" AB ", "AB", 1),
        ("ZZ", None, 1),
        ("ab", "AB", 2),
    ]


def test_trade_appears_in_twelve_sliding_windows(result):
    messages = message_rows(
        [make_payload(1, 0, 5), make_payload(2, 55_000, 7), make_payload(3, 75_000, 9)]
    )
    actual = result(
        "stream_sliding_candles",
        "window_end",
        "open_price",
        "close_price",
        trade_log=messages,
    )
    assert actual == [
        *((end, 5, 5) for end in range(5000, 60_000, 5000)),
        (60_000, 5, 7),
        (65_000, 7, 7),
    ]


def test_dashboard_refresh_is_point_in_time_and_preserves_duplicates_and_nulls(result):
    trades = [
        trade(1, 0, None),
        trade(1, 0, 5),
        trade(1, 0, 5),
        trade(2, -1, 7, stored_after=2 * DAY_MS),
    ]
    columns = "refresh_no", "panel", "row_no", "price", "close_price"
    actual = result(
        "refresh_dashboard_panels",
        *columns,
        stored_trades=trades,
        stored_candles=[candle(DAY_MS, 3)],
    )
    first_day = [
        ("ticker", 1, 5, None),
        ("trades", 1, 5, None),
        ("trades", 2, 5, None),
        ("trades", 3, None, None),
    ]
    second_day = [
        ("candles", 1, None, 3),
        ("chart", 1, None, 3),
        *first_day,
        ("trades", 4, 7, None),
    ]
    refreshes = [[("ticker", 1, None, None)], first_day, second_day]
    assert actual == [
        (refresh_no, *row) for refresh_no, rows in enumerate(refreshes) for row in rows
    ]
