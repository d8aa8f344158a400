from pathlib import Path
from types import SimpleNamespace

from pyspark.sql.functions import col

from tests.rows import DAY_MS, candles_of, trade, trades_of, collect_sorted_tuples
from tickbars.functions.display import price_text, time_text
from tickbars.operators.candles import ohlcv_candles
from tickbars.operators.serving import dashboard_panels, register_panels, union_panels
from tickbars.sources.tables import open_candle_table, open_trade_table
from tickbars.streaming import dashboard
from tickbars.workspace import CHECKPOINT_DIR_KEY


def test_registered_panels_are_queryable_as_views(spark):
    trades = trades_of(spark, [trade(n, 1000 * n, 40_000 + n) for n in range(600)])
    candles = ohlcv_candles(trades).withColumn("processed_at", col("window_end"))
    register_panels(dashboard_panels(trades, candles), prefix="shown")

    assert collect_sorted_tuples(spark.table("shown_trades"), "row_no", "trade_id") == [
        (n + 1, 599 - n) for n in range(50)
    ]
    newest_first = collect_sorted_tuples(
        spark.table("shown_candles"), "row_no", "window_start"
    )
    assert newest_first == [(n + 1, 595_000 - 5000 * n) for n in range(100)]
    oldest_first = collect_sorted_tuples(
        spark.table("shown_chart"),
        "row_no",
        "window_start",
        "total_volume",
        "trade_count",
    )
    assert oldest_first == [(n + 1, 100_000 + 5000 * n, 5, 5) for n in range(100)]
    assert collect_sorted_tuples(
        spark.sql("SELECT price_text, time_text FROM shown_ticker")
    ) == [("40,599.00", "2024-01-01 00:09:59")]


def test_empty_tables_return_only_ticker_placeholder(spark):
    snapshot = union_panels(
        dashboard_panels(trades_of(spark, []), candles_of(spark, []))
    )
    assert collect_sorted_tuples(
        snapshot, "panel", "symbol", "price_text", "time_text"
    ) == [("ticker", None, "No Data", "No Data")]


def test_display_strings_match_python_formatting(spark):
    prices = [
        "2.675",
        "0.125",
        "0.375",
        "0.005",
        "-0.001",
        "0",
        "1234.125",
        "999999999999.99999999",
    ]
    offsets = [0, 1, 0.001, 120, 1000, -0.5, 59_999.999, 500]
    rows = [
        trade(n, offset, price)
        for n, (offset, price) in enumerate(zip(offsets, prices))
    ]
    price_col = price_text("price").alias("price")
    time_col = time_text("trade_time").alias("time")
    formatted = trades_of(spark, rows).select("trade_id", price_col, time_col)
    assert collect_sorted_tuples(formatted) == [
        (row["trade_id"], f"{float(row['price']):,.2f}", str(row["trade_time"]))
        for row in rows
    ]


def test_refresh_publishes_new_trades_every_two_seconds_without_leaking_files(
    spark, tmp_path, monkeypatch
):
    sleep_calls, file_counts = [], set()
    monkeypatch.setattr(
        dashboard,
        "time",
        SimpleNamespace(monotonic=lambda: 0, sleep=sleep_calls.append),
    )
    trades = open_trade_table(spark, tmp_path / "trades")
    candles = open_candle_table(spark, tmp_path / "candles")
    candles.create()
    job = dashboard.refresh_panels(
        trades,
        candles,
        dashboard.open_panel_table(spark, tmp_path / "panels"),
        trade_rows=1,
    )
    for price in range(3):
        trades.append(trades_of(spark, [trade(price, price, price)]))
        next(job)
        published = spark.read.parquet(str(tmp_path / "panels"))
        assert collect_sorted_tuples(published, "panel", "price", "price_text") == [
            ("ticker", price, f"{price}.00"),
            ("trades", price, None),
        ]
        file_counts.add(
            len(
                [
                    *(tmp_path / "panels").rglob("*"),
                    *Path(spark.conf.get(CHECKPOINT_DIR_KEY)).iterdir(),
                ]
            )
        )
    assert sleep_calls == [2, 2] and len(file_counts) == 1


def test_latest_price_lookup_skips_unneeded_older_partitions(spark, tmp_path):
    table = open_trade_table(spark, tmp_path / "trades")
    table.append(
        trades_of(
            spark,
            [trade(day, day * DAY_MS, day, symbol="AB"[day % 2]) for day in range(6)],
        )
    )
    for file in (tmp_path / "trades/part=2024-01-01").rglob("*.parquet"):
        file.write_text("corrupted on purpose, so that reading this day fails")
    assert collect_sorted_tuples(
        dashboard.get_latest_prices({"A", "B"}, table), "symbol", "latest_price"
    ) == [("A", 4), ("B", 5)]
