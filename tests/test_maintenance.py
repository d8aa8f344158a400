"""Tests for the correctness and idempotency of the maintenance jobs."""

import json

import pytest

from tests.rows import (
    DAY_MS,
    time_at_offset,
    bars,
    candles_of,
    make_frames_df,
    make_messages_df,
    make_payload,
    trade,
    trades_of,
    collect_sorted_tuples,
)
from tickbars.maintenance import trades
from tickbars.maintenance.recovery import recover_wrapped_trades
from tickbars.operators.messages import decode_messages
from tickbars.schemas import REJECTED_FRAME
from tickbars.sources.location import Location
from tickbars.sources.log import FileLog
from tickbars.sources.tables import (
    open_candle_table,
    open_single_partition_table,
    open_trade_table,
)


def stored_trades(spark, tmp_path, rows):
    table = open_trade_table(spark, tmp_path / "trades")
    table.append(trades_of(spark, rows))
    return table


def stored_candles(spark, tmp_path, rows):
    table = open_candle_table(spark, tmp_path / "candles")
    table.append(candles_of(spark, rows))
    return table


def run_with_swap_failure(monkeypatch, table, fail_at: int, job) -> None:
    """Run ``job``, injecting a failure just before its ``fail_at``-th move of a load into or out of the table."""
    original_move = Location.move_to
    swap_counter = iter(range(1, 99))

    def move_or_fail(source, target):
        if (
            target.path.startswith(table.folder.path)
            and "/part=" in target.path
            and next(swap_counter) == fail_at
        ):
            raise OSError("made-up failure")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(Location, "move_to", move_or_fail)
        job()


def test_merge_moves_corrected_trade_to_new_partition_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    table = stored_trades(
        spark,
        tmp_path,
        [trade(1, 0, 5), trade(1, 0, 5), trade(1, 5 * DAY_MS, 9, symbol="B")],
    )
    unaffected_loads = table.loads("2024-01-06")
    log = make_messages_df(
        spark,
        [
            make_payload(1, DAY_MS, 6),
            make_payload(1, DAY_MS, 7),
            make_payload(2, DAY_MS, 8),
        ],
    )
    run_with_swap_failure(monkeypatch, table, 2, lambda: trades.merge_log(log, table))
    trades.merge_log(log, table)
    merged = collect_sorted_tuples(table.read())
    assert [row[:3] for row in merged] == [(1, "A", 7), (1, "B", 9), (2, "A", 8)]
    assert (
        collect_sorted_tuples(trades.merge_log(log, table), "outcome")
        == [("updated",)] * 2
    )
    assert collect_sorted_tuples(table.read()) == merged
    assert table.loads("2024-01-06") == unaffected_loads


def test_deduplication_keeps_first_stored_version_with_all_columns(spark, tmp_path):
    first_version = trade(1, 0, 5)
    source = trades_of(
        spark, [trade(1, 0, None), trade(1, DAY_MS, 4), first_version, first_version]
    )
    table = open_trade_table(spark, tmp_path / "deduped", trades.DEDUPED_TRADE)
    for _ in range(2):
        trades.overwrite_deduplicated(source, table)
        assert [row.asDict() for row in table.read().collect()] == [
            first_version | {"copies": 4, "conflicting": True}
        ]


def test_archive_compacts_files_and_overwrites_only_affected_partitions(
    spark, tmp_path
):
    table = open_trade_table(spark, tmp_path / "archive")
    table.rows_per_file = 30
    trades.archive(
        trades_of(
            spark, [trade(n, n // 50 * DAY_MS, 1) for n in range(100)]
        ).repartition(8),
        table,
    )
    second_day_files = table.read(["2024-01-02"]).inputFiles()
    trades.archive(trades_of(spark, [trade(0, 0, 1)]), table)
    assert len(second_day_files) == 2 and sorted(
        table.read(["2024-01-02"]).inputFiles()
    ) == sorted(second_day_files)
    assert collect_sorted_tuples(
        trades.build_manifest(spark.read.parquet(table.folder.path)), "row_count"
    ) == [(1,), (50,)]


def test_in_place_compaction_preserves_concurrent_append(spark, tmp_path):
    table = stored_trades(
        spark, tmp_path / "a folder", [trade(1, 0, 5), trade(2, 1, 5)]
    )
    stale_snapshot = table.read()
    table.append(trades_of(spark, [trade(3, 2, 5)]))
    trades.archive(stale_snapshot, open_trade_table(spark, table.folder.path))
    assert collect_sorted_tuples(spark.read.parquet(table.folder.path), "trade_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_wrapped_trades_are_published_once_and_other_rejects_stay_in_quarantine(
    spark, tmp_path
):
    def make_frame(trade_id, price="1.5"):
        return f'{{"t":{trade_id},"s":"A","p":{price},"q":"2","E":9,"T":8}}'

    # The frames are synthetic, and all but the first are deliberately malformed.
    unrecoverable = [
        f"[[{make_frame(5)}]]",
        json.dumps([make_frame(6)]),
        f"[{make_frame(7)}",
        f'{{"data":{make_frame(8)},"data":null}}',
        "ping",
    ]
    values = [
        make_frame(1),
        f"[{make_frame(1)},{make_frame(2, 3)},7,{make_frame(2, 2)}]",
        f'{{"a":{make_frame(2)},"b":{make_frame(3)}}}',
        *unrecoverable,
    ]
    log = FileLog(spark, tmp_path / "log")
    quarantine = open_single_partition_table(spark, tmp_path / "bad", REJECTED_FRAME)
    for _ in range(2):
        recovered = recover_wrapped_trades(
            make_frames_df(spark, values), log, quarantine
        )
        assert collect_sorted_tuples(
            recovered, "trade_id", "frame_id", "price", "copies"
        ) == [(2, 1, 2.0, 3), (3, 2, 1.5, 1)]
        assert collect_sorted_tuples(
            decode_messages(log.read()), "trade_id", "price"
        ) == [(2, 2), (3, 1.5)]
        assert collect_sorted_tuples(quarantine.read(), "frame_id", "value") == list(
            enumerate(unrecoverable, start=3)
        )


def test_retention_counts_trades_exactly_once_across_failures_reruns_and_late_data(
    spark, tmp_path, monkeypatch
):
    rows = [
        trade(1, 1000, 5),
        trade(2, 2000, None),
        trade(3, DAY_MS + 59_999, 6),
        trade(4, DAY_MS + 60_000, 7),
    ]
    table = stored_trades(spark, tmp_path, [*rows, trade(5, 2 * DAY_MS + 61_000, 8)])
    bar_table = trades.expired_bar_table(spark, tmp_path / "bars")
    run_with_swap_failure(
        monkeypatch, table, 2, lambda: trades.expire_trades(table, bar_table)
    )
    for _ in range(2):
        trades.expire_trades(table, bar_table)
        assert collect_sorted_tuples(
            spark.read.parquet(table.folder.path), "trade_id"
        ) == [(4,), (5,)]
        assert bars(trades.expired_candles(bar_table)) == [
            (0, 5, 5, 5, 5, 1),
            (DAY_MS, 6, 6, 6, 6, 1),
        ]
    table.append(trades_of(spark, [trade(0, 0, 4)]))
    trades.expire_trades(table, bar_table)
    assert bars(trades.expired_candles(bar_table)) == [
        (0, 4, 5, 4, 5, 2),
        (DAY_MS, 6, 6, 6, 6, 1),
    ]
