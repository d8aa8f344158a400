"""Tests for streaming jobs across micro-batches, restarts and crashes, using synthetic messages."""

import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import hour

from tests.awkward import write_tables
from tests.rows import (
    HOUR_MS,
    time_at_offset,
    bars,
    make_df,
    message_rows,
    make_payload,
    collect_sorted_tuples,
)
from tickbars import schemas
from tickbars.operators import packs
from tickbars.plans.ingestion import stream_publish_delay
from tickbars.plans.restarts import CrashAfterWriteSink
from tickbars.plans.system import stream_live_freshness
from tickbars.session import setting
from tickbars.sources.dataset import stream_table
from tickbars.sources.feed import parquet_frames, text_frames
from tickbars.sources.log import FileLog
from tickbars.sources.replay import Replay
from tickbars.sources.tables import ParquetTable, open_candle_table, open_trade_table
from tickbars.streaming import bursts, candles, delivery, forming, silence, ticker
from tickbars.streaming.audit import (
    CANDLE_AUDIT,
    CANDLE_BATCH,
    start_audited_candle_job,
)
from tickbars.streaming.ingest import start_ingest_job
from tickbars.streaming.runner import Run, await_all
from tickbars.streaming.system import start_consumers

pytestmark = pytest.mark.usefixtures("few_partitions")

# Trades as (id, offset, price). Trades 4, 5 and 7 arrive late while their window is open; 8 arrives after it closes.
LATE_BATCHES = [
    [(1, 1000, 100), (2, 4999, 101)],
    [(3, 14_000, 102)],
    [(4, 2000, 99)],
    [(5, 3000, 98), (6, 15_000, 103)],
    [(7, 3500, 97)],
    [*[(8, 500, 1)] * 50, b"junk"],
    [(9, 30_000, 104)],
]


@pytest.fixture
def run(tmp_path) -> Run:
    return Run(str(tmp_path / "checkpoint"))


def make_replay(spark, batches) -> Replay:
    """Build a replay with batches one hour apart. Each batch contains trade tuples or raw payload bytes."""
    rows = []
    for batch_index, batch in enumerate(batches):
        payloads = [
            make_payload(*item) if isinstance(item, tuple) else item for item in batch
        ]
        rows += message_rows(
            payloads, appended=batch_index * HOUR_MS, first_offset=len(rows)
        )
    return Replay(make_df(spark, rows, schemas.MESSAGE), hour("appended_at"))


def assert_query_crashes(query) -> None:
    with pytest.raises(StreamingQueryException, match="PlannedCrash|made-up failure"):
        await_all(query)


def inject_failure_after(monkeypatch, target, method_name: str) -> None:
    original = getattr(target, method_name)

    def call_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        raise OSError("made-up failure")

    monkeypatch.setattr(target, method_name, call_then_fail)


def test_audited_candle_job_accepts_late_trades_until_window_closes_and_reports_drops(
    spark, tmp_path, run
):
    table = open_candle_table(spark, tmp_path / "candles")
    audit = ParquetTable(spark, tmp_path / "audit", CANDLE_AUDIT)
    messages = make_replay(spark, LATE_BATCHES).as_batches(then_empty=True)
    with setting(spark, "spark.sql.streaming.numRecentProgressUpdates", "3"):
        assert_query_crashes(
            start_audited_candle_job(messages, CrashAfterWriteSink(table), audit, run)
        )
        await_all(start_audited_candle_job(messages, table, audit, run))
    assert bars(table.read()) == [
        (0, 100, 101, 97, 101, 5),
        (10_000, *[102] * 4, 1),
        (15_000, *[103] * 4, 1),
    ]
    assert collect_sorted_tuples(audit.read(), *CANDLE_BATCH.names) == [
        *[
            (batch_id, count, 0, 0, 0, "no data")
            for batch_id, count in enumerate([2, 1, 1, 2])
        ],
        (4, 1, 0, 1, 5, "written"),
        (5, 51, 50, 0, 0, "no data"),
        (6, 1, 0, 0, 0, "no data"),
        (7, 0, 0, 2, 2, "written"),
    ]


def test_candle_job_recovers_open_windows_after_post_write_crash(spark, tmp_path, run):
    replay = make_replay(
        spark,
        [[(1, 0, 5), (2, 12_000, 6)], [(3, 1000, 7), (4, 16_000, 8)], [(5, 26_000, 9)]],
    )
    table = open_candle_table(spark, tmp_path / "candles")
    messages = replay.as_batches()

    class CrashOnFirstCandle(CrashAfterWriteSink):
        def append(self, rows, load_id=None):
            return (super() if load_id.endswith("-2") else self.table).append(
                rows, load_id
            )

    assert_query_crashes(
        candles.start_candle_job(messages, CrashOnFirstCandle(table), run)
    )
    assert bars(table.read()) == [(0, 5, 7, 5, 7, 2)]
    await_all(candles.start_candle_job(messages, table, run))
    assert bars(table.read()) == [(0, 5, 7, 5, 7, 2), (10_000, 6, 6, 6, 6, 1)]


def test_ingest_publishes_and_quarantines_frames_exactly_once_after_crash(
    spark, tmp_path, run
):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    valid_frame = '{"t":1,"s":"A","p":"2","q":"3","E":5,"T":4}\n'
    log = FileLog(spark, tmp_path / "log")
    quarantine = ParquetTable(spark, tmp_path / "bad", schemas.REJECTED_FRAME)
    frames = text_frames(spark, str(feed_dir))
    (feed_dir / "first.txt").write_text(valid_frame * 2 + "ping\n")
    assert_query_crashes(
        start_ingest_job(frames, CrashAfterWriteSink(log), quarantine, run)
    )
    (feed_dir / "second.txt").write_text(valid_frame)
    await_all(start_ingest_job(frames, log, quarantine, run))
    assert (
        log.read().count()
        == log.read().select("log_partition", "log_offset").distinct().count()
        == 3
    )
    assert collect_sorted_tuples(quarantine.read(), "value", "reason") == [
        ("ping", "malformed")
    ]


def test_consumer_failure_stops_all_queries_and_raises(spark, tmp_path, run):
    trade_sink = CrashAfterWriteSink(open_trade_table(spark, tmp_path / "trades"))
    candle_table = open_candle_table(spark, tmp_path / "candles")
    messages = make_replay(spark, [[(1, 0, 5)]]).as_batches()
    queries = start_consumers(
        messages, trade_sink, candle_table, run._replace(continuous=True)
    )
    with pytest.raises(StreamingQueryException, match="PlannedCrash"):
        await_all(*queries)
    assert not any(query.isActive for query in queries)


def test_redeliveries_are_deduplicated_across_batches_and_state_is_evicted(
    spark, tmp_path, run
):
    first_batch = [(n, n, 5 + n) for n in range(20)]
    table = open_candle_table(spark, tmp_path / "candles")
    messages = make_replay(
        spark, [first_batch, [*first_batch, (0, 0, 4)], [(99, 60_000, 1)]]
    ).as_batches()
    query = candles.start_deduped_candle_job(messages, table, run)
    await_all(query)
    assert bars(table.read()) == [(0, 4, 24, 4, 24, 21)]
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 1


def test_deduped_candle_shuffle_keys_exclude_window_struct(
    spark, tmp_path, run, capsys
):
    messages = make_replay(spark, [[(1, 0, 5)]]).as_batches()
    query = candles.start_deduped_candle_job(
        messages, open_candle_table(spark, tmp_path / "candles"), run
    )
    await_all(query)
    query.explain()
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*)\)", capsys.readouterr().out
    )
    assert len(shuffle_keys) == 2 and not any("window#" in key for key in shuffle_keys)


def test_deduped_candles_accept_late_trades_until_window_is_emitted(
    spark, tmp_path, run
):
    # Synthetic payloads that are intentionally invalid.
    invalid_payloads = [
        None,
        b"",
        make_payload(None, 0, 1),
        make_payload(1, 0, None),
        make_payload(1, 0, 1, symbol=None),
    ]
    messages = make_replay(
        spark, [[*batch, *invalid_payloads, *batch] for batch in LATE_BATCHES]
    ).as_batches()
    table = open_candle_table(spark, tmp_path / "candles")
    assert_query_crashes(
        candles.start_deduped_candle_job(messages, CrashAfterWriteSink(table), run)
    )
    await_all(candles.start_deduped_candle_job(messages, table, run))
    assert bars(table.read()) == [
        (0, 100, 101, 97, 101, 5),
        (10_000, *[102] * 4, 1),
        (15_000, *[103] * 4, 1),
    ]


@pytest.mark.parametrize(
    ("newest", "expected"), [(60_999, []), (61_000, [(0, 5, 6, 5, 6, 2)])]
)
def test_deduped_candle_closes_exactly_when_watermark_reaches_window_end(
    spark, tmp_path, run, newest, expected
):
    messages = make_replay(
        spark, [[(1, 0, 5), (2, 59_999, 6), (3, 60_000, 7), (4, newest, 8)]]
    ).as_batches()
    table = open_candle_table(spark, tmp_path / "candles")
    await_all(
        candles.start_deduped_candle_job(
            messages, table, run, seconds=60, delay_seconds=1
        )
    )
    assert bars(table.read()) == expected


def test_future_dated_trade_does_not_close_windows(spark, tmp_path, run):
    batches = [
        [(1, 0, 5), (2, 9 * HOUR_MS, 6)],
        [(3, 1000, 7)],
        [(4, 2000, 8), (5, 20_000, 9)],
    ]
    table = open_candle_table(spark, tmp_path / "candles")
    future_trades = ParquetTable(spark, tmp_path / "x", candles.FUTURE_TRADE)
    await_all(
        *candles.start_guarded_candle_job(
            make_replay(spark, batches).as_batches(), table, future_trades, run
        )
    )
    assert bars(table.read()) == [(0, 5, 8, 5, 8, 3)]
    assert collect_sorted_tuples(future_trades.read(), "trade_id", "ahead_ms") == [
        (2, 9 * HOUR_MS)
    ]


def test_forming_candles_accept_all_late_trades_and_are_idempotent_on_replay(
    spark, tmp_path, run, monkeypatch
):
    messages = make_replay(
        spark, [[(2, 2000, 5), (3, 5 * HOUR_MS, 6)], [(1, 1000, 4)]]
    ).as_batches()
    table = forming.open_forming_candle_table(spark, tmp_path / "forming")
    with monkeypatch.context() as patch:
        inject_failure_after(patch, table, "append")
        assert_query_crashes(forming.start_forming_candle_job(messages, table, run))
    assert bars(forming.read_forming_candles(table, ["2024-01-01T00"])) == [
        (0, 5, 5, 5, 5, 1)
    ]
    await_all(forming.start_forming_candle_job(messages, table, run))
    assert bars(forming.read_forming_candles(table)) == [
        (0, 4, 5, 4, 5, 2),
        (5 * HOUR_MS, 6, 6, 6, 6, 1),
    ]
    assert table.read().count() == 3


def test_forming_candles_are_compacted_when_hour_partition_is_idle(
    spark, tmp_path, run
):
    batches = [[(n, n, n)] for n in (1, 2)] + [[(n, HOUR_MS, n)] for n in (3, 4, 5)]
    messages = make_replay(spark, batches).as_batches()
    table = forming.open_forming_candle_table(spark, tmp_path / "forming")
    await_all(
        forming.start_forming_candle_job(messages, table, run, compaction_batches=2)
    )
    assert (
        collect_sorted_tuples(table.read(), "window_start", "trade_count")
        == [(0, 2)] + [(HOUR_MS, 1)] * 3
    )
    assert bars(forming.read_forming_candles(table)) == [
        (0, 1, 2, 1, 2, 2),
        (HOUR_MS, 3, 5, 3, 5, 3),
    ]


def test_ticker_ignores_older_trade_after_crash(spark, tmp_path, run, monkeypatch):
    messages = make_replay(
        spark, [[(2, 2000, 5), (1, 0, 9, 1, "B")], [(1, 1000, 4)]]
    ).as_batches()
    table = ticker.open_ticker_table(spark, tmp_path / "ticker")
    with monkeypatch.context() as patch:
        inject_failure_after(patch, table, "upsert")
        assert_query_crashes(ticker.start_ticker_job(messages, table, run))
    await_all(ticker.start_ticker_job(messages, table, run))
    assert collect_sorted_tuples(table.read()) == [("A", 2, 5, 2000), ("B", 1, 9, 0)]


def make_jump_tables(spark, tmp_path) -> tuple[ParquetTable, ParquetTable]:
    alerts = ParquetTable(spark, tmp_path / "alerts", ticker.PRICE_JUMP)
    return alerts, ParquetTable(spark, tmp_path / "too-old", ticker.PRICED_TRADE)


def test_price_jumps_are_detected_exactly_once_across_batches_and_restarts(
    spark, tmp_path, run
):
    first_batch = [(1, 0, 100), (2, 1, 101), (3, 2, 110)]
    messages = make_replay(
        spark, [first_batch, [*first_batch, (4, 3, 100)], [(5, 4, 99)]]
    ).as_batches()
    alerts, expired_trades = make_jump_tables(spark, tmp_path)
    assert_query_crashes(
        ticker.start_price_jump_job(
            messages, CrashAfterWriteSink(alerts), expired_trades, run
        )
    )
    await_all(ticker.start_price_jump_job(messages, alerts, expired_trades, run))
    assert collect_sorted_tuples(
        alerts.read(), "trade_id", "previous_price", "direction"
    ) == [(3, 101, "up"), (4, 110, "down")]
    assert expired_trades.read().isEmpty()


def test_late_trade_triggers_alerts_or_is_quarantined(spark, tmp_path, run):
    on_time_trades = [(1, 0, 100), (3, 2000, 100), (4, 100_000, 100), (6, 102_000, 100)]
    messages = make_replay(
        spark, [on_time_trades, [(2, 1000, 150), (5, 101_000, 150)]]
    ).as_batches()
    alerts, expired_trades = make_jump_tables(spark, tmp_path)
    await_all(ticker.start_price_jump_job(messages, alerts, expired_trades, run))
    assert collect_sorted_tuples(
        alerts.read(), "trade_id", "previous_price", "direction"
    ) == [(5, 100, "up"), (6, 150, "down")]
    assert collect_sorted_tuples(expired_trades.read(), "trade_id") == [(2,)]


def test_inactivity_alert_fires_once_across_batches_and_restarts_unless_all_symbols_are_idle(
    spark, tmp_path, run
):
    def make_trades(symbol, start_ms, count=10):
        return [(n, start_ms + 1000 * n, 5, 1, symbol) for n in range(count)]

    # A becomes inactive while C trades. B has too few trades to qualify, and the whole market is idle after D.
    first_batch = [*make_trades("A", 0)[:5], *make_trades("B", 0, 9)]
    later_batches = [
        [*make_trades("A", 0)[5:], *make_trades("C", 40_000, 1)],
        make_trades("D", 80_000),
        make_trades("C", 900_000, 1),
    ]
    messages = make_replay(spark, [first_batch, *later_batches]).as_batches()
    alerts = ParquetTable(spark, tmp_path / "alerts", silence.INACTIVITY_ALERT)
    assert_query_crashes(
        silence.start_inactivity_alert_job(messages, CrashAfterWriteSink(alerts), run)
    )
    query = silence.start_inactivity_alert_job(messages, alerts, run)
    await_all(query)
    assert collect_sorted_tuples(alerts.read()) == [("A", 10_000, 9000, 10)]
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 1


def test_late_trade_merges_two_bursts(spark, tmp_path, run):
    batches = [
        [(1, 0, 5), (3, 10_000, 5)],
        [(2, 5000, 5), (4, 15_001, 5), (5, 30_001, 5)],
    ]
    table = ParquetTable(spark, tmp_path / "bursts", bursts.BURST)
    await_all(
        bursts.start_burst_job(make_replay(spark, batches).as_batches(), table, run)
    )
    spans = collect_sorted_tuples(
        table.read(), "first_trade_time", "last_trade_time", "trade_count"
    )
    assert spans == [(0, 10_000, 3), (15_001, 15_001, 1)]


def test_publish_delay_job_matches_across_batches_and_evicts_state(
    spark, tmp_path, run
):
    feed = ParquetTable(spark, tmp_path / "feed", schemas.FRAME)
    log = ParquetTable(spark, tmp_path / "log", schemas.MESSAGE)
    table = ParquetTable(spark, tmp_path / "matches", delivery.PUBLISH_DELAY)
    feed.create()
    log.create()
    streams = parquet_frames(spark, feed.folder.path), FileLog(
        spark, log.folder.path
    ).subscribe(run.checkpoint)
    # Each arrival is (frame trade id, received ms, message trade id, appended ms). The first match spans two time buckets.
    arrivals = [
        (1, -1000, 9, 0),
        (2, HOUR_MS, 1, 59_000),
        (3, HOUR_MS, 3, HOUR_MS + 60_001),
    ]
    for batch_index, (
        frame_trade_id,
        received_ms,
        message_trade_id,
        appended_ms,
    ) in enumerate(arrivals):
        frame = {
            "frame_id": batch_index,
            "received_at": time_at_offset(received_ms),
            "value": f'{{"s":"A","t":{frame_trade_id}}}',
        }
        feed.append(make_df(spark, [frame], schemas.FRAME))
        log.append(
            make_df(
                spark,
                message_rows(
                    [make_payload(message_trade_id, 0, 1)] * 5,
                    appended_ms,
                    5 * batch_index,
                ),
                schemas.MESSAGE,
            )
        )
        query = delivery.start_publish_delay_job(*streams, table, run, salts=3)
        await_all(query)
    assert collect_sorted_tuples(
        table.read(), "frame_id", "log_offset", "delay_ms"
    ) == [(0, n, 60_000) for n in range(5, 10)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2 * 3 + 5


def test_skewed_join_key_is_distributed_across_tasks(spark, tmp_path):
    frame = {
        "frame_id": 1,
        "received_at": time_at_offset(0),
        "value": '{"s":"A","t":1}',
    }
    write_tables(
        tmp_path,
        feed_frames=[frame],
        trade_log=message_rows([make_payload(1, 0, 5)] * 5000),
    )
    with setting(spark, "spark.sql.shuffle.partitions", "8"):
        matches = stream_publish_delay(spark, str(tmp_path))
    assert matches.count() == 5000 and len(matches.inputFiles()) > 2


def run_backlog_matching(spark, data_dir, run, frame_events, message_events):
    """Match frames to messages, both given as (trade id, time offset). Return the matches and peak state row count."""
    frames = [
        {
            "frame_id": frame_id,
            "received_at": time_at_offset(offset_ms),
            "value": f'{{"s":"A","t":{trade_id}}}',
        }
        for frame_id, (trade_id, offset_ms) in enumerate(frame_events)
    ]
    messages = [
        message_rows([make_payload(trade_id, 0, 1)], offset_ms, log_offset)[0]
        for log_offset, (trade_id, offset_ms) in enumerate(message_events)
    ]
    write_tables(data_dir, feed_frames=frames, trade_log=messages)
    table = ParquetTable(spark, data_dir / "matches", delivery.PUBLISH_DELAY)
    streams = (
        stream_table(spark, str(data_dir), name)
        for name in ("feed_frames", "trade_log")
    )
    query = delivery.start_publish_delay_job(*streams, table, run)
    await_all(query)
    peak_state_rows = max(
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    )
    return (
        collect_sorted_tuples(table.read(), "frame_id", "log_offset", "delay_ms"),
        peak_state_rows,
    )


def test_backlog_is_matched_without_one_state_entry_per_row(spark, tmp_path, run):
    ids = range(20_000)
    matches, peak_state_rows = run_backlog_matching(
        spark, tmp_path, run, [(n, n) for n in ids], [(n, n + 7) for n in ids]
    )
    assert matches == [(n, n, 7) for n in ids]
    assert peak_state_rows < len(ids) / 10


@pytest.mark.parametrize("chunk_bytes", [packs.CHUNK_BYTES, 20_000])
def test_many_to_many_join_returns_all_pairs_within_max_delay(
    spark, tmp_path, run, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(packs, "CHUNK_BYTES", chunk_bytes)
    # Every other row duplicates trade 0. Timestamps are out of order and cross a time bucket boundary.
    frame_events = [(n % 2 * (n % 50), (n * 37 % 200 - 100) * 1000) for n in range(400)]
    message_events = [
        (n % 2 * (n % 70), (n * 53 % 240 - 120) * 1000 + n % 3 - 1) for n in range(1500)
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "100"):
        matches, _ = run_backlog_matching(
            spark, tmp_path, run, frame_events, message_events
        )
    assert matches == [
        (frame_id, log_offset, appended_ms - received_ms)
        for frame_id, (frame_trade_id, received_ms) in enumerate(frame_events)
        for log_offset, (message_trade_id, appended_ms) in enumerate(message_events)
        if frame_trade_id == message_trade_id
        and 0 <= appended_ms - received_ms <= 60_000
    ]


def test_live_consumers_catch_up_with_log(spark, data_root):
    samples = stream_live_freshness(
        spark, str(data_root / "sf0.01"), deliveries=2
    ).collect()
    latest_by_table = {row.table_name: row for row in samples if row.sample_no == 3}
    log_end = (
        spark.read.parquet(str(data_root / "sf0.01/trade_log.parquet"))
        .agg(F.max("appended_at"))
        .first()[0]
    )
    assert len(samples) == 6 and not spark.streams.active
    assert (
        latest_by_table["trades"].log_time == log_end
        and latest_by_table["trades"].status == "fresh"
    )
    assert (
        0
        <= latest_by_table["trades"].lag_ms
        < latest_by_table["candles"].lag_ms
        < HOUR_MS
    )
