"""End-to-end CLI tests, from raw feed frames to the dashboard, using synthetic frames."""

import json
import shlex

import pytest

from tests.rows import time_at_offset, bars, to_epoch_millis
from tickbars.cli import main, options
from tickbars.sources.tables import open_candle_table


@pytest.fixture
def tickbars(spark, tmp_path, monkeypatch, capsys, few_partitions):
    """Return a CLI runner that uses the test session and expands ``~`` to a temp directory with a small feed."""
    monkeypatch.setattr(options, "build_session", lambda name: spark)
    frames = [
        {
            "t": n,
            "s": "A",
            "p": str(1000 + n),
            "q": "1",
            "E": 1,
            "T": to_epoch_millis(time_at_offset(n * 4000)),
        }
        for n in range(6)
    ]
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed/frames.txt").write_text(
        "\n".join([*map(json.dumps, frames), "ping"])
    )

    def run_command(command: str) -> str:
        main(shlex.split(command.replace("~", str(tmp_path))))
        return capsys.readouterr().out

    return run_command


def test_pipeline_runs_end_to_end_and_backfills_open_windows(spark, tmp_path, tickbars):
    table_args = "--trades ~/trades --candles ~/candles"
    for _ in range(2):
        tickbars(
            f"run-all --feed ~/feed --log ~/log --quarantine ~/bad {table_args} --checkpoint ~/state --once"
        )
    candle_table = open_candle_table(spark, tmp_path / "candles")
    assert bars(candle_table.read()) == [
        (0, 1000, 1001, 1000, 1001, 2),
        (5000, 1002, 1002, 1002, 1002, 1),
    ]
    assert "1,005.00" in tickbars(f"snapshot {table_args} --trade-rows 2")
    tickbars(
        f"backfill {table_args} --start 2024-01-01T01:00:12+01:00 --end 2024-01-02"
    )
    assert [row[0] for row in bars(candle_table.read())] == [
        0,
        5000,
        10_000,
        15_000,
        20_000,
    ]
    assert (
        tickbars(f"refresh {table_args} --output ~/panels --every 0 --times 2").count(
            "1,005.00"
        )
        == 2
    )
    assert "|A     |2       |1 " in tickbars(
        "backtest --candles ~/candles --lookbacks 2 --fee 0"
    )
    assert "recovered 0 trades" in tickbars(
        "recover --feed ~/feed --log ~/log --quarantine ~/hopeless"
    )


def test_queries_are_listed_and_run_by_name(tickbars, data_root):
    assert "ohlcv_candles: 5-second candles" in tickbars("list-queries")
    assert "price_text" in tickbars(
        f"query --name headline_ticker --data {data_root / 'sf0.001'}"
    )
    with pytest.raises(SystemExit, match="no query is called"):
        tickbars("query --name nothing --data ~")
