"""Tests for Parquet tables, the catalog, log connectors and temporary directories."""

from datetime import UTC
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.rows import DAY_MS, START, trade, trades_of, collect_sorted_tuples
from tickbars.analytics.health import log_partition_health
from tickbars.schemas import LOG_POSITION, TRADE
from tickbars.sources.catalog import create_serving_tables
from tickbars.sources.log import FileLog, KafkaLog, from_kafka_records
from tickbars.sources.tables import REPLACED_MARKER, ParquetTable, open_trade_table
from tickbars.workspace import CHECKPOINT_DIR_KEY, create_temp_dir

THREE_DAY_TRADES = [trade(day, day * DAY_MS, 1) for day in range(3)]


def ids(df) -> list[int]:
    return [trade_id for (trade_id,) in collect_sorted_tuples(df, "trade_id")]


@pytest.fixture
def table(spark, tmp_path):
    trade_table = open_trade_table(spark, tmp_path / "trades")
    trade_table.append(trades_of(spark, THREE_DAY_TRADES))
    return trade_table


def read_ids_directly(spark, table) -> list[int]:
    """Read trade IDs with Spark's Parquet reader, bypassing the table API."""
    return ids(spark.read.parquet(table.folder.path))


def test_retry_completes_partial_load_without_duplicates(spark, tmp_path):
    table = open_trade_table(spark, tmp_path / "trades")
    table.append(trades_of(spark, THREE_DAY_TRADES[:1]), "load")
    for _ in range(2):
        table.append(trades_of(spark, THREE_DAY_TRADES), "load")
        assert ids(table.read()) == [0, 1, 2]


def test_append_is_idempotent_after_rewrite_by_another_job(spark, tmp_path):
    table = open_trade_table(spark, tmp_path / "trades")
    maintenance_writer = open_trade_table(spark, tmp_path / "trades")
    table.append(trades_of(spark, THREE_DAY_TRADES), "load")
    maintenance_writer.rewrite(["2024-01-01"], lambda df: df)
    table.append(trades_of(spark, THREE_DAY_TRADES), "load")
    assert read_ids_directly(spark, table) == [0, 1, 2]


def test_empty_batches_leave_no_data_files_or_directories(spark, tmp_path):
    for table in (
        open_trade_table(spark, tmp_path / "trades"),
        ParquetTable(spark, tmp_path / "flat", TRADE),
    ):
        for batch_id in range(3):
            table.append(trades_of(spark, []), f"batch-{batch_id}")
        assert not [
            path
            for path in Path(table.folder.path).iterdir()
            if "_SUCCESS" not in path.name
        ]


def test_read_raises_on_invalid_table_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_trade_table(spark, tmp_path / "typo").read()
    (tmp_path / "notes.txt").touch()
    with pytest.raises(ValueError, match="notes.txt"):
        open_trade_table(spark, tmp_path).read()


def test_appended_table_is_readable_as_plain_parquet(spark, table):
    assert read_ids_directly(spark, table) == [0, 1, 2]


def test_replace_overwrites_only_target_partitions_and_archives_data_from_other_runs(
    spark, table
):
    open_trade_table(spark, table.folder.path).replace(
        trades_of(spark, [trade(9, 0, 1)]), ["2024-01-02"]
    )
    assert ids(table.read()) == read_ids_directly(spark, table) == [2, 9]
    assert ids(
        spark.read.parquet(
            f"{table.folder.path}/{REPLACED_MARKER}/*/old", recursiveFileLookup=True
        )
    ) == [0, 1]


def test_long_running_job_cleans_up_only_its_own_loads(spark, table):
    writer = open_trade_table(spark, table.folder.path)
    for price in range(4):
        writer.upsert(trades_of(spark, [trade(0, 0, price)]), ["trade_time"])
    assert len((table.folder / REPLACED_MARKER).listing()) == 1
    assert collect_sorted_tuples(table.read(), "trade_id", "price") == [
        (0, 3),
        (1, 1),
        (2, 1),
    ]


def test_rewrite_preserves_concurrently_appended_rows(spark, table):
    def drop_all_with_concurrent_append(df):
        open_trade_table(spark, table.folder.path).append(
            trades_of(spark, [trade(7, 0, 1)])
        )
        return df.limit(0)

    table.rewrite(["2024-01-01"], drop_all_with_concurrent_append)
    assert read_ids_directly(spark, table) == [1, 2, 7]


def test_log_offsets_are_contiguous_across_loads_replays_and_restarts_unless_messages_are_lost(
    spark, tmp_path
):
    messages = spark.range(5, numPartitions=2).selectExpr("binary(string(id)) AS value")
    for load_ids in ("ab", "bcd"):
        log = FileLog(spark, tmp_path / "log")
        for load_id in load_ids:
            log.append(messages, load_id)
    assert collect_sorted_tuples(log.read(), *LOG_POSITION.names) == [
        (0, n) for n in range(8)
    ] + [(1, n) for n in range(12)]
    for drop_condition, expected_missing in (
        ("false", [0, 0]),
        ("log_partition = 1 AND log_offset IN (3, 4, 9)", [0, 3]),
    ):
        health = log_partition_health(log.read().filter(f"NOT ({drop_condition})"))
        assert collect_sorted_tuples(
            health.groupBy("log_partition").sum("missing_offsets")
        ) == list(enumerate(expected_missing))


def test_read_last_scans_only_recent_loads(spark, tmp_path):
    log = FileLog(spark, tmp_path / "log")
    assert log.read_last(60).isEmpty()
    for mtime_seconds in (1, 100, 130):
        log.append(
            spark.range(1).selectExpr("binary('message') AS value"), str(mtime_seconds)
        )
        (log.folder / f"load={mtime_seconds}").set_modified(mtime_seconds * 1000)
    assert collect_sorted_tuples(log.read_last(60), "log_offset") == [(1,), (2,)]
    assert len(log.read_last(60).inputFiles()) == 2


def test_read_newest_scans_only_latest_partitions(table):
    assert [ids(table.read_newest(limit)) for limit in (1, 2, 50)] == [
        [2],
        [1, 2],
        [0, 1, 2],
    ]


def test_catalog_tables_are_created_idempotently_and_queryable_with_sql(
    spark, tmp_path
):
    location = str(tmp_path / "it's here")
    create_serving_tables(spark, "shop", location)["trades"].append(
        trades_of(spark, THREE_DAY_TRADES)
    )
    create_serving_tables(spark, "shop", location)
    assert ids(spark.sql("SELECT * FROM shop.trades")) == [0, 1, 2]
    assert spark.table("shop.price_bars").isEmpty()


def test_kafka_options(spark):
    log = KafkaLog(spark, "broker.example:9092", "trades", {"minPartitions": "64"})
    common_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "minPartitions": "64",
    }
    assert log.source_options() == common_options | {
        "subscribe": "trades",
        "startingOffsets": "latest",
    }
    assert log.sink_options() == common_options | {"topic": "trades"}
    with pytest.raises(ValueError, match="start must be"):
        log.source_options("yesterday")


def test_converts_kafka_records_to_log_messages(spark):
    record = (None, b"{}", "trades", 3, 41, START.replace(tzinfo=UTC))
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    assert collect_sorted_tuples(
        from_kafka_records(spark.createDataFrame([record], schema))
    ) == [(3, 41, 0, b"{}")]


def test_temp_dir_is_created_under_checkpoint_dir(spark):
    assert Path(create_temp_dir(spark, "test")).parent == Path(
        spark.conf.get(CHECKPOINT_DIR_KEY)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_temp_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_temp_dir(SimpleNamespace(conf={}, sparkContext=context), "test")
