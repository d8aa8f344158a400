"""Recover trades that were rejected at ingestion because the feed wrapped them in a JSON array or envelope."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    size,
    struct,
)

from tickbars.functions.strict_json import parse_nested_objects
from tickbars.operators.frames import (
    FRAME_MEMBERS,
    parse_frames,
    rejects,
    trade_messages,
    with_double_amounts,
)
from tickbars.operators.messages import messages_with_trade_key
from tickbars.operators.trades import TRADE_KEY
from tickbars.sources.log import TradeLog
from tickbars.sources.tables import PartitionedTable
from tickbars.workspace import materialize

RECOVERED_COLUMNS = (
    *TRADE_KEY,
    "frame_id",
    "price",
    "quantity",
    "event_time_ms",
    "trade_time_ms",
    "copies",
)


def _with_wrapped_trades(rejected: DataFrame) -> DataFrame:
    objects = parse_nested_objects(col("value"), FRAME_MEMBERS)
    complete = F.filter(
        objects, lambda obj: least(*[obj[name].isNotNull() for name in FRAME_MEMBERS])
    )
    return rejected.withColumn("trades", coalesce(complete, array()))


def _deduplicate_wrapped_trades(wrapped: DataFrame) -> DataFrame:
    amounts = [
        col(name).cast("double").alias(f"{name}_value")
        for name in ("price", "quantity")
    ]
    sort_key = struct(
        "received_at",
        "frame_id",
        "trade_time_ms",
        "event_time_ms",
        *amounts,
        "price",
        "quantity",
    )
    grouped = wrapped.select("frame_id", "received_at", inline("trades")).groupBy(
        *TRADE_KEY
    )
    deduplicated = grouped.agg(
        F.min(sort_key).alias("first"), count("*").alias("copies")
    )
    return deduplicated.select("*", "first.*").select(*RECOVERED_COLUMNS)


def recover_wrapped_trades(
    frames: DataFrame, log: TradeLog, quarantine: PartitionedTable
) -> DataFrame:
    """Publish and return the earliest copy of each trade wrapped in a rejected frame and absent from accepted ones.

    Only a frame's direct array elements or member values are extracted. ``quarantine`` is overwritten with the
    rejected frames that wrap no trades. Trades already in the log are not republished, so the job can be rerun
    after a failure or over a longer feed.
    """
    parsed = parse_frames(frames)
    rejected = materialize(_with_wrapped_trades(rejects(parsed)))
    wrapped = materialize(_deduplicate_wrapped_trades(rejected))
    join_keys = list(TRADE_KEY)

    def exclude_existing(trades: DataFrame, existing: DataFrame) -> DataFrame:
        # Wrapped trades are rare, so semi-join the large side against them first to avoid shuffling it.
        return trades.join(
            existing.select(join_keys).join(wrapped, join_keys, "left_semi"),
            join_keys,
            "left_anti",
        )

    recovered = materialize(exclude_existing(wrapped, parsed.filter("accepted")))
    log.create()
    log.append(
        trade_messages(exclude_existing(recovered, messages_with_trade_key(log.read())))
    )
    quarantine.create()
    quarantine.replace(rejected.filter(size("trades") == 0), quarantine.partitions())
    return with_double_amounts(recovered)
