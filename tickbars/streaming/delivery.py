"""Confirm that feed frames reach the trade log, and measure the publish latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickbars.functions.columns import floor_div
from tickbars.functions.times import MICROS_PER_SECOND, MINUTE, add_seconds, to_micros
from tickbars.operators.frames import frames_with_trade_key
from tickbars.operators.messages import messages_with_trade_key
from tickbars.operators.packs import join_packs, pack_rows
from tickbars.operators.trades import TRADE_KEY
from tickbars.schemas import LONG, TEXT, build_schema
from tickbars.sources.tables import Sink
from tickbars.streaming.runner import Run, start_appending

# Period length as a multiple of the maximum delay. One in this many frames is replicated into the next period.
PERIOD_FACTOR = 10
NUM_SALTS = 4
# Number of hash buckets per period. Changing it breaks compatibility with existing checkpoints.
NUM_BUCKETS = 64

PUBLISH_DELAY = build_schema(
    frame_id=LONG,
    log_partition=LONG,
    log_offset=LONG,
    symbol=TEXT,
    trade_id=LONG,
    delay_ms=LONG,
)
_BUFFERED_FRAME = build_schema(
    symbol=TEXT, trade_id=LONG, frame_id=LONG, received_micros=LONG
)
_BUFFERED_MESSAGE = build_schema(
    symbol=TEXT,
    trade_id=LONG,
    log_partition=LONG,
    log_offset=LONG,
    appended_micros=LONG,
)


def _bucket_with_watermark(
    df: DataFrame,
    schema: StructType,
    event_time_col: str,
    max_delay_seconds: int,
    reach_seconds: int,
) -> DataFrame:
    """Pack rows by ``bucket`` for each ``period`` within ``reach_seconds``, watermarked on each pack's latest time."""
    micros_col = f"{event_time_col}_micros"
    period_micros = PERIOD_FACTOR * max_delay_seconds * MICROS_PER_SECOND
    periods = sequence(
        floor_div(micros_col, period_micros),
        floor_div(col(micros_col) + reach_seconds * MICROS_PER_SECOND, period_micros),
    )
    timestamped_df = df.withColumn(micros_col, to_micros(f"{event_time_col}_at")).drop(
        f"{event_time_col}_at"
    )
    bucket = pmod(xxhash64(*TRADE_KEY), lit(NUM_BUCKETS))
    bucketed_df = timestamped_df.select(
        "*", bucket.alias("bucket"), explode(periods).alias("period")
    )
    packs = pack_rows(bucketed_df, schema, TRADE_KEY, micros_col).withColumn(
        event_time_col, timestamp_micros("last")
    )
    return packs.withWatermark(event_time_col, f"{max_delay_seconds} seconds")


def start_publish_delay_job(
    frames: DataFrame,
    messages: DataFrame,
    table: Sink,
    run: Run,
    max_delay_seconds: int = MINUTE,
    salts: int = NUM_SALTS,
) -> StreamingQuery:
    """Join frames to messages on the trade key and append the matches published within ``max_delay_seconds``.

    Both sides use pipeline timestamps, not exchange time, and are evicted one period after they can no longer match.
    The state store holds compressed packs of rows, so a backlog costs a few bytes per row instead of one entry each.
    A late row is dropped only if its entire pack is behind the watermark.
    The arrival period is part of the join key, so duplicates of a trade are spread out and only join if close in time.
    Duplicates that arrive together are salted across ``salts`` keys, at the cost of replicating each frame per salt.
    """
    period_seconds = PERIOD_FACTOR * max_delay_seconds
    max_delay_micros = max_delay_seconds * MICROS_PER_SECOND
    salt = pmod(F.hash("log_offset"), lit(salts)).alias("salt")
    keyed_frames = frames_with_trade_key(frames).select(
        *TRADE_KEY, "frame_id", "received_at"
    )
    keyed_messages = messages_with_trade_key(messages).select(
        *TRADE_KEY, "log_partition", "log_offset", "appended_at", salt
    )
    frame_packs = _bucket_with_watermark(
        keyed_frames,
        _BUFFERED_FRAME,
        "received",
        max_delay_seconds,
        reach_seconds=max_delay_seconds,
    )
    frame_packs = frame_packs.withColumn("salt", explode(lit(list(range(salts)))))
    message_packs = _bucket_with_watermark(
        keyed_messages,
        _BUFFERED_MESSAGE,
        "appended",
        max_delay_seconds,
        reach_seconds=0,
    )

    key_conditions = [
        frame_packs[name] == message_packs[name]
        for name in ("period", "bucket", "salt")
    ]
    # Always true for packs in the same period, but Spark needs a time range condition to evict join state.
    time_range_condition = col("appended").between(
        add_seconds("received", -period_seconds),
        add_seconds("received", period_seconds + max_delay_seconds),
    )
    overlap_condition = greatest(frame_packs["first"], message_packs["first"]) <= least(
        frame_packs["last"] + max_delay_micros, message_packs["last"]
    )
    pack_pairs = frame_packs.join(
        message_packs, [*key_conditions, time_range_condition, overlap_condition]
    ).select(
        frame_packs["pack"].alias("frames"), message_packs["pack"].alias("messages")
    )

    delay = col("appended_micros") - col("received_micros")
    matches = join_packs(
        pack_pairs, _BUFFERED_FRAME, _BUFFERED_MESSAGE, TRADE_KEY
    ).filter(delay.between(0, max_delay_micros))
    return start_appending(
        matches.withColumn("delay_ms", floor_div(delay, 1000)), table, run
    )
