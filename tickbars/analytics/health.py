"""Feed and pipeline health metrics: data loss, outages, late data and schema drift."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    octet_length,
    struct,
    when,
)

from tickbars.functions.columns import floor_div
from tickbars.functions.strict_json import infer_field_types, outline
from tickbars.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    millis_between,
    add_seconds,
)
from tickbars.operators.candles import CANDLE_KEY, CANDLE_SECONDS
from tickbars.operators.frames import frames_with_trade_key
from tickbars.operators.messages import messages_with_trade_key
from tickbars.operators.ordered import OrderedSeries, before
from tickbars.operators.quantiles import percentiles
from tickbars.operators.trades import TRADE_KEY, candle_trades
from tickbars.workspace import materialize

CANDIDATE_DELAYS = (0, 5, 10, 30, 60, 300, 3600)


def trade_delivery_audit(
    frames: DataFrame, messages: DataFrame, trades: DataFrame
) -> DataFrame:
    """Count trades by symbol and the combination of pipeline stages they appear in, with row counts per stage."""
    stages = {
        ("in_feed", "frame_rows"): frames_with_trade_key(frames),
        ("in_log", "message_rows"): messages_with_trade_key(messages),
        ("in_table", "table_rows"): trades,
    }
    tagged_keys = [
        df.select(*TRADE_KEY, lit(index).alias("stage"))
        for index, df in enumerate(stages.values())
    ]
    stage_counts = [
        count_if(col("stage") == index).alias(name)
        for index, (_, name) in enumerate(stages)
    ]
    counts_per_trade = (
        reduce(DataFrame.union, tagged_keys).groupBy(*TRADE_KEY).agg(*stage_counts)
    )
    return counts_per_trade.groupBy(
        "symbol", *[(col(name) > 0).alias(flag) for flag, name in stages]
    ).agg(
        count("*").alias("trade_count"),
        F.min("trade_id").alias("min_trade_id"),
        F.max("trade_id").alias("max_trade_id"),
        *[F.sum(name).alias(name) for _, name in stages],
    )


def feed_outages(trades: DataFrame, min_seconds: int = MINUTE) -> DataFrame:
    """Find gaps longer than ``min_seconds`` in which the exchange sent no events for any symbol.

    Such a gap cannot fit inside a ``min_seconds`` window, so only each window's first and last events are compared.
    """
    window_bounds = trades.groupBy(
        floor_time("event_time", min_seconds).alias("window_start")
    ).agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    gaps = OrderedSeries.of_bars(window_bounds, keys=()).with_previous("last").rows
    return gaps.filter(col("first") > add_seconds("previous_last", min_seconds)).select(
        col("previous_last").alias("silent_from"),
        col("first").alias("silent_until"),
        millis_between("previous_last", "first").alias("silent_ms"),
    )


def late_trades_by_delay(
    messages: DataFrame,
    delays: tuple[int, ...] = CANDIDATE_DELAYS,
    window_seconds: int = CANDLE_SECONDS,
    trigger_seconds: int = CANDLE_SECONDS,
) -> DataFrame:
    """Count the trades the candle job would have dropped, and the candles affected, for each watermark delay.

    A trade is late if its window ends at or before the watermark: the maximum trade time from earlier
    triggers minus the delay.
    """
    window_end = (
        (floor_div("trade_time_ms", window_seconds * 1000) + 1) * window_seconds * 1000
    )
    arrivals = materialize(
        candle_trades(messages)
        .groupBy(
            floor_time("appended_at", trigger_seconds).alias("tick"),
            "symbol",
            window_end.alias("window_end"),
        )
        .agg(count("*").alias("trades"), F.max("trade_time_ms").alias("newest"))
    )
    triggers = OrderedSeries.of_bars(
        arrivals.groupBy("tick").agg(F.max("newest").alias("newest")), "tick", keys=()
    )
    high_watermarks = triggers.with_running_max(
        "mark", col("newest"), before
    ).rows.select("tick", "mark")
    lateness_ms = col("mark") - col("window_end")
    late_counts_by_delay = {
        delay: F.sum(when(lateness_ms >= delay * 1000, col("trades"))).alias(
            f"late_{delay}"
        )
        for delay in delays
    }
    arrivals_with_watermark = arrivals.join(high_watermarks, "tick")
    candles = arrivals_with_watermark.groupBy("symbol", "window_end").agg(
        F.sum("trades").alias("trades"), *late_counts_by_delay.values()
    )

    def summarize_delay(delay: int) -> Column:
        return struct(
            lit(delay).alias("delay_seconds"),
            coalesce(F.sum("trades"), lit(0)).alias("trade_count"),
            coalesce(F.sum(f"late_{delay}"), lit(0)).alias("late_trades"),
            count(f"late_{delay}").alias("late_candles"),
        )

    return candles.agg(
        array(*map(summarize_delay, late_counts_by_delay)).alias("outcomes")
    ).select(inline("outcomes"))


def candle_emission_delay(
    candles: DataFrame, window_seconds: int = CANDLE_SECONDS
) -> DataFrame:
    """Compute exact hourly percentiles of the latency between a window's end and its candle's first write."""
    delays = (
        candles.groupBy(*CANDLE_KEY)
        .agg(F.min("processed_at").alias("stored_at"))
        .select(
            floor_time("window_start", HOUR).alias("hour_start"),
            millis_between(
                add_seconds("window_start", window_seconds), "stored_at"
            ).alias("delay"),
        )
    )
    percentile_by_column = {
        "min_delay_ms": 0,
        "p50_delay_ms": 50,
        "p99_delay_ms": 99,
        "max_delay_ms": 100,
    }
    return percentiles(
        delays, ["hour_start"], "delay", percentile_by_column
    ).withColumnRenamed("group_size", "candle_count")


def frame_schema_drift(frames: DataFrame) -> DataFrame:
    """Count well-formed frames by hour, top-level key and JSON type, with each group's earliest receive time."""
    hour_start = floor_time("received_at", HOUR).alias("hour_start")
    structure_counts = frames.groupBy(
        hour_start, outline(col("value")).alias("outline")
    ).agg(count("*").alias("frames"), F.min("received_at").alias("since"))
    fields = structure_counts.select("*", inline(infer_field_types(col("outline"))))
    return fields.groupBy("hour_start", "json_key", "json_type").agg(
        F.sum("frames").alias("frame_count"), F.min("since").alias("first_received_at")
    )


def log_partition_health(messages: DataFrame) -> DataFrame:
    """Report traffic, share of hourly traffic and missing offsets per log partition and hour.

    ``missing_offsets`` counts from the last offset of the partition's previous active hour. It is negative
    when offsets move backwards, for example after an offset reset.
    """
    hourly_stats = messages.groupBy(
        "log_partition", floor_time("appended_at", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("message_count"),
        coalesce(F.sum(octet_length("value")), lit(0)).alias("payload_bytes"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    )
    previous_offset = lag("last_offset").over(
        Window.partitionBy("log_partition").orderBy("hour_start")
    )
    expected_count = col("last_offset") - coalesce(
        previous_offset, col("first_offset") - 1
    )
    traffic_share = col("message_count") / F.sum("message_count").over(
        Window.partitionBy("hour_start")
    )
    return hourly_stats.withColumns(
        {
            "missing_offsets": expected_count - col("message_count"),
            "traffic_share": traffic_share,
        }
    )
