"""Taker side classification using the exchange's buyer-is-maker flag and the tick rule."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, expr

from tickbars.analytics.flow import tick
from tickbars.functions.amounts import total
from tickbars.functions.strict_json import (
    AMOUNT,
    BOOLEAN,
    JsonField,
    parse_object,
    with_struct_fields,
)
from tickbars.functions.times import MAX_EPOCH_MILLIS, MINUTE, floor_time, from_millis
from tickbars.operators.frames import FRAME_MEMBERS
from tickbars.operators.messages import AMOUNT_FIELDS
from tickbars.operators.ordered import OrderedSeries
from tickbars.operators.trades import FULL_TRADE_ORDER, TRADE_ORDER, is_complete
from tickbars.workspace import materialize


def _decode_taker_trades(frames: DataFrame) -> DataFrame:
    """Decode valid trades with positive amounts and add ``taker_side``: 1 for buy, -1 for sell, null if unknown."""
    fields = FRAME_MEMBERS | {"buyer_is_maker": JsonField("m", BOOLEAN)}
    trades = with_struct_fields(frames, parse_object(col("value"), fields)).withColumns(
        {name: AMOUNT.from_tagged(col(name)) for name in AMOUNT_FIELDS}
        | {"trade_time": from_millis("trade_time_ms")}
    )
    valid = (
        is_complete()
        & col("trade_time_ms").between(0, MAX_EPOCH_MILLIS)
        & expr("price > 0 AND quantity > 0")
    )
    side = 1 - 2 * col("buyer_is_maker").cast("int")
    return trades.filter(valid).select(
        "symbol", *FULL_TRADE_ORDER, "frame_id", side.alias("taker_side")
    )


def taker_order_flow(frames: DataFrame) -> DataFrame:
    """Compute volume by taker side and the tick rule's agreement rate with that side, per symbol and minute."""
    classified_trades = (
        OrderedSeries.of_events(
            materialize(_decode_taker_trades(frames)), (*TRADE_ORDER, "frame_id")
        )
        .with_previous("price")
        .map(
            lambda df: df.withColumn(
                "rule_side", tick(col("price"), col("previous_price"))
            )
        )
        .fill_forward("rule_side")
        .rows
    )
    sides = {"buy_volume": "1", "sell_volume": "-1", "unknown_volume": "NULL"}
    sides_match = col("taker_side") == col("rule_side")
    return classified_trades.groupBy(
        "symbol", floor_time("trade_time", MINUTE).alias("minute_start")
    ).agg(
        *[
            total(expr(f"IF(taker_side <=> {side}, quantity, 0)")).alias(name)
            for name, side in sides.items()
        ],
        count(sides_match).alias("compared_trades"),
        count_if(sides_match).alias("agreeing_trades"),
        avg(sides_match.cast("int")).alias("agreement"),
    )
