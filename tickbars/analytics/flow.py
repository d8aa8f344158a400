"""Trade-level metrics: order flow, price jumps, markouts and large trades."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    when,
)

from tickbars.functions.amounts import (
    exceeds_relative_difference,
    exact_add,
    total,
    with_precision_headroom,
)
from tickbars.functions.times import MINUTE, floor_time
from tickbars.operators.ordered import (
    BLOCK_COLUMN,
    OrderedSeries,
    before,
    so_far,
    with_range_windows,
)
from tickbars.operators.quantiles import bucketed_percentile
from tickbars.operators.trades import (
    TRADE_ORDER,
    last_trade,
    filter_positive_amounts,
    filter_positive_price,
)
from tickbars.schemas import TOTAL
from tickbars.workspace import materialize

JUMP_FRACTION = Decimal("0.01")
MARKOUT_SECONDS = (5, 60)
TRADE_OUTPUT_COLUMNS = ("symbol", "trade_id", "trade_time", "price", "quantity")


def with_jumps(trades: DataFrame, fraction: Decimal = JUMP_FRACTION) -> DataFrame:
    """Add ``previous_price`` and a jump ``direction``, which is null unless the relative change exceeds ``fraction``."""
    direction = when(col("price") > col("previous_price"), "up").otherwise("down")
    lagged_trades = (
        OrderedSeries.of_events(trades, TRADE_ORDER)
        .with_previous("price")
        .rows.drop(BLOCK_COLUMN)
    )
    return lagged_trades.withColumn(
        "direction",
        when(
            exceeds_relative_difference("price", "previous_price", fraction), direction
        ),
    )


def price_jumps(trades: DataFrame, fraction: Decimal = JUMP_FRACTION) -> DataFrame:
    """Return trades whose price differs from the symbol's previous trade price by more than ``fraction``."""
    return with_jumps(filter_positive_price(trades), fraction).dropna(
        subset="direction"
    )


def tick(price: Column, previous_price: Column) -> Column:
    """Return 1 for an uptick, -1 for a downtick and null otherwise."""
    return when(price > previous_price, 1).when(price < previous_price, -1)


def _volume_by_side(trades: DataFrame) -> OrderedSeries:
    """Aggregate volume by block, minute and ``side``. The side is null until the block's first price change."""
    series = OrderedSeries.of_events(filter_positive_amounts(trades), TRADE_ORDER)
    block_window = series.within_block
    price = col("price")
    classified_trades = series.rows.withColumns(
        {
            "previous": lag(price).over(block_window),
            "is_last": lead(lit(False), 1, True).over(block_window),
        }
    ).withColumn(
        "side",
        last(tick(price, col("previous")), ignorenulls=True).over(so_far(block_window)),
    )
    side_volumes = classified_trades.groupBy(
        *series.block_keys,
        floor_time("trade_time", MINUTE).alias("minute_start"),
        "side",
    ).agg(
        with_precision_headroom(total("quantity")).alias("volume"),
        F.max(when(isnull("previous"), price)).alias("first_price"),
        F.max(when(col("is_last"), price)).alias("last_price"),
    )
    return OrderedSeries(materialize(side_volumes), ("minute_start",))


def _signed_volume(volume_col: str, side_col: str) -> Column:
    """Return volume as positive for buys, negative for sells and null for unclassified trades."""
    return when(col(side_col) > 0, col(volume_col)).when(
        col(side_col) < 0, -col(volume_col)
    )


def _compute_block_initial_state(side_volumes: OrderedSeries) -> DataFrame:
    """Compute each block's initial side (``opening_side``) and the net volume of all preceding blocks (``earlier``)."""
    cross_block_window = side_volumes.across_blocks
    block_summaries = side_volumes.rows.groupBy(side_volumes.block_keys).agg(
        F.max("first_price").alias("first_price"),
        F.max("last_price").alias("last_price"),
        max_by("side", "last_price").alias("last_side"),
        F.sum(_signed_volume("volume", "side")).alias("net"),
        F.sum(when(isnull("side"), col("volume"))).alias("opening_volume"),
    )
    previous_side = last(coalesce("last_side", "tick"), ignorenulls=True).over(
        before(cross_block_window)
    )
    net_volume = exact_add("net", _signed_volume("opening_volume", "opening_side"))
    return (
        block_summaries.withColumn(
            "tick", tick(col("first_price"), lag("last_price").over(cross_block_window))
        )
        .withColumn("opening_side", coalesce("tick", previous_side))
        .select(
            *side_volumes.block_keys,
            "opening_side",
            F.sum(net_volume).over(before(cross_block_window)).alias("earlier"),
        )
    )


def tick_rule_order_flow(trades: DataFrame) -> DataFrame:
    """Compute per-minute buy, sell and unsigned volume using the tick rule, plus the cumulative volume delta."""
    side_volumes = _volume_by_side(trades)
    cumulative_delta = exact_add(
        "earlier",
        F.sum(_signed_volume("volume", "side")).over(side_volumes.within_block),
    )
    classified_volumes = (
        side_volumes.join_blocks(_compute_block_initial_state(side_volumes))
        .withColumn("side", coalesce("side", "opening_side", lit(0)))
        .withColumn("running", cumulative_delta.cast(TOTAL))
    )
    side_by_column = {"buy_volume": 1, "sell_volume": -1, "unsigned_volume": 0}
    return classified_volumes.groupBy("symbol", "minute_start").agg(
        *[
            total(expr(f"IF(side = {side}, volume, 0)")).alias(name)
            for name, side in side_by_column.items()
        ],
        max_by("running", BLOCK_COLUMN).alias("cumulative_delta"),
    )


def large_trades(trades: DataFrame, percentile: int = 99) -> DataFrame:
    """Return trades whose quantity exceeds the exact per-symbol percentile, included as ``threshold``."""
    valid_trades = filter_positive_amounts(trades)
    thresholds = materialize(
        bucketed_percentile(
            valid_trades, ["symbol"], "quantity", percentile, "threshold"
        )
    )
    return (
        valid_trades.join(thresholds, "symbol")
        .filter("quantity > threshold")
        .select(*TRADE_OUTPUT_COLUMNS, "threshold")
    )


def trade_markouts(
    trades: DataFrame, horizons: tuple[int, ...] = MARKOUT_SECONDS
) -> DataFrame:
    """Return each trade with ``price_after_<n>s``, the symbol's last price as of n seconds after the trade.

    The lookahead runs on one row per symbol and timestamp, so timestamp resolution bounds the rows each task
    sorts. The result is joined back to the trades, and adaptive query execution can split that join if skewed.
    """
    valid_trades = filter_positive_amounts(trades)
    max_horizon = max(horizons)
    horizon_by_column = {f"price_after_{seconds}s": seconds for seconds in horizons}
    last_prices = valid_trades.groupBy("symbol", "trade_time").agg(
        last_trade()["price"].alias("last_price")
    )
    markouts = with_range_windows(
        last_prices,
        "trade_time",
        lambda window_until: {
            name: last("last_price").over(window_until(seconds))
            for name, seconds in horizon_by_column.items()
        },
        ahead=max_horizon,
        block_seconds=10 * max_horizon,
    )
    return valid_trades.join(markouts, ["symbol", "trade_time"]).select(
        *TRADE_OUTPUT_COLUMNS, *horizon_by_column
    )
