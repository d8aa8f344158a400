"""Metrics that compare markets with different quote assets using a common reference currency."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from tickbars.functions.amounts import ratio
from tickbars.functions.times import HOUR, floor_time
from tickbars.operators.ordered import OrderedSeries
from tickbars.operators.serving import latest_prices
from tickbars.operators.trades import (
    minute_closes,
    traded_value,
    filter_positive_amounts,
    filter_positive_price,
)
from tickbars.workspace import materialize

REFERENCE_CURRENCY = "UQD"


def turnover_in_common_quote(
    trades: DataFrame, markets: DataFrame, currency: str = REFERENCE_CURRENCY
) -> DataFrame:
    """Compute hourly turnover per base asset, converting each trade at its quote asset's last price in ``currency``.

    The as-of join is implemented as a forward fill: trades that set an asset's rate and trades that need it are
    ordered into a single series, and the rate is forward-filled.
    """
    sets_rate = col("quote_asset") == currency
    events = (
        filter_positive_amounts(trades)
        .join(markets, "symbol")
        .select(
            when(sets_rate, col("base_asset"))
            .otherwise(col("quote_asset"))
            .alias("asset"),
            (~sets_rate).alias("needs_rate"),
            "base_asset",
            "trade_time",
            "trade_id",
            col("price").cast("double"),
            traded_value().alias("quoted"),
            when(sets_rate, col("price").cast("double")).alias("rate"),
        )
    )
    series = OrderedSeries.of_events(
        events, ("trade_time", "needs_rate", "trade_id", "price"), keys=("asset",)
    )
    trades_with_rates = series.fill_forward("rate").rows
    converted_value = col("quoted") * when(col("needs_rate"), col("rate")).otherwise(
        1.0
    )
    return trades_with_rates.groupBy(
        "base_asset", floor_time("trade_time", HOUR).alias("hour_start")
    ).agg(
        coalesce(F.sum(converted_value), lit(0.0)).alias("turnover"),
        F.count(converted_value).alias("priced_trades"),
        count_if(converted_value.isNull()).alias("unpriced_trades"),
    )


def cross_rate_deviations(
    trades: DataFrame, markets: DataFrame, currency: str = REFERENCE_CURRENCY
) -> DataFrame:
    """Compare each cross market's minute close with the rate implied by its assets' prices in ``currency``."""
    closes = materialize(
        minute_closes(trades).join(
            markets.select("symbol", "base_asset", "quote_asset"), "symbol"
        )
    )
    is_reference_quote = col("quote_asset") == currency
    cross_rates = closes.filter(~is_reference_quote)
    for side in ("base", "quote"):
        leg = closes.filter(is_reference_quote).selectExpr(
            f"base_asset AS {side}_asset",
            "minute_start",
            f"symbol AS {side}_symbol",
            f"close_price AS {side}_close",
        )
        cross_rates = cross_rates.join(leg, [f"{side}_asset", "minute_start"])
    implied_price = ratio("base_close", "quote_close")
    return cross_rates.select(
        "symbol",
        "base_symbol",
        "quote_symbol",
        "minute_start",
        "close_price",
        implied_price.alias("implied_price"),
        (col("close_price").cast("double") / implied_price).alias("price_ratio"),
    )


def _build_rate_edges(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Build an (``asset``, ``neighbour``) edge in each direction for every traded market, with its latest ``rate``."""
    rates = latest_prices(filter_positive_price(trades)).join(markets, "symbol")
    return rates.withColumn("is_base", explode(lit([True, False]))).selectExpr(
        "symbol",
        "is_base",
        "double(latest_price) AS rate",
        "IF(is_base, base_asset, quote_asset) AS asset",
        "IF(is_base, quote_asset, base_asset) AS neighbour",
    )


def asset_values_by_route(
    trades: DataFrame, markets: DataFrame, currency: str = REFERENCE_CURRENCY
) -> DataFrame:
    """Return each asset's value in ``currency`` via the shortest path through traded markets, or null if unreachable.

    Uses a breadth-first search with one join per hop. Each level is materialized to keep the query plan from growing.
    """
    edges = materialize(_build_rate_edges(trades, markets))
    assets = markets.select(
        explode(array("base_asset", "quote_asset")).alias("asset")
    ).distinct()

    root = assets.filter(col("asset") == currency)
    levels = [
        materialize(
            root.selectExpr(
                "asset", "0 AS hops", "string(NULL) AS via_symbol", "1D AS unit_value"
            )
        )
    ]
    for hops in count(1):
        frontier = levels[-1].select(col("asset").alias("neighbour"), "unit_value")
        candidate_routes = edges.join(frontier, "neighbour").selectExpr(
            "asset",
            f"{hops} AS hops",
            "symbol AS via_symbol",
            "IF(is_base, unit_value * rate, unit_value / rate) AS unit_value",
        )
        # Edges are bidirectional, so an already visited candidate can only be in one of the last two levels.
        routes = reduce(DataFrame.union, levels[-2:], candidate_routes)
        shortest_routes = routes.groupBy("asset").agg(
            F.min(struct("hops", "via_symbol", "unit_value")).alias("route")
        )
        level = materialize(
            shortest_routes.select("asset", "route.*").filter(col("hops") == hops)
        )
        if level.isEmpty():
            return assets.join(reduce(DataFrame.union, levels), "asset", "left")
        levels.append(level)
