"""Currency conversion and cross-rate queries over markets that share assets."""

from pyspark.sql import DataFrame, SparkSession

from tickbars.analytics import currencies
from tickbars.plans import sql_parts as sql
from tickbars.sources.dataset import read_table


def _read_trades_and_markets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "stored_trades"), read_table(
        spark, data_dir, "markets"
    )


def turnover_in_common_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly turnover per asset in the common quote currency, using the exchange rate as of each trade."""
    return currencies.turnover_in_common_quote(
        *_read_trades_and_markets(spark, data_dir)
    )


TURNOVER_IN_COMMON_QUOTE_SQL = f"""
    WITH listed AS (SELECT * FROM {sql.POSITIVE_TRADES} JOIN markets USING (symbol)),
    rates AS (
        SELECT base_asset AS asset, trade_time AS since, last(price ORDER BY trade_id, price) AS rate
        FROM listed WHERE quote_asset = 'UQD' GROUP BY ALL
    ), converted AS (
        SELECT base_asset, trade_time, price::DOUBLE * quantity * if(quote_asset = 'UQD', 1, rate) AS worth
        FROM listed ASOF LEFT JOIN rates ON asset = quote_asset AND trade_time >= since
    )
    SELECT base_asset, {sql.floor_time("trade_time", 3600)} AS hour_start, coalesce(sum(worth), 0) AS turnover,
        count(worth) AS priced_trades, count(*) - count(worth) AS unpriced_trades
    FROM converted GROUP BY ALL"""


def cross_rate_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cross market's minute close with the price implied by its two common-quote markets."""
    return currencies.cross_rate_deviations(*_read_trades_and_markets(spark, data_dir))


CROSS_RATE_DEVIATIONS_SQL = f"""
    WITH closes AS (SELECT * FROM {sql.MINUTE_CLOSES} JOIN markets USING (symbol))
    SELECT c.symbol, b.symbol AS base_symbol, q.symbol AS quote_symbol, c.minute_start, c.close_price,
        {sql.ratio("b.close_price", "q.close_price")} AS implied_price, c.close_price / implied_price AS price_ratio
    FROM closes c
    JOIN closes b ON b.base_asset = c.base_asset AND b.minute_start = c.minute_start AND b.quote_asset = 'UQD'
    JOIN closes q ON q.base_asset = c.quote_asset AND q.minute_start = c.minute_start AND q.quote_asset = 'UQD'
    WHERE c.quote_asset <> 'UQD'"""


def asset_values_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each asset in the common quote currency via the shortest path through traded markets."""
    return currencies.asset_values_by_route(*_read_trades_and_markets(spark, data_dir))


ASSET_VALUES_BY_ROUTE_SQL = f"""
    WITH RECURSIVE rates AS (
        SELECT symbol, base_asset, quote_asset, last(price ORDER BY {sql.TRADE_ORDER})::DOUBLE AS rate
        FROM stored_trades JOIN markets USING (symbol) WHERE price > 0 GROUP BY ALL
    ), links AS (
        SELECT symbol, base_asset AS asset, quote_asset AS neighbour, rate, true AS is_base FROM rates
        UNION ALL SELECT symbol, quote_asset, base_asset, rate, false FROM rates
    ), routes(asset, hops, via_symbol, unit_value) USING KEY (asset) AS (
        SELECT 'UQD', 0, NULL::VARCHAR, 1::DOUBLE
        UNION ALL
        SELECT links.asset, min(hops) + 1, min(symbol),
            arg_min(if(is_base, unit_value * rate, unit_value / rate), symbol)
        FROM routes JOIN links ON neighbour = routes.asset
        WHERE links.asset NOT IN (SELECT asset FROM recurring.routes) GROUP BY links.asset
    )
    SELECT * FROM (SELECT base_asset AS asset FROM markets UNION SELECT quote_asset FROM markets)
    LEFT JOIN routes USING (asset)"""
