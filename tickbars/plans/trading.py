"""Market metrics computed from trades."""

from pyspark.sql import DataFrame, SparkSession

from tickbars.analytics import bars, flow, price_moves, prices, risk, takers
from tickbars.functions.times import MAX_EPOCH_MILLIS
from tickbars.plans import sql_parts as sql
from tickbars.sources.dataset import read_table

_MINUTE = sql.floor_time("trade_time", 60)
_HOUR = sql.floor_time("trade_time", 3600)
_FULL_ORDER = f"{sql.TRADE_ORDER}, quantity"
_BAR_AGGS = f"min(trade_time) AS first_trade_time, max(trade_time) AS last_trade_time, {sql.ohlcv_aggs(sql.EXACT_VOLUME)}"


def vwap_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volume-weighted average price per minute and since the start of the day."""
    return prices.vwap_bars(read_table(spark, data_dir, "stored_trades"))


VWAP_BARS_SQL = f"""
    WITH minutes AS (
        SELECT symbol, {_MINUTE} AS minute_start, sum(quantity) AS total_volume,
            sum(price::DOUBLE * quantity) AS turnover
        FROM {sql.POSITIVE_TRADES} GROUP BY ALL
    )
    SELECT *, turnover / total_volume AS vwap, sum(turnover) OVER today / sum(total_volume) OVER today AS day_vwap
    FROM minutes WINDOW today AS (PARTITION BY symbol, minute_start::DATE ORDER BY minute_start)"""


def twap_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's time-weighted average price per hour."""
    return prices.twap_bars(read_table(spark, data_dir, "stored_trades"))


TWAP_BARS_SQL = f"""
    WITH spans AS (
        SELECT symbol, price, {_HOUR} AS hour_start, trade_time AS since,
            lead(trade_time, 1, 'infinity') OVER (PARTITION BY symbol ORDER BY {sql.TRADE_ORDER}) AS until
        FROM stored_trades WHERE price > 0
    ), hours AS (SELECT DISTINCT symbol, hour_start, hour_start + INTERVAL 1 HOUR AS hour_end FROM spans),
    weighted AS (
        SELECT hours.*, price, epoch_us(least(until, hour_end)) - epoch_us(greatest(since, hours.hour_start)) AS held
        FROM hours JOIN spans ON hours.symbol = spans.symbol AND since < hour_end AND until > hours.hour_start
    )
    SELECT symbol, hour_start, sum(price::DOUBLE * held) / sum(held) AS twap, sum(held) / 1e6 AS covered_seconds
    FROM weighted GROUP BY ALL"""


def tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candles of 100 trades each."""
    return bars.tick_bars(read_table(spark, data_dir, "stored_trades"))


TICK_BARS_SQL = f"""
    WITH numbered AS (
        SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY {_FULL_ORDER}) + 99) // 100 AS bar_no
        FROM {sql.POSITIVE_TRADES}
    )
    SELECT symbol, bar_no, {_BAR_AGGS} FROM numbered GROUP BY ALL"""


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol's trading day into 50 candles of approximately equal volume."""
    return bars.volume_bars(read_table(spark, data_dir, "stored_trades"))


VOLUME_BARS_SQL = f"""
    WITH dated AS (
        SELECT *, trade_time::DATE AS trade_date, (quantity * 100000000)::HUGEINT AS units FROM {sql.POSITIVE_TRADES}
    ), summed AS (
        SELECT *, sum(units) OVER (today ORDER BY {_FULL_ORDER} ROWS UNBOUNDED PRECEDING) - units AS earlier,
            sum(units) OVER today AS day_units
        FROM dated WINDOW today AS (PARTITION BY symbol, trade_date)
    )
    SELECT symbol, trade_date, (1 + 50 * earlier // day_units)::INTEGER AS bar_no, {_BAR_AGGS} FROM summed GROUP BY ALL"""


def price_move_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candles that close once the price moves at least 0.5% from the open."""
    return price_moves.price_move_bars(read_table(spark, data_dir, "stored_trades"))


PRICE_MOVE_BARS_SQL = f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY {_FULL_ORDER}) AS n FROM {sql.POSITIVE_TRADES}
    ), walk AS (
        SELECT symbol, n, 1::BIGINT AS bar_no, price AS opened, false AS closes FROM numbered WHERE n = 1
        UNION ALL
        SELECT walk.symbol, next.n, bar_no + closes::INTEGER, if(closes, price, opened),
            NOT closes AND abs(price - opened) * 200 >= opened
        FROM walk JOIN numbered next ON next.symbol = walk.symbol AND next.n = walk.n + 1
    )
    SELECT symbol, bar_no, {_BAR_AGGS}, bool_or(closes) AS is_closed
    FROM walk JOIN numbered USING (symbol, n) GROUP BY ALL"""


def rolling_day_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's rolling 24-hour candle per minute."""
    return prices.rolling_day_ticker(read_table(spark, data_dir, "stored_trades"))


ROLLING_DAY_TICKER_SQL = f"""
    WITH minutes AS (SELECT {sql.window(60)}, {sql.ohlcv_aggs(sql.EXACT_VOLUME)} FROM {sql.POSITIVE_TRADES} GROUP BY ALL)
    SELECT symbol, window_end AS as_of, first(open_price) OVER past AS open_price,
        max(high_price) OVER past AS high_price, min(low_price) OVER past AS low_price, close_price,
        sum(total_volume) OVER past AS total_volume, (sum(trade_count) OVER past)::BIGINT AS trade_count,
        {sql.ratio("close_price", "first(open_price) OVER past")} AS price_ratio
    FROM minutes WINDOW past AS ({sql.CANDLE_WINDOW_SPEC} RANGE INTERVAL 1439 MINUTE PRECEDING)"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each hour."""
    return prices.top_movers(read_table(spark, data_dir, "stored_trades"))


TOP_MOVERS_SQL = f"""
    WITH hours AS (SELECT {sql.window(3600)}, {sql.ohlcv_aggs()} FROM {sql.POSITIVE_TRADES} GROUP BY ALL),
    moves AS (
        SELECT *, if(close_price > open_price, 'up', 'down') AS direction,
            {sql.ratio("close_price", "open_price")} AS price_ratio
        FROM hours WHERE close_price <> open_price
    )
    SELECT window_start AS hour_start, direction,
        row_number() OVER (
            PARTITION BY window_start, direction ORDER BY if(direction = 'up', -price_ratio, price_ratio), symbol
        )::INTEGER AS rank_no,
        symbol, open_price, close_price, price_ratio, trade_count
    FROM moves QUALIFY rank_no <= 10"""


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily volume by price level and flag the highest-volume level."""
    return prices.volume_profile(read_table(spark, data_dir, "stored_trades"))


VOLUME_PROFILE_SQL = f"""
    WITH stepped AS (
        SELECT *, (price * 100000000)::HUGEINT AS units, (10 ** greatest(len(units::VARCHAR) - 3, 0))::HUGEINT AS step
        FROM {sql.POSITIVE_TRADES}
    ), levels AS (
        SELECT symbol, trade_time::DATE AS trade_date,
            ((units - units % step)::DECIMAL(20,0) * 0.00000001)::DECIMAL(20,8) AS price_level,
            sum(quantity) AS total_volume, count(*) AS trade_count
        FROM stepped GROUP BY ALL
    )
    SELECT *, total_volume::DOUBLE / sum(total_volume) OVER today AS volume_share,
        row_number() OVER (today ORDER BY total_volume DESC, price_level) = 1 AS is_peak
    FROM levels WINDOW today AS (PARTITION BY symbol, trade_date)"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from one-minute closing prices."""
    return risk.realized_volatility(read_table(spark, data_dir, "stored_trades"))


REALIZED_VOLATILITY_SQL = f"""
    WITH moves AS (
        SELECT symbol, minute_start::DATE AS trade_date,
            ln({sql.ratio("close_price", "lag(close_price) OVER today")}) AS move
        FROM {sql.MINUTE_CLOSES} WINDOW today AS (PARTITION BY symbol, minute_start::DATE ORDER BY minute_start)
    )
    SELECT symbol, trade_date, count(move) AS return_count, sqrt(sum(move * move)) AS volatility,
        max(abs(move)) AS largest_move
    FROM moves GROUP BY ALL"""


def tick_rule_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buy and sell volume per minute, classifying trades by the last price change (tick rule)."""
    return flow.tick_rule_order_flow(read_table(spark, data_dir, "stored_trades"))


TICK_RULE_ORDER_FLOW_SQL = f"""
    WITH ticks AS (
        SELECT *, nullif(sign(price - lag(price) OVER (PARTITION BY symbol ORDER BY {sql.TRADE_ORDER})), 0) AS tick
        FROM {sql.POSITIVE_TRADES}
    ), sided AS (
        SELECT *, last_value(tick IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY {sql.TRADE_ORDER}) AS side FROM ticks
    ), minutes AS (
        SELECT symbol, {_MINUTE} AS minute_start, sum(if(side = 1, quantity, 0)) AS buy_volume,
            sum(if(side = -1, quantity, 0)) AS sell_volume, sum(if(side IS NULL, quantity, 0)) AS unsigned_volume
        FROM sided GROUP BY ALL
    )
    SELECT *, sum(buy_volume - sell_volume) OVER (PARTITION BY symbol ORDER BY minute_start) AS cumulative_delta
    FROM minutes"""


def taker_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buy and sell volume per minute from the frames' maker flag, and the agreement rate with the tick rule."""
    return takers.taker_order_flow(read_table(spark, data_dir, "feed_frames"))


TAKER_ORDER_FLOW_SQL = f"""
    WITH {sql.FEED_CTES}, ticked AS (
        SELECT symbol, epoch_ms(trade_time_ms) AS trade_time, quantity, row_number() OVER in_order AS place,
            CASE json_extract(body, '$.m')::VARCHAR WHEN 'true' THEN -1 WHEN 'false' THEN 1 END AS side,
            nullif(sign(price - lag(price) OVER in_order), 0) AS tick
        FROM accepted_frames WHERE price > 0 AND quantity > 0 AND trade_time_ms BETWEEN 0 AND {MAX_EPOCH_MILLIS}
        WINDOW in_order AS (PARTITION BY symbol ORDER BY trade_time_ms, trade_id, price, frame_id)
    ), ruled AS (
        SELECT *, side = last_value(tick IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY place) AS agrees FROM ticked
    )
    SELECT symbol, {_MINUTE} AS minute_start, sum(if(side = 1, quantity, 0)) AS buy_volume,
        sum(if(side = -1, quantity, 0)) AS sell_volume, sum(if(side IS NULL, quantity, 0)) AS unknown_volume,
        count(agrees) AS compared_trades, count(*) FILTER (agrees) AS agreeing_trades, avg(agrees::INT) AS agreement
    FROM ruled GROUP BY ALL"""


def large_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades whose quantity exceeds the exact 99th percentile for their symbol."""
    return flow.large_trades(read_table(spark, data_dir, "stored_trades"))


LARGE_TRADES_SQL = f"""
    WITH thresholds AS (
        SELECT symbol, list(quantity ORDER BY quantity)[(99 * count(*) + 99) // 100] AS threshold
        FROM {sql.POSITIVE_TRADES} GROUP BY symbol
    )
    SELECT symbol, trade_id, trade_time, price, quantity, threshold
    FROM {sql.POSITIVE_TRADES} JOIN thresholds USING (symbol) WHERE quantity > threshold"""


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with the as-of prices 5 and 60 seconds later."""
    return flow.trade_markouts(read_table(spark, data_dir, "stored_trades"))


TRADE_MARKOUTS_SQL = f"""
    WITH instants AS (
        SELECT symbol, trade_time, last(price ORDER BY trade_id, price) AS price FROM {sql.POSITIVE_TRADES} GROUP BY ALL
    )
    SELECT t.symbol, t.trade_id, t.trade_time, t.price, t.quantity,
        soon.price AS price_after_5s, later.price AS price_after_60s
    FROM {sql.POSITIVE_TRADES} t
    ASOF JOIN instants soon ON soon.symbol = t.symbol AND t.trade_time + INTERVAL 5 SECOND >= soon.trade_time
    ASOF JOIN instants later ON later.symbol = t.symbol AND t.trade_time + INTERVAL 60 SECOND >= later.trade_time"""
