"""Technical indicators and risk metrics computed from stored candles."""

from pyspark.sql import DataFrame, SparkSession

from tickbars.analytics import backtest, correlation, indicators, risk
from tickbars.plans import sql_parts as sql
from tickbars.sources.dataset import read_table

_NEXT_CANDLE_JOIN = (
    "walk JOIN numbered next ON next.symbol = walk.symbol AND next.n = walk.n + 1"
)


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-candle moving average with bands two standard deviations above and below it."""
    return indicators.bollinger_bands(read_table(spark, data_dir, "stored_candles"))


BOLLINGER_BANDS_SQL = f"""
    SELECT symbol, window_start, close_price, avg(close_price) OVER recent AS middle_band,
        middle_band + 2 * stddev_pop(close_price) OVER recent AS upper_band,
        middle_band - 2 * stddev_pop(close_price) OVER recent AS lower_band
    FROM {sql.CLOSES} WINDOW recent AS ({sql.CANDLE_WINDOW_SPEC} ROWS 19 PRECEDING) QUALIFY count(*) OVER recent = 20"""


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers between each symbol's 7-candle and 25-candle moving averages."""
    return indicators.moving_average_crossovers(
        read_table(spark, data_dir, "stored_candles")
    )


MOVING_AVERAGE_CROSSOVERS_SQL = f"""
    WITH sums AS (
        SELECT *, sum(close_price) OVER ({sql.CANDLE_WINDOW_SPEC} ROWS 6 PRECEDING) AS fast,
            sum(close_price) OVER ({sql.CANDLE_WINDOW_SPEC} ROWS 24 PRECEDING) AS slow
        FROM {sql.CLOSES} QUALIFY row_number() OVER ({sql.CANDLE_WINDOW_SPEC}) >= 25
    )
    SELECT symbol, window_start, if(fast * 25 > slow * 7, 'up', 'down') AS direction, close_price,
        fast::DOUBLE / 7 AS fast_mean, slow::DOUBLE / 25 AS slow_mean
    FROM sums WHERE fast * 25 <> slow * 7 QUALIFY direction <> lag(direction) OVER ({sql.CANDLE_WINDOW_SPEC})"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candles with more than five times the symbol's mean volume over the preceding hour."""
    return indicators.volume_spikes(read_table(spark, data_dir, "stored_candles"))


VOLUME_SPIKES_SQL = f"""
    SELECT symbol, window_start, total_volume, count(*) OVER past AS baseline_candles,
        avg(total_volume) OVER past AS baseline_volume
    FROM {sql.latest_versions("total_volume > 0", "total_volume")}
    WINDOW past AS ({sql.CANDLE_WINDOW_SPEC} RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
    QUALIFY baseline_candles >= 5 AND total_volume * baseline_candles::INTEGER > 5 * sum(total_volume) OVER past"""


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-candle exponential moving averages, MACD and its signal line."""
    return indicators.ema_macd(read_table(spark, data_dir, "stored_candles"))


EMA_MACD_SQL = f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, close_price::DOUBLE AS price, row_number() OVER ({sql.CANDLE_WINDOW_SPEC}) AS n FROM {sql.CLOSES}
    ), walk(symbol, n, window_start, ema_12, ema_26, macd_signal) AS (
        SELECT symbol, n, window_start, price, price, 0::DOUBLE FROM numbered WHERE n = 1
        UNION ALL
        SELECT next.symbol, next.n, next.window_start, ema_12 + 2 / 13 * (price - ema_12) AS fast,
            ema_26 + 2 / 27 * (price - ema_26) AS slow, macd_signal + 2 / 10 * (fast - slow - macd_signal)
        FROM {_NEXT_CANDLE_JOIN}
    )
    SELECT symbol, window_start, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal FROM walk"""


def rsi_and_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-candle relative strength index (RSI) and average true range (ATR)."""
    return indicators.rsi_and_atr(read_table(spark, data_dir, "stored_candles"))


RSI_AND_ATR_SQL = f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, row_number() OVER ({sql.CANDLE_WINDOW_SPEC}) AS n, lag(close_price) OVER ({sql.CANDLE_WINDOW_SPEC}) AS previous,
            greatest(close_price - previous, 0)::DOUBLE AS gain, greatest(previous - close_price, 0)::DOUBLE AS loss,
            greatest(high_price - low_price, abs(high_price - previous), abs(low_price - previous))::DOUBLE AS reach
        FROM {sql.COMPLETE_CANDLES}
    ), walk(symbol, n, window_start, gains, losses, atr) AS (
        SELECT symbol, max(n), max(window_start), avg(gain), avg(loss), avg(reach)
        FROM numbered WHERE n BETWEEN 2 AND 15 GROUP BY symbol HAVING max(n) = 15
        UNION ALL
        SELECT next.symbol, next.n, next.window_start,
            (13 * gains + gain) / 14, (13 * losses + loss) / 14, (13 * atr + reach) / 14
        FROM {_NEXT_CANDLE_JOIN}
    )
    SELECT symbol, window_start, if(gains + losses = 0, 50, 100 * gains / (gains + losses)) AS rsi, atr FROM walk"""


def heikin_ashi_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth stored candles into Heikin-Ashi candles."""
    return indicators.heikin_ashi_candles(read_table(spark, data_dir, "stored_candles"))


HEIKIN_ASHI_CANDLES_SQL = f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, row_number() OVER ({sql.CANDLE_WINDOW_SPEC}) AS n,
            (open_price + high_price + low_price + close_price)::DOUBLE / 4 AS ha_close
        FROM {sql.COMPLETE_CANDLES}
    ), walk AS (
        SELECT *, (open_price + close_price)::DOUBLE / 2 AS ha_open FROM numbered WHERE n = 1
        UNION ALL
        SELECT next.*, (walk.ha_open + walk.ha_close) / 2 FROM {_NEXT_CANDLE_JOIN}
    )
    SELECT symbol, window_start, ha_open, greatest(high_price, ha_open, ha_close) AS ha_high,
        least(low_price, ha_open, ha_close) AS ha_low, ha_close
    FROM walk"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's largest peak-to-trough decline."""
    return risk.max_drawdown(read_table(spark, data_dir, "stored_candles"))


MAX_DRAWDOWN_SQL = f"""
    WITH peaks AS (SELECT *, max(close_price) OVER ({sql.CANDLE_WINDOW_SPEC}) AS peak_price FROM {sql.CLOSES})
    SELECT symbol, {sql.ratio("peak_price - close_price", "peak_price")} AS drawdown,
        min(window_start) OVER (PARTITION BY symbol, peak_price) AS peak_start, peak_price,
        window_start AS trough_start, close_price AS trough_price
    FROM peaks QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, window_start) = 1"""


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of minute returns for each symbol pair with at least 5 overlapping minutes."""
    return correlation.return_correlations(
        read_table(spark, data_dir, "stored_candles")
    )


RETURN_CORRELATIONS_SQL = f"""
    WITH moves AS {sql.MINUTE_RETURNS}
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_minutes,
        CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
             THEN corr(a.log_return, b.log_return) END AS correlation
    FROM moves a JOIN moves b ON a.minute_start = b.minute_start AND a.symbol < b.symbol
    GROUP BY ALL HAVING count(*) >= 5"""


def backtest_breakout_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying new highs and selling new lows, net of fees, for four lookback periods."""
    return backtest.breakout_backtest(read_table(spark, data_dir, "stored_candles"))


def _signals_sql(lookback: int) -> str:
    return f"""
        SELECT symbol, window_start, close_price, {lookback} AS lookback,
            CASE WHEN count(*) OVER earlier < {lookback} THEN NULL
                WHEN close_price > max(close_price) OVER earlier THEN 1
                WHEN close_price < min(close_price) OVER earlier THEN 0 END AS signal
        FROM {sql.CLOSES} WINDOW earlier AS ({sql.CANDLE_WINDOW_SPEC} ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING)"""


_BACKTEST_WINDOW_SPEC = "PARTITION BY symbol, lookback ORDER BY window_start"
BACKTEST_BREAKOUT_STRATEGY_SQL = f"""
    WITH signals AS ({" UNION ALL ".join(f"({_signals_sql(lookback)})" for lookback in backtest.LOOKBACKS)}),
    positions AS (
        SELECT *, lag(close_price, 1, close_price) OVER ({_BACKTEST_WINDOW_SPEC}) AS previous,
            coalesce(last_value(signal IGNORE NULLS)
                OVER ({_BACKTEST_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS holds
        FROM signals
    ), steps AS (
        SELECT *, lag(holds, 1, 0) OVER ({_BACKTEST_WINDOW_SPEC}) AS held, abs(holds - held) AS orders,
            held * ln({sql.ratio("close_price", "previous")}) + orders * ln(0.999::DOUBLE) AS step
        FROM positions
    ), levels AS (SELECT *, sum(step) OVER ({_BACKTEST_WINDOW_SPEC}) AS level FROM steps),
    falls AS (SELECT *, 1 - exp(level - max(level) OVER ({_BACKTEST_WINDOW_SPEC})) AS fall FROM levels)
    SELECT symbol, lookback, sum(orders)::BIGINT AS order_count, sum(step) AS log_return, max(fall) AS drawdown
    FROM falls GROUP BY ALL"""
