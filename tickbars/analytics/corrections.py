"""Detect recoverable errors in stored trades and suggest corrected values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, struct, trim, upper, when

from tickbars.functions.times import HOUR, from_millis

# SQL expressions that convert an epoch timestamp sent in the wrong unit to milliseconds.
TIME_UNIT_CORRECTIONS = {
    "seconds": "try_multiply(trade_time_ms, 1000)",
    "microseconds": "trade_time_ms div 1000",
}


def misdated_trades(trades: DataFrame, tolerance_seconds: int = HOUR) -> DataFrame:
    """Return trades whose trade time differs from the exchange's event time by more than the tolerance.

    These trades are assigned to the wrong candle. If interpreting the timestamp in another unit brings it within
    the tolerance, ``sent_in`` is that unit and ``corrected_time`` is the converted timestamp. Otherwise both are null.
    """

    def is_within_tolerance(millis_expr: str) -> Column:
        return (
            expr(f"abs(double({millis_expr}) - event_time_ms)")
            <= tolerance_seconds * 1000
        )

    def build_correction(unit: str, millis_expr: str) -> Column:
        return struct(
            lit(unit).alias("sent_in"),
            from_millis(expr(millis_expr)).alias("corrected_time"),
        )

    corrections = [
        when(is_within_tolerance(millis_expr), build_correction(unit, millis_expr))
        for unit, millis_expr in TIME_UNIT_CORRECTIONS.items()
    ]
    misdated = trades.filter(~is_within_tolerance("trade_time_ms")).withColumn(
        "reading", coalesce(*corrections)
    )
    return misdated.select(
        "symbol", "trade_id", "event_time", "trade_time", "reading.*"
    )


def misspelled_symbols(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Match each unlisted traded symbol to a ``listed_symbol``, ignoring case and surrounding spaces.

    Trades with these symbols produce separate candles. ``listed_symbol`` is null unless exactly one market matches.
    """
    normalised_symbol = upper(trim("symbol")).alias("spelling")
    listed = markets.groupBy(normalised_symbol).agg(
        when(count("*") == 1, F.min("symbol")).alias("listed_symbol")
    )
    unlisted = (
        trades.groupBy("symbol")
        .agg(count("*").alias("trade_count"))
        .join(markets, "symbol", "left_anti")
    )
    matched = unlisted.select("*", normalised_symbol).join(listed, "spelling", "left")
    return matched.select("symbol", "listed_symbol", "trade_count")
