"""Shared DuckDB SQL fragments, written for readability rather than performance."""

from tickbars.functions.times import MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS

TRADE_ORDER = "trade_time, trade_id, price"
EXACT_VOLUME = "sum(quantity)"
STORED_VOLUME = "TRY_CAST(sum(quantity) AS DECIMAL(20,8))"


def floor_time(time_expr: str, seconds: int | str) -> str:
    return f"time_bucket(to_seconds({seconds}), {time_expr}, TIMESTAMP '1970-01-01')"


def millis_between(start: str, end: str) -> str:
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) * 0.001) AS BIGINT)"


def ratio(numerator: str, denominator: str) -> str:
    return f"(CAST(({numerator}) * 100000000 AS HUGEINT) / CAST(({denominator}) * 100000000 AS HUGEINT))"


def window(seconds: int = 5) -> str:
    start = floor_time("trade_time", seconds)
    return f"{start} AS window_start, {start} + to_seconds({seconds}) AS window_end, symbol"


def ohlcv_aggs(volume_expr: str = STORED_VOLUME, order: str = TRADE_ORDER) -> str:
    return f"""
        first(price ORDER BY {order}) AS open_price, max(price) AS high_price, min(price) AS low_price,
        last(price ORDER BY {order}) AS close_price, {volume_expr} AS total_volume, count(*) AS trade_count"""


def select_sliding_candles(trade_table: str) -> str:
    """Build a SELECT for one-minute candles sliding every 5 seconds. The caller must add the GROUP BY."""
    start = f"{floor_time('trade_time', 5)} - to_seconds(back)"
    return f"""
        SELECT {start} AS window_start, {start} + INTERVAL 60 SECOND AS window_end, symbol, {ohlcv_aggs()}
        FROM (SELECT *, unnest(range(0, 60, 5)) AS back FROM {trade_table})"""


_PRICE_UNITS = "sum((price * 100000000)::HUGEINT)"
PRICE_BAR_AGGS = f"""
    ((sign({_PRICE_UNITS}) * ((2 * abs({_PRICE_UNITS}) + count(*)) // (2 * count(*))))::DECIMAL(20,0)
        * 0.00000001)::DECIMAL(20,8) AS avg_price,
    {STORED_VOLUME} AS total_volume, count(*) AS trade_count"""


# Groups candle_trades by window, keeping only windows closed by the watermark after all input is processed.
GROUP_BY_FINAL_WINDOWS = """
    GROUP BY window_start, window_end, symbol
    HAVING window_end <= (SELECT max(trade_time) - INTERVAL 10 SECOND FROM candle_trades)"""


def _extract_json_field(
    key: str, json_types: str, sql_type: str, pattern: str = "(?s).*"
) -> str:
    text = f"json_extract_string(body, '$.{key}')"
    is_valid = f"json_type(body, '$.{key}') SIMILAR TO '{json_types}' AND {text} SIMILAR TO '{pattern}'"
    return f"CASE WHEN {is_valid} THEN TRY_CAST({text} AS {sql_type}) END"


def _trade_ctes(source_cte: str) -> str:
    return f"""
    clean_trades AS (
        SELECT *, epoch_ms(event_time_ms) AS event_time, epoch_ms(trade_time_ms) AS trade_time FROM {source_cte}
        WHERE COLUMNS(['trade_id', 'symbol', 'price', 'quantity']) IS NOT NULL
          AND event_time_ms BETWEEN {MIN_EPOCH_MILLIS} AND {MAX_EPOCH_MILLIS}
          AND trade_time_ms BETWEEN {MIN_EPOCH_MILLIS} AND {MAX_EPOCH_MILLIS}
    ),
    candle_trades AS (
        SELECT *, epoch_ms(trade_time_ms) AS trade_time FROM {source_cte}
        WHERE COLUMNS(['trade_id', 'symbol', 'price', 'quantity']) IS NOT NULL
          AND trade_time_ms BETWEEN 0 AND {MAX_EPOCH_MILLIS}
    )"""


_INTEGER, _NUMBER = "U?BIGINT", "U?BIGINT|DOUBLE"
_WHOLE_TEXT = r"[-+]?\d+"
_DECIMAL_TEXT = r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?"

# Defines the decoded, clean_trades and candle_trades CTEs over the trade log.
LOG_CTES = f"""
    decoded AS (
        SELECT log_partition, log_offset, appended_at,
            {_extract_json_field("trade_id", _INTEGER, "BIGINT")} AS trade_id,
            {_extract_json_field("symbol", "VARCHAR", "VARCHAR")} AS symbol,
            {_extract_json_field("price", _NUMBER, "DECIMAL(20,8)")} AS price,
            {_extract_json_field("quantity", _NUMBER, "DECIMAL(20,8)")} AS quantity,
            {_extract_json_field("price", _NUMBER, "DOUBLE")} AS sent_price,
            {_extract_json_field("quantity", _NUMBER, "DOUBLE")} AS sent_quantity,
            {_extract_json_field("event_time_ms", _INTEGER, "BIGINT")} AS event_time_ms,
            {_extract_json_field("trade_time_ms", _INTEGER, "BIGINT")} AS trade_time_ms
        FROM (SELECT *, TRY_CAST(try(decode(value)) AS JSON) AS body FROM trade_log)
    ), {_trade_ctes("decoded")}"""

# Defines the frames and accepted_frames CTEs over the feed. Invalid fields in frames are null.
FEED_CTES = f"""
    frames AS (
        SELECT *,
            {_extract_json_field("t", f"{_INTEGER}|VARCHAR", "BIGINT", _WHOLE_TEXT)} AS trade_id,
            {_extract_json_field("s", "VARCHAR", "VARCHAR")} AS symbol,
            {_extract_json_field("p", f"{_NUMBER}|VARCHAR", "VARCHAR", _DECIMAL_TEXT)} AS price_digits,
            {_extract_json_field("q", f"{_NUMBER}|VARCHAR", "VARCHAR", _DECIMAL_TEXT)} AS quantity_digits,
            {_extract_json_field("E", f"{_INTEGER}|VARCHAR", "BIGINT", _WHOLE_TEXT)} AS event_time_ms,
            {_extract_json_field("T", f"{_INTEGER}|VARCHAR", "BIGINT", _WHOLE_TEXT)} AS trade_time_ms,
            if(isfinite(TRY_CAST(price_digits AS DOUBLE)), TRY_CAST(price_digits AS DOUBLE), NULL) AS sent_price,
            if(isfinite(TRY_CAST(quantity_digits AS DOUBLE)), TRY_CAST(quantity_digits AS DOUBLE), NULL)
                AS sent_quantity
        FROM (SELECT *, TRY_CAST(value AS JSON) AS body FROM feed_frames)
    ),
    accepted_frames AS (
        SELECT *, TRY_CAST(price_digits AS DECIMAL(20,8)) AS price,
            TRY_CAST(quantity_digits AS DECIMAL(20,8)) AS quantity
        FROM frames WHERE COLUMNS('^(trade_id|symbol|sent_.*|.*_ms)$') IS NOT NULL
    )"""

# Extends FEED_CTES with clean_trades and candle_trades, derived directly from the feed.
FEED_TRADES_CTES = f"{FEED_CTES}, {_trade_ctes('accepted_frames')}"

SENT_FIELDS = "trade_id, symbol, sent_price AS price, sent_quantity AS quantity, event_time_ms, trade_time_ms"

TRADES_WITH_AMOUNTS = (
    "(SELECT * FROM stored_trades WHERE price IS NOT NULL AND quantity IS NOT NULL)"
)
POSITIVE_TRADES = "(SELECT * FROM stored_trades WHERE price > 0 AND quantity > 0)"
MINUTE_CLOSES = f"""(
    SELECT symbol, {floor_time("trade_time", 60)} AS minute_start, last(price ORDER BY {TRADE_ORDER}) AS close_price
    FROM stored_trades WHERE price > 0 GROUP BY ALL)"""

OHLCV = "open_price, high_price, low_price, close_price, total_volume, trade_count"


def descending(columns: str) -> str:
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns.split(", "))


def latest_versions(
    condition: str = "true", tiebreak_columns: str = f"window_end, {OHLCV}"
) -> str:
    return f"""(
        SELECT * FROM stored_candles WHERE {condition} QUALIFY row_number() OVER (
            PARTITION BY symbol, window_start ORDER BY processed_at DESC, {descending(tiebreak_columns)}) = 1)"""


COMPLETE_CANDLES = latest_versions("COLUMNS(*) IS NOT NULL")
CLOSES = latest_versions("close_price > 0", "close_price")
CANDLE_WINDOW_SPEC = "PARTITION BY symbol ORDER BY window_start"
MINUTE_RETURNS = f"""(
    WITH minutes AS (
        SELECT symbol, {floor_time("window_start", 60)} AS minute_start, arg_max(close_price, window_start) AS price
        FROM {CLOSES} GROUP BY ALL
    )
    SELECT later.symbol, later.minute_start, ln({ratio("later.price", "earlier.price")}) AS log_return
    FROM minutes later JOIN minutes earlier
      ON later.symbol = earlier.symbol AND later.minute_start = earlier.minute_start + INTERVAL 1 MINUTE)"""
