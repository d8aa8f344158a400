"""Data quality reports on table integrity and feed health."""

from pyspark.sql import DataFrame, SparkSession

from tickbars.analytics import corrections, health, integrity
from tickbars.plans import sql_parts as sql
from tickbars.sources.dataset import read_table


def reconcile_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored candles against candles recomputed from stored trades."""
    return integrity.reconcile_candles(
        read_table(spark, data_dir, "stored_trades"),
        read_table(spark, data_dir, "stored_candles"),
    )


RECONCILE_CANDLES_SQL = f"""
    WITH recomputed AS (SELECT {sql.window()}, {sql.ohlcv_aggs(sql.EXACT_VOLUME)} FROM {sql.TRADES_WITH_AMOUNTS} GROUP BY ALL)
    SELECT symbol, window_start,
        CASE WHEN r.measures IS NULL THEN 'only_candles' WHEN s.measures IS NULL THEN 'only_trades'
             WHEN r.measures IS NOT DISTINCT FROM s.measures THEN 'match' ELSE 'differs' END AS status,
        coalesce(r.trade_count, 0) - coalesce(s.trade_count, 0) AS count_diff,
        coalesce(r.total_volume, 0) - if(s.measures IS NULL, 0, s.total_volume) AS volume_diff
    FROM (SELECT *, [{sql.OHLCV}] AS measures FROM recomputed) r
    FULL JOIN (SELECT *, [{sql.OHLCV}] AS measures FROM {sql.latest_versions()}) s USING (symbol, window_start)"""


def candle_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate, conflicting, incomplete and invalid candles in the candle table."""
    return integrity.validate_candles(read_table(spark, data_dir, "stored_candles"))


CANDLE_INTEGRITY_CHECK_SQL = f"""
    WITH windows AS (
        SELECT symbol, window_start, count(*) AS copies, count(*) > 1 AS repeated,
            count(DISTINCT ({sql.OHLCV})) > 1 AS conflicting,
            bool_or(list_count([{sql.OHLCV}]) < 6) AS missing_value,
            bool_or(list_min([{sql.OHLCV}]) <= 0) AS not_positive,
            bool_or(low_price > open_price OR low_price > close_price OR low_price > high_price
                OR high_price < open_price OR high_price < close_price) AS bad_range,
            bool_or(epoch_us(window_start) % 5000000 <> 0 OR window_end <> window_start + INTERVAL 5 SECOND)
                AS bad_window
        FROM stored_candles GROUP BY symbol, window_start
    )
    SELECT symbol, window_start, fault, copies FROM windows
    UNPIVOT (found FOR fault IN (repeated, conflicting, missing_value, not_positive, bad_range, bad_window))
    WHERE found"""


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing trade ID ranges to backfill for each symbol."""
    return integrity.trade_id_gaps(read_table(spark, data_dir, "stored_trades"))


TRADE_ID_GAPS_SQL = """
    WITH ids AS (
        SELECT symbol, trade_id::HUGEINT AS id, lag(trade_id::HUGEINT) OVER ids AS below,
            lag(max(trade_time)) OVER ids AS time_before, min(trade_time) AS time_after
        FROM stored_trades GROUP BY symbol, trade_id WINDOW ids AS (PARTITION BY symbol ORDER BY trade_id)
    )
    SELECT symbol, (below + 1)::BIGINT AS first_missing_id, (id - 1)::BIGINT AS last_missing_id,
        TRY_CAST(id - below - 1 AS BIGINT) AS missing_count, time_before, time_after
    FROM ids WHERE id - below > 1"""


def bad_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored trades whose price is null, non-positive, or more than 5% from the per-minute median."""
    return integrity.bad_prints(read_table(spark, data_dir, "stored_trades"))


BAD_PRINTS_SQL = f"""
    WITH prints AS (SELECT *, {sql.floor_time("trade_time", 60)} AS minute_start FROM stored_trades),
    medians AS (
        SELECT symbol, minute_start, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
        FROM prints WHERE price > 0 GROUP BY ALL HAVING count(*) >= 5
    )
    SELECT symbol, trade_id, trade_time, price, median_price,
        CASE WHEN price IS NULL THEN 'missing' WHEN price <= 0 THEN 'not_positive'
             WHEN abs(price - median_price) * 20 > median_price THEN 'off_market' END AS reason
    FROM prints LEFT JOIN medians USING (symbol, minute_start) WHERE reason IS NOT NULL"""


def market_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stored trades against the listed markets and their tick and lot sizes."""
    return integrity.market_rule_violations(
        read_table(spark, data_dir, "stored_trades"),
        read_table(spark, data_dir, "markets"),
    )


MARKET_RULE_VIOLATIONS_SQL = """
    WITH checked AS (
        SELECT symbol, trade_time, markets.symbol IS NULL AS unknown_symbol,
            CASE WHEN tick_size > 0 THEN price % tick_size <> 0 END AS off_tick,
            CASE WHEN lot_size > 0 THEN quantity % lot_size <> 0 END AS off_lot
        FROM stored_trades LEFT JOIN markets USING (symbol)
    )
    SELECT symbol, violation, count(*) AS trade_count,
        min(trade_time) AS first_trade_time, max(trade_time) AS last_trade_time
    FROM checked UNPIVOT (found FOR violation IN (unknown_symbol, off_tick, off_lot)) WHERE found GROUP BY ALL"""


def trade_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and duplicate trades at each stage: feed, log and trade table."""
    stage_dfs = (
        read_table(spark, data_dir, name)
        for name in ("feed_frames", "trade_log", "stored_trades")
    )
    return health.trade_delivery_audit(*stage_dfs)


TRADE_DELIVERY_AUDIT_SQL = f"""
    WITH {sql.FEED_CTES}, {sql.LOG_CTES}, named AS (
        SELECT symbol, trade_id, count(frame_id) AS frames, count(log_offset) AS messages, count(processed_at) AS stored
        FROM (FROM frames UNION ALL BY NAME FROM decoded UNION ALL BY NAME FROM stored_trades)
        WHERE symbol IS NOT NULL AND trade_id IS NOT NULL GROUP BY ALL
    )
    SELECT symbol, frames > 0 AS in_feed, messages > 0 AS in_log, stored > 0 AS in_table, count(*) AS trade_count,
        min(trade_id) AS min_trade_id, max(trade_id) AS max_trade_id,
        sum(frames)::BIGINT AS frame_rows, sum(messages)::BIGINT AS message_rows, sum(stored)::BIGINT AS table_rows
    FROM named GROUP BY ALL"""


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than one minute with no events for any symbol."""
    return health.feed_outages(read_table(spark, data_dir, "stored_trades"))


FEED_OUTAGES_SQL = f"""
    SELECT lag(event_time) OVER (ORDER BY event_time) AS silent_from, event_time AS silent_until,
        {sql.millis_between("silent_from", "silent_until")} AS silent_ms
    FROM stored_trades QUALIFY silent_until > silent_from + INTERVAL 60 SECOND"""


def late_trades_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged trades that would be late under watermark delays from zero to one hour."""
    return health.late_trades_by_delay(read_table(spark, data_dir, "trade_log"))


LATE_TRADES_BY_DELAY_SQL = f"""
    WITH {sql.LOG_CTES}, marked AS (
        SELECT {sql.window()}, max(trade_time) OVER (
            ORDER BY {sql.floor_time("appended_at", 5)} RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
        ) AS mark FROM candle_trades
    )
    SELECT delay_seconds, (SELECT count(*) FROM marked) AS trade_count, count(symbol) AS late_trades,
        count(DISTINCT (symbol, window_end)) FILTER (symbol IS NOT NULL) AS late_candles
    FROM (SELECT unnest([0, 5, 10, 30, 60, 300, 3600]) AS delay_seconds)
    LEFT JOIN marked ON epoch_us(mark) - epoch_us(window_end) >= delay_seconds * 1000000::BIGINT
    GROUP BY delay_seconds"""


def candle_emission_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics for the latency between a candle's window end and its first write."""
    return health.candle_emission_delay(read_table(spark, data_dir, "stored_candles"))


CANDLE_EMISSION_DELAY_SQL = f"""
    WITH delays AS (
        SELECT window_start, {sql.millis_between("window_start + INTERVAL 5 SECOND", "min(processed_at)")} AS delay
        FROM stored_candles GROUP BY symbol, window_start
    )
    SELECT {sql.floor_time("window_start", 3600)} AS hour_start, count(*) AS candle_count, min(delay) AS min_delay_ms,
        list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_delay_ms,
        list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_ms, max(delay) AS max_delay_ms
    FROM delays GROUP BY ALL"""


def frame_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed's JSON keys and value types by hour to detect schema drift."""
    return health.frame_schema_drift(read_table(spark, data_dir, "feed_frames"))


FRAME_SCHEMA_DRIFT_SQL = f"""
    WITH {sql.FEED_CTES}, members AS (
        SELECT frame_id, received_at, unnest(json_keys(body)) AS json_key, unnest(json_type(body, '$.*')) AS kind,
            generate_subscripts(json_keys(body), 1) AS place
        FROM frames WHERE json_type(body) = 'OBJECT'
    ), last_members AS (SELECT frame_id, received_at, json_key, arg_max(kind, place) AS kind FROM members GROUP BY ALL)
    SELECT {sql.floor_time("received_at", 3600)} AS hour_start, json_key,
        CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
             ELSE lower(kind) END AS json_type,
        count(*) AS frame_count, min(received_at) AS first_received_at
    FROM last_members GROUP BY ALL"""


def log_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly traffic and missing offsets per log partition to detect message loss and skew."""
    return health.log_partition_health(read_table(spark, data_dir, "trade_log"))


LOG_PARTITION_HEALTH_SQL = f"""
    WITH hours AS (
        SELECT log_partition, {sql.floor_time("appended_at", 3600)} AS hour_start, count(*) AS message_count,
            coalesce(sum(octet_length(value)), 0)::BIGINT AS payload_bytes,
            min(log_offset) AS first_offset, max(log_offset) AS last_offset
        FROM trade_log GROUP BY ALL
    )
    SELECT *, last_offset - message_count
            - lag(last_offset, 1, first_offset - 1) OVER (PARTITION BY log_partition ORDER BY hour_start)
            AS missing_offsets,
        message_count / sum(message_count) OVER (PARTITION BY hour_start) AS traffic_share
    FROM hours"""


def misdated_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored trades whose trade and event times differ by over an hour, correcting epoch unit errors."""
    return corrections.misdated_trades(read_table(spark, data_dir, "stored_trades"))


MISDATED_TRADES_SQL = """
    SELECT symbol, trade_id, event_time, trade_time,
        CASE WHEN abs(trade_time_ms::HUGEINT * 1000 - event_time_ms) <= 3600000 THEN 'seconds'
             WHEN abs(trade_time_ms // 1000 - event_time_ms) <= 3600000 THEN 'microseconds' END AS sent_in,
        epoch_ms(CASE sent_in WHEN 'seconds' THEN trade_time_ms * 1000
                              WHEN 'microseconds' THEN trade_time_ms // 1000 END) AS corrected_time
    FROM stored_trades WHERE abs(trade_time_ms::HUGEINT - event_time_ms) > 3600000"""


def misspelled_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlisted traded symbols and match each to a market where possible, ignoring case and padding."""
    return corrections.misspelled_symbols(
        read_table(spark, data_dir, "stored_trades"),
        read_table(spark, data_dir, "markets"),
    )


MISSPELLED_SYMBOLS_SQL = """
    SELECT symbol,
        (SELECT if(count(*) = 1, min(m.symbol), NULL) FROM markets m
         WHERE upper(trim(m.symbol, ' ')) = upper(trim(t.symbol, ' '))) AS listed_symbol,
        count(*) AS trade_count
    FROM stored_trades t ANTI JOIN markets USING (symbol) GROUP BY symbol"""
