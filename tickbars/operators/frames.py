"""Parse raw exchange frames into normalised trades, and report a rejection reason for invalid frames."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    to_json,
    when,
)

from tickbars.functions.columns import all_not_null
from tickbars.functions.strict_json import (
    QUOTABLE_DIGITS,
    QUOTABLE_INTEGER,
    STRING,
    JsonField,
    parse_raw_fields,
    parse_object,
    with_struct_fields,
)
from tickbars.operators.messages import AMOUNT_FIELDS
from tickbars.schemas import FRAME

# The exchange's JSON key for each trade field, in the order validation errors are reported.
FRAME_MEMBERS = {
    "trade_id": JsonField("t", QUOTABLE_INTEGER),
    "symbol": JsonField("s", STRING),
    "price": JsonField("p", QUOTABLE_DIGITS),
    "quantity": JsonField("q", QUOTABLE_DIGITS),
    "event_time_ms": JsonField("E", QUOTABLE_INTEGER),
    "trade_time_ms": JsonField("T", QUOTABLE_INTEGER),
}


def parse_frames(frames: DataFrame) -> DataFrame:
    """Add the six trade fields (null if missing or invalid) and an ``accepted`` flag.

    Numbers may be quoted. Price and quantity remain strings so they are written to the log without precision loss.
    """
    parsed = with_struct_fields(frames, parse_object(col("value"), FRAME_MEMBERS))
    return parsed.withColumn("accepted", all_not_null(*FRAME_MEMBERS))


def frames_with_trade_key(frames: DataFrame) -> DataFrame:
    """Return frames that have a ``symbol`` and a ``trade_id``, without validating the other fields."""
    key_fields = {name: FRAME_MEMBERS[name] for name in ("symbol", "trade_id")}
    parsed = with_struct_fields(frames, parse_object(col("value"), key_fields))
    return parsed.dropna(subset=list(key_fields)).drop("value")


def with_double_amounts(parsed: DataFrame) -> DataFrame:
    return parsed.withColumns(
        {name: col(name).cast("double") for name in AMOUNT_FIELDS}
    )


def accepted_trades(parsed: DataFrame) -> DataFrame:
    """Return the accepted frames from :func:`parse_frames` as trades, with amounts cast to double."""
    return with_double_amounts(parsed.filter("accepted").select(*FRAME_MEMBERS))


def trade_messages(trades: DataFrame) -> DataFrame:
    """Serialize each trade's six frame fields as a log message, preserving the exact digits of each amount."""
    symbol_json = btrim(to_json(array("symbol")), lit("[]"))
    json_fields = [
        concat(lit(f'"{name}":'), symbol_json if name == "symbol" else col(name))
        for name in FRAME_MEMBERS
    ]
    return trades.select(
        concat(lit("{"), concat_ws(",", *json_fields), lit("}"))
        .cast("binary")
        .alias("value")
    )


def accepted_messages(parsed: DataFrame) -> DataFrame:
    """Serialize the accepted frames from :func:`parse_frames` as log messages."""
    return trade_messages(parsed.filter("accepted"))


def _first_invalid_key(is_invalid: Callable[[str], Column]) -> Column:
    return coalesce(
        *[when(is_invalid(name), field.key) for name, field in FRAME_MEMBERS.items()]
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """Return the rejected frames from :func:`parse_frames`, with a ``reason`` and the offending ``bad_key``.

    The reason is ``malformed``, ``missing_key`` or ``bad_value``, in that order of precedence.
    """
    rejected = parsed.filter("NOT accepted").withColumn(
        "raw", parse_raw_fields(col("value"), FRAME_MEMBERS)
    )
    is_malformed = isnull("raw")
    missing_key = _first_invalid_key(lambda name: isnull(f"raw.{name}"))
    reason = (
        when(is_malformed, "malformed")
        .when(missing_key.isNotNull(), "missing_key")
        .otherwise("bad_value")
    )
    bad_key = when(~is_malformed, coalesce(missing_key, _first_invalid_key(isnull)))
    return rejected.select(
        *FRAME.names, reason.alias("reason"), bad_key.alias("bad_key")
    )
