"""A synthetic, deliberately corrupted dataset with far more edge cases than recorded data.

It covers skew (a third of the trades are duplicates of one row), ties in every sort column, type boundary
values, sub-millisecond timestamps, and a DST transition in the session time zone.
"""

import json
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    to_decimal,
    make_arrow_table,
    time_at_offset,
    candle,
    to_offset,
    make_payload,
    trade,
)
from tickbars.sources.dataset import SCHEMAS

MAX_AMOUNT = Decimal("999999999999.99999999")
MIN_POSITIVE_AMOUNT = Decimal("0.00000001")
DST_TRANSITION_OFFSET = to_offset(datetime(2024, 3, 10, 2))
LOG_START_OFFSET = to_offset(datetime(2024, 3, 1, 19, 59))
LOG_MIDNIGHT_OFFSET = to_offset(datetime(2024, 3, 2))

# Covers two markets for one pair, a conversion path through an inverted market, and a disconnected pair.
MARKETS = {
    "AUQD": ("A", "UQD"),
    "AUQD2": ("A", "UQD"),
    "BUQD": ("B", "UQD"),
    "BA": ("B", "A"),
    "BC": ("B", "C"),
    "AC": ("A", "C"),
    "ØC": ("Ø", "C"),
    "EØ": ("E", "Ø"),
    "XY": ("X", "Y"),
    "IDLE": ("I", "UQD"),
}
SYMBOLS = [*list(MARKETS)[:-1], "", "auqd", "AUQD ", 'q"\\\n', "￿", "😀", "L" * 300]


def _symbol(rng: random.Random) -> str:
    return rng.choice(SYMBOLS[: rng.choice([1, 4, 4, len(SYMBOLS)])])


def _price(rng: random.Random) -> Decimal:
    return (
        Decimal(
            rng.choice(
                [
                    9_900,
                    9_950,
                    9_990,
                    10_000,
                    10_000,
                    10_000,
                    10_010,
                    10_050,
                    10_100,
                    10_500,
                ]
            )
        )
        / 100
    )


def _maybe_edge_case(rng: random.Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.06 else default


def _generate_trades(rng: random.Random) -> list[dict]:
    base_offsets = [
        to_offset(datetime(1969, 12, 31, 23, 59)),
        to_offset(datetime(2024, 2, 28, 7, 59)),
        to_offset(datetime(2024, 3, 1, 19, 59)),
        *(
            DST_TRANSITION_OFFSET + hours * HOUR_MS - MINUTE_MS
            for hours in (-24, -23, -2, 0, 1)
        ),
    ]
    rows = []
    for i in range(1400):
        offset = (
            rng.choice(base_offsets)
            + rng.randrange(60) * 2500
            + _maybe_edge_case(rng, 0, 0.001, 4999.999, 1)
        )
        trade_id = _maybe_edge_case(
            rng, i, rng.randrange(50), -(2**63), 2**63 - 1, 2**18 + i
        )
        price = _maybe_edge_case(
            rng,
            _price(rng),
            None,
            0,
            -MIN_POSITIVE_AMOUNT,
            MIN_POSITIVE_AMOUNT,
            MAX_AMOUNT,
            1000,
        )
        quantity = _maybe_edge_case(
            rng,
            rng.choice([1, 1, 2, "0.12345679", rng.randrange(1, 900)]),
            None,
            0,
            -1,
            MAX_AMOUNT,
        )
        rows.append(
            trade(
                trade_id,
                offset,
                price,
                quantity,
                _symbol(rng),
                _maybe_edge_case(rng, 300, 15_000, 90_000, -1.5),
            )
        )
    rows += [
        trade(trade_id, DST_TRANSITION_OFFSET, 1, MAX_AMOUNT, "EXTREME")
        for trade_id in (-(2**63), 2**63 - 1)
    ]
    return rows + [trade(77, DST_TRANSITION_OFFSET + 2500, 100, 3, "AUQD")] * 700


def _generate_candles(rng: random.Random) -> list[dict]:
    base_offsets = [
        to_offset(datetime(2024, 2, 28, 7, 55)),
        DST_TRANSITION_OFFSET - 125 * MINUTE_MS,
        DST_TRANSITION_OFFSET - 65 * MINUTE_MS,
    ]
    rows = []
    for _ in range(1500):
        offset = (
            rng.choice([*base_offsets, DST_TRANSITION_OFFSET])
            + rng.randrange(120) * 5000
            + _maybe_edge_case(rng, 0, 0.001, 2500)
        )
        prices = {
            name: _maybe_edge_case(rng, _price(rng), None, 0, 1000)
            for name in ("open", "high", "low", "close")
        }
        overrides = {
            "total_volume": to_decimal(
                _maybe_edge_case(
                    rng, rng.choice([1, 1, 1, 5]), None, 0, 80, MIN_POSITIVE_AMOUNT
                )
            ),
            "trade_count": _maybe_edge_case(rng, 1, 0, 9),
            "processed_at": time_at_offset(
                offset + _maybe_edge_case(rng, 20_000, 30_000, 100.5)
            ),
            "window_end": time_at_offset(offset + _maybe_edge_case(rng, 5000, 10_000)),
        }
        rows.append(
            candle(offset, prices.pop("close"), _symbol(rng), **prices, **overrides)
        )
    rows += [
        candle(DST_TRANSITION_OFFSET + minute * MINUTE_MS, 7, "FLAT")
        for minute in range(45)
    ]
    rows += [
        candle(DST_TRANSITION_OFFSET + minute * MINUTE_MS, 3**minute, "TRIPLING")
        for minute in range(12)
    ]
    rows += [candle(day * DAY_MS, _price(rng), "DAILY") for day in range(45)]
    return rows + rng.sample(rows, 100) + [rows[0]] * 800


def _fuzz_json(rng: random.Random, fields: dict, edge_cases: list) -> str | None:
    if rng.random() < 0.12:
        fields[rng.choice(list(fields))] = rng.choice(edge_cases)
    if rng.random() < 0.04:
        del fields[rng.choice(list(fields))]
    extra_fields = _maybe_edge_case(rng, {}, {"x": fields}, {"v": [1]}, {"é": None})
    text = json.dumps(fields | extra_fields, ensure_ascii=rng.random() < 0.5)
    return _maybe_edge_case(
        rng,
        text,
        None,
        "",
        "ping",
        "null",
        text[:-9],
        f"[{text}]",
        f" {text}\n",
        f"{text} x",
        text * 2,
    )


def _generate_frames_and_messages(rng: random.Random) -> tuple[list[dict], list[dict]]:
    edge_cases = [
        None,
        "12",
        "n/a",
        "NaN",
        6.5,
        0.123456785,
        0,
        -1,
        2**70,
        True,
        [],
        1e12,
        10**15,
    ]
    base_offsets = [
        LOG_START_OFFSET,
        LOG_MIDNIGHT_OFFSET - MINUTE_MS,
        LOG_MIDNIGHT_OFFSET + 2 * HOUR_MS,
    ]
    frames, messages = [], []
    for frame_id in range(900):
        sent_ms = rng.choice(base_offsets) + rng.randrange(48) * 2500
        trade_ms = _maybe_edge_case(
            rng,
            sent_ms,
            rng.choice(base_offsets) + 70_000,
            sent_ms - 15_000,
            sent_ms + 60_000,
        )
        fields = json.loads(
            make_payload(
                frame_id % 700,
                trade_ms,
                float(_price(rng)),
                _maybe_edge_case(rng, 2, 9e11),
                _symbol(rng),
            )
        )
        frame_fields = dict(zip("tspqET", fields.values())) | {
            "p": str(fields["price"]),
            "q": str(fields["quantity"]),
        }
        frames.append(
            {
                "frame_id": frame_id,
                "received_at": time_at_offset(sent_ms),
                "value": _fuzz_json(rng, frame_fields, edge_cases),
            }
        )
        text = _fuzz_json(rng, fields, [*edge_cases, float("nan"), float("inf")])
        for _ in range(450 if frame_id == 3 else _maybe_edge_case(rng, 1, 2)):
            position = {
                "log_partition": len(messages) % 3,
                "log_offset": len(messages) // 3,
            }
            appended_at = time_at_offset(
                sent_ms + _maybe_edge_case(rng, 0, 0.5, -0.001, 60_000, 60_000.001)
            )
            messages.append(
                position | {"appended_at": appended_at, "value": text and text.encode()}
            )
    return frames, [
        *messages,
        {
            "log_partition": 9,
            "log_offset": 0,
            "appended_at": time_at_offset(LOG_MIDNIGHT_OFFSET),
            "value": b"\x9c",
        },
    ]


def write_tables(data_dir: Path, **tables: list[dict]) -> Path:
    """Write the dataset as Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return data_dir


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> Path:
    rng = random.Random(seed)
    step_sizes = [to_decimal(step) for step in ("0.5", "0.1", 1, 0, -1, None)]
    markets = [
        dict(
            zip(
                SCHEMAS["markets"].names,
                (symbol, base, quote, rng.choice(step_sizes), rng.choice(step_sizes)),
            )
        )
        for symbol, (base, quote) in MARKETS.items()
    ]
    frames, messages = _generate_frames_and_messages(rng)
    return write_tables(
        data_dir,
        feed_frames=frames,
        trade_log=messages,
        stored_trades=_generate_trades(rng),
        stored_candles=_generate_candles(rng),
        markets=markets,
    )
