"""Tests for frame and message decoding. All payloads are synthetic, and most are deliberately malformed."""

import json
from collections import Counter
from contextlib import suppress
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.rows import (
    make_frames_df,
    make_messages_df,
    trade,
    trades_of,
    collect_sorted_tuples,
)
from tickbars.analytics.health import frame_schema_drift
from tickbars.functions import strict_json
from tickbars.functions.strict_json import DOUBLE
from tickbars.operators.frames import (
    accepted_messages,
    accepted_trades,
    parse_frames,
    rejects,
    frames_with_trade_key,
)
from tickbars.operators.messages import (
    MESSAGE_FIELDS,
    decode_messages,
    encode_trades,
    messages_with_trade_key,
)
from tickbars.operators.trades import candle_trades, clean_trades, validate_messages


def make_json_object(fields: dict[str, str | None]) -> str:
    return (
        "{"
        + ",".join(
            f'"{key}":{value}' for key, value in fields.items() if value is not None
        )
        + "}"
    )


def make_frame(**overrides: str | None) -> str:
    return make_json_object(
        {
            "e": '"trade"',
            "E": "9",
            "s": '"A"',
            "t": "1",
            "p": '"1.5"',
            "q": '"2"',
            "T": "8",
        }
        | overrides
    )


def make_message(**overrides: str | None) -> bytes:
    return make_json_object(
        dict(zip(MESSAGE_FIELDS, ["1", '"A"', "1.5", "2", "9", "8"])) | overrides
    ).encode()


# Suffixes that could close the brackets a parser wraps around the payload.
SUFFIXES = (
    "]",
    "]}",
    ",null]}",
    ',null],"x":[0',
    ",null]} junk",
    ',{"end":"end"}]}',
    '],"items":[{}',
    ',"',
)


def test_equivalent_frame_encodings_parse_to_same_typed_trade(spark):
    equivalent_frames = [
        make_frame(),
        make_frame(p="1.5", q="2", t='"1"', T='"8"'),
        make_frame(p='"15e-1"', q='"+2."'),
        make_frame(x='{"t":0,"t":7}', m="true"),
        make_frame(t='0,"t":1'),
        f" {make_frame()}\n",
    ]
    assert (
        collect_sorted_tuples(
            accepted_trades(parse_frames(make_frames_df(spark, equivalent_frames)))
        )
        == [(1, "A", 1.5, 2.0, 9, 8)] * 6
    )


def test_rejects_report_first_validation_error(spark):
    malformed = [None, "", "ping", "null", "7", make_frame(p="NaN")]
    malformed += [
        make_frame()[:-1],
        f"[{make_frame()}]",
        make_frame() * 2,
        make_frame() + "]",
    ]
    malformed += [
        make_frame().replace('"', "'"),
        f"{make_frame()},{make_frame()}",
        make_frame(t="01"),
        make_frame(m="maybe"),
    ]
    malformed += [
        *(make_frame() + suffix for suffix in SUFFIXES),
        make_frame(x="{1:2}"),
    ]
    expected = dict.fromkeys(malformed, ("malformed", None)) | {
        "{}": ("missing_key", "t"),
        f'{{"data":{make_frame()}}}': ("missing_key", "t"),
        make_frame(T=None): ("missing_key", "T"),
        make_frame(s="null"): ("missing_key", "s"),
        make_frame(t="6.5", E=None): ("missing_key", "E"),
        make_frame(t="6.5", p='"n/a"'): ("bad_value", "t"),
        make_frame(t=str(2**63)): ("bad_value", "t"),
        make_frame(s="12"): ("bad_value", "s"),
        make_frame(p='{"a":1,"a":2}'): ("bad_value", "p"),
        make_frame(E="true"): ("bad_value", "E"),
        **{
            make_frame(q=invalid): ("bad_value", "q")
            for invalid in (
                '""',
                '"NaN"',
                '"Infinity"',
                '"1,5"',
                '"1d"',
                "1e999",
                "[1]",
            )
        },
    }
    actual = rejects(
        parse_frames(make_frames_df(spark, [make_frame(), *expected]))
    ).collect()
    assert {row.value: (row.reason, row.bad_key) for row in actual} == expected


def test_published_amounts_preserve_decimal_precision(spark):
    prices = [
        '"123456789012.12345678"',
        "1.2345678901212345678e11",
        '"+00.12345678901212345678E+12"',
    ]
    frames = make_frames_df(
        spark,
        [
            make_frame(p=p, q=q)
            for p, q in zip(prices, ['"0.000000005"', '".000000005"', '"5.e-9"'])
        ],
    )
    decoded = decode_messages(accepted_messages(parse_frames(frames)))
    assert (
        collect_sorted_tuples(decoded, "price", "quantity")
        == [(Decimal("123456789012.12345678"), Decimal("0.00000001"))] * 3
    )


def test_completeness_candle_input_and_storability_filters(spark):
    valid = (True, True, True)
    invalid = (False, False, False)
    unstorable = (True, True, False)
    expected = [
        (make_message(x="0"), valid),
        (make_message(symbol='""', price="-1", quantity="0"), valid),
        (make_message(price="999999999999.99999999"), valid),
        (make_message(trade_time_ms="-1"), valid),
        (make_message(event_time_ms=None), (False, True, False)),
        *[
            (make_message(price=price), unstorable)
            for price in ("NaN", "-Infinity", "1e12", "999999999999.999999995")
        ],
        (make_message(event_time_ms=str(2**63 - 1)), unstorable),
        *[
            (make_message(price=price), invalid)
            for price in ('"1.5"', '"NaN"', "true", "null", None)
        ],
        *[(make_message(symbol=symbol), invalid) for symbol in ("null", "5", "{}")],
        (make_message(trade_id="1.5"), invalid),
        *[
            (value, invalid)
            for value in (
                None,
                b"",
                make_message()[:-1],
                make_message() + b"x",
                make_message().replace(b"A", b"\xff"),
            )
        ],
    ]
    messages = make_messages_df(spark, [value for value, _ in expected])
    flags = collect_sorted_tuples(
        validate_messages(messages),
        "log_offset",
        "is_complete",
        "is_candle_input",
        "is_storable",
    )
    assert [
        (value, row[1:]) for (value, _), row in zip(expected, flags, strict=True)
    ] == expected
    assert collect_sorted_tuples(clean_trades(messages), "log_offset") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_tuples(candle_trades(messages), "log_offset") == [
        (0,),
        (1,),
        (2,),
        (4,),
        (9,),
    ]


@pytest.mark.parametrize(
    "extra", [None, "{}", "0" + ',"y":0' * 5000], ids=["flat", "nested", "wide"]
)
def test_amounts_round_half_up_from_exact_literals(spark, extra):
    rounded = {
        "0.123456785": "0.12345679",
        "-0.123456785": "-0.12345679",
        "0.1234567849999999999": "0.12345678",
    }
    rounded |= {"5e-09": "0.00000001", "4.9E-9": "0", "1.5e3": "1500", "0e99": "0"}
    rounded |= dict.fromkeys(
        ["1.234567890123456789e10", "12345678901.23456789e-0"], "12345678901.23456789"
    )
    decoded = decode_messages(
        make_messages_df(
            spark, [make_message(price=literal, x=extra) for literal in rounded]
        )
    )
    assert collect_sorted_tuples(decoded, "log_offset", "price") == list(
        enumerate(map(Decimal, rounded.values()))
    )


def test_invalid_value_nulls_one_field_and_trailing_text_nulls_all(spark):
    values = [
        make_message(event_time_ms='{"a":1,"a":2}'),
        *(make_message() + suffix.encode() for suffix in SUFFIXES),
    ]
    decoded = collect_sorted_tuples(
        decode_messages(make_messages_df(spark, values)), *MESSAGE_FIELDS
    )
    assert decoded == [(None,) * 6] * len(SUFFIXES) + [(1, "A", 1.5, 2, None, 8)]


def test_encode_decode_round_trip(spark):
    symbols = ["", ' a"b\\c\n', "Ø😀", "é", "x" * 500]
    rows = [
        trade(2**63 - 1 - n, -n, "999999999999.99999999", "-0.00000001", symbol)
        for n, symbol in enumerate(symbols)
    ]
    trades = trades_of(spark, rows)
    encoded = encode_trades(trades)
    assert {tuple(json.loads(row.value)) for row in encoded.collect()} == {
        MESSAGE_FIELDS
    }
    assert collect_sorted_tuples(
        decode_messages(encoded), *MESSAGE_FIELDS
    ) == collect_sorted_tuples(trades, *MESSAGE_FIELDS)


def decode_in_python(value: bytes) -> list:
    try:
        fields = json.loads(value)
    except ValueError:
        fields = {}

    def get_typed_field(name: str):
        field = fields.get(name)
        if name == "symbol":
            return field if type(field) is str else None
        if name in ("price", "quantity"):
            return float(field) if type(field) in (int, float) else None
        return field if type(field) is int and -(2**63) <= field < 2**63 else None

    return [get_typed_field(name) for name in MESSAGE_FIELDS]


NUMBERS = st.integers(-(2**65), 2**65) | st.floats(allow_nan=False)
ANY_VALUE = st.recursive(
    st.none() | st.booleans() | NUMBERS | st.text(), st.lists, max_leaves=2
)
WELL_TYPED_MESSAGES = st.fixed_dictionaries(
    {
        "trade_id": st.integers(0, 99),
        "symbol": st.text("ABC"),
        "price": NUMBERS,
        "trade_time_ms": st.integers(),
    }
)


@st.composite
def made_up_messages(draw) -> bytes:
    fields = draw(WELL_TYPED_MESSAGES) | draw(
        st.dictionaries(st.sampled_from([*MESSAGE_FIELDS, "x"]), ANY_VALUE, max_size=2)
    )
    text = json.dumps(fields, ensure_ascii=draw(st.booleans()))
    return draw(
        st.sampled_from([text, text, text, text[:-1], f"{text}}}", f"\t{text} "])
    ).encode()


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(made_up_messages(), min_size=30, max_size=60))
def test_decoding_matches_python_json_parser(spark, values):
    decoded = collect_sorted_tuples(
        decode_messages(make_messages_df(spark, values), DOUBLE),
        "log_offset",
        *MESSAGE_FIELDS,
    )
    assert [list(row[1:]) for row in decoded] == [
        decode_in_python(value) for value in values
    ]


def price_in_python(value: bytes) -> Decimal | None:
    with suppress(ValueError, ArithmeticError):
        price = json.loads(value, parse_float=Decimal, parse_int=Decimal)["price"]
        rounded = price.quantize(Decimal("1e-8"), ROUND_HALF_UP)
        return rounded if abs(rounded) < 10**12 else None


NUMBER_LITERALS = st.from_regex(
    r"-?(0|[1-9][0-9]{0,13})(\.[0-9]{8,22})?([eE][-+]?[01]?[0-9])?", fullmatch=True
)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(NUMBER_LITERALS, min_size=40, max_size=60))
def test_decoded_price_is_independent_of_other_fields(spark, prices):
    valid_messages = [
        make_message(price=price, x=extra)
        for price in prices
        for extra in (None, "[{}]", "0" + ',"y":0' * 40)
    ]
    values = [
        value + suffix.encode()
        for value in valid_messages
        for suffix in ("", *SUFFIXES)
    ]
    decoded = collect_sorted_tuples(
        decode_messages(make_messages_df(spark, values)), "log_offset", "price"
    )
    assert decoded == list(enumerate(map(price_in_python, values)))


def test_schema_drift_uses_top_level_types_and_last_duplicate_key(spark):
    frames = [
        '{"t":1,"T":"1","\\u0074":null,"":[1],"x":{"a":1,"a":2},"q\\"":false}',
        '{"T":"{"}',
    ]
    frames += ["[]", '{"z":1} x', "{}", *('{"z":1}' + suffix for suffix in SUFFIXES)]
    assert collect_sorted_tuples(
        frame_schema_drift(make_frames_df(spark, frames)),
        "json_key",
        "json_type",
        "frame_count",
    ) == [
        ("", "array", 1),
        ("T", "string", 2),
        ('q"', "boolean", 1),
        ("t", "null", 1),
        ("x", "object", 1),
    ]


def generate_single_edit_mutations(payload, tokens) -> list:
    """Return every variant of ``payload`` with one of ``tokens`` inserted before, or replacing, a character."""
    return [
        payload[:n] + token + payload[n + skip :]
        for n in range(len(payload))
        for token in tokens
        for skip in (0, 1)
    ]


def test_schema_drift_matches_python_json_parser_on_single_character_mutations(spark):
    valid_frame = (
        '{"k1":"a:12","t":120, "T": -10.50,"\\"":"\\":3","x":{"y":"z"},"m":true}'
    )
    mutations = generate_single_edit_mutations(valid_frame, '"0:,\\\t')
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        dict: "object",
    }
    expected = Counter()
    for text in mutations:
        with suppress(ValueError):
            expected.update(
                (key, json_types[type(value)])
                for key, value in json.loads(text).items()
            )
    actual = frame_schema_drift(make_frames_df(spark, mutations)).collect()
    assert {
        (row.json_key, row.json_type): row.frame_count for row in actual
    } == expected


def test_decoding_matches_python_json_parser_on_single_byte_mutations(spark):
    valid_message = make_message(price="1.5e-3", m="true")
    tokens = [b"", *(bytes([byte]) for byte in b'"0:,}.-e \t\\\xff')]
    mutations = generate_single_edit_mutations(valid_message, tokens)
    decoded = collect_sorted_tuples(
        decode_messages(make_messages_df(spark, mutations), DOUBLE),
        "log_offset",
        *MESSAGE_FIELDS,
    )
    assert {mutations[row[0]]: list(row[1:]) for row in decoded} == {
        value: decode_in_python(value) for value in mutations
    }


def test_extracts_trade_key_from_flat_objects_without_regex_or_tagging(
    spark, monkeypatch
):
    monkeypatch.setattr(strict_json, "_usual_object", lambda members: "(?!)")
    monkeypatch.setattr(strict_json, "_tag", lambda text, allow_nan: lit(""))
    symbols = ["A", "1INCH", "Ø", ""]
    json_literals = [json.dumps(symbol) for symbol in symbols]
    keyed_frames = frames_with_trade_key(
        make_frames_df(spark, [make_frame(s=literal) for literal in json_literals])
    )
    keyed_messages = messages_with_trade_key(
        make_messages_df(
            spark, [make_message(symbol=literal) for literal in json_literals]
        )
    )
    expected = [(symbol, 1) for symbol in sorted(symbols)]
    assert (
        collect_sorted_tuples(keyed_frames, "symbol", "trade_id")
        == collect_sorted_tuples(keyed_messages, "symbol", "trade_id")
        == expected
    )


EDGE_CASE_VALUES = [
    None,
    "null",
    "true",
    "false",
    "12",
    "-0",
    "1.0",
    "1e0",
    "-2.5e-30",
    "1e999",
    "-1e999",
    "NaN",
    str(2**63),
]
EDGE_CASE_VALUES += [
    '""',
    '"12"',
    '"true"',
    '"Infinity"',
    '"E"',
    '"}"',
    '"["',
    '"\\u00d8"',
    '"\ufffd"',
    "{}",
    "[]",
    '["A"]',
]


def test_message_trade_keys_match_python_json_parser(spark):
    values = [
        make_message(**{key: literal})
        for key in ("symbol", "trade_id", "x")
        for literal in EDGE_CASE_VALUES
    ]
    values += [
        make_message(x=f'0,"{key}":{literal}')
        for key in ("symbol", "trade_id", "fault")
        for literal in EDGE_CASE_VALUES[1:]
    ]
    values += [
        b"",
        b"}",
        b"null}",
        b"{}",
        make_message() * 2,
        *(make_message() + suffix.encode() for suffix in SUFFIXES),
    ]
    values += generate_single_edit_mutations(
        make_message(m="true"),
        [b"", *(bytes([byte]) for byte in b'"0:,{}[.-e \t\\\xff')],
    )
    decoded = [
        (offset, *decode_in_python(value)[:2]) for offset, value in enumerate(values)
    ]
    keyed_messages = messages_with_trade_key(make_messages_df(spark, [*values, None]))
    assert collect_sorted_tuples(
        keyed_messages, "log_offset", "trade_id", "symbol"
    ) == [row for row in decoded if None not in row]


def test_frame_trade_keys_match_full_parse(spark):
    values = [
        None,
        *(
            make_frame(**{key: literal})
            for key in "stSTx"
            for literal in EDGE_CASE_VALUES
        ),
    ]
    frames = make_frames_df(
        spark,
        [
            *values,
            *generate_single_edit_mutations(make_frame(), ["", *'"0:,{}[.-e \t\\']),
        ],
    )
    columns = ["frame_id", "symbol", "trade_id"]
    assert collect_sorted_tuples(
        frames_with_trade_key(frames), *columns
    ) == collect_sorted_tuples(parse_frames(frames).select(columns).dropna())


def test_adversarial_values_do_not_fail_jobs(spark):
    adversarial = [
        "[" * 5000 + "]" * 5000,
        "9" * 5000,
        "0." + "1" * 5000,
        "1e999999999",
        '"1e-999999999"',
    ]
    adversarial += [
        '"' + '\\"' * 50_000 + '"',
        '"0.' + "1" * 5000 + '"',
        '"\\ud800"',
        '{"a":1,"a":2}',
    ]
    frames = make_frames_df(
        spark,
        [
            make_frame(),
            *(make_frame(**{key: value}) for key in "tspx" for value in adversarial),
        ],
    )
    parsed = parse_frames(frames)
    published = decode_messages(accepted_messages(parsed), DOUBLE).dropna().collect()
    assert len(published) + len(rejects(parsed).collect()) == frames.count()
    assert frame_schema_drift(frames).collect()
    messages = make_messages_df(
        spark,
        [
            make_message(**{key: value})
            for key in (*MESSAGE_FIELDS, "x")
            for value in adversarial
        ],
    )
    storable = [row for row in validate_messages(messages).collect() if row.is_storable]
    assert len(storable) == len(clean_trades(messages).collect()) > 0
