"""Strict parsing of JSON objects without implicit type coercion.

With a plain schema, ``from_json`` ignores trailing content, coerces any value to a string and accepts some
quoted numbers. To prevent this, the input is *tagged* first: every string is prefixed with ``s``, and every number
is quoted without a prefix. Each field can then be read as a string without losing its JSON type or precision.

Nearly all inputs are flat objects with values in their usual format. When a regex confirms this, tagging cannot
affect the result and is skipped. The regex costs more than parsing, so when only strings and integers are
requested, flat objects are parsed first and checked against the regex only if the result is ambiguous.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    inline,
    is_valid_utf8,
    lit,
    map_entries,
    octet_length,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    MapType,
    StructType,
)

from tickbars import schemas
from tickbars.schemas import LONG, TEXT, build_schema

# Formats that need no tagging: strings without escapes or invalid UTF-8, and numbers that cannot overflow their type.
_PLAIN_STRING = r'"[^"\\\x00-\x1f\x{fffd}]*+"'
_SHORT_INTEGER = r"-?(?:0|[1-9]\d{0,17}+)"
_SHORT_NUMBER = r"-?(?:0|[1-9]\d{0,10}+)(?:\.\d{1,40}+)?(?:[eE]-\d\d?)?"
_TRUTH_VALUE = "(?:true|false)"

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
# Captures the minus sign, integer part, fraction and exponent of a tagged number or numeric string.
_DECIMAL_PARTS = (
    r"\As?(?:\+|(-))?(?=\.?\d)(?:0(?=\d))*+(\d*+)(?:(\.\d++)|\.)?([eE][-+]?\d++)?\z"
)
# Matches a number or boolean that an untagged parse has coerced to a string.
_SCALAR_AS_TEXT = rf'\A(?:[-+.\deE]++|"?-?Infinity"?|{_TRUTH_VALUE})\z'
_TYPE_BY_INITIAL = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "{": "object",
    "[": "array",
}
_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


class JsonType(NamedTuple):
    """A field's Spark type, the regex for its usual format, and its converter from a tagged value."""

    data_type: DataType
    usual_spelling: str
    from_tagged: Callable[[Column], Column]


class JsonField(NamedTuple):
    """A case-sensitive top-level key and the type used to parse its value."""

    key: str
    kind: JsonType


def _parse_amount(tagged: Column) -> Column:
    # Decimal rounding takes time proportional to the exponent, so skip it for values that are far too small or large.
    magnitude = F.abs(tagged.try_cast("double"))
    return (
        when(magnitude < 1e-9, "0")
        .when(magnitude < 1e13, tagged)
        .try_cast(schemas.AMOUNT)
    )


def _make_integer_parser(pattern: str) -> Callable[[Column], Column]:
    return lambda tagged: regexp_extract(tagged, pattern, 1).try_cast(LONG)


def _parse_numeric_string(tagged: Column) -> Column:
    normalized = regexp_replace(
        regexp_replace(tagged, _DECIMAL_PARTS, "$1$2$3$4"), r"(?<!\d)\.", "0."
    )
    return when(
        tagged.rlike(_DECIMAL_PARTS)
        & (F.abs(normalized.try_cast("double")) < float("inf")),
        normalized,
    )


STRING = JsonType(
    TEXT,
    _PLAIN_STRING,
    lambda tagged: when(tagged.startswith("s"), substr(tagged, lit(2))),
)
BOOLEAN = JsonType(
    BooleanType(),
    _TRUTH_VALUE,
    lambda tagged: when(tagged.isin("true", "false"), tagged == "true"),
)
INTEGER = JsonType(LONG, _SHORT_INTEGER, _make_integer_parser(r"\A(-?\d++)\z"))
DOUBLE = JsonType(DoubleType(), _SHORT_NUMBER, lambda tagged: tagged.try_cast("double"))
AMOUNT = JsonType(schemas.AMOUNT, _SHORT_NUMBER, _parse_amount)
QUOTABLE_INTEGER = JsonType(
    LONG, _SHORT_INTEGER, _make_integer_parser(r"\As?([-+]?\d++)\z")
)
# A finite number, quoted or unquoted, kept as a string in JSON number format to preserve precision.
QUOTABLE_DIGITS = JsonType(TEXT, f'"{_SHORT_NUMBER}"', _parse_numeric_string)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return transform(array(value), func)[0]


def _tag(text: Column, allow_nan: bool) -> Column:
    number_pattern = f"{_JSON_NUMBER}|NaN|-?Infinity" if allow_nan else _JSON_NUMBER
    # Quote a number only if a value delimiter follows it, so it can never become a valid key.
    token_pattern = rf"{_JSON_STRING}|(?<![\d.])({number_pattern})(?=\s*+[,\]}}])"
    return regexp_replace(
        regexp_replace(text, _JSON_STRING, '"s$1"'), token_pattern, '"$1$2"'
    )


def _parse_single_value(
    text: Column, data_type: DataType, allow_nan: bool = False
) -> Column:
    """Tag and parse ``text``. Return null unless it is valid UTF-8 and exactly one JSON value of ``data_type``."""
    # Tagged input cannot contain the untagged sentinel, so finding it as the second item rules out trailing content.
    is_array = isinstance(data_type, ArrayType)
    sentinel = '["end"]' if is_array else '{"end":"end"}'
    wrapped = concat(lit('{"items":['), _tag(text, allow_nan), lit(f",{sentinel}]}}"))
    options = _OPTIONS | {"columnNameOfCorruptRecord": "fault"}
    parsed = from_json(
        wrapped, build_schema(items=ArrayType(data_type), fault=TEXT), options
    )

    def extract_single_value(wrapper: Column) -> Column:
        second_item = get(wrapper["items"], 1)
        marker = get(second_item, 0) if is_array else second_item["end"]
        return when(wrapper["fault"].isNull() & (marker == "end"), wrapper["items"][0])

    return when(is_valid_utf8(text), _let(parsed, extract_single_value))


def _tagged_schema(fields: Mapping[str, JsonField]) -> StructType:
    return build_schema(
        **{f"s{field.key}": TEXT for field in fields.values()}, end=TEXT
    )


def _rename_fields(parsed: Column, fields: Mapping[str, JsonField]) -> Column:
    return parsed.cast(build_schema(**dict.fromkeys(fields, TEXT), _end=TEXT))


def parse_raw_fields(
    text: Column, fields: Mapping[str, JsonField], allow_nan: bool = False
) -> Column:
    """Return a struct of tagged field values, or null for non-object input. Missing or null fields are null."""
    return _rename_fields(
        _parse_single_value(text, _tagged_schema(fields), allow_nan), fields
    )


def _convert_fields(raw: Column, fields: Mapping[str, JsonField]) -> Column:
    def convert(values: Column) -> Column:
        return struct(
            *[
                field.kind.from_tagged(values[name]).alias(name)
                for name, field in fields.items()
            ]
        )

    return _let(raw, convert)


def _usual_object(fields: Mapping[str, JsonField]) -> str:
    """Build a regex matching valid, flat objects in which every known field has its usual format."""
    keys = "|".join(field.key for field in fields.values())
    known_field = "|".join(
        f'{key}": ?{json_type.usual_spelling}' for key, json_type in fields.values()
    )
    scalar = f"{_PLAIN_STRING}|{_TRUTH_VALUE}|null|{_SHORT_INTEGER}|{_SHORT_NUMBER}"
    unknown_field = rf'(?!(?:{keys})")\w{{1,99}}+": ?(?:{scalar})'
    return rf'\A\{{(?:"(?:{known_field}|{unknown_field})(?:, ?(?=")|\}}\z))++\z'


def _parse_fast_path(
    text: Column, json_schema: StructType, output_schema: StructType
) -> Column:
    """Parse a flat object's strings and unquoted integers without tagging. Return null if the result is ambiguous."""
    options = _OPTIONS | {"columnNameOfCorruptRecord": "fault"}
    parsed = from_json(text, build_schema(json_schema, fault=TEXT), options).cast(
        build_schema(output_schema, fault=TEXT)
    )

    def null_if_ambiguous(values: Column) -> Column:
        is_ambiguous = values["fault"].isNotNull()
        for field in output_schema:
            if field.dataType == TEXT:
                is_ambiguous |= values[field.name].rlike(_SCALAR_AS_TEXT)
        return when(is_ambiguous, None).otherwise(values.dropFields("fault"))

    # A single closing brace at the end rules out nested objects and trailing content. Binary slices faster than text.
    body = substring(text.cast("binary"), 1, octet_length(text) - 1).cast(TEXT)
    is_flat = text.endswith("}") & ~body.contains("}") & ~text.contains("[")
    return when(is_valid_utf8(text) & is_flat, _let(parsed, null_if_ambiguous))


def parse_object(
    text: Column, fields: Mapping[str, JsonField], allow_nan: bool = False
) -> Column:
    """Parse a JSON object into a struct with one field per name in ``fields``.

    A field that is missing, null or of the wrong type becomes null without affecting the others. If ``text`` is
    not exactly one JSON object, all fields are null. ``allow_nan`` accepts unquoted ``NaN`` and ``Infinity``.
    """
    json_schema = build_schema(
        **{key: json_type.data_type for key, json_type in fields.values()}
    )
    output_schema = build_schema(
        **{name: field.kind.data_type for name, field in fields.items()}
    )
    untagged = from_json(text, json_schema, _OPTIONS).cast(output_schema)
    tagged = _convert_fields(parse_raw_fields(text, fields, allow_nan), fields)
    parsed = when(text.rlike(_usual_object(fields)), untagged).otherwise(tagged)
    if all(
        json_type in (STRING, INTEGER, QUOTABLE_INTEGER)
        for _, json_type in fields.values()
    ):
        return coalesce(_parse_fast_path(text, json_schema, output_schema), parsed)
    return parsed


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. Unlike ``.*``, this prevents downstream filters from repeating the parse."""
    return (
        rows.withColumn("_parsed", struct_col)
        .select("*", inline(array("_parsed")))
        .drop("_parsed")
    )


def outline(text: Column) -> Column:
    """Normalize ``text`` by emptying plain string values and truncating integers to one digit.

    Keys, types and validity are preserved, so many inputs share a normalized form that only needs parsing once.
    """
    key_value_pattern = (
        rf'{_JSON_STRING}(?:(: ?)(?:(")[^"\\\x00-\x1f]*+(")|([1-9])\d*+))?'
    )
    return regexp_replace(text, key_value_pattern, '"$1"$2$3$4$5')


def _deduplicate_keys(map_col: Column) -> Column:
    """Return the entries of a parsed object, keeping only the last occurrence of each key."""

    def with_index(entry: Column, index: Column) -> Column:
        return struct(
            entry["key"].alias("key"),
            index.alias("place"),
            entry["value"].alias("value"),
        )

    def keep_last_per_key(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, index: ~get(entries, index + 1)["key"].eqNullSafe(
                entry["key"]
            ),
        )

    return _let(
        sort_array(transform(map_entries(map_col), with_index)), keep_last_per_key
    )


def infer_field_types(text: Column) -> Column:
    """Return an array of each top-level field's ``json_key`` and ``json_type``, or null for non-object input."""

    def describe_field(entry: Column) -> Column:
        first_char = substring(coalesce(entry["value"], lit("null")), 1, 1)
        type_cases = [
            when(first_char == char, name) for char, name in _TYPE_BY_INITIAL.items()
        ]
        json_type = coalesce(*type_cases, lit("number"))
        return struct(
            STRING.from_tagged(entry["key"]).alias("json_key"),
            json_type.alias("json_type"),
        )

    return transform(
        _deduplicate_keys(_parse_single_value(text, MapType(TEXT, TEXT))),
        describe_field,
    )


def parse_nested_objects(text: Column, fields: Mapping[str, JsonField]) -> Column:
    """Parse each object that is a direct array element or field value of ``text``, as in :func:`parse_object`."""
    values = _deduplicate_keys(_parse_single_value(text, MapType(TEXT, TEXT)))["value"]
    objects = F.filter(
        coalesce(values, _parse_single_value(text, ArrayType(TEXT))),
        lambda value: value.startswith("{"),
    )
    schema = _tagged_schema(fields)
    return transform(
        objects,
        lambda tagged: _convert_fields(
            _rename_fields(from_json(tagged, schema), fields), fields
        ),
    )
