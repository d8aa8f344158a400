"""Helpers for comparing a query's result against its reference SQL."""

import sys

import duckdb
import numpy as np
import pyarrow as pa

from tickbars.plans import Query
from tickbars.sources.dataset import SCHEMAS

TOLERANCE = 1e-9
# Scales for the absolute tolerance: rounding error in these columns depends on the magnitude of
# the subtracted operands, or on a fixed range, rather than on the result.
ERROR_SCALES = {
    "macd": "ema_26",
    "macd_signal": "ema_26",
    "lower_band": "upper_band",
    "correlation": 1.0,
}


def get_reference_sql(query: Query) -> str | None:
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def run_sql(data_dir, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _compare_column(actual: pa.Table, expected: pa.Table, name: str) -> np.ndarray:
    if not pa.types.is_floating(expected[name].type):
        return np.array(
            [left == right for left, right in zip(actual[name], expected[name])]
        )
    scale = ERROR_SCALES.get(name, 0.0)
    atol = TOLERANCE * (
        abs(expected[scale].to_numpy()) if isinstance(scale, str) else scale
    )
    is_close = np.isclose(
        actual[name].to_numpy(),
        expected[name].to_numpy(),
        TOLERANCE,
        atol,
        equal_nan=True,
    )
    return is_close & (
        actual[name].is_null().to_numpy() == expected[name].is_null().to_numpy()
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in expected.column_names:
        if not actual[name].equals(expected[name]):
            mismatches = np.flatnonzero(~_compare_column(actual, expected, name))[:3]
            assert not len(
                mismatches
            ), f"{name}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"


def assert_matches_sql(spark, query: Query, data_dir) -> None:
    """Assert that the query returns the same rows as its reference SQL.

    SQL cannot reproduce a wall-clock timestamp, so if the reference omits ``processed_at``,
    that column is only checked for nulls.
    """
    actual = query(spark, str(data_dir)).toArrow()
    expected = run_sql(data_dir, get_reference_sql(query))
    if "processed_at" in set(actual.column_names) - set(expected.column_names):
        assert actual["processed_at"].null_count == 0
        actual = actual.drop_columns("processed_at")
    assert_same_rows(actual, expected)
