"""Linear recurrences, such as exponential moving averages, over series of any length.

``state = transition @ state + input`` looks sequential, but a block's effect on the state is itself
linear. Blocks are therefore summarised in parallel, the summaries of each series are scanned in order to
get each block's starting state, and the blocks are then evaluated in parallel from those states.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tickbars.operators.ordered import OrderedSeries
from tickbars.schemas import LONG, build_schema

VECTOR = ArrayType(DoubleType())


@dataclass(frozen=True)
class Recurrence:
    """A linear recurrence. ``initial`` maps state components to initial values, evaluated on a series' first row."""

    initial: Mapping[str, Column]
    transition: np.ndarray
    inputs: Sequence[Column]


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _scan_states(
    start_state: np.ndarray, inputs: np.ndarray, transition: np.ndarray
) -> np.ndarray:
    """Return the state before each input and after the last, using a prefix scan of log2(n) vectorised steps."""
    states = np.vstack([start_state, inputs])
    power = transition.T
    stride = 1
    while stride < len(states):
        states[stride:] += states[:-stride] @ power
        power, stride = power @ power, stride * 2
    return states


def _compute_block_start_states(
    series: OrderedSeries, transition: np.ndarray
) -> DataFrame:
    """Return one row per block with ``_start``, the state before its first row."""
    keys = list(series.keys)
    block_keys = series.block_keys
    sort_keys = [(name, "ascending") for name in series.order]
    first_row_cols = [*block_keys, *series.order, "_initial"]

    def summarise_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(sort_keys)
        gain = _scan_states(
            np.zeros(len(transition)), _to_matrix(block["_input"]), transition
        )[-1]
        first_row = block.select(first_row_cols).slice(0, 1)
        return first_row.append_column("_steps", pa.array([len(block)])).append_column(
            "_gain", pa.array([gain])
        )

    def propagate_states(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by(sort_keys)
        start_states = [_to_matrix(summaries["_initial"])[0]]
        for steps, gain in zip(
            summaries["_steps"].to_pylist(), _to_matrix(summaries["_gain"])
        ):
            start_states.append(
                np.linalg.matrix_power(transition, steps) @ start_states[-1] + gain
            )
        return summaries.select(block_keys).append_column(
            "_start", pa.array(start_states[:-1])
        )

    summary_schema = build_schema(
        series.rows.select(first_row_cols).schema, _steps=LONG, _gain=VECTOR
    )
    start_schema = build_schema(series.rows.select(block_keys).schema, _start=VECTOR)
    return (
        series.rows.groupBy(block_keys)
        .applyInArrow(summarise_block, summary_schema)
        .groupBy(keys)
        .applyInArrow(propagate_states, start_schema)
    )


def scan_blocks(
    series: OrderedSeries,
    recurrence: Recurrence,
    output_fn: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``output_fn`` to each block's sorted rows and states (one before each row, plus the final state)."""
    transition = recurrence.transition
    sort_keys = [(name, "ascending") for name in series.order]
    vector_cols = {
        "_initial": array(*recurrence.initial.values()),
        "_input": array(*recurrence.inputs),
    }
    input_series = series.map(
        lambda df: df.withColumns(
            {name: col.cast(VECTOR) for name, col in vector_cols.items()}
        )
    )

    def scan_block(block: pa.Table, start_state: pa.Table) -> pa.Table:
        block = block.sort_by(sort_keys)
        states = _scan_states(
            _to_matrix(start_state["_start"]), _to_matrix(block["_input"]), transition
        )
        return output_fn(block.drop_columns(["_initial", "_input"]), states)

    start_states = _compute_block_start_states(input_series, transition).groupBy(
        input_series.block_keys
    )
    return (
        input_series.rows.groupBy(input_series.block_keys)
        .cogroup(start_states)
        .applyInArrow(scan_block, schema)
    )


def with_prior_state(series: OrderedSeries, recurrence: Recurrence) -> DataFrame:
    """Add one column per state component, holding its value before the current row."""
    state_cols = list(recurrence.initial)

    def append_states(block: pa.Table, states: np.ndarray) -> pa.Table:
        return pa.table(
            [*block.columns, *states[:-1].T], names=[*block.column_names, *state_cols]
        )

    return scan_blocks(
        series,
        recurrence,
        append_states,
        build_schema(series.rows.schema, **dict.fromkeys(state_cols, DoubleType())),
    )
