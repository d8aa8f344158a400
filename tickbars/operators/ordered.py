"""Order-dependent operations on series that are too large for a single task.

A window partitioned only by symbol would process the busiest symbol on a single core. To avoid this skew,
each series is split into consecutive blocks of bounded size. Window functions run within the blocks in
parallel, and only a few rows per block go through the per-symbol window that links them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tickbars.functions.columns import all_not_null, floor_div
from tickbars.functions.times import DAY, HOUR, MICROS_PER_SECOND, floor_time, to_micros
from tickbars.workspace import materialize

BLOCK_COLUMN = "_block"
MAX_BLOCK_ROWS_KEY = "spark.tickbars.maxBlockRows"
DEFAULT_MAX_BLOCK_ROWS = 500_000

# Builds a window frame that ends the given number of seconds after the current row.
WindowFactory = Callable[[float], WindowSpec]


def max_block_rows(df: DataFrame) -> int:
    """Return the configured maximum number of rows that a single task should sort."""
    return int(
        df.sparkSession.conf.get(MAX_BLOCK_ROWS_KEY, str(DEFAULT_MAX_BLOCK_ROWS))
    )


def so_far(window: WindowSpec) -> WindowSpec:
    """Return the cumulative window frame, from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _assign_blocks(
    events: DataFrame, counts: DataFrame, order_by: Sequence[str], keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a ``_block`` column and each block's ``count``, given ``counts`` per key and ``_period``."""
    max_rows = max_block_rows(events)
    period_keys = [*keys, "_period"]
    skewed_periods = counts.filter(col("count") > max_rows)
    rows, block_sizes = (
        df.withColumn("_slice", lit(0))
        for df in (events, counts.filter(col("count") <= max_rows))
    )
    if skewed_row_count := skewed_periods.agg(F.sum("count")).first()[0]:
        skewed_periods = materialize(skewed_periods)
        repartitioned = materialize(
            events.join(skewed_periods, period_keys, "left_semi")
            .withColumn("_salt", xxhash64(monotonically_increasing_id()))
            .transform(materialize)
            .repartitionByRange(
                ceil(2 * skewed_row_count / max_rows), *keys, *order_by, "_salt"
            )
            .withColumn("_slice", spark_partition_id())
            .drop("_salt")
        )
        rows = rows.join(skewed_periods, period_keys, "left_anti").unionByName(
            repartitioned
        )
        block_sizes = block_sizes.unionByName(
            repartitioned.groupBy(*period_keys, "_slice").count()
        )
    block_id = struct("_period", "_slice")
    return tuple(
        df.withColumn(BLOCK_COLUMN, block_id).drop("_period", "_slice")
        for df in (rows, block_sizes)
    )


@dataclass(frozen=True)
class OrderedSeries:
    """A DataFrame with one ordered series per key and a ``_block`` column that is non-decreasing in sort order."""

    rows: DataFrame
    order: Sequence[str]
    keys: Sequence[str] = ("symbol",)

    @classmethod
    def of_bars(
        cls,
        bars: DataFrame,
        time_column: str = "window_start",
        keys: Sequence[str] = ("symbol",),
    ) -> OrderedSeries:
        """Create a series with one block per day. Expects one row per key and window, which bounds the block size."""
        return cls(
            bars.withColumn(BLOCK_COLUMN, floor_time(time_column, DAY)),
            (time_column,),
            keys,
        )

    @classmethod
    def of_events(
        cls,
        events: DataFrame,
        order_by: Sequence[str],
        keys: Sequence[str] = ("symbol",),
        seconds: int = HOUR,
    ) -> OrderedSeries:
        """Create a series with one block per period of the first ``order_by`` column. Periods may be of any size.

        A counting pass finds periods that exceed ``spark.tickbars.maxBlockRows``. Only those are range-partitioned
        into even slices, salted so that duplicate rows can also be split. The slices are materialized so that
        later passes and retried tasks see the same partition boundaries.
        """
        bucketed = events.withColumn("_period", floor_time(order_by[0], seconds))
        return cls(
            _assign_blocks(
                bucketed, bucketed.groupBy(*keys, "_period").count(), order_by, keys
            )[0],
            order_by,
            keys,
        )

    @classmethod
    def numbered(
        cls,
        events: DataFrame,
        order_by: Sequence[str],
        name: str,
        keys: Sequence[str] = ("symbol",),
    ) -> OrderedSeries:
        """Like :meth:`of_events`, but reuse the counting pass to add a zero-based row index per series as ``name``."""
        bucketed = events.withColumn("_period", floor_time(order_by[0], HOUR))
        rows, block_sizes = _assign_blocks(
            bucketed,
            materialize(bucketed.groupBy(*keys, "_period").count()),
            order_by,
            keys,
        )
        series = cls(rows, order_by, keys)
        block_offset = zeroifnull(F.sum("count").over(before(series.across_blocks)))
        with_offsets = series.join_blocks(
            block_sizes.select(*series.block_keys, block_offset.alias(name))
        )
        return cls(
            with_offsets.withColumn(
                name, col(name) + row_number().over(series.within_block) - 1
            ),
            order_by,
            keys,
        )

    @property
    def block_keys(self) -> list[str]:
        return [*self.keys, BLOCK_COLUMN]

    @property
    def within_block(self) -> WindowSpec:
        """Ordered window over the rows of one block."""
        return Window.partitionBy(*self.block_keys).orderBy(*self.order)

    @property
    def across_blocks(self) -> WindowSpec:
        """Ordered window over the blocks of one series, for DataFrames with one row per block."""
        return Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedSeries:
        """Apply a filter or projection, which must preserve the key, order and block columns."""
        return replace(self, rows=transform(self.rows))

    def join_blocks(self, per_block: DataFrame) -> DataFrame:
        """Join a DataFrame with one row per block. Windows within blocks can reuse the join's shuffle."""
        return self.rows.join(per_block.hint("shuffle_hash"), self.block_keys)

    def with_carry(
        self,
        block_agg: Column,
        carry_fn: Callable[[Column, WindowSpec], Mapping[str, Column]],
    ) -> DataFrame:
        """Add columns that propagate values from other blocks to each row.

        ``block_agg`` aggregates one block. ``carry_fn`` receives that aggregate and the window across blocks,
        and returns the columns to add.
        """
        # Spark infers this filter on the row side of the join. Matching it here lets both sides reuse any upstream shuffle.
        summaries = (
            self.rows.filter(all_not_null(*self.block_keys))
            .groupBy(self.block_keys)
            .agg(block_agg.alias("_summary"))
        )
        return self.join_blocks(
            summaries.withColumns(carry_fn(col("_summary"), self.across_blocks)).drop(
                "_summary"
            )
        )

    def with_running_max(
        self,
        name: str,
        value: Column,
        frame: Callable[[WindowSpec], WindowSpec] = so_far,
    ) -> OrderedSeries:
        """Add the running maximum of non-null ``value``, including (:func:`so_far`) or excluding (:func:`before`) the row."""
        rows = self.with_carry(
            F.max(value),
            lambda block_max, window: {name: F.max(block_max).over(before(window))},
        )
        return replace(
            self,
            rows=rows.withColumn(
                name, greatest(name, F.max(value).over(frame(self.within_block)))
            ),
        )

    def fill_forward(self, *columns: str) -> OrderedSeries:
        """Forward-fill nulls in ``columns`` with the last non-null value in the series, with no lookback limit."""
        markers = {
            f"_mark_{name}": when(col(name).isNotNull(), struct(*self.order, name))
            for name in columns
        }
        last_values = struct(
            *[F.max(f"_mark_{name}")[name].alias(name) for name in columns]
        )

        def carry_forward(summary: Column, window: WindowSpec) -> dict[str, Column]:
            return {
                f"_carried_{name}": last(summary[name], ignorenulls=True).over(
                    before(window)
                )
                for name in columns
            }

        carried = replace(self, rows=self.rows.withColumns(markers)).with_carry(
            last_values, carry_forward
        )
        block_frame = so_far(self.within_block)
        filled = {
            name: coalesce(
                last(name, ignorenulls=True).over(block_frame), f"_carried_{name}"
            )
            for name in columns
        }
        return replace(
            self,
            rows=carried.withColumns(filled).drop(
                *markers, *[f"_carried_{name}" for name in columns]
            ),
        )

    def with_lookback(
        self, max_lag: int, compute: Callable[[DataFrame, WindowSpec], DataFrame]
    ) -> OrderedSeries:
        """Apply window expressions that look back at most ``max_lag`` rows, regardless of time gaps.

        Rows whose lookback fits inside their block are computed within it. The rest are computed from the first
        and last ``max_lag`` rows of every block, which cover their entire lookback.
        """
        numbered_rows = self.rows.withColumns(
            {
                "_place": row_number().over(self.within_block),
                "_tail": lead(lit(False), max_lag, True).over(self.within_block),
            }
        )
        # Tied rows can span a block boundary, so order by block and row number to keep their order consistent.
        is_head = col("_place") <= max_lag
        boundary_window = Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN, "_place")
        interior_rows = compute(numbered_rows, self.within_block).filter(~is_head)
        head_rows = compute(
            numbered_rows.filter(is_head | col("_tail")), boundary_window
        ).filter(is_head)
        return replace(
            self, rows=interior_rows.unionByName(head_rows).drop("_place", "_tail")
        )

    def with_previous(self, *columns: str) -> OrderedSeries:
        """Add ``previous_<name>`` for each column, lagged by one row; null in the first row of a series."""
        return self.with_lookback(
            1,
            lambda df, window: df.withColumns(
                {f"previous_{name}": lag(name).over(window) for name in columns}
            ),
        )


def with_range_windows(
    df: DataFrame,
    time_column: str,
    compute: Callable[[WindowFactory], Mapping[str, Column]],
    *,
    back: int = 0,
    ahead: int = 0,
    block_seconds: int = DAY,
) -> DataFrame:
    """Add columns computed over a symbol's rows from ``back`` seconds before to ``ahead`` seconds after each row.

    Rows near a block boundary are replicated into the adjacent block, so one shuffle is enough. ``compute``
    receives ``window_until(offset)``, the frame from the block's start to ``offset`` seconds after the row, inclusive.
    These expanding frames are evaluated in linear time; a trailing sum is the difference of two of them.
    """
    block_micros = block_seconds * MICROS_PER_SECOND
    row_micros = col("_micros")
    target_blocks = sequence(
        floor_div(row_micros - ahead * MICROS_PER_SECOND, block_micros),
        floor_div(row_micros + back * MICROS_PER_SECOND, block_micros),
    )
    window = Window.partitionBy("symbol", BLOCK_COLUMN).orderBy("_micros")

    def window_until(offset: float) -> WindowSpec:
        return window.rangeBetween(
            Window.unboundedPreceding, round(offset * MICROS_PER_SECOND)
        )

    return (
        df.withColumn("_micros", to_micros(time_column))
        .withColumn(BLOCK_COLUMN, explode(target_blocks))
        .withColumns(compute(window_until))
        .filter(col(BLOCK_COLUMN) == floor_div(row_micros, block_micros))
        .drop("_micros", BLOCK_COLUMN)
    )
