"""Bars that close when the price moves a given fraction from the open price.

Each bar's start depends on where the previous bar closed, back to the symbol's first trade. However, a
bar that is open at the start of a block of trades can only close on a trade that sets a new high or low
for that block. This allows a three-step algorithm in which only the small second step is sequential:

1. Summarize each block as its candidate closing trades, each with the block's result if the bar closes there.
2. Scan each symbol's block summaries in order to find the bar that is open at the start of each block.
3. Assign bar numbers within each block, starting from that bar.
"""

from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from tickbars.analytics.bars import aggregate_bars
from tickbars.functions.times import DAY
from tickbars.operators.ordered import BLOCK_COLUMN, OrderedSeries
from tickbars.operators.trades import FULL_TRADE_ORDER, filter_positive_amounts
from tickbars.schemas import AMOUNT, LONG, build_schema

MOVE_FRACTION = Decimal("0.005")

# Number of bars closed in a block, and the open price of the bar still open at the end of it, if any.
_BLOCK_RESULT_SCHEMA = build_schema(closed=LONG, open_price=AMOUNT)
_SORT_KEYS = [(name, "ascending") for name in FULL_TRADE_ORDER]


class _PriceBlock:
    """One block's prices in trade order. Prices are compared by rank to keep decimal comparisons exact."""

    def __init__(self, prices: pa.ChunkedArray, fraction: Decimal):
        levels = pc.unique(prices).sort()
        self.fraction = fraction
        self.levels = np.array(levels.to_pylist(), dtype=object)
        self.ranks = pc.index_in(prices, levels).to_numpy()
        self.size = len(self.ranks)
        self.ends = self._closing_rows()
        self._outcomes = {self.size: (0, None)}

    def price(self, row: int) -> Decimal:
        return self.levels[self.ranks[row]]

    def _quiet_ranks(self, open_prices):
        """Return, for each open price, the half-open range of price ranks that do not close the bar."""
        low = np.searchsorted(
            self.levels, open_prices * (1 - self.fraction), side="right"
        )
        return low, np.searchsorted(
            self.levels, open_prices * (1 + self.fraction), side="left"
        )

    def _closing_rows(self) -> np.ndarray:
        """Return the closing row index for a bar opened at each row, or ``size`` if the bar stays open."""
        low, high = (bound[self.ranks] for bound in self._quiet_ranks(self.levels))
        sparse_table = [(1, self.ranks, self.ranks)]
        while 2 * sparse_table[-1][0] <= self.size:
            length, lows, highs = sparse_table[-1]
            merged_bounds = np.minimum(lows[:-length], lows[length:]), np.maximum(
                highs[:-length], highs[length:]
            )
            sparse_table.append((2 * length, *merged_bounds))
        end_rows = np.arange(self.size)
        for length, lows, highs in reversed(sparse_table):
            start = np.minimum(end_rows, len(lows) - 1)
            end_rows += length * (
                (start == end_rows) & (lows[start] >= low) & (highs[start] < high)
            )
        return end_rows

    def _outcome(self, opening_row: int) -> tuple[int, Decimal | None]:
        """Return the closed bar count and the unclosed bar's open price, if any, given a bar opening at this row.

        Results are memoized because bar sequences from different starting rows converge quickly.
        """
        path, row = [], opening_row
        while row not in self._outcomes and self.ends[row] < self.size:
            path.append(row)
            row = self.ends[row] + 1
        closed_bars, open_price = self._outcomes.get(row) or (0, self.price(row))
        for row in reversed(path):
            closed_bars += 1
            self._outcomes[row] = closed_bars, open_price
        return closed_bars, open_price

    def summary(self) -> dict:
        """Return the block's result when no bar is open at its start, and for each price that could close an open bar."""
        lows = np.minimum.accumulate(self.ranks)
        highs = np.maximum.accumulate(self.ranks)
        close_candidates = []
        for row in np.flatnonzero(np.diff(highs - lows, prepend=-1)):
            closed_bars, open_price = self._outcome(row + 1)
            close_candidates.append((closed_bars + 1, open_price, self.price(row)))
            if self.levels[highs[row]] * (1 - self.fraction) >= self.levels[
                lows[row]
            ] * (1 + self.fraction):
                break
        return {"size": self.size, "fresh": self._outcome(0), "exits": close_candidates}

    def bar_offsets(self, open_price: Decimal | None) -> np.ndarray:
        """Count the bars closed in this block before each row, given the ``open_price`` of the initially open bar."""
        low, high = self._quiet_ranks(open_price or self.price(0))
        row = np.append((self.ranks < low) | (self.ranks >= high), True).argmax() + 1
        bar_start_flags = np.zeros(self.size, dtype=np.int64)
        while row < self.size:
            bar_start_flags[row] = 1
            row = self.ends[row] + 1
        return bar_start_flags.cumsum()


def _compute_open_bar_state(series: OrderedSeries, fraction: Decimal) -> DataFrame:
    """Return one row per block with its initial state.

    The state holds the counts of preceding trades (``earlier``) and ``closed`` bars, and the open bar's ``open_price``.
    """
    key_schema = series.rows.select(series.block_keys).schema
    summary_schema = build_schema(
        key_schema,
        size=LONG,
        fresh=_BLOCK_RESULT_SCHEMA,
        exits=ArrayType(build_schema(_BLOCK_RESULT_SCHEMA, price=AMOUNT)),
    )
    state_schema = build_schema(key_schema, _BLOCK_RESULT_SCHEMA, earlier=LONG)
    summary_arrow_schema = to_arrow_schema(summary_schema)
    state_arrow_schema = to_arrow_schema(state_schema)

    def summarize_block(trades: pa.Table) -> pa.Table:
        summary = _PriceBlock(trades.sort_by(_SORT_KEYS)["price"], fraction).summary()
        return pa.Table.from_pylist(
            [{name: trades[name][0] for name in key_schema.names} | summary],
            summary_arrow_schema,
        )

    def propagate_state(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol, trade_count, closed_bars, open_price = None, 0, 0, None
        for batch in batches:
            initial_states = []
            for block in batch.to_pylist():
                if block["symbol"] != symbol:
                    symbol, trade_count, closed_bars, open_price = (
                        block["symbol"],
                        0,
                        0,
                        None,
                    )
                initial_states.append(
                    {
                        **block,
                        "earlier": trade_count,
                        "closed": closed_bars,
                        "open_price": open_price,
                    }
                )
                trade_count += block["size"]
                matching_closes = (
                    candidate
                    for candidate in block["exits"]
                    if abs(candidate["price"] - open_price) >= open_price * fraction
                )
                block_result = (
                    next(matching_closes, None) if open_price else block["fresh"]
                )
                if block_result:
                    closed_bars, open_price = (
                        closed_bars + block_result["closed"],
                        block_result["open_price"],
                    )
            yield pa.RecordBatch.from_pylist(initial_states, state_arrow_schema)

    summaries = series.rows.groupBy(series.block_keys).applyInArrow(
        summarize_block, summary_schema
    )
    return (
        summaries.repartition("symbol")
        .sortWithinPartitions("symbol", BLOCK_COLUMN)
        .mapInArrow(propagate_state, state_schema)
    )


def price_move_bars(trades: DataFrame, fraction: Decimal = MOVE_FRACTION) -> DataFrame:
    """Build bars that close on the first trade at least ``fraction`` away from the open price.

    Only the last bar of each symbol can remain open.
    """
    if not 0 < fraction < 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    series = OrderedSeries.of_events(
        filter_positive_amounts(trades), FULL_TRADE_ORDER, seconds=DAY
    )

    def assign_bar_numbers(block: pa.Table, state_table: pa.Table) -> pa.Table:
        block, (state,) = (
            block.sort_by(_SORT_KEYS).drop_columns([BLOCK_COLUMN, "trade_id"]),
            state_table.to_pylist(),
        )
        bar_no = (
            state["closed"]
            + _PriceBlock(block["price"], fraction).bar_offsets(state["open_price"])
            + 1
        )
        position = state["earlier"] + np.arange(len(block))
        return block.append_column("bar_no", pa.array(bar_no)).append_column(
            "position", pa.array(position)
        )

    initial_states = _compute_open_bar_state(series, fraction).groupBy(
        series.block_keys
    )
    schema = build_schema(
        series.rows.drop(BLOCK_COLUMN, "trade_id").schema, bar_no=LONG, position=LONG
    )
    numbered_trades = (
        series.rows.groupBy(series.block_keys)
        .cogroup(initial_states)
        .applyInArrow(assign_bar_numbers, schema)
    )
    is_closed = F.abs(col("close_price") - col("open_price")) >= col(
        "open_price"
    ) * lit(fraction)
    return aggregate_bars(numbered_trades, "symbol", "bar_no").withColumn(
        "is_closed", is_closed
    )
