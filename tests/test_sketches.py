"""Tests that sketch estimates match the exact results within their error bounds."""

import numpy as np
import pytest

from tests.compare import run_sql
from tickbars.plans import estimates, sql_parts


@pytest.fixture(params=["recorded", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return str(data_root / "sf0.1" if request.param == "recorded" else awkward_dir)


def query_as_dict(data_dir: str, query: str) -> dict:
    """Run ``query`` and return each row's last column as an array, keyed by a tuple of the other columns."""
    rows = [list(row.values()) for row in run_sql(data_dir, query).to_pylist()]
    return {tuple(row[:-1]): np.array(row[-1]) for row in rows}


def assert_rank_error_within(
    values: np.ndarray, estimated: dict[float, float], tolerance: float
) -> None:
    assert list(estimated.values()) == sorted(estimated.values())
    for quantile, estimate in estimated.items():
        assert estimate in values
        assert (
            np.mean(values < estimate) <= quantile + tolerance
            and np.mean(values <= estimate) >= quantile - tolerance
        )


def test_feed_latency(spark, data_dir):
    spans = [
        ("trade_time", "event_time"),
        ("event_time", "processed_at"),
        ("trade_time", "processed_at"),
    ]
    latencies = query_as_dict(
        data_dir,
        f"""SELECT hour, stage, list(lag) FROM (
                SELECT date_trunc('hour', processed_at) AS hour, unnest(['exchange', 'ingest', 'total']) AS stage,
                    unnest([{", ".join(sql_parts.millis_between(*span) for span in spans)}]) AS lag FROM stored_trades
            ) GROUP BY ALL""",
    )
    for row in estimates.approx_feed_latency(spark, data_dir).collect():
        exact = latencies.pop((row.hour_start, row.stage))
        assert (row.trade_count, row.max_ms) == (len(exact), exact.max())
        assert_rank_error_within(
            exact, {0.5: row.p50_ms, 0.95: row.p95_ms, 0.99: row.p99_ms}, 0.002
        )
    assert not latencies


def test_trade_size_quantiles(spark, data_dir):
    sizes = query_as_dict(
        data_dir,
        """SELECT symbol, period, list(quantity::VARCHAR::DOUBLE) FROM (
               SELECT *, unnest([trade_time::DATE::VARCHAR, 'all']) AS period FROM stored_trades WHERE quantity > 0
           ) GROUP BY ALL""",
    )
    for row in estimates.approx_trade_size_quantiles(spark, data_dir).collect():
        exact = sizes.pop((row.symbol, row.period))
        assert row.trade_count == len(exact)
        assert_rank_error_within(
            exact,
            {0.5: row.p50_quantity, 0.9: row.p90_quantity, 0.99: row.p99_quantity},
            0.02,
        )
    assert not sizes


def test_distinct_counts(spark, data_dir):
    counts = query_as_dict(
        data_dir,
        """SELECT period, [count(*), count(DISTINCT (symbol, trade_id)), count(DISTINCT symbol),
               count(DISTINCT (symbol, price)) FILTER (price IS NOT NULL)]
           FROM (SELECT *, unnest([strftime(trade_time, '%Y-%m-%d %H'), trade_time::DATE::VARCHAR, 'all']) AS period
                 FROM stored_trades)
           GROUP BY period""",
    )
    for period, row_count, *estimated in estimates.approx_distinct_counts(
        spark, data_dir
    ).collect():
        exact = counts.pop((period,))
        assert row_count == exact[0]
        assert estimated == pytest.approx(exact[1:].tolist(), rel=0.05, abs=2)
    assert not counts
