"""Tests for the models, using NumPy reference implementations, held-out data, or injected anomalies."""

import random

import numpy as np
import pytest

from tests.compare import run_sql
from tests.rows import (
    MINUTE_MS,
    time_at_offset,
    candle,
    candles_of,
    trade,
    trades_of,
    collect_sorted_tuples,
)
from tickbars.models import activity, anomalies, direction, factors
from tickbars.models.regimes import FEATURES
from tickbars.plans import estimates
from tickbars.plans import sql_parts as sql
from tickbars.sources.dataset import read_table


@pytest.fixture(params=["recorded", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return str(data_root / "sf0.01" if request.param == "recorded" else awkward_dir)


def test_direction_model_beats_chance_on_holdout_set(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = estimates.next_candle_direction(spark, data_dir).toArrow().to_pandas()
    expected = run_sql(
        data_dir,
        f"""SELECT symbol, window_start, lead(close_price) OVER later > close_price AS went_up FROM {sql.CLOSES}
            WINDOW later AS ({sql.CANDLE_WINDOW_SPEC})
            QUALIFY lead(close_price) OVER later <> close_price AND window_start >= '{estimates.DIRECTION_CUTOFF}'""",
    ).to_pandas()
    assert len(scored.merge(expected)) == len(scored) == len(expected)
    assert scored.up_probability.between(0, 1).all()
    up_count = scored.went_up.sum()
    down_count = (~scored.went_up).sum()
    area_under_roc = (
        scored.up_probability.rank()[scored.went_up].mean() - (up_count + 1) / 2
    ) / down_count
    assert area_under_roc >= 0.55


def test_forecast_beats_naive_and_mean_baselines_on_holdout_set(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = estimates.trade_count_forecast(spark, data_dir).toArrow().to_pandas()
    examples = run_sql(
        data_dir,
        """WITH minutes AS (
               SELECT symbol, date_trunc('minute', trade_time) AS minute_start, count(*) AS trade_count
               FROM stored_trades GROUP BY ALL)
           SELECT a.*, a.minute_start + INTERVAL 1 MINUTE AS next_minute, coalesce(b.trade_count, 0) AS next_count
           FROM minutes a LEFT JOIN minutes b
             ON a.symbol = b.symbol AND b.minute_start = a.minute_start + INTERVAL 1 MINUTE
           WHERE a.minute_start < (SELECT max(minute_start) FROM minutes)""",
    ).to_pandas()
    holdout = examples[examples.minute_start >= estimates.ACTIVITY_CUTOFF]
    assert len(scored.merge(holdout)) == len(scored) == len(holdout)

    def compute_rmsle(log_forecast) -> float:
        return np.sqrt(np.mean((log_forecast - np.log1p(scored.next_count)) ** 2))

    training_mean = np.log1p(
        examples.next_count[examples.next_minute < estimates.ACTIVITY_CUTOFF]
    ).mean()
    assert compute_rmsle(np.log1p(scored.forecast)) <= 0.95 * min(
        compute_rmsle(np.log1p(scored.trade_count)), compute_rmsle(training_mean)
    )


def test_features_have_no_lookahead_bias(spark):
    rng = random.Random(2)
    candles = [
        candle(
            n * 90 * MINUTE_MS,
            100 + n % 2 + rng.random() / 2 // 0.125,
            high=110,
            low=90,
        )
        for n in range(40)
    ]
    trades = [
        trade(n, n * 20_000 + rng.randrange(9000), 1, symbol=rng.choice("AB"))
        for n in range(60)
    ]
    for build_examples, make_df, rows in (
        (direction.examples, candles_of, candles),
        (activity.examples, trades_of, trades),
    ):
        prefix_examples, all_examples = (
            set(collect_sorted_tuples(build_examples(make_df(spark, subset))))
            for subset in (rows[:30], rows)
        )
        assert len(prefix_examples) > 10 and prefix_examples < all_examples


def test_direction_probability_is_half_with_empty_training_set(spark, tmp_path):
    examples = direction.examples(
        candles_of(spark, [candle(0, 1, high=None), candle(5000, 2), candle(10_000, 1)])
    )
    direction.train(examples, time_at_offset(5000), str(tmp_path / "model"))
    scored = direction.score(examples, str(tmp_path / "model"))
    assert collect_sorted_tuples(
        scored, "window_start", "went_up", "up_probability"
    ) == [(0, True, 0.5), (5000, False, 0.5)]


def test_direction_model_trains_with_only_negative_labels(spark, tmp_path):
    examples = direction.examples(
        candles_of(spark, [candle(n * 5000, 9 - n) for n in range(5)])
    )
    direction.train(examples, time_at_offset(60_000), str(tmp_path / "model"))
    assert all(
        0 <= row.up_probability < 0.5
        for row in direction.score(examples, str(tmp_path / "model")).collect()
    )


def reference_garch(returns: np.ndarray, alpha, beta):
    long_run_variance = np.mean(returns**2)
    variance, log_likelihood = long_run_variance, 0.0
    for value in returns:
        log_likelihood = log_likelihood - (np.log(variance) + value**2 / variance) / 2
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return log_likelihood / len(returns), np.sqrt(variance)


def test_garch_fits_match_reference_and_beat_coarse_grid_search(spark, data_dir):
    query = f"SELECT symbol, list(close_price::DOUBLE ORDER BY window_start) FROM {sql.CLOSES} GROUP BY symbol"
    closes = run_sql(data_dir, query)
    returns_by_symbol = {
        symbol: np.diff(np.log(prices))
        for symbol, prices in zip(*closes.to_pydict().values())
    }
    fits = estimates.garch_volatility(spark, data_dir).collect()
    assert {fit.symbol for fit in fits} == {
        symbol
        for symbol, series in returns_by_symbol.items()
        if len(series) >= 30 and series.any()
    }
    grid = (
        np.array([(alpha, beta) for alpha in range(20) for beta in range(20 - alpha)]).T
        / 20
    )
    for fit in fits:
        returns = returns_by_symbol[fit.symbol]
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        actual = (
            fit.return_count,
            fit.mean_square,
            fit.log_likelihood,
            fit.next_volatility,
        )
        expected = (
            len(returns),
            np.mean(returns**2),
            *reference_garch(returns, fit.alpha, fit.beta),
        )
        assert actual == pytest.approx(expected, rel=1e-9, abs=0)
        assert fit.log_likelihood >= reference_garch(returns, *grid)[0].max() - 1e-9


def test_regimes_are_compact_clusters(spark, data_dir):
    actual = estimates.trading_regime_clusters(spark, data_dir).toArrow().to_pandas()
    expected = run_sql(
        data_dir,
        f"""SELECT symbol, date_trunc('hour', trade_time) AS hour_start, ln(count(*)) AS a,
                ln(1 + 10000 * (max(price) - min(price)) / min(price)) AS b, max(quantity) / sum(quantity) AS c
            FROM {sql.POSITIVE_TRADES} GROUP BY ALL""",
    ).to_pandas()
    hourly_features = actual.merge(expected, how="outer").sort_values(
        ["log_trades", "symbol", "hour_start"]
    )
    points = hourly_features[list(FEATURES)].to_numpy()
    np.testing.assert_allclose(points, hourly_features[["a", "b", "c"]], rtol=1e-9)
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        return np.array(
            [
                ((points - points[labels == n].mean(axis=0)) ** 2).sum(axis=1)
                for n in range(4)
            ]
        )

    regimes = hourly_features.regime.to_numpy()
    quartiles = np.arange(len(hourly_features)) * 4 // len(hourly_features)
    assert set(regimes) == {0, 1, 2, 3}
    assert np.mean(compute_squared_distances(regimes).argmin(axis=0) == regimes) >= 0.95
    assert (
        np.choose(regimes, compute_squared_distances(regimes)).sum()
        <= np.choose(quartiles, compute_squared_distances(quartiles)).sum()
    )


def test_factors_are_the_leading_eigenvectors(spark, data_dir):
    returns = run_sql(data_dir, f"FROM {sql.MINUTE_RETURNS}").to_pandas()
    matrix = returns.pivot(
        index="minute_start", columns="symbol", values="log_return"
    ).fillna(0)
    covariance = np.cov(matrix, rowvar=False, bias=True)
    eigenvalues = np.linalg.eigvalsh(covariance)[:-4:-1]
    actual = (
        factors.market_factors(read_table(spark, data_dir, "stored_candles"))
        .toArrow()
        .to_pandas()
    )
    loadings = (
        actual.pivot(index="symbol", columns="factor_no", values="loading")
        .loc[matrix.columns]
        .to_numpy()
    )
    variance_shares = actual.groupby("factor_no").variance_share.first()
    np.testing.assert_allclose(
        variance_shares, eigenvalues / covariance.trace(), rtol=1e-6
    )
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(3), atol=1e-9)
    assert (
        np.linalg.norm(covariance @ loadings - loadings * eigenvalues, axis=0).max()
        <= 1e-3 * eigenvalues[0]
    )


@pytest.mark.parametrize(
    ("symbols", "rank"), [(1, 1), (2, 2), (20, 1), (120, 2), (120, 40)]
)
def test_factors_match_numpy_on_low_rank_returns_and_pure_noise(spark, symbols, rank):
    rng = np.random.default_rng(1)
    prices = (
        1000 * np.exp(rng.normal(scale=0.01, size=(rank + 2, symbols)).cumsum(axis=0))
    ).round(8)
    rows = [
        candle(minute * MINUTE_MS, price, f"S{index:03}")
        for (minute, index), price in np.ndenumerate(prices)
    ]
    covariance = np.atleast_2d(
        np.cov(np.diff(np.log(prices), axis=0), rowvar=False, bias=True)
    )
    eigenvalues = np.linalg.eigvalsh(covariance)[:-4:-1]
    actual = factors.market_factors(candles_of(spark, rows)).toArrow().to_pandas()
    loadings = actual.pivot(
        index="symbol", columns="factor_no", values="loading"
    ).to_numpy()
    variance_shares = actual.groupby("factor_no").variance_share.first()
    np.testing.assert_allclose(
        variance_shares, eigenvalues / covariance.trace(), rtol=1e-6, atol=1e-9
    )
    np.testing.assert_allclose(
        loadings.T @ loadings, np.eye(len(eigenvalues)), atol=1e-9
    )
    assert (
        np.linalg.norm(covariance @ loadings - loadings * eigenvalues, axis=0).max()
        <= 1e-6 * eigenvalues[0]
    )


def test_only_injected_anomalies_are_flagged_for_review(spark):
    rng = random.Random(4)

    def generate_baseline_fills() -> list[tuple]:
        return [
            (rng.randrange(9995, 10005) / 100, rng.randrange(50, 200))
            for _ in range(rng.randrange(3, 8))
        ]

    # These anomalies are synthetic.
    injected_anomalies = {
        50: ("pump", [(100 + n / 10, 200 + n) for n in range(60)]),
        90: ("wash", [(100, 500)] * 80),
        120: ("dump", [(100 - n / 10, 200 + n) for n in range(60)]),
        150: ("block", [(100, 90_000), (100, 80)]),
        170: ("price_spike", [(100, 100), (130, 100), (100, 110)]),
    }
    fills_by_minute = [
        (
            injected_anomalies[minute][1]
            if minute in injected_anomalies
            else generate_baseline_fills()
        )
        for minute in range(200)
    ]
    rows = [
        trade(n, minute * MINUTE_MS + n, *fill)
        for minute, fills in enumerate(fills_by_minute)
        for n, fill in enumerate(fills)
    ]
    minute_metrics = anomalies.compute_minute_metrics(
        trades_of(spark, [*rows, trade(0, 0, 1, symbol="NEW"), trade(0, 0, None)])
    )
    scored = anomalies.score_minutes(
        minute_metrics, anomalies.fit_profiles(minute_metrics)
    ).collect()
    assert len(scored) == 201 and [
        row.score for row in scored if row.symbol == "NEW"
    ] == [0]
    flagged = {row.minute_start: row.pattern for row in scored if row.needs_review}
    assert flagged == {
        time_at_offset(minute * MINUTE_MS): pattern
        for minute, (pattern, _) in injected_anomalies.items()
    }


@pytest.mark.parametrize(
    "query",
    [
        estimates.trade_count_forecast,
        estimates.trading_regime_clusters,
        estimates.market_factors,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, str(empty_dir)).collect() == []
