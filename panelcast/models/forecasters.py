"""Forecasts for the overall and per-country case time series.

Spark aggregates the reports to one row per series and date, so the date range bounds the size of every series, and
then fits all series in parallel. Both models are small least-squares problems.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from panelcast.columns import COUNTRY
from panelcast.operators.frames import aggregate
from panelcast.operators.profile import series_by_date
from panelcast.operators.splits import split_dates

# Series with fewer training dates fall back to predicting their training mean.
MIN_TRAIN_DATES = 60

# Seasonal model: (period in days, Fourier order) of each seasonality, and the limit on trend changepoints.
SEASONALITIES = ((365.25, 10), (7.0, 3))
MAX_CHANGEPOINTS = 25

# Autoregressive model: steps per season, and limits on the orders.
SEASON_LENGTH = 12
MAX_ORDER = 5
MAX_SEASONAL_ORDER = 2
MAX_DIFFERENCES = 2

_SERIES_SCHEMA = (
    "series string, ds date, y double, split string, pred double, fitted boolean"
)
_ORDER_COLUMNS = ("p", "d", "seasonal_p", "seasonal_d")

# Takes the epoch days of all dates and the training values. Returns predictions for all dates and any extra columns.
_Forecaster = Callable[[np.ndarray, np.ndarray], dict]


def build_case_series(reports_df: DataFrame, value_col: str) -> DataFrame:
    """Sum ``value_col`` per date as ``(series, ds, y)``, for ``all`` reports and for each ``country:<code>``."""
    series_expr = (
        f"explode(array_compact(array('all', concat('country:', {COUNTRY})))) AS series"
    )
    exploded_df = series_by_date(reports_df, (COUNTRY,), value_col).selectExpr(
        series_expr, "ds", "y"
    )
    return aggregate(exploded_df, ("series", "ds"), {"y": "sum(y)"})


def seasonal(series: DataFrame) -> DataFrame:
    """Fit trend * (1 + yearly + weekly seasonality) to each series' training dates and predict all its dates."""
    return _forecast_each(series, _fit_seasonal)


def autoregressive(series: DataFrame) -> DataFrame:
    """Fit a seasonal autoregression per series. Predict one step ahead in sample and recursively out of sample."""
    return _forecast_each(series, _fit_autoregression, _ORDER_COLUMNS)


def _forecast_each(
    series: DataFrame, forecaster: _Forecaster, order_cols: tuple[str, ...] = ()
) -> DataFrame:
    def forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        days = pdf.pop("day").to_numpy(float)
        train = pdf.loc[pdf["split"] == "train", "y"].to_numpy()
        if len(train) >= MIN_TRAIN_DATES:
            return pdf.assign(fitted=True, **forecaster(days, train))
        return pdf.assign(
            fitted=False,
            pred=train.mean() if len(train) else np.nan,
            **dict.fromkeys(order_cols),
        )

    partitioned_df = series.repartition(
        series.sparkSession.sparkContext.defaultParallelism, "series"
    )
    split_df = split_dates(partitioned_df, ("series",)).selectExpr(
        "series", "ds", "y", "split", "unix_date(ds) AS day"
    )
    return split_df.groupBy("series").applyInPandas(
        forecast, _SERIES_SCHEMA + "".join(f", {name} int" for name in order_cols)
    )


def _penalised_fit(x: np.ndarray, y: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    return np.linalg.solve(x.T @ x + np.diag(penalties), x.T @ y)


def _fit_seasonal(days: np.ndarray, train: np.ndarray) -> dict:
    """Fit a Prophet-style model (Taylor and Letham 2018) by alternately solving for trend and seasonality."""
    n, scale = len(train), np.abs(train).max() or 1.0
    y = train / scale
    time = (days - days[0]) / (days[n - 1] - days[0])
    # Limit changepoints to the first 80% of the training dates so the final slope is estimated from enough data.
    changepoints = np.quantile(
        time[:n], np.linspace(0, 0.8, min(MAX_CHANGEPOINTS, n // 8) + 1)[1:]
    )
    trend_terms = np.column_stack(
        [np.ones_like(time), time, np.maximum(time[:, None] - changepoints, 0)]
    )
    angles = np.hstack(
        [
            2 * np.pi * days[:, None] / period * np.arange(1, order + 1)
            for period, order in SEASONALITIES
        ]
    )
    fourier_terms = np.hstack([np.sin(angles), np.cos(angles)])

    # Each penalty is the noise variance divided by the prior variance of its coefficient.
    noise_variance = max(y.var(), 1e-9)
    trend_penalties = noise_variance / np.concatenate(
        [[25.0, 25.0], np.full(len(changepoints), 0.01)]
    )
    fourier_penalties = np.full(fourier_terms.shape[1], noise_variance / 0.25)
    seasonality = np.ones_like(time)
    for _ in range(8):
        trend = trend_terms @ _penalised_fit(
            trend_terms[:n] * seasonality[:n, None], y, trend_penalties
        )
        seasonality = 1 + fourier_terms @ _penalised_fit(
            fourier_terms[:n] * trend[:n, None], y - trend[:n], fourier_penalties
        )
    return {"pred": scale * trend * seasonality}


class _Autoregression(NamedTuple):
    aic: float
    p: int
    seasonal_p: int
    constant: float
    polynomial: np.ndarray


def _fit_autoregression(days: np.ndarray, train: np.ndarray) -> dict:
    """Fit and forecast, selecting differencing by statistical tests and orders by AIC (Hyndman and Khandakar 2008)."""
    seasonal_d = int(_is_strongly_seasonal(train))
    diff_polynomial, d = (
        _lag_polynomial([SEASON_LENGTH] * seasonal_d, np.ones(seasonal_d)),
        0,
    )
    while d < MAX_DIFFERENCES and not _is_level_stationary(
        np.convolve(train, diff_polynomial, "valid")
    ):
        diff_polynomial, d = np.convolve(diff_polynomial, [1.0, -1.0]), d + 1
    differenced = np.convolve(train, diff_polynomial, "valid")

    max_seasonal_p = min(MAX_SEASONAL_ORDER, len(differenced) // (3 * SEASON_LENGTH))
    start = max(MAX_ORDER, max_seasonal_p * SEASON_LENGTH)
    fits = (
        _fit_orders(differenced, p, seasonal_p, start, with_constant=d + seasonal_d < 2)
        for seasonal_p in range(max_seasonal_p + 1)
        for p in range(MAX_ORDER - seasonal_p + 1)
    )
    # Skip unstable fits, whose forecasts would diverge. The fit with no lags is always stable.
    best = next(
        fit
        for fit in sorted(fits, key=lambda fit: fit.aic)
        if np.all(np.abs(np.roots(fit.polynomial)) < 1)
    )

    weights = -np.convolve(best.polynomial, diff_polynomial)[:0:-1]
    history = np.concatenate([train, np.zeros(len(days) - len(train))])
    pred = np.full(len(days), np.nan)
    for step in range(len(weights), len(days)):
        pred[step] = best.constant + weights @ history[step - len(weights) : step]
        if step >= len(train):
            history[step] = pred[step]
    return {
        "pred": pred,
        "p": best.p,
        "d": d,
        "seasonal_p": best.seasonal_p,
        "seasonal_d": seasonal_d,
    }


def _fit_orders(
    values: np.ndarray, p: int, seasonal_p: int, start: int, with_constant: bool
) -> _Autoregression:
    """Regress ``values[start:]`` on their lags. All orders must use the same ``start`` for comparable AIC values."""
    lags = [
        *range(1, p + 1),
        *(SEASON_LENGTH * season for season in range(1, seasonal_p + 1)),
    ]
    y = values[start:]
    x = np.column_stack(
        [
            np.full(len(y), float(with_constant)),
            *(values[start - lag : -lag] for lag in lags),
        ]
    )
    coefficients = np.linalg.lstsq(x, y, rcond=None)[0]
    aic = len(y) * np.log(max(np.mean((y - x @ coefficients) ** 2), 1e-18)) + 2 * len(
        lags
    )
    return _Autoregression(
        aic, p, seasonal_p, coefficients[0], _lag_polynomial(lags, coefficients[1:])
    )


def _lag_polynomial(lags: list[int], coefficients: np.ndarray) -> np.ndarray:
    polynomial = np.zeros(max(lags, default=0) + 1)
    polynomial[0], polynomial[lags] = 1.0, -coefficients
    return polynomial


def _is_level_stationary(values: np.ndarray) -> bool:
    """Return whether the series passes the KPSS test for level stationarity at 5% significance."""
    n, residuals = len(values), values - values.mean()
    n_lags = int(4 * (n / 100) ** 0.25)
    covariances = [residuals[lag:] @ residuals[: n - lag] for lag in range(n_lags + 1)]
    long_run_variance = covariances[0] + 2 * sum(
        (1 - lag / (n_lags + 1)) * covariances[lag] for lag in range(1, n_lags + 1)
    )
    return bool(
        np.allclose(residuals, 0)
        or np.sum(np.cumsum(residuals) ** 2) <= 0.463 * n * long_run_variance
    )


def _is_strongly_seasonal(values: np.ndarray) -> bool:
    """Return whether fixed seasonality explains over 64% of the variance around a one-season moving average."""
    trend = np.convolve(values, np.full(SEASON_LENGTH, 1 / SEASON_LENGTH), "valid")
    trimmed_length = len(trend) // SEASON_LENGTH * SEASON_LENGTH
    detrended = (
        values[SEASON_LENGTH // 2 :][:trimmed_length] - trend[:trimmed_length]
    ).reshape(-1, SEASON_LENGTH)
    return bool(
        not np.allclose(detrended, detrended.mean())
        and detrended.mean(axis=0).var() > 0.64 * detrended.var()
    )
