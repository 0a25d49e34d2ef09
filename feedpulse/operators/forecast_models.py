"""Small NumPy models fitted inside Spark tasks, one series per call.

* Damped local trend (DLT): a linear global trend and optional regressors
  fitted by least squares, then level, damped local trend and seasonality
  smoothed over the residual with smoothing weights chosen on a grid by
  one-step-ahead squared error. Intervals come from simulated future paths
  with Student-t noise (5 degrees of freedom) scaled to the fitted error.
* Local level: a random walk observed with noise, fitted by maximum
  likelihood over the variance ratio with a Kalman filter; its forecast is
  flat with an interval that widens with the horizon.

Each function takes and returns plain arrays; the Spark jobs decide what
a series is and run many of them in parallel.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Sequence

import numpy as np

GRID = (0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9)
T_DOF = 5.0


def series_seed(*parts) -> int:
    """A stable seed from the identity of a series (and fold)."""
    return zlib.crc32("|".join(map(str, parts)).encode())


def _design(n: int, x: np.ndarray | None, offset: int = 0) -> np.ndarray:
    t = np.arange(offset, offset + n, dtype=float)
    cols = [np.ones(n), t]
    if x is not None:
        cols.append(np.asarray(x, dtype=float))
    return np.column_stack(cols)


def fit_dlt(y: np.ndarray, x: np.ndarray | None = None, season: int = 7,
            damping: float = 0.8, grid=GRID) -> dict:
    """Fit the damped local trend model to ``y`` (no missing values).

    ``x`` is an optional single regressor; it is dropped when constant over
    ``y``. Seasonality is dropped when ``y`` has fewer than two full cycles.
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    use_x = x is not None and n > 0 and np.ptp(np.asarray(x, dtype=float)) > 0
    design = _design(n, x if use_x else None)
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    r = y - design @ beta
    m = season if season and n >= 2 * season else 0

    c_grid = grid if m else (0.0,)
    params = np.array(list(itertools.product(grid, grid, c_grid)))
    a, b_w, c_w = params[:, 0], params[:, 1], params[:, 2]
    g = len(params)
    level = np.full(g, r[0])
    trend = np.zeros(g)
    if m:
        cycles = n // m
        phase = r[: cycles * m].reshape(cycles, m).mean(axis=0)
        seas = np.tile(phase - phase.mean(), (g, 1))
    else:
        seas = np.zeros((g, 1))
    sse = np.zeros(g)
    for i in range(1, n):
        k = i % m if m else 0
        pred = level + damping * trend + seas[:, k]
        e = r[i] - pred
        sse += e * e
        new_level = a * (r[i] - seas[:, k]) + (1 - a) * (level + damping * trend)
        trend = b_w * (new_level - level) + (1 - b_w) * damping * trend
        if m:
            seas[:, k] = c_w * (r[i] - new_level) + (1 - c_w) * seas[:, k]
        level = new_level
    best = int(np.argmin(sse))
    sigma = float(np.sqrt(sse[best] / max(n - 1, 1))) if n > 1 else 0.0
    return {
        "beta": beta, "use_x": use_x, "season": m, "damping": damping,
        "a": float(a[best]), "b": float(b_w[best]), "c": float(c_w[best]),
        "level": float(level[best]), "trend": float(trend[best]),
        "seas": seas[best].copy(), "sigma": sigma, "n": n,
    }


def fit_dlt_folds(y: np.ndarray, x: np.ndarray | None, lengths: Sequence[int], season: int = 7,
                  damping: float = 0.8, grid=GRID) -> list[dict | None]:
    """The models that :func:`fit_dlt` gives for the first n days, for each n in ``lengths``.

    Smoothing is linear in its input and in the seasonality it starts from.
    So the series, the trend's terms, the regressor and a unit of each
    season's start are smoothed once for every set of weights; a fold only
    weighs what they had led to by its last day, and knows nothing later. A
    fold without a fit gives None.
    """
    y = np.asarray(y, dtype=float)
    models: dict[int, dict | None] = {}
    for m in {season if season and n >= 2 * season else 0 for n in lengths}:
        mine = {n for n in lengths if (season if season and n >= 2 * season else 0) == m}
        terms = _design(max(mine), None if x is None else x[:max(mine)])
        signals = np.column_stack([y[:max(mine)], terms, np.zeros((max(mine), m))])
        params = np.array(list(itertools.product(grid, grid, grid if m else (0.0,))))
        a, b_w, c_w = (params[:, [k]] for k in range(3))
        g, width = len(params), signals.shape[1]
        level, trend = np.tile(signals[0], (g, 1)), np.zeros((g, width))
        seas = np.zeros((max(m, 1), g, width))
        for k in range(m):
            seas[k, :, width - m + k] = 1
        errors = np.zeros((max(mine), g, width))
        for i in range(max(mine)):
            if i:
                k = i % m if m else 0
                ahead = level + damping * trend
                errors[i] = signals[i] - ahead - seas[k]
                new_level = a * (signals[i] - seas[k]) + (1 - a) * ahead
                trend = b_w * (new_level - level) + (1 - b_w) * damping * trend
                if m:
                    seas[k] = c_w * (signals[i] - new_level) + (1 - c_w) * seas[k]
                level = new_level
            n = i + 1
            if n not in mine:
                continue
            use_x = x is not None and np.ptp(x[:n]) > 0
            design = terms[:n, :3 if use_x else 2]
            try:
                beta, *_ = np.linalg.lstsq(design, y[:n], rcond=None)
            except np.linalg.LinAlgError:
                models[n] = None
                continue
            weights = np.zeros(width)
            weights[0], weights[1:1 + len(beta)] = 1, -beta
            if m:
                cycles = n // m
                phase = (y[:n] - design @ beta)[:cycles * m].reshape(cycles, m).mean(axis=0)
                weights[width - m:] = phase - phase.mean()
            sse = ((errors[:n] @ weights) ** 2).sum(axis=0)
            best = int(np.argmin(sse))
            models[n] = {
                "beta": beta, "use_x": use_x, "season": m, "damping": damping,
                "a": float(a[best, 0]), "b": float(b_w[best, 0]), "c": float(c_w[best, 0]),
                "level": float(level[best] @ weights), "trend": float(trend[best] @ weights),
                "seas": seas[:, best] @ weights, "sigma": float(np.sqrt(sse[best] / max(n - 1, 1))), "n": n,
            }
    return [models[n] for n in lengths]


def forecast_dlt(model: dict, horizon: int, x_future: np.ndarray | None = None,
                 draws: int = 1000, seed: int = 0, lower_q: float = 5.0,
                 upper_q: float = 95.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Central forecast and percentile interval for ``horizon`` steps."""
    n, m, d = model["n"], model["season"], model["damping"]
    xf = None
    if model["use_x"]:
        xf = np.zeros(horizon) if x_future is None else np.asarray(x_future, dtype=float)
    glob = _design(horizon, xf, offset=n) @ model["beta"]
    rng = np.random.default_rng(seed)
    scale = model["sigma"] * np.sqrt((T_DOF - 2) / T_DOF)
    noise = rng.standard_t(T_DOF, size=(draws, horizon)) * scale
    lvl = np.full(draws, model["level"])
    trd = np.full(draws, model["trend"])
    seas = np.tile(model["seas"], (draws, 1))
    a, b_w, c_w = model["a"], model["b"], model["c"]
    paths = np.empty((draws, horizon))
    central = np.empty(horizon)
    c_lvl, c_trd, c_seas = model["level"], model["trend"], model["seas"].copy()
    for h in range(horizon):
        k = (n + h) % m if m else 0
        # noise-free path
        c_pred = c_lvl + d * c_trd + c_seas[k]
        central[h] = c_pred
        c_new = a * (c_pred - c_seas[k]) + (1 - a) * (c_lvl + d * c_trd)
        c_trd = b_w * (c_new - c_lvl) + (1 - b_w) * d * c_trd
        c_lvl = c_new
        # simulated paths
        pred = lvl + d * trd + seas[:, k]
        yv = pred + noise[:, h]
        paths[:, h] = yv
        new = a * (yv - seas[:, k]) + (1 - a) * (lvl + d * trd)
        trd = b_w * (new - lvl) + (1 - b_w) * d * trd
        if m:
            seas[:, k] = c_w * (yv - new) + (1 - c_w) * seas[:, k]
        lvl = new
    pred = glob + central
    lo = np.minimum(glob + np.percentile(paths, lower_q, axis=0), pred)
    hi = np.maximum(glob + np.percentile(paths, upper_q, axis=0), pred)
    return pred, lo, hi


def regressor_coef(model: dict) -> float | None:
    """The fitted effect of the regressor, None when it was dropped."""
    return float(model["beta"][2]) if model["use_x"] else None


def _local_level_loglik(y: np.ndarray, q: float):
    """Concentrated log-likelihood of the local level model with ratio q."""
    obs = ~np.isnan(y)
    first = int(np.argmax(obs))
    mu, p = y[first], 1.0 + q
    v2f, logf, k = 0.0, 0.0, 0
    for i in range(first + 1, len(y)):
        if obs[i]:
            f = p + 1.0
            v = y[i] - mu
            v2f += v * v / f
            logf += np.log(f)
            k += 1
            gain = p / f
            mu = mu + gain * v
            p = p * (1 - gain) + q
        else:
            p = p + q
    if k == 0:
        return -np.inf, mu, p, 0.0
    s2 = v2f / k
    ll = -0.5 * (k * np.log(max(s2, 1e-300)) + logf)
    return ll, mu, p, s2


def fit_local_level(y: np.ndarray, grid=None) -> dict:
    """Fit the local level model; missing values (NaN) are skipped.

    The variance ratio q (level variance over noise variance) is searched
    among small values, a level whose day-to-day sd is at most a tenth of
    the noise sd: the slowly moving level that impact analysis assumes a
    priori. On a short pre-period the likelihood alone is nearly flat in q
    and would let the last few noisy days set the counterfactual.
    """
    y = np.asarray(y, dtype=float)
    grid = np.logspace(-6, -2, 17) if grid is None else grid
    best = None
    for q in grid:
        ll, mu, p, s2 = _local_level_loglik(y, float(q))
        if best is None or ll > best[0]:
            best = (ll, float(q), mu, p, s2)
    _, q, mu, p, s2 = best
    return {"q": q, "level": float(mu), "p": float(p), "s2": float(s2)}


def forecast_local_level(model: dict, horizon: int, z: float = 1.959963984540054):
    """Flat forecast with a widening interval (95% by default)."""
    h = np.arange(1, horizon + 1, dtype=float)
    var = model["s2"] * (model["p"] + (h - 1) * model["q"] + 1.0)
    pred = np.full(horizon, model["level"])
    half = z * np.sqrt(var)
    return pred, pred - half, pred + half
