"""Additive Holt-Winters smoothing (trend plus period-4 season) for many short series.

This is the helper that the forecasting jobs call inside pandas functions; Spark
distributes the series, this fits those of one batch together. Recurrences:

    level[t]  = a (y[t] - s[t-4]) + (1 - a)(level[t-1] + trend[t-1])
    trend[t]  = b (level[t] - level[t-1]) + (1 - b) trend[t-1]
    s[t]      = g (y[t] - level[t-1] - trend[t-1]) + (1 - g) s[t-4]
    forecast  = level + h * trend + latest season term for that quarter

For fixed smoothing weights (a, b, g) the one-step errors are linear in the initial
state (level, trend and four seasonal terms), so least squares gives that state.
The weights minimise the sum of squared one-step errors within the usual limits
0 <= b <= a <= 1 and 0 <= g <= 1 - a; beyond them short series are fitted closely but
forecast badly. The search runs over a, b / a and g / (1 - a), each from 0 to 1: a grid
finds a start for every series, and Levenberg-Marquardt steps, taken for all series at
once, go on from there. A step is kept only if it lowers the error, so the result is
never worse than the grid's best.
"""

from __future__ import annotations

import itertools
from functools import lru_cache

import numpy as np

PERIOD = 4
ALPHAS = (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.99)
BETA_SHARES = (0.0, 0.02, 0.1, 0.25, 0.5, 0.75, 1.0)
GAMMA_SHARES = (0.0, 0.02, 0.1, 0.25, 0.5, 0.75, 1.0)
STEPS = 20
NUDGE = 1e-6


def _grid(seasonal: bool) -> np.ndarray:
    """Starting points (a, b / a, g / (1 - a))."""
    shares = GAMMA_SHARES if seasonal else (0.0,)
    return np.array(list(itertools.product(ALPHAS, BETA_SHARES, shares)), dtype=float)


def smoothing_weights(points: np.ndarray) -> np.ndarray:
    """The weights (a, b, g) of search points (a, b / a, g / (1 - a))."""
    a = points[..., 0]
    return np.stack([a, a * points[..., 1], (1 - a) * points[..., 2]], axis=-1)


def _filter(y: np.ndarray, x0: np.ndarray, w: np.ndarray, seasonal: bool):
    """Run the recursions for many weight triples and initial states at once.

    ``y`` is (..., K, n), ``x0`` is (..., K, 2 + PERIOD) and ``w`` is (..., 3): one
    weight triple for each K parallel runs. Returns one-step forecasts (..., K, n)
    and the final level, trend and season.
    """
    a, b, g = (w[..., i, None] for i in range(3))
    level = x0[..., 0].copy()
    trend = x0[..., 1].copy()
    season = x0[..., 2:].copy() if seasonal else np.zeros(x0.shape[:-1] + (PERIOD,))
    fitted = np.empty_like(y)
    for t in range(y.shape[-1]):
        s_idx = t % PERIOD
        s_old = season[..., s_idx].copy()
        fitted[..., t] = level + trend + s_old
        yt = y[..., t]
        new_level = a * (yt - s_old) + (1 - a) * (level + trend)
        new_trend = b * (new_level - level) + (1 - b) * trend
        if seasonal:
            season[..., s_idx] = g * (yt - level - trend) + (1 - g) * s_old
        level, trend = new_level, new_trend
    return fitted, level, trend, season


def _responses(n: int, w: np.ndarray, seasonal: bool) -> np.ndarray:
    """One-step forecasts (..., n, states) that unit initial states cause in data of zeros."""
    n_state = 2 + PERIOD if seasonal else 2
    x0 = np.broadcast_to(np.eye(2 + PERIOD)[:n_state], w.shape[:-1] + (n_state, 2 + PERIOD))
    return np.swapaxes(_filter(np.zeros(w.shape[:-1] + (n_state, n)), x0, w, seasonal)[0], -1, -2)


def _least_squares(design: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Batched least squares through the normal equations.

    The seasonal design is rank-deficient by construction (a constant moved
    from the level to the four season terms changes no forecast), so a ridge
    of 1e-10 of the mean diagonal picks the small-norm solution; the fitted
    values, and so the squared errors, equal those of a pseudo-inverse.
    """
    gram = np.matmul(np.swapaxes(design, -1, -2), design)
    rhs = np.matmul(np.swapaxes(design, -1, -2), target[..., None])
    k = gram.shape[-1]
    ridge = 1e-10 * np.trace(gram, axis1=-2, axis2=-1) / k + 1e-300
    gram = gram + ridge[..., None, None] * np.eye(k)
    return np.linalg.solve(gram, rhs)[..., 0]


@lru_cache(maxsize=64)
def _grid_errors(n: int, seasonal: bool) -> np.ndarray:
    """Per starting point, the matrix (n, n) that turns a series into its one-step errors.

    Errors are linear in the series, so these matrices serve every series of length n.
    """
    w = smoothing_weights(_grid(seasonal))
    unit = np.broadcast_to(np.eye(n), (len(w), n, n))
    direct = np.eye(n) - np.swapaxes(_filter(unit, np.zeros((len(w), n, 2 + PERIOD)), w, seasonal)[0], -1, -2)
    left, size, _ = np.linalg.svd(_responses(n, w, seasonal), full_matrices=False)
    left = left * (size > 1e-10 * size[:, :1])[:, None, :]
    return direct - left @ (np.swapaxes(left, -1, -2) @ direct)


def _errors(ys: np.ndarray, w: np.ndarray, seasonal: bool) -> tuple[np.ndarray, np.ndarray]:
    """One-step errors (S, C, n) and best initial states of S series under C weight triples each."""
    data = np.broadcast_to(ys[:, None, None, :], w.shape[:2] + (1, ys.shape[1]))
    fitted = _filter(data, np.zeros(w.shape[:2] + (1, 2 + PERIOD)), w, seasonal)[0][:, :, 0]
    base, design = ys[:, None, :] - fitted, _responses(ys.shape[1], w, seasonal)
    coef = _least_squares(design, base)
    return base - (design @ coef[..., None])[..., 0], coef


def _refine(ys: np.ndarray, w: np.ndarray, seasonal: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower every series' squared error from its search point ``w`` (S, 3) on."""
    free = 3 if seasonal else 2
    trial, damping = w.copy(), np.full(len(w), 1e-3)
    sse = np.full(len(w), np.inf)
    state = slope = error = None
    for _ in range(STEPS):
        side = np.where(trial > 0.5, -NUDGE, NUDGE)
        points = np.repeat(trial[:, None, :], 1 + free, axis=1)
        for i in range(free):
            points[:, 1 + i, i] += side[:, i]
        errors, coef = _errors(ys, smoothing_weights(points), seasonal)
        found = np.einsum("sn,sn->s", errors[:, 0], errors[:, 0])
        jacobian = (errors[:, 1:] - errors[:, :1]) / side[:, :free, None]
        better = found < sse
        if error is None:
            error, slope, state = errors[:, 0].copy(), jacobian, coef[:, 0].copy()
        gained = np.where(better, sse - found, 0.0)
        error[better], slope[better], state[better] = errors[better, 0], jacobian[better], coef[better, 0]
        w, sse = np.where(better[:, None], trial, w), np.where(better, found, sse)
        damping = np.where(better, damping / 5, damping * 6)
        if not np.any(gained > 1e-10 * sse) and np.all(damping > 1e3):
            break
        gradient = np.einsum("sin,sn->si", slope, error)
        # What is at its limit stays there while the error would only fall beyond it.
        held = ((w[:, :free] <= 0) & (gradient > 0)) | ((w[:, :free] >= 1) & (gradient < 0))
        moving = np.where(held[:, :, None], 0.0, slope)
        gram = moving @ np.swapaxes(moving, 1, 2)
        size = np.einsum("sii->si", gram)
        gram = gram + (damping[:, None] * size + 1e-12 * (1 + size))[:, :, None] * np.eye(free)
        move = np.linalg.solve(gram, -np.where(held, 0.0, gradient)[..., None])[..., 0]
        trial = w.copy()
        trial[:, :free] = np.clip(w[:, :free] + move, 0.0, 1.0)
    return sse, w, state


def fit_many(ys, seasonal: bool = True):
    """Best fits of S equal-length series at once.

    ``ys`` is (S, n) of finite values with ``n > 2 + PERIOD`` (seasonal) or
    ``n > 2``. Returns (sse (S,), weights (S, 3), initial state (S, 2 + PERIOD)).
    """
    ys = np.asarray(ys, dtype=float)
    errors = np.matmul(_grid_errors(ys.shape[1], seasonal)[None], ys[:, None, :, None])[..., 0]
    start = np.argmin(np.round(np.einsum("scn,scn->sc", errors, errors), 9), axis=1)
    sse, weights, state = _refine(ys, _grid(seasonal)[start], seasonal)
    init = np.zeros((len(ys), 2 + PERIOD))
    init[:, : state.shape[1]] = state
    return sse, smoothing_weights(weights), init


def forecast_many(ys, horizon: int, seasonal: bool = True):
    """(points (S, horizon), in-sample one-step residuals (S, n)) for S equal-length series."""
    ys = np.asarray(ys, dtype=float)
    _, weights, init = fit_many(ys, seasonal)
    s_count, n = ys.shape
    # Each series runs with its own weights: put the series on the weight axis.
    fitted, level, trend, season = _filter(
        ys[:, None, :], init[:, None, :], weights, seasonal)
    steps = np.arange(1, horizon + 1)
    season_terms = season[:, 0, (n + steps - 1) % PERIOD]
    points = level[:, :1] + steps[None, :] * trend[:, :1] + season_terms
    return points, ys - fitted[:, 0, :]


def fit(y, seasonal: bool = True):
    """Best (sse, weights, initial state) over the weight grid, or None if y is too short."""
    y = np.asarray(y, dtype=float)
    n_state = 2 + PERIOD if seasonal else 2
    if y.size < n_state + 1 or not np.all(np.isfinite(y)):
        return None
    sse, weights, init = fit_many(y[None, :], seasonal)
    return float(sse[0]), tuple(weights[0]), init[0]


def forecast(y, horizon: int, seasonal: bool = True):
    """(point forecasts for 1..horizon, in-sample one-step residuals), or None."""
    y = np.asarray(y, dtype=float)
    n_state = 2 + PERIOD if seasonal else 2
    if y.size < n_state + 1 or not np.all(np.isfinite(y)):
        return None
    points, resid = forecast_many(y[None, :], horizon, seasonal)
    return points[0], resid[0]
