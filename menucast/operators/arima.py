"""Exact-likelihood ARIMA(p, 1, q) estimation for a batch of equal-length series.

This is the numeric kernel that the Spark fit operator runs inside each task
on one Arrow batch of series; Spark does the grouping and the parallelism.
All series in a batch share one length (they live on one spine), so every
step below is vectorized across the batch.

Model, with ``x`` the first differences of ``y`` and no constant::

    x_t = phi_1 x_(t-1) + ... + phi_p x_(t-p) + e_t + theta_1 e_(t-1) + ... + theta_q e_(t-q)

The likelihood is the exact Gaussian one, from a Kalman filter on the
state-space form of Harvey (1989) started at the stationary distribution, with
the innovation variance concentrated out. Stationarity and invertibility are
kept by mapping unconstrained parameters through partial autocorrelations
(Barndorff-Nielsen and Schou 1973; Monahan 1984). Starting values come from
the Hannan-Rissanen (1982) regressions and from fixed points in the three
usual likelihood basins of weekly counts; a batched BFGS with numerical
gradients maximizes the likelihood from all of them and keeps the best
optimum. The filter's final predicted state is kept, so point forecasts
need only the coefficients, that state and the last level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LOG_2PI = float(np.log(2.0 * np.pi))


def pacf_to_coefficients(pacf: np.ndarray) -> np.ndarray:
    """Durbin-Levinson: partial autocorrelations in (-1, 1) -> stationary AR coefficients."""
    batch, order = pacf.shape
    coef = np.zeros((batch, order))
    for j in range(order):
        r = pacf[:, j]
        prev = coef[:, :j].copy()
        coef[:, :j] = prev - r[:, None] * prev[:, ::-1]
        coef[:, j] = r
    return coef


def coefficients_to_pacf(coef: np.ndarray) -> np.ndarray:
    """Inverse of :func:`pacf_to_coefficients`; NaN where the polynomial is not stationary."""
    a = np.array(coef, dtype=float)
    batch, order = a.shape
    pacf = np.zeros((batch, order))
    for j in range(order - 1, -1, -1):
        r = a[:, j]
        pacf[:, j] = r
        if j == 0:
            break
        denom = 1.0 - r * r
        with np.errstate(divide="ignore", invalid="ignore"):
            a[:, :j] = (a[:, :j] + r[:, None] * a[:, :j][:, ::-1]) / denom[:, None]
    bad = ~np.all(np.abs(pacf) < 1.0, axis=1) | ~np.all(np.isfinite(pacf), axis=1)
    pacf[bad] = np.nan
    return pacf


PACF_BOUND = 1.0 - 1e-7


def _to_pacf(u: np.ndarray) -> np.ndarray:
    return np.clip(np.tanh(u), -PACF_BOUND, PACF_BOUND)


def unpack(u: np.ndarray, p: int, q: int) -> tuple[np.ndarray, np.ndarray]:
    """Unconstrained parameters -> (ar, ma) coefficients."""
    ar = pacf_to_coefficients(_to_pacf(u[:, :p])) if p else np.zeros((len(u), 0))
    ma = -pacf_to_coefficients(_to_pacf(u[:, p:p + q])) if q else np.zeros((len(u), 0))
    return ar, ma


def pack(ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """(ar, ma) coefficients -> unconstrained parameters; NaN rows if outside the region."""
    parts = []
    if ar.shape[1]:
        parts.append(np.arctanh(np.clip(coefficients_to_pacf(ar), -0.98, 0.98)))
    if ma.shape[1]:
        parts.append(np.arctanh(np.clip(coefficients_to_pacf(-ma), -0.98, 0.98)))
    return np.concatenate(parts, axis=1) if parts else np.zeros((len(ar), 0))


def stationary_column(ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Covariances of the stationary state with its first entry, ``[r, B]``, from the autocovariances of the series."""
    batch, p = ar.shape
    q = ma.shape[1]
    r = max(p, q + 1)
    theta = np.concatenate([np.ones((batch, 1)), ma], axis=1).T
    phi = ar.T
    psi = theta.copy()  # response of the series to a shock
    for k in range(1, q + 1):
        for j in range(1, min(k, p) + 1):
            psi[k] += phi[j - 1] * psi[k - j]
    shocks = np.zeros((r + 1, batch))
    for k in range(q + 1):
        shocks[k] = np.sum(theta[k:] * psi[:q + 1 - k], axis=0)
    lhs = np.tile(np.eye(p + 1), (batch, 1, 1))
    for k in range(p + 1):
        for j in range(1, p + 1):
            lhs[:, k, abs(k - j)] -= ar[:, j - 1]
    rhs = np.ascontiguousarray(shocks[:p + 1].T)[:, :, None]
    try:
        gamma = np.linalg.solve(lhs, rhs)[:, :, 0].T
    except np.linalg.LinAlgError:
        gamma = (np.linalg.pinv(lhs) @ rhs)[:, :, 0].T
    column = shocks[:r].copy()
    column[0] = gamma[0]
    for i in range(1, p):
        for j in range(i + 1, p + 1):
            column[i] += phi[j - 1] * gamma[j - i]
    return column


def kalman_loglike(x: np.ndarray, ar: np.ndarray, ma: np.ndarray):
    """Concentrated exact log-likelihood of ARMA(p, q) for each row of ``x``.

    Returns ``(loglike, sigma2, state)`` where ``state`` is the predicted
    state for the step after the last observation. From a stationary start the
    state's covariance changes by a matrix of rank one at each step, so a vector
    and a factor stand for it (Morf, Sidhu and Kailath 1974). Arrays are held
    batch last (``[r, B]``), so every elementwise step runs over contiguous
    memory of the whole batch.
    """
    batch, n = x.shape
    column = stationary_column(ar, ma)
    ar_pad = np.zeros(column.shape)
    ar_pad[:ar.shape[1]] = ar.T
    xt = np.ascontiguousarray(x.T)
    state = np.zeros(column.shape)
    ssq = np.zeros(batch)
    log_f = np.zeros(batch)
    product = np.ones(batch)  # of the variances since the last logarithm
    f = column[0].copy()
    gain = _advance(column, ar_pad)
    change, factor = gain, -1.0 / f  # the covariance moves by factor * change * change'
    t = 0
    while t < n:
        scaled = (xt[t] - state[0]) / f
        ssq += scaled * scaled * f
        product *= f
        state = _advance(state, ar_pad)
        state += gain * scaled
        t += 1
        if t % 8 == 0:
            log_f += np.log(product)
            product = np.ones(batch)
            if np.max(np.abs(factor) * np.max(np.abs(change), axis=0) ** 2) < 1e-11:
                break
        head = change[0]
        weight = factor * head
        next_f = f + weight * head
        moved = _advance(change, ar_pad)
        change = moved - gain * (head / f)
        moved *= weight
        gain = gain + moved
        factor = factor * (f / next_f)
        f = next_f
    log_f += np.log(product)
    if t < n:
        # The filter has reached its steady state: gain and innovation
        # variance no longer change, so only the state moves.
        log_f += (n - t) * np.log(f)
        steady = gain / f
        for s in range(t, n):
            v = xt[s] - state[0]
            ssq += v * v / f
            state = _advance(state, ar_pad) + steady * v
    sigma2 = ssq / n
    loglike = -0.5 * n * (LOG_2PI + 1.0 + np.log(sigma2)) - 0.5 * log_f
    return loglike, sigma2, np.ascontiguousarray(state.T)


def _advance(state: np.ndarray, ar_pad: np.ndarray) -> np.ndarray:
    """One transition of the companion-form state ``[r, B]``."""
    nxt = ar_pad * state[0]
    nxt[:-1] += state[1:]
    return nxt


def hannan_rissanen(x: np.ndarray, p: int, q: int) -> tuple[np.ndarray, np.ndarray]:
    """Starting (ar, ma) from a long autoregression and a lagged-residual regression."""
    batch, n = x.shape
    if q == 0 and p == 0:
        return np.zeros((batch, 0)), np.zeros((batch, 0))
    resid = np.zeros_like(x)
    if q:
        m = int(min(max(2 * (p + q), 4), max(n // 4, 1)))
        rows = np.stack([x[:, m - j - 1:n - j - 1] for j in range(m)], axis=2)
        target = x[:, m:]
        beta = _ridge(rows, target)
        resid[:, m:] = target - np.einsum("btj,bj->bt", rows, beta)
        start = m + q
    else:
        start = p
    lags = max(p, q)
    start = max(start, lags)
    cols = [x[:, start - j - 1:n - j - 1] for j in range(p)]
    cols += [resid[:, start - j - 1:n - j - 1] for j in range(q)]
    if start >= n - (p + q):
        return np.zeros((batch, p)), np.zeros((batch, q))
    design = np.stack(cols, axis=2)
    beta = _ridge(design, x[:, start:])
    return beta[:, :p], beta[:, p:]


def _ridge(design: np.ndarray, target: np.ndarray) -> np.ndarray:
    k = design.shape[2]
    gram = np.einsum("btj,btk->bjk", design, design) + 1e-8 * np.eye(k)[None]
    rhs = np.einsum("btj,bt->bj", design, target)
    return np.linalg.solve(gram, rhs[:, :, None])[:, :, 0]


ROWS_PER_PASS = 4096  # what one filter pass works on then stays in the processor's cache


def _objective(x: np.ndarray, u: np.ndarray, p: int, q: int) -> np.ndarray:
    if len(u) > ROWS_PER_PASS:
        return np.concatenate([_objective(x[i:i + ROWS_PER_PASS], u[i:i + ROWS_PER_PASS], p, q) for i in range(0, len(u), ROWS_PER_PASS)])
    ar, ma = unpack(u, p, q)
    with np.errstate(all="ignore"):
        loglike, _, _ = kalman_loglike(x, ar, ma)
    value = -loglike / x.shape[1]
    return np.where(np.isfinite(value), value, np.inf)


def _gradient(x: np.ndarray, u: np.ndarray, f: np.ndarray, p: int, q: int,
              h: float = 1e-6) -> np.ndarray:
    """Forward-difference gradient, all parameters of as many rows as fit in one filter pass."""
    batch, k = u.shape
    rows = max(ROWS_PER_PASS // k, 1)
    if batch > rows:
        return np.concatenate([_gradient(x[i:i + rows], u[i:i + rows], f[i:i + rows], p, q, h) for i in range(0, batch, rows)])
    trial = (u[None, :, :] + h * np.eye(k)[:, None, :]).reshape(k * batch, k)
    values = _objective(np.tile(x, (k, 1)), trial, p, q).reshape(k, batch)
    grad = (values - f[None, :]).T / h
    return np.where(np.isfinite(grad), grad, 0.0)


# How many halvings of the step each pass of a line search tries; the longest that will do is taken. Few series need many.
STEPS_AHEAD = (1, 1, 2, 4, 8, 8, 8, 8)


def bfgs(x: np.ndarray, u0: np.ndarray, p: int, q: int, max_iter: int = 100,
         gtol: float = 1e-5, ftol: float = 1e-11) -> tuple[np.ndarray, np.ndarray]:
    """Minimize the normalized negative log-likelihood row by row, all rows at once."""
    batch, k = u0.shape
    u = u0.copy()
    f = _objective(x, u, p, q)
    if k == 0:
        return u, f
    g = _gradient(x, u, f, p, q)
    inv_h = np.tile(np.eye(k), (batch, 1, 1))
    active = np.isfinite(f)
    for _ in range(max_iter):
        idx = np.flatnonzero(active)
        if idx.size == 0:
            break
        gi = g[idx]
        d = -np.einsum("bij,bj->bi", inv_h[idx], gi)
        slope = np.sum(gi * d, axis=1)
        uphill = slope >= 0
        if uphill.any():
            inv_h[idx[uphill]] = np.eye(k)
            d[uphill] = -gi[uphill]
            slope[uphill] = -np.sum(gi[uphill] ** 2, axis=1)
        step = np.ones(idx.size)
        new_u = u[idx].copy()
        new_f = f[idx].copy()
        pending = np.ones(idx.size, dtype=bool)
        for ahead in STEPS_AHEAD:
            todo = np.flatnonzero(pending)
            if todo.size == 0:
                break
            steps = step[todo, None] * 0.5 ** np.arange(ahead)
            trial = u[idx[todo], None] + steps[:, :, None] * d[todo, None]
            ft = _objective(np.repeat(x[idx[todo]], ahead, axis=0), trial.reshape(-1, k), p, q).reshape(-1, ahead)
            ok = ft <= f[idx[todo], None] + 1e-4 * steps * slope[todo, None]
            found, longest = ok.any(axis=1), ok.argmax(axis=1)
            done = todo[found]
            new_u[done] = trial[found, longest[found]]
            new_f[done] = ft[found, longest[found]]
            pending[done] = False
            step[todo[~found]] *= 0.5 ** ahead
        moved = ~pending
        stalled = idx[pending]
        active[stalled] = False
        mi = idx[moved]
        if mi.size == 0:
            continue
        new_g = _gradient(x[mi], new_u[moved], new_f[moved], p, q)
        s = new_u[moved] - u[mi]
        y = new_g - g[mi]
        sy = np.sum(s * y, axis=1)
        good = sy > 1e-12
        if good.any():
            gi_idx = mi[good]
            rho = 1.0 / sy[good]
            eye = np.eye(k)[None]
            left = eye - rho[:, None, None] * s[good][:, :, None] * y[good][:, None, :]
            right = eye - rho[:, None, None] * y[good][:, :, None] * s[good][:, None, :]
            inv_h[gi_idx] = left @ inv_h[gi_idx] @ right + rho[:, None, None] * (
                s[good][:, :, None] * s[good][:, None, :])
        change = np.abs(f[mi] - new_f[moved])
        u[mi] = new_u[moved]
        f[mi] = new_f[moved]
        g[mi] = new_g
        finished = (np.max(np.abs(new_g), axis=1) < gtol) | (change < ftol * np.maximum(1.0, np.abs(new_f[moved])))
        active[mi[finished]] = False
    return u, f


SAME_OPTIMUM = 1e-8  # log-likelihood per observation
# Autoregressive and moving-average roots to start from, one pair of lists per likelihood basin.
ROOT_STARTS = [
    ([-0.93, 0.1], [-0.97, 0.9]),  # week-to-week alternation
    ([0.93, 0.0], [0.97, 0.95]),  # slow drift, differencing nearly cancelled twice
    ([0.5, -0.2], [0.95, 0.3]),  # short memory around a steady level
]


def shape_starts(p: int, q: int) -> list[np.ndarray]:
    """Fixed starting points besides Hannan-Rissanen, one per entry of ``ROOT_STARTS``.

    Weekly counts have several separated likelihood modes, most with a
    moving-average root close to the invertibility boundary. A start in each
    basin finds the best mode far more often than starts near white noise.
    """
    def coefficients(roots: list[float], n: int) -> np.ndarray:
        return np.atleast_1d(np.poly((roots + [0.0] * n)[:n]))[None, 1:]

    return [pack(-coefficients(ar, p), coefficients(ma, q))[0] for ar, ma in ROOT_STARTS]


@dataclass
class ArimaFit:
    """Fitted parameters of a batch of series; ``ok`` is False where a fit failed."""

    ar: np.ndarray
    ma: np.ndarray
    sigma2: np.ndarray
    loglike: np.ndarray
    aic: np.ndarray
    state: np.ndarray
    last_level: np.ndarray
    ok: np.ndarray


def fit_arima(levels: np.ndarray, p: int, q: int) -> ArimaFit:
    """Fit ARIMA(p, 1, q) without constant to each row of ``levels`` (B, n).

    A series whose differences are all zero is a valid fit with zero variance
    and a flat forecast; its likelihood and AIC are undefined (NaN).
    """
    levels = np.asarray(levels, dtype=float)
    batch, n = levels.shape
    r = max(p, q + 1)
    x = np.diff(levels, axis=1)
    out = ArimaFit(
        ar=np.zeros((batch, p)), ma=np.zeros((batch, q)), sigma2=np.full(batch, np.nan),
        loglike=np.full(batch, np.nan), aic=np.full(batch, np.nan),
        state=np.zeros((batch, r)), last_level=levels[:, -1].copy() if n else np.full(batch, np.nan),
        ok=np.zeros(batch, dtype=bool),
    )
    if n < 2:
        return out
    finite = np.all(np.isfinite(x), axis=1)
    flat = finite & np.all(x == 0.0, axis=1)
    out.sigma2[flat] = 0.0
    out.ok[flat] = True
    rows = np.flatnonzero(finite & ~flat & (x.shape[1] > p + q))
    if rows.size == 0:
        return out
    xs = x[rows]
    k = p + q
    with np.errstate(all="ignore"):
        hr_ar, hr_ma = hannan_rissanen(xs, p, q)
        u_hr = pack(hr_ar, hr_ma)
    u_hr = np.where(np.isfinite(u_hr), u_hr, 0.0)
    starts = [u_hr] + [np.tile(start, (rows.size, 1)) for start in shape_starts(p, q)]
    u, f = bfgs(np.concatenate([xs] * len(starts)), np.concatenate(starts), p, q)
    f = f.reshape(len(starts), rows.size)
    u = u.reshape(len(starts), rows.size, k)
    # Starts that reach the same optimum differ by rounding; the first of them counts, whatever the batch.
    best = u[np.argmax(f <= f.min(axis=0) + SAME_OPTIMUM, axis=0), np.arange(rows.size)]
    ar, ma = unpack(best, p, q)
    with np.errstate(all="ignore"):
        loglike, sigma2, state = kalman_loglike(xs, ar, ma)
    good = np.isfinite(loglike) & np.isfinite(sigma2) & (sigma2 > 0) & np.all(np.isfinite(state), axis=1)
    sel = rows[good]
    out.ar[sel] = ar[good]
    out.ma[sel] = ma[good]
    out.sigma2[sel] = sigma2[good]
    out.loglike[sel] = loglike[good]
    out.aic[sel] = -2.0 * loglike[good] + 2.0 * (p + q + 1)
    out.state[sel] = state[good]
    out.ok[sel] = True
    return out


def forecast_levels(fit: ArimaFit, steps: int) -> np.ndarray:
    """Point forecasts of the levels for steps 1..``steps`` after the last one."""
    batch, r = fit.state.shape
    p = fit.ar.shape[1]
    state = fit.state.copy()
    level = fit.last_level.copy()
    out = np.zeros((batch, steps))
    for h in range(steps):
        level = level + state[:, 0]
        out[:, h] = level
        head = state[:, 0].copy()
        shifted = np.zeros_like(state)
        shifted[:, :-1] = state[:, 1:]
        shifted[:, :p] += fit.ar * head[:, None]
        state = shifted
    return out
