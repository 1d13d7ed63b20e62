"""Per-series model fit: piecewise-linear trend times multiplicative seasonality.

Model (in scaled units, ``y / max|y|`` and ``t`` in [0, 1] over the history)::

    y(t) = g(t) * (1 + X(t) . beta) + noise,   noise ~ Normal(0, sigma)
    g(t) = m + k t + sum_j delta_j * max(t - s_j, 0)

``X`` holds yearly Fourier terms (order 10) and winter-only terms (order 3,
zero outside October to March), both on a 365.25-day period. Priors:
``k, m ~ Normal(0, 5)``, ``delta ~ Laplace(0, prior_scale)``,
``beta ~ Normal(0, 10)``. ``sigma`` has one prior observation of 1%, so a
series with fewer months than coefficients has a mode, too.

The fit is the posterior mode. Given the trend, the best ``beta`` is the solution
of a linear system, so only the few trend coefficients are searched for: by damped
Newton steps in which ``beta`` follows the trend, with a closed-form update of
``sigma``. (Searching for all coefficients at once takes five times the steps, as
trend and seasonality can trade scale.) Series of similar length are solved together
as stacked arrays; each has its own damping and stops by itself, so its result
does not depend on the others.

This module depends on NumPy and pandas only, so Spark can ship it to
executors by value; it runs inside ``mapInPandas`` on sorted series.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd

DAYS_PER_YEAR = 365.25
YEARLY_ORDER = 10
WINTER_ORDER = 3
WINTER_MONTHS = (10, 11, 12, 1, 2, 3)
TREND_PRIOR_SD = 5.0
SEASONAL_PRIOR_SD = 10.0
SIGMA_PRIOR = 0.01
# A series has converged after so many steps in a row that lower its objective by less than this share.
CALM_STEPS = 3
TOLERANCE = 1e-9
ROUNDING = 1e-13
# Far more steps than any series needs; one that gets there is not marked as converged.
MAX_STEPS = 20_000
# Rows of sorted series that are prepared at a time, and series that are solved at a time.
BATCH_ROWS = 50_000
AT_ONCE = 96
# Series are filled up to a multiple of so many months, to be solved together.
LENGTH_STEP = 8
Z_95 = 1.959963984540054
N_SEASONAL = 2 * (YEARLY_ORDER + WINTER_ORDER)
EPOCH = np.datetime64("1970-01-01", "D")


def fourier(days: np.ndarray, order: int) -> np.ndarray:
    """[sin w(1), cos w(1), ..., sin w(order), cos w(order)], w(n) = 2 pi n d / 365.25."""
    w = 2.0 * np.pi * np.arange(1, order + 1)[None, :] * days[:, None] / DAYS_PER_YEAR
    out = np.empty((len(days), 2 * order))
    out[:, 0::2] = np.sin(w)
    out[:, 1::2] = np.cos(w)
    return out


def seasonal_matrix(ds: np.ndarray) -> np.ndarray:
    """Yearly and winter-only Fourier columns for dates ``ds`` (datetime64[D])."""
    days = (ds - EPOCH).astype("timedelta64[D]").astype(float)
    months = (ds.astype("datetime64[M]").astype(int) % 12) + 1
    winter = np.isin(months, WINTER_MONTHS).astype(float)
    return np.hstack([fourier(days, YEARLY_ORDER), fourier(days, WINTER_ORDER) * winter[:, None]])


def fit_many(t: np.ndarray, y: np.ndarray, X: np.ndarray, cp_t: np.ndarray, prior_scale: float,
             tolerance: float = TOLERANCE, months: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Posterior modes of B series with n months and c changepoints each.

    Takes scaled times and values (B, n), seasonal terms (B, n, q) and
    changepoints (B, c). Shorter series are filled up with zeros in all three;
    ``months`` then has their true lengths. Returns coefficients (B, 2 + c + q) in
    the order m, k, delta, beta, then sigma and whether the fit converged (B).
    """
    (B, n), p, q = y.shape, 2 + cp_t.shape[1], X.shape[2]
    months = np.full(B, n) if months is None else months
    base = np.concatenate([np.ones((B, n, 1)), t[:, :, None], np.maximum(t[:, :, None] - cp_t[:, None, :], 0.0)], axis=2)
    base *= (np.arange(n) < months[:, None])[:, :, None]
    end = np.arange(B), months - 1
    slope = (y[end] - y[:, 0]) / (t[end] - t[:, 0])
    first_trend = np.zeros((B, p))
    first_trend[:, 0], first_trend[:, 1] = y[:, 0] - slope * t[:, 0], slope
    ridge = np.zeros(p)
    ridge[:2] = TREND_PRIOR_SD ** -2.0
    of_trend, of_season = np.arange(p), np.arange(q)

    def solved(trend, sigma2, base, X, y, _):
        """The best seasonality for a trend, and how well both fit."""
        level = (base @ trend[:, :, None])[:, :, 0]
        A = X * level[:, :, None]
        At = A.transpose(0, 2, 1)
        G = At @ A
        G[:, of_season, of_season] += SEASONAL_PRIOR_SD ** -2.0 * sigma2[:, None]
        beta = np.linalg.solve(G, At @ (y - level)[:, :, None])[:, :, 0]
        season = 1.0 + (X @ beta[:, :, None])[:, :, 0]
        fitted = level * season
        rss = ((y - fitted) ** 2).sum(axis=1)
        prior = (0.5 * (trend ** 2 * ridge).sum(axis=1) + 0.5 * SEASONAL_PRIOR_SD ** -2.0 * (beta ** 2).sum(axis=1)
                 + np.abs(trend[:, 2:]).sum(axis=1) / prior_scale)
        return trend, beta, G, season, fitted, rss, prior

    def curved(state, base, X, y, _):
        """Curvature and slope of the squares in the trend while the seasonality follows it, and the curvature if it did not."""
        _, _, G, season, fitted, _, _ = state
        L = base * season[:, :, None]
        Lt = L.transpose(0, 2, 1)
        C = (base * (2.0 * fitted - y)[:, :, None]).transpose(0, 2, 1) @ X
        H = Lt @ L
        alone = H[:, of_trend, of_trend]
        return H - C @ np.linalg.solve(G, C.transpose(0, 2, 1)), (Lt @ (y - fitted)[:, :, None])[:, :, 0], alone

    variance = np.array([row[:k].var() for row, k in zip(y, months)])
    first_sigma2 = np.maximum(variance, SIGMA_PRIOR ** 2)
    coefs, sigma, converged = np.zeros((B, p + q)), np.zeros(B), np.zeros(B, bool)
    # A few series are worked on at a time, so that their arrays stay in the processor's cache; the next one takes the
    # place of each that is done.
    every, live = (base, X, y, months), np.arange(min(B, AT_ONCE))
    following = len(live)
    data, sigma2 = [a[live] for a in every], first_sigma2[live]
    damping, calm, steps = np.full(len(live), 1e-3), np.zeros(len(live), int), np.zeros(len(live), int)
    now = list(solved(first_trend[live], sigma2, *data))
    curve = list(curved(now, *data))
    while len(live):
        trend, rss, prior = now[0], now[5], now[6]
        H, pull = curve[0].copy(), curve[1] - sigma2[:, None] * ridge * trend
        H[:, of_trend, of_trend] += sigma2[:, None] * ridge + damping[:, None] * (curve[2] + sigma2[:, None] * ridge)
        # Under the Laplace prior a change stays zero unless the data pull harder than the prior.
        delta, force, limit = trend[:, 2:], pull[:, 2:], sigma2[:, None] / prior_scale
        side = np.sign(np.where(delta != 0, delta, force))
        free = np.ones((len(live), p))
        free[:, 2:] = (delta != 0) | (np.abs(force) > limit)
        pull[:, 2:] -= side * limit
        H *= free[:, :, None] * free[:, None, :]
        H[:, of_trend, of_trend] += 1.0 - free
        new = trend + np.linalg.solve(H, (pull * free)[:, :, None])[:, :, 0]
        new[:, 2:][new[:, 2:] * side < 0] = 0.0
        then = solved(new, sigma2, *data)
        before, after = 0.5 * rss + sigma2 * prior, 0.5 * then[5] + sigma2 * then[6]
        # At the mode a step changes the objective by rounding only; it must not count as a failed one.
        better = after <= before * (1.0 + ROUNDING)
        for a, b in zip(now, then):
            a[better] = b[better]
        damping = np.where(better, np.maximum(damping / 10.0, 1e-12), damping * 10.0)
        old, sigma2 = sigma2, (now[5] + SIGMA_PRIOR ** 2) / (data[3] + 1)
        still = (before - after <= tolerance * before) & (np.abs(sigma2 - old) <= 1e-6 * old)
        calm = np.where(better, np.where(still, calm + 1, 0), calm)
        steps += 1
        # The seasonality belongs to a sigma; after a marked change it is solved for again.
        moved = np.abs(sigma2 - old) > 0.01 * old
        # With this much damping no step lowers the objective any further.
        settled = ((calm >= CALM_STEPS) | (damping > 1e9)) & ~moved
        done = settled | (steps >= MAX_STEPS)
        if done.any():
            own = live[done]
            coefs[own], sigma[own], converged[own] = np.hstack([now[0][done], now[1][done]]), np.sqrt(sigma2[done]), settled[done]
            places = np.flatnonzero(done)[:B - following]
            live[places] = np.arange(following, following + len(places))
            following += len(places)
            for a, b in zip((*data, now[0], sigma2), (*every, first_trend, first_sigma2)):
                a[places] = b[live[places]]
            damping[places], calm[places], steps[places], moved[places], done[places] = 1e-3, 0, 0, True, False
            if done.any():
                live, damping, calm, steps, sigma2, better, moved = (
                    a[~done] for a in (live, damping, calm, steps, sigma2, better, moved))
                data, now, curve = ([a[~done] for a in arrays] for arrays in (data, now, curve))
        for changed, results, find in ((moved, now, lambda own: solved(now[0][moved], sigma2[moved], *own)),
                                       (better | moved, curve, lambda own: curved([a[better | moved] for a in now], *own))):
            if changed.any():
                for a, b in zip(results, find([a[changed] for a in data])):
                    a[changed] = b
    return coefs, sigma, converged


def automatic_changepoints(ds: np.ndarray, n_changepoints: int = 25, share: float = 0.8) -> np.ndarray:
    """Evenly spaced candidate dates over the first ``share`` of the history (first date excluded)."""
    hist = int(np.floor(len(ds) * share))
    if hist < 2:
        return ds[:0]
    n_cp = min(n_changepoints, hist - 1)
    idx = np.unique(np.linspace(0, hist - 1, n_cp + 1).round().astype(int))[1:]
    return ds[idx]


COEF_COLUMNS = [
    ("status", "string"), ("n_obs", "int"), ("first_ds", "date"), ("last_ds", "date"),
    ("span_days", "double"), ("y_scale", "double"), ("changepoints", "array<date>"),
    ("cp_t", "array<double>"), ("k", "double"), ("m", "double"), ("delta", "array<double>"),
    ("beta", "array<double>"), ("sigma", "double"), ("prior_scale", "double"),
    ("converged", "boolean"),
]


def _starts(rows: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Where each series begins in sorted rows; nulls in the keys are values."""
    codes = np.column_stack([pd.factorize(rows[k], use_na_sentinel=False)[0] for k in keys])
    return np.r_[0, np.flatnonzero((codes[1:] != codes[:-1]).any(axis=1)) + 1]


def _filled(parts: list[np.ndarray], n: int, value: float = 0.0) -> np.ndarray:
    """The arrays stacked, each filled up with ``value`` to length ``n``."""
    out = np.full((len(parts), n, *parts[0].shape[1:]), value)
    for row, part in zip(out, parts):
        row[:len(part)] = part
    return out


def _fit_series(rows: pd.DataFrame, keys: list[str], changepoints: list[str], prior_scale: float,
                auto_changepoints: int) -> pd.DataFrame:
    """One coefficient row per series of the sorted ``rows``."""
    starts = _starts(rows, keys)
    fits, stacks = rows[keys].iloc[starts].to_dict("records"), defaultdict(list)
    every_ds = pd.to_datetime(rows["ds"]).to_numpy().astype("datetime64[D]")
    every_y, every_season = rows["y"].to_numpy(dtype=float), seasonal_matrix(every_ds)
    fixed = np.array(sorted(changepoints), dtype="datetime64[D]")
    for row, i, j in zip(fits, starts, [*starts[1:], len(rows)]):
        known = ~np.isnan(every_y[i:j])
        ds, y, season = every_ds[i:j][known], every_y[i:j][known], every_season[i:j][known]
        row.update({"status": "too_short", "n_obs": len(ds), "first_ds": None, "last_ds": None, "span_days": None,
                    "y_scale": None, "changepoints": [], "cp_t": [], "k": None, "m": None, "delta": [],
                    "beta": [], "sigma": None, "prior_scale": prior_scale, "converged": None})
        if len(ds):
            row["first_ds"], row["last_ds"] = ds[0].astype(object), ds[-1].astype(object)
        if not len(ds) or ds[0] == ds[-1]:
            continue
        span, scale = float((ds[-1] - ds[0]).astype(int)), float(np.max(np.abs(y))) or 1.0
        cps = automatic_changepoints(ds, auto_changepoints) if auto_changepoints > 0 else fixed[(fixed > ds[0]) & (fixed < ds[-1])]
        cp_t = (cps - ds[0]).astype(int) / span
        row.update({"status": "ok", "span_days": span, "y_scale": scale, "changepoints": cps.astype(object).tolist(),
                    "cp_t": cp_t.tolist()})
        stacks[-(-len(ds) // LENGTH_STEP) * LENGTH_STEP].append((row, (ds - ds[0]).astype(int) / span, y / scale, season, cp_t))
    # A changepoint at the end of the history changes nothing, so it can fill up those of a series. Their number is
    # the same in every stack, for a series' result must not depend on the others.
    n_cp = auto_changepoints if auto_changepoints > 0 else len(fixed)
    for n, stack in stacks.items():
        fitted, t, y, season, cp_t = zip(*stack)
        solved = fit_many(_filled(t, n), _filled(y, n), _filled(season, n), _filled(cp_t, n_cp, 1.0), prior_scale,
                          months=np.array([len(one) for one in y]))
        for row, own, z, sigma, converged in zip(fitted, cp_t, *solved):
            row.update({"m": z[0], "k": z[1], "delta": z[2:2 + len(own)].tolist(), "beta": z[2 + n_cp:].tolist(),
                        "sigma": sigma, "converged": bool(converged)})
    return pd.DataFrame(fits, columns=[*keys, *[c for c, _ in COEF_COLUMNS]])


def fit_batches(batches: Iterator[pd.DataFrame], keys: list[str], changepoints: list[str], prior_scale: float,
                auto_changepoints: int = 0) -> Iterator[pd.DataFrame]:
    """Coefficient rows of the series in ``batches``: rows of ``keys``, ``ds`` and ``y`` sorted by keys and date.

    ``changepoints`` (ISO dates) are kept when strictly inside a series' history;
    with ``auto_changepoints`` > 0 that many evenly spaced candidates are used
    instead. Series with fewer than two dates get status ``too_short``.
    """
    options = keys, changepoints, prior_scale, auto_changepoints
    waiting, n = [], 0
    for batch in batches:
        waiting.append(batch)
        n += len(batch)
        if n >= BATCH_ROWS:
            rows = pd.concat(waiting, ignore_index=True)
            # The last series may go on in the next batch.
            last = _starts(rows, keys)[-1]
            waiting, n = [rows.iloc[last:]], len(rows) - last
            if last:
                yield _fit_series(rows.iloc[:last], *options)
    if n:
        yield _fit_series(pd.concat(waiting, ignore_index=True), *options)
