"""Forecast operators: error metrics, recovery of a known series, laws and agreement of predictors."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from waitwise.operators import forecast, forecast_model


def _series(spark, name, ys, start="2017-04-01"):
    ds = pd.date_range(start, periods=len(ys), freq="MS").date
    return spark.createDataFrame([(name, d, float(y)) for d, y in zip(ds, ys)], "series string, ds date, y double")


def test_error_metrics_example(spark):
    ds = [dt.date(2023, m, 1) for m in range(8, 13)]
    actual = [7.54e6, 7.48e6, 7.41e6, 7.29e6, 7.18e6]
    fc = [7.51e6, 7.46e6, 7.38e6, 7.31e6, 7.22e6]
    a = spark.createDataFrame([("s", d, y) for d, y in zip(ds, actual)], "series string, ds date, y double")
    f = spark.createDataFrame([("s", d, y) for d, y in zip(ds, fc)], "series string, ds date, yhat double")
    r = forecast.forecast_errors(a, f).first()
    assert (r.n_matched, r.mape, r.rmse, r.mae) == (5, 0.38, 28982, 28000)


def _bent_trend(n=82):
    # A noise-free trend bending at 2020-03 and 2021-04 with 5% yearly seasonality.
    ds = pd.date_range("2017-04-01", periods=n, freq="MS")
    t = np.arange(n, dtype=float)
    k1, k2 = list(ds).index(pd.Timestamp("2020-03-01")), list(ds).index(pd.Timestamp("2021-04-01"))
    trend = 4.0e6 + 20_000 * t - 35_000 * np.maximum(t - k1, 0) + 60_000 * np.maximum(t - k2, 0)
    days = (ds - pd.Timestamp("1970-01-01")).days.to_numpy()
    return trend * (1 + 0.05 * np.sin(2 * math.pi * days / 365.25))


def test_backtest_recovers_bent_trend(spark):
    series = _series(spark, "waiting_list", _bent_trend())
    rows = {r.config: r for r in forecast.forecast_backtest(series).collect()}
    assert rows["fixed_changepoints"].n_train == 76 and rows["fixed_changepoints"].n_test == 6
    assert rows["fixed_changepoints"].mape < 3.0
    assert all(math.isfinite(r.mape) and r.mape >= 0 for r in rows.values())


def test_national_forecast_laws(spark):
    rng = np.random.default_rng(7)
    ys = _bent_trend() * (1 + rng.normal(0, 0.01, 82))
    series = _series(spark, "waiting_list", ys)
    out = forecast.forecast_national(series).collect()
    assert len(out) == 88
    assert sum(r.is_history for r in out) == 82
    for r in out:
        assert r.yhat_lower <= r.yhat <= r.yhat_upper
        assert all(math.isfinite(v) for v in (r.yhat, r.yhat_lower, r.yhat_upper, r.trend))
    hist = [r for r in out if r.is_history]
    mape = np.mean([abs(r.y - r.yhat) / r.y for r in hist]) * 100
    assert mape < 5.0


def _formula(coef, ds):
    """Forecast and half-width of the bounds, from coefficients, as the model states them."""
    t = (ds - np.datetime64(coef["first_ds"])).astype(int) / coef["span_days"]
    trend = coef["m"] + coef["k"] * t + sum(d * np.maximum(t - c, 0) for c, d in zip(coef["cp_t"], coef["delta"]))
    season = 1 + forecast_model.seasonal_matrix(ds) @ np.array(coef["beta"])
    size = np.mean(np.abs(coef["delta"])) if coef["delta"] else 0.0
    sd = np.sqrt(coef["sigma"] ** 2 + season ** 2 * 2 * len(coef["delta"]) * size ** 2 * np.maximum(t - 1, 0) ** 3 / 3)
    return trend * season * coef["y_scale"], 1.959963984540054 * sd * coef["y_scale"]


def test_predictions_follow_the_formula(spark):
    series = _series(spark, "waiting_list", _bent_trend())
    coefs = forecast.forecast_fit(series, ["series"])
    rows = sorted(forecast.forecast_predict(forecast.future_frame(series, ["series"]), coefs, ["series"]).collect(), key=lambda r: r.ds)
    yhat, width = _formula(coefs.first().asDict(), np.array([r.ds for r in rows], dtype="datetime64[D]"))
    assert [r.yhat for r in rows] == pytest.approx(list(yhat), rel=1e-9)
    assert [r.yhat_upper for r in rows] == pytest.approx(list(yhat + width), rel=1e-9)


def _stack(lengths):
    """Scaled invented series of each length, as the solver takes them."""
    draw = np.random.default_rng(4)
    for n in lengths:
        ds = np.datetime64("2019-01") + np.arange(n)
        ds = ds.astype("datetime64[D]")
        y = draw.uniform(0.2, 1, n) if n < 4 else 0.6 + 0.3 * np.sin(np.arange(n) / 3) + draw.normal(0, 0.02, n)
        t = (ds - ds[0]).astype(int) / (ds[-1] - ds[0]).astype(int)
        cp = np.array([0.4, 0.7]) if n > 10 else np.zeros(0)
        yield [a[None] for a in (t, y / y.max(), forecast_model.seasonal_matrix(ds), cp)]


def test_more_steps_change_no_forecast_and_series_do_not_depend_on_each_other():
    for t, y, X, cp in _stack([2, 2, 2, 3, 5, 14, 40, 76]):
        z, _, converged = forecast_model.fit_many(t, y, X, cp, 0.05)
        further = forecast_model.fit_many(t, y, X, cp, 0.05, tolerance=1e-13)[0]
        ahead = forecast_model.seasonal_matrix(np.array(["2030-01-01", "2030-06-01"], "datetime64[D]"))
        p = 2 + cp.shape[1]
        at = lambda c: (c[0, 0] + 1.1 * c[0, 1] + np.maximum(1.1 - cp[0], 0) @ c[0, 2:p]) * (1 + ahead @ c[0, p:])
        assert converged.all() and at(z) == pytest.approx(at(further), rel=1e-3)
        other = np.concatenate([y[:, ::-1], y])
        together = forecast_model.fit_many(*[np.repeat(a, 2, axis=0) if a is not y else other for a in (t, y, X, cp)], 0.05)[0]
        assert (together[1] == z[0]).all()


def test_fits_need_few_steps_and_filling_up_changes_nothing(monkeypatch):
    monkeypatch.setattr(forecast_model, "MAX_STEPS", 60)
    for t, y, X, cp in _stack([14, 40, 60, 76, 76, 76]):
        z, _, converged = forecast_model.fit_many(t, y, X, cp, 0.05)
        assert converged.all()
        longer = [np.concatenate([a, np.zeros((1, 4, *a.shape[2:]))], axis=1) for a in (t, y, X)]
        filled = forecast_model.fit_many(*longer, cp, 0.05, months=np.array([y.shape[1]]))[0]
        fitted = lambda c: X[0] @ c[0, -X.shape[2]:]
        assert fitted(filled) == pytest.approx(fitted(z), abs=1e-5)


def test_series_take_turns_and_failed_steps_cost_no_new_curvature(monkeypatch):
    series = list(_stack([40, 40, 40, 40, 40]))
    alone = [forecast_model.fit_many(*one, 0.05)[0][0] for one in series]
    solve, systems = np.linalg.solve, {}

    def counted(a, b):
        kind = "step" if a.shape[-1] == 4 else "curvature" if b.shape[-1] == 4 else "season"
        systems[kind] = systems.get(kind, 0) + len(a)
        return solve(a, b)

    monkeypatch.setattr(np.linalg, "solve", counted)
    monkeypatch.setattr(forecast_model, "AT_ONCE", 2, raising=False)
    together = forecast_model.fit_many(*[np.concatenate(parts) for parts in zip(*series)], 0.05)[0]
    assert (together == alone).all()
    assert systems["curvature"] < systems["step"]


def test_series_that_span_batches(monkeypatch):
    monkeypatch.setattr(forecast_model, "BATCH_ROWS", 7)
    months = pd.date_range("2020-01-01", periods=9, freq="MS").date
    rows = pd.DataFrame([(key, d, 5.0 + i) for key in (None, "a", "b", "c") for i, d in enumerate(months[:3 if key == "b" else 9])],
                        columns=["key", "ds", "y"])
    fits = pd.concat(forecast_model.fit_batches((rows.iloc[i:i + 4] for i in range(0, len(rows), 4)), ["key"], [], 0.05))
    assert fits[["key", "n_obs", "status"]].values.tolist() == [[None, 9, "ok"], ["a", 9, "ok"], ["b", 3, "ok"], ["c", 9, "ok"]]
    assert fits["m"].iloc[0] == fits["m"].iloc[1] == fits["m"].iloc[3]


def test_degenerate_panel_series(spark):
    rows = [("A", "1", dt.date(2020, 1, 1), 5.0)]                                # one point
    rows += [("B", "1", d, 7.0) for d in pd.date_range("2019-01-01", periods=12, freq="MS").date]   # constant
    rows += [("C", None, d, 0.0) for d in pd.date_range("2019-01-01", periods=6, freq="MS").date]   # all zero
    rows += [("D", "2", d, 100.0 + i) for i, d in enumerate(pd.date_range("2022-06-01", periods=10, freq="MS").date)]
    panel = spark.createDataFrame(rows, "provider_code string, specialty_code string, ds date, y double")
    out = forecast.forecast_provider_series(panel).collect()
    by = {}
    for r in out:
        by.setdefault(r.provider_code, []).append(r)
    assert [(r.status, r.yhat) for r in by["A"]] == [("too_short", None)]
    for code in "BCD":
        assert len(by[code]) == {"B": 18, "C": 12, "D": 16}[code]
        for r in by[code]:
            assert r.status == "ok" and r.yhat_lower <= r.yhat <= r.yhat_upper
    assert by["B"][0].yhat == pytest.approx(7.0, rel=1e-3)


def test_design_matrix_shapes(spark):
    series = _series(spark, "rtt_rate", np.linspace(80, 60, 82))
    rows = forecast.forecast_design_matrix(series).collect()
    assert len(rows) == 88
    first = min(rows, key=lambda r: r.ds)
    assert first.t == 0.0 and len(first.yearly) == 20 and len(first.winter) == 6
    assert all(h is not None for h in first.hinges)
    assert max(r.t for r in rows if r.is_history) == pytest.approx(1.0)
    winter_rows = [r for r in rows if not r.is_winter]
    assert all(all(x == 0.0 for x in r.winter) for r in winter_rows)


def test_series_of_similar_length_are_solved_together(monkeypatch):
    months = pd.date_range("2018-01-01", periods=60, freq="MS")
    early, late = months[:30], months[28:58]
    rows = pd.concat([pd.DataFrame({"name": k, "ds": ds.date, "y": 100.0 + 3 * np.arange(30) + 9 * np.cos(ds.month)})
                      for k, ds in (("a", early), ("b", late))], ignore_index=True)
    options = ["name"], list(forecast.CHANGEPOINTS), forecast.PRIOR_SCALE
    alone = pd.concat([next(forecast_model.fit_batches(iter([rows[rows.name == k]]), *options)) for k in "ab"], ignore_index=True)
    stacks, solve = [], forecast_model.fit_many
    monkeypatch.setattr(forecast_model, "fit_many", lambda t, *a, **k: stacks.append(len(t)) or solve(t, *a, **k))
    together = next(forecast_model.fit_batches(iter([rows]), *options))
    # They differ in the number of changepoints inside their history.
    assert stacks == [2] and len({len(d) for d in together.delta}) == 2
    for column in ("k", "m", "sigma", "delta", "beta"):
        for one, other in zip(alone[column], together[column]):
            assert np.allclose(one, other, rtol=1e-9, atol=1e-9)
