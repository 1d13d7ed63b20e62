"""Forecasting many monthly series at once.

Series are long tables ``(*keys, ds, y)``. Each task sorts its series and solves
many of them at once; the fitted coefficients come back as one row per series
and predictions are plain Spark expressions over those coefficients, so scoring
future dates never leaves the JVM.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitwise.functions.exact import round_2dp_half_even
from waitwise.functions.staging import with_staged
from waitwise.operators import forecast_model
from waitwise.session import materialize
from waitwise.operators.forecast_model import COEF_COLUMNS, WINTER_MONTHS, YEARLY_ORDER, WINTER_ORDER, Z_95

# The model module is self-contained (NumPy and pandas only); ship it to
# executors by value so workers need not have this package installed.
cloudpickle.register_pickle_by_value(forecast_model)

# Dates where the national trend may change slope, and the prior scale of
# those changes (Laplace), as the national forecast uses them.
CHANGEPOINTS = ("2020-03-01", "2020-07-01", "2021-01-01", "2021-04-01", "2022-01-01")
PRIOR_SCALE = 0.05
HORIZON = 6
AUTO_CHANGEPOINTS = 25
BACKTEST_CONFIGS = ("fixed_changepoints", "automatic_changepoints")


# --- series -------------------------------------------------------------------

def monthly_series(facts: DataFrame) -> DataFrame:
    """National list size per month: ``series='waiting_list'``, ``ds``, ``y``."""
    g = facts.groupBy("period_date").agg(F.sum("total_waiting").alias("_w"))
    return g.select(F.lit("waiting_list").alias("series"), F.col("period_date").alias("ds"),
                    F.col("_w").cast("double").alias("y"))


def monthly_rate_series(facts: DataFrame) -> DataFrame:
    """National share within 18 weeks per month, unrounded: ``series='rtt_rate'``."""
    g = facts.groupBy("period_date").agg(F.sum("within_18_weeks").alias("_in"),
                                         F.sum("total_waiting").alias("_tot"))
    y = (F.col("_in") * 100).cast("double") / F.col("_tot").cast("double")
    return g.select(F.lit("rtt_rate").alias("series"), F.col("period_date").alias("ds"),
                    F.when(F.col("_tot") != 0, y).alias("y"))


def national_series(facts: DataFrame) -> DataFrame:
    """Both national series from a single aggregation of the facts."""
    g = facts.groupBy("period_date").agg(F.sum("total_waiting").alias("_tot"),
                                         F.sum("within_18_weeks").alias("_in"))
    rate = F.when(F.col("_tot") != 0, (F.col("_in") * 100).cast("double") / F.col("_tot").cast("double"))
    pairs = F.array(F.struct(F.lit("waiting_list").alias("series"), F.col("_tot").cast("double").alias("y")),
                    F.struct(F.lit("rtt_rate").alias("series"), rate.alias("y")))
    return g.select(F.col("period_date").alias("ds"), F.inline(pairs)).select("series", "ds", "y")


PANEL_KEYS = ["provider_code", "specialty_code"]


def provider_monthly_series(facts: DataFrame) -> DataFrame:
    """One series per provider and treatment function: summed list size per month present."""
    g = facts.groupBy(*PANEL_KEYS, "period_date").agg(F.sum("total_waiting").alias("_w"))
    return g.select(*PANEL_KEYS, F.col("period_date").alias("ds"), F.col("_w").cast("double").alias("y"))


SERIES_KEYS = ["series", *PANEL_KEYS]


def all_series(facts: DataFrame) -> DataFrame:
    """The national series and, named ``provider``, every provider and treatment function series.

    Columns: series, provider_code and specialty_code (null for national series), ds, y.
    """
    cells = materialize(facts.groupBy(*PANEL_KEYS, "period_date").agg(
        F.sum("total_waiting").alias("total_waiting"), F.sum("within_18_weeks").alias("within_18_weeks")))
    no_key = F.lit(None).cast("string")
    national = national_series(cells).select("series", *[no_key.alias(k) for k in PANEL_KEYS], "ds", "y")
    return national.unionByName(provider_monthly_series(cells).withColumn("series", F.lit("provider")))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def future_frame(series: DataFrame, keys: list[str], horizon: int = HORIZON) -> DataFrame:
    """History dates of each series plus the ``horizon`` month starts after its last date."""
    hist = series.select(*keys, "ds", F.lit(True).alias("is_history"), F.lit(0).alias("horizon_step"))
    last = series.groupBy(*keys).agg(F.max("ds").alias("_last"))
    ahead = last.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon_step"),
                        F.col("_last")).select(
        *keys, F.add_months(F.trunc("_last", "month"), F.col("horizon_step")).alias("ds"),
        F.lit(False).alias("is_history"), F.col("horizon_step").cast("int"))
    return hist.unionByName(ahead)


# --- features -------------------------------------------------------------------

def is_winter(ds: Column) -> Column:
    return F.month(ds).isin(*WINTER_MONTHS)


def _fourier(ds: Column, order: int) -> list[Column]:
    d = F.unix_date(ds).cast("double")
    out = []
    for n in range(1, order + 1):
        w = d * (2.0 * math.pi * n / forecast_model.DAYS_PER_YEAR)
        out += [F.sin(w), F.cos(w)]
    return out


def yearly_terms(ds: Column) -> Column:
    return F.array(*_fourier(ds, YEARLY_ORDER))


def winter_terms(ds: Column) -> Column:
    on = F.when(is_winter(ds), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.array(*[x * on for x in _fourier(ds, WINTER_ORDER)])


def forecast_design_matrix(series: DataFrame, changepoints=CHANGEPOINTS, horizon: int = HORIZON) -> DataFrame:
    """Model inputs per series and date: scaled time, hinges, yearly and winter terms."""
    frame = future_frame(series, ["series"], horizon)
    span = series.groupBy("series").agg(F.min("ds").alias("_first"), F.max("ds").alias("_last"))
    df = frame.join(span, "series")
    days = F.datediff("_last", "_first").cast("double")
    t = F.when(days > 0, F.datediff("ds", "_first") / days).otherwise(F.lit(0.0))
    hinges = []
    for c in changepoints:
        cd = F.to_date(F.lit(c))
        tc = F.when(days > 0, F.datediff(cd, "_first") / days).otherwise(F.lit(0.0))
        inside = (cd > F.col("_first")) & (cd < F.col("_last"))
        hinges.append(F.when(inside, F.greatest(t - tc, F.lit(0.0))))
    return df.select("series", "ds", "is_history", t.alias("t"), F.array(*hinges).alias("hinges"),
                     is_winter(F.col("ds")).alias("is_winter"), yearly_terms(F.col("ds")).alias("yearly"),
                     winter_terms(F.col("ds")).alias("winter"))


# --- fit and predict ---------------------------------------------------------------

def _coef_schema(keys: list[str], key_types: dict[str, str]) -> str:
    return ", ".join([f"{k} {key_types[k]}" for k in keys] + [f"{c} {t}" for c, t in COEF_COLUMNS])


def _fit_tasks(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), spark.sparkContext.defaultParallelism)


def forecast_fit(series: DataFrame, keys: list[str], changepoints=CHANGEPOINTS,
                 prior_scale: float = PRIOR_SCALE, auto_changepoints: int = 0) -> DataFrame:
    """One coefficient row per series (see :mod:`waitwise.operators.forecast_model`)."""
    key_types = dict(series.select(*keys).dtypes)
    cps = list(changepoints)

    def fit(batches):
        return forecast_model.fit_batches(batches, keys, cps, prior_scale, auto_changepoints)

    # Fitting is compute-bound: spread the series over a fixed number of tasks
    # (an explicit count is never coalesced by adaptive execution).
    return (series.select(*keys, "ds", "y").repartition(_fit_tasks(series), *keys).sortWithinPartitions(*keys, "ds")
            .mapInPandas(fit, _coef_schema(keys, key_types)))


def _weighted(weights: list[str], terms: list[Column]) -> Column:
    return reduce(add, [F.col(w) * x for w, x in zip(weights, terms)])


def forecast_predict(frame: DataFrame, coefs: DataFrame, keys: list[str]) -> DataFrame:
    """Point forecast, its parts and 95% bounds for every row of ``frame`` (keys, ds, ...).

    ``trend`` is in units of y; ``yearly`` and ``winter_pressure`` are
    fractions of it, so ``yhat = trend * (1 + yearly + winter_pressure)``.

    Rows whose series did not fit (status other than ``ok``) get null values.
    Bounds widen beyond the history with the variance of future trend
    changes drawn like the fitted ones (rate = changepoints per history span,
    size = mean absolute fitted change).
    """
    # What depends on the series only is worked out once per series. Seasonal weights become columns of their own, as
    # plain arithmetic on columns is compiled, while Spark interprets functions on arrays element by element.
    weights = [f"_b{i}" for i in range(2 * (YEARLY_ORDER + WINTER_ORDER))]
    size = F.aggregate("delta", F.lit(0.0), lambda acc, x: acc + F.abs(x)) / F.size("delta")
    fits = coefs.select(*keys, "status", *[F.col(c).alias(f"_{c}") for c in ("first_ds", "span_days", "y_scale", "m", "k", "sigma")],
                        F.arrays_zip(F.col("cp_t").alias("at"), F.col("delta").alias("change")).alias("_changes"),
                        F.when(F.size("delta") > 0, F.size("cp_t") * size * size).otherwise(F.lit(0.0)).alias("_spread"),
                        *[F.get("beta", i).alias(w) for i, w in enumerate(weights)])
    j = _null_safe_join(frame, fits, keys, "left")
    kept = [*frame.columns, "status"]
    t = F.when(F.col("_span_days") > 0, F.datediff("ds", "_first_ds") / F.col("_span_days")).otherwise(F.lit(0.0))
    winter = _weighted(weights[2 * YEARLY_ORDER:], _fourier(F.col("ds"), WINTER_ORDER))
    staged = with_staged(j, {
        "_t": t,
        "_yearly": _weighted(weights[:2 * YEARLY_ORDER], _fourier(F.col("ds"), YEARLY_ORDER)),
        "_winter": F.when(is_winter(F.col("ds")), winter).otherwise(F.lit(0.0)),
    }, keep=[*kept, "_y_scale", "_m", "_k", "_sigma", "_changes", "_spread"])
    tt = F.col("_t")
    hinge = F.aggregate("_changes", F.lit(0.0), lambda acc, c: acc + c["change"] * F.greatest(tt - c["at"], F.lit(0.0)))
    staged = with_staged(staged, {
        "_g": F.col("_m") + F.col("_k") * tt + hinge,
        "_s": F.lit(1.0) + F.col("_yearly") + F.col("_winter"),
    }, keep=[*kept, "_y_scale", "_sigma", "_spread", "_t", "_yearly", "_winter"])
    ok = F.col("status") == "ok"
    h = F.greatest(tt - F.lit(1.0), F.lit(0.0))
    trend_var = F.lit(2.0) * F.col("_spread") * h * h * h / F.lit(3.0)
    sd = F.sqrt(F.col("_sigma") * F.col("_sigma") + F.col("_s") * F.col("_s") * trend_var) * F.col("_y_scale")
    yhat = F.col("_g") * F.col("_s") * F.col("_y_scale")
    return staged.select(*kept, *[F.when(ok, value).alias(name) for name, value in (
        ("yhat", yhat), ("trend", F.col("_g") * F.col("_y_scale")), ("yearly", F.col("_yearly")),
        ("winter_pressure", F.col("_winter")), ("yhat_lower", yhat - F.lit(Z_95) * sd), ("yhat_upper", yhat + F.lit(Z_95) * sd))])


# --- national forecast, errors, backtest, panel ---------------------------------------

def forecast_national(series: DataFrame, changepoints=CHANGEPOINTS, prior_scale: float = PRIOR_SCALE,
                      horizon: int = HORIZON) -> DataFrame:
    """History and ``horizon`` future months of each national series with forecasts."""
    coefs = forecast_fit(series, ["series"], changepoints, prior_scale)
    frame = future_frame(series, ["series"], horizon)
    pred = forecast_predict(frame, coefs, ["series"])
    withy = pred.join(series.select("series", "ds", "y"), ["series", "ds"], "left")
    return withy.select("series", "ds", "is_history",
                        F.when(F.col("is_history"), F.col("y")).alias("y"),
                        "yhat", "yhat_lower", "yhat_upper", "trend")


def forecast_errors(actuals: DataFrame, forecasts: DataFrame, keys: list[str] = ("series",)) -> DataFrame:
    """MAPE (2 decimals, halves to even), truncated RMSE and MAE, and the unrounded values."""
    keys = list(keys)
    pairs = actuals.select(*keys, "ds", "y").join(
        forecasts.select(*keys, "ds", "yhat").where(F.col("yhat").isNotNull()), [*keys, "ds"])
    e = F.col("y") - F.col("yhat")
    g = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_matched"),
        F.avg(F.when(F.col("y") != 0, F.abs(e / F.col("y")))).alias("_ape"),
        F.sqrt(F.avg(e * e)).alias("rmse_raw"),
        F.avg(F.abs(e)).alias("mae_raw"))
    return g.select(*keys, "n_matched",
                    round_2dp_half_even(F.col("_ape") * F.lit(100.0)).alias("mape"),
                    F.floor("rmse_raw").cast("long").alias("rmse"),
                    F.floor("mae_raw").cast("long").alias("mae"),
                    "rmse_raw", "mae_raw")


def forecast_backtest(series: DataFrame, holdout: int = HORIZON, changepoints=CHANGEPOINTS,
                      prior_scale: float = PRIOR_SCALE, auto_changepoints: int = AUTO_CHANGEPOINTS) -> DataFrame:
    """Fit without each series' last ``holdout`` months and score forecasts for them.

    Two configurations: the fixed changepoints (those inside the training
    months) and ``auto_changepoints`` evenly spaced candidates over the first
    80% of the training months.
    """
    newest_first = Window.partitionBy("series").orderBy(F.col("ds").desc())
    ranked = series.withColumn("_age", F.row_number().over(newest_first))
    train = ranked.where(F.col("_age") > holdout).drop("_age")
    test = ranked.where(F.col("_age") <= holdout).drop("_age")
    fits = []
    for config in BACKTEST_CONFIGS:
        auto = auto_changepoints if config == "automatic_changepoints" else 0
        coefs = forecast_fit(train, ["series"], changepoints, prior_scale, auto)
        frame = test.select("series", "ds")
        pred = forecast_predict(frame, coefs, ["series"]).withColumn("config", F.lit(config))
        fits.append(pred)
    preds = fits[0].unionByName(fits[1])
    scored = preds.join(test, ["series", "ds"])
    e = F.col("y") - F.col("yhat")
    n_train = train.groupBy("series").agg(F.count(F.lit(1)).alias("n_train"))
    g = scored.groupBy("series", "config").agg(
        F.count(F.lit(1)).alias("n_test"),
        (F.avg(F.when(F.col("y") != 0, F.abs(e / F.col("y")))) * F.lit(100.0)).alias("mape"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"))
    return g.join(n_train, "series").select("series", "config", "n_train", "n_test", "mape", "rmse", "mae")


def _predicted(series: DataFrame, keys: list[str], changepoints, prior_scale: float, horizon: int) -> DataFrame:
    """Every series' history months with ``y`` and ``horizon`` future ones, forecast from its own fit."""
    ahead = future_frame(series, keys, horizon).where(~F.col("is_history"))
    frame = series.select(*keys, "ds", F.lit(True).alias("is_history"), "y").unionByName(
        ahead.select(*keys, "ds", "is_history", F.lit(None).cast("double").alias("y")))
    return forecast_predict(frame, forecast_fit(series, keys, changepoints, prior_scale), keys)


def forecast_provider_series(panel: DataFrame, changepoints=CHANGEPOINTS, prior_scale: float = PRIOR_SCALE,
                             horizon: int = HORIZON, keys: list[str] = PANEL_KEYS) -> DataFrame:
    """Forecast every series of a panel ``horizon`` months ahead.

    Rows: history months (with ``y``) and the future month starts, with
    forecasts, bounds and status. A series of one month cannot be fitted: it has
    status ``too_short``, null forecasts and no future rows.
    """
    keys = list(keys)
    pred = _predicted(materialize(panel.select(*keys, "ds", "y")), keys, changepoints, prior_scale, horizon)
    return pred.where(F.col("is_history") | (F.col("status") == "ok")).select(
        *keys, "ds", "is_history", "y", "yhat", "yhat_lower", "yhat_upper", "status")


def forecast_components(series: DataFrame, keys: list[str] = SERIES_KEYS, changepoints=CHANGEPOINTS,
                        prior_scale: float = PRIOR_SCALE, horizon: int = HORIZON) -> DataFrame:
    """Trend, yearly and winter-pressure parts of every series' forecast.

    Rows: history months (with ``y``) and ``horizon`` future months. Series
    of a single month cannot be fitted and give no rows.
    """
    return _predicted(series, keys, changepoints, prior_scale, horizon).where(F.col("status") == "ok").select(
        *keys, "ds", "is_history", "y", "trend", "yearly", "winter_pressure",
        (F.col("yearly") + F.col("winter_pressure")).alias("multiplicative_terms"), "yhat")


# Held-out error (%) above which a series counts as one that the model cannot follow.
POORLY_FOLLOWED_MAPE = 18.7


def _series_errors(train: DataFrame, scored: DataFrame, keys: list[str], prefix: str, **model) -> DataFrame:
    """Error of a fit on ``train`` at the months of ``scored``, per series."""
    pred = forecast_predict(scored.select(*keys, "ds", "y"), forecast_fit(train, keys, **model), keys)
    miss = F.col("y") - F.col("yhat")
    mae = F.avg(F.abs(miss))
    return pred.where(F.col("yhat").isNotNull()).groupBy(*keys).agg(
        (F.avg(F.when(F.col("y") != 0, F.abs(miss / F.col("y")))) * F.lit(100.0)).alias(f"{prefix}_mape"),
        F.greatest(F.sqrt(F.avg(miss * miss)), mae).alias(f"{prefix}_rmse"), mae.alias(f"{prefix}_mae"))


def provider_forecast_errors(panel: DataFrame, holdout: int = HORIZON, keys: list[str] = PANEL_KEYS,
                             changepoints=CHANGEPOINTS, prior_scale: float = PRIOR_SCALE) -> DataFrame:
    """In-sample and held-out error of every panel series.

    ``test_*`` fits without the last ``holdout`` months and scores those;
    series that would keep fewer than two months have no test.
    """
    one = Window.partitionBy(*keys)
    aged = materialize(panel.withColumn("_age", F.row_number().over(one.orderBy(F.col("ds").desc())))
                       .withColumn("n_months", F.count(F.lit(1)).over(one)))
    tested = aged.where(F.col("n_months") >= holdout + 2)
    model = {"changepoints": changepoints, "prior_scale": prior_scale}
    fit = _series_errors(aged, aged, keys, "fit", **model)
    test = _series_errors(tested.where(F.col("_age") > holdout), tested.where(F.col("_age") <= holdout), keys,
                          "test", **model)
    sizes = aged.where(F.col("_age") == 1).select(*keys, "n_months")
    status = (F.when(F.col("n_months") >= holdout + 2, "ok").when(F.col("n_months") >= 2, "no_test")
              .otherwise("too_short"))
    joined = _null_safe_join(_null_safe_join(sizes, fit, keys, "left"), test, keys, "left")
    return joined.select(*keys, "n_months", status.alias("status"), "fit_mape", "fit_rmse", "fit_mae",
                         "test_mape", "test_rmse", "test_mae",
                         (F.col("test_mape") > F.lit(POORLY_FOLLOWED_MAPE)).alias("poorly_followed"))


RECOVERY_DEADLINE = "2025-03-01"


def recovery_forecast(facts: DataFrame, target_pct: float = 92.0, deadline: str = RECOVERY_DEADLINE,
                      changepoints=CHANGEPOINTS, prior_scale: float = PRIOR_SCALE) -> DataFrame:
    """Forecast share within 18 weeks up to ``deadline``: nationally (null code) and per reporting provider.

    Providers without rows in the latest month are left out. A series of one
    month, or one that already reaches the deadline, has null forecasts.
    """
    monthly = materialize(facts.groupBy("provider_code", "period_date").agg(
        F.sum("within_18_weeks").alias("_in"), F.sum("total_waiting").alias("_tot")))
    newest = monthly.agg(F.max("period_date").alias("_newest"))
    # One row: safe to broadcast.
    reporting = monthly.join(F.broadcast(newest), F.col("period_date") == F.col("_newest")).select("provider_code")
    national = monthly.groupBy("period_date").agg(F.sum("_in").alias("_in"), F.sum("_tot").alias("_tot"))
    rows = monthly.join(reporting, "provider_code", "left_semi").unionByName(
        national.withColumn("provider_code", F.lit(None).cast("string")))
    keys = ["provider_code"]
    series = rows.select(*keys, F.col("period_date").alias("ds"), (F.col("_in") * 100 / F.col("_tot")).alias("y"))
    end = F.to_date(F.lit(deadline))
    following = F.add_months(F.trunc(F.max("ds"), "month"), 1)
    ahead = series.groupBy(*keys).agg(following.alias("_next")).where(F.col("_next") <= end).select(
        *keys, F.explode(F.sequence("_next", end, F.expr("INTERVAL 1 MONTH"))).alias("ds"),
        F.lit(False).alias("is_history"), F.lit(None).cast("double").alias("y"))
    frame = series.withColumn("is_history", F.lit(True)).unionByName(ahead)
    pred = forecast_predict(frame, forecast_fit(series, keys, changepoints, prior_scale), keys)
    future = ~F.col("is_history") & F.col("yhat").isNotNull()
    at_end = future & (F.col("ds") == end)
    g = pred.groupBy(*keys).agg(
        F.count(F.when(F.col("is_history"), 1)).alias("n_months"), F.count(F.when(future, 1)).alias("_ahead"),
        F.max(F.when(at_end, F.col("yhat"))).alias("pct_mar_2025"),
        F.max(F.when(at_end, F.col("yhat_lower"))).alias("pct_lower"),
        F.max(F.when(at_end, F.col("yhat_upper"))).alias("pct_upper"),
        F.min(F.when(future & (F.col("yhat") >= F.lit(target_pct)), F.col("ds"))).alias("first_month_at_target"),
        F.avg(F.when(F.col("is_history"), F.abs(F.col("y") - F.col("yhat")))).alias("_mae"))
    some = F.col("_ahead") > 0
    return g.select(*keys, "n_months", "pct_mar_2025", "pct_lower", "pct_upper", "first_month_at_target",
                    F.when(some, F.col("first_month_at_target").isNotNull()).alias("on_track_by_mar_2025"),
                    F.when(some, F.col("_mae")).alias("fit_mae"))
