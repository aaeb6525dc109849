"""Demand models: fit one ARIMA per series, forecast, and answer requests.

Fitting is the only step that leaves the JVM: series are hashed into buckets,
each bucket goes to a Python worker as one Arrow batch, and the numpy kernel in
:mod:`menucast.operators.arima` fits the whole bucket at once. A model row
keeps the coefficients, the filter's final predicted state and the last level,
so forecasting is a JVM-side recursion over arrays with no history and no
Python. Forecast requests are answered for all keys in one plan.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menucast.functions.numeric import clip_round, to_money
from menucast.operators.arima import fit_arima
from menucast.operators.demand import SERIES

OK, FIT_FAILED, NO_MODEL, INVALID = "ok", "fit_failed", "no_model", "invalid_request"
DEFAULT_STEPS = 12
STEPS_PER_RUN = 256
# Bounds the memory of one fit. The last few series of a fit to converge cost as much for many series as for few.
SERIES_PER_FIT = 2048

MODEL_SCHEMA = (
    "place_id bigint, item_id bigint, p int, d int, q int, ar array<double>, ma array<double>, "
    "sigma2 double, loglike double, aic double, state array<double>, last_level double, status string"
)


def _fit_partition(order: tuple[int, int, int], passthrough: list[str]):
    p, _, q = order

    def fit(batches):
        for pdf in batches:
            for _, alike in pdf.groupby(pdf["counts"].map(len), sort=False):
                for start in range(0, len(alike), SERIES_PER_FIT):
                    group = alike.iloc[start:start + SERIES_PER_FIT]
                    fitted = _fit_rows(group, p, q)
                    for c in passthrough:
                        fitted[c] = group[c].to_numpy()
                    yield fitted

    return fit


def _fit_rows(rows: pd.DataFrame, p: int, q: int) -> pd.DataFrame:
    levels = np.array(rows["counts"].tolist(), dtype=float)
    try:
        res = fit_arima(levels, p, q)
    except Exception:
        if len(rows) == 1:
            return _failed(rows, p, q)
        # Isolate the failing series: refit one at a time.
        return pd.concat([_fit_rows(rows.iloc[[i]], p, q) for i in range(len(rows))],
                         ignore_index=True)
    nrows = len(rows)
    return pd.DataFrame({
        "place_id": rows["place_id"].to_numpy(),
        "item_id": rows["item_id"].to_numpy(),
        "p": np.full(nrows, p, dtype=np.int32),
        "d": np.full(nrows, 1, dtype=np.int32),
        "q": np.full(nrows, q, dtype=np.int32),
        "ar": list(res.ar),
        "ma": list(res.ma),
        "sigma2": res.sigma2,
        "loglike": res.loglike,
        "aic": res.aic,
        "state": list(res.state),
        "last_level": res.last_level,
        "status": np.where(res.ok, OK, FIT_FAILED),
    })


def _failed(rows: pd.DataFrame, p: int, q: int) -> pd.DataFrame:
    nrows = len(rows)
    r = max(p, q + 1)
    return pd.DataFrame({
        "place_id": rows["place_id"].to_numpy(), "item_id": rows["item_id"].to_numpy(),
        "p": np.full(nrows, p, dtype=np.int32), "d": np.full(nrows, 1, dtype=np.int32),
        "q": np.full(nrows, q, dtype=np.int32),
        "ar": [np.zeros(p)] * nrows, "ma": [np.zeros(q)] * nrows,
        "sigma2": np.nan, "loglike": np.nan, "aic": np.nan, "state": [np.zeros(r)] * nrows,
        "last_level": [float(c[-1]) if len(c) else np.nan for c in rows["counts"]],
        "status": FIT_FAILED,
    })


def fit_demand_models(
    hist: DataFrame,
    order: tuple[int, int, int] = (2, 1, 2),
    buckets: int | None = None,
    passthrough: list[str] | None = None,
) -> DataFrame:
    """Fit ARIMA(p, 1, q) without constant to every series of ``hist``.

    ``hist`` has ``place_id, item_id, counts`` (the zero-filled history in
    week order); ``passthrough`` columns are copied to the model rows, so
    per-series metadata needs no second pass over the history. Series are
    hash-partitioned by key into ``buckets`` partitions, by default twice the
    cluster's parallelism, and each Arrow batch of a partition is fitted at
    once. The fixed partition count keeps adaptive execution from merging the
    CPU-heavy but byte-light fit tasks. A failing series gets status
    ``fit_failed`` and stops no other.
    """
    if order[1] != 1:
        raise ValueError("only first-order differencing (d = 1) is supported")
    passthrough = list(passthrough or [])
    spark = hist.sparkSession
    n = buckets or 2 * spark.sparkContext.defaultParallelism
    series = hist.select(*SERIES, "counts", *passthrough)
    extra = "".join(f", {f.name} {f.dataType.simpleString()}" for f in series.schema if f.name in passthrough)
    return series.repartition(n, *SERIES).mapInPandas(_fit_partition(order, passthrough), MODEL_SCHEMA + extra)


def next_state(state: Column) -> Column:
    """The companion-form state one step on: ``s'[i] = ar[i] * s[0] + s[i + 1]``."""
    return F.transform(
        F.sequence(F.lit(0), F.size(state) - 1),
        lambda i: F.coalesce(F.get(F.col("ar"), i), F.lit(0.0)) * state[0]
        + F.coalesce(F.get(state, i + 1), F.lit(0.0)),
    )


def forecast_total(steps: Column) -> Column:
    """The exact sum of the rounded, clipped forecasts for steps 1..``steps``.

    Keeps only the running sum, so its time grows with the number of steps.
    """
    zero = F.lit(0).cast("decimal(38,2)")
    init = F.struct(F.col("state").alias("s"), F.col("last_level").alias("lvl"), zero.alias("total"))

    def step(acc: Column, _h: Column) -> Column:
        lvl = acc["lvl"] + acc["s"][0]
        total = (acc["total"] + to_money(clip_round(lvl))).cast("decimal(38,2)")
        return F.struct(next_state(acc["s"]).alias("s"), lvl.alias("lvl"), total.alias("total"))

    return F.when(steps >= 1, F.aggregate(F.sequence(F.lit(1), steps), init, step, lambda a: a["total"]))


def point_forecasts(steps: Column) -> Column:
    """Level forecasts for steps 1..``steps`` from a model row's stored state.

    The differenced forecast is the state's first entry, and levels accumulate
    from ``last_level``. Runs as JVM-side folds over arrays. A fold copies what it
    carries at every step, so a first one only finds where each run of
    ``STEPS_PER_RUN`` steps starts, and then each run gathers its own levels.
    """
    run = F.sequence(F.lit(1), F.least(steps, F.lit(STEPS_PER_RUN)))
    later_runs = F.sequence(F.lit(0), F.ceil(steps / STEPS_PER_RUN).cast("int") - 1)

    def advance(at: Column, _h: Column) -> Column:
        return F.struct(next_state(at["s"]).alias("s"), (at["lvl"] + at["s"][0]).alias("lvl"))

    def add_start(starts: Column, _run: Column) -> Column:
        return F.concat(starts, F.array(F.aggregate(run, F.element_at(starts, -1), advance)))

    def levels(start: Column) -> Column:
        init = F.struct(start["s"].alias("s"), start["lvl"].alias("lvl"), F.array().cast("array<double>").alias("out"))

        def step(acc: Column, _h: Column) -> Column:
            lvl = acc["lvl"] + acc["s"][0]
            return F.struct(next_state(acc["s"]).alias("s"), lvl.alias("lvl"), F.concat(acc["out"], F.array(lvl)).alias("out"))

        return F.aggregate(run, init, step, lambda acc: acc["out"])

    first = F.array(F.struct(F.col("state").alias("s"), F.col("last_level").alias("lvl")))
    starts = F.aggregate(F.slice(later_runs, 2, F.size(later_runs)), first, add_start)
    return F.when(steps >= 1, F.slice(F.flatten(F.transform(starts, levels)), 1, steps))


def forecast_demand(models: DataFrame, as_of: dt.date, steps: int = DEFAULT_STEPS) -> DataFrame:
    """One row per ``ok`` model and step 1..``steps``: dates, raw and clipped forecasts.

    ``forecast_date`` counts weeks from ``as_of``, not from the last trained
    week; ``predicted`` is the raw value rounded to 2 decimals (halves to
    even) and clipped at 0, with NaN as 0.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    ok = models.where(F.col("status") == F.lit(OK))
    exploded = ok.select(*SERIES, F.posexplode(point_forecasts(F.lit(steps))).alias("pos", "raw"))
    step = (F.col("pos") + 1).cast("int")
    return exploded.select(
        *SERIES,
        step.alias("step"),
        F.date_add(F.lit(as_of), step * 7).alias("forecast_date"),
        "raw",
        clip_round(F.col("raw")).alias("predicted"),
    )


def forecast_intervals(models: DataFrame, as_of: dt.date, steps: int = DEFAULT_STEPS, width: float = 1.96) -> DataFrame:
    """The forecasts of :func:`forecast_demand` with a range of ``width`` standard errors to either side.

    A shock moves the level of every later week by the model's response to it. The error of step h is the sum of
    h independent shocks, each as far along that response as it is old. Coefficients count as known.
    """
    order = F.greatest(F.size("ar"), F.size("ma") + 1)
    shock = F.concat(F.array(F.lit(1.0)), "ma", F.array_repeat(F.lit(0.0), order - F.size("ma") - 1))
    response = models.where(F.col("status") == F.lit(OK)).withColumns({"state": shock, "last_level": F.lit(0.0)}).select(
        *SERIES, "ar", "ma", "sigma2", point_forecasts(F.lit(steps)).alias("response"))
    shocks = F.aggregate(F.slice("response", 1, F.col("step")), F.lit(0.0), lambda total, r: total + r * r)
    error = F.sqrt(F.nanvl(F.coalesce("sigma2", F.lit(0.0)), F.lit(0.0)) * shocks)
    rows = forecast_demand(models, as_of, steps).drop("predicted").join(response, SERIES).withColumn("std_error", error)
    return rows.select(
        *SERIES, "step", "forecast_date", "raw", "std_error",
        clip_round(F.col("raw") - width * F.col("std_error")).alias("lower"),
        clip_round(F.col("raw") + width * F.col("std_error")).alias("upper"), "ar", "ma", "sigma2")


def effective_steps(steps: Column, default: int = DEFAULT_STEPS) -> Column:
    return F.coalesce(steps, F.lit(default)).cast("int")


def validate_forecast_requests(requests: DataFrame, default_steps: int = DEFAULT_STEPS) -> DataFrame:
    """Check each request row for keys and a usable horizon; id 0 is valid."""
    eff = effective_steps(F.col("steps"), default_steps)
    reason = (
        F.when(F.col("place_id").isNull(), F.lit("missing_place"))
        .when(F.col("item_id").isNull(), F.lit("missing_item"))
        .when(eff < 1, F.lit("bad_steps"))
    )
    return requests.select(
        "place_id", "item_id", "steps", eff.alias("effective_steps"),
        F.when(reason.isNull(), F.lit(OK)).otherwise(F.lit(INVALID)).alias("status"),
        reason.alias("reason"),
    )


def forecast_report(
    requests: DataFrame,
    models: DataFrame,
    latest: DataFrame,
    default_steps: int = DEFAULT_STEPS,
    with_model_metadata: bool = False,
) -> DataFrame:
    """Answer every distinct forecast request in one plan.

    Requests join the model table and the latest-week sales on the series
    key; misses are reported in ``status``, never dropped. Per-step forecasts
    are clipped and rounded before their mean and sum, which are summed
    exactly in decimal and rounded half to even.
    """
    req = requests.select("place_id", "item_id", "steps").distinct()
    metadata = ["aic", "last_week"] if with_model_metadata else []
    model_cols = models.select(
        *SERIES, "ar", "state", "last_level", F.col("status").alias("model_status"), *metadata)
    joined = (
        req.join(model_cols, SERIES, "left")
        .join(latest.select(*SERIES, "current_weekly_orders", "latest_week"), SERIES, "left")
    )
    eff = effective_steps(F.col("steps"), default_steps)
    status = (
        F.when(F.col("place_id").isNull() | F.col("item_id").isNull() | (eff < 1), F.lit(INVALID))
        .when(F.col("model_status").isNull(), F.lit(NO_MODEL))
        .when(F.col("model_status") != F.lit(OK), F.lit(FIT_FAILED))
        .otherwise(F.lit(OK))
    )
    with_status = joined.withColumn("effective_steps", eff).withColumn("status", status)
    is_ok = F.col("status") == F.lit(OK)
    total = forecast_total(F.col("effective_steps"))
    scored = with_status.withColumn("_total", F.when(is_ok, total))
    average = F.bround(F.col("_total") / F.col("effective_steps"), 2)
    current = F.coalesce(F.col("current_weekly_orders"), F.lit(0).cast("bigint"))
    difference = F.bround(average - current, 2)
    percentage = F.when(current > 0, F.bround(F.lit(100) * difference / current, 2))
    cols = [
        "place_id", "item_id", "steps", "effective_steps", "status",
        average.cast("double").alias("average_predicted_weekly"),
        F.bround(F.col("_total"), 2).cast("double").alias("total_predicted_period"),
        current.alias("current_weekly_orders"),
        "latest_week",
        F.col("current_weekly_orders").isNotNull().alias("data_available"),
        F.when(is_ok, difference).cast("double").alias("difference"),
        F.when(is_ok, percentage).cast("double").alias("percentage_change"),
    ]
    if with_model_metadata:
        valid = F.col("status") != F.lit(INVALID)
        cols += [F.when(valid, F.col("aic")).alias("aic"), F.when(valid, F.col("last_week")).alias("last_week")]
    return scored.select(*cols)


def backtest_scores(
    models: DataFrame,
    weekly: DataFrame,
    cutoff: dt.date,
    horizon: int = DEFAULT_STEPS,
) -> DataFrame:
    """Score each ``ok`` model's clipped forecasts against the held-out weeks.

    Step h targets the week starting ``cutoff + 7 (h - 1)`` days; a week
    without sales counts as 0. Sums are exact in decimal.
    """
    ok = models.where(F.col("status") == F.lit(OK))
    preds = ok.select(*SERIES, F.posexplode(point_forecasts(F.lit(horizon))).alias("pos", "raw"))
    preds = preds.select(
        *SERIES,
        F.date_add(F.lit(cutoff), F.col("pos") * 7).alias("week_starting"),
        to_money(clip_round(F.col("raw"))).alias("predicted"),
    )
    last = cutoff + dt.timedelta(days=7 * (horizon - 1))
    actual = weekly.where(F.col("week_starting").between(F.lit(cutoff), F.lit(last))).select(
        *SERIES, "week_starting", F.col("total_orders").alias("actual"))
    scored = preds.join(actual, [*SERIES, "week_starting"], "left").withColumn(
        "actual", F.coalesce(F.col("actual"), F.lit(0).cast("bigint")))
    return scored.groupBy(*SERIES).agg(
        (F.sum(F.abs(F.col("predicted") - F.col("actual"))).cast("double") / F.lit(horizon)).alias("mae"),
        F.sum("actual").cast("bigint").alias("actual_total"),
        F.sum("predicted").cast("double").alias("predicted_total"),
    )


def forecast_documents(report: DataFrame, models: DataFrame, as_of: dt.date) -> DataFrame:
    """One nested document per report row: forecast list, summary, comparison, model.

    The forecast list repeats the clipped per-step values behind the summary,
    dated from ``as_of``.
    """
    m = models.select(*SERIES, "ar", "state", "last_level", "p", "d", "q", "sigma2",
                      "training_data_points", "last_updated")
    joined = report.join(m, SERIES, "left")
    is_ok = F.col("status") == F.lit(OK)
    steps = F.transform(
        point_forecasts(F.col("effective_steps")),
        lambda x, i: F.struct(
            (i + 1).alias("step"),
            F.date_format(F.date_add(F.lit(as_of), (i + 1) * 7), "yyyy-MM-dd").alias("date"),
            clip_round(x).alias("predicted"),
        ),
    )
    document = F.struct(
        "place_id", "item_id", "steps", "effective_steps", "status",
        F.when(is_ok, steps).alias("forecast"),
        F.struct("average_predicted_weekly", "total_predicted_period").alias("summary"),
        F.struct("current_weekly_orders", "latest_week", "data_available", "difference",
                 "percentage_change").alias("comparison"),
        F.when(F.col("aic").isNotNull() | F.col("last_week").isNotNull(), F.struct(
            F.concat_ws("_", F.col("place_id").cast("string"), F.col("item_id").cast("string")).alias("key"),
            F.format_string("ARIMA(%d,%d,%d)", F.col("p"), F.col("d"), F.col("q")).alias("order"),
            "aic", "sigma2", F.date_format("last_week", "yyyy-MM-dd").alias("last_week"),
            "training_data_points", "last_updated",
        )).alias("model"),
    )
    return joined.select(*SERIES, "steps", document.alias("document"))
