"""Demand jobs: weekly series, model training and serving, forecasts and analyses.

Each job reads the input tables of ``data_dir`` with their declared schemas
and returns one DataFrame. Jobs whose output feeds later stages write it to
the table store and return the stored rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menucast.functions.time import epoch_seconds
from menucast.operators import approx as A
from menucast.operators import demand as D
from menucast.operators import explore as X
from menucast.operators import forecast as FC
from menucast.operators.intermittent import intermittent_demand
from menucast.operators.reconcile import reconciled_forecasts
from menucast.operators.shifts import demand_shifts
from menucast.plans.common import (
    DEMAND_LOOKBACK_WEEKS,
    DEMAND_ORDER,
    FORECAST_STEPS,
    MIN_OBSERVATIONS,
    REPORT_AS_OF,
    bundle_path,
)
from menucast.sources.models import load_demand_models, save_demand_models
from menucast.sources.store import new_run_id, run_path, shared_dir, store_root, write_table
from menucast.sources.tables import Tables

SINCE = dt.date(2024, 1, 1)
CALENDAR_FIRST_WEEK = dt.date(2023, 1, 2)
CALENDAR_LAST_WEEK = dt.date(2024, 12, 23)
BACKTEST_CUTOFF = dt.date(2024, 10, 7)
EXPLORATION_ORDER = (1, 1, 1)
# Every Monday of 2024.
BACKFILL_DATES = [dt.date(2024, 1, 1) + dt.timedelta(days=7 * w) for w in range(53)]
EXPLORATION_STEPS = 30

MODEL_COLUMNS = [
    "place_id", "item_id", "ar", "ma", "sigma2", "aic", "last_level", "training_data_points",
    "nonzero_weeks", "last_week", "status", "last_updated",
]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return D.order_lines(t.shop_orders, t.order_items, t.places)


def _weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return D.weekly_demand_from_tables(t.shop_orders, t.order_items, t.places)


def _weekly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly demand checkpointed to the shared folder, for jobs that read it twice
    (the observed spine and the per-series histories)."""
    shared_dir(spark)
    return _weekly(spark, data_dir).checkpoint(eager=True)


def order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines joined to their orders and places."""
    return _lines(spark, data_dir)


def weekly_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly line counts over all statuses, written to the table store."""
    return write_table(spark, _weekly(spark, data_dir), "weekly_demand")


def demand_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly demand per item of a place, per place, per item and overall, in one table."""
    return D.demand_totals(_weekly(spark, data_dir))


def weekly_demand_fulfilled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts of lines with status exactly ``Fulfilled``."""
    t = Tables(spark, data_dir)
    return D.weekly_demand_from_tables(t.shop_orders, t.order_items, t.places, fulfilled_only=True)


def weekly_demand_since_job(spark: SparkSession, data_dir: str, since: dt.date = SINCE) -> DataFrame:
    """Weekly counts of weeks starting after ``since``; the bound reaches the order scan."""
    t = Tables(spark, data_dir)
    orders = t.shop_orders.where(F.col("created") >= F.lit(epoch_seconds(D.first_monday_after(since))))
    return D.weekly_demand_from_tables(orders, t.order_items, t.places)


def dense_weekly_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts zero-filled on the observed spine."""
    return D.dense_weekly_demand(_weekly_once(spark, data_dir))


def dense_weekly_demand_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts zero-filled on every calendar week of the history."""
    return D.dense_weekly_demand(_weekly(spark, data_dir), CALENDAR_FIRST_WEEK, CALENDAR_LAST_WEEK)


def series_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series zero-filled count lists, the input of model fitting."""
    return D.series_history(_weekly_once(spark, data_dir))


def eligible_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series with enough non-zero weeks to fit a model."""
    return D.eligible_series(D.history(_weekly_once(spark, data_dir)), MIN_OBSERVATIONS)


def demand_shifts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a series that gets a model moved to another level, so that its older weeks mislead the model."""
    hist = D.history(_weekly_once(spark, data_dir))
    return demand_shifts(hist.where(F.col("nonzero_weeks") >= MIN_OBSERVATIONS))


def latest_week_demand_job(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Fulfilled lines per series in its latest Sunday-based week of the lookback."""
    t = Tables(spark, data_dir)
    return D.latest_week_demand(t.shop_orders, t.order_items, as_of, DEMAND_LOOKBACK_WEEKS)


def backfill_latest_week_demand_job(spark: SparkSession, data_dir: str,
                                    report_dates: list[dt.date] = BACKFILL_DATES) -> DataFrame:
    """The latest-week report as it would have read on each report date."""
    t = Tables(spark, data_dir)
    return D.latest_week_by_report_date(t.shop_orders, t.order_items, report_dates, DEMAND_LOOKBACK_WEEKS)


def load_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One checked row per order line.

    Writes the clean lines to one table, and the source rows of the others,
    unchanged and with the reason, to a quarantine table.
    """
    t = Tables(spark, data_dir)
    lines = write_table(spark, D.checked_order_lines(t.shop_orders, t.order_items, t.places), "checked_order_lines")
    write_table(spark, lines.where(F.col("reason").isNull()).drop("reason"), "clean_order_lines")
    rejected = lines.where(F.col("reason").isNotNull()).select(F.col("line_id").alias("id"), "reason")
    write_table(spark, t.order_items.join(rejected, "id"), "rejected_order_lines")
    return lines


def items_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which items sell in the same order more often than chance."""
    return D.items_bought_together(Tables(spark, data_dir).order_items)


def order_week_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year, Sunday-based week and label of every order time."""
    return D.order_week_labels(Tables(spark, data_dir).shop_orders)


def forecast_request_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and horizon checks of every forecast request row."""
    return FC.validate_forecast_requests(Tables(spark, data_dir).forecast_requests)


def train_models(hist: DataFrame, order: tuple[int, int, int] = DEMAND_ORDER,
                 min_observations: int = MIN_OBSERVATIONS,
                 trained_at: dt.datetime | None = None) -> DataFrame:
    """Fit every eligible series of ``hist`` and attach its training metadata.

    One pass: eligibility is a filter on the history rows, and the metadata
    travels through the fit with each series.
    """
    trained_at = trained_at or dt.datetime.now(dt.timezone.utc)
    eligible = hist.where(F.col("nonzero_weeks") >= F.lit(min_observations)).select(
        *D.SERIES, "counts", "nonzero_weeks",
        F.size("weeks").cast("bigint").alias("training_data_points"),
        F.element_at("weeks", -1).alias("last_week"),
    )
    models = FC.fit_demand_models(eligible, order,
                                  passthrough=["nonzero_weeks", "training_data_points", "last_week"])
    return models.withColumn("last_updated", F.lit(trained_at).cast("timestamp"))


def train_demand_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one ARIMA(2,1,2) per eligible series and store models and metadata.

    The model table is written first and the metadata row last, as a new run;
    the returned rows are read back from the stored run.
    """
    trained_at = dt.datetime.now(dt.timezone.utc)
    models = train_models(D.history(_weekly_once(spark, data_dir)), trained_at=trained_at)
    path = bundle_path(spark, "demand_models", data_dir)
    save_demand_models(models, path, trained_at, p=DEMAND_ORDER[0], d=DEMAND_ORDER[1],
                       q=DEMAND_ORDER[2], min_observations=MIN_OBSERVATIONS)
    return load_demand_models(spark, path).models.select(*MODEL_COLUMNS)


def stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest stored demand models of ``data_dir``, training them if none exist."""
    path = bundle_path(spark, "demand_models", data_dir)
    try:
        return load_demand_models(spark, path).models
    except FileNotFoundError:
        pass
    train_demand_models_job(spark, data_dir)
    return load_demand_models(spark, path).models


def serve_demand_forecasts_job(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Answer all forecast requests from the stored models and write the report."""
    t = Tables(spark, data_dir)
    latest = D.latest_week_demand(t.shop_orders, t.order_items, as_of, DEMAND_LOOKBACK_WEEKS)
    report = FC.forecast_report(t.forecast_requests, stored_models(spark, data_dir), latest,
                                FORECAST_STEPS, with_model_metadata=True)
    return write_table(spark, report, "forecast_report")


def forecast_all_series_job(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Twelve weeks of forecasts for every stored ok model, written to the store."""
    forecasts = FC.forecast_demand(stored_models(spark, data_dir), as_of.date(), FORECAST_STEPS)
    return write_table(spark, forecasts, "forecasts")


def forecast_intervals_job(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """The twelve forecasts of every stored ok model with their 95% ranges."""
    return FC.forecast_intervals(stored_models(spark, data_dir), as_of.date(), FORECAST_STEPS)


def intermittent_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected weekly demand of the series with too few weeks of sales for a model."""
    hist = D.history(_weekly_once(spark, data_dir))
    return intermittent_demand(hist.where(F.col("nonzero_weeks") < MIN_OBSERVATIONS))


def reconciled_forecasts_job(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Forecasts of every item and of each place's total that add up, written to the store.

    Items without a usable model take the forecast for rare sales. Totals get a model of their own.
    """
    weekly = _weekly_once(spark, data_dir)
    models = stored_models(spark, data_dir)
    modelled = FC.forecast_demand(models, as_of.date(), FORECAST_STEPS).select(*D.SERIES, "step", F.col("raw").alias("base"))
    others = D.history(weekly).join(models.where(F.col("status") == FC.OK).select(*D.SERIES), D.SERIES, "left_anti")
    steps = F.explode(F.sequence(F.lit(1), F.lit(FORECAST_STEPS)))
    rare = intermittent_demand(others).select(*D.SERIES, steps.alias("step"), F.col("weekly_forecast").alias("base"))
    # A place's total is fitted like a series; its item number is only a stand-in.
    per_place = weekly.groupBy("place_id", F.lit(0).cast("bigint").alias("item_id"), "week_starting").agg(F.sum("total_orders").alias("total_orders"))
    totals = FC.forecast_demand(train_models(D.history(per_place)), as_of.date(), FORECAST_STEPS).select(
        "place_id", "step", F.col("raw").alias("base")).checkpoint()
    agreed = reconciled_forecasts(modelled.unionByName(rare), totals)
    return write_table(spark, agreed.select(
        *D.SERIES, "step", F.date_add(F.lit(as_of.date()), F.col("step") * 7).alias("forecast_date"), "base", "reconciled"), "reconciled_forecasts")


def forecast_on_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ARIMA(2,1,2) to each requested series on the fly; raw forecasts."""
    t = Tables(spark, data_dir)
    hist = D.history(_weekly_once(spark, data_dir))
    eff = FC.effective_steps(F.col("steps"))
    wanted = t.forecast_requests.where(
        F.col("place_id").isNotNull() & F.col("item_id").isNotNull() & (eff >= 1)
    ).groupBy(*D.SERIES).agg(F.max(eff).alias("horizon"))
    fit_input = hist.join(wanted.select(*D.SERIES), D.SERIES, "left_semi")
    models = FC.fit_demand_models(fit_input, DEMAND_ORDER).where(F.col("status") == FC.OK)
    with_h = models.join(wanted, D.SERIES)
    out = with_h.select(*D.SERIES, F.posexplode(FC.point_forecasts(F.col("horizon"))).alias("pos", "raw"))
    return out.select(*D.SERIES, (F.col("pos") + 1).cast("int").alias("step"), "raw")


def forecast_arima111_30_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA(1,1,1) fits of the eligible series, forecast thirty weeks ahead."""
    hist = D.history(_weekly_once(spark, data_dir))
    models = train_models(hist, EXPLORATION_ORDER).where(F.col("status") == FC.OK)
    out = models.select(*D.SERIES, "aic",
                        F.posexplode(FC.point_forecasts(F.lit(EXPLORATION_STEPS))).alias("pos", "raw"))
    return out.select(
        *D.SERIES, (F.col("pos") + 1).cast("int").alias("step"), "raw",
        FC.clip_round(F.col("raw")).alias("predicted"), "aic")


def _training_history(spark: SparkSession, data_dir: str, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    weekly = _weekly_once(spark, data_dir)
    training = weekly.where(F.col("week_starting") < F.lit(cutoff))
    return weekly, D.history(training)


def demand_backtest_job(spark: SparkSession, data_dir: str, cutoff: dt.date = BACKTEST_CUTOFF) -> DataFrame:
    """Train ARIMA(2,1,2) before ``cutoff`` and score twelve held-out weeks."""
    weekly, hist = _training_history(spark, data_dir, cutoff)
    models = train_models(hist)
    return FC.backtest_scores(models, weekly, cutoff, FORECAST_STEPS)


def demand_model_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save to one path and load back the model table with its run metadata."""
    trained_at = dt.datetime.now(dt.timezone.utc)
    models = train_models(D.history(_weekly_once(spark, data_dir)), trained_at=trained_at)
    path = bundle_path(spark, "demand_models_roundtrip", data_dir)
    save_demand_models(models, path, trained_at, p=DEMAND_ORDER[0], d=DEMAND_ORDER[1],
                       q=DEMAND_ORDER[2], min_observations=MIN_OBSERVATIONS)
    loaded = load_demand_models(spark, path)
    meta = loaded.metadata.first()
    return loaded.models.select(
        *MODEL_COLUMNS, "state", "loglike",
        F.lit(meta["version"]).alias("version"),
        F.lit(meta["trained_at"]).cast("timestamp").alias("bundle_trained_at"),
        F.lit(meta["series"]).cast("bigint").alias("series"),
        F.lit(meta["models_ok"]).cast("bigint").alias("models_ok"),
    )


def export_forecast_documents_job(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """One nested JSON document per forecast request, written as JSON lines."""
    t = Tables(spark, data_dir)
    models = stored_models(spark, data_dir)
    latest = D.latest_week_demand(t.shop_orders, t.order_items, as_of, DEMAND_LOOKBACK_WEEKS)
    report = FC.forecast_report(t.forecast_requests, models, latest, FORECAST_STEPS, with_model_metadata=True)
    docs = FC.forecast_documents(report, models, as_of.date())
    return write_json_documents(spark, docs, "forecast_documents")


def write_json_documents(spark: SparkSession, docs: DataFrame, name: str) -> DataFrame:
    """Write ``docs`` (one ``document`` struct per row) as JSON lines; read them back as text."""
    path = run_path(store_root(spark), f"documents/{name}", new_run_id())
    docs.select(F.to_json("document").alias("value")).write.mode("errorifexists").text(path)
    return spark.read.text(path).select(F.col("value").alias("document"))


def demand_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin histogram of weekly line counts."""
    return X.demand_histogram(_weekly(spark, data_dir), 20)


def demand_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of weekly line counts on a 200-point grid."""
    return X.demand_density(_weekly(spark, data_dir), 200)


def seasonal_decomposition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly (52-week) additive decomposition of every series."""
    return X.seasonal_decomposition(D.history(_weekly_once(spark, data_dir)), 52)


def seasonal_decomposition_12_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-week additive decomposition of every series."""
    return X.seasonal_decomposition(D.history(_weekly_once(spark, data_dir)), 12)


def status_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order and line statuses with their row counts."""
    t = Tables(spark, data_dir)
    return X.status_values(t.shop_orders, t.order_items)


def order_data_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of order, line and place rows that fail each check."""
    t = Tables(spark, data_dir)
    return X.order_data_quality(t.shop_orders, t.order_items, t.places, t.menu_catalog)


def demand_training_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sizes the demand training stage reports, in one row."""
    lines = _lines(spark, data_dir)
    weekly = _weekly_once(spark, data_dir)
    hist = D.history(weekly)
    series = weekly.select(*D.SERIES).distinct().agg(F.count(F.lit(1))).scalar()
    weeks = weekly.select("week_starting").distinct().agg(F.count(F.lit(1))).scalar()
    return lines.agg(F.count(F.lit(1)).alias("lines")).select(
        "lines",
        weekly.agg(F.count(F.lit(1))).scalar().alias("weekly_rows"),
        series.alias("series"),
        weeks.alias("spine_weeks"),
        (series * weeks).alias("dense_rows"),
        D.eligible_series(hist, MIN_OBSERVATIONS).agg(F.count(F.lit(1))).scalar().alias("eligible_series"),
    )


def approx_demand_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentiles of weekly line counts."""
    return A.approx_quantiles(_weekly(spark, data_dir))
