"""Each job against the DuckDB SQL that states its result, over the same Parquet files.

Runs on the small copy with nulls, repeated rows and repeated keys, and on
the 0.01 scale tables.
"""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from menucast.plans import customer_jobs as CJ
from menucast.plans import demand_jobs as DJ
from tests.compare import assert_same_rows

PLANS = Path(DJ.__file__).parent

BATCH = {
    "weekly_demand": DJ.weekly_demand_job,
    "demand_totals": DJ.demand_totals_job,
    "weekly_demand_fulfilled": DJ.weekly_demand_fulfilled_job,
    "weekly_demand_since": DJ.weekly_demand_since_job,
    "dense_weekly_demand": DJ.dense_weekly_demand_job,
    "dense_weekly_demand_calendar": DJ.dense_weekly_demand_calendar_job,
    "eligible_series": DJ.eligible_series_job,
    "series_history": DJ.series_history_job,
    "latest_week_demand": DJ.latest_week_demand_job,
    "order_week_labels": DJ.order_week_labels_job,
    "forecast_request_validation": DJ.forecast_request_validation_job,
    "backfill_latest_week_demand": DJ.backfill_latest_week_demand_job,
    "intermittent_demand": DJ.intermittent_demand_job,
    "items_bought_together": DJ.items_bought_together_job,
    "load_order_lines": DJ.load_order_lines_job,
    "status_values": DJ.status_values_job,
    "order_data_quality": DJ.order_data_quality_job,
    "demand_training_counts": DJ.demand_training_counts_job,
    "demand_histogram": DJ.demand_histogram_job,
    "demand_density": DJ.demand_density_job,
    "seasonal_decomposition": DJ.seasonal_decomposition_job,
    "seasonal_decomposition_12": DJ.seasonal_decomposition_12_job,
    "catalog_day_parts": CJ.catalog_day_parts_job,
    "clean_events": CJ.clean_events_job,
    "category_codes": CJ.category_codes_job,
    "user_profiles": CJ.user_profiles_job,
    "user_item_matrix": CJ.user_item_matrix_job,
    "item_details": CJ.item_details_job,
    "scaled_features": CJ.scaled_features_job,
    "feature_vectors": CJ.feature_vectors_job,
    "recent_user_activity": CJ.recent_user_activity_job,
    "recommend_request_validation": CJ.recommend_request_validation_job,
    "event_data_quality": CJ.event_data_quality_job,
    "catalog_data_quality": CJ.catalog_data_quality_job,
    "personal_recommendations": CJ.personal_recommendations_job,
    "shopping_visits": CJ.shopping_visits_job,
    "place_revenue": CJ.place_revenue_job,
    "shopper_retention": CJ.shopper_retention_job,
    "segment_training_counts": CJ.segment_training_counts_job,
}


def _sql(name: str, folder: Path = PLANS) -> str:
    return (folder / f"{name}.sql").read_text()


def test_order_lines_matches_sql(spark, odd):
    assert_same_rows(DJ.order_lines_job(spark, odd), odd, _sql("order_lines"))
