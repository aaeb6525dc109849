"""Settings shared by the jobs: the report date and where bundles live."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import SparkSession

from menucast.sources.store import store_root

# Reports are computed as of the end of the order history (Monday 2024-12-30,
# 00:00 UTC); report jobs take another moment as ``as_of``, for backtests or live data.
REPORT_AS_OF = dt.datetime(2024, 12, 30)
DEMAND_LOOKBACK_WEEKS = 4
ACTIVITY_LOOKBACK_DAYS = 30
MIN_OBSERVATIONS = 20
FORECAST_STEPS = 12
DEMAND_ORDER = (2, 1, 2)


def source_key(data_dir: str) -> str:
    """Short stable key of an input folder, so bundles of different inputs never mix.

    A URI such as ``hdfs:///exports`` names the same folder from everywhere and
    is taken as it is; a plain path is made absolute.
    """
    place = data_dir.rstrip("/") if ":/" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(place.encode()).hexdigest()[:12]


def bundle_path(spark: SparkSession, name: str, data_dir: str) -> str:
    return f"{store_root(spark)}/{name}/source={source_key(data_dir)}"
