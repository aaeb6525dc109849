"""Saving and loading the model bundles.

A bundle is a set of tables (and for segments an MLlib model) under one path.
Each save writes a new run: the parts first, the metadata table last. Loading
reads the metadata of all committed runs, takes the newest, and reads every
part of that same run, so a stopped save is invisible and runs never mix.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menucast.sources.store import latest_run, new_run_id, read_run, run_path, write_run

DEMAND_PARTS = ("models",)
SEGMENT_PARTS = ("scaling", "codes", "item_details", "assignments", "ranking", "centres")


def _metadata_row(spark: SparkSession, run_id: str, path: str, trained_at: dt.datetime,
                  **fields) -> DataFrame:
    row = {"version": run_id, "trained_at": trained_at, "path": path, **fields}
    return spark.createDataFrame([row])


def save_demand_models(models: DataFrame, path: str, trained_at: dt.datetime,
                       **metadata) -> str:
    """Write the model table, then one metadata row naming the run; returns the run id."""
    spark = models.sparkSession
    run_id = new_run_id()
    write_run(models, path, "models", run_id)
    written = read_run(spark, path, "models", run_id)
    counts = written.agg(
        F.count(F.lit(1)).alias("series"),
        F.count_if(F.col("status") == "ok").alias("models_ok"),
    ).collect()[0]
    meta = _metadata_row(spark, run_id, path, trained_at, series=int(counts["series"]),
                         models_ok=int(counts["models_ok"]), **metadata)
    write_run(meta, path, "metadata", run_id)
    return run_id


@dataclass
class DemandBundle:
    models: DataFrame
    metadata: DataFrame
    run_id: str


def load_demand_models(spark: SparkSession, path: str) -> DemandBundle:
    """The newest committed demand-model run under ``path``."""
    run_id = latest_run(spark, path, "metadata")
    return DemandBundle(
        models=read_run(spark, path, "models", run_id),
        metadata=read_run(spark, path, "metadata", run_id),
        run_id=run_id,
    )


@dataclass
class SegmentBundle:
    model: KMeansModel
    scaling: DataFrame
    codes: DataFrame
    item_details: DataFrame
    assignments: DataFrame
    ranking: DataFrame
    centres: DataFrame
    metadata: DataFrame
    run_id: str


def save_segment_bundle(path: str, model: KMeansModel, parts: dict[str, DataFrame],
                        trained_at: dt.datetime, **metadata) -> str:
    """Write the k-means model and the five tables, then the metadata row."""
    spark = parts["assignments"].sparkSession
    run_id = new_run_id()
    model.write().save(run_path(path, "kmeans", run_id))
    for name in SEGMENT_PARTS:
        write_run(parts[name], path, name, run_id)
    meta = _metadata_row(spark, run_id, path, trained_at, **metadata)
    write_run(meta, path, "metadata", run_id)
    return run_id


def load_segment_bundle(spark: SparkSession, path: str) -> SegmentBundle:
    """The newest committed segment bundle under ``path``."""
    run_id = latest_run(spark, path, "metadata")
    tables = {name: read_run(spark, path, name, run_id) for name in SEGMENT_PARTS}
    return SegmentBundle(
        model=KMeansModel.load(run_path(path, "kmeans", run_id)),
        metadata=read_run(spark, path, "metadata", run_id),
        run_id=run_id,
        **tables,
    )
