"""Versioned table store in the cluster's shared folder.

Every job run writes its tables under a fresh ``run=<id>`` folder, so a rerun
never overwrites or deletes an earlier run and a stopped run leaves nothing a
reader would pick up: Spark's commit protocol only publishes a folder's files
once the write job commits. Bundles of several tables (a model plus its
metadata) write the metadata last; readers choose the newest run that has
committed metadata and read every part of that same run, so two runs are never
mixed.

The root is the folder named by ``spark.checkpoint.dir``. Only a local session
without that setting gets a private temporary folder.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

RUN_COLUMN = "run"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="menucast-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def store_root(spark: SparkSession) -> str:
    """Root folder of the table store."""
    return f"{shared_dir(spark)}/menucast"


def open_folder(path: str):
    """The file system of a path or URI and the path within it, for files that tasks write themselves.

    Spark's names for S3 mean the same store.
    """
    from pyarrow import fs

    scheme, colon, rest = path.partition("://")
    path = f"s3://{rest}" if scheme in ("s3a", "s3n") and colon else path
    return fs.FileSystem.from_uri(path if ":" in path.partition("/")[0] else f"file://{os.path.abspath(path)}")


def new_run_id() -> str:
    """A run id that sorts by start time and is unique across concurrent jobs."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def run_path(root: str, name: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{name}/{RUN_COLUMN}={run_id}"


def write_run(df: DataFrame, root: str, name: str, run_id: str, **options: str | int) -> str:
    """Write ``df`` as table ``name`` of run ``run_id``; fails if that run exists."""
    path = run_path(root, name, run_id)
    df.write.mode("errorifexists").options(**options).parquet(path)
    return path


def read_run(spark: SparkSession, root: str, name: str, run_id: str) -> DataFrame:
    return spark.read.parquet(run_path(root, name, run_id))


def latest_run(spark: SparkSession, root: str, name: str) -> str:
    """The newest committed run of table ``name``; its rows name the run."""
    try:
        runs = spark.read.parquet(f"{root.rstrip('/')}/{name}").select(F.col(RUN_COLUMN).cast("string"))
        newest = runs.agg(F.max(RUN_COLUMN)).collect()[0][0]
    except AnalysisException as err:
        # Either no run was ever begun, or none was committed; other faults are not a missing run.
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise FileNotFoundError(f"no committed run of {name} under {root}") from err
    if newest is None:
        raise FileNotFoundError(f"no committed run of {name} under {root}")
    return newest


def write_table(spark: SparkSession, df: DataFrame, name: str, **options: str | int) -> DataFrame:
    """Write a job's output table as a new run, with the given Parquet options, and return the stored rows."""
    root = store_root(spark)
    path = write_run(df, root, f"tables/{name}", new_run_id(), **options)
    return spark.read.parquet(path)
