"""Global 0-based ranks of distinct values without a single-partition sort.

``row_number()`` over an unpartitioned window moves every row to one task.
Here the distinct values are range-partitioned and numbered locally; the
per-partition counts (one row per partition) give each partition its offset.
Range bounds come from sampling, so the partitioned values are checkpointed
to the shared folder first: both branches, and any recomputation after a lost
executor, then see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from menucast.sources.store import shared_dir


def dense_ordinal(df: DataFrame, column: str, name: str = "ordinal",
                  partitions: int | None = None) -> DataFrame:
    """Distinct non-null values of ``column`` with their 0-based rank in ascending order."""
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = (
        df.select(column).where(F.col(column).isNotNull()).distinct()
        .repartitionByRange(n, column)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = values.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(column)) - 1)
    sizes = values.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a small, bounded window.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("bigint"),
        ),
    )
    return local.join(F.broadcast(offsets.select("_part", "_offset")), "_part").select(
        column, (F.col("_offset") + F.col("_local")).cast("int").alias(name))
