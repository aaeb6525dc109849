"""Shopper segments: k-means on the sparse feature vectors, and item rankings.

MLlib's k-means|| chooses the first centres of each start. All starts then improve
together, one pass over the shoppers at a time. Centres stay in files between passes:
tasks read them from there, so Spark's driver only gets a few numbers per cluster.
The start with the lowest within-cluster sum of squares is kept. Cluster numbers are then
made independent of the starts by renumbering clusters in ascending order of
their smallest member id. Centres, sizes and costs are recomputed from the
final assignment with Spark aggregations; assignment to given centres is a
JVM-side expression over each shopper's sparse entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from menucast.sources.store import new_run_id, open_folder, store_root, write_run

DEFAULT_K, DEFAULT_SEED, DEFAULT_STARTS, DEFAULT_MAX_ITER = 8, 42, 10, 300
# Multiples of 2^-24 add up exactly to sums of 5e8, in whatever order tasks deliver them.
STEPS_PER_UNIT = float(1 << 24)
# Rows of a centre table that are no feature: how many shoppers chose the centre, and their squared distances to the one before.
MEMBERS, COST = -1, -2
CENTRE_ROWS = "start int, cluster int, feature_idx int, value double"
# Entries of shopper vectors that are compared with the centres at once; what is computed for them stays in a core's cache.
BLOCK_ENTRIES = 16_384

ML_VECTORS = StructType([StructField("user_id", StringType()), StructField("features", VectorUDT())])


def as_ml_vectors(vectors: DataFrame) -> DataFrame:
    """``(user_id, size, indices, values)`` rows as MLlib sparse vectors.

    Values are rounded to 24 binary places: the means of unchanged clusters then stay
    equal to the last bit, and k-means sees that no centre moves.
    """
    return store_ml_vectors(vectors.withColumn("values", F.transform("values", lambda v: F.rint(v * STEPS_PER_UNIT) / STEPS_PER_UNIT)))


def store_ml_vectors(vectors: DataFrame) -> DataFrame:
    """Write the fields of sparse vectors (type 0) as a table and read it back under MLlib's vector type.

    So no row passes through Python.
    """
    spark = vectors.sparkSession
    fields = F.struct(F.lit(0).cast("tinyint").alias("type"), "size", "indices", "values")
    path = write_run(vectors.select("user_id", fields.alias("features")), store_root(spark), "tables/segment_vectors", new_run_id())
    return spark.read.schema(ML_VECTORS).parquet(path)


def centre_rows(start: int, cluster: np.ndarray, feature: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*(pa.array(c.astype(np.int32)) for c in (np.full(len(cluster), start), cluster, feature)), pa.array(value)],
                                      ["start", "cluster", "feature_idx", "value"])


def read_centres(path: str, starts: list[int], k: int, size: int) -> dict[int, np.ndarray]:
    """The centres of some starts from a stored centre table, one column per cluster; absent clusters are infinitely far away."""
    import pyarrow.parquet as pq

    store, folder = open_folder(path)
    rows = pq.read_table(folder, filesystem=store, partitioning=None, filters=[("start", "in", starts), ("feature_idx", ">=", MEMBERS)])
    start, cluster, feature, value = (rows[c].to_numpy() for c in ("start", "cluster", "feature_idx", "value"))
    found = {}
    for s in starts:
        mine = start == s
        centres = np.zeros((size, k))
        centres[:, np.setdiff1d(np.arange(k), cluster[mine])] = np.inf
        mine &= feature >= 0
        centres[feature[mine], cluster[mine]] = value[mine]
        found[s] = centres
    return found


def pack_vectors(vectors: DataFrame) -> DataFrame:
    """Blocks of about ``BLOCK_ENTRIES`` entries: how many each shopper has, and their features and values, as plain bytes.

    Every k-means pass sends all vectors to Python, which takes far longer for lists than for a few blocks.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths = np.asarray(pa.compute.list_value_length(batch.column("indices")), np.int32)
            feature, value = (batch.column(c).flatten().to_numpy() for c in ("indices", "values"))
            ends = np.cumsum(lengths, dtype=np.int64)
            firsts = np.flatnonzero(np.diff(ends // BLOCK_ENTRIES, prepend=-1))
            for first, end in zip(firsts, [*firsts[1:], len(lengths)], strict=True):
                entries = slice(ends[first] - lengths[first], ends[end - 1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([a.tobytes()], pa.binary()) for a in (lengths[first:end], feature[entries], value[entries])], ["lengths", "features", "values"])

    return vectors.select("indices", "values").mapInArrow(pack, "lengths binary, features binary, values binary")


def next_centres(blocks: DataFrame, path: str, starts: list[int], k: int, size: int) -> DataFrame:
    """One k-means pass: the means of the shoppers nearest to each centre stored at ``path``, as a centre table.

    ``blocks`` holds the shoppers as :func:`pack_vectors` gives them.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = read_centres(path, starts, k, size)
        clusters = {s: np.flatnonzero(np.isfinite(c[0])) for s, c in centres.items()}
        centres = {s: np.ascontiguousarray(c[:, clusters[s]]) for s, c in centres.items()}
        norms = {s: (c * c).sum(axis=0) for s, c in centres.items()}
        sums = {s: np.zeros(c.size) for s, c in centres.items()}
        members = {s: np.zeros(c.shape[1]) for s, c in centres.items()}
        costs = {s: np.zeros(c.shape[1]) for s, c in centres.items()}
        for block in (row for batch in batches for row in zip(*batch.columns, strict=True)):
            lengths, feature, value = (np.frombuffer(b.as_buffer(), t) for b, t in zip(block, (np.int32, np.int32, np.float64), strict=True))
            n = len(lengths)
            shopper = np.repeat(np.arange(n), lengths)
            filled = lengths > 0
            firsts = (np.cumsum(lengths) - lengths)[filled]
            norm = np.bincount(shopper, value * value, n)
            for s, c in centres.items():
                distance = np.tile(norms[s], (n, 1))
                if len(firsts):
                    products = c.take(feature, axis=0)
                    products *= value[:, None]
                    distance[filled] -= 2 * np.add.reduceat(products, firsts, axis=0)
                nearest = distance.argmin(axis=1)
                np.add.at(sums[s], feature * c.shape[1] + nearest[shopper], value)
                members[s] += np.bincount(nearest, minlength=c.shape[1])
                costs[s] += np.bincount(nearest, np.maximum(distance[np.arange(n), nearest] + norm, 0), c.shape[1])
        for s, c in centres.items():
            at = np.flatnonzero(sums[s])
            chosen = np.flatnonzero(members[s])
            yield centre_rows(s, clusters[s][np.concatenate([at % c.shape[1], chosen, chosen])],
                              np.concatenate([at // c.shape[1], np.full(len(chosen), MEMBERS), np.full(len(chosen), COST)]),
                              np.concatenate([sums[s][at], members[s][chosen], costs[s][chosen]]))

    sums = blocks.mapInArrow(add_up, CENTRE_ROWS).groupBy("start", "cluster", "feature_idx").agg(F.sum("value").alias("value"))
    count = F.max(F.when(F.col("feature_idx") == MEMBERS, F.col("value"))).over(Window.partitionBy("start", "cluster"))
    return sums.select("start", "cluster", "feature_idx", F.when(F.col("feature_idx") >= 0, F.col("value") / count).otherwise(F.col("value")).alias("value"))


def improve_centres(vectors: DataFrame, first: DataFrame, k: int, size: int, max_iter: int, tol: float) -> tuple[DataFrame, float]:
    """Repeat :func:`next_centres` for every start of ``first`` until none of its centres moves by more than ``tol``.

    Returns the centres (cluster, feature_idx, value) and the cost of the best start. A centre that no shopper chose stays where it is.
    """
    spark = vectors.sparkSession

    def store(centres: DataFrame) -> str:
        return write_run(centres, store_root(spark), "tables/segment_passes", new_run_id())

    def stored(path: str) -> DataFrame:
        return spark.read.schema(CENTRE_ROWS).parquet(path)  # a known schema saves a Spark job per pass

    path = store(first)
    active = sorted(r[0] for r in first.select("start").distinct().collect())
    blocks = pack_vectors(vectors).persist(StorageLevel.MEMORY_AND_DISK)
    best: tuple[float, int, str] | None = None
    try:
        for done in range(1, max_iter + 1):
            old, new_path = stored(path), store(next_centres(blocks, path, active, k, size))
            new = stored(new_path)
            step = new.withColumn("new", F.lit(1)).unionByName(
                old.where(F.col("start").isin(active)).withColumn("value", -F.col("value")).withColumn("new", F.lit(0)))
            is_feature = F.col("feature_idx") >= 0
            moves = step.groupBy("start", "cluster", "feature_idx").agg(
                F.sum("value").alias("by"), F.max("new").alias("new"), F.sum(F.when(F.col("new") == 1, F.col("value"))).alias("value")).groupBy("start", "cluster").agg(
                F.coalesce(F.sum(F.when(is_feature, F.col("by") * F.col("by"))), F.lit(0.0)).alias("moved"), F.max("new").alias("new"),
                F.sum(F.when(F.col("feature_idx") == COST, F.col("value"))).alias("cost")).collect()
            left = [(r["start"], r["cluster"]) for r in moves if not r["new"]]
            if left:
                kept = spark.createDataFrame(left, "start int, cluster int")
                new_path = store(new.unionByName(old.where(F.col("feature_idx") != COST).join(F.broadcast(kept), ["start", "cluster"])))
            moving = {r["start"] for r in moves if r["new"] and r["moved"] > tol * tol}
            for s in active:
                if s not in moving or done == max_iter:
                    cost = sum(r["cost"] for r in moves if r["start"] == s and r["new"])
                    best = min(best or (cost, s, new_path), (cost, s, new_path))
            path, active = new_path, [s for s in active if s in moving]
            if not active:
                break
    finally:
        blocks.unpersist()
    cost, start, path = best
    return stored(path).where((F.col("start") == start) & (F.col("feature_idx") >= MEMBERS)).drop("start"), cost


@dataclass
class SegmentFit:
    """Result of :func:`fit_segments`: the MLlib model and the renumbered tables."""

    model: KMeansModel
    assignments: DataFrame  # user_id, cluster
    centres: DataFrame      # cluster, members, centre, cost
    cost: float
    label_map: DataFrame    # model_cluster, cluster


def fit_segments(
    vectors: DataFrame,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    starts: int = DEFAULT_STARTS,
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = 0.0,
    parallel_starts: int = 5,
) -> SegmentFit:
    """Cluster the shopper vectors with k-means and keep the best of ``starts`` fits.

    Start ``i`` uses seed ``seed + i``. ``tol = 0`` iterates until no centre
    moves (or ``max_iter``), so the centres are the means of the final
    assignment. The vectors are persisted once and shared by all starts;
    the first centres of ``parallel_starts`` starts are chosen by concurrent Spark jobs.
    """
    spark = vectors.sparkSession
    data = as_ml_vectors(vectors).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        def begin(i: int) -> pa.RecordBatch:
            centres = np.array(KMeans(k=k, seed=seed + i, maxIter=0, featuresCol="features").fit(data).clusterCenters())
            cluster, feature = np.nonzero(centres)
            every = np.arange(len(centres))
            return centre_rows(i, np.append(cluster, every), np.append(feature, np.full(len(every), MEMBERS)),
                               np.append(centres[cluster, feature], np.zeros(len(every))))

        with ThreadPoolExecutor(max_workers=max(1, parallel_starts)) as pool:
            first = spark.createDataFrame(pa.concat_tables(pa.Table.from_batches([b]) for b in pool.map(begin, range(starts))))
        size = vectors.agg(F.max("size")).collect()[0][0]
        entries = data.select(F.unwrap_udt("features").alias("f")).select("f.indices", "f.values")
        centres, best_cost = improve_centres(entries, first, k, size, max_iter, tol)
        # Every centre is a cluster of its own, which makes them an MLlib model.
        points = store_ml_vectors(centres.groupBy("cluster").agg(F.sort_array(F.collect_list(
            F.when(F.col("feature_idx") >= 0, F.struct("feature_idx", "value")))).alias("e")).select(
            F.col("cluster").cast("string").alias("user_id"), F.lit(size).alias("size"), F.col("e.feature_idx").alias("indices"), F.col("e.value").alias("values")))
        model = KMeans(k=k, seed=seed, initMode="random", maxIter=0, featuresCol="features").fit(points)
        raw = model.transform(data).select("user_id", F.col("prediction").cast("int").alias("model_cluster"))
        raw = raw.checkpoint(eager=True)
    finally:
        data.unpersist()
    label_map = renumber(raw)
    assignments = raw.join(F.broadcast(label_map), "model_cluster").select("user_id", "cluster")
    centres = cluster_centres(vectors, assignments)
    return SegmentFit(model=model, assignments=assignments, centres=centres,
                      cost=float(best_cost), label_map=label_map)


def renumber(raw: DataFrame) -> DataFrame:
    """Map model cluster ids to 0, 1, ... in ascending order of smallest member id."""
    firsts = raw.groupBy("model_cluster").agg(F.min("user_id").alias("first_user"))
    # At most k rows: the unpartitioned window is bounded by the number of clusters.
    return firsts.select(
        "model_cluster",
        (F.row_number().over(Window.orderBy("first_user")) - 1).cast("int").alias("cluster"),
    )


def cluster_centres(vectors: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per cluster: members, dense mean vector and the total within-cluster cost."""
    size = vectors.agg(F.max("size")).scalar()
    members = assignments.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"))
    entries = vectors.join(assignments, "user_id").select(
        "cluster", F.explode(F.arrays_zip("indices", "values")).alias("e"))
    # A zero for every feature of every cluster (k times the features) makes the sums dense.
    zeros = members.select("cluster", F.explode(F.sequence(F.lit(0), size.cast("int") - 1)).alias("idx"), F.lit(0.0).alias("v"))
    sums = entries.select("cluster", F.col("e.indices").alias("idx"), F.col("e.values").alias("v")).unionByName(zeros).groupBy(
        "cluster", "idx").agg(F.sum("v").alias("s"))
    ordered = sums.groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("idx", "s"))).alias("sums"))
    dense = members.join(ordered, "cluster").select(
        "cluster", "members", F.transform("sums", lambda e: e["s"] / F.col("members")).alias("centre"))
    # With every centre the exact mean of its members, the within-cluster sum
    # of squares is sum ||x||^2 - sum over clusters of members * ||c||^2.
    norm2 = F.aggregate("values", F.lit(0.0), lambda a, v: a + v * v)
    total = vectors.agg(F.sum(norm2)).scalar()
    explained = dense.agg(F.sum(F.col("members") * F.aggregate("centre", F.lit(0.0), lambda a, x: a + x * x))).scalar()
    cost = F.greatest(total - explained, F.lit(0.0))
    return dense.select("cluster", "members", "centre", cost.alias("cost"))


def assign_segments(vectors: DataFrame, centres: DataFrame, with_distance: bool = False) -> DataFrame:
    """Nearest centre for every shopper vector; ties go to the smaller cluster.

    ``||x - c||^2 = ||c||^2 + sum over the non-zero entries of (v^2 - 2 v c[i])``,
    so each shopper touches only its own entries. The centres enter as one
    scalar-subquery array of at most k rows.
    """
    table = centres.select(
        "cluster", "centre",
        F.aggregate("centre", F.lit(0.0), lambda a, x: a + x * x).alias("norm2"),
    )
    all_centres = table.select(F.collect_list(F.struct("cluster", "centre", "norm2"))).scalar()
    entries = F.arrays_zip("indices", "values")

    def distance(c: Column) -> Column:
        inner = F.aggregate(
            entries, F.lit(0.0),
            lambda a, e: a + e["values"] * (e["values"] - F.lit(2.0) * F.get(c["centre"], e["indices"])),
        )
        return F.struct((c["norm2"] + inner).alias("d"), c["cluster"].alias("cluster"))

    best = F.array_min(F.transform("all_centres", distance))
    out = vectors.withColumn("all_centres", all_centres).select("user_id", best.alias("b"))
    cols = ["user_id", F.col("b.cluster").alias("cluster")]
    if with_distance:
        cols.append(F.greatest(F.col("b.d"), F.lit(0.0)).alias("distance"))
    return out.select(*cols)


def segment_item_ranking(clean: DataFrame, segments: DataFrame, details: DataFrame) -> DataFrame:
    """Rank items within each segment by ``0.7 * purchases + 0.3 * buyers``.

    Ranks come from the integer ``7 * purchases + 3 * buyers`` (descending),
    then the item id, so float noise never splits a tie and no two items share
    a rank. Item details are left-joined afterwards; a repeated catalog id
    yields two rows with the same rank.
    """
    events = clean.where(F.col("item_id").isNotNull()).join(
        segments.select("user_id", "cluster"), "user_id")
    per_item = events.groupBy("cluster", "item_id").agg(
        F.sum("quantity").alias("total_purchases"),
        F.count_distinct("user_id").alias("unique_users"),
    )
    int_score = F.lit(7) * F.col("total_purchases") + F.lit(3) * F.col("unique_users")
    ranked = per_item.select(
        "cluster", "item_id", "total_purchases", "unique_users",
        (F.lit(0.7) * F.col("total_purchases") + F.lit(0.3) * F.col("unique_users")).alias("popularity_score"),
        F.row_number().over(Window.partitionBy("cluster").orderBy(int_score.desc(), F.col("item_id")))
        .cast("int").alias("cluster_rank"),
    )
    return ranked.join(details.select("item_id", "title", "price", "time_of_day"), "item_id", "left").select(
        "cluster", "item_id", "total_purchases", "unique_users", "popularity_score", "cluster_rank",
        "title", "price", "time_of_day",
    )
