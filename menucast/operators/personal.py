"""Personal recommendations from what shoppers with the same purchases bought.

Two items are similar if many of their buyers are the same. A shopper's score for an
item is the sum of its similarities to everything they bought, which is one
product of the shopper-by-item matrix with the similarity matrix. Shoppers stay
spread over the cluster and multiply their rows block by block. The similarities go to every
task, for as many items at once as fit a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MATRIX_CELLS = 8_000_000
SCORE_DIGITS = 6


def item_similarities(baskets: DataFrame) -> DataFrame:
    """item_id, other_id and ``similarity``: shared buyers over the root of the product of both items' buyers.

    ``baskets`` holds each different set of items and its number of shoppers, so pairs are formed once per set.
    """
    buyers = baskets.select(F.explode("items").alias("item_id"), "shoppers").groupBy("item_id").agg(F.sum("shoppers").alias("buyers"))
    one = baskets.select("items", "shoppers", F.explode("items").alias("item_id"))
    shared = one.select("item_id", F.explode("items").alias("other_id"), "shoppers").where("item_id != other_id").groupBy("item_id", "other_id").agg(
        F.sum("shoppers").alias("shared"))
    both = F.sqrt(F.col("buyers").cast("double") * F.col("other_buyers").cast("double"))
    return shared.join(buyers, "item_id").join(buyers.toDF("other_id", "other_buyers"), "other_id").select(
        "item_id", "other_id", (F.col("shared") / both).alias("similarity"))


def personal_recommendations(matrix: DataFrame, catalog: DataFrame, top: int = 3, matrix_cells: int = MATRIX_CELLS) -> DataFrame:
    """The ``top`` best items of ``catalog`` (item_id) for each shopper of ``matrix`` (user_id, item_id) that they haven't bought.

    Ranked by score, then item_id; only scores above 0. Items outside the catalog count as bought but are never recommended.
    """
    bought = matrix.groupBy("user_id").agg(F.sort_array(F.collect_set("item_id")).alias("items")).checkpoint()
    baskets = bought.groupBy("items").agg(F.count(F.lit(1)).alias("shoppers"))
    offered = catalog.select("item_id").where("item_id is not null").distinct()
    similar = item_similarities(baskets).join(offered, "item_id").checkpoint()
    known = np.sort(similar.select("other_id").distinct().toArrow()["other_id"].to_numpy())
    candidates = np.sort(similar.select("item_id").distinct().toArrow()["item_id"].to_numpy())
    width = max(1, matrix_cells // max(1, len(known)))
    found = similar.sparkSession.createDataFrame([], "user_id string, item_id long, score double")
    for start in range(0, len(candidates), width):
        block = candidates[start:start + width]
        cells = similar.where(F.col("item_id").between(int(block[0]), int(block[-1]))).toArrow()
        weights = np.zeros((len(known), len(block)))
        weights[np.searchsorted(known, cells["other_id"]), np.searchsorted(block, cells["item_id"])] = cells["similarity"]
        found = found.unionByName(bought.mapInArrow(best_items(known, block, weights, top, matrix_cells), found.schema))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    return found.withColumn("item_rank", F.row_number().over(order)).where(F.col("item_rank") <= top).select("user_id", "item_rank", "item_id", "score")


def best_items(known: np.ndarray, block: np.ndarray, weights: np.ndarray, top: int, matrix_cells: int):
    """A task that scores the items of ``block`` for every shopper and keeps the best ones."""
    shoppers = max(1, matrix_cells // (len(known) + len(block)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, shoppers):
                rows = batch.slice(start, shoppers)
                items = rows.column("items")
                owner = np.repeat(np.arange(rows.num_rows), items.value_lengths())
                item = items.flatten().to_numpy()
                has = np.zeros((rows.num_rows, len(known)))
                at = np.minimum(np.searchsorted(known, item), len(known) - 1)
                real = known[at] == item  # an item that shares no shopper with any other has no similarities
                has[owner[real], at[real]] = 1
                scores = np.round(has @ weights, SCORE_DIGITS)
                at = np.minimum(np.searchsorted(block, item), len(block) - 1)
                mine = block[at] == item
                scores[owner[mine], at[mine]] = 0
                best = np.argsort(-scores, axis=1, kind="stable")[:, :top]
                value = np.take_along_axis(scores, best, axis=1)
                row, place = np.nonzero(value > 0)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("user_id").take(pa.array(row)), pa.array(block[best[row, place]]), pa.array(value[row, place])],
                    ["user_id", "item_id", "score"])

    return score
