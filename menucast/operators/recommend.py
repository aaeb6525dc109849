"""Recommendations: each shopper gets the top items of their segment.

Requests are answered for all shoppers at once. Only ranks up to the cap of
10 can ever be served, so the ranking is cut to ``rank <= 10`` first; that
table has at most ``clusters x 10`` rows (times the copies of a repeated
catalog id) whatever the data size, which makes broadcasting it safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menucast.functions.numeric import MONEY_TOTAL, round_half_up_double

OK, INVALID, UNKNOWN_CUSTOMER = "ok", "invalid_request", "unknown_customer"
DEFAULT_TOP_N, MAX_TOP_N = 3, 10


def effective_top_n(top_n: Column, default: int = DEFAULT_TOP_N, cap: int = MAX_TOP_N) -> Column:
    return F.least(F.coalesce(top_n, F.lit(default)), F.lit(cap)).cast("int")


def validate_recommend_requests(requests: DataFrame) -> DataFrame:
    """Check each request row for a customer id and a usable list length."""
    eff = effective_top_n(F.col("top_n"))
    reason = (
        F.when(F.col("customer_id").isNull(), F.lit("missing_customer"))
        .when(eff < 1, F.lit("bad_top_n"))
    )
    return requests.select(
        "customer_id", "top_n", eff.alias("effective_top_n"),
        F.when(reason.isNull(), F.lit(OK)).otherwise(F.lit(INVALID)).alias("status"),
        reason.alias("reason"),
    )


def servable_ranking(ranking: DataFrame, cap: int = MAX_TOP_N) -> DataFrame:
    """The ranking rows that any request can reach, with display defaults applied."""
    return ranking.where(F.col("cluster_rank") <= cap).select(
        "cluster", "cluster_rank", "item_id",
        F.coalesce(F.col("title"), F.concat(F.lit("Food Item "), F.col("item_id").cast("string"))).alias("title"),
        F.coalesce(F.col("price"), F.lit(0).cast("decimal(18,2)")).alias("price"),
        F.coalesce(F.col("time_of_day"), F.lit("Any")).alias("time_of_day"),
        "popularity_score", "total_purchases", "unique_users",
    )


def recommend(requests: DataFrame, segments: DataFrame, ranking: DataFrame) -> DataFrame:
    """One row per recommended item of each valid, known request.

    Requests are distinct ``(customer_id, top_n)``; ids match segment user ids
    exactly. Every shopper of a segment gets the same list.
    """
    eff = effective_top_n(F.col("top_n"))
    req = requests.where(F.col("customer_id").isNotNull()).select("customer_id", "top_n").distinct()
    req = req.withColumn("effective_top_n", eff).where(F.col("effective_top_n") >= 1)
    known = req.join(segments.select(F.col("user_id").alias("customer_id"), "cluster"), "customer_id")
    top = F.broadcast(servable_ranking(ranking))
    rows = known.join(top, (known["cluster"] == top["cluster"]) & (top["cluster_rank"] <= known["effective_top_n"]))
    return rows.select(
        "customer_id", "top_n", "effective_top_n", known["cluster"].alias("cluster"), "cluster_rank",
        "item_id", "title", "price", "time_of_day", "popularity_score", "total_purchases", "unique_users",
    )


def recommendation_report(requests: DataFrame, segments: DataFrame, ranking: DataFrame,
                          activity: DataFrame) -> DataFrame:
    """Answer every distinct request with a list summary and recent activity.

    One plan: requests left-join their segment, the servable ranking of that
    segment up to their list length, and the activity summary, then collapse
    to one row per request. The score total is exact: ``(7p + 3u) / 10``.
    """
    req = requests.select("customer_id", "top_n").distinct().withColumn(
        "effective_top_n", effective_top_n(F.col("top_n")))
    seg = segments.select(F.col("user_id").alias("customer_id"), F.col("cluster").alias("cluster_id"))
    with_seg = req.join(seg, "customer_id", "left")
    status = (
        F.when(F.col("customer_id").isNull() | (F.col("effective_top_n") < 1), F.lit(INVALID))
        .when(F.col("cluster_id").isNull(), F.lit(UNKNOWN_CUSTOMER))
        .otherwise(F.lit(OK))
    )
    with_seg = with_seg.withColumn("status", status)
    top = F.broadcast(servable_ranking(ranking).select(
        F.col("cluster").alias("r_cluster"), "cluster_rank", "price", "total_purchases", "unique_users"))
    listed = with_seg.join(
        top,
        (F.col("status") == F.lit(OK)) & (F.col("cluster_id") == F.col("r_cluster"))
        & (F.col("cluster_rank") <= F.col("effective_top_n")),
        "left",
    )
    score10 = F.lit(7) * F.col("total_purchases") + F.lit(3) * F.col("unique_users")
    summary = listed.groupBy("customer_id", "top_n", "effective_top_n", "status", "cluster_id").agg(
        F.count("cluster_rank").alias("n"),
        (F.sum("price").cast("double") / F.count("price")).alias("avg_price"),
        F.sum(score10).alias("score10"),
    )
    act = activity.select(
        F.col("user_id").alias("customer_id"), F.lit(True).alias("matched"),
        "unique_items_purchased", "total_spent", "last_purchase_date")
    out = summary.join(act, "customer_id", "left")
    is_ok = F.col("status") == F.lit(OK)
    return out.select(
        "customer_id", "top_n", "effective_top_n", "status",
        F.when(is_ok, F.col("cluster_id")).alias("cluster_id"),
        F.when(is_ok, F.col("n")).alias("total_recommendations"),
        F.when(is_ok, F.coalesce(round_half_up_double(F.col("avg_price"), 2), F.lit(0.0))).alias("avg_predicted_price"),
        F.when(is_ok, F.round(F.coalesce(F.col("score10"), F.lit(0)).cast(MONEY_TOTAL) / F.lit(10), 2))
        .cast("double").alias("total_popularity_score"),
        F.when(is_ok, F.concat(F.lit("Cluster "), F.col("cluster_id").cast("string"))).alias("user_segment"),
        F.when(is_ok, F.when(F.col("n") >= F.col("effective_top_n"), F.lit("High")).otherwise(F.lit("Medium")))
        .alias("confidence"),
        F.coalesce(F.col("matched"), F.lit(False)).alias("data_available"),
        "unique_items_purchased", "total_spent", "last_purchase_date",
    )


def recommend_all(segments: DataFrame, ranking: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """The default list for every segmented shopper in one batch."""
    top = F.broadcast(servable_ranking(ranking, cap=top_n))
    return segments.select("user_id", "cluster").join(top, "cluster").select(
        "user_id", "cluster", "cluster_rank", "item_id", "title", "price", "time_of_day", "popularity_score")


def recommendation_documents(report: DataFrame, recs: DataFrame, activity: DataFrame,
                             metadata: DataFrame) -> DataFrame:
    """One nested document per report row: the list, summary, insights and model metadata.

    Lists hold at most ten entries per request, so gathering them per request
    is bounded.
    """
    lists = recs.groupBy("customer_id", "top_n").agg(F.sort_array(F.collect_list(F.struct(
        "cluster_rank", "item_id", "title", F.col("price").cast("double").alias("price"),
        "time_of_day", "popularity_score", "total_purchases", "unique_users"))).alias("recommendations"))
    lists = lists.select(F.col("customer_id").alias("l_customer"), F.col("top_n").alias("l_top_n"),
                         "recommendations")
    joined = report.join(
        lists,
        (report["customer_id"] == lists["l_customer"]) & report["top_n"].eqNullSafe(lists["l_top_n"]),
        "left",
    )
    act = activity.select(F.col("user_id").alias("a_customer"), "total_quantity", "avg_item_price",
                          "age_group", "area", "gender", "country", "total_orders")
    joined = joined.join(act, joined["customer_id"] == act["a_customer"], "left")
    # One metadata row: its values enter as scalar subqueries, not as a join.
    joined = joined.withColumns({
        "model_version": metadata.select(F.max("version")).scalar(),
        "model_trained_at": metadata.select(F.max("trained_at")).scalar(),
        "clusters": metadata.select(F.max("k")).scalar(),
    })
    is_ok = F.col("status") == F.lit(OK)
    document = F.struct(
        "customer_id", "top_n", "effective_top_n", "status",
        F.when(is_ok, F.coalesce(F.col("recommendations"), F.array())).alias("recommendations"),
        F.struct("cluster_id", "user_segment", "total_recommendations", "avg_predicted_price",
                 "total_popularity_score", "confidence").alias("summary"),
        F.struct("data_available", "unique_items_purchased",
                 F.col("total_spent").cast("double").alias("total_spent"),
                 "total_quantity", "avg_item_price",
                 "last_purchase_date", "age_group", "area", "gender", "country", "total_orders").alias("insights"),
        F.struct("model_version", F.col("model_trained_at").alias("trained_at"), "clusters").alias("metadata"),
    )
    return joined.select("customer_id", "top_n", document.alias("document"))
