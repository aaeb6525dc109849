"""Shopper jobs: features, segment training and serving, recommendations, checks.

Each job reads the input tables of ``data_dir`` with their declared schemas
and returns one DataFrame. Training writes the whole segment bundle; serving
loads the newest committed bundle of the same input folder.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menucast.functions.time import utc_timestamp
from menucast.operators import approx as A
from menucast.operators import customers as C
from menucast.operators import explore as X
from menucast.operators import demand as D
from menucast.operators import recommend as R
from menucast.operators import segments as S
from menucast.operators.personal import personal_recommendations
from menucast.operators.revenue import place_revenue
from menucast.operators.visits import shopping_visits
from menucast.plans.common import ACTIVITY_LOOKBACK_DAYS, REPORT_AS_OF, bundle_path
from menucast.plans.demand_jobs import stored_models, write_json_documents
from menucast.sources.models import SegmentBundle, load_segment_bundle, save_segment_bundle
from menucast.sources.store import shared_dir, write_table
from menucast.sources.tables import Tables

# Shopper events from here on are held out, or belong to new shoppers.
BACKTEST_CUTOFF = dt.datetime(2024, 10, 7)
K, SEED, STARTS, MAX_ITER = S.DEFAULT_K, S.DEFAULT_SEED, S.DEFAULT_STARTS, S.DEFAULT_MAX_ITER


@dataclass
class Features:
    """The feature tables of one input folder, built lazily."""

    clean: DataFrame
    catalog: DataFrame
    codes: DataFrame
    profiles: DataFrame
    matrix: DataFrame
    items: DataFrame
    cells: DataFrame
    scaling: DataFrame
    scaled: DataFrame
    users: Column
    size: Column

    def vectors(self) -> DataFrame:
        return C.feature_vectors(self.scaled, self.size)


def features(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> Features:
    """Build the feature tables; the reused ones are checkpointed once.

    The matrix and the long feature cells each feed several later steps
    (item ranks, counts, moments, scaled values, vectors); checkpointing them
    to the shared folder computes each once and cuts their lineage, so a
    lost executor recomputes from the checkpoint rather than from the raw
    events.
    """
    shared_dir(spark)
    t = Tables(spark, data_dir)
    clean = C.clean_events(t.user_events) if clean is None else clean
    codes = C.category_codes(clean).checkpoint(eager=True)
    profiles = C.user_profiles(clean, codes)
    matrix = C.user_item_matrix(clean).checkpoint(eager=True)
    items = C.item_features(matrix)
    cells = C.feature_cells(profiles, matrix, items).checkpoint(eager=True)
    # Every profiled shopper has exactly one row of feature 0.
    users = F.lit(cells.where(F.col("feature_idx") == 0).count())
    scaling = C.feature_scaling(cells, users)
    size = F.lit(C.ITEM_FEATURE_OFFSET + items.count())
    return Features(
        clean=clean, catalog=C.catalog_day_parts(t.menu_catalog), codes=codes, profiles=profiles,
        matrix=matrix, items=items, cells=cells, scaling=scaling,
        scaled=C.scaled_features(cells, scaling), users=users, size=size,
    )


def catalog_day_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced catalog items with their day part."""
    return C.catalog_day_parts(Tables(spark, data_dir).menu_catalog)


def clean_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid purchases with defaults and spend, written as the training input."""
    return write_table(spark, C.clean_events(Tables(spark, data_dir).user_events), "clean_events")


def category_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted-label dictionaries of the four profile fields, written to the store."""
    clean = C.clean_events(Tables(spark, data_dir).user_events)
    return write_table(spark, C.category_codes(clean), "category_codes")


def user_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One coded profile per shopper."""
    shared_dir(spark)
    clean = C.clean_events(Tables(spark, data_dir).user_events)
    return C.user_profiles(clean, C.category_codes(clean).checkpoint(eager=True))


def user_item_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero cells of the shopper-by-item quantity matrix."""
    return C.user_item_matrix(C.clean_events(Tables(spark, data_dir).user_events))


def item_details_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced catalog items with popularity, written to the store."""
    t = Tables(spark, data_dir)
    details = C.item_details(C.catalog_day_parts(t.menu_catalog), C.clean_events(t.user_events))
    return write_table(spark, details, "item_details")


def scaled_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized feature cells; the per-feature mean and scale go to the store."""
    f = features(spark, data_dir)
    write_table(spark, f.scaling, "feature_scaling")
    return f.scaled


def feature_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sparse scaled feature vector per shopper."""
    return features(spark, data_dir).vectors()


def user_item_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shopper-by-item matrix as one wide zero-filled row per shopper."""
    matrix = C.user_item_matrix(C.clean_events(Tables(spark, data_dir).user_events))
    items = [r[0] for r in matrix.select("item_id").distinct().orderBy("item_id").collect()]
    return C.user_item_pivot(matrix, items)


def recent_user_activity_job(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Each shopper's last thirty days of raw purchase events."""
    return C.recent_user_activity(Tables(spark, data_dir).user_events, as_of, ACTIVITY_LOOKBACK_DAYS)


def recommend_request_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and list-length checks of every recommendation request row."""
    return R.validate_recommend_requests(Tables(spark, data_dir).recommend_requests)


def _fit(vectors: DataFrame) -> S.SegmentFit:
    return S.fit_segments(vectors, k=K, seed=SEED, starts=STARTS, max_iter=MAX_ITER)


def fit_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means centres with their sizes and the total cost, written to the store."""
    f = features(spark, data_dir)
    fit = _fit(f.vectors().checkpoint(eager=True))
    return write_table(spark, fit.centres, "segment_centres")


def train_customer_segments(spark: SparkSession, data_dir: str, before: dt.datetime | None = None) -> str:
    """Train the segments and store the whole bundle; returns the bundle path.

    With ``before``, only events before that moment (UTC) are used, and the
    bundle is kept apart from the one over all events.
    """
    trained_at = dt.datetime.now(dt.timezone.utc)
    # Training reads the clean events it writes, so the stored table is exactly its input.
    events = C.clean_events(Tables(spark, data_dir).user_events)
    if before:
        events = events.where(F.col("event_time") < utc_timestamp(before))
    clean = write_table(spark, events, "clean_events")
    f = features(spark, data_dir, clean)
    vectors = f.vectors().checkpoint(eager=True)
    fit = _fit(vectors)
    details = C.item_details(f.catalog, f.clean).checkpoint(eager=True)
    ranking = S.segment_item_ranking(f.clean, fit.assignments, details)
    scaling = f.scaling.join(f.items, "feature_idx", "left").select("feature_idx", "item_id", "mean", "scale")
    path = segment_path(spark, data_dir, before)
    counts = fit.assignments.agg(F.count(F.lit(1))).collect()[0][0]
    items = details.agg(F.count(F.lit(1))).collect()[0][0]
    save_segment_bundle(
        path, fit.model,
        {
            "scaling": scaling, "codes": f.codes, "item_details": details,
            "assignments": fit.assignments, "ranking": ranking,
            "centres": fit.centres.join(fit.label_map, "cluster"),
        },
        trained_at, k=K, seed=SEED, starts=STARTS, max_iter=MAX_ITER, cost=fit.cost,
        users=int(counts), items=int(items),
    )
    return path


def train_customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store the segment bundle; the shopper-to-cluster map, read back."""
    path = train_customer_segments(spark, data_dir)
    return load_segment_bundle(spark, path).assignments


def segment_path(spark: SparkSession, data_dir: str, before: dt.datetime | None = None) -> str:
    return bundle_path(spark, f"segments_before_{before:%Y%m%dT%H%M%S}" if before else "segments", data_dir)


def stored_segments(spark: SparkSession, data_dir: str, before: dt.datetime | None = None) -> SegmentBundle:
    """The newest stored segment bundle of ``data_dir``, training one if none exists."""
    path = segment_path(spark, data_dir, before)
    try:
        return load_segment_bundle(spark, path)
    except FileNotFoundError:
        pass
    train_customer_segments(spark, data_dir, before)
    return load_segment_bundle(spark, path)


def stored_space_vectors(clean: DataFrame, bundle: SegmentBundle) -> DataFrame:
    """Feature vectors of the shoppers of ``clean`` with the bundle's codes, items and scales."""
    scaled = C.stored_space_cells(clean, bundle.codes, bundle.scaling).checkpoint(eager=True)
    return C.feature_vectors(scaled, bundle.scaling.agg(F.count(F.lit(1))).scalar())


def assign_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest stored centre for every shopper, in the feature space the centres were trained in."""
    bundle = stored_segments(spark, data_dir)
    clean = C.clean_events(Tables(spark, data_dir).user_events)
    return S.assign_segments(stored_space_vectors(clean, bundle), bundle.centres)


def _top_items(ranking: DataFrame, top: int) -> DataFrame:
    """The leading items of each cluster; a repeated catalog id counts once."""
    return ranking.where(F.col("cluster_rank") <= top).select("cluster", "cluster_rank", "item_id").distinct()


def recommendation_backtest_job(spark: SparkSession, data_dir: str, cutoff: dt.datetime = BACKTEST_CUTOFF,
                                top: int = 3) -> DataFrame:
    """How many of a segment's top items its shoppers bought after ``cutoff``, beside the overall bestsellers."""
    bundle = stored_segments(spark, data_dir, cutoff)
    clean = C.clean_events(Tables(spark, data_dir).user_events)
    start = utc_timestamp(cutoff)
    together = S.segment_item_ranking(clean.where(F.col("event_time") < start),
                                      bundle.assignments.withColumn("cluster", F.lit(0)), bundle.item_details)
    hit = _top_items(bundle.ranking, top).select("cluster", "item_id", F.lit(1).alias("hit"))
    baseline = _top_items(together, top).select("item_id", F.lit(1).alias("baseline"))
    bought = clean.where((F.col("event_time") >= start) & F.col("item_id").isNotNull()).select("user_id", "item_id").distinct()
    return (bought.join(bundle.assignments, "user_id").join(hit, ["cluster", "item_id"], "left").join(baseline, "item_id", "left")
            .groupBy("user_id", "cluster").agg(F.count(F.lit(1)).alias("items_bought"), F.count("hit").alias("hits"),
                                               F.count("baseline").alias("baseline_hits")))


def score_new_shoppers_job(spark: SparkSession, data_dir: str, cutoff: dt.datetime = BACKTEST_CUTOFF, top: int = 3) -> DataFrame:
    """Segment and top items of shoppers who first appear after training, from the stored bundle."""
    bundle = stored_segments(spark, data_dir, cutoff)
    later = C.clean_events(Tables(spark, data_dir).user_events).where(F.col("event_time") >= utc_timestamp(cutoff))
    new = later.where(F.col("user_id").isNotNull()).join(bundle.assignments, "user_id", "left_anti").checkpoint(eager=True)
    clusters = S.assign_segments(stored_space_vectors(new, bundle), bundle.centres)
    lacking = sum((F.col(f"{c}_code").isNull().cast("int") for c in C.PROFILE_FIELDS), F.lit(0))
    labels = C.user_profiles(new, bundle.codes).select("user_id", lacking.alias("unseen_labels"))
    unseen = (new.select("user_id", "item_id").where(F.col("item_id").isNotNull()).distinct()
              .join(bundle.scaling.where(F.col("item_id").isNotNull()), "item_id", "left_anti")
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("unseen_items")))
    lists = _top_items(bundle.ranking, top).groupBy("cluster").agg(
        F.sort_array(F.collect_list(F.struct("cluster_rank", "item_id")))["item_id"].alias("recommended_items"))
    return clusters.join(lists, "cluster", "left").join(unseen, "user_id", "left").join(labels, "user_id").select(
        "user_id", "cluster", F.coalesce("recommended_items", F.array().cast("array<bigint>")).alias("recommended_items"),
        F.coalesce("unseen_items", F.lit(0).cast("bigint")).alias("unseen_items"), "unseen_labels")


def trained_segment_item_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item ranking of each trained segment, as stored in the bundle."""
    return stored_segments(spark, data_dir).ranking


def serve_recommendations_job(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Answer all recommendation requests from the stored bundle; writes the report."""
    t = Tables(spark, data_dir)
    bundle = stored_segments(spark, data_dir)
    activity = C.recent_user_activity(t.user_events, as_of, ACTIVITY_LOOKBACK_DAYS)
    report = R.recommendation_report(t.recommend_requests, bundle.assignments, bundle.ranking, activity)
    return write_table(spark, report, "recommendation_report")


def recommend_all_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default three recommendations for every trained shopper, written to the store."""
    bundle = stored_segments(spark, data_dir)
    return write_table(spark, R.recommend_all(bundle.assignments, bundle.ranking), "recommendations")


def personal_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three items for each shopper by what similar shoppers bought, written to the store."""
    shared_dir(spark)
    t = Tables(spark, data_dir)
    matrix = C.user_item_matrix(C.clean_events(t.user_events))
    return write_table(spark, personal_recommendations(matrix, C.catalog_day_parts(t.menu_catalog)), "personal_recommendations")


def shopper_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new shoppers came back in later months."""
    shared_dir(spark)
    return C.shopper_retention(C.clean_events(Tables(spark, data_dir).user_events))


def shopping_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shopper's visits: purchases less than three hours apart, with their length and spend."""
    return shopping_visits(C.clean_events(Tables(spark, data_dir).user_events))


def place_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly revenue of each place, with fulfilled lines at the price their item last sold for."""
    t = Tables(spark, data_dir)
    lines = D.checked_order_lines(t.shop_orders, t.order_items, t.places).where(F.col("reason").isNull() & F.col("fulfilled"))
    return place_revenue(lines, C.clean_events(t.user_events))


def segment_model_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the bundle, load it back, and report each part's size."""
    path = train_customer_segments(spark, data_dir)
    b = load_segment_bundle(spark, path)
    parts = {"scaling": b.scaling, "codes": b.codes, "item_details": b.item_details,
             "assignments": b.assignments, "ranking": b.ranking, "centres": b.centres}
    sizes = None
    for name, df in parts.items():
        row = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("part"), "rows")
        sizes = row if sizes is None else sizes.unionByName(row)
    meta = b.metadata.first()
    return sizes.select(
        "part", "rows",
        F.lit(meta["version"]).alias("version"),
        *[F.lit(meta[c]).alias(c) for c in ("k", "seed", "users", "items", "cost")],
        F.lit(len(b.model.clusterCenters())).alias("model_centres"),
    )


def export_recommendation_documents_job(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """One nested JSON document per recommendation request, written as JSON lines."""
    t = Tables(spark, data_dir)
    bundle = stored_segments(spark, data_dir)
    activity = C.recent_user_activity(t.user_events, as_of, ACTIVITY_LOOKBACK_DAYS)
    report = R.recommendation_report(t.recommend_requests, bundle.assignments, bundle.ranking, activity)
    recs = R.recommend(t.recommend_requests, bundle.assignments, bundle.ranking)
    docs = R.recommendation_documents(report, recs, activity, bundle.metadata)
    return write_json_documents(spark, docs, "recommendation_documents")


def segment_training_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sizes the segment training stage reports, in one row."""
    t = Tables(spark, data_dir)
    # One row per shopper and item, either may be null; shopper counts span all items.
    pairs = C.clean_events(t.user_events).groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("events"))
    cell = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    sizes = pairs.agg(
        F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(cell, F.col("item_id"))).alias("matrix_items"),
        F.count_if(cell).alias("matrix_cells"),
    )
    return sizes.select(
        "events", "users", "matrix_items",
        (F.lit(C.ITEM_FEATURE_OFFSET) + F.col("matrix_items")).alias("features"),
        C.catalog_day_parts(t.menu_catalog).agg(F.count(F.lit(1))).scalar().alias("catalog_items"),
        "matrix_cells",
    )


def event_data_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of purchase events failing each check."""
    t = Tables(spark, data_dir)
    return X.event_data_quality(t.user_events, t.menu_catalog)


def catalog_data_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of catalog rows failing each check."""
    return X.catalog_data_quality(Tables(spark, data_dir).menu_catalog)


def health_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many demand models, shoppers and items the stored bundles hold, whatever has arrived since they were trained."""
    bundle = stored_segments(spark, data_dir)
    loaded = stored_models(spark, data_dir).agg(F.count_if(F.col("status") == "ok").alias("models_loaded"))
    return loaded.select(
        "models_loaded",
        bundle.assignments.agg(F.count(F.lit(1))).scalar().alias("total_users"),
        bundle.item_details.agg(F.count(F.lit(1))).scalar().alias("total_items"),
    )


def approx_item_unique_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact purchase totals and estimated distinct buyers per item."""
    return A.approx_item_unique_users(C.clean_events(Tables(spark, data_dir).user_events))


def approx_active_users_job(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Recent event count and estimated distinct active shoppers."""
    return A.approx_active_users(Tables(spark, data_dir).user_events, as_of, ACTIVITY_LOOKBACK_DAYS)
