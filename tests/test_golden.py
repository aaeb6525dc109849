"""Small hand-made cases for week edges, zero-fill, clipping, ties and defaults.

All rows here (places, orders, lines, catalog items, shoppers) are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from menucast.operators import customers as C
from menucast.operators import demand as D
from menucast.operators import explore as X
from menucast.operators import forecast as FC
from menucast.operators import recommend as R
from menucast.operators import segments as S
from menucast.sources import schemas

AS_OF = dt.datetime(2024, 1, 25)


@pytest.fixture(scope="module")
def demand_tables(spark):
    places = spark.createDataFrame([(10, "Ten", None, None), (20, "Twenty", None, None),
                                    (30, "Thirty", None, None)], schemas.PLACES)
    orders = spark.createDataFrame([
        (1, 1704103200, 10, "Completed"),   # Mon 2024-01-01 10:00
        (2, 1704671999, 10, "Completed"),   # Sun 2024-01-07 23:59:59
        (3, 1704672000, 10, "Completed"),   # Mon 2024-01-08 00:00
        (4, 1705924800, 20, "Completed"),   # Mon 2024-01-22 12:00
        (5, 1704790800, 99, "Completed"),   # Tue 2024-01-09, unknown place
    ], schemas.SHOP_ORDERS)
    items = spark.createDataFrame([
        (11, None, "a", 100, 1, "Fulfilled"), (12, None, "a", 100, 1, "Fulfilled"),
        (21, None, "a", 100, 2, "Fulfilled"), (22, None, "a", 100, 2, "Cancelled"),
        (31, None, "a", 100, 3, "Fulfilled"), (32, None, "b", None, 3, "Fulfilled"),
        (41, None, "c", 200, 4, "Fulfilled"),
        (51, None, "a", 100, 5, "Fulfilled"),
    ], schemas.ORDER_ITEMS)
    return orders, items, places


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_weekly_counts_use_the_order_monday(demand_tables):
    orders, items, places = demand_tables
    weekly = D.weekly_demand(D.order_lines(orders, items, places))
    assert _rows(weekly, "place_id", "item_id", "week_starting", "total_orders") == [
        (10, 100, dt.date(2024, 1, 1), 4), (10, 100, dt.date(2024, 1, 8), 1),
        (20, 200, dt.date(2024, 1, 22), 1)]
    fulfilled = D.weekly_demand(D.order_lines(orders, items, places), fulfilled_only=True)
    assert _rows(fulfilled, "week_starting", "total_orders")[0] == (dt.date(2024, 1, 1), 3)


def test_zero_fill_on_observed_and_calendar_spines(demand_tables):
    orders, items, places = demand_tables
    weekly = D.weekly_demand(D.order_lines(orders, items, places))
    observed = D.series_history(weekly)
    assert _rows(observed, "place_id", "counts") == [(10, [4, 1, 0]), (20, [0, 0, 1])]
    calendar = D.series_history(weekly, D.calendar_spine(dt.date(2024, 1, 1), dt.date(2024, 1, 22)))
    assert _rows(calendar, "place_id", "counts") == [(10, [4, 1, 0, 0]), (20, [0, 0, 0, 1])]
    dense = D.dense_weekly_demand(weekly)
    assert dense.groupBy().sum("total_orders").first()[0] == 6


def test_eligibility_counts_nonzero_weeks(demand_tables):
    orders, items, places = demand_tables
    hist = D.history(D.weekly_demand(D.order_lines(orders, items, places)))
    eligible = D.eligible_series(hist, min_observations=2)
    assert _rows(eligible, "place_id", "item_id", "nonzero_weeks", "training_data_points") == [(10, 100, 2, 3)]


def test_latest_week_uses_sunday_weeks_and_no_places_join(demand_tables):
    orders, items, _ = demand_tables
    latest = D.latest_week_demand(orders, items, AS_OF, weeks_back=4)
    assert _rows(latest, "place_id", "item_id", "current_weekly_orders", "latest_week") == [
        (10, 100, 2, "2024-W01"), (20, 200, 1, "2024-W03"), (99, 100, 1, "2024-W01")]


def test_week_labels_at_new_year(spark):
    orders = spark.createDataFrame([
        (1, 1703980800, 1, "x"),  # Sun 2023-12-31
        (2, 1704067200, 1, "x"),  # Mon 2024-01-01
        (3, 1704585600, 1, "x"),  # Sun 2024-01-07
    ], schemas.SHOP_ORDERS)
    assert _rows(D.order_week_labels(orders), "id", "week_label") == [
        (1, "2023-W53"), (2, "2024-W00"), (3, "2024-W01")]


def _model(spark, ar, state, last_level, key=(1, 1)):
    return spark.createDataFrame(
        [Row(place_id=key[0], item_id=key[1], ar=ar, ma=[], state=state, last_level=last_level, status="ok")],
        "place_id bigint, item_id bigint, ar array<double>, ma array<double>, state array<double>, "
        "last_level double, status string")


def test_ar1_forecast_from_stored_state(spark):
    # ARIMA(1,1,0), ar = 0.5, last levels 10 then 12: the state is 0.5 * (12 - 10).
    models = _model(spark, [0.5], [1.0], 12.0)
    out = FC.forecast_demand(models, AS_OF.date(), 3)
    assert _rows(out, "step", "forecast_date", "raw") == [
        (1, dt.date(2024, 2, 1), 13.0), (2, dt.date(2024, 2, 8), 13.5), (3, dt.date(2024, 2, 15), 13.75)]


def test_report_clips_each_step_before_summing(spark):
    # A pure moving state gives the levels -1.2, 2.5, 3.504 exactly as raw forecasts.
    models = _model(spark, [], [-1.2, 3.7, 1.004], 0.0)
    requests = spark.createDataFrame([(1, 1, 3), (2, 2, 3)], schemas.FORECAST_REQUESTS)
    latest = spark.createDataFrame([(1, 1, 4, "2024-W03")],
                                   "place_id bigint, item_id bigint, current_weekly_orders bigint, latest_week string")
    report = {r["place_id"]: r for r in FC.forecast_report(requests, models, latest).collect()}
    ok = report[1]
    assert (ok["status"], ok["total_predicted_period"], ok["average_predicted_weekly"]) == ("ok", 6.0, 2.0)
    assert (ok["difference"], ok["percentage_change"], ok["data_available"]) == (-2.0, -50.0, True)
    assert (report[2]["status"], report[2]["current_weekly_orders"], report[2]["data_available"]) == (
        "no_model", 0, False)
    none_current = FC.forecast_report(requests.where("place_id = 1"), models, latest.where("false")).first()
    assert (none_current["difference"], none_current["percentage_change"]) == (2.0, None)


def test_invalid_requests_are_reported(spark):
    models = _model(spark, [0.5], [1.0], 12.0, key=(0, 1))
    requests = spark.createDataFrame([(0, 1, None), (None, 1, 5), (0, 1, 0), (0, 1, 0)], schemas.FORECAST_REQUESTS)
    latest = spark.createDataFrame([], "place_id bigint, item_id bigint, current_weekly_orders bigint, latest_week string")
    rows = FC.forecast_report(requests, models, latest).collect()
    got = sorted((str(r["place_id"]), str(r["steps"]), r["effective_steps"], r["status"]) for r in rows)
    # Place 0 is a valid id; repeated requests collapse.
    assert got == [("0", "0", 0, "invalid_request"), ("0", "None", 12, "ok"), ("None", "5", 5, "invalid_request")]


def test_seasonal_decomposition_period_2(spark):
    weeks = [dt.date(2024, 1, 1) + dt.timedelta(days=7 * i) for i in range(12)]
    hist = spark.createDataFrame(
        [(1, 1, weeks, [1, 3, 2, 4, 3, 5, 4, 6, 5, 7, 6, 8])],
        "place_id bigint, item_id bigint, weeks array<date>, counts array<bigint>")
    rows = sorted(X.seasonal_decomposition(hist, period=2).collect(), key=lambda r: r["week_starting"])
    assert rows[0]["trend"] is None and rows[-1]["trend"] is None
    assert [r["trend"] for r in rows[1:-1]] == pytest.approx([2.25 + 0.5 * i for i in range(10)])
    assert [r["seasonal"] for r in rows] == pytest.approx([-0.75, 0.75] * 6)
    assert all(abs(r["resid"]) < 1e-12 for r in rows[1:-1])


def test_seasonal_decomposition_leaves_series_in_place(spark):
    """Series of different lengths are split in the task that holds them, without a shuffle."""
    weeks = [dt.date(2024, 1, 1) + dt.timedelta(days=7 * i) for i in range(9)]
    hist = spark.createDataFrame(
        [(1, i, weeks[:n], [(i * w) % 5 for w in range(n)]) for i, n in enumerate((9, 6, 5, 9, 7))],
        "place_id bigint, item_id bigint, weeks array<date>, counts array<bigint>")
    parts = X.seasonal_decomposition(hist, period=3)
    assert "Exchange" not in parts._jdf.queryExecution().executedPlan().toString()
    rows = parts.collect()
    assert {i: sum(r["item_id"] == i for r in rows) for i in range(5)} == {0: 9, 1: 6, 2: 0, 3: 9, 4: 7}
    for i in (0, 1, 3, 4):
        own = sorted((r for r in rows if r["item_id"] == i), key=lambda r: r["week_starting"])
        x = [r["observed"] for r in own]
        assert [r["trend"] for r in own] == [None, *(pytest.approx(sum(x[j - 1:j + 2]) / 3) for j in range(1, len(x) - 1)), None]
        assert sum(r["seasonal"] for r in own[:3]) == pytest.approx(0, abs=1e-12)


@pytest.fixture(scope="module")
def shop(spark):
    catalog = spark.createDataFrame([
        (1, "Soup", Decimal("4.00"), "USD", "2024-01-01T05:00:00Z"),
        (2, "Salad", Decimal("6.00"), "USD", "2024-01-01T12:00:00Z"),
        (3, "Sample", Decimal("0.00"), "USD", "2024-01-01T18:00:00Z"),
        (4, "Pie", Decimal("3.00"), "USD", "junk"),
        (5, "Tea", Decimal("2.00"), "USD", "2024-01-01T06:00:00+02:00"),
    ], schemas.MENU_CATALOG)

    def ev(user, item, qty, price, day, age):
        return (user, item, qty, Decimal(price), dt.datetime(*day), age, None, None, None, None)
    events = spark.createDataFrame([
        ev("u1", 1, 2, "4.00", (2024, 1, 10), "18-24"),
        ev("u1", 2, 1, "6.00", (2024, 1, 20), "18-24"),
        ev("u2", 1, 1, "4.00", (2024, 1, 5), None),
        ev("u2", 3, 5, "1.00", (2024, 1, 6), None),
        ev("u3", 2, 4, "6.00", (2023, 11, 1), "25-34"),
        ev("u3", 1, 0, "4.00", (2024, 1, 15), "25-34"),
    ], schemas.USER_EVENTS)
    segments = spark.createDataFrame([("u1", 0), ("u2", 0), ("u3", 1)], "user_id string, cluster int")
    return catalog, events, segments


def test_codes_profiles_and_details(shop):
    catalog, events, _ = shop
    clean = C.clean_events(events)
    codes = C.category_codes(clean).where("column = 'age_group'")
    assert _rows(codes, "label", "code") == [("18-24", 0), ("25-34", 1), ("Unknown", 2)]
    profiles = C.user_profiles(clean, C.category_codes(clean))
    assert _rows(profiles, "user_id", "total_spent") == [("u1", Decimal("14.00")), ("u2", Decimal("9.00")),
                                                         ("u3", Decimal("24.00"))]
    details = C.item_details(C.catalog_day_parts(catalog), clean)
    assert _rows(details, "item_id", "time_of_day", "total_purchases", "unique_users") == [
        (1, "Morning", 3, 2), (2, "Afternoon", 5, 2), (4, "Unknown", 0, 0), (5, "Night", 0, 0)]


def test_ranking_and_recommendations(spark, shop):
    catalog, events, segments = shop
    clean = C.clean_events(events)
    details = C.item_details(C.catalog_day_parts(catalog), clean)
    ranking = S.segment_item_ranking(clean, segments, details)
    assert _rows(ranking, "cluster", "cluster_rank", "item_id") == [(0, 1, 3), (0, 2, 1), (0, 3, 2), (1, 1, 2)]
    scores = {(r["cluster"], r["item_id"]): r["popularity_score"] for r in ranking.collect()}
    assert scores[(0, 3)] == pytest.approx(3.8) and scores[(1, 2)] == pytest.approx(3.1)
    requests = spark.createDataFrame([("u1", 3), ("u3", 3), ("u9", 3), (None, 3), ("u1", 0)],
                                     schemas.RECOMMEND_REQUESTS)
    recs = R.recommend(requests, segments, ranking)
    u1 = sorted((r["cluster_rank"], r["title"], r["price"], r["time_of_day"])
                for r in recs.where("customer_id = 'u1'").collect())
    assert u1 == [(1, "Food Item 3", Decimal("0.00"), "Any"), (2, "Soup", Decimal("4.00"), "Morning"),
                  (3, "Salad", Decimal("6.00"), "Afternoon")]
    activity = C.recent_user_activity(events, AS_OF, 30)
    report = {(r["customer_id"], r["top_n"]): r for r in
              R.recommendation_report(requests, segments, ranking, activity).collect()}
    ok = report[("u1", 3)]
    assert (ok["status"], ok["avg_predicted_price"], ok["total_popularity_score"], ok["confidence"]) == (
        "ok", 3.33, 7.5, "High")
    assert (report[("u3", 3)]["total_recommendations"], report[("u3", 3)]["confidence"]) == (1, "Medium")
    assert report[("u9", 3)]["status"] == "unknown_customer"
    assert report[(None, 3)]["status"] == report[("u1", 0)]["status"] == "invalid_request"


def test_recent_activity_reads_raw_events(shop):
    _, events, _ = shop
    rows = {r["user_id"]: r for r in C.recent_user_activity(events, AS_OF, 30).collect()}
    got = {u: (r["unique_items_purchased"], r["total_quantity"], r["total_spent"], r["avg_item_price"])
           for u, r in rows.items()}
    assert got == {"u1": (2, 3, Decimal("14.00"), 5.0), "u2": (2, 6, Decimal("9.00"), 2.5),
                   "u3": (1, 0, Decimal("0.00"), 4.0)}
    assert rows["u2"]["age_group"] == "Unknown" and rows["u1"]["age_group"] == "18-24"


def test_long_forecast_lists_follow_the_recurrence(spark):
    state, level, expected = [0.1, 0.2], 20.0, []
    for _ in range(1001):
        level += state[0]
        expected.append(level)
        state = [0.5 * state[0] + state[1], 0.1 * state[0]]
    model = spark.createDataFrame([([0.1, 0.2], [0.5, 0.1], 20.0)], "state array<double>, ar array<double>, last_level double")
    for steps in (1, 256, 257, 1001):
        assert model.select(FC.point_forecasts(F.lit(steps))).first()[0] == expected[:steps]
    assert model.select(FC.point_forecasts(F.lit(0))).first()[0] is None
