"""Answers worked out by hand for six made-up orders of three customers."""

import datetime

import pytest

from shopscope.operators import breakdowns as B
from shopscope.operators import cleaning as C
from shopscope.operators import insights as I
from shopscope.operators import kpis as K
from shopscope.operators import profiling as P
from tests.fixtures import orders_from

COLUMNS = ("customer_id", "order_date", "order_status", "category", "sub_category", "brand", "product_name", "customer_city",
           "customer_state", "unit_price", "rating", "is_returned", "payment_method")
ROWS = [
    ("c1", "2021-03-01", "Completed", "A", "a1", "X", "P", "K", "S", "100", "5", "False", "Card"),
    ("c1", "2022-01-10", "Completed", "A", "a1", "X", "P", "K", "S", "300", "4", "False", "Card"),
    ("c2", "2022-01-11", "Completed", "B", "b1", "Y", "Q", "L", "T", "200", "3", "False", "Card"),
    ("c2", "2022-02-08", "Returned", "B", "b1", "Y", "Q", "L", "T", "500", "1", "True", "Cash"),
    ("c3", "2022-02-09", "Completed", "A", "a2", "Y", "R", "K", "S", "400", "4", "False", "Card"),
    ("c1", "2022-02-14", "Completed", "B", "b1", "X", "Q", "K", "S", "200", "4", "False", "Card"),
]


@pytest.fixture(scope="module")
def clean(spark):
    rows = [{"order_id": f"O{i}", "product_id": r[6], "quantity": "1", "discount_percent": "0", "shipping_cost": "0", **dict(zip(COLUMNS, r))}
            for i, r in enumerate(ROWS)]
    return C.clean_orders(orders_from(spark, rows)).cache()


def done(report):
    return lambda clean: report(C.completed_orders(clean))


#: Report and its rows, in order of their text. Equal values are ranked by name.
TABLES = {
    "top_categories": (done(B.top_categories), [(1, "A", 800.0, 66.67), (2, "B", 400.0, 33.33)]),
    "top_products": (done(B.top_products), [(1, "P", 400.0), (2, "Q", 400.0), (3, "R", 400.0)]),
    "top_products, two": (done(lambda c: B.top_products(c, 2)), [(1, "P", 400.0), (2, "Q", 400.0)]),
    "top_brands": (done(B.top_brands), [(1, "X", 600.0), (2, "Y", 600.0)]),
    "top_states": (done(B.top_states), [(1, "S", 1000.0), (2, "T", 200.0)]),
    "top_sub_categories": (done(B.top_sub_categories), [(1, "a1", 400.0), (2, "a2", 400.0), (3, "b1", 400.0)]),
    "top_category_brands": (done(B.top_category_brands), [(1, "A", "X", 400.0), (2, "A", "Y", 400.0), (3, "B", "X", 200.0), (4, "B", "Y", 200.0)]),
    "top_cities": (B.top_cities, [(1, "K", 4), (2, "L", 2)]),
    "top_returned_products": (B.top_returned_products, [(1, "Q", 1), (2, "P", 0), (3, "R", 0)]),
    "best_month": (done(B.best_month), [("Feb 2022", 600.0)]),
    "monthly_trend": (B.monthly_trend, [("2021-03", 100.0, 1), ("2022-01", 500.0, 2), ("2022-02", 600.0, 3)]),
    "seasonality": (done(B.seasonality), [(2021, 3, 100.0), (2022, 1, 500.0), (2022, 2, 600.0)]),
    "revenue_by_status": (B.revenue_by_status, [("Completed", 1200.0, 70.59), ("Returned", 500.0, 29.41)]),
    "aov_by_category": (done(B.aov_by_category), [("A", 266.67, 3), ("B", 200.0, 2)]),
    "orders_by_category": (B.orders_by_category, [("A", 3), ("B", 3)]),
    "category_matrix": (B.category_matrix, [("A", 800.0, 3, 0.0), ("B", 400.0, 2, 33.33)]),
    "orders_by_weekday": (B.orders_by_weekday, [
        (1, "Monday", 3), (2, "Tuesday", 2), (3, "Wednesday", 1), (4, "Thursday", None), (5, "Friday", None), (6, "Saturday", None), (7, "Sunday", None)]),
    "return_rate_by": (B.return_rate_by, [
        ("category", "A", 3, 0.0), ("category", "B", 3, 33.33), ("payment_method", "Card", 5, 0.0), ("payment_method", "Cash", 1, 100.0)]),
    # c1 and c2 ordered more than once and paid 800 of 1,200; of January's customers only c1 came back in February.
    "headline_kpis": (K.headline_kpis, [(1200.0, 6, 3, 240.0, 4.0, 16.67, 75.0, 66.67, 20.0, 50.0)]),
    "clv_estimate": (K.clv_estimate, [(480.0,)]),
    "modal_behaviour": (K.modal_behaviour, [("Card", "Mobile", "Monday")]),
    "new_vs_returning": (K.new_vs_returning, [("New (1 order)", 1), ("Returning (2+ orders)", 2)]),
    "yoy_growth": (done(K.yoy_growth), [(2022, 2021, 1000.0, "Growing")]),
    "category_yoy_growth": (done(K.category_yoy_growth), [("A", 100.0, 700.0, 600.0), ("B", None, 400.0, None)]),
    "dataset_overview": (P.dataset_overview, [(6, datetime.datetime(2021, 3, 1), datetime.datetime(2022, 2, 14), 3, 3, 2)]),
    "filter_domains": (P.filter_domains, [
        ("category", "A"), ("category", "B"), ("customer_state", "S"), ("customer_state", "T"), ("date_max", "2022-02-14"), ("date_min", "2021-03-01"),
        ("device_type", "Mobile"), ("order_status", "Completed"), ("order_status", "Returned")]),
    "value_counts": (lambda c: P.value_counts(c, ["order_status"]), [("order_status", "Completed", 5, 5 / 6), ("order_status", "Returned", 1, 1 / 6)]),
    "rating_counts": (P.rating_counts, [(1.0, 1, 1 / 6), (3.0, 1, 1 / 6), (4.0, 3, 0.5), (5.0, 1, 1 / 6)]),
    "rating_box_stats": (done(P.rating_box_stats), [("A", 3, 4.0, 4.0, 4.5, 0.5, 4.0, 5.0, 0), ("B", 2, 3.25, 3.5, 3.75, 0.5, 3.0, 4.0, 0)]),
    "numeric_summary": (lambda c: P.numeric_summary(c, ["rating", "total_amount"]), [
        ("rating", 6, 3.5, 1.38, 1.0, 3.25, 4.0, 4.0, 5.0), ("total_amount", 6, 283.33, 147.2, 100.0, 200.0, 250.0, 375.0, 500.0)]),
}


@pytest.mark.parametrize("name", TABLES)
def test_report(clean, name):
    report, expected = TABLES[name]
    got = sorted(map(tuple, report(clean).collect()), key=lambda r: [str(v) for v in r])
    assert len(got) == len(expected)
    for row, wanted in zip(got, expected):
        assert list(row) == [pytest.approx(v) if isinstance(v, float) else v for v in wanted]


def test_period_comparison(clean):
    # The median instant lies between the third and the fourth order.
    got = {r.metric: (r.before, r.after) for r in K.period_comparison(clean).collect()}
    assert got == {"revenue": (600, 600), "orders": (3, 3), "customers": (2, 3), "avg_order_value": (200, 300), "return_rate": (0, pytest.approx(100 / 3))}
    assert {r.metric: r.change_pct for r in K.period_comparison(clean).where("before > 0").collect()} == {
        "revenue": 0, "orders": 0, "customers": 50, "avg_order_value": 50}


def test_trends_of_every_category(clean):
    report = I.insight_report(clean).where("section = 'trends' AND metric LIKE '%category%'").select("metric", "rank", "label", "value")
    assert sorted(map(tuple, report.collect()), key=lambda r: (r[0], r[1])) == [
        ("category_growth", 1, "A", 600.0), ("category_return_rate", 1, "B", 33.33), ("category_return_rate", 2, "A", 0.0),
        ("highest_growth_category", None, "A", 600.0), ("highest_return_category", None, "B", 33.33)]


def test_null_profile_lists_columns_with_nulls(spark):
    table = spark.createDataFrame([(1, None), (2, "a"), (3, None)], "a int, b string")
    assert [tuple(r) for r in P.null_profile({"t": table}).collect()] == [("t", "b", 2, 66.67)]


def test_bins_hold_their_lower_bound_and_the_last_its_upper_too(spark):
    table = spark.createDataFrame([(float(v),) for v in (0, 1, 2, 3, 4)], "v double")
    got = sorted(map(tuple, P.equal_width_histogram(table, [("v", "v", 4)]).collect()))
    assert got == [("v", 1, 0, 1, 1), ("v", 2, 1, 2, 1), ("v", 3, 2, 3, 1), ("v", 4, 3, 4, 2)]


def test_discount_trend_is_the_line_through_two_points(spark):
    table = spark.createDataFrame([(0.0, 100.0), (50.0, 50.0)], "discount_percent double, total_amount double")
    got = sorted(map(tuple, P.discount_trend(table, points=3).collect()))
    assert got == [(0, 0, 100, -1, 100), (1, 25, 75, -1, 100), (2, 50, 50, -1, 100)]
