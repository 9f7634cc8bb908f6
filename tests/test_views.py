import datetime as dt

from shopscope.operators import cleaning as C
from shopscope.operators import views as V
from tests.fixtures import orders_from

VIEW_SCHEMA = ("view_id long, view_name string, date_from date, date_to date, states array<string>, "
               "categories array<string>, statuses array<string>, devices array<string>")


def test_view_matching_rules(spark):
    raw = orders_from(spark, [
        {"order_id": "O1", "order_date": "2022-03-15 10:00:00", "device_type": "Mobile"},
        {"order_id": "O2", "order_date": "2022-03-16", "device_type": "mobile"},
        {"order_id": "O3", "order_date": "2022-04-01", "customer_state": None},
        {"order_id": "O4", "order_date": "bad"}])
    clean = C.clean_orders(raw)
    d = dt.date
    views = spark.createDataFrame([
        (1, "all of March", d(2022, 3, 1), d(2022, 3, 31), [], [], [], []),
        (2, "reversed", d(2022, 4, 30), d(2022, 3, 1), [], [], [], []),
        (3, "mobile only", d(2022, 1, 1), d(2022, 12, 31), [], [], [], ["Mobile"]),
        (4, "state list", d(2022, 1, 1), d(2022, 12, 31), ["Northvale"], [], [], []),
        (5, "nothing", d(2023, 1, 1), d(2023, 1, 31), [], [], [], [])], VIEW_SCHEMA)
    pairs = sorted((r.view_id, r.order_id) for r in V.view_orders(views, clean).collect())
    assert pairs == [(1, "O1"), (1, "O2"), (3, "O1"), (3, "O3"), (4, "O1"), (4, "O2")]
    kpis = {r.view_id: r for r in V.view_kpis(views, clean).collect()}
    empty = kpis[5]
    assert (empty.total_revenue, empty.total_orders, empty.total_customers, empty.avg_order_value,
            empty.return_rate_pct) == (0.0, 0, 0, None, None)
    assert kpis[1].total_orders == 2


def test_slice_orders(spark):
    raw = orders_from(spark, [
        {"order_id": "O1", "order_date": "2022-03-31 23:59:59"}, {"order_id": "O2", "order_date": "2022-04-01"},
        {"order_id": "O3", "order_date": "2022-03-10", "device_type": "Tablet"}])
    clean = C.clean_orders(raw)
    got = V.slice_orders(clean, "2022-03-01", "2022-03-31", devices=["Mobile"])
    assert [r.order_id for r in got.collect()] == ["O1"]
    assert V.slice_orders(clean).count() == 3
