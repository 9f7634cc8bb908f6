import math

import pytest

from shopscope.operators import breakdowns as B
from shopscope.operators import cleaning as C
from tests.fixtures import orders_from

FLAT = {"unit_price": "100", "quantity": "1", "discount_percent": "0", "shipping_cost": "0", "order_date": "2022-01-10"}


def completed(spark, rows):
    return C.completed_orders(C.clean_orders(orders_from(spark, [{**FLAT, "order_id": f"O{i}", **r} for i, r in enumerate(rows)])))


def test_shares_of_a_month(spark):
    rows = [{"category": "A"}, {"category": "A", "quantity": "2"}, {"category": "B"}, {"category": None},
            {"category": "B", "order_date": "2022-02-01"}, {"category": "B", "order_date": None}]
    got = sorted(map(tuple, B.category_monthly_share(completed(spark, rows)).collect()))
    assert got == [("2022-01", "A", 300.0, 75.0), ("2022-01", "B", 100.0, 25.0), ("2022-02", "B", 100.0, 100.0)]


def test_ratings_by_delivery(spark):
    rows = [{"rating": "2", "delivery_days": "1"}, {"rating": "4", "delivery_days": "2"}, {"rating": "5", "delivery_days": "20"}]
    got = {r.delivery_status: (r.orders, r.avg_rating, r.rating_stddev) for r in B.delivery_rating_table(completed(spark, rows)).collect()}
    assert got == {"Fast": (2, 3.0, pytest.approx(math.sqrt(2))), "Slow": (1, 5.0, None)}


def test_elasticity_compares_a_product_with_itself(spark):
    # Product p sells 4 at 100 and 1 at 200: slope -2. Product q never changes its price.
    rows = [{"product_id": "p", "quantity": "4"}, {"product_id": "p", "unit_price": "200", "order_date": "2022-02-10"},
            {"product_id": "q", "unit_price": "900", "quantity": "9"}, {"product_id": "r", "category": "Still"}]
    got = {r.category: (r.products, r.points, r.elasticity) for r in B.price_elasticity(completed(spark, rows)).collect()}
    assert got == {"Electronics": (2, 3, pytest.approx(-2.0)), "Still": (1, 1, None)}
