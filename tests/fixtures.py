"""Small raw exports built by the tests. All names, ids and values are made up for the tests."""

from __future__ import annotations

from shopscope.schema import REQUIRED_COLUMNS, raw_schema

BASE = {
    "order_id": "ORD0000000417", "customer_id": "CUST000000088", "customer_name": "Test Person",
    "customer_email": "test.person@example.org", "customer_age": "30", "customer_gender": "Female",
    "customer_city": "Glenhollow", "customer_state": "Northvale", "registration_date": "2020-11-20",
    "order_date": "2023-02-07", "order_status": "Completed", "product_id": "PROD000001",
    "product_name": "Brand Widget Pro 1", "category": "Electronics", "sub_category": "Widgets", "brand": "Brand",
    "unit_price": "7200", "quantity": "1", "discount_percent": "20", "shipping_cost": "35",
    "payment_method": "Credit Card", "device_type": "Mobile", "rating": "4", "review_text": "Fine",
    "is_returned": "False", "delivery_days": "3",
}


def line(line_no: int, **overrides) -> tuple:
    values = dict(BASE)
    values.update(overrides)
    return (line_no, *[values[c] for c in REQUIRED_COLUMNS])


def raw_frame(spark, lines: list[tuple]):
    return spark.createDataFrame(lines, raw_schema())


def four_rows(spark):
    """Four lines: the third repeats the first, the fourth lacks a customer id."""
    return raw_frame(spark, [
        line(1),
        line(2, order_id="ORD0000000902", customer_id="CUST000000131", registration_date="2023-01-02",
             order_date="2023-10-14", order_status="Returned", is_returned="True", category="Garden",
             unit_price="310", quantity="4", discount_percent="50", shipping_cost="12.5", rating=None,
             review_text=None, delivery_days="11"),
        line(3),
        line(4, order_id="ORD0000000903", customer_id=None, order_date="2023-11-30", category="Toys",
             unit_price="88", discount_percent="15", shipping_cost="9"),
    ])


def orders_from(spark, rows: list[dict]):
    """A raw export with one line per dict of overrides, numbered from 1."""
    return raw_frame(spark, [line(i + 1, **r) for i, r in enumerate(rows)])
