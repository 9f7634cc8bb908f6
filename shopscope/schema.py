"""Column lists and types of the order tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 columns a raw order export must carry, in export order.
REQUIRED_COLUMNS = [
    "order_id", "customer_id", "customer_name", "customer_email", "customer_age",
    "customer_gender", "customer_city", "customer_state", "registration_date",
    "order_date", "order_status", "product_id", "product_name", "category",
    "sub_category", "brand", "unit_price", "quantity", "discount_percent",
    "shipping_cost", "payment_method", "device_type", "rating", "review_text",
    "is_returned", "delivery_days",
]

# Column that fixes export order; every "first row" means the lowest value.
SEQ = "line_no"

TEXT_COLUMNS = [
    "order_id", "customer_id", "customer_name", "customer_email", "customer_gender",
    "customer_city", "customer_state", "order_status", "product_id", "product_name",
    "category", "sub_category", "brand", "payment_method", "device_type", "review_text",
]
DOUBLE_COLUMNS = ["unit_price", "discount_percent", "shipping_cost", "rating"]
INT_COLUMNS = ["quantity", "delivery_days", "customer_age"]
TIMESTAMP_COLUMNS = ["order_date", "registration_date"]
FLAG_COLUMNS = ["is_returned"]

DERIVED_COLUMNS = [
    "total_amount", "profit_margin", "order_month", "order_year", "order_quarter",
    "order_day_of_week", "order_month_year", "is_weekend", "customer_tenure_days",
    "delivery_status", "discount_bucket", "price_tier",
]

TYPED_COLUMNS = [SEQ] + REQUIRED_COLUMNS
CLEAN_COLUMNS = TYPED_COLUMNS + DERIVED_COLUMNS


def raw_schema() -> T.StructType:
    """Schema of a raw export: the line number and 26 text columns."""
    return T.StructType([T.StructField(SEQ, T.LongType(), False)] +
                        [T.StructField(c, T.StringType(), True) for c in REQUIRED_COLUMNS])


def typed_type(column: str) -> T.DataType:
    if column == SEQ:
        return T.LongType()
    if column in DOUBLE_COLUMNS:
        return T.DoubleType()
    if column in INT_COLUMNS:
        return T.IntegerType()
    if column in TIMESTAMP_COLUMNS:
        return T.TimestampNTZType()
    if column in FLAG_COLUMNS:
        return T.BooleanType()
    return T.StringType()
