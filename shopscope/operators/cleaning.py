"""Cleaning: lenient typing, deduplication, imputation, range filter, derived columns.

Order of steps matters and is kept: deduplicate first (so an order whose first
line is bad is lost even if a later line is good), take medians after
deduplication and null-key removal but before the range filter, then derive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.expressions import (
    elapsed_days, lenient_double, lenient_flag, lenient_int, lenient_timestamp, right_closed_bucket, rnd,
)
from shopscope.schema import (
    CLEAN_COLUMNS, DOUBLE_COLUMNS, FLAG_COLUMNS, INT_COLUMNS, REQUIRED_COLUMNS, SEQ, TEXT_COLUMNS, TIMESTAMP_COLUMNS,
    TYPED_COLUMNS,
)
from shopscope.session import stored

REVIEW_FILL = "No Review"
MIN_PRICE, MAX_PRICE = 0.0, 500000.0
MIN_QUANTITY, MAX_QUANTITY = 1, 50
MIN_DISCOUNT, MAX_DISCOUNT = 0.0, 100.0
COST_RATIO = 0.6
COMPLETED = "Completed"

# Right-closed interval edges and labels of the three derived bucket columns.
DELIVERY_EDGES, DELIVERY_LABELS = [0, 4, 10, 999], ["Fast", "Normal", "Slow"]
DISCOUNT_EDGES = [-1, 0, 10, 25, 50, 100]
DISCOUNT_LABELS = ["No Discount", "Low (1-10%)", "Medium (11-25%)", "High (26-50%)", "Very High (>50%)"]
PRICE_EDGES = [0, 500, 2000, 10000, 50000, None]
PRICE_LABELS = ["Budget", "Economy", "Mid-range", "Premium", "Luxury"]


def typed_orders(raw: DataFrame) -> DataFrame:
    """Cast every export line to typed values, keeping each line and its ``line_no``.

    Numbers: plain decimal text, else null (integers: truncated, 0 when
    unparseable). Dates: 'yyyy-MM-dd' or 'yyyy-MM-dd HH:mm:ss' naming a real
    time, else null. Return flag: yes-like words are true, anything else false.
    Text columns are copied unchanged.
    """
    cols = []
    for c in TYPED_COLUMNS:
        if c in DOUBLE_COLUMNS:
            cols.append(lenient_double(c).alias(c))
        elif c in INT_COLUMNS:
            cols.append(lenient_int(c).alias(c))
        elif c in TIMESTAMP_COLUMNS:
            cols.append(lenient_timestamp(c).alias(c))
        elif c in FLAG_COLUMNS:
            cols.append(lenient_flag(c).alias(c))
        elif c == SEQ:
            cols.append(F.col(c).cast("bigint").alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return raw.select(*cols)


def first_line_per_order(df: DataFrame) -> DataFrame:
    """The lowest-``line_no`` row of each non-null ``order_id``, all columns kept.

    Rows are hash-partitioned by ``order_id`` once; the row-number window then
    reuses that partitioning, so no second shuffle is needed. Lines without an
    order id are dropped before the shuffle and never crowd one task.
    """
    keyed = df.where(F.col("order_id").isNotNull()).repartition("order_id")
    first = Window.partitionBy("order_id").orderBy(F.col(SEQ))
    return keyed.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1).drop("_rn")


def dedup_orders(typed: DataFrame) -> DataFrame:
    """Drop repeated lines, then repeated order ids, then lines without order or customer id.

    Exact repeats of a line share its order id and have a higher ``line_no``,
    and the null-id group is dropped at the end, so the three steps keep
    exactly the first line of each order id whose customer id is present.
    """
    return first_line_per_order(typed).where(F.col("customer_id").isNotNull())


def dedup_raw(raw: DataFrame) -> DataFrame:
    """``dedup_orders(typed_orders(raw))``, typing only the surviving first lines.

    Typing is per line and the first line of an order depends on ``line_no``
    alone, so picking first lines on the raw text gives the same rows, and the
    casts run after the shuffle, spread over all its partitions.
    """
    return typed_orders(first_line_per_order(raw)).where(F.col("customer_id").isNotNull())


def fill_values(dedup: DataFrame) -> DataFrame:
    """One row with the medians that fill gaps: ``ratings`` by category, ``rating`` and ``shipping_cost``.

    The orders are read once and reduced to how often each rating of a category and each shipping cost
    occurs; exact medians follow from these counts. ``rating`` is the median after the first fill, in
    which missing ratings take the median of their category. One task merges the distinct shipping costs: they
    are amounts in cents, so their number is bounded by the price range and doesn't follow the number of orders.
    """
    counts = dedup.groupingSets([["category", "rating"], ["shipping_cost"]], "category", "rating", "shipping_cost").agg(
        F.count(F.lit(1)).alias("n"), F.grouping("rating").alias("_ship"))
    own = F.when((F.col("_ship") == 0) & F.col("category").isNotNull(),
                 F.percentile("rating", F.lit(0.5), F.col("n")).over(Window.partitionBy("_ship", "category")))
    by_category = F.when(F.col("_own").isNotNull(), F.struct("category", "_own"))
    return counts.withColumn("_own", own).agg(
        F.map_from_entries(F.collect_set(by_category)).alias("ratings"),
        F.percentile(F.coalesce("rating", "_own"), F.lit(0.5), F.col("n")).alias("rating"),
        F.percentile("shipping_cost", F.lit(0.5), F.col("n")).alias("shipping_cost"))


def impute_orders(dedup: DataFrame, review_fill: str = REVIEW_FILL, fill: DataFrame | None = None) -> DataFrame:
    """Fill missing rating, review, discount and shipping values.

    rating: the median of its category's ratings, then the median of the whole
    filled column. review: ``review_fill``. discount: 0. shipping: the median of all
    present shipping costs. The medians are one scalar subquery, which Spark runs
    once per query and leaves out where neither column is read. ``fill`` has them if :func:`fill_values` has run already.
    """
    medians = (fill_values(dedup) if fill is None else fill).select(F.struct("ratings", "rating", "shipping_cost")).scalar()
    fill = F.col("_fill")
    return dedup.withColumn("_fill", medians).withColumns({
        "rating": F.coalesce(F.col("rating"), fill["ratings"][F.col("category")], fill["rating"]),
        "review_text": F.coalesce(F.col("review_text"), F.lit(review_fill)),
        "discount_percent": F.coalesce(F.col("discount_percent"), F.lit(0.0)),
        "shipping_cost": F.coalesce(F.col("shipping_cost"), fill["shipping_cost"]),
    }).select(*TYPED_COLUMNS)


def in_range(price: tuple[float, float] = (MIN_PRICE, MAX_PRICE), quantity: tuple[int, int] = (MIN_QUANTITY, MAX_QUANTITY),
             discount: tuple[float, float] = (MIN_DISCOUNT, MAX_DISCOUNT)) -> F.Column:
    """The accepted ranges: price between its bounds, quantity and discount from the first to the last; a null price fails."""
    return ((F.col("unit_price") > price[0]) & (F.col("unit_price") < price[1])
            & F.col("quantity").between(*quantity) & F.col("discount_percent").between(*discount))


def filter_outliers(imputed: DataFrame, **ranges: tuple) -> DataFrame:
    """Keep rows whose price, quantity and discount are in range (see :func:`in_range`); kept rows are unchanged."""
    return imputed.where(F.coalesce(in_range(**ranges), F.lit(False)))


def add_derived_columns(df: DataFrame) -> DataFrame:
    """Append the twelve derived columns: amounts, calendar parts, tenure and buckets."""
    price, qty, disc, ship = (F.col(c) for c in ("unit_price", "quantity", "discount_percent", "shipping_cost"))
    od = F.col("order_date")
    tenure = elapsed_days("registration_date", "order_date")
    return df.select(
        *df.columns,
        rnd(price * qty * (F.lit(1.0) - disc / F.lit(100.0)) + ship, 2).alias("total_amount"),
        rnd((price - price * F.lit(COST_RATIO)) / price * F.lit(100.0), 2).alias("profit_margin"),
        F.month(od).alias("order_month"),
        F.year(od).alias("order_year"),
        F.quarter(od).alias("order_quarter"),
        F.date_format(od, "EEEE").alias("order_day_of_week"),
        F.date_format(od, "yyyy-MM").alias("order_month_year"),
        F.coalesce(F.dayofweek(od).isin(1, 7), F.lit(False)).alias("is_weekend"),
        F.when(tenure < 0, F.lit(0)).otherwise(tenure).alias("customer_tenure_days"),
        right_closed_bucket("delivery_days", DELIVERY_EDGES, DELIVERY_LABELS).alias("delivery_status"),
        right_closed_bucket("discount_percent", DISCOUNT_EDGES, DISCOUNT_LABELS).alias("discount_bucket"),
        right_closed_bucket("unit_price", PRICE_EDGES, PRICE_LABELS).alias("price_tier"),
    ).select(*CLEAN_COLUMNS)


def clean_orders(raw: DataFrame, review_fill: str = REVIEW_FILL, **ranges: tuple) -> DataFrame:
    """Raw export to the 39-column clean order table, one row per order id.

    ``ranges`` replaces the accepted ``price``, ``quantity`` or ``discount``, each a pair of bounds.
    """
    return add_derived_columns(filter_outliers(impute_orders(dedup_raw(raw), review_fill), **ranges))


def stored_clean_orders(raw: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of :func:`clean_orders`, for jobs that read them more than once.

    The export is deduplicated and typed once. Its first lines are stored without the texts that aren't asked for; the
    medians and all that follows are read off them.
    """
    kept = [c for c in TYPED_COLUMNS if c in columns or c == "category" or c not in TEXT_COLUMNS]
    first = stored(dedup_raw(raw).select(*kept))
    fill = stored(fill_values(first))
    # Derived columns are made of numbers and dates only, so a text that is left out changes nothing that is returned.
    whole = first.select(*[F.col(c) if c in kept else F.lit(None).cast("string").alias(c) for c in TYPED_COLUMNS])
    return add_derived_columns(filter_outliers(impute_orders(whole, fill=fill))).select(*columns)


def completed_orders(clean: DataFrame) -> DataFrame:
    """Clean orders whose status is exactly 'Completed' (case and spaces matter)."""
    return clean.where(F.col("order_status") == COMPLETED)


def line_digest() -> F.Column:
    """32 bytes that are equal for typed lines with equal values in every column but ``line_no``."""
    parts = []
    for c in REQUIRED_COLUMNS:
        # -0.0 equals 0.0, so both get the same text.
        text = (F.col(c) + F.lit(0.0) if c in DOUBLE_COLUMNS else F.col(c)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row counting the lines each cleaning step removes.

    Steps: exact repeats of a typed line, repeated order ids, missing order or
    customer id, and out-of-range values. Each count is a difference of two
    row counts, all taken in one pass per stage. Repeats are found by a digest of
    the line, so that no text is moved.
    """
    typed = typed_orders(raw)
    rows_before = raw.agg(F.count(F.lit(1)).alias("rows_before"))
    distinct_lines = (typed.select("order_id", line_digest().alias("_digest")).distinct()
                      .agg(F.count(F.lit(1)).alias("after_full"),
                           F.countDistinct("order_id").alias("_ids"),
                           F.max(F.col("order_id").isNull().cast("int")).alias("_null_id")))
    imputed = impute_orders(dedup_raw(raw))
    after = imputed.agg(F.count(F.lit(1)).alias("after_dedup"),
                        F.count(F.when(F.coalesce(in_range(), F.lit(False)), F.lit(1))).alias("rows_after"))
    joined = rows_before.crossJoin(distinct_lines).crossJoin(after)
    groups = F.col("_ids") + F.coalesce(F.col("_null_id"), F.lit(0))
    removed = F.col("rows_before") - F.col("rows_after")
    return joined.select(
        F.col("rows_before").cast("bigint").alias("rows_before"),
        (F.col("rows_before") - F.col("after_full")).cast("bigint").alias("full_duplicates"),
        (F.col("after_full") - groups).cast("bigint").alias("id_duplicates"),
        (groups - F.col("after_dedup")).cast("bigint").alias("null_keys"),
        (F.col("after_dedup") - F.col("rows_after")).cast("bigint").alias("outliers"),
        F.col("rows_after").cast("bigint").alias("rows_after"),
        removed.cast("bigint").alias("rows_removed"),
        F.when(F.col("rows_before") == 0, F.lit(0.0))
         .otherwise(rnd(removed / F.col("rows_before") * F.lit(100.0), 2)).alias("pct_removed"),
    )


# DuckDB statement of the cleaning chain over the raw ``order_export`` view, as
# common table expressions: typed, dedup, imputed, clean and completed.
NUMBER_RE = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _sql_double(c: str) -> str:
    return (f"TRY_CAST(NULLIF(regexp_extract({c}, '{NUMBER_RE}', 1), '') AS DOUBLE)")


def _sql_int(c: str) -> str:
    return f"coalesce(TRY_CAST(trunc({_sql_double(c)}) AS INTEGER), 0)"


def _sql_ts(c: str) -> str:
    return (f"CAST(coalesce(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END, "
            f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d') END) AS TIMESTAMP)")


def _typed_select() -> str:
    parts = []
    for c in TYPED_COLUMNS:
        if c in DOUBLE_COLUMNS:
            parts.append(f"{_sql_double(c)} AS {c}")
        elif c in INT_COLUMNS:
            parts.append(f"{_sql_int(c)} AS {c}")
        elif c in TIMESTAMP_COLUMNS:
            parts.append(f"{_sql_ts(c)} AS {c}")
        elif c in FLAG_COLUMNS:
            parts.append(f"coalesce(lower(trim({c})) IN ('true','t','yes','y','1'), false) AS {c}")
        else:
            parts.append(c)
    return ",\n  ".join(parts)


TYPED_ORDERS_SQL = f"SELECT\n  {_typed_select()}\nFROM order_export"

CLEAN_ORDERS_CTE = f"""
typed_orders AS (
{TYPED_ORDERS_SQL}
),
dedup_orders AS (
  SELECT * FROM typed_orders
  WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1 AND customer_id IS NOT NULL
),
cat_median AS (
  SELECT category, median(rating) AS cat_rating FROM dedup_orders
  WHERE rating IS NOT NULL AND category IS NOT NULL GROUP BY category
),
first_fill AS (
  SELECT d.*, coalesce(d.rating, m.cat_rating) AS r1 FROM dedup_orders d LEFT JOIN cat_median m USING (category)
),
impute_orders AS (
  SELECT {", ".join(c if c not in ("rating", "review_text", "discount_percent", "shipping_cost") else
                    {"rating": "coalesce(r1, (SELECT median(r1) FROM first_fill)) AS rating",
                     "review_text": f"coalesce(review_text, '{REVIEW_FILL}') AS review_text",
                     "discount_percent": "coalesce(discount_percent, 0.0) AS discount_percent",
                     "shipping_cost": "coalesce(shipping_cost, (SELECT median(shipping_cost) FROM dedup_orders)) AS shipping_cost"}[c]
                    for c in TYPED_COLUMNS)}
  FROM first_fill
),
filter_outliers AS (
  SELECT * FROM impute_orders
  WHERE unit_price > 0 AND unit_price < 500000 AND quantity >= 1 AND quantity <= 50
    AND discount_percent >= 0 AND discount_percent <= 100
),
clean_orders AS (
  SELECT *,
    round_even((unit_price * quantity * (1 - discount_percent / 100) + shipping_cost) * 100, 0) / 100 AS total_amount,
    round_even(((unit_price - unit_price * 0.6) / unit_price * 100) * 100, 0) / 100 AS profit_margin,
    CAST(month(order_date) AS INTEGER) AS order_month,
    CAST(year(order_date) AS INTEGER) AS order_year,
    CAST(quarter(order_date) AS INTEGER) AS order_quarter,
    dayname(order_date) AS order_day_of_week,
    strftime(order_date, '%Y-%m') AS order_month_year,
    coalesce(dayofweek(order_date) IN (0, 6), false) AS is_weekend,
    CAST(CASE WHEN floor((epoch_us(order_date) - epoch_us(registration_date)) / 86400000000) < 0 THEN 0
         ELSE floor((epoch_us(order_date) - epoch_us(registration_date)) / 86400000000) END AS INTEGER) AS customer_tenure_days,
    CASE WHEN delivery_days > 0 AND delivery_days <= 4 THEN 'Fast' WHEN delivery_days > 4 AND delivery_days <= 10 THEN 'Normal'
         WHEN delivery_days > 10 AND delivery_days <= 999 THEN 'Slow' END AS delivery_status,
    CASE WHEN discount_percent > -1 AND discount_percent <= 0 THEN 'No Discount'
         WHEN discount_percent > 0 AND discount_percent <= 10 THEN 'Low (1-10%)'
         WHEN discount_percent > 10 AND discount_percent <= 25 THEN 'Medium (11-25%)'
         WHEN discount_percent > 25 AND discount_percent <= 50 THEN 'High (26-50%)'
         WHEN discount_percent > 50 AND discount_percent <= 100 THEN 'Very High (>50%)' END AS discount_bucket,
    CASE WHEN unit_price > 0 AND unit_price <= 500 THEN 'Budget' WHEN unit_price > 500 AND unit_price <= 2000 THEN 'Economy'
         WHEN unit_price > 2000 AND unit_price <= 10000 THEN 'Mid-range' WHEN unit_price > 10000 AND unit_price <= 50000 THEN 'Premium'
         WHEN unit_price > 50000 THEN 'Luxury' END AS price_tier
  FROM filter_outliers
),
completed_orders AS (
  SELECT * FROM clean_orders WHERE order_status = 'Completed'
)"""


def with_clean(select_sql: str) -> str:
    """A DuckDB statement that runs ``select_sql`` over the cleaning CTEs."""
    return "WITH " + CLEAN_ORDERS_CTE.strip() + "\n" + select_sql


TYPED_ORDERS_ORACLE_SQL = with_clean("SELECT * FROM typed_orders")
DEDUP_ORDERS_SQL = with_clean("SELECT * FROM dedup_orders")
IMPUTE_ORDERS_SQL = with_clean("SELECT * FROM impute_orders")
FILTER_OUTLIERS_SQL = with_clean("SELECT * FROM filter_outliers")
CLEAN_ORDERS_SQL = with_clean("SELECT * FROM clean_orders")
COMPLETED_ORDERS_SQL = with_clean("SELECT * FROM completed_orders")
CLEANING_AUDIT_SQL = with_clean("""
, counts AS (
  SELECT (SELECT count(*) FROM order_export) AS rows_before,
         (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM typed_orders)) AS after_full,
         (SELECT count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) FROM typed_orders) AS groups,
         (SELECT count(*) FROM dedup_orders) AS after_dedup,
         (SELECT count(*) FROM clean_orders) AS rows_after
)
SELECT rows_before, rows_before - after_full AS full_duplicates, after_full - groups AS id_duplicates,
       groups - after_dedup AS null_keys, after_dedup - rows_after AS outliers, rows_after,
       rows_before - rows_after AS rows_removed,
       CASE WHEN rows_before = 0 THEN 0.0 ELSE round_even((rows_before - rows_after) / rows_before * 100 * 100, 0) / 100 END AS pct_removed
FROM counts""".replace("\n, counts", ", counts", 1))
