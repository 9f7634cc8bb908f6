"""Breakdowns, rankings and top-k tables over clean orders.

Clean orders hold one row per order id, so distinct orders of a group are its
row count. Money is summed as integer cents. Top-k is an ``orderBy().limit()``,
which Spark runs as a distributed partial top-k (TakeOrderedAndProject).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.expressions import cents, mean_money, rnd, safe_ratio_pct
from shopscope.operators.cleaning import with_clean

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _non_null(df: DataFrame, dims: list[str]) -> DataFrame:
    cond = None
    for d in dims:
        cond = F.col(d).isNotNull() if cond is None else cond & F.col(d).isNotNull()
    return df.where(cond) if cond is not None else df


def revenue_by(orders: DataFrame, dims: list[str]) -> DataFrame:
    """Exact revenue (``revenue_cents`` and ``revenue``) per non-null group of ``dims``."""
    agg = _non_null(orders, dims).groupBy(*dims).agg(F.sum(cents("total_amount")).alias("revenue_cents"))
    return agg.withColumn("revenue", F.col("revenue_cents") / F.lit(100.0))


def top_k(df: DataFrame, measure: str, dims: list[str], k: int, out_cols: list[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by ``dims`` ascending, numbered by ``rank``."""
    order = [F.col(measure).desc()] + [F.col(d).asc() for d in dims]
    top = df.orderBy(*order).limit(k)
    # At most k rows reach this window.
    numbered = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("rank", *out_cols)


def top_revenue(completed: DataFrame, dims: list[str], k: int) -> DataFrame:
    return top_k(revenue_by(completed, dims), "revenue_cents", dims, k, [*dims, "revenue"])


def top_categories(completed: DataFrame) -> DataFrame:
    """Every category by completed revenue, ranked, with its share of the total in percent."""
    rev = revenue_by(completed, ["category"])
    total = rev.agg(F.sum("revenue_cents").alias("_total"))
    # One row per category.
    ranked = rev.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("revenue_cents"), "category")))
    return (ranked.crossJoin(F.broadcast(total))
            .select(F.col("rank").cast("int").alias("rank"), "category", "revenue",
                    rnd(F.col("revenue_cents") / F.col("_total") * F.lit(100.0), 2).alias("share_pct")))


def top_products(completed: DataFrame, k: int = 10) -> DataFrame:
    """Product names (not ids) with the highest completed revenue."""
    return top_revenue(completed, ["product_name"], k)


def top_brands(completed: DataFrame, k: int = 5) -> DataFrame:
    return top_revenue(completed, ["brand"], k)


def top_states(completed: DataFrame, k: int = 15) -> DataFrame:
    return top_revenue(completed, ["customer_state"], k)


def top_sub_categories(completed: DataFrame, k: int = 12) -> DataFrame:
    return top_revenue(completed, ["sub_category"], k)


def top_category_brands(completed: DataFrame, k: int = 15) -> DataFrame:
    return top_revenue(completed, ["category", "brand"], k)


def top_cities(clean: DataFrame, k: int = 10) -> DataFrame:
    """Customer cities with the most orders of any status."""
    counts = _non_null(clean, ["customer_city"]).groupBy("customer_city").agg(F.count(F.lit(1)).alias("orders"))
    return top_k(counts, "orders", ["customer_city"], k, ["customer_city", "orders"])


def top_returned_products(clean: DataFrame, k: int = 10) -> DataFrame:
    """Product names with the most returned order rows, any status."""
    counts = (_non_null(clean, ["product_name"]).groupBy("product_name")
              .agg(F.count_if(F.col("is_returned")).alias("returns")))
    return top_k(counts, "returns", ["product_name"], k, ["product_name", "returns"])


def best_month(completed: DataFrame) -> DataFrame:
    """The month with the highest completed revenue, labelled like 'Mar 2022'; ties go to the earliest."""
    dated = completed.where(F.col("order_date").isNotNull()).withColumn(
        "_m", F.date_trunc("month", "order_date"))
    rev = revenue_by(dated, ["_m"])
    top = rev.orderBy(F.col("revenue_cents").desc(), F.col("_m").asc()).limit(1)
    return top.select(F.date_format("_m", "MMM yyyy").alias("month"), "revenue")


def monthly_trend(clean: DataFrame) -> DataFrame:
    """Per month: completed revenue (null without completed rows) and orders of any status."""
    dated = clean.where(F.col("order_date").isNotNull())
    done = F.col("order_status") == "Completed"
    agg = dated.groupBy(F.col("order_month_year").alias("month")).agg(
        F.sum(F.when(done, cents("total_amount"))).alias("_c"),
        F.count(F.lit(1)).alias("orders"))
    return agg.select("month", (F.col("_c") / F.lit(100.0)).alias("revenue"), "orders").orderBy("month")


def seasonality(completed: DataFrame) -> DataFrame:
    """Completed revenue by (year, month of year)."""
    dated = completed.where(F.col("order_date").isNotNull())
    return revenue_by(dated, ["order_year", "order_month"]).select("order_year", "order_month", "revenue")


def category_monthly_share(completed: DataFrame) -> DataFrame:
    """Completed revenue per month and category, and its share of the month's revenue in percent."""
    dated = completed.where(F.col("order_date").isNotNull()).withColumnRenamed("order_month_year", "month")
    # One row per month and category reaches this window.
    total = F.sum("revenue_cents").over(Window.partitionBy("month"))
    return revenue_by(dated, ["month", "category"]).withColumn("_total", total).select(
        "month", "category", "revenue",
        F.when(F.col("_total") != 0, rnd(F.col("revenue_cents") / F.col("_total") * F.lit(100.0), 2)).alias("share_pct"))


def delivery_rating_table(completed: DataFrame) -> DataFrame:
    """Orders, mean rating and its sample deviation (null for one order) per delivery status and category."""
    return (_non_null(completed, ["delivery_status", "category", "rating"]).groupBy("delivery_status", "category")
            .agg(F.count(F.lit(1)).alias("orders"), F.avg("rating").alias("avg_rating"),
                 F.stddev_samp("rating").alias("rating_stddev")))


def price_elasticity(completed: DataFrame) -> DataFrame:
    """How units sold respond to the paid price, per category.

    Each product and month gives a point of log units and log price. The
    elasticity is the least-squares slope after taking out every product's own
    mean, so it compares a product with itself only. Null when no product of
    the category changed its price.
    """
    paid = F.col("unit_price") * F.col("quantity") * (F.lit(1.0) - F.col("discount_percent") / F.lit(100.0))
    points = (_non_null(completed, ["order_date", "category", "product_id"])
              .groupBy("category", "product_id", "order_month_year")
              .agg(F.sum("quantity").alias("_units"), (F.sum(paid) / F.sum("quantity")).alias("_price"))
              .where(F.col("_price") > 0)
              .select("category", "product_id", F.ln("_units").alias("_u"), F.ln("_price").alias("_p")))
    products = points.groupBy("category", "product_id").agg(
        F.count(F.lit(1)).alias("_n"), F.covar_pop("_u", "_p").alias("_both"), F.var_pop("_p").alias("_own"),
        # Sums of equal prices may differ in their last digits.
        (F.max("_p") - F.min("_p") > 1e-9).alias("_moved"))
    return products.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"), F.sum("_n").alias("points"),
        (F.sum(F.when(F.col("_moved"), F.col("_n") * F.col("_both")))
         / F.sum(F.when(F.col("_moved"), F.col("_n") * F.col("_own")))).alias("elasticity"))


def revenue_by_status(clean: DataFrame) -> DataFrame:
    """Amount and share of the total per exact order status."""
    rev = revenue_by(clean, ["order_status"])
    total = rev.agg(F.sum("revenue_cents").alias("_total"))
    return (rev.crossJoin(F.broadcast(total))
            .select("order_status", F.col("revenue").alias("amount"),
                    rnd(F.col("revenue_cents") / F.col("_total") * F.lit(100.0), 2).alias("share_pct")))


def aov_by_category(completed: DataFrame) -> DataFrame:
    """Mean completed order amount and order count per category."""
    return (_non_null(completed, ["category"]).groupBy("category")
            .agg(rnd(mean_money("total_amount"), 2).alias("avg_order_value"),
                 F.count(F.lit(1)).alias("orders")))


def orders_by_category(clean: DataFrame) -> DataFrame:
    return _non_null(clean, ["category"]).groupBy("category").agg(F.count(F.lit(1)).alias("orders"))


def category_matrix(clean: DataFrame) -> DataFrame:
    """Completed revenue and orders, and the all-status return rate, per category with a completed order."""
    done = F.col("order_status") == "Completed"
    agg = _non_null(clean, ["category"]).groupBy("category").agg(
        F.sum(F.when(done, cents("total_amount"))).alias("_c"),
        F.count_if(done).alias("completed_orders"),
        F.count_if(F.col("is_returned")).alias("_ret"),
        F.count(F.lit(1)).alias("_rows"))
    return agg.where(F.col("completed_orders") > 0).select(
        "category", (F.col("_c") / F.lit(100.0)).alias("revenue"), "completed_orders",
        safe_ratio_pct("_ret", "_rows").alias("return_rate_pct"))


def orders_by_weekday(clean: DataFrame) -> DataFrame:
    """Order rows per weekday, Monday first; a day without orders has a null count."""
    spark = clean.sparkSession
    days = spark.createDataFrame([(i + 1, d) for i, d in enumerate(WEEKDAYS)], "day_index int, day_of_week string")
    counts = (clean.where(F.col("order_date").isNotNull())
              .groupBy(F.col("order_day_of_week").alias("day_of_week")).agg(F.count(F.lit(1)).alias("rows")))
    # Both sides hold at most seven rows.
    return days.join(F.broadcast(counts), "day_of_week", "left").select(
        "day_index", "day_of_week", "rows").orderBy("day_index")


def return_rate_by(clean: DataFrame, dims: tuple[str, ...] = ("category", "payment_method")) -> DataFrame:
    """Row count and return rate per value of each dimension, in long form."""
    parts = []
    for d in dims:
        parts.append(_non_null(clean, [d]).groupBy(F.col(d).alias("value")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_returned")).alias("_ret"))
            .select(F.lit(d).alias("dimension"), "value", "rows",
                    safe_ratio_pct("_ret", "rows").alias("return_rate_pct")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _top_sql(source: str, dims: list[str], k: int | None, measure_sql: str = "sum(round_even(total_amount * 100, 0))::BIGINT / 100.0",
             name: str = "revenue") -> str:
    keys = ", ".join(dims)
    nn = " AND ".join(f"{d} IS NOT NULL" for d in dims)
    order = ", ".join([f"{name} DESC"] + [f"{d} ASC" for d in dims])
    limit = f" LIMIT {k}" if k else ""
    return (f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, {keys}, {name} FROM ("
            f"SELECT {keys}, {measure_sql} AS {name} FROM {source} WHERE {nn} GROUP BY {keys}) ORDER BY {order}{limit}")


# DuckDB statements of the breakdowns above, over the raw tables.
TOP_CATEGORIES_SQL = with_clean("""
SELECT CAST(row_number() OVER (ORDER BY c DESC, category) AS INTEGER) AS rank, category, c / 100.0 AS revenue,
       round_even(c / sum(c) OVER () * 100 * 100, 0) / 100 AS share_pct
FROM (SELECT category, sum(round_even(total_amount * 100, 0))::BIGINT AS c FROM completed_orders
      WHERE category IS NOT NULL GROUP BY category)""")
TOP_PRODUCTS_SQL = with_clean(_top_sql("completed_orders", ["product_name"], 10))
TOP_BRANDS_SQL = with_clean(_top_sql("completed_orders", ["brand"], 5))
TOP_STATES_SQL = with_clean(_top_sql("completed_orders", ["customer_state"], 15))
TOP_SUB_CATEGORIES_SQL = with_clean(_top_sql("completed_orders", ["sub_category"], 12))
TOP_CATEGORY_BRANDS_SQL = with_clean(_top_sql("completed_orders", ["category", "brand"], 15))
TOP_CITIES_SQL = with_clean(_top_sql("clean_orders", ["customer_city"], 10, "count(DISTINCT order_id)", "orders"))
TOP_RETURNED_PRODUCTS_SQL = with_clean(_top_sql("clean_orders", ["product_name"], 10,
                                                "count(*) FILTER (WHERE is_returned)", "returns"))
BEST_MONTH_SQL = with_clean("""
SELECT strftime(m, '%b %Y') AS month, c / 100.0 AS revenue FROM (
  SELECT date_trunc('month', order_date) AS m, sum(round_even(total_amount * 100, 0))::BIGINT AS c
  FROM completed_orders WHERE order_date IS NOT NULL GROUP BY 1) ORDER BY c DESC, m LIMIT 1""")
MONTHLY_TREND_SQL = with_clean("""
SELECT order_month_year AS month,
       sum(round_even(total_amount * 100, 0)) FILTER (WHERE order_status = 'Completed')::BIGINT / 100.0 AS revenue,
       count(DISTINCT order_id) AS orders
FROM clean_orders WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1""")
SEASONALITY_SQL = with_clean("""
SELECT order_year, order_month, sum(round_even(total_amount * 100, 0))::BIGINT / 100.0 AS revenue
FROM completed_orders WHERE order_date IS NOT NULL GROUP BY 1, 2""")
REVENUE_BY_STATUS_SQL = with_clean("""
SELECT order_status, c / 100.0 AS amount, round_even(c / sum(c) OVER () * 100 * 100, 0) / 100 AS share_pct
FROM (SELECT order_status, sum(round_even(total_amount * 100, 0))::BIGINT AS c FROM clean_orders
      WHERE order_status IS NOT NULL GROUP BY 1)""")
AOV_BY_CATEGORY_SQL = with_clean("""
SELECT category, round_even(sum(round_even(total_amount * 100, 0))::BIGINT / count(total_amount) / 100.0 * 100, 0) / 100 AS avg_order_value,
       count(DISTINCT order_id) AS orders
FROM completed_orders WHERE category IS NOT NULL GROUP BY 1""")
CATEGORY_MONTHLY_SHARE_SQL = with_clean(""", shares AS (
  SELECT order_month_year AS month, category, sum(round_even(total_amount * 100, 0))::BIGINT AS c
  FROM completed_orders WHERE order_date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2)
SELECT month, category, c / 100.0 AS revenue,
       round_even(c / nullif(sum(c) OVER (PARTITION BY month), 0) * 100 * 100, 0) / 100 AS share_pct FROM shares""")
DELIVERY_RATING_TABLE_SQL = with_clean("""
SELECT delivery_status, category, count(*) AS orders, avg(rating) AS avg_rating, stddev_samp(rating) AS rating_stddev
FROM completed_orders WHERE delivery_status IS NOT NULL AND category IS NOT NULL AND rating IS NOT NULL GROUP BY 1, 2""")
PRICE_ELASTICITY_SQL = with_clean(""", points AS (
  SELECT category, product_id, ln(sum(quantity)) AS u,
         ln(sum(unit_price * quantity * (1 - discount_percent / 100)) / sum(quantity)) AS p
  FROM completed_orders WHERE order_date IS NOT NULL AND category IS NOT NULL AND product_id IS NOT NULL
  GROUP BY category, product_id, order_month_year
  HAVING sum(unit_price * quantity * (1 - discount_percent / 100)) > 0)
, centred AS (
  SELECT *, u - avg(u) OVER (PARTITION BY category, product_id) AS du, p - avg(p) OVER (PARTITION BY category, product_id) AS dp
  FROM points)
SELECT category, count(DISTINCT product_id) AS products, count(*) AS points,
       CASE WHEN max(abs(dp)) > 1e-9 THEN sum(du * dp) / sum(dp * dp) END AS elasticity FROM centred GROUP BY 1""")
ORDERS_BY_CATEGORY_SQL = with_clean("""
SELECT category, count(DISTINCT order_id) AS orders FROM clean_orders WHERE category IS NOT NULL GROUP BY 1""")
CATEGORY_MATRIX_SQL = with_clean("""
SELECT category, sum(round_even(total_amount * 100, 0)) FILTER (WHERE order_status = 'Completed')::BIGINT / 100.0 AS revenue,
       count(DISTINCT order_id) FILTER (WHERE order_status = 'Completed') AS completed_orders,
       round_even(count(*) FILTER (WHERE is_returned) / count(*) * 100 * 100, 0) / 100 AS return_rate_pct
FROM clean_orders WHERE category IS NOT NULL GROUP BY 1
HAVING count(*) FILTER (WHERE order_status = 'Completed') > 0""")
ORDERS_BY_WEEKDAY_SQL = with_clean("""
SELECT d.day_index, d.day_of_week, c.rows FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
  (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) d(day_index, day_of_week)
LEFT JOIN (SELECT order_day_of_week, count(*) AS rows FROM clean_orders WHERE order_date IS NOT NULL GROUP BY 1) c
  ON c.order_day_of_week = d.day_of_week ORDER BY 1""")
RETURN_RATE_BY_SQL = with_clean("""
SELECT 'category' AS dimension, category AS value, count(*) AS rows,
       round_even(count(*) FILTER (WHERE is_returned) / count(*) * 100 * 100, 0) / 100 AS return_rate_pct
FROM clean_orders WHERE category IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'payment_method', payment_method, count(*),
       round_even(count(*) FILTER (WHERE is_returned) / count(*) * 100 * 100, 0) / 100
FROM clean_orders WHERE payment_method IS NOT NULL GROUP BY 2""")
