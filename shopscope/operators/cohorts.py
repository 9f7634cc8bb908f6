"""Monthly first-purchase cohorts, retention, cohort revenue and churn.

Every operator takes an optional list of grouping columns ``by`` (for example
a saved view id), so one plan serves the whole table and every slice. No
order is shuffled by customer alone: orders are first reduced to one row per
customer and month, and whatever is joined back to orders is keyed by both, so
a customer with a third of all orders is spread over as many tasks as months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.expressions import cents, month_index, month_label, rnd
from shopscope.operators.cleaning import with_clean

#: Months that a cohort is followed, and the customers it needs for counts and retention.
HORIZON = 12
MIN_COHORT = 5


def _dated(completed: DataFrame) -> DataFrame:
    return completed.where(F.col("order_date").isNotNull())


def cohort_assign(completed: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Tag each dated completed order with its month, its customer's first month and the distance."""
    by = list(by or [])
    dated = _dated(completed).withColumn("_m", month_index("order_date"))
    # A customer has at most one row per calendar month in this window.
    months = dated.select(*by, "customer_id", "_m").distinct().withColumn(
        "_c", F.min("_m").over(Window.partitionBy(*by, "customer_id")))
    tagged = dated.join(months, [*by, "customer_id", "_m"], "inner")
    return tagged.select(*by, "order_id", "customer_id", month_label("_m").alias("order_period"),
                         month_label("_c").alias("cohort_month"),
                         (F.col("_m") - F.col("_c")).cast("int").alias("cohort_index"),
                         "total_amount")


def customer_months(completed: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per customer and month with a dated completed order: exact cents spent and number of amounts.

    ``month_index`` counts months from year 0. Cohort cells and churn both follow from this table.
    """
    return (_dated(completed).groupBy(*(by or []), "customer_id", month_index("order_date").alias("month_index"))
            .agg(F.sum(cents("total_amount")).alias("spent_cents"), F.count("total_amount").alias("amounts")))


def cohort_cells(months: DataFrame, by: list[str] | None = None, horizon: int = HORIZON) -> DataFrame:
    """Long cohort table from :func:`customer_months`: per (cohort_month, cohort_index <= ``horizon``) distinct
    customers, mean order amount and mean spend per customer.
    """
    by = list(by or [])
    first = F.min("month_index").over(Window.partitionBy(*by, "customer_id"))
    tagged = months.withColumn("_first", first).withColumn("_k", F.col("month_index") - F.col("_first"))
    inside = tagged.where(F.col("_k") <= horizon)
    cells = inside.groupBy(*by, "_first", "_k").agg(
        F.count(F.lit(1)).alias("customers"),
        (F.sum("spent_cents") / F.sum("amounts") / F.lit(100.0)).alias("_mean_amount"),
        (F.sum("spent_cents") / F.lit(100.0) / F.count(F.lit(1))).alias("_mean_spend"))
    return cells.select(*by, month_label("_first").alias("cohort_month"), F.col("_k").cast("int").alias("cohort_index"),
                        "customers", "_mean_amount", "_mean_spend")


def _with_size(cells: DataFrame, by: list[str]) -> DataFrame:
    size = cells.where(F.col("cohort_index") == 0).select(*by, "cohort_month", F.col("customers").alias("_size"))
    return cells.join(size, [*by, "cohort_month"], "left")


def _wide(long: DataFrame, by: list[str], value: str, cast: str, horizon: int) -> DataFrame:
    aggs = [F.max(F.when(F.col("cohort_index") == k, F.col(value))).cast(cast).alias(f"month_{k}")
            for k in range(horizon + 1)]
    return long.groupBy(*by, "cohort_month").agg(*aggs)


def cohort_counts_long(completed: DataFrame, by: list[str] | None = None, horizon: int = HORIZON, smallest: int = MIN_COHORT) -> DataFrame:
    """Cells of cohorts with at least ``smallest`` customers: customers and retention in percent."""
    by = list(by or [])
    cells = _with_size(cohort_cells(customer_months(completed, by), by, horizon), by)
    big = cells.where(F.col("_size") >= smallest)
    return big.select(*by, "cohort_month", "cohort_index", "customers",
                      (rnd(F.col("customers") / F.col("_size"), 4) * F.lit(100.0)).alias("retention_pct"))


def cohort_counts(completed: DataFrame, horizon: int = HORIZON, smallest: int = MIN_COHORT) -> DataFrame:
    """Customers of each cohort of at least ``smallest`` still buying 0..``horizon`` months later, one column per month."""
    return _wide(cohort_counts_long(completed, None, horizon, smallest), [], "customers", "bigint", horizon)


def cohort_retention(completed: DataFrame, horizon: int = HORIZON, smallest: int = MIN_COHORT) -> DataFrame:
    """Retention of each cohort of at least ``smallest`` 0..``horizon`` months later, percent of month 0."""
    return _wide(cohort_counts_long(completed, None, horizon, smallest), [], "retention_pct", "double", horizon)


def cohort_revenue(completed: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Mean order amount per cohort cell, every cohort included."""
    cells = cohort_cells(customer_months(completed), horizon=horizon)
    return _wide(cells.withColumn("_v", rnd("_mean_amount", 2)), [], "_v", "double", horizon)


def cohort_revenue_per_customer(completed: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Mean spend per customer who bought in the month, per cohort cell, every cohort included."""
    cells = cohort_cells(customer_months(completed), horizon=horizon)
    return _wide(cells.withColumn("_v", rnd("_mean_spend", 2)), [], "_v", "double", horizon)


def cohort_suite_cells(months: DataFrame, horizon: int = HORIZON, smallest: int = MIN_COHORT) -> DataFrame:
    """Long cohort cells from :func:`customer_months`, with counts and retention (null below
    ``smallest`` customers) and mean order revenue.
    """
    cells = _with_size(cohort_cells(months, horizon=horizon), [])
    big = F.col("_size") >= smallest
    return cells.select("cohort_month", "cohort_index",
                        F.when(big, F.col("customers")).alias("customers"),
                        F.when(big, rnd(F.col("customers") / F.col("_size"), 4) * F.lit(100.0)).alias("retention_pct"),
                        rnd("_mean_amount", 2).alias("avg_order_revenue"))


def monthly_churn(completed: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per observed month but the first: actives, customers lost since the previous observed month, rate."""
    return churn_of_months(customer_months(completed, by), by)


def churn_of_months(customer_month: DataFrame, by: list[str] | None = None) -> DataFrame:
    """:func:`monthly_churn` from the table of :func:`customer_months`."""
    by = list(by or [])
    cm = customer_month.select(*by, "customer_id", F.col("month_index").alias("m"))
    months = cm.select(*by, "m").distinct()
    # One row per observed month and group: bounded by the calendar.
    order = Window.partitionBy(*by).orderBy("m") if by else Window.orderBy("m")
    months = months.withColumn("i", F.row_number().over(order))
    indexed = cm.join(months, [*by, "m"], "inner")
    prev = indexed.select(*by, "customer_id", (F.col("i") + 1).alias("i"))
    retained = (indexed.join(prev, [*by, "customer_id", "i"], "inner")
                .groupBy(*by, "i").agg(F.count(F.lit(1)).alias("retained")))
    active = indexed.groupBy(*by, "i").agg(F.count(F.lit(1)).alias("active_customers"))
    prev_active = active.select(*by, (F.col("i") + 1).alias("i"), F.col("active_customers").alias("_prev"))
    out = (active.join(prev_active, [*by, "i"], "inner")
           .join(retained, [*by, "i"], "left")
           .join(months, [*by, "i"], "inner"))
    churned = F.col("_prev") - F.coalesce(F.col("retained"), F.lit(0))
    return out.select(*by, month_label("m").alias("month"), F.col("active_customers").cast("bigint"),
                      churned.cast("bigint").alias("churned"),
                      rnd(churned / F.col("_prev") * F.lit(100.0), 2).alias("churn_rate_pct"))


def average_churn(churn: DataFrame) -> DataFrame:
    """One row: number of churn months and the plain mean of their rates."""
    return churn.agg(F.count(F.lit(1)).alias("months"), F.avg("churn_rate_pct").alias("avg_churn_rate_pct"))


# DuckDB statements of the cohort operators.
COHORT_CTE = """
, ca AS (
  SELECT order_id, customer_id, total_amount, m, min(m) OVER (PARTITION BY customer_id) AS c
  FROM (SELECT *, year(order_date) * 12 + month(order_date) - 1 AS m FROM completed_orders WHERE order_date IS NOT NULL)
)
, cells AS (
  SELECT c, m - c AS k, count(DISTINCT customer_id) AS customers,
         sum(round_even(total_amount * 100, 0))::BIGINT / count(total_amount) / 100.0 AS mean_amount,
         sum(round_even(total_amount * 100, 0))::BIGINT / 100.0 / count(DISTINCT customer_id) AS mean_spend
  FROM ca WHERE m - c <= 12 GROUP BY 1, 2
)
, sized AS (SELECT cells.*, s.customers AS size FROM cells LEFT JOIN cells s ON s.c = cells.c AND s.k = 0)
"""


def _label(col: str) -> str:
    return f"printf('%04d-%02d', ({col}) // 12, ({col}) % 12 + 1)"


def _wide_sql(value: str, where: str, cast: str) -> str:
    cols = ", ".join(f"CAST(max({value}) FILTER (WHERE k = {k}) AS {cast}) AS month_{k}" for k in range(HORIZON + 1))
    return f"SELECT {_label('c')} AS cohort_month, {cols} FROM sized {where} GROUP BY c"


COHORT_ASSIGN_SQL = with_clean(COHORT_CTE.replace("\n, ca", ", ca", 1) + f"""
SELECT order_id, customer_id, {_label('m')} AS order_period, {_label('c')} AS cohort_month, CAST(m - c AS INTEGER) AS cohort_index FROM ca""")
COHORT_COUNTS_SQL = with_clean(COHORT_CTE.replace("\n, ca", ", ca", 1) + _wide_sql("customers", "WHERE size >= 5", "BIGINT"))
COHORT_RETENTION_SQL = with_clean(COHORT_CTE.replace("\n, ca", ", ca", 1) + _wide_sql(
    "round_even(customers / size * 10000, 0) / 10000 * 100", "WHERE size >= 5", "DOUBLE"))
COHORT_REVENUE_SQL = with_clean(COHORT_CTE.replace("\n, ca", ", ca", 1) + _wide_sql(
    "round_even(mean_amount * 100, 0) / 100", "", "DOUBLE"))
COHORT_REVENUE_PER_CUSTOMER_SQL = with_clean(COHORT_CTE.replace("\n, ca", ", ca", 1) + _wide_sql(
    "round_even(mean_spend * 100, 0) / 100", "", "DOUBLE"))
COHORT_SUITE_SQL = with_clean(COHORT_CTE.replace("\n, ca", ", ca", 1) + f"""
SELECT {_label('c')} AS cohort_month, CAST(k AS INTEGER) AS cohort_index,
       CASE WHEN size >= 5 THEN customers END AS customers,
       CASE WHEN size >= 5 THEN round_even(customers / size * 10000, 0) / 10000 * 100 END AS retention_pct,
       round_even(mean_amount * 100, 0) / 100 AS avg_order_revenue
FROM sized""")
MONTHLY_CHURN_BODY = """
, cm AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS m FROM completed_orders WHERE order_date IS NOT NULL)
, mi AS (SELECT m, row_number() OVER (ORDER BY m) AS i FROM (SELECT DISTINCT m FROM cm))
, act AS (SELECT i, m, count(*) AS n FROM cm JOIN mi USING (m) GROUP BY 1, 2)
, ret AS (SELECT b.i, count(*) AS r FROM (cm JOIN mi USING (m)) a JOIN (cm JOIN mi USING (m)) b
          ON a.customer_id = b.customer_id AND b.i = a.i + 1 GROUP BY 1)
, churn AS (
  SELECT cur.m, cur.n AS active_customers, prev.n - coalesce(ret.r, 0) AS churned,
         round_even((prev.n - coalesce(ret.r, 0)) / prev.n * 100 * 100, 0) / 100 AS churn_rate_pct
  FROM act cur JOIN act prev ON prev.i = cur.i - 1 LEFT JOIN ret ON ret.i = cur.i
)
"""
MONTHLY_CHURN_SQL = with_clean(MONTHLY_CHURN_BODY.replace("\n, cm", ", cm", 1) + f"""
SELECT {_label('m')} AS month, active_customers, churned, churn_rate_pct FROM churn""")
AVERAGE_CHURN_SQL = with_clean(MONTHLY_CHURN_BODY.replace("\n, cm", ", cm", 1) + """
SELECT count(*) AS months, avg(churn_rate_pct) AS avg_churn_rate_pct FROM churn""")
