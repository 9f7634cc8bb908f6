"""Saved dashboard views: which clean orders each view selects, and per-view KPIs,
cohort retention and churn.

A view selects orders by an inclusive calendar-date range and four value lists
(empty list = no restriction). Instead of a nested-loop join of every view
with every order, each view is expanded to one row per calendar day it covers
(bounded by the calendar, not by the data) and joined to orders on the order
day; the value lists are then checked per matching pair. Spark broadcasts the
view-day table when its runtime size allows and shuffles on the day otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.expressions import mean_money, rnd, sum_money_or_zero
from shopscope.operators import cohorts as H
from shopscope.operators.cleaning import with_clean

LIST_FILTERS = [("states", "customer_state"), ("categories", "category"), ("statuses", "order_status"),
                ("devices", "device_type")]


def _allows(list_col: str, value_col: str) -> F.Column:
    return (F.size(F.col(list_col)) == 0) | F.coalesce(F.array_contains(F.col(list_col), F.col(value_col)),
                                                        F.lit(False))


def view_matches(views: DataFrame, clean: DataFrame) -> DataFrame:
    """Clean orders joined to each view that selects them, with ``view_id`` added."""
    days = views.select(
        "view_id", *[c for c, _ in LIST_FILTERS],
        F.explode(F.when(F.col("date_from") <= F.col("date_to"),
                         F.sequence(F.col("date_from"), F.col("date_to")))
                  .otherwise(F.array().cast("array<date>"))).alias("_day"))
    dated = clean.where(F.col("order_date").isNotNull()).withColumn("_day", F.to_date("order_date"))
    joined = dated.join(days, "_day", "inner")
    cond = None
    for list_col, value_col in LIST_FILTERS:
        c = _allows(list_col, value_col)
        cond = c if cond is None else cond & c
    return joined.where(cond).drop("_day", *[c for c, _ in LIST_FILTERS])


def view_orders(views: DataFrame, clean: DataFrame) -> DataFrame:
    """(view_id, order_id) for every order a view selects."""
    return view_matches(views, clean).select("view_id", "order_id")


def view_kpis(views: DataFrame, clean: DataFrame) -> DataFrame:
    """Revenue, orders, customers, order value and return rate per view; empty views give 0, 0, 0, null, null."""
    done = F.col("order_status") == "Completed"
    matched = view_matches(views, clean)
    agg = matched.groupBy("view_id").agg(
        sum_money_or_zero(F.when(done, F.col("total_amount"))).alias("total_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        rnd(mean_money(F.when(done, F.col("total_amount"))), 2).alias("avg_order_value"),
        rnd(F.avg(F.col("is_returned").cast("double")) * F.lit(100.0), 2).alias("return_rate_pct"))
    out = views.select("view_id").join(agg, "view_id", "left")
    return out.select("view_id", F.coalesce(F.col("total_revenue"), F.lit(0.0)).alias("total_revenue"),
                      F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
                      F.coalesce(F.col("total_customers"), F.lit(0)).cast("bigint").alias("total_customers"),
                      "avg_order_value", "return_rate_pct")


def _view_completed(views: DataFrame, clean: DataFrame) -> DataFrame:
    return view_matches(views, clean.where(F.col("order_status") == "Completed"))


def view_cohort_retention(views: DataFrame, clean: DataFrame) -> DataFrame:
    """Cohort counts and retention within each view; the view redefines each customer's first purchase."""
    long = H.cohort_counts_long(_view_completed(views, clean), by=["view_id"])
    return long.select("view_id", "cohort_month", "cohort_index", "customers", "retention_pct")


def view_monthly_churn(views: DataFrame, clean: DataFrame) -> DataFrame:
    """Monthly churn over the completed orders each view selects."""
    return H.monthly_churn(_view_completed(views, clean), by=["view_id"])


# DuckDB statements of the view queries.
VIEW_MATCH_CTE = """
, view_orders AS (
  SELECT v.view_id, o.* FROM saved_views v JOIN clean_orders o
    ON o.order_date IS NOT NULL AND CAST(o.order_date AS DATE) BETWEEN v.date_from AND v.date_to
   AND (len(v.states) = 0 OR coalesce(list_contains(v.states, o.customer_state), false))
   AND (len(v.categories) = 0 OR coalesce(list_contains(v.categories, o.category), false))
   AND (len(v.statuses) = 0 OR coalesce(list_contains(v.statuses, o.order_status), false))
   AND (len(v.devices) = 0 OR coalesce(list_contains(v.devices, o.device_type), false)))
"""
VIEW_ORDERS_SQL = with_clean(VIEW_MATCH_CTE.replace("\n, view_orders", ", view_orders", 1)
                             + "SELECT view_id, order_id FROM view_orders")
VIEW_KPIS_SQL = with_clean(VIEW_MATCH_CTE.replace("\n, view_orders", ", view_orders", 1) + """
SELECT v.view_id,
  coalesce(sum(round_even(total_amount * 100, 0)) FILTER (WHERE order_status = 'Completed')::BIGINT / 100.0, 0.0) AS total_revenue,
  count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
  round_even(sum(round_even(total_amount * 100, 0)) FILTER (WHERE order_status = 'Completed')::BIGINT
             / count(total_amount) FILTER (WHERE order_status = 'Completed') / 100.0 * 100, 0) / 100 AS avg_order_value,
  round_even(avg(CASE WHEN o.order_id IS NULL THEN NULL WHEN is_returned THEN 1.0 ELSE 0.0 END) * 100 * 100, 0) / 100 AS return_rate_pct
FROM saved_views v LEFT JOIN view_orders o USING (view_id) GROUP BY v.view_id""")
_VIEW_COMPLETED = """
, vc AS (SELECT * FROM view_orders WHERE order_status = 'Completed')
, vcm AS (SELECT DISTINCT view_id, customer_id, year(order_date) * 12 + month(order_date) - 1 AS m FROM vc)
"""
VIEW_COHORT_RETENTION_SQL = with_clean(VIEW_MATCH_CTE.replace("\n, view_orders", ", view_orders", 1) + _VIEW_COMPLETED + """
, vca AS (SELECT view_id, customer_id, m, min(m) OVER (PARTITION BY view_id, customer_id) AS c FROM vcm)
, vcells AS (SELECT view_id, c, m - c AS k, count(DISTINCT customer_id) AS n FROM vca WHERE m - c <= 12 GROUP BY 1, 2, 3)
SELECT a.view_id, printf('%04d-%02d', a.c // 12, a.c % 12 + 1) AS cohort_month, CAST(a.k AS INTEGER) AS cohort_index,
       a.n AS customers, round_even(a.n / s.n * 10000, 0) / 10000 * 100 AS retention_pct
FROM vcells a JOIN vcells s ON s.view_id = a.view_id AND s.c = a.c AND s.k = 0 WHERE s.n >= 5""")
VIEW_MONTHLY_CHURN_SQL = with_clean(VIEW_MATCH_CTE.replace("\n, view_orders", ", view_orders", 1) + _VIEW_COMPLETED + """
, vmi AS (SELECT view_id, m, row_number() OVER (PARTITION BY view_id ORDER BY m) AS i FROM (SELECT DISTINCT view_id, m FROM vcm))
, vx AS (SELECT * FROM vcm JOIN vmi USING (view_id, m))
, vact AS (SELECT view_id, i, m, count(*) AS n FROM vx GROUP BY 1, 2, 3)
, vret AS (SELECT b.view_id, b.i, count(*) AS r FROM vx a JOIN vx b ON a.view_id = b.view_id AND a.customer_id = b.customer_id AND b.i = a.i + 1 GROUP BY 1, 2)
SELECT cur.view_id, printf('%04d-%02d', cur.m // 12, cur.m % 12 + 1) AS month, cur.n AS active_customers,
       prev.n - coalesce(r.r, 0) AS churned, round_even((prev.n - coalesce(r.r, 0)) / prev.n * 100 * 100, 0) / 100 AS churn_rate_pct
FROM vact cur JOIN vact prev ON prev.view_id = cur.view_id AND prev.i = cur.i - 1
LEFT JOIN vret r ON r.view_id = cur.view_id AND r.i = cur.i""")


def slice_orders(clean: DataFrame, date_from=None, date_to=None, states: list[str] | None = None,
                 categories: list[str] | None = None, statuses: list[str] | None = None,
                 devices: list[str] | None = None) -> DataFrame:
    """Clean orders inside an inclusive calendar-date range whose values are in the given lists.

    An empty or missing list means no restriction; a missing bound means an
    open range. The predicates are on stored columns, so Spark pushes them
    into a Parquet scan of the clean table.
    """
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (F.col("order_date") >= F.lit(date_from).cast("timestamp_ntz"))
    if date_to is not None:
        cond = cond & (F.col("order_date") < F.date_add(F.lit(date_to).cast("date"), 1).cast("timestamp_ntz"))
    for values, column in ((states, "customer_state"), (categories, "category"), (statuses, "order_status"),
                           (devices, "device_type")):
        if values:
            cond = cond & F.col(column).isin(list(values))
    return clean.where(cond)
