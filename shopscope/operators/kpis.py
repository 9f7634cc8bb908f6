"""Headline KPIs, growth and trend figures over clean orders.

Populations differ by measure: revenue, order value and rating use completed
orders; order, customer and return counts use every status. "Previous" month
or year means the previous one that has completed orders, skipping gaps.
Per-period tables are bounded by the calendar, so windows over them are cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.expressions import (
    cents, epoch_micros, mean_money, month_index, pct_change, rnd,
)
from shopscope.functions.quantiles import percentile_row
from shopscope.operators.cleaning import with_clean

def _done() -> F.Column:
    return F.col("order_status") == "Completed"


def _customer_month(completed: DataFrame) -> DataFrame:
    """Distinct (customer_id, month index) of completed, dated orders."""
    return (completed.where(F.col("order_date").isNotNull())
            .select("customer_id", month_index("order_date").alias("m")).distinct())


def _last_two_months(completed: DataFrame) -> DataFrame:
    """One row: the last observed month ``m_last`` and the one before ``m_prev`` (null if none)."""
    months = completed.where(F.col("order_date").isNotNull()).select(month_index("order_date").alias("m")).distinct()
    top2 = months.orderBy(F.col("m").desc()).limit(2)
    return top2.agg(F.max("m").alias("m_last"),
                    F.when(F.count(F.lit(1)) == 2, F.min("m")).alias("m_prev"))


def mom_and_retention(completed: DataFrame) -> DataFrame:
    """One row: month-over-month revenue growth and retention between the last two observed months."""
    dated = completed.where(F.col("order_date").isNotNull()).withColumn("m", month_index("order_date"))
    last2 = _last_two_months(completed)
    monthly = dated.groupBy("m").agg(F.sum(cents("total_amount")).alias("c"))
    rev = (monthly.crossJoin(F.broadcast(last2))
           .agg(F.max(F.when(F.col("m") == F.col("m_last"), F.col("c"))).alias("c_last"),
                F.max(F.when(F.col("m") == F.col("m_prev"), F.col("c"))).alias("c_prev"),
                F.max("m_prev").alias("m_prev")))
    cm = _customer_month(completed).crossJoin(F.broadcast(last2)).where(
        (F.col("m") == F.col("m_last")) | (F.col("m") == F.col("m_prev")))
    per_customer = cm.groupBy("customer_id").agg(
        F.max((F.col("m") == F.col("m_prev")).cast("int")).alias("in_prev"),
        F.max((F.col("m") == F.col("m_last")).cast("int")).alias("in_last"))
    kept = per_customer.agg(F.sum("in_prev").alias("prev_n"),
                            F.sum(F.col("in_prev") * F.col("in_last")).alias("both_n"))
    out = rev.crossJoin(kept)
    has_two = F.col("m_prev").isNotNull()
    return out.select(
        F.when(has_two, pct_change(F.col("c_last") / 100.0, F.col("c_prev") / 100.0)).otherwise(F.lit(0.0))
         .alias("mom_revenue_growth"),
        F.when(has_two & (F.col("prev_n") > 0), rnd(F.col("both_n") / F.col("prev_n") * F.lit(100.0), 2))
         .otherwise(F.lit(0.0)).alias("retention_rate_pct"))


# The columns of clean orders that the headline KPIs read.
HEADLINE_COLUMNS = ["customer_id", "order_date", "order_status", "total_amount", "rating", "is_returned"]


def headline_kpis(clean: DataFrame) -> DataFrame:
    """One row of the ten headline KPIs.

    Clean orders are unique by ``order_id`` and have a customer, so one aggregate per customer gives the
    counts of both, the sums and the revenue of customers with more than one order of any status.
    """
    done_rating = F.when(_done(), F.col("rating"))
    per_customer = clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_returned")).alias("returned"),
        F.sum(F.when(_done(), cents("total_amount"))).alias("c"), F.count(F.when(_done(), F.col("total_amount"))).alias("amounts"),
        F.sum(done_rating).alias("rating"), F.count(done_rating).alias("ratings"))
    sums = per_customer.agg(
        F.count(F.lit(1)).alias("total_customers"), F.sum(F.when(F.col("n") > 1, F.col("c"))).alias("repeat"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "returned", "c", "amounts", "rating", "ratings")])
    mean_rating = F.try_divide("rating", "ratings")
    base = sums.select(
        (F.col("c") / F.lit(100.0)).alias("total_revenue"), F.col("n").alias("total_orders"), "total_customers",
        rnd(F.try_divide("c", "amounts") / F.lit(100.0), 2).alias("avg_order_value"),
        rnd(mean_rating, 2).alias("avg_rating"),
        rnd(F.try_divide("returned", "n") * F.lit(100.0), 2).alias("return_rate_pct"),
        rnd((mean_rating - F.lit(1.0)) / F.lit(4.0) * F.lit(100.0), 1).alias("net_promoter_score"),
        F.coalesce(rnd(F.try_divide(F.coalesce("repeat", F.lit(0)), F.col("c")) * F.lit(100.0), 2), F.lit(0.0)).alias("repeat_revenue_pct"))
    out = base.crossJoin(mom_and_retention(clean.where(_done())))
    return out.select("total_revenue", "total_orders", "total_customers", "avg_order_value", "avg_rating",
                      "return_rate_pct", "net_promoter_score", "repeat_revenue_pct", "mom_revenue_growth",
                      "retention_rate_pct")


def clv_estimate(clean: DataFrame) -> DataFrame:
    """One row: completed mean order value x orders / max(customers, 1), unrounded."""
    agg = clean.agg(mean_money(F.when(_done(), F.col("total_amount"))).alias("aov"),
                    F.count(F.lit(1)).alias("orders"),
                    F.count_distinct("customer_id").alias("customers"))
    return agg.select((F.col("aov") * F.col("orders") / F.greatest(F.col("customers"), F.lit(1)))
                      .alias("clv_estimate"))


PERIOD_METRICS = ["revenue", "orders", "customers", "avg_order_value", "return_rate"]


def period_comparison(clean: DataFrame) -> DataFrame:
    """Earlier versus later half of the timeline, split at the exact median order instant."""
    dated = clean.where(F.col("order_date").isNotNull()).withColumn("_t", epoch_micros("order_date").cast("double"))
    split = percentile_row(dated, "_t", {"split": 0.5}).select("split")
    tagged = dated.crossJoin(F.broadcast(split)).withColumn("_after", F.col("_t") >= F.col("split"))
    per_customer, aggs = [], []
    for side, cond in (("before", ~F.col("_after")), ("after", F.col("_after"))):
        amount = F.when(cond & _done(), F.col("total_amount"))
        per_customer += [F.sum(cents(amount)).alias(f"_cents_{side}"), F.count(amount).alias(f"_amounts_{side}"),
                         F.count_if(cond).alias(f"_n_{side}"), F.count_if(cond & F.col("is_returned")).alias(f"_returned_{side}")]
        revenue, orders = F.sum(f"_cents_{side}"), F.sum(f"_n_{side}")
        aggs += [
            (revenue / F.lit(100.0)).alias(f"revenue_{side}"),
            F.coalesce(orders, F.lit(0)).cast("double").alias(f"orders_{side}"),
            F.count_if(F.col(f"_n_{side}") > 0).cast("double").alias(f"customers_{side}"),
            (F.try_divide(revenue, F.sum(f"_amounts_{side}")) / F.lit(100.0)).alias(f"avg_order_value_{side}"),
            (F.try_divide(F.sum(f"_returned_{side}"), orders) * F.lit(100.0)).alias(f"return_rate_{side}"),
        ]
    # Clean orders are unique by order id, so one aggregate per customer counts both.
    wide = tagged.groupBy("customer_id").agg(*per_customer).agg(*aggs)
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}_before").alias("before"), F.col(f"{m}_after").alias("after"))
        for m in PERIOD_METRICS])).alias("s")).select("s.*")
    return stacked.withColumn("change_pct", pct_change("after", "before", 1))


def modal_behaviour(clean: DataFrame) -> DataFrame:
    """One row: the most frequent payment method, device and weekday; ties to the smallest value."""
    return clean.agg(F.mode("payment_method", True).alias("top_payment_method"),
                     F.mode("device_type", True).alias("top_device_type"),
                     F.mode(F.when(F.col("order_date").isNotNull(), F.col("order_day_of_week")), True)
                     .alias("best_day_of_week"))


def customer_summary(customer_features: DataFrame, clean: DataFrame) -> DataFrame:
    """One row: mean customer lifetime value and the share of customers with repeat orders."""
    avg_clv = customer_features.agg(F.coalesce(rnd(F.avg("clv"), 2), F.lit(0.0)).alias("avg_clv"))
    per_customer = clean.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    rep = per_customer.agg(F.count_if(F.col("n") > 1).alias("rep"), F.count(F.lit(1)).alias("tot"))
    rep = rep.select(F.when(F.col("tot") == 0, F.lit(0.0)).otherwise(
        rnd(F.col("rep") / F.col("tot") * F.lit(100.0), 2)).alias("pct_repeat_customers"))
    return avg_clv.crossJoin(rep)


def new_vs_returning(clean: DataFrame) -> DataFrame:
    """Customers with exactly one order and with two or more, any status."""
    per_customer = clean.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    typed = per_customer.select(F.when(F.col("n") == 1, F.lit("New (1 order)"))
                                .otherwise(F.lit("Returning (2+ orders)")).alias("customer_type"))
    return typed.groupBy("customer_type").agg(F.count(F.lit(1)).alias("customers"))


def _last_two_years(completed: DataFrame) -> DataFrame:
    years = completed.where(F.col("order_date").isNotNull()).select("order_year").distinct()
    top2 = years.orderBy(F.col("order_year").desc()).limit(2)
    return top2.agg(F.max("order_year").alias("last_year"),
                    F.when(F.count(F.lit(1)) == 2, F.min("order_year")).alias("previous_year"))


def yoy_growth(completed: DataFrame) -> DataFrame:
    """One row: growth of completed revenue between the last two observed years, and a trend label."""
    yearly = revenue_by_year(completed)
    years = _last_two_years(completed)
    joined = years.crossJoin(yearly).agg(
        F.max("last_year").alias("last_year"), F.max("previous_year").alias("previous_year"),
        F.max(F.when(F.col("order_year") == F.col("last_year"), F.col("c"))).alias("c_last"),
        F.max(F.when(F.col("order_year") == F.col("previous_year"), F.col("c"))).alias("c_prev"))
    growth = F.when(F.col("previous_year").isNull(), F.lit(0.0)).otherwise(
        pct_change(F.col("c_last") / 100.0, F.col("c_prev") / 100.0))
    out = joined.select(F.col("last_year").cast("int"), F.col("previous_year").cast("int"),
                        growth.alias("yoy_revenue_growth"))
    trend = (F.when(F.col("yoy_revenue_growth") > 5, "Growing")
             .when(F.col("yoy_revenue_growth") < -5, "Declining").otherwise("Stable"))
    return out.withColumn("revenue_trend", trend)


def revenue_by_year(completed: DataFrame) -> DataFrame:
    return (completed.where(F.col("order_date").isNotNull())
            .groupBy("order_year").agg(F.sum(cents("total_amount")).alias("c")))


def category_yoy_growth(completed: DataFrame) -> DataFrame:
    """Completed revenue per category in the last two observed years and its growth."""
    years = _last_two_years(completed).where(F.col("previous_year").isNotNull())
    rows = (completed.where(F.col("order_date").isNotNull() & F.col("category").isNotNull())
            .crossJoin(F.broadcast(years))
            .where((F.col("order_year") == F.col("last_year")) | (F.col("order_year") == F.col("previous_year"))))
    agg = rows.groupBy("category").agg(
        F.sum(F.when(F.col("order_year") == F.col("previous_year"), cents("total_amount"))).alias("cp"),
        F.sum(F.when(F.col("order_year") == F.col("last_year"), cents("total_amount"))).alias("cl"))
    return agg.select(
        "category", (F.col("cp") / F.lit(100.0)).alias("revenue_previous"),
        (F.col("cl") / F.lit(100.0)).alias("revenue_last"),
        F.when(F.col("cp").isNotNull() & F.col("cl").isNotNull() & (F.col("cp") != 0),
               rnd((F.col("cl") / F.lit(100.0) - F.col("cp") / F.lit(100.0)) / (F.col("cp") / F.lit(100.0))
                   * F.lit(100.0), 2)).alias("growth_pct"))


# DuckDB statements of the KPIs above.
_MONTHS_CTE = """
, cm AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS m FROM completed_orders WHERE order_date IS NOT NULL)
, mon AS (SELECT year(order_date) * 12 + month(order_date) - 1 AS m, sum(round_even(total_amount * 100, 0))::BIGINT AS c
          FROM completed_orders WHERE order_date IS NOT NULL GROUP BY 1)
, last2 AS (SELECT max(m) AS m_last, CASE WHEN count(*) = 2 THEN min(m) END AS m_prev FROM (SELECT m FROM mon ORDER BY m DESC LIMIT 2))
"""
HEADLINE_KPIS_SQL = with_clean(_MONTHS_CTE + """
, pc AS (SELECT customer_id, count(DISTINCT order_id) AS n_all,
                sum(round_even(total_amount * 100, 0)) FILTER (WHERE order_status = 'Completed') AS c
         FROM clean_orders GROUP BY 1)
SELECT
  coalesce((SELECT sum(round_even(total_amount * 100, 0))::BIGINT / 100.0 FROM completed_orders), 0.0) AS total_revenue,
  (SELECT count(DISTINCT order_id) FROM clean_orders) AS total_orders,
  (SELECT count(DISTINCT customer_id) FROM clean_orders) AS total_customers,
  (SELECT round_even(sum(round_even(total_amount * 100, 0))::BIGINT / count(total_amount) / 100.0 * 100, 0) / 100 FROM completed_orders) AS avg_order_value,
  (SELECT round_even(avg(rating) * 100, 0) / 100 FROM completed_orders) AS avg_rating,
  (SELECT round_even(avg(CASE WHEN is_returned THEN 1.0 ELSE 0.0 END) * 100 * 100, 0) / 100 FROM clean_orders) AS return_rate_pct,
  (SELECT round_even((avg(rating) - 1) / 4 * 100 * 10, 0) / 10 FROM completed_orders) AS net_promoter_score,
  (SELECT CASE WHEN coalesce(sum(c), 0) = 0 THEN 0.0 ELSE round_even(coalesce(sum(c) FILTER (WHERE n_all > 1), 0) / sum(c) * 100 * 100, 0) / 100 END FROM pc) AS repeat_revenue_pct,
  (SELECT CASE WHEN l.m_prev IS NULL THEN 0.0 WHEN p.c IS NULL OR p.c = 0 THEN 0.0
               ELSE round_even((a.c / 100.0 - p.c / 100.0) / (p.c / 100.0) * 100 * 100, 0) / 100 END
   FROM last2 l LEFT JOIN mon a ON a.m = l.m_last LEFT JOIN mon p ON p.m = l.m_prev) AS mom_revenue_growth,
  (SELECT CASE WHEN l.m_prev IS NULL THEN 0.0 ELSE
      round_even((SELECT count(*) FROM cm x WHERE x.m = l.m_prev AND EXISTS (SELECT 1 FROM cm y WHERE y.m = l.m_last AND y.customer_id = x.customer_id))
                 / (SELECT count(*) FROM cm x WHERE x.m = l.m_prev) * 100 * 100, 0) / 100 END FROM last2 l) AS retention_rate_pct
""".replace("\n, cm", ", cm", 1))
CLV_ESTIMATE_SQL = with_clean("""
SELECT (SELECT sum(round_even(total_amount * 100, 0))::BIGINT / count(total_amount) / 100.0 FROM completed_orders)
       * (SELECT count(DISTINCT order_id) FROM clean_orders) / greatest((SELECT count(DISTINCT customer_id) FROM clean_orders), 1) AS clv_estimate""")
MODAL_BEHAVIOUR_SQL = with_clean("""
SELECT (SELECT payment_method FROM clean_orders WHERE payment_method IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_payment_method,
       (SELECT device_type FROM clean_orders WHERE device_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_device_type,
       (SELECT order_day_of_week FROM clean_orders WHERE order_day_of_week IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS best_day_of_week""")
NEW_VS_RETURNING_SQL = with_clean("""
SELECT CASE WHEN n = 1 THEN 'New (1 order)' ELSE 'Returning (2+ orders)' END AS customer_type, count(*) AS customers
FROM (SELECT customer_id, count(DISTINCT order_id) AS n FROM clean_orders GROUP BY 1) GROUP BY 1""")
_YEARS_CTE = """
, yr AS (SELECT order_year, sum(round_even(total_amount * 100, 0))::BIGINT AS c FROM completed_orders WHERE order_date IS NOT NULL GROUP BY 1)
, y2 AS (SELECT max(order_year) AS last_year, CASE WHEN count(*) = 2 THEN min(order_year) END AS previous_year
         FROM (SELECT order_year FROM yr ORDER BY order_year DESC LIMIT 2))
"""
YOY_GROWTH_SQL = with_clean((_YEARS_CTE + """
SELECT last_year::INTEGER AS last_year, previous_year::INTEGER AS previous_year, g AS yoy_revenue_growth,
       CASE WHEN g > 5 THEN 'Growing' WHEN g < -5 THEN 'Declining' ELSE 'Stable' END AS revenue_trend
FROM (SELECT y2.*, CASE WHEN previous_year IS NULL OR p.c IS NULL OR p.c = 0 THEN 0.0
                        ELSE round_even((a.c / 100.0 - p.c / 100.0) / (p.c / 100.0) * 100 * 100, 0) / 100 END AS g
      FROM y2 LEFT JOIN yr a ON a.order_year = y2.last_year LEFT JOIN yr p ON p.order_year = y2.previous_year)""").replace(
    "\n, yr", ", yr", 1))
CATEGORY_YOY_GROWTH_SQL = with_clean((_YEARS_CTE + """
, cy AS (SELECT category,
           sum(round_even(total_amount * 100, 0)) FILTER (WHERE order_year = previous_year)::BIGINT AS cp,
           sum(round_even(total_amount * 100, 0)) FILTER (WHERE order_year = last_year)::BIGINT AS cl
         FROM completed_orders, y2 WHERE order_date IS NOT NULL AND category IS NOT NULL AND previous_year IS NOT NULL
           AND order_year IN (last_year, previous_year) GROUP BY 1)
SELECT category, cp / 100.0 AS revenue_previous, cl / 100.0 AS revenue_last,
       CASE WHEN cp IS NOT NULL AND cl IS NOT NULL AND cp <> 0 THEN round_even((cl / 100.0 - cp / 100.0) / (cp / 100.0) * 100 * 100, 0) / 100 END AS growth_pct
FROM cy""").replace("\n, yr", ", yr", 1))
PERIOD_COMPARISON_SQL = with_clean("""
, d AS (SELECT *, epoch_us(order_date)::DOUBLE AS t FROM clean_orders WHERE order_date IS NOT NULL)
, sp AS (SELECT quantile_cont(t, 0.5) AS split FROM d)
, w AS (
  SELECT sum(round_even(total_amount * 100, 0)) FILTER (WHERE t < split AND order_status = 'Completed')::BIGINT / 100.0 AS revenue_b,
         sum(round_even(total_amount * 100, 0)) FILTER (WHERE t >= split AND order_status = 'Completed')::BIGINT / 100.0 AS revenue_a,
         count(DISTINCT order_id) FILTER (WHERE t < split)::DOUBLE AS orders_b, count(DISTINCT order_id) FILTER (WHERE t >= split)::DOUBLE AS orders_a,
         count(DISTINCT customer_id) FILTER (WHERE t < split)::DOUBLE AS customers_b, count(DISTINCT customer_id) FILTER (WHERE t >= split)::DOUBLE AS customers_a,
         sum(round_even(total_amount * 100, 0)) FILTER (WHERE t < split AND order_status = 'Completed')::BIGINT
           / count(total_amount) FILTER (WHERE t < split AND order_status = 'Completed') / 100.0 AS aov_b,
         sum(round_even(total_amount * 100, 0)) FILTER (WHERE t >= split AND order_status = 'Completed')::BIGINT
           / count(total_amount) FILTER (WHERE t >= split AND order_status = 'Completed') / 100.0 AS aov_a,
         avg(CASE WHEN is_returned THEN 1.0 ELSE 0.0 END) FILTER (WHERE t < split) * 100 AS ret_b,
         avg(CASE WHEN is_returned THEN 1.0 ELSE 0.0 END) FILTER (WHERE t >= split) * 100 AS ret_a
  FROM d, sp)
, m AS (SELECT 'revenue' AS metric, revenue_b AS before, revenue_a AS after FROM w
  UNION ALL SELECT 'orders', orders_b, orders_a FROM w UNION ALL SELECT 'customers', customers_b, customers_a FROM w
  UNION ALL SELECT 'avg_order_value', aov_b, aov_a FROM w UNION ALL SELECT 'return_rate', ret_b, ret_a FROM w)
SELECT metric, before, after, CASE WHEN before IS NULL OR before = 0 THEN 0.0
  ELSE round_even((after - before) / before * 100 * 10, 0) / 10 END AS change_pct FROM m""".replace("\n, d AS", ", d AS", 1))
