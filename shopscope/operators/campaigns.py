"""Marketing campaigns: what each variant changed, and which one to send next.

``contacts`` has a row for each message: ``campaign``, ``customer_id``, ``variant`` and ``sent_date``. Each campaign
drew its customers and their variants at random, so its control group shows what would have happened anyway.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shopscope.functions.expressions import cents
from shopscope.operators.cleaning import with_clean
from shopscope.operators.customers import shopping_segment

CONTROL = "control"
WINDOW_DAYS = 30
# Standard errors on each side of a 95% confidence interval.
Z_95 = 1.96


def counted_contacts(contacts: DataFrame) -> DataFrame:
    """One row per campaign and customer: the variant and the day of the first message.

    Rows with a null are left out, as are customers who got several variants of a campaign. Variants lose case and outer spaces.
    """
    complete = contacts.dropna()
    variant = F.lower(F.trim("variant"))
    per = complete.groupBy("campaign", "customer_id").agg(F.min(variant).alias("variant"), F.max(variant).alias("_other"), F.min("sent_date").alias("sent_date"))
    return per.where(F.col("variant") == F.col("_other")).drop("_other")


def contact_results(contacts: DataFrame, completed: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Counted contacts with ``earlier_orders``, and the ``purchases`` and ``spent_cents`` of the ``days`` from the contact on.

    Orders are first reduced to one row per customer and day, so that a customer with a large part of
    all orders brings no more rows to the join than the calendar has days.
    """
    daily = completed.where(F.col("order_date").isNotNull()).groupBy("customer_id", F.to_date("order_date").alias("_day")).agg(
        F.count(F.lit(1)).alias("_orders"), F.sum(cents("total_amount")).alias("_cents"))
    joined = counted_contacts(contacts).join(daily, "customer_id", "left")
    after = F.datediff("_day", "sent_date")
    inside = after.between(0, days - 1)
    return joined.groupBy("campaign", "customer_id", "variant", "sent_date").agg(
        F.coalesce(F.sum(F.when(after < 0, F.col("_orders"))), F.lit(0)).alias("earlier_orders"),
        F.coalesce(F.sum(F.when(inside, F.col("_orders"))), F.lit(0)).alias("purchases"),
        F.coalesce(F.sum(F.when(inside, F.col("_cents"))), F.lit(0)).alias("spent_cents"))


@F.pandas_udf(DoubleType())
def two_sided_p(z: pd.Series) -> pd.Series:
    """Chance of a standard normal value at least as far from 0 as ``z``; null for null."""
    return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)), na_action="ignore")


def campaign_ab_test(results: DataFrame) -> DataFrame:
    """Per campaign and variant: customers, buyers, spend, and the difference in buyers from the control group.

    The difference comes with a 95% interval and the p-value of a two-proportion z-test with pooled share. These are null for the
    control group and for campaigns without one; the p-value also where no customer or every customer bought.
    """
    groups = results.groupBy("campaign", "variant").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("purchases") > 0).alias("buyers"),
        (F.sum("spent_cents") / F.lit(100.0) / F.count(F.lit(1))).alias("revenue_per_customer"))
    # One row per variant of a campaign.
    of_campaign = Window.partitionBy("campaign")
    is_control = F.col("variant") == CONTROL
    n, buyers = F.col("customers"), F.col("buyers")
    n0, buyers0 = (F.when(~is_control, F.max(F.when(is_control, c)).over(of_campaign)) for c in (n, buyers))
    groups = groups.withColumns({"_n0": n0, "_buyers0": buyers0, "buyer_share": buyers / n})
    p, p0 = F.col("buyer_share"), F.col("_buyers0") / F.col("_n0")
    pooled = (buyers + F.col("_buyers0")) / (n + F.col("_n0"))
    margin = F.lit(Z_95) * F.sqrt(p * (1 - p) / n + p0 * (1 - p0) / F.col("_n0"))
    z = F.when((pooled > 0) & (pooled < 1), (p - p0) / F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / F.col("_n0"))))
    # The only Python function here; it sees one row per variant of a campaign.
    return groups.select("campaign", "variant", "customers", "buyers", "buyer_share", "revenue_per_customer", (p - p0).alias("share_diff"),
                         (p - p0 - margin).alias("diff_low"), (p - p0 + margin).alias("diff_high"), two_sided_p(z).alias("p_value"))


def variant_uplift(results: DataFrame) -> DataFrame:
    """Per shopping segment and variant: the mean difference a contact made against its campaign's control group of that segment.

    A contact's segment follows from the orders before it. Contacts without such a control group are left out.
    """
    groups = results.groupBy("campaign", "variant", shopping_segment("earlier_orders").alias("shopping_segment")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("purchases") > 0).alias("_buyers"))
    # One row per variant of a campaign and segment.
    control = F.max(F.when(F.col("variant") == CONTROL, F.col("_buyers") / F.col("_n"))).over(Window.partitionBy("campaign", "shopping_segment"))
    effects = groups.withColumn("_control", control).where(F.col("_control").isNotNull())
    total = F.sum(F.col("_buyers") - F.col("_n") * F.col("_control"))
    return effects.groupBy("shopping_segment", "variant").agg(F.round(total / F.sum("_n"), 9).alias("uplift"), F.sum("_n").alias("contacts"))


def next_best_action(results: DataFrame, completed: DataFrame) -> DataFrame:
    """For each customer with a completed order, the variant that helped most on customers of the same shopping segment.

    Where nothing helped, the action is to leave the customer alone: 'control', with uplift and contacts 0.
    """
    helped = variant_uplift(results).where((F.col("variant") != CONTROL) & (F.col("uplift") > 0))
    best = F.row_number().over(Window.partitionBy("shopping_segment").orderBy(F.desc("uplift"), "variant"))
    best = helped.withColumn("_k", best).where(F.col("_k") == 1).select("shopping_segment", F.col("variant").alias("action"), "uplift", "contacts")
    customers = completed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_orders")).select("customer_id", shopping_segment().alias("shopping_segment"))
    # One row for each of the four segments.
    return customers.join(F.broadcast(best), "shopping_segment", "left").select(
        "customer_id", "shopping_segment", F.coalesce("action", F.lit(CONTROL)).alias("action"),
        F.coalesce("uplift", F.lit(0.0)).alias("uplift"), F.coalesce("contacts", F.lit(0)).cast("bigint").alias("contacts"))


# DuckDB statements of the campaign operators. DuckDB has no normal distribution, so the test's z value stands for the p-value.
CONTACT_RESULTS_BODY = """
, counted AS (
  SELECT campaign, customer_id, min(lower(trim(variant))) AS variant, min(sent_date) AS sent_date FROM campaign_contacts
  WHERE contact_no IS NOT NULL AND campaign IS NOT NULL AND customer_id IS NOT NULL AND variant IS NOT NULL AND sent_date IS NOT NULL
  GROUP BY 1, 2 HAVING count(DISTINCT lower(trim(variant))) = 1
), results AS (
  SELECT c.campaign, c.customer_id, c.variant, count(*) FILTER (WHERE order_date < sent_date) AS earlier,
         count(*) FILTER (WHERE order_date >= sent_date AND order_date < sent_date + INTERVAL 30 DAY) AS purchases,
         coalesce(sum(total_amount) FILTER (WHERE order_date >= sent_date AND order_date < sent_date + INTERVAL 30 DAY), 0) AS spent
  FROM counted c LEFT JOIN completed_orders o ON o.customer_id = c.customer_id AND o.order_date IS NOT NULL GROUP BY c.campaign, c.customer_id, c.variant
)"""
CAMPAIGN_Z_VALUES_SQL = with_clean(CONTACT_RESULTS_BODY + """
, g AS (SELECT campaign, variant, count(*) AS n, count(*) FILTER (WHERE purchases > 0) AS b, sum(spent) / count(*) AS revenue FROM results GROUP BY 1, 2)
, j AS (
  SELECT g.*, g.b / g.n AS p, c.n AS n0, c.b / c.n AS p0, (g.b + c.b) / (g.n + c.n) AS q
  FROM g LEFT JOIN g c ON c.campaign = g.campaign AND c.variant = 'control' AND g.variant != 'control'
)
SELECT campaign, variant, n AS customers, b AS buyers, p AS buyer_share, revenue AS revenue_per_customer, p - p0 AS share_diff,
       p - p0 - 1.96 * sqrt(p * (1 - p) / n + p0 * (1 - p0) / n0) AS diff_low, p - p0 + 1.96 * sqrt(p * (1 - p) / n + p0 * (1 - p0) / n0) AS diff_high,
       CASE WHEN q > 0 AND q < 1 THEN (p - p0) / sqrt(q * (1 - q) * (1 / n + 1 / n0)) END AS z
FROM j""")


def _segment_sql(orders: str) -> str:
    return f"CASE WHEN {orders} <= 1 THEN 'One-time' WHEN {orders} <= 3 THEN 'Occasional' WHEN {orders} <= 6 THEN 'Regular' ELSE 'Loyal' END"


NEXT_BEST_ACTION_SQL = with_clean(CONTACT_RESULTS_BODY + f"""
, r AS (SELECT *, {_segment_sql('earlier')} AS seg, CASE WHEN purchases > 0 THEN 1 ELSE 0 END AS bought FROM results)
, base AS (SELECT campaign, seg, avg(bought) AS share FROM r WHERE variant = 'control' GROUP BY 1, 2)
, up AS (SELECT seg, variant, round(avg(bought - share), 9) AS uplift, count(*) AS contacts FROM r JOIN base USING (campaign, seg) GROUP BY 1, 2)
, best AS (SELECT * FROM up WHERE variant != 'control' AND uplift > 0 QUALIFY row_number() OVER (PARTITION BY seg ORDER BY uplift DESC, variant) = 1)
, cust AS (SELECT customer_id, {_segment_sql('count(*)')} AS seg FROM completed_orders GROUP BY 1)
SELECT customer_id, seg AS shopping_segment, coalesce(variant, 'control') AS action, coalesce(uplift, 0.0) AS uplift, coalesce(contacts, 0) AS contacts
FROM cust LEFT JOIN best USING (seg)""")
