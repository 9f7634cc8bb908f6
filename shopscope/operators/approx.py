"""Approximate aggregates for very large exports, with stated error bounds.

HyperLogLog++ distinct counts and Greenwald-Khanna quantiles are mergeable
sketches: each task builds a small fixed-size sketch and only sketches are
shuffled, so the cost no longer depends on how many distinct values exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.expressions import month_index, month_label

# Relative standard deviation of the distinct-count sketch: 0.005 puts a 2%
# error four standard deviations away.
DISTINCT_RSD = 0.005
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
MONEY_COLUMNS = ["unit_price", "total_amount", "shipping_cost"]


def approx_monthly_active_customers(completed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct completed-order customers per month."""
    dated = completed.where(F.col("order_date").isNotNull()).withColumn("_m", month_index("order_date"))
    return dated.groupBy("_m").agg(F.approx_count_distinct("customer_id", rsd).alias("active_customers_est")).select(
        month_label("_m").alias("month"), F.col("active_customers_est").cast("bigint"))


def approx_clv_threshold(clv: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated 80th-percentile lifetime value and the exact customer count."""
    return clv.agg(F.percentile_approx("clv", 0.8, accuracy).alias("clv_p80_est"),
                   F.count(F.lit(1)).alias("customers"))


def approx_money_quartiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated quartiles of unit price, order amount and shipping cost, with exact counts."""
    long = clean.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in MONEY_COLUMNS])).alias("s")
    ).select("s.*")
    q = long.groupBy("column_name").agg(F.count("v").alias("n"),
                                        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select("column_name", "n", F.col("_q")[0].alias("p25_est"), F.col("_q")[1].alias("p50_est"),
                    F.col("_q")[2].alias("p75_est"))
