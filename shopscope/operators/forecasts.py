"""Forecasts from past orders: units sold per product, and customers about to leave.

Neither model ever sees the months it is judged by. Both work on monthly tables, whose size is bounded by products or
customers times months, however many orders there are.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.expressions import month_index, month_label
from shopscope.session import checkpoint_root

# Months after which an order counts half towards a product's share of sales.
HALF_LIFE = 12
COMPARED, AHEAD = 3, 3
CHURN_FEATURES = ["orders_so_far", "orders_this_month", "active_months", "months_known", "months_since_last", "next_month_volume"]


def _mean_total(cutoff: Column) -> Column:
    """Mean of the monthly ``totals`` before ``cutoff``."""
    return _mean(F.filter("totals", lambda e: e["month"] < cutoff))


def _mean(entries: Column) -> Column:
    return F.try_divide(F.aggregate(entries, F.lit(0.0), lambda s, e: s + e["units"]), F.size(entries))


def _usual_total(month: Column, cutoff: Column) -> Column:
    """Mean total of the same calendar month in the years before ``cutoff``, else of all months before it."""
    same = F.filter("totals", lambda e: (e["month"] < cutoff) & (F.pmod(month - e["month"], F.lit(12)) == 0))
    return F.coalesce(_mean(same), _mean_total(cutoff), F.lit(0.0))


def demand_forecast(completed: DataFrame, half_life: int = HALF_LIFE) -> DataFrame:
    """Units and forecast units per product for the last three months with orders and the next three.

    A product's forecast is its recent share of all units times the shop's usual total for that month of the year, so
    that a product with few orders still follows the season. Forecasts for past months use
    only orders before all of them. Products first sold in these months are left out.
    """
    sold = completed.where(F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
    monthly = sold.groupBy("product_id", month_index("order_date").alias("month")).agg(F.sum("quantity").cast("bigint").alias("units"))
    totals = monthly.groupBy("month").agg(F.sum("units").alias("units"))
    # One row: the last month, and the total of each month of the calendar.
    shop = totals.agg(F.max("month").alias("last"), F.sort_array(F.collect_list(F.struct("month", "units"))).alias("totals"))
    first = F.col("last") - (COMPARED - 1)
    rows = monthly.crossJoin(F.broadcast(shop.select("last")))

    def recent(cutoff: Column, month: Column = F.col("month")) -> Column:
        return F.when(month < cutoff, F.pow(F.lit(0.5), (cutoff - month) / F.lit(half_life)))

    def share(name: str, cutoff: Column) -> Column:
        weighed = F.transform("totals", lambda e: F.coalesce(e["units"] * recent(cutoff, e["month"]), F.lit(0.0)))
        return F.coalesce(F.try_divide(F.col(name), F.aggregate(weighed, F.lit(0.0), lambda s, x: s + x)), F.lit(0.0))

    after = F.col("last") + 1
    products = rows.groupBy("product_id").agg(
        F.min("month").alias("_since"), F.sum(F.col("units") * recent(first)).alias("_before"), F.sum(F.col("units") * recent(after)).alias("_all"),
        *[F.coalesce(F.sum(F.when(F.col("month") == F.col("last") - i, F.col("units"))), F.lit(0)).alias(f"_units_{i}") for i in range(COMPARED)])
    products = products.crossJoin(F.broadcast(shop)).where(F.col("_since") < first)
    months = [(F.col("last") - i, F.col(f"_units_{i}"), share("_before", first), first) for i in reversed(range(COMPARED))]
    months += [(F.col("last") + i, F.lit(None).cast("bigint"), share("_all", after), after) for i in range(1, AHEAD + 1)]
    forecast = F.explode(F.array(*[F.struct(month_label(m).alias("month"), units.alias("units"), (part * _usual_total(m, cutoff)).alias("forecast_units"))
                                   for m, units, part, cutoff in months]))
    return products.select("product_id", forecast.alias("f")).select("product_id", "f.*")


def churn_features(months: DataFrame) -> DataFrame:
    """One row per customer and month with an order: what was known then, and ``churned`` in the next month with orders.

    ``months`` has ``customer_id``, ``month`` and ``orders``. Counts enter as logarithms. ``churned`` is null in the last month, ``place`` numbers the
    months with orders from the last one (0) back.
    """
    active = months.groupBy("month").agg(F.count(F.lit(1)).alias("units"))
    totals = active.agg(F.sort_array(F.collect_list(F.struct("month", "units"))).alias("totals"))
    after = F.col("month") + 1
    # One row for each month of the calendar. The next month's volume is what earlier years let expect.
    calendar = active.crossJoin(F.broadcast(totals)).select(
        "month", (F.row_number().over(Window.orderBy(F.desc("month"))) - 1).alias("place"), F.lead("month").over(Window.orderBy("month")).alias("_next"),
        F.log(_usual_total(after, after) / _mean_total(after)).alias("next_month_volume"))
    own = Window.partitionBy("customer_id").orderBy("month")
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.col("month") - F.min("month").over(so_far) + 1
    rows = months.join(F.broadcast(calendar), "month")
    return rows.select(
        "customer_id", "month", "place",
        F.when(F.col("place") > 0, F.coalesce(F.lead("month").over(own) != F.col("_next"), F.lit(True))).alias("churned"),
        F.log(F.sum("orders").over(so_far)).alias("orders_so_far"), F.log("orders").alias("orders_this_month"),
        F.log(F.count(F.lit(1)).over(so_far)).alias("active_months"), F.log(known).alias("months_known"),
        F.log(F.coalesce(F.col("month") - F.lag("month").over(own), known + 11)).alias("months_since_last"),
        "next_month_volume")


def churn_prediction(completed: DataFrame) -> DataFrame:
    """The chance that a customer of the last month with orders, or of the one before, doesn't buy in the following one.

    A logistic regression learns from all earlier months, whose outcomes were known by the month before the last. With fewer
    than three months with orders there is nothing to learn from, and the result is empty.
    """
    spark = completed.sparkSession
    checkpoint_root(spark)
    dated = completed.where(F.col("order_date").isNotNull())
    months = dated.groupBy("customer_id", month_index("order_date").alias("month")).agg(F.count(F.lit(1)).alias("orders")).checkpoint()
    rows = churn_features(months)
    past = rows.where(F.col("place") > 1)
    if past.isEmpty():
        return spark.createDataFrame([], "month string, customer_id string, churned boolean, churn_probability double")
    vectors = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="label", regParam=1e-4).fit(vectors.transform(past.withColumn("label", F.col("churned").cast("double"))))
    scored = model.transform(vectors.transform(rows.where(F.col("place") <= 1)))
    return scored.select(month_label("month").alias("month"), "customer_id", "churned", vector_to_array("probability")[1].alias("churn_probability"))
