"""The insight report: KPIs, top performers, customer insights and trends as one long table.

Rows are (section, metric, rank, label, value): numbers go to ``value``,
names to ``label``, and ranked lists carry ``rank``. Every part is a small
aggregate, so the report is a union of one-row and top-k frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopscope.operators import breakdowns as B
from shopscope.operators import kpis as K

TOP_N = 5
# The columns of clean orders that the report reads.
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "order_status", "total_amount", "rating", "is_returned", "category", "product_name", "brand",
                 "customer_city", "payment_method", "device_type", "order_year", "order_day_of_week"]
KPI_NAMES = ["total_revenue", "total_orders", "total_customers", "avg_order_value", "avg_rating", "return_rate_pct",
             "net_promoter_score", "repeat_revenue_pct", "mom_revenue_growth", "retention_rate_pct"]


def _row(section: str, metric: str, label=None, value=None, rank=None) -> F.Column:
    return F.struct(F.lit(section).alias("section"), F.lit(metric).alias("metric"),
                    (rank if rank is not None else F.lit(None)).cast("int").alias("rank"),
                    (label if label is not None else F.lit(None)).cast("string").alias("label"),
                    (value if value is not None else F.lit(None)).cast("double").alias("value"))


def _explode(df: DataFrame, rows: list[F.Column]) -> DataFrame:
    return df.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _ranked(df: DataFrame, metric: str, label: str, value: str) -> DataFrame:
    return _explode(df.where(F.col("rank") <= TOP_N),
                    [_row("top_performers", metric, F.col(label), F.col(value), F.col("rank"))])


def insight_report(clean: DataFrame, features: DataFrame | None = None) -> DataFrame:
    completed = clean.where(F.col("order_status") == "Completed")
    kpis = _explode(K.headline_kpis(clean), [_row("kpis", k, value=F.col(k)) for k in KPI_NAMES])
    tops = [
        _ranked(B.top_categories(completed), "top_categories", "category", "revenue"),
        _ranked(B.top_products(completed, TOP_N), "top_products", "product_name", "revenue"),
        _ranked(B.top_cities(clean, TOP_N), "top_cities", "customer_city", "orders"),
        _ranked(B.top_brands(completed, TOP_N), "top_brands", "brand", "revenue"),
        _explode(B.best_month(completed), [_row("top_performers", "best_month", F.col("month"), F.col("revenue"))]),
    ]
    modal = _explode(K.modal_behaviour(clean), [
        _row("customer_insights", m, label=F.col(m)) for m in ("top_payment_method", "top_device_type",
                                                                 "best_day_of_week")])
    if features is not None:
        summary = K.customer_summary(features, clean)
    else:
        summary = K.customer_summary(clean.sparkSession.createDataFrame([], "clv double"), clean)
    summary = _explode(summary, [_row("customer_insights", "avg_clv", value=F.col("avg_clv")),
                                 _row("customer_insights", "pct_repeat_customers",
                                      value=F.col("pct_repeat_customers"))])
    yoy = _explode(K.yoy_growth(completed), [
        _row("trends", "yoy_revenue_growth", F.col("revenue_trend"), F.col("yoy_revenue_growth"))])
    growth = K.category_yoy_growth(completed).where(F.col("growth_pct").isNotNull()).select("category", F.col("growth_pct").alias("pct"))
    returns = B.return_rate_by(clean, ("category",)).select(F.col("value").alias("category"), F.col("return_rate_pct").alias("pct"))
    by_category = []
    for table, highest, df in (("category_growth", "highest_growth_category", growth), ("category_return_rate", "highest_return_category", returns)):
        # Categories only: a handful of rows.
        ranked = df.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("pct"), "category")))
        top = F.when(F.col("rank") == 1, _row("trends", highest, F.col("category"), F.col("pct")))
        rows = _explode(ranked, [top, _row("trends", table, F.col("category"), F.col("pct"), F.col("rank"))])
        by_category.append(rows.where(F.col("section").isNotNull()))
    out = kpis
    for part in tops + [modal, summary, yoy, *by_category]:
        out = out.unionByName(part)
    return out
