"""Sketch estimates against exact answers on the sf0.01 export."""

import os

import pytest
from pyspark.sql import functions as F

from shopscope.operators import approx as A
from shopscope.operators import cleaning as C
from shopscope.operators import customers as U
from shopscope.sources.orders import read_order_export


@pytest.fixture(scope="module")
def clean(spark, data_root):
    return C.clean_orders(read_order_export(spark, os.path.join(data_root, "sf0.01"))).persist()


def _rank_ok(values, estimate, q, n):
    below = sum(1 for v in values if v < estimate)
    at_most = sum(1 for v in values if v <= estimate)
    target = q * n
    return below - 0.01 * n <= target <= at_most + 0.01 * n


def test_monthly_active_estimates_within_two_percent(spark, clean):
    completed = C.completed_orders(clean).where(F.col("order_date").isNotNull())
    exact = {r.m: r.n for r in completed.groupBy(F.col("order_month_year").alias("m")).agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    est = {r.month: r.active_customers_est for r in A.approx_monthly_active_customers(completed).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.02 * exact[m] for m in exact)


def test_clv_threshold_rank_error(spark, clean):
    clv = U.customer_clv(C.completed_orders(clean))
    row = A.approx_clv_threshold(clv).first()
    values = [r.clv for r in clv.collect()]
    assert row.customers == len(values)
    assert _rank_ok(values, row.clv_p80_est, 0.8, len(values))


def test_money_quartiles_rank_error(spark, clean):
    rows = {r.column_name: r for r in A.approx_money_quartiles(clean).collect()}
    for column in A.MONEY_COLUMNS:
        values = [r[0] for r in clean.select(column).collect() if r[0] is not None]
        row = rows[column]
        assert row.n == len(values)
        for q, est in ((0.25, row.p25_est), (0.5, row.p50_est), (0.75, row.p75_est)):
            assert _rank_ok(values, est, q, len(values)), (column, q)
