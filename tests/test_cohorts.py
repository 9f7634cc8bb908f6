from shopscope.operators import cleaning as C
from shopscope.operators import cohorts as H
from tests.fixtures import orders_from


def test_churn_across_a_gap_month(spark):
    rows = [{"order_id": f"J{c}", "customer_id": c, "order_date": "2022-01-10"} for c in "abc"]
    rows += [{"order_id": f"M{c}", "customer_id": c, "order_date": "2022-03-10"} for c in "ad"]
    churn = H.monthly_churn(C.completed_orders(C.clean_orders(orders_from(spark, rows)))).collect()
    assert [(r.month, r.active_customers, r.churned, r.churn_rate_pct) for r in churn] == [("2022-03", 2, 2, 66.67)]


def test_cohort_index_counts_calendar_months(spark):
    rows = [{"order_id": "A", "order_date": "2022-01-31"}, {"order_id": "B", "order_date": "2022-02-01"}]
    got = {r.order_id: r.cohort_index for r in H.cohort_assign(C.completed_orders(C.clean_orders(orders_from(spark, rows)))).collect()}
    assert got == {"A": 0, "B": 1}


def test_small_cohort_absent_from_counts_but_in_revenue(spark):
    rows = [{"order_id": f"O{c}", "customer_id": c, "order_date": "2022-01-10"} for c in "abcd"]
    completed = C.completed_orders(C.clean_orders(orders_from(spark, rows)))
    assert H.cohort_counts(completed).count() == 0
    assert H.cohort_revenue(completed).count() == 1


def test_retention_month_zero_is_100(spark):
    rows = [{"order_id": f"O{c}", "customer_id": c, "order_date": "2022-01-10"} for c in "abcdef"]
    rows += [{"order_id": f"P{c}", "customer_id": c, "order_date": "2022-02-10"} for c in "ab"]
    completed = C.completed_orders(C.clean_orders(orders_from(spark, rows)))
    row = H.cohort_retention(completed).first()
    assert row.month_0 == 100.0 and row.month_1 == 33.33 and row.month_2 is None


def test_orders_of_one_customer_are_joined_by_month_too(spark):
    rows = [{"order_id": f"O{i}", "customer_id": "big", "order_date": f"2022-{i % 12 + 1:02d}-05"} for i in range(24)]
    tagged = H.cohort_assign(C.completed_orders(C.clean_orders(orders_from(spark, rows))).hint("merge"))
    assert sorted(r.cohort_index for r in tagged.collect()) == sorted(2 * list(range(12)))
    plan = tagged._jdf.queryExecution().optimizedPlan().toString()
    assert any("Join Inner" in line and "customer_id" in line and "_m#" in line for line in plan.splitlines())


def test_spend_per_customer_is_not_per_order(spark):
    # Each order: 100 without discount or shipping.
    flat = {"unit_price": "100", "quantity": "1", "discount_percent": "0", "shipping_cost": "0", "order_date": "2022-01-10"}
    rows = [{**flat, "order_id": f"O{i}", "customer_id": c} for i, c in enumerate("aab")]
    completed = C.completed_orders(C.clean_orders(orders_from(spark, rows)))
    assert H.cohort_revenue_per_customer(completed).first().month_0 == 150.0
    assert H.cohort_revenue(completed).first().month_0 == 100.0


def test_horizon_and_smallest_cohort_are_settings(spark):
    rows = [{"order_id": f"O{c}{m}", "customer_id": c, "order_date": f"2022-0{m}-10"} for c in "ab" for m in (1, 2, 4)]
    completed = C.completed_orders(C.clean_orders(orders_from(spark, rows)))
    assert H.cohort_counts(completed).count() == 0
    assert [tuple(r) for r in H.cohort_counts(completed, horizon=2, smallest=2).collect()] == [("2022-01", 2, 2, None)]
    assert H.cohort_revenue(completed, horizon=3).columns == ["cohort_month", "month_0", "month_1", "month_2", "month_3"]
