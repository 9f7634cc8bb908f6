from shopscope.operators import cleaning as C
from shopscope.operators import customers as U
from shopscope.operators import insights as I
from tests.fixtures import orders_from


def test_insight_report_sections(spark):
    rows = []
    for i in range(12):
        rows.append({"order_id": f"O{i:02d}", "customer_id": f"C{i % 4}", "order_date": f"202{2 + i % 2}-0{1 + i % 6}-15",
                     "category": "Electronics" if i % 3 else "Apparel", "is_returned": "True" if i == 5 else "False",
                     "order_status": "Returned" if i == 5 else "Completed"})
    clean = C.clean_orders(orders_from(spark, rows))
    report = I.insight_report(clean, U.customer_features(clean)).collect()
    sections = {r.section for r in report}
    assert sections == {"kpis", "top_performers", "customer_insights", "trends"}
    kpis = {r.metric: r.value for r in report if r.section == "kpis"}
    assert set(kpis) == set(I.KPI_NAMES) and kpis["total_orders"] == 12
    tops = [r for r in report if r.metric == "top_categories"]
    assert sorted(r.rank for r in tops) == [1, 2]
    assert {r.label for r in tops} == {"Electronics", "Apparel"}
    trends = {r.metric: r for r in report if r.section == "trends"}
    assert trends["highest_return_category"].label == "Electronics"
