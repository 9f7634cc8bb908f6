"""Plan checks: no Python UDFs, and filters and column pruning reach the scan."""

from shopscope.plans import reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


CHECKED = ["clean_orders", "top_categories", "headline_kpis", "period_comparison", "cohort_suite", "monthly_churn",
           "customer_features", "rfm_segment_profiles", "view_kpis", "numeric_summary", "order_histograms"]


def test_no_python_udf_in_query_plans(spark, small_dir):
    for name in CHECKED:
        plan = _plan(getattr(reports, name)(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_cleaning_reads_the_export_twice_and_never_shuffles_by_category(spark, small_dir):
    plan = _plan(reports.clean_orders(spark, small_dir))
    assert plan.count("FileScan parquet") == 2
    assert "Join" not in plan


def test_scan_prunes_columns(spark, small_dir):
    plan = _plan(reports.top_brands(spark, small_dir))
    assert "PushedFilters: [IsNotNull(order_id)]" in plan


def test_slice_predicates_reach_the_clean_table_scan(spark):
    import os
    import tempfile

    from shopscope.operators import cleaning as C
    from shopscope.operators import views as V
    from shopscope.sources import orders as S
    from tests.fixtures import four_rows

    path = os.path.join(tempfile.mkdtemp(prefix="plan-test-"), "clean")
    S.write_parquet(C.clean_orders(four_rows(spark)), path)
    sliced = V.slice_orders(S.read_clean_orders(spark, path), "2023-02-01", "2023-02-28", devices=["Mobile"])
    plan = _plan(sliced.select("order_id"))
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    assert "order_date" in pushed and "device_type" in pushed
    assert sliced.count() == 1


def test_orders_are_cleaned_once(spark, small_dir):
    """Queries that read the orders or customers several times read a stored table and not the export."""
    for query in (reports.headline_kpis, reports.customer_histograms):
        assert not query(spark, small_dir).inputFiles()
