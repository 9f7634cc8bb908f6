import re

import pytest

from shopscope.operators import cleaning as C
from shopscope.operators.profiling import NUMERIC_COLUMNS, numeric_summary
from shopscope.sources import orders as S
from tests.fixtures import four_rows, orders_from


def by_id(df):
    return {r.order_id: r for r in df.collect()}


def test_stored_clean_orders_read_the_export_once(spark, tmp_path):
    """The same values as the clean orders, also once the export is gone: gaps are filled from the stored lines."""
    columns = ["customer_id", "total_amount", "rating", "order_day_of_week", "price_tier", "review_text"]
    rows = [{"order_id": f"o{i}", "customer_id": f"c{i}", "rating": r, "shipping_cost": s, "review_text": t, "category": c}
            for i, (r, s, t, c) in enumerate([("2", "10", None, "Toys"), (None, None, "Fine", "Toys"), ("5", "30", "Good", None), (None, "7", "Bad", "Garden")])]
    orders_from(spark, [*rows, rows[0]]).write.parquet(f"{tmp_path}/export")
    raw = spark.read.parquet(f"{tmp_path}/export")
    found, expected = C.stored_clean_orders(raw, columns), C.clean_orders(raw).select(*columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())) and found.count() == 4
    assert found.inputFiles() == [] != expected.inputFiles()


def test_four_row_fixture(spark):
    raw = four_rows(spark)
    clean = by_id(C.clean_orders(raw))
    assert set(clean) == {"ORD0000000417", "ORD0000000902"}
    a, b = clean["ORD0000000417"], clean["ORD0000000902"]
    assert (a.total_amount, a.profit_margin, b.total_amount, b.profit_margin) == (5795.0, 40.0, 632.5, 40.0)
    assert b.rating == 4.0 and b.review_text == "No Review"
    assert (a.order_month_year, a.order_quarter, b.order_month_year, b.order_quarter) == ("2023-02", 1, "2023-10", 4)
    assert (a.order_day_of_week, a.is_weekend, b.order_day_of_week, b.is_weekend) == ("Tuesday", False, "Saturday", True)
    assert (a.customer_tenure_days, b.customer_tenure_days) == (809, 285)
    assert (a.delivery_status, b.delivery_status) == ("Fast", "Slow")
    assert (a.discount_bucket, b.discount_bucket) == ("Medium (11-25%)", "High (26-50%)")
    assert (a.price_tier, b.price_tier) == ("Mid-range", "Budget")
    audit = C.cleaning_audit(raw).first()
    assert (audit.rows_before, audit.full_duplicates, audit.id_duplicates, audit.null_keys, audit.outliers,
            audit.rows_after, audit.rows_removed, audit.pct_removed) == (4, 1, 0, 1, 0, 2, 2, 50.0)


def test_order_whose_first_line_lacks_customer_is_lost(spark):
    raw = orders_from(spark, [{"order_id": "ORD1", "customer_id": None}, {"order_id": "ORD1"},
                              {"order_id": "ORD2"}])
    assert sorted(by_id(C.clean_orders(raw))) == ["ORD2"]
    audit = C.cleaning_audit(raw).first()
    assert (audit.id_duplicates, audit.null_keys) == (1, 1)


def test_casts_and_range_edges(spark):
    raw = orders_from(spark, [
        {"order_id": "Q27", "quantity": "2.7"}, {"order_id": "QX", "quantity": "x"},
        {"order_id": "QN", "quantity": None}, {"order_id": "P0", "unit_price": "0"},
        {"order_id": "P5", "unit_price": "500000"}, {"order_id": "Q50", "quantity": "50"},
        {"order_id": "Q51", "quantity": "51"}, {"order_id": "D100", "discount_percent": "100"},
        {"order_id": "PNA", "unit_price": "N/A"}])
    clean = by_id(C.clean_orders(raw))
    assert sorted(clean) == ["D100", "Q27", "Q50"]
    assert clean["Q27"].quantity == 2


def test_two_stage_rating_median(spark):
    raw = orders_from(spark, [
        {"order_id": "A1", "category": "A", "rating": "1"}, {"order_id": "A2", "category": "A", "rating": None},
        {"order_id": "A3", "category": "A", "rating": None}, {"order_id": "B1", "category": "B", "rating": "5"},
        {"order_id": "B2", "category": "B", "rating": "5"}, {"order_id": "C1", "category": "C", "rating": None}])
    imputed = by_id(C.impute_orders(C.dedup_orders(C.typed_orders(raw))))
    assert imputed["A2"].rating == 1.0 and imputed["A3"].rating == 1.0
    assert imputed["C1"].rating == 1.0


def test_shipping_and_discount_fills(spark):
    raw = orders_from(spark, [{"order_id": "S1", "shipping_cost": "10"}, {"order_id": "S2", "shipping_cost": "30"},
                              {"order_id": "S3", "shipping_cost": "n/a", "discount_percent": None}])
    imputed = by_id(C.impute_orders(C.dedup_orders(C.typed_orders(raw))))
    assert imputed["S3"].shipping_cost == 20.0 and imputed["S3"].discount_percent == 0.0


def test_ranges_and_review_text_are_arguments(spark):
    raw = orders_from(spark, [{"order_id": "A", "quantity": "60", "review_text": None}, {"order_id": "B", "unit_price": "9000"},
                              {"order_id": "C", "discount_percent": "70"}])
    clean = by_id(C.clean_orders(raw, review_fill="-", price=(0, 8000), quantity=(1, 60), discount=(0, 60)))
    assert list(clean) == ["A"] and clean["A"].review_text == "-"


def test_completed_is_exact(spark):
    raw = orders_from(spark, [{"order_id": "1", "order_status": "Completed"},
                              {"order_id": "2", "order_status": "completed"},
                              {"order_id": "3", "order_status": "Completed "},
                              {"order_id": "4", "order_status": "Returned"}])
    assert sorted(by_id(C.completed_orders(C.clean_orders(raw)))) == ["1"]


def test_schema_check(spark):
    raw = four_rows(spark)
    report = {r.column_name: r.present for r in S.schema_report(spark, raw.drop("rating")).collect()}
    assert len(report) == 26 and report["rating"] is False and report["order_id"] is True
    with pytest.raises(ValueError):
        S.require_columns(raw.drop("rating"))


def test_times_ignore_the_session_zone(spark):
    """A time that a zone skips in spring stays as written, and no-dates stay null."""
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        raw = orders_from(spark, [{"order_date": d} for d in ("2022-03-13 02:30:00", "2023-02-30", "2023-02-28")])
        found = [str(r[0]) for r in C.typed_orders(raw).orderBy("line_no").select("order_date").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == ["2022-03-13 02:30:00", "None", "2023-02-28 00:00:00"]


def test_columns_without_values_are_summarised(spark):
    clean = C.clean_orders(orders_from(spark, [{"order_date": "N/A", "order_id": str(i)} for i in range(3)]))
    rows = {r.column_name: r for r in numeric_summary(clean).collect()}
    assert set(rows) == set(NUMERIC_COLUMNS) and rows["unit_price"]["count"] == 3
    assert (rows["order_year"]["count"], rows["order_year"]["mean"], rows["order_year"]["p50"]) == (0, None, None)


def test_audit_counts_repeats_without_moving_texts(spark):
    raw = orders_from(spark, [{"product_name": "ab", "category": "c", "discount_percent": "0"}, {"product_name": "a", "category": "bc", "discount_percent": "0"},
                              {"product_name": "ab", "category": "c", "discount_percent": "-0"}, {"product_name": None, "category": "-"},
                              {"product_name": "-", "category": None}])
    audit = C.cleaning_audit(raw)
    assert (audit.first().full_duplicates, audit.first().id_duplicates) == (1, 3)
    plan = audit._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "review_text" in line]


def test_cleaning_is_compiled(spark):
    """Java runs methods of more than 8,000 bytes uncompiled, several times slower."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = C.clean_orders(four_rows(spark))._jdf.queryExecution().executedPlan()
        code = getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package").codegenString(plan)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert 0 < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000
