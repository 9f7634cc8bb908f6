from pyspark.sql import functions as F

from shopscope.operators import cleaning as C
from shopscope.operators import customers as U
from tests.fixtures import orders_from


def scores(spark, values):
    df = spark.createDataFrame([(f"c{i:02d}", float(v)) for i, v in enumerate(values)], "customer_id string, x double")
    out = U.quantile_scores(df, ["x"]).orderBy("customer_id").collect()
    return [r.x_score for r in out]


def test_scores_by_value(spark):
    assert scores(spark, [1, 2, 3, 4, 5, 6, 7]) == [1, 1, 2, 3, 4, 5, 5]


def test_scores_fall_back_to_rank_when_edges_coincide(spark):
    assert scores(spark, [1, 1, 1, 1, 1, 1, 2, 3, 4, 5]) == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]


def test_single_customer_scores_one(spark):
    assert scores(spark, [42]) == [1]


def test_order_gap_and_mode_tie(spark):
    raw = orders_from(spark, [
        {"order_id": "O1", "order_date": "2022-01-01", "category": "b"},
        {"order_id": "O2", "order_date": "2022-01-01", "category": "a"},
        {"order_id": "O3", "order_date": "2022-01-04", "category": "b"},
        {"order_id": "O4", "order_date": "2022-01-11", "category": "a"},
        {"order_id": "O5", "customer_id": "CUST002", "order_date": "2022-01-05 10:00:00"},
        {"order_id": "O6", "customer_id": "CUST002", "order_date": "2022-01-05 18:00:00"},
        {"order_id": "O7", "customer_id": "CUST002", "order_date": "2022-01-07 09:00:00"}])
    clean = C.clean_orders(raw)
    gaps = {r.customer_id: r.avg_days_between_orders for r in U.customer_order_gaps(clean).collect()}
    # CUST001: gaps 3 and 7. CUST002: 0 whole days, then 1 whole day (39 hours).
    assert gaps == {"CUST000000088": 5.0, "CUST002": 0.5}
    metrics = {r.customer_id: r for r in U.customer_metrics(clean).collect()}
    assert metrics["CUST000000088"].preferred_category == "a"


def test_no_completed_order_means_no_feature_row(spark):
    raw = orders_from(spark, [{"order_id": "O1"}, {"order_id": "O2", "customer_id": "CUST009",
                                                  "order_status": "Cancelled"}])
    feats = U.customer_features(C.clean_orders(raw))
    assert [r.customer_id for r in feats.collect()] == ["CUST000000088"]
    assert len(feats.columns) == 30


def test_demographics_keep_first_line_nulls(spark):
    raw = orders_from(spark, [{"order_id": "O1", "customer_city": None, "customer_name": "FIRST"},
                              {"order_id": "O2", "customer_city": "Elsewhere", "customer_name": "second"}])
    demo = U.customer_demographics(C.clean_orders(raw)).first()
    assert demo.customer_city is None and demo.customer_name == "FIRST"


def test_clv_and_high_value_threshold(spark):
    df = spark.createDataFrame([(f"c{i}", float(v)) for i, v in enumerate([10, 20, 30, 40, 50])],
                               "customer_id string, clv double")
    row = U.high_value_threshold(df).first()
    assert (row.clv_p80, row.customers, row.high_value_customers) == (42.0, 5, 1)
    empty = U.high_value_threshold(df.where(F.lit(False))).first()
    assert (empty.clv_p80, empty.customers, empty.high_value_customers) == (None, 0, 0)
