"""Named queries: each takes (spark, data_dir) and returns a lazy DataFrame.

``data_dir`` holds ``order_export.parquet`` (and, for view and playbook
queries, ``saved_views.parquet`` and ``segment_playbook.parquet``). Every
query starts from the raw export, so its work grows with the export.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.operators import approx as A
from shopscope.operators import baskets as Q
from shopscope.operators import breakdowns as B
from shopscope.operators import campaigns as M
from shopscope.operators import cleaning as C
from shopscope.operators import cohorts as H
from shopscope.operators import customers as U
from shopscope.operators import forecasts as N
from shopscope.operators import insights as I
from shopscope.operators import kpis as K
from shopscope.operators import profiling as P
from shopscope.operators import segments as G
from shopscope.operators import views as V
from shopscope.plans import jobs
from shopscope.session import scratch_path, stored
from shopscope.sources import orders as S


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_order_export(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean orders of the export, left lazy so each query reads only the columns it needs.

    For repeated queries over a very large export, write the table once with
    :func:`shopscope.plans.jobs.build_clean_orders` and run the operators on it.
    """
    return C.clean_orders(_raw(spark, data_dir))


def _completed(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.completed_orders(_clean(spark, data_dir))


# Cleaning
def raw_schema_check(spark, data_dir):
    return S.schema_report(spark, _raw(spark, data_dir))


def typed_orders(spark, data_dir):
    return C.typed_orders(_raw(spark, data_dir))


def dedup_orders(spark, data_dir):
    return C.dedup_raw(_raw(spark, data_dir))


def impute_orders(spark, data_dir):
    return C.impute_orders(dedup_orders(spark, data_dir))


def filter_outliers(spark, data_dir):
    return C.filter_outliers(impute_orders(spark, data_dir))


def clean_orders(spark, data_dir):
    return _clean(spark, data_dir)


def completed_orders(spark, data_dir):
    return _completed(spark, data_dir)


def cleaning_audit(spark, data_dir):
    return C.cleaning_audit(_raw(spark, data_dir))


# Breakdowns
def top_categories(spark, data_dir):
    return B.top_categories(_completed(spark, data_dir))


def top_products(spark, data_dir):
    return B.top_products(_completed(spark, data_dir))


def top_cities(spark, data_dir):
    return B.top_cities(_clean(spark, data_dir))


def top_brands(spark, data_dir):
    return B.top_brands(_completed(spark, data_dir))


def top_states(spark, data_dir):
    return B.top_states(_completed(spark, data_dir))


def top_sub_categories(spark, data_dir):
    return B.top_sub_categories(_completed(spark, data_dir))


def top_category_brands(spark, data_dir):
    return B.top_category_brands(_completed(spark, data_dir))


def top_returned_products(spark, data_dir):
    return B.top_returned_products(_clean(spark, data_dir))


def best_month(spark, data_dir):
    return B.best_month(_completed(spark, data_dir))


def monthly_trend(spark, data_dir):
    return B.monthly_trend(_clean(spark, data_dir))


def seasonality(spark, data_dir):
    return B.seasonality(_completed(spark, data_dir))


def revenue_by_status(spark, data_dir):
    return B.revenue_by_status(_clean(spark, data_dir))


def aov_by_category(spark, data_dir):
    return B.aov_by_category(_completed(spark, data_dir))


def category_monthly_share(spark, data_dir):
    return B.category_monthly_share(_completed(spark, data_dir))


def delivery_rating_table(spark, data_dir):
    return B.delivery_rating_table(_completed(spark, data_dir))


def price_elasticity(spark, data_dir):
    return B.price_elasticity(_completed(spark, data_dir))


def orders_by_category(spark, data_dir):
    return B.orders_by_category(_clean(spark, data_dir))


def category_matrix(spark, data_dir):
    return B.category_matrix(_clean(spark, data_dir))


def orders_by_weekday(spark, data_dir):
    return B.orders_by_weekday(_clean(spark, data_dir))


def return_rate_by(spark, data_dir):
    return B.return_rate_by(_clean(spark, data_dir))


# KPIs and trends
def headline_kpis(spark, data_dir):
    return K.headline_kpis(stored(_clean(spark, data_dir).select(*K.HEADLINE_COLUMNS)))


def clv_estimate(spark, data_dir):
    return K.clv_estimate(_clean(spark, data_dir))


def period_comparison(spark, data_dir):
    return K.period_comparison(stored(_clean(spark, data_dir).select("customer_id", "order_date", "order_status", "total_amount", "is_returned")))


def modal_behaviour(spark, data_dir):
    return K.modal_behaviour(_clean(spark, data_dir))


def new_vs_returning(spark, data_dir):
    return K.new_vs_returning(_clean(spark, data_dir))


def yoy_growth(spark, data_dir):
    return K.yoy_growth(_completed(spark, data_dir))


def category_yoy_growth(spark, data_dir):
    return K.category_yoy_growth(_completed(spark, data_dir))


# Cohorts and churn
def cohort_assign(spark, data_dir):
    return H.cohort_assign(_completed(spark, data_dir)).drop("total_amount")


def cohort_counts(spark, data_dir):
    return H.cohort_counts(_completed(spark, data_dir))


def cohort_retention(spark, data_dir):
    return H.cohort_retention(_completed(spark, data_dir))


def cohort_revenue(spark, data_dir):
    return H.cohort_revenue(_completed(spark, data_dir))


def cohort_revenue_per_customer(spark, data_dir):
    return H.cohort_revenue_per_customer(_completed(spark, data_dir))


def cohort_suite(spark, data_dir):
    """The cohort cells; the monthly churn is written beside them in a new folder under the checkpoint folder."""
    out_dir = scratch_path(spark, f"cohort-suite-{uuid.uuid4().hex}")
    return jobs.build_cohort_suite(spark, _completed(spark, data_dir), out_dir)[0]


def monthly_churn(spark, data_dir):
    return H.monthly_churn(_completed(spark, data_dir))


def average_churn(spark, data_dir):
    return H.average_churn(H.monthly_churn(_completed(spark, data_dir)))


# Customers
def rfm_scores(spark, data_dir):
    return U.rfm_scores(_completed(spark, data_dir))


def customer_rfm_by_year(spark, data_dir):
    return G.rfm_by_year(_completed(spark, data_dir))


def customer_clv(spark, data_dir):
    return U.customer_clv(_completed(spark, data_dir))


def customer_metrics(spark, data_dir):
    return U.customer_metrics(_clean(spark, data_dir))


def customer_order_gaps(spark, data_dir):
    return U.customer_order_gaps(_clean(spark, data_dir))


def customer_demographics(spark, data_dir):
    return U.customer_demographics(_clean(spark, data_dir))


def high_value_threshold(spark, data_dir):
    return U.high_value_threshold(U.customer_clv(_completed(spark, data_dir)))


def _customer_orders(spark, data_dir):
    """The columns of the clean orders that customers are made of, from lines that are typed once and stored."""
    return C.stored_clean_orders(_raw(spark, data_dir), U.ORDER_COLUMNS)


def _features(spark, data_dir):
    return U.customer_features(_customer_orders(spark, data_dir))


def customer_features(spark, data_dir):
    return _features(spark, data_dir)


def _segments(spark, data_dir):
    return G.rfm_segments(U.rfm_scores(_completed(spark, data_dir)))


# Segments and machine learning
def rfm_segments(spark, data_dir):
    return _segments(spark, data_dir)


def segment_top_category(spark, data_dir):
    return G.segment_top_category(_completed(spark, data_dir), _segments(spark, data_dir))


def _scored(features):
    """Rule segments from the scores already in the feature table (scored customers only)."""
    return G.rfm_segments(features.where(F.col("r_score").isNotNull()))


def rfm_segment_profiles(spark, data_dir):
    """Profiles from customers that are computed and stored once."""
    clean = _customer_orders(spark, data_dir)
    features = stored(U.customer_features(clean))
    segs = _scored(features)
    top = G.segment_top_category(C.completed_orders(clean), segs)
    return G.segment_profiles(features, segs, top, S.read_playbook(spark, data_dir))


def rfm_segment_shares(spark, data_dir):
    return G.segment_shares(_segments(spark, data_dir))


def standardize_features(spark, data_dir):
    return G.standardize_features(U.customer_profile(_clean(spark, data_dir)))


def kmeans_elbow(spark, data_dir):
    """The elbow of customers that are computed once and stored with the four clustered numbers."""
    customers = U.customer_profile(_clean(spark, data_dir)).select("customer_id", *G.Z_FEATURES)
    return G.kmeans_elbow(G.standardize_features(stored(customers)))


def pca_projection(spark, data_dir):
    return G.pca_projection(G.standardize_features(U.customer_profile(_clean(spark, data_dir))))


def segment_customers(spark, data_dir):
    """The segmented customers; their table and the fit's sum of squares are written to a new folder under the checkpoint folder."""
    folder = scratch_path(spark, f"segments-{uuid.uuid4().hex}")
    return jobs.build_segments(spark, stored(_features(spark, data_dir)), f"{folder}/customers")[0]


def cluster_segment_profiles(spark, data_dir):
    clean = _customer_orders(spark, data_dir)
    completed = C.completed_orders(clean)
    features = stored(U.customer_features(clean))
    segmented = stored(G.segment_customers(features)[0].select("customer_id", "cluster_label", *G.PROFILED))
    labels = segmented.select("customer_id", "cluster_label")
    top = G.segment_top_category(completed, labels, "cluster_label")
    return G.segment_profiles(segmented, labels, top, S.read_playbook(spark, data_dir), "cluster_label")


def export_segments(spark, data_dir):
    """The rows of the segment file, which is written to a new folder under the checkpoint folder."""
    segmented = segment_customers(spark, data_dir)
    jobs.export_segments_csv(segmented, scratch_path(spark, f"segments-csv-{uuid.uuid4().hex}"))
    return G.export_segments(segmented)


def top_customers(spark, data_dir):
    features = stored(_features(spark, data_dir))
    return G.top_customers(features, _scored(features))


def customer_value_points(spark, data_dir):
    return G.customer_value_points(U.customer_profile(_clean(spark, data_dir)))


def customer_gender_counts(spark, data_dir):
    return G.customer_gender_counts(U.customer_profile(_clean(spark, data_dir)))


def customer_summary(spark, data_dir):
    clean = _clean(spark, data_dir)
    return K.customer_summary(U.customer_profile(clean), clean)


def insight_report(spark, data_dir):
    """The report from orders that are cleaned once and stored with the columns it reads."""
    clean = stored(_clean(spark, data_dir).select(*dict.fromkeys([*U.ORDER_COLUMNS, *I.ORDER_COLUMNS])))
    return I.insight_report(clean, U.customer_features(clean))


# Profiling
def null_profile(spark, data_dir):
    return P.null_profile({"order_export": _raw(spark, data_dir), "clean_orders": _clean(spark, data_dir)})


def numeric_summary(spark, data_dir):
    return P.numeric_summary(stored(_clean(spark, data_dir).select(*P.NUMERIC_COLUMNS)))


def dataset_overview(spark, data_dir):
    return P.dataset_overview(_clean(spark, data_dir))


def filter_domains(spark, data_dir):
    return P.filter_domains(_clean(spark, data_dir))


def order_value_counts(spark, data_dir):
    return P.order_value_counts(_clean(spark, data_dir))


def rating_counts(spark, data_dir):
    return P.rating_counts(_clean(spark, data_dir))


def order_histograms(spark, data_dir):
    return P.order_histograms(_clean(spark, data_dir))


def customer_histograms(spark, data_dir):
    return P.customer_histograms(stored(_features(spark, data_dir).select("customer_age", "avg_days_between_orders")))


def rfm_value_histograms(spark, data_dir):
    return P.rfm_value_histograms(U.rfm_scores(_completed(spark, data_dir)))


def rating_box_stats(spark, data_dir):
    return P.rating_box_stats(_completed(spark, data_dir))


def sample_orders(spark, data_dir):
    return P.sample_orders(_completed(spark, data_dir))


def discount_trend(spark, data_dir):
    return P.discount_trend(_completed(spark, data_dir))


# Saved views
def view_orders(spark, data_dir):
    return V.view_orders(S.read_saved_views(spark, data_dir), _clean(spark, data_dir))


def view_kpis(spark, data_dir):
    return V.view_kpis(S.read_saved_views(spark, data_dir), _clean(spark, data_dir))


def view_cohort_retention(spark, data_dir):
    return V.view_cohort_retention(S.read_saved_views(spark, data_dir), _clean(spark, data_dir))


def view_monthly_churn(spark, data_dir):
    return V.view_monthly_churn(S.read_saved_views(spark, data_dir), _clean(spark, data_dir))


# Approximate
def approx_monthly_active_customers(spark, data_dir):
    return A.approx_monthly_active_customers(_completed(spark, data_dir))


def approx_clv_threshold(spark, data_dir):
    return A.approx_clv_threshold(U.customer_clv(_completed(spark, data_dir)))


def approx_money_quartiles(spark, data_dir):
    return A.approx_money_quartiles(_clean(spark, data_dir))


# Baskets
def basket_pairs(spark, data_dir):
    return Q.basket_pairs(S.read_order_items(spark, data_dir))


def recommend_products(spark, data_dir):
    """Recommendations from a stored pair table, which is read for short and for whole partner lists."""
    items = S.read_order_items(spark, data_dir)
    folder = scratch_path(spark, f"basket-pairs-{uuid.uuid4().hex}")
    S.write_parquet(Q.basket_pairs(items), folder)
    return Q.recommend_products(_completed(spark, data_dir), items, spark.read.parquet(folder))


# Campaigns
def _contact_results(spark, data_dir):
    return M.contact_results(S.read_campaign_contacts(spark, data_dir), _completed(spark, data_dir))


def campaign_ab_test(spark, data_dir):
    return M.campaign_ab_test(_contact_results(spark, data_dir))


def next_best_action(spark, data_dir):
    return M.next_best_action(_contact_results(spark, data_dir), _completed(spark, data_dir))


# Forecasts
def demand_forecast(spark, data_dir):
    return N.demand_forecast(_completed(spark, data_dir))


def churn_prediction(spark, data_dir):
    return N.churn_prediction(_completed(spark, data_dir))
