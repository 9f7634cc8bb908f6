"""Customer segmentation: score rules, spend clusters, projection and segment profiles.

Only centres, costs and loadings reach the Spark driver, never the customer table.
All restarts of a k-means fit share their passes over the customers.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.expressions import rnd
from shopscope.functions.kmeans import fit_all, pack
from shopscope.operators.cleaning import with_clean
from shopscope.operators.customers import CUSTOMER_FEATURES_BODY, FEATURE_COLUMNS, rfm_scores_by_year

# Score rules in order: (minimum r, maximum r, minimum f, maximum f, maximum m, segment).
RFM_RULES = [
    (4, None, 4, None, None, "Champions"),
    (3, None, 3, None, None, "Loyal Customers"),
    (4, None, None, 1, None, "New Customers"),
    (3, None, None, 2, None, "Promising"),
    (None, 2, 3, None, None, "At Risk"),
    (None, 2, None, 2, 2, "Lost Customers"),
]
RFM_DEFAULT_SEGMENT = "Potential Loyalists"
# Spend-cluster labels, highest mean spend first.
CLUSTER_LABELS = ["High Value", "Medium Value", "Budget Shoppers", "Churned Risk"]
Z_FEATURES = ["total_spent", "total_orders", "avg_order_value", "return_rate"]
N_CLUSTERS = 4
SEED = 42
MAX_ITER = 300
RESTARTS = 10
# What a segment's profile averages over its customers.
PROFILED = ["clv", "avg_order_value", "total_orders", "return_rate"]
PROFILE_COLUMNS = ["segment", "size", "avg_clv", "avg_order_value", "avg_orders", "avg_return_rate", "pct",
                   "top_category", "recommendation"]


def rfm_segment_expr(r="r_score", f="f_score", m="m_score") -> F.Column:
    """The first rule that holds names the segment; a missing score counts as 1."""
    r, f, m = (F.coalesce(F.col(c), F.lit(1)) for c in (r, f, m))
    expr = None
    for r_min, r_max, f_min, f_max, m_max, label in RFM_RULES:
        cond = F.lit(True)
        if r_min is not None:
            cond = cond & (r >= r_min)
        if r_max is not None:
            cond = cond & (r <= r_max)
        if f_min is not None:
            cond = cond & (f >= f_min)
        if f_max is not None:
            cond = cond & (f <= f_max)
        if m_max is not None:
            cond = cond & (m <= m_max)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(RFM_DEFAULT_SEGMENT))


def rfm_segments(rfm: DataFrame) -> DataFrame:
    """Rule segment of every scored customer."""
    return rfm.select("customer_id", "r_score", "f_score", "m_score", rfm_segment_expr().alias("rfm_segment"))


def rfm_by_year(completed: DataFrame) -> DataFrame:
    """Scores and rule segment of each customer in each calendar year, to follow moves between segments."""
    scored = rfm_scores_by_year(completed)
    return scored.drop("rfm_segment_raw").withColumn("rfm_segment", rfm_segment_expr())


def segment_top_category(completed: DataFrame, labels: DataFrame, segment_col: str = "rfm_segment") -> DataFrame:
    """Per segment, the category with the most completed order rows (ties: smallest category).

    Orders are first reduced to (customer, category) counts, so the join to the
    one-row-per-customer label table moves at most one row per customer and category.
    """
    per_customer = (completed.where(F.col("category").isNotNull())
                    .groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("_n")))
    joined = per_customer.join(labels.select("customer_id", segment_col).where(F.col(segment_col).isNotNull()),
                               "customer_id", "inner")
    counts = joined.groupBy(segment_col, "category").agg(F.sum("_n").alias("order_rows"))
    # Segments x categories rows: small and bounded by the two label sets.
    w = Window.partitionBy(segment_col).orderBy(F.col("order_rows").desc(), F.col("category").asc())
    return (counts.withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 1)
            .select(segment_col, F.col("category").alias("top_category"), F.col("order_rows").cast("bigint")))


def segment_profiles(features: DataFrame, labels: DataFrame, top_category: DataFrame, playbook: DataFrame,
                     segment_col: str = "rfm_segment") -> DataFrame:
    """Size, share, mean value, order value, orders and return rate per segment, with top category and action.

    ``labels`` is joined only when ``features`` has no ``segment_col`` of its own.
    """
    total = features.agg(F.count(F.lit(1)).alias("_all"))
    if segment_col not in features.columns:
        features = features.join(labels.select("customer_id", segment_col), "customer_id", "inner")
    joined = features.where(F.col(segment_col).isNotNull())
    agg = joined.groupBy(F.col(segment_col).alias("segment")).agg(
        F.count(F.lit(1)).alias("size"),
        rnd(F.avg("clv"), 2).alias("avg_clv"),
        rnd(F.avg("avg_order_value"), 2).alias("avg_order_value"),
        rnd(F.avg("total_orders"), 1).alias("avg_orders"),
        rnd(F.avg("return_rate"), 1).alias("avg_return_rate"))
    out = (agg.crossJoin(F.broadcast(total))
           .withColumn("pct", rnd(F.col("size") / F.col("_all") * F.lit(100.0), 1))
           .join(top_category.select(F.col(segment_col).alias("segment"), "top_category"), "segment", "left")
           .join(playbook.select(F.col("segment"), F.col("action").alias("recommendation")), "segment", "left"))
    return out.select(*PROFILE_COLUMNS)


def segment_shares(labels: DataFrame, segment_col: str = "rfm_segment") -> DataFrame:
    """Customers and share of all rows per segment."""
    total = labels.agg(F.count(F.lit(1)).alias("_all"))
    counts = labels.groupBy(segment_col).agg(F.count(F.lit(1)).alias("customers"))
    return counts.crossJoin(F.broadcast(total)).select(
        segment_col, "customers", (F.col("customers") / F.col("_all")).alias("share"))


def standardize_features(features: DataFrame, keep: tuple[str, ...] | list[str] = ("customer_id",)) -> DataFrame:
    """Z-scores of spend, orders, order value and return rate (nulls as 0, population sd, sd 0 -> 1), behind the columns ``keep``."""
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in Z_FEATURES}
    stats = features.agg(*[F.avg(x).alias(f"_mu_{c}") for c, x in filled.items()],
                         *[F.stddev_pop(x).alias(f"_sd_{c}") for c, x in filled.items()])
    z = features.crossJoin(F.broadcast(stats))
    return z.select(*keep, *[
        ((filled[c] - F.col(f"_mu_{c}")) / F.when(F.col(f"_sd_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_sd_{c}")))
        .alias(f"z_{c}") for c in Z_FEATURES])


def _vectors(z: DataFrame) -> DataFrame:
    cols = [f"z_{c}" for c in Z_FEATURES]
    return VectorAssembler(inputCols=cols, outputCol="features").transform(z).select("customer_id", "features", *cols)


# Tasks of a pass over the clustered points. Another number changes the order of sums, but no random choice.
CLUSTER_PARTITIONS = 24


def _fits(z: DataFrame, counts: list[int], restarts: int, seed: int, max_iter: int) -> dict:
    """Centres and cost of the best of ``restarts`` seeded k-means fits for each number of clusters."""
    cols = [f"z_{c}" for c in Z_FEATURES]
    points = pack(z, "customer_id", cols, CLUSTER_PARTITIONS).persist()
    fits = fit_all(points, len(cols), counts, [seed + i for i in range(restarts)], max_iter)
    points.unpersist()
    return fits


def _nearest_centre(centres) -> F.Column:
    """The number of the nearest centre, in a tie the first."""
    distances = []
    for i, centre in enumerate(centres):
        terms = [(F.col(f"z_{c}") - F.lit(float(x))) * (F.col(f"z_{c}") - F.lit(float(x))) for c, x in zip(Z_FEATURES, centre)]
        distances.append(F.struct(sum(terms[1:], terms[0]).alias("distance"), F.lit(i).alias("cluster")))
    return F.array_min(F.array(*distances))["cluster"]


def kmeans_clusters(z: DataFrame, k: int = N_CLUSTERS, restarts: int = RESTARTS, seed: int = SEED,
                    max_iter: int = MAX_ITER) -> tuple[DataFrame, float]:
    """Cluster id per customer from the best of ``restarts`` seeded k-means fits, and its cost."""
    centres, cost = _fits(z, [k], restarts, seed, max_iter)[k]
    return z.select("customer_id", _nearest_centre(centres).alias("cluster")), cost


def kmeans_elbow(z: DataFrame, k_max: int = 8, restarts: int = RESTARTS, seed: int = SEED,
                 max_iter: int = MAX_ITER) -> DataFrame:
    """Within-cluster sum of squares for k = 1..k_max, best of ``restarts`` each.

    No k beyond the number of customers is tried.
    """
    counts = list(range(1, min(k_max, max(1, z.count())) + 1))
    fits = _fits(z, counts, restarts, seed, max_iter)
    return z.sparkSession.createDataFrame([(k, fits[k][1]) for k in counts], "k int, inertia double")


def _projection(z: DataFrame, components: int = 2) -> list[F.Column]:
    """The z-scores' places on their leading principal components, each signed so its largest loading is positive."""
    vectors = _vectors(z)
    model = PCA(k=components, inputCol="features", outputCol="_p").fit(vectors)
    pc = model.pc.toArray()
    cols = [f"z_{c}" for c in Z_FEATURES]
    names = ["pca_x", "pca_y", "pca_z"][:components]
    out = []
    for j, name in enumerate(names):
        w = pc[:, j]
        sign = 1.0 if w[abs(w).argmax()] >= 0 else -1.0
        expr = None
        for i, c in enumerate(cols):
            term = F.col(c) * F.lit(float(sign * w[i]))
            expr = term if expr is None else expr + term
        out.append(expr.alias(name))
    return out


def pca_projection(z: DataFrame, components: int = 2) -> DataFrame:
    """Project z-scores on the leading principal components, each signed so its largest loading is positive."""
    return z.select("customer_id", *_projection(z, components))


def label_clusters(assigned: DataFrame, features: DataFrame, labels: list[str] = CLUSTER_LABELS) -> DataFrame:
    """Label clusters by descending mean total_spent; clusters beyond the label list get null.

    ``features`` is joined only when ``assigned`` has no ``total_spent`` of its own.
    """
    if "total_spent" not in assigned.columns:
        assigned = assigned.join(features.select("customer_id", "total_spent"), "customer_id", "inner")
    spend = assigned.groupBy("cluster").agg(F.avg("total_spent").alias("_spend"))
    # One row per cluster.
    ranked = spend.withColumn("_k", F.row_number().over(Window.orderBy(F.col("_spend").desc(), F.col("cluster"))))
    names = F.array(*[F.lit(x) for x in labels])
    return ranked.select("cluster", F.try_element_at(names, F.col("_k")).alias("cluster_label"))


def segment_customers(features: DataFrame, restarts: int = RESTARTS, seed: int = SEED) -> tuple[DataFrame, float]:
    """Features plus rule segment, projection, spend cluster and its label; also the chosen fit's cost.

    Everything that is added follows from a customer's own row and a few fitted numbers, so no customers are joined.
    Customers without scores have no rule segment.
    """
    z = standardize_features(features).persist()
    centres, cost = _fits(z, [N_CLUSTERS], restarts, seed, MAX_ITER)[N_CLUSTERS]
    projection = _projection(z)
    z.unpersist()
    segment = F.when(F.col("r_score").isNotNull(), rfm_segment_expr()).alias("rfm_segment")
    assigned = standardize_features(features, features.columns).select(
        *features.columns, segment, _nearest_centre(centres).alias("cluster"), *projection)
    out = assigned.join(F.broadcast(label_clusters(assigned, features)), "cluster", "left")
    return out.select(*FEATURE_COLUMNS, "rfm_segment", "cluster", "pca_x", "pca_y", "cluster_label"), cost


def top_customers(features: DataFrame, segments: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest completed spend, ties by id."""
    top = features.orderBy(F.col("total_spent").desc_nulls_last(), F.col("customer_id")).limit(k)
    # At most k rows.
    top = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("total_spent").desc_nulls_last(), F.col("customer_id"))).cast("int"))
    out = top.join(segments.select("customer_id", "rfm_segment"), "customer_id", "left")
    return out.select("rank", "customer_id", "customer_name", "customer_city", "total_orders", "avg_order_value",
                      "clv", "rfm_segment", "shopping_segment")


def customer_value_points(features: DataFrame) -> DataFrame:
    """Scatter points: completed and all orders against lifetime value and spend."""
    return features.where(F.col("total_orders").isNotNull() & F.col("clv").isNotNull()
                          & F.col("total_spent").isNotNull()).select(
        "customer_id", "total_orders", "all_orders", "clv", "total_spent")


def export_segments(segmented: DataFrame) -> DataFrame:
    """The columns of the downloadable segment file."""
    return segmented.select("customer_id", "rfm_segment", "cluster_label", "total_spent", "total_orders", "clv")


def customer_gender_counts(features: DataFrame) -> DataFrame:
    """Customers and share per gender, one value per customer."""
    known = features.where(F.col("customer_gender").isNotNull())
    total = known.agg(F.count(F.lit(1)).alias("_all"))
    counts = known.groupBy("customer_gender").agg(F.count(F.lit(1)).alias("customers"))
    return counts.crossJoin(F.broadcast(total)).select(
        "customer_gender", "customers", (F.col("customers") / F.col("_all")).alias("share"))


# DuckDB statements of the rule-segment queries, over the raw tables.
_SEGMENT_CASE = """CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
  WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
  WHEN r_score >= 4 AND f_score <= 1 THEN 'New Customers'
  WHEN r_score >= 3 AND f_score <= 2 THEN 'Promising'
  WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
  WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Lost Customers'
  ELSE 'Potential Loyalists' END"""
SEGMENTS_BODY = CUSTOMER_FEATURES_BODY + f"""
, rfm_segments AS (SELECT customer_id, r_score, f_score, m_score, {_SEGMENT_CASE} AS rfm_segment FROM rfm_scores)
, segment_top_category AS (
  SELECT rfm_segment, category AS top_category, n AS order_rows FROM (
    SELECT s.rfm_segment, o.category, count(*) AS n,
           row_number() OVER (PARTITION BY s.rfm_segment ORDER BY count(*) DESC, o.category) AS k
    FROM completed_orders o JOIN rfm_segments s USING (customer_id) WHERE o.category IS NOT NULL GROUP BY 1, 2)
  WHERE k = 1)
"""


def _segments_sql(select_sql: str) -> str:
    return with_clean(SEGMENTS_BODY.replace("\n, rv0", ", rv0", 1) + select_sql)


RFM_SEGMENTS_SQL = _segments_sql("SELECT * FROM rfm_segments")
SEGMENT_TOP_CATEGORY_SQL = _segments_sql("SELECT * FROM segment_top_category")
RFM_SEGMENT_SHARES_SQL = _segments_sql("""
SELECT rfm_segment, count(*) AS customers, count(*) / (SELECT count(*) FROM rfm_segments) AS share FROM rfm_segments GROUP BY 1""")
RFM_SEGMENT_PROFILES_SQL = _segments_sql("""
SELECT s.rfm_segment AS segment, count(*) AS size, round_even(avg(f.clv) * 100, 0) / 100 AS avg_clv,
       round_even(avg(f.avg_order_value) * 100, 0) / 100 AS avg_order_value,
       round_even(avg(f.total_orders) * 10, 0) / 10 AS avg_orders, round_even(avg(f.return_rate) * 10, 0) / 10 AS avg_return_rate,
       round_even(count(*) / (SELECT count(*) FROM customer_features) * 100 * 10, 0) / 10 AS pct,
       any_value(t.top_category) AS top_category, any_value(p.action) AS recommendation
FROM customer_features f JOIN rfm_segments s USING (customer_id)
LEFT JOIN segment_top_category t ON t.rfm_segment = s.rfm_segment
LEFT JOIN segment_playbook p ON p.segment = s.rfm_segment
GROUP BY s.rfm_segment""")
STANDARDIZE_FEATURES_SQL = _segments_sql("""
, filled AS (SELECT customer_id, coalesce(total_spent, 0)::DOUBLE AS a, coalesce(total_orders, 0)::DOUBLE AS b,
                    coalesce(avg_order_value, 0)::DOUBLE AS c, coalesce(return_rate, 0)::DOUBLE AS d FROM customer_features)
, st AS (SELECT avg(a) ma, avg(b) mb, avg(c) mc, avg(d) md, stddev_pop(a) sa, stddev_pop(b) sb, stddev_pop(c) sc, stddev_pop(d) sd FROM filled)
SELECT customer_id, (a - ma) / CASE WHEN sa = 0 THEN 1 ELSE sa END AS z_total_spent,
       (b - mb) / CASE WHEN sb = 0 THEN 1 ELSE sb END AS z_total_orders,
       (c - mc) / CASE WHEN sc = 0 THEN 1 ELSE sc END AS z_avg_order_value,
       (d - md) / CASE WHEN sd = 0 THEN 1 ELSE sd END AS z_return_rate
FROM filled, st""".replace("\n, filled", ", filled", 1))
TOP_CUSTOMERS_SQL = _segments_sql("""
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id) AS INTEGER) AS rank, customer_id, customer_name,
       customer_city, total_orders, avg_order_value, clv, s.rfm_segment, shopping_segment
FROM customer_features LEFT JOIN rfm_segments s USING (customer_id)
ORDER BY total_spent DESC NULLS LAST, customer_id LIMIT 20""")
CUSTOMER_VALUE_POINTS_SQL = _segments_sql("""
SELECT customer_id, total_orders, all_orders, clv, total_spent FROM customer_features
WHERE total_orders IS NOT NULL AND clv IS NOT NULL AND total_spent IS NOT NULL""")
CUSTOMER_GENDER_COUNTS_SQL = _segments_sql("""
SELECT customer_gender, count(*) AS customers,
       count(*) / (SELECT count(*) FROM customer_features WHERE customer_gender IS NOT NULL) AS share
FROM customer_features WHERE customer_gender IS NOT NULL GROUP BY 1""")
CUSTOMER_SUMMARY_SQL = _segments_sql("""
SELECT coalesce((SELECT round_even(avg(clv) * 100, 0) / 100 FROM customer_features), 0.0) AS avg_clv,
       coalesce((SELECT round_even(count(*) FILTER (WHERE n > 1) / count(*) * 100 * 100, 0) / 100
                 FROM (SELECT customer_id, count(DISTINCT order_id) AS n FROM clean_orders GROUP BY 1)), 0.0) AS pct_repeat_customers""")
