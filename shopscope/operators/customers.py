"""Per-customer features: RFM values and scores, lifetime value, spend, preferences,
return rate, order gaps, demographics and the high-value flag.

Most features come from one grouped aggregate over clean orders
(:func:`customer_rollup`). Its aggregates are algebraic or bounded by the
number of distinct categories, so Spark reduces them map-side and a customer
with a third of all orders never sends its rows to one task unreduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.expressions import cents, elapsed_days, mean_money, rnd
from shopscope.functions.quantiles import interpolated_at_ranks, ordinal_rank, percentile_row
from shopscope.operators.cleaning import with_clean
from shopscope.session import stored

def _done() -> F.Column:
    return F.col("order_status") == "Completed"
SCORE_BINS = 5
CLV_LIFESPAN_MONTHS = 12
HIGH_VALUE_QUANTILE = 0.8
DEMOGRAPHICS = ["customer_name", "customer_email", "customer_age", "customer_gender", "customer_city",
                "customer_state"]
# Upper bounds of completed order counts for each shopping segment; above the last is 'Loyal'.
SHOPPING_SEGMENTS = [(1, "One-time"), (3, "Occasional"), (6, "Regular")]

RFM_COLUMNS = ["customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_score",
               "rfm_segment_raw"]
METRIC_COLUMNS = ["customer_id", "total_orders", "total_spent", "avg_order_value", "avg_rating_given",
                  "preferred_category", "preferred_payment", "preferred_device", "return_rate", "all_orders",
                  "registration_date", "last_order_date"]
FEATURE_COLUMNS = (RFM_COLUMNS + METRIC_COLUMNS[1:] + ["clv", "is_high_value", "shopping_segment",
                                                       "avg_days_between_orders"] + DEMOGRAPHICS)


# The columns of clean orders that the customer table is made of.
ORDER_COLUMNS = ["line_no", "order_id", "customer_id", "order_date", "order_status", "total_amount", "rating", "category", "payment_method",
                 "device_type", "is_returned", "registration_date"] + DEMOGRAPHICS


def customer_rollup(clean: DataFrame) -> DataFrame:
    """One row per customer with every aggregate the features need, in a single shuffle."""
    done_dated = _done() & F.col("order_date").isNotNull()
    return clean.groupBy("customer_id").agg(
        F.count_if(_done()).alias("n_done"),
        F.sum(F.when(_done(), cents("total_amount"))).alias("cents_done"),
        F.count(F.when(_done(), F.col("total_amount"))).alias("n_done_amount"),
        F.avg(F.when(_done(), F.col("rating"))).alias("rating_done"),
        F.mode(F.when(_done(), F.col("category")), True).alias("preferred_category"),
        F.mode(F.when(_done(), F.col("payment_method")), True).alias("preferred_payment"),
        F.mode(F.when(_done(), F.col("device_type")), True).alias("preferred_device"),
        F.count(F.lit(1)).alias("all_orders"),
        F.count_if(F.col("is_returned")).alias("n_returned"),
        F.max("order_date").alias("last_order_date"),
        F.min_by("registration_date", F.when(F.col("registration_date").isNotNull(), F.col("line_no")))
         .alias("registration_date"),
        F.min_by(F.struct(*DEMOGRAPHICS), F.col("line_no")).alias("demo"),
        F.max(F.when(done_dated, F.col("order_date"))).alias("last_done_date"),
        F.count_if(done_dated).alias("n_done_dated"),
        F.sum(F.when(done_dated, cents("total_amount"))).alias("cents_done_dated"),
    )


def _metrics() -> list[F.Column]:
    """Spend, rating, preferences, return rate and key dates, off the rollup."""
    return [
        F.col("n_done").cast("bigint").alias("total_orders"),
        (F.col("cents_done") / F.lit(100.0)).alias("total_spent"),
        rnd(F.col("cents_done") / F.col("n_done_amount") / F.lit(100.0), 2).alias("avg_order_value"),
        rnd("rating_done", 2).alias("avg_rating_given"),
        F.col("preferred_category"), F.col("preferred_payment"), F.col("preferred_device"),
        rnd(F.col("n_returned") / F.col("all_orders") * F.lit(100.0), 2).alias("return_rate"),
        F.col("all_orders").cast("bigint").alias("all_orders"),
        F.col("registration_date"), F.col("last_order_date")]


def _demographics() -> list[F.Column]:
    return [F.col(f"demo.{c}").alias(c) for c in DEMOGRAPHICS]


def _clv(orders: F.Column, revenue: F.Column) -> F.Column:
    """rnd(aov * (orders / 12) * 12): the twelve-month lifespan cancels, kept so that rounding matches the stated definition."""
    life = F.lit(float(CLV_LIFESPAN_MONTHS))
    return rnd(rnd(revenue / orders, 2) * (orders / life) * life, 2)


def customer_metrics(clean: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Spend, rating, preferences, return rate and key dates of customers with a completed order."""
    r = rollup if rollup is not None else customer_rollup(clean)
    return r.where(F.col("n_done") > 0).select("customer_id", *_metrics())


def customer_clv(completed: DataFrame) -> DataFrame:
    """Historical lifetime value per customer from completed orders."""
    per = completed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.sum(cents("total_amount")).alias("c"))
    revenue = F.col("c") / F.lit(100.0)
    return per.select("customer_id", rnd(revenue / F.col("n"), 2).alias("avg_order_value"), F.col("n").cast("bigint").alias("total_orders"),
                      revenue.alias("total_revenue"), _clv(F.col("n"), revenue).alias("clv"))


def customer_demographics(clean: DataFrame) -> DataFrame:
    """Attributes from each customer's lowest-``line_no`` clean row, nulls included."""
    first = clean.groupBy("customer_id").agg(F.min_by(F.struct(*DEMOGRAPHICS), F.col("line_no")).alias("demo"))
    return first.select("customer_id", *_demographics())


def customer_profile(clean: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Spend metrics, lifetime value and attributes of customers with a completed order.

    These need no ranks, so building the table starts no job and it is read off one aggregate.
    """
    rollup = rollup if rollup is not None else customer_rollup(clean)
    clv = _clv(F.col("n_done"), F.col("cents_done") / F.lit(100.0)).alias("clv")
    return rollup.where(F.col("n_done") > 0).select("customer_id", *_metrics(), clv, *_demographics())


def customer_order_gaps(clean: DataFrame) -> DataFrame:
    """Mean whole-day gap between consecutive distinct order times per customer (1 dp).

    Two distinct times on one calendar day are less than a day apart, so
    their gap is 0 whole days. The sum of gaps therefore only needs, per
    customer and day, the first and last time and the number of distinct
    times; consecutive days are paired with a window whose partitions hold at
    most one row per calendar day of a customer, however many orders it has.
    """
    times = clean.where(F.col("order_date").isNotNull()).select("customer_id", "order_date").distinct()
    days = times.groupBy("customer_id", F.to_date("order_date").alias("_d")).agg(
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last"),
        F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("customer_id").orderBy("_d")
    days = days.withColumn("_gap", elapsed_days(F.lag("_last").over(w), F.col("_first")))
    per = days.groupBy("customer_id").agg(F.sum("_gap").alias("_sum"), F.sum("_n").alias("_times"))
    return per.select("customer_id", F.when(F.col("_times") >= 2, rnd(
        F.coalesce(F.col("_sum"), F.lit(0)) / (F.col("_times") - 1), 1)).alias("avg_days_between_orders"))


def rfm_values(completed: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Recency (days to the day after the latest order), frequency and monetary per customer."""
    if rollup is None:
        dated = completed.where(F.col("order_date").isNotNull())
        per = dated.groupBy("customer_id").agg(F.max("order_date").alias("last_done_date"),
                                               F.count(F.lit(1)).alias("n_done_dated"),
                                               F.sum(cents("total_amount")).alias("cents_done_dated"))
    else:
        per = rollup.where(F.col("n_done_dated") > 0)
    ref = per.agg(F.timestamp_add("DAY", F.lit(1), F.max("last_done_date")).alias("_ref"))
    return per.crossJoin(F.broadcast(ref)).select(
        "customer_id", elapsed_days("last_done_date", "_ref").alias("recency"),
        F.col("n_done_dated").cast("bigint").alias("frequency"),
        (F.col("cents_done_dated") / F.lit(100.0)).alias("monetary"))


def quantile_scores(values: DataFrame, measures: list[str], key: str = "customer_id",
                    bins: int = SCORE_BINS, by: list[str] | None = None) -> DataFrame:
    """Ascending 1..bins quantile score of each measure, one column ``<measure>_score``, within each group of ``by``.

    With bins+1 interpolated edges all distinct, the score is 1 + the number
    of inner edges strictly below the value. If any edges coincide, the whole
    measure falls back to ranks by (value, key): max(1, ceil((r-1)*bins/(n-1))).
    Ranks come from a range-partitioned prefix count, never a global window.
    """
    by = list(by or [])
    group = [*by, "measure"]
    long = values.select(*by, key, F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])).alias("s")
    ).select(*by, key, "s.*")
    qs = [i / bins for i in range(bins + 1)]
    ranked, counts = ordinal_rank(long, group, ["v", key], name="_r", totals=True)
    edge_row = interpolated_at_ranks(ranked, counts, "_r", "v", qs, group)
    # One row per measure and group.
    scored = ranked.join(F.broadcast(edge_row), group, "inner")
    distinct = None
    for i in range(bins):
        cond = F.col(f"_e{i}") < F.col(f"_e{i + 1}")
        distinct = cond if distinct is None else distinct & cond
    by_value = F.lit(1)
    for i in range(1, bins):
        by_value = by_value + (F.col(f"_e{i}") < F.col("v")).cast("int")
    by_rank = F.when(F.col("_n") <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), F.ceil(
        (F.col("_r") - 1) * F.lit(bins) / (F.col("_n") - 1)).cast("int")))
    score = F.when(distinct, by_value).otherwise(by_rank).cast("int")
    long_scores = scored.select(*by, key, "measure", score.alias("score"))
    return long_scores.groupBy(*by, key).agg(*[
        F.max(F.when(F.col("measure") == m, F.col("score"))).alias(f"{m}_score") for m in measures])


def rfm_scores(completed: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """RFM values, 1-5 scores (recency descending), their sum and the three-digit code."""
    vals = rfm_values(completed, rollup)
    return _with_scores(vals if rollup is not None else stored(vals))


def _with_scores(vals: DataFrame, by: list[str] | None = None) -> DataFrame:
    """RFM values with their scores, which compare the customers within each group of ``by``."""
    by = list(by or [])
    scores = quantile_scores(vals, ["recency", "frequency", "monetary"], by=by)
    out = vals.join(scores, [*by, "customer_id"], "inner").select(
        *by, "customer_id", "recency", "frequency", "monetary",
        (F.lit(SCORE_BINS + 1) - F.col("recency_score")).cast("int").alias("r_score"),
        F.col("frequency_score").alias("f_score"), F.col("monetary_score").alias("m_score"))
    return out.select(*by, *RFM_COLUMNS[:7],
                      (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int").alias("rfm_score"),
                      F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                               F.col("m_score").cast("string")).alias("rfm_segment_raw"))


def rfm_scores_by_year(completed: DataFrame) -> DataFrame:
    """:func:`rfm_scores` of each calendar year alone, with ``order_year``: recency counts to the day after the year's latest order."""
    dated = completed.where(F.col("order_date").isNotNull())
    year = F.year("order_date").alias("order_year")
    per = dated.groupBy(year, "customer_id").agg(F.max("order_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                                                 F.sum(cents("total_amount")).alias("_cents"))
    # One row per calendar year.
    ends = dated.groupBy(year).agg(F.timestamp_add("DAY", F.lit(1), F.max("order_date")).alias("_ref"))
    vals = per.join(F.broadcast(ends), "order_year").select(
        "order_year", "customer_id", elapsed_days("_last", "_ref").alias("recency"), "frequency", (F.col("_cents") / F.lit(100.0)).alias("monetary"))
    return _with_scores(stored(vals), ["order_year"])


def high_value_threshold(clv: DataFrame, quantile: float = HIGH_VALUE_QUANTILE) -> DataFrame:
    """One row: exact ``quantile`` of clv (by default the 80th percentile), the customer count and how many reach it."""
    p80 = percentile_row(clv, "clv", {"clv_p80": quantile}).select("clv_p80")
    base = clv.agg(F.count(F.lit(1)).alias("customers"))
    hits = clv.crossJoin(F.broadcast(p80)).agg(F.count_if(F.col("clv") >= F.col("clv_p80")).alias("high"))
    return base.join(F.broadcast(p80), how="left").crossJoin(hits).select(
        "clv_p80", "customers", F.coalesce(F.col("high"), F.lit(0)).cast("bigint").alias("high_value_customers"))


def shopping_segment(orders_col: str = "total_orders") -> F.Column:
    c = F.col(orders_col)
    expr = None
    for upper, label in SHOPPING_SEGMENTS:
        expr = F.when(c <= upper, F.lit(label)) if expr is None else expr.when(c <= upper, F.lit(label))
    return expr.otherwise(F.lit("Loyal"))


def customer_features(clean: DataFrame, high_value: float = HIGH_VALUE_QUANTILE) -> DataFrame:
    """The 30-column customer table: RFM, spend, preferences, value, flags, gaps, demographics.

    Customers whose lifetime value reaches the quantile ``high_value`` are flagged.

    All but the gaps follow from one aggregate, which is stored. ``clean`` is read for each of the two; where it
    isn't a table yet, store its ``ORDER_COLUMNS`` first.
    """
    rollup = stored(customer_rollup(clean))
    profile = customer_profile(clean, rollup)
    threshold = percentile_row(profile, "clv", {"clv_p80": high_value}).select("clv_p80")
    out = (profile.join(rfm_scores(clean, rollup), "customer_id", "left")
           .join(customer_order_gaps(clean), "customer_id", "left")
           .join(F.broadcast(threshold), how="left"))
    out = out.withColumn("is_high_value", F.coalesce(F.col("clv") >= F.col("clv_p80"), F.lit(False)))
    out = out.withColumn("shopping_segment", shopping_segment())
    return out.select(*FEATURE_COLUMNS)


# DuckDB statements of the customer operators.
CUSTOMER_CLV_BODY = """
SELECT customer_id, round_even(rev / n * 100, 0) / 100 AS avg_order_value, n AS total_orders, rev AS total_revenue,
       round_even((round_even(rev / n * 100, 0) / 100) * (n / 12) * 12 * 100, 0) / 100 AS clv
FROM (SELECT customer_id, count(DISTINCT order_id) AS n, sum(round_even(total_amount * 100, 0))::BIGINT / 100.0 AS rev
      FROM completed_orders GROUP BY 1)"""
CUSTOMER_CLV_SQL = with_clean(CUSTOMER_CLV_BODY)
HIGH_VALUE_THRESHOLD_SQL = with_clean(f"""
, clv AS ({CUSTOMER_CLV_BODY})
SELECT (SELECT quantile_cont(clv, 0.8) FROM clv) AS clv_p80, (SELECT count(*) FROM clv) AS customers,
       (SELECT count(*) FROM clv WHERE clv >= (SELECT quantile_cont(clv, 0.8) FROM clv)) AS high_value_customers""".replace(
    "\n, clv", ", clv", 1))
CUSTOMER_METRICS_BODY = """
SELECT customer_id,
  count(*) FILTER (WHERE order_status = 'Completed') AS total_orders,
  sum(round_even(total_amount * 100, 0)) FILTER (WHERE order_status = 'Completed')::BIGINT / 100.0 AS total_spent,
  round_even(sum(round_even(total_amount * 100, 0)) FILTER (WHERE order_status = 'Completed')::BIGINT
             / count(total_amount) FILTER (WHERE order_status = 'Completed') / 100.0 * 100, 0) / 100 AS avg_order_value,
  round_even(avg(rating) FILTER (WHERE order_status = 'Completed') * 100, 0) / 100 AS avg_rating_given,
  (SELECT category FROM clean_orders i WHERE i.customer_id = o.customer_id AND order_status = 'Completed' AND category IS NOT NULL
     GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS preferred_category,
  (SELECT payment_method FROM clean_orders i WHERE i.customer_id = o.customer_id AND order_status = 'Completed' AND payment_method IS NOT NULL
     GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS preferred_payment,
  (SELECT device_type FROM clean_orders i WHERE i.customer_id = o.customer_id AND order_status = 'Completed' AND device_type IS NOT NULL
     GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS preferred_device,
  round_even(count(*) FILTER (WHERE is_returned) / count(DISTINCT order_id) * 100 * 100, 0) / 100 AS return_rate,
  count(DISTINCT order_id) AS all_orders,
  arg_min(registration_date, line_no) FILTER (WHERE registration_date IS NOT NULL) AS registration_date,
  max(order_date) AS last_order_date
FROM clean_orders o GROUP BY customer_id
HAVING count(*) FILTER (WHERE order_status = 'Completed') > 0"""
CUSTOMER_METRICS_SQL = with_clean(CUSTOMER_METRICS_BODY)
CUSTOMER_ORDER_GAPS_BODY = """
SELECT customer_id, CASE WHEN count(*) >= 2 THEN round_even(coalesce(sum(g), 0) / (count(*) - 1) * 10, 0) / 10 END AS avg_days_between_orders
FROM (SELECT customer_id, floor((epoch_us(order_date) - epoch_us(lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date))) / 86400000000) AS g
      FROM (SELECT DISTINCT customer_id, order_date FROM clean_orders WHERE order_date IS NOT NULL)) GROUP BY 1"""
CUSTOMER_ORDER_GAPS_SQL = with_clean(CUSTOMER_ORDER_GAPS_BODY)
CUSTOMER_DEMOGRAPHICS_BODY = """
SELECT customer_id, d.customer_name, d.customer_email, d.customer_age, d.customer_gender, d.customer_city, d.customer_state
FROM (SELECT customer_id, arg_min({'customer_name': customer_name, 'customer_email': customer_email, 'customer_age': customer_age,
        'customer_gender': customer_gender, 'customer_city': customer_city, 'customer_state': customer_state}, line_no) AS d
      FROM clean_orders GROUP BY 1)"""
CUSTOMER_DEMOGRAPHICS_SQL = with_clean(CUSTOMER_DEMOGRAPHICS_BODY)


def _score_sql(measure: str) -> str:
    """Quantile score of one measure of ``rv`` by the edge rule, with the rank fallback."""
    inner = " + ".join(f"CASE WHEN e{i} < {measure} THEN 1 ELSE 0 END" for i in range(1, 5))
    return f"""CASE WHEN e0 < e1 AND e1 < e2 AND e2 < e3 AND e3 < e4 AND e4 < e5 THEN 1 + {inner}
       WHEN n <= 1 THEN 1
       ELSE greatest(1, CAST(ceil((row_number() OVER (ORDER BY {measure}, customer_id) - 1) * 5 / (n - 1)) AS INTEGER)) END"""


def _edges_sql(measure: str) -> str:
    return ", ".join(f"quantile_cont({measure}, {i / 5}) AS e{i}" for i in range(6)) + ", count(*) AS n"


RFM_SCORES_BODY = f"""
, rv0 AS (
  SELECT customer_id, max(order_date) AS last_date, count(DISTINCT order_id) AS frequency,
         sum(round_even(total_amount * 100, 0))::BIGINT / 100.0 AS monetary
  FROM completed_orders WHERE order_date IS NOT NULL GROUP BY 1)
, rv AS (
  SELECT customer_id, CAST(floor((epoch_us((SELECT max(last_date) FROM rv0) + INTERVAL 1 DAY) - epoch_us(last_date)) / 86400000000) AS INTEGER) AS recency,
         frequency, monetary FROM rv0)
, sr AS (SELECT customer_id, {_score_sql('recency')} AS s FROM rv, (SELECT {_edges_sql('recency')} FROM rv))
, sf AS (SELECT customer_id, {_score_sql('frequency')} AS s FROM rv, (SELECT {_edges_sql('frequency')} FROM rv))
, sm AS (SELECT customer_id, {_score_sql('monetary')} AS s FROM rv, (SELECT {_edges_sql('monetary')} FROM rv))
, rfm AS (
  SELECT rv.customer_id, recency, frequency, monetary, CAST(6 - sr.s AS INTEGER) AS r_score, CAST(sf.s AS INTEGER) AS f_score,
         CAST(sm.s AS INTEGER) AS m_score
  FROM rv JOIN sr USING (customer_id) JOIN sf USING (customer_id) JOIN sm USING (customer_id))
, rfm_scores AS (
  SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score,
         CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_segment_raw FROM rfm)
"""
RFM_SCORES_SQL = with_clean(RFM_SCORES_BODY.replace("\n, rv0", ", rv0", 1) + "SELECT * FROM rfm_scores")

CUSTOMER_FEATURES_BODY = RFM_SCORES_BODY + f"""
, metrics AS ({CUSTOMER_METRICS_BODY})
, clv AS ({CUSTOMER_CLV_BODY})
, gaps AS ({CUSTOMER_ORDER_GAPS_BODY})
, demo AS ({CUSTOMER_DEMOGRAPHICS_BODY})
, customer_features AS (
  SELECT m.customer_id, r.recency, r.frequency, r.monetary, r.r_score, r.f_score, r.m_score, r.rfm_score, r.rfm_segment_raw,
         m.total_orders, m.total_spent, m.avg_order_value, m.avg_rating_given, m.preferred_category, m.preferred_payment,
         m.preferred_device, m.return_rate, m.all_orders, m.registration_date, m.last_order_date, c.clv,
         coalesce(c.clv >= (SELECT quantile_cont(clv, 0.8) FROM clv), false) AS is_high_value,
         CASE WHEN m.total_orders <= 1 THEN 'One-time' WHEN m.total_orders <= 3 THEN 'Occasional'
              WHEN m.total_orders <= 6 THEN 'Regular' ELSE 'Loyal' END AS shopping_segment,
         g.avg_days_between_orders, d.customer_name, d.customer_email, d.customer_age, d.customer_gender, d.customer_city,
         d.customer_state
  FROM metrics m LEFT JOIN clv c USING (customer_id) LEFT JOIN rfm_scores r USING (customer_id)
  LEFT JOIN gaps g USING (customer_id) LEFT JOIN demo d USING (customer_id))
"""
CUSTOMER_FEATURES_SQL = with_clean(CUSTOMER_FEATURES_BODY.replace("\n, rv0", ", rv0", 1) + "SELECT * FROM customer_features")
