"""Profiling and chart statistics: null counts, numeric summaries, value counts,
equal-width histograms, box-plot statistics, sampling and a least-squares line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.expressions import rnd
from shopscope.functions.quantiles import exact_percentiles
from shopscope.operators.cleaning import with_clean
from shopscope.operators.customers import CUSTOMER_FEATURES_BODY
from shopscope.schema import CLEAN_COLUMNS, REQUIRED_COLUMNS, SEQ

NUMERIC_COLUMNS = ["customer_age", "unit_price", "quantity", "discount_percent", "shipping_cost", "rating",
                   "delivery_days", "total_amount", "profit_margin", "order_month", "order_year", "order_quarter",
                   "customer_tenure_days"]
MONEY_COLUMNS = ["unit_price", "shipping_cost", "total_amount"]
VALUE_COUNT_COLUMNS = ["payment_method", "device_type", "order_status", "customer_gender"]
DOMAIN_COLUMNS = ["customer_state", "category", "order_status", "device_type"]


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count and percent per column with nulls, for each named table, in one pass per table."""
    parts = []
    for name, df in tables.items():
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = agg.select("_rows", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in df.columns])).alias("s"))
        parts.append(long.select(F.lit(name).alias("table_name"), "s.column_name",
                                 F.col("s.null_count").cast("bigint").alias("null_count"),
                                 rnd(F.col("s.null_count") / F.col("_rows") * F.lit(100.0), 2).alias("null_pct"))
                     .where(F.col("null_count") > 0))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _long(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])).alias("s")
    ).select("s.*")


def numeric_summary(clean: DataFrame, columns: list[str] = NUMERIC_COLUMNS, many_values: list[str] = MONEY_COLUMNS) -> DataFrame:
    """Count, mean, sample sd, min, exact quartiles and max per numeric column, 2 dp.

    One pass gives everything but the quartiles of ``many_values``. The other columns take few values, of which Spark's
    ``percentile`` keeps the counts. A column without any value has a row with count 0 and nulls.
    """
    many = [c for c in columns if c in many_values]
    quartiles = [0.25, 0.5, 0.75]

    def statistics(c: str) -> F.Column:
        v = F.col(c).cast("double")
        few = F.lit(None).cast("array<double>") if c in many else F.percentile(v, F.array(*map(F.lit, quartiles)))
        return F.struct(F.lit(c).alias("column_name"), F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                        F.min(v).alias("min"), F.max(v).alias("max"), few.alias("few"))

    moments = clean.agg(F.array(*map(statistics, columns)).alias("s")).select(F.explode("s").alias("s")).select("s.*")
    q = exact_percentiles(_long(clean, many).where(F.col("v").isNotNull()), "v", quartiles, ["column_name"])
    qw = q.groupBy("column_name").agg(*[F.max(F.when(F.col("q") == F.lit(p), F.col("value"))).alias(f"_q{i}") for i, p in enumerate(quartiles)])
    out = moments.join(F.broadcast(qw), "column_name", "left")  # one row per column
    p25, p50, p75 = (rnd(F.coalesce(F.get("few", F.lit(i)), F.col(f"_q{i}")), 2) for i in range(3))
    return out.select("column_name", "count", rnd("mean", 2).alias("mean"), rnd("std", 2).alias("std"),
                      rnd("min", 2).alias("min"), p25.alias("p25"), p50.alias("p50"), p75.alias("p75"), rnd("max", 2).alias("max"))


def dataset_overview(clean: DataFrame) -> DataFrame:
    """One row: size, date range and distinct customers, products and cities."""
    return clean.agg(F.count(F.lit(1)).alias("rows"), F.min("order_date").alias("first_order_date"),
                     F.max("order_date").alias("last_order_date"),
                     F.count_distinct("customer_id").alias("customers"),
                     F.count_distinct("product_id").alias("products"),
                     F.count_distinct("customer_city").alias("cities"))


def filter_domains(clean: DataFrame) -> DataFrame:
    """Distinct values offered as filters, and the date bounds as 'yyyy-MM-dd'."""
    values = clean.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in DOMAIN_COLUMNS])).alias("s")
    ).select("s.*").where(F.col("value").isNotNull()).distinct()
    bounds = clean.agg(F.date_format(F.min("order_date"), "yyyy-MM-dd").alias("date_min"),
                       F.date_format(F.max("order_date"), "yyyy-MM-dd").alias("date_max"))
    dates = bounds.select(F.explode(F.array(
        F.struct(F.lit("date_min").alias("field"), F.col("date_min").alias("value")),
        F.struct(F.lit("date_max").alias("field"), F.col("date_max").alias("value")))).alias("s")).select("s.*")
    return values.unionByName(dates.where(F.col("value").isNotNull()))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count and share of each non-null value per column, long form."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("s")
    ).select("s.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    totals = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("_all"))
    # One row per column name.
    return counts.join(F.broadcast(totals), "column_name").select(
        "column_name", "value", "rows", (F.col("rows") / F.col("_all")).alias("share"))


def order_value_counts(clean: DataFrame) -> DataFrame:
    return value_counts(clean, VALUE_COUNT_COLUMNS)


def rating_counts(clean: DataFrame) -> DataFrame:
    """Count and share of each rating value after imputation."""
    rated = clean.where(F.col("rating").isNotNull())
    total = rated.agg(F.count(F.lit(1)).alias("_all"))
    counts = rated.groupBy("rating").agg(F.count(F.lit(1)).alias("rows"))
    return counts.crossJoin(F.broadcast(total)).select("rating", "rows", (F.col("rows") / F.col("_all")).alias("share"))


def equal_width_histogram(df: DataFrame, measures: list[tuple[str, str, int]], count_name: str = "rows") -> DataFrame:
    """Equal-width histograms of several measures, long form (measure, bin, lower, upper, count).

    ``measures`` lists (measure name, column, bins B). Bin i covers
    [min+(i-1)w, min+iw) with w = (max-min)/B, the last bin also holds max, and
    min = max puts everything in bin 1. All B bins appear; a measure without
    values has no rows.
    """
    spark = df.sparkSession
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(c).cast("double").alias("v"), F.lit(b).alias("_b"))
        for name, c, b in measures])).alias("s")).select("s.*").where(F.col("v").isNotNull())
    bounds = long.groupBy("measure", "_b").agg(F.min("v").alias("_lo"), F.max("v").alias("_hi")).withColumn(
        "_w", (F.col("_hi") - F.col("_lo")) / F.col("_b"))
    # One row per measure.
    tagged = long.join(F.broadcast(bounds), ["measure", "_b"])
    raw_bin = F.when(F.col("_w") == 0, F.lit(1)).otherwise(
        F.floor((F.col("v") - F.col("_lo")) / F.col("_w")).cast("int") + 1)
    tagged = tagged.withColumn("_i", raw_bin)
    # Settle float boundary cases against the stated bounds, then clamp into 1..B.
    upper = F.col("_lo") + F.col("_i") * F.col("_w")
    lower = F.col("_lo") + (F.col("_i") - 1) * F.col("_w")
    fixed = (F.when((F.col("_w") > 0) & (F.col("v") >= upper), F.col("_i") + 1)
             .when((F.col("_w") > 0) & (F.col("v") < lower), F.col("_i") - 1).otherwise(F.col("_i")))
    tagged = tagged.withColumn("bin", F.least(F.greatest(fixed, F.lit(1)), F.col("_b")))
    counts = tagged.groupBy("measure", "bin").agg(F.count(F.lit(1)).alias(count_name))
    max_bins = max(b for _, _, b in measures)
    spine = (bounds.crossJoin(spark.range(1, max_bins + 1).select(F.col("id").cast("int").alias("bin")))
             .where(F.col("bin") <= F.col("_b")))
    out = spine.join(counts, ["measure", "bin"], "left")
    return out.select("measure", "bin", (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
                      (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
                      F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name))


def order_histograms(clean: DataFrame) -> DataFrame:
    """Customer age (20 bins, all rows), completed unit price (40) and delivery days (15)."""
    df = clean.select("customer_age", "delivery_days",
                      F.when(F.col("order_status") == "Completed", F.col("unit_price")).alias("_price"))
    return equal_width_histogram(df, [("customer_age", "customer_age", 20), ("unit_price", "_price", 40),
                                      ("delivery_days", "delivery_days", 15)])


def customer_histograms(features: DataFrame) -> DataFrame:
    """Customer age (20 bins) and average days between orders (30), one value per customer."""
    return equal_width_histogram(features, [("customer_age", "customer_age", 20),
                                            ("avg_days_between_orders", "avg_days_between_orders", 30)],
                                 count_name="customers")


def rfm_value_histograms(rfm: DataFrame) -> DataFrame:
    """Thirty equal-width bins of recency, frequency and monetary value."""
    return equal_width_histogram(rfm, [(m, m, 30) for m in ("recency", "frequency", "monetary")],
                                 count_name="customers")


def rating_box_stats(completed: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outlier count of completed ratings per category.

    Orders are read once and reduced to how often each category has each rating; all statistics follow from these counts.
    """
    rated = completed.where(F.col("category").isNotNull() & F.col("rating").isNotNull())
    counts = rated.groupBy("category", "rating").agg(F.count(F.lit(1)).alias("_c"))
    stats = counts.groupBy("category").agg(
        F.sum("_c").alias("n"), *[F.percentile("rating", F.lit(q), F.col("_c")).alias(name) for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))])
    stats = stats.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi = F.col("q3") + F.lit(1.5) * F.col("iqr")
    tails = counts.join(stats, "category").groupBy("category").agg(
        F.min(F.when(F.col("rating") >= lo, F.col("rating"))).alias("lower_whisker"),
        F.max(F.when(F.col("rating") <= hi, F.col("rating"))).alias("upper_whisker"),
        F.sum(F.when((F.col("rating") < lo) | (F.col("rating") > hi), F.col("_c")).otherwise(F.lit(0))).alias("outliers"))
    return stats.join(tails, "category").select("category", "n", "q1", "median", "q3", "iqr", "lower_whisker",
                                                 "upper_whisker", "outliers")


def sample_orders(completed: DataFrame, size: int = 2000, seed: int = 42) -> DataFrame:
    """A uniform sample of min(size, n) completed order ids without replacement.

    Each order gets a seeded 64-bit hash of its id, and the ``size`` smallest
    hashes win: a uniformly random subset for a given seed, chosen by a
    distributed top-k over the whole input.
    """
    keyed = completed.select("order_id", F.xxhash64(F.col("order_id"), F.lit(seed)).alias("_h"))
    return keyed.orderBy("_h", "order_id").limit(size).select("order_id")


def discount_trend(completed: DataFrame, points: int = 100) -> DataFrame:
    """Least-squares line of order amount on discount, evaluated at evenly spaced discounts."""
    pairs = completed.where(F.col("discount_percent").isNotNull() & F.col("total_amount").isNotNull())
    fit = pairs.agg(F.regr_slope("total_amount", "discount_percent").alias("slope"),
                    F.regr_intercept("total_amount", "discount_percent").alias("intercept"),
                    F.min("discount_percent").alias("_lo"), F.max("discount_percent").alias("_hi"))
    fit = fit.where(F.col("_lo") < F.col("_hi"))
    grid = fit.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    return grid.select(F.col("point").cast("int"), x.alias("discount_percent"),
                       (F.col("intercept") + F.col("slope") * x).alias("fitted"), "slope", "intercept")


# DuckDB statements of the profiling queries.
def _null_sql(table: str, columns: list[str]) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"round_even(count(*) FILTER (WHERE {c} IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct FROM {table}"
        for c in columns)
    return parts


def null_profile_sql(raw_columns: list[str], clean_columns: list[str]) -> str:
    return with_clean(f"SELECT * FROM ({_null_sql('order_export', raw_columns)} UNION ALL "
                      f"{_null_sql('clean_orders', clean_columns)}) WHERE null_count > 0")


NUMERIC_SUMMARY_SQL = with_clean(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, round_even(avg({c}) * 100, 0) / 100 AS mean, "
    f"round_even(stddev_samp({c}) * 100, 0) / 100 AS std, round_even(min({c}) * 100, 0) / 100 AS min, "
    f"round_even(quantile_cont({c}, 0.25) * 100, 0) / 100 AS p25, round_even(quantile_cont({c}, 0.5) * 100, 0) / 100 AS p50, "
    f"round_even(quantile_cont({c}, 0.75) * 100, 0) / 100 AS p75, round_even(max({c}) * 100, 0) / 100 AS max "
    f"FROM clean_orders WHERE {c} IS NOT NULL HAVING count({c}) > 0" for c in NUMERIC_COLUMNS))
DATASET_OVERVIEW_SQL = with_clean("""
SELECT count(*) AS rows, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products, count(DISTINCT customer_city) AS cities
FROM clean_orders""")
FILTER_DOMAINS_SQL = with_clean(" UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS field, {c} AS value FROM clean_orders WHERE {c} IS NOT NULL" for c in DOMAIN_COLUMNS)
    + " UNION ALL SELECT 'date_min', strftime(min(order_date), '%Y-%m-%d') FROM clean_orders HAVING min(order_date) IS NOT NULL"
    + " UNION ALL SELECT 'date_max', strftime(max(order_date), '%Y-%m-%d') FROM clean_orders HAVING max(order_date) IS NOT NULL")
ORDER_VALUE_COUNTS_SQL = with_clean(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows, "
    f"count(*) / (SELECT count({c}) FROM clean_orders) AS share FROM clean_orders WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in VALUE_COUNT_COLUMNS))
RATING_COUNTS_SQL = with_clean("""
SELECT rating, count(*) AS rows, count(*) / (SELECT count(rating) FROM clean_orders) AS share
FROM clean_orders WHERE rating IS NOT NULL GROUP BY 1""")


def _hist_sql(source: str, measures: list[tuple[str, str, int]], count_name: str) -> str:
    vals = " UNION ALL ".join(f"SELECT '{m}' AS measure, CAST({c} AS DOUBLE) AS v, {b} AS b FROM {source} WHERE {c} IS NOT NULL"
                              for m, c, b in measures)
    return f"""
, hv AS ({vals})
, hb AS (SELECT measure, b, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / b AS w FROM hv GROUP BY 1, 2)
, hi0 AS (SELECT hv.measure, v, hb.b, lo, w, CASE WHEN w = 0 THEN 1 ELSE CAST(floor((v - lo) / w) AS INTEGER) + 1 END AS i
          FROM hv JOIN hb USING (measure))
, hi1 AS (SELECT measure, least(greatest(CASE WHEN w > 0 AND v >= lo + i * w THEN i + 1
                                              WHEN w > 0 AND v < lo + (i - 1) * w THEN i - 1 ELSE i END, 1), b) AS bin FROM hi0)
, hc AS (SELECT measure, bin, count(*) AS n FROM hi1 GROUP BY 1, 2)
SELECT hb.measure, CAST(s.bin AS INTEGER) AS bin, lo + (s.bin - 1) * w AS lower, lo + s.bin * w AS upper,
       coalesce(hc.n, 0) AS {count_name}
FROM hb, range(1, 41) s(bin) LEFT JOIN hc ON hc.measure = hb.measure AND hc.bin = s.bin WHERE s.bin <= hb.b"""


ORDER_HISTOGRAMS_SQL = with_clean(_hist_sql(
    "(SELECT customer_age, delivery_days, CASE WHEN order_status = 'Completed' THEN unit_price END AS price FROM clean_orders)",
    [("customer_age", "customer_age", 20), ("unit_price", "price", 40), ("delivery_days", "delivery_days", 15)],
    "rows").replace("\n, hv", ", hv", 1))
RATING_BOX_STATS_SQL = with_clean("""
, r AS (SELECT category, rating FROM completed_orders WHERE category IS NOT NULL AND rating IS NOT NULL)
, s AS (SELECT category, count(*) AS n, quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median,
               quantile_cont(rating, 0.75) AS q3 FROM r GROUP BY 1)
SELECT s.category, n, q1, median, q3, q3 - q1 AS iqr,
       min(rating) FILTER (WHERE rating >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(rating) FILTER (WHERE rating <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE rating < q1 - 1.5 * (q3 - q1) OR rating > q3 + 1.5 * (q3 - q1)) AS outliers
FROM s JOIN r USING (category) GROUP BY s.category, n, q1, median, q3""".replace("\n, r AS", ", r AS", 1))



_FEATURES = CUSTOMER_FEATURES_BODY.replace("\n, rv0", ", rv0", 1)
CUSTOMER_HISTOGRAMS_SQL = with_clean(_FEATURES + _hist_sql(
    "customer_features", [("customer_age", "customer_age", 20), ("avg_days_between_orders", "avg_days_between_orders", 30)],
    "customers"))
RFM_VALUE_HISTOGRAMS_SQL = with_clean(_FEATURES + _hist_sql(
    "rfm_scores", [(m, m, 30) for m in ("recency", "frequency", "monetary")], "customers"))
DISCOUNT_TREND_SQL = with_clean("""
, fit AS (SELECT regr_slope(total_amount, discount_percent) AS slope, regr_intercept(total_amount, discount_percent) AS intercept,
                 min(discount_percent) AS lo, max(discount_percent) AS hi
          FROM completed_orders WHERE discount_percent IS NOT NULL AND total_amount IS NOT NULL)
SELECT CAST(p AS INTEGER) AS point, lo + p * (hi - lo) / 99.0 AS discount_percent, intercept + slope * (lo + p * (hi - lo) / 99.0) AS fitted,
       slope, intercept
FROM fit, range(0, 100) t(p) WHERE lo < hi""".replace("\n, fit", ", fit", 1))


NULL_PROFILE_SQL = null_profile_sql([SEQ] + REQUIRED_COLUMNS, CLEAN_COLUMNS)
