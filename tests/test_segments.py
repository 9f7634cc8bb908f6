import itertools
import random
from glob import glob

from pyspark.sql import functions as F

from shopscope.operators import customers as U
from shopscope.operators import segments as G
from shopscope.plans import reports
from shopscope.session import scratch_path


def test_all_125_score_triples(spark):
    rows = [(f"c{r}{f}{m}", r, f, m) for r, f, m in itertools.product(range(1, 6), repeat=3)]
    df = spark.createDataFrame(rows, "customer_id string, r_score int, f_score int, m_score int")
    counts = {r.rfm_segment: r.customers for r in G.segment_shares(G.rfm_segments(df)).collect()}
    assert counts == {"Champions": 20, "Loyal Customers": 25, "New Customers": 10, "Promising": 20,
                      "At Risk": 30, "Lost Customers": 8, "Potential Loyalists": 12}


def planted(spark):
    rng = random.Random(3)
    centres = [(100000, 9, 11000, 0), (20000, 5, 4000, 5), (3000, 2, 1500, 20), (500, 1, 500, 60)]
    rows = []
    for k, (s, o, a, r) in enumerate(centres):
        for i in range(40):
            rows.append((f"g{k}-{i:02d}", s * (1 + rng.uniform(-0.02, 0.02)), o, a * (1 + rng.uniform(-0.02, 0.02)),
                         r + rng.uniform(-0.5, 0.5), k))
    return spark.createDataFrame(rows, "customer_id string, total_spent double, total_orders long, "
                                       "avg_order_value double, return_rate double, planted int")


def test_standardized_features_are_centred(spark):
    z = G.standardize_features(planted(spark))
    stats = z.agg(*[F.avg(c).alias(c) for c in z.columns[1:]], F.stddev_pop("z_total_spent").alias("sd")).first()
    assert all(abs(stats[c]) < 1e-9 for c in z.columns[1:]) and abs(stats.sd - 1) < 1e-9


def test_planted_clusters_are_recovered_and_labelled_by_spend(spark):
    feats = planted(spark)
    z = G.standardize_features(feats)
    assigned, cost = G.kmeans_clusters(z, restarts=3)
    joined = assigned.join(feats, "customer_id")
    pairs = joined.select("planted", "cluster").distinct().collect()
    assert len(pairs) == 4 and len({p.cluster for p in pairs}) == 4
    labels = {r.cluster: r.cluster_label for r in G.label_clusters(assigned, feats).collect()}
    by_planted = {p.planted: labels[p.cluster] for p in pairs}
    assert by_planted == {0: "High Value", 1: "Medium Value", 2: "Budget Shoppers", 3: "Churned Risk"}
    assert cost >= 0


def test_elbow_k1_is_total_sum_of_squares(spark):
    z = G.standardize_features(planted(spark))
    elbow = {r.k: r.inertia for r in G.kmeans_elbow(z, k_max=2, restarts=2).collect()}
    assert abs(elbow[1] - 160 * 4) < 1e-6 and elbow[2] < elbow[1]


def test_projection_is_centred_and_uncorrelated(spark):
    z = G.standardize_features(planted(spark))
    p = G.pca_projection(z)
    s = p.agg(F.avg("pca_x").alias("mx"), F.avg("pca_y").alias("my"), F.corr("pca_x", "pca_y").alias("c")).first()
    assert abs(s.mx) < 1e-9 and abs(s.my) < 1e-9 and abs(s.c) < 1e-6


def test_segmenting_joins_no_customers(spark, small_dir):
    """What is added to a customer follows from its own row; only the few cluster labels are joined."""
    features = reports.customer_features(spark, small_dir).checkpoint()
    segmented, _ = G.segment_customers(features, restarts=2)
    assert segmented._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 1
    rules = {r.customer_id: r.rfm_segment for r in G.rfm_segments(features.where("r_score IS NOT NULL")).collect()}
    rows = segmented.collect()
    assert len(rows) == features.count() and all(r.rfm_segment == rules.get(r.customer_id) for r in rows)
    # Labels follow the clusters' mean spend.
    spend = {label: [r.total_spent for r in rows if r.cluster_label == label] for label in G.CLUSTER_LABELS}
    means = [sum(x) / len(x) for x in spend.values() if x]
    assert means == sorted(means, reverse=True)


def test_exported_segments_are_written_as_text(spark, small_dir):
    """The returned rows also stand in a headered text file."""
    root = scratch_path(spark, "segments-csv-*").removeprefix("file:")
    before = set(glob(root))
    rows = reports.export_segments(spark, small_dir)
    folder, = set(glob(root)) - before
    written = spark.read.option("header", True).schema(rows.schema).csv(folder)
    assert written.exceptAll(rows).isEmpty() and written.count() == rows.count() > 0


def test_profiles_of_both_kinds_of_segment(spark):
    """The label can stand in the customer table, as for clusters, or beside it, as for rule segments."""
    from shopscope.operators.segments import segment_profiles

    values = [("C1", 100.0, 50.0, 2, 0.0), ("C2", 300.0, 100.0, 3, 50.0), ("C3", 10.0, 10.0, 1, 0.0), ("C4", 1.0, 1.0, 1, 0.0)]
    features = spark.createDataFrame(values, "customer_id string, clv double, avg_order_value double, total_orders long, return_rate double")
    labels = spark.createDataFrame([("C1", "big"), ("C2", "big"), ("C3", "small"), ("C4", None)], "customer_id string, label string")
    top = spark.createDataFrame([("big", "Toys")], "label string, top_category string")
    playbook = spark.createDataFrame([("big", "Thank them")], "segment string, action string")
    for table in (features, features.join(labels, "customer_id")):
        rows = {r.segment: r for r in segment_profiles(table, labels, top, playbook, "label").collect()}
        big, small = rows["big"], rows["small"]
        assert len(rows) == 2 and (big["size"], big.pct, big.avg_clv, big.avg_order_value, big.avg_orders, big.avg_return_rate) == (2, 50.0, 200.0, 75.0, 2.5, 25.0)
        assert (big.top_category, big.recommendation, small["size"], small.top_category) == ("Toys", "Thank them", 1, None)


def test_a_year_is_scored_on_its_own(spark, small_dir):
    """Each year's scores and segments equal those of a shop that only ever had that year's orders."""
    completed = reports.completed_orders(spark, small_dir).persist()
    by_year = G.rfm_by_year(completed).collect()
    assert len({r["order_year"] for r in by_year}) == 3
    for year in {r["order_year"] for r in by_year}:
        alone = U.rfm_scores(completed.where(F.year("order_date") == year))
        segment = {r["customer_id"]: r["rfm_segment"] for r in G.rfm_segments(alone).collect()}
        expected = {(*tuple(r)[:8], segment[r["customer_id"]]) for r in alone.collect()}
        assert {tuple(r)[1:] for r in by_year if r["order_year"] == year} == expected
    completed.unpersist()
