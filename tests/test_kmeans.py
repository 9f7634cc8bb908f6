from pyspark.sql import functions as F
from shopscope.operators import segments as G


def test_equal_points_make_no_false_clusters(spark):
    z = spark.range(50).select(F.col("id").cast("string").alias("customer_id"), *[F.lit(1.5).alias(f"z_{c}") for c in G.Z_FEATURES])
    assigned, cost = G.kmeans_clusters(z, k=3, restarts=2)
    assert {r.cluster for r in assigned.collect()} == {0} and abs(cost) < 1e-9
