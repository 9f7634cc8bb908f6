"""Exact ranks and quantiles without a single-partition window.

Spark's ``percentile`` aggregate keeps one counter per distinct value in one
buffer per group, which is fine for ratings or day counts but not for money
columns or customer ids at scale. These helpers instead

1. range-partition the rows by (group, order key) into the session's shuffle
   partition count, so a hot value never lands in one task (ties are split by
   the rest of the key),
2. take running sums inside each range partition with a window keyed by the
   partition id, and
3. add per-partition offsets from a table of (partition, group) totals, whose
   size is bounded by partitions x groups and is broadcast.

The result is the exact number of rows that sort before each row of its group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopscope.session import checkpoint_root


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def prefix_counts(df: DataFrame, group_cols: list[str], order_cols: list[str], weight_col: str,
                  totals: bool = False):
    """Add ``_before``: total ``weight_col`` of rows of the same group that sort strictly before.

    Rows must be unique on ``group_cols + order_cols``. The range-partitioned
    rows with their partition id and running sum are checkpointed to the
    shared checkpoint folder, so the running sums and the per-partition totals
    are read from one fixed assignment of rows to partitions, also when a task
    is retried. With ``totals=True`` also return per-group totals (``n``).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = list(group_cols) + list(order_cols)
    local = Window.partitionBy("_pid", *group_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = (df.repartitionByRange(_partitions(df), *keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_run", F.sum(weight_col).over(local))
              .checkpoint(eager=True))
    part_totals = ranked.groupBy("_pid", *group_cols).agg(F.sum(weight_col).alias("_ptot"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1) if group_cols else Window.orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    # One row per (range partition, group): tiny, so the window and broadcast are bounded.
    offsets = part_totals.withColumn("_off", F.coalesce(F.sum("_ptot").over(earlier), F.lit(0)))
    out = ranked.join(F.broadcast(offsets.drop("_ptot")), ["_pid", *group_cols], "inner")
    out = out.withColumn("_before", F.col("_off") + F.col("_run") - F.col(weight_col)).drop(
        "_pid", "_run", "_off")
    if totals:
        n = part_totals.groupBy(*group_cols).agg(F.sum("_ptot").alias("n"))
        return out, n
    return out


def ordinal_rank(df: DataFrame, group_cols: list[str], order_cols: list[str], name: str = "rank",
                 totals: bool = False):
    """1-based position of each row in its group, ascending by ``order_cols`` (unique per group).

    With ``totals=True`` also return the row count ``n`` of each group.
    """
    ranked, n = prefix_counts(df.withColumn("_one", F.lit(1)), group_cols, order_cols, "_one", totals=True)
    ranked = ranked.withColumn(name, (F.col("_before") + 1).cast("long")).drop("_one", "_before")
    return (ranked, n) if totals else ranked


def interpolated_at_ranks(ranked: DataFrame, counts: DataFrame, rank_col: str, value_col: str,
                          quantiles: list[float], group_cols: list[str]) -> DataFrame:
    """Linear-interpolation quantiles read off an already ranked table: one row per group.

    The value at position q*(n-1) (0-based) interpolates the rows ranked
    floor and ceil of it; only those rows pass the filter, so the aggregate
    sees a handful of rows per group. Columns: ``_e0.._ek`` and ``_n``.
    """
    joined = ranked.join(F.broadcast(counts), group_cols, "inner") if group_cols else ranked.crossJoin(
        F.broadcast(counts))
    pos0 = F.col(rank_col) - 1
    wanted = None
    aggs = []
    for i, q in enumerate(quantiles):
        pos = F.lit(float(q)) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        hit = (pos0 == lo) | (pos0 == hi)
        wanted = hit if wanted is None else wanted | hit
        aggs += [F.max(F.when(pos0 == lo, F.col(value_col))).alias(f"_lo{i}"),
                 F.max(F.when(pos0 == hi, F.col(value_col))).alias(f"_hi{i}"),
                 F.max(pos - lo).alias(f"_f{i}")]
    picked = joined.where(wanted).groupBy(*group_cols).agg(F.max("n").alias("_n"), *aggs)
    return picked.select(*group_cols, "_n", *[
        (F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_f{i}")).alias(f"_e{i}")
        for i in range(len(quantiles))])


def exact_percentiles(df: DataFrame, value_col: str, quantiles: list[float],
                      group_cols: list[str] | None = None) -> DataFrame:
    """Linear-interpolation quantiles (position q*(n-1)) of ``value_col`` per group.

    Returns one row per (group, q) with columns ``group_cols..., q, value, n``.
    Nulls are left out; a group with no values has no rows. Values are first
    reduced to (value, count) pairs, so repeated values cost nothing.
    """
    group_cols = list(group_cols or [])
    vals = (df.select(*group_cols, F.col(value_col).cast("double").alias("_v"))
            .where(F.col("_v").isNotNull() & ~F.isnan("_v"))
            .groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c")))
    pc, counts = prefix_counts(vals, group_cols, ["_v"], "_c", totals=True)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    targets = (counts.select(*group_cols, "n", F.explode(qs).alias("q"))
               .withColumn("_pos", F.col("q") * (F.col("n") - 1))
               .withColumn("_klo", F.floor("_pos"))
               .withColumn("_khi", F.ceil("_pos")))
    # targets holds (groups x quantiles) rows, so it is broadcast.
    joined = pc.join(F.broadcast(targets), group_cols, "inner") if group_cols else pc.crossJoin(
        F.broadcast(targets))
    hit_lo = (F.col("_before") <= F.col("_klo")) & (F.col("_klo") < F.col("_before") + F.col("_c"))
    hit_hi = (F.col("_before") <= F.col("_khi")) & (F.col("_khi") < F.col("_before") + F.col("_c"))
    picked = (joined.where(hit_lo | hit_hi)
              .groupBy(*group_cols, "q", "n", "_pos", "_klo")
              .agg(F.max(F.when(hit_lo, F.col("_v"))).alias("_lo"),
                   F.max(F.when(hit_hi, F.col("_v"))).alias("_hi")))
    value = F.col("_lo") + (F.col("_hi") - F.col("_lo")) * (F.col("_pos") - F.col("_klo"))
    return picked.select(*group_cols, "q", value.alias("value"), "n")


def percentile_row(df: DataFrame, value_col: str, quantiles: dict[str, float],
                   group_cols: list[str] | None = None) -> DataFrame:
    """Exact quantiles pivoted to one row per group, one column per entry of ``quantiles``."""
    group_cols = list(group_cols or [])
    long = exact_percentiles(df, value_col, list(quantiles.values()), group_cols)
    aggs = [F.max(F.when(F.col("q") == F.lit(float(q)), F.col("value"))).alias(name)
            for name, q in quantiles.items()]
    return long.groupBy(*group_cols).agg(*aggs, F.max("n").alias("n"))
