"""shopscope: customer analytics for retail order exports on Spark.

The library turns a raw, text-typed order export into a clean order table,
per-customer features (RFM scores, lifetime value, preferences, order gaps),
rule and k-means segments, cohort retention and churn, KPI and trend tables,
breakdowns and profiling statistics. Every operator is a function from Spark
DataFrames to a Spark DataFrame, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
