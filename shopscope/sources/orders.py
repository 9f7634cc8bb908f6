"""Scans and sinks for the order export and the tables derived from it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.schema import REQUIRED_COLUMNS, SEQ

EXPORT_TABLE = "order_export"
VIEWS_TABLE = "saved_views"
PLAYBOOK_TABLE = "segment_playbook"
ITEMS_TABLE = "order_items"
CONTACTS_TABLE = "campaign_contacts"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_order_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export: ``line_no`` and 26 text columns."""
    return read_table(spark, data_dir, EXPORT_TABLE)


def read_saved_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VIEWS_TABLE)


def read_playbook(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PLAYBOOK_TABLE)


def read_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products of each order's basket."""
    return read_table(spark, data_dir, ITEMS_TABLE)


def read_campaign_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each message of a campaign to a customer."""
    return read_table(spark, data_dir, CONTACTS_TABLE)


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV export read as text, with its records numbered 1..n in ``line_no``.

    Records count in the order of the files' names and their place in the file. Every column stays a string,
    exactly as written; an empty field is null, quoted or not. Quoted values may hold line breaks, so one task reads each
    file: deliver a large export as many files. Raises if a required column is absent.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
           .option("inferSchema", False).csv(path))
    fields = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in REQUIRED_COLUMNS]
    records = require_columns(raw).select(F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_place"), *fields)
    # A file is read in one go, so the places of its records follow on each other. One row for each file.
    files = records.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("_file", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_start"))
    numbered = records.join(F.broadcast(starts), "_file")
    return numbered.select((F.col("_place") + F.col("_start")).alias(SEQ), *REQUIRED_COLUMNS)


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per required column: ``column_name`` and whether ``df`` has it (case matters)."""
    present = set(df.columns)
    rows = [(c, c in present) for c in REQUIRED_COLUMNS]
    return spark.createDataFrame(rows, "column_name string, present boolean")


def missing_columns(df: DataFrame) -> list[str]:
    present = set(df.columns)
    return [c for c in REQUIRED_COLUMNS if c not in present]


def require_columns(df: DataFrame) -> DataFrame:
    """Raise if any of the 26 required columns is absent; extra columns are allowed."""
    missing = missing_columns(df)
    if missing:
        raise ValueError(f"order export lacks required columns: {', '.join(missing)}")
    return df


def table_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table at ``path`` was written to the end (has its _SUCCESS marker)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet table; the commit protocol publishes it only when complete."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a headered CSV folder, one file per partition."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


# DuckDB statement of the schema report over the raw ``order_export`` view.
RAW_SCHEMA_CHECK_SQL = (
    "SELECT c AS column_name, c IN (SELECT column_name FROM information_schema.columns "
    "WHERE table_name = 'order_export') AS present FROM (VALUES "
    + ", ".join(f"('{c}')" for c in REQUIRED_COLUMNS) + ") t(c)")


def read_clean_orders(spark: SparkSession, path: str) -> DataFrame:
    """Reload a clean order table written by the cleaning job."""
    return spark.read.parquet(path)
