"""Helpers that several corpus operators use: pinned tables and joins that survive hot keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shopscope.session import checkpoint_root

#: At most this many groups are treated as hot, so a broadcast of hot groups has a fixed row bound.
MAX_HOT_GROUPS = 4096


def pinned(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored under the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, salt: Column) -> DataFrame:
    """Left-join ``groups`` (one row per ``key``) to ``rows`` however uneven the keys are.

    ``size`` names the column of ``groups`` that counts the rows of each key. A group of more than
    1/MAX_HOT_GROUPS of all grouped rows is hot; there can be at most MAX_HOT_GROUPS of them, so they
    are broadcast. Every other key holds a small share and is joined by an ordinary shuffle, where
    rows that are already settled are spread by ``salt``, a string expression over ``rows``.
    ``groups`` is read several times, so pass a pinned table. Null keys match nothing.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    values = [c for c in groups.columns if c != key]
    packed = groups.select(F.col(key), F.struct(*values).alias("_group"), F.col(size).alias("_size"))
    hot = packed.where(F.col("_size") * MAX_HOT_GROUPS > total).select(F.col(key).alias("_hot_key"), F.col("_group").alias("_hot"))
    rest = packed.where(F.col("_size") * MAX_HOT_GROUPS <= total).select(F.col(key).cast("string").alias("_rest_key"), F.col("_group").alias("_rest"))
    joined = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
    open_key = F.when(F.col("_hot_key").isNotNull() | F.col(key).isNull(), F.concat(F.lit("settled "), salt)).otherwise(F.col(key).cast("string"))
    joined = joined.withColumn("_open_key", open_key).join(rest, F.col("_open_key") == F.col("_rest_key"), "left")
    found = F.coalesce("_hot", "_rest")
    return joined.select(*[F.col(c) for c in rows.columns], *[found[c].alias(c) for c in values])


def map_texts(df: DataFrame, text: str, keep: list[str], schema: str,
              work: Callable[[Any], dict[str, Any]], rows: int = 500, as_arrow: bool = False) -> DataFrame:
    """Run ``work`` over the texts of ``df`` in small Arrow batches.

    ``work`` takes a list of texts (with ``as_arrow``, the column as an Arrow array) and returns the new
    columns, named and typed by ``schema``, as lists or arrays. The columns ``keep`` pass through untouched. Batches hold at most ``rows`` texts, which
    bounds memory when some texts are very long.
    """
    kept = [df.schema[c] for c in keep]
    fields = df.sparkSession.createDataFrame([], schema).schema.fields
    out = type(df.schema)([*kept, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(out)
        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                part = whole.slice(at, rows)
                column = part.column(part.schema.get_field_index(text))
                made = work(column if as_arrow else column.to_pylist())
                columns = [part.column(part.schema.get_field_index(c)) for c in keep]
                columns += [v if isinstance(v := made[f.name], pa.Array) else pa.array(v, arrow.field(f.name).type) for f in fields]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return df.select(*dict.fromkeys([*keep, text])).mapInArrow(run, out)
