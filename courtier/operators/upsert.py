"""Current agreements: merge re-exported deal lines by agreement id.

The winner per id is the line with the latest ``exported_at``; among equal
times the last in file order.  ``max(struct(exported_at, _order, line))`` is
associative, commutative and idempotent, so merging batches in any split, or
replaying one, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtier.sources.exports import ORDER, data_columns

KEY = "id_compromis"


def latest_per_key(lines: DataFrame, key: str = KEY, time_column: str = "exported_at") -> DataFrame:
    """One row per key: the latest line, ties broken by the later file position.

    Keeps ``_order`` so the result can be merged again with later batches.
    """
    cols = [c for c in data_columns(lines) if c != key]
    packed = F.struct(F.col(time_column).alias("_t"), F.col(ORDER).alias("_o"), *[F.col(c) for c in cols])
    return (lines.groupBy(key).agg(F.max(packed).alias("_w"))
            .select(key, *[F.col(f"_w.{c}").alias(c) for c in cols], F.col("_w._o").alias(ORDER)))


def merge_batch(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current lines, one per id, after merging a batch of lines (both carry ``_order``)."""
    columns = data_columns(batch) + [ORDER]
    lines = batch if current is None else current.select(*columns).unionByName(batch.select(*columns))
    return latest_per_key(lines).select(*columns)
