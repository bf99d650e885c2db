"""Tables kept current by batches, which rewrite only the parts they touch.

A table's rows lie in parts by the hash of one column.  A merge first stores the
new content of the touched parts beside the table and then puts it in their
place, so the folder never holds more than the table and its last merge.  A merge that
was interrupted is finished by the next one before anything is read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "_part"
#: A table of at least MANY_ROWS is merged with the ids of a small batch sent to its rows: a quarter of the rows and FEW_IDS at most.
MANY_ROWS, FEW_IDS = 1_000_000, 5_000_000


class MergedTable:
    """A table below ``root`` in ``parts`` parts by the hash of column ``by``; it keeps the number of parts it began with."""

    def __init__(self, spark: SparkSession, root: str, by: str, parts: int = 8, many_rows: int = MANY_ROWS):
        self.spark = spark
        self.many_rows = many_rows
        self.root = root.rstrip("/")
        self.by = by
        self.parts = parts
        self._whole = False

    def _stored(self, folder: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{folder}")
        except AnalysisException as error:
            # No batch was merged yet, or a write was cut off before its first file.
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def _replace_parts(self) -> None:
        """Put the last complete merge in the place of the parts it replaces; doing so again changes nothing."""
        ready = self._stored("ready")
        merged = None if ready is None else self._stored(f"merged/merge={ready.first()['merge']}")
        if merged is not None:
            merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(
                f"{self.root}/rows")
        self._whole = True

    def read(self) -> DataFrame | None:
        """All rows, or None before the first merge."""
        rows = self._stored("rows")
        return None if rows is None else rows.drop(PART)

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.by), F.lit(self.parts)).cast("int")

    def _write(self, rows: DataFrame, folder: str, *split: str, unmoved: DataFrame | None = None) -> None:
        # Small parts share a task; large ones are spread over several. Unmoved rows are written by the tasks that read them.
        placed = rows.withColumn(PART, self._part()).hint("rebalance", PART)
        if unmoved is not None:
            placed = placed.unionByName(unmoved.withColumn(PART, self._part()))
        placed.write.mode("overwrite").partitionBy(*split, PART).parquet(f"{self.root}/{folder}")

    def _split(self, rows: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Rows that may share a ``by`` value with the batch, and the others if a small batch meets a large table."""
        count = rows.count()
        if count < self.many_rows:
            return rows, None
        key = F.xxhash64(self.by).alias("_id")
        ids = batch.select(key).distinct()
        if ids.count() > min(FEW_IDS, count // 4):
            return rows, None
        ids, same = F.broadcast(ids), F.xxhash64(rows[self.by]) == F.col("_id")
        return rows.join(ids, same, "left_semi"), rows.join(ids, same, "left_anti")

    def merge(self, batch: DataFrame, rule: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Replace the touched parts by ``rule(their rows, batch)``.

        The rule must keep each row's ``by`` value, treat each such value on its own, and give the same for a batch merged twice.
        It may get only those rows whose value the batch has.
        """
        if not self._whole:
            self._replace_parts()
        stored = self._stored("rows")
        if stored is None:
            return self._write(rule(None, batch), "rows")
        batch = batch.persist()
        # At most ``parts`` numbers.
        touched = [r[0] for r in batch.select(self._part()).distinct().collect()]
        if touched:
            name = f"m{uuid.uuid4().hex}"
            met, others = self._split(stored.where(F.col(PART).isin(touched)).drop(PART), batch)
            self._write(rule(met, batch).withColumn("merge", F.lit(name)), "merged", "merge",
                        unmoved=None if others is None else others.withColumn("merge", F.lit(name)))
            self._whole = False
            self.spark.range(0, 1, 1, 1).select(F.lit(name).alias("merge")).write.mode("overwrite").parquet(f"{self.root}/ready")
            self._replace_parts()
        batch.unpersist()


def upsert(previous: DataFrame | None, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``previous`` whose key is not updated, plus ``updates`` (null-safe keys)."""
    if previous is None:
        return updates
    cond = [previous[k].eqNullSafe(updates[k]) for k in keys]
    kept = previous.join(updates.select(*keys), cond, "left_anti")
    return kept.unionByName(updates.select(*previous.columns))


def read_or_empty(table: MergedTable, schema: str) -> DataFrame:
    current = table.read()
    return current if current is not None else table.spark.createDataFrame([], schema)


__all__ = ["MergedTable", "read_or_empty", "upsert"]
