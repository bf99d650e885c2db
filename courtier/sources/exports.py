"""Raw export tables, stamped with their file order.

Several jobs need "the first line in file order" (first export of an agent,
previews, the fact sample).  Parquet exposes each row's file and position as
hidden metadata, so the order is stamped at the scan, before any shuffle, as a
sortable struct ``_order = (file, row)``: files by path, then row position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtier.session import spread_if_narrow

ORDER = "_order"

AGENT_ROSTER = "agent_roster"
DEAL_EXPORT = "deal_export"
MANDATE_EXPORT = "mandate_export"
LANDING_FILES = "landing_files"
MARKET_PAGES = "market_pages"
DEPARTMENT_REF = "department_ref"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``_order`` = (file path, row position) from the Parquet metadata."""
    return df.withColumn(ORDER, F.struct(F.col("_metadata.file_path").alias("file"),
                                         F.col("_metadata.row_index").alias("row")))


def read_table(spark: SparkSession, data_dir: str, name: str, ordered: bool = False,
               spread: bool = True) -> DataFrame:
    """Read one input table; with ``ordered`` it carries ``_order``.

    With ``spread``, a scan that yields fewer splits than the session has
    cores (a small file written as one row group) is dealt round-robin over
    the cores, so parsing is not left to a single task.  Large inputs already
    have many splits and are left as they are.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if ordered:
        df = with_file_order(df)
    return spread_if_narrow(df) if spread else df


def in_file_order(df: DataFrame) -> DataFrame:
    """Rows range-partitioned and sorted by ``_order``: written out, they lie in file order across all parts."""
    return df.repartitionByRange(ORDER).sortWithinPartitions(ORDER)


def data_columns(df: DataFrame) -> list[str]:
    """Columns of a table without the hidden order column."""
    return [c for c in df.columns if c != ORDER]
