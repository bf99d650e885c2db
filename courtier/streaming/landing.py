"""Landing files ingested as they are listed, each file once.

The listing is read as a stream; each micro-batch decodes only its new files,
appends their tables to the manifest, and merges them with the stored winners
by the same (origin, path, file_id, sheet) order as a full ingest, so the
final winners do not depend on arrival order.  A table is rewritten in the
warehouse only when a file of the batch wins its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtier.plans.ingest import stage_rows, write_manifest, write_tables
from courtier.session import ensure_checkpoint_dir
from courtier.sources import landing as lf
from courtier.streaming.store import MergedTable, read_or_empty

LANDING_SCHEMA = ("file_id bigint, origin string, path string, size_bytes bigint, modified_at timestamp_ntz, "
                  "content binary")
WINNER_COLUMNS = ["table", "origin", "path", "file_id", "sheet", "sheet_pos", "source_file", "rows", "cols"]
WINNER_SCHEMA = ("table string, origin string, path string, file_id bigint, sheet string, sheet_pos int, "
                 "source_file string, rows bigint, cols array<string>")


def _best(summaries: DataFrame) -> DataFrame:
    rank = F.when(F.col("origin") == "drive", 0).otherwise(1)
    packed = F.struct(rank.alias("_r"), F.col("path").alias("_p"), F.col("file_id").alias("_f"),
                      F.coalesce("sheet_pos", F.lit(-1)).alias("_s"), *[F.col(c) for c in WINNER_COLUMNS[1:]])
    return summaries.groupBy("table").agg(F.max(packed).alias("_w")).select(
        "table", *[F.col(f"_w.{c}").alias(c) for c in WINNER_COLUMNS[1:]])


def start_landing_ingest(listing: DataFrame, warehouse_dir: str, staging_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    spark = listing.sparkSession
    ensure_checkpoint_dir(spark)
    wh = warehouse_dir.rstrip("/")
    store = MergedTable(spark, f"{wh}/_winners", by="table", parts=1)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        stage = f"{staging_dir.rstrip('/')}/batch={batch_id}"
        rows = stage_rows(batch, stage)
        summaries = lf.table_summaries(rows, batch).select(*WINNER_COLUMNS).checkpoint(eager=True)
        write_manifest(summaries, wh, f"/batch={batch_id}")
        store.merge(summaries, lambda old, new: _best(new if old is None else old.unionByName(new)))
        new_ids = summaries.select("file_id").distinct()
        won = read_or_empty(store, WINNER_SCHEMA).join(new_ids, "file_id")
        write_tables(rows, won, wh)

    writer = listing.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(ingest_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landing_stream(spark: SparkSession, path: str, base_path: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def winners(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """(table, source_file, rows, cols) of the current winners."""
    table = MergedTable(spark, f"{warehouse_dir.rstrip('/')}/_winners", by="table", parts=1)
    return read_or_empty(table, WINNER_SCHEMA).select("table", "source_file", "rows", "cols")
