"""Deal marts kept current while export lines arrive as a stream.

Lines are read with Structured Streaming from a folder (or glob) of Parquet
export batches.  The aggregation state lives in the checkpoint, so a restart
resumes from the last committed batch without losing or repeating lines, and
no watermark is set: a line exported two years late still updates its signing
month.  After each micro-batch the updated groups are merged into the stored
table by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtier.operators import conform
from courtier.operators.upsert import KEY, merge_batch
from courtier.sources.exports import with_file_order
from courtier.streaming.store import MergedTable, read_or_empty, upsert

DEAL_SCHEMA = ("id_compromis string, id_conseiller string, id_mandat string, date_compromis string, "
               "date_acte string, honoraires_ht string, prix_net_vendeur string, type_bien string, "
               "departement_bien string, commentaire string, exported_at timestamp_ntz")
FUNNEL_SCHEMA = "ym string, compromises bigint, deeds bigint, fees_ht decimal(18,2)"
AGENT_MONTH_SCHEMA = "agent_id string, ym string, compromises bigint, deeds bigint, fees_ht decimal(18,2)"


def deal_lines(spark: SparkSession, path: str, base_path: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of deal export lines from Parquet files under ``path``."""
    reader = spark.readStream.schema(DEAL_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _measures():
    return [F.count("compromise_signed_at").alias("compromises"), F.count("deed_at").alias("deeds"),
            F.sum("fees_ht").alias("fees_ht")]


def stored_rollup(spark: SparkSession, out_dir: str) -> MergedTable:
    """New lines mostly touch recent months, so the stored groups lie in parts by month."""
    return MergedTable(spark, out_dir, by="ym")


def start_rollup(lines: DataFrame, keys: list[str], out_dir: str, checkpoint_dir: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start the running aggregation by ``keys`` and its merge into ``out_dir``."""
    table = stored_rollup(lines.sparkSession, out_dir)
    running = conform.fact_deal(lines).groupBy(*keys).agg(*_measures())

    def merge(updates: DataFrame, batch_id: int) -> None:
        rows = updates.withColumn("fees_ht", F.coalesce("fees_ht", F.lit(0)).cast("decimal(18,2)"))
        table.merge(rows, lambda old, new: upsert(old, new, keys))

    writer = running.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    return read_or_empty(stored_rollup(spark, out_dir), schema)


def run_funnel_stream(spark: SparkSession, path: str, out_dir: str, checkpoint_dir: str,
                      base_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available line, then return the stored monthly funnel."""
    q = start_rollup(deal_lines(spark, path, base_path, max_files_per_trigger), ["ym"], out_dir, checkpoint_dir)
    q.awaitTermination()
    return current(spark, out_dir, FUNNEL_SCHEMA).select("ym", "compromises", "deeds", "fees_ht")


def run_agent_month_stream(spark: SparkSession, path: str, out_dir: str, checkpoint_dir: str,
                           base_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available line, then return the stored agent-month rollup."""
    q = start_rollup(deal_lines(spark, path, base_path, max_files_per_trigger), ["agent_id", "ym"], out_dir,
                     checkpoint_dir)
    q.awaitTermination()
    return current(spark, out_dir, AGENT_MONTH_SCHEMA).select("agent_id", "ym", "compromises", "deeds", "fees_ht")


class DealUpsertStore:
    """The current line per agreement id, merged batch by batch.

    Batches carry ``_order`` (file, row) so that ties on ``exported_at`` go to
    the later line whatever the batch split, and merging a batch again changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int = 8):
        self.table = MergedTable(spark, root, KEY, parts)

    def merge(self, batch: DataFrame) -> None:
        self.table.merge(batch, merge_batch)

    def current(self) -> DataFrame | None:
        return self.table.read()


def start_upsert_stream(lines: DataFrame, root: str, checkpoint_dir: str) -> StreamingQuery:
    """Merge streamed deal lines into the current table after each batch."""
    store = DealUpsertStore(lines.sparkSession, root)
    ordered = with_file_order(lines)
    return (ordered.writeStream.option("checkpointLocation", checkpoint_dir)
            .foreachBatch(lambda df, _: store.merge(df)).trigger(availableNow=True).start())
