"""Streaming and batch-merge queries over a data folder.

Each run writes below a fresh folder of the shared folder; its checkpoint
keeps the stream's progress.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtier.session import ensure_checkpoint_dir, new_run_dir
from courtier.plans import sql_expressions as sx
from courtier.sources.exports import DEAL_EXPORT, LANDING_FILES, MANDATE_EXPORT, data_columns, read_table, table_path
from courtier.streaming import agents, deals, landing


def watched(path: str) -> str:
    """A glob matching exactly ``path``: the file stream source watches globs or folders."""
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{name[:-1]}[{name[-1]}]"


def deal_stream_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly funnel kept by a stream over the deal export."""
    run = new_run_dir(spark, "deal-stream-funnel")
    return deals.run_funnel_stream(spark, watched(table_path(data_dir, DEAL_EXPORT)), f"{run}/funnel", f"{run}/_checkpoint",
                                   base_path=data_dir)


def deal_stream_agent_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent-month rollup kept by a stream over the deal export."""
    run = new_run_dir(spark, "deal-stream-agent-month")
    return deals.run_agent_month_stream(spark, watched(table_path(data_dir, DEAL_EXPORT)), f"{run}/agent_month",
                                        f"{run}/_checkpoint", base_path=data_dir)


def apply_batches(store: deals.DealUpsertStore, lines: DataFrame, starts: list[dt.datetime]) -> None:
    """Merge ``lines`` into ``store`` in batches: all before the first of ``starts``, then those from each start to the next.

    Lines without an export time come first.  Each later range is a plain comparison on the
    stored column, so it reaches the Parquet scan as a pushed-down filter.
    """
    at = F.col("exported_at")
    store.merge(lines.where(at.isNull() | (at < F.lit(starts[0]))) if starts else lines)
    for low, high in zip(starts, [*starts[1:], None]):
        store.merge(lines.where((at >= F.lit(low)) & (at < F.lit(high)) if high else at >= F.lit(low)))


def last_years(lines: DataFrame, years: int = 2) -> list[dt.datetime]:
    """1 January of each of the last ``years`` export years, the first export year excepted."""
    span = lines.agg(F.min("exported_at").alias("lo"), F.max("exported_at").alias("hi")).first()
    if span["lo"] is None:
        return []
    return [dt.datetime(y, 1, 1) for y in range(max(span["lo"].year, span["hi"].year - years) + 1, span["hi"].year + 1)]


def deal_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current line per agreement id: the export's history is loaded, then its last years are merged into it.

    The result does not depend on how the lines were split into batches.
    """
    ensure_checkpoint_dir(spark)
    store = deals.DealUpsertStore(spark, f"{new_run_dir(spark, 'deal-upsert')}/current")
    lines = read_table(spark, data_dir, DEAL_EXPORT, ordered=True)
    apply_batches(store, lines, last_years(lines))
    return store.current().select(*data_columns(lines))


def landing_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winners of a streamed ingest of the landing listing."""
    ensure_checkpoint_dir(spark)
    run = new_run_dir(spark, "landing-stream")
    listing = landing.landing_stream(spark, watched(table_path(data_dir, LANDING_FILES)), base_path=data_dir)
    q = landing.start_landing_ingest(listing, f"{run}/warehouse", f"{run}/staging", f"{run}/_checkpoint")
    q.awaitTermination()
    return landing.winners(spark, f"{run}/warehouse")


def quiet_agent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agents who signed nothing for 90 days, kept by a stream over the deal export."""
    run = new_run_dir(spark, "quiet-agents")
    lines = deals.deal_lines(spark, watched(table_path(data_dir, DEAL_EXPORT)), base_path=data_dir)
    agents.start_signing_days(lines, f"{run}/days", f"{run}/_checkpoint").awaitTermination()
    return agents.alerts(spark, f"{run}/days")


MANDATE_DEAL_MATCH_SQL = f"""
WITH m AS (SELECT DISTINCT {sx.clean('id_mandat')} AS id_mandat, CAST({sx.timestamp('date_mandat')} AS DATE) AS mandated_on FROM mandate_export),
     d AS (SELECT DISTINCT {sx.clean('id_mandat')} AS on_mandate, id_compromis, CAST({sx.timestamp('date_compromis')} AS DATE) AS signed_on
           FROM deal_export)
SELECT id_mandat, id_compromis, mandated_on, signed_on, CAST(signed_on - mandated_on AS INTEGER) AS days
FROM m JOIN d ON id_mandat = on_mandate AND signed_on - mandated_on BETWEEN 0 AND 365
"""


def mandate_deal_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mandates matched to the agreements signed on them within a year, both exports read as streams."""
    run = new_run_dir(spark, "mandate-matches")
    schema = spark.read.parquet(table_path(data_dir, MANDATE_EXPORT)).schema
    mandates = spark.readStream.schema(schema).option("basePath", data_dir).parquet(watched(table_path(data_dir, MANDATE_EXPORT)))
    lines = deals.deal_lines(spark, watched(table_path(data_dir, DEAL_EXPORT)), base_path=data_dir)
    query = agents.start_mandate_matches(mandates, lines, f"{run}/matches", f"{run}/_checkpoint")
    query.awaitTermination()
    return spark.read.schema("id_mandat string, id_compromis string, mandated_on date, signed_on date, days int").parquet(f"{run}/matches")
