"""Market pages: first table and links of each fetched page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtier.session import new_run_dir
from courtier.sources import html_pages
from courtier.sources.exports import MARKET_PAGES, read_table

CELLS = "market_table_cells"
LINKS = "market_links"


def market_extract_job(pages: DataFrame, out_dir: str, max_links: int = html_pages.MAX_LINKS) -> DataFrame:
    """Extract successful fetches, write their cells and links, return one row per page.

    Pages are parsed once: the records are staged under ``out_dir`` and the
    cell table, the link table and the summary are all read from that stage.
    Cells and links are stamped with ``page_id`` and the fetch time.
    """
    spark = pages.sparkSession
    ok = pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    stage = f"{out_dir.rstrip('/')}/_records"
    html_pages.extract(ok, max_links).write.mode("overwrite").parquet(stage)
    records = spark.read.parquet(stage)
    stamp = ok.select("page_id", "fetched_at")
    html_pages.table_cells(records).join(stamp, "page_id").write.mode("overwrite").parquet(f"{out_dir}/{CELLS}")
    html_pages.links(records).join(stamp, "page_id").write.mode("overwrite").parquet(f"{out_dir}/{LINKS}")
    return ok.select("page_id", "url", "fetched_at").join(html_pages.page_summaries(records), "page_id").select(
        "page_id", "url", "fetched_at", F.col("table_rows").cast("bigint"), F.col("table_cols").cast("int"),
        F.col("links").cast("bigint"))


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MARKET_PAGES)


def html_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the first table of every stored page."""
    return html_pages.table_cells(html_pages.extract(_pages(spark, data_dir)))


def html_link_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 300 links of every stored page."""
    return html_pages.links(html_pages.extract(_pages(spark, data_dir)))


def market_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the market pages into a fresh folder under the shared folder."""
    return market_extract_job(_pages(spark, data_dir), new_run_dir(spark, "market"))


def market_table_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each successful page's first table, rows keyed by its own header, with the fetch time."""
    pages = _pages(spark, data_dir).where((F.col("http_status") == 200) & F.col("html").isNotNull())
    rows = html_pages.wide_rows(html_pages.extract(pages))
    return pages.select("page_id", "url", "fetched_at").join(rows, "page_id")


def market_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of market tables that changed between two successful fetches of a page."""
    pages = _pages(spark, data_dir).where((F.col("http_status") == 200) & F.col("html").isNotNull())
    # Parsed once: the records name both the fetches with a table and their cells.
    stage = new_run_dir(spark, "market-changes")
    html_pages.extract(pages, max_links=0).write.parquet(stage)
    return html_pages.table_changes(pages, spark.read.parquet(stage))


def stamp_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of successful fetches stamped with the fetch time as ISO-8601 text."""
    pages = _pages(spark, data_dir).where((F.col("http_status") == 200) & F.col("html").isNotNull())
    stamp = pages.select("page_id", F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss").alias("fetched_at"))
    return html_pages.links(html_pages.extract(pages)).join(stamp, "page_id")
