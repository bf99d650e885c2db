"""Listing mandates: how they convert into sale agreements, and zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtier.functions.dates import month_key
from courtier.functions.parse import parse_timestamp
from courtier.functions.text import clean_text
from courtier.operators.upsert import latest_per_key
from courtier.sources.exports import ORDER


def mandate_type(c) -> "F.Column":
    """Canonical mandate type: lower case, runs of spaces or '-' as '_' ('Semi-exclusif' -> 'semi_exclusif')."""
    return F.regexp_replace(F.lower(clean_text(c)), r"[\s\-]+", "_")


def current_mandates(raw: DataFrame) -> DataFrame:
    """One row per mandate id: its latest exported line (ties by file order)."""
    return latest_per_key(raw, "id_mandat").drop(ORDER)


def mandate_conversion(mandates: DataFrame, agreements: DataFrame) -> DataFrame:
    """Per mandate month and type: mandates, those with a signed agreement, and the rate.

    ``agreements`` are current agreement lines; their mandate ids are reduced
    to one row per id before the join, so a mandate with many re-exported
    agreements still matches once.
    """
    signed = (agreements.where(parse_timestamp("date_compromis").isNotNull())
              .select(clean_text("id_mandat").alias("id_mandat")).where(F.col("id_mandat").isNotNull()).distinct()
              .withColumn("_signed", F.lit(True)))
    typed = mandates.select(clean_text("id_mandat").alias("id_mandat"),
                            month_key(parse_timestamp("date_mandat")).alias("mandate_month"),
                            mandate_type("type_mandat").alias("mandate_type"))
    joined = typed.join(signed, "id_mandat", "left")
    return joined.groupBy("mandate_month", "mandate_type").agg(
        F.count(F.lit(1)).alias("mandates"),
        F.count("_signed").alias("converted"),
    ).withColumn("rate", F.col("converted") / F.col("mandates"))


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast when a count shows it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def zone_funnel(agent_month_df: DataFrame, departments: DataFrame) -> DataFrame:
    """Funnel measures per (sales zone, ym); agents without a known area code count under a null zone."""
    zones = broadcast_if_small(departments.select(F.col("code").alias("department"), "zone"))
    return agent_month_df.join(zones, "department", "left").groupBy("zone", "ym").agg(
        F.sum("compromises").cast("bigint").alias("compromises"),
        F.sum("deeds").cast("bigint").alias("deeds"),
        F.sum("fees_ht").cast("decimal(18,2)").alias("fees_ht"))
