"""Data-quality views over the raw exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtier.functions.parse import parse_number, parse_timestamp
from courtier.functions.text import clean_text
from courtier.sources.exports import data_columns

MONEY = "decimal(18,2)"


def distinct_values(columns: list[tuple[DataFrame, str]]) -> DataFrame:
    """Distinct raw values (null included) over several table columns, as ``raw``."""
    parts = [df.select(F.col(c).cast("string").alias("raw")) for df, c in columns]
    return reduce(DataFrame.union, parts).distinct()


def value_map(columns: list[tuple[DataFrame, str]], out: str, fn) -> DataFrame:
    """One row per distinct raw value with ``fn(raw)`` as column ``out``."""
    return distinct_values(columns).select("raw", fn(F.col("raw")).alias(out))


def duplicate_lines(df: DataFrame, table: str, key: Column) -> DataFrame:
    """Lines, distinct lines, keys and keys whose lines differ, for one table.

    Whole lines are grouped first (map-side combined), so a repeated line or a
    hot key costs one row per task before the second, per-key aggregate.
    """
    cols = data_columns(df)
    lines = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = lines.select(key.alias("_key"), "_copies").groupBy("_key").agg(
        F.count(F.lit(1)).alias("_variants"), F.sum("_copies").alias("_lines"))
    return per_key.agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("_variants"), F.lit(0)).cast("bigint").alias("distinct_lines"),
        F.count(F.when(F.col("_key").isNotNull() & (F.col("_key") != ""), True)).alias("keys"),
        F.count(F.when(F.col("_key").isNotNull() & (F.col("_key") != "") & (F.col("_variants") > 1), True))
        .alias("varied_keys"),
    ).select(F.lit(table).alias("tbl"), "lines", "distinct_lines", "keys", "varied_keys")


def orphan_deals(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts whose agent is null or unknown to the dimension, per agent id.

    Facts are aggregated per agent first, so the anti-join sees one row per
    agent id however skewed the deal lines are.
    """
    per_agent = facts.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("fees_ht"), F.lit(0)).cast(MONEY).alias("fees_ht"))
    return per_agent.join(dim.select("agent_id"), "agent_id", "left_anti")


def late_deal_report(facts: DataFrame, lateness_days: int = 90) -> DataFrame:
    """Per export month: lines, dated lines, lines signed >= 90 days earlier, max lag.

    ``facts`` must carry ``exported_at``.
    """
    lag_us = F.timestamp_diff("MICROSECOND", F.col("compromise_signed_at"), F.col("exported_at"))
    day_us = 86_400_000_000
    return facts.groupBy(F.date_format("exported_at", "yyyy-MM").alias("em")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("compromise_signed_at").alias("dated"),
        F.count(F.when(lag_us >= F.lit(lateness_days * day_us), True)).alias("late"),
        F.max(F.floor(lag_us / F.lit(day_us))).cast("bigint").alias("max_lag_days"))


# (table, field, kind) checked by the parse-quality report.
TYPED_FIELDS = [
    ("agent_roster", "date_entree", "date"), ("agent_roster", "date_sortie", "date"),
    ("agent_roster", "age", "number"),
    ("deal_export", "date_compromis", "date"), ("deal_export", "date_acte", "date"),
    ("deal_export", "honoraires_ht", "number"), ("deal_export", "prix_net_vendeur", "number"),
    ("mandate_export", "date_mandat", "date"), ("mandate_export", "prix_affiche", "number"),
]


def _parses(kind: str, c: Column) -> Column:
    return (parse_timestamp(c) if kind == "date" else parse_number(c)).isNotNull()


def parse_checks(tables: dict[str, DataFrame], fields=TYPED_FIELDS) -> DataFrame:
    """Long form (tbl, field, raw, present, ok): one row per typed value.

    Each table is scanned once: all of its typed fields are checked in one
    projection and exploded into rows.
    """
    parts = []
    for name, df in tables.items():
        mine = [(f, k) for t, f, k in fields if t == name]
        if not mine:
            continue
        checks = [F.struct(F.lit(f).alias("field"), F.col(f).alias("raw"),
                           clean_text(F.col(f)).isNotNull().alias("present"), _parses(k, F.col(f)).alias("ok"))
                  for f, k in mine]
        parts.append(df.select(F.explode(F.array(*checks)).alias("c")).select(
            F.lit(name).alias("tbl"), "c.field", "c.raw", "c.present", "c.ok"))
    return reduce(DataFrame.unionByName, parts)


def parse_quality_report(tables: dict[str, DataFrame], fields=TYPED_FIELDS) -> DataFrame:
    """Per (tbl, field): present values, parsed values, failures (one scan per table)."""
    return parse_checks(tables, fields).groupBy("tbl", "field").agg(
        F.count(F.when(F.col("present"), True)).alias("present"),
        F.count(F.when(F.col("present") & F.col("ok"), True)).alias("parsed"),
    ).withColumn("failed", F.col("present") - F.col("parsed"))


def quarantine(tables: dict[str, DataFrame], fields=TYPED_FIELDS) -> DataFrame:
    """Every present value that fails to parse: (tbl, field, raw)."""
    return parse_checks(tables, fields).where(F.col("present") & ~F.col("ok")).select("tbl", "field", "raw")
