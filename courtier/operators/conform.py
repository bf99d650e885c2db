"""Conformed agent dimension and deal fact, and the choice of source tables.

Input tables have unknown schemas: canonical fields bind to columns through
ordered alias lists, values are stripped and parsed, and an unmatched field is
a typed null so every output schema is fixed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from courtier.functions.dates import month_key
from courtier.functions.parse import parse_fee, parse_number, parse_timestamp
from courtier.functions.text import clean_text, lower_email, pad_department, strip_ws, to_text
from courtier.operators.semantic import (AGENT_FIELDS, DEAL_FIELDS, FIELD_ALIASES, RESOLVED_FIELDS,
                                         resolve_fields)
from courtier.sources.exports import ORDER, data_columns

DIM_AGENT_COLUMNS = ["agent_id", "email", "department", "joined_at", "left_at", "sex", "age"]
FACT_DEAL_COLUMNS = ["agent_id", "compromise_signed_at", "deed_at", "fees_ht", "ym"]


def _raw_text(df: DataFrame, column: str | None, alias: str):
    if column is None:
        return F.lit(None).cast("string").alias(alias)
    return F.col(column).cast("string").alias(alias)


def first_per_key(df: DataFrame, key: str, columns: list[str], order: str = ORDER) -> DataFrame:
    """The first row per key in ``order``, as one map-side-combinable aggregate.

    ``min(struct(order, ...))`` is computed partially before the shuffle, so a
    key holding a large share of the rows still sends one row per task.
    """
    packed = F.struct(F.col(order).alias("_o"), *[F.col(c) for c in columns])
    return (df.groupBy(key).agg(F.min(packed).alias("_first"))
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in columns]))


def dim_agent(raw: DataFrame, aliases: dict | None = None, day_first: bool = False) -> DataFrame:
    """One row per agent id with typed attributes taken from its first line.

    Text is stripped and empty text is null; lines without an id are dropped.
    email is lower-cased, department zero-padded to two characters, dates and
    age parsed.  ``raw`` must carry ``_order``.
    """
    cols = data_columns(raw)
    bound = resolve_fields(cols, AGENT_FIELDS, aliases)
    id_col = bound["agent_id"] or cols[0]
    attrs = ["email", "department", "joined_at", "left_at", "sex", "age"]
    fields = ["agent_email", "agent_department", "agent_joined_at", "agent_left_at", "agent_sex", "agent_age"]
    keyed = raw.select(to_text(raw, id_col).alias("agent_id"), F.col(ORDER),
                       *[_raw_text(raw, bound[f], a) for f, a in zip(fields, attrs)])
    return typed_agents(first_per_key(keyed.where(F.col("agent_id").isNotNull()), "agent_id", attrs), day_first)


def typed_agents(lines: DataFrame, day_first: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Agent attributes conformed from their raw text, line by line."""
    return lines.select(
        "agent_id",
        lower_email("email").alias("email"),
        pad_department("department").alias("department"),
        parse_timestamp("joined_at", day_first).alias("joined_at"),
        parse_timestamp("left_at", day_first).alias("left_at"),
        clean_text("sex").alias("sex"),
        parse_number("age").alias("age"),
        *keep,
    )


def fact_deal(raw: DataFrame, aliases: dict | None = None, day_first: bool = False,
              keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed fact per input line: no key, no deduplication.

    ``ym`` is the signing month; deeds and fees later count in that month.
    ``keep`` passes extra input columns through (``_order``, ``exported_at``).
    """
    cols = data_columns(raw)
    bound = resolve_fields(cols, DEAL_FIELDS, aliases)
    id_col = bound["agent_id"] or cols[0]

    def ts(field):
        c = bound[field]
        return parse_timestamp(F.col(c).cast("string"), day_first) if c else F.lit(None).cast("timestamp_ntz")

    fee = parse_fee(F.col(bound["fees_ht"]).cast("string")) if bound["fees_ht"] else F.lit(None).cast("decimal(18,2)")
    typed = raw.select(
        to_text(raw, id_col).alias("agent_id"),
        ts("compromise_signed_at").alias("compromise_signed_at"),
        ts("deed_at").alias("deed_at"),
        fee.alias("fees_ht"),
        *[F.col(k) for k in keep],
    )
    # A second projection, so the signing date is parsed once for both columns.
    return typed.select("agent_id", "compromise_signed_at", "deed_at", "fees_ht",
                        month_key("compromise_signed_at").alias("ym"), *keep)


def dedup_keep_first(roster: DataFrame, key_column: str = "id_conseiller") -> DataFrame:
    """First whole raw line per stripped, non-empty key, in file order."""
    cols = data_columns(roster)
    others = [c for c in cols if c != key_column]
    keyed = roster.select(clean_text(key_column).alias("agent_id"), F.col(ORDER), *others)
    return first_per_key(keyed.where(F.col("agent_id").isNotNull()), "agent_id", others)


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip surrounding Unicode white space from every text column.

    Null stays null and all-blank text becomes empty text; idempotent.
    """
    return df.select(*[strip_ws(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
                       for f in df.schema.fields])


def resolve_aliases(spark: SparkSession, tables: dict[str, list[str]],
                    fields: list[str] | None = None, aliases: dict | None = None) -> DataFrame:
    """One row per (table, field) with the column its earliest alias binds."""
    rows = []
    for name, columns in tables.items():
        for field, column in resolve_fields(columns, fields or RESOLVED_FIELDS, aliases).items():
            rows.append((name, field, column))
    return spark.createDataFrame(rows, "table string, field string, column string")


def _any_name(pattern_parts: list[str]):
    return lambda c: reduce(lambda acc, part: acc | c.contains(part), pattern_parts[1:], c.contains(pattern_parts[0]))


def agents_score(summary: DataFrame, size_bonus_rows: int = 100) -> DataFrame:
    """Agents-role score per (table, rows, cols) row: exact email/mail +3, 'depart' +1, size +1."""
    email = F.arrays_overlap("cols", F.array(F.lit("email"), F.lit("mail")))
    depart = F.exists("cols", _any_name(["depart"]))
    return _choose(summary, F.when(email, 3).otherwise(0) + F.when(depart, 1).otherwise(0), size_bonus_rows)


def deals_score(summary: DataFrame, size_bonus_rows: int = 100) -> DataFrame:
    """Deals-role score: signing-date column +3, fee column +2 ('ca' as a bare substring), size +1."""
    signed = F.exists("cols", _any_name(["comprom", "signed", "date_signature"]))
    fees = F.exists("cols", _any_name(["honor", "fees", "ca"]))
    return _choose(summary, F.when(signed, 3).otherwise(0) + F.when(fees, 2).otherwise(0), size_bonus_rows)


def _choose(summary: DataFrame, rule, size_bonus_rows: int) -> DataFrame:
    score = (rule + F.when(F.col("rows") > size_bonus_rows, 1).otherwise(0)).cast("int")
    scored = summary.select("table", score.alias("score"))
    # One row per table: ranking the candidates in one window is bounded by the table count.
    best = Window.orderBy(F.desc("score"), F.asc("table"))
    return scored.withColumn("chosen", F.row_number().over(best) == 1)


def table_summary(tables: dict[str, DataFrame], size_bonus_rows: int = 100) -> DataFrame:
    """(table, rows, cols) of in-memory tables; rows are counted only up to size_bonus_rows + 1."""
    if not tables:
        raise RuntimeError("no tables to choose from: the warehouse is empty")
    parts = [df.select(*data_columns(df)).limit(size_bonus_rows + 1).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table"), "rows", F.array(*[F.lit(c) for c in data_columns(df)])
                     .cast("array<string>").alias("cols"))
             for name, df in sorted(tables.items())]
    return reduce(DataFrame.unionByName, parts)


def _require_rows(summary: DataFrame) -> DataFrame:
    if summary.limit(1).count() == 0:
        raise RuntimeError("no tables to choose from: the warehouse is empty")
    return summary


def pick_agents_table(tables: dict[str, DataFrame] | DataFrame) -> DataFrame:
    """Score tables for the agents role; ``tables`` is a dict of tables or a (table, rows, cols) summary."""
    summary = tables if isinstance(tables, DataFrame) else table_summary(tables)
    return agents_score(_require_rows(summary))


def pick_deals_table(tables: dict[str, DataFrame] | DataFrame) -> DataFrame:
    """Score tables for the deals role; ``tables`` is a dict of tables or a (table, rows, cols) summary."""
    summary = tables if isinstance(tables, DataFrame) else table_summary(tables)
    return deals_score(_require_rows(summary))


def chosen_table(scores: DataFrame) -> str:
    """Name of the chosen table (one tiny row to the driver)."""
    return scores.where("chosen").select("table").first()["table"]


__all__ = ["DIM_AGENT_COLUMNS", "FACT_DEAL_COLUMNS", "FIELD_ALIASES", "chosen_table", "dedup_keep_first",
           "dim_agent", "fact_deal", "first_per_key", "pick_agents_table", "pick_deals_table",
           "resolve_aliases", "trim_strings"]
