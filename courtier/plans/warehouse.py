"""Warehouse jobs: table choice, alias binding, loading, storing and the marts build."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtier.operators import conform, marts
from courtier.plans.churn import run_churn
from courtier.session import ensure_checkpoint_dir, new_run_dir
from courtier.sources.exports import AGENT_ROSTER, DEAL_EXPORT, MANDATE_EXPORT, ORDER, in_file_order, read_table
from courtier.sources.warehouse import Warehouse, load_table, store_table, warehouse_summary

EXPORTS = (AGENT_ROSTER, DEAL_EXPORT, MANDATE_EXPORT)
MART_TABLES = ("dim_agent", "fact_deal", "mart_agent_month", "mart_funnel", "mart_churn_pred")
MEMBERSHIP = "_churn_membership"


def export_tables(spark: SparkSession, data_dir: str, ordered: bool = False,
                  spread: bool = True) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name, ordered, spread) for name in EXPORTS}


def export_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(table, rows, cols) of the exports, counted on plain scans (a limit stops each scan early)."""
    return conform.table_summary(export_tables(spark, data_dir, spread=False))


def _pick_sql(rules: str) -> str:
    counts = " UNION ALL ".join(f"SELECT '{t}' AS t, count(*) AS n FROM {t}" for t in EXPORTS)
    names = ", ".join(f"'{t}'" for t in EXPORTS)
    return f"""
WITH cols AS (SELECT table_name AS t, column_name AS c FROM information_schema.columns WHERE table_name IN ({names})),
     sizes AS ({counts}),
     scored AS (SELECT s.t, CAST({rules} + CASE WHEN max(s.n) > 100 THEN 1 ELSE 0 END AS INTEGER) AS score
                FROM sizes s JOIN cols ON cols.t = s.t GROUP BY s.t)
SELECT t AS "table", score, row_number() OVER (ORDER BY score DESC, t) = 1 AS chosen FROM scored
"""


PICK_AGENTS_TABLE_SQL = _pick_sql("CASE WHEN bool_or(c IN ('email', 'mail')) THEN 3 ELSE 0 END "
                                  "+ CASE WHEN bool_or(c LIKE '%depart%') THEN 1 ELSE 0 END")
PICK_DEALS_TABLE_SQL = _pick_sql("CASE WHEN bool_or(c LIKE '%comprom%' OR c LIKE '%signed%' OR c LIKE '%date_signature%') "
                                 "THEN 3 ELSE 0 END + CASE WHEN bool_or(c LIKE '%honor%' OR c LIKE '%fees%' OR c LIKE '%ca%') "
                                 "THEN 2 ELSE 0 END")


def pick_agents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agents-role scores of the three export tables."""
    return conform.pick_agents_table(export_summary(spark, data_dir))


def pick_deals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals-role scores of the three export tables."""
    return conform.pick_deals_table(export_summary(spark, data_dir))


def _clean_sql(x: str) -> str:
    folded = f"lower(trim(strip_accents({x})))"
    return f"regexp_replace(regexp_replace({folded}, '[\\s\\-/]+', '_', 'g'), '[^a-z0-9_]', '', 'g')"


def _resolve_aliases_sql() -> str:
    from courtier.operators.semantic import FIELD_ALIASES, RESOLVED_FIELDS
    fields = ", ".join(f"('{f}', {i}, '{a}')" for f in RESOLVED_FIELDS for i, a in enumerate(FIELD_ALIASES[f]))
    pairs = ", ".join(f"('{t}', '{f}')" for t in EXPORTS for f in RESOLVED_FIELDS)
    names = ", ".join(f"'{t}'" for t in EXPORTS)
    return f"""
WITH fields(field, pos, alias) AS (VALUES {fields}),
     pairs(t, field) AS (VALUES {pairs}),
     cols AS (SELECT table_name AS t, column_name AS c, ordinal_position AS o, {_clean_sql('column_name')} AS k
              FROM information_schema.columns WHERE table_name IN ({names})),
     best AS (SELECT cols.t, f.field, arg_min(cols.c, f.pos * 100000 + cols.o) AS c
              FROM fields f JOIN cols ON {_clean_sql('f.alias')} = cols.k GROUP BY cols.t, f.field)
SELECT p.t AS "table", p.field, b.c AS "column" FROM pairs p LEFT JOIN best b ON b.t = p.t AND b.field = p.field
"""


# Column bound to each canonical field in each export, by the earliest matching alias.
RESOLVE_ALIASES_SQL = _resolve_aliases_sql()


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column bound to each canonical field in each export table."""
    return conform.resolve_aliases(spark, {n: df.columns for n, df in export_tables(spark, data_dir).items()})


def store_exports(spark: SparkSession, data_dir: str, warehouse_dir: str) -> None:
    for name, df in export_tables(spark, data_dir, ordered=True, spread=False).items():
        store_table(in_file_order(df), warehouse_dir, name)


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the exports (and a '_' scratch copy) as a warehouse, then load it back."""
    wh = f"{new_run_dir(spark, 'warehouse')}/warehouse"
    store_exports(spark, data_dir, wh)
    store_table(read_table(spark, data_dir, AGENT_ROSTER), wh, "_agent_roster_tmp")
    return warehouse_summary(spark, wh)


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the mandates as 'deals', replace them by the deal export, read it back."""
    wh = f"{new_run_dir(spark, 'sink')}/warehouse"
    store_table(read_table(spark, data_dir, MANDATE_EXPORT), wh, "deals")
    store_table(read_table(spark, data_dir, DEAL_EXPORT), wh, "deals")
    return load_table(spark, wh, "deals")


def read_aliases(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The column names to look for, by field, from a JSON file that Spark can read."""
    return json.loads(spark.read.text(path, wholetext=True).first()[0])


def build_marts_job(tables: Mapping[str, DataFrame], mart_dir: str, agents_table: str | None = None,
                    deals_table: str | None = None, seed: int = 42, summary: DataFrame | None = None,
                    aliases: dict[str, list[str]] | None = None, day_first: bool = False,
                    observation_months: int = 6) -> DataFrame:
    """Warehouse tables to dim_agent, fact_deal and the three marts.

    ``tables`` must carry ``_order``.  The agents and deals tables are chosen
    by score unless named; ``aliases`` replaces the column names looked for, and
    ``day_first`` reads 3/4/2024 as 3 April.  Churn is predicted from an agent's
    first ``observation_months`` months.  Each output replaces its earlier version, so a
    rerun after a stop overwrites partial outputs.  Later steps read the
    stored dimension and fact back rather than recomputing them.  fact_deal
    keeps its file order in the hidden ``_order`` column.
    """
    if not tables:
        raise RuntimeError("no tables to choose from: the warehouse is empty")
    spark = next(iter(tables.values())).sparkSession
    candidates = summary if summary is not None else conform.table_summary(tables)
    agents_name = agents_table or conform.chosen_table(conform.pick_agents_table(candidates))
    deals_name = deals_table or conform.chosen_table(conform.pick_deals_table(candidates))
    out = mart_dir.rstrip("/")
    conform.dim_agent(tables[agents_name], aliases, day_first).write.mode("overwrite").parquet(f"{out}/dim_agent")
    fact = conform.fact_deal(tables[deals_name], aliases, day_first, keep=(ORDER,))
    in_file_order(fact).write.mode("overwrite").parquet(f"{out}/fact_deal")
    dim = spark.read.parquet(f"{out}/dim_agent")
    facts = spark.read.parquet(f"{out}/fact_deal")
    marts.agent_month(marts.agent_month_rollup(facts), dim).write.mode("overwrite").parquet(f"{out}/mart_agent_month")
    marts.monthly_funnel(facts).write.mode("overwrite").parquet(f"{out}/mart_funnel")
    agent_month_df = spark.read.parquet(f"{out}/mart_agent_month")
    churn = run_churn(dim, agent_month_df, seed=seed, window_months=observation_months, membership_dir=f"{out}/{MEMBERSHIP}")
    churn.predictions.write.mode("overwrite").parquet(f"{out}/mart_churn_pred")
    sources = spark.createDataFrame([("dim_agent", agents_name), ("fact_deal", deals_name)],
                                    "table string, source string")
    counts = [spark.read.parquet(f"{out}/{name}").agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows")) for name in MART_TABLES]
    summary = reduce(DataFrame.unionAll, counts)
    return summary.join(sources, "table", "left").select("table", "rows", "source")


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts from the three exports, as a warehouse, into a fresh folder."""
    return build_marts_job(export_tables(spark, data_dir, ordered=True), f"{new_run_dir(spark, 'marts')}/marts",
                           summary=export_summary(spark, data_dir))


def build_marts_from_warehouse(spark: SparkSession, warehouse_dir: str, mart_dir: str, **kwargs) -> DataFrame:
    """Build the marts from every table of a stored warehouse.

    The candidates are scored from the catalogue, however many there are.
    """
    ensure_checkpoint_dir(spark)
    summary = warehouse_summary(spark, warehouse_dir).checkpoint(eager=True)
    return build_marts_job(Warehouse(spark, warehouse_dir, ordered=True), mart_dir, summary=summary, **kwargs)
