"""Warehouse storage, loading and table choice."""

import pytest

from courtier.operators import conform
from courtier.plans import warehouse as wh_plans


def test_sink_replaces_table(spark, sf01):
    back = wh_plans.parquet_sink(spark, sf01)
    deals = spark.read.parquet(f"{sf01}/deal_export.parquet")
    assert back.columns == deals.columns and back.count() == deals.count()
    assert back.exceptAll(deals).count() == 0 and deals.exceptAll(back).count() == 0


def test_alias_order_beats_column_order(spark):
    got = {r["field"]: r["column"] for r in conform.resolve_aliases(spark, {"t": ["user_id", "Agent_ID "]}).collect()
           if r["field"] == "agent_id"}
    assert got == {"agent_id": "Agent_ID "}


def test_build_marts_laws(spark, sf01):
    from pyspark.sql import functions as F
    from courtier.session import new_run_dir
    out = f"{new_run_dir(spark, 'test-marts')}/marts"
    summary = {r["table"]: (r["rows"], r["source"]) for r in
               wh_plans.build_marts_job(wh_plans.export_tables(spark, sf01, ordered=True), out).collect()}
    assert summary["dim_agent"][1] == "agent_roster" and summary["fact_deal"][1] == "deal_export"
    funnel = spark.read.parquet(f"{out}/mart_funnel")
    am = spark.read.parquet(f"{out}/mart_agent_month")
    fact = spark.read.parquet(f"{out}/fact_deal")
    a = funnel.agg(F.sum("compromises"), F.sum("deeds"), F.sum("fees_ht")).first()
    b = am.agg(F.sum("compromises"), F.sum("deeds"), F.sum("fees_ht")).first()
    c = fact.agg(F.count("compromise_signed_at"), F.count("deed_at"), F.sum("fees_ht")).first()
    assert tuple(a) == tuple(b) == tuple(c)
    dim = spark.read.parquet(f"{out}/dim_agent")
    assert dim.count() == dim.select("agent_id").distinct().count()
