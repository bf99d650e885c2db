"""Market summaries, exports, report and the stage runner against direct computations."""

import os

import duckdb
from pyspark.sql import functions as F

from courtier.operators import churn
from courtier.plans import churn as churn_plans
from courtier.plans import exports, market


def test_wide_rows_keep_every_cell(spark, sf01):
    wide = market.market_table_wide(spark, sf01)
    cells = market.html_table_extract(spark, sf01)
    ok = spark.read.parquet(f"{sf01}/market_pages.parquet").where("http_status = 200 AND html IS NOT NULL").select("page_id")
    n_cells = cells.join(ok, "page_id").count()
    n_wide = wide.select(F.explode("row")).count()
    assert n_cells == n_wide
    assert wide.where(F.size("columns") != F.size(F.map_keys("row"))).count() == 0


def test_stamp_time_is_iso(spark, sf01):
    rows = market.stamp_time(spark, sf01).select("fetched_at").distinct().collect()
    assert rows and all(len(r["fetched_at"]) == 19 and r["fetched_at"][10] == "T" for r in rows)


def test_department_means_brute_force(spark, sf01):
    pred = {r["agent_id"]: (r["churned"], r["churn_proba"]) for r in churn_plans.churn_predict(spark, sf01).collect()}
    dep = {r["agent_id"]: r["department"] for r in exports.dim_agent(spark, sf01).collect()}
    groups = {}
    for a, (c, p) in pred.items():
        groups.setdefault(dep.get(a), []).append((c, p))
    got = {r["department"]: (r["agents"], r["churned"], r["mean_proba"])
           for r in churn.churn_by_department(churn_plans.churn_predict(spark, sf01), exports.dim(spark, sf01)).collect()}
    assert set(got) == set(groups)
    for d, items in groups.items():
        n, k, m = got[d]
        assert n == len(items) and k == sum(c for c, _ in items)
        assert abs(m - sum(p for _, p in items) / len(items)) <= 1e-9


def test_stored_facts_keep_input_order(spark, sf01, tmp_dir):
    from courtier.plans.warehouse import build_marts_job
    from courtier.sources.exports import with_file_order
    lines = spark.read.parquet(f"{sf01}/deal_export.parquet")
    for part, name in ((0, "a"), (1, "b"), (2, "c")):  # several files of unequal size
        lines.where(F.pmod(F.xxhash64("id_compromis"), F.lit(6)).between(part * part, part * part + 2 * part)).coalesce(1).write.mode(
            "append").parquet(f"{tmp_dir}/deals/{name}")
    deals = with_file_order(spark.read.parquet(*[f"{tmp_dir}/deals/{n}" for n in "abc"]))
    agents = with_file_order(spark.read.parquet(f"{sf01}/agent_roster.parquet"))
    build_marts_job({"agents": agents, "deals": deals}, f"{tmp_dir}/marts", "agents", "deals")
    stored = with_file_order(spark.read.parquet(f"{tmp_dir}/marts/fact_deal").withColumnRenamed("_order", "was"))
    places = [tuple(r["was"]) for r in stored.orderBy("_order").select("was").collect()]
    assert len(places) == deals.count() and places == sorted(places)
