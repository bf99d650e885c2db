"""Trends over time, worked by hand on a few made-up agents and agreements."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from courtier.operators import conform, trends, upsert
from courtier.plans import trends as plans
from courtier.plans.churn import churn_run
from helpers import assert_same_rows

FACTS = "agent_id string, compromise_signed_at timestamp_ntz, deed_at timestamp_ntz, fees_ht decimal(18,2), ym string"


def day(text):
    return dt.datetime.fromisoformat(text) if text else None


def facts(spark, *rows):
    from decimal import Decimal
    return spark.createDataFrame([(a, day(s), day(d), None if f is None else Decimal(f), s and s[:7]) for a, s, d, f in rows], FACTS)


def test_gaps_and_timing(spark):
    df = facts(spark, ("A", "2024-11-03", "2025-01-01", 10), ("A", "2024-11-30", None, 5), ("A", "2025-01-31", "2025-03-01", None),
               ("A", None, "2025-01-01", 7), (None, "2025-01-05", "2024-12-31", 1))
    agents = spark.createDataFrame([("A", day("2025-02-01"))], "agent_id string, left_at timestamp_ntz")
    assert {tuple(r) for r in trends.activity_gaps(df, agents).collect()} == {
        ("A", "2024-11", "2025-01", 2, day("2025-02-01")), ("A", "2025-01", None, None, day("2025-02-01"))}
    assert {(r.ym, r.lag_months, r.agreements, float(r.fees_ht), r.reached) for r in trends.deed_timing(df).collect()} == {
        ("2024-11", 2, 1, 10.0, 0.5), ("2024-11", None, 1, 5.0, None), ("2025-01", -1, 1, 1.0, 0.5), ("2025-01", 2, 1, 0.0, 1.0)}


def test_versions(spark):
    lines = [("A", 1, 0, "x@y", "1"), ("A", 2, 1, " X@Y ", "01"), ("A", 3, 2, "x@y", "75"), ("A", 3, 3, "x@y", "2A"),
             ("A", 4, 4, "x@y", "1"), ("B", 1, 5, None, None)]
    df = spark.createDataFrame([(a, dt.datetime(2024, m, 1), ("f", o), e, d) for a, m, o, e, d in lines],
                               "agent_id string, exported_at timestamp_ntz, _order struct<file: string, row: long>, email string, department string")
    got = trends.agent_versions(df.withColumns({c: F.lit(None).cast("string") for c in ("joined_at", "left_at", "sex", "age")}))
    assert {(r.agent_id, r.version, r.valid_from.month, r.valid_to and r.valid_to.month, r.department) for r in got.collect()} == {
        ("A", 1, 1, 3, "01"), ("A", 2, 3, 4, "2A"), ("A", 3, 4, None, "01"), ("B", 1, 1, None, None)}


def test_retention(spark):
    rows = [("2024-01-01", "2024-02-15"), ("2024-01-02", None), ("2024-01-03", "2024-12-01"), ("2024-01-20", "2023-01-01"), ("2025-01-01", None)]
    dim = spark.createDataFrame([(day(a), day(b)) for a, b in rows], "joined_at timestamp_ntz, left_at timestamp_ntz")
    got = {(r.cohort, r.month): (r.at_risk, r.leavers, round(r.retained, 9)) for r in trends.retention(dim, day("2024-04-10")).collect()}
    assert got == {("2024-01", 0): (3, 0, 1.0), ("2024-01", 1): (3, 1, round(2 / 3, 9)), ("2024-01", 2): (2, 0, round(2 / 3, 9)),
                   ("2024-01", 3): (2, 0, round(2 / 3, 9))}


@pytest.mark.parametrize("job,sql", [(plans.agent_activity_gaps, plans.AGENT_ACTIVITY_GAPS_SQL), (plans.deed_timing, plans.DEED_TIMING_SQL)])
def test_against_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_custom_marts_read_prices_and_days_first(spark, sf001):
    got = plans.custom_marts(spark, sf001)
    assert got.where("age is not null or sex is not null").isEmpty()
    want = conform.fact_deal(spark.read.parquet(f"{sf001}/deal_export.parquet"), plans.SALE_PRICE_ALIASES, day_first=True)
    assert got.agg(F.sum("fees_ht"), F.sum("compromises")).first() == want.agg(F.sum("fees_ht"), F.count("compromise_signed_at")).first()


def test_latest_line_wins(spark):
    lines = [("K1", 1, 0, "old"), ("K1", 3, 1, "new"), ("K1", 3, 2, "last of equal times"), ("K1", 2, 3, "late"), ("K2", 1, 4, None)]
    df = spark.createDataFrame([(k, dt.datetime(2024, m, 1), ("f", o), n) for k, m, o, n in lines],
                               "id_compromis string, exported_at timestamp_ntz, _order struct<file: string, row: long>, note string")
    want = {("K1", "last of equal times"), ("K2", None)}
    assert {(r.id_compromis, r.note) for r in upsert.latest_per_key(df).collect()} == want
    first, second = df.where("_order.row in (1, 2)"), df.where("_order.row in (0, 3, 4)")
    merged = upsert.merge_batch(upsert.merge_batch(upsert.merge_batch(None, first), second), second)  # the replay changes nothing
    assert {(r.id_compromis, r.note) for r in merged.collect()} == want


def test_churn_evaluation_counts_all_pairs(spark, sf01, tmp_dir):
    got = plans.churn_evaluation(spark, sf01).collect()
    run = churn_run(spark, sf01, membership_dir=f"{tmp_dir}/membership")
    part = {r.agent_id: (r.part, r.churned) for r in run.split.collect()}
    rows = [(r.churn_proba, part[r.agent_id][1]) for r in run.predictions.collect() if part.get(r.agent_id, ("",))[0] == "test"]
    stayed, left = ([p for p, churned in rows if churned == label] for label in (0, 1))
    pairs = [(a > b) + (a == b) / 2 for a in left for b in stayed]
    trained = [churned for kind, churned in part.values() if kind == "train"]
    share = sum(trained) / len(trained)
    losses = [-sum(math.log(p if churned else 1 - p) for p, churned in scored) / len(rows) for scored in (rows, [(share, c) for _, c in rows])]
    assert [tuple(r) for r in got] == [(len(rows), len(left), pytest.approx(sum(pairs) / len(pairs)), *map(pytest.approx, losses))]


def test_current_funnel_reads_no_notes(spark, sf001):
    from courtier.plans import exports
    plan = exports.current_deal_funnel(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "commentaire" not in plan
