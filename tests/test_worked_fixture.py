"""The worked agents/deals example: dimension, marts, features and totals by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from courtier.operators import churn, conform, marts, quality
from courtier.sources.decoders import decode_tables
from courtier.functions.naming import clean_headers

# Made-up exports for the test: dirty headers, padding, a duplicate id, a bad date,
# three shapes of area code, a bad fee, an unknown agent and a missing signing date.
AGENTS_CSV = """ID Conseiller,E-mail,Département,Date Entrée,Date Sortie,Sexe,Age
A1, Ana@Example.COM ,1,2024-01-10,,F,34
A2,bo@example.com,971,2024-01-17,2024-09-30,M,n/a
A3,cy@example.com,2A,not a date,,,51
A1,dup@example.com,75,2020-01-01,2021-01-01,M,99
A4,di@example.com,,2024-03-01,,F,28
"""
DEALS_CSV = """ID Compromis,ID Conseiller,Date Compromis,Date Acte,Honoraires HT
C1,A1,2024-01-20,2024-04-15,1000.50
C2,A1,2024-01-25,,2000
C3,A1,2024-07-05,2024-10-01,500
C4,A1,2024-08-05,,700
C5,A2,2024-01-20,,300
C6,A2,2024-02-10,2024-05-10,abc
C7,A3,2024-02-11,,400
C8,A9,2024-02-12,,50
C9,A1,,2024-06-01,25
"""


def table_from_csv(spark, text):
    """A warehouse-like table: cleaned headers, raw text values, file order in ``_order``."""
    [(_, _, headers, rows)] = decode_tables("csv", text.encode())
    names = clean_headers(headers)
    data = [tuple(v) + (("f", i),) for i, v in sorted(rows)]
    schema = ", ".join(f"{n} string" for n in names) + ", _order struct<file:string,row:bigint>"
    return spark.createDataFrame(data, schema)


@pytest.fixture(scope="module")
def built(spark):
    agents, deals = table_from_csv(spark, AGENTS_CSV), table_from_csv(spark, DEALS_CSV)
    dim = conform.dim_agent(agents)
    facts = conform.fact_deal(deals)
    am = marts.agent_month(marts.agent_month_rollup(facts), dim)
    return {"agents": agents, "deals": deals, "dim": dim, "facts": facts, "am": am}


def test_role_scores(built):
    tables = {"agents": built["agents"], "deals": built["deals"]}
    a = {r["table"]: (r["score"], r["chosen"]) for r in conform.pick_agents_table(tables).collect()}
    d = {r["table"]: (r["score"], r["chosen"]) for r in conform.pick_deals_table(tables).collect()}
    assert a == {"agents": (1, True), "deals": (0, False)}
    assert d == {"deals": (5, True), "agents": (0, False)}


def test_dim_agent(built):
    rows = {r["agent_id"]: tuple(r) for r in built["dim"].collect()}
    assert rows == {
        "A1": ("A1", "ana@example.com", "01", dt.datetime(2024, 1, 10), None, "F", 34.0),
        "A2": ("A2", "bo@example.com", "971", dt.datetime(2024, 1, 17), dt.datetime(2024, 9, 30), "M", None),
        "A3": ("A3", "cy@example.com", "2A", None, None, None, 51.0),
        "A4": ("A4", "di@example.com", None, dt.datetime(2024, 3, 1), None, "F", 28.0),
    }


def test_agent_month(built):
    got = {(r["agent_id"], r["ym"]): (r["compromises"], r["deeds"], r["fees_ht"], r["tenure_months"])
           for r in built["am"].collect()}
    assert got == {
        ("A1", "2024-01"): (2, 1, Decimal("3000.50"), 0), ("A1", "2024-07"): (1, 1, Decimal("500.00"), 6),
        ("A1", "2024-08"): (1, 0, Decimal("700.00"), 7), ("A1", None): (0, 1, Decimal("25.00"), None),
        ("A2", "2024-01"): (1, 0, Decimal("300.00"), -1), ("A2", "2024-02"): (1, 1, Decimal("0.00"), 0),
        ("A3", "2024-02"): (1, 0, Decimal("400.00"), None), ("A9", "2024-02"): (1, 0, Decimal("50.00"), None),
    }


def test_churn_fallback(built):
    feats = churn.churn_features(churn.early_tenure_filter(built["am"]))
    frame = churn.churn_frame(built["dim"], feats)
    assert not churn.is_trainable(churn.class_counts(frame))
    pred = {r["agent_id"]: tuple(r)[1:] for r in churn.churn_predict(frame, None).collect()}
    assert pred == {"A1": (0, 0.0, Decimal("3500.50"), 3, 2), "A2": (1, 0.0, Decimal("0.00"), 1, 1),
                    "A3": (0, 0.0, Decimal("0.00"), 0, 0), "A4": (0, 0.0, Decimal("0.00"), 0, 0)}
    top = [r["agent_id"] for r in churn.churn_top_k(churn.churn_predict(frame, None), 3).collect()]
    assert top == ["A1", "A2", "A3"]


def test_dim_survives_repartitioning(built):
    again = conform.dim_agent(built["agents"].repartition(7).orderBy(F.rand(3)))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, built["dim"].collect()))


def test_first_line_per_agent_is_kept_whole(built):
    kept = {r["agent_id"]: r["e_mail"] for r in conform.dedup_keep_first(built["agents"], "id_conseiller").collect()}
    assert kept == {"A1": " Ana@Example.COM ", "A2": "bo@example.com", "A3": "cy@example.com", "A4": "di@example.com"}


def test_deals_of_unknown_agents(built):
    assert [tuple(r) for r in quality.orphan_deals(built["facts"], built["dim"]).collect()] == [("A9", 1, Decimal("50.00"))]


def test_repeated_lines_and_keys(spark, built):
    repeated = built["agents"].unionByName(built["agents"].where("id_conseiller = 'A2'"))
    # Six lines, one of them twice; A1 has two different lines.
    assert tuple(quality.duplicate_lines(repeated, "agents", F.col("id_conseiller")).first()) == ("agents", 6, 5, 4, 1)
    assert tuple(quality.duplicate_lines(repeated.limit(0), "agents", F.col("id_conseiller")).first()) == ("agents", 0, 0, 0, 0)


def test_late_lines(built):
    exported = built["facts"].withColumn("exported_at", F.lit(dt.datetime(2024, 5, 10)))
    # Signed on 20, 25, 20 January, 10, 11 and 12 February, 5 July and 5 August, and once without a date.
    assert tuple(quality.late_deal_report(exported).first()) == ("2024-05", 9, 8, 4, 111)
