"""Scalar rules on hand-picked values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from courtier.functions import (lower_email, month_start, number_to_text, pad_department,
                                parse_fee, parse_number, parse_timestamp, strip_ws, tenure_months)
from courtier.functions.naming import clean_header, clean_headers


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,want", [
    ("2024-03-04", dt.datetime(2024, 3, 4)),
    (" 2024-03-04 10:15 ", dt.datetime(2024, 3, 4, 10, 15)),
    ("2024-03-04T10:15:30+01:00", dt.datetime(2024, 3, 4, 10, 15, 30)),
    ("2024-03-04T10:15:30Z", dt.datetime(2024, 3, 4, 10, 15, 30)),
    ("03/04/2024", dt.datetime(2024, 3, 4)),
    ("3/4/2024 07:05", dt.datetime(2024, 3, 4, 7, 5)),
    ("2024-02-30", None), ("31/02/2023", None), ("31/12/2025", None), ("45123", None),
    ("0000-00-00", None), ("", None), ("not a date", None), (None, None), ("2024-1-5", None),
])
def test_parse_timestamp(spark, raw, want):
    assert one(spark, parse_timestamp, raw) == want


def test_parse_timestamp_day_first_and_zone(spark):
    assert one(spark, lambda c: parse_timestamp(c, day_first=True), "03/04/2024") == dt.datetime(2024, 4, 3)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        # 02:30 on 31 March 2024 does not exist in Paris; a zone-free parse keeps it.
        got = one(spark, lambda c: parse_timestamp(c, day_first=True), "31/3/2024 02:30")
        assert got == dt.datetime(2024, 3, 31, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("raw,want", [
    ("1e3", 1000.0), ("6.178e3", 6178.0), (" 350.00 ", 350.0), ("-1", -1.0), ("6.", 6.0), (".5", 0.5),
    ("1 200,50", None), ("245 000 €", None), ("12d", None), ("nan", None), ("inf", None), ("NA", None),
    ("-", None), ("", None), (None, None), ("1e400", None),
])
def test_parse_number(spark, raw, want):
    assert one(spark, parse_number, raw) == want


def test_parse_fee_rounds_half_up(spark):
    assert one(spark, parse_fee, "2.675") == Decimal("2.68")
    assert one(spark, parse_fee, "0.125") == Decimal("0.13")
    assert one(spark, parse_fee, "abc") is None


@pytest.mark.parametrize("raw,want", [("1", "01"), ("6", "06"), ("971", "971"), ("75.0", "75.0"), (" 2a ", "2a"),
                                      ("", None), (None, None), ("01", "01")])
def test_pad_department(spark, raw, want):
    assert one(spark, pad_department, raw) == want


def test_lower_email_and_strip(spark):
    assert one(spark, lower_email, " ÉRAÇ@X.Example ") == "éraç@x.example"
    assert one(spark, lower_email, "n/a") == "n/a"
    assert one(spark, lower_email, "   ") is None
    assert one(spark, strip_ws, " \t a b 　") == "a b"
    assert one(spark, strip_ws, "  ") == ""


@pytest.mark.parametrize("value,want", [(34.0, "34"), (240.0, "240"), (-1.0, "-1"), (62.6, "62.6"), (None, None),
                                        (12345678.5, "12345678.5"), (0.0005, "0.0005"), (1e20, "100000000000000000000"), (-1.25e-7, "-0.000000125")])
def test_number_to_text(spark, value, want):
    assert one(spark, number_to_text, value, "v double") == want


def test_tenure_months_edges(spark):
    df = spark.createDataFrame([("2024-01", dt.datetime(2024, 1, 17)), ("2024-01", dt.datetime(2024, 1, 16)),
                                ("2024-07", dt.datetime(2024, 1, 10)), ("bad", dt.datetime(2024, 1, 1))],
                               "ym string, joined timestamp_ntz")
    rows = df.select(tenure_months(month_start("ym"), F.col("joined")).alias("t")).collect()
    assert [r["t"] for r in rows] == [-1, 0, 6, None]


def test_clean_headers():
    assert clean_header("  Agent ID ") == "agent_id"
    assert clean_header("E-mail") == "e_mail"
    assert clean_header("Département") == "departement"
    assert clean_header("Location / Vente") == "location_vente"
    assert clean_headers(["a", "A", "", "a", "a_2"]) == ["a", "a_2", "col_3", "a_3", "a_2_2"]
