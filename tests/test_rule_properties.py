"""Scalar rules agree with their SQL statements on generated messy text."""

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtier.functions import lower_email, pad_department, parse_number, parse_timestamp
from courtier.plans import sql_expressions as sx

digits = st.text("0123456789", min_size=1, max_size=4)
spaces = st.sampled_from(["", " ", "\t", " ", "　", " \n"])
date_like = st.one_of(
    st.builds(lambda y, m, d, t: f"{y}-{m}-{d}{t}", st.text("0123456789", min_size=4, max_size=4),
              st.text("0123456789", min_size=2, max_size=2), st.text("0123456789", min_size=2, max_size=2),
              st.sampled_from(["", " 10:15", "T23:59:59", " 24:00", "T07:05+01:00", "Z", " 1:2"])),
    st.builds(lambda a, b, y, t: f"{a}/{b}/{y}{t}", st.text("0123456789", min_size=1, max_size=2),
              st.text("0123456789", min_size=1, max_size=2), st.text("0123456789", min_size=4, max_size=4),
              st.sampled_from(["", " 08:30", " 08:30:61", "T12:00Z"])),
    st.text("0123456789-/: T", max_size=12),
)
number_like = st.one_of(
    st.builds(lambda s, a, b, e: f"{s}{a}{b}{e}", st.sampled_from(["", "+", "-"]), digits,
              st.sampled_from(["", ".", ".5", ",5", " 000"]), st.sampled_from(["", "e3", "E-2", "e", "e+400"])),
    st.text("0123456789.eE+- ,", max_size=8),
    st.sampled_from(["nan", "inf", "NA", "#N/A", "12d", "abc", "-"]),
)


def spark_values(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["r"] for r in df.select("i", fn(F.col("v")).alias("r")).orderBy("i").collect()]


def sql_values(values, expr):
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, v VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(values)))
    return [r[0] for r in con.execute(f"SELECT {expr} FROM t ORDER BY i").fetchall()]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.builds(lambda a, v, b: a + v + b, spaces, date_like, spaces), min_size=80, max_size=200))
def test_dates_agree(spark, values):
    for day_first in (False, True):
        assert spark_values(spark, values, lambda c: parse_timestamp(c, day_first)) == \
            sql_values(values, sx.timestamp("v", day_first))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.builds(lambda a, v, b: a + v + b, spaces, number_like, spaces), min_size=80, max_size=200))
def test_numbers_agree(spark, values):
    assert spark_values(spark, values, parse_number) == sql_values(values, sx.number("v"))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.builds(lambda a, v, b: a + v + b, spaces,
                                                  st.text("0123456789AaBbÉé.@", max_size=4), spaces)),
                min_size=80, max_size=200))
def test_codes_and_emails_agree(spark, values):
    assert spark_values(spark, values, pad_department) == sql_values(values, sx.pad_department("v"))
    assert spark_values(spark, values, lower_email) == sql_values(values, sx.lower_email("v"))
