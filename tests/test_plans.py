"""The physical plans keep the properties the jobs rely on at scale."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from courtier.operators import marts
from courtier.plans import exports
from courtier.sources.exports import read_table


def plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_scan_reads_only_needed_columns_and_aggregates_partially(spark, sf01):
    text = plan(exports.funnel_df(spark, sf01))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line or "Scan parquet" in line][0]
    assert "commentaire" not in scan and "prix_net_vendeur" not in scan and "id_mandat" not in scan
    assert "partial_count" in text and "partial_sum" in text


def test_measures_aggregate_before_the_agent_join(spark, sf01):
    text = plan(exports.agent_month_df(spark, sf01))
    join_at = min(i for i, line in enumerate(text.splitlines()) if "Join" in line)
    below = "\n".join(text.splitlines()[join_at:])
    assert "partial_count" in below
    assert "LeftOuter" in text


def test_range_batches_reach_the_scan(spark, sf01):
    lines = read_table(spark, sf01, "deal_export", ordered=True)
    batch = lines.where((F.col("exported_at") >= F.lit(dt.datetime(2021, 1, 1)))
                        & (F.col("exported_at") < F.lit(dt.datetime(2022, 1, 1))))
    text = plan(batch)
    assert "PushedFilters: [IsNotNull(exported_at), GreaterThanOrEqual(exported_at" in text


def test_first_row_per_agent_is_combined_before_the_shuffle(spark, sf01):
    text = plan(exports.dim(spark, sf01))
    assert "partial_min" in text


def test_zone_table_is_broadcast_after_its_count(spark, sf01):
    text = plan(exports.zone_funnel(spark, sf01))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_rollup_has_one_shuffle_on_its_keys(spark, sf01):
    df = marts.agent_month_rollup(exports.facts(spark, sf01))
    text = plan(df)
    assert "hashpartitioning(agent_id" in text
