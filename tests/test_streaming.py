"""Streamed deal marts against the batch marts, across batches and restarts."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from courtier.plans import exports, streams
from courtier.streaming import deals
from courtier.streaming.store import MergedTable
from helpers import as_bag


def split_export(src_dir, out_dir, parts, only=None):
    """Copy the deal export into ``parts`` files, lines in a shuffled order (test input).

    With ``only``, just those part numbers are written.
    """
    table = pq.read_table(f"{src_dir}/deal_export.parquet")
    import numpy as np
    order = np.random.default_rng(1).permutation(table.num_rows)
    table = table.take(order)
    step = (table.num_rows + parts - 1) // parts
    for i in (range(parts) if only is None else only):
        pq.write_table(table.slice(i * step, step), f"{out_dir}/part-{i:03d}.parquet")


def test_funnel_stream_over_batches_and_restart(spark, sf001, tmp_dir):
    src = f"{tmp_dir}/src"
    import os
    os.makedirs(src)
    split_export(sf001, src, 4, only=[0, 1])
    out, cp = f"{tmp_dir}/funnel", f"{tmp_dir}/cp"
    deals.run_funnel_stream(spark, src, out, cp, max_files_per_trigger=1)
    # The stream stops; two more export files land; the restart picks up only those.
    split_export(sf001, src, 4, only=[2, 3])
    got = deals.run_funnel_stream(spark, src, out, cp, max_files_per_trigger=1)
    want = exports.monthly_funnel(spark, sf001)
    assert as_bag(got.collect()) == as_bag(want.collect())
    replay = deals.run_funnel_stream(spark, src, out, cp, max_files_per_trigger=1)
    assert as_bag(replay.collect()) == as_bag(want.collect())


def test_agent_month_stream(spark, sf001, tmp_dir):
    import os
    src = f"{tmp_dir}/src"
    os.makedirs(src)
    split_export(sf001, src, 3)
    got = deals.run_agent_month_stream(spark, src, f"{tmp_dir}/am", f"{tmp_dir}/cp", max_files_per_trigger=1)
    assert as_bag(got.collect()) == as_bag(exports.agent_month_rollup(spark, sf001).collect())


def test_upsert_independent_of_batches_and_replay(spark, sf001, tmp_dir):
    lines = exports.raw_deals(spark, sf001)
    # A made-up line without an export time: older than any other, but the only one of its id.
    undated = lines.limit(1).withColumn("id_compromis", F.lit("undated")).withColumn("exported_at", F.lit(None).cast("timestamp_ntz"))
    lines = lines.unionByName(undated)
    one = deals.DealUpsertStore(spark, f"{tmp_dir}/one")
    one.merge(lines)
    many = deals.DealUpsertStore(spark, f"{tmp_dir}/many")
    starts = streams.last_years(lines, years=3)
    assert len(starts) == 3
    streams.apply_batches(many, lines, starts)
    # Merging an old batch again changes nothing.
    many.merge(lines.where(F.col("exported_at") < starts[0]))
    cols = [c for c in lines.columns if c != "_order"]
    a = as_bag(one.current().select(*cols).collect())
    assert a == as_bag(many.current().select(*cols).collect())
    assert len(a) == lines.select("id_compromis").distinct().count()


def test_upsert_stream_matches_one_pass(spark, sf001, tmp_dir):
    import os
    from courtier.operators.upsert import latest_per_key
    from courtier.sources.exports import with_file_order
    src = f"{tmp_dir}/src"
    os.makedirs(src)
    split_export(sf001, src, 3)
    lines = deals.deal_lines(spark, src, max_files_per_trigger=1)
    deals.start_upsert_stream(lines, f"{tmp_dir}/current", f"{tmp_dir}/cp").awaitTermination()
    got = deals.DealUpsertStore(spark, f"{tmp_dir}/current").current()
    want = latest_per_key(with_file_order(spark.read.parquet(src)))
    assert as_bag(got.select(*want.columns).collect()) == as_bag(want.collect())


def newest(old, new):
    """The highest value of each key."""
    return (new if old is None else old.unionByName(new)).groupBy("k").agg(F.max("v").alias("v"))


def test_merge_rewrites_only_touched_parts_and_leaves_no_old_ones(spark, tmp_dir):
    from glob import glob
    table = MergedTable(spark, f"{tmp_dir}/t", by="k", parts=8)
    assert table.read() is None
    table.merge(spark.range(100).selectExpr("id k", "1 v"), newest)
    before = set(glob(f"{tmp_dir}/t/rows/*/*.parquet"))
    table.merge(spark.createDataFrame([(7, 5), (7, 3)], "k long, v int"), newest)
    after = set(glob(f"{tmp_dir}/t/rows/*/*.parquet"))
    assert len(before) == len(after) == 8 and len(before & after) == 7
    assert {r["k"]: r["v"] for r in table.read().collect()} == {k: 5 if k == 7 else 1 for k in range(100)}


def test_small_batch_moves_only_the_rows_it_meets(spark, tmp_dir):
    table = MergedTable(spark, f"{tmp_dir}/t", by="k", parts=4, many_rows=50)
    met = []

    def rule(old, new):
        met.append(0 if old is None else old.count())
        return newest(old, new)

    table.merge(spark.range(100).selectExpr("nullif(id, 0) k", "1 v"), rule)
    batch = spark.createDataFrame([(7, 5), (None, 3), (200, 2)], "k long, v int")
    table.merge(batch, rule)
    table.merge(batch, rule)
    assert met == [0, 2, 3]
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
        [(None, 3), (7, 5), (200, 2), *((k, 1) for k in range(1, 100) if k != 7)], key=str)


def test_interrupted_merge_is_finished_by_the_next(spark, tmp_dir):
    import shutil
    from glob import glob
    table = MergedTable(spark, f"{tmp_dir}/t", by="k", parts=4)
    table.merge(spark.range(50).selectExpr("id k", "0 v"), newest)
    table.merge(spark.range(50).selectExpr("id k", "1 v"), newest)
    # As if the process ended between removing an old part and putting the new one in its place.
    shutil.rmtree(sorted(glob(f"{tmp_dir}/t/rows/_part=*"))[0])
    assert table.read().count() < 50
    again = MergedTable(spark, f"{tmp_dir}/t", by="k", parts=4)
    again.merge(spark.createDataFrame([(None, 2)], "k long, v int"), newest)
    assert {r["k"]: r["v"] for r in again.read().collect()} == {None: 2} | {k: 1 for k in range(50)}
    again.merge(spark.createDataFrame([], "k long, v int"), newest)
    assert again.read().count() == 51
