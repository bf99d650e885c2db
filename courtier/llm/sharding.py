"""Even shards from sampled splitters.

A size-weighted sample of keys yields boundaries of many small ranges.  Records
go to the range of their key, ranges that turn out too large are divided again,
and whole ranges are dealt to shards, largest first, so shards come out even.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtier.llm.tables import documents, staged, uniform
from courtier.sources.executor_code import ship_by_value

ship_by_value(sys.modules[__name__])

#: Ranges per shard at least, records per range on average at most, and sampled keys per range.
RANGES_PER_SHARD, RECORDS_PER_RANGE, SAMPLED = 32, 500_000, 16
#: Ranges over this many times their share are divided again, so many times at most.
OVERFULL, DIVISIONS = 2.0, 4


def joined_keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pairs of longs as byte strings of the same order."""
    pairs = np.stack([high, low], axis=1).astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63)
    return np.ascontiguousarray(pairs.astype(">u8")).view("S16").ravel()


def boundaries(sample: list[tuple], step: float, whole: float) -> np.ndarray:
    """Keys at every ``step`` of weight among sampled (high, low, weight).

    A boundary falls in front of a group of equal texts (one high part); only
    groups heavier than ``whole`` are cut inside.
    """
    if not sample:
        return np.empty(0, "S16")
    rows = sorted(sample)
    high, low = (np.array([r[i] for r in rows], dtype=np.int64) for i in (0, 1))
    weight = np.array([r[2] for r in rows], dtype=float)
    cuts = np.flatnonzero(np.diff(np.floor(np.cumsum(weight) / step), prepend=0) > 0)
    _, group = np.unique(high, return_inverse=True)
    heavy = np.bincount(group, weight)[group[cuts]] > whole
    front = joined_keys(high[cuts], np.full(len(cuts), np.iinfo(np.int64).min))
    return np.union1d(front, joined_keys(high[cuts][heavy], low[cuts][heavy]))


def placed(keyed: DataFrame, splitters: np.ndarray) -> DataFrame:
    """``keyed`` with the number of the range that each key falls into."""
    def ranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = joined_keys(batch.column("high").to_numpy(), batch.column("low").to_numpy())
            yield batch.append_column("range", pa.array(np.searchsorted(splitters, keys, side="right").astype(np.int32)))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keyed.schema)
    return keyed.mapInArrow(ranged, f"{fields}, `range` int")


def assign_shards(docs: DataFrame, shards: int = 24, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Deal all rows into ``shards`` shards of nearly equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 8), ``text_crc32``,
    ``shard`` and ``slot`` (place in the shard, without gaps).  Equal texts share a
    shard unless together they are larger than one.  A null text has no bytes; null
    and repeated ids are dealt like others.  Reruns agree.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    ident = F.col(f"`{id_col}`")
    keyed = staged(docs.select(ident.alias("doc_id"), (F.octet_length(body) + 8).cast("long").alias("size"),
                               F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("high"),
                               F.xxhash64(ident, F.lit(3)).alias("low")), "shard-keys")
    records, total = keyed.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(shards * RANGES_PER_SHARD, records // RECORDS_PER_RANGE)
    share = max(total / ranges, 1.0)
    whole = max(share, total / shards)

    def drawn(rows: DataFrame, round_: int, each: float) -> list[tuple]:
        """Keys drawn in proportion to size, about SAMPLED for every ``each`` bytes; a drawn key stands for its draw's share."""
        chance = F.least(F.lit(1.0), F.col("size") * F.lit(SAMPLED / each))
        return [tuple(r) for r in rows.filter(uniform(F.col("low"), 11 + round_) < chance)
                .select("high", "low", F.col("size") / chance).collect()]

    splitters = boundaries(drawn(keyed, 0, share), share, whole)
    for round_ in range(1, DIVISIONS + 1):
        ranged = placed(keyed, splitters)
        sizes = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()
        over = [r["range"] for r in sizes if r["bytes"] > OVERFULL * share and r["n"] > 1]
        more = boundaries(drawn(ranged.filter(F.col("range").isin(over)), round_, share / 2), share / 2, whole) if over else splitters[:0]
        if round_ == DIVISIONS or not len(np.setdiff1d(more, splitters)):
            break
        splitters = np.union1d(splitters, more)

    # Largest first, each range to the emptiest shard.  Ranges with many more records than others, such as
    # those of one short text, are numbered in several parts.
    load, starts, slots = [(0, s) for s in range(shards)], [0] * shards, []
    for r in sorted(sizes, key=lambda r: (-r["bytes"], r["range"])):
        held, shard = heapq.heappop(load)
        slots.append((r["range"], shard, starts[shard], r["n"] * len(sizes) // (2 * records) + 1))
        starts[shard] += r["n"]
        heapq.heappush(load, (held + r["bytes"], shard))
    where = docs.sparkSession.createDataFrame(slots, "`range` int, shard int, first long, parts long")
    dealt = ranged.join(F.broadcast(where), "range").withColumn("part", F.pmod("low", "parts"))
    # At most half as many parts again as there are ranges.
    counts = dealt.groupBy("range", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("range").orderBy("part")) - F.col("n")
    offsets = staged(counts.select("range", "part", before.alias("before")), "shard-offsets")
    place = F.row_number().over(Window.partitionBy("range", "part").orderBy("high", "low", "doc_id")) - 1
    return (dealt.join(F.broadcast(offsets), ["range", "part"]).withColumn("slot", F.col("first") + F.col("before") + place)
            .select("doc_id", "size", "text_crc32", "shard", "slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return assign_shards(documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
