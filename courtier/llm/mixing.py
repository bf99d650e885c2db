"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key whose rate is its quality weight
(Efraimidis and Spirakis), so taking documents in key order favours good ones.
A source first contributes whole passes over its documents; the rest of its
word budget is filled in key order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtier.llm.tables import as_record, documents, staged, uniform

WORD = r"[^\x20\x09-\x0D]+"
#: Documents that share a stretch of the key range; only the stretch in which a budget ends is sorted.
DOCS_PER_STRETCH = 20_000
#: Characters per word in ordinary prose, spaces included.
PROSE_WORD_CHARS = 6.5


def prose_weight(n_chars: Column, n_words: Column) -> Column:
    """Quality weight in (0, 1]: how close the mean word length is to that of prose."""
    return F.when(n_words > 0, 1 / (1 + 2 * F.abs(F.log(n_chars / n_words / PROSE_WORD_CHARS)))).otherwise(F.lit(1.0))


def sized(docs: DataFrame, text: str, id_col: str, source: str, seed: int) -> DataFrame:
    rows = docs.select(as_record(docs))
    body = F.coalesce(F.col(f"record.`{text}`"), F.lit(""))
    ident = F.col(f"record.`{id_col}`")
    counted = rows.select("record", ident.alias("doc_id"), F.col(f"record.`{source}`").alias("source"),
                          F.regexp_count(body, F.lit(WORD)).cast("long").alias("size"),
                          F.char_length(body).alias("n_chars"))
    return counted.withColumn("key", -F.log(uniform(F.col("doc_id"), seed)) /
                              prose_weight(F.col("n_chars"), F.col("size"))).drop("n_chars")


def source_targets(sizes: DataFrame, weights: tuple, share: float, ceiling: float) -> DataFrame:
    """Word target of each source: its weight's share of the total, at most ``ceiling`` times its size.

    Works on one row per source.  Sources are ordered by how soon they reach
    their ceiling; each is full if the share still open to it exceeds it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(ceiling))
    soonest = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    open_words = F.sum("source_size").over(everywhere) * F.lit(float(share))
    return (sizes.withColumn("weight", weight)
            .withColumn("left_words", open_words - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
            .withColumn("left_weight", F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("full", cap <= F.col("left_words") * F.col("weight") / F.col("left_weight"))
            .withColumn("rate", F.min(F.when(~F.col("full"), F.struct(
                (cap / F.col("weight")).alias("fills_at"), (F.col("left_words") / F.col("left_weight")).alias("rate"))))
                .over(everywhere)["rate"])
            .withColumn("target", F.when(F.col("full"), cap).otherwise(F.least(cap, F.col("rate") * F.col("weight"))))
            .select("source", "source_size", "source_docs", "target"))


def mix_budgets(sizes: DataFrame, weights: tuple, share: float, ceiling: float,
                docs_per_stretch: int = DOCS_PER_STRETCH) -> DataFrame:
    """One row per source: target, whole passes, and the last key and the odd document that fill the rest."""
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = staged(source_targets(per_source, weights, share, ceiling).withColumn("passes", whole)
                     .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")), "mix-targets")
    stretch = F.floor((1 - F.exp(-F.col("key"))) * F.ceil(F.col("source_docs") / docs_per_stretch))
    placed = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(sizes["source"])
              .filter("rest > 0").withColumn("stretch", stretch))

    # The stretch of keys in which each source's budget ends, from sums per stretch.
    so_far = Window.partitionBy("source").orderBy("stretch")
    ends = (placed.groupBy("source", "rest", "stretch").agg(F.sum("size").alias("words"))
            .withColumn("upto", F.sum("words").over(so_far)).filter(F.col("upto") > F.col("rest"))
            .groupBy("source").agg(F.min(F.struct("stretch", (F.col("upto") - F.col("words")).alias("before"))).alias("end"))
            .select(F.col("source").alias("end_source"), F.col("end.stretch").alias("end_stretch"), "end.before"))
    inside = placed.join(ends, F.col("source").eqNullSafe(F.col("end_source"))
                         & (F.col("stretch") == F.col("end_stretch")))
    in_order = Window.partitionBy("source").orderBy("key", "doc_id")
    reached = (inside.withColumn("taken", F.col("before") + F.sum("size").over(in_order))
               .groupBy("source", "rest", "end_stretch", "before")
               .agg(F.max(F.when(F.col("taken") <= F.col("rest"), F.struct("key", "doc_id", "taken"))).alias("last")))
    cuts = staged(reached.select(F.col("source").alias("cut_source"), "end_stretch",
                                 F.col("last.key").alias("last_key"), F.col("last.doc_id").alias("last_id"),
                                 (F.col("rest") - F.coalesce("last.taken", "before")).alias("gap")), "mix-cuts")

    # What is still open is less than the next document: the unused one whose size comes nearest closes it.
    left = (placed.join(cuts, F.col("source").eqNullSafe(F.col("cut_source"))).filter(~in_budget())
            .filter(F.abs(F.col("size") - F.col("gap")) < F.col("gap"))
            .groupBy(F.col("source").alias("odd_source"))
            .agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")).alias("off"), "key", "doc_id")).alias("odd")))
    return staged(targets.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
                  .join(left, F.col("source").eqNullSafe(F.col("odd_source")), "left")
                  .select(F.col("source").alias("mix_source"), "source_size", "target", "passes", "rest", "end_stretch",
                          "source_docs", "last_key", "last_id", "gap", F.col("odd.key").alias("odd_key"),
                          F.col("odd.doc_id").alias("odd_id")), "mix-budgets")


def in_budget() -> Column:
    """Whether a document lies before the point at which its source's budget ends."""
    earlier = (F.col("stretch") < F.col("end_stretch")) | F.coalesce(
        (F.col("stretch") == F.col("end_stretch")) &
        ((F.col("key") < F.col("last_key")) | ((F.col("key") == F.col("last_key")) &
         (F.col("doc_id").isNull() | F.coalesce(F.col("doc_id") <= F.col("last_id"), F.lit(False))))), F.lit(False))
    return F.coalesce(earlier, F.lit(False))


def mix_sources(docs: DataFrame, weights: tuple = (5, 2, 1), share: float = 1.5, ceiling: float = 2.0, seed: int = 17,
                text: str = "text", id_col: str = "doc_id", source: str = "source", with_records: bool = True,
                docs_per_stretch: int = DOCS_PER_STRETCH) -> DataFrame:
    """How often each document enters a mix of ``share`` times all words.

    Sources, by code point with null last, take the ``weights`` in turn.  No
    source gives over ``ceiling`` times its words; what it can't give goes to the
    others by weight.  Returns ``doc_id``, ``size`` (words), ``source_size``,
    ``target``, ``copies`` and ``taken`` (words, repeats counted), and the input
    row as ``record`` unless ``with_records`` is false.

    Null and empty texts have size 0.  Documents with one id share one fate.  The
    draw depends on ids and ``seed`` alone, so reruns agree.
    """
    sizes = staged(sized(docs, text, id_col, source, seed).drop("record"), "mix-sizes")
    budgets = mix_budgets(sizes, weights, share, ceiling, docs_per_stretch)
    rows = sized(docs, text, id_col, source, seed) if with_records else sizes
    joined = (rows.join(budgets, F.col("source").eqNullSafe(F.col("mix_source")), "left")
              .withColumn("stretch", F.floor((1 - F.exp(-F.col("key"))) * F.ceil(F.col("source_docs") / docs_per_stretch))))
    odd = F.coalesce((F.col("key") == F.col("odd_key")) & F.col("doc_id").eqNullSafe(F.col("odd_id")), F.lit(False))
    copies = (F.col("passes") + F.when((F.col("rest") > 0) & (in_budget() | odd), 1).otherwise(0)).cast("int")
    return joined.withColumn("copies", copies).select(
        *(["record"] if with_records else []), "doc_id", "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each chosen document as often as it is taken, with its own columns."""
    chosen = mix_sources(docs, **options).filter("copies > 0")
    return chosen.select("record", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("record.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document gives to a mix of one and a half times the corpus."""
    return mix_sources(documents(spark, data_dir), with_records=False)
