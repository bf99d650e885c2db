"""Exact duplicates by sorting document contents.

Texts are range-partitioned by sampled splitters and sorted, so equal texts lie
next to each other; each text is compared in full with its neighbour, and one
row of every run stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtier.llm.tables import as_record, ascii_lower, documents, staged

#: Copies of one text that a single task sorts at least.  Texts with more copies are dealt over several.
COPIES_PER_TASK = 2_000
#: At most so many texts are dealt over several tasks; for larger tables a task sorts more copies instead.
DEALT_TEXTS = 100_000
#: Characters of a text that lead its sort key; they bound the size of a splitter.
HEAD_CHARS = 32


def group_equal_texts(docs: DataFrame, text: str = "text", id_col: str = "doc_id", keep: str = "largest",
                      copies_per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Mark one row to keep among the rows whose texts are equal after lower-casing A-Z.

    Returns one row per input row: ``record`` (the input row), ``doc_id``,
    ``keep_id`` (id of the row that stays), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text.  ``keep`` names the identifier that
    stays, ``"largest"`` or ``"smallest"``.

    A null text equals the empty text.  A null id loses against any other; a
    repeated (id, text) row is kept once.  An empty table gives an empty result.
    Texts with over ``copies_per_task`` copies (or rows / DEALT_TEXTS, if that is
    more) are counted by digest first and their copies sorted in several tasks,
    so no large group ends up in one.
    """
    copies_per_task = max(copies_per_task, docs.count() // DEALT_TEXTS)
    largest = {"largest": True, "smallest": False}[keep]
    best = F.max if largest else F.min
    rows = docs.select(as_record(docs))
    body = F.coalesce(F.col(f"record.`{text}`"), F.lit(""))
    ident = F.col(f"record.`{id_col}`")

    keyed = rows.select("record", F.sha2(ascii_lower(body), 256).alias("digest"))
    # No more than DEALT_TEXTS texts can be this frequent, so the table can go to every task.
    frequent = staged(keyed.select("digest", ident.alias("id")).groupBy("digest")
                      .agg(F.count(F.lit(1)).alias("copies"), best("id").alias("best_id"))
                      .filter(F.col("copies") > copies_per_task), "frequent-texts")
    dealt = (keyed.join(F.broadcast(frequent), "digest", "left")
             .withColumn("head", F.substring(ascii_lower(F.substring(body, 1, HEAD_CHARS)), 1, HEAD_CHARS))
             .withColumn("part", F.when(F.col("copies").isNull(), F.lit(0)).otherwise(
                 F.pmod(F.xxhash64(ident), F.ceil(F.col("copies") / copies_per_task)).cast("int")))
             .repartitionByRange("head", "digest", "part"))

    content = dealt.withColumn("content", ascii_lower(body)).withColumn("id", ident)
    order = F.col("id").desc_nulls_last() if largest else F.col("id").asc_nulls_last()
    run = Window.partitionBy("head", "digest", "part").orderBy("content", order)
    compared = content.withColumn("starts", F.coalesce(F.col("content") != F.lag("content").over(run), F.lit(True)))
    numbered = compared.withColumn("run", F.sum(F.col("starts").cast("int")).over(run)).drop("content")
    same = Window.partitionBy("head", "digest", "part", "run")
    first = same.orderBy(order)
    own_keep = F.first("id").over(first)
    return (numbered
            .withColumn("place", F.row_number().over(first))
            .select("record", F.col("id").alias("doc_id"),
                    F.coalesce("best_id", own_keep).alias("keep_id"),
                    F.coalesce("copies", F.count(F.lit(1)).over(same)).alias("group_size"),
                    ((F.col("place") == 1) & F.coalesce("best_id", own_keep).eqNullSafe(F.col("id"))).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_exact_copies(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that stay, with the columns they came with."""
    return group_equal_texts(docs, **options).filter("kept").select("record.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stands for it; the latest document of equal ones stays."""
    return group_equal_texts(documents(spark, data_dir)).drop("record")
