"""Quality rules with robust outliers.

Fixed rules catch very short and very repetitive texts.  The others are judged
against their own language and source, or where that has few documents against
their whole language or the whole corpus: a minimum-covariance-determinant estimate
describes the most compact half of each group, and texts too far from it, by
Mahalanobis distance, are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtier.llm.tables import documents, staged

SPACE, WORD = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"
#: The judged measures, each with the spread below which differences never count.
MEASURES = {"word_length": 0.08, "symbols": 0.35, "duplicate_lines": 0.10, "repeats": 0.10}
#: Groups with fewer documents have no estimate of their own; that of the next larger group judges them.
LEAST_DOCS = 100
#: Refinements of the compact half; it settles within a few.
STEPS = 4
#: Turns the covariance of the compact half of normal data in four dimensions into that of all.
HALF_TO_ALL = 2.14
#: Squared distance that one in a million of normal texts exceeds, for four measures.
LIMIT = 33.4


def text_statistics(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Counts over whole texts: words, their characters, symbols, repeated lines and words in repeated triples."""
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    read = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col("lang"), F.col("source"),
                       F.array_remove(F.split(body, SPACE), "").alias("words"), lines.alias("lines"),
                       F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    triples = F.when(F.size("words") > 2, F.sort_array(F.transform(
        F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.struct(
            F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("triple"), i.alias("at")))))
    counted = read.select("doc_id", "lang", "source", "n_symbols", F.size("words").cast("long").alias("n_words"),
                          F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                          (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                          triples.alias("triples"))
    # Equal triples are neighbours now; the places of those found twice or more cover the repeated words.
    twice = F.filter("triples", lambda t, i: (F.get("triples", i - 1)["triple"].eqNullSafe(t["triple"]))
                     | (F.get("triples", i + 1)["triple"].eqNullSafe(t["triple"])))
    start = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(-3).alias("last"))
    covered = F.aggregate(F.sort_array(F.transform(twice, lambda t: t["at"])), start, lambda sofar, at: F.struct(
        (sofar["covered"] + F.least(F.lit(3), at - sofar["last"])).alias("covered"), at.alias("last")))["covered"]
    return counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("triples")


def with_measures(stats: DataFrame) -> DataFrame:
    """Transformed statistics, so that ordinary texts spread about evenly around their middle."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return (stats.withColumn("word_length", F.log((F.col("word_chars") + 1) / words))
            .withColumn("symbols", F.log1p(100 * F.col("n_symbols") / words))
            .withColumn("duplicate_lines", F.asinh(10 * F.col("n_dup_lines") / words))
            .withColumn("repeats", F.asin(F.sqrt(F.col("n_repeat_words") / words))))


def distance() -> Column:
    """Squared Mahalanobis distance from a group's centre, by forward substitution in its Cholesky factor."""
    solved: list[Column] = []
    names = list(MEASURES)
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"centre_{name}")
        for j in range(i):
            rest = rest - F.col(f"root_{i}_{j}") * solved[j]
        solved.append(rest / F.col(f"root_{i}_{i}"))
    total = solved[0] * solved[0]
    for z in solved[1:]:
        total = total + z * z
    return total


def with_root(shapes: DataFrame) -> DataFrame:
    """Cholesky factor root_i_j of each group's covariance cov_i_j, each measure's least spread added."""
    for i, (name, least) in enumerate(MEASURES.items()):
        for j in range(i + 1):
            rest = F.col(f"cov_{i}_{j}") + (least * least if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"root_{i}_{k}") * F.col(f"root_{j}_{k}")
            root = F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"root_{j}_{j}")
            shapes = shapes.withColumn(f"root_{i}_{j}", root)
    return shapes.drop(*[f"cov_{i}_{j}" for i in range(len(MEASURES)) for j in range(i + 1)])


def shapes_of(rows: DataFrame, inflate: float) -> DataFrame:
    """Centre and covariance factor of the rows of each group."""
    names = list(MEASURES)
    sums = rows.groupBy("judged_with").agg(*[F.avg(n).alias(f"centre_{n}") for n in names], *[
        (F.covar_pop(names[i], names[j]) * inflate).alias(f"cov_{i}_{j}") for i in range(len(names)) for j in range(i + 1)])
    return with_root(sums)


def compact_halves(rows: DataFrame, steps: int = STEPS) -> DataFrame:
    """Minimum-covariance-determinant estimate per group: centre and Cholesky factor.

    Starts from the half of each group nearest to its medians and moves, step by
    step, to the half nearest to the estimate so far; no step enlarges the
    covariance determinant.  Halves are cut at approximate medians, which Spark
    merges from partial ones, so large groups are never gathered.
    """
    names = list(MEASURES)
    middle = staged(rows.groupBy("judged_with").agg(*[F.percentile_approx(n, 0.5, 1000).alias(f"centre_{n}") for n in names]),
                    "quality-medians")
    off = rows.join(middle, "judged_with")
    spread = off.groupBy("judged_with").agg(*[F.first(f"centre_{n}").alias(f"centre_{n}") for n in names], *[
        (F.pow(1.48 * F.percentile_approx(F.abs(F.col(n) - F.col(f"centre_{n}")), 0.5, 1000), 2) if i == j else F.lit(0.0))
        .alias(f"cov_{i}_{j}") for i, n in enumerate(names) for j in range(i + 1)])
    shapes = staged(with_root(spread), "quality-shapes")
    for _ in range(steps):
        placed = rows.join(shapes, "judged_with").withColumn("distance", distance())
        halves = staged(placed.groupBy("judged_with").agg(F.percentile_approx("distance", 0.5, 1000).alias("half")), "quality-halves")
        near = placed.join(halves, "judged_with").filter("distance <= half")
        shapes = staged(shapes_of(near.select("judged_with", *names), HALF_TO_ALL), "quality-shapes")
    return shapes


def judge_quality(docs: DataFrame, text: str = "text", id_col: str = "doc_id", least_docs: int = LEAST_DOCS,
                  limit: float = LIMIT) -> DataFrame:
    """Text statistics of every document, ``base_failed`` for the fixed rules, and ``kept``.

    Documents need the columns ``lang`` and ``source``; null is a value of its
    own.  Null and empty texts fail the fixed rules.  Where a source has fewer than
    ``least_docs`` documents of a language, the estimate of the whole language
    judges them, large sources included; where the language has fewer, that of the
    whole corpus.  Only a corpus with fewer has no estimate, just the fixed rules.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = staged(with_measures(text_statistics(docs, text, id_col).withColumn("base_failed", failed)), "text-statistics")
    sound = stats.filter("not base_failed")
    counts = staged(sound.groupBy("lang", "source").count(), "source-sizes")
    sources = counts.filter(F.col("count") >= least_docs).select(F.col("lang").alias("l"), F.col("source").alias("s"),
                                                                 F.lit(True).alias("large_source"))
    langs = (counts.groupBy("lang").agg(F.sum("count").alias("count")).filter(F.col("count") >= least_docs)
             .select(F.col("lang").alias("of"), F.lit(True).alias("large_lang")))
    enough = (counts.agg(F.sum("count")).first()[0] or 0) >= least_docs
    # Every group with an estimate that a document belongs to, the narrowest first.
    groups = F.array_compact(F.array(F.when(F.col("large_source"), F.to_json(F.array("lang", "source"))),
                                     F.when(F.col("large_lang"), F.to_json(F.array("lang"))), F.lit("[]" if enough else None)))
    placed = (stats.join(sources, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
              .join(langs, F.col("lang").eqNullSafe(F.col("of")), "left")
              .withColumn("groups", groups).withColumn("judged_with", F.get("groups", F.lit(0))))
    asked = staged(placed.filter("not base_failed").select("judged_with").distinct(), "judged-groups")
    members = placed.filter("not base_failed").select(F.explode("groups").alias("judged_with"), *MEASURES)
    shapes = compact_halves(members.join(asked, "judged_with"))
    return (placed.join(shapes, "judged_with", "left").withColumn("distance", distance())
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.coalesce(F.col("distance") <= limit, F.lit(True))).alias("kept"), "distance"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict for every document."""
    return judge_quality(documents(spark, data_dir))
