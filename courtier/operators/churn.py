"""Churn label, early-tenure features, exact stratified split and the model.

Known limits, kept on purpose: the label has no horizon (any leave date counts,
even one in the future or before joining), features may overlap an agent's
departure, and scores are given for every agent, training agents included,
without evaluation on the held-out part.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtier.session import ensure_checkpoint_dir

FEATURES = ["fees_0_6", "compromises_0_6", "months_obs"]
TERMS = ["intercept", *FEATURES]
MIN_AGENTS = 200
SPLIT_BUCKET_BITS = 10


def churn_label(dim: DataFrame) -> DataFrame:
    """churned = 1 when a leave date is present, whenever it lies."""
    return dim.select("agent_id", F.col("left_at").isNotNull().cast("int").alias("churned"))


def early_tenure_filter(agent_month_df: DataFrame, n: int = 6) -> DataFrame:
    """Agent-months with 0 <= tenure_months <= n; null and negative drop out."""
    return agent_month_df.where(F.col("tenure_months").between(0, n))


def churn_features(early: DataFrame) -> DataFrame:
    """Per agent: fees, agreements and distinct active months in early tenure."""
    return early.groupBy("agent_id").agg(
        F.sum("fees_ht").cast("decimal(18,2)").alias("fees_0_6"),
        F.sum("compromises").cast("bigint").alias("compromises_0_6"),
        F.countDistinct("ym").alias("months_obs"))


def churn_frame(dim: DataFrame, features: DataFrame) -> DataFrame:
    """Every agent with its label and features; zero where no early activity."""
    return churn_label(dim).join(features, "agent_id", "left").select(
        "agent_id", "churned",
        F.coalesce("fees_0_6", F.lit(0).cast("decimal(18,2)")).alias("fees_0_6"),
        F.coalesce("compromises_0_6", F.lit(0).cast("bigint")).alias("compromises_0_6"),
        F.coalesce("months_obs", F.lit(0).cast("bigint")).alias("months_obs"))


def class_counts(frame: DataFrame) -> dict[int, int]:
    """Agents per class (at most two tiny rows reach the driver)."""
    return {r["churned"]: r["n"] for r in frame.groupBy("churned").agg(F.count(F.lit(1)).alias("n")).collect()}


def training_guard(frame: DataFrame, min_agents: int = MIN_AGENTS) -> DataFrame:
    """One row: agents, classes, and whether the model may be trained."""
    return frame.agg(F.count(F.lit(1)).alias("agents"), F.countDistinct("churned").alias("classes")).select(
        "agents", "classes", ((F.col("agents") >= min_agents) & (F.col("classes") == 2)).alias("trained"))


def is_trainable(counts: dict[int, int], min_agents: int = MIN_AGENTS) -> bool:
    return sum(counts.values()) >= min_agents and len(counts) == 2


def test_quotas(counts: dict[int, int], test_size: float = 0.25) -> dict[int, int]:
    """Test places per class: ceil(n * test_size) shared by largest remainder."""
    n = sum(counts.values())
    total = math.ceil(n * test_size)
    exact = {c: total * k / n for c, k in counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quota.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quota[c]), c))[:left]:
        quota[c] += 1
    return quota


def stratified_split(frame: DataFrame, counts: dict[int, int] | None = None, test_size: float = 0.25,
                     seed: int = 42, bucket_bits: int = SPLIT_BUCKET_BITS) -> DataFrame:
    """Seeded split with exact per-class test quotas, independent of partitioning.

    Agents are ranked within their class by ``xxhash64(seed, agent_id)``.  The
    top bits of the hash form up to 2**bucket_bits ordered buckets; bucket
    sizes (a table of at most 2 * 2**bucket_bits rows) give each bucket's
    starting rank, and ranks inside a bucket are computed in parallel, so no
    class is ever gathered in one task.
    """
    counts = counts if counts is not None else class_counts(frame)
    quota = test_quotas(counts, test_size)
    h = F.xxhash64(F.lit(seed), F.col("agent_id"))
    # Two passes read the hashed ids (bucket sizes, then ranks): checkpoint them once.
    ensure_checkpoint_dir(frame.sparkSession)
    hashed = frame.select("agent_id", "churned", h.alias("_h"),
                          F.shiftright(h, 64 - bucket_bits).alias("_b")).checkpoint(eager=True)
    sizes = hashed.groupBy("churned", "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("churned").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("churned", "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    # The bucket table is bounded by 2 classes x 2**bucket_bits rows.
    ranked = hashed.join(F.broadcast(starts), ["churned", "_b"]).withColumn(
        "_rank", F.col("_start") + F.row_number().over(
            Window.partitionBy("churned", "_b").orderBy("_h", "agent_id")))
    quota_col = F.lit(0)
    for c, q in quota.items():
        quota_col = F.when(F.col("churned") == c, F.lit(q)).otherwise(quota_col)
    return ranked.select("agent_id", "churned",
                         F.when(F.col("_rank") <= quota_col, "test").otherwise("train").alias("part"))


def _assembled(frame: DataFrame) -> DataFrame:
    """``frame`` with its features as one vector, and the label as a number."""
    typed = frame.withColumns({"label": F.col("churned").cast("double")} | {f"_{c}": F.col(c).cast("double") for c in FEATURES})
    return VectorAssembler(inputCols=[f"_{c}" for c in FEATURES], outputCol="features").transform(typed)


def churn_fit(train: DataFrame, c: float = 1.0, max_iter: int = 1000, tol: float = 1e-8) -> LogisticRegressionModel:
    """L2 logistic regression on unscaled features; intercept not penalised.

    Minimises ``C * sum(log-loss) + |w|^2 / 2``.  MLlib minimises
    ``mean(log-loss) + regParam * |w|^2 / 2``, so regParam = 1 / (C * n_train),
    with standardization off so the penalty applies to the raw weights.
    MLlib still conditions the problem internally, so on unscaled euros the
    weights reach about 1e-6 relative error in a few dozen iterations.
    """
    n_train = train.count()
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="binomial",
                            regParam=1.0 / (c * n_train), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=max_iter, tol=tol)
    return lr.fit(_assembled(train))


def model_terms(spark, model: LogisticRegressionModel | None) -> DataFrame:
    """The fitted weights as (term, weight) rows; no rows without a model."""
    rows = [] if model is None else [("intercept", float(model.intercept))] + [
        (name, float(w)) for name, w in zip(FEATURES, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, weight double")


def churn_predict(frame: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """P(churn) for every agent; 0.0 for all when no model was trained."""
    if model is None:
        return frame.select("agent_id", "churned", F.lit(0.0).alias("churn_proba"), *FEATURES)
    return model.transform(_assembled(frame)).select(
        "agent_id", "churned", vector_to_array("probability").getItem(1).alias("churn_proba"), *FEATURES)


def churn_top_k(pred: DataFrame, k: int = 50) -> DataFrame:
    """The k highest probabilities, ties by agent_id, with 1-based rank."""
    top = pred.orderBy(F.desc("churn_proba"), F.asc("agent_id")).limit(k)
    # At most k rows remain, so ranking them in one partition is bounded.
    rank = F.row_number().over(Window.orderBy(F.desc("churn_proba"), F.asc("agent_id")))
    return top.select(rank.cast("int").alias("rank"), "agent_id", "churn_proba", "churned")


def churn_by_department(pred: DataFrame, dim: DataFrame) -> DataFrame:
    """Agents, churned agents and mean risk per department (null included)."""
    return pred.join(dim.select("agent_id", "department"), "agent_id", "left").groupBy("department").agg(
        F.count(F.lit(1)).alias("agents"),
        F.sum("churned").cast("bigint").alias("churned"),
        F.avg("churn_proba").alias("mean_proba"))
