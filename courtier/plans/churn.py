"""The churn stage: frame, guard, exact split, fit and scores.

The frame has one row per agent; it is checkpointed once to the shared folder
so the guard, the split, the solver's passes and the scoring all reread it
rather than recomputing the deal aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from courtier.operators import churn, marts
from courtier.plans import exports
from courtier.plans import sql_expressions as sx
from courtier.session import ensure_checkpoint_dir, new_run_dir


@dataclass
class ChurnRun:
    frame: DataFrame
    counts: dict[int, int]
    trained: bool
    split: DataFrame | None
    model: LogisticRegressionModel | None
    predictions: DataFrame


def run_churn(dim: DataFrame, agent_month_df: DataFrame, seed: int = 42, window_months: int = 6,
              min_agents: int = churn.MIN_AGENTS, membership_dir: str | None = None) -> ChurnRun:
    """Label, features, guard, split, fit and score every agent.

    With ``membership_dir`` the train/test membership is written there.
    """
    spark = dim.sparkSession
    ensure_checkpoint_dir(spark)
    features = churn.churn_features(churn.early_tenure_filter(agent_month_df, window_months))
    frame = churn.churn_frame(dim, features).checkpoint(eager=True)
    counts = churn.class_counts(frame)
    trained = churn.is_trainable(counts, min_agents)
    split = model = None
    if trained:
        split = churn.stratified_split(frame, counts, seed=seed).checkpoint(eager=True)
        if membership_dir:
            split.write.mode("overwrite").parquet(membership_dir)
        train = frame.join(split.where("part = 'train'").select("agent_id"), "agent_id")
        model = churn.churn_fit(train)
    return ChurnRun(frame, counts, trained, split, model, churn.churn_predict(frame, model))


def churn_run(spark: SparkSession, data_dir: str, **kwargs) -> ChurnRun:
    dim = exports.dim(spark, data_dir)
    return run_churn(dim, marts.agent_month(marts.agent_month_rollup(exports.facts(spark, data_dir)), dim), **kwargs)


CHURN_LABEL_SQL = f"SELECT agent_id, CAST(left_at IS NOT NULL AS INTEGER) AS churned FROM ({sx.DIM_AGENT_SQL})"


def churn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned flag per agent."""
    return churn.churn_label(exports.dim(spark, data_dir))


CHURN_FEATURES_SQL = sx.CHURN_FEATURES_SQL


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early-tenure features of agents with early activity."""
    return churn.churn_features(churn.early_tenure_filter(exports.agent_month_df(spark, data_dir), 6))


CHURN_FRAME_SQL = sx.CHURN_FRAME_SQL


def churn_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every agent with label and zero-filled features."""
    dim = exports.dim(spark, data_dir)
    feats = churn.churn_features(churn.early_tenure_filter(exports.agent_month_df(spark, data_dir), 6))
    return churn.churn_frame(dim, feats)


TRAINING_GUARD_SQL = f"""
SELECT count(*) AS agents, count(DISTINCT churned) AS classes, count(*) >= 200 AND count(DISTINCT churned) = 2 AS trained
FROM ({sx.CHURN_FRAME_SQL})
"""


def training_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the churn model may be trained."""
    return churn.training_guard(churn_frame(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded exact 75/25 split of the churn frame."""
    return churn.stratified_split(churn_frame(spark, data_dir))


def churn_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted weights (intercept and three features); no rows when skipped.

    The training membership is written to a fresh folder under the shared folder.
    """
    run = churn_run(spark, data_dir, membership_dir=f"{new_run_dir(spark, 'churn')}/_churn_membership")
    return churn.model_terms(spark, run.model)


def churn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability per agent, stored as mart_churn_pred with the training membership beside it."""
    out = new_run_dir(spark, "churn")
    run = churn_run(spark, data_dir, membership_dir=f"{out}/_churn_membership")
    run.predictions.write.mode("overwrite").parquet(f"{out}/mart_churn_pred")
    return spark.read.parquet(f"{out}/mart_churn_pred")


def churn_top_k(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The 50 agents most at risk."""
    return churn.churn_top_k(churn_predict(spark, data_dir), k)


def churn_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn counts and mean risk per department."""
    return churn.churn_by_department(churn_predict(spark, data_dir), exports.dim(spark, data_dir))


FILL_ZERO_SQL = f"SELECT * FROM ({sx.CHURN_FRAME_SQL}) WHERE months_obs = 0"


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn-frame agents without early activity, whose three features are the zero fill."""
    dim = exports.dim(spark, data_dir)
    feats = churn.churn_features(churn.early_tenure_filter(exports.agent_month_df(spark, data_dir), 6))
    with_flag = churn.churn_label(dim).join(feats.select("agent_id", "months_obs").withColumnRenamed(
        "months_obs", "_seen"), "agent_id", "left")
    filled = with_flag.where("_seen IS NULL").select("agent_id")
    return churn.churn_frame(dim, feats).join(filled, "agent_id")
