"""Churn split, guard and fit against independent computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtier.operators import churn
from courtier.plans import churn as churn_plans


def frame_of(spark, n_keep, n_churn, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n_keep + n_churn):
        rows.append((f"A{i:05d}", 1 if i >= n_keep else 0, float(rng.integers(0, 30000)), int(rng.integers(0, 9)),
                     int(rng.integers(0, 7))))
    return spark.createDataFrame(rows, "agent_id string, churned int, fees_0_6 double, compromises_0_6 bigint, "
                                       "months_obs bigint").withColumn("fees_0_6", F.col("fees_0_6").cast("decimal(18,2)"))


def test_quotas_largest_remainder():
    assert churn.test_quotas({0: 160, 1: 40}) == {0: 40, 1: 10}
    q = churn.test_quotas({0: 7, 1: 3})
    assert sum(q.values()) == 3 and q == {0: 2, 1: 1}


def test_split_exact_and_partition_independent(spark):
    frame = frame_of(spark, 160, 40)
    a = {r["agent_id"]: r["part"] for r in churn.stratified_split(frame).collect()}
    b = {r["agent_id"]: r["part"] for r in churn.stratified_split(frame.repartition(5).orderBy(F.rand(7))).collect()}
    assert a == b
    test = [k for k, v in a.items() if v == "test"]
    labels = {r["agent_id"]: r["churned"] for r in frame.collect()}
    assert sum(1 for k in test if labels[k] == 0) == 40
    assert sum(1 for k in test if labels[k] == 1) == 10
    other = {r["agent_id"]: r["part"] for r in churn.stratified_split(frame, seed=7).collect()}
    assert other != a


@pytest.mark.parametrize("keep,churned,trained", [(150, 49, False), (200, 0, False), (150, 50, True)])
def test_guard(spark, keep, churned, trained):
    frame = frame_of(spark, keep, churned)
    row = churn.training_guard(frame).first()
    assert row["trained"] is trained
    assert churn.is_trainable(churn.class_counts(frame)) is trained


def newton(x, y, c=1.0, iters=100):
    """Minimise C * sum(log-loss) + |w|^2 / 2 (intercept unpenalised) by Newton steps."""
    xb = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(xb.shape[1])
    pen = np.eye(xb.shape[1]) / c
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-xb @ beta))
        grad = xb.T @ (p - y) + pen @ beta
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + pen
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return beta


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fit_matches_newton_on_exports(spark, data_root, folder):
    import os
    sf01 = os.path.join(data_root, folder)
    run = churn_plans.churn_run(spark, sf01)
    assert run.trained and run.model is not None
    train = run.frame.join(run.split.where("part = 'train'").select("agent_id"), "agent_id").collect()
    x = np.array([[float(r["fees_0_6"]), float(r["compromises_0_6"]), float(r["months_obs"])] for r in train])
    y = np.array([float(r["churned"]) for r in train])
    beta = newton(x, y)
    got = np.array([run.model.intercept, *run.model.coefficients.toArray()])
    assert np.allclose(got, beta, rtol=1e-4, atol=1e-8), (got, beta)
    pred = {r["agent_id"]: r["churn_proba"] for r in run.predictions.collect()}
    rows = run.frame.collect()
    xa = np.array([[1.0, float(r["fees_0_6"]), float(r["compromises_0_6"]), float(r["months_obs"])] for r in rows])
    want = 1.0 / (1.0 + np.exp(-xa @ beta))
    assert np.allclose([pred[r["agent_id"]] for r in rows], want, rtol=1e-4)
    parts = run.split.groupBy("churned", "part").count().collect()
    n = {(r["churned"], r["part"]): r["count"] for r in parts}
    counts = churn.class_counts(run.frame)
    quota = churn.test_quotas(counts)
    assert all(n.get((c, "test"), 0) == q for c, q in quota.items())


def test_top_k_order_and_department_means(spark, sf01):
    pred = churn_plans.churn_predict(spark, sf01)
    top = churn.churn_top_k(pred, 200).collect()
    probs = sorted(((-r["churn_proba"], r["agent_id"]) for r in pred.collect()))[:200]
    assert [r["agent_id"] for r in top] == [a for _, a in probs]
    assert [r["rank"] for r in top] == list(range(1, 201))
    by_dep = churn_plans.churn_by_department(spark, sf01).collect()
    assert sum(r["agents"] for r in by_dep) == pred.count()
