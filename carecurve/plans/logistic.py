"""Class-balanced L2 logistic regression on standardised features.

The objective is ``|b|^2 / 2 + sum_i w_i * logloss_i`` with balanced weights
``w_i = n / (2 * size of y_i's class)`` and an unpenalised intercept; it is
strictly convex, so its optimum is unique.

The default solver is Newton's method on distributed sufficient statistics:
each step is one pass in which every partition returns its gradient and
Hessian terms as (kind, index, value) rows that Spark sums, of the symmetric
Hessian only the upper half; the driver holds one (p + 1) x (p + 1) system. It converges in a handful of passes.

``method="mllib"`` uses Spark's ``LogisticRegression`` instead, which
minimises ``sum w logloss / sum w + regParam |b|^2 / 2``; since the balanced
weights sum to n, ``regParam = 1 / n`` with ``standardization=False`` has the
same optimum (reached by L-BFGS in many more passes).
"""

from __future__ import annotations

from collections.abc import Sequence
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecurve.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])


@dataclass
class LogisticFit:
    coefficients: np.ndarray
    intercept: float
    n: int


def zscores(scaler: dict, features: Sequence[str]) -> F.Column:
    """Array of z-scored features from the ``features`` array column."""
    return F.array(*[(F.col("features")[i] - F.lit(scaler[f][0])) / F.lit(scaler[f][1])
                     for i, f in enumerate(features)])


def _newton_terms(train: DataFrame, scaler: dict, features: Sequence[str], label: str, beta: np.ndarray,
                  w_pos: float, w_neg: float):
    mean = np.array([scaler[f][0] for f in features])
    sd = np.array([scaler[f][1] for f in features])
    k = len(features) + 1
    upper = np.triu_indices(k)

    def run(it):
        for pdf in it:
            if len(pdf) == 0:
                continue
            x = (np.stack(pdf["features"].to_numpy()).astype(float) - mean) / sd
            z = np.hstack([np.ones((len(x), 1)), x])
            y = pdf[label].to_numpy(dtype=float)
            w = np.where(y == 1, w_pos, w_neg)
            eta = z @ beta
            p = 1.0 / (1.0 + np.exp(-eta))
            loss = float(np.sum(w * (np.logaddexp(0.0, eta) - y * eta)))
            grad = z.T @ (w * (p - y))
            hess = (z * (w * p * (1 - p))[:, None]).T @ z
            half = hess[upper]
            kind = np.r_[0, np.ones(k), np.full(len(half), 2)].astype(np.int32)
            idx = np.r_[0, np.arange(k), np.arange(len(half))].astype(np.int32)
            yield pd.DataFrame({"kind": kind, "idx": idx, "value": np.r_[loss, grad, half]})

    rows = (train.select("features", label).mapInPandas(run, "kind int, idx int, value double")
            .groupBy("kind", "idx").agg(F.sum("value").alias("value")).collect())
    loss, grad, half = 0.0, np.zeros(k), np.zeros(len(upper[0]))
    for r in rows:
        if r.kind == 0:
            loss = r.value
        elif r.kind == 1:
            grad[r.idx] = r.value
        else:
            half[r.idx] = r.value
    hess = np.zeros((k, k))
    hess[upper] = half
    return loss, grad, hess + np.triu(hess, 1).T


def _fit_newton(train, scaler, features, label, w_pos, w_neg, n, max_iter=50, tol=1e-10) -> LogisticFit:
    k = len(features) + 1
    penalty = np.eye(k)
    penalty[0, 0] = 0.0
    beta = np.zeros(k)

    def evaluate(b):
        loss, grad, hess = _newton_terms(train, scaler, features, label, b, w_pos, w_neg)
        return loss + 0.5 * float(b[1:] @ b[1:]), grad + penalty @ b, hess + penalty

    obj, grad, hess = evaluate(beta)
    for _ in range(max_iter):
        step = np.linalg.solve(hess, grad)
        scale = 1.0
        while True:
            cand = beta - scale * step
            c_obj, c_grad, c_hess = evaluate(cand)
            if c_obj <= obj + 1e-12 * abs(obj) or scale < 1e-6:
                break
            scale *= 0.5
        beta, obj, grad, hess = cand, c_obj, c_grad, c_hess
        if np.max(np.abs(scale * step)) < tol * max(1.0, np.max(np.abs(beta))):
            break
    return LogisticFit(beta[1:].copy(), float(beta[0]), n)


def fit_balanced_logistic(train: DataFrame, scaler: dict, features: Sequence[str], label: str = "event",
                          min_rows: int = 10, max_iter: int = 1000, tol: float = 1e-12,
                          method: str = "newton") -> LogisticFit | None:
    """Fit on training rows; None with fewer than ``min_rows`` rows or a single class."""
    counts = train.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("long")).alias("pos")).first()
    n, pos = int(counts["n"]), int(counts["pos"] or 0)
    if n < min_rows or pos == 0 or pos == n:
        return None
    w_pos, w_neg = n / (2.0 * pos), n / (2.0 * (n - pos))
    if method == "newton":
        return _fit_newton(train, scaler, features, label, w_pos, w_neg, n)
    data = train.select(array_to_vector(zscores(scaler, features)).alias("x"),
                        F.col(label).cast("double").alias("y"),
                        F.when(F.col(label) == 1, F.lit(w_pos)).otherwise(F.lit(w_neg)).alias("w"))
    lr = LogisticRegression(featuresCol="x", labelCol="y", weightCol="w", regParam=1.0 / n, elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol)
    model = lr.fit(data)
    return LogisticFit(model.coefficients.toArray(), float(model.intercept), n)


def predict_proba(df: DataFrame, scaler: dict, fitted: LogisticFit, features: Sequence[str]) -> DataFrame:
    """Add ``p = 1 / (1 + exp(-(b0 + b.z)))`` as a column expression (no model broadcast needed)."""
    lin = F.lit(fitted.intercept)
    for i, (f, b) in enumerate(zip(features, fitted.coefficients)):
        if b != 0.0:
            lin = lin + F.lit(float(b)) * (F.col("features")[i] - F.lit(scaler[f][0])) / F.lit(scaler[f][1])
    return df.withColumn("p", F.lit(1.0) / (F.lit(1.0) + F.exp(-lin)))
