"""Many penalized logistic regressions fitted at once, as Spark aggregations.

Walk-forward backtests and cross-validated penalty paths need hundreds of
small fits. Instead of one MLlib job chain per fit, every fit becomes a
``model_id`` and each training row is assigned to the models whose training
set contains it. One Newton (or proximal Newton) iteration is then a single
Spark job: the current coefficients of all models are broadcast, every row
contributes its gradient and Hessian terms, and ``groupBy(model_id)`` sums
them with map-side partial aggregation. Only the per-model sums (a few dozen
numbers each) reach the driver, where the small linear systems are solved.

Features are used on their raw scale. Standardizing a feature by ``sd`` and
penalizing its standardized coefficient is the same as penalizing
``(beta * sd)^2`` on the raw scale, so each model carries its own penalty
scales and no per-row rescaling is needed; the intercept is never penalized.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_ITER = 100
TOL = 1e-10


def model_stats(rows: DataFrame, features: list[str], label: str, model_col: str = "model_id") -> pd.DataFrame:
    """Per-model row counts, class counts, feature means and population deviations."""
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == 1).alias("n1"),
        F.count_if(F.col(label) == 0).alias("n0"),
    ]
    for j, c in enumerate(features):
        aggs += [F.avg(c).alias(f"mean_{j}"), F.stddev_pop(c).alias(f"sd_{j}")]
    return rows.groupBy(model_col).agg(*aggs).toPandas().sort_values(model_col).reset_index(drop=True)


def _sigmoid(eta):
    return 1.0 / (1.0 + F.exp(-eta))


def _params_frame(spark, params: pd.DataFrame, beta: np.ndarray, model_col: str) -> DataFrame:
    p = beta.shape[1]
    data = {model_col: params[model_col].astype("int64").to_numpy()}
    data["_w0"] = params["w0"].astype(float).to_numpy()
    data["_w1"] = params["w1"].astype(float).to_numpy()
    for j in range(p):
        data[f"_b{j}"] = beta[:, j].astype(float)
    pdf = pd.DataFrame(data)
    schema = T.StructType(
        [T.StructField(model_col, T.LongType(), False)]
        + [T.StructField(c, T.DoubleType(), False) for c in pdf.columns if c != model_col]
    )
    return spark.createDataFrame(pdf, schema)


def _sums(rows: DataFrame, features: list[str], label: str, params: pd.DataFrame,
          beta: np.ndarray, model_col: str, need_hessian: bool = True) -> pd.DataFrame:
    """One Spark job: per-model weighted loss, gradient and Hessian at ``beta``."""
    spark = rows.sparkSession
    coef = _params_frame(spark, params, beta, model_col)
    joined = rows.join(F.broadcast(coef), model_col)
    eta = F.col("_b0")
    for j, c in enumerate(features, start=1):
        eta = eta + F.col(f"_b{j}") * F.col(c).cast("double")
    y = F.col(label).cast("double")
    w = F.when(y == 1.0, F.col("_w1")).otherwise(F.col("_w0"))
    prepared = joined.select(
        model_col,
        *[F.col(c).cast("double").alias(c) for c in features],
        y.alias("_y"),
        w.alias("_w"),
        eta.alias("_eta"),
    ).withColumn("_p", _sigmoid(F.col("_eta")))
    xs = [F.lit(1.0)] + [F.col(c) for c in features]
    resid = F.col("_w") * (F.col("_p") - F.col("_y"))
    curv = F.col("_w") * F.col("_p") * (1.0 - F.col("_p"))
    # log(1 + exp(eta)) - y * eta, written to stay finite for large |eta|
    softplus = F.greatest(F.col("_eta"), F.lit(0.0)) + F.log1p(F.exp(-F.abs(F.col("_eta"))))
    loss = F.col("_w") * (softplus - F.col("_y") * F.col("_eta"))
    aggs = [F.sum(loss).alias("loss")]
    aggs += [F.sum(resid * x).alias(f"g{j}") for j, x in enumerate(xs)]
    if need_hessian:
        for j in range(len(xs)):
            for k in range(j, len(xs)):
                aggs.append(F.sum(curv * xs[j] * xs[k]).alias(f"h{j}_{k}"))
    return prepared.groupBy(model_col).agg(*aggs).toPandas()


def fit_ridge_batch(
    rows: DataFrame,
    features: list[str],
    label: str,
    params: pd.DataFrame,
    model_col: str = "model_id",
    max_iter: int = MAX_ITER,
    tol: float = TOL,
    start: np.ndarray | None = None,
    fixed: np.ndarray | None = None,
) -> pd.DataFrame:
    """Fit ``min 0.5 * lam * sum((beta_j * scale_j)^2) + sum_i w_i * logloss_i`` for every model.

    ``start`` gives initial coefficients (models x (1 + features)); ``fixed``
    is a boolean mask of the same shape marking coefficients held at their
    start value (used for profile likelihoods).

    ``params`` has one row per model: ``model_col``, ``lam``, class weights
    ``w0``/``w1`` and ``scale_0..scale_{p-1}`` (the deviations used for the
    penalty). Returns ``model_col``, raw-scale ``b0..bp`` (``b0`` the
    intercept), ``iterations`` and ``converged``. Newton steps are halved
    whenever they would increase the objective.
    """
    params = params.sort_values(model_col).reset_index(drop=True)
    m, p = len(params), len(features) + 1
    beta = np.zeros((m, p)) if start is None else np.array(start, dtype=float).copy()
    free = np.ones((m, p), dtype=bool) if fixed is None else ~np.asarray(fixed, dtype=bool)
    pen = np.zeros((m, p))
    for j in range(1, p):
        pen[:, j] = params["lam"].to_numpy() * params[f"scale_{j - 1}"].to_numpy() ** 2
    prev_obj = np.full(m, np.inf)
    prev_beta = beta.copy()
    done = np.zeros(m, dtype=bool)
    iterations = np.zeros(m, dtype=int)
    ids = params[model_col].to_numpy()
    for _ in range(max_iter):
        sums = _sums(rows, features, label, params, beta, model_col).set_index(model_col)
        sums = sums.reindex(ids).fillna(0.0)
        for i in range(m):
            if done[i]:
                continue
            obj = sums["loss"].iloc[i] + 0.5 * float(np.sum(pen[i] * beta[i] ** 2))
            worse = not np.isfinite(obj) or obj > prev_obj[i] * (1 + 1e-12) + 1e-300
            if worse and np.isfinite(prev_obj[i]):
                beta[i] = prev_beta[i] + 0.5 * (beta[i] - prev_beta[i])
                iterations[i] += 1
                if np.max(np.abs(beta[i] - prev_beta[i])) <= tol * (1 + np.max(np.abs(beta[i]))):
                    beta[i] = prev_beta[i]
                    done[i] = True
                continue
            g = np.array([sums[f"g{j}"].iloc[i] for j in range(p)]) + pen[i] * beta[i]
            h = np.zeros((p, p))
            for j in range(p):
                for k in range(j, p):
                    h[j, k] = h[k, j] = sums[f"h{j}_{k}"].iloc[i]
            h += np.diag(pen[i])
            step = np.zeros(p)
            f = free[i]
            step[f] = np.linalg.lstsq(h[np.ix_(f, f)], -g[f], rcond=None)[0]
            prev_obj[i], prev_beta[i] = obj, beta[i].copy()
            beta[i] = beta[i] + step
            iterations[i] += 1
            if np.max(np.abs(step)) <= tol * (1 + np.max(np.abs(beta[i]))):
                done[i] = True
        if done.all():
            break
    out = pd.DataFrame({model_col: ids})
    for j in range(p):
        out[f"b{j}"] = beta[:, j]
    out["iterations"] = iterations
    out["converged"] = done
    return out


def hessian_at(rows: DataFrame, features: list[str], label: str, params: pd.DataFrame,
               coefs: pd.DataFrame, model_col: str = "model_id") -> pd.DataFrame:
    """Loss, gradient and Hessian sums of each model at its fitted coefficients (one job), in model order."""
    p = len(features) + 1
    params = params.sort_values(model_col).reset_index(drop=True)
    beta = coefs.set_index(model_col).loc[params[model_col], [f"b{j}" for j in range(p)]].to_numpy()
    sums = _sums(rows, features, label, params, beta, model_col).set_index(model_col)
    return sums.reindex(params[model_col])


def score_rows(rows: DataFrame, features: list[str], coefs: pd.DataFrame,
               model_col: str = "model_id", out: str = "prob_1") -> DataFrame:
    """Add the fitted positive-class probability of each row's model (broadcast coefficients)."""
    spark = rows.sparkSession
    p = len(features) + 1
    pdf = coefs[[model_col] + [f"b{j}" for j in range(p)]].copy()
    pdf[model_col] = pdf[model_col].astype("int64")
    schema = T.StructType(
        [T.StructField(model_col, T.LongType(), False)]
        + [T.StructField(f"_b{j}", T.DoubleType(), False) for j in range(p)]
    )
    coef = spark.createDataFrame(pdf.rename(columns={f"b{j}": f"_b{j}" for j in range(p)}), schema)
    eta = F.col("_b0")
    for j, c in enumerate(features, start=1):
        eta = eta + F.col(f"_b{j}") * F.col(c).cast("double")
    scored = rows.join(F.broadcast(coef), model_col).withColumn(out, _sigmoid(eta))
    return scored.drop(*[f"_b{j}" for j in range(p)])


def standardized_coefficients(coefs: pd.DataFrame, stats: pd.DataFrame, features: list[str],
                              model_col: str = "model_id") -> pd.DataFrame:
    """Convert raw-scale coefficients to the scale of z-scored features (sd 0 counts as 1)."""
    merged = coefs.merge(stats, on=model_col)
    out = pd.DataFrame({model_col: merged[model_col]})
    intercept = merged["b0"].copy()
    for j, c in enumerate(features):
        sd = merged[f"sd_{j}"].where(merged[f"sd_{j}"] > 0, 1.0)
        out[c] = merged[f"b{j + 1}"] * sd
        intercept = intercept + merged[f"b{j + 1}"] * merged[f"mean_{j}"]
    out["intercept"] = intercept
    return out
