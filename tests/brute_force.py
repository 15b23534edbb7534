"""Brute-force reference implementations of the library's optimised algorithms."""

from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd

from staycourse.plans.common_sql import HOLDOUT, TRAIN
from staycourse.plans.preparation_sql import ENCODING_CTES
from staycourse.schema import OUTCOMES
from tests.helpers import query_duckdb, pairwise_roc_auc


def load_model_matrices(data_dir: str) -> tuple[pd.DataFrame, np.ndarray, pd.DataFrame]:
    """Return the training matrix, its labels and the holdout matrix, by record ID and feature."""
    long_pdf = query_duckdb(
        f"{ENCODING_CTES} SELECT * FROM matrix", data_dir
    ).to_pandas()
    wide_pdf = long_pdf.pivot(
        index=["dataset", "record_id"], columns="encoded_feature", values="z"
    )
    outcomes = query_duckdb(f"SELECT outcome FROM {TRAIN} ORDER BY record_id", data_dir)
    labels = np.array(
        [OUTCOMES.index(name) for name in outcomes["outcome"].to_pylist()]
    )
    return wide_pdf.loc["train"], labels, wide_pdf.loc["holdout"]


def auc_gain_over_baseline(
    scores: pd.DataFrame, data_dir: str, relation: str = HOLDOUT
) -> float:
    """Return the scores' dropout ROC AUC minus that of ranking by lowest approval rate."""
    truth = query_duckdb(
        f"SELECT record_id, outcome, approval_rate FROM {relation}", data_dir
    )
    labelled = scores[["record_id", "p_dropout"]].merge(truth.to_pandas())
    labelled = labelled[labelled["outcome"].isin(OUTCOMES)]
    y_true = labelled["outcome"] == "Dropout"
    baseline = -labelled["approval_rate"].fillna(0)
    return pairwise_roc_auc(labelled["p_dropout"], y_true) - pairwise_roc_auc(
        baseline, y_true
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_logistic_newton(
    features: np.ndarray, labels: np.ndarray, c: float
) -> np.ndarray:
    """Fit per-outcome coefficients by Newton's method; the centred intercept comes last."""
    x = np.column_stack([features, np.ones(len(features))])
    weight = c * len(labels) / (3 * np.bincount(labels)[labels])
    penalty = np.r_[np.ones(x.shape[1] - 1), 0]
    beta = np.zeros((3, x.shape[1]))
    for step_size in [0.3] * 10 + [1.0] * 30:
        p = softmax(x @ beta.T)
        gradient = ((p - np.eye(3)[labels]) * weight[:, None]).T @ x + beta * penalty
        blocks = [
            [x.T * (weight * p[:, a] * ((a == b) - p[:, b])) @ x for b in range(3)]
            for a in range(3)
        ]
        hessian = np.block(blocks) + np.diag(np.tile(penalty + 1e-9, 3))
        beta -= step_size * np.linalg.solve(hessian, gradient.ravel()).reshape(
            beta.shape
        )
    assert np.abs(gradient).max() < 1e-7
    beta[:, -1] -= beta[:, -1].mean()
    return beta


def get_split_feature(node: dict) -> str:
    if node["code"] is None:
        return f"numeric__{node['feature']}"
    return f"categorical__{node['feature']}_{node['code']}"


def tree_expected_value(
    nodes: list[dict], record: dict, known=None, node_index: int = 0
) -> float:
    """Return a tree's expected dropout probability given the ``known`` features (default: all)."""
    node = nodes[node_index]
    if node["feature"] is None:
        return node["p_dropout"]
    children = node["left_child"], node["right_child"]
    if known is not None and get_split_feature(node) not in known:
        weighted = (
            nodes[c]["cover"] * tree_expected_value(nodes, record, known, c)
            for c in children
        )
        return sum(weighted) / node["cover"]
    value = record[node["feature"]]
    if value is None:
        go_left = node["null_left"]
    else:
        go_left = (
            value <= node["threshold"]
            if node["code"] is None
            else value != node["code"]
        )
    return tree_expected_value(nodes, record, known, children[not go_left])


def shapley_by_coalitions(nodes: list[dict], record: dict) -> dict[str, float]:
    """Compute a stored tree's exact Shapley values by enumerating all feature coalitions."""
    features = sorted({get_split_feature(node) for node in nodes if node["feature"]})
    n = len(features)
    coalition_values = {
        frozenset(coalition): tree_expected_value(nodes, record, coalition)
        for size in range(n + 1)
        for coalition in combinations(features, size)
    }
    shap_values = dict.fromkeys(features, 0.0)
    for coalition, value in coalition_values.items():
        for feature in set(features) - coalition:
            weight = (
                factorial(len(coalition))
                * factorial(n - len(coalition) - 1)
                / factorial(n)
            )
            shap_values[feature] += weight * (
                coalition_values[coalition | {feature}] - value
            )
    return shap_values


def knn_mutual_information(points: np.ndarray, labels: np.ndarray) -> float:
    """Estimate k-NN mutual information from all pairwise distances; points may be big integers."""
    class_sizes = np.bincount(labels)
    points = points[class_sizes[labels] > 1]
    labels = labels[class_sizes[labels] > 1]
    harmonic = np.r_[np.nan, 0, np.cumsum(1 / np.arange(1, len(points) + 1))]
    terms = []
    for point, label in zip(points, labels):
        distances = abs(points - point)
        k = min(3, class_sizes[label] - 1)
        n_within_radius = np.count_nonzero(
            distances < np.sort(distances[labels == label])[k]
        )
        terms.append(
            harmonic[k] - harmonic[class_sizes[label]] - harmonic[n_within_radius]
        )
    return max(0.0, harmonic[len(points)] + np.mean(terms))
