"""Brute-force, in-memory reference implementations of the statistics and models under test."""

from __future__ import annotations

import numpy as np


def roc_auc(target, score) -> float:
    target = np.asarray(target)
    score = np.asarray(score)
    pairwise_diffs = np.subtract.outer(score[target == 1], score[target == 0])
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def average_precision(target, score) -> float:
    target, score = np.asarray(target), np.asarray(score)
    return np.mean([target[score >= cutoff].mean() for cutoff in score[target == 1]])


def compute_ecdf_gaps(a, b) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of two samples and the absolute ECDF difference at each value."""
    a, b, values = np.asarray(a), np.asarray(b), np.union1d(a, b)
    return values, np.array([abs((a <= x).mean() - (b <= x).mean()) for x in values])


def kolmogorov_smirnov(a, b) -> float:
    return compute_ecdf_gaps(a, b)[1].max()


def wasserstein(a, b) -> float:
    values, gaps = compute_ecdf_gaps(a, b)
    return np.diff(values) @ gaps[:-1]


def scaled_distance(a, b) -> float:
    return wasserstein(a, b) / max(np.std(a), 0.001)


def count_categories(a, b) -> np.ndarray:
    """Return a contingency table of category counts, with one row per sample."""
    return np.array(
        [np.equal.outer(np.asarray(s), np.union1d(a, b)).sum(0) for s in (a, b)]
    )


def chi_square_p_value(a, b) -> float:
    """Compute Pearson's chi-square p-value for two samples by integrating the chi density."""
    counts = count_categories(a, b)
    expected = np.outer(counts.sum(1), counts.sum(0)) / counts.sum()
    chi = np.linspace(0, 20, 2_000_001)[1:]
    density = chi ** (counts.shape[1] - 2) * np.exp(-(chi**2) / 2)
    return (
        density[chi**2 > ((counts - expected) ** 2 / expected).sum()].sum()
        / density.sum()
    )


def jensen_shannon(a, b) -> float:
    p, q = (counts / counts.sum() for counts in count_categories(a, b))
    entropy = [-(s[s > 0] * np.log(s[s > 0])).sum() for s in (p, q, (p + q) / 2)]
    return np.sqrt(entropy[2] - (entropy[0] + entropy[1]) / 2)


def sigmoid(logit):
    return (1 + np.tanh(logit / 2)) / 2


class ReferenceLogisticRegression:
    """Class-balanced L2 logistic regression on standardised features, fitted by Newton's method."""

    def __init__(self, features, target):
        features = np.asarray(features, float)
        target = np.asarray(target)
        self.mean = features.mean(0)
        self.deviation = np.where(np.ptp(features, axis=0) == 0, 1, features.std(0))
        design_matrix = self._inputs(features)
        weight = len(target) / (2 * np.bincount(target))[target]
        penalty = np.diag([1.0] * features.shape[1] + [0.0])
        self.terms = np.zeros(len(penalty))
        step = np.inf
        while np.abs(step).max() > 1e-10:
            p = sigmoid(design_matrix @ self.terms)
            gradient = design_matrix.T @ (weight * (p - target)) + penalty @ self.terms
            hessian = (design_matrix.T * weight * p * (1 - p)) @ design_matrix + penalty
            step = np.linalg.solve(hessian, gradient)
            self.terms -= step

    def score(self, features) -> np.ndarray:
        return sigmoid(self._inputs(np.asarray(features, float)) @ self.terms)

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [(features - self.mean) / self.deviation, np.ones(len(features))]
        )


def tree_margin(nodes: list[dict], applicant: dict) -> float:
    """Sum the leaf values for `applicant` across the stored trees."""
    nodes_by_id = {(node["tree_no"], node["node_no"]): node for node in nodes}
    margin = 0.0
    for node in (node for node in nodes if node["node_no"] == 1):
        while node["feature"] != "leaf":
            child_offset = 0 if applicant[node["feature"]] < node["node_value"] else 1
            node = nodes_by_id[node["tree_no"], 2 * node["node_no"] + child_offset]
        margin += node["node_value"]
    return margin


def boosted_margin(
    features,
    target,
    n_trees: int,
    max_depth: int,
    learning_rate: float,
    min_child_weight: float,
):
    """Return the training rows' log-odds after Newton boosting with exact greedy split finding."""
    features, target = np.asarray(features), np.asarray(target)
    weight = np.where(target == 1, (target == 0).sum() / target.sum(), 1)

    def build_leaf_masks(
        mask: np.ndarray, g: np.ndarray, h: np.ndarray, remaining_depth: int
    ) -> list[np.ndarray]:
        candidates = [[mask]]
        for column in features.T if remaining_depth else []:
            for threshold in np.unique(column[mask]):
                children = [mask & (column <= threshold), mask & (column > threshold)]
                if min(h[child].sum() for child in children) >= min_child_weight:
                    candidates.append(children)
        best_split = max(
            candidates,
            key=lambda split: sum(g[s].sum() ** 2 / (h[s].sum() + 1) for s in split),
        )
        if len(best_split) == 1:
            return best_split
        return [
            leaf
            for child in best_split
            for leaf in build_leaf_masks(child, g, h, remaining_depth - 1)
        ]

    margin = np.zeros(len(target))
    for _ in range(n_trees):
        p = sigmoid(margin)
        g, h = weight * (p - target), weight * p * (1 - p)
        for leaf in build_leaf_masks(np.ones(len(target), bool), g, h, max_depth):
            margin[leaf] -= learning_rate * g[leaf].sum() / (h[leaf].sum() + 1)
    return margin
