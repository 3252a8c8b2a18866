"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import numpy as np

from ledgerscore.queries import customers_sql
from ledgerscore.schema import RFM
from tests.comparison import run_sql


def pairwise_auc(labels, probabilities):
    labels = np.asarray(labels)
    probabilities = np.asarray(probabilities)
    positives = probabilities[labels == 1][:, None]
    negatives = probabilities[labels == 0][None, :]
    return float(np.mean((positives > negatives) + 0.5 * (positives == negatives)))


def compute_rfm_points(data_dir):
    """Return a pandas DataFrame of recency, frequency and monetary value, indexed by customer."""
    return (
        run_sql(customers_sql.CUSTOMER_RFM, data_dir)
        .to_pandas()
        .set_index("customer_id")[list(RFM)]
        .astype(float)
    )


def z_scores(df):
    return (df - df.mean()) / df.std(ddof=0).replace(0, 1)


def squared_distances(points, centroids):
    return (
        (np.asarray(points)[:, None, :] - np.asarray(centroids)[None, :, :]) ** 2
    ).sum(axis=2)


def run_lloyd_kmeans(points, centroids):
    """Run Lloyd's algorithm to convergence and return each point's cluster assignment."""
    points = np.asarray(points)
    centroids = np.array(centroids)
    assignments = None
    while True:
        nearest = squared_distances(points, centroids).argmin(axis=1)
        if assignments is not None and (nearest == assignments).all():
            return assignments
        assignments = nearest
        for cluster in set(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)


def logistic_objective(features, labels, weights, intercept, penalty):
    log_odds = features @ weights + intercept
    penalty_term = np.abs(weights).sum() if penalty == "l1" else weights @ weights / 2
    return float((np.logaddexp(0, log_odds) - labels * log_odds).sum() + penalty_term)


def minimise_logistic_objective(features, labels, penalty, n_iterations=400):
    """Return the objective reached by coordinate descent, minimising a quadratic upper bound at each step."""
    design_matrix = np.column_stack(
        [features - features.mean(axis=0), np.ones(len(features))]
    )
    weights = np.zeros(design_matrix.shape[1])
    log_odds = np.zeros(len(features))
    for _ in range(n_iterations):
        for j, column in enumerate(design_matrix.T):
            curvature = column @ column / 4
            if curvature == 0:
                continue
            numerator = curvature * weights[j] - column @ (
                1 / (1 + np.exp(-log_odds)) - labels
            )
            if j == len(weights) - 1:
                new_weight = numerator / curvature
            elif penalty == "l1":
                new_weight = np.sign(numerator) * max(abs(numerator) - 1, 0) / curvature
            else:
                new_weight = numerator / (curvature + 1)
            log_odds += (new_weight - weights[j]) * column
            weights[j] = new_weight
    return logistic_objective(
        design_matrix[:, :-1], labels, weights[:-1], weights[-1], penalty
    )
