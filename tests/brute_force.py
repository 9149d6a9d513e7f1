"""Single-process reference implementations of the model fits, using dense arrays."""

import numpy as np


def sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)


def log_loss(probability, label):
    return -np.mean(np.log(np.where(label == 1, probability, 1 - probability)))


def bisect_intercept(margin, n_rows, n_true, variance=1.0):
    low, high = -100.0, 100.0
    for _ in range(60):
        middle = (low + high) / 2
        too_low = np.sum(n_true - n_rows * sigmoid(margin + middle)) > middle / variance
        low, high = (middle, high) if too_low else (low, middle)
    return middle


def fit_ridge_logit(x, y, offset=0.0, penalty=0.0):
    coefficients = np.zeros(x.shape[1])
    for _ in range(80):
        p = sigmoid(offset + x @ coefficients)
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + penalty * np.eye(x.shape[1])
        coefficients += 0.5 * np.linalg.solve(
            hessian, x.T @ (y - p) - penalty * coefficients
        )
    return coefficients


def compute_gee_step(x, y, clusters, coefficients, correlation):
    """Return the Newton step, naive and robust standard errors and Pearson residual correlation."""
    p = sigmoid(x @ coefficients)
    std = np.sqrt(p * (1 - p))
    pearson_residuals = (y - p) / std
    scores, information, cross_products = [], 0.0, []
    for rows in clusters:
        off_diagonal = 1 - np.eye(len(rows))
        covariance = np.outer(std[rows], std[rows]) * (
            1 - off_diagonal * (1 - correlation)
        )
        jacobian = x[rows] * std[rows, None] ** 2
        scores.append(jacobian.T @ np.linalg.solve(covariance, (y - p)[rows]))
        information += jacobian.T @ np.linalg.solve(covariance, jacobian)
        cross_products.append(
            np.outer(pearson_residuals[rows], pearson_residuals[rows])[
                off_diagonal == 1
            ]
        )
    scores = np.array(scores)
    naive_cov = np.linalg.inv(information)
    std_errors = np.sqrt(np.diag(naive_cov)), np.sqrt(
        np.diag(naive_cov @ scores.T @ scores @ naive_cov)
    )
    return (
        naive_cov @ scores.sum(0),
        *std_errors,
        np.concatenate(cross_products).mean() / np.mean(pearson_residuals**2),
    )
