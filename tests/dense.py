"""Reference implementations of the regressors, using dense matrices with one-hot encoded tickers."""

import numpy as np
import pandas as pd


def build_design_matrix(train_df: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    """Standardise the feature lists in ``df.x`` and one-hot encode every string column, both fitted on ``train_df``."""
    train_features = np.vstack(train_df.x)
    scale = np.where(np.ptp(train_features, axis=0) > 0, train_features.std(axis=0), 1)
    string_cols = [
        name
        for name in train_df.columns
        if any(isinstance(value, str) for value in train_df[name])
    ]
    indicators = [
        df[name].to_numpy()[:, None] == np.unique(train_df[name].dropna())
        for name in string_cols
    ]
    return np.hstack(
        [(np.vstack(df.x) - train_features.mean(axis=0)) / scale, *indicators]
    )


def predict_linear(train_df: pd.DataFrame, df: pd.DataFrame, solver) -> np.ndarray:
    features = build_design_matrix(train_df, train_df)
    target = train_df.actual.to_numpy()
    weights = solver(features - features.mean(axis=0), target - target.mean())
    return (
        build_design_matrix(train_df, df) - features.mean(axis=0)
    ) @ weights + target.mean()


def solve_least_squares(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(features, target, rcond=1e-9)[0]


def solve_ridge(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.linalg.solve(
        features.T @ features + np.eye(features.shape[1]), features.T @ target
    )


def solve_lasso(
    features: np.ndarray, target: np.ndarray, alpha: float = 1.0
) -> np.ndarray:
    """Fit lasso weights by coordinate descent."""
    gram = features.T @ features / len(target)
    xty = features.T @ target / len(target)
    weights = np.zeros(features.shape[1])
    while True:
        prev_weights = weights.copy()
        for j in np.flatnonzero(gram.diagonal() > 1e-12):
            residual_corr = xty[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = (
                np.sign(residual_corr) * max(abs(residual_corr) - alpha, 0) / gram[j, j]
            )
        if np.abs(weights - prev_weights).max() < 1e-10:
            return weights


def squared_distances(train_df: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    train_features = build_design_matrix(train_df, train_df)
    return np.array(
        [
            ((train_features - row) ** 2).sum(axis=1)
            for row in build_design_matrix(train_df, df)
        ]
    )


def nearest(train_df: pd.DataFrame, df: pd.DataFrame, k: int = 5) -> np.ndarray:
    """Return the positions in ``train_df`` of each row's ``k`` nearest neighbours."""
    ids = train_df.entry_id.to_numpy()
    return np.array(
        [
            np.lexsort((ids, distances.round(11)))[:k]
            for distances in squared_distances(train_df, df)
        ]
    )


def fit_predict_tree(
    features: np.ndarray,
    target: np.ndarray,
    depth: int,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Fit a regression tree by exhaustive split search and return its fitted values."""
    weights = np.ones(len(target)) if weights is None else weights
    fitted = np.full(len(target), np.average(target, weights=weights))
    splits = [
        column <= threshold
        for column in features.T
        for threshold in np.unique(column)[:-1]
    ]
    if depth and splits:
        best_split = max(
            splits,
            key=lambda left: sum(
                (weights[s] @ target[s]) ** 2 / weights[s].sum() for s in (left, ~left)
            ),
        )
        for mask in (best_split, ~best_split):
            fitted[mask] = fit_predict_tree(
                features[mask], target[mask], depth - 1, weights[mask]
            )
    return fitted
