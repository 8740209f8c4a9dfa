"""Shared helpers for testing trained models."""

import pandas as pd

from duebook.model.classifiers import GradientBoosting, LogisticBaseline, RandomForest

# Small models for testing job outputs, where model quality is irrelevant.
TINY_BOOSTING = GradientBoosting(max_trees=2, max_depth=3)
TINY_CANDIDATES = (
    LogisticBaseline(max_iterations=3),
    RandomForest(trees=4, max_depth=2),
    TINY_BOOSTING,
)


def pairwise_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC by comparing every positive with every negative, counting ties as half."""
    values = scores.to_numpy(dtype=float)
    score_diffs = values[labels == 1][:, None] - values[labels == 0][None, :]
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2
