"""Brute-force NumPy and pandas reference implementations of model metrics and preprocessing."""

import numpy as np
import pandas as pd

from creditloom.features.training import FEATURES


def pairwise_auc(scores: pd.DataFrame) -> float:
    """Return the fraction of (bad, good) loan pairs ranked correctly, counting ties as half."""
    bad_scores, good_scores = (
        scores.probability[scores.status == label].to_numpy() for label in (1, 0)
    )
    return np.mean(np.sign(bad_scores[:, None] - good_scores[None, :])) / 2 + 0.5


def log_loss(labels, probabilities) -> float:
    """Return the mean log loss, using the natural logarithm."""
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


def numeric_features(loans: pd.DataFrame) -> pd.DataFrame:
    """Return the 27 features as floats, with gender encoded as 1 for female."""
    return loans.assign(gender=loans.gender == "f")[list(FEATURES)].astype(float)


def standardised_features(loans: pd.DataFrame) -> pd.DataFrame:
    """Return the features as z-scores, using 0 for missing values and constant columns."""
    features = numeric_features(loans)
    return ((features - features.mean()) / features.std(ddof=0)).fillna(0)
