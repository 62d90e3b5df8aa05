"""A generative label model that turns votes from noisy, correlated labeling functions into probabilistic labels.

The true class is latent. Given the class, each labeling function (LF) fires with a probability that
also depends on one other LF, its parent in a dependency tree (Friedman, Geiger and Goldszmidt,
"Bayesian Network Classifiers", 1997). This avoids double-counting correlated LFs. The model is fitted
to document counts per vote pattern: the tree is learned from the initial labels, and the probabilities
by expectation-maximization (EM).
"""

from dataclasses import dataclass

import numpy as np

from weirgate.llm.learning import sigmoid

_SMOOTHING = 0.5
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class LabelModel:
    prior: float
    """Prior probability of class 1."""
    parents: np.ndarray
    """Index of each LF's parent, or -1 for a root."""
    rates: np.ndarray
    """Firing probabilities, indexed by class, whether the parent fired, and LF."""
    accuracies: np.ndarray
    """Probability that each LF is correct when it fires."""
    correlations: np.ndarray
    """Pairwise LF correlations after controlling for the class."""

    def log_joint(self, fired: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each vote pattern with class 0 and with class 1."""
        rates = np.where(
            _parent_fired(fired, self.parents),
            self.rates[:, 1, None],
            self.rates[:, 0, None],
        )
        return np.log(np.where(fired, rates, 1 - rates)).sum(axis=2) + np.log(
            [[1 - self.prior], [self.prior]]
        )

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        log_negative, log_positive = self.log_joint(fired)
        return sigmoid(log_positive - log_negative)


def _parent_fired(fired: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return fired[:, parents] & (parents >= 0)


def _estimate_parameters(
    fired: np.ndarray,
    soft_counts: np.ndarray,
    is_positive_lf: np.ndarray,
    parents: np.ndarray,
) -> LabelModel:
    """Estimate the model parameters from ``soft_counts``, the per-class weight of each vote pattern (the M-step)."""
    parent_fired = _parent_fired(fired, parents)
    parent_states = np.stack([~parent_fired, parent_fired])
    # Smooth in proportion to the class priors so that an LF that never fires favors neither class.
    prior = (soft_counts[1].sum() + _SMOOTHING) / (soft_counts.sum() + 2 * _SMOOTHING)
    smoothing = _SMOOTHING * np.array([1 - prior, prior])[:, None, None]
    state_counts = np.einsum("cn,pnv->cpv", soft_counts, parent_states) + 2 * smoothing
    rates = (
        np.einsum("cn,pnv->cpv", soft_counts, parent_states & fired) + smoothing
    ) / state_counts

    fire_counts = soft_counts @ fired + _SMOOTHING
    accuracies = np.where(
        is_positive_lf, fire_counts[1], fire_counts[0]
    ) / fire_counts.sum(axis=0)
    centered = (
        fired
        - (
            soft_counts @ fired / soft_counts.sum(axis=1, keepdims=True).clip(min=1e-12)
        )[:, None]
    )
    covariance = sum(
        (rows.T * weights) @ rows for rows, weights in zip(centered, soft_counts)
    )
    std_devs = np.sqrt(covariance.diagonal()).clip(min=1e-6)
    return LabelModel(
        prior, parents, rates, accuracies, covariance / np.outer(std_devs, std_devs)
    )


def _fit_dependency_tree(fired: np.ndarray, soft_counts: np.ndarray) -> np.ndarray:
    """Build the maximum spanning forest by class-conditional mutual information, omitting insignificant edges."""
    n_lfs, mutual_info = fired.shape[1], 0
    for weights in soft_counts:
        for x in (fired, ~fired):
            for y in (fired, ~fired):
                observed = (x.T * weights) @ y
                expected = np.outer(weights @ x, weights @ y) / max(
                    weights.sum(), 1e-12
                )
                mutual_info = mutual_info + observed * np.log(
                    observed.clip(min=1e-12) / expected.clip(min=1e-12)
                )
    parents = np.full(n_lfs, -1)
    best_gain = np.full(n_lfs, np.log(soft_counts.sum() + 2))
    unvisited = np.ones(n_lfs, bool)
    while unvisited.any():
        node = np.where(unvisited, best_gain, -np.inf).argmax()
        unvisited[node] = False
        improved = unvisited & (mutual_info[node] > best_gain)
        parents[improved], best_gain[improved] = node, mutual_info[node, improved]
    return parents


def fit_label_model(
    fired: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    is_positive_lf: np.ndarray,
) -> LabelModel:
    """Fit the model to vote patterns, each with a document count and a label (NaN if unlabeled).

    ``is_positive_lf`` is true for LFs that vote for class 1. Labels are optional. If any are given, the total weight
    of unlabeled documents is capped at that of the labeled ones, so that a large corpus cannot dominate the fit.
    """
    is_labeled = ~np.isnan(labels)
    n_labeled = counts[is_labeled].sum()
    n_unlabeled = counts[~is_labeled].sum()
    weights = counts * np.where(
        is_labeled, 1, n_labeled / n_unlabeled if 0 < n_labeled < n_unlabeled else 1
    )

    def to_soft_counts(probabilities: np.ndarray) -> np.ndarray:
        probabilities = np.where(is_labeled, labels, probabilities)
        return weights * np.stack([1 - probabilities, probabilities])

    def run_em(soft_counts: np.ndarray, parents: np.ndarray) -> LabelModel:
        best_log_likelihood = -np.inf
        while True:
            model = _estimate_parameters(fired, soft_counts, is_positive_lf, parents)
            log_negative, log_positive = model.log_joint(fired)
            log_labeled = np.where(labels == 1, log_positive, log_negative)
            log_likelihood = weights @ np.where(
                is_labeled, log_labeled, np.logaddexp(log_negative, log_positive)
            )
            if log_likelihood - best_log_likelihood <= _TOLERANCE * (
                1 + abs(log_likelihood)
            ):
                return model
            best_log_likelihood = log_likelihood
            soft_counts = to_soft_counts(model.posterior(fired))

    majority_counts = to_soft_counts(fired @ np.where(is_positive_lf, 1, -1) > 0)
    return run_em(majority_counts, _fit_dependency_tree(fired, majority_counts))
