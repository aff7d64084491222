"""A generative label model for weak supervision with noisy labelling functions (LFs) and a latent binary label.

Each LF either fires, voting for a fixed label, or abstains. The model learns each LF's firing rate per class, and from
that its accuracy. Dependencies between LFs that the label does not explain are modelled as a forest (Chow and Liu,
1968), in which an LF's rate is also conditioned on its parent, so that correlated evidence is not double-counted.

Fitting needs only the count of each vote pattern, and the number of LFs limits how many patterns there can be.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

UNLABELLED = -1
MAX_ITERATIONS = 500
TOLERANCE = 1e-6

# Correlation thresholds for adding LF dependencies in successive fits. Near-duplicate LFs are linked first, so their
# agreement is not mistaken for the label. Weaker dependencies are added after the label has explained what it can.
DEPENDENCY_THRESHOLDS = (0.7, 0.5, 0.3)


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    ``rates[label, parent fired, lf]`` is the probability that an LF fires. ``parents`` is -1 for an LF with no parent.
    ``accuracies`` holds the fraction of each LF's votes that are correct, and ``correlations`` holds the pairwise
    within-class correlations of the LFs.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a boolean matrix with one column per LF."""
        rates = self.rates[
            :, _parent_fired(fired, self.parents).astype(int), np.arange(fired.shape[1])
        ]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(fired, rates, 1 - rates)
        ).sum(axis=2)
        return sigmoid(
            np.log(self.prior / (1 - self.prior)) + log_likelihood_1 - log_likelihood_0
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_label_model(
    fired: np.ndarray, counts: np.ndarray, labels: np.ndarray, votes: np.ndarray
) -> LabelModel:
    """Fit the model by alternating expectation maximisation and structure learning, starting from a majority vote.

    Each row of ``fired`` is a vote pattern, with its frequency in ``counts`` and its label, usually ``UNLABELLED``, in
    ``labels``. ``votes`` is the label that each LF votes for. Labelled rows anchor the classes, and are upweighted if
    needed to match the total weight of the unlabelled rows.
    """
    is_labelled = labels != UNLABELLED
    weights = np.where(
        is_labelled,
        counts * max(1, counts[~is_labelled].sum() / max(counts[is_labelled].sum(), 1)),
        counts,
    )
    positive_fraction = fired[:, votes == 1].sum(axis=1) / np.maximum(
        fired.sum(axis=1), 1
    )
    posterior = np.where(is_labelled, labels, positive_fraction)

    def run_m_step(parents: np.ndarray) -> LabelModel:
        return _estimate_parameters(
            fired, np.stack([1 - posterior, posterior]) * weights, parents, votes
        )

    model = run_m_step(np.full(len(votes), -1))
    for threshold in DEPENDENCY_THRESHOLDS:
        parents = _max_spanning_forest(np.abs(model.correlations), threshold)
        for _ in range(MAX_ITERATIONS):
            model = run_m_step(parents)
            previous_posterior, posterior = posterior, np.where(
                is_labelled, labels, model.posterior(fired)
            )
            if np.abs(posterior - previous_posterior).max(initial=0) < TOLERANCE:
                break
    return model


def _parent_fired(fired: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return fired[:, parents] & (parents >= 0)


def _estimate_parameters(
    fired: np.ndarray,
    expected_counts: np.ndarray,
    parents: np.ndarray,
    votes: np.ndarray,
) -> LabelModel:
    """Estimate model parameters from each pattern's expected count per class, with additive smoothing."""
    parent_fired = _parent_fired(fired, parents)
    rates = [
        (expected_counts @ (fired & mask) + 0.5) / (expected_counts @ mask + 1)
        for mask in (~parent_fired, parent_fired)
    ]
    class_counts = expected_counts.sum(axis=1)
    vote_counts = expected_counts @ fired
    centred = [
        fired - vote_counts[label] / max(class_counts[label], TOLERANCE)
        for label in (0, 1)
    ]
    covariance = sum(
        (values.T * weights) @ values
        for values, weights in zip(centred, expected_counts)
    )
    scale = np.sqrt(np.diag(covariance) + 1)
    return LabelModel(
        prior=(class_counts[1] + 1) / (class_counts.sum() + 2),
        parents=parents,
        rates=np.stack(rates, axis=1),
        accuracies=(vote_counts[votes, np.arange(len(votes))] + 0.5)
        / (vote_counts.sum(axis=0) + 1),
        correlations=covariance / np.outer(scale, scale),
    )


def _max_spanning_forest(edge_weights: np.ndarray, threshold: float) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest of edges above ``threshold`` (Prim's algorithm)."""
    parents = np.full(len(edge_weights), -1)
    best_weights = np.full(len(edge_weights), threshold)
    unvisited = np.ones(len(edge_weights), bool)
    while unvisited.any():
        node = np.where(unvisited, best_weights, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (edge_weights[node] > best_weights)
        parents[improved], best_weights[improved] = node, edge_weights[node, improved]
    return parents
