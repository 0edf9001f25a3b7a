"""Generative model of votes given a latent binary label, fitted by expectation maximization (EM).

Voters (labeling functions) are not assumed to be independent. Given the label, each depends on one parent in the
maximum spanning tree of conditional mutual information (a Chow-Liu tree), so correlated voters are not
double-counted.
"""

from typing import NamedTuple

import numpy as np

EM_ITERATIONS = 20
PSEUDO_COUNT = 0.5


class LabelModel(NamedTuple):
    prior: np.ndarray  # shape (label,)
    parents: (
        np.ndarray
    )  # shape (voter,); the first voter is the root and is its own parent
    chances: (
        np.ndarray
    )  # conditional probabilities of shape (label, voter, parent's vote, own vote)
    accuracies: np.ndarray  # shape (voter,); probability that the vote equals the label

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        votes = votes.astype(int)
        log_probs = np.log(self.chances)[
            :, np.arange(votes.shape[1]), votes[:, self.parents], votes
        ]
        log_clean, log_toxic = log_probs.sum(axis=2) + np.log(self.prior)[:, None]
        return np.exp(log_toxic - np.logaddexp(log_clean, log_toxic))


def _build_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    parents = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


def _maximization_step(
    votes: np.ndarray, weights: np.ndarray, posterior: np.ndarray
) -> LabelModel:
    num_voters = votes.shape[1]
    one_hot = (
        np.stack([~votes, votes], axis=2)
        .reshape(len(votes), 2 * num_voters)
        .astype(float)
    )
    label_weights = np.stack([weights * (1 - posterior), weights * posterior])
    pair_counts = np.stack([(one_hot.T * w) @ one_hot for w in label_weights]).reshape(
        2, num_voters, 2, num_voters, 2
    )
    vote_counts = (label_weights @ one_hot).reshape(2, num_voters, 2) + PSEUDO_COUNT
    marginals = vote_counts / vote_counts.sum(axis=2, keepdims=True)
    # Smooth toward the voter's marginal distribution, which dominates when the parent's vote is rarely observed.
    conditionals = pair_counts + PSEUDO_COUNT * marginals[:, None, None]
    conditionals /= conditionals.sum(axis=4, keepdims=True)
    mutual_info = (pair_counts * np.log(conditionals / marginals[:, None, None])).sum(
        axis=(0, 2, 4)
    )
    parents = _build_spanning_tree(np.round(mutual_info + mutual_info.T, 6))
    vote_probs = conditionals[:, parents, :, np.arange(num_voters)].swapaxes(0, 1)
    vote_probs[:, 0] = marginals[:, 0, None]
    prior = vote_counts[:, 0].sum(axis=1) / vote_counts[:, 0].sum()
    return LabelModel(
        prior,
        parents,
        vote_probs,
        prior[0] * marginals[0, :, 0] + prior[1] * marginals[1, :, 1],
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, initial_probs: np.ndarray
) -> LabelModel:
    """Fit the model to distinct rows of ``votes`` with frequencies ``counts``, starting EM from ``initial_probs``.

    ``labels`` is NaN for unlabeled rows. Known labels are held fixed, and unlabeled rows are downweighted so that
    their total weight does not exceed that of the labeled rows. This keeps the latent label from drifting to some
    other property that the voters have in common.
    """
    is_labeled = ~np.isnan(labels)
    unlabeled_weight = (
        min(1.0, counts[is_labeled].sum() / max(counts[~is_labeled].sum(), 1)) or 1.0
    )
    weights = counts * np.where(is_labeled, 1.0, unlabeled_weight)
    posterior = initial_probs
    for _ in range(EM_ITERATIONS):
        model = _maximization_step(
            votes, weights, np.where(is_labeled, labels, posterior)
        )
        posterior = model.posterior(votes)
    return model


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression weights to targets in [0, 1] by Newton's method with step halving."""

    def loss(weights):
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + l2_penalty / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    for _ in range(EM_ITERATIONS):
        probs = sigmoid(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + l2_penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, features.T @ (probs - targets) + l2_penalty * weights
        )
        prev_loss = loss(weights)
        while loss(weights - step) > prev_loss + 1e-9:
            step /= 2
        weights = weights - step
    return weights
