"""Generative label model that combines noisy labelling functions (voters) into one probability.

Votes are generated by a latent label. Each voter has a class-conditional vote rate (its accuracy)
and may depend on one other voter, so that correlated voters are not double-counted.
Expectation-maximisation (EM) fits the rates, and each iteration selects the dependencies for each
label as the spanning tree with maximum mutual information (Chow and Liu, 1968).
"""

from dataclasses import dataclass

import numpy as np

# Minimum correlation for a dependency in each EM iteration. Weak dependencies are allowed only in
# later iterations, so that the label can explain those correlations first.
_MIN_CORRELATION_SCHEDULE = [0.9] * 25 + [0.3] * 25

# Down-weight unlabelled documents so that known labels drive the fit.
_UNLABELLED_WEIGHT = 0.1

# Prior vote rates for clean and toxic texts. The prior is weak, with a pseudo-count of only a few
# documents.
_PRIOR_RATES = np.array([0.002, 0.3])
_CLASS_PRIORS = np.array([0.9, 0.1])
_PRIOR_DOCUMENTS = 4


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    ``rates[label, voter, vote]`` is the probability of a positive vote given the parent's vote, and
    ``accuracies[label, voter]`` is the same probability marginalised over the parent.
    ``parents[label, voter]`` is -1 for a root.
    """

    shares: np.ndarray
    accuracies: np.ndarray
    parents: np.ndarray
    rates: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic label for each row of votes."""
        log_probs = np.log(self.shares)[:, None].repeat(len(votes), 1)
        for (label, voter), parent in np.ndenumerate(self.parents):
            rates = self.rates[label, voter, votes[:, parent].astype(np.intp)]
            log_probs[label] += np.log(np.where(votes[:, voter], rates, 1 - rates))
        return sigmoid(log_probs[1] - log_probs[0])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to rows of votes weighted by ``counts``. ``labels`` is NaN where unknown."""
    posteriors = _initial_posteriors(votes.astype(float), counts)
    counts = np.where(np.isnan(labels), _UNLABELLED_WEIGHT, 1) * counts
    for min_correlation in _MIN_CORRELATION_SCHEDULE:
        posteriors = np.where(np.isnan(labels), posteriors, labels)
        weights = counts * np.stack([1 - posteriors, posteriors])
        model = _maximisation_step(votes.astype(float), weights, min_correlation)
        posteriors = model.posterior(votes)
    return model


def _initial_posteriors(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate initial toxicity probabilities from the votes, down-weighting similar voters."""
    cooccurrence = votes.T * counts @ votes + np.eye(votes.shape[1])
    similarity = cooccurrence**2 / np.outer(
        cooccurrence.diagonal(), cooccurrence.diagonal()
    )
    return sigmoid(10 * (votes @ (1 / similarity.sum(1)) - 0.3))


def _maximisation_step(
    votes: np.ndarray, weights: np.ndarray, min_correlation: float
) -> LabelModel:
    """Run the M-step, using ``weights[label]`` as the row weights for each label."""
    prior = _PRIOR_DOCUMENTS * _PRIOR_RATES[:, None, None]
    totals = (weights.sum(1) + _PRIOR_DOCUMENTS)[:, None, None]
    p_voter = ((weights @ votes)[:, :, None] + prior) / totals
    cooccurrence = np.stack([votes.T * weight @ votes for weight in weights])
    p_both = (cooccurrence + prior * _PRIOR_RATES[:, None, None]) / totals
    p_other = p_voter.transpose(0, 2, 1)

    joint = np.maximum(
        [p_both, p_voter - p_both, p_other - p_both, 1 - p_voter - p_other + p_both],
        1e-18,
    )
    independent = [
        p_voter * p_other,
        p_voter * (1 - p_other),
        (1 - p_voter) * p_other,
        (1 - p_voter) * (1 - p_other),
    ]
    parents = np.stack(
        list(map(_maximum_spanning_tree, (joint * np.log(joint / independent)).sum(0)))
    )
    correlations = np.abs(p_both - independent[0]) / np.sqrt(
        independent[0] * independent[3]
    )
    parent_correlations = np.take_along_axis(correlations, parents[:, :, None], 2)[
        :, :, 0
    ]
    parents[parent_correlations < min_correlation] = -1

    conditional_rates = np.stack([joint[1] / (1 - p_other), joint[0] / p_other], -1)
    rates = np.take_along_axis(conditional_rates, parents[:, :, None, None], 2)[:, :, 0]
    rates[parents < 0] = p_voter[parents < 0]
    class_counts = weights.sum(1) + _PRIOR_DOCUMENTS * _CLASS_PRIORS
    return LabelModel(
        class_counts / class_counts.sum(), p_voter[:, :, 0], parents, rates
    )


def _maximum_spanning_tree(information: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum mutual information tree rooted at voter 0."""
    parents = np.full(len(information), -1)
    in_tree = np.arange(len(information)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, information, -np.inf)
        parent, voter = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[voter], in_tree[voter] = parent, True
    return parents
