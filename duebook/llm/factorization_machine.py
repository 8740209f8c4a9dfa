"""A second-order factorization machine (Rendle, 2010) over sparse rows of hashed terms."""

import math
from dataclasses import dataclass

import numpy as np

from duebook.llm.arrays import sigmoid

ROWS_PER_BATCH = 1_000


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier with logit(x) = bias + sum of w[i] x[i] + sum over pairs i < j of <v[i], v[j]> x[i] x[j].

    Weights w and factor columns v are stored only for the sorted `terms` and are implicitly zero for all others.
    """

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, rows: np.ndarray, terms: np.ndarray, values: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Predict probabilities for sparse rows in COO format (parallel row, term and value arrays)."""
        in_vocabulary = np.isin(terms, self.terms, kind="table")
        return sigmoid(
            self.forward(
                rows[in_vocabulary],
                np.searchsorted(self.terms, terms[in_vocabulary]),
                values[in_vocabulary],
                n_rows,
            )[0]
        )

    def forward(
        self,
        rows: np.ndarray,
        term_indices: np.ndarray,
        values: np.ndarray,
        n_rows: int,
    ) -> tuple[np.ndarray, ...]:
        """Return logits and per-row factor sums. Interactions use the linear-time (sum squared - sum of squares) / 2."""
        factor_sums = np.array(
            [
                np.bincount(rows, factor[term_indices] * values, n_rows)
                for factor in self.factors
            ]
        )
        term_contributions = (
            self.weights[term_indices] * values
            - (self.factors**2).sum(axis=0)[term_indices] * values**2 / 2
        )
        return (
            self.bias
            + np.bincount(rows, term_contributions, n_rows)
            + (factor_sums**2).sum(axis=0) / 2,
            factor_sums,
        )


@dataclass(frozen=True)
class FactorizationMachineTrainer:
    """Minimises log loss with Adam, using the `max_terms` terms whose presence is most associated with the label.

    Selection requires a G statistic of at least `min_evidence`. Terms are scaled by their log odds ratio during
    training (Wang and Manning, 2012), so the weakest are regularised most. Of the terms below the threshold, the
    `max_paired_terms` most frequent are tested for pairwise interactions, and terms in a significant pair are added.
    """

    n_factors: int = 4
    max_terms: int = 20_000
    max_paired_terms: int = 1_000
    min_evidence: float = 8.0
    steps: int = 200
    learning_rate: float = 0.05
    weight_l2: float = 0.1
    factor_l2: float = 1.0

    def fit(
        self,
        offsets: np.ndarray,
        terms: np.ndarray,
        values: np.ndarray,
        labels: np.ndarray,
        seed: int,
    ) -> FactorizationMachine:
        """Fit a model on sparse rows in CSR format (`offsets`, `terms`, `values`)."""
        positive_rate = (labels.sum() + 0.1) / (len(labels) + 1)
        vocabulary, scales = self._telling_terms(offsets, terms, labels, positive_rate)
        (entries,) = np.isin(terms, vocabulary, kind="table").nonzero()
        rows = np.searchsorted(offsets, entries, "right") - 1
        term_indices = np.searchsorted(vocabulary, terms[entries])
        values = values[entries] * scales[term_indices]

        parameters = np.random.default_rng(seed).normal(
            0, 0.01, 1 + (1 + self.n_factors) * len(vocabulary)
        )
        parameters[0] = math.log(positive_rate / (1 - positive_rate))
        weights, factors = np.split(
            parameters[1:].reshape(1 + self.n_factors, len(vocabulary)), [1]
        )
        first_moment, second_moment = np.zeros((2, len(parameters)))
        for step in range(1, self.steps + 1):
            model = FactorizationMachine(parameters[0], vocabulary, weights[0], factors)
            gradient = self._slope(model, rows, term_indices, values, labels)
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.99 * second_moment + 0.01 * gradient**2
            parameters -= (
                self.learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
        return FactorizationMachine(
            parameters[0], vocabulary, weights[0] * scales, factors * scales
        )

    def _slope(
        self,
        model: FactorizationMachine,
        rows: np.ndarray,
        term_indices: np.ndarray,
        values: np.ndarray,
        labels: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient of the regularised loss, flattened as bias, weights, then each factor."""
        logits, factor_sums = model.forward(rows, term_indices, values, len(labels))
        errors = sigmoid(logits) - labels
        weighted_errors = errors[rows] * values
        n_terms = len(model.terms)
        interaction_grads = np.array(
            [
                np.bincount(term_indices, weighted_errors * factor_sum[rows], n_terms)
                for factor_sum in factor_sums
            ]
        )
        factor_grads = (
            interaction_grads
            + (
                self.factor_l2
                - np.bincount(term_indices, weighted_errors * values, n_terms)
            )
            * model.factors
        )
        weight_grads = (
            np.bincount(term_indices, weighted_errors, n_terms)
            + self.weight_l2 * model.weights
        )
        return np.concatenate([[errors.sum()], weight_grads, factor_grads.ravel()])

    def _telling_terms(
        self,
        offsets: np.ndarray,
        terms: np.ndarray,
        labels: np.ndarray,
        positive_rate: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted selected terms and their scales: absolute smoothed log odds ratio, or 1 for paired terms."""
        n_rows = len(labels)
        in_positive_row = (labels >= 0.5).repeat(np.diff(offsets))
        unique_terms, term_counts = np.unique(terms, return_counts=True)
        positive_counts = np.bincount(
            np.searchsorted(unique_terms, terms[in_positive_row]),
            minlength=len(unique_terms),
        )
        counts_by_class = np.array([positive_counts, term_counts - positive_counts])
        class_priors = np.array([[positive_rate], [1 - positive_rate]])
        observed = np.maximum(
            np.vstack([counts_by_class, n_rows * class_priors - counts_by_class]), 1e-9
        )
        expected = np.maximum(
            np.vstack(
                [term_counts * class_priors, (n_rows - term_counts) * class_priors]
            ),
            1e-9,
        )
        g_statistics = 2 * (
            observed * np.log(observed / expected) - observed + expected
        ).sum(axis=0)
        top_indices = np.argsort(-g_statistics, kind="stable")[: self.max_terms]
        (weak_indices,) = (g_statistics < self.min_evidence).nonzero()
        candidate_indices = np.sort(
            weak_indices[
                np.argsort(-term_counts[weak_indices], kind="stable")[
                    : self.max_paired_terms
                ]
            ]
        )
        paired_indices = candidate_indices[
            _score_interactions(
                offsets, terms, unique_terms[candidate_indices], labels - positive_rate
            )
            >= self.min_evidence
        ]
        selected_indices = np.union1d(
            top_indices[g_statistics[top_indices] >= self.min_evidence], paired_indices
        )
        smoothed_counts = counts_by_class[:, selected_indices] / class_priors + 10
        return unique_terms[selected_indices], np.where(
            np.isin(selected_indices, paired_indices),
            1,
            np.abs(np.log(smoothed_counts[0] / smoothed_counts[1])),
        )


def _score_interactions(
    offsets: np.ndarray,
    terms: np.ndarray,
    candidates: np.ndarray,
    residuals: np.ndarray,
) -> np.ndarray:
    """Return the best pairwise score statistic for each of the sorted `candidates`, corrected for multiple testing.

    A pair's score is the sum over all rows of the product of both centred presence indicators and the row's residual
    (its label minus the mean label).
    """
    presence = np.zeros((len(residuals), len(candidates)), bool)
    for row, indicators in enumerate(presence):
        indicators[:] = np.isin(
            candidates, terms[offsets[row] : offsets[row + 1]], assume_unique=True
        )
    means = presence.sum(axis=0) / max(len(presence), 1)
    scores, variances = np.zeros((2, len(candidates), len(candidates)))
    for start in range(0, len(presence), ROWS_PER_BATCH):
        centred = presence[start : start + ROWS_PER_BATCH] - means
        weighted = centred * residuals[start : start + ROWS_PER_BATCH, None]
        scores += weighted.T @ centred
        variances += (weighted**2).T @ centred**2
    np.fill_diagonal(scores, 0)
    # Add 1 to the variance so that the near-zero residuals of identical labels do not appear significant.
    return (scores**2 / (variances + 1)).max(axis=1, initial=0) - 2 * math.log1p(
        math.comb(len(candidates), 2)
    )
