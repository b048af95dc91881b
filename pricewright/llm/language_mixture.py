"""Mixture model of a text's languages, in which each word's language is drawn independently.

`likelihoods` has one row per language and one column per word. The words of a text are contiguous, and `word_counts`
gives the number per text, which must be at least one. Each text's result is independent of the rest of its batch.
"""

import numpy as np

TOLERANCE = 1e-3


def infer_proportions(
    likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the proportions (language by text) for the language set with the highest penalised likelihood.

    Each language in a set costs `penalty` times the logarithm of the text's length. The candidate sets are the
    best single language and, for each k >= 2, the top k languages of the full mixture.
    """
    n_languages = len(likelihoods)
    cost = penalty * np.log(word_counts + 2)
    monolingual_scores = sum_by_text(np.log(likelihoods), word_counts)
    best_proportions = np.eye(n_languages)[:, monolingual_scores.argmax(axis=0)]
    best_scores = monolingual_scores.max(axis=0) - cost
    full_mixture, upper_bound = run_em(
        likelihoods, word_counts, np.full(best_proportions.shape, 1 / n_languages)
    )
    ranks = np.argsort(-full_mixture, axis=0, kind="stable").argsort(axis=0)
    for k in range(2, n_languages + 1):
        # The full mixture's log-likelihood is an upper bound for any subset of languages.
        can_improve = upper_bound - k * cost > best_scores
        if not can_improve.any():
            break
        initial = (full_mixture * (ranks < k))[:, can_improve]
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, word_counts), axis=1
        )
        proportions, log_likelihood = run_em(
            active_likelihoods, word_counts[can_improve], initial / initial.sum(axis=0)
        )
        scores = log_likelihood - k * cost[can_improve]
        improved = scores > best_scores[can_improve]
        text_indices = np.flatnonzero(can_improve)[improved]
        best_proportions[:, text_indices], best_scores[text_indices] = (
            proportions[:, improved],
            scores[improved],
        )
    return best_proportions


def compute_confidence(
    likelihoods: np.ndarray, word_counts: np.ndarray, selected: np.ndarray
) -> np.ndarray:
    """Return the probability that each text is in one of its `selected` languages, assuming it is monolingual."""
    monolingual_scores = sum_by_text(np.log(likelihoods), word_counts)
    odds = np.exp(monolingual_scores - monolingual_scores.max(axis=0))
    return (odds * selected).sum(axis=0) / odds.sum(axis=0)


def run_em(
    likelihoods: np.ndarray, word_counts: np.ndarray, initial: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation-maximisation until each text converges. Return the proportions and their log-likelihoods."""
    proportions = initial.astype(np.float32)
    active = np.arange(len(word_counts))
    active_likelihoods = likelihoods
    while len(active):
        lengths = word_counts[active]
        responsibility = active_likelihoods * np.repeat(
            proportions[:, active], lengths, axis=1
        )
        responsibility /= responsibility.sum(axis=0)
        updated = sum_by_text(responsibility, lengths) / lengths
        changed = np.abs(updated - proportions[:, active]).max(axis=0) > TOLERANCE
        proportions[:, active] = updated
        if not changed.all():
            active = active[changed]
            active_likelihoods = active_likelihoods.compress(
                np.repeat(changed, lengths), axis=1
            )
    marginals = (likelihoods * np.repeat(proportions, word_counts, axis=1)).sum(axis=0)
    return proportions / proportions.sum(axis=0, dtype=float), sum_by_text(
        np.log(marginals), word_counts
    )


def sum_by_text(values: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Sum `values` over the words of each text, along the last axis."""
    return np.add.reduceat(
        values, np.cumsum(word_counts) - word_counts, axis=-1
    ).astype(float)
