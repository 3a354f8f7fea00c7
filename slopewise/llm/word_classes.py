"""Exchange clustering: find word classes that maximize the likelihood of a class bigram model."""

from __future__ import annotations

import numpy as np

MIN_GAIN = 1e-12


def cluster_by_exchange(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int
) -> np.ndarray:
    """Assign a class to each word, given a square matrix of bigram counts.

    Following Kneser and Ney (1993), greedily reassign each word to the class with the largest
    likelihood gain, until a sweep changes nothing or ``max_sweeps`` is reached. Class 0 is reserved
    for word 0, the boundary token. Each word's row and column sums must be equal, which holds when
    every text starts and ends with the boundary token.
    """
    word_counts = bigrams.sum(axis=1)
    sorted_words = 1 + np.argsort(-word_counts[1:], kind="stable")
    classes = np.zeros(len(bigrams), np.intp)
    classes[sorted_words] = 1 + np.arange(len(sorted_words)) % (n_classes - 1)
    class_bigrams = count_class_bigrams(bigrams, classes, n_classes)
    tolerance = MIN_GAIN * _n_log_n(word_counts.sum())

    def update_counts(class_id: int, sign: int) -> None:
        class_bigrams[class_id] += sign * right_counts
        class_bigrams[:, class_id] += sign * left_counts
        class_bigrams[class_id, class_id] += sign * self_count

    for _ in range(max_sweeps):
        previous_classes = classes.copy()
        for word in sorted_words[word_counts[sorted_words] > 0]:
            current, self_count = classes[word], bigrams[word, word]
            right_counts = np.bincount(classes, bigrams[word], n_classes)
            left_counts = np.bincount(classes, bigrams[:, word], n_classes)
            right_counts[current] -= self_count
            left_counts[current] -= self_count
            update_counts(current, -1)
            gains = _log_likelihood_gains(
                class_bigrams, right_counts, left_counts, self_count, word_counts[word]
            )
            best = 1 + gains[1:].argmax()
            classes[word] = (
                best if gains[best] > gains[current] + tolerance else current
            )
            update_counts(classes[word], 1)
        if np.array_equal(classes, previous_classes):
            break
    return classes


def select_best_classes(
    context_counts: np.ndarray, current_classes: np.ndarray, log_weights: np.ndarray
) -> np.ndarray:
    """Run one exchange step for a batch of words, using fixed log10 class bigram weights.

    Each row of ``context_counts`` holds a word's left-context class counts followed by its
    right-context class counts. A word is reassigned only if the gain exceeds the cost of encoding
    a class, ``log10(n_classes)``, so that a chance co-occurrence does not move a word seen once.
    """
    scores = context_counts @ np.vstack([log_weights, log_weights.T])
    scores[np.arange(len(current_classes)), current_classes] += np.log10(
        len(log_weights)
    )
    return 1 + scores[:, 1:].argmax(axis=1)


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def _log_likelihood_gains(
    class_bigrams: np.ndarray,
    right_counts: np.ndarray,
    left_counts: np.ndarray,
    self_count: float,
    word_count: float,
) -> np.ndarray:
    """Return the log-likelihood gain from adding an unassigned word to each class."""
    baseline = _n_log_n(class_bigrams)
    row_gains = _n_log_n(class_bigrams + right_counts) - baseline
    col_gains = _n_log_n(class_bigrams + left_counts[:, None]) - baseline
    off_diag_gains = (
        row_gains.sum(axis=1)
        - row_gains.diagonal()
        + col_gains.sum(axis=0)
        - col_gains.diagonal()
    )
    diag_gains = (
        _n_log_n(class_bigrams.diagonal() + right_counts + left_counts + self_count)
        - baseline.diagonal()
    )
    class_counts = class_bigrams.sum(axis=1) + left_counts
    return (
        off_diag_gains
        + diag_gains
        - 2 * (_n_log_n(class_counts + word_count) - _n_log_n(class_counts))
    )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
