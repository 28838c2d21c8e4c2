"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen et al., 2003).

State 0 is the empty history, and every other state is an n-gram. Only the part of the model that
is reachable from one block of documents is built at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from clinilake.llm.arrays import GOLDEN_RATIO_64, mix64, factorize_keys
from clinilake.llm.words import Words

# The stream is split into segments of this many tokens, processed in lockstep as NumPy vectors.
_SEGMENT_LENGTH = 128

# This bit is set in the fingerprint of a multi-token n-gram. The lowest bit is never set.
MULTI_TOKEN_TAG = 2


def _extend_fingerprints(
    history_fingerprints: np.ndarray, token_fingerprints: np.ndarray
) -> np.ndarray:
    return (
        mix64(history_fingerprints * GOLDEN_RATIO_64 + token_fingerprints) << 2
        | MULTI_TOKEN_TAG
    )


class TokenStream:
    """The concatenated word tokens of a batch of texts, with an end token after each text.

    The end token is also the history of a text's first word, and no n-gram extends further back.
    """

    def __init__(self, words: Words):
        self.end = len(words.vocabulary)
        self.tokens = np.insert(
            words.codes.astype(np.int64), words.offsets[1:], self.end
        )
        self.offsets = words.offsets + np.arange(len(words.offsets))
        self.token_prints = np.append(words.entry_hashes, GOLDEN_RATIO_64) << 2

    def histories(self, lower_order: np.ndarray, length: int) -> np.ndarray:
        """Return each token's history in ``lower_order`` for an n-gram of ``length``, or 0 if none."""
        preceding = np.roll(lower_order, 1)
        if length > 2:
            preceding[self.offsets[:-1]] = 0
        return preceding

    def occurrences(self, order: int) -> Iterator[np.ndarray]:
        """For each length, yield the fingerprint of the n-gram ending at each token, or 0 if none."""
        fingerprints = unigram_fingerprints = self.token_prints[self.tokens]
        yield fingerprints
        for length in range(2, order + 1):
            histories = self.histories(fingerprints, length)
            fingerprints = _extend_fingerprints(histories, unigram_fingerprints)
            fingerprints[histories == 0] = 0
            yield fingerprints


class NGrams:
    """A stream's distinct n-grams, with ids assigned from 1 by length, then history, then last token.

    ``keys`` encodes each history and last token as one integer. ``suffixes`` holds the id of the
    n-gram obtained by dropping the first token.
    """

    def __init__(self, stream: TokenStream, order: int):
        self.end = stream.end
        alphabet_size = stream.end + 1
        self.keys = np.arange(-1, alphabet_size)
        self.suffixes = np.zeros(alphabet_size + 1, np.int64)
        self.prints = np.insert(stream.token_prints, 0, 0)
        self.levels = [slice(1, alphabet_size + 1)]
        ngram_ids = stream.tokens + 1
        for length in range(2, order + 1):
            ngram_ids = self._add_level(
                stream, stream.histories(ngram_ids, length), ngram_ids
            )

    def _add_level(
        self, stream: TokenStream, histories: np.ndarray, lower_order_ids: np.ndarray
    ) -> np.ndarray:
        """Assign ids to the n-grams of the next order, and return the id ending at each token."""
        positions = np.flatnonzero(histories)
        level_start = len(self.keys)
        keys = histories * (self.end + 1) + stream.tokens
        first_indices, inverse = factorize_keys(keys[positions])
        first_indices = positions[first_indices]
        ngram_ids = np.zeros_like(lower_order_ids)
        ngram_ids[positions] = level_start + inverse
        history, token = np.divmod(keys[first_indices], self.end + 1)
        fingerprints = _extend_fingerprints(
            self.prints[history], stream.token_prints[token]
        )
        self.keys = np.concatenate([self.keys, keys[first_indices]])
        self.suffixes = np.concatenate([self.suffixes, lower_order_ids[first_indices]])
        self.prints = np.concatenate([self.prints, fingerprints])
        self.levels.append(slice(level_start, len(self.keys)))
        return ngram_ids


@dataclass(frozen=True)
class Smoothing:
    """P(w | h) = (c(hw) + a P(w | shorter h)) / (c(h) + a), where a = strength * c(h) ** growth.

    This is Witten-Bell interpolation, with a history's number of distinct continuations estimated
    by Heaps' law rather than counted, so plain n-gram counts suffice. The unigram probability is
    (c + 0.5) / (N + 0.5 (V + 1)), which reserves one extra vocabulary entry for all unknown words.
    """

    strength: float = 3.0
    growth: float = 0.7

    def backoff_share(self, counts: np.ndarray) -> np.ndarray:
        """Return each history's backoff weight a / (c + a), which is 1 for an unseen history."""
        prior = self.strength * np.maximum(counts, 1) ** self.growth
        return prior / (counts + prior)


class BackoffAutomaton:
    """An automaton with an arc for each n-gram seen in training and a failure arc to its suffix."""

    def __init__(
        self,
        ngrams: NGrams,
        counts: np.ndarray,
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ):
        """Build the automaton from corpus-wide n-gram ``counts`` and unigram probabilities."""
        self._alphabet = ngrams.end + 1
        self._order = len(ngrams.levels)
        history, token = np.divmod(ngrams.keys, self._alphabet)
        backoff = smoothing.backoff_share(counts[: ngrams.levels[-1].start])
        probs = np.ones(len(counts))
        probs[ngrams.levels[0]] = unigram_probs
        for level in ngrams.levels[1:]:
            level_backoff = backoff[history[level]]
            mle_probs = counts[level] / np.maximum(counts[history[level]], 1)
            probs[level] = (1 - level_backoff) * mle_probs + level_backoff * probs[
                ngrams.suffixes[level]
            ]

        targets = np.arange(len(counts))
        targets[ngrams.levels[-1]] = ngrams.suffixes[ngrams.levels[-1]]
        targets[token == ngrams.end] = targets[ngrams.end + 1]
        has_arc = counts > 0
        has_arc[0], has_arc[ngrams.levels[0]] = False, True
        self._arcs = ngrams.keys[has_arc]
        self._targets = targets[has_arc]
        self._weights = np.log10(probs[has_arc])
        self._failure_targets = ngrams.suffixes
        self._failure_weights = np.log10(backoff)

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next states and log10 weights, following failure arcs until the token matches."""
        query_keys = states * self._alphabet + tokens
        # Search in ascending order to keep the arcs in the CPU cache.
        arc_indices = np.empty_like(query_keys)
        sort_order = np.argsort(query_keys)
        arc_indices[sort_order] = np.searchsorted(
            self._arcs[:-1], query_keys[sort_order]
        )
        next_states = self._targets[arc_indices]
        weights = self._weights[arc_indices]
        unmatched = np.flatnonzero(self._arcs[arc_indices] != query_keys)
        if len(unmatched):
            unmatched_states = states[unmatched]
            next_states[unmatched], suffix_weights = self.step(
                self._failure_targets[unmatched_states], tokens[unmatched]
            )
            weights[unmatched] = (
                self._failure_weights[unmatched_states] + suffix_weights
            )
        return next_states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a stream terminated by an end token.

        A state depends only on the last ``order - 1`` tokens. Each segment reads those first as a
        warm-up, so it starts in the same state that a sequential traversal would have reached.
        """
        starts = np.arange(0, len(tokens), _SEGMENT_LENGTH)
        states = np.zeros(len(starts), np.int64)
        weights = []
        for offset in range(1 - self._order, _SEGMENT_LENGTH):
            states, step_weights = self.step(
                states, tokens.take(starts + offset, mode="wrap")
            )
            weights.append(step_weights)
        return np.column_stack(weights[self._order - 1 :]).ravel()[: len(tokens)]
