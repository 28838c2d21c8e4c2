"""Byte-pair encoding in linear time by backtracking (van Antwerpen and Neubeck, 2024).

A token sequence is the byte-pair encoding of its text if and only if every adjacent pair is
compatible, meaning that encoding the pair's concatenated text yields the same two tokens. The
encoder greedily picks the longest token compatible with the previous one, and backtracks when
there is none. It backtracks from each position at most once.
"""

import math
from collections.abc import Iterable

import ahocorasick

MAX_CACHED_PAIRS = 500_000


class BacktrackingEncoder:
    """BPE encoder for words over an alphabet. Token ids follow alphabet order, then merge order."""

    def __init__(self, alphabet: Iterable[str], merges: Iterable[tuple[str, str]]):
        self.tokens = list(alphabet)
        self._letters = len(self.tokens)
        self._parts = [(char_id, char_id) for char_id in range(self._letters)]
        self._merged: dict[tuple[int, int], int] = {}
        self._compatible: dict[int, bool] = {}
        token_ids = {token: token_id for token_id, token in enumerate(self.tokens)}
        reachable_tokens = dict(token_ids)
        for left, right in merges:
            if (
                left not in token_ids
                or right not in token_ids
                or left + right in token_ids
            ):
                raise ValueError(
                    f"{left + right!r} does not arise once, from earlier tokens"
                )
            pair, token_id = (token_ids[left], token_ids[right]), len(self.tokens)
            # A merge that is always preempted by an earlier one never appears in an encoding.
            if (
                left in reachable_tokens
                and right in reachable_tokens
                and self._survive_together(*pair)
            ):
                reachable_tokens[left + right] = token_id
            token_ids[left + right] = self._merged[pair] = token_id
            self.tokens.append(left + right)
            self._parts.append(pair)

        self._lengths = list(map(len, self.tokens))
        self._next_prefix = [
            _longest_proper_prefix(token, reachable_tokens) for token in self.tokens
        ]
        self._matcher = ahocorasick.Automaton()
        for token, token_id in reachable_tokens.items():
            self._matcher.add_word(token, token_id)
        self._matcher.make_automaton()

    def _survive_together(self, left: int, right: int) -> bool:
        """Undo both tokens' merges, latest first, checking that no earlier merge spans their boundary."""
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left < self._letters and right < self._letters:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # Merges of equal rank apply left to right, so the limit must include this rank.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def _are_compatible(self, left: int, right: int) -> bool:
        """Check whether two tokens are compatible, caching the result."""
        key = left << 32 | right
        is_compatible = self._compatible.get(key)
        if is_compatible is None:
            if len(self._compatible) >= MAX_CACHED_PAIRS:
                self._compatible.clear()
            is_compatible = self._compatible[key] = self._survive_together(left, right)
        return is_compatible

    def encode(self, word: str) -> list[int]:
        """Encode a word as token ids. All of its characters must be in the alphabet."""
        lengths, word_length = self._lengths, len(word)
        longest_match = [None] * (word_length + 1)
        for last_index, token_id in self._matcher.iter(word):
            longest_match[last_index + 1 - lengths[token_id]] = token_id

        encoded, dead_ends = [], set()
        position, token_id = 0, longest_match[0]
        while position < word_length:
            if token_id is None:
                dead_ends.add(position)
                token_id = encoded.pop()
                position -= lengths[token_id]
            end = position + lengths[token_id]
            if end not in dead_ends and (
                not encoded or self._are_compatible(encoded[-1], token_id)
            ):
                encoded.append(token_id)
                position, token_id = end, longest_match[end]
            else:
                token_id = self._next_prefix[token_id]
        return encoded


def _longest_proper_prefix(token: str, reachable_tokens: dict[str, int]) -> int | None:
    for end in range(len(token) - 1, 0, -1):
        if token[:end] in reachable_tokens:
            return reachable_tokens[token[:end]]
    return None
