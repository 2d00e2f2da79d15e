"""Backtracking byte-pair encoding (BPE) of a single word, without applying merges to the whole word.

A sequence of pieces is the BPE encoding of its text if and only if re-encoding each adjacent pair from its
characters yields the same pair (Berglund and van der Merwe, 2023). The encoder therefore matches pieces greedily
from left to right, longest first, and backtracks when there is no valid continuation.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import ahocorasick

NO_PIECE = -1

_PAIR_CACHE_SIZE = 300_000


class BacktrackingEncoder:
    """BPE encoder over a piece-to-id ``vocab``. ``scores`` is indexed by id, and higher scores merge first."""

    def __init__(self, vocab: Mapping[str, int], scores: Sequence[float]) -> None:
        self._score_of = {piece: scores[piece_id] for piece, piece_id in vocab.items()}
        self._piece_of = {piece_id: piece for piece, piece_id in vocab.items()}
        # A piece can only appear in an encoding if its own characters merge into it.
        reachable = {
            piece: piece_id
            for piece, piece_id in vocab.items()
            if len(self.merged(piece)) == 1
        }
        self._matcher = ahocorasick.Automaton()
        # The extra trailing entries are for NO_PIECE (index -1), which represents one unknown character.
        self._sizes = [1] * (len(scores) + 1)
        self._shorter = [None] * (len(scores) + 1)
        for piece, piece_id in reachable.items():
            self._matcher.add_word(piece, (piece_id, len(piece) - 1))
            prefixes = (piece[:size] for size in range(len(piece) - 1, 0, -1))
            self._shorter[piece_id] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable), None
            )
            self._sizes[piece_id] = len(piece)
        self._matcher.make_automaton()
        self._verdicts: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """Tokenize a short text with standard BPE: repeatedly merge the highest-scoring pair, leftmost on ties."""
        get_score = self._score_of.get
        symbols = list(text)
        scores = [
            get_score(left + right, -math.inf) for left, right in zip(text, text[1:])
        ]
        while (best_score := max(scores, default=-math.inf)) > -math.inf:
            index = scores.index(best_score)
            symbols[index] += symbols.pop(index + 1)
            del scores[index]
            if index > 0:
                scores[index - 1] = get_score(
                    symbols[index - 1] + symbols[index], -math.inf
                )
            if index < len(scores):
                scores[index] = get_score(
                    symbols[index] + symbols[index + 1], -math.inf
                )
        return symbols

    def encode(self, word: str) -> list[int]:
        """Encode a word as piece ids, with ``NO_PIECE`` for each out-of-vocabulary character.

        Only one sequence of compatible pieces ends at any position. If it has no valid continuation, the position
        is marked in a bitfield and never retried, which keeps the running time linear.
        """
        longest_match = [NO_PIECE] * (len(word) + 1)
        for last_index, (piece_id, offset) in self._matcher.iter(word):
            longest_match[last_index - offset] = piece_id
        sizes = self._sizes
        longest_prefix = self._shorter
        pair_cache = self._verdicts
        failed = bytearray(len(word) // 8 + 1)
        stack = [NO_PIECE]
        position = 0
        piece_id = longest_match[0]
        length = len(word)
        while position < length:
            end = position + sizes[piece_id]
            is_valid = not failed[end >> 3] >> (end & 7) & 1 and pair_cache.get(
                (stack[-1] << 32) + piece_id
            )
            if is_valid or is_valid is None and self._compatible(stack[-1], piece_id):
                stack.append(piece_id)
                position, piece_id = end, longest_match[end]
                continue
            while (piece_id := longest_prefix[piece_id]) is None:
                failed[position >> 3] |= 1 << (position & 7)
                piece_id = stack.pop()
                position -= sizes[piece_id]
        return stack[1:]

    def _compatible(self, left_id: int, right_id: int) -> bool:
        """Check whether two pieces can be adjacent in an encoding, and cache the result."""
        if len(self._verdicts) >= _PAIR_CACHE_SIZE:
            self._verdicts.clear()
        pair = [self._piece_of.get(left_id), self._piece_of.get(right_id)]
        is_compatible = self._verdicts[(left_id << 32) + right_id] = (
            None in pair or self.merged("".join(pair)) == pair
        )
        return is_compatible
