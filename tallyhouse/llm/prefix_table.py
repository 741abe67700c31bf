"""Linear-time byte-pair encoding (BPE) by dynamic programming over the last token of each prefix.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*:
encoding the pair's text yields the same two tokens. Of all tokens that end at a position, only one
is therefore compatible with the last token of the preceding prefix, so no merges are needed. See
Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023.
"""

import math
from array import array
from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np

from tallyhouse.llm.arrays import Ragged

_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 500_000

# One step in a token's merge sequence: (next merge score, first symbol, last symbol).
Stage = tuple[float, str, str]


class PrefixTableEncoder:
    """BPE encoder equivalent to merging the highest-scoring pair first, leftmost on ties.

    Args:
        pieces: mapping from token id to text for every matchable token.
        scores: merge scores indexed by token id.
        encode_unknown: returns the fallback ids for an out-of-vocabulary character.
    """

    def __init__(
        self,
        pieces: Mapping[int, str],
        scores: Sequence[float],
        encode_unknown: Callable[[str], Sequence[int]],
    ):
        self._pieces, self._spell = pieces, encode_unknown
        self._scores = {piece: scores[token] for token, piece in pieces.items()}
        self._lengths = [len(pieces.get(token, "")) for token in range(len(scores))]
        self._automaton = _automaton(pieces)
        self._stages: dict[int, list[Stage]] = {}
        self._verdicts: dict[int, bool] = {}

    def encode(self, words: Iterable[str]) -> Ragged:
        """Encode words to token ids. Sort the input to maximize prefix table reuse."""
        automaton = self._automaton
        pair_cache = self._verdicts
        lengths = self._lengths
        ids, offsets = array("i"), array("q", [0])
        prev_word = ""
        states = [""]
        last_tokens = [_NO_TOKEN]
        vocab_size = len(lengths)
        for word in words:
            prefix_length = 0
            for prev_char, current_char in zip(prev_word, word):
                if prev_char != current_char:
                    break
                prefix_length += 1
            del states[prefix_length + 1 :], last_tokens[prefix_length + 1 :]

            prev_word, state = word, states[-1]
            for character in word[prefix_length:]:
                state += character
                while (matches := automaton.get(state)) is None:
                    state = state[1:]
                for token in matches:
                    prev_token = last_tokens[-lengths[token]]
                    is_compatible = pair_cache.get(prev_token * vocab_size + token)
                    if is_compatible or (
                        is_compatible is None and self._judge(prev_token, token)
                    ):
                        break
                else:
                    token = _NO_TOKEN
                states.append(state)
                last_tokens.append(token)

            ids.extend(self._read_backwards(word, last_tokens))
            offsets.append(len(ids))
        return Ragged(np.frombuffer(ids, np.int32), np.frombuffer(offsets, np.int64))

    def _read_backwards(self, word: str, last_tokens: list[int]) -> list[int]:
        ids, end, lengths = [], len(word), self._lengths
        while end:
            token = last_tokens[end]
            if token == _NO_TOKEN:
                end -= 1
                ids += reversed(self._spell(word[end]))
            else:
                end -= lengths[token]
                ids.append(token)
        ids.reverse()
        return ids

    def _judge(self, left: int, right: int) -> bool:
        """Check whether a token pair is compatible and store the result in a bounded cache."""
        if len(self._verdicts) >= _PAIR_CACHE_SIZE:
            self._verdicts.clear()
        is_compatible = self._are_compatible(left, right)
        self._verdicts[left * len(self._lengths) + right] = is_compatible
        return is_compatible

    def _are_compatible(self, left: int, right: int) -> bool:
        """Replay both tokens' merges and check that no cross-boundary merge takes priority."""
        right_stages = self._making_of(right)
        if left == _NO_TOKEN or not right_stages:
            return bool(right_stages)
        left_iter = iter(self._making_of(left))
        right_iter = iter(right_stages)
        (left_score, _, tail), (right_score, head, _) = next(left_iter), next(
            right_iter
        )
        while True:
            cross_score = self._scores.get(tail + head)
            if (
                cross_score is not None
                and cross_score > left_score
                and cross_score >= right_score
            ):
                return False
            if right_score > left_score:
                right_score, head, _ = next(right_iter)
            elif left_score > -math.inf:
                left_score, _, tail = next(left_iter)
            else:
                return True

    def _making_of(self, token: int) -> list[Stage]:
        """Return the merge stages that build a token from characters, or [] if unreachable."""
        if token not in self._stages:
            symbols, stages = list(self._pieces[token]), []
            while True:
                pairs = map(str.__add__, symbols, symbols[1:])
                scores = [self._scores.get(pair, -math.inf) for pair in pairs]
                best_score = max(scores, default=-math.inf)
                stages.append((best_score, symbols[0], symbols[-1]))
                if best_score == -math.inf:
                    break
                merge_index = scores.index(best_score)
                symbols[merge_index] += symbols.pop(merge_index + 1)
            self._stages[token] = stages if len(symbols) == 1 else []
        return self._stages[token]


def _automaton(pieces: Mapping[int, str]) -> dict[str, tuple[int, ...]]:
    """Build an Aho-Corasick automaton mapping each state to the tokens ending there, longest first.

    Each state is a token prefix. Its failure link is its longest proper suffix that is a state.
    """
    tokens = {piece: (token,) for token, piece in pieces.items()}
    prefixes = {piece[:end] for piece in tokens for end in range(1, len(piece) + 1)}
    matches = {"": ()}
    for state in sorted(prefixes, key=len):
        fallback = state[1:]
        while fallback not in matches:
            fallback = fallback[1:]
        matches[state] = tokens.get(state, ()) + matches[fallback]
    return matches
