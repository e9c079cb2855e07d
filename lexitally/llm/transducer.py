"""Byte-pair encoding compiled into a deterministic transducer that emits token counts.

The input symbols are bytes, with ``WORD_END`` added to the last byte of each word. A state
represents the symbols read since the last committed token boundary, meaning one that no further
input can change. Each transition outputs the number of tokens it commits.

The construction relies on a result from Berglund and van der Merwe, "Formalizing BPE Tokenization"
(2023): a token sequence is the encoding of its text if and only if every adjacent pair is the
encoding of that pair's text. The full automaton is too large to build, so, as in a regex engine's
lazy DFA, transitions are compiled on first use and cached in a bounded table.
"""

from functools import reduce
from operator import and_

import numpy as np

from lexitally.llm.tokenizing import byte_alphabet

WORD_END = 256
PADDING = 512
START_STATE = 0
MAX_STATES = 300_000
TABLE_BITS = 21

_SYMBOL_BITS = 10
_COUNT_BITS = 8
_NO_MERGE_RANK = 1 << 60
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# A candidate tokenization of a state's symbols: the prefix of an incomplete token, the previous
# token, and a bitmask of token end positions.
Reading = tuple[str, str, int]


class MergeRules:
    """Merge rules of a byte-level BPE model with end-of-word markers. Tokens are symbol strings."""

    def __init__(self, model: dict):
        suffix = model["end_of_word_suffix"]
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(byte_alphabet())
        }

        def to_symbols(token: str) -> str:
            raw = token.removesuffix(suffix).translate(char_to_byte)
            return (
                raw[:-1] + chr(ord(raw[-1]) + WORD_END)
                if token.endswith(suffix)
                else raw
            )

        self._merges: dict[str, tuple[int, str, str]] = {}
        self.tokens = {chr(symbol): chr(symbol) for symbol in range(PADDING)}
        for rank, pair in enumerate(model["merges"]):
            parts = pair.split(" ") if isinstance(pair, str) else pair
            left, right = (self.tokens.get(to_symbols(part)) for part in parts)
            if left and right and self.stay_apart(left, right):
                token = left + right
                self._merges[token], self.tokens[token] = (rank, left, right), token
        prefixes = {
            token[:length] for token in self.tokens for length in range(1, len(token))
        }
        self.starts = {prefix: prefix for prefix in prefixes}

    def stay_apart(self, left: str, right: str) -> bool:
        """Return whether ``left + right`` encodes to exactly these two tokens.

        Undoes the merges that built them in reverse rank order. At every step, the two parts at
        the boundary must not have a merge that takes priority over the one just undone.
        """
        merges = self._merges
        rank_limit = _NO_MERGE_RANK
        no_merge = (-1, "", "")
        while True:
            rank, merge_left, _ = merges.get(left + right, no_merge)
            if merge_left == left and rank < rank_limit:
                return False
            left_rank, _, left_edge = merges.get(left, no_merge)
            right_rank, right_edge, _ = merges.get(right, no_merge)
            if left_rank > right_rank:
                left, rank_limit = left_edge, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_edge, right_rank + 1
            else:
                return True


class CountingTransducer:
    """Counts tokens, vectorized across chunks of symbols. ``PADDING`` never changes the state."""

    def __init__(self, rules: MergeRules):
        self._rules = rules
        self._reset()

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each symbol column from its initial state; return final states and token counts."""
        token_counts = np.zeros(len(states), np.int64)
        for row in symbols:
            keys = states << _SYMBOL_BITS | row
            slots = (keys.view(np.uint64) * _GOLDEN_RATIO >> 64 - TABLE_BITS).view(
                np.int64
            )
            cached_keys, transitions = self._table.take(slots, axis=0).T
            misses = np.flatnonzero(cached_keys != keys)
            if len(misses):
                transitions[misses] = self._second_look(keys[misses], slots[misses])
            states = transitions >> _COUNT_BITS
            token_counts += transitions & (1 << _COUNT_BITS) - 1
        return states, token_counts

    def trim(self) -> None:
        """Reset the cache if it exceeds ``MAX_STATES``. A reset invalidates all state ids."""
        if len(self._states) > MAX_STATES:
            self._reset()

    def _reset(self) -> None:
        self._states: list[tuple] = [("", "", "", 1)]
        self._numbers = {"": START_STATE}
        self._table = np.full((1 << TABLE_BITS, 2), -1)

    def _second_look(self, keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Probe the adjacent slots for displaced transitions and compile any still missing."""
        cached_keys, transitions = self._table.take(slots ^ 1, axis=0).T
        misses = np.flatnonzero(cached_keys != keys)
        keys, slots = keys[misses], slots[misses]
        compiled = {key: self._compile(key) for key in set(keys.tolist())}
        transitions[misses] = [compiled[key] for key in keys.tolist()]
        occupied = slots[self._table[slots, 0] >= 0]
        self._table[occupied ^ 1] = self._table[occupied]
        self._table[slots] = np.column_stack([keys, transitions[misses]])
        return transitions

    def _compile(self, key: int) -> int:
        """Compile one transition and return its packed target state and token count."""
        state, symbol = divmod(key, 1 << _SYMBOL_BITS)
        if symbol == PADDING:
            return state << _COUNT_BITS
        rules, character = self._rules, chr(symbol)
        fields = iter(self._states[state])
        pending = next(fields) + character
        candidates: list[Reading] = []
        completed = None
        for prefix, prev_token, end_mask in zip(fields, fields, fields):
            prefix += character
            if valid_prefix := rules.starts.get(prefix):
                candidates.append((valid_prefix, prev_token, end_mask))
            if not completed and (token := rules.tokens.get(prefix)):
                if not prev_token or rules.stay_apart(prev_token, token):
                    completed = "", token, end_mask | 1 << len(pending)
        candidates.append(completed)

        shared_end_mask = reduce(and_, [end_mask for _, _, end_mask in candidates])
        n_committed = shared_end_mask.bit_length() - 1
        pending = pending[n_committed:]
        target = self._numbers.setdefault(pending, len(self._states))
        if target == len(self._states):
            record = [pending]
            for prefix, prev_token, end_mask in candidates:
                record += (
                    prefix,
                    prev_token if end_mask >> n_committed > 1 else "",
                    end_mask >> n_committed,
                )
            self._states.append(tuple(record))
        return target << _COUNT_BITS | shared_end_mask.bit_count() - 1
