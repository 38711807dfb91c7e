"""Multi-pattern glob matching with a bit-parallel Shift-And automaton.

Each pattern occupies a bit range in a state vector of 64-bit words: one start bit and one bit per
character it must consume. A star is a self-loop on the preceding bit. Consuming a character
shifts and masks the whole state, which advances all patterns at once without backtracking.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

from lapsemart.llm.batches import bounded_slices, lengths_to_offsets

_PART = re.compile(r"\*\*|\\.|.", re.DOTALL)
_WILDCARDS = ("?", "*", "**")
_MAX_VALUES_IN_MEMORY = 1 << 20


def escape(text: str) -> str:
    """Escape glob metacharacters so the text is matched literally."""
    return re.sub(r"[*?\\]", r"\\\g<0>", text)


class GlobSet:
    """Glob patterns matched against entire strings, in priority order.

    ``?`` matches one non-slash character and ``*`` matches zero or more. ``**`` matches any
    sequence, including slashes. A backslash escapes the next character.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        parsed = [_PART.findall(pattern) for pattern in patterns]
        literals = {
            token[-1]
            for tokens in parsed
            for token in tokens
            if token not in _WILDCARDS
        }
        alphabet = sorted(literals | {"/"})
        # Masks have one row per alphabet character, plus a final row for all other characters.
        char_to_row = {character: row for row, character in enumerate(alphabet)}
        no_slash = np.arange(len(alphabet) + 1) != char_to_row["/"]
        widths = [1 + sum(token[0] != "*" for token in tokens) for tokens in parsed]
        self._alphabet = np.array(
            [ord(character) for character in alphabet], dtype=np.uint32
        )
        self._first_bits = lengths_to_offsets(widths)
        num_words = self._first_bits[-1] // 64 + 1
        self._steps, self._loops = np.zeros(
            (2, len(alphabet) + 1, num_words), dtype=np.uint64
        )
        self._initial, self._accepting = np.zeros((2, num_words), dtype=np.uint64)

        for bit, tokens in zip(self._first_bits.tolist(), parsed):
            _set_bit(self._initial, ..., bit)
            for token in tokens:
                if token[0] == "*":
                    _set_bit(self._loops, no_slash if token == "*" else ..., bit)
                else:
                    bit += 1
                    _set_bit(
                        self._steps,
                        no_slash if token == "?" else char_to_row[token[-1]],
                        bit,
                    )
            _set_bit(self._accepting, ..., bit)

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none match."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        longest_first = np.argsort(-lengths)
        memory_costs = lengths[longest_first] + len(self._initial)
        matches = np.empty(len(texts), dtype=np.int32)
        for batch in bounded_slices(memory_costs, _MAX_VALUES_IN_MEMORY):
            rows = longest_first[batch]
            states = self._run("".join(texts[row] for row in rows), lengths[rows])
            matches[rows] = self._first_accepted(states)
        return matches

    def _run(self, joined_text: str, lengths: np.ndarray) -> np.ndarray:
        """Process concatenated texts (longest first) in lockstep and return their final states."""
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), dtype="<u4")
        rows = np.searchsorted(self._alphabet, code_points)
        rows[self._alphabet.take(rows, mode="clip") != code_points] = len(
            self._alphabet
        )
        starts = lengths_to_offsets(lengths)
        states = np.tile(self._initial, (len(lengths), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:num_active]
            mask_rows = rows[starts[:num_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state[:] = shifted & self._steps[mask_rows] | state & self._loops[mask_rows]
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._accepting
        first_word = (accepted != 0).argmax(axis=1)
        word = accepted[np.arange(len(states)), first_word]
        lowest_bit = 64 * first_word + np.bitwise_count(~word & (word - 1))
        pattern_index = np.searchsorted(self._first_bits, lowest_bit, side="right") - 1
        return np.where(word != 0, pattern_index, -1)


def _set_bit(masks: np.ndarray, rows, bit: int) -> None:
    masks[rows, bit // 64] |= np.uint64(1 << bit % 64)
