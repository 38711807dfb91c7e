"""Vectorised tokenization and word shape extraction for batches of texts.

A token is either a run of letters and digits, optionally linked by single joiners such as dots and
hyphens, or any other single visible character. Its shape is an integer with these bit fields, from
least to most significant: character classes, initial capital flag, digit count, joiner count,
single-character flag and cue word group.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from lapsemart.llm.batches import lengths_to_offsets

_PUNCTUATION = "@.-_+:/()[],"
_LOWER, _UPPER, _DIGIT, _OTHER = 1, 2, 4, 8
_PUNCTUATION_BITS = {char: 16 << index for index, char in enumerate(_PUNCTUATION)}
_JOINER_CHARS_MASK = sum(_PUNCTUATION_BITS[char] for char in "@.-_+:/")

# Context words (up to eight letters) that often appear near PII, or near numbers that are not PII.
_CUE_WORD_GROUPS = (
    ("mr", "mrs", "ms", "dr", "prof", "herr", "frau", "mme", "sra", "dear"),
    ("name",),
    ("phone", "tel", "call", "mobile", "fax"),
    ("card", "visa", "amex"),
    ("ssn", "security"),
    ("at",),
    ("dot",),
    ("version", "release", "section", "order", "invoice", "isbn", "serial"),
)
_CUE_BYTES = 8

_CHAR_CLASS_MASK = 0xFFFF
_CAPITAL_BIT = 0b1 << 16
_DIGIT_COUNT_MASK = 0b11111 << 17
_JOIN_FLAGS_MASK = 0b111 << 22
_SINGLE_CHAR_BIT = 0b1 << 25
_CUE_GROUP_MASK = 0b1111 << 26

# Each token feature is its shape ANDed with one of these masks, ordered from fine to coarse.
FEATURE_MASKS = (
    _CHAR_CLASS_MASK
    | _CAPITAL_BIT
    | _DIGIT_COUNT_MASK
    | _JOIN_FLAGS_MASK
    | _SINGLE_CHAR_BIT,
    _CHAR_CLASS_MASK | _JOIN_FLAGS_MASK,
    _CHAR_CLASS_MASK | _CAPITAL_BIT,
    _PUNCTUATION_BITS["@"] | _PUNCTUATION_BITS["."] | _SINGLE_CHAR_BIT,
    _CUE_GROUP_MASK,
)


class Tokens(NamedTuple):
    """Tokens in reading order, each with its text index, offsets within that text and shape."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    shapes: np.ndarray
    line_lengths: np.ndarray


class WordShapeExtractor:
    """Extracts word shapes using lookup tables for character classes and cue word groups."""

    def __init__(self) -> None:
        characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        self._kinds = np.where(np.strings.isalpha(characters), _LOWER, _OTHER).astype(
            np.uint16
        )
        self._kinds[np.strings.isupper(characters)] = _UPPER
        self._kinds[np.strings.isspace(characters)] = 0
        self._kinds[ord("0") : ord("9") + 1] = _DIGIT
        self._kinds[list(map(ord, _PUNCTUATION_BITS))] = list(
            _PUNCTUATION_BITS.values()
        )
        cues = sorted(
            (int.from_bytes(word.encode(), "little"), group)
            for group, words in enumerate(_CUE_WORD_GROUPS, 1)
            for word in words
        )
        self._cue_keys, self._cue_groups = np.array(cues, dtype=np.uint64).T

    def tokenize(self, texts: Sequence[str]) -> Tokens:
        joined = "\n".join(["", *texts, " " * _CUE_BYTES])
        code_points = np.frombuffer(joined.encode("utf-32-le"), dtype="<u4")
        char_classes = self._kinds.take(code_points)
        is_alnum = char_classes & (_LOWER | _UPPER | _DIGIT) != 0
        is_joiner = (
            (char_classes & _JOINER_CHARS_MASK != 0)
            & np.roll(is_alnum, 1)
            & np.roll(is_alnum, -1)
        )
        in_word = is_alnum | is_joiner
        is_continuation = in_word & np.roll(in_word, 1)
        starts = np.flatnonzero((char_classes != 0) & ~is_continuation)
        ends = np.flatnonzero((char_classes != 0) & ~np.roll(is_continuation, -1)) + 1

        def count_per_token(char_mask: np.ndarray) -> np.ndarray:
            token_indices = (
                np.searchsorted(starts, np.flatnonzero(char_mask), side="right") - 1
            )
            return np.bincount(token_indices, minlength=len(starts))

        bit_fields = {
            _CAPITAL_BIT: char_classes[starts] == _UPPER,
            _DIGIT_COUNT_MASK: count_per_token(char_classes == _DIGIT),
            _JOIN_FLAGS_MASK: count_per_token(is_joiner),
            _SINGLE_CHAR_BIT: ends - starts == 1,
            _CUE_GROUP_MASK: self._cues(code_points, starts, ends - starts),
        }
        shapes = np.bitwise_or.reduceat(char_classes, starts).astype(np.int64)
        for mask, values in bit_fields.items():
            shapes |= np.minimum(values.astype(np.int64) * (mask & -mask), mask)

        text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
        )
        line_lengths = np.diff(
            np.searchsorted(starts, np.flatnonzero(code_points == ord("\n")))
        )
        text_offsets = text_starts[text_indices]
        return Tokens(
            text_indices,
            starts - text_offsets,
            ends - text_offsets,
            shapes,
            line_lengths[line_lengths > 0],
        )

    def _cues(
        self, code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Pack each short token into an integer key and look up its cue word group (0 if none)."""
        lowercase_bytes = np.minimum(code_points, 255).astype(np.uint8) | 0x20
        windows = np.ndarray(
            len(lowercase_bytes) - _CUE_BYTES + 1, "<u8", lowercase_bytes, strides=(1,)
        )
        unused_bits = (8 * np.maximum(_CUE_BYTES - lengths, 0)).astype(np.uint64)
        keys = windows[starts] << unused_bits >> unused_bits
        cue_indices = np.searchsorted(self._cue_keys[:-1], keys)
        is_cue = (self._cue_keys[cue_indices] == keys) & (lengths <= _CUE_BYTES)
        return self._cue_groups[cue_indices] * is_cue
