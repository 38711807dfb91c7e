"""Batch encoding of texts to token ids, using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from lapsemart.llm.batches import lengths_to_offsets, concat_ranges, text_slices

# Possible UTF-8 lead bytes of a Unicode whitespace character.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)

# Byte-level pre-tokenization pattern. BPE merges only apply within a single match.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# tiktoken is quadratic in the length of a pre-token, so longer texts fall back to tokenizers.
_FAST_TEXT_CHARS = 1 << 13
_WORDS_PER_TEXT = 256
_BYTES_PER_CHUNK = 1 << 18


class Encoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` several times faster.

    In a byte-level vocabulary, no token crosses the space before a word. Texts are therefore split
    there, and each distinct word is encoded once by ``tiktoken`` using the file's merges.
    Other vocabularies fall back to encoding whole texts.
    """

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._definition = tokenizer.to_str()
        self._tokenizer = None
        config = json.loads(self._definition)
        self._fast = _as_tiktoken(config) if _is_plain_byte_level(config) else None
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._begins_word = np.ones(256, dtype=bool)
        added_lead_bytes = (
            token["content"].encode()[0] for token in config["added_tokens"]
        )
        self._begins_word[[*_WHITESPACE_LEAD_BYTES, *added_lead_bytes]] = False

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. Larger batches benefit more from word deduplication."""
        if not self._fast:
            yield from (self._encode_text(text.as_py()) for text in texts)
        elif len(texts):
            chunks, offsets_by_chunk = zip(
                *map(self._words, text_slices(texts, _BYTES_PER_CHUNK))
            )
            word_chunks = pa.chunked_array(chunks).dictionary_encode().chunks
            token_ids, token_offsets = self._encode_words(word_chunks[0].dictionary)
            for chunk, text_offsets in zip(word_chunks, offsets_by_chunk):
                word_indices = chunk.indices.to_numpy()
                starts = token_offsets.take(word_indices)
                lengths = token_offsets.take(word_indices + 1) - starts
                chunk_token_ids = token_ids.take(concat_ranges(starts, lengths))
                yield from np.split(
                    chunk_token_ids, lengths_to_offsets(lengths)[text_offsets[1:-1]]
                )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a zero-copy array of words, and return it with each text's offset."""
        data, text_offsets = _get_bytes_and_offsets(texts)
        is_boundary = self._cuts(data)
        is_boundary[text_offsets] = True
        # Append an empty word so that Arrow does not drop an otherwise empty chunk.
        word_offsets = np.append(np.flatnonzero(is_boundary), len(data)).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
        return words, np.searchsorted(word_offsets, text_offsets)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over offsets 0 to ``len(data)``, true at each space followed by a word."""
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & self._begins_word.take(data[1:])
        return is_boundary

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated words, then recover per-word offsets from the token byte lengths."""
        data, offsets = _get_bytes_and_offsets(words)
        is_text_start = np.append(
            ~self._cuts(data)[offsets[:-1]] | (np.diff(offsets) < 2), True
        )
        is_text_start[::_WORDS_PER_TEXT] = True
        texts = (
            str(data[start:end], "utf-8")
            for start, end in pairwise(offsets[is_text_start])
        )
        token_ids = np.concatenate([self._encode_text(text) for text in texts])
        return token_ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes.take(token_ids)), offsets
        )

    def _encode_text(self, text: str) -> np.ndarray:
        if self._fast and len(text) <= _FAST_TEXT_CHARS:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        self._tokenizer = self._tokenizer or Tokenizer.from_str(self._definition)
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Check for byte-level BPE with standard pre-tokenization and merges ordered by token id."""
    pre_tokenizer, model, added_tokens = (
        config[key] for key in ("pre_tokenizer", "model", "added_tokens")
    )
    expected = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if config["normalizer"] or not expected.items() <= (pre_tokenizer or {}).items():
        return False
    if model["type"] != "BPE" or any(model[option] for option in unsupported_options):
        return False
    merged_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    return (
        merged_ids == sorted(set(merged_ids))
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and all(
            "!" <= char <= "~" for token in added_tokens for char in token["content"]
        )
    )


def _as_tiktoken(config: dict) -> tiktoken.Encoding:
    """Convert a byte-level tokenizer config to a ``tiktoken`` encoding.

    The config stores visible bytes as themselves and all others as code points starting at 256.
    """
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    code_point_to_byte = dict(enumerate(remapped_bytes, 256))
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): token_id
        for token, token_id in config["model"]["vocab"].items()
        if token not in added_tokens
    }
    return tiktoken.Encoding(
        "own",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
