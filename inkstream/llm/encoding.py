"""Batch encoding of texts to token ids within a task."""

from __future__ import annotations

import codecs
import json
import re
import string
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 64
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# An optional space followed by Latin or Cyrillic letters, which a byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-žА-я]+")
# A byte-level vocabulary maps printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_CODE_POINTS = {
    byte: 0x100 + rank
    for rank, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}
_BYTE_TO_UNICODE = "".join(
    chr(_NON_PRINTABLE_CODE_POINTS.get(byte, byte)) for byte in range(256)
)


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word and produces the same ids as encoding whole texts.

    A byte-level pre-tokenizer always splits before a space followed by non-whitespace, and between a letter and
    punctuation, so texts can safely be pre-split at those boundaries. Other tokenizers receive unsplit texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        added_tokens = [
            token["content"].encode() for token in config.get("added_tokens") or []
        ]
        self._cuts_words = _is_plain_byte_level(config)
        self._opens_word = ~np.isin(
            np.arange(256),
            [
                *range(ord("!")),
                *_WHITESPACE_LEAD_BYTES,
                *(token[0] for token in added_tokens),
            ],
        )
        self._closes_word = ~np.isin(np.arange(256), list(b"".join(added_tokens)))
        self._ids = _WordTokenCache(
            Tokenizer.from_str(tokenizer_json),
            self._cuts_words and not any(map(_is_plain_word, added_tokens)),
        )

    def encode(self, texts: pa.Array, eos_id: int) -> pa.ListArray:
        """Return the token ids of each text with ``eos_id`` appended. Texts must not be null."""
        words, first_word_indices = self._cut(texts.cast(pa.large_binary()))
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed = pa.array(
            list(map(self._ids.__getitem__, distinct_words)), pa.large_binary()
        )
        offsets, data = _get_offsets_and_data(packed.take(dict_encoded.indices))
        starts = offsets[first_word_indices] // 4
        ids = np.insert(data.view(np.int32), starts[1:], eos_id)
        return pa.ListArray.from_arrays(
            pa.array(starts + np.arange(len(starts)), pa.int32()), ids
        )

    def _cut(self, texts: pa.LargeBinaryArray) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words without copying. Return the words and the index of each text's first word."""
        offsets, data = _get_offsets_and_data(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            candidates = np.flatnonzero(data[:-1] < ord("0"))
            prev_byte, current_byte, next_byte = (
                data.take(candidates + step) for step in (-1, 0, 1)
            )
            is_word_start = (current_byte == ord(" ")) & self._opens_word.take(
                next_byte
            )
            is_boundary[candidates] = is_word_start | (
                _IS_LETTER.take(prev_byte) & self._closes_word.take(current_byte)
            )
            # Never split at a text's last byte: its lookahead byte belongs to the next text.
            is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ), np.searchsorted(word_offsets, offsets)


class _WordTokenCache(dict):
    """Bounded cache mapping each word to its token ids, packed as 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer, skip_pre_tokenizer: bool) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model if skip_pre_tokenizer else None

    def __missing__(self, word: bytes) -> bytes:
        if self._model and _is_plain_word(word):
            ids = [
                token.id
                for token in self._model.tokenize(
                    codecs.charmap_decode(word, "strict", _BYTE_TO_UNICODE)[0]
                )
            ]
        else:
            ids = self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
        packed = array("i", ids).tobytes()
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = packed
        return packed


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> CachingEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached across tasks in each Python worker."""
    return CachingEncoder(tokenizer_json)


def _get_offsets_and_data(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _is_plain_word(word: bytes) -> bool:
    return bool(_PLAIN_WORD_PATTERN.fullmatch(word.decode()))


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer's word boundaries depend only on the standard byte-level regex."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_context_sensitive = any(
        t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]
        for t in added_tokens
    )
    return is_byte_level and not (
        is_context_sensitive
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
    )
