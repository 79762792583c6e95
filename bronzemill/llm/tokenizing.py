"""Batch text encoding with the ``tokenizers`` library and a word-level cache.

Byte-level BPE never merges across pre-tokenizer boundaries, so texts can be split at those boundaries,
each distinct piece encoded once, and the token ids reassembled with array operations. This matches the
library's output and is several times faster. Other tokenizer types fall back to encoding whole texts.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from bronzemill.llm.arrays import flatten_bytes

_MAX_REMEMBERED_BYTES = 16 << 20
_TEXTS_PER_CALL = 4096
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Matches a word of common Latin, Greek or Cyrillic letters, which the pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-Ρα-ωА-я]+$"
# Byte-level models map printable bytes to their Latin-1 characters and the rest to U+0100 onwards.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    0x100 + _UNPRINTABLE_BYTES.index(b) if b in _UNPRINTABLE_BYTES else b
    for b in range(0x100)
]


@lru_cache(maxsize=1)
def get_encoder(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker across tasks."""
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


class Encoder:
    """Tokenizer wrapper that adds no special tokens and encodes special-token strings as ordinary text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _uses_byte_level_pretokenizer(json.loads(definition))
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. Texts must be non-null, valid UTF-8."""
        if not self._may_cut:
            ids = self._encode_each(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        data, offsets = flatten_bytes(texts)
        is_boundary = _find_safe_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        ids = self._encode_remembering(pieces)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _encode_remembering(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces with caching. A full cache evicts its newer half, as frequent pieces appear early."""
        if self._pieces.nbytes > _MAX_REMEMBERED_BYTES:
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        dict_encoded = pieces.dictionary_encode()
        cache_to_dict_idx = pc.index_in(self._pieces, dict_encoded.dictionary)
        cache_hits = cache_to_dict_idx.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(dict_encoded.dictionary)), cache_hits)
        is_plain = pc.match_substring_regex(
            dict_encoded.dictionary.take(cache_misses), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        words = dict_encoded.dictionary.take(cache_misses[is_plain])
        other_pieces = dict_encoded.dictionary.take(cache_misses[~is_plain])
        new_ids = [self._encode_words(words), self._encode_each(other_pieces)]

        ids = pa.concat_arrays(
            [self._ids.filter(cache_to_dict_idx.is_valid()), *new_ids]
        )
        inverse_order = np.argsort(
            np.concatenate(
                [cache_hits, cache_misses[is_plain], cache_misses[~is_plain]]
            )
        )
        self._pieces = pa.concat_arrays([self._pieces, words, other_pieces])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return ids.take(inverse_order[dict_encoded.indices.to_numpy()])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words directly with the tokenizer's model, since they need no splitting."""
        tokenize = self._tokenizer.model.tokenize
        raw_words = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        byte_level_words = (
            raw_word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            for raw_word in raw_words
        )
        return pa.array(
            ([token.id for token in tokenize(word)] for word in byte_level_words),
            _TOKEN_IDS_TYPE,
            size=len(words),
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        id_batches = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_batches)


def _uses_byte_level_pretokenizer(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)`` marking guaranteed byte-level pre-tokenizer splits.

    Splits occur between a visible character and ASCII whitespace, between an ASCII letter and a comma
    or full stop, and after a single newline between visible characters.
    """

    def in_range(low: int, high: int) -> np.ndarray:
        return (data >= low) & (data <= high)

    is_graphic = in_range(0x21, 0x7E)
    is_two_byte_lead = in_range(0xC3, 0xDF)
    starts_visible = is_graphic | is_two_byte_lead
    ends_visible = is_graphic.copy()
    ends_visible[1:] |= is_two_byte_lead[:-1]
    is_space = (data == ord(" ")) | in_range(ord("\t"), ord("\r"))
    is_letter = in_range(ord("a"), ord("z")) | in_range(ord("A"), ord("Z"))
    is_punctuation = (data == ord(",")) | (data == ord("."))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (ends_visible[:-1] & is_space[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[2:-1] |= (
        ends_visible[:-2] & (data[1:-1] == ord("\n")) & starts_visible[2:]
    )
    return is_boundary
