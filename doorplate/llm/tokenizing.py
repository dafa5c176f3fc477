"""Encode text with a ``tokenizers`` vocabulary, packing the token IDs as little-endian unsigned 32-bit integers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from doorplate.llm.batches import to_binary_array, get_string_buffers, split_words

ID_BYTES = 4
_REMEMBERED_BYTES = 24 << 20
_PROBE_TEXT = " The Café's  owner,\tÉmile,\n\nPAID 12.50 each!! Why? it'll... do. "


class WordCachingTokenizer:
    """Tokenizer wrapper that caches token IDs per distinct word instead of encoding every occurrence.

    The output matches the library's for tokenizers that discard whitespace, ignore case and split punctuation from
    letters. If a probe text shows a mismatch, the wrapper falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.spellings = _build_letter_normalization_map(self.tokenizer)
        self.plain_letters = frozenset(map(chr, self.spellings))
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self.by_words = self._encode_by_words(probe).equals(self._encode_whole(probe))

    def encode(self, texts: pa.Array) -> pa.Array:
        return (
            self._encode_by_words(texts) if self.by_words else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        return _encode_texts(texts, self._text_ids)

    def _text_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, word: str) -> list[int]:
        """Encode a word, calling the model directly if it is a single pre-token with a known normalized form."""
        if self.plain_letters.issuperset(word):
            return [
                token.id
                for token in self.model.tokenize(word.translate(self.spellings))
            ]
        return self._text_ids(word)

    def _encode_by_words(self, texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts)
        parts = _split_trailing_punctuation(
            words.dictionary, self.plain_letters
        ).dictionary_encode()
        part_token_ids = self._recall(parts.dictionary).take(parts.indices)
        word_token_ids = _concat_pieces(part_token_ids, np.arange(0, len(parts) + 1, 2))
        return _concat_pieces(word_token_ids.take(words.indices), offsets)

    def _recall(self, words: pa.Array) -> pa.Array:
        if self.known_words.nbytes + self.known_ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(words, self.known_words).fill_null(-1).to_numpy().copy()
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known_words) + np.arange(
            len(uncached_words)
        )
        self.known_words = pa.concat_arrays([self.known_words, uncached_words])
        self.known_ids = pa.concat_arrays(
            [self.known_ids, _encode_texts(uncached_words, self._word_ids)]
        )
        return self.known_ids.take(cache_indices)

    def _forget(self) -> None:
        self.known_words, self.known_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_binary()
        )


def _build_letter_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin, Greek or Cyrillic letter that does not split a word to its normalized form."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}
    normalization_map = {}
    for letter in filter(str.isalpha, map(chr, range(0x530))):
        pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(f"a{letter}a")
        )
        if len(pre_tokens) == 1:
            normalization_map[ord(letter)] = pre_tokens[0][0][1:-1]
    return normalization_map


def _encode_texts(texts: pa.Array, encode_fn: Callable[[str], list[int]]) -> pa.Array:
    token_ids, offsets = [], [0]
    for text in texts.to_numpy(zero_copy_only=False):
        token_ids += encode_fn(text)
        offsets.append(len(token_ids))
    return to_binary_array(np.array(token_ids, "<u4"), np.array(offsets))


def _split_trailing_punctuation(
    words: pa.Array, plain_letters: frozenset[str]
) -> pa.Array:
    """Split each word in two before any punctuation that follows its last letter, and lowercase alphabetic parts."""
    data, offsets = get_string_buffers(words)
    stems = pc.ascii_rtrim(words, ".,;:!?")
    ends_in_letter = pc.is_in(
        pc.utf8_slice_codeunits(stems, -1), pa.array(plain_letters, stems.type)
    )
    part_offsets = np.repeat(offsets, 2)[:-1]
    part_offsets[1::2] += pc.if_else(
        ends_in_letter, pc.binary_length(stems), pc.binary_length(words)
    ).to_numpy()
    parts = to_binary_array(data, part_offsets).view(pa.large_string())
    return pc.if_else(pc.utf8_is_alpha(parts), pc.ascii_lower(parts), parts)


def _concat_pieces(pieces: pa.Array, offsets: np.ndarray) -> pa.Array:
    data, byte_offsets = get_string_buffers(pieces)
    return to_binary_array(data, byte_offsets[offsets])
