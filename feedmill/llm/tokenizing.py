"""Batch tokenization with a word cache, so that repeated words are encoded only once."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from feedmill.llm import arrays, texts

# Mask of bytes that cannot start a whitespace character in UTF-8.
_BEGINS_WORD = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), (0xC2, 0xE1, 0xE2, 0xE3)
)
_WORDS_PER_CALL = 64
# Matches tokens that contain an ASCII digit or punctuation mark but no ASCII letter.
_NO_WORD = re.compile(r"\A(?!.*[A-Za-z]).*[!-~]")


class Encoder:
    """Batch encoder that returns the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A byte-level tokenizer never merges across a word's leading space, so texts are split there and
    encoded words are cached, up to about `max_cached_ids` ids in total. Other tokenizers encode
    each text in full. Truncation and padding are disabled.

    `is_word` flags each token id that is part of a word, as opposed to punctuation or a number.
    """

    def __init__(self, definition: str, max_cached_ids: int = 5_000_000):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered_ids = max_cached_ids
        vocabulary = self._tokenizer.get_vocab()
        self._by_word = _splits_at_spaces(self._tokenizer, vocabulary)
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.is_word = np.ones(len(self._token_bytes), bool)
        self.is_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if _NO_WORD.search(token)
            ]
        ] = False
        self._known = pa.array([], pa.binary())
        self._known_ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and per-text offsets."""
        if not self._by_word:
            ids_per_text = [self._ids(text or "") for text in batch.to_pylist()]
            return np.concatenate(ids_per_text), arrays.counts_to_offsets(
                [len(ids) for ids in ids_per_text]
            )
        data, offsets = texts.utf8_buffers(batch)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[space_positions] = _BEGINS_WORD[data[space_positions + 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = texts.binary_array(data, boundaries).dictionary_encode()

        cache_idx = self._look_up(words.dictionary)
        starts = self._offsets[cache_idx]
        counts = self._offsets[cache_idx + 1] - self._offsets[cache_idx]
        word_idx = words.indices.to_numpy()
        ids = self._known_ids[arrays.concat_ranges(starts[word_idx], counts[word_idx])]
        return (
            ids,
            arrays.counts_to_offsets(counts[word_idx])[
                np.searchsorted(boundaries, offsets)
            ],
        )

    def _forget(self) -> None:
        """Evict the newest cache entries, since the earliest words tend to be the most frequent."""
        num_retained = (
            np.searchsorted(self._offsets, self._remembered_ids * 3 // 4, "right") - 1
        )
        self._known, self._offsets = (
            self._known[:num_retained],
            self._offsets[: num_retained + 1],
        )
        self._known_ids = self._known_ids[: self._offsets[-1]]

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching misses. Words must be distinct."""
        if len(self._known_ids) > self._remembered_ids:
            self._forget()
        word_idx = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        if len(misses):
            cache_idx[misses] = len(self._known) + np.arange(len(misses))
            self._learn(words.take(misses))
        return cache_idx

    def _learn(self, words: pa.Array) -> None:
        """Encode concatenated words, split the ids per word by token byte length and cache them."""
        data, offsets = texts.utf8_buffers(words)
        starts = offsets[:-1]
        second_bytes = data[np.minimum(starts + 1, offsets[1:] - 1)]
        can_append = (data[starts] == 0x20) & _BEGINS_WORD[second_bytes]
        can_append[::_WORDS_PER_CALL] = False
        chunks = texts.binary_array(data, np.append(starts[~can_append], len(data)))
        ids = np.concatenate(
            [self._ids(chunk.decode()) for chunk in chunks.to_pylist()]
        )
        ends = np.searchsorted(
            arrays.counts_to_offsets(self._token_bytes[ids]), offsets[1:]
        )

        self._known = pa.concat_arrays([self._known, words])
        self._offsets = np.concatenate((self._offsets, len(self._known_ids) + ends))
        self._known_ids = np.concatenate((self._known_ids, ids))

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def _splits_at_spaces(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> bool:
    """Return whether tokens preserve the input bytes and never cross a word's leading space."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not getattr(tokenizer.model, "continuing_subword_prefix", None)
        and not getattr(tokenizer.model, "end_of_word_suffix", None)
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and all(
            token.content.isascii() and " " not in token.content
            for token in added_tokens
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )
