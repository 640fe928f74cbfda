"""Executor-side helpers that flatten Arrow text batches into bytes, characters, words or shingles.

Null texts are treated as empty throughout.
"""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmill.llm import arrays

# Small enough that arrays derived from one slice fit in the CPU cache.
SLICE_BYTES = 1 << 18
# Assumed per-row overhead, which bounds the row count in slices of very short texts.
_ROW_BYTES = 256


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about `text_bytes` in the `text` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        starts, counts = arrays.runs(
            arrays.run_start_mask(np.cumsum(sizes) // text_bytes)
        )
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array with one value per segment of a flat array."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, each followed by a newline, and per-text offsets."""
    data, offsets = utf8_buffers(texts)
    decoded = [
        str(data[start:end], "utf-8", "replace") for start, end in pairwise(offsets)
    ]
    codes = np.frombuffer("\n".join([*decoded, ""]).encode("utf-32-le"), "<u4")
    return codes.astype(np.intp), arrays.counts_to_offsets(
        [len(text) + 1 for text in decoded]
    )


def translate(
    codes: np.ndarray, char_fn: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map code points through a lookup table, calling `char_fn` once per distinct character."""
    counts = np.bincount(codes)
    distinct_codes = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), dtype)
    lookup[distinct_codes] = [char_fn(chr(code)) for code in distinct_codes.tolist()]
    return lookup[codes]


def fold(character: str) -> int:
    """Return the case-folded code point of a letter, mark or digit, or 0 for anything else."""
    return (
        ord(character.casefold()[0])
        if unicodedata.category(character)[0] in "LMN"
        else 0
    )


def hash_words(
    folded: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of non-zero code points, returning the hashes and per-text offsets."""
    starts = _run_starts(folded != 0)
    return _hash_segments(folded, starts), np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a case-insensitive hash of each alphanumeric run, and per-text offsets."""
    codes, offsets = code_points(texts)
    return hash_words(translate(codes, fold, np.uint64), offsets)


def whitespace_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `word_hashes`, but split on whitespace. Punctuation is excluded from the hashes."""
    codes, offsets = code_points(texts)
    starts = _run_starts(~translate(codes, str.isspace, bool))
    folded = translate(codes, fold, np.uint64)
    alnum_positions = np.flatnonzero(folded != 0)
    hashes = _hash_segments(
        folded[alnum_positions], np.searchsorted(alnum_positions, starts)
    )
    return hashes, np.searchsorted(starts, offsets)


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int, pad: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each `width`-word shingle and the number of shingles per text.

    With `pad`, a text with at least one but fewer than `width` words is padded to one shingle.
    """
    word_counts = np.diff(offsets)
    if pad:
        pad_counts = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
        hashes = np.insert(hashes, np.repeat(offsets[1:], pad_counts), 0)
        word_counts = word_counts + pad_counts
    shingle_counts = np.maximum(word_counts - width + 1, 0)
    starts = arrays.concat_ranges(
        arrays.counts_to_offsets(word_counts)[:-1], shingle_counts
    )
    return arrays.rolling_hashes(hashes, width)[starts], shingle_counts


def count_hashes(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count occurrences of each hash per text, using its upper 48 bits, for up to 65,536 texts.

    Returns arrays of text index, truncated hash and frequency, sorted by text index.
    """
    keys = np.sort(arrays.segment_ids(counts).astype(np.uint64) << 48 | hashes >> 16)
    starts, frequencies = arrays.runs(arrays.run_start_mask(keys))
    distinct_keys = keys[starts]
    return (
        (distinct_keys >> 48).astype(np.intp),
        distinct_keys & (2**48 - 1),
        frequencies,
    )


def _run_starts(mask: np.ndarray) -> np.ndarray:
    return np.flatnonzero(arrays.run_start_mask(mask) & mask)


def _hash_segments(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash each segment delimited by `starts`. Trailing zeros do not affect a segment's hash."""
    powers = np.cumprod(np.full(len(values) + 1, arrays.base_power(1)))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    segment_sums = np.diff(prefix_sums[np.append(starts, len(values))])
    return arrays.mix64(
        segment_sums * powers[len(values) - starts] * arrays.base_power(-len(values))
        + 1
    )
