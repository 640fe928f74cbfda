"""Document-level style features for quality classification, independent of topic."""

import unicodedata

import numpy as np
import pyarrow as pa

from feedmill.llm import arrays, texts
from feedmill.llm.stop_words import STOP_WORDS

_CHAR_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "stop",
    "comma",
    "exclamation",
    "symbol",
)
FEATURES = (
    *(f"{char_class}_share" for char_class in _CHAR_CLASSES),
    "log_words",
    "word_length",
    "words_per_line",
    "stop_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "distinct_line_share",
)

_PUNCTUATION_CLASSES = {
    ".": "stop",
    "?": "stop",
    ",": "comma",
    ";": "comma",
    "!": "exclamation",
}
_STOP_WORD_HASHES = np.sort(texts.word_hashes(pa.array(STOP_WORDS))[0])


def extract_text_features(batch: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. Null or empty text produces all zeros."""
    n_docs = len(batch)
    code_points, offsets = texts.code_points(batch)
    bins = np.repeat(np.arange(n_docs) * len(_CHAR_CLASSES), np.diff(offsets))
    bins += texts.translate(code_points, _char_class_index, np.uint8)
    histogram = np.bincount(
        np.delete(bins, offsets[1:] - 1), minlength=n_docs * len(_CHAR_CLASSES)
    )
    class_counts = dict(zip(_CHAR_CLASSES, histogram.reshape(n_docs, -1).T))

    words, word_offsets = texts.hash_words(
        texts.translate(code_points, texts.fold, np.uint64), offsets
    )
    lines, line_offsets = texts.hash_words(
        code_points.view(np.uint64) * (code_points != ord("\n")), offsets
    )
    trigrams, n_trigrams = texts.hash_shingles(words, word_offsets, 3, pad=True)
    n_words = np.diff(word_offsets)
    n_lines = np.diff(line_offsets)
    is_stop_word = (
        _STOP_WORD_HASHES.take(np.searchsorted(_STOP_WORD_HASHES, words), mode="clip")
        == words
    )
    doc_indices, _, word_freqs = texts.count_hashes(words, n_words)
    max_word_freq = np.zeros(n_docs, np.int64)
    np.maximum.at(max_word_freq, doc_indices, word_freqs)

    def distinct_ratio(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _safe_ratio(
            np.bincount(texts.count_hashes(hashes, counts)[0], minlength=n_docs), counts
        )

    return np.column_stack(
        (
            *(
                _safe_ratio(counts, np.diff(offsets) - 1)
                for counts in class_counts.values()
            ),
            np.log1p(n_words),
            _safe_ratio(
                class_counts["lower"] + class_counts["upper"] + class_counts["digit"],
                n_words,
            ),
            _safe_ratio(n_words, n_lines),
            _safe_ratio(arrays.segment_sums(is_stop_word, word_offsets), n_words),
            _safe_ratio(np.bincount(doc_indices, minlength=n_docs), n_words),
            _safe_ratio(max_word_freq, n_words),
            distinct_ratio(trigrams, n_trigrams),
            distinct_ratio(lines, n_lines),
        )
    )


def _char_class_index(character: str) -> int:
    category = unicodedata.category(character)[0]
    if category in "LM":
        char_class = "upper" if character.isupper() else "lower"
    elif category == "N":
        char_class = "digit"
    else:
        char_class = (
            "space"
            if character.isspace()
            else _PUNCTUATION_CLASSES.get(character, "symbol")
        )
    return _CHAR_CLASSES.index(char_class)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
