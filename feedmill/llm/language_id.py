"""Language identification by cross-parsing entropy.

Each language is modelled as a suffix automaton over labelled reference text. A document is parsed
into the longest phrases each automaton matches, and is assigned the language that encodes it in the
fewest bits. A phrase costs an offset into the reference plus a length, which keeps scores
comparable for languages with little training data.

Texts are normalized to lowercase words and parsed in full. They are split into 512-byte lanes for
vectorized parsing; a phrase can continue across a lane boundary.
"""

import unicodedata
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm import arrays, texts
from feedmill.llm.frames import materialize, text_or_empty, with_text_columns
from feedmill.llm.suffix_automaton import PAD_BYTE, build_automaton, count_phrases
from feedmill.operators.ranking import top_k

UNDETERMINED = "und"
LANE_BYTES = 512

_LENGTH_BITS = 8
# Total reference text budget across all languages. An automaton has at most three 12-byte
# transitions per reference byte, so this caps the model at 72 MiB.
_MODEL_TEXT_BYTES = 1 << 21
_SLICE_BYTES = 1 << 23


class Language(NamedTuple):
    """The model for one language: its label, reference text size and automaton transitions."""

    lang: str
    reference_bytes: int
    edges: np.ndarray


def fit_languages(
    labelled: DataFrame, sample_docs: int = 500, reference_bytes: int = 1 << 17
) -> list[Language]:
    """Fit a model for each `lang`, ignoring rows with a null `lang` or no letters in `text`.

    Samples up to `sample_docs` texts per language by hash and keeps up to `reference_bytes` of
    their distinct lanes. With many languages, that limit is lowered to keep the total within 2 MiB.
    """
    sample, num_languages = _sample_per_language(labelled, sample_docs)
    max_lanes = min(reference_bytes, _MODEL_TEXT_BYTES // max(num_languages, 1)) // (
        LANE_BYTES + 1
    )
    if max_lanes < 1:
        raise ValueError(
            f"there is no room for a lane of each of {num_languages} languages"
        )

    def fit_group(group: pa.Table) -> pa.Table:
        selected = []
        for batch in texts.slice_batches(group.to_batches()):
            lanes = {
                lane.tobytes().rstrip(bytes([PAD_BYTE]))
                for lane in _encode_lanes(batch["text"])[0]
            }
            selected = sorted(
                lanes.union(selected), key=lambda lane: (zlib.crc32(lane), lane)
            )
            del selected[max_lanes:]
        reference = bytes([PAD_BYTE]).join(selected)
        edges = build_automaton(reference).tobytes()
        return pa.table(
            {"lang": group["lang"][:1], "size": [len(reference)], "edges": [edges]}
        )

    models = sample.groupBy("lang").applyInArrow(
        fit_group, "lang string, size bigint, edges binary"
    )
    return [
        Language(lang, size, np.frombuffer(edges, np.int32).reshape(-1, 3))
        for lang, size, edges in sorted(models.filter("size > 0").collect())
    ]


def identify_languages(docs: DataFrame, languages: list[Language]) -> DataFrame:
    """Predict each document's language, adding `lang_pred`, `bits_per_byte` and `score`.

    `score` estimates the fraction of the text in the predicted language: its normalized likelihood
    per lane, averaged over bytes. It is low for very short or mixed-language texts.

    Null texts and texts without letters get `und`, null and 0, as do all texts if `languages` is
    empty. Ties go to the first language. Rows are scored independently, including duplicates.
    """
    models_bc = docs.sparkSession.sparkContext.broadcast(
        [tuple(model) for model in languages]
    )

    def predict(batch: pa.Array) -> dict:
        encoded = [
            _encode_lanes(chunk["text"])
            for chunk in texts.slice_batches([pa.record_batch({"text": batch})])
        ]
        lanes, sizes = map(np.concatenate, zip(*encoded))
        lane_counts = -(-sizes // LANE_BYTES)
        doc_idx = arrays.segment_ids(lane_counts)
        lane_idx = arrays.concat_ranges(0, lane_counts)
        lane_sizes = np.minimum(sizes[doc_idx] - lane_idx * LANE_BYTES, LANE_BYTES)
        transposed_lanes = np.ascontiguousarray(lanes.T)

        # Index 0 is `und`, which remains the prediction only if no language is scored.
        best_lang = np.zeros(len(batch), int)
        min_bits = np.full(len(batch), np.inf)
        best_lane_bits = np.zeros(len(lanes))
        log_evidence = np.full(len(lanes), -np.inf)
        for lang_idx, (_, reference_bytes, edges) in enumerate(
            models_bc.value, start=1
        ):
            phrase_bits = np.log2(reference_bytes) + _LENGTH_BITS
            phrase_counts = count_phrases(edges, transposed_lanes, lane_idx > 0)
            bits = np.bincount(doc_idx, phrase_counts, len(batch)) * phrase_bits
            is_better = (bits < min_bits) & (sizes > 0)
            best_lang[is_better], min_bits[is_better] = lang_idx, bits[is_better]
            best_lane_bits = np.where(
                is_better[doc_idx], phrase_counts * phrase_bits, best_lane_bits
            )
            log_evidence = np.logaddexp2(log_evidence, phrase_counts * -phrase_bits)

        probs = np.where(
            best_lang[doc_idx] > 0, np.exp2(-best_lane_bits - log_evidence), 0
        )
        return {
            "lang_pred": pa.array(
                [UNDETERMINED, *(model[0] for model in models_bc.value)]
            ).take(best_lang),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(sizes, 1), mask=best_lang == 0
            ),
            "score": np.bincount(doc_idx, probs * lane_sizes, len(batch))
            / np.maximum(sizes, 1),
        }

    schema = "lang_pred string, bits_per_byte double, score double"
    return with_text_columns(docs, predict, schema, _SLICE_BYTES)


def _sample_per_language(
    labelled: DataFrame, sample_docs: int
) -> tuple[DataFrame, int]:
    """Return the lowest-hash texts for each language, and the number of languages.

    Rows are counted per language first, so only about twice the sample size is shuffled.
    """
    # Include the id in the hash so that a heavily duplicated text cannot fill the sample.
    sample_key = F.pmod(F.xxhash64("text", "doc_id"), F.lit(2**53)) / 2**53
    rows = labelled.select(F.col("lang").cast("string"), text_or_empty(), sample_key)
    rows = (
        rows.toDF("lang", "text", "draw").dropna().filter(F.col("text").rlike(r"\p{L}"))
    )
    limit = F.greatest(F.min("draw"), 2 * sample_docs / F.count("*")).alias("limit")
    limits = materialize(rows.groupBy("lang").agg(limit))
    candidates = rows.join(limits, "lang").filter(F.col("draw") <= F.col("limit"))
    return top_k(candidates, sample_docs, ["draw"], per=["lang"]), limits.count()


def _fold_letter_or_space(character: str) -> int:
    return (
        texts.fold(character)
        if unicodedata.category(character)[0] in "LM"
        else ord(" ")
    )


def _encode_lanes(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return padded UTF-8 lanes of space-terminated words, and each text's encoded byte size."""
    points, offsets = texts.code_points(batch)
    has_letter = np.logical_or.reduceat(
        texts.translate(points, str.isalpha, bool), offsets[:-1]
    )
    folded = texts.translate(points, _fold_letter_or_space, np.uint32)
    keep_mask = folded != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    normalized = folded[keep_mask].tobytes().decode("utf-32-le")
    bounds = arrays.counts_to_offsets(keep_mask)
    encoded = [
        normalized[start:end].encode() if is_valid else b""
        for start, end, is_valid in zip(
            bounds[offsets[:-1]], bounds[offsets[1:]], has_letter
        )
    ]
    padded = b"".join(
        text + bytes([PAD_BYTE]) * (-len(text) % LANE_BYTES) for text in encoded
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES), np.array(
        [*map(len, encoded)]
    )
