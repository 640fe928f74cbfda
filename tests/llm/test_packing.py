"""Tests for tokenization, Hilbert curve ordering and lossless sequence packing."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedmill.llm.hilbert import hilbert_keys
from feedmill.llm.packing import assemble_sequences, pack_documents
from feedmill.llm.queries import packed_pieces
from feedmill.llm.tokenizing import Encoder
from tests.llm.corpus import collect_multiset, generate_text, read_documents

TEXT_FRAGMENTS = [
    *"  \n\t\r'.!1aé日😀\x00\x1c\x85  　",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def read_tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_str(read_tokenizer_file(name))
    encoder = Encoder(read_tokenizer_file(name), 50)

    @settings(max_examples=400)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_token_ids_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected

    assert_token_ids_match()


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_every_token_exactly_once_without_gaps(spark, corpus):
    pieces = packed_pieces(spark, corpus).orderBy("sequence_id", "offset").collect()
    position, packed_docs = 0, []
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, 1024)
        assert 0 < piece.length <= 1024 - piece.offset
        position += piece.length
        if piece.start == 0:
            packed_docs.append([])
        packed_docs[-1].append(piece)

    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    expected_tokens = defaultdict(list)
    for doc_id, text in read_documents(corpus):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected_tokens[doc_id, len(token_ids)].append(np.array(token_ids, "<u4"))
    for doc_pieces in packed_docs:
        token_ids = expected_tokens[
            doc_pieces[0].doc_id, doc_pieces[0].doc_tokens
        ].pop()
        start = 0
        for piece in doc_pieces:
            checksum = zlib.crc32(token_ids[start : start + piece.length])
            assert (piece.start, piece.ids_crc32) == (start, checksum)
            start += piece.length
        assert start == len(token_ids)
    assert not any(expected_tokens.values())


def test_hilbert_order_clusters_documents_by_language(spark, sample):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    first_pieces_df = (
        pack_documents(docs_df).filter("start = 0").join(docs_df, "doc_id")
    )
    ordered_rows = (
        first_pieces_df.orderBy("sequence_id", "offset")
        .select("lang", "curve_key")
        .collect()
    )
    assert all(
        prev.curve_key <= curr.curve_key for prev, curr in pairwise(ordered_rows)
    )
    baseline_rate = sum(
        (n / len(ordered_rows)) ** 2
        for n in Counter(r.lang for r in ordered_rows).values()
    )
    same_lang_rate = np.mean(
        [prev.lang == curr.lang for prev, curr in pairwise(ordered_rows)]
    )
    assert same_lang_rate > 0.9 > 0.5 > baseline_rate


def test_packing_is_independent_of_partitioning_with_duplicate_texts(documents):
    docs_df = documents([(i, generate_text(i * (i % 3 == 0), 20)) for i in range(300)])
    assert collect_multiset(
        pack_documents(docs_df.coalesce(1), 64)
    ) == collect_multiset(pack_documents(docs_df.repartition(7), 64))


@pytest.mark.parametrize(
    ("words", "last"), [(9, [257, 0]), (10, [257, 257, 0, 7, 7, 7, 7, 7])]
)
def test_pads_sequence_unless_length_is_power_of_two(documents, words, last):
    pieces_df = pack_documents(documents([(1, " a" * words)]), sequence_length=8)
    sequences = (
        assemble_sequences(pieces_df, 8, pad_id=7).orderBy("sequence_id").collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [257] * 8,
        last,
    ]
