"""Synthetic text and edge-case documents for the corpus tests."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

DOCUMENT_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ka lo mi nu pe ra si to vu be da fé go hü ji".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic text from synthetic words and occasional stop words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and"])
            if i % 7 == 3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for i in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Return `text` with an "x" appended to the words at the given positions."""
    return " ".join(
        word + "x" * (i in positions) for i, word in enumerate(text.split(" "))
    )


BENCHMARK = [
    (1, generate_text(90, 30)),
    (1, generate_text(90, 30)),
    (None, generate_text(91, 20)),
    (2, None),
    (3, ""),
]


def build_edge_case_documents() -> list[tuple]:
    """Build documents with nulls, empty and very long texts, ties, and duplicate rows and IDs."""
    footer = "\nAll rights are reserved by the authors"
    return [
        (1, generate_text(1, 80) + footer),
        (1, generate_text(1, 80) + footer),
        (2, generate_text(1, 80) + footer),
        (3, replace_words(generate_text(1, 80), 40) + footer.upper() + " \r"),
        (4, generate_text(2, 70) + footer),
        (4, generate_text(3, 70) + " " + generate_text(90, 30)),
        (5, None),
        (6, ""),
        (7, " \t\n\x0b\x0c\r\n"),
        (8, "12345 !!! 😀 \x00"),
        (9, "日本語のテキスト。" * 30),
        (10, "ha " * 3000),
        (-11, generate_text(4, 60_000)),
        (2**62, "<|endoftext|> it's  spaced \n\n out "),
        (None, generate_text(2, 70) + footer),
        (None, generate_text(5, 60)),
        (None, None),
    ]


def read_documents(dataset_dir: str) -> list[tuple]:
    """Read a dataset's documents as (doc_id, text) tuples."""
    table = pq.read_table(f"{dataset_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_multiset(df: DataFrame) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def rank(doc_id: int | None) -> float:
    """Return a sort key that orders IDs ascending, nulls last."""
    return float("inf") if doc_id is None else doc_id
