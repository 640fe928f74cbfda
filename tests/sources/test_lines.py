"""Tests for text file reading, line numbering and archiving."""

import gzip
from functools import partial

import pytest

from feedmill.plans.feeds.archive import archive_deliveries, transcode_feed
from feedmill.sources import lines as line_source
from feedmill.sources.lines import read_lines
from feedmill.sources.rejects import DECODING_ERROR, RejectedLineError
from tests.comparing import get_executed_plan, collect_sorted_tuples


def collect_numbered_lines(lines_df) -> list[tuple]:
    return collect_sorted_tuples(
        line_source.assign_line_numbers(lines_df).select("line_no", "line")
    )


def test_lines_are_numbered_in_file_order_regardless_of_line_endings(spark, tmp_path):
    (tmp_path / "a b.txt").write_bytes(b"crlf\r\n\r\ninner\rcr\n")
    (tmp_path / "b.txt").write_bytes(b"")
    (tmp_path / "c.txt.gz").write_bytes(gzip.compress("é\nno ending".encode()))
    expected = ["crlf", "", "inner\rcr", "é", "no ending"]
    assert collect_numbered_lines(read_lines(spark, str(tmp_path), "feed")) == list(
        enumerate(expected, 1)
    )


def test_line_order_is_preserved_across_input_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [f"line {n}" for n in range(1_000)]
    for name, file_lines in (
        ("1", lines[:900]),
        ("2", lines[900:905]),
        ("3", lines[905:]),
    ):
        (tmp_path / name).write_text("\n".join(file_lines))
    lines_df = read_lines(spark, str(tmp_path), "feed")
    assert [row.line for row in lines_df.sort("line_no").collect()] == lines
    assert collect_numbered_lines(lines_df) == list(enumerate(lines, 1))


def test_read_lines_scans_once_without_shuffle_or_session_config_changes(
    spark, tmp_path
):
    (tmp_path / "a").write_text("one\n")
    plan = get_executed_plan(read_lines(spark, str(tmp_path), "feed"))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_missing_feed_raises_file_not_found(spark, odd, tmp_path):
    (tmp_path / "other_feed").mkdir()
    for dataset in (odd, str(tmp_path)):
        with pytest.raises(FileNotFoundError):
            read_lines(spark, dataset, "missing_feed")


def test_archive_ingests_each_file_once_in_arrival_order(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    archive_dir = tmp_path / "feed.parquet"
    landing_dir.mkdir()

    def archive_and_read() -> list[tuple]:
        archive_deliveries(spark, str(landing_dir), str(archive_dir))
        return collect_numbered_lines(read_lines(spark, str(tmp_path), "feed"))

    (landing_dir / "z [1] 100%.txt").write_bytes(b"first\r\nsecond\r\n")
    assert archive_and_read() == archive_and_read() == [(1, "first"), (2, "second")]

    spark.range(1).toDF("line_no").write.parquet(
        f"{archive_dir}/_incoming/first_line_no=3-stopped"
    )
    (landing_dir / "a.txt").write_bytes(b"third\n")
    assert archive_and_read() == [(1, "first"), (2, "second"), (3, "third")]


def test_archive_ingests_backlog_in_batches_without_rereading_archived_lines(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    archive_dir = tmp_path / "feed.parquet"
    landing_dir.mkdir()
    for name in "abc":
        (landing_dir / name).write_text(name)
    archived_df = archive_deliveries(
        spark, str(landing_dir), str(archive_dir), files_at_once=2
    )
    assert collect_numbered_lines(archived_df) == [(1, "a"), (2, "b"), (3, "c")]

    for file in archive_dir.glob("first_line_no=1/part-*"):
        file.write_text("made unreadable by the test")
    (landing_dir / "d").write_text("d")
    archive_deliveries(spark, str(landing_dir), str(archive_dir))
    assert collect_numbered_lines(
        spark.read.parquet(f"{archive_dir}/first_line_no=4")
    ) == [(4, "d")]


@pytest.mark.parametrize(
    ("encoding", "texts"),
    [
        ("latin-1", ["Misérables\x80", "ï¿½", "\x81"]),
        ("cp1252", ["Misérables€", "ï¿½", None]),
        ("UTF-8", [None, "\ufffd", None]),
    ],
)
def test_lines_are_decoded_with_declared_encoding_or_quarantined(
    spark, tmp_path, encoding, texts
):
    # These synthetic byte sequences are chosen to be valid in only some encodings.
    raw_lines = [b"Mis\xe9rables\x80", "\ufffd".encode(), b"\x81"]
    (tmp_path / "titles").write_bytes(b"\r\n".join(raw_lines))
    job = partial(transcode_feed, spark, f"{tmp_path}/titles", encoding=encoding)
    decoded_df = job(f"{tmp_path}/lines.parquet", quarantine=f"{tmp_path}/rejected")
    assert collect_numbered_lines(decoded_df) == [
        (line_no, text) for line_no, text in enumerate(texts, 1) if text
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected").select(
        "line_no", "line", "raw", "reason"
    )
    invalid_line_nos = [
        line_no for line_no, text in enumerate(texts, 1) if text is None
    ]
    assert collect_sorted_tuples(rejected_df) == [
        (n, None, raw_lines[n - 1], DECODING_ERROR) for n in invalid_line_nos
    ]
    if invalid_line_nos:
        with pytest.raises(RejectedLineError, match=f"line {invalid_line_nos[0]} in"):
            job(f"{tmp_path}/strict.parquet", strict=True)
        assert not (tmp_path / "strict.parquet").exists()


@pytest.mark.parametrize("encoding", ["utf-16", "shift_jis", "cp037"])
def test_rejects_encodings_incompatible_with_byte_level_line_splitting(
    spark, tmp_path, encoding
):
    (tmp_path / "a").write_text("one")
    with pytest.raises(ValueError, match="single-byte"):
        read_lines(spark, str(tmp_path), "feed", encoding)
