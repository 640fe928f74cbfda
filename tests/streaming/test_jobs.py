"""Tests for streaming jobs across runs: late, duplicate and out-of-order data, and failures."""

import os
from datetime import date
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedmill import storage
from feedmill.sinks.keyed_table import KeyedTable
from feedmill.streaming import curated, ratings, totals, videos, weather
from feedmill.streaming.runner import find_duplicate_candidates
from tests.comparing import get_executed_plan, collect_sorted_tuples

MONDAY_EPOCH_SECONDS = 1_704_067_200
WEEK_SECONDS = 7 * 86_400


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes each non-empty text or row list to a file, then runs a job."""

    def write_inputs_and_run(job, *payloads):
        is_text = isinstance(payloads[0], str)
        landing_dir = tmp_path / ("landing" if is_text else "landing.parquet")
        landing_dir.mkdir(exist_ok=True)
        for payload in filter(None, payloads):
            file = landing_dir / f"delivery-{len(list(landing_dir.iterdir()))}"
            if is_text:
                file.write_bytes(payload.encode())
            else:
                pq.write_table(pa.Table.from_pylist(payload), file)
        return job(spark, str(landing_dir), f"{tmp_path}/job")

    return write_inputs_and_run


def inject_failure(func, fail_after_call: bool):
    def failing_wrapper(*args):
        if fail_after_call:
            func(*args)
        raise InterruptedError("stopped by the test")

    return failing_wrapper


def test_word_counts_accumulate_across_batches_and_runs(spark, run, tmp_path):
    run(partial(totals.stream_word_count, max_batch_bytes=1), "a b.\r\n", "a\n\n")
    assert collect_sorted_tuples(run(totals.stream_word_count, "b a")) == [
        ("", 1),
        ("a", 3),
        ("b", 2),
    ]
    assert len(list(tmp_path.glob("job/table/*_changes"))) == 3
    assert list(tmp_path.glob("job/progress/state/**/*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    "is_stored", [False, True], ids=["before storing", "after storing"]
)
def test_retried_batch_is_counted_exactly_once(run, monkeypatch, is_stored):
    run(totals.stream_customer_spend, "a,1,0.004\n")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            KeyedTable, "upsert", inject_failure(KeyedTable.upsert, is_stored)
        )
        run(totals.stream_customer_spend, "a,1,0.004\nb,1,2\nb,1\n")

    result_df = run(totals.stream_customer_spend, "a,1,1\n")
    assert collect_sorted_tuples(result_df) == [("a", 3, 1.01), ("b", 1, 2.0)]


def test_ratings_are_deduplicated_regardless_of_formatting(run):
    run(ratings.stream_distinct_ratings, "1\t2\t3\t4\n" * 50)
    result_df = run(ratings.stream_distinct_ratings, " 01 2  3 4\n1 2 4 4\n1 2 9 4\n")
    assert collect_sorted_tuples(result_df) == [(1, 2, 3, 4), (1, 2, 4, 4)]


@pytest.mark.parametrize(
    "is_stored", [False, True], ids=["before storing", "after storing"]
)
def test_retried_ratings_batch_is_written_exactly_once(run, monkeypatch, is_stored):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(storage, "move", inject_failure(storage.move, is_stored))
        run(ratings.stream_distinct_ratings, "1 2 3 4\n")
    result_df = run(ratings.stream_distinct_ratings, "no rating in this batch\n")
    assert collect_sorted_tuples(result_df) == [(1, 2, 3, 4)]


def test_file_is_ingested_regardless_of_modification_time(run, tmp_path):
    run(ratings.stream_distinct_ratings, "1 1 1 1\n")
    restored_file = tmp_path / "landing" / "restored-from-backup"
    restored_file.write_text("2 2 2 2\n")
    os.utime(restored_file, (WEEK_SECONDS, WEEK_SECONDS))
    assert collect_sorted_tuples(run(ratings.stream_distinct_ratings, "")) == [
        (1, 1, 1, 1),
        (2, 2, 2, 2),
    ]


def test_late_rating_extends_or_merges_existing_sessions(run):
    def ingest_ratings(*timestamps: int) -> list[tuple]:
        lines = "".join(f"7 1 5 {timestamp}\n" for timestamp in timestamps)
        return collect_sorted_tuples(
            run(ratings.stream_rating_sessions, lines).drop("user_id")
        )

    assert ingest_ratings(2000, 5600, 7401) == [
        (2000, 2000, 1),
        (5600, 5600, 1),
        (7401, 7401, 1),
    ]
    assert ingest_ratings(3800, 200) == [(200, 5600, 4), (7401, 7401, 1)]
    assert ingest_ratings(7400, 7400) == [(200, 7401, 7)]


def test_late_ratings_update_top_movies_for_past_week(run, tmp_path):
    (tmp_path / "titles").write_text("11|Sleeper\n")
    job = partial(ratings.stream_weekly_top_movies, titles_path=f"{tmp_path}/titles")
    run(job, "".join(f"1 {movie} 5 {MONDAY_EPOCH_SECONDS}\n" for movie in range(1, 12)))
    result_df = run(
        job,
        f"1 1 5 {MONDAY_EPOCH_SECONDS + WEEK_SECONDS}\n2 11 5 {MONDAY_EPOCH_SECONDS + WEEK_SECONDS - 1}\n",
    )
    assert collect_sorted_tuples(result_df) == [
        (date(2024, 1, 1), 1, 11, "Sleeper", 2),
        *((date(2024, 1, 1), movie + 1, movie, None, 1) for movie in range(1, 10)),
        (date(2024, 1, 8), 1, 1, None, 1),
    ]


def test_alerts_follow_line_order_when_files_arrive_out_of_order(run):
    def ingest_readings(tmin_by_line: dict[int, int]) -> list[tuple]:
        lines = [
            {"line_no": line_no, "line": f"s,,TMIN,{value}"}
            for line_no, value in tmin_by_line.items()
        ]
        return collect_sorted_tuples(
            run(weather.stream_station_records, lines).drop("station", "kind")
        )

    assert ingest_readings({1: 5, 2: 5, 5: 3}) == [(1, 5.0, None), (5, 3.0, 5.0)]
    assert ingest_readings({6: 4, 2**40: -9})[2:] == [(2**40, -9.0, 3.0)]
    assert ingest_readings({3: 1}) == [
        (1, 5.0, None),
        (3, 1.0, 5.0),
        (2**40, -9.0, 1.0),
    ]


def test_alerts_require_line_numbers(run):
    with pytest.raises(ValueError, match="in what order"):
        run(weather.stream_station_records, "s,,TMIN,1\n")


def test_late_trending_row_updates_only_first_trending_date(run):
    row = {"video_id": "v", "trending_date": "24.01.02", "title": "new", "views": 5}
    run(videos.stream_video_latest_state, [row, row | {"title": "tied", "views": 4}])
    late_row = row | {
        "trending_date": "24.31.01",
        "title": "old",
        "views": 9,
        "likes": 1,
    }
    result_df = run(videos.stream_video_latest_state, [late_row])
    assert collect_sorted_tuples(result_df) == [
        ("v", date(2024, 1, 31), date(2024, 2, 1), "new", 5, None)
    ]


def test_resumable_load_ingests_each_file_once_and_excludes_failed_runs(run, tmp_path):
    def load(run_no: int, *payloads: list[dict]) -> list[tuple]:
        job = partial(videos.videos_resumable_load, job_name="daily", load_run=run_no)
        return collect_sorted_tuples(
            run(job, *payloads).select("custom_column", "load_run")
        )

    first_run_rows = [("twice", 1), ("twice", 1)]
    assert load(1, [{"description": "twice"}] * 2) == load(2, []) == first_run_rows

    with pytest.raises(StreamingQueryException):
        load(
            3,
            [{"description": "sound"}],
            [{"views": "a text, made up to be unreadable"}],
        )
    pq.write_table(
        pa.table({"description": ["mended"]}), tmp_path / "landing.parquet/delivery-2"
    )
    assert load(3, []) == [("mended", 3), ("sound", 3), *first_run_rows]


def test_resumable_load_supports_custom_schema_and_mapping(run):
    table_options = {
        "schema": "id string, spare int",
        "mapping": [("id", "string", "meter", "long")],
    }
    job = partial(videos.videos_resumable_load, job_name="meters", **table_options)
    run(partial(job, load_run=1), [{"id": "7"}])
    assert collect_sorted_tuples(run(partial(job, load_run=2), [{"id": "8"}])) == [
        (7, 1),
        (8, 2),
    ]


@pytest.mark.parametrize(
    "is_stored", [False, True], ids=["before storing", "after storing"]
)
@pytest.mark.parametrize("subject", ["sessions", "weeks", "alerts"])
def test_retried_upsert_is_applied_exactly_once(
    run, tmp_path, monkeypatch, subject, is_stored
):
    (tmp_path / "titles").write_text("1|One\n")
    rating_payloads = [
        f"7 1 5 {MONDAY_EPOCH_SECONDS + offset}\n" for offset in (0, 3000, 1500)
    ]
    tmin_payloads = [
        [{"line_no": line_no, "line": f"s,,TMIN,{tmin}"}]
        for line_no, tmin in ((2, 5), (1, 4), (3, 3))
    ]
    job, payloads, expected = {
        "sessions": (
            ratings.stream_rating_sessions,
            rating_payloads,
            [(7, MONDAY_EPOCH_SECONDS, MONDAY_EPOCH_SECONDS + 3000, 3)],
        ),
        "weeks": (
            partial(ratings.stream_weekly_top_movies, titles_path=f"{tmp_path}/titles"),
            rating_payloads,
            [(date(2024, 1, 1), 1, 1, "One", 3)],
        ),
        "alerts": (
            weather.stream_station_records,
            tmin_payloads,
            [(1, "s", "TMIN", 4.0, None), (3, "s", "TMIN", 3.0, 4.0)],
        ),
    }[subject]

    run(job, payloads[0])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            KeyedTable, "upsert", inject_failure(KeyedTable.upsert, is_stored)
        )
        run(job, payloads[1])
    assert collect_sorted_tuples(run(job, payloads[2])) == expected


def test_duplicate_lookup_for_very_late_rating_does_not_shuffle_stored_rows(
    spark, table, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    stored_df = spark.range(0, 100 * WEEK_SECONDS, 3600).toDF("second")
    candidates_df = find_duplicate_candidates(
        stored_df, table([(0,), (99 * WEEK_SECONDS,), (5,)], "second bigint"), "second"
    )
    assert collect_sorted_tuples(candidates_df) == [(0,), (99 * WEEK_SECONDS,)]
    assert "hashpartitioning" not in get_executed_plan(
        candidates_df
    ) and "<= 86399" in get_executed_plan(candidates_df)


def test_curated_load_resumes_and_writes_only_populated_fields_per_run(run, tmp_path):
    mapping = [("id", "string", "name", "string"), ("n", "choice", "n", "choice")]
    job = partial(curated.curated_resumable_load, job_name="daily", mapping=mapping)
    run(job, '{"id": "a", "n": 1}\n\n')
    # The second line is intentionally truncated.
    with pytest.raises(StreamingQueryException, match="not one JSON object"):
        run(partial(job, strict=True), '{"n": [1, 2]}\n{"id": "c\n')
    assert len(list(tmp_path.glob("job/daily/table/batch_no=*"))) == 1

    for _ in range(2):
        assert collect_sorted_tuples(run(job, "").drop("line_no")) == [
            (1, "a", (1, None, None, None, None), "n.as_long,name"),
            (2, None, (None, None, None, None, "[1, 2]"), "n.as_json"),
        ]
    second_batch = pq.read_table(tmp_path / "job/daily/table/batch_no=1")
    assert "name" not in second_batch.column_names and second_batch[
        "n"
    ].to_pylist() == [{"as_json": "[1, 2]"}]
    assert pq.read_table(tmp_path / "job/daily/quarantine")["line"].to_pylist() == [
        '{"id": "c'
    ]
