"""Tests for raw text file jobs and their stored output. The malformed lines are synthetic."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from feedmill.operators.joins import MissingKeyError
from feedmill.plans.feeds import arrival, inferred, validation
from feedmill.plans.movies import popularity, tables
from feedmill.plans.orders import customers, export
from feedmill.plans.people import ages, updates
from feedmill.plans.videos import curated
from feedmill.plans.weather import corrections, extremes
from feedmill.plans.words import counts
from feedmill.sources.rejects import RejectedLineError
from tests.comparing import collect_dicts, collect_sorted_tuples

WEATHER_CSV = (
    "s,20240101,TMIN,5\r\ns,20240102,TMIN,10\r\ncut,2024\r\ns,20240101,XTMAX,-3\r\n"
)
MEMBERS_CSV = "1, Ann, 37, 1\n2, Bo, 37, 2\n3, Cy, old, 3\n4, Di, 13, -4\n"

# Per job: input text with a malformed third line, the rejection reason, and the expected rows.
CASES = {
    customers.customer_spend_totals: (
        "44,1,37.19\r\n044,2,1\r\n44,3,NaN\r\n44,4,-0.19\r\n",
        "bad amount",
        [("044", 1.0), ("44", 37.0)],
    ),
    ages.average_friends_by_age: (MEMBERS_CSV, "bad age", [(13, -4), (37, 1)]),
    ages.people_count_by_age: (MEMBERS_CSV, "bad age", [(13, 1), (37, 2)]),
    extremes.min_temperature_by_station: (
        WEATHER_CSV,
        "short line",
        [("s", "10", 5.0)],
    ),
    extremes.max_temperature_by_station: (WEATHER_CSV, "short line", [("s", -3.0)]),
    popularity.most_rated_movie: (
        "1\t9\t5\t0\n 2  007\n3 x\n4\t7\n5 9\n",
        "bad movie_id",
        [(2, 7)],
    ),
    updates.people_json_load: (
        '  {"id" : "1", "name" : "Ann", "age" : 30},\n\n{"id" : "2", "na\n',
        "not one JSON object",
        [("30", "1", "Ann")],
    ),
}


@pytest.fixture
def deliver(tmp_path):
    def write_input_file(text: str, name: str = "delivery.txt") -> str:
        (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path / name)

    return write_input_file


def list_subfolders(directory) -> list[str]:
    return sorted(child.name for child in directory.iterdir() if child.is_dir())


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_malformed_line_is_quarantined_or_raises_in_strict_mode(
    spark, deliver, tmp_path, job
):
    text, reason, expected = CASES[job]
    path = deliver(text)
    quarantine_dir = tmp_path / "quarantine"
    assert (
        collect_sorted_tuples(job(spark, path, quarantine=str(quarantine_dir)))
        == expected
    )

    (rejected,) = pq.read_table(quarantine_dir).to_pylist()
    assert rejected["file_name"].endswith("delivery.txt")
    assert (rejected["line_no"], rejected["line"], rejected["reason"]) == (
        3,
        text.splitlines()[2],
        reason,
    )

    with pytest.raises(RejectedLineError, match=f"line 3 in .*: {reason}"):
        job(spark, path, strict=True)


def test_top_movie_without_title_keeps_rank_or_raises_in_strict_mode(spark, deliver):
    ratings_path = deliver("1 7\n2 7\n3 8\n")
    titles_path = deliver("8|Draft\r\n8|Final|1999\r\n", "titles.txt")
    top_movies_df = popularity.top_ten_movies_with_titles(
        spark, ratings_path, titles_path
    )
    assert list(map(tuple, top_movies_df.collect())) == [(1, None, 2), (2, "Final", 1)]
    with pytest.raises(MissingKeyError, match="movie_id 7"):
        popularity.top_ten_movies_with_titles(
            spark, ratings_path, titles_path, strict=True
        )


def test_word_count_sorts_by_ascending_frequency(spark, deliver):
    rows = counts.word_count(spark, deliver("a a. b\r\n\r\na \n")).collect()
    assert list(map(tuple, rows)) == [(1, "b"), (2, ""), (3, "a")]


def test_count_by_age_prints_twenty_rows_and_returns_all(spark, deliver, capsys):
    path = deliver("".join(f"{age},x,{age},0\n" for age in range(25)))
    assert [row.age for row in ages.people_count_by_age(spark, path).collect()] == list(
        range(25)
    )
    assert "only showing top 20 rows" in capsys.readouterr().out


def test_query_people_runs_custom_sql(spark, deliver):
    result_df = ages.query_people(
        spark, deliver(MEMBERS_CSV), "SELECT name FROM people WHERE friends > 1"
    )
    assert collect_sorted_tuples(result_df) == [(" Bo",)]


def test_validation_report_matches_quarantine_counts(spark, odd, tmp_path):
    report = collect_dicts(validation.feed_validation_report(spark, odd, str(tmp_path)))
    quarantine_counts_df = (
        spark.read.parquet(str(tmp_path)).groupBy("feed", "file_name").count()
    )
    assert collect_sorted_tuples(quarantine_counts_df) == sorted(
        (row["feed"], row["file_name"], rejected_count)
        for row in report
        if (rejected_count := row["short_lines"] + row["bad_number_lines"])
    )


def test_ratings_load_partitions_by_month_and_is_idempotent(spark, deliver, tmp_path):
    path = deliver("1 1 5 1706745599\n1 1 5 1706745600\n")
    output_dir = tmp_path / "ratings"
    for _ in range(2):
        assert tables.ratings_typed_table(spark, path, str(output_dir)).count() == 2
    assert list_subfolders(output_dir) == [
        "rating_month=2024-01",
        "rating_month=2024-02",
    ]


def test_orders_export_partitions_by_shard(spark, odd, tmp_path):
    export.orders_sharded_export(spark, odd, f"{tmp_path}/out", shards=2)
    assert list_subfolders(tmp_path / "out") == ["shard=0", "shard=1"]


def test_weather_upsert_updates_existing_readings(spark, deliver, tmp_path):
    for text in (WEATHER_CSV, "s,20240102,TMIN,-1\ns,20240101,TMIN,NA\n"):
        current_df = corrections.weather_corrections_upsert(
            spark, deliver(text), f"{tmp_path}/table"
        )
    assert collect_sorted_tuples(current_df.drop("station", "line_no")) == [
        (date(2024, 1, 1), "TMIN", 5.0),
        (date(2024, 1, 1), "XTMAX", -3.0),
        (date(2024, 1, 2), "TMIN", -1.0),
    ]


def test_title_upsert_updates_existing_titles(spark, deliver, tmp_path):
    for text in ("1|Kept\n2|Draft\n", "2|Final\n1\n3|\n"):
        current_df = tables.movie_title_upsert(
            spark, deliver(text), f"{tmp_path}/table"
        )
    assert collect_sorted_tuples(current_df.drop("line_no")) == [
        (1, "Kept"),
        (2, "Final"),
        (3, ""),
    ]


@pytest.mark.parametrize(
    "job", [curated.videos_curated_load, curated.video_records_curated_load]
)
def test_curated_files_omit_all_null_columns(spark, odd, tmp_path, job):
    assert "dislikes" in job(spark, odd, f"{tmp_path}/out").columns
    stored_columns = pq.read_table(tmp_path / "out").column_names
    assert "custom_column" in stored_columns and "dislikes" not in stored_columns


def test_inferred_schema_has_column_per_key_and_struct_for_mixed_types(spark, deliver):
    lines = [
        '{"id": 1, "n": 5, "ID": "a", "never": null},',
        "[",
        '{"n": "5", "a.b": [], "": 1.5}',
    ]
    path = deliver("\n".join(lines))
    loaded_df = inferred.json_inferred_load(spark, path, "feed")
    assert loaded_df.dtypes == [
        ("_", "double"),
        ("ID", "string"),
        ("a.b", "string"),
        ("id_", "bigint"),
        ("n", "struct<as_long:bigint,as_string:string>"),
    ]
    assert collect_sorted_tuples(loaded_df) == [
        (None, "a", None, 1, (5, None)),
        (1.5, None, "[]", None, (None, "5")),
    ]


def test_feed_with_many_distinct_keys_loads_without_data_loss(spark, deliver):
    lines = [json.dumps({"id": n, f"key {n}": [n, str(n)][n % 2]}) for n in range(1500)]
    records = []
    for row in collect_dicts(
        inferred.json_inferred_load(spark, deliver("\n".join(lines)), "feed")
    ):
        for key, choice in (row.pop(inferred.OTHER_MEMBERS) or {}).items():
            row[key] = choice["as_string"] or choice["as_long"]
        records.append({key: value for key, value in row.items() if value is not None})
    assert sorted(records, key=lambda record: record["id"]) == list(
        map(json.loads, lines)
    )


@pytest.mark.parametrize("names", ["aba", "zaz", "aaa"])
@pytest.mark.parametrize(
    ("job", "texts", "column", "value"),
    [
        (tables.movie_title_upsert, ["1|Draft", "1|Final"], "title", "Final"),
        (
            corrections.weather_corrections_upsert,
            ["s,20240101,TMIN,5", "s,20240101,TMIN,-1"],
            "reading_value",
            -1.0,
        ),
    ],
)
def test_replayed_file_does_not_overwrite_newer_values(
    spark, deliver, tmp_path, names, job, texts, column, value
):
    for name, text in zip(names, [*texts, texts[0]]):
        current_df = job(spark, deliver(text, name), f"{tmp_path}/table")
    assert collect_sorted_tuples(current_df.select(column)) == [(value,)]


def test_people_merge_preserves_updates_from_earlier_runs(spark, deliver, tmp_path):
    members_path = deliver("1,Ann,37,1\n2,Bo,20,2\n", "members")
    daily_updates = [
        '{"id": 1, "name": "Anna"}',
        '{"id": "2", "age": 21}\n{"id": 3, "name": "Cy"}',
    ]
    for text in (*daily_updates, daily_updates[0]):
        merged_df = updates.people_merge(
            spark, members_path, deliver(text), f"{tmp_path}/table"
        )
    assert collect_sorted_tuples(merged_df) == [
        (1, "Anna", 37, 1, "both"),
        (2, "Bo", 21, 2, "both"),
        (3, "Cy", None, None, "json"),
    ]


def test_latin_1_title_is_decoded_if_declared_and_rejected_otherwise(
    spark, deliver, tmp_path
):
    (tmp_path / "titles").write_bytes("7|Misérables".encode("latin-1"))
    paths = deliver("1 7\n"), f"{tmp_path}/titles"
    top_movies_df = popularity.top_ten_movies_with_titles(
        spark, *paths, titles_encoding="ISO-8859-1"
    )
    assert collect_sorted_tuples(top_movies_df) == [(1, "Misérables", 1)]
    with pytest.raises(RejectedLineError, match="declared encoding"):
        popularity.top_ten_movies_with_titles(spark, *paths, strict=True)


def test_duplicate_and_late_lines_are_counted_in_file_name_order(
    spark, deliver, tmp_path
):
    for name, days in {"a": [5, 3, 5], "b": [9, 3, 8]}.items():
        deliver("".join(f"1 1 5 {day * 86_400}\n\n" for day in days), name)
    duplicate_stats = collect_sorted_tuples(
        arrival.feed_resent_lines(spark, str(tmp_path))
    )
    assert [(name[-1], *line_counts) for name, *line_counts in duplicate_stats] == [
        ("a", 3, 1),
        ("b", 3, 1),
    ]
    lateness_df = arrival.rating_lateness(spark, str(tmp_path))
    assert collect_sorted_tuples(lateness_df) == [(0, 3), (1, 1), (2, 1), (6, 1)]
