"""A small edge-case dataset. All rows, including the malformed lines, are synthetic test data."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded ",
    "NULL",
    "null",
    "\\N",
    "007",
    "a,b",
    '"',
    '""',
    'say "hi", twice',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\ronly",
    "crlf\r\nend\r",
    "#hash",
    "\ttab",
    "é é 伌冡 🌽",
]

_LINE_SCHEMA = pa.schema(
    {"line_no": pa.int64(), "file_name": pa.string(), "line": pa.string()}
)
_BAD_INTEGERS = [
    "",
    " ",
    "x",
    "37.0",
    "1e3",
    "٣",
    "1 2",
    "+",
    "--1",
    "1" * 19,
    "\x017",
    "1_0",
]
_BAD_NUMBERS = [
    "",
    "NaN",
    "Infinity",
    "$3",
    "3.5d",
    "1e999",
    "-1e999",
    ".",
    "1e",
    "0x1p3",
]


def build_line_table(lines: list[str], num_files: int = 3) -> pa.Table:
    """Assign sparse, increasing line numbers starting below zero, then reverse the row order."""
    rows = [
        {
            "line_no": 700_001 * index - 5,
            "file_name": f"file {index % num_files}",
            "line": line,
        }
        for index, line in enumerate(lines)
    ]
    return pa.Table.from_pylist(rows[::-1], _LINE_SCHEMA)


def write(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table as a Parquet file and return the dataset path."""
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=100)
    return str(output_dir)


def write_feeds(output_dir: Path, **feeds: list[str]) -> str:
    """Write each feed's lines as a Parquet file and return the dataset path."""
    return write(
        output_dir, {name: build_line_table(lines) for name, lines in feeds.items()}
    )


def build_tables() -> dict[str, pa.Table]:
    """Build the input tables for all jobs."""
    rng = random.Random(7)
    feeds = {
        "order_lines": _generate_order_lines(rng),
        "friend_lines": _generate_member_lines(rng),
        "people_json_lines": _generate_people_json_lines(rng),
        "text_lines": _generate_text_lines(rng),
        "weather_lines": _generate_weather_lines(rng),
        "rating_lines": _generate_rating_lines(rng),
        "movie_lines": _generate_title_lines(rng),
        "video_json_lines": _generate_video_json_lines(rng),
    }
    return {
        name: build_line_table(lines + ["", "\r", " "]) for name, lines in feeds.items()
    } | {
        "trending_videos": _generate_chart_table(rng),
        "account_extracts": _generate_account_extracts(rng),
        "catalog_entries": _generate_catalog_entries(rng),
        **_build_database_tables(),
    }


def _format_int_randomly(rng: random.Random, value: int) -> str:
    if rng.random() < 0.05:
        return rng.choice(_BAD_INTEGERS)
    return rng.choice([f"{value}"] * 5 + [f" {value}", f"{value:+} ", f"\t{value:04} "])


def _generate_order_lines(rng: random.Random) -> list[str]:
    customers = ["0"] * 12 + [
        "",
        "44",
        "044",
        " 44",
        "zz",
        "🌽",
        *map(str, range(1, 20)),
    ]
    amounts = ["10", "-10", "0.005", "1.005", "-0.015"]
    amounts += [".5", "7.", "1.25E2", " 3.10 ", "+1e-2", "-0"]
    lines = [
        ",".join(
            [rng.choice(customers), rng.choice(["", "9", "10", "é", "🌽", "￮"])]
            + [rng.choice(amounts * 4 + _BAD_NUMBERS)]
            + ["gift"] * rng.randrange(2)
        )
        + rng.choice(["", "\r"])
        for _ in range(300)
    ]
    ties = [f"tied {name},1,5.25" for name in "abc"]
    return (
        lines
        + ties
        + ["rich,1,98765432109.87", "cut,1", "customer,item,amount", "two,1,2\r\r"]
    )


def _generate_member_lines(rng: random.Random) -> list[str]:
    names = ["", " Ann", "Bo ", "伌", '"Doe, J."']
    ages = [-11, -1, 0, 12, 13, 19, 20, 37, 37, 37]
    lines = [
        f"{_format_int_randomly(rng, rng.randrange(60))},{rng.choice(names)},{_format_int_randomly(rng, rng.choice(ages))},"
        f"{_format_int_randomly(rng, rng.randrange(-9, 9))}{rng.choice(['', ',', chr(13)])}"
        for _ in range(150)
    ]
    return (
        lines + [f"{1000 + n},Big,99,{10**18 - 1 - n}" for n in range(12)] + ["1,cut,3"]
    )


def _generate_people_json_lines(rng: random.Random) -> list[str]:
    generators = {
        "id": lambda: rng.choice(
            [n := rng.randrange(80), str(n), f" {n:03}", n + 0.5, None, "x"]
        ),
        "name": lambda: rng.choice(
            [*EDGE_CASE_STRINGS, 5, True, ["a", 1], {"b": "2", "a": None}]
        ),
        "age": lambda: rng.choice([25, "26", " 27 ", 28.5, "old", None, False]),
        "Name": lambda: "other key",
    }
    lines = []
    for _ in range(150):
        record = {
            key: generators[key]()
            for key in rng.sample(sorted(generators), rng.randrange(5))
        }
        text = json.dumps(record, ensure_ascii=rng.random() < 0.5)
        lines.append(
            rng.choice(["", "  ", " "]) + text + rng.choice(["", ",", " ,\t", "\r"])
        )
    duplicate_key_line = '{"id": 1, "name": "first", "name": null, "id": "2"}'
    malformed = [
        "[",
        "]",
        '{"id": "3", "na',
        '{"id": 4},,',
        '{"id": 5} x',
        '{"id": 6},{"id": 7}',
    ]
    return [
        *lines,
        duplicate_key_line,
        *malformed,
        '[{"id": 8}]',
        "{'id': 9}",
        "null",
        '{"id": 010}',
    ]


def _generate_text_lines(rng: random.Random) -> list[str]:
    tokens = ["the"] * 9 + [
        "The",
        "",
        "",
        ".",
        "a.b",
        "end.",
        "é",
        "é",
        "🌽",
        "x\ty",
        "x y",
        "\r",
    ]
    return [" ".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(120)]


def _generate_weather_lines(rng: random.Random) -> list[str]:
    metrics = (
        ["TMIN"] * 6
        + ["TMAX"] * 4
        + ["PRCP", "SNOW", "tmin", " TMIN", "XTMAX", "TMAX_EST"]
    )
    values = [*map(str, range(-60, 11, 5)), "-148", "-0.5", " -7 ", "400", "-3E2"]
    bad_dates = [
        "20230229",
        "00000101",
        "2024011",
        "202401011",
        "2024-1-1",
        " 20240101",
        "",
    ]
    lines = []
    for _ in range(900):
        day = date(2024, 2, 10) + timedelta(rng.randrange(40))
        fields = (
            rng.choice(["hot"] * 5 + ["", " b", "b", "c"]),
            rng.choice([f"{day:%Y%m%d}"] * 20 + [rng.choice(bad_dates)]),
            rng.choice(metrics),
            rng.choice(values * 5 + _BAD_NUMBERS),
        )
        lines.append(",".join(fields) + rng.choice(["", "\r", ",,,E,"]))
    date_edge_cases = [
        f"old,{day},TMIN,-1" for day in ("00010101", "15821010", "20111230", "99991231")
    ]
    return lines + date_edge_cases + ["no value,20240101,TMIN,NA", "cut,20240101,TMIN"]


def _generate_rating_lines(rng: random.Random) -> list[str]:
    lines = []
    for _ in range(900):
        fields = (
            rng.choice([3, 3, -4, 10**17, rng.randrange(70), rng.randrange(70)]),
            rng.choice([7, -2, rng.randrange(25), rng.randrange(25)]),
            rng.choice([0, 6, 2**32 + 1, *range(1, 6), *range(1, 6), *range(1, 6)]),
            1_704_060_000 + 900 * rng.randrange(30) + rng.choice([0, 0, 1]),
        )
        delimiter = rng.choice(["\t", " ", " \t ", " "])
        lines.append(
            delimiter.join(_format_int_randomly(rng, field) for field in fields)
        )
    edge_cases = [
        "1 1 5 0",
        "1 2 5 4000000000",
        "1 3 5 4000000001",
        "1 4 5 -1",
        "1 5 5 1325203200",
    ]
    return lines + lines[:50] + edge_cases + ["1", "1 99", "1 1 5 1 1 1 5 1"]


def _generate_title_lines(rng: random.Random) -> list[str]:
    titles = ["", " Same ", "Same", "伌 (1997)"]
    genres = ["drama", " drama ", "Drama", "", "noir"]
    return ["5"] + [
        "|".join(
            [
                _format_int_randomly(rng, rng.randrange(-2, 20)),
                rng.choice(titles),
                "2020-01-01",
                ",".join(rng.choices(genres, k=3)),
            ][: rng.choice([2, 4, 4, 4])]
        )
        + rng.choice(["", "\r"])
        for _ in range(40)
    ]


def _generate_video_json_lines(rng: random.Random) -> list[str]:
    keys = (
        "video_id title category_id views likes comments_disabled description".split()
    )
    values = [
        0,
        -7,
        2**63 - 1,
        2**63,
        12.0,
        -3.9,
        1e30,
        True,
        False,
        None,
        [],
        {"total": [1, "é"]},
    ]
    values += [
        "12",
        " 12 ",
        "12.0",
        "1.2K",
        "FALSE",
        " true",
        "tRue",
        *EDGE_CASE_STRINGS,
    ]
    records = (
        {key: rng.choice(values) for key in rng.sample(keys + ["Views", "a.b", ""], 7)}
        for _ in range(150)
    )
    return [
        *map(json.dumps, records),
        "{}",
        '{"dislikes": null},',
        '{"views": {"a": 1, "a": 2}}',
    ]


def _generate_chart_table(rng: random.Random) -> pa.Table:
    def random_count() -> int | None:
        return rng.choice([None, 0, 5, 5, -1, 2**40, rng.randrange(1000)])

    def build_row(video_id: str | None, tags: list[str]) -> dict:
        templates = ["{}", '"{}"', ' "{}" ']
        raw_tags = [
            rng.choice(templates).format(rng.choice([tag, tag.upper()])) for tag in tags
        ]
        return {
            "video_id": video_id,
            "trending_date": rng.choice(
                ["23.31.12", "24.01.01", "24.02.01", "24.01.02", "24.29.02"] * 3
                + [None, "23.29.02", "24.01", "24-01-01", "2024-01-01"]
            ),
            "title": rng.choice(
                [None, "", "Big. CAT  x", "big cat", "É dog!", "é b.ig", "🌽", "￮"]
            ),
            "channel_title": rng.choice([None, "", "hot", "hot", "Hot"]),
            "category_id": rng.choice([None, 1, 1, 2, -3]),
            "publish_time": rng.choice(
                [None, "2023-12-30T01:02:03.000Z", "2024-03-01", "2023-02-30T"]
            ),
            "tags": rng.choice(
                ["|".join(raw_tags)] * 5 + ["||".join(raw_tags) + '|""', None]
            ),
            **{name: random_count() for name in ("views", "likes")},
            "dislikes": None,
            "comment_count": random_count(),
            "comments_disabled": rng.choice([None, False, True]),
            "ratings_disabled": rng.choice([None, False, False, True]),
            "description": rng.choice(EDGE_CASE_STRINGS),
            "thumbnail": rng.choice([None, {"link": None}, {"link": "", "width": 0}]),
            "removal_reason": None,
            "file_name": rng.choice(["", "a/b", "b", "é", "B"]),
        }

    chain_rows = [
        build_row(f"v{n}", [f"t{n // 3}", f"t{n // 3 + 1}"])
        for n in range(90)
        for _ in range(2)
    ]
    common_tags = ["é", "é", "a b", "a  b", "🌽", "￮"]
    common_tag_rows = [
        build_row(rng.choice([None, "V1", f"w{n // 2}"]), rng.sample(common_tags, 4))
        for n in range(60)
    ]
    hot_key_rows = [
        build_row("hot", [f"t{rng.randrange(40)}", f"once{n}"]) for n in range(120)
    ]
    thumbnail_type = pa.struct(
        {"link": pa.string(), "width": pa.int32(), "checksum": pa.string()}
    )
    type_overrides = {
        "dislikes": pa.int64(),
        "removal_reason": pa.string(),
        "thumbnail": thumbnail_type,
    }
    return _to_arrow_table(
        chain_rows + common_tag_rows + hot_key_rows + chain_rows[:20], type_overrides
    )


def _generate_account_extracts(rng: random.Random) -> pa.Table:
    plans = [
        None,
        "",
        "free",
        "Free",
        " free ",
        "trial/30 days",
        "a=b",
        "100%",
        "007",
        "_x",
    ]
    choices = {
        "org_id": [None, 1, 1, 2**40],
        "holder": EDGE_CASE_STRINGS,
        "plan_name": plans,
        "balance": [
            None,
            Decimal("0.00"),
            Decimal("-0.01"),
            Decimal("999999999999.99"),
        ],
        "is_active": [None, True, False],
        "opened_on": [None, date(2011, 12, 30), date(1900, 1, 1)],
        "updated_at": [None, datetime(2011, 12, 30, 2, 30, 0, 1), datetime(2024, 1, 1)],
        "remark": [*EDGE_CASE_STRINGS, "long " * 3000],
        "fax": [None],
        "legacy_code": [None, "L-1"],
        "referral_code": [None, "001"],
    }
    rows = []
    for account_id in [-(2**62), *range(-2, 90), 2**62]:
        state = {name: rng.choice(values) for name, values in choices.items()}
        for extract_no in (-1, 2, 3, 10):
            for name in rng.sample(sorted(choices), rng.randrange(3)):
                state[name] = rng.choice(choices[name])
            null_fields = (
                {"legacy_code": None} if extract_no == 10 else {"referral_code": None}
            )
            if rng.random() < 0.8:
                rows.append(
                    {"account_id": account_id, "extract_no": extract_no}
                    | state
                    | null_fields
                )
    type_overrides = {
        "extract_no": pa.int32(),
        "balance": pa.decimal128(14, 2),
        "fax": pa.string(),
    }
    return _to_arrow_table(rows, type_overrides)


def _generate_catalog_entries(rng: random.Random) -> pa.Table:
    def random_column() -> dict | None:
        col_name = rng.choice([None, "", "a", "A", "b"])
        col_type = rng.choice([None, "int", "INT", "string"])
        return rng.choice([None] + [{"col_name": col_name, "col_type": col_type}] * 9)

    stems = ["", "é", "src_a", "A", *map(str, range(40))]
    prefixes = ("src_", "lake_", "temp_lake_", "SRC_", "srcx")
    table_names = [
        prefix + stem for stem in stems for prefix in prefixes if rng.random() < 0.8
    ]
    rows = [
        {
            "table_name": name,
            "table_version": rng.choice(
                [None, "", "0", "9", " 007 ", "-1", "v3", "2.0", "9" * 18]
            ),
            "classification": rng.choice([None, "parquet", "CSV", "orc"]),
            "storage_path": rng.choice(
                [None, "lake/x/", "lake/x/version_0/", "lake/x/version_9/"]
            ),
            "column_list": rng.choice(
                [None, [random_column() for _ in range(rng.randrange(7))]] * 2 + [[]]
            ),
        }
        for name in table_names
    ]
    return _to_arrow_table(rows, {})


def _build_database_tables() -> dict[str, pa.Table]:
    """Build source tables for copy jobs, covering nulls, duplicates, a null column and no rows."""
    base_table = pa.table({"id": [1, 1, None], "name": ["", "", None]})
    return {
        **dict.fromkeys(["customer", "orders", "lineitem", "nation"], base_table),
        "part": base_table.add_column(0, "unused", pa.nulls(3, pa.string())),
        "supplier": base_table.slice(0, 0),
    }


def _to_arrow_table(
    rows: list[dict], type_overrides: dict[str, pa.DataType]
) -> pa.Table:
    inferred_schema = pa.Table.from_pylist(rows).schema
    schema = pa.schema(
        {
            field.name: type_overrides.get(field.name, field.type)
            for field in inferred_schema
        }
    )
    return pa.Table.from_pylist(rows, schema)
