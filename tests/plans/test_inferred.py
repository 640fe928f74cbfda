"""Round-trip tests for JSON records loaded with schema inference."""

import json
from collections import Counter

import pytest

from feedmill.plans.feeds import inferred
from feedmill.plans.sql_terms import json_records
from tests.comparing import query, collect_dicts

LOADERS_BY_FEED = {
    "people_json_lines": inferred.people_inferred_load,
    "video_json_lines": inferred.video_records_inferred_load,
}


def sent(value):
    """Normalize a source value: nested values to JSON strings, integers beyond int64 to doubles."""
    if isinstance(value, int) and not -(2**63) <= value < 2**63:
        return float(value)
    is_nested = isinstance(value, list | dict)
    return (
        json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        if is_nested
        else value
    )


def loaded(value):
    if isinstance(value, dict):
        ((type_tag, value),) = [item for item in value.items() if item[1] is not None]
        return sent(json.loads(value)) if type_tag == "as_json" else value
    return value


def normalize_record(record: dict, convert) -> frozenset:
    non_null = {key: value for key, value in record.items() if value is not None}
    return frozenset(
        (key.rstrip("_"), repr(convert(value))) for key, value in non_null.items()
    )


@pytest.mark.parametrize("feed", LOADERS_BY_FEED)
def test_schema_inference_preserves_values_and_types(spark, dataset, feed):
    records = [
        json.loads(row["record"])
        for row in query(dataset, f"FROM {json_records(feed)}")
    ]
    rows = collect_dicts(LOADERS_BY_FEED[feed](spark, dataset))
    assert Counter(normalize_record(row, loaded) for row in rows) == Counter(
        normalize_record(record, sent) for record in records
    )
