"""Record layouts for member lines. Names are kept verbatim and value ranges are not validated."""

from pyspark.sql import DataFrame, SparkSession

from feedmill.functions.parsing import comma_fields, integer
from feedmill.operators.latest import latest_per_key
from feedmill.sources.records import Field, RecordLayout

PEOPLE_JSON_FEED = "people_json_lines"

AGE_FRIENDS_LAYOUT = RecordLayout(
    "friend_lines",
    comma_fields,
    (Field("age", 2, integer), Field("friends", 3, integer)),
)
MEMBER_LAYOUT = RecordLayout(
    "friend_lines",
    comma_fields,
    (Field("id", 0, integer), Field("name", 1), *AGE_FRIENDS_LAYOUT.fields),
)
MEMBER_COLUMNS = [field.name for field in MEMBER_LAYOUT.fields]


def read_current_members(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest valid record for each member id."""
    return latest_per_key(MEMBER_LAYOUT.read(spark, path), ["id"], ["line_no"]).select(
        MEMBER_COLUMNS
    )
