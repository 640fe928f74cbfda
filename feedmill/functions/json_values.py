"""Parse JSON objects while preserving each value's type and original representation.

Spark's JSON reader returns the same string for `25` and `"25"`, normalizes `1.50` to `1.5` and
ignores anything after the first object on a line. To avoid this, string contents are prefixed with
a quote and numbers are quoted before parsing. Each member is then returned as a *marked value*:
a string whose first character identifies its JSON type, as in JSON itself. The functions below
convert marked values to typed columns.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from feedmill.functions.parsing import WHITE_SPACE

_STRING_MARKER = '"'
_END_SENTINEL = "end"

_PADDED_OBJECT = rf"(?s)\A{WHITE_SPACE}*+(\{{.*\}}){WHITE_SPACE}*+,?{WHITE_SPACE}*+\z"
_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_BRACKET_OR_REST = rf'[\[\]{{}}]|(?:"{_STRING_BODY}"|[^"\[\]{{}}]++)++'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


class JsonColumn(NamedTuple):
    """Spec for an output column `name`, computed by applying `read` to the marked value of `key`.

    Arrays and objects are minified unless `as_written` is set.
    """

    name: str
    key: str
    read: Callable[[Column], Column]
    as_written: bool = False

    def value(self, line: Column, members: Column) -> Column:
        """Return this column's marked value, given a raw line and its parsed members."""
        if self.as_written:
            return get_raw_member(line, members, self.key)
        return get_member(members, self.key)


def _add_type_markers(text: Column) -> Column:
    strings_marked = F.regexp_replace(text, f'"({_STRING_BODY}"?)', r'"\\"$1')
    number_pattern = rf'\G((?:"{_STRING_BODY}"|[^"0-9-]++)*+)({_NUMBER})(?=\s*+[,\]}}])'
    return F.regexp_replace(strings_marked, number_pattern, '$1"$2"')


def _strip_type_markers(text: Column) -> Column:
    return F.regexp_replace(text, rf'"\\("{_STRING_BODY}")|"([^"]*+)"', "$1$2")


def parse_line(line: Column) -> Column:
    """Parse a line for `record_members`. Store the result in a column to avoid reparsing.

    The line is wrapped in an array that ends with a sentinel object, whose unmarked key cannot
    collide with input. Any content after the line's first object displaces the sentinel.
    """
    body = F.regexp_extract(line, _PADDED_OBJECT, 1)
    array_text = F.concat(
        F.lit("["), _add_type_markers(body), F.lit(f',{{"{_END_SENTINEL}":""}}]')
    )
    schema = ArrayType(MapType(StringType(), StringType()))
    return F.from_json(array_text, schema, _STRICT_JSON)


def record_members(parsed: Column) -> Column:
    """Return the members of a line containing exactly one JSON object, or null otherwise.

    Surrounding whitespace and one trailing comma are allowed. The result is a struct of `keys` and
    `values` in reverse order, so lookups return the last occurrence of a duplicate key.
    """
    record = F.get(parsed, 0)
    members = F.struct(
        F.reverse(F.map_keys(record)).alias("keys"),
        F.reverse(F.map_values(record)).alias("values"),
    )
    return F.when(
        record.isNotNull() & F.map_contains_key(F.get(parsed, 1), _END_SENTINEL),
        members,
    )


def member_names(members: Column) -> Column:
    """Return the distinct keys of a record."""
    return F.transform(
        F.array_distinct(members["keys"]), lambda key: F.substr(key, F.lit(2))
    )


def get_member(members: Column, key: Column | str) -> Column:
    """Return the marked value for a key, or null if the key is missing or its value is null."""
    return F.get(members["values"], _member_position(members, key) - 1)


def get_raw_member(line: Column, members: Column, key: str) -> Column:
    """Like `get_member`, but preserve the original whitespace and escapes in arrays and objects."""
    value = get_member(members, key)
    values = members["values"]
    values_through_key = F.slice(values, _member_position(members, key), F.size(values))
    ordinal = F.size(F.filter(values_through_key, _is_nested))
    return F.when(
        _is_nested(value), _add_type_markers(_extract_nested_json(line, ordinal))
    ).otherwise(value)


def _member_position(members: Column, key: Column | str) -> Column:
    return F.array_position(
        members["keys"], F.concat(F.lit(_STRING_MARKER), F.lit(key))
    ).cast("int")


def _is_nested(value: Column) -> Column:
    return value.startswith("[") | value.startswith("{")


def _extract_nested_json(line: Column, ordinal: Column) -> Column:
    """Extract a record's nth array or object value (1-based) by tracking bracket depth."""
    tokens = F.regexp_extract_all(line, F.lit(_BRACKET_OR_REST), 0)

    def scan_token(acc: Column, token: Column) -> Column:
        depth = (
            acc.depth
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        offset = acc.at + F.length(token)
        bounds = F.when(depth + acc.depth == 3, F.array_append(acc.bounds, offset))
        return _scan_state(depth, offset, bounds.otherwise(acc.bounds))

    def extract_span(acc: Column) -> Column:
        start, end = (F.get(acc.bounds, 2 * ordinal - delta) for delta in (2, 1))
        return F.substr(line, start, end - start + 1)

    return F.aggregate(
        tokens,
        _scan_state(F.lit(0), F.lit(0), F.array().cast("array<int>")),
        scan_token,
        extract_span,
    )


def _scan_state(depth: Column, offset: Column, bounds: Column) -> Column:
    return F.struct(depth.alias("depth"), offset.alias("at"), bounds.alias("bounds"))


def as_string(value: Column) -> Column:
    """Return the decoded content of a JSON string, or null for any other type."""
    return F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))


def as_long(value: Column) -> Column:
    """Return a JSON integer (no decimal point or exponent) that fits a bigint, otherwise null."""
    return F.when(value.rlike(r"\A-?[0-9]++\z"), value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Return any JSON number as a double, or null for any other type."""
    return F.when(value.rlike(r"\A[-0-9]"), value.cast("double"))


def as_double(value: Column) -> Column:
    """Return a JSON number that `as_long` rejects, such as `12.0`, as a double, otherwise null."""
    return F.when(as_long(value).isNull(), as_number(value))


def as_boolean(value: Column) -> Column:
    """Return a JSON boolean, or null for any other type."""
    return F.when(value == "true", True).when(value == "false", False)


def as_json(value: Column) -> Column:
    """Return an array or object as a JSON string, or null for any other type."""
    return F.when(_is_nested(value), _strip_type_markers(value))


def as_text(value: Column) -> Column:
    """Return a string's content, or any other value's JSON text with number formatting intact."""
    return F.coalesce(as_string(value), as_json(value), value)


def json_type(value: Column) -> Column:
    """Return a value's type name: null, string, array, object, boolean, long or double."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(as_boolean(value).isNotNull(), "boolean")
        .when(as_long(value).isNotNull(), "long")
        .otherwise("double")
    )


def as_choice(value: Column) -> Column:
    """Return a struct with one field per type and exactly one populated, or null for null input."""
    converters = (as_long, as_double, as_string, as_boolean, as_json)
    fields = [converter(value).alias(converter.__name__) for converter in converters]
    return F.when(value.isNotNull(), F.struct(*fields))
