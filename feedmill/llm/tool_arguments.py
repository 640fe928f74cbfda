"""Parsing, schema validation and canonical serialization of a tool call's JSON arguments.

An argument of the form {"$ref": ID} refers to the result of another call and matches any schema.
"""

import json
import operator
import re
from collections.abc import Iterator, Mapping
from fractions import Fraction
from typing import Any

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# JSON Schema keywords for numeric bounds, size limits and schema composition.
_BOUNDS = {
    "minimum": operator.ge,
    "maximum": operator.le,
    "exclusiveMinimum": operator.gt,
    "exclusiveMaximum": operator.lt,
}
_SIZES = {str: ("minLength", "maxLength"), list: ("minItems", "maxItems")}
_COMBINATORS = ("allOf", "anyOf", "oneOf")
# The remaining validation keywords, followed by annotations that are accepted but not enforced.
_VALIDATION_KEYWORDS = """
type enum const multipleOf pattern items uniqueItems properties required additionalProperties not
""".split()
_ANNOTATION_KEYWORDS = (
    "$schema $comment title description default examples format deprecated".split()
)
_SUPPORTED_KEYWORDS = {
    *_BOUNDS,
    *_SIZES[str],
    *_SIZES[list],
    *_COMBINATORS,
    *_VALIDATION_KEYWORDS,
    *_ANNOTATION_KEYWORDS,
}


def canonical_json(value: Any) -> str:
    """Serialize a value as compact JSON with sorted keys and minimal escaping."""
    dump_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    return json.dumps(value, allow_nan=False, **dump_options)


def parse_arguments(text: str | None) -> dict | None:
    """Parse a JSON object, normalizing 2.0 to 2. Return None if invalid or not serializable."""

    def parse_number(literal: str) -> int | float:
        value = float(literal)
        return int(value) if value.is_integer() and abs(value) < 2**53 else value

    try:
        value = json.loads(text or "", parse_float=parse_number)
        # The value must still be serializable at its nesting depth within a message.
        canonical_json([[[value]]]).encode()
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def find_references(arguments: dict) -> set[str]:
    """Return the ids of the calls whose results the arguments reference."""
    call_ids, stack = set(), list(arguments.values())
    while stack:
        value = stack.pop()
        if _is_reference(value):
            call_ids.add(value["$ref"])
        elif isinstance(value, dict | list):
            stack.extend(value.values() if isinstance(value, dict) else value)
    return call_ids


def check_schema(schema: Mapping | bool) -> None:
    """Raise ValueError if a schema uses a keyword or type unsupported by `find_violations`."""
    if isinstance(schema, bool):
        return
    if unsupported := (schema.keys() - _SUPPORTED_KEYWORDS) | (
        set(_type_names(schema)) - _TYPES.keys()
    ):
        raise ValueError(
            f"a tool's schema uses {', '.join(sorted(unsupported))}, which is not checked"
        )
    re.compile(schema.get("pattern", ""))
    subschemas = [
        schema.get(name, True) for name in ("items", "additionalProperties", "not")
    ]
    subschemas += [option for name in _COMBINATORS for option in schema.get(name, ())]
    for subschema in (*subschemas, *schema.get("properties", {}).values()):
        check_schema(subschema)


def find_violations(
    value: Any, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Validate a value against a schema, yielding the JSON path and type of each violation."""
    if schema is False:
        yield f"{path} unexpected"
    if isinstance(schema, bool) or (_is_reference(value) and path != "$"):
        return
    if violation := _find_direct_violation(value, schema) or _find_failed_combinator(
        value, schema, path
    ):
        yield f"{path} {violation}"
        return
    for subschema in schema.get("allOf", ()):
        yield from find_violations(value, subschema, path)
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        for key in sorted(schema.get("required", ()) - value.keys()):
            yield f"{path}.{key} required"
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for key, item in value.items():
            yield from find_violations(
                item, properties.get(key, additional_schema), f"{path}.{key}"
            )


def _find_direct_violation(value: Any, schema: Mapping) -> str | None:
    """Return the type of the first violation, if any, ignoring nested values and combinators."""
    if not any(type(value) in _TYPES[name] for name in _type_names(schema)):
        return "type"
    if "enum" in schema and not any(
        _json_equal(value, option) for option in schema["enum"]
    ):
        return "enum"
    if "const" in schema and not _json_equal(value, schema["const"]):
        return "const"
    if type(value) in _TYPES["number"]:
        if not all(
            compare(value, schema[name])
            for name, compare in _BOUNDS.items()
            if name in schema
        ):
            return "range"
        # Use exact decimal values rather than floats, so that 0.3 is a multiple of 0.1.
        if "multipleOf" in schema and Fraction(str(value)) % Fraction(
            str(schema["multipleOf"])
        ):
            return "multiple"
    if type(value) in _SIZES:
        min_size, max_size = (
            schema.get(name, len(value)) for name in _SIZES[type(value)]
        )
        if not min_size <= len(value) <= max_size:
            return "size"
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        return "pattern"
    if isinstance(value, list) and schema.get("uniqueItems"):
        return "repeated" if len(set(map(canonical_json, value))) < len(value) else None
    return None


def _find_failed_combinator(value: Any, schema: Mapping, path: str) -> str | None:
    """Return the first of `anyOf`, `oneOf` and `not` that the value violates, or None."""

    def is_valid(subschema: Mapping | bool) -> bool:
        return not any(find_violations(value, subschema, path))

    if "anyOf" in schema and not any(map(is_valid, schema["anyOf"])):
        return "anyOf"
    if "oneOf" in schema and sum(map(is_valid, schema["oneOf"])) != 1:
        return "oneOf"
    return "not" if "not" in schema and is_valid(schema["not"]) else None


def _type_names(schema: Mapping) -> list[str]:
    names = schema.get("type", list(_TYPES))
    return [names] if isinstance(names, str) else names


def _json_equal(one: Any, other: Any) -> bool:
    """Compare values using JSON equality, where true and 1 differ at any nesting depth."""
    if one != other:
        return False
    if isinstance(one, dict):
        return all(_json_equal(one[key], other[key]) for key in one)
    if isinstance(one, list):
        return all(map(_json_equal, one, other))
    return isinstance(one, bool) == isinstance(other, bool)


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get("$ref"), str)
    )
