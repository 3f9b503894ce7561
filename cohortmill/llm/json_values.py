"""Strict JSON parsing, canonical serialization and JSON Schema validation."""

import json
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

Schema = Mapping[str, Any]

MAX_DEPTH = 64

_TYPES = {
    "object": (dict,),
    "array": (list,),
    "string": (str,),
    "integer": (int,),
    "number": (int, float),
    "boolean": (bool,),
    "null": (type(None),),
}

# Maps each constraint keyword to (applicable JSON type, function that measures the value, comparison with the limit).
_LIMITS = {
    "minimum": ("number", operator.pos, operator.ge),
    "maximum": ("number", operator.pos, operator.le),
    "exclusiveMinimum": ("number", operator.pos, operator.gt),
    "exclusiveMaximum": ("number", operator.pos, operator.lt),
    "minLength": ("string", len, operator.ge),
    "maxLength": ("string", len, operator.le),
    "minItems": ("array", len, operator.ge),
    "maxItems": ("array", len, operator.le),
    "uniqueItems": (
        "array",
        lambda items: len(set(map(canonical, items))) == len(items),
        operator.ge,
    ),
    "minProperties": ("object", len, operator.ge),
    "maxProperties": ("object", len, operator.le),
    "pattern": ("string", str, lambda text, pattern: re.search(pattern, text)),
}
_ANNOTATIONS = {
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "deprecated",
    "examples",
    "format",
}

# Keywords that contain subschemas: as a mapping, as a list, or as a single schema.
_SCHEMA_MAP_KEYWORDS = ("properties", "$defs", "definitions")
_SCHEMA_LIST_KEYWORDS = ("allOf", "anyOf", "oneOf")
_SINGLE_SCHEMA_KEYWORDS = ("additionalProperties", "items")
_SUPPORTED_KEYWORDS = {
    "type",
    "enum",
    "const",
    "required",
    "$ref",
    *_SCHEMA_MAP_KEYWORDS,
    *_SCHEMA_LIST_KEYWORDS,
    *_SINGLE_SCHEMA_KEYWORDS,
    *_LIMITS,
}


class MaxDepthExceededError(ValueError):
    """Raised when a value exceeds the maximum nesting depth, even though it may otherwise be valid."""


def parse(text: str, max_depth: int = MAX_DEPTH) -> Any:
    """Parse JSON text, converting whole numbers to integers.

    Raises ValueError for invalid JSON and for input with no canonical form: duplicate keys, non-finite numbers and
    lone surrogates. Nesting beyond ``max_depth`` or Python's recursion limit raises ``MaxDepthExceededError``.
    """
    try:
        value = json.loads(text, object_pairs_hook=_build_object, parse_float=_number)
        _check_depth(value, max_depth)
    except RecursionError as error:
        raise MaxDepthExceededError("The value is nested too deeply.") from error
    canonical(value).encode()
    return value


def canonical(value: Any) -> str:
    """Serialize to canonical JSON: keys in code-point order, no whitespace and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def get_result_reference(value: Any) -> str | None:
    """Return the call id if ``value`` is ``{"$result": id}``, a placeholder for that call's result, else None."""
    is_reference = (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get("$result"), str)
    )
    return value["$result"] if is_reference else None


def references(value: Any) -> set[str]:
    """Return all call ids referenced anywhere in ``value``."""
    return (
        {call_id}
        if (call_id := get_result_reference(value)) is not None
        else set().union(*map(references, _get_children(value)))
    )


def validate_schema(schema: Schema, root: Schema | None = None) -> None:
    """Raise ValueError for keywords or types that ``iter_violations`` does not support, or an unresolvable ``$ref``."""
    root = root or schema
    if unsupported := (set(schema) - _SUPPORTED_KEYWORDS - _ANNOTATIONS) | (
        set(_get_type_names(schema)) - set(_TYPES)
    ):
        raise ValueError(f"Unsupported in a schema: {', '.join(sorted(unsupported))}.")
    if "$ref" in schema:
        _resolve_ref(root, schema["$ref"])
    subschemas = [
        subschema
        for keyword in _SCHEMA_MAP_KEYWORDS
        for subschema in schema.get(keyword, {}).values()
    ]
    subschemas += [
        subschema
        for keyword in _SCHEMA_LIST_KEYWORDS
        for subschema in schema.get(keyword, ())
    ]
    for subschema in (*subschemas, *map(schema.get, _SINGLE_SCHEMA_KEYWORDS)):
        if isinstance(subschema, Mapping):
            validate_schema(subschema, root)


def iter_violations(value: Any, schema: Schema | bool) -> Iterator[str]:
    """Yield each schema violation in a parsed value as ``path: keyword``. A result reference matches any schema."""
    return _iter_violations(value, schema, schema, "$")


def _iter_violations(
    value: Any, schema: Schema | bool, root: Schema, path: str, visited_refs: tuple = ()
) -> Iterator[str]:
    """Yield violations recursively. ``visited_refs`` tracks each ``$ref`` followed for this value to break cycles."""
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or get_result_reference(value) is not None:
        return

    def count_matches(keyword: str) -> int:
        return sum(
            not any(_iter_violations(value, subschema, root, path, visited_refs))
            for subschema in schema[keyword]
        )

    yield from (
        f"{path}: {keyword}" for keyword in _iter_violated_keywords(value, schema)
    )
    if "anyOf" in schema and not count_matches("anyOf"):
        yield f"{path}: anyOf"
    # Allow multiple matches if the value has result references, since the actual results may disambiguate them.
    if (
        "oneOf" in schema
        and (num_matches := count_matches("oneOf")) != 1
        and not (num_matches and references(value))
    ):
        yield f"{path}: oneOf"
    for subschema in schema.get("allOf", ()):
        yield from _iter_violations(value, subschema, root, path, visited_refs)
    if "$ref" in schema and (pointer := schema["$ref"]) not in visited_refs:
        yield from _iter_violations(
            value, _resolve_ref(root, pointer), root, path, (*visited_refs, pointer)
        )
    if isinstance(value, dict):
        yield from (
            f"{path}.{key}: required"
            for key in schema.get("required", ())
            if key not in value
        )
        for key in sorted(value):
            property_schema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from _iter_violations(
                value[key], property_schema, root, f"{path}.{key}"
            )
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from _iter_violations(
                item, schema.get("items", True), root, f"{path}[{index}]"
            )


def _iter_violated_keywords(value: Any, schema: Schema) -> Iterator[str]:
    """Yield the keywords that ``value`` violates, checking only those without subschemas."""
    if not any(
        type(value) in _TYPES[type_name] for type_name in _get_type_names(schema)
    ):
        yield "type"
    for keyword, options in (
        ("enum", schema.get("enum")),
        ("const", [schema.get("const")]),
    ):
        if keyword in schema and canonical(value) not in (
            canonical(parse(canonical(option))) for option in options
        ):
            yield keyword
    for keyword, (type_name, measure, compare) in _LIMITS.items():
        if (
            keyword in schema
            and type(value) in _TYPES[type_name]
            and not compare(measure(value), schema[keyword])
        ):
            yield keyword


def _resolve_ref(root: Schema, pointer: str) -> Schema | bool:
    match pointer.split("/"):
        case ["#"]:
            return root
        case ["#", "$defs" | "definitions" as section, name] if name in root.get(
            section, {}
        ):
            return root[section][name]
    raise ValueError(f"The schema does not define {pointer}.")


def _get_type_names(schema: Schema) -> list[str]:
    names = schema.get("type", list(_TYPES))
    return [names] if isinstance(names, str) else names


def _get_children(value: Any) -> list[Any]:
    return (
        list(value.values())
        if isinstance(value, dict)
        else value if isinstance(value, list) else []
    )


def _check_depth(value: Any, remaining_depth: int) -> None:
    if not remaining_depth:
        raise MaxDepthExceededError("The value is nested too deeply.")
    for child in _get_children(value):
        _check_depth(child, remaining_depth - 1)


def _build_object(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("An object repeats a key.")
    return members


def _number(text: str) -> int | float:
    number = float(text)
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number
