"""Strict JSON parsing, canonical serialisation and JSON Schema validation."""

import json
import math
import re
from collections.abc import Iterator, Mapping
from typing import Any

# Supported JSON Schema types, validation keywords and annotation-only keywords.
JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
VALIDATION_KEYWORDS = {
    *(
        "type",
        "enum",
        "const",
        "anyOf",
        "minimum",
        "maximum",
        "minLength",
        "maxLength",
        "pattern",
    ),
    *(
        "items",
        "minItems",
        "maxItems",
        "properties",
        "required",
        "additionalProperties",
    ),
}
ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def _parse_number(text: str) -> int | float:
    value = float(text)
    if not math.isfinite(value):
        raise ValueError(f"{text} is not a finite number")
    return int(value) if value.is_integer() and abs(value) < 2**53 else value


def _build_object(pairs: list[tuple[str, Any]]) -> dict:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("a key is repeated")
    return members


def parse_json(text: str) -> Any:
    """Parse ``text`` as JSON, converting whole numbers to integers.

    Raises ``ValueError`` for input with no canonical form: duplicate keys, non-finite numbers,
    unpaired surrogates, and nesting that exceeds the recursion limit.
    """
    try:
        value = json.loads(
            text,
            object_pairs_hook=_build_object,
            parse_float=_parse_number,
            parse_constant=_parse_number,
        )
        canonical(value).encode()
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    return value


def canonical(value: Any) -> str:
    """Serialise ``value`` as canonical JSON: sorted keys, no extra whitespace and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def check_schema_supported(schema: Mapping | bool) -> None:
    """Raise ``ValueError`` for schema keywords that ``iter_schema_violations`` would silently ignore."""
    if isinstance(schema, bool):
        return
    if unsupported := set(schema) - VALIDATION_KEYWORDS - ANNOTATION_KEYWORDS:
        raise ValueError(f"unsupported schema keywords: {sorted(unsupported)}")
    direct_subschemas = (
        schema[keyword]
        for keyword in ("items", "additionalProperties")
        if keyword in schema
    )
    for subschema in (
        *direct_subschemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", ()),
    ):
        check_schema_supported(subschema)


def iter_schema_violations(
    value: Any, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield ``path: keyword`` for each schema violation in a parsed value."""
    if isinstance(schema, bool):
        yield from () if schema else (f"{path}: not allowed",)
        return
    yield from (
        f"{path}: {keyword}" for keyword in _iter_failed_keywords(value, schema)
    )
    if isinstance(value, dict):
        required = schema.get("required", ())
        yield from (
            f"{path}.{name}: required" for name in required if name not in value
        )
        for name in sorted(value):
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_schema_violations(value[name], subschema, f"{path}.{name}")
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_schema_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )


def _iter_failed_keywords(value: Any, schema: Mapping) -> Iterator[str]:
    types = schema.get("type", list(JSON_TYPES))
    if not any(
        type(value) in JSON_TYPES[name]
        for name in ([types] if isinstance(types, str) else types)
    ):
        yield "type"
    for keyword, allowed_values in (
        ("enum", schema.get("enum")),
        ("const", [schema.get("const")]),
    ):
        if keyword in schema and canonical(value) not in map(
            canonical, parse_json(canonical(allowed_values))
        ):
            yield keyword
    if "anyOf" in schema and all(
        any(iter_schema_violations(value, subschema)) for subschema in schema["anyOf"]
    ):
        yield "anyOf"
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        yield "pattern"
    for python_types, min_keyword, max_keyword in (
        (JSON_TYPES["number"], "minimum", "maximum"),
        (JSON_TYPES["string"], "minLength", "maxLength"),
        (JSON_TYPES["array"], "minItems", "maxItems"),
    ):
        if type(value) in python_types:
            size = value if min_keyword == "minimum" else len(value)
            if (
                not schema.get(min_keyword, size)
                <= size
                <= schema.get(max_keyword, size)
            ):
                yield (
                    min_keyword if size < schema.get(min_keyword, size) else max_keyword
                )
