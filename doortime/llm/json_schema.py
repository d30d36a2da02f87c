"""JSON Schema validation as SQL expressions on Spark's variant type."""

import json
from collections.abc import Mapping
from typing import Any

from doortime.functions.text import literal, string_literals
from doortime.llm.expressions import let

Schema = Mapping[str, Any]

NO_VIOLATIONS = "CAST(array() AS ARRAY<STRING>)"

# Predicate templates for type and bound checks; ``{json}`` is the value serialized as JSON.
_TYPE_CHECKS = {
    "object": "startswith({json}, '{{')",
    "array": "startswith({json}, '[')",
    "string": "startswith({json}, '\"')",
    "boolean": "{json} IN ('true', 'false')",
    "null": "{json} = 'null'",
    "number": "{json} RLIKE '^[-0-9]'",
    "integer": "{json} RLIKE '^[-0-9]' AND try_cast({json} AS DOUBLE) % 1 = 0",
}
_BOUND_CHECKS = {
    "minimum": ("number", "try_cast({json} AS DOUBLE) >= {bound}"),
    "maximum": ("number", "try_cast({json} AS DOUBLE) <= {bound}"),
    "minLength": ("string", "length(CAST({value} AS STRING)) >= {bound}"),
    "maxLength": ("string", "length(CAST({value} AS STRING)) <= {bound}"),
    "pattern": ("string", "CAST({value} AS STRING) RLIKE {bound}"),
    "minItems": ("array", "json_array_length({json}) >= {bound}"),
    "maxItems": ("array", "json_array_length({json}) <= {bound}"),
}
_OBJECT_KEYWORDS = {"properties", "required", "additionalProperties"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def collect_violations(conditions: Mapping[str, str]) -> str:
    """Return an array of the names whose condition is true."""
    elements = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"array_compact(array({elements}))" if conditions else NO_VIOLATIONS


def schema_violations(value: str, schema: Schema, path: str = "$") -> str:
    """Validate the variant ``value`` against ``schema``, returning an array of violations like '$.limit: maximum'.

    A missing (SQL null) value has no violations. Unsupported keywords raise ``ValueError`` instead of being ignored.
    """
    if unsupported := set(schema) - {
        "type",
        "enum",
        "items",
        *_BOUND_CHECKS,
        *_OBJECT_KEYWORDS,
        *_ANNOTATION_KEYWORDS,
    }:
        raise ValueError(f"cannot check {', '.join(sorted(unsupported))} at {path}")
    bindings = {"value": "_value", "json": "_json"}
    has_type = {
        json_type: f"({condition.format(**bindings)})"
        for json_type, condition in _TYPE_CHECKS.items()
    }
    failure_conditions = {}
    if types := schema.get("type"):
        failure_conditions["type"] = (
            f"NOT ({' OR '.join(has_type[t] for t in ([types] if isinstance(types, str) else types))})"
        )
    if "enum" in schema:
        allowed = ", ".join(
            f"to_json(parse_json({literal(json.dumps(option))}))"
            for option in schema["enum"]
        )
        failure_conditions["enum"] = f"_json NOT IN ({allowed})"
    for keyword, (json_type, condition) in _BOUND_CHECKS.items():
        if keyword in schema:
            bound = (
                literal(schema[keyword])
                if keyword == "pattern"
                else f"{float(schema[keyword])}D"
            )
            failure_conditions[keyword] = (
                f"{has_type[json_type]} AND NOT ({condition.format(**bindings, bound=bound)})"
            )

    violations = [
        collect_violations(
            {
                f"{path}: {keyword}": condition
                for keyword, condition in failure_conditions.items()
            }
        )
    ]
    if _OBJECT_KEYWORDS & set(schema):
        property_violations = let(
            "_members",
            "try_cast(_value AS MAP<STRING, VARIANT>)",
            _property_violations(schema, path),
        )
        violations.append(
            f"IF({has_type['object']}, {property_violations}, {NO_VIOLATIONS})"
        )
    if "items" in schema:
        item_violations = _item_violations(
            "try_cast(_value AS ARRAY<VARIANT>)", schema["items"], f"{path}[]"
        )
        violations.append(
            f"IF({has_type['array']}, {item_violations}, {NO_VIOLATIONS})"
        )
    return let(
        "_value",
        value,
        let("_json", "to_json(_value)", f"concat({', '.join(violations)})"),
    )


def _property_violations(schema: Schema, path: str) -> str:
    properties = schema.get("properties", {})
    additional_properties = schema.get("additionalProperties", True)
    required_checks = {
        f"{path}.{name}: required": f"_members[{literal(name)}] IS NULL"
        for name in schema.get("required", ())
    }
    violations = [collect_violations(required_checks)]
    violations += [
        schema_violations(f"_members[{literal(name)}]", subschema, f"{path}.{name}")
        for name, subschema in properties.items()
    ]
    is_additional = (
        f"_name NOT IN ({string_literals(properties)})" if properties else "true"
    )
    additional_values = (
        f"map_values(map_filter(_members, (_name, _member) -> {is_additional}))"
    )
    if additional_properties is False:
        violations.append(
            collect_violations(
                {f"{path}: additionalProperties": f"size({additional_values}) > 0"}
            )
        )
    elif additional_properties is not True:
        violations.append(
            _item_violations(additional_values, additional_properties, f"{path}.*")
        )
    return f"concat({', '.join(violations)})"


def _item_violations(values: str, schema: Schema, path: str) -> str:
    return f"array_distinct(flatten(transform({values}, _item -> {schema_violations('_item', schema, path)})))"
