"""Validate JSON values against per-row JSON schemas using only native Spark expressions.

Supports the keywords type, enum, minimum, maximum, minLength, maxLength, required, properties,
additionalProperties and items, and the boolean schemas true and false. Other keywords are ignored.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_TYPE_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _child_nodes(node: Column) -> Column:
    """Return a node for each object property or array element that has a subschema."""

    def make_property_node(entry: Column) -> Column:
        property_schema = F.try_variant_get(node.schema, "$.properties", _OBJECT)[
            entry.key
        ]
        additional_schema = F.try_variant_get(
            node.schema, "$.additionalProperties", "variant"
        )
        return _make_node(
            F.concat(node.path, F.lit("."), entry.key),
            entry.value,
            F.coalesce(property_schema, additional_schema),
        )

    def make_element_node(value: Column, index: Column) -> Column:
        schema = F.try_variant_get(node.schema, "$.items", "variant")
        return _make_node(F.format_string("%s[%d]", node.path, index), value, schema)

    properties = F.transform(
        F.map_entries(F.try_variant_get(node.value, "$", _OBJECT)), make_property_node
    )
    elements = F.transform(
        F.try_variant_get(node.value, "$", _ARRAY), make_element_node
    )
    return F.filter(
        F.coalesce(properties, elements, F.array()), lambda c: c.schema.isNotNull()
    )


def _node_violations(node: Column) -> Column:
    def get_keyword(name: str, data_type: str) -> Column:
        return F.try_variant_get(node.schema, f"$.{name}", data_type)

    json_text = F.to_json(node.value)
    type_map = F.create_map(
        *map(F.lit, chain.from_iterable(_TYPE_BY_FIRST_CHARACTER.items()))
    )
    json_type = F.coalesce(type_map[F.substring(json_text, 1, 1)], F.lit("number"))
    number = F.when(json_type == "number", json_text.try_cast("double"))
    length = F.when(json_type == "string", F.length(node.value.cast("string")))
    single_type = F.when(
        get_keyword("type", "string").isNotNull(),
        F.array(get_keyword("type", "string")),
    )
    expected_types = F.coalesce(get_keyword("type", "array<string>"), single_type)
    actual_types = F.array(
        json_type, F.when(number % 1 == 0, "integer").otherwise(json_type)
    )
    in_enum = F.exists(
        get_keyword("enum", _ARRAY), lambda choice: F.to_json(choice) == json_text
    )
    checks = {
        "is not allowed": F.to_json(node.schema) == "false",
        "has the wrong type": ~F.arrays_overlap(expected_types, actual_types),
        "is not among the choices": ~in_enum,
        "is too small": number < get_keyword("minimum", "double"),
        "is too large": number > get_keyword("maximum", "double"),
        "is too short": length < get_keyword("minLength", "long"),
        "is too long": length > get_keyword("maxLength", "long"),
    }
    present_keys = F.map_keys(F.try_variant_get(node.value, "$", _OBJECT))
    missing_keys = F.coalesce(
        F.array_except(get_keyword("required", "array<string>"), present_keys),
        F.array(),
    )
    messages = [
        F.when(failed, F.concat(node.path, F.lit(f" {reason}")))
        for reason, failed in checks.items()
    ]
    return F.concat(
        F.array(*messages),
        F.transform(
            missing_keys,
            lambda name: F.format_string("%s.%s is missing", node.path, name),
        ),
    )


def schema_violations(
    value: Column, schema: Column, max_depth: int | None = None
) -> Column:
    """Return all violations of a variant `schema` by a variant `value`, e.g. "$.days is missing".

    Returns an empty array if either is null. The value is traversed breadth-first in a loop, so a
    single expression handles any depth. If `max_depth` is set, deeper values that have a subschema
    are reported as violations rather than silently accepted.
    """

    def make_state(level: Column, violations: Column) -> Column:
        return F.struct(level.alias("level"), violations.alias("found"))

    def validate_level(state: Column, _: Column) -> Column:
        violations = F.array_compact(
            F.flatten(F.transform(state.level, _node_violations))
        )
        next_state = make_state(
            F.flatten(F.transform(state.level, _child_nodes)),
            F.concat(state.found, violations),
        )
        return F.when(F.size(state.level) > 0, next_state).otherwise(state)

    def finish(state: Column) -> Column:
        depth_violations = F.transform(
            state.level, lambda n: F.concat(n.path, F.lit(" is nested too deeply"))
        )
        return F.concat(state.found, depth_violations)

    root = F.when(
        value.isNotNull() & schema.isNotNull(), _make_node(F.lit("$"), value, schema)
    )
    initial_state = make_state(
        F.filter(F.array(root), F.isnotnull), F.array().cast("array<string>")
    )
    # The number of opening brackets is an upper bound on the nesting depth.
    bracket_count = F.zeroifnull(F.regexp_count(F.to_json(value), F.lit(r"[\[{]")))
    depth = bracket_count if max_depth is None else F.lit(max_depth)
    return F.aggregate(
        F.sequence(F.lit(0), depth), initial_state, validate_level, finish
    )
