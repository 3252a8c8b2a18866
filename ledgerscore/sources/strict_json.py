"""Strict fallback parser for the few request payloads that Spark's JSON parser cannot read unambiguously.

It preserves numeric literals, distinguishes them from strings, and has no limit on length or nesting depth.
"""

import json
import re
import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ledgerscore.schema import Field

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRING_OR_BRACKET = re.compile(r'("[^"\\]*(?:\\.[^"\\]*)*"?|[\[\]{}])', re.DOTALL)

# Three levels: payload, item array and item. Deeper values only need to be valid JSON.
_MAX_PARSE_DEPTH = 3


def parse_items_strict(payload: Column, fields: Sequence[Field]) -> Column:
    """Parse the payload's items into structs of strings, or null if it is not a JSON object with an item array.

    A field with a disallowed JSON type is set to null and listed in the item's ``mistyped`` array.
    For duplicate keys, the last value is used.
    """
    # Parse numbers as bytes to preserve their digits and distinguish them from strings.
    allowed_types = {
        field.wire_name: (str, bytes) if field.type in ("bigint", "double") else (str,)
        for field in fields
    }
    struct_fields = [StructField(name, StringType()) for name in allowed_types]
    items_type = ArrayType(
        StructType([*struct_fields, StructField("mistyped", ArrayType(StringType()))])
    )
    arrow_type = to_arrow_type(items_type)

    @F.arrow_udf(items_type)
    def parse_payloads(payloads: pa.Array) -> pa.Array:
        item_lists = map(_parse_item_list, payloads.to_pylist())
        return pa.array(
            [
                items and [_extract_field_texts(item, allowed_types) for item in items]
                for items in item_lists
            ],
            arrow_type,
        )

    return parse_payloads(F.make_valid_utf8(payload))


def _parse_item_list(payload: str | None) -> list | None:
    try:
        try:
            document = payload and _parse_json(payload)
        except RecursionError:
            document = _parse_json(_prune_nested_values(payload))
    except ValueError:
        return None
    items = document.get("transactions") if isinstance(document, dict) else None
    return items if isinstance(items, list) else None


def _extract_field_texts(
    item: object, allowed_types: dict[str, tuple[type, ...]]
) -> dict:
    texts = {"mistyped": []}
    for name, types in allowed_types.items():
        value = item.get(name) if isinstance(item, dict) else None
        if isinstance(value, types):
            texts[name] = (
                value.encode(errors="replace") if isinstance(value, str) else value
            )
        elif value is not None:
            texts["mistyped"].append(name)
    return texts


def _parse_json(text: str) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return json.loads(
        text,
        parse_int=str.encode,
        parse_float=str.encode,
        parse_constant=reject_constant,
    )


def _prune_nested_values(text: str) -> str:
    """Validate each deeply nested array or object, innermost first, and replace it with an empty array."""
    stack = [[]]
    for token in _STRING_OR_BRACKET.split(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            value = "".join(stack.pop())
            if len(stack) > _MAX_PARSE_DEPTH:
                _parse_json(value)
                value = "[]"
            stack[-1].append(value)
    if len(stack) > 1:
        raise ValueError("An array or object is never closed")
    return "".join(stack[0])
