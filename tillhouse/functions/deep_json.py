"""A non-recursive fallback parser for valid JSON that Spark's parsers reject.

Spark fails at a nesting depth of 1,000 and on very long numbers and keys. Variant parsing also fails on
duplicate keys. These payloads are rewritten to a form Spark accepts that is equivalent under this library's schemas.
"""

from __future__ import annotations

import decimal
import json
import re
import sys
from collections import deque

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches JSON tokens (RFC 8259). Any other non-whitespace character becomes a token that the parser always rejects.
_TOKEN = re.compile(
    r"""(?P<text>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
    |(?P<scalar>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)
    |[^ \t\r\n]""",
    re.VERBOSE,
)
_VALUE_START_TOKENS = ("text", "scalar", "{", "[")
# No schema reads beyond this depth once nested combo items are flattened.
_MAX_READ_DEPTH = 16
# Upper bound on the length of schema field names and the number of digits in numeric columns.
_MAX_READ_LENGTH = 100
_DECIMAL_CONTEXT = decimal.Context(
    prec=38, Emax=300, Emin=-300, rounding=decimal.ROUND_DOWN, traps=[]
)


def _parse_object(payload: str) -> dict | None:
    """Parse a JSON object into nested dicts and lists, or return None if it is invalid.

    Scalars are kept as raw JSON text. Duplicate keys keep their last value.
    """
    stack, expected, key = [[]], ("{",), None
    for match in _TOKEN.finditer(payload):
        token = match[0]
        token_type = match.lastgroup or match[0]
        container = stack[-1]
        if token_type not in expected:
            return None
        if token_type in (":", ","):
            expected = (
                ("text",)
                if token_type == "," and isinstance(container, dict)
                else _VALUE_START_TOKENS
            )
            continue
        if token_type == "text" and "scalar" not in expected:
            key, expected = json.loads(token), (":",)
            continue
        if token_type in ("}", "]"):
            stack.pop()
        else:
            value = {} if token_type == "{" else [] if token_type == "[" else token
            if isinstance(container, dict):
                container[key] = value
            else:
                container.append(value)
            if value is not token:
                stack.append(value)
                expected = (
                    ("text", "}") if token_type == "{" else (*_VALUE_START_TOKENS, "]")
                )
                continue
        expected = (
            ()
            if len(stack) == 1
            else (",", "}" if isinstance(stack[-1], dict) else "]")
        )
    return None if expected else stack[0][0]


def _child_items(parent: dict) -> list[tuple[str, dict]]:
    items = parent.get("items") if isinstance(parent.get("items"), list) else []
    return [
        (str(index), item) for index, item in enumerate(items) if isinstance(item, dict)
    ]


def _flatten_descendants(item: dict, path_field: str) -> None:
    """Flatten an item's descendants into direct children in place, storing each relative path in ``path_field``."""
    queue, descendants = deque(_child_items(item)), []
    while queue:
        path, child = queue.popleft()
        queue.extend(
            (f"{path}.{index}", grandchild) for index, grandchild in _child_items(child)
        )
        descendants.append(child | {"items": "null", path_field: json.dumps(path)})
    item["items"] = descendants


def _written(value: dict | list | str, max_depth: int = _MAX_READ_DEPTH) -> str:
    if not max_depth:
        return "null"
    if isinstance(value, str):
        return (
            value
            if len(value) <= _MAX_READ_LENGTH or value[0] == '"'
            else str(_DECIMAL_CONTEXT.create_decimal(value))
        )
    if isinstance(value, list):
        return "[" + ",".join(_written(child, max_depth - 1) for child in value) + "]"
    fields = (
        (key, child) for key, child in value.items() if len(key) <= _MAX_READ_LENGTH
    )
    return (
        "{"
        + ",".join(
            f"{json.dumps(key)}:{_written(child, max_depth - 1)}"
            for key, child in fields
        )
        + "}"
    )


def normalize_json(payload: str | None, path_field: str) -> str | None:
    """Deduplicate keys and flatten nested combo items. Return None unless the payload is a single JSON object."""
    if (document := _parse_object(payload or "")) is None:
        return None
    for _, item in _child_items(document):
        _flatten_descendants(item, path_field)
    return _written(document)


def normalize_json_column(payload: Column, path_field: str) -> Column:
    """Apply ``normalize_json`` to a column, which should be null for rows that do not need the fallback parser."""

    @arrow_udf("string")
    def normalize_batch(payloads: pa.Array) -> pa.Array:
        texts = payloads.to_numpy(zero_copy_only=False)
        return pa.array(
            [text and normalize_json(text, path_field) for text in texts], pa.string()
        )

    return normalize_batch(payload)
