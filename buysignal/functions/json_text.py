"""JSON normalization that does not parse values, so numbers are never rounded and strings are never re-escaped."""

import json
import re
import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Matches a string, a bracket, or any other literal. Colons, commas and whitespace are implied by the structure.
_TOKEN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[\[\]{}]|[^\s"\[\]{}:,]+')

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_json(text: Column) -> Column:
    """Apply ``normalize_json_text`` to a column of valid JSON strings, preserving nulls.

    Spark's native types cannot do this: variants round long numbers and reject duplicate keys, and maps keep duplicates.
    """

    def normalize_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                json_str and normalize_json_text(json_str)
                for json_str in batch.to_pylist()
            ],
            pa.string(),
        )

    return arrow_udf(normalize_batch, "string")(text)


def json_members(text: Column, keys: Sequence[str]) -> Column:
    """Extract each key's value as normalized JSON from a column of valid JSON objects; null for missing keys."""

    def extract_members(json_str: str) -> list[str | None]:
        parts = _normalize_values(json_str.strip()[1:-1])
        values_by_key = dict(zip(map(json.loads, parts[::2]), parts[1::2]))
        return [values_by_key.get(key) for key in keys]

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [json_str and extract_members(json_str) for json_str in batch.to_pylist()],
            pa.list_(pa.string()),
        )

    return arrow_udf(extract_batch, "array<string>")(text)


def normalize_json_text(text: str) -> str:
    """Minify valid JSON and deduplicate object keys, keeping the last value for each key."""
    return _normalize_values(text)[0]


def _normalize_values(text: str) -> list[str]:
    stack: list[list[str]] = [[]]
    for token in _TOKEN.findall(text):
        if token in ("[", "{"):
            stack.append([])
            continue
        if token == "]":
            token = f"[{','.join(stack.pop())}]"
        elif token == "}":
            parts = stack.pop()
            members = {
                json.loads(key): f"{key}:{value}"
                for key, value in zip(parts[::2], parts[1::2])
            }
            token = f"{{{','.join(members.values())}}}"
        stack[-1].append(token)
    return stack[0]
