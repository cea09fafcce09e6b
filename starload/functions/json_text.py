"""Strict JSON validation against RFC 8259.

Spark's built-in JSON functions are unsuitable for constraints: they accept trailing text and reject duplicate keys.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 8259 tokens. Possessive quantifiers prevent a stack overflow in the regex engine on long input.
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR_PATTERN = (
    r"true|false|null|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
)
_WHITESPACE_PATTERN = r"[ \t\n\r]"
_TOKEN_SEQUENCE_PATTERN = (
    rf"\A(?:{_STRING_PATTERN}|{_SCALAR_PATTERN}|{_WHITESPACE_PATTERN}|[\[\]{{}}:,])*+\z"
)

# In tokenized text, "s" represents a string and "v" any other complete value.
_FLAT_CONTAINER_PATTERN = r"\[(?:[sv](?:,[sv])*+)?\]|\{(?:s:[sv](?:,s:[sv])*+)?\}"

_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def is_json(text: Column) -> Column:
    """Check whether the entire string is exactly one JSON value. Null input returns null.

    The string is tokenized, then two regex passes collapse the innermost containers, which reduces most valid
    JSON to a single token. Any remaining nesting is parsed with a stack, in one pass regardless of depth.
    """
    tokenized = F.regexp_replace(
        F.regexp_replace(
            F.regexp_replace(text, _STRING_PATTERN, "s"), _SCALAR_PATTERN, "v"
        ),
        _WHITESPACE_PATTERN,
        "",
    )
    collapsed = F.regexp_replace(
        F.regexp_replace(tokenized, _FLAT_CONTAINER_PATTERN, "v"),
        _FLAT_CONTAINER_PATTERN,
        "v",
    )
    is_flat_container = re.compile(_FLAT_CONTAINER_PATTERN).fullmatch

    # Defined locally so that executors do not need this package installed.
    def collapse_containers(tokens: str) -> str:
        stack = [[]]
        for token in tokens:
            if token in "[{":
                stack.append([])
            stack[-1].append(token)
            if token in "]}":
                if len(stack) == 1 or not is_flat_container("".join(stack.pop())):
                    return ""
                stack[-1].append("v")
        return "".join(stack[-1])

    @F.pandas_udf("boolean")
    def is_single_value(batch: pd.Series) -> pd.Series:
        return batch.mask(
            batch.str.len() > 1, batch[batch.str.len() > 1].map(collapse_containers)
        ).isin(["s", "v"])

    return F.when(
        text.isNotNull(),
        is_single_value(
            F.when(text.rlike(_TOKEN_SEQUENCE_PATTERN), collapsed).otherwise("")
        ),
    )


def json_kind(text: Column) -> Column:
    """Return ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``, or SQL null for invalid JSON."""
    first_char = F.regexp_extract(text, rf"\A{_WHITESPACE_PATTERN}*+(.)", 1)
    type_map = F.create_map(
        *(F.lit(part) for pair in _JSON_TYPE_BY_FIRST_CHAR.items() for part in pair)
    )
    return F.when(
        is_json(text),
        F.coalesce(F.try_element_at(type_map, first_char), F.lit("number")),
    )
