"""Tests for string functions: JSON, templates, lengths, keys and schedules. All malformed inputs are synthetic."""

from __future__ import annotations

import json
from datetime import date
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starload.functions.json_text import json_kind
from starload.functions.keys import composite_key, fact_key
from starload.functions.schedules import daily_start_minute, start_date
from starload.functions.templates import (
    render_snippets,
    has_unsupported_tags,
    make_resolver,
    parse_sections,
    parse_snippets,
)
from starload.functions.text import (
    truncate_trailing_spaces,
    first_character,
    exceeds_length,
)
from tests.brute_force import reference_json_type
from tests.builders import make_df, records

JSON_VALUE_STRATEGY = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=5),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=8,
)


def apply_column_function(spark, column_fn, texts) -> dict:
    """Apply a column function to each string and return a mapping from input to result."""
    return dict(
        records(
            make_df(spark, "text string", zip(texts)).select(
                "text", column_fn(F.col("text"))
            )
        )
    )


def test_json_kind_matches_reference_on_all_short_token_sequences(spark):
    tokens = ["{", "}", "[", "]", ":", ",", '"s"', "1"]
    texts = [
        "".join(parts)
        for length in range(6)
        for parts in product(tokens, repeat=length)
    ]
    assert apply_column_function(spark, json_kind, texts) == {
        text: reference_json_type(text) for text in texts
    }


def test_json_kind_matches_reference_on_edge_cases(spark):
    texts = [
        *(
            "s",
            "v",
            "[v]",
            "{s:v}",
            "True",
            "NaN",
            "nul l",
            "1 2",
            "truefalse",
            "{} x",
            "'a'",
            "{a: 1}",
        ),
        *(
            "-",
            "-0",
            "01",
            "1.",
            ".5",
            "+1",
            "1e5",
            "1E+",
            "0x1",
            "１",
            "﻿{}",
            "\xa0{}",
            " \t\r\n{} \n",
        ),
        *(
            '"\\x"',
            '"\\u12"',
            '"\\ud800"',
            '"a\tb"',
            '"\x7f"',
            '"\\\\"',
            '"\\"',
            '{"a": 1, "a": [2, {}]}',
        ),
    ]
    assert apply_column_function(spark, json_kind, texts) == {
        text: reference_json_type(text) for text in texts
    }


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(values=st.lists(JSON_VALUE_STRATEGY, min_size=5, max_size=10))
def test_json_kind_matches_reference_with_one_character_deleted(spark, values):
    documents = [json.dumps(value, ensure_ascii=False) for value in values]
    texts = {
        text[:index] + text[index + 1 :]
        for text in documents
        for index in range(len(text) + 1)
    }
    assert apply_column_function(spark, json_kind, texts) == {
        text: reference_json_type(text) for text in texts
    }


def test_json_kind_fully_validates_large_and_deeply_nested_documents(spark):
    nested_json = '[{"a":' * 50_000 + "1" + "}]" * 50_000
    large_json = json.dumps({"a": ["\\n" * 50_000, *range(50_000)]})
    expected = {
        nested_json: "array",
        nested_json[1:]: None,
        large_json: "object",
        large_json + "]": None,
    }
    assert apply_column_function(spark, json_kind, expected) == expected


def test_template_values_are_substituted_literally(spark):
    resolver = make_resolver({"a": r"'{{b}} $1 \\'", "b": "'B'", "nothing": "NULL"})
    expected = {
        "{{a}}{{  b }}": "{{b}} $1 \\B",
        "<{{A}}{{nothing}}>": "<>",
        "{{{b}}} {{a b}} {{\tb}} {{b": "{B} {{a b}} {{\tb}} {{b",
        "": "",
        None: None,
    }
    assert (
        apply_column_function(
            spark,
            lambda template: render_snippets(parse_snippets(template), resolver),
            expected,
        )
        == expected
    )


def test_templates_support_only_non_nested_loops(spark):
    loop = "{% for x in xs %}{{x}}{% endfor %}"
    unsupported = (
        "{% if x %}{% endif %}",
        loop.replace("{{x}}", loop),
        "{{ x | upper }}",
        "{# note #}",
    )
    expected = {loop * 2: False, "{'a': {{x}} }": False} | dict.fromkeys(
        unsupported, True
    )
    assert (
        apply_column_function(
            spark,
            lambda template: has_unsupported_tags(parse_sections(template)),
            expected,
        )
        == expected
    )


def test_only_trailing_spaces_are_truncated_and_length_counts_code_points(spark):
    expected = {
        "abc   ": "abc",
        "a    ": "a  ",
        "😀😀😀": "😀😀😀",
        "abcd": "abcd",
        "abc\t": "abc\t",
    }
    assert (
        apply_column_function(
            spark, lambda text: truncate_trailing_spaces(text, 3), expected
        )
        == expected
    )
    too_long = apply_column_function(
        spark, lambda text: exceeds_length(text, 3), expected
    )
    assert {text for text in expected if too_long[text]} == {"abcd", "abc\t"}


def test_composite_keys_are_dot_separated(spark):
    keys_df = spark.range(1).select(
        fact_key(*map(F.lit, (7, 12, 2**40, 20080229, 5))),
        composite_key(F.lit(1), F.lit(None)),
        composite_key(first_character(F.lit(12)), first_character(F.lit(-3))),
    )
    assert tuple(keys_df.first()) == ("7.12.1099511627776.20080229.0005", None, "1.-")


def test_invalid_start_dates_and_cron_expressions_return_null(spark):
    expected_dates = {
        "(2008,  2,29)": date(2008, 2, 29),
        "(1900, 2, 29)": None,
        "(2008, 2, 1)\n": None,
        "2008-02-01": None,
    }
    assert apply_column_function(spark, start_date, expected_dates) == expected_dates
    expected_minutes = {
        " 59  23 * * * ": 1439,
        "00 0 * * *": 0,
        "60 1 * * *": None,
        "*/5 * * * *": None,
        "1 1 * * * *": None,
    }
    assert (
        apply_column_function(spark, daily_start_minute, expected_minutes)
        == expected_minutes
    )
