"""Render templates stored in a column, so that each row can use a different template.

Templates support ``{{ name }}`` placeholders and non-nested ``{% for item in list %}`` loops.
Values are inserted literally and never re-parsed, so they cannot inject placeholders.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_NAME_PATTERN = "[A-Za-z0-9_]+"
_PLACEHOLDER_PATTERN = rf"\{{\{{ *({_NAME_PATTERN}) *\}}\}}"
# Consume the newline directly after a tag, so tags on their own lines leave no blank lines.
_LOOP_PATTERN = rf"(?s)\{{% *for +({_NAME_PATTERN}) +in +({_NAME_PATTERN}) *%\}}\n?(.*?)\{{% *endfor *%\}}\n?"


def strip_trailing_newline(template: Column) -> Column:
    return F.regexp_replace(template, r"\n\z", "")


def make_resolver(expressions: Mapping[str, str]) -> Callable[[Column], Column]:
    """Build a resolver for ``render_snippets`` from a mapping of placeholder names to SQL expressions."""
    return lambda name: F.coalesce(
        *(F.when(name == key, F.expr(expr)) for key, expr in expressions.items())
    )


def extract_placeholders(template: Column) -> Column:
    """Return a template's placeholder names in order of appearance."""
    return F.regexp_extract_all(template, F.lit(_PLACEHOLDER_PATTERN), 1)


def parse_snippets(template: Column) -> Column:
    """Parse a template into ordered structs of literal ``text`` and the ``name`` of the placeholder that follows.

    Parsing is the expensive part of rendering, so do it before joining templates to the many rows that use them.
    """
    return F.zip_with(
        F.split(template, _PLACEHOLDER_PATTERN),
        extract_placeholders(template),
        lambda text, name: F.struct(text.alias("text"), name.alias("name")),
    )


def render_snippets(snippets: Column, resolver: Callable[[Column], Column]) -> Column:
    """Concatenate ``snippets``, substituting placeholders via ``resolver``. Nulls render as empty strings."""
    rendered = F.transform(
        snippets,
        lambda snippet: F.concat_ws("", snippet["text"], resolver(snippet["name"])),
    )
    return F.array_join(rendered, "")


def parse_sections(template: Column) -> Column:
    """Parse a template into ordered structs of ``body``, ``item`` and ``list``.

    For a loop, ``item`` and ``list`` name the loop variable and the iterable. Both are null for text outside loops.
    """
    null_string = F.lit(None).cast("string")

    def build_section_pair(text: Column, loop: Column) -> Column:
        item, items, body = (
            F.regexp_extract(loop, _LOOP_PATTERN, group) for group in (1, 2, 3)
        )
        return F.array(
            F.struct(
                text.alias("body"), null_string.alias("item"), null_string.alias("list")
            ),
            F.struct(body.alias("body"), item.alias("item"), items.alias("list")),
        )

    pairs = F.zip_with(
        F.split(template, _LOOP_PATTERN),
        F.regexp_extract_all(template, F.lit(_LOOP_PATTERN), 0),
        build_section_pair,
    )
    return F.filter(F.flatten(pairs), lambda section: section["body"].isNotNull())


def has_markup(text: Column) -> Column:
    """Check for markup other than plain placeholders: a tag, a comment, or an expression such as a filter."""
    return F.regexp_replace(text, _PLACEHOLDER_PATTERN, " ").rlike(r"\{[{%#]")


def has_unsupported_tags(sections: Column) -> Column:
    """Check whether any section contains unsupported markup, such as a conditional or a nested loop."""
    return F.exists(sections, lambda section: has_markup(section["body"]))
