"""Pure Python reference implementations for checking the library's Spark results on small inputs."""

from __future__ import annotations

import json
import re
from collections import defaultdict, deque


def reference_json_type(text: str) -> str | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return type_names.get(type(value), "number")


def reference_render(template: str, context: dict) -> str:
    """Render a template in a single left-to-right pass."""

    def render_match(match: re.Match) -> str:
        loop_var, list_name, body, var_name = match.groups()
        if var_name:
            return context.get(var_name, "")
        return "".join(
            reference_render(body, context | {loop_var: item})
            for item in context[list_name]
        )

    loop_pattern = r"\{% *for +(\w+) +in +(\w+) *%\}\n?(.*?)\{% *endfor *%\}\n?"
    return re.sub(
        loop_pattern + r"|\{\{ *(\w+) *\}\}",
        render_match,
        template,
        flags=re.ASCII | re.DOTALL,
    )


def shortest_path_lengths(edges: list[tuple[int, int]]) -> dict[tuple[int, int], int]:
    """Return the shortest path length for every reachable pair, including 0 from each node to itself."""
    children = defaultdict(list)
    for parent, child in edges:
        children[parent].append(child)
    distances = {(node, node): 0 for edge in edges for node in edge}
    queue = deque(distances)
    while queue:
        start, end = queue.popleft()
        for child in children[end]:
            if (start, child) not in distances:
                distances[start, child] = distances[start, end] + 1
                queue.append((start, child))
    return distances
