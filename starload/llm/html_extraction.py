"""Extract the main text of web pages using a conditional random field (CRF) over each page's DOM tree.

Each node has a binary label and counts as content if it is or contains main text. Its unary potential is the sum of
its feature weights, and a pairwise potential, selected by the child's kind, couples it to its parent. An upward and a
downward pass of sum-product message passing give exact marginals, used for training and to select likely content.
As a result, a short line is kept along with its article, and a long comment is dropped along with its thread.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.batches import bounded_sample, map_texts
from starload.llm.html_tree import (
    FEATURE_CARDINALITIES,
    IN_ARTICLE,
    RUN,
    Node,
    extract_node_features,
    parse_html,
)
from starload.scratch import discarding_work_tables, written

BLOCK_SEPARATOR = "\n\n"

# Each cross has one weight per combination of feature values. Only the first cross has a non-zero prior.
_FEATURE_CROSSES = (
    ("in_furniture",),
    ("kind", "tag"),
    ("kind", "size"),
    ("kind", "links"),
    ("kind", "tag", "links"),
    ("kind", "in_furniture", "headline"),
    ("kind", "zone", "nesting"),
    ("named_furniture", "named_article", "zone"),
    ("zone", "share"),
    ("zone", "headline", "links"),
    ("zone", "article"),
    ("article", "in_furniture", "headline"),
    ("article", "nesting", "links"),
    ("notice", "nesting", "article"),
    ("notice", "zone", "nesting"),
    ("notice", "tag"),
    ("build", "zone", "nesting"),
    ("build", "kind", "runs", "notice"),
)
_NUM_WEIGHTS = sum(
    math.prod(FEATURE_CARDINALITIES[name] for name in cross)
    for cross in _FEATURE_CROSSES
)
# Prior log odds of content: outside boilerplate, in boilerplate inferred from a name, and in boilerplate marked by a tag.
_BOILERPLATE_PRIOR = (0.0, -5.0, -10.0)


class DomForest:
    """The DOM trees of several pages, flattened into arrays so that message passing is vectorized per depth level."""

    def __init__(self, pages: Sequence[list[Node]]) -> None:
        self.bounds = np.cumsum([0, *map(len, pages)])
        self.parents = np.array(
            [
                node.parent + start
                for page, start in zip(pages, self.bounds)
                for node in page
            ],
            int,
        )
        depths = np.array([node.depth for page in pages for node in page], int)
        self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )[1:]
        feature_matrix = np.array(
            [row for page in pages for row in extract_node_features(page)], int
        ).reshape(-1, len(FEATURE_CARDINALITIES))
        feature_values = dict(zip(FEATURE_CARDINALITIES, feature_matrix.T))
        self.kinds = feature_values["kind"]
        weight_indices, offset = [], 0
        for cross in _FEATURE_CROSSES:
            shape = [FEATURE_CARDINALITIES[name] for name in cross]
            weight_indices.append(
                offset
                + np.ravel_multi_index([feature_values[name] for name in cross], shape)
            )
            offset += math.prod(shape)
        self.features = np.array(weight_indices)


@dataclass(frozen=True)
class ContentModel:
    """CRF log potentials: unary ``weights`` for content nodes, and pairwise ``couplings`` if the parent is content too."""

    weights: np.ndarray
    couplings: np.ndarray

    def marginals(self, forest: DomForest) -> tuple[np.ndarray, np.ndarray]:
        """Return, per node, the probability that it is content and the joint probability that it and its parent are."""
        belief = self.weights[forest.features].sum(axis=0)
        coupling = self.couplings[forest.kinds]
        upward_messages = np.zeros(len(belief))
        edge_marginals = np.zeros(len(belief))
        for level in reversed(forest.levels):
            upward_messages[level] = _sum_product_message(
                belief[level], coupling[level]
            )
            np.add.at(belief, forest.parents[level], upward_messages[level])
        for level in forest.levels:
            parent_belief = belief[forest.parents[level]]
            edge_marginals[level] = _sigmoid(parent_belief) * _sigmoid(
                belief[level] + coupling[level]
            )
            belief[level] += _sum_product_message(
                parent_belief - upward_messages[level], coupling[level]
            )
        return _sigmoid(belief), edge_marginals


@discarding_work_tables()
def train_content_model(
    labelled: DataFrame,
    max_pages: int = 2000,
    max_nodes: int = 500_000,
    steps: int = 120,
    penalty: float = 0.3,
) -> ContentModel:
    """Train the CRF by maximum likelihood on ``html`` and its ``main_text``, whose blocks are separated by blank lines.

    Uses at most ``max_pages`` pages, sampled by hash. Pages are excluded if either column is null, if their tag count
    exceeds the per-page share of ``max_nodes``, or if they have more than 100 characters per allowed tag. A model
    trained on no pages extracts no text.
    """
    pages_df = written(labelled.select("html", "main_text").dropna())
    max_tags = max_nodes // max(min(pages_df.count(), max_pages), 1)
    eligible_df = pages_df.filter(
        (F.regexp_count("html", F.lit("<[A-Za-z]")) <= max_tags)
        & (F.length("html") <= 100 * max_tags)
    )
    return _fit_content_model(
        bounded_sample(eligible_df, "html", max_pages).collect(), steps, penalty
    )


def _fit_content_model(
    examples: Sequence[tuple[str, str]], steps: int, penalty: float
) -> ContentModel:
    trees = [parse_html(html) for html, _ in examples]
    forest = DomForest(trees)
    labels = np.array(
        [
            label
            for tree, (_, text) in zip(trees, examples)
            for label in _label_nodes(tree, text)
        ],
        float,
    )
    has_parent = np.ones(len(labels))
    has_parent[forest.bounds[:-1]] = 0

    # Maximize the L2-regularized log likelihood, which is concave, with Adam (Kingma and Ba 2015).
    prior, momentum, variance = np.zeros(
        (3, _NUM_WEIGHTS + FEATURE_CARDINALITIES["kind"])
    )
    prior[: len(_BOILERPLATE_PRIOR)] = _BOILERPLATE_PRIOR
    parameters = prior.copy()
    for step in range(1, steps + 1):
        node_marginals, edge_marginals = ContentModel(
            *np.split(parameters, [_NUM_WEIGHTS])
        ).marginals(forest)
        weight_gradient = sum(
            np.bincount(indices, labels - node_marginals, _NUM_WEIGHTS)
            for indices in forest.features
        )
        coupling_gradient = np.bincount(
            forest.kinds,
            labels * has_parent - edge_marginals,
            FEATURE_CARDINALITIES["kind"],
        )
        gradient = np.concatenate([weight_gradient, coupling_gradient]) - penalty * (
            parameters - prior
        )
        momentum = 0.8 * momentum + 0.2 * gradient
        variance = 0.9 * variance + 0.1 * gradient**2
        learning_rate = 0.3 * (1 - step / (steps + 1))
        parameters += (
            learning_rate
            * (momentum / (1 - 0.8**step))
            / (np.sqrt(variance / (1 - 0.9**step)) + 1e-8)
        )
    return ContentModel(*np.split(parameters, [_NUM_WEIGHTS]))


def extract_main_text(
    pages_df: DataFrame,
    model: ContentModel,
    keep: Sequence[str] = ("page_id", "url"),
    html_column: str = "html",
) -> DataFrame:
    """Return each page's ``keep`` columns, main ``text`` and ``confidence`` (the character-weighted mean marginal).

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.
    Null, empty or content-free pages get an empty text and a null confidence. Pages are parsed in full regardless of
    size or depth, and duplicate rows and null keys are preserved. Does not shuffle.
    """

    def extract_chunk(html_docs):
        trees = [parse_html(html) for html in html_docs]
        forest = DomForest(trees)
        texts, confidences = [], []
        for tree, probs in zip(
            trees, np.split(model.marginals(forest)[0], forest.bounds[1:-1])
        ):
            content_blocks = [
                (node.text, prob)
                for node, prob in zip(tree, probs.tolist())
                if node.text and prob > 0.5
            ]
            num_chars = sum(len(text) for text, _ in content_blocks)
            texts.append(BLOCK_SEPARATOR.join(text for text, _ in content_blocks))
            confidences.append(
                sum(len(text) * prob for text, prob in content_blocks) / num_chars
                if num_chars
                else None
            )
        return [texts, confidences]

    return map_texts(
        pages_df, keep, html_column, extract_chunk, "text string, confidence double"
    )


def label_by_markup(
    pages_df: DataFrame,
    max_pages: int = 200,
    id_column: str = "page_id",
    html_column: str = "html",
) -> DataFrame:
    """Sample up to ``max_pages`` pages and return ``html`` and ``main_text`` for those with unambiguous markup.

    A page qualifies if it has an ``<article>`` or ``<main>`` containing only marked boilerplate and top-level prose.
    """
    sample_df = bounded_sample(
        pages_df.select(id_column, F.col(html_column).alias("html")),
        id_column,
        max_pages,
    )
    labelled_df = map_texts(
        sample_df,
        ["html"],
        "html",
        lambda chunk: [list(map(_extract_text_by_markup, chunk))],
        "main_text string",
    )
    return labelled_df.dropna()


def _extract_text_by_markup(html: str) -> str | None:
    nodes, blocks = parse_html(html), []
    for node, row in zip(nodes, extract_node_features(nodes)):
        features = dict(zip(FEATURE_CARDINALITIES, row))
        if (
            node.kind == RUN
            and features["article"] == IN_ARTICLE
            and not features["in_furniture"]
        ):
            if features["nesting"] or 2 * node.link_size > node.size:
                return None
            blocks.append(node.text)
        elif node.kind == RUN and features["headline"]:
            return None
    return BLOCK_SEPARATOR.join(blocks) or None


def _label_nodes(nodes: list[Node], main_text: str) -> list[bool]:
    """Label the nodes that contain the main text, including their ancestors.

    Among nodes with identical text, such as a title and its menu entry, prefer the closest to the rest of the content.
    """
    remaining_blocks = Counter(
        " ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)
    )
    matches = [
        (index, node)
        for index, node in enumerate(nodes)
        if node.text and remaining_blocks[node.text]
    ]
    centroid = sum(index * node.size for index, node in matches) / max(
        sum(node.size for _, node in matches), 1
    )
    labels = [False] * len(nodes)
    for index, node in sorted(matches, key=lambda match: abs(match[0] - centroid)):
        if remaining_blocks[node.text]:
            remaining_blocks[node.text] -= 1
            while index >= 0 and not labels[index]:
                labels[index], index = True, nodes[index].parent
    return labels


def _sum_product_message(belief: np.ndarray, coupling: np.ndarray) -> np.ndarray:
    """Return the log-odds message from a node to a neighbor, marginalizing over the sender's two states."""
    return np.logaddexp(0, belief + coupling) - np.logaddexp(0, belief)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
