"""Detect test items in training documents using BM25 retrieval, then verify question and answer overlap.

Items are indexed, and every passage of every document is a query. Terms are word bigrams by default, which keeps
posting lists short, and each item's score is normalized by its score against itself. Long items are indexed as
overlapping sections and take their best section's score. A section's threshold never exceeds the score of the weakest
match that verification would accept, so retrieval is purely an optimization. Passages overlap by the length of the
longest item, so any copy of an item is fully contained in at least one passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.batches import enumerate_groups, iter_text_chunks, encode_utf8
from starload.llm.wand import InvertedIndex
from starload.llm.words import hash_words, hash_ngrams
from starload.operators.joins import lookup_join
from starload.scratch import written
from starload.session import union_all

_SCORE_SCALE = 1 << 24
_MATCH_SCHEMA = "item_id bigint, score double, question_overlap double, answer_overlap double, leaked string"
_LEAK_TYPES = {
    (True, True): "question_and_answer",
    (True, False): "question",
    (False, True): "answer",
}


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds that determine whether a passage contains an item.

    The overlap of a question or answer is the fraction of its words covered by n-grams of length ``run_words`` that
    also occur in the passage. A part counts as leaked when its overlap reaches ``min_overlap``, provided the leaked
    parts together match ``min_words`` words or the whole item. A quote is ``quote_words`` consecutive covered words
    anywhere in the item and may span the question and answer. All its words count as matched, and the part containing
    its middle word counts as leaked regardless of that part's length.

    Sections are ``section_words`` words long. The retrieval threshold is ``min_score``, or lower if a leak could
    score lower. A prompt shared by many items counts as a quote from each; strip it from the items if it is harmless.
    """

    min_score: float = 0.15
    min_overlap: float = 0.5
    min_words: int = 10
    quote_words: int = 13
    run_words: int = 4
    term_words: int = 2
    section_words: int = 64
    passage_words: int = 256
    k1: float = 1.2
    b: float = 0.75

    def __post_init__(self) -> None:
        if (
            self.min_score <= 0
            or min(self.run_words, self.term_words, self.passage_words) < 1
        ):
            raise ValueError("min_score and all lengths must be positive")
        if not self.term_words <= self.quote_words <= self.section_words:
            raise ValueError("a quote must hold a term and fit into a section")
        if self.term_words > self.run_words:
            raise ValueError("a run must hold a term")


def split_question_answer(
    items_df: DataFrame, id_column: str = "item_id", text_column: str = "text"
) -> DataFrame:
    """Split each item's text into ``question`` and ``answer`` after the last question mark.

    If there is none, the last sentence is the answer, as in a completion task. A single sentence gets an empty answer.
    """
    text = F.coalesce(text_column, F.lit(""))
    candidates = (
        F.nullif(F.regexp_extract(text, rf"(?s)\A.*{end}", 0), F.lit(""))
        for end in (r"\?", r"[.!](?=\s+\S)")
    )
    question = F.coalesce(*candidates, text)
    answer = F.right(text, F.length(text) - F.length(question))
    return items_df.select(
        F.col(id_column).alias("item_id"),
        question.alias("question"),
        answer.alias("answer"),
    )


def find_contamination(
    documents_df: DataFrame,
    items_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    config: MatchConfig = MatchConfig(),
    index_words: int = 1_000_000,
) -> DataFrame:
    """Return one row per matching (document, item) pair, with the metrics of the best-matching passage.

    ``items_df`` needs an integer ``item_id``, a ``question`` and an ``answer``. The result has ``doc_id``,
    ``item_id``, the BM25 ``score``, ``question_overlap``, ``answer_overlap`` (null for a part with no words) and the
    leak type in ``leaked``. Documents are not shuffled. The index is sent to tasks in shards of about ``index_words``
    words, with one pass over the documents per shard.

    Case, punctuation and whitespace are ignored, and null text is treated as empty. Items shorter than one term never
    match. Items are deduplicated; duplicate documents and null ids are preserved. Empty input gives an empty result.
    """
    tokenized_schema = "item_id bigint, words array<bigint>, question_words bigint, terms array<bigint>"
    distinct_items_df = items_df.select(
        F.col("item_id").cast("bigint"),
        F.coalesce("question", F.lit("")),
        encode_utf8("answer"),
    ).distinct()
    tokenized_df = distinct_items_df.mapInArrow(
        partial(_tokenize_items, term_words=config.term_words), tokenized_schema
    )
    tokenized_df = written(
        tokenized_df.where("size(terms) > 0").withColumn(
            "entry", F.monotonically_increasing_id()
        )
    )
    sections_df = _sections(tokenized_df, config)
    num_sections, num_terms, max_item_words = (
        sections_df.agg(F.count("*"), F.sum(F.size("terms")), F.max("item_words"))
        .fillna(0)
        .first()
    )
    postings_df = written(
        _build_postings(
            sections_df, num_sections, num_terms / max(num_sections, 1), config
        )
    )

    texts_df = documents_df.select(
        F.col(id_column).alias("doc_id"), encode_utf8(text_column)
    )
    num_shards = num_terms // index_words + 1
    match_dfs = []
    for shard in range(num_shards):
        in_shard = F.pmod(F.xxhash64("entry"), F.lit(num_shards)) == shard
        shard_items = tokenized_df.where(in_shard).drop("terms").toArrow()
        searcher = _ShardSearcher(
            shard_items, postings_df.where(in_shard).toArrow(), max_item_words, config
        )
        match_dfs.append(
            texts_df.mapInArrow(
                searcher.search,
                f"{texts_df.select('doc_id').schema.toDDL()}, {_MATCH_SCHEMA}",
            )
        )
        if num_shards > 1:
            match_dfs[-1] = written(match_dfs[-1])
    return union_all(match_dfs)


def _tokenize_items(
    batches: Iterator[pa.RecordBatch], term_words: int
) -> Iterator[pa.RecordBatch]:
    hash_list_type = pa.list_(pa.int64())
    for (ids, questions), answers in iter_text_chunks(batches):
        words, bounds = hash_words(
            [part for item in zip(questions.to_pylist(), answers) for part in item]
        )
        words_per_item = np.split(words, bounds[2:-1:2])
        terms = pa.array(
            [hash_ngrams(item, term_words) for item in words_per_item], hash_list_type
        )
        columns = [
            ids,
            pa.array(words_per_item, hash_list_type),
            np.diff(bounds)[::2],
            terms,
        ]
        yield pa.record_batch(
            columns, names=["item_id", "words", "question_words", "terms"]
        )


def _sections(items_df: DataFrame, config: MatchConfig) -> DataFrame:
    """Split each ``entry``'s terms into sections that overlap enough for any quote to fit entirely within one.

    The last section is shifted back so that it is also full length.
    """
    section_terms, quote_terms = (
        num_words - config.term_words + 1
        for num_words in (config.section_words, config.quote_words)
    )
    starts_expr = f"sequence(0, greatest(size(terms) - {quote_terms}, 0), {section_terms - quote_terms + 1})"
    sections_expr = f"transform({starts_expr}, start -> slice(terms, least(start, greatest(size(terms) - {section_terms}, 0)) + 1, {section_terms}))"
    return items_df.selectExpr(
        "entry",
        "size(words) AS item_words",
        f"posexplode({sections_expr}) AS (section, terms)",
    )


def _min_matching_terms(config: MatchConfig) -> Column:
    """Return a lower bound on the terms, counting repeats, that any accepted match has in at least one section."""
    stride = config.section_words - config.quote_words + 1
    # A section boundary may truncate a quote's last n-gram.
    quote_bound = config.quote_words - config.run_words + 1
    # A short question or answer fits in the first or last section. A longer one spans three, plus one per stride.
    long_part_bound = config.min_overlap * min(config.section_words / 3, stride)
    min_matched_words = F.least(
        "item_words", F.lit(min(config.min_words, quote_bound, long_part_bound))
    )
    return F.greatest(
        F.ceil(
            min_matched_words
            * (config.run_words - config.term_words + 1)
            / config.run_words
        ),
        F.lit(1),
    )


def _build_postings(
    sections_df: DataFrame, num_sections: int, mean_length: float, config: MatchConfig
) -> DataFrame:
    """Compute the BM25 ``impact`` of each ``term`` per section, normalized to sum to about ``_SCORE_SCALE``.

    A section's ``lowest_score`` is the score of a match with the minimum number of its lowest-weighted terms.
    """
    min_terms = _min_matching_terms(config).alias("needed")
    occurrences_df = sections_df.select(
        "entry",
        "section",
        min_terms,
        F.size("terms").alias("length"),
        F.explode("terms").alias("term"),
    )
    term_freq_df = occurrences_df.groupBy(*occurrences_df.columns).agg(
        F.count("*").alias("tf")
    )
    doc_freq_df = term_freq_df.groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log1p((num_sections - F.col("df") + 0.5) / (F.col("df") + 0.5))
    saturation = config.k1 * (
        1 - config.b + config.b * F.col("length") / (mean_length or 1)
    )
    weight = idf * F.col("tf") * (config.k1 + 1) / (F.col("tf") + saturation)
    section_window = Window.partitionBy("entry", "section")
    impact = F.ceil(weight * _SCORE_SCALE / F.sum(weight).over(section_window))
    impact_per_occurrence = F.col("impact") / F.col("tf")
    preceding_tf = F.sum("tf").over(
        section_window.orderBy(impact_per_occurrence, "term")
    ) - F.col("tf")
    required_tf = F.least("tf", F.greatest(F.col("needed") - preceding_tf, F.lit(0)))
    weighted_df = (
        lookup_join(term_freq_df, doc_freq_df, "term")
        .withColumn("impact", impact)
        .withColumn("least", impact_per_occurrence * required_tf)
    )
    lowest_score = F.floor(F.sum("least").over(section_window))
    return weighted_df.select(
        "term", "entry", "section", "impact", lowest_score.alias("lowest_score")
    )


class _ShardSearcher:
    """Searches one index shard and verifies candidates against the word hashes of its items."""

    def __init__(
        self,
        items: pa.Table,
        postings: pa.Table,
        max_item_words: int,
        config: MatchConfig,
    ) -> None:
        items = items.sort_by("entry")
        item_indices = np.searchsorted(
            items["entry"].to_numpy(), postings["entry"].to_numpy()
        )
        section_keys, section_ids = np.unique(
            item_indices << 32 | postings["section"].to_numpy(), return_inverse=True
        )
        self._item_of_section = section_keys >> 32
        # The index supports a single threshold, so scale up impacts proportionally for sections with a lower one.
        self._threshold = max(int(config.min_score * _SCORE_SCALE), 1)
        thresholds = np.clip(postings["lowest_score"].to_numpy(), 1, self._threshold)
        impacts = -(-postings["impact"].to_numpy() * self._threshold // thresholds)
        self._raised_by = np.ones(len(section_keys))
        self._raised_by[section_ids] = self._threshold / thresholds
        self._index = InvertedIndex(postings["term"].to_numpy(), section_ids, impacts)
        self._ids = items["item_id"].combine_chunks()
        self._words = items["words"].combine_chunks()
        self._question_words = items["question_words"].to_numpy()
        self._matching = config
        self._width = max(config.passage_words, 2 * max_item_words)
        self._stride = self._width - max_item_words

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (doc_ids,), texts in iter_text_chunks(batches):
            words, bounds = hash_words(texts)
            doc_indices, starts, stops = self._passages(bounds)
            best_matches = {}
            for (passage, item), score in self._retrieve(words, starts, stops).items():
                num_matched, *match_details = self._verify(
                    words[starts[passage] : stops[passage]], item
                )
                if num_matched > best_matches.get((doc_indices[passage], item), [0])[0]:
                    best_matches[doc_indices[passage], item] = (
                        num_matched,
                        min(score / _SCORE_SCALE, 1.0),
                        *match_details,
                    )
            if best_matches:
                row_indices, item_indices = map(list, zip(*best_matches))
                _, *metrics, leak_types = zip(*best_matches.values())
                columns = [
                    doc_ids.take(row_indices),
                    self._ids.take(item_indices),
                    *(pa.array(m, pa.float64()) for m in metrics),
                ]
                names = [
                    "doc_id",
                    "item_id",
                    "score",
                    "question_overlap",
                    "answer_overlap",
                    "leaked",
                ]
                yield pa.record_batch([*columns, pa.array(leak_types)], names=names)

    def _passages(
        self, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's document index and its start and stop word offsets."""
        passage_counts = (
            1
            + np.maximum(np.diff(bounds) - self._width + self._stride - 1, 0)
            // self._stride
        )
        doc_indices, positions = enumerate_groups(passage_counts)
        starts = bounds[doc_indices] + positions * self._stride
        return (
            doc_indices,
            starts,
            np.minimum(starts + self._width, bounds[doc_indices + 1]),
        )

    def _retrieve(
        self, words: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> pd.Series:
        """Return the best score per (passage, item) among the sections that meet their threshold."""
        ngram_size = self._matching.term_words
        passages, offsets = enumerate_groups(
            np.maximum(stops - starts - ngram_size + 1, 0)
        )
        terms = hash_ngrams(words, ngram_size)[starts[passages] + offsets]
        passages, sections, scores = self._index.search(
            passages, terms, self._threshold
        )
        return (
            pd.Series(scores / self._raised_by[sections])
            .groupby([passages, self._item_of_section[sections]])
            .max()
        )

    def _verify(
        self, passage: np.ndarray, item: int
    ) -> tuple[int, float | None, float | None, str | None]:
        """Return the matched word count (0 if nothing leaked), question overlap, answer overlap and leak type."""
        words = self._words[item].values.to_numpy()
        question_words = self._question_words[item]
        ngram_size = min(self._matching.run_words, len(words))
        covered = np.convolve(
            np.isin(hash_ngrams(words, ngram_size), hash_ngrams(passage, ngram_size)),
            np.ones(ngram_size, bool),
        )
        parts = covered[:question_words], covered[question_words:]
        overlaps = [float(part.mean()) if len(part) else None for part in parts]
        quote_words = self._matching.quote_words
        quote_starts = (
            np.flatnonzero(
                np.convolve(covered, np.ones(quote_words, int)) == quote_words
            )
            - quote_words
            + 1
        )
        in_answer = quote_starts + quote_words // 2 >= question_words
        leaked = tuple(
            overlap is not None
            and (overlap >= self._matching.min_overlap or bool(quote_mask.any()))
            for quote_mask, overlap in zip((~in_answer, in_answer), overlaps)
        )
        match_mask = covered & np.repeat(leaked, [len(part) for part in parts])
        match_mask[quote_starts[:, None] + np.arange(quote_words)] = True
        num_matched = int(match_mask.sum())
        return (
            (
                num_matched
                if num_matched >= min(self._matching.min_words, len(words))
                else 0
            ),
            *overlaps,
            _LEAK_TYPES.get(leaked),
        )
