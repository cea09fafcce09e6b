"""Language identification with interpolated Kneser-Ney character n-gram models (Chen and Goodman 1999).

Spark counts the n-grams of all training texts and derives the continuation counts of the lower orders. Each
language's model is then two sorted hash tables: one with the discounted probability of each n-gram, and one with
the backoff weight of each context. Models too large for a task's memory stay in a table, range-partitioned by
context, and texts are scored against one shard at a time.

Text is normalized to lowercase words, each followed by one space; digits and punctuation only act as separators.
Very long texts are split into segments rather than truncated, and the context resets at the start of each segment.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.batches import (
    bounded_sample,
    to_list_array,
    map_texts,
    iter_text_chunks,
    encode_utf8,
)
from starload.llm.words import CodePointBuffer, fold, iter_segment_batches, hash_ngrams
from starload.operators.joins import lookup_join
from starload.operators.ordering import add_row_numbers
from starload.scratch import WorkTable, checkpoint, discarding_work_tables, written

UNDETERMINED = "und"

_SPACE = ord(" ")
# All unigram models back off to a uniform distribution over this many characters.
_ALPHABET_SIZE = 1 << 16
_MAX_BUFFERED_COUNTS = 1 << 20
_PROBE_FOLDS, _LEAST_PROBES = 16, 20
# Beyond this length, variance in cross-entropy comes from the topic rather than from sampling noise.
_MAX_EFFECTIVE_LENGTH = 200
_PREDICTION_SCHEMA = (
    "language string, closest_language string, score double, cross_entropy double"
)


@dataclass(frozen=True)
class SortedHashTable:
    """A lookup table keyed by sorted 64-bit hashes."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(keys), default)
        indices = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModels:
    """In-memory models: an n-gram probability table and a backoff weight table for each of the ``languages``.

    A shard of a larger model scores only the characters whose reversed context is in the range ``[start, stop)``.
    """

    order: int
    languages: tuple[str, ...]
    arrays: tuple[tuple[SortedHashTable, SortedHashTable], ...]
    start: str = ""
    stop: str | None = None

    def probabilities(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per language, the probability of each n-gram's last character given the preceding ones."""
        orders = range(1, self.order + 1)
        suffixes = [hash_ngrams(ngrams[:, -n:], n)[:, 0] for n in orders]
        contexts = [hash_ngrams(ngrams[:, -n:-1], n - 1)[:, 0] for n in orders]
        for discounted_probs, backoff_weights in self.arrays:
            probability = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
            for suffix, context in zip(suffixes, contexts):
                probability = (
                    discounted_probs.get(suffix, 0.0)
                    + backoff_weights.get(context, 1.0) * probability
                )
            yield probability

    def cross_entropies(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's cross-entropy per language, in bits per character, and its normalized length."""
        bits = np.zeros((len(texts), len(self.languages)))
        lengths = np.zeros(len(texts), int)
        for text_indices, segments in iter_segment_batches(texts):
            ngrams, ngram_ids, offsets = _extract_ngrams(segments, self.order)
            np.add.at(lengths, text_indices, np.diff(offsets))
            non_empty = np.flatnonzero(np.diff(offsets))
            in_range = self._in_range(ngrams)
            ngram_bits = np.zeros(len(ngrams))
            for language_idx, probability in enumerate(
                self.probabilities(ngrams[in_range])
            ):
                ngram_bits[in_range] = -np.log2(probability)
                segment_bits = np.add.reduceat(
                    ngram_bits[ngram_ids], offsets[non_empty]
                )
                np.add.at(bits[:, language_idx], text_indices[non_empty], segment_bits)
        return bits / np.maximum(lengths, 1)[:, None], lengths

    def score(self, df: DataFrame, keep_columns: Sequence[str | Column]) -> DataFrame:
        """Score each row's ``text``, returning ``keep_columns`` plus ``entropies`` and ``length``."""

        def score_texts(texts):
            entropies, lengths = self.cross_entropies(texts)
            return [to_list_array(entropies), lengths]

        return map_texts(
            df,
            keep_columns,
            "text",
            score_texts,
            "entropies array<double>, length bigint",
        )

    def _in_range(self, ngrams: np.ndarray) -> np.ndarray | slice:
        if not self.start and self.stop is None:
            return slice(None)
        reversed_contexts = np.ascontiguousarray(ngrams[:, -2::-1]).view(
            f"U{self.order - 1}"
        )[:, 0]
        return (reversed_contexts >= self.start) & (
            self.stop is None or reversed_contexts < self.stop
        )


@dataclass(frozen=True)
class StoredModels:
    """Models in an ``ngrams`` table that lasts for the application's lifetime, with shard lower bounds in ``starts``.

    Shards are ranges of the reversed context (the ``backwards`` column), whose prefixes are its lower-order
    contexts. These either fall in the same range or are prefixes of its lower bound, so a shard needs few n-grams
    from outside its range.
    """

    order: int
    languages: tuple[str, ...]
    ngrams: DataFrame
    starts: tuple[str, ...]
    count: str = "count"
    total: str = "total"

    def parts(self) -> Iterator[CharacterModels]:
        reversed_context = F.col("backwards")
        for start, stop in zip(self.starts, [*self.starts[1:], None]):
            in_range = (reversed_context >= start) & (
                F.lit(True) if stop is None else reversed_context < stop
            )
            shard_df = self.ngrams.where(
                in_range | F.lit(start).startswith(reversed_context)
            ).drop("backwards")
            models = _assemble_models(
                shard_df.toArrow().to_pandas(), self.order, self.count, self.total
            )
            yield replace(models, start=start, stop=stop)

    def score(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Score texts like ``CharacterModels.score``, making one pass over them per shard."""
        df = df.withColumn("entropies", F.array_repeat(F.lit(0.0), len(self.languages)))
        work_table = WorkTable("zstd")
        summed_entropies = F.zip_with(
            "so_far", "entropies", lambda acc, x: acc + x
        ).alias("entropies")
        for shard in self.parts():
            scored_df = shard.score(
                df,
                [
                    *keep_columns,
                    encode_utf8("text").alias("text"),
                    F.col("entropies").alias("so_far"),
                ],
            )
            scored_df = scored_df.select(
                *keep_columns, F.col("text").cast("string"), summed_entropies, "length"
            )
            df = work_table.save(
                scored_df.drop("text") if shard.stop is None else scored_df
            )
        return df


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character models and their calibration parameters.

    ``usual`` and ``tolerance`` hold each language's median cross-entropy and rejection threshold. ``sharpness`` is
    the inverse softmax temperature of the scores.
    """

    models: CharacterModels | StoredModels
    usual: np.ndarray
    tolerance: np.ndarray
    sharpness: float

    def identify(self, texts: Sequence[str]) -> list[Sequence]:
        """Return the prediction columns of ``identify_languages``. Requires in-memory models."""
        if not self.models.languages:
            return [
                [value] * len(texts)
                for value in (UNDETERMINED, UNDETERMINED, 0.0, None)
            ]
        return self.judge(*self.models.cross_entropies(texts))

    def judge(self, entropies: np.ndarray, lengths: np.ndarray) -> list[Sequence]:
        """Return the prediction columns from precomputed cross-entropies and text lengths."""
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        is_empty = lengths == 0
        is_rejected = (
            _scale_excess_entropy(min_entropy - self.usual[best_idx], lengths)
            > self.tolerance[best_idx]
        )
        closest = np.where(
            is_empty, UNDETERMINED, np.array(self.models.languages, object)[best_idx]
        )
        score = np.where(
            is_empty,
            0.0,
            np.exp(_log_posteriors(entropies, lengths, self.sharpness).max(axis=1)),
        )
        return [
            np.where(is_rejected, UNDETERMINED, closest),
            closest,
            score,
            np.ma.masked_array(min_entropy, is_empty),
        ]


@discarding_work_tables()
def train_language_identifier(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    order: int = 4,
    false_rejections: float = 0.01,
    max_ngrams: int | None = None,
    max_probes: int = 20_000,
    part_ngrams: int = 2_000_000,
) -> LanguageIdentifier:
    """Train an identifier on every labelled text that contains a letter. Rows are not deduplicated.

    By default all n-grams are kept, and tasks receive them in shards of about ``part_ngrams``. Set ``max_ngrams`` to
    get a single small model instead: if the total exceeds it, the rarest n-grams are pruned and their probability
    mass backs off to the next lower order.

    For calibration, 1/16 of the texts are held out as probes and scored by models trained without them. At most
    ``max_probes`` of these scores are used to fit the softmax temperature and the rejection thresholds, which target
    a false rejection rate of ``false_rejections``. A language with fewer than 20 probes never rejects a text.
    """
    if min(order, part_ngrams) < 1 or not 0 <= false_rejections < 1:
        raise ValueError(
            "order and part_ngrams must be positive, and false_rejections a share below 1"
        )
    labelled_df = documents.select(
        F.col(language_column).cast("string").alias("lang"),
        F.col(text_column).alias("text"),
    )
    labelled_df = labelled_df.dropna().withColumn(
        "is_probe", F.pmod(F.xxhash64("text"), F.lit(_PROBE_FOLDS)) == 0
    )
    counts_df = labelled_df.select("lang", "is_probe", encode_utf8("text")).mapInArrow(
        partial(_count_ngrams, order=order),
        "lang string, gram string, count bigint, count_apart bigint",
    )
    ngrams_df = written(_add_lower_orders(counts_df, order), "zstd")
    num_ngrams = ngrams_df.count()
    model_df = _discount_and_prune(
        ngrams_df,
        max_ngrams if max_ngrams is not None and num_ngrams > max_ngrams else None,
    )
    if max_ngrams is None and num_ngrams > part_ngrams:
        models = _store_models(model_df, order, part_ngrams)
        calibration_models = replace(models, count="count_apart", total="total_apart")
    else:
        model_df = model_df.toArrow().to_pandas()
        models = _assemble_models(model_df, order, "count", "total")
        calibration_models = _assemble_models(
            model_df, order, "count_apart", "total_apart"
        )

    scored_df = calibration_models.score(
        labelled_df.where("is_probe").withColumn("probe", F.xxhash64("text")),
        ["lang", "probe"],
    )
    probes_df = bounded_sample(
        written(scored_df.where("length > 0").distinct()), "probe", max_probes
    )
    return _calibrate(models, probes_df.toArrow(), false_rejections)


def identify_languages(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Predict the language of each row, without a shuffle.

    Returns ``doc_id``, ``language``, ``closest_language``, ``score`` and ``cross_entropy``. The closest language has
    the lowest cross-entropy over the whole text, with ties broken by name, and the score is its posterior probability
    among the trained languages. ``language`` is the same, or ``und`` if the text exceeds that language's rejection
    threshold. Null texts and texts without letters get ``und`` in both columns, score 0 and a null cross-entropy, as
    does every text if the identifier has no languages. Duplicate rows and null ids are preserved.
    """
    models = identifier.models
    doc_id = F.col(id_column).alias("doc_id")
    if isinstance(models, CharacterModels):
        return map_texts(
            documents, [doc_id], text_column, identifier.identify, _PREDICTION_SCHEMA
        )
    scored_df = models.score(
        documents.select(doc_id, F.col(text_column).alias("text")), ["doc_id"]
    )
    without_ngrams = replace(
        identifier, models=CharacterModels(models.order, models.languages, ())
    )
    schema = f"{scored_df.select('doc_id').schema.toDDL()}, {_PREDICTION_SCHEMA}"
    return scored_df.mapInArrow(
        partial(_predict_from_scores, identifier=without_ngrams), schema
    )


def _predict_from_scores(
    batches: Iterator[pa.RecordBatch], identifier: LanguageIdentifier
) -> Iterator[pa.RecordBatch]:
    columns = ["doc_id", "language", "closest_language", "score", "cross_entropy"]
    for batch in filter(len, batches):
        entropies = batch["entropies"].flatten().to_numpy().reshape(len(batch), -1)
        predictions = identifier.judge(entropies, batch["length"].to_numpy())
        yield pa.record_batch(
            [batch["doc_id"], *map(pa.array, predictions)], names=columns
        )


def _normalize_character(character: str) -> int:
    return fold(character) if unicodedata.category(character)[0] in "LM" else _SPACE


def _extract_ngrams(
    texts: Sequence[str], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams as code point rows, the id of the one ending at each character, and text offsets."""
    code_points = CodePointBuffer(
        [text if any(map(str.isalpha, text)) else "" for text in texts]
    )
    normalized = code_points.map(_normalize_character, np.uint32)
    in_word = normalized != _SPACE
    kept_indices = np.flatnonzero(in_word | np.roll(in_word, 1))
    offsets = np.searchsorted(kept_indices, code_points.bounds)
    padded = np.insert(
        normalized[kept_indices], np.repeat(offsets[:-1], order - 1), _SPACE
    )
    starts = np.arange(len(kept_indices)) + np.repeat(
        np.arange(len(texts)) * (order - 1), np.diff(offsets)
    )
    ngram_ids, unique_hashes = pd.factorize(
        hash_ngrams(padded, order)[starts], size_hint=1 << 16
    )
    unique_starts = np.empty(len(unique_hashes), np.intp)
    unique_starts[ngram_ids] = starts
    return padded[unique_starts[:, None] + np.arange(order)], ngram_ids, offsets


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language, with and without the held-out probes, pre-aggregating in a bounded buffer."""
    columns = ["lang", "gram", "count", "count_apart"]

    def aggregate_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by(columns[:2], use_threads=False)
        return (
            grouped.aggregate([(name, "sum") for name in columns[2:]])
            .rename_columns(columns)
            .to_batches()
        )

    buffer = []
    for (languages, is_probe), texts in iter_text_chunks(batches):
        chunk = pd.DataFrame(
            {
                "lang": languages.to_pylist(),
                "is_probe": is_probe.to_pylist(),
                "text": texts,
            }
        )
        for language, rows in chunk.groupby("lang"):
            for text_indices, segments in iter_segment_batches(rows["text"].tolist()):
                ngrams, ngram_ids, offsets = _extract_ngrams(segments, order)
                train_ngram_ids = ngram_ids[
                    np.repeat(
                        ~rows["is_probe"].to_numpy()[text_indices], np.diff(offsets)
                    )
                ]
                ngram_strings = pa.array(
                    np.ascontiguousarray(ngrams).view(f"U{order}")[:, 0], pa.string()
                )
                counts = (
                    np.bincount(ids, minlength=len(ngrams))
                    for ids in (ngram_ids, train_ngram_ids)
                )
                buffer.append(
                    pa.table(
                        [pa.repeat(language, len(ngrams)), ngram_strings, *counts],
                        names=columns,
                    )
                )
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            yield from aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield from aggregate_counts(buffer)


def _add_lower_orders(counts_df: DataFrame, order: int) -> DataFrame:
    """Add lower-order continuation counts (the number of distinct preceding characters) and per-context totals."""
    columns = ("count", "count_apart")
    order_df = all_orders_df = written(
        counts_df.groupBy("lang", "gram").agg(
            *(F.sum(name).alias(name) for name in columns)
        ),
        "zstd",
    )
    for _ in range(order - 1):
        by_suffix = order_df.groupBy("lang", F.expr("substring(gram, 2) AS gram"))
        order_df = by_suffix.agg(
            *(F.count_if(F.col(name) > 0).alias(name) for name in columns)
        )
        all_orders_df = all_orders_df.union(order_df)
    # Window partitions are bounded by the alphabet size, since a context has at most one n-gram per character.
    context_window = Window.partitionBy("lang", F.expr("left(gram, length(gram) - 1)"))
    return all_orders_df.select(
        "*",
        F.sum("count").over(context_window).alias("total"),
        F.sum("count_apart").over(context_window).alias("total_apart"),
        F.length("gram").alias("n"),
        F.ceil(F.log2("count")).alias("band"),
    )


def _discount_and_prune(ngrams_df: DataFrame, limit: int | None) -> DataFrame:
    """Add the Kneser-Ney ``discount`` column and, if ``limit`` is set, prune the rarest n-grams.

    Each language and order gets an equal share of the limit and keeps the highest log2 count buckets that fit.
    """
    window = Window.partitionBy("lang", "n")
    singletons, doubletons = (
        F.sum(F.when(F.col("band") == bucket, F.col("size")).otherwise(0)).over(window)
        for bucket in (0, 1)
    )
    buckets_df = written(
        ngrams_df.groupBy("lang", "n", "band")
        .agg(F.count("*").alias("size"))
        .withColumn("discount", (singletons + 1) / (singletons + 2 * doubletons + 2))
        .withColumn("needed", F.sum("size").over(window.orderBy(F.desc("band"))))
    )
    if limit is not None:
        buckets_df = buckets_df.where(
            F.col("needed")
            <= limit // max(buckets_df.where("needed = size").count(), 1)
        )
    return lookup_join(ngrams_df, buckets_df, ["lang", "n", "band"]).drop(
        "band", "size", "needed"
    )


def _store_models(ngrams_df: DataFrame, order: int, part_ngrams: int) -> StoredModels:
    ngrams_df = checkpoint(
        ngrams_df.withColumn("backwards", F.expr("reverse(left(gram, n - 1))"))
    )
    numbered_df = add_row_numbers(
        ngrams_df.select("backwards"), ["backwards"], "number"
    )
    shard_starts = {
        "",
        *(
            row.backwards
            for row in numbered_df.where(F.col("number") % part_ngrams == 0).collect()
        ),
    }
    languages = sorted(
        row.lang for row in ngrams_df.select("lang").distinct().collect()
    )
    return StoredModels(order, tuple(languages), ngrams_df, tuple(sorted(shard_starts)))


def _assemble_models(
    ngrams_pdf: pd.DataFrame, order: int, count_column: str, total_column: str
) -> CharacterModels:
    tables = {}
    for language, language_pdf in ngrams_pdf.groupby("lang"):
        hashes, contexts, probs = [], [], []
        for n, rows in language_pdf.groupby("n"):
            rows = rows[rows[count_column] > 0]
            code_points = rows["gram"].to_numpy(f"U{n}").view(np.uint32).reshape(-1, n)
            hashes.append(hash_ngrams(code_points, n)[:, 0])
            contexts.append(hash_ngrams(code_points[:, :-1], n - 1)[:, 0])
            probs.append(
                (
                    (rows[count_column] - rows["discount"]) / rows[total_column]
                ).to_numpy()
            )
        sort_order = np.argsort(np.concatenate(hashes))
        hashes, contexts, probs = (
            np.concatenate(arrays)[sort_order] for arrays in (hashes, contexts, probs)
        )
        contexts, context_ids = np.unique(contexts, return_inverse=True)
        tables[language] = SortedHashTable(hashes, probs), SortedHashTable(
            contexts, 1 - np.bincount(context_ids, probs)
        )
    return CharacterModels(order, tuple(tables), tuple(tables.values()))


def _scale_excess_entropy(excess: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return excess * np.sqrt(np.minimum(lengths, _MAX_EFFECTIVE_LENGTH))


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, inverse_temperature: float
) -> np.ndarray:
    logits = -inverse_temperature * np.sqrt(lengths)[:, None] * entropies
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _calibrate(
    models: CharacterModels | StoredModels, probes: pa.Table, false_rejections: float
) -> LanguageIdentifier:
    medians = np.zeros(len(models.languages))
    thresholds = np.full(len(models.languages), np.inf)
    if not probes.num_rows or not models.languages:
        return LanguageIdentifier(models, medians, thresholds, 1.0)
    labels = pd.Index(models.languages).get_indexer(probes["lang"].to_pylist())
    entropies = np.stack(probes["entropies"].to_numpy())[labels >= 0]
    lengths = probes["length"].to_numpy()[labels >= 0]
    labels = labels[labels >= 0]
    for language_idx in np.flatnonzero(np.bincount(labels) >= _LEAST_PROBES):
        language_entropies = entropies[labels == language_idx, language_idx]
        medians[language_idx] = np.median(language_entropies)
        scaled_excess = _scale_excess_entropy(
            language_entropies - medians[language_idx], lengths[labels == language_idx]
        )
        thresholds[language_idx] = np.quantile(
            scaled_excess, 1 - false_rejections, method="higher"
        )

    def loss(inverse_temperature: float) -> float:
        """Return the negative log-likelihood plus a weak prior around 1, so separable probes don't make it diverge."""
        log_likelihoods = _log_posteriors(entropies, lengths, inverse_temperature)[
            np.arange(len(labels)), labels
        ]
        return np.log(inverse_temperature) ** 2 - log_likelihoods.sum()

    return LanguageIdentifier(
        models, medians, thresholds, float(min(np.geomspace(0.01, 10, 31), key=loss))
    )
