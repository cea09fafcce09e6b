"""Toxicity scoring with gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The features are match densities for three lexicons (a supplied insult list, plus words and stems learned from the
labels), the proximity of matches to a second-person pronoun, and rates of capitals, punctuation and obfuscated
spelling. The score is monotonically non-decreasing in every feature.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.batches import (
    bounded_sample,
    to_list_array,
    map_texts,
    iter_text_chunks,
    encode_utf8,
)
from starload.llm.boosting import CalibratedClassifier, fit_classifier
from starload.llm.words import (
    CodePointBuffer,
    SpanHasher,
    fold,
    hash_words,
    iter_segment_batches,
    hash_ngrams,
    find_word_spans,
)
from starload.scratch import discarding_work_tables, written

# Common English insults and profanity, matched even when the labelled data has too few examples of them.
INSULTS = (
    "asshole bastard bitch bullshit cretin cunt dickhead dumbass fuck fucker fucking idiot idiots imbecile jackass "
    "loser losers moron morons motherfucker pathetic scum scumbag shit slut stupid twat wanker whore worthless"
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = "you your yours yourself u ur du dich dir dein deine euch tu toi vous votre tú usted ustedes vosotros"
# Leetspeak substitutions for letters, as in "1d10t" or "$tup!d".
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "$": "s",
    "@": "a",
    "!": "i",
    "*": "*",
}

FEATURES = (
    "strongest_word",
    "word_hits",
    "word_density",
    "strongest_stem",
    "stem_hits",
    "stem_density",
    "insult_hits",
    "insult_density",
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

_OTHER, _SMALL, _CAPITAL, _DIGIT, _PUNCTUATION = range(5)
_STEM_LENGTHS = (4, 5)
_NUM_MINHASH_KEYS = 4
# Assume toxic terms occur in clean documents at this fraction of the chance rate, and that one term in e^7 is toxic.
_LEAK, _PRIOR_LOG_ODDS = 0.05, -7.0


@dataclass(frozen=True)
class Lexicon:
    """Hashed ``terms`` and the log odds that each is toxic. Each document contributes ``weights[label]`` to a term.

    A document contributes to a stem once per distinct word with that stem, so inflected insults can be learned from
    few labels while repetitions of the same word count only once.
    """

    terms: np.ndarray
    evidence: np.ndarray
    weights: tuple[float, float]
    insults: np.ndarray
    second_person: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    classifier: CalibratedClassifier

    def scores(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the toxicity score of each text as a single output column."""
        return [self.classifier.predict(extract_dense_features(texts, self.lexicon))]


@discarding_work_tables()
def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_labelled_rows: int = 50_000,
    lexicon_size: int = 50_000,
    insults: str = INSULTS,
    trees: int = 40,
    depth: int = 3,
) -> ToxicityModel:
    """Train a toxicity model on at most ``max_labelled_rows`` labels, sampled by id hash.

    Any non-zero label is toxic. Null labels and ids are ignored, and an id with multiple labels takes the maximum.
    Near-duplicates are removed; otherwise every rare word in a frequently copied insult would appear toxic. If all
    examples belong to one class, the model scores every text as that class; with no examples, it scores 0.
    """
    label_df = labels.select(
        F.col(id_column).alias("doc_id"),
        (F.col(label_column).cast("int") != 0).alias("label"),
    )
    sample = bounded_sample(label_df.dropna(), "doc_id", max_labelled_rows)
    sample = sample.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    texts = documents.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")
    )
    labelled = written(texts.join(F.broadcast(sample), "doc_id").repartition("doc_id"))

    signatures = map_texts(
        labelled,
        ["doc_id", "label"],
        "text",
        _compute_minhash_keys,
        "keys array<bigint>",
    )
    buckets = signatures.select("doc_id", "label", F.posexplode("keys")).groupBy(
        "label", "pos", "col"
    )
    bucket_min_counts = (
        buckets.agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id", "label").count()
    )
    deduped = written(bucket_min_counts.where(F.col("count") == _NUM_MINHASH_KEYS))
    examples = labelled.join(F.broadcast(deduped), "doc_id", "semi").select(
        "doc_id", "label", encode_utf8("text")
    )
    lexicon = _learn_lexicon(
        examples, deduped.agg(F.avg("label")).first()[0] or 0.0, lexicon_size, insults
    )

    def featurize(batches):
        for (ids, label), chunk in iter_text_chunks(batches):
            features = to_list_array(
                extract_dense_features(chunk, lexicon, label.to_numpy())
            )
            yield pa.record_batch(
                [ids, label, features], names=["doc_id", "label", "features"]
            )

    features_df = examples.mapInArrow(
        featurize, f"{sample.schema.toDDL()}, features array<double>"
    )
    table = features_df.toArrow().sort_by(
        [("label", "ascending"), ("doc_id", "ascending")]
    )
    feature_matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return ToxicityModel(
        lexicon, fit_classifier(feature_matrix, table["label"].to_numpy(), trees, depth)
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full text is toxic. Does not shuffle.

    Null and empty texts get the model's minimum score. Duplicate rows and null ids are preserved.
    """
    return map_texts(
        documents,
        [F.col(id_column).alias("doc_id")],
        text_column,
        model.scores,
        "score double",
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    limit: float = 0.5,
) -> DataFrame:
    """Return the rows that score below ``limit``, preserving all columns. Does not shuffle."""
    scored = map_texts(
        documents,
        [F.struct("*").alias("row")],
        text_column,
        model.scores,
        "score double",
    )
    return scored.where(F.col("score") < limit).select("row.*")


def extract_dense_features(
    texts: Sequence[str], lexicon: Lexicon, loo_labels: np.ndarray | None = None
) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per entry in ``FEATURES``.

    For texts the lexicon was trained on, pass their labels as ``loo_labels`` to subtract each text's own contribution
    from the evidence (leave-one-out). This prevents target leakage, so the trees learn how reliable the lexicon is on
    unseen texts.
    """
    words = _TokenizedTexts(texts)
    word_counts = np.maximum(np.bincount(words.owners, minlength=len(texts)), 1)
    term_index, features = pd.Index(lexicon.terms), {}
    word_toxicity = np.isin(words.hashes, lexicon.insults).astype(float)
    features["insult_hits"] = words.total(word_toxicity)

    for name, variants in (("word", [words.hashes]), ("stem", words.stems)):
        evidence = np.zeros(len(words.hashes))
        for terms in variants:
            term_ids = term_index.get_indexer(terms)
            matches = np.flatnonzero(term_ids >= 0)
            log_odds = lexicon.evidence[term_ids[matches]]
            if loo_labels is not None:
                log_odds -= np.take(
                    lexicon.weights, loo_labels[words.owners[matches]]
                ) * words.forms(terms, matches)
            evidence[matches] = np.maximum(evidence[matches], log_odds)
        hits = np.flatnonzero(evidence > max(1.5 * lexicon.weights[1], 0))
        max_evidence = np.zeros(len(texts))
        posterior = 1 / (1 + np.exp(-evidence[hits] - _PRIOR_LOG_ODDS))
        np.maximum.at(max_evidence, words.owners[hits], evidence[hits])
        features[f"strongest_{name}"] = _quantize(max_evidence)
        features[f"{name}_hits"] = np.bincount(
            words.owners[hits], posterior, len(texts)
        )
        word_toxicity[hits] = np.maximum(word_toxicity[hits], posterior)
    for name in ("word", "stem", "insult"):
        features[f"{name}_density"] = _quantize(
            1000 * features[f"{name}_hits"] / word_counts
        )
        features[f"{name}_hits"] = _quantize(features[f"{name}_hits"])

    is_second_person = np.isin(words.hashes, lexicon.second_person)
    length, capitals, punctuation, exclamations, obfuscations = words.character_counts
    features |= {
        "second_person_rate": words.total(is_second_person) / word_counts,
        "second_person_proximity": words.proximity(word_toxicity, is_second_person),
        "capital_rate": capitals / length,
        "punctuation_rate": punctuation / length,
        "exclamation_rate": exclamations / length,
        "obfuscation_rate": obfuscations / word_counts,
    }
    return np.column_stack([features[name] for name in FEATURES])


class _TokenizedTexts:
    """A batch of texts tokenized into hashed words, with leetspeak normalized to letters.

    ``character_counts`` holds per-text counts of all characters, capitals, punctuation, exclamation marks and
    leetspeak substitutions.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        self._texts = len(texts)
        self.character_counts = np.zeros((5, len(texts)), int)
        parts = []
        for text_indices, segments in iter_segment_batches(texts):
            buffer = CodePointBuffer(segments)
            char_classes = buffer.map(_classify_character, np.uint8)
            folded, is_obfuscated = _normalize_leetspeak(buffer, char_classes)
            masks = (
                char_classes == _CAPITAL,
                char_classes == _PUNCTUATION,
                buffer.codes == ord("!"),
                is_obfuscated,
            )
            counts = np.column_stack(
                [np.diff(buffer.bounds), *map(buffer.count, masks)]
            )
            np.add.at(self.character_counts.T, text_indices, counts)

            starts, ends = find_word_spans(folded)
            hasher = SpanHasher(folded)
            stems = [
                hasher(starts, np.minimum(ends, starts + length)) ^ length
                for length in _STEM_LENGTHS
            ]
            parts.append(
                (hasher(starts, ends), stems, text_indices[buffer.owners(starts)])
            )
        self.hashes, self.stems, self.owners = (
            np.concatenate(column, axis=-1) for column in zip(*parts)
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, values, self._texts)

    def forms(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each word at ``positions``, count the distinct words among them that share its text and term."""
        grouped = pd.Series(self.hashes[positions]).groupby(
            [self.owners[positions], terms[positions]]
        )
        return grouped.transform("nunique").to_numpy()

    def proximity(self, values: np.ndarray, is_anchor: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text, dividing each by its distance to the nearest anchor word in that text."""
        positions = np.flatnonzero(values)
        anchors = np.flatnonzero(is_anchor)
        distance = np.full(len(positions), np.inf)
        if anchors.size:
            next_index = np.searchsorted(anchors, positions)
            for nearest in (
                anchors.take(next_index, mode="clip"),
                anchors.take(next_index - 1, mode="clip"),
            ):
                same_text = self.owners[nearest] == self.owners[positions]
                distance = np.minimum(
                    distance, np.where(same_text, np.abs(nearest - positions), np.inf)
                )
        return np.bincount(
            self.owners[positions],
            values[positions] / np.maximum(distance, 1),
            self._texts,
        )


def _normalize_leetspeak(
    buffer: CodePointBuffer, char_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return case-folded code points with in-word leetspeak replaced by letters, and a mask of the replacements."""
    folded = buffer.map(fold, np.uint32)
    replacements = buffer.map(
        lambda character: ord(_LEETSPEAK_MAP.get(character, "\0")), np.uint8
    )
    # Every text ends with a space, so each candidate has two neighbours.
    candidates = np.flatnonzero(replacements)
    left_alpha, right_alpha = (
        np.isin(char_classes[candidates + step], (_SMALL, _CAPITAL)) for step in (-1, 1)
    )
    starts_word = right_alpha & (buffer.codes[candidates] == ord("$"))
    in_word = candidates[
        np.where(
            char_classes[candidates] == _DIGIT,
            left_alpha | right_alpha,
            left_alpha & right_alpha | starts_word,
        )
    ]
    is_obfuscated = np.zeros(len(folded), bool)
    is_obfuscated[in_word], folded[in_word] = True, replacements[in_word]
    return folded, is_obfuscated


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    class_by_category = {"L": _SMALL, "N": _DIGIT, "P": _PUNCTUATION, "S": _PUNCTUATION}
    return _CAPITAL if category == "Lu" else class_by_category.get(category[0], _OTHER)


def _quantize(values: np.ndarray) -> np.ndarray:
    """Bin values on a log scale coarse enough for the trees to evaluate a split at every bin, even rare ones."""
    return np.round(3 * np.log2(1 + values))


def _compute_minhash_keys(texts: list[str]) -> list[pa.ListArray]:
    """Compute MinHash keys over each text's word trigrams. Near-duplicates very likely share at least one key."""
    word_hashes, bounds = hash_words(texts)
    multipliers = hash_ngrams(np.arange(2 * _NUM_MINHASH_KEYS), 1) | 1
    keys = np.empty((len(texts), _NUM_MINHASH_KEYS), np.int64)
    for row, (start, stop) in enumerate(zip(bounds, bounds[1:])):
        shingles = hash_ngrams(word_hashes[start:stop], min(stop - start, 3))
        keys[row] = (
            np.multiply.outer(multipliers, shingles)
            .min(axis=1)
            .reshape(2, -1)
            .sum(axis=0)
        )
    return [to_list_array(keys)]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each term (word or stem) in every chunk's toxic and clean texts, deduplicating words within a text."""
    for (_, labels), texts in iter_text_chunks(batches):
        words = _TokenizedTexts(texts)
        is_first = (
            ~pd.DataFrame({"text": words.owners, "word": words.hashes})
            .duplicated()
            .to_numpy()
        )
        variants = np.vstack([words.hashes[is_first], words.stems[:, is_first]])
        term_ids, terms = pd.factorize(variants.ravel())
        is_toxic = np.tile(labels.to_numpy()[words.owners[is_first]], len(variants))
        counts = np.bincount(2 * term_ids + is_toxic, minlength=2 * len(terms))
        yield pa.record_batch(
            [terms, counts[1::2], counts[::2]], names=["term", "toxic", "clean"]
        )


def _learn_lexicon(
    examples: DataFrame, base_rate: float, max_terms: int, insults: str
) -> Lexicon:
    weights = math.log(_LEAK), math.log(
        (1 - _LEAK * (1 - base_rate)) / (base_rate or 1)
    )
    counts = examples.mapInArrow(
        _count_terms, "term bigint, toxic bigint, clean bigint"
    )
    totals = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    evidence = F.col("clean") * weights[0] + F.col("toxic") * weights[1]
    # Also keep terms whose evidence becomes positive when one clean example is left out.
    eligible = totals.where((F.col("toxic") > 1) & (evidence > weights[0])).select(
        "term", evidence.alias("evidence")
    )
    top_terms = eligible.orderBy(F.desc("evidence"), "term").limit(max_terms).toArrow()
    hashed_lists = (
        _TokenizedTexts([word_list]).hashes
        for word_list in (insults, SECOND_PERSON_PRONOUNS)
    )
    return Lexicon(
        top_terms["term"].to_numpy(),
        top_terms["evidence"].to_numpy(),
        weights,
        *hashed_lists,
    )
