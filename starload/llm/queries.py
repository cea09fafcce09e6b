"""Entry points taking ``(spark, data_dir)`` that run each corpus operator on a full table with standard settings."""

from __future__ import annotations

from datetime import UTC, datetime
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.filesystem import TemporaryDirectory
from starload.llm.batches import encode_utf8
from starload.llm.decontamination import find_contamination, split_question_answer
from starload.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    train_content_model,
)
from starload.llm.html_layouts import generate_synthetic_pages
from starload.llm.language_id import identify_languages, train_language_identifier
from starload.llm.mixing import mix_sources, word_count
from starload.llm.neighbours import build_index, search
from starload.llm.sharding import assign_shards
from starload.llm.simhash import find_near_duplicate_groups
from starload.llm.tables import read_table
from starload.llm.toxicity import score_toxicity, train_toxicity
from starload.llm.warc import parse_page_id, read_warc, resolve_revisits, write_warc
from starload.scratch import get_scratch_dir, written

PRUNING_FACTOR = 1.1


def tiered_weights(sources: list[str | None]) -> list[int]:
    """Assign the weights 5, 2 and 1 to the sources in round-robin order."""
    return list(islice(cycle((5, 2, 1)), len(sources)))


def stored_size(text_column: str) -> Column:
    """Return the UTF-8 size of the text in bytes, plus one separator byte."""
    return (F.length(encode_utf8(text_column)) + 1).cast("bigint")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on synthetic layouts and markup-labelled pages."""
    pages_df = read_table(spark, data_dir, "pages")
    model = train_content_model(
        generate_synthetic_pages(spark).union(label_by_markup(pages_df))
    )
    extracted_df = extract_main_text(pages_df, model)
    return extracted_df.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "confidence",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=2
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix of at most three epochs."""
    documents_df = read_table(spark, data_dir, "documents")
    mix = mix_sources(documents_df, tiered_weights, word_count("text"), max_epochs=3)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type,
    refers_to, 'ok' AS status
FROM payloads"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each record with its verification status."""
    warc_dir = TemporaryDirectory(spark, get_scratch_dir(spark)).location
    write_warc(read_table(spark, data_dir, "pages"), warc_dir, datetime.now(UTC))
    return resolve_revisits(read_warc(spark, warc_dir, payloads=False)).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
        "status",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and its overlap."""
    benchmark_df = split_question_answer(read_table(spark, data_dir, "benchmark"))
    return find_contamination(read_table(spark, data_dir, "documents"), benchmark_df)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th id, excluding self-matches."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id % 20 = 0"),
        k=20,
        factor=PRUNING_FACTOR,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained on 75% of the documents."""
    documents_df = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    predictions_df = identify_languages(
        documents_df, train_language_identifier(documents_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("closest_language").alias("lang_pred"),
        "score",
        "cross_entropy",
        (F.col("language") != F.col("closest_language")).alias("rejected"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by bytes, co-locating identical texts."""
    doc_stats_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size("text").alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    sharded_df = assign_shards(
        written(doc_stats_df), 8, key=F.col("text_hash"), size=F.col("size")
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained on 80% of the labels."""
    documents_df = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    model = train_toxicity(
        documents_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = score_toxicity(documents_df, model)
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
