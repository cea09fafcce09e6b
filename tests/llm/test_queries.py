"""Test the queries and the corpus pipeline on sample tables, edge-case rows and empty tables."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starload.llm import queries

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
QUERIES = (
    queries.page_main_texts,
    queries.near_duplicates,
    queries.source_mix,
    queries.archived_pages,
    queries.contaminated_documents,
    queries.nearest_embeddings,
    queries.document_languages,
    queries.document_shards,
    queries.toxicity_scores,
    corpus_pipeline.run,
)


@pytest.fixture(scope="module")
def tables(data_dir):
    return {name: pd.read_parquet(Path(data_dir, f"{name}.parquet")) for name in TABLES}


@pytest.fixture(scope="module")
def empty_corpus(data_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name in TABLES:
        pq.write_table(
            pq.read_schema(Path(data_dir, f"{name}.parquet")).empty_table(),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_archived_pages_match_reference_sql(spark, data_dir, tables):
    with duckdb.connect() as connection:
        expected = (
            connection.register("pages", tables["pages"])
            .sql(queries.ARCHIVED_PAGES_SQL)
            .fetchall()
        )
    assert sorted(
        map(tuple, queries.archived_pages(spark, data_dir).collect())
    ) == sorted(expected)


def test_nearest_embeddings_recall(spark, data_dir, tables):
    ids = tables["embeddings"]["vec_id"].to_numpy()
    vectors = np.stack(tables["embeddings"]["embedding"]).astype(float)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (ids[row], ids[n])
        for row in np.flatnonzero(ids % 20 == 0)
        for n in np.argsort(-scores[row])[:20]
    }
    retrieved = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, data_dir).collect()
    }
    assert len(retrieved) == len(ground_truth) and len(
        retrieved & ground_truth
    ) >= 0.9 * len(ground_truth)


def test_language_id_accuracy_on_held_out_documents(spark, data_dir, tables):
    predictions = (
        queries.document_languages(spark, data_dir)
        .toPandas()
        .merge(tables["documents"], on="doc_id")
    )
    assert len(predictions) == len(tables["documents"])
    assert (predictions["lang_pred"] == predictions["lang"])[
        predictions["held_out"]
    ].mean() > 0.95


def test_each_pipeline_stage_produces_expected_rows(spark, data_dir, tables):
    labelled = (
        tables["documents"]
        .merge(tables["labels"])
        .query("lang == 'en' and quality == 1 and toxic == 0")
    )
    items = tables["benchmark"]["text"]
    clean = [
        text
        for text in labelled["text"].unique()
        if len(text) > 800 and not any(map(text.__contains__, items))
    ]
    # The insults and duplicates are synthetic, injected for this test.
    texts = [
        *clean[:10],
        None,
        f"{clean[10]} idiot scum moron loser",
        clean[0].upper(),
        "",
        f"{clean[11]} {items[0]}",
    ]
    rows = [
        (n, text, ["rare", None, None][n % 3], 7, "x") for n, text in enumerate(texts)
    ]
    columns = ["doc_id", "text", "source", "copies", "score"]
    documents_df, ids_by_stage = spark.createDataFrame(rows, columns).coalesce(1), {}
    for name, stage in corpus_pipeline.STAGES:
        documents_df = stage(spark, documents_df, data_dir).checkpoint()
        assert documents_df.columns == columns + ["shard", "slot"] * (
            name == "sharding"
        )
        assert {tuple(row[:5]) for row in documents_df.collect()} <= set(rows)
        ids_by_stage[name] = Counter(row.doc_id for row in documents_df.collect())
    assert set(ids_by_stage["toxicity"]) == set(range(15)) - {11}
    assert set(ids_by_stage["near_duplicates"]) == {*range(11), 14}
    assert set(ids_by_stage["decontamination"]) == set(range(11))
    assert (
        sum(ids_by_stage["mixing"][n] for n in (0, 3, 6, 9)) > 4
        and len(ids_by_stage["mixing"]) < 10
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
