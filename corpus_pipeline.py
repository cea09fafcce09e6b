"""Pipeline from raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the output of the previous stage and preserves its columns; the last stage adds ``shard`` and
``slot``. Null text is treated as empty, and empty input produces empty output. Documents are identified by
``doc_id``: rows with the same id are kept or dropped together, and rows with a null id pass through every stage that
filters by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.decontamination import find_contamination, split_question_answer
from starload.llm.mixing import mix_sources, word_count
from starload.llm.queries import stored_size, tiered_weights
from starload.llm.sharding import assign_shards
from starload.llm.simhash import find_near_duplicate_groups
from starload.llm.tables import read_table
from starload.llm.toxicity import drop_toxic, train_toxicity
from starload.scratch import WorkTable, written

NUM_SHARDS = 8
# Decision tables (a few bytes per row) up to this size are broadcast to avoid shuffling the document text.
_MAX_BROADCAST_ROWS = 2_000_000


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled part of the corpus and drop documents that are likely toxic."""
    model = train_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest ``doc_id`` in each connected component of near-duplicates."""
    groups = find_near_duplicate_groups(docs, shingle_words=3, radius=2)
    return docs.join(
        _materialize_decisions(
            groups.filter("doc_id != component_id").select("doc_id")
        ),
        "doc_id",
        "anti",
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    contaminated = find_contamination(
        docs, split_question_answer(read_table(spark, sf_dir, "benchmark"))
    )
    return docs.join(
        _materialize_decisions(contaminated.select("doc_id")), "doc_id", "anti"
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mixture weights. Documents with no words are dropped.

    Text is never truncated: the copy count of the one partially sampled document per source is rounded.
    """
    sampled = mix_sources(
        docs, tiered_weights, word_count("text"), max_epochs=3
    ).documents
    copies = F.coalesce(
        F.round(F.try_divide(F.sum("taken"), F.sum("size"))), F.lit(0)
    ).cast("int")
    copy_counts = _materialize_decisions(
        sampled.groupBy("doc_id").agg(copies.alias("copies")).filter("copies != 1")
    )
    with_copies = docs.select("doc_id", F.struct("*").alias("row")).join(
        copy_counts, "doc_id", "left"
    )
    return with_copies.select(
        F.inline(F.array_repeat("row", F.coalesce("copies", F.lit(1))))
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, in a seeded order that spaces out copies of a document."""
    return assign_shards(
        docs,
        NUM_SHARDS,
        key=F.col("doc_id"),
        size=stored_size("text"),
        space_copies=True,
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    work_table = WorkTable()
    for _, stage in STAGES:
        docs = work_table.save(stage(spark, docs, sf_dir))
    return docs


def _materialize_decisions(decisions: DataFrame) -> DataFrame:
    materialized = written(decisions)
    return (
        F.broadcast(materialized)
        if materialized.count() <= _MAX_BROADCAST_ROWS
        else materialized
    )
