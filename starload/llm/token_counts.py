"""Count tokens per document in flat, unindexed token files where a separator token terminates each document.

Files are split into blocks that are scanned independently, so even a single large file is processed in parallel. A
prefix scan over per-block summaries then gives each block its preceding document count and last separator offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.files import list_files, open_file
from starload.scratch import written

_BYTES_PER_TASK = 1 << 27


def count_tokens(
    spark: SparkSession,
    location: str,
    separator: int,
    dtype: str = "<u2",
    pattern: str = "*.bin",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return each document's file ``path``, zero-based ``ordinal`` in it, ``start`` token offset and ``n_tokens``.

    ``dtype`` is the NumPy dtype of a token. Separators are not counted, so consecutive separators yield a document
    with 0 tokens. Any data after a file's last separator is returned as a document with ``terminated`` set to false;
    a truncated trailing token is not counted. A document may span multiple blocks, but not multiple files. Empty
    files and directories produce no rows.
    """
    token = np.dtype(dtype)
    if block_tokens < 1 or not np.iinfo(token).min <= separator <= np.iinfo(token).max:
        raise ValueError(
            f"block_tokens must be positive, and the separator a value of {token}"
        )
    files = list_files(spark, location, pattern).filter("length > 0")
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(total_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism)
    last_block = F.expr(f"(length - 1) DIV {block_tokens * token.itemsize}")
    blocks = files.withColumn(
        "block", F.explode(F.sequence(F.lit(0), last_block))
    ).repartition(tasks, "path", "block")
    scan_blocks = partial(
        _find_separators, separator=separator, token=token, block_tokens=block_tokens
    )
    schema = "path string, length bigint, block bigint, found bigint, last_end bigint, ends array<bigint>"
    scanned_blocks = written(blocks.mapInArrow(scan_blocks, schema), "zstd")

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = scanned_blocks.select(
        "path",
        "block",
        F.coalesce(F.sum("found").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    document_spans_expr = (
        "inline(transform(ends, (stop, n) -> named_struct("
        "'ordinal', documents_before + n, 'start', coalesce(get(ends, n - 1), end_before) + 1, 'stop', stop)))"
    )
    # Force a sort-merge join: separator offsets compress so well that Spark would otherwise broadcast them.
    terminated_docs = (
        scanned_blocks.join(block_offsets.hint("merge"), ["path", "block"])
        .selectExpr("path", document_spans_expr)
        .selectExpr(
            "path", "ordinal", "start", "stop - start AS n_tokens", "true AS terminated"
        )
    )
    unterminated_docs = (
        scanned_blocks.groupBy("path", "length")
        .agg(
            F.sum("found").alias("ordinal"),
            F.coalesce(F.max("last_end") + 1, F.lit(0)).alias("start"),
        )
        .filter(F.col("start") * token.itemsize < F.col("length"))
        .selectExpr(
            "path", "ordinal", "start", f"length DIV {token.itemsize} - start", "false"
        )
    )
    return terminated_docs.union(unterminated_docs)


def _find_separators(
    batches: Iterator[pa.RecordBatch],
    separator: int,
    token: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            offset = block["block"] * block_tokens
            with open_file(block["path"]) as stream:
                content = stream.read_at(
                    block_tokens * token.itemsize, offset * token.itemsize
                )
            ends = offset + np.flatnonzero(
                np.frombuffer(content, token, len(content) // token.itemsize)
                == separator
            )
            yield (
                batch.slice(row_index, 1)
                .append_column("found", pa.array([len(ends)], pa.int64()))
                .append_column(
                    "last_end", pa.array([ends[-1] if len(ends) else None], pa.int64())
                )
                .append_column("ends", pa.array([ends], pa.list_(pa.int64())))
            )
