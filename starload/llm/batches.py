"""Apply NumPy functions to a text column in chunks of about one megabyte."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_CHUNK_BYTES = 1 << 20


def encode_utf8(text: str | Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[pa.Array], list[str]]]:
    """Split record batches into small chunks of rows and yield each as (other columns, decoded texts).

    The last column must come from ``encode_utf8``. Individual texts are never split, so task memory scales with
    the longest text rather than the partition size.
    """
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch.columns[-1]).to_numpy(), dtype=np.int64
        )
        bounds = [
            0,
            *(np.flatnonzero(np.diff(end_offsets // _CHUNK_BYTES)) + 1),
            len(end_offsets),
        ]
        for start, stop in zip(bounds, bounds[1:]):
            if stop > start:
                *other_columns, texts = batch.slice(start, stop - start).columns
                yield other_columns, [
                    text.decode(errors="replace") for text in texts.to_pylist()
                ]


def map_texts(
    df: DataFrame,
    keep_columns: Sequence[str | Column],
    text_column: str,
    func: Callable[[list[str]], Sequence],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to lists of texts and return ``keep_columns`` followed by the columns in ``output_ddl``."""
    source_df = df.select(*keep_columns, encode_utf8(text_column).alias("_utf8"))
    schema = StructType(
        [*source_df.schema.fields[:-1], *StructType.fromDDL(output_ddl).fields]
    )
    output_types = to_arrow_schema(schema).types[len(keep_columns) :]
    column_names = schema.names

    def process_batches(batches):
        for passthrough, texts in iter_text_chunks(batches):
            outputs = [
                pa.array(values, dtype)
                for values, dtype in zip(func(texts), output_types, strict=True)
            ]
            yield pa.record_batch([*passthrough, *outputs], names=column_names)

    return source_df.mapInArrow(process_batches, schema)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_columns = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_columns, matrix.ravel()
    )


def enumerate_groups(group_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within that group."""
    group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(group_sizes) - group_sizes)[group_ids],
    )


def bounded_sample(df: DataFrame, key_column: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by the hash of ``key_column``, independent of partitioning.

    Pre-filters to slightly more than ``limit`` rows in total, so that each task need not emit ``limit`` rows.
    """
    normalized_hash = F.xxhash64(key_column, F.lit("sample")) / 2.0**64 + 0.5
    fraction = (1.1 * limit + 100) / max(df.count(), 1)
    return (
        df.where(normalized_hash <= fraction)
        .orderBy(normalized_hash, key_column)
        .limit(limit)
    )
