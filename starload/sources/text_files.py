"""A sink that writes many individually named text files, which Spark's text writer does not support."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload import filesystem
from starload.scratch import checkpoint

# File name limit in bytes on most file systems.
_MAX_FILE_NAME_LENGTH = 255
# The escape character, characters that local file systems or HDFS forbid in file names, and line breaks.
_ESCAPED_CHARS = "%/\\:\0\n\r"


def safe_file_name(name: Column, suffix: str) -> Column:
    """Return a sanitized file name that prevents path traversal, hidden files and collisions between names.

    Unsafe characters are percent-encoded and the rest are preserved. A name is truncated only if it exceeds the
    file system limit, in which case a hash is appended.
    """
    stem = name
    for char in _ESCAPED_CHARS:
        stem = F.replace(stem, F.lit(char), F.lit(f"%{ord(char):02X}"))
    stem = F.regexp_replace(F.regexp_replace(stem, r"\A\.", "%2E"), r"\A\z", "%")
    max_bytes = _MAX_FILE_NAME_LENGTH - len(suffix.encode())
    hash_suffix = F.concat(F.lit("%~"), F.md5(name))
    prefix = F.make_valid_utf8(
        F.substring(stem.cast("binary"), 1, max_bytes - F.length(hash_suffix)).cast(
            "string"
        )
    )
    truncated = F.concat(
        F.rtrim(prefix, F.lit("\N{REPLACEMENT CHARACTER}")), hash_suffix
    )
    return F.concat(
        F.when(F.octet_length(stem) <= max_bytes, stem).otherwise(truncated),
        F.lit(suffix),
    )


def write_text_files(
    df: DataFrame, folder: str, order_by: Sequence[str], executable: bool = False
) -> DataFrame:
    """Write one file per ``file_name`` from its ordered ``text`` chunks, overwriting any file with that name.

    Executors stream the sorted chunks to storage, so no file has to fit in memory. Each file is written to a temporary
    path and renamed once complete, which makes task retries and job restarts safe. Other files are not modified.
    ``executable`` applies to mounted file systems only. Returns ``file_name``, ``byte_count`` and ``sha256``.
    """
    spark = df.sparkSession
    # Create the directory on the driver only, so an executor that cannot see it fails instead of writing to local disk.
    filesystem.make_directory(spark, folder)
    uri = (
        filesystem.qualify_path(spark, folder)
        .removeprefix("file:")
        .replace("s3a://", "s3://", 1)
    )

    # Self-contained, so executors do not need this package installed.
    def write_partition(batches):
        import hashlib
        import os
        import stat
        import uuid
        from itertools import groupby, islice

        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.fs

        fs, root = pyarrow.fs.FileSystem.from_uri(uri)

        def split_by_file(batch):
            """Split the batch's text buffer into (file name, buffer slice) pairs."""
            runs = pc.run_end_encode(batch["file_name"])
            texts = batch["text"].cast(pa.large_string())
            _, offsets, data = texts.buffers()
            bounds = np.frombuffer(offsets, np.int64)[
                texts.offset + np.append(0, runs.run_ends)
            ].tolist()
            return zip(
                runs.values.to_pylist(),
                (data[start:stop] for start, stop in zip(bounds, bounds[1:])),
            )

        def write_file(name, file_chunks):
            temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
            digest = hashlib.sha256()
            size = 0
            with fs.open_output_stream(temp_path, compression=None) as stream:
                for _, content in file_chunks:
                    digest.update(content)
                    size += stream.write(content)
            if executable and isinstance(fs, pyarrow.fs.LocalFileSystem):
                os.chmod(temp_path, os.stat(temp_path).st_mode | stat.S_IXUSR)
            fs.move(temp_path, f"{root}/{name}")
            return {"file_name": name, "byte_count": size, "sha256": digest.hexdigest()}

        chunks = (chunk for batch in batches for chunk in split_by_file(batch))
        results = (
            write_file(*group) for group in groupby(chunks, key=lambda chunk: chunk[0])
        )
        while manifest_rows := list(islice(results, 1000)):
            yield pa.RecordBatch.from_pylist(manifest_rows)

    sorted_df = (
        df.repartition("file_name")
        .sortWithinPartitions("file_name", *order_by)
        .select("file_name", "text")
    )
    return checkpoint(
        sorted_df.mapInArrow(
            write_partition, "file_name string, byte_count bigint, sha256 string"
        )
    )
