"""Exactly-once incremental ingestion of a growing input, regardless of arrival order or event time."""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.model import number
from starload.operators.joins import anti_join, semi_join
from starload.scratch import materialize_compact
from starload.sources.tables import Run
from starload.sources.warehouse import Warehouse
from starload.specs import TableSpec

_LAST_BATCH_KEY = "last_batch"
_CONSUMED_FILES_KEY = "spent_files"


def claim_rows(
    warehouse: Warehouse,
    ledger_name: str,
    df: DataFrame,
    id_col: str,
    is_due: Column,
    batch_id: int,
    run: Run,
) -> DataFrame:
    """Claim and return the rows for ``batch_id``: those that match ``is_due`` and that no earlier batch claimed.

    The ledger table records each row id with its batch and tracks fully consumed files, which later batches skip.
    The job must derive ``batch_id`` from its own last commit. An interrupted batch then keeps its rows: the same
    run gets exactly those rows on resume, while a different run also gets any that have since become due.
    """
    ledger = warehouse.table(
        TableSpec(
            "inbox", ledger_name, (number(id_col), number("batch")), key=(id_col,)
        )
    )
    consumed_files = json.loads(ledger.notes.get(_CONSUMED_FILES_KEY, "{}"))
    df = _add_file_fingerprint(df)
    if skipped_files := [
        file
        for file, consumed_batch_id in consumed_files.items()
        if consumed_batch_id < batch_id
    ]:
        df = df.filter(f"_file IS NULL OR _file NOT IN ({', '.join(skipped_files)})")

    is_retry = ledger.notes.get(_LAST_BATCH_KEY) == str(batch_id)
    if not (is_retry and ledger.has_finished(run)):
        new_df = df.filter(is_due).drop("_file")
        if ledger.folders:
            new_df = materialize_compact(
                anti_join(materialize_compact(new_df), ledger.read(), [id_col])
            )
        ledger.append(
            new_df.select(id_col, F.lit(batch_id).cast("bigint").alias("batch"))
        )
        files_df = df.groupBy("_file").agg(
            F.bool_and(F.coalesce(is_due, F.lit(False))).alias("is_spent")
        )
        newly_consumed = {
            str(file): batch_id
            for file, _ in files_df.filter("is_spent AND _file IS NOT NULL").collect()
        }
        ledger.commit(
            run,
            **{
                _LAST_BATCH_KEY: str(batch_id),
                _CONSUMED_FILES_KEY: json.dumps(newly_consumed | consumed_files),
            },
        )
        if not is_retry:
            return new_df
    return materialize_compact(
        semi_join(
            df.drop("_file"), ledger.read().filter(F.col("batch") == batch_id), [id_col]
        )
    )


def _add_file_fingerprint(df: DataFrame) -> DataFrame:
    """Add ``_file``, a source file hash that changes if the file is replaced; null for non-file sources."""
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return df.withColumn("_file", F.lit(None).cast("bigint"))
    return df.withColumn(
        "_file",
        F.xxhash64(
            metadata["file_path"],
            metadata["file_size"],
            metadata["file_modification_time"],
        ),
    )
