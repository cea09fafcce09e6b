"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old data before the new data is durable. Instead, every write goes to
a new folder, and a small version file under ``_versions`` then lists the folders that make up the table::

    fact_sale/v00000001-3fa8c2d1/yearmonth=200905/
    fact_sale/v00000002-9b07e655/yearmonth=200906/
    fact_sale/_versions/00000002.json

Changes rewrite the affected partitions (copy-on-write), so a read is always a plain scan. Files orphaned by a
failed job are not listed in any version file and are never read. Nothing is deleted.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from starload import filesystem
from starload.errors import ConcurrentWriteError, MissingTableError
from starload.functions.literals import quoted_name, quote_sql_string
from starload.operators.joins import fits_broadcast, split_by_keys
from starload.operators.upsert import SEQUENCE_COLUMNS, highest_id
from starload.scratch import write_compact_parquet
from starload.session import create_empty_df, union_all, union_by_name, using_setting
from starload.sources.buckets import read_bucketed, write_bucketed
from starload.specs import TableSpec

# An append compacts the small folders once there are at least this many.
_FEW_FOLDERS_THRESHOLD = 8
_SMALL_FOLDER_ROWS = 1_000_000
# A task writes up to this many partitions concurrently before it falls back to sorting rows by partition.
_MAX_OPEN_PARTITIONS = 16
_DATA_FOLDER_PATTERN = r"/(v\d{8}-\w{8}(?:/[^/]+)?)/[^/]+$"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A single execution of a job. Restarting a job with the same ``id`` resumes the run.

    ``load_time`` is the timestamp applied to all of the run's rows, and also serves as the default id.
    """

    job: str
    load_time: datetime
    id: str | None = None

    def __post_init__(self) -> None:
        if self.load_time.tzinfo is None:
            raise ValueError("the load time needs a time zone")

    @property
    def token(self) -> str:
        return self.id or self.load_time.isoformat()


@dataclass
class _VersionMetadata:
    number: int = 0
    folders: list[str] = field(default_factory=list)
    row_counts: dict[str, int] = field(default_factory=dict)
    last_runs: dict[str, str] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)
    highest_id: int = 0
    buckets: int | None = None


class Table:
    """A handle to a table snapshot: the latest version when it was opened, or an earlier ``version``.

    Changes made by ``replace``, ``merge`` and ``append`` are visible only to this handle until ``commit``.
    Before its first commit, the table contains the ``seed`` rows or is empty. ``buckets`` sets the number of
    key buckets for a new table; an existing table keeps its layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        seed: Callable[[TableSpec], DataFrame] | None = None,
        buckets: int | None = None,
        version: int | None = None,
    ) -> None:
        self.spark = spark
        self.location = location
        self.spec = spec
        self._seed = seed
        version_number = self._latest_number() if version is None else version
        metadata_json = (
            filesystem.read_text(spark, self._marker(version_number))
            if version_number
            else None
        )
        if version_number and not metadata_json:
            raise MissingTableError(f"{spec.name} has no version {version_number}")
        self._version = (
            _VersionMetadata(**json.loads(metadata_json))
            if metadata_json
            else _VersionMetadata(buckets=buckets)
        )

    @property
    def version(self) -> int:
        """The version number, equal to the number of commits so far."""
        return self._version.number

    @property
    def exists(self) -> bool:
        return self._version.number > 0

    @property
    def folders(self) -> list[str]:
        """The table's data folders, relative to its location."""
        return list(self._version.folders)

    @property
    def files(self) -> str:
        """A single glob matching all data folders, usable by any Parquet reader."""
        return self._glob(self.folders or ["empty"])

    @property
    def notes(self) -> dict[str, str]:
        """Custom metadata that jobs have stored with their commits, such as high-water marks."""
        return dict(self._version.notes)

    def has_finished(self, run: Run) -> bool:
        return self._version.last_runs.get(run.job) == run.token

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read the declared columns of the whole table or of the given partitions, such as ``yyyymm`` months."""
        if self._is_seed():
            return self._seed(self.spec)
        return self._stored(parts).selectExpr(*self._columns())

    def tracked(self, parts: Collection[int] | None = None) -> DataFrame:
        """Like ``read``, but include each row's feed sequence numbers and its ``action`` in the last commit."""
        if self._is_seed():
            null_seq_exprs = (f"bigint(NULL) AS {name}" for name in SEQUENCE_COLUMNS)
            return self._seed(self.spec).selectExpr(
                "*", *null_seq_exprs, "'kept' AS action"
            )
        action_expr = (
            f"coalesce(IF(version = {self.version}, action, NULL), 'kept') AS action"
        )
        return self._stored(parts).selectExpr(
            *self._columns(), *SEQUENCE_COLUMNS, action_expr
        )

    def last_written(self) -> DataFrame:
        """Return the rows in the folders written by the last commit, with their ``action``."""
        return self._scan(
            [name for name in self.folders if _parse_version(name) == self.version]
        )

    def last_superseded(self) -> DataFrame:
        """Return the previous contents of the folders replaced by the last commit."""
        previous_table = Table(
            self.spark, self.location, self.spec, version=self.version - 1
        )
        return self._scan(sorted(set(previous_table.folders) - set(self.folders)))

    def untouched_count(self) -> int:
        """Return the number of rows not included in ``last_written``."""
        unchanged_folders = [
            name for name in self.folders if _parse_version(name) < self.version
        ]
        return (
            self.read().count()
            if self._is_seed()
            else sum(self._row_counts(unchanged_folders))
        )

    def row_count(self, parts: Collection[int] | None = None) -> int:
        """Return the row count of the whole table or of the given partitions, using cached per-folder counts."""
        folders = [
            name
            for name in self.folders
            if parts is None or _parse_partition_value(name) in parts
        ]
        return (
            self.read().count() if self._is_seed() else sum(self._row_counts(folders))
        )

    def parts_of(self, df: DataFrame, *other_dfs: DataFrame) -> dict[int, int] | None:
        """Map each partition found in any input to its row count in ``df``; ``None`` if the table is unpartitioned."""
        if self.spec.division is None:
            return None
        partition_expr = self.spec.division.part()
        dfs = [
            df.select(partition_expr, F.lit(1)),
            *(other.select(partition_expr, F.lit(0)) for other in other_dfs),
        ]
        return dict(
            union_all(dfs)
            .toDF("part", "counted")
            .groupBy("part")
            .sum("counted")
            .collect()
        )

    def highest_id(self) -> int:
        """Return the highest id ever stored."""
        if self._is_seed() and not self._version.highest_id:
            self._version.highest_id = highest_id(self.read())
        self._row_counts(self.folders)
        return self._version.highest_id

    def is_costly_to_gather(self, existing_df: DataFrame) -> bool:
        """Return whether ``replace`` would need a large shuffle to repartition these existing rows."""
        has_rows = bool(self.folders) or self._is_seed()
        return (
            has_rows
            and self.spec.division is not None
            and not self._version.buckets
            and not fits_broadcast(existing_df)
        )

    def replace(
        self,
        df: DataFrame,
        parts: Collection[int] | None = None,
        is_sorted: bool = False,
        unchanged: DataFrame | None = None,
    ) -> Table:
        """Overwrite the table with ``df`` or, if partitioned, only ``parts`` and the partitions being written.

        Rows are first rebalanced by partition, unless ``is_sorted`` indicates they are already clustered that way.
        Existing rows passed as ``unchanged`` are written along with them, without a shuffle.
        """
        metadata = self._version
        partitioning = self.spec.division
        dfs = [df] if unchanged is None else [df, unchanged]
        if partitioning is None:
            metadata.folders = [self._write(union_by_name(dfs))]
            return self
        df, *unchanged_dfs = (
            input_df.withColumn(partitioning.name, partitioning.part())
            for input_df in dfs
        )
        clustered_df = (
            df
            if is_sorted or metadata.buckets
            else df.hint("rebalance", partitioning.name)
        )
        with using_setting(
            df.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(_MAX_OPEN_PARTITIONS),
        ):
            folder = self._write(union_by_name([clustered_df, *unchanged_dfs]))
        partition_folders = filesystem.glob_names(
            self.spark, f"{self.location}/{folder}/{partitioning.name}=*"
        )
        replaced_partitions = {
            *(parts or ()),
            *map(_parse_partition_value, partition_folders),
        }
        unchanged_folders = [
            name
            for name in metadata.folders
            if _parse_partition_value(name) not in replaced_partitions
        ]
        metadata.folders = [
            *unchanged_folders,
            *(f"{folder}/{name}" for name in partition_folders),
        ]
        return self

    def merge(self, df: DataFrame, removed: DataFrame | None = None) -> Table:
        """Delete existing rows whose key is in ``removed``, and upsert ``df`` by key.

        Only partitions present in either input are rewritten, so if a row moves to another partition, its old
        version must be included in ``removed``. Both inputs are evaluated several times.
        """
        change_dfs = [df] if removed is None else [df, removed]
        keys_df = union_all(
            change_df.select(*self.spec.key) for change_df in change_dfs
        )
        partitions = self.parts_of(*change_dfs) if self.folders else None
        if self.exists and not partitions and keys_df.isEmpty():
            return self
        existing_df = self.tracked(partitions).drop("action")
        unchanged_df = None
        if self.is_costly_to_gather(existing_df):
            existing_df, unchanged_df = split_by_keys(
                existing_df, keys_df, keys_df.columns
            )
        retained_df = existing_df.join(keys_df, keys_df.columns, "anti")
        return self.replace(
            retained_df.unionByName(df, allowMissingColumns=True),
            partitions,
            unchanged=unchanged_df,
        )

    def append(self, df: DataFrame) -> Table:
        """Append rows without checking for duplicate keys. An empty DataFrame is a no-op.

        Once many small folders accumulate, they are compacted into one with the new rows. Large ones are left as is.
        """
        if self.spec.division:
            raise ValueError(
                f"{self.spec.name} is divided into parts and cannot be appended to"
            )
        if df.isEmpty():
            return self
        folders = self._version.folders
        if len(folders) >= _FEW_FOLDERS_THRESHOLD:
            small_folders = [
                name
                for name, count in zip(folders, self._row_counts(folders))
                if count < _SMALL_FOLDER_ROWS
            ]
            if len(small_folders) >= _FEW_FOLDERS_THRESHOLD:
                existing_df = self._scan(small_folders).drop("action", "version")
                df = df.unionByName(existing_df, allowMissingColumns=True).hint(
                    "rebalance"
                )
                folders = [name for name in folders if name not in small_folders]
        self._version.folders = [*folders, self._write(df)]
        return self

    def commit(self, run: Run | None = None, **notes: str) -> None:
        """Commit pending writes and ``notes``, mark ``run`` as finished for this table and update the catalog."""
        metadata = self._version
        metadata.number += 1
        metadata.notes.update(notes)
        metadata.row_counts = {
            name: metadata.row_counts[name]
            for name in metadata.folders
            if name in metadata.row_counts
        }
        if run is not None:
            metadata.last_runs[run.job] = run.token
        if not filesystem.create_if_absent(
            self.spark, self._marker(metadata.number), json.dumps(asdict(metadata))
        ):
            raise ConcurrentWriteError(
                f"{self.spec.name} changed while this job was running; run it again"
            )
        if metadata.number > 1:
            filesystem.write_text(self.spark, self._hint(), str(metadata.number))
        for name in self._publications():
            if self._is_shown_as(name):
                self.publish(name)
        _log.info("committed version %d of %s", metadata.number, self.location)

    def publish(self, name: str) -> None:
        """Register this version in the catalog under the already quoted ``name``; later commits update the entry."""
        location = quote_sql_string(self.files)
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        else:
            self.spark.sql(
                f"CREATE TABLE {name} ({self.spec.schema.toDDL()}) USING parquet LOCATION {location}"
            )
        publications = {
            **self._publications(),
            name: {"number": self.version, "folders": self.folders},
        }
        filesystem.write_text(
            self.spark, f"{self.location}/_published.json", json.dumps(publications)
        )

    def unused_paths(self) -> list[str]:
        """List superseded and orphaned folders and old version files, for a retention job to delete.

        Paths that a published table may still read are excluded, even if the catalog is several commits behind.
        """
        live_versions = [asdict(self._version), *self._publications().values()]
        min_version = min(version["number"] for version in live_versions)
        live_folders = {
            name.partition("/")[0]
            for version in live_versions
            for name in version["folders"]
        }
        folders = filesystem.glob_names(self.spark, f"{self.location}/v*")
        unused = [
            f"{self.location}/{name}"
            for name in folders
            if _parse_version(name) <= min_version and name not in live_folders
        ]
        # Retain one extra version file, since a resumed job may still diff the last version against the previous one.
        return [
            *unused,
            *(
                self._marker(number)
                for number in self._listed_numbers()
                if number < min_version - 1
            ),
        ]

    def _is_seed(self) -> bool:
        return self._seed is not None and not self.exists and not self.folders

    def _columns(self) -> list[str]:
        return [quoted_name(name) for name in self.spec.columns]

    def _marker(self, version_number: int) -> str:
        return f"{self.location}/_versions/{version_number:08d}.json"

    def _hint(self) -> str:
        return f"{self.location}/_versions/latest"

    def _listed_numbers(self) -> list[int]:
        names = filesystem.glob_names(self.spark, f"{self.location}/_versions/*.json")
        return [int(name.removesuffix(".json")) for name in names]

    def _latest_number(self) -> int:
        """Find the latest version, starting from a possibly stale hint file to avoid listing the full history."""
        hint = filesystem.read_text(self.spark, self._hint())
        has_valid_hint = hint and filesystem.exists(self.spark, self._marker(int(hint)))
        version_number = (
            int(hint) if has_valid_hint else max(self._listed_numbers(), default=0)
        )
        while has_valid_hint and filesystem.exists(
            self.spark, self._marker(version_number + 1)
        ):
            version_number += 1
        return version_number

    def _publications(self) -> dict[str, dict]:
        return json.loads(
            filesystem.read_text(self.spark, f"{self.location}/_published.json") or "{}"
        )

    def _is_shown_as(self, name: str) -> bool:
        """Return whether ``name`` exists in this session's catalog and still points to this table."""
        if not self.spark.catalog.tableExists(name):
            return False
        details = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]
        )
        return unquote(details.get("location", "")).startswith(
            filesystem.qualify_path(self.spark, self.location) + "/"
        )

    def _glob(self, folders: Sequence[str]) -> str:
        pattern = folders[0] if len(folders) == 1 else f"{{{','.join(folders)}}}"
        return filesystem.qualify_path(self.spark, f"{self.location}/{pattern}")

    def _stored(self, parts: Collection[int] | None) -> DataFrame:
        return self._scan(
            [
                name
                for name in self.folders
                if parts is None or _parse_partition_value(name) in parts
            ],
            bucketed=True,
        )

    def _scan(self, folders: Sequence[str], bucketed: bool = False) -> DataFrame:
        schema = self.spec.schema
        for name in (*SEQUENCE_COLUMNS, "version"):
            schema.add(name, LongType())
        schema.add("action", StringType())
        if not folders:
            return create_empty_df(self.spark, schema)
        if bucketed and self._version.buckets:
            return read_bucketed(
                self.spark,
                self._glob(folders),
                schema,
                self.spec.key,
                self._version.buckets,
            )
        return self.spark.read.schema(schema).parquet(
            *(f"{self.location}/{name}" for name in folders)
        )

    def _row_counts(self, folders: Sequence[str]) -> list[int]:
        """Return per-folder row counts. Each folder's count and max id are computed once and saved by the next commit."""
        metadata = self._version
        if uncounted_folders := [
            name for name in folders if name not in metadata.row_counts
        ]:
            metadata.row_counts |= dict.fromkeys(uncounted_folders, 0)
            by_folder = self._scan(uncounted_folders).groupBy(
                F.regexp_extract("_metadata.file_path", _DATA_FOLDER_PATTERN, 1)
            )
            max_id_expr = F.max("id" if "id" in self.spec.columns else F.lit(0))
            for name, count, max_id in by_folder.agg(
                F.count("*"), max_id_expr.try_cast("bigint")
            ).collect():
                metadata.row_counts[name], metadata.highest_id = count, max(
                    metadata.highest_id, max_id or 0
                )
        return [metadata.row_counts[name] for name in folders]

    def _write(self, df: DataFrame) -> str:
        next_version = self._version.number + 1
        folder = f"v{next_version:08d}-{uuid.uuid4().hex[:8]}"
        self.spec.check_schema(df.schema)
        partition_by = self.spec.division.name if self.spec.division else None
        tracking_cols = [
            name for name in (*SEQUENCE_COLUMNS, "action") if name in df.columns
        ]
        df = df.selectExpr(
            *self._columns(),
            *tracking_cols,
            *filter(None, [partition_by]),
            f"{next_version}L AS version",
        )
        if self._version.buckets:
            write_bucketed(
                df,
                self._glob([folder]),
                self.spec.key,
                self._version.buckets,
                partition_by,
            )
        elif self.spec.compact:
            write_compact_parquet(df, f"{self.location}/{folder}", partition_by)
        else:
            df.write.parquet(f"{self.location}/{folder}", partitionBy=partition_by)
        return folder


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _parse_version(folder: str) -> int:
    return int(folder.partition("-")[0].removeprefix("v"))
