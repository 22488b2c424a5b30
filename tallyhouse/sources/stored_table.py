"""A versioned Parquet table with atomic overwrite, append, merge and upsert."""

import json
import math
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import null_safe_join_condition
from tallyhouse.operators.aggregates import last_per_group
from tallyhouse.operators.filters import build_range_predicate
from tallyhouse.sources.folders import Folder

_WRITE_VERSION_COL = "_written_in"

# Once a table has this many files under a quarter of the target size, `tidy` compacts them.
_SMALL_FILE_THRESHOLD = 16
_TARGET_BYTES = 32 * 2**20
# Number of versions that `tidy` retains for in-flight readers.
_RETAINED_VERSIONS = 5


class Batch(NamedTuple):
    """Idempotency key for a write, so that a restarted job can detect that it was already applied."""

    source: str
    mark: int | str


@dataclass(frozen=True)
class _Manifest:
    number: int = 0
    schema: dict = field(default_factory=dict)
    file_sizes: dict[str, int] = field(default_factory=dict)
    marks: dict[str, int | str] = field(default_factory=dict)
    upsert_keys: Sequence[str] = ()


class VersionedTable:
    """A table of Parquet files under ``path/data``, tracked by manifests under ``path/versions``.

    A commit writes its data files first and its manifest last, so a job that fails midway leaves
    the previous version readable. Files are immutable and only `tidy` deletes them, so a DataFrame
    keeps reading the snapshot it was created from. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._versions, self._data = (
            Folder(spark, f"{self.path}/{name}") for name in ("versions", "data")
        )
        self._own_versions: list[_Manifest] = []
        self._own_files: dict[str, set[str]] = {}
        self._cut_by: list[str] = []

    def version(self) -> int:
        """Return the current version number, or 0 if nothing has been committed."""
        return self._current().number

    def has_version(self, version: int) -> bool:
        """Return whether ``version`` is still readable."""
        return self._versions.has(_manifest_filename(version))

    def mark(self, source: str) -> int | str | None:
        """Return the ID (``mark``) of the last batch applied from ``source``, if any."""
        return self._current().marks.get(source)

    def has_applied(self, batch: Batch) -> bool:
        """Return whether ``batch`` is the last batch applied from its source."""
        return self.mark(batch.source) == batch.mark

    def read(self) -> DataFrame:
        """Read the current snapshot. Files not in its ``inputFiles()`` are only used by earlier versions."""
        current = self._current()
        if current.number == 0:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        df = self._read(current, current.file_sizes)
        return (
            _get_latest_records(df, current.upsert_keys).drop(_WRITE_VERSION_COL)
            if current.upsert_keys
            else df
        )

    def rewritten_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the files removed and of the files added since ``version``.

        A row that was copied unchanged into a new file appears in both DataFrames.
        """
        current = self._current()
        old_files = self._load(_manifest_filename(version)).file_sizes.keys()
        new_files = current.file_sizes.keys()
        return self._read(current, old_files - new_files), self._read(
            current, new_files - old_files
        )

    def replace(self, df: DataFrame, *batches: Batch) -> None:
        """Overwrite the table with ``df`` and record any ``batches`` as applied."""
        current = self._current()
        self._commit(replace(current, upsert_keys=()), df, current.file_sizes, batches)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df`` to the table, unless ``batch`` was already applied."""
        if not (batch and self.has_applied(batch)):
            self._commit(self._current(), df, (), [batch] if batch else [])

    def merge(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
        *,
        among: Column | None = None,
        cluster_by: Sequence[str] = (),
    ) -> None:
        """Rewrite the files that contain any key in ``changes_df``, unless ``batch`` was already applied.

        ``combine`` receives the union of those files' rows and the changes, and returns the rows to write.
        Its input is range-partitioned by key, so grouping by ``keys`` needs no extra shuffle, and later
        changes to recent keys neither read nor rewrite the files of old keys. ``changes_df`` is read several
        times and all rows for a key go to one task, so pre-aggregate it by key and stage it first.

        Args:
            among: A predicate with literal bounds that selects the stored rows that may be affected.
                Replaces the default range predicate on the first key.
            cluster_by: Cluster the output files by these columns instead, so that ``among`` can skip files.
        """
        if batch and self.has_applied(batch):
            return
        current, affected_files = self._current(), set()
        if current.file_sizes:
            predicate = (
                build_range_predicate(changes_df, keys[0]) if among is None else among
            )
            stored_df = (
                self._read(current, current.file_sizes)
                .filter(predicate)
                .select(*keys, "_metadata.file_name")
            )
            matched_df = stored_df.alias("stored").join(
                changes_df.alias("change"),
                null_safe_join_condition("stored", "change", keys),
                "semi",
            )
            file_names = {
                row.file_name
                for row in matched_df.select("file_name").distinct().collect()
            }
            affected_files = {
                file
                for file in current.file_sizes
                if file.rpartition("/")[2] in file_names
            }
        input_df = (
            changes_df.unionByName(self._read(current, affected_files))
            if affected_files
            else changes_df
        )
        merged_df, self._cut_by = combine(input_df.repartitionByRange(*keys)), [
            *cluster_by,
            *keys,
        ]
        if cluster_by:
            merged_df = merged_df.repartitionByRange(*self._cut_by)
        self._commit(current, merged_df, affected_files, [batch] if batch else [])

    def upsert(self, changes_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows by key using merge-on-read. Suited to changes spread across the whole key range.

        Readers get the latest row for each key. The table is compacted only when it has doubled in size since
        the last rewrite, so the amortized cost of an upsert is proportional to the size of its changes.
        """
        current = replace(self._current(), upsert_keys=list(keys))
        versioned_df = changes_df.withColumn(
            _WRITE_VERSION_COL, lit(current.number + 1)
        )
        sizes = current.file_sizes
        oldest_folder = min(sizes, default="").partition("/")[0]
        if sum(sizes.values()) > 2 * sum(
            size for file, size in sizes.items() if file.startswith(oldest_folder)
        ):
            self._commit(
                current,
                _get_latest_records(
                    versioned_df.unionByName(self._read(current, sizes)), keys
                ),
                sizes,
            )
        else:
            self._commit(current, versioned_df)

    def tidy(self) -> None:
        """Compact small files, then vacuum obsolete files and versions. Only deletes what this instance wrote."""
        current = self._current()
        small_files = {
            file: size
            for file, size in current.file_sizes.items()
            if size < _TARGET_BYTES // 4
        }
        if len(small_files) >= _SMALL_FILE_THRESHOLD:
            df = self._read(current, small_files)
            num_partitions = math.ceil(sum(small_files.values()) / _TARGET_BYTES)
            if current.upsert_keys:
                df = _get_latest_records(df, current.upsert_keys)
            compacted_df = (
                df.repartitionByRange(num_partitions, *self._cut_by)
                if self._cut_by
                else df.coalesce(num_partitions)
            )
            self._commit(current, compacted_df, small_files)

        while len(self._own_versions) > _RETAINED_VERSIONS:
            self._versions.remove_own(
                _manifest_filename(self._own_versions.pop(0).number)
            )
        live_files = {
            file for manifest in self._own_versions for file in manifest.file_sizes
        }
        for folder, files in self._own_files.items():
            for name in files - live_files if files & live_files else [folder]:
                self._data.remove_own(name)
        self._own_files = {
            folder: files & live_files
            for folder, files in self._own_files.items()
            if files & live_files
        }

    def _commit(
        self,
        current: _Manifest,
        df: DataFrame,
        removed_files: Collection[str] = (),
        batches: Sequence[Batch] = (),
    ) -> None:
        version = current.number + 1
        folder = f"{version:08d}-{uuid.uuid4().hex}"
        added_files = self._data.write_parquet(folder, df)
        file_sizes = {
            file: size
            for file, size in current.file_sizes.items()
            if file not in removed_files
        } | added_files
        manifest = _Manifest(
            version,
            df.schema.jsonValue(),
            file_sizes,
            current.marks | dict(batches),
            current.upsert_keys,
        )
        self._versions.publish_text(
            _manifest_filename(version),
            json.dumps(asdict(manifest)),
            draft_name=f"_{folder}",
        )
        self._own_versions.append(manifest)
        self._own_files[folder] = set(added_files)

    def _current(self) -> _Manifest:
        filename = self._versions.last("*.json")
        return self._load(filename) if filename else _Manifest()

    def _load(self, filename: str) -> _Manifest:
        return _Manifest(**json.loads(self._versions.read_text(filename)))

    def _read(self, manifest: _Manifest, files: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(manifest.schema))
        return reader.parquet(*(f"{self.path}/data/{file}" for file in sorted(files)))


def _get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return last_per_group(df, keys, [_WRITE_VERSION_COL])


def _manifest_filename(version: int) -> str:
    return f"{version:08d}.json"
