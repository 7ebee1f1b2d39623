"""Crash-safe table output built on immutable commits.

Each write goes to a new numbered subfolder and is committed once Spark writes its `_SUCCESS`
marker. Readers skip uncommitted folders and those superseded by a later full commit.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from steadyfit.sources.workspace import hadoop_path

_COMMIT_FOLDER_PATTERN = re.compile(r"(\d+)-(full|part)-[0-9a-f]+")
_WRITES_BETWEEN_COMPACTIONS = 16

# Column metadata key that marks the upsert key and version columns in a table's files.
_ROLE_COLUMN = "upsert_role"

RowFilter = Callable[[DataFrame], DataFrame]


class Commit(NamedTuple):
    """A single write, either a full snapshot or an increment."""

    number: int
    is_full: bool
    folder: str


class CommitFolder:
    """A folder of numbered commits in any file format. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        """Return whether any commit has completed."""
        return any(self._finished())

    def current_folders(self) -> list[str]:
        """Return the folders of the latest full commit and all later commits, oldest first."""
        folders = []
        for commit in self._finished():
            folders.append(commit.folder)
            if commit.is_full:
                break
        return folders[::-1]

    def commit(
        self, write_fn: Callable[[str], None], full: bool, number: int | None = None
    ) -> str:
        """Write a commit with `write_fn`, unless it has already completed, and return its folder."""
        for commit in self._finished():
            number = commit.number + 1 if number is None else number
            if (commit.number, commit.is_full) == (number, full):
                return commit.folder
            if commit.number < number:
                break
        folder = f"{self.path}/{number or 0:010d}-{'full' if full else 'part'}-{uuid.uuid4().hex}"
        write_fn(folder)
        return folder

    def _finished(self) -> Iterator[Commit]:
        """Yield the completed commits, newest first."""
        fs, pattern = hadoop_path(self.spark, f"{self.path}/[0-9]*-{{full,part}}-*")
        entries = fs.globStatus(pattern) or []
        matches = (
            _COMMIT_FOLDER_PATTERN.fullmatch(entry.getPath().getName())
            for entry in entries
        )
        commits = (
            Commit(int(m[1]), m[2] == "full", f"{self.path}/{m[0]}")
            for m in matches
            if m
        )
        for commit in sorted(commits, reverse=True):
            if fs.exists(hadoop_path(self.spark, f"{commit.folder}/_SUCCESS")[1]):
                yield commit


class CommitTable(CommitFolder):
    """A Parquet table with atomic appends and overwrites."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append rows and return them as stored. Idempotent for a replayed `batch_id`."""
        return self._write(rows, full=False, number=batch_id)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return them. They may derive from this table."""
        return self._write(rows, full=True, number=None)

    def read(self) -> DataFrame:
        """Return a snapshot of the table as of this call."""
        return self._scan(self.current_folders())

    def _write(self, rows: DataFrame, full: bool, number: int | None) -> DataFrame:
        return self._scan(
            [self.commit(rows.select(self.schema.names).write.parquet, full, number)]
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        if folders:
            return self.spark.read.schema(self.schema).parquet(*folders)
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(0).select(null_cols)


class UpsertTable(CommitTable):
    """A merge-on-read table in which the latest row for a key replaces the earlier ones.

    With a `version` column, a row replaces another only if its version is equal or higher.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        version: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.versions = [version] if version else []

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert rows and return them as stored, periodically compacting earlier commits."""
        if len(self.current_folders()) >= _WRITES_BETWEEN_COMPACTIONS:
            self._write(self.read(), full=True, number=next(self._finished()).number)
        return super().append(rows, batch_id)

    def read(self, row_filter: RowFilter = lambda rows: rows) -> DataFrame:
        """Return the current row for each key.

        `row_filter` is applied before deduplication, so excluded rows are not shuffled.
        If it keeps a row, it must also keep all later rows with the same key.
        """
        folders = self.current_folders()
        if self.versions or len(folders) <= 1:
            return self._newest_rows(folders, row_filter)
        # The first commit holds most rows. An anti join avoids shuffling them if updates are small.
        updates = self._newest_rows(folders[1:], row_filter)
        unchanged = row_filter(self._scan(folders[:1])).join(
            updates, self.keys, "left_anti"
        )
        return updates.unionByName(unchanged)

    def _newest_rows(self, folders: list[str], row_filter: RowFilter) -> DataFrame:
        rows = self._scan(folders)
        if len(folders) <= 1:
            return row_filter(rows).select(self.schema.names)
        rows = rows.withColumn(
            "written_to", F.expr("split_part(_metadata.file_path, '/', -2)")
        )
        newest_first = map(F.desc, [*self.versions, "written_to"])
        rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*newest_first)
        )
        return (
            row_filter(rows)
            .withColumn("age", rank)
            .filter("age = 1")
            .select(self.schema.names)
        )

    def _write(self, rows: DataFrame, full: bool, number: int | None) -> DataFrame:
        for role, columns in (("key", self.keys), ("version", self.versions)):
            for column in columns:
                rows = rows.withMetadata(column, {_ROLE_COLUMN: role})
        return super()._write(rows, full, number)


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Atomically overwrite the table at `path` with `rows` and return them as stored."""
    return CommitTable(rows.sparkSession, path, rows.schema).replace(rows)


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of a Parquet table written by a job."""
    folders = CommitFolder(spark, path).current_folders()
    if len(folders) <= 1:
        return spark.read.parquet(*folders or [path])
    schema = spark.read.parquet(folders[-1]).schema
    keys, versions = (
        [field.name for field in schema if field.metadata.get(_ROLE_COLUMN) == role]
        for role in ("key", "version")
    )
    if keys:
        return UpsertTable(spark, path, schema, keys, *versions).read()
    return CommitTable(spark, path, schema).read()
