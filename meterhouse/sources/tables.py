"""Tables stored at fixed paths, so any tool that supports the format can read the current data.

Each write goes to a draft folder under the sibling ``_<name>.versions`` folder and is committed
once the draft contains ``_commit.json``. The draft is then renamed into place, and the files it
replaces are archived in the versions folder. A write that fails before the commit leaves the table
unchanged; one that fails between the renames is rolled forward the next time the table is opened.
Concurrent writers are not supported.
"""

import dataclasses
import json
import re
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterhouse.errors import InputError, MissingInputError
from meterhouse.sources import files
from meterhouse.sources.delimited import read_delimited, write_delimited
from meterhouse.sources.feather import read_feather, write_feather
from meterhouse.sources.literals import create_literal_table

COMMIT_FILE = "_commit.json"
PARTITION_COLUMN = "partition"
DRAFT, SUPERSEDED = ".draft", ".superseded"
TABLE_ENTRY_PATTERN = re.compile(rf"[_.]|part-|{PARTITION_COLUMN}=")

_COMMIT_LOCK = threading.RLock()


def _write_parquet(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(folder)


def _read_parquet(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders).to(schema.toNullable())


WRITERS = {
    "parquet": _write_parquet,
    "feather": write_feather,
    "delimited": write_delimited,
}
READERS = {
    "parquet": _read_parquet,
    "feather": read_feather,
    "delimited": read_delimited,
}


@dataclass(frozen=True)
class Commit:
    """Metadata for a committed table version.

    ``version`` identifies the write that produced it, and ``base`` the most recent full overwrite.
    ``notes`` holds provenance metadata supplied by the writers.
    """

    version: str
    base: str
    file_format: str
    schema: dict
    notes: dict


class StoredTable:
    """A table stored in a folder. ``file_format`` applies to writes made through this instance."""

    def __init__(self, spark: SparkSession, folder: str, file_format: str = "parquet"):
        if file_format not in WRITERS:
            raise ValueError(f"file_format must be one of {', '.join(WRITERS)}")
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.file_format = file_format
        self._versions = self.beside("versions")
        self._made_here: str | None = None

    def beside(self, suffix: str) -> str:
        """Return the path of a hidden sibling folder, which readers of the parent folder ignore."""
        parent, separator, name = self.folder.rpartition("/")
        return f"{parent}{separator}_{name}.{suffix}"

    def current(self) -> Commit | None:
        """Roll forward any committed drafts and return the latest commit, or None if none exists."""
        with _COMMIT_LOCK:
            for draft_dir in self._set_aside(DRAFT):
                if commit := self._commit_in(draft_dir):
                    self._install(draft_dir, commit)
            return self._commit_in(self.folder)

    def read(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Read the table. For Feather tables, passing ``columns`` avoids decoding the others."""
        commit = self._committed()
        if columns is not None and commit.file_format == "feather":
            full_schema = StructType.fromJson(commit.schema)
            return read_feather(
                self.spark, [self.folder], StructType([full_schema[c] for c in columns])
            )
        df = self._read(commit, [self.folder])
        return df if columns is None else df.select(*columns)

    def read_partitions(self, values: Iterable[int]) -> DataFrame:
        """Read only the given partitions."""
        commit = self._committed()
        requested_dirs = {f"{PARTITION_COLUMN}={value}" for value in values}
        existing_dirs = sorted(
            requested_dirs.intersection(files.list_children(self.spark, self.folder))
        )
        return self._read(
            commit, [files.join(self.folder, name) for name in existing_dirs]
        )

    def data_bytes(self) -> int:
        """Return the total size of the table's data files in bytes."""
        commit_file_bytes = files.size(self.spark, files.join(self.folder, COMMIT_FILE))
        return files.size(self.spark, self.folder) - commit_file_bytes

    def replace(self, rows: DataFrame, notes: Mapping | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return it, read back from storage."""
        return self._publish(rows, WRITERS[self.file_format], notes, keep_others=False)

    def append(self, rows: DataFrame, notes: Mapping | None = None) -> DataFrame:
        """Append ``rows``, merge ``notes`` into the existing ones, and return the updated table."""
        return self._publish(rows, WRITERS[self.file_format], notes, keep_others=True)

    def replace_partitions(
        self, rows: DataFrame, partition_expr: Column, notes: Mapping | None = None
    ) -> DataFrame:
        """Overwrite only the partitions present in ``rows``. Requires a Parquet table."""
        if self.file_format != "parquet":
            raise ValueError("only Parquet tables have partitions")

        def write_partitioned(rows: DataFrame, folder: str) -> None:
            rows.withColumn(PARTITION_COLUMN, partition_expr).write.partitionBy(
                PARTITION_COLUMN
            ).parquet(folder)

        return self._publish(rows, write_partitioned, notes, keep_others=True)

    def superseded(self) -> list[str]:
        """List the folders of superseded files, for a retention job to delete."""
        return self._set_aside(SUPERSEDED)

    def _publish(
        self,
        rows: DataFrame,
        write_fn: Callable[[DataFrame, str], None],
        notes: Mapping | None,
        keep_others: bool,
    ) -> DataFrame:
        previous_commit = self.current()
        version = uuid.uuid4().hex
        base_version, notes = version, dict(notes or {})
        if previous_commit is None:
            self._require_no_foreign_files()
        elif keep_others:
            self._require_same_shape(previous_commit, rows)
            base_version = previous_commit.base
            notes = previous_commit.notes | notes
        commit = Commit(
            version, base_version, self.file_format, rows.schema.jsonValue(), notes
        )

        draft_dir = files.join(self._versions, version + DRAFT)
        commit_json = json.dumps(
            dataclasses.asdict(commit), ensure_ascii=False, indent=1
        )
        try:
            write_fn(rows, draft_dir)
        except Exception:
            files.remove_folder(self.spark, draft_dir)
            raise
        with _COMMIT_LOCK:
            files.create_text(
                self.spark, files.join(draft_dir, COMMIT_FILE), commit_json
            )
            self._install(draft_dir, commit)
        files.remove_folder(self.spark, draft_dir)

        # Superseded files are safe to delete if this instance wrote them, as in a long-running stream.
        owns_previous_version = (
            previous_commit is not None and previous_commit.version == self._made_here
        )
        if owns_previous_version:
            files.remove_folder(
                self.spark, files.join(self._versions, version + SUPERSEDED)
            )
        self._made_here = (
            version if owns_previous_version or commit.base == version else None
        )
        return self._read(commit, [self.folder])

    def _install(self, draft_dir: str, commit: Commit) -> None:
        """Move a committed draft into place. If interrupted, call again to finish the renames."""
        archive_dir = files.join(self._versions, commit.version + SUPERSEDED)
        moves = [(draft_dir, self.folder, archive_dir)]
        if commit.base != commit.version:
            files.make_folder(self.spark, archive_dir)
            names = sorted(
                files.list_children(self.spark, draft_dir), key=COMMIT_FILE.__eq__
            )
            moves = [
                tuple(files.join(folder, name) for folder in moves[0]) for name in names
            ]
        for draft_path, target_path, archive_path in moves:
            if files.exists(self.spark, target_path):
                files.rename(self.spark, target_path, archive_path)
            files.rename(self.spark, draft_path, target_path)

    def _require_no_foreign_files(self) -> None:
        for name in files.list_children(self.spark, self.folder):
            if not TABLE_ENTRY_PATTERN.match(name):
                raise InputError(
                    f"{self.folder} holds {name}, which is no part of a table"
                )

    def _require_same_shape(self, commit: Commit, rows: DataFrame) -> None:
        existing = (
            commit.file_format,
            StructType.fromJson(commit.schema).simpleString(),
        )
        incoming = (self.file_format, rows.schema.simpleString())
        if existing != incoming:
            raise ValueError(
                f"{self.folder} holds {existing}, which cannot be mixed with {incoming}"
            )

    def _committed(self) -> Commit:
        if (commit := self.current()) is None:
            raise MissingInputError(f"no complete table in {self.folder}")
        return commit

    def _commit_in(self, folder: str) -> Commit | None:
        path = files.join(folder, COMMIT_FILE)
        if not files.exists(self.spark, path):
            return None
        return Commit(**json.loads(files.read_text(self.spark, path)))

    def _read(self, commit: Commit, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if not folders:
            return create_literal_table(self.spark, [], schema.toNullable().toDDL())
        return READERS[commit.file_format](self.spark, folders, schema)

    def _set_aside(self, suffix: str) -> list[str]:
        names = files.list_children(self.spark, self._versions)
        return [
            files.join(self._versions, name) for name in names if name.endswith(suffix)
        ]
