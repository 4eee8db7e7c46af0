"""Exactly-once sinks that write streaming micro-batches to stored tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, pmod
from pyspark.sql.types import StructType

from meterhouse.errors import StaleTableError
from meterhouse.operators.joins import null_safe_join
from meterhouse.scratch import discard, materialize, resolve_output_folder
from meterhouse.sources import files
from meterhouse.sources.literals import create_literal_table
from meterhouse.sources.tables import StoredTable


class BatchSink:
    """A sink for the table ``name`` under ``output`` that records the batch id with each commit.

    Without a ``key``, batches are appended. With one, rows are upserted and the table is
    hash-bucketed by key, so a batch reads and rewrites only the affected buckets. The bucket count
    is fixed at the session's number of shuffle partitions when the table is created.

    ``numberings`` identifies the dimension versions that the rows' surrogate keys refer to. It must
    never change. ``id_column`` names a column whose next available id the sink tracks.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        name: str,
        schema: str,
        key: Sequence[str] = (),
        numberings: Mapping[str, str] | None = None,
        id_column: str | None = None,
    ):
        self._stored = StoredTable(
            spark, files.join(resolve_output_folder(spark, output), name)
        )
        self.progress_folder = self._stored.beside("stream")
        self._schema = schema
        self._key = key
        self._id_column = id_column
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._first_notes = dict(
            batch=-1, numberings=numberings, buckets=num_buckets, next_id=0
        )
        if self._notes()["numberings"] != numberings:
            raise StaleTableError(
                f"{name} is older than its dimensions; stream to a new output"
            )

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether a batch has already been committed."""
        return self._notes()["batch"] >= batch_id

    def next_id(self) -> int:
        """Return the next available ``id_column`` value, which is greater than all stored ids."""
        return self._notes()["next_id"]

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append or upsert a batch. For upserts, the batch must have at most one row per key."""
        batch_df = batch_df.to(StructType.fromDDL(self._schema))
        notes = self._notes() | {"batch": batch_id}
        if not self._key:
            self._stored.append(batch_df, notes)
            return
        updates_df = materialize(batch_df)
        if self._id_column:
            next_id_expr = greatest(F.max(self._id_column) + 1, lit(notes["next_id"]))
            notes["next_id"] = updates_df.agg(next_id_expr).first()[0]
        unchanged_df = null_safe_join(
            self._buckets_of(updates_df), updates_df, self._key, "anti"
        )
        merged_df = updates_df.union(unchanged_df).repartition(
            notes["buckets"], *self._key
        )
        self._stored.replace_partitions(merged_df, self._bucket(), notes)
        discard(updates_df)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the table, or only the rows whose key appears in ``matching``."""
        if matching is None:
            return self._stored.read() if self._stored.current() else self._empty()
        keys_df = matching.select(*self._key).distinct()
        return null_safe_join(self._buckets_of(matching), keys_df, self._key, "semi")

    def _buckets_of(self, df: DataFrame) -> DataFrame:
        if self._stored.current() is None:
            return self._empty()
        affected_buckets = df.select(self._bucket()).distinct().collect()
        return self._stored.read_partitions(row[0] for row in affected_buckets)

    def _bucket(self) -> Column:
        return pmod(F.hash(*self._key), lit(self._notes()["buckets"]))

    def _empty(self) -> DataFrame:
        return create_literal_table(self._stored.spark, [], self._schema)

    def _notes(self) -> dict:
        commit = self._stored.current()
        return commit.notes if commit else self._first_notes
