"""Plain Parquet tables with crash-safe incremental appends and upserts.

Each batch writes its own partition, followed by a commit marker. Readers ignore uncommitted
partitions, and a retry overwrites them. A table supports only one writer at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from transitloom.functions.barriers import with_partitioning_barrier
from transitloom.session import run_concurrently
from transitloom.sources import storage


@dataclass(frozen=True)
class BatchTable:
    """An append-only table, partitioned by a 1-based batch number."""

    spark: SparkSession
    path: str
    schema: str
    batch_column: str = "batch_no"

    def last_batch(self) -> int:
        """Return the latest committed batch number, or 0 if the table does not exist yet."""
        return storage.count_numbered_entries(
            self.spark, storage.join_path(self.path, "_finished")
        )

    def read(self, batches: range | None = None) -> DataFrame:
        """Read the given batches (default: all committed), including the batch number column."""
        if batches is None:
            batches = range(1, self.last_batch() + 1)
        schema = f"{self.schema}, {self.batch_column} int"
        if not batches:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._partition, batches))

    def write(self, df: DataFrame, batch_no: int) -> None:
        """Write and commit ``df`` as batch ``batch_no``. The write is idempotent."""
        self.stage(df, batch_no)
        self.finish(batch_no)

    def stage(self, df: DataFrame, batch_no: int) -> None:
        """Write a batch without committing it."""
        if batch_no > self.last_batch() + 1:
            raise ValueError(f"{self.path} lacks the batches before number {batch_no}.")
        df.write.parquet(self._partition(batch_no), mode="overwrite")

    def finish(self, batch_no: int) -> None:
        """Commit a staged batch, making it visible to readers."""
        storage.create_marker_file(
            self.spark, storage.join_path(self.path, "_finished", str(batch_no))
        )

    def _partition(self, batch_no: int) -> str:
        return storage.join_path(self.path, f"{self.batch_column}={batch_no}")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which all rows for a key are replaced atomically.

    A commit writes only the new rows and one version record (*stamp*) per replaced key, so its cost
    scales with the size of the change. Every ``rewrite_every``-th commit compacts the table by
    rewriting it in full, after which earlier partitions are never read again.

    Attributes:
        schema: the DDL schema of the data rows.
        stamp_schema: the DDL schema of the key columns and any columns describing a key's version.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    stamp_schema: str
    rewrite_every: int = 24

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._live_batches())

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows that is unaffected by later commits."""
        return self._current(self._rows)

    def stamps(self) -> DataFrame:
        """Return the latest stamp of every key ever replaced, including keys with no rows."""
        return self._current(self._stamps)

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from the matching columns of ``df``, unless it already exists."""
        if not self.exists():
            self.replace(self.stamps(), df.select(self.read().columns))

    def replace(self, stamps: DataFrame, df: DataFrame) -> None:
        """Overwrite each key in ``stamps`` with its rows in ``df``, which may be none."""
        batch_no = self._stamps.last_batch() + 1
        if self._base_of(batch_no) == batch_no:
            df = self.read().join(stamps, list(self.key), "anti").unionByName(df)
            stamps = (
                self.stamps().join(stamps, list(self.key), "anti").unionByName(stamps)
            )
        write_rows = partial(self._rows.write, df, batch_no)
        run_concurrently(
            self.spark, [write_rows, partial(self._stamps.stage, stamps, batch_no)]
        )
        # Readers only see batches committed to the stamps table, so this marker commits both writes.
        self._stamps.finish(batch_no)

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` by key. Requires a stamp schema that contains only the key columns."""
        self.replace(df.select(*self.key).distinct(), df)

    @property
    def _rows(self) -> BatchTable:
        return BatchTable(self.spark, storage.join_path(self.path, "rows"), self.schema)

    @property
    def _stamps(self) -> BatchTable:
        return BatchTable(
            self.spark, storage.join_path(self.path, "stamps"), self.stamp_schema
        )

    def _base_of(self, batch_no: int) -> int:
        return batch_no - (batch_no - 1) % self.rewrite_every

    def _live_batches(self) -> range:
        last_batch_no = self._stamps.last_batch()
        return (
            range(self._base_of(last_batch_no), last_batch_no + 1)
            if last_batch_no
            else range(0)
        )

    def _current(self, table: BatchTable) -> DataFrame:
        live_batches = self._live_batches()
        stored = table.read(live_batches).alias("stored")
        updates = self._stamps.read(live_batches[1:]).alias("later")
        key_conditions = [
            col(f"stored.{name}") == col(f"later.{name}") for name in self.key
        ]
        superseded = [*key_conditions, col("stored.batch_no") < col("later.batch_no")]
        return with_partitioning_barrier(
            stored.join(updates, superseded, "anti").drop("batch_no")
        )
