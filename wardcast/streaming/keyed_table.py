"""A Parquet table for streaming upserts whose cost scales with batch size, not table size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardcast.sources.outputs import write_table
from wardcast.sources.storage import children, is_complete, get_size_bytes

SNAPSHOT = "snapshot"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one directory per batch and periodic compaction.

    Compaction skips the oldest directories as long as each is larger than all newer ones combined.
    A row is thus rewritten only when its directory doubles in size, and small updates do not
    rewrite a large table. Directories are named ``<last batch>.<first batch>``, or
    ``<last batch>.snapshot`` if they cover every batch up to that one.

    ``merge`` must reduce rows to one per key and give the same result whether applied all at once
    or incrementally. A directory is visible only once fully written, so a batch replayed after a
    restart is stored exactly once. Directories superseded by compaction are never read again.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    batches_per_snapshot: int = 20

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch idempotently; intended for ``foreachBatch``."""
        active_dirs = self._current_names()
        padded_id = f"{batch_id:012d}"
        if active_dirs and active_dirs[0] > padded_id:
            # A replayed batch must still run, or a stateful stream would not commit its state.
            updates_df.write.format("noop").mode("overwrite").save()
            return
        dirs_to_compact = (
            self._worth_merging(active_dirs)
            if batch_id % self.batches_per_snapshot == 0
            else []
        )
        if dirs_to_compact:
            updates_df = updates_df.unionByName(self._stored(dirs_to_compact))
            first_batch = dirs_to_compact[-1].split(".")[1]
        else:
            first_batch = padded_id if active_dirs else SNAPSHOT
        write_table(self.merge(updates_df), self.folder, f"{padded_id}.{first_batch}")

    def read(self) -> DataFrame:
        """Return the table's current rows, one per key."""
        active_dirs = self._current_names()
        return (
            self._stored(active_dirs)
            if len(active_dirs) == 1
            else self.merge(self._stored(active_dirs))
        )

    def _current_names(self) -> list[str]:
        """List the active directories, newest first; together they cover each batch once."""
        active_dirs, first_covered_batch = [], SNAPSHOT
        for name in reversed(children(self.spark, self.folder)):
            if name < first_covered_batch and is_complete(
                self.spark, f"{self.folder}/{name}"
            ):
                active_dirs.append(name)
                first_covered_batch = name.split(".")[1]
                if first_covered_batch == SNAPSHOT:
                    break
        return active_dirs

    def _worth_merging(self, dir_names: list[str]) -> list[str]:
        """Select the directories to compact.

        They run from the newest through the oldest that is no larger than all newer ones combined.
        """
        sizes = [
            get_size_bytes(self.spark, f"{self.folder}/{name}") for name in dir_names
        ]
        newer_totals = accumulate(sizes, initial=0)
        cutoffs = [
            i + 1
            for i, (size, newer_total) in enumerate(zip(sizes, newer_totals))
            if size <= newer_total
        ]
        return dir_names[: max(cutoffs, default=0)]

    def _stored(self, dir_names: list[str]) -> DataFrame:
        paths = [f"{self.folder}/{name}" for name in dir_names]
        return self.spark.read.schema(self.schema).parquet(*paths)
