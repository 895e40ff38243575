"""Deduplication ledgers that track ingested rows so a job processes each row exactly once.

Duplicates can arrive at any time, and there are far too many keys for a state store on executor disks.
A ledger stores each load as a sorted Parquet folder on shared storage. Tiered compaction merges every
sixteen folders at one level into a single folder at the next, so the folder count grows logarithmically
with the number of loads, and the load number alone determines which folders hold the preceding loads.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillstone.operators.joins import prefilter_by_key_ranges
from tillstone.operators.receipts.lines import deduplicate_lines, deduplicate_new_lines
from tillstone.sources.catalog import Schema
from tillstone.sources.files import write_and_read
from tillstone.sources.tables import RECEIPT_LINES

FOLDERS_PER_MERGE = 16


@dataclass(frozen=True)
class DeduplicationResult:
    """A load's new rows (``fresh``) and a superset of the prior rows sharing a lookup key with the load (``earlier``)."""

    fresh: DataFrame
    earlier: DataFrame


@dataclass(frozen=True)
class Ledger:
    """A ledger of rows identified by ``key``. The first key column is the integer lookup key."""

    name: str
    key: Sequence[str]

    def admit(self, schema: Schema, rows: DataFrame, load: int) -> DeduplicationResult:
        """Record rows not seen in any previous load. Loads are numbered from 0, and the latest can be retried."""
        if load == 0:
            new_rows = self._record(schema, self._unique(rows), load)
            return DeduplicationResult(new_rows, new_rows.limit(0))
        rows = schema.stage(f"{self.name}.arrived", rows)
        history = self.read(schema, rows.schema, load)
        prior_rows = schema.stage(
            f"{self.name}.earlier", prefilter_by_key_ranges(history, rows, self.key[0])
        )
        return DeduplicationResult(
            self._record(schema, self._unseen(rows, prior_rows), load), prior_rows
        )

    def read(self, schema: Schema, columns: StructType, num_loads: int) -> DataFrame:
        """Read the given columns of all rows recorded by the first ``num_loads`` loads."""
        return schema.spark.read.schema(columns).parquet(
            *self._folders(schema, num_loads)
        )

    def _unique(self, rows: DataFrame) -> DataFrame:
        return rows.dropDuplicates(list(self.key))

    def _unseen(self, rows: DataFrame, prior_rows: DataFrame) -> DataFrame:
        return self._unique(rows).join(prior_rows, list(self.key), "left_anti")

    def _record(self, schema: Schema, rows: DataFrame, load: int) -> DataFrame:
        lookup_col = self.key[0]
        load_path = self._folder(schema, 1, load % FOLDERS_PER_MERGE)
        recorded = write_and_read(
            rows.sortWithinPartitions(lookup_col), load_path, schema.spark
        )
        current_paths = {load_path, *self._folders(schema, load)}
        target_paths = set(self._folders(schema, load + 1))
        for compacted_path in target_paths - current_paths:
            rows_to_compact = schema.spark.read.schema(rows.schema).parquet(
                *current_paths - target_paths
            )
            rows_to_compact.repartitionByRange(*self.key).sortWithinPartitions(
                lookup_col
            ).write.parquet(compacted_path, mode="overwrite")
        return recorded

    def _folders(self, schema: Schema, num_loads: int) -> list[str]:
        """Return the folders holding the first ``num_loads`` loads. Any others are stale and get overwritten."""
        sizes = (FOLDERS_PER_MERGE**level for level in range(num_loads.bit_length()))
        return [
            self._folder(schema, size, slot)
            for size in sizes
            for slot in range(num_loads // size % FOLDERS_PER_MERGE)
        ]

    def _folder(self, schema: Schema, size: int, slot: int) -> str:
        return schema.folder.path(f"_ledgers/{self.name}/{size}_loads/{slot}")


@dataclass(frozen=True)
class LineLedger(Ledger):
    """A ledger of ``deduplicate_lines`` output for counting receipts per ``group`` without double counting."""

    key: Sequence[str] = RECEIPT_LINES.key
    group: Sequence[str] = ()

    def _unique(self, rows: DataFrame) -> DataFrame:
        return deduplicate_lines(
            rows, self.group, rows.drop(*self.key, *self.group).columns
        )

    def _unseen(self, rows: DataFrame, prior_rows: DataFrame) -> DataFrame:
        return deduplicate_new_lines(rows, prior_rows, self.group)
