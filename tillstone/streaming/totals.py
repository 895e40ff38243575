"""Tables of running totals, into which a stream upserts each batch exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.operators.joins import null_safe_join
from tillstone.sources.catalog import Schema

LAST_BATCH, PART = "last_batch", "part"


@dataclass(frozen=True)
class RunningTotals:
    """An incrementally aggregated ``table`` with one row per ``key``.

    ``aggregates`` must support re-aggregating their own output, as sums do.

    ``part`` is a SQL expression over the key with bounded cardinality, such as a month or a hash
    bucket. The table is partitioned by it, and only the partitions that change are rewritten.
    """

    table: str
    key: Sequence[str]
    aggregates: Callable[[], Sequence[Column]]
    part: str = "0"

    def add(self, schema: Schema, batch_df: DataFrame, batch_id: int) -> None:
        """Aggregate ``batch_df`` by key and upsert the result into the running totals.

        Each row records the last batch ID applied to it, so replaying a batch is idempotent.
        """
        changes = self._totalled(
            batch_df.withColumn(LAST_BATCH, F.lit(batch_id).cast("bigint"))
        )
        if not schema.has(self.table):
            schema.replace(self.table, changes, partition_by=self._partition)
            return
        changes = schema.stage(self.table, changes)
        if changes.isEmpty():
            return

        def merge_changes(existing_df: DataFrame) -> DataFrame:
            up_to_date_keys = existing_df.filter(F.col(LAST_BATCH) >= batch_id).select(
                *self.key
            )
            return self._totalled(
                existing_df.unionByName(
                    null_safe_join(changes, up_to_date_keys, self.key, "left_anti")
                )
            )

        partition_filter = F.col(self._partition).isin(
            [row[0] for row in changes.select(self._partition).distinct().collect()]
        )
        schema.replace_partitions(
            self.table,
            lambda existing_df: merge_changes(existing_df.filter(partition_filter)),
        )

    @property
    def _partition(self) -> str:
        return self.part if self.part in self.key else PART

    def _totalled(self, df: DataFrame) -> DataFrame:
        totals = df.groupBy(*self.key).agg(
            *self.aggregates(), F.max(LAST_BATCH).alias(LAST_BATCH)
        )
        return totals.withColumn(self._partition, F.expr(self.part))
