"""Labelled buckets for numeric values, such as days since the last visit or membership tenure."""

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    """Consecutive buckets with inclusive upper bounds. The last bucket is unbounded and includes nulls."""

    limits: tuple[int, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.limits) + 1:
            raise ValueError(
                "bands need one label per limit, and one for the open band"
            )

    def labelled(self, *labels: str) -> "Bands":
        """Return a copy with the same limits and new labels."""
        return replace(self, labels=labels)

    def number(self, column: str) -> Column:
        """Return the 1-based bucket index of a column's value. Group by the index, then apply labels."""
        when_clauses = " ".join(
            f"WHEN {column} <= {limit} THEN {index}"
            for index, limit in enumerate(self.limits, 1)
        )
        return F.expr(f"CASE {when_clauses} ELSE {len(self.labels)} END")

    def label(self, index: Column | str) -> Column:
        """Return the label for a 1-based bucket index."""
        return F.elt(index, *map(F.lit, self.labels))
