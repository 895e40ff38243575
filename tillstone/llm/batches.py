"""Running NumPy over texts inside tasks, a slice at a time.

A slice holds about ``SLICE_BYTES`` of text plus at most one longer text, which is never cut. So a
task's memory follows its longest text and not the size of its partition.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstone.session import register_pickle_by_value

SLICE_BYTES = 2**21

Columns = Mapping[str, object]


def split_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut a sequence into runs whose ``sizes``, but for the last of each run, add up to less than ``budget``."""
    slots = (np.cumsum(sizes, dtype=np.int64) - sizes) // budget
    firsts = np.flatnonzero(np.diff(slots, prepend=-1)).tolist()
    return (slice(*ends) for ends in pairwise([*firsts, len(sizes)]))


def make_text_udf(work: Callable[..., Columns], fields: str) -> Callable[..., Column]:
    """A column function that gives a struct of ``fields`` for each text.

    ``work`` gets a slice of the texts, and of any further arguments, and returns one array per field.
    """
    register_pickle_by_value()
    struct = StructType.fromDDL(fields)
    schema = to_arrow_schema(struct)

    def apply(*columns: pa.Array) -> pa.Array:
        parts = (
            work(*(column[rows] for column in columns))
            for rows in _slice_by_bytes(columns[0], SLICE_BYTES)
        )
        return pa.concat_arrays(
            [pa.record_batch(dict(part), schema).to_struct_array() for part in parts]
        )

    return F.arrow_udf(apply, struct)


def map_slices(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    columns: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Turn each slice of rows that have a ``text`` into any number of rows with the given ``columns``."""
    register_pickle_by_value()
    struct = StructType.fromDDL(columns)
    schema = to_arrow_schema(struct)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slice_by_bytes(batch["text"], slice_bytes):
                yield pa.record_batch(dict(work(batch[part])), schema)

    return rows.mapInArrow(apply, struct)


def to_list_array(values: object, lengths: np.ndarray) -> pa.Array:
    """One list per length, filled with consecutive ``values``."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def _slice_by_bytes(texts: pa.Array, budget: int) -> Iterator[slice]:
    return split_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), budget)
