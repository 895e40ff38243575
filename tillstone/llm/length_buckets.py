"""Length-bucketed training batches that minimize padding for a fixed number of batch shapes.

Every sequence is padded to its bucket's upper boundary. The boundaries are chosen by dynamic programming
over the sequence length histogram, and each bucket is split into batches that fit a token budget.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstone.llm.batches import Columns, to_list_array, map_slices, make_text_udf
from tillstone.llm.tokenizer import Tokenizer
from tillstone.llm.words import concat_ranges, to_utf8_buffers
from tillstone.operators.ordering import sum_before
from tillstone.sources.scratch import materialize

MAX_LENGTH = 2_048
BUCKETS = 16
BATCH_TOKENS = 65_536

# The tokenizer encodes each distinct word once per slice, so larger slices are more efficient.
_SLICE_BYTES = 2**22


def pack_into_buckets(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Tokenize each ``text``, split it into sequences of at most ``max_length`` tokens, and assign them to batches.

    Returns one row per sequence: ``doc_id``, ``piece`` (zero-based index within the document), ``n_tokens``,
    the bucket's ``padded_length``, ``batch_id``, ``slot`` (index within the batch) and ``token_ids``. Batch ids
    are consecutive from 0. A batch holds at most ``batch_tokens`` tokens, including padding, and only the last
    batch of a bucket can be partial. Within a bucket, sequences are shuffled by a content hash.

    The end-of-text token is appended to every text, so a null or empty text yields a one-token sequence.
    Duplicate rows and null ids are packed like any other row. Empty input returns an empty result.
    """
    if not 0 < max_length <= batch_tokens or buckets < 1:
        raise ValueError(
            "need at least one bucket, and a batch that holds the longest sequence"
        )
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    schema = "doc_id bigint, piece int, n_tokens int, tokens binary"
    split_fn = partial(
        _split_into_sequences, tokenizer=tokenizer, max_length=max_length
    )
    sequences = materialize(map_slices(texts, split_fn, schema, _SLICE_BYTES))

    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = compute_bucket_boundaries(histogram, buckets) or [max_length]
    padded_length = F.array_min(
        F.filter(F.lit(boundaries), lambda boundary: boundary >= F.col("n_tokens"))
    )
    positioned = _assign_bucket_positions(
        sequences.withColumn("padded_length", padded_length)
    )

    bucket_sizes = np.bincount(
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
        len(boundaries),
    ).astype(int)
    batch_counts = -(-bucket_sizes // (batch_tokens // np.array(boundaries)))
    batch_offsets = F.map_from_arrays(
        F.lit(boundaries), F.lit((np.cumsum(batch_counts) - batch_counts).tolist())
    )
    rows_per_batch = f"({batch_tokens} DIV padded_length)"
    id_type = tokenizer.id_type
    unpack_udf = make_text_udf(
        lambda packed: _unpack_token_ids(packed, id_type), "ids array<int>"
    )
    return positioned.select(
        "doc_id",
        "piece",
        "n_tokens",
        "padded_length",
        (
            batch_offsets[F.col("padded_length")]
            + F.expr(f"place DIV {rows_per_batch}")
        ).alias("batch_id"),
        F.expr(f"int(place % {rows_per_batch}) AS slot"),
        unpack_udf("tokens").ids.alias("token_ids"),
    )


def build_padded_batches(packed: DataFrame, padding_id: int) -> DataFrame:
    """Return one row per ``pack_into_buckets`` batch: ``doc_ids``, unpadded ``lengths`` and an ``input_ids`` matrix."""
    padded_ids = F.concat(
        "token_ids",
        F.array_repeat(F.lit(padding_id), F.col("padded_length") - F.col("n_tokens")),
    )
    rows = F.sort_array(
        F.collect_list(F.struct("slot", "doc_id", "n_tokens", padded_ids.alias("ids")))
    )
    batches = packed.groupBy("batch_id").agg(rows.alias("rows"))
    return batches.selectExpr(
        "batch_id",
        "rows.doc_id AS doc_ids",
        "rows.n_tokens AS lengths",
        "rows.ids AS input_ids",
    )


def compute_bucket_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending upper boundaries that minimize padding for a length histogram.

    ``cost[j]`` is the minimum padded token count for the j shortest lengths with the buckets so far. The optimal
    start of the last bucket is non-decreasing in j, so divide and conquer adds each bucket in O(n log n).
    """
    lengths = np.array([0, *sorted(histogram)])
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths[1:])])
    cost = lengths * cum_counts
    starts = [np.zeros(len(lengths), int)]
    for _ in range(min(buckets, len(histogram)) - 1):
        prev_cost = cost.copy()
        start = np.zeros(len(lengths), int)
        stack = [(1, len(lengths), 0, len(lengths))]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low < high:
                end = (low + high) // 2
                candidates = slice(min_start, min(max_start + 1, end))
                costs = prev_cost[candidates] + lengths[end] * (
                    cum_counts[end] - cum_counts[candidates]
                )
                start[end], cost[end] = min_start + costs.argmin(), costs.min()
                stack += [
                    (low, end, min_start, start[end]),
                    (end + 1, high, start[end], max_start),
                ]
        starts.append(start)

    boundaries, end = [], len(histogram)
    while end:
        boundaries.append(int(lengths[end]))
        end = starts.pop()[end]
    return boundaries[::-1]


def _split_into_sequences(
    rows: pa.RecordBatch, tokenizer: Tokenizer, max_length: int
) -> Columns:
    ids, token_counts = tokenizer.encode(rows["text"])
    piece_counts = -(-token_counts // max_length)
    row_idx = np.repeat(np.arange(len(rows)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(token_counts[row_idx] - piece_idx * max_length, max_length)
    tokens = [part.tobytes() for part in np.split(ids, np.cumsum(lengths)[:-1])]
    return {
        "doc_id": rows["doc_id"].take(row_idx),
        "piece": piece_idx,
        "n_tokens": lengths,
        "tokens": tokens,
    }


def _unpack_token_ids(packed: pa.Array, id_type: np.dtype) -> Columns:
    data, offsets = to_utf8_buffers(packed)
    return {
        "ids": to_list_array(
            data.view(id_type).astype(np.int32), np.diff(offsets) // id_type.itemsize
        )
    }


def _assign_bucket_positions(sequences: DataFrame) -> DataFrame:
    """Add ``place``, each sequence's zero-based position within its bucket in hash order.

    One bucket may hold most of the corpus. To avoid skew, rows are numbered within hash ranges, one per
    shuffle partition, and then offset by the row count of the preceding ranges.
    """
    num_shards = int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed = sequences.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("doc_id", "piece", "tokens"), 1)
    )
    hashed = hashed.withColumn("shard", F.expr(f"draw DIV {(2**63 - 1) // num_shards}"))
    shard_offset = sum_before(
        "count", Window.partitionBy("padded_length").orderBy("shard")
    )
    offsets = (
        hashed.groupBy("padded_length", "shard")
        .count()
        .withColumn("earlier", shard_offset)
    )
    index_in_shard = (
        F.row_number().over(
            Window.partitionBy("padded_length", "shard").orderBy("draw")
        )
        - 1
    )
    numbered = hashed.withColumn("within", index_in_shard).join(
        offsets, ["padded_length", "shard"]
    )
    return numbered.withColumn("place", F.col("earlier") + F.col("within"))
