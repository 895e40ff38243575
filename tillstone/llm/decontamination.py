"""Measure benchmark contamination of training documents using phrase search over a positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstone.llm.inverted_index import (
    build_index,
    find_phrases,
    get_indexed_documents,
)
from tillstone.operators.joins import broadcast_if_small
from tillstone.sources.folders import Folder
from tillstone.sources.scratch import materialize, get_shared_folder

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5


def compute_index_overlap(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Compute each indexed document's overlap with a benchmark that has ``item_id`` and ``text`` columns.

    ``n_hit`` counts the words, out of ``n_words``, covered by a match of any item's window (see
    ``find_phrases``), and ``item_ids`` lists those items, sorted as strings. A document is
    ``contaminated`` if at least one word, and at least ``percent`` percent of its words, are matched.

    Returns one row per indexed row, including duplicates and null ids; null or empty text is clean.
    Duplicate items count once. An item with a null id adds to ``n_hit`` but is not listed. With an empty
    benchmark, every document is clean.
    """
    preceding_rows = (
        Window.partitionBy("row_key")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_rows)), F.lit(0)
    )
    hits = (
        find_phrases(index, benchmark, window, slop)
        .withColumn("newly_hit", new_hit_count)
        .groupBy("row_key")
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        get_indexed_documents(index)
        .join(hits, "row_key", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "zeroifnull(n_hit) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
        )
        .withColumn(
            "contaminated", F.expr(f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words")
        )
    )


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Run ``compute_index_overlap`` on a temporary index built from the ``doc_id`` and ``text`` of ``docs``."""
    spark = docs.sparkSession
    with Folder(spark, get_shared_folder(spark)).temporary("index") as folder:
        return materialize(
            compute_index_overlap(
                build_index(docs, folder.path("segments")), benchmark, **options
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Filter out contaminated documents, preserving all columns.

    Rows are keyed by id and text, so a clean text is kept even if it shares its id (or a null id) with a
    contaminated one.
    """
    # Index by a 64-bit hash of id and text. A collision could drop a clean row but never keep a contaminated one.
    row_hash = F.xxhash64(docs["doc_id"], docs["text"])
    overlap = compute_benchmark_overlap(
        docs.select(row_hash.alias("doc_id"), "text"), benchmark, **options
    )
    contaminated_keys = broadcast_if_small(
        overlap.filter("contaminated").select("doc_id").distinct()
    )
    return docs.join(
        contaminated_keys, row_hash == contaminated_keys["doc_id"], "left_anti"
    )
