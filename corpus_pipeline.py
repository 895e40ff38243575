"""From raw documents to training batches: filter, deduplicate, decontaminate, redact and pack.

Each stage's output is materialized to Parquet, so losing an executor recomputes at most part of one stage. Every
stage reads only the columns of the documents table, and all but the last return that same schema. All stages accept
empty input. See the underlying operators for how nulls, ties and duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.llm.decontamination import drop_contaminated
from tillstone.llm.length_buckets import pack_into_buckets
from tillstone.llm.near_duplicates import drop_near_duplicates
from tillstone.llm.secret_scan import fit_secret_scanner, generate_training_samples
from tillstone.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tillstone.llm.tokenizer import Tokenizer
from tillstone.llm.toxicity import drop_toxic, fit_toxicity_model
from tillstone.session import build_session
from tillstone.sources.scratch import (
    make_scratch_path,
    materialize_to_parquet,
    working_tables,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Null and empty texts are kept."""
    model = fit_toxicity_model(
        DOCUMENTS.read(spark, sf_dir), LABELS.read(spark, sf_dir)
    )
    return drop_toxic(docs.select(*DOCUMENTS.columns), model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of five-word shingles, keeping the lowest ID. Texts without words are kept."""
    return drop_near_duplicates(docs.select(*DOCUMENTS.columns))


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% word overlap with the benchmark in ``sf_dir``. Texts without words are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENTS.columns), BENCHMARK.read(spark, sf_dir)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    scanner = fit_secret_scanner(generate_training_samples(docs))
    redacted_df = docs.select(*DOCUMENTS.columns).withColumn(
        "text", scanner.redact("text")
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into sequences and assign them to length-bucketed batches."""
    return pack_into_buckets(docs, Tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and write to ``output_path`` (a scratch path by default)."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = DOCUMENTS.read(spark, sf_dir)
    with working_tables(spark, "corpus") as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_to_parquet(
            final_stage(spark, docs, sf_dir),
            output_path or make_scratch_path(spark, "sequences"),
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents, labels and benchmark as NAME.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="new folder to write the packed sequences to, as Parquet",
    )
    options = parser.parse_args()
    run(build_session(), options.tables, options.output)
