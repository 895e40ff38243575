"""Queries that apply the corpus operators to a folder of tables, with digests for comparing runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.llm.decontamination import compute_benchmark_overlap
from tillstone.llm.language_id import fit_language_model
from tillstone.llm.length_buckets import pack_into_buckets
from tillstone.llm.line_quality import fit_quality_model, build_spliced_examples
from tillstone.llm.main_text import fit_extraction_model, label_from_article_tags
from tillstone.llm.near_duplicates import find_near_duplicate_groups
from tillstone.llm.odd_sketches import SimilarityConfig
from tillstone.llm.repeated_passages import remove_repeated_passages
from tillstone.llm.secret_scan import (
    PATTERN_KINDS,
    fit_secret_scanner,
    generate_training_samples,
)
from tillstone.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from tillstone.llm.tokenizer import Tokenizer
from tillstone.llm.toxicity import fit_toxicity_model
from tillstone.llm.training import in_fold


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching benchmark items."""
    return compute_benchmark_overlap(
        DOCUMENTS.read(spark, folder), BENCHMARK.read(spark, folder)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = DOCUMENTS.read(spark, folder)
    held_out = in_fold(4, 2)
    model = fit_language_model(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), model.identify("text").alias("language")
    )
    return predictions.select("doc_id", "held_out", "language.*")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text with a model trained on pages that have a single ``article`` element."""
    pages = PAGES.read(spark, folder)
    model = fit_extraction_model(label_from_article_tags(pages))
    extracted = pages.select("page_id", "url", model.extract("html").alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all but the first occurrence of each 20-word passage; return word counts and the remaining text's digest."""
    normalized_text = F.trim(
        F.regexp_replace(F.translate("text", "\t\n\v\f\r", "     "), "  +", " ")
    )
    kept_sha256 = F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias(
        "kept_sha256"
    )
    return remove_repeated_passages(DOCUMENTS.read(spark, folder)).select(
        "doc_id", "n_words", "n_removed", kept_sha256
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the spans of passwords, keys and other random-looking strings in each document."""
    docs = DOCUMENTS.read(spark, folder)
    scanner = fit_secret_scanner(generate_training_samples(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return docs.select("doc_id", scanner.spans("text").alias("spans")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's repetition metrics and content share, and whether it passes the quality filter."""
    docs = DOCUMENTS.read(spark, folder)
    model = fit_quality_model(build_spliced_examples(docs, LABELS.read(spark, folder)))
    return docs.select("doc_id", model.assess("text").alias("quality")).select(
        "doc_id", "quality.*"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a fifth of the labels from training."""
    docs = DOCUMENTS.read(spark, folder)
    held_out = in_fold(5, 0)
    model = fit_toxicity_model(docs, LABELS.read(spark, folder).filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def bucketed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize documents into sequences, and assign each a length bucket and a slot in a training batch."""
    return pack_into_buckets(DOCUMENTS.read(spark, folder), Tokenizer())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates at 80% Jaccard similarity on four-word shingles, and flag the document to keep."""
    return find_near_duplicate_groups(
        DOCUMENTS.read(spark, folder), SimilarityConfig(shingle_words=4)
    ).drop("digest")
