"""Reporting stage 3: generate model insights from chain-wide and per-store metrics."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.functions.json_fields import to_json_object
from tillstone.operators.dashboard.bundle import SECTIONS, analysis_bundle
from tillstone.operators.insights.model_calls import (
    DEFAULT_RETRY_POLICY,
    RetryPolicy,
    ask,
)
from tillstone.operators.insights.prompts import (
    build_analyst_prompt,
    store_insight_prompts,
)
from tillstone.operators.ordering import position, with_window_measures
from tillstone.plans.analysis import EXECUTIVE_SUMMARY
from tillstone.plans.model_batch import answer_prompts
from tillstone.sources.catalog import Schema
from tillstone.sources.models import Model
from tillstone.sources.tables import INSIGHT_LOG, MEMBERS, SALES

log = logging.getLogger(__name__)

BUNDLE_NAME = "analysis_bundle.json"


class ModelCallError(RuntimeError):
    """Raised when a model call fails or returns an empty response."""


def read_insight_log(schema: Schema) -> DataFrame:
    """Read the insight log, or return an empty DataFrame if the table does not exist yet."""
    return (
        schema.read(INSIGHT_LOG.name)
        if schema.has(INSIGHT_LOG.name)
        else INSIGHT_LOG.empty(schema.spark)
    )


def build_bundle_from_saved_summaries(schema: Schema) -> DataFrame:
    """Build the analysis bundle from the summary tables saved by the analysis stage."""
    table_names = {
        EXECUTIVE_SUMMARY,
        *(section.summary for section in SECTIONS.values()),
    }
    return analysis_bundle({name: schema.read(name) for name in table_names})


def write_bundle(bundle: DataFrame, folder: str) -> None:
    """Write the bundle as a single JSON document, overwriting any existing one."""
    bundle.write.json(
        f"{folder}/{BUNDLE_NAME}", mode="overwrite", ignoreNullFields=False
    )


def add_chain_insight(
    schema: Schema,
    model: Model,
    as_of: date,
    retry_policy: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> DataFrame:
    """Generate a chain-wide insight from the saved summaries, append it to the log, and return the entry.

    Idempotent: the call and the append are skipped if the log has an entry for the same model, date and metrics.
    """
    json_expr = to_json_object("*")
    analysis_json, prompt = (
        build_bundle_from_saved_summaries(schema)
        .select(
            json_expr, build_analyst_prompt("a chain of warehouse clubs", json_expr)
        )
        .first()
    )
    entry_key = {
        "store_id": None,
        "report_date": str(as_of),
        "model_used": model.name,
        "analysis_data_json": analysis_json,
    }

    def find_matching_entry() -> DataFrame:
        entries = read_insight_log(schema)
        for name, value in entry_key.items():
            entries = entries.filter(F.col(name).eqNullSafe(value))
        return entries

    if find_matching_entry().isEmpty():
        result = ask(model, prompt, retry_policy)
        if not result.response:
            raise ModelCallError(
                f"{model.name} gave no commentary: {result.error_type or 'an empty answer'}"
            )
        entry_cols = {
            name: F.lit(value)
            for name, value in {**entry_key, "insights": result.response}.items()
        }
        _append_entries(
            schema,
            schema.spark.range(1, numPartitions=1).withColumns(entry_cols),
            F.lit(1),
        )
    return find_matching_entry()


def add_store_insights(
    schema: Schema,
    stores: DataFrame,
    model: Model,
    as_of: date,
    retry_policy: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> DataFrame:
    """Generate an insight per store, append the responses to the log, and return every store's call result.

    Results are saved incrementally per report date. Failed calls are returned but not added to the log.
    A rerun sends only prompts that this model has not answered, so a different model or changed metrics
    trigger new calls. Responses already in the log are not appended again.
    """
    prompts = store_insight_prompts(
        stores, schema.read(SALES.name), schema.read(MEMBERS.name), as_of
    )
    requests = prompts.select(
        "store_id",
        F.lit(str(as_of)).alias("report_date"),
        F.lit(model.name).alias("model_used"),
        to_json_object(*prompts.drop("prompt").columns).alias("analysis_data_json"),
        "prompt",
    ).withColumn(
        "call_key", F.sha2(to_json_object("store_id", "model_used", "prompt"), 256)
    )
    requests = schema.stage("store_prompts", requests)
    results_table = f"store_insight_calls_{as_of:%Y%m%d}"
    if schema.has(results_table):
        schema.replace(
            results_table, schema.read(results_table).filter("error_type IS NULL")
        )
    results = answer_prompts(
        schema, results_table, requests, "call_key", model, retry_policy
    ).join(requests, "call_key", "left_semi")
    results = results.drop("call_key").withColumnRenamed("response", "insights")

    existing_entries = read_insight_log(schema).filter(
        F.col("report_date") == str(as_of)
    )
    join_keys = ["store_id", "model_used", "analysis_data_json"]
    new_entries = results.filter("insights <> ''").join(
        existing_entries, join_keys, "left_anti"
    )
    _append_entries(
        schema,
        with_window_measures(new_entries, ["store_id"], like=results, place=position()),
        F.col("place"),
    )
    return results


def _append_entries(schema: Schema, entries: DataFrame, id_offset: Column) -> None:
    """Append entries with the current timestamp, assigning each the log's maximum ID plus its ``id_offset``."""
    existing_entries = read_insight_log(schema)
    max_id = existing_entries.agg(F.zeroifnull(F.max("insight_id"))).first()[0]
    new_entries = entries.withColumns(
        {"insight_id": id_offset + max_id, "generated_at": F.localtimestamp()}
    )
    schema.append(INSIGHT_LOG.name, new_entries.to(existing_entries.schema))
    log.info("appended to %s after entry %d", INSIGHT_LOG.name, max_id)
