"""Queries that run each job end to end on the tables in a read-only input folder.

Outputs are written to a new schema or folder under ``spark.checkpoint.dir``, and the result is read back
from there. To keep the outputs, call the underlying job with your own schema.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.business import DEFAULT_PERIOD, ReportPeriod
from tillstone.operators.agents.runs import OUTCOMES, Agent, with_logged_replies
from tillstone.operators.dashboard import bundle
from tillstone.operators.dashboard.charts import labelled_data_points
from tillstone.operators.dashboard.headlines import executive_summary
from tillstone.operators.frames import row_counts
from tillstone.operators.insights.model_calls import RetryPolicy
from tillstone.operators.uploads.records import MEMBER_LAYOUT, SALES_LAYOUT
from tillstone.plans import analysis, base_tables, insights, publishing, uploads
from tillstone.plans.base_tables import BASE_TABLES
from tillstone.plans.charts import write_chart_data
from tillstone.plans.full_run import ReportingRun
from tillstone.plans.member_refresh import refresh_members
from tillstone.plans.model_batch import answer_prompts, run_conversations, run_agents
from tillstone.plans.report import write_executive_report, write_store_reports
from tillstone.session import run_concurrently
from tillstone.sources.catalog import Schema
from tillstone.sources.models import (
    DEFAULT_SYSTEM_PROMPT,
    StubAnalystModel,
    StubConversationModel,
    StubBatchModel,
    StubReplayModel,
    Tool,
    get_analyst_model,
)
from tillstone.sources.scratch import materialize, make_scratch_path
from tillstone.sources.tables import (
    AGENT_MESSAGES,
    AGENT_REQUESTS,
    INSIGHT_LOG,
    MEMBER_UPLOAD,
    MEMBERS,
    RECEIPT_LINES,
    REPORT_DOCUMENTS,
    REPORT_FILES,
    SALES,
    SALES_UPLOAD,
    STORES,
)


def _schema_with_base_tables(spark: SparkSession, folder: str) -> Schema:
    return Schema.scratch(spark, "reporting").starting_from(folder, *BASE_TABLES)


def base_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales and member tables from receipt lines, and return their control totals."""
    schema = Schema.scratch(spark, "base_tables")
    return base_tables.build_base_tables(
        schema, RECEIPT_LINES.read(spark, folder), MEMBERS.read(spark, folder)
    )


def table_metadata_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log the base tables' row counts and columns, and return a one-row profile of their ranges and totals."""
    return base_tables.describe_schema(_schema_with_base_tables(spark, folder)).profile


def export_base_tables_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export both base tables as CSV for other tools, and return the members read back from the export."""
    schema = _schema_with_base_tables(spark, folder)
    return base_tables.export_base_tables(schema, make_scratch_path(spark, "export"))[
        MEMBERS.name
    ]


def load_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the uploaded sales files into a typed table, and return every line with its load status."""
    return uploads.load_uploads(
        Schema.scratch(spark, "intake"), SALES_UPLOAD.read(spark, folder), SALES_LAYOUT
    ).lines


def load_members_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the uploaded member files into a typed table, and return every line with its load status."""
    return uploads.load_uploads(
        Schema.scratch(spark, "intake"),
        MEMBER_UPLOAD.read(spark, folder),
        MEMBER_LAYOUT,
    ).lines


def merge_sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert uploaded corrections and new months into a copy of the sales table, and return the copy."""
    schema = Schema.scratch(spark, "merge").starting_from(folder, SALES)
    return uploads.merge_uploads(schema, SALES_UPLOAD.read(spark, folder), SALES_LAYOUT)


def merge_member_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert uploaded member records into a copy of the member table, and return the copy."""
    schema = Schema.scratch(spark, "merge").starting_from(folder, MEMBERS)
    return uploads.merge_uploads(
        schema, MEMBER_UPLOAD.read(spark, folder), MEMBER_LAYOUT
    )


def refresh_golden_view(spark: SparkSession, folder: str) -> DataFrame:
    """Apply new receipt lines to a copy of the member table, and return every member's lifetime metrics."""
    schema = Schema.scratch(spark, "refresh").starting_from(folder, MEMBERS)
    return refresh_members(schema, RECEIPT_LINES.read(spark, folder)).select(
        "customer_id",
        "lifetime_spend",
        "total_visits",
        "avg_basket_size",
        "last_visit_date",
        "new_visits",
    )


def executive_analysis_job(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Save the eight dashboard tables, and return the executive summary table."""
    saved_tables = analysis.run_executive_analysis(
        _schema_with_base_tables(spark, folder), period
    )
    return saved_tables[analysis.EXECUTIVE_SUMMARY].drop("report_generated_at")


def deep_dive_job(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Save nineteen sales and member analyses for analysts, and return their row counts."""
    saved_tables = analysis.run_deep_dive(
        _schema_with_base_tables(spark, folder), period
    )
    return row_counts(saved_tables).withColumnRenamed("name", "analysis")


def analysis_bundle(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Write the JSON bundle used as model input, and return the entries of its arrays."""
    summaries = analysis.build_dashboard_summaries(
        SALES.read(spark, folder), MEMBERS.read(spark, folder), period
    )
    jobs = {
        name: lambda build=build: materialize(build())
        for name, build in summaries.items()
    }
    summaries = run_concurrently(spark, jobs)
    insights.write_bundle(
        bundle.analysis_bundle(summaries), make_scratch_path(spark, "bundle")
    )
    return bundle.bundle_entries(summaries)


def executive_insights_job(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Append a chain-wide insight from the stub model to a copy of the insight log, and return the new entry."""
    schema = _schema_with_base_tables(spark, folder)
    setup_jobs = {
        "log": partial(
            schema.replace, INSIGHT_LOG.name, INSIGHT_LOG.read(spark, folder).distinct()
        ),
        "summaries": partial(analysis.run_executive_analysis, schema, period),
    }
    run_concurrently(spark, setup_jobs)
    entry = insights.add_chain_insight(schema, StubAnalystModel(), period.as_of)
    model_input = F.from_json(
        "analysis_data_json",
        "executive_summary struct<total_revenue double, total_customers bigint>",
    )
    return entry.withColumn("shown", model_input).select(
        "report_date",
        "model_used",
        "insights",
        "analysis_data_json",
        "shown.executive_summary.*",
        insights.read_insight_log(schema).agg(F.count("*")).scalar().alias("log_rows"),
    )


def live_store_insights(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Generate and log an insight for each store with the session's hosted model, and return each call's outcome.

    If no model is configured, fall back to the stub model's placeholders, identified as such in ``model_used``.
    """
    schema = _schema_with_base_tables(spark, folder).starting_from(folder, INSIGHT_LOG)
    model = get_analyst_model(spark, rehearsal=True)
    return insights.add_store_insights(
        schema, STORES.read(spark, folder), model, period.as_of
    )


def batch_model_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run every logged prompt against a stub model, and return the answers, costs, errors and retries."""
    prompts = AGENT_REQUESTS.read(spark, folder).select("request_id", "prompt")
    schema = Schema.scratch(spark, "model_calls")
    return answer_prompts(
        schema,
        "model_answers",
        prompts,
        "request_id",
        StubBatchModel(),
        RetryPolicy(wait_seconds=0),
    )


def multi_turn_model_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every logged conversation turn by turn against a stub model that answers with a digest of its context."""
    schema = Schema.scratch(spark, "model_calls")
    requests = AGENT_REQUESTS.read(spark, folder)
    return run_conversations(
        schema, "conversation_turns", requests, StubConversationModel()
    ).drop("prompt")


def batch_agent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every logged request through the agent loop with no-op tools, to see which calls would be denied."""
    tools = dict.fromkeys(
        ["Read", "Bash", "Glob"], Tool(lambda arguments: "Nothing was run.")
    )
    max_turns = 10
    requests = AGENT_REQUESTS.read(spark, folder).select(
        "request_id", "prompt", "model"
    )
    options = {
        "system_prompt": DEFAULT_SYSTEM_PROMPT,
        "allowed_tools": list(tools),
        "max_turns": max_turns,
    }
    replay_requests = with_logged_replies(
        requests, AGENT_MESSAGES.read(spark, folder), max_turns
    )
    replay_requests = replay_requests.withColumns(
        {name: F.lit(value) for name, value in options.items()}
    )
    runs = run_agents(
        Schema.scratch(spark, "model_calls"),
        "agent_runs",
        replay_requests,
        Agent(StubReplayModel(), tools),
    )
    return runs.select(
        "request_id",
        "model_used",
        "system_prompt",
        "turns",
        *OUTCOMES,
        "stop_reason",
        "response"
    )


def chart_data_job(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Write the datasets for the report's seven charts, and return their labelled data points."""
    schema = _schema_with_base_tables(spark, folder)
    return labelled_data_points(
        write_chart_data(
            schema, make_scratch_path(spark, "reports"), period.as_of
        ).data_sets
    )


def executive_report_job(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Write the executive report from the stored charts and the latest insight, and return its sections."""
    schema = Schema.scratch(spark, "reporting").starting_from(
        folder, INSIGHT_LOG, REPORT_FILES
    )
    summary = executive_summary(
        SALES.read(spark, folder), MEMBERS.read(spark, folder), period
    )
    schema.replace(analysis.EXECUTIVE_SUMMARY, summary)
    return write_executive_report(
        schema, make_scratch_path(spark, "reports"), period
    ).sections


def store_report_pages(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Write an executive report for each store from its metrics, charts and latest insight, and return the pages."""
    schema = _schema_with_base_tables(spark, folder).starting_from(folder, INSIGHT_LOG)
    stores = STORES.read(spark, folder)
    files = REPORT_FILES.read(spark, folder)
    return write_store_reports(
        schema, stores, files, make_scratch_path(spark, "reports"), period
    )


def full_reporting_run(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Run the full reporting pipeline offline, stopping and resuming after analysis, and return its output counts."""
    pipeline = ReportingRun(
        Schema.scratch(spark, "reporting"),
        make_scratch_path(spark, "reports"),
        SALES.read(spark, folder),
        MEMBERS.read(spark, folder),
        StubAnalystModel(),
        period,
    )
    pipeline.run(stop_after="analysis")
    pipeline.run()
    return pipeline.outputs()


def embed_report_images(spark: SparkSession, folder: str) -> DataFrame:
    """Write every report with its images inlined, so that it can be emailed, and return the reports."""
    documents = REPORT_DOCUMENTS.read(spark, folder)
    files = REPORT_FILES.read(spark, folder)
    return publishing.write_self_contained_reports(
        documents, files, make_scratch_path(spark, "reports")
    ).reports


def report_html_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Write every report as a styled, self-contained HTML page, and return the pages."""
    documents = REPORT_DOCUMENTS.read(spark, folder)
    files = REPORT_FILES.read(spark, folder)
    return publishing.write_html_pages(
        documents, files, make_scratch_path(spark, "reports")
    )
