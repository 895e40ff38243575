"""Tests for reporting stage outputs and failure handling across the full pipeline."""

import base64
import json
from dataclasses import replace
from datetime import date

import pytest

from tests.support import assert_same_rows, read_rows
from tillstone.business import (
    DEFAULT_PERIOD,
    REPORT_CHARTS,
    SPEND_COLUMNS,
    ReportPeriod,
)
from tillstone.operators.dashboard.bundle import SECTIONS
from tillstone.operators.dashboard.headlines import executive_summary
from tillstone.operators.members import value
from tillstone.plans import analysis, base_tables, charts, queries
from tillstone.plans.full_run import ReportingRun
from tillstone.plans.report import REPORT_NAME, write_executive_report
from tillstone.registry import get_named_queries
from tillstone.session import ConcurrentJobsError
from tillstone.sources.catalog import Schema
from tillstone.sources.folders import Folder, FolderLockedError
from tillstone.sources.models import Model, ChatResponse
from tillstone.sources.tables import INSIGHT_LOG, MEMBERS, RECEIPT_LINES, SALES

QUERIES = get_named_queries()


class StubModel(Model):
    """Model stub that returns canned commentary, or raises while ``down`` is set."""

    name = "scripted"

    def __init__(self):
        self.down = False
        self.prompts = []

    def __call__(self, prompt, attempt):
        if self.down:
            raise PermissionError("no access")
        self.prompts.append(prompt)
        return ChatResponse(
            [
                "Sales <b>rose</b>.\n",
                "Chart Commentary\n**Seasonality Index:** Winter",
                " peaks.",
            ]
        )


@pytest.fixture
def reporting(spark, schema, awkward_folder, tmp_path):
    sales = SALES.read(spark, awkward_folder)
    members = MEMBERS.read(spark, awkward_folder)
    return ReportingRun(
        schema, str(tmp_path / "reports"), sales, members, StubModel(), DEFAULT_PERIOD
    )


def test_run_resumes_after_failures_without_duplicates(
    reporting, schema, tmp_path, stop_at
):
    report_path = tmp_path / "reports" / REPORT_NAME
    reporting.model.down = True
    with pytest.raises(ConcurrentJobsError, match="failed: insights$"):
        reporting.run()
    assert not schema.has(INSIGHT_LOG.name)
    assert Folder(schema.spark, reporting.reports_folder).names() == list(
        charts.DATA_SETS
    )
    summary = schema.read(analysis.EXECUTIVE_SUMMARY).first()

    reporting.model.down = False
    with stop_at("insights.finished"):
        reporting.run()
    assert not report_path.exists()

    reporting.run()
    assert (
        schema.read(analysis.EXECUTIVE_SUMMARY).first().report_generated_at
        == summary.report_generated_at
    )
    (entry,) = schema.read(INSIGHT_LOG.name).collect()
    (prompt,) = reporting.model.prompts
    assert entry.analysis_data_json in prompt
    assert report_path.read_text().count("chart not available") == 7

    (tmp_path / "reports" / REPORT_CHARTS[6].file).write_bytes(b"picture" * 30)
    reporting.rerun("report")
    html = report_path.read_text()
    assert html.count("chart not available") == 6
    assert (
        f'src="data:image/png;base64,{base64.b64encode(b"picture" * 30).decode()}"><figcaption>Winter peaks.'
        in html
    )
    assert "Sales &lt;b&gt;rose&lt;/b&gt;.<br>Chart Commentary<br>" in html
    assert f"<dt>Total Customers</dt><dd>{summary.total_customers}</dd>" in html
    assert html.count("<dd>") == 7
    assert all(f"<h2>{chart.title}</h2>" in html for chart in REPORT_CHARTS)


def test_concurrent_run_is_rejected_when_either_output_is_locked(
    spark, reporting, tmp_path
):
    conflicting_runs = {
        reporting.schema.folder: replace(
            reporting, reports_folder=str(tmp_path / "other")
        ),
        Folder(spark, reporting.reports_folder): replace(
            reporting, schema=Schema.scratch(spark, "test")
        ),
    }
    for output_folder, conflicting_run in conflicting_runs.items():
        with output_folder.locked(), pytest.raises(FolderLockedError):
            conflicting_run.run()
        assert conflicting_run.schema.tables() == []


def test_base_tables_overwrite_existing_tables_with_different_schemas(
    spark, schema, awkward_folder
):
    for table in (SALES, MEMBERS):
        spark.range(2).write.saveAsTable(f"{schema.name}.{table.name}")
    lines = RECEIPT_LINES.read(spark, awkward_folder)
    base_tables.build_base_tables(schema, lines, MEMBERS.read(spark, awkward_folder))

    assert_same_rows(
        schema.read(SALES.name),
        QUERIES["monthly_sales_from_receipts"](spark, awkward_folder),
    )
    members = schema.read(MEMBERS.name)
    assert members.columns == MEMBERS.columns
    columns = [
        "customer_id",
        "total_spend",
        "total_visits",
        "avg_basket_size",
        "last_visit_date",
        *SPEND_COLUMNS,
    ]
    profiles, category_spend = (
        QUERIES[name](spark, awkward_folder)
        for name in ("member_profiles_from_receipts", "member_category_spend")
    )
    assert_same_rows(
        members.withColumnRenamed("lifetime_spend", "total_spend").select(columns),
        profiles.join(category_spend, columns[:2]).select(columns),
    )


def test_summary_tables_match_standalone_queries(spark, schema, awkward_folder):
    saved_tables = analysis.run_executive_analysis(
        schema.starting_from(awkward_folder, SALES, MEMBERS), DEFAULT_PERIOD
    )
    assert tuple(saved_tables) == analysis.SUMMARY_TABLES
    query_names = (
        "store_performance",
        "category_performance",
        "tier_analysis",
        "activity_status",
        "high_value_at_risk",
    )
    for table, name in zip(
        analysis.SUMMARY_TABLES[1:],
        (*query_names, "monthly_revenue_trend", "seasonality_index"),
    ):
        assert_same_rows(
            spark.table(f"{schema.name}.{table}"), QUERIES[name](spark, awkward_folder)
        )


def test_deep_dive_results_match_standalone_queries(spark, schema, awkward_folder):
    saved_tables = analysis.run_deep_dive(
        schema.starting_from(awkward_folder, SALES, MEMBERS), DEFAULT_PERIOD
    )
    expected_counts = []
    for position, (name, saved_df) in enumerate(saved_tables.items(), 1):
        query_df = QUERIES.get(name, queries.executive_analysis_job)(
            spark, awkward_folder
        )
        expected_rows = (
            query_df.filter("position <= 10")
            if name == "high_value_at_risk"
            else query_df
        ).collect()
        assert_same_rows(saved_df, expected_rows)
        expected_counts.append((position, name, len(expected_rows)))
    assert len(expected_counts) == 19
    assert_same_rows(queries.deep_dive_job(spark, awkward_folder), expected_counts)


def test_failed_analysis_is_reported_and_not_saved(schema, empty_folder, monkeypatch):
    monkeypatch.setattr(
        value,
        "tier_analysis",
        lambda members: members.selectExpr("string(raise_error(count(*)))"),
    )
    with pytest.raises(ConcurrentJobsError, match="failed: tier_analysis$"):
        analysis.run_deep_dive(
            schema.starting_from(empty_folder, SALES, MEMBERS), DEFAULT_PERIOD
        )
    saved_tables = [
        name for name in schema.tables() if name.startswith(analysis.DEEP_DIVE_PREFIX)
    ]
    assert len(saved_tables) == 18 and "deep_dive_tier_analysis" not in saved_tables


def test_insights_job_appends_log_entry_with_analysis_bundle(spark, folder):
    (entry,) = queries.executive_insights_job(spark, folder).collect()
    revenues = [
        row["revenue"] for row in read_rows(SALES, folder) if row["revenue"] is not None
    ]
    assert (entry.report_date, entry.model_used, bool(entry.insights)) == (
        "2026-01-31",
        "stand-in",
        True,
    )
    assert entry.total_revenue == (
        pytest.approx(sum(revenues), abs=0.005) if revenues else None
    )
    assert entry.total_customers == len(read_rows(MEMBERS, folder))
    assert (
        entry.log_rows
        == len({row["insight_id"] for row in read_rows(INSIGHT_LOG, folder)}) + 1
    )

    bundle = json.loads(entry.analysis_data_json)
    assert list(bundle) == ["executive_summary", *SECTIONS]
    assert len(bundle["executive_summary"]) == 8
    assert all(
        list(item) == list(section.fields)
        for name, section in SECTIONS.items()
        for item in bundle[name]
    )


def test_chart_data_is_written_in_plot_order_with_percentage_shares(
    schema, sample_folder, tmp_path
):
    charts.write_chart_data(
        schema.starting_from(sample_folder, SALES, MEMBERS),
        str(tmp_path),
        DEFAULT_PERIOD.as_of,
    )
    monthly, category, tiers, recency, stores, pareto, seasonality = (
        read_rows(replace(SALES, name=chart.name), str(tmp_path))
        for chart in REPORT_CHARTS
    )

    def get_column(rows: list[dict], name: str) -> list:
        return [row[name] for row in rows]

    assert get_column(monthly, "label") == sorted(get_column(monthly, "label"))
    assert get_column(recency, "band") == [1, 2, 3, 4]
    assert get_column(pareto, "label") == [str(percent) for percent in range(1, 101)]
    assert get_column(seasonality, "label")[::11] == ["Jan", "Dec"]
    for rows, name in ((category, "value"), (stores, "value"), (tiers, "spend")):
        assert get_column(rows, name) == sorted(get_column(rows, name), reverse=True)
    for rows, name in (
        (category, "share_pct"),
        (recency, "share_pct"),
        (tiers, "members_pct"),
        (tiers, "spend_pct"),
    ):
        assert sum(get_column(rows, name)) == pytest.approx(100)


def test_chart_and_report_stages_return_output_listing(
    schema, awkward_folder, tmp_path
):
    base_dfs = [
        schema.starting_from(awkward_folder, table).read(table.name)
        for table in (SALES, MEMBERS)
    ]
    assert charts.write_chart_data(
        schema, str(tmp_path), DEFAULT_PERIOD.as_of
    ).listing == list(charts.DATA_SETS)
    schema.replace(
        analysis.EXECUTIVE_SUMMARY, executive_summary(*base_dfs, DEFAULT_PERIOD)
    )
    sizes = write_executive_report(schema, str(tmp_path), DEFAULT_PERIOD).listing
    assert list(sizes) == [*charts.DATA_SETS, REPORT_NAME] and all(sizes.values())
    assert sizes[REPORT_NAME] == (tmp_path / REPORT_NAME).stat().st_size


def test_describe_schema_returns_row_counts_types_and_comments(schema, awkward_folder):
    description = base_tables.describe_schema(
        schema.starting_from(awkward_folder, SALES, MEMBERS)
    )
    assert description.row_counts == {
        table.name: len(read_rows(table, awkward_folder)) for table in (SALES, MEMBERS)
    }
    assert description.columns == {
        table.name: list(table.fields) for table in (SALES, MEMBERS)
    }


@pytest.mark.parametrize(
    ("as_of", "year", "split_date", "review_date"),
    [
        (date(2026, 1, 31), 2025, date(2025, 5, 1), date(2026, 7, 31)),
        (date(2026, 12, 31), 2026, date(2026, 4, 1), date(2027, 6, 30)),
    ],
)
def test_default_period_is_derived_from_as_of_date(
    as_of, year, split_date, review_date
):
    assert ReportPeriod.ending(as_of) == ReportPeriod(
        as_of, year, split_date, review_date
    )
