"""Command-line interface to list and run queries, or run a job or stream against a persistent schema."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstone.business import DEFAULT_PERIOD, ReportPeriod
from tillstone.operators.uploads.records import MEMBER_LAYOUT, SALES_LAYOUT
from tillstone.plans import (
    analysis,
    base_tables,
    full_run,
    insights,
    member_refresh,
    publishing,
    report,
    uploads,
)
from tillstone.plans.csv_folders import FEED_CONFIGS, load_csv_folders
from tillstone.registry import get_named_queries
from tillstone.session import build_session, overridden
from tillstone.sources import tables
from tillstone.sources.catalog import Schema
from tillstone.sources.models import Model, get_analyst_model
from tillstone.streaming import agent_answers, agent_counts, tills, tool_calls


@dataclass(frozen=True)
class JobContext:
    """Context for a job or stream: the input folder, output schema and folder, and reporting period."""

    schema: Schema
    tables_folder: str
    files_folder: str
    period: ReportPeriod
    every: str | None = None

    def read(self, table: tables.Table) -> DataFrame:
        return table.read(self.schema.spark, self.tables_folder)

    def follow(self, table: tables.Table) -> DataFrame:
        return table.read_stream(self.schema.spark, self.tables_folder)

    @property
    def model(self) -> Model:
        return get_analyst_model(self.schema.spark)


JOBS: dict[str, Callable[[JobContext], object]] = {
    "copy-base-tables": lambda ctx: base_tables.load_base_tables(
        ctx.schema, ctx.read(tables.SALES), ctx.read(tables.MEMBERS)
    ).show(),
    "build-base-tables": lambda ctx: base_tables.build_base_tables(
        ctx.schema, ctx.read(tables.RECEIPT_LINES), ctx.read(tables.MEMBERS)
    ).show(),
    "load-sales": lambda ctx: uploads.load_uploads(
        ctx.schema, ctx.read(tables.SALES_UPLOAD), SALES_LAYOUT
    ),
    "load-members": lambda ctx: uploads.load_uploads(
        ctx.schema, ctx.read(tables.MEMBER_UPLOAD), MEMBER_LAYOUT
    ),
    "merge-sales": lambda ctx: uploads.merge_uploads(
        ctx.schema, ctx.read(tables.SALES_UPLOAD), SALES_LAYOUT
    ),
    "merge-members": lambda ctx: uploads.merge_uploads(
        ctx.schema, ctx.read(tables.MEMBER_UPLOAD), MEMBER_LAYOUT
    ),
    "refresh-members": lambda ctx: member_refresh.refresh_members(
        ctx.schema, ctx.read(tables.RECEIPT_LINES)
    ),
    "describe": lambda ctx: base_tables.describe_schema(ctx.schema).profile.show(
        vertical=True
    ),
    "export": lambda ctx: base_tables.export_base_tables(ctx.schema, ctx.files_folder),
    "deep-dive": lambda ctx: analysis.run_deep_dive(ctx.schema, ctx.period),
    "store-insights": lambda ctx: insights.add_store_insights(
        ctx.schema, ctx.read(tables.STORES), ctx.model, ctx.period.as_of
    ),
    "store-reports": lambda ctx: report.write_store_reports(
        ctx.schema,
        ctx.read(tables.STORES),
        ctx.read(tables.REPORT_FILES),
        ctx.files_folder,
        ctx.period,
    ),
    "embed-images": lambda ctx: publishing.write_self_contained_reports(
        ctx.read(tables.REPORT_DOCUMENTS),
        ctx.read(tables.REPORT_FILES),
        ctx.files_folder,
    ),
    "html-pages": lambda ctx: publishing.write_html_pages(
        ctx.read(tables.REPORT_DOCUMENTS),
        ctx.read(tables.REPORT_FILES),
        ctx.files_folder,
    ),
}

STREAMS: dict[str, Callable[[JobContext], StreamingQuery]] = {
    "monthly-sales": lambda ctx: tills.keep_monthly_sales(
        ctx.follow(tables.RECEIPT_LINES), ctx.schema, ctx.every
    ),
    "returning-members": lambda ctx: tills.watch_returning_members(
        ctx.follow(tables.RECEIPT_LINES),
        ctx.read(tables.MEMBERS),
        ctx.period.as_of,
        ctx.schema,
        ctx.every,
    ),
    "message-counts": lambda ctx: agent_counts.keep_message_counts(
        ctx.follow(tables.AGENT_MESSAGES), ctx.schema, ctx.every
    ),
    "hourly-costs": lambda ctx: agent_counts.keep_hourly_model_costs(
        ctx.follow(tables.AGENT_MESSAGES),
        ctx.read(tables.AGENT_REQUESTS),
        ctx.schema,
        ctx.every,
    ),
    "answers": lambda ctx: agent_answers.emit_finished_answers(
        ctx.follow(tables.AGENT_MESSAGES), ctx.schema, ctx.every
    ),
    "tool-calls": lambda ctx: tool_calls.emit_matched_calls(
        ctx.follow(tables.HOOK_EVENTS), ctx.schema, ctx.every
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given Spark session, or in a new one if none is provided."""
    args = _build_parser().parse_args(argv)
    if args.command == "load-csv" and not any(
        getattr(args, feed) for feed in FEED_CONFIGS
    ):
        _build_parser().error("load-csv needs at least one folder")
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    conf = dict(setting.split("=", 1) for setting in args.conf)
    session = spark or build_session(conf=conf)
    with overridden(session, conf if spark else {}):
        _run(session, args)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.command == "load-csv":
        folders = {
            feed: folder for feed in FEED_CONFIGS if (folder := getattr(args, feed))
        }
        load_csv_folders(Schema(spark, args.schema, args.location), folders).show(
            truncate=False
        )
        return

    period = ReportPeriod.ending(args.as_of)
    if args.command == "query":
        _run_query(spark, args, period)
        return

    schema = Schema(spark, args.schema, args.location)
    ctx = JobContext(
        schema,
        args.tables,
        args.files or schema.folder.path("files"),
        period,
        vars(args).get("every"),
    )
    if args.command == "job":
        JOBS[args.name](ctx)
    elif args.command == "stream":
        STREAMS[args.name](ctx).awaitTermination()
    else:
        _run_report(ctx, args)


def _run_query(
    spark: SparkSession, args: argparse.Namespace, period: ReportPeriod
) -> None:
    query = get_named_queries()[args.name]
    period_kwargs = (
        {"period": period} if "period" in inspect.signature(query).parameters else {}
    )
    result_df = query(spark, args.tables, **period_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows)


def _run_report(ctx: JobContext, args: argparse.Namespace) -> None:
    sales_df = ctx.read(tables.SALES)
    members_df = ctx.read(tables.MEMBERS)
    pipeline = full_run.ReportingRun(
        ctx.schema,
        ctx.files_folder,
        sales_df,
        members_df,
        ctx.model,
        ctx.period,
        args.run_id,
    )
    if args.stage:
        pipeline.rerun(args.stage)
    else:
        pipeline.run(skip=["load"] if args.skip_load else [])


def _build_parser() -> argparse.ArgumentParser:
    spark_opts = argparse.ArgumentParser(add_help=False)
    spark_opts.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )

    input_opts = argparse.ArgumentParser(add_help=False, parents=[spark_opts])
    input_opts.add_argument(
        "--tables",
        required=True,
        help="folder that holds the input tables as NAME.parquet",
    )
    input_opts.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=DEFAULT_PERIOD.as_of,
        help="reporting date",
    )

    schema_opts = argparse.ArgumentParser(add_help=False)
    schema_opts.add_argument(
        "--schema", required=True, help="catalog schema to work in, created if missing"
    )
    schema_opts.add_argument(
        "--location", help="the schema's folder, if not the catalog's default"
    )

    output_opts = argparse.ArgumentParser(
        add_help=False, parents=[input_opts, schema_opts]
    )
    output_opts.add_argument(
        "--files",
        help="folder for reports and exports; by default 'files' in the schema's",
    )

    parser = argparse.ArgumentParser(prog=__package__, description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries and what they are for")

    query_cmd = commands.add_parser(
        "query", parents=[input_opts], help="show or save the result of a query"
    )
    query_cmd.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query_cmd.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    query_cmd.add_argument(
        "--rows", type=int, default=20, help="rows to show otherwise"
    )

    report_cmd = commands.add_parser(
        "report", parents=[output_opts], help="run or resume the five reporting stages"
    )
    report_cmd.add_argument(
        "--run-id", help="a new id makes the report again for the same date"
    )
    report_cmd.add_argument(
        "--skip-load",
        action="store_true",
        help="keep the base tables that the schema holds",
    )
    report_cmd.add_argument(
        "--stage",
        choices=sum(full_run.STAGE_GROUPS, ()),
        help="run only this stage, finished or not",
    )

    commands.add_parser("job", parents=[output_opts], help="run one job").add_argument(
        "name", choices=JOBS
    )

    load_cmd = commands.add_parser(
        "load-csv",
        parents=[spark_opts, schema_opts],
        help="replace base tables from CSV files",
    )
    for feed in FEED_CONFIGS:
        load_cmd.add_argument(
            f"--{feed}", metavar="FOLDER", help=f"folder of CSV files of {feed}"
        )

    stream_cmd = commands.add_parser(
        "stream", parents=[output_opts], help="start or resume a stream"
    )
    stream_cmd.add_argument("name", choices=STREAMS)
    stream_cmd.add_argument(
        "--every", help="keep running with this trigger, such as '5 minutes'"
    )
    return parser
