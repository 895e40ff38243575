"""Orchestrate all five reporting stages, resuming where a previous attempt stopped."""

import logging
from collections.abc import Collection, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.business import ReportPeriod
from tillstone.operators.frames import row_counts
from tillstone.plans.analysis import SUMMARY_TABLES, run_executive_analysis
from tillstone.plans.base_tables import BASE_TABLES, load_base_tables
from tillstone.plans.charts import DATA_SETS, write_chart_data
from tillstone.plans.insights import add_chain_insight
from tillstone.plans.report import REPORT_NAME, write_executive_report
from tillstone.session import run_concurrently
from tillstone.sources.catalog import Schema
from tillstone.sources.folders import Folder
from tillstone.sources.models import Model
from tillstone.sources.tables import INSIGHT_LOG

log = logging.getLogger(__name__)

# Groups run in order and stages within a group run concurrently. A failure stops the run once its group ends.
STAGE_GROUPS = (("load",), ("analysis",), ("insights", "charts"), ("report",))


@dataclass(frozen=True)
class ReportingRun:
    """A reporting pipeline run. Completed stages are recorded under ``run_id``, which defaults to the report date.

    While it is running, another run on the same schema or reports folder raises ``FolderLockedError``.
    """

    schema: Schema
    reports_folder: str
    sales: DataFrame
    members: DataFrame
    model: Model
    period: ReportPeriod
    run_id: str | None = None

    def run(self, stop_after: str | None = None, skip: Collection[str] = ()) -> None:
        """Run the pending stages, stopping after the group that contains ``stop_after`` if given.

        Skip 'load' to report on base tables maintained by merges and refreshes instead of overwriting them.
        """
        with self._outputs_locked():
            for stage_group in STAGE_GROUPS:
                selected_stages = [stage for stage in stage_group if stage not in skip]
                pending_stages = [
                    stage
                    for stage in selected_stages
                    if not self.schema.folder.has(self._marker(stage))
                ]
                run_concurrently(
                    self.schema.spark,
                    {
                        stage: partial(self._run_stage, stage)
                        for stage in pending_stages
                    },
                )
                if stop_after in stage_group:
                    return

    def rerun(self, stage: str) -> None:
        """Run one stage against the existing upstream outputs, even if it has already completed."""
        with self._outputs_locked():
            self._run_stage(stage)

    @contextmanager
    def _outputs_locked(self) -> Iterator[None]:
        folders = (self.schema.folder, Folder(self.schema.spark, self.reports_folder))
        with ExitStack() as locks:
            for folder in {folder.uri: folder for folder in folders}.values():
                locks.enter_context(folder.locked())
            yield

    def _run_stage(self, stage: str) -> None:
        schema, period = self.schema, self.period
        stage_runners = {
            "load": lambda: load_base_tables(schema, self.sales, self.members),
            "analysis": lambda: run_executive_analysis(schema, period),
            "insights": lambda: add_chain_insight(schema, self.model, period.as_of),
            "charts": lambda: write_chart_data(
                schema, self.reports_folder, period.as_of
            ),
            "report": lambda: write_executive_report(
                schema, self.reports_folder, period
            ),
        }
        stage_runners[stage]()
        schema.folder.write_text(self._marker(stage))
        log.info("finished stage %s", stage)

    def outputs(self) -> DataFrame:
        """List each output of a completed run with its stage and its row, dataset or file count in storage."""
        stage_by_table = {
            **{table.name: "load" for table in BASE_TABLES},
            **dict.fromkeys(SUMMARY_TABLES, "analysis"),
            INSIGHT_LOG.name: "insights",
        }
        table_outputs = row_counts(
            {name: self.schema.read(name) for name in stage_by_table}
        ).select(
            F.element_at(F.lit(list(stage_by_table.values())), F.col("position")).alias(
                "stage"
            ),
            F.col("name").alias("output_name"),
            F.col("row_count").alias("item_count"),
        )
        reports = Folder(self.schema.spark, self.reports_folder)
        file_outputs = self.schema.spark.sql(
            "VALUES ('charts', 'chart_data', ?), ('report', 'executive_report', ?)",
            [
                sum(reports.has(name) for name in DATA_SETS),
                int(reports.has(REPORT_NAME)),
            ],
        )
        return table_outputs.union(file_outputs)

    def _marker(self, stage: str) -> str:
        return f"_runs/{self.run_id or self.period.as_of}/{stage}.finished"
