"""Reporting stage 4: write the datasets for the report's charts."""

import logging
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillstone.business import REPORT_CHARTS
from tillstone.operators.dashboard.charts import report_chart_data
from tillstone.session import run_concurrently
from tillstone.sources.catalog import Schema
from tillstone.sources.files import write_and_read
from tillstone.sources.folders import Folder
from tillstone.sources.tables import MEMBERS, SALES

log = logging.getLogger(__name__)

DATA_SETS = tuple(f"{chart.name}.parquet" for chart in REPORT_CHARTS)


class ChartData(NamedTuple):
    """The chart ``data_sets`` read back from storage, and a ``listing`` of the output folder."""

    data_sets: list[DataFrame]
    listing: list[str]


def write_chart_data(schema: Schema, reports_folder: str, as_of: date) -> ChartData:
    """Overwrite the seven chart datasets in ``reports_folder``."""
    folder = Folder(schema.spark, reports_folder).create()
    data_sets = report_chart_data(
        schema.read(SALES.name), schema.read(MEMBERS.name), as_of
    )
    write_jobs = {
        name: partial(write_and_read, df, folder.path(name))
        for name, df in zip(DATA_SETS, data_sets)
    }
    written = run_concurrently(schema.spark, write_jobs)
    listing = folder.names()
    log.info("%s holds %s", folder.uri, listing)
    return ChartData(list(written.values()), listing)
