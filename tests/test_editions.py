"""A version is published only once all its pages are visible on the Spark session's file system."""

import pytest

from tillstone.plans import publishing
from tillstone.plans.publishing import (
    CURRENT_VERSION_FILE,
    IncompleteVersionError,
    publish_pages,
)
from tillstone.sources.files import write_text_files


def test_incomplete_version_does_not_replace_current_version(
    spark, tmp_path, monkeypatch
):
    pages_df = spark.createDataFrame(
        [(1, "<p>one</p>"), (2, "<p>two</p>")], "report_id bigint, html string"
    )
    publish_pages(pages_df, "report_id", str(tmp_path))

    with monkeypatch.context() as patched, pytest.raises(
        IncompleteVersionError, match="1 of 2 pages"
    ):
        patched.setattr(
            publishing,
            "write_text_files",
            lambda df, folder: write_text_files(df.limit(1), folder),
        )
        publish_pages(pages_df, "report_id", str(tmp_path))
    assert (tmp_path / CURRENT_VERSION_FILE).read_text() == "000001"

    publish_pages(pages_df, "report_id", str(tmp_path))
    current_dir = tmp_path / (tmp_path / CURRENT_VERSION_FILE).read_text()
    assert current_dir.name == "000003" and sorted(
        page.name for page in current_dir.iterdir()
    ) == ["1.html", "2.html"]
