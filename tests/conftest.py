import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.support import write_tables
from tillstone.operators.sampling import HOT_ROWS_SETTING
from tillstone.session import ConcurrentJobsError, build_session, overridden
from tillstone.sources.catalog import Schema
from tillstone.sources.folders import Folder
from tillstone.sources.scratch import make_scratch_path, make_unique_name


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Disable the C2 JIT compiler: on tables this small it would use half the CPU time for no net gain.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with daylight saving time, which must not affect timezone-naive timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to a realistic dataset: 30 stores, 2,500 members and 40,000 receipt lines."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables with nulls, ties, duplicates, skewed keys and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tiny_groups_are_hot(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that small tables exercise skew handling."""
    with overridden(spark, {HOT_ROWS_SETTING: 12}):
        yield


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize over all datasets. The edge-case dataset also triggers group splitting and salting."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_groups_are_hot")
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def schema(spark: SparkSession) -> Schema:
    return Schema(spark, make_unique_name("test"), make_scratch_path(spark, "test"))


@pytest.fixture
def stop_at(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], AbstractContextManager]:
    """Provide a context manager that interrupts a job just before it writes a marker file with the given suffix."""

    @contextmanager
    def interrupt_before_marker(suffix: str) -> Iterator[None]:
        original_write_text = Folder.write_text

        def write_or_interrupt(folder: Folder, name: str, text: str = "") -> None:
            if name.endswith(suffix):
                raise InterruptedError(name)
            original_write_text(folder, name, text)

        with monkeypatch.context() as patch, pytest.raises(
            (InterruptedError, ConcurrentJobsError)
        ) as exc_info:
            patch.setattr(Folder, "write_text", write_or_interrupt)
            yield
        assert isinstance(exc_info.value.__cause__ or exc_info.value, InterruptedError)

    return interrupt_before_marker
