"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillstone.session import overridden
from tillstone.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Without this, a job's shuffle files stay on the executors until JVM garbage collection triggers cleanup.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Store = Callable[..., DataFrame]

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Where the setting is missing, a local session falls back to a temporary folder that lasts as long
    as the process. A cluster does not, because its executors could not see such a folder.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir
            and not current_dir.startswith(Folder(spark, configured_dir).path(""))
        ):
            sc.setCheckpointDir(configured_dir or _get_local_temp_folder(sc.master))
        return sc.getCheckpointDir()


def _get_local_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="tillstone-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def make_unique_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:12]}"


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/{make_unique_name(label)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder to avoid recomputation or truncate a long lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, path: str, **options: object) -> DataFrame:
    """Write ``rows`` to a new Parquet folder, clean up the write's shuffle files, and read the result back.

    Unlike a checkpoint, the result is compressed, supports column pruning and has size statistics for join planning.
    """
    spark = rows.sparkSession
    with overridden(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(compression="zstd", **options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames to Parquet in a shared temporary folder, deleted on exit."""
    with Folder(spark, get_shared_folder(spark)).temporary(label) as folder:
        yield lambda rows, **options: materialize_to_parquet(
            rows, folder.path(make_unique_name("table")), **options
        )
