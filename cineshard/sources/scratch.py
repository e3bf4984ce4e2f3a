"""Scratch space on shared storage, where intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cineshard.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maps each shared folder to this application's temporary subfolder.
_application_folders: dict[str, str] = {}
_active_scope: ContextVar[list[str] | None] = ContextVar("open_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may go without."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _application_folders:
        _application_folders[shared_folder] = files.create_temp_folder(
            spark, shared_folder, "cineshard-"
        )
    return files.new_folder_path(_application_folders[shared_folder], "step-")


def saved(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet in scratch space and read it back.

    This truncates the lineage like a checkpoint. It also preserves column pruning and gives the
    planner accurate size statistics for choosing between broadcast and shuffle joins.
    """
    spark = frame.sparkSession
    folder = new_scratch_folder(spark)
    scope = _active_scope.get()
    if scope is not None:
        scope.append(folder)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch data that ``saved`` wrote inside the block."""
    folders: list[str] = []
    token = _active_scope.set(folders)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for folder in folders:
            files.remove_if_owned(spark, folder)
