"""Scratch folders and intermediate results, kept on shared storage to survive executor loss."""

import io
import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import Self
from uuid import uuid4
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, SparkSession

from ratemill.sources.files import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RUN_ID = uuid4().hex
_contexts_with_package: WeakSet = WeakSet()
_temporary_folders: ContextVar[list | None] = ContextVar(
    "passing_folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs in a single process may leave it unset; a temporary folder then takes its place.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="ratemill-")).as_uri()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/ratemill/{label}-{uuid4().hex}"


class ScratchFolder(SharedPath):
    """A temporary folder for this run, deleted on application exit at the latest. No other folders are deleted."""

    def __init__(self, spark: SparkSession, label: str):
        self.path = (
            f"{shared_folder(spark)}/ratemill/scratch-{_RUN_ID}/{label}-{uuid4().hex}"
        )
        super().__init__(spark, self.path)
        run_folder = self._path.getParent()
        if not self._fs.exists(run_folder):
            self._fs.mkdirs(run_folder)
            self._fs.deleteOnExit(run_folder)

    def fill(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to this folder as Parquet and read it back."""
        df.write.parquet(self.path)
        return df.sparkSession.read.schema(df.schema).parquet(self.path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder, where it is kept by default until the application exits.

    This truncates the lineage and survives executor loss. Unlike a checkpoint it also gives the planner accurate
    size statistics, so Spark broadcasts the result exactly when it is under the session's broadcast threshold.
    """
    folder = ScratchFolder(df.sparkSession, label)
    if (temp_folders := _temporary_folders.get()) is not None:
        temp_folders.append(folder)
    return folder.fill(df)


@contextmanager
def passing_scratch() -> Iterator[None]:
    """On exit, delete what this thread materialized inside the block. Long-running jobs need this to free storage."""
    folders: list[ScratchFolder] = []
    token = _temporary_folders.set(folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize_with_metrics(
    df: DataFrame, label: str, *metrics: Column
) -> tuple[DataFrame, tuple]:
    """Run :func:`materialize` and return the result along with the values of the aggregate ``metrics``."""
    materialized_df = materialize(df, label)
    return materialized_df, tuple(materialized_df.agg(*metrics).first())


class IntermediateResult:
    """A materialized result that is deleted when the next one is stored or the ``with`` block exits.

    It keeps iterative and streaming jobs from filling the shared folder.
    """

    def __init__(self, label: str):
        self._label = label
        self._folder: ScratchFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, then delete the previous result. ``df`` may be derived from that result."""
        folder = ScratchFolder(df.sparkSession, self._label)
        materialized_df = folder.fill(df)
        self._release()
        self._folder = folder
        return materialized_df

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._release()

    def _release(self) -> None:
        if self._folder:
            self._folder.remove()
            self._folder = None


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so tasks can import it even where it is not installed."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    package = Path(__file__).resolve().parents[1]
    # A package imported from an archive was submitted with --py-files and is already on the executors.
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        archive_path = SharedPath(
            spark,
            f"{ScratchFolder(spark, 'code').path}/{package.name}-{uuid4().hex}.zip",
        )
        archive_path.create(buffer.getvalue())
        sc.addPyFile(archive_path.uri)
    _contexts_with_package.add(sc)
