"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quaybook.storage.files import Location
from quaybook.storage.folders import TableFolder

_SETUP_LOCK = Lock()
_CLEANUP_CALLBACKS: ContextVar[list[Callable[[], object]]] = ContextVar("removers")


class Workspace:
    """Tracks scratch folders created inside ``in_use`` so that they can be deleted before the application ends."""

    def __init__(self):
        self._removers: list[Callable[[], object]] = []

    @contextmanager
    def in_use(self) -> Iterator[None]:
        """Track the folders this thread creates within the block, unless a nested workspace is active."""
        token = _CLEANUP_CALLBACKS.set(self._removers)
        try:
            yield
        finally:
            _CLEANUP_CALLBACKS.reset(token)

    def release(self) -> None:
        """Delete the tracked folders. This invalidates their tables and any query plans that read them."""
        while self._removers:
            self._removers.pop()()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    with _SETUP_LOCK:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            folder = _create_folder(spark, f"file://{tempfile.gettempdir()}")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> TableFolder:
    """Create an empty folder that lasts until the application ends or the active ``Workspace`` is released."""
    return TableFolder(spark, _create_folder(spark, get_shared_folder(spark)))


def materialize(table: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet. Use for wide tables whose readers benefit from column pruning."""
    return create_scratch_folder(table.sparkSession).save("table", table)


def checkpoint(table: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint. Use for tables that are read in full."""
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


def _create_folder(spark: SparkSession, parent: str) -> str:
    path = f"{parent.rstrip('/')}/quaybook-{uuid4().hex}"
    _CLEANUP_CALLBACKS.get([]).append(Location(spark, path).create_temporary())
    return path
