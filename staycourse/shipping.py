"""Distribute this package to the executors so that Spark's Python workers can import it."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from staycourse.sources.outputs import OutputFolder

_ARCHIVE_NAME = "staycourse-tasks.zip"

_shipped_contexts: weakref.WeakSet = weakref.WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and ship it to the executors, once per application.

    Call this before passing a Python function to Spark. Executors then need no installed copy
    and always run the same version as the driver.
    """
    sc = spark.sparkContext
    with _lock:
        if sc in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_modules(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source.read_bytes())
        folder = OutputFolder.for_job(spark, "package", None)
        folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(folder.uri(_ARCHIVE_NAME))
        _shipped_contexts.add(sc)


def _iter_modules(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
