"""Distribute this library to the executors so that Python workers can import it."""

import io
import zipfile
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from cohortmill.sources import filesystem
from cohortmill.sources.scratch import new_scratch_path


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip the library and ship it to the executors once per session, so they do not need it installed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_modules(archive, resources.files("cohortmill"), "cohortmill")
    path = new_scratch_path(spark, "library") + ".zip"
    filesystem.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def _add_modules(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
